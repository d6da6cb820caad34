"""Detect credentials in text using fixed patterns and formats inferred from known credentials.

Regex patterns find credentials with a recognizable label or shape. Automata inferred from those
matches, or from any other labelled credentials, then find unlabelled strings in the same formats.
"""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from string import ascii_letters, digits

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from basketry.llm.automata import END, Automaton, infer_automaton
from basketry.llm.documents import select_id_and_text
from basketry.llm.texts import map_texts
from basketry.sources.scratch import materialize
from basketry.validation import require_columns

# Maps each kind to a regex whose last group captures the credential, and its minimum length.
PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 18),
    "hex": (r"([0-9a-f]{16,})", 16),
}
INFERRED_KIND = "format"
KINDS = (*PATTERNS, INFERRED_KIND)
MAX_KINDS = 64
MIN_LENGTH = min(kind_min_length for _, kind_min_length in PATTERNS.values())
_ALPHABET = ascii_letters + digits + "+/_.=-"
_PRIOR_COUNT = 10
_CANDIDATES_SCHEMA = "array<struct<kind: string, start: long, end: long, value: string, match_start: long>>"
_SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long, score: double, match_start: long>>"


def _extract_candidates(text: str, min_length: int) -> list[tuple]:
    candidates = []
    labelled_mask = bytearray(len(text))
    for kind, (pattern, kind_min_length) in PATTERNS.items():
        for match in re.finditer(pattern, text):
            start, end = match.span(match.lastindex)
            if end - start >= kind_min_length:
                candidates.append((kind, start, end, text[start:end], match.start()))
                labelled_mask[start:end] = b"\1" * (end - start)
    # Trailing "=" padding counts towards the length, as it does for labelled credentials.
    candidate_pattern = (
        rf"[A-Za-z0-9+/_.-](?=[A-Za-z0-9+/_.=-]{{{min_length - 1}}})[A-Za-z0-9+/_.-]*=*"
    )
    for match in re.finditer(candidate_pattern, text):
        value = match[0].strip(".")
        start = match.start() + match[0].find(value)
        if len(value) >= min_length and 0 in labelled_mask[start : start + len(value)]:
            candidates.append((None, start, start + len(value), value, start))
    return sorted(candidates, key=lambda candidate: candidate[1])


def find_candidates(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Return doc_id and `candidates` (kind, start, end, value, match_start) for each row.

    Candidates are the matches of PATTERNS plus, with a null kind, all other runs of at least
    `min_length` credential characters, with leading and trailing periods stripped. They are sorted
    by start, then by kind.
    """
    extract = partial(_extract_candidates, min_length=min_length)
    candidates = map_texts(
        "text", lambda texts: list(map(extract, texts)), _CANDIDATES_SCHEMA
    )
    return select_id_and_text(docs).select("doc_id", candidates.alias("candidates"))


@dataclass(frozen=True)
class CredentialFormats:
    """One automaton per credential kind, plus character log probabilities for background text."""

    automata: Mapping[str, Automaton]
    ordinary: Mapping[str, float]

    def score(self, value: str) -> float:
        """Return the log-likelihood ratio of `value` under the best format vs. background text."""
        best = max(
            (automaton.log_likelihood(value) for automaton in self.automata.values()),
            default=-math.inf,
        )
        if best == -math.inf:
            return best
        return best - sum(map(self.ordinary.__getitem__, (*value, END)))


def _character_log_probs(strings: DataFrame) -> dict[str, float]:
    def count_symbols(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter({END: 0})
        for batch in batches:
            counts.update("".join(batch["value"].to_pylist()))
            counts[END] += len(batch)
        yield pa.record_batch({"symbol": list(counts), "n": list(counts.values())})

    partial_counts = (
        strings.select("value")
        .dropna()
        .mapInArrow(count_symbols, "symbol string, n long")
    )
    symbols = [*_ALPHABET, END]
    symbol_counts = dict(
        partial_counts.where(F.col("symbol").isin(symbols))
        .groupBy("symbol")
        .sum("n")
        .collect()
    )
    total = sum(symbol_counts.values()) + _PRIOR_COUNT * len(symbols)
    return {
        symbol: math.log((symbol_counts.get(symbol, 0) + _PRIOR_COUNT) / total)
        for symbol in symbols
    }


def learn_formats(
    credentials: DataFrame,
    background: DataFrame,
    max_examples: int = 1000,
    max_length: int = 256,
) -> CredentialFormats:
    """Infer formats that distinguish `credentials` (kind, value) from `background` (value).

    Each kind's automaton is fitted on at most `max_examples` distinct values of up to
    `max_length` characters, sampled by hash. The background model uses all background strings.
    """
    require_columns(credentials, ["kind", "value"], "credentials")
    valid_df = (
        credentials.select("kind", "value")
        .dropna()
        .where(F.length("value") <= max_length)
    )
    distinct_df = materialize(
        valid_df.distinct().withColumn("draw", F.xxhash64("value"))
    )
    kind_counts = distinct_df.groupBy("kind").count()
    if kind_counts.count() > MAX_KINDS:
        raise ValueError(f"the credentials have more than {MAX_KINDS} kinds")
    # Downsample each kind without a shuffle, so a frequent kind cannot skew a single task.
    sampled_df = distinct_df.join(F.broadcast(kind_counts), "kind").where(
        F.col("draw") % F.ceil(F.col("count") / (2 * max_examples)) == 0
    )
    examples = defaultdict(list)
    for _, kind, value in sorted(sampled_df.select("draw", "kind", "value").collect()):
        examples[kind].append(value)
    automata = {
        kind: infer_automaton(values[:max_examples])
        for kind, values in examples.items()
    }
    return CredentialFormats(automata, _character_log_probs(background))


def score_candidates(
    candidates: DataFrame, formats: CredentialFormats, min_score: float = 10.0
) -> DataFrame:
    """Score all candidates, keeping unlabelled ones as INFERRED_KIND if they reach `min_score`."""
    spark_type = DataType.fromDDL(_SPANS_SCHEMA)
    arrow_type = to_arrow_type(spark_type)

    def iter_spans(doc_candidates: list[dict]) -> Iterator[tuple]:
        for candidate in doc_candidates:
            score = formats.score(candidate["value"])
            if candidate["kind"] or score >= min_score:
                finite_score = score if math.isfinite(score) else None
                yield candidate["kind"] or INFERRED_KIND, candidate["start"], candidate[
                    "end"
                ], finite_score, candidate["match_start"]

    @F.arrow_udf(spark_type)
    def score_batch(column: pa.Array) -> pa.Array:
        return pa.array(
            [list(iter_spans(doc_candidates.as_py())) for doc_candidates in column],
            arrow_type,
        )

    return candidates.select("doc_id", score_batch("candidates").alias("spans"))


def _get_min_candidate_length(known_secrets: DataFrame | None) -> int:
    if known_secrets is None:
        return MIN_LENGTH
    valid_df = (
        known_secrets.select("kind", "value").dropna().where(F.length("value") > 0)
    )
    return min(
        valid_df.agg(F.min(F.length("value"))).first()[0] or MIN_LENGTH, MIN_LENGTH
    )


def find_secrets(
    docs: DataFrame, known_secrets: DataFrame | None = None, min_score: float = 10.0
) -> DataFrame:
    """Return doc_id and `spans` (kind, start, end, score, match_start) for each row of `docs`.

    Offsets are in code points, end-exclusive, and cover the credential. The full match, including
    any label such as "token=", begins at `match_start`. Spans are sorted by start, then by KINDS.
    Formats are learned from the pattern matches and from `known_secrets` (kind, value), if given.
    Unlabelled strings are scored if they reach the minimum length of either source.
    Pattern matches are always kept, with a null score if they fit no format. Null, empty and clean
    texts have no spans. Duplicate rows and rows with null ids each produce their own output row.
    The texts are read once and never shuffled.
    """
    candidates = materialize(
        find_candidates(docs, _get_min_candidate_length(known_secrets))
    )
    strings = candidates.select(F.inline("candidates")).select("kind", "value")
    credentials = (
        strings
        if known_secrets is None
        else strings.union(known_secrets.select("kind", "value"))
    )
    formats = learn_formats(credentials, strings.where("kind IS NULL"))
    return score_candidates(candidates, formats, min_score)
