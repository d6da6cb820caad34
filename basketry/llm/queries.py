"""Predefined corpus queries, each taking a Spark session and the directory of a corpus's tables.

They use standard parameter values and return a compact, comparable row per document.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.budgets import Mixture
from basketry.llm.chat_layouts import normalize_turns
from basketry.llm.chat_template import ChatTemplate, format_conversations
from basketry.llm.decontamination import flag_contaminated
from basketry.llm.documents import read_corpus_table
from basketry.llm.exact_dedup import find_exact_duplicates
from basketry.llm.html_extraction import extract_main_text
from basketry.llm.language_id import identify_languages, train_language_model
from basketry.llm.mixing import mix, word_count
from basketry.llm.secret_scan import INFERRED_KIND, KINDS, PATTERNS, find_secrets
from basketry.llm.simhash import find_near_duplicates
from basketry.llm.token_files import read_tokens, write_tokens
from basketry.llm.tokenizing import BroadcastTokenizer
from basketry.llm.toxicity import (
    THRESHOLD,
    ToxicityModel,
    score_toxicity,
    train_toxicity_model,
)
from basketry.sources.scratch import new_scratch_path

SHINGLE_WORDS, MAX_DISTANCE = 4, 4
VOCABULARY, END_ID = "word_bpe_49k.json", 1
# Source numbers assigned to each domain.
_DOMAINS = {
    "web": range(8),
    "news": range(8, 12),
    "books": range(12, 16),
    "forums": range(16, 20),
}
MIXTURE = Mixture(
    domain_of={
        f"src{n}": domain for domain, source_ids in _DOMAINS.items() for n in source_ids
    },
    domains={"web": 40, "news": 20, "books": 30, "forums": 10},
    languages={"en": 50, "de": 20, "fr": 15, "es": 15},
    share=0.75,
    max_epochs=2,
    seed=42,
)


def _is_held_out(num_folds: int, fold: int) -> Column:
    """Flag rows in the holdout fold. Rows with a null doc_id are never held out."""
    return (
        (F.crc32(F.col("doc_id").cast("string")) % num_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def simhash_near_dedup(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and its near-duplicate group's smallest doc_id."""
    docs = read_corpus_table(spark, corpus_dir, "documents")
    groups = find_near_duplicates(docs, SHINGLE_WORDS, MAX_DISTANCE)
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def build_token_report(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Write token files for `docs` to scratch space, then read back a summary per document."""
    spark = docs.sparkSession
    path = new_scratch_path(docs.sparkSession, "tokens")
    vocabulary_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY
    )
    write_tokens(
        docs, path, BroadcastTokenizer.from_file(spark, vocabulary_path, END_ID)
    )
    return read_tokens(spark, path).withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def token_blocks(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's offset, length and checksum in the token id stream."""
    return build_token_report(read_corpus_table(spark, corpus_dir, "documents"))


def secret_scan(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's pattern match counts, a digest of the matches, and all its spans.

    A pattern's span covers the whole match, so the span of an assignment includes its label.
    """

    def to_sortable_entry(span: Column) -> Column:
        kind_rank = F.array_position(F.lit(list(KINDS)), span.kind)
        text = F.concat_ws(":", span.kind, span.match_start, span.end)
        return F.struct(span.match_start, kind_rank, text.alias("text"))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.sort_array(F.transform(spans, to_sortable_entry))["text"], ","
        )

    def count_spans(kind: str) -> Column:
        return F.size(F.filter("spans", lambda span: span.kind == kind)).cast("long")

    pattern_matches = F.filter("spans", lambda span: span.kind != INFERRED_KIND)
    return find_secrets(read_corpus_table(spark, corpus_dir, "documents")).select(
        "doc_id",
        *[count_spans(kind).alias(f"n_{kind}") for kind in PATTERNS],
        F.sha2(format_spans(pattern_matches), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def exact_dedup(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's retained copy, duplicate group size and text digest."""
    dedup_results = find_exact_duplicates(
        read_corpus_table(spark, corpus_dir, "documents")
    )
    return dedup_results.withColumn("text_sha256", F.lower(F.hex("digest"))).drop(
        "digest"
    )


def benchmark_decontamination(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage and locate the first match in each."""
    docs = read_corpus_table(spark, corpus_dir, "documents")
    return flag_contaminated(docs, read_corpus_table(spark, corpus_dir, "benchmark"))


def source_mixing(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return one row per document and epoch sampled by MIXTURE, with its leaf and word count."""
    return mix(read_corpus_table(spark, corpus_dir, "documents"), MIXTURE).select(
        "document.doc_id",
        "domain",
        "document.lang",
        "document.source",
        "epoch",
        word_count("document.text").alias("n_tokens"),
    )


def train_corpus_toxicity_model(spark: SparkSession, corpus_dir: str) -> ToxicityModel:
    """Train a toxicity model on the corpus labels, holding out one fifth of them."""
    labels = read_corpus_table(spark, corpus_dir, "labels").filter(~_is_held_out(5, 0))
    return train_toxicity_model(
        read_corpus_table(spark, corpus_dir, "documents"), labels
    )


def toxicity(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label, and toxic spans as start:end."""
    scored = score_toxicity(
        read_corpus_table(spark, corpus_dir, "documents"),
        train_corpus_toxicity_model(spark, corpus_dir),
    )
    spans = F.transform("spans", lambda span: F.concat_ws(":", span.start, span.end))
    return scored.select(
        "doc_id",
        _is_held_out(5, 0),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
        F.array_join(spans, ",").alias("spans"),
    )


def language_id(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on three quarters of the corpus."""
    docs = read_corpus_table(spark, corpus_dir, "documents")
    held_out = _is_held_out(4, 2)
    predictions = identify_languages(docs, train_language_model(docs.filter(~held_out)))
    return predictions.select("doc_id", held_out, "lang_pred", "score")


def html_extraction(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each page's main text and its length."""
    extracted = extract_main_text(read_corpus_table(spark, corpus_dir, "pages"))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars)


def build_chat_report(
    records: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format chat records, then parse the output back and summarize each conversation.

    The query fails if a record yields no turns, since the digests would hide the data loss.
    """
    formatted = F.col("formatted")
    error_message = F.format_string(
        "conversation %s: %s record(s) skipped as too large, not JSON or of no known layout",
        "conv_id",
        "skipped",
    )
    validated = F.when(F.col("skipped") == 0, formatted).otherwise(
        F.raise_error(error_message)
    )
    conversations = format_conversations(normalize_turns(records), template)
    parsed = conversations.withColumn("formatted", validated).select(
        "conv_id",
        template.read_turns(formatted).alias("turns"),
        template.read_masked(formatted, F.col("loss_spans")).alias("masked"),
        F.length(formatted).cast("long").alias("formatted_chars"),
    )
    newline = F.lit("\n")
    lines = F.transform(
        "turns", lambda turn: F.concat(turn.role, newline, turn.text, newline)
    )
    return parsed.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("masked").cast("long").alias("loss_chars"),
        F.sha2("masked", 256).alias("loss_sha256"),
        "formatted_chars",
    )
