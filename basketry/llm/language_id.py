"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language's typical n-grams are stored in one slice of the filters, so a single lookup returns
a bit mask of all languages that contain an n-gram. A text's hits are counted per language and
corrected for that slice's false positive rate, and the highest-scoring language is predicted.
"""

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.llm.bloom import MAX_BYTES, BitSlicedBloomFilter, build_bloom_filters
from basketry.llm.documents import select_id_and_text
from basketry.llm.texts import HASH_BASE, encode_characters, map_texts, iter_text_slices
from basketry.sources.scratch import materialize
from basketry.validation import require_columns

UNDETERMINED = "und"
NGRAM_ORDERS = (2, 4)
MAX_LANGUAGES = 1024
_TEXT_BATCH_SIZE = 1024
_MAX_PENDING_COUNTS = 1 << 20
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)


def _letter_code(character: str) -> int:
    return (
        ord(character.lower()[0]) if unicodedata.category(character)[0] in "LM" else 0
    )


def _hash_ngrams(texts: Sequence[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the n-gram hashes of all words and the n-gram count per text, for each n-gram order.

    Words are lowercased runs of letters, padded with a space on each side.
    """
    codes, text_offsets = encode_characters(texts, _letter_code)
    is_letter = codes != 0
    hashes = codes + HASH_BASE
    for order in range(2, max(NGRAM_ORDERS) + 1):
        hashes = hashes[:-1] * HASH_BASE + codes[order - 1 :]
        if order in NGRAM_ORDERS:
            inner_masks = [
                is_letter[offset : offset + len(hashes)]
                for offset in range(1, order - 1)
            ]
            starts = np.flatnonzero(
                np.logical_and.reduce(inner_masks)
                if inner_masks
                else is_letter[1:] | is_letter[:-1]
            )
            yield hashes.take(starts), np.diff(
                np.searchsorted(starts, text_offsets - 1)
            )


def _sum_counts(counts: list[pa.Table]) -> pa.Table:
    grouped = pa.concat_tables(counts).group_by(["language", "hash"], use_threads=False)
    return grouped.aggregate([("n", "sum")]).rename_columns({"n_sum": "n"})


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial counts by language and n-gram, pre-aggregated per task in bounded memory."""
    pending = []
    for batch in batches:
        for language in pc.unique(batch["language"]):
            language_texts = batch["text"].filter(pc.equal(batch["language"], language))
            for _, texts in iter_text_slices(language_texts):
                hashes, counts = np.unique_counts(
                    np.hstack([hashes for hashes, _ in _hash_ngrams(texts)])
                )
                language_ids = pa.repeat(language, len(counts))
                pending.append(
                    pa.table(
                        {
                            "language": language_ids,
                            "hash": hashes.view(np.int64),
                            "n": counts,
                        }
                    )
                )
                if sum(map(len, pending)) > _MAX_PENDING_COUNTS:
                    yield from _sum_counts(pending).to_batches()
                    pending = []
    if pending:
        yield from _sum_counts(pending).to_batches()


@dataclass(frozen=True)
class LanguageModel:
    """Languages in descending frequency order, with one Bloom filter slice each in that order."""

    languages: tuple[str, ...]
    filters: BitSlicedBloomFilter

    def shares(self, texts: Sequence[str]) -> np.ndarray:
        """Estimate the n-gram hit rate per text and language, corrected for false positives."""
        hits, total_ngrams = 0, 0
        for hashes, ngram_counts in _hash_ngrams(texts):
            row_offsets = np.repeat(np.arange(len(texts)) * 256, ngram_counts)
            histograms = [
                np.bincount(row_offsets + masks, minlength=256 * len(texts)).reshape(
                    -1, 256
                )
                for masks in self.filters.masks(hashes)
            ]
            hits += np.hstack([histogram @ _BYTE_TO_BITS for histogram in histograms])
            total_ngrams += ngram_counts
        fp_rates = self.filters.false_positive_rates
        hit_rates = (
            hits[:, : len(self.languages)] / np.maximum(total_ngrams, 1)[:, None]
        )
        return (hit_rates - fp_rates) / np.maximum(1 - fp_rates, 1e-9)

    def identify(self, texts: Sequence[str]) -> list[tuple[str, float]]:
        """Return each text's predicted language and its n-gram hit rate for that language."""
        predictions = [(UNDETERMINED, 0.0)] * len(texts)
        valid_indices = [
            i for i, text in enumerate(texts) if any(map(str.isalpha, text))
        ]
        for start in range(
            0, len(valid_indices) if self.languages else 0, _TEXT_BATCH_SIZE
        ):
            batch_indices = valid_indices[start : start + _TEXT_BATCH_SIZE]
            for i, scores in zip(
                batch_indices, self.shares([texts[i] for i in batch_indices]).clip(0, 1)
            ):
                predictions[i] = self.languages[scores.argmax()], float(scores.max())
        return predictions

    def verdict(self, text: Column | str) -> Column:
        """Return the prediction for a text column as a (lang_pred, score) struct."""
        return map_texts(text, self.identify, "lang_pred string, score double")


def train_language_model(
    docs: DataFrame, min_ratio: float = 0.2, max_bytes: int = MAX_BYTES
) -> LanguageModel:
    """Train a language model on the rows of `docs` with non-null text and lang.

    In a large corpus, quotations and boilerplate make every n-gram appear in every language. An
    n-gram is therefore assigned to a language only if its relative frequency there is at least
    `min_ratio` times its maximum across languages. The filters use at most `max_bytes`, regardless
    of corpus size.
    """
    require_columns(docs, ["text", "lang"], "documents")
    labelled = docs.select("text", F.col("lang").cast("string")).dropna(subset="lang")
    doc_counts = labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang")
    languages = [row.lang for row in doc_counts.limit(MAX_LANGUAGES + 1).collect()]
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"the documents have more than {MAX_LANGUAGES} languages")
    language_index = (
        F.array_position(F.lit(languages).cast("array<string>"), F.col("lang")) - 1
    )
    training_df = labelled.dropna().select(
        "text", language_index.cast("int").alias("language")
    )
    ngram_counts = materialize(
        training_df.mapInArrow(_count_ngrams, "language int, hash long, n long")
        .groupBy("language", "hash")
        .agg(F.sum("n").alias("n"))
    )
    totals = sorted(
        ngram_counts.groupBy("language").agg(F.sum("n"), F.count("*")).collect()
    )
    trained_ids = [row[0] for row in totals]
    slice_index = (
        F.array_position(F.lit(trained_ids).cast("array<int>"), F.col("language")) - 1
    ).cast("int")
    frequency = (
        F.col("n") / F.lit([row[1] for row in totals]).cast("array<long>")[slice_index]
    )
    frequencies = F.collect_list(
        F.struct(slice_index.alias("set"), frequency.alias("frequency"))
    ).alias("uses")
    members = (
        ngram_counts.groupBy("hash")
        .agg(frequencies, F.max(frequency).alias("highest"))
        .select("hash", "highest", F.inline("uses"))
        .filter(F.col("frequency") >= min_ratio * F.col("highest"))
    )
    max_distinct_ngrams = max((row[2] for row in totals), default=0)
    filters = build_bloom_filters(
        members, len(trained_ids), max_distinct_ngrams, max_bytes
    )
    return LanguageModel(
        tuple(languages[language_id] for language_id in trained_ids), filters
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return doc_id, lang_pred and a score from 0 to 1 for each row of `docs`.

    Predictions depend only on the text, so duplicate rows and null ids need no special handling.
    Null texts and texts without letters get "und" with score 0, as do all texts if the model has
    no languages. Ties go to the language with more training documents.
    """
    predictions = select_id_and_text(docs).select(
        "doc_id", model.verdict("text").alias("verdict")
    )
    return predictions.select("doc_id", "verdict.*")
