"""Detect benchmark passages in training documents with spaced seeds, allowing word substitutions.

A seed is the hash of the words selected by a fixed mask, whose gaps act as wildcards. Benchmark
and document seeds are joined, and each hit is then verified by comparing the surrounding words.
A size-bounded Bloom filter drops seeds that cannot match before the join.
"""

import warnings
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.functions.arrays import matrix_to_lists
from basketry.llm.bloom import BitSlicedBloomFilter, build_bloom_filters
from basketry.llm.documents import (
    select_id_and_text,
    null_to_empty,
    row_key,
    unnest_document,
    nest_document,
)
from basketry.llm.row_lists import anti_join
from basketry.llm.texts import HASH_BASE, TokenizedTexts, map_texts, iter_text_slices
from basketry.operators.joins import broadcast_stored_if_small, look_up
from basketry.sources.scratch import materialize
from basketry.validation import require_columns


@dataclass(frozen=True)
class OverlapRule:
    """Defines a leak: `window` consecutive words of an item, with up to `substitutions` replaced.

    A shorter item is compared over its full length, with the substitution limit scaled
    proportionally and rounded down. An item under `min_words` is indistinguishable from ordinary
    text, so it is reported rather than searched for; see `unsearchable_items`. The masks are
    validated to rule out false negatives: for any substituted positions, some mask must fit in the
    window with only gaps (0) on those positions. Shorter items allow fewer mask placements, so
    they also use `short_masks`.
    """

    window: int = 13
    substitutions: int = 2
    min_words: int = 8
    masks: tuple[str, ...] = ("1101111", "110100111")
    short_masks: tuple[str, ...] = ("111111", "1111011", "111010101")

    def __post_init__(self):
        if not min(map(len, self.masks)) <= self.min_words <= self.window:
            raise ValueError("need shortest mask <= min_words <= window")
        for size in range(self.window, self.min_words - 1, -1):
            placements = [
                {shift + offset for offset in _mask_offsets(mask)}
                for mask in self.masks_for(size)
                for shift in range(size - len(mask) + 1)
            ]
            for replaced in combinations(
                range(size), self.substitutions * size // self.window
            ):
                if not any(placement.isdisjoint(replaced) for placement in placements):
                    raise ValueError(
                        f"the masks miss substitutions at {replaced} of {size} words"
                    )

    def masks_for(self, n_words: int) -> tuple[str, ...]:
        """Return the masks needed to find all leaks of items with at least `n_words` words."""
        return self.masks + self.short_masks if n_words < self.window else self.masks

    @property
    def reach(self) -> int:
        """The maximum number of words before a seed that its window or short item can start."""
        short_item_reach = (
            self.window - 1 - min(map(len, self.masks + self.short_masks))
        )
        return max(self.window - min(map(len, self.masks)), short_item_reach)


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, bit in enumerate(mask) if bit == "1"]


def _extract_seeds(
    texts: DataFrame,
    rule: OverlapRule,
    masks: tuple[str, ...],
    bloom: BitSlicedBloomFilter | None = None,
) -> DataFrame:
    """Extract seeds from `texts` (owner, text), with their word position and the text's `n_words`.

    `context` holds the hashes of all words that share a window with the seed, zero-padded beyond
    the bounds of the text.
    """
    context_offsets = np.arange(-rule.reach, rule.window)

    def compute_seeds(
        mask: str, words: TokenizedTexts, hashes: np.ndarray, ids: pa.Array
    ) -> dict:
        n_seeds = max(len(words) - len(mask) + 1, 0)
        seeds = np.full(n_seeds, int(mask, 2), np.uint64)
        for offset in _mask_offsets(mask):
            seeds = seeds * HASH_BASE + hashes[offset : offset + n_seeds]
        same_text = words.owners[:n_seeds] == words.owners[len(mask) - 1 :]
        indices = np.flatnonzero(
            same_text & (next(bloom.masks(seeds)) > 0) if bloom else same_text
        )
        start = words.bounds[words.owners[indices]]
        stop = words.bounds[words.owners[indices] + 1]
        context_indices = indices[:, None] + context_offsets
        in_bounds = (context_indices >= start[:, None]) & (
            context_indices < stop[:, None]
        )
        return {
            "owner": ids.take(words.owners[indices]),
            "seed": seeds[indices].view(np.int64),
            "position": indices - start,
            "n_words": stop - start,
            "short_mask": np.full(len(indices), mask not in rule.masks),
            "context": matrix_to_lists(
                (hashes.take(context_indices, mode="clip") * in_bounds).view(np.int64)
            ),
        }

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, text_slice in iter_text_slices(batch["text"]):
                words = TokenizedTexts([text.casefold() for text in text_slice])
                hashes = words.hashes()
                ids = batch["owner"][start:]
                for mask in masks:
                    yield pa.record_batch(compute_seeds(mask, words, hashes, ids))

    owner_type = texts.schema["owner"].dataType.simpleString()
    seed_schema = "seed long, position long, n_words long, short_mask boolean, context array<long>"
    return texts.mapInArrow(extract, f"owner {owner_type}, {seed_schema}")


def _verify_hits(hits: DataFrame, rule: OverlapRule) -> DataFrame:
    """Add a `leak` column: the first window around each hit that satisfies the rule, or null."""

    def mismatch_cost(doc_hash: Column, item_hash: Column) -> Column:
        is_padding = (doc_hash == 0) | (item_hash == 0)
        return F.when(is_padding, rule.window).otherwise(
            (doc_hash != item_hash).cast("int")
        )

    def build_leak(first_word: Column, distance: Column) -> Column:
        return F.struct(
            first_word.alias("first_word"), distance.alias("substitutions"), "item_id"
        )

    def score_window(shift: Column, size: Column | int) -> Column:
        costs = F.slice("costs", shift + 1, size)
        distance = F.aggregate(costs, F.lit(0), lambda acc, x: acc + x)
        return build_leak(F.col("position") + shift - rule.reach, distance)

    shifts = F.sequence(F.lit(0), F.lit(rule.reach))
    windows = F.transform(shifts, lambda shift: score_window(shift, rule.window))
    window_matches = F.filter(
        windows, lambda window: window.substitutions <= rule.substitutions
    )
    item_length = F.col("short.n_words").cast("int")
    item = score_window(rule.reach - F.col("short.position").cast("int"), item_length)
    item_match = F.when(
        item.substitutions * rule.window <= rule.substitutions * item_length, item
    )
    scored_hits = hits.withColumn(
        "costs", F.zip_with("context", "item_context", mismatch_cost)
    )
    return scored_hits.withColumn(
        "leak", F.coalesce(F.get(window_matches, 0), item_match)
    )


def _count_item_words(benchmark: DataFrame) -> DataFrame:
    def count_words(texts: list[str]) -> list[int]:
        return np.diff(
            TokenizedTexts([text.casefold() for text in texts]).bounds
        ).tolist()

    require_columns(benchmark, ["item_id", "text"], "benchmark")
    return benchmark.select(
        "item_id", map_texts("text", count_words, "long").alias("n_words")
    )


def unsearchable_items(
    benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return (item_id, n_words) for each item that has words, but too few to search for."""
    return _count_item_words(benchmark).filter(
        F.col("n_words").between(1, rule.min_words - 1)
    )


def _get_min_leak_length(benchmark: DataFrame, rule: OverlapRule) -> int:
    """Return the minimum leak length in words, and warn about items too short to search for."""
    by_length = _count_item_words(benchmark).groupBy(
        F.least("n_words", F.lit(rule.window))
    )
    counts = dict(by_length.count().collect())
    if n_too_short := sum(counts.get(size, 0) for size in range(1, rule.min_words)):
        warnings.warn(
            f"{n_too_short} benchmark item(s) of under {rule.min_words} words are not searched for; "
            "unsearchable_items lists them",
            stacklevel=4,
        )
    return min((size for size in counts if size >= rule.min_words), default=rule.window)


def _find_first_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule
) -> DataFrame:
    """Return (row_key, first_word, substitutions, item_id) for each contaminated text."""
    masks = rule.masks_for(_get_min_leak_length(benchmark, rule))
    items = benchmark.select(
        F.col("item_id").alias("owner"), null_to_empty("text").alias("text")
    )
    short_item = F.when(F.col("n_words") < rule.window, F.struct("position", "n_words"))
    # Deduplicate phrases shared by many items so each is joined once, under the smallest item id.
    item_seeds = materialize(
        _extract_seeds(items, rule, masks)
        .filter(F.col("n_words") >= rule.min_words)
        .filter(short_item.isNotNull() | ~F.col("short_mask"))
        .groupBy(
            "seed", F.col("context").alias("item_context"), short_item.alias("short")
        )
        .agg(F.min("owner").alias("item_id"))
    )
    seed_hashes = item_seeds.select(F.col("seed").alias("hash"), F.lit(0).alias("set"))
    bloom = build_bloom_filters(seed_hashes, 1, item_seeds.count())
    texts = select_id_and_text(docs).select(row_key().alias("owner"), "text")
    hits = look_up(
        _extract_seeds(texts, rule, masks, bloom),
        broadcast_stored_if_small(item_seeds),
        "seed",
    )
    hits_by_text = _verify_hits(hits, rule).groupBy(F.col("owner").alias("row_key"))
    first_leaks = hits_by_text.agg(F.min("leak").alias("leak")).filter(
        "leak IS NOT NULL"
    )
    return materialize(first_leaks.select("row_key", "leak.*"))


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return doc_id, contaminated and the first leak (nulls if none) for each row of `docs`.

    A leak is described by `item_id`, `first_word` (its zero-based word index in the document) and
    `substitutions`; ties are broken by the smallest item id. Case, punctuation and whitespace are
    ignored. Null and empty texts are never contaminated, and null items match nothing. Rows with
    duplicate or null ids are each evaluated on their own text.
    """
    leaks = broadcast_stored_if_small(_find_first_leaks(docs, benchmark, rule))
    return look_up(docs.select(row_key()), leaks, "row_key", "left").select(
        "row_key.doc_id",
        F.isnotnull("first_word").alias("contaminated"),
        "item_id",
        "first_word",
        "substitutions",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop the rows that `flag_contaminated` marks as contaminated, preserving all columns."""
    leaks = _find_first_leaks(docs, benchmark, rule).select("row_key")
    return unnest_document(anti_join(nest_document(docs, row_key()), leaks))
