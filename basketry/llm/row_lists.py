"""Semi and anti joins against a materialized key table that avoid shuffling unmatched texts.

A small key table is broadcast. A larger one is loaded into a size-bounded Bloom filter, and only
rows that pass the filter are shuffled for the exact join. A table too large for the filter is
joined to all rows. All three strategies return the same result.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.llm.bloom import MAX_BYTES, build_bloom_filters
from basketry.llm.documents import row_key, unnest_document, nest_document
from basketry.operators.joins import look_up, max_broadcast_rows
from basketry.operators.ordering import top_k
from basketry.sources.scratch import materialize

# Keys are hash-partitioned across the slices of one plane, so every bit of the filter is used.
_SLICES = 8
# With fewer bits per key, the false positive rate would be about 50%.
_MIN_BITS_PER_KEY = 2


def _bloom_predicate(keys: DataFrame, size: int, max_bytes: int) -> Column:
    key_hash = F.xxhash64(*keys.columns)
    members = keys.select(
        key_hash.alias("hash"), F.pmod(key_hash, _SLICES).cast("int").alias("set")
    )
    filters = build_bloom_filters(members, _SLICES, size // _SLICES + 1, max_bytes)

    @F.arrow_udf("boolean")
    def might_contain(column: pa.Array) -> pa.Array:
        hashes = column.to_numpy().view(np.uint64)
        return pa.array(next(filters.masks(hashes)) >> hashes % _SLICES & 1 == 1)

    return might_contain(key_hash)


def _build_prefilter(keys: DataFrame, max_bytes: int) -> tuple[Column, DataFrame]:
    """Return a predicate selecting the rows that must be joined, and the table to join them to."""
    size = keys.count()
    if size <= max_broadcast_rows(keys.sparkSession):
        return F.lit(True), F.broadcast(keys)
    if size * _MIN_BITS_PER_KEY <= 8 * max_bytes:
        return _bloom_predicate(keys, size, max_bytes), keys
    return F.lit(True), keys


def semi_join(
    rows: DataFrame, keys: DataFrame, max_bytes: int = MAX_BYTES
) -> DataFrame:
    """Return the `rows` that match the materialized table `keys` on all of its columns."""
    might_match, lookup_df = _build_prefilter(keys, max_bytes)
    return look_up(rows.filter(might_match), lookup_df, keys.columns, "left_semi")


def anti_join(
    rows: DataFrame, keys: DataFrame, max_bytes: int = MAX_BYTES
) -> DataFrame:
    """Return the `rows` with no match in `keys`. With a Bloom filter, `rows` is scanned twice."""
    might_match, lookup_df = _build_prefilter(keys, max_bytes)
    unmatched_df = look_up(
        rows.filter(might_match), lookup_df, keys.columns, "left_anti"
    )
    return rows.filter(~might_match).union(unmatched_df)


def select_kept_rows(docs: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Return one row of `docs` for each key marked as kept by any row of `keep_flags`.

    `keep_flags` holds (row_key, kept) for every row of `docs`. Rows with the same key are
    deduplicated using a hash of their other columns as the tiebreaker.
    """
    aggregates = F.bool_or("kept").alias("kept"), F.count("*").alias("copies")
    dropped_or_duplicated = materialize(
        keep_flags.groupBy("row_key").agg(*aggregates).filter("NOT kept OR copies > 1")
    )
    tiebreaker = F.xxhash64(F.col("document").dropFields("text").cast("string"))
    rows = nest_document(docs, row_key())
    retained_df = anti_join(rows, dropped_or_duplicated.select("row_key"))
    duplicate_keys = dropped_or_duplicated.filter("kept").select("row_key")
    if not duplicate_keys.isEmpty():
        retained_df = retained_df.union(
            top_k(semi_join(rows, duplicate_keys), ["row_key"], [tiebreaker], 1)
        )
    return unnest_document(retained_df)
