"""Near-duplicate detection with SimHash, using Golay-code LSH keys to generate candidates.

Texts are read once. Fingerprints are deduplicated before the search, skewed buckets are tiled
across tasks, and each task returns a spanning forest of its matches instead of all pairs.
"""

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from basketry.llm.components import connected_components, union_pairs
from basketry.llm.documents import select_id_and_text, row_key
from basketry.llm.golay import MAX_DISTANCE, compute_lsh_keys
from basketry.llm.row_lists import select_kept_rows
from basketry.llm.texts import map_texts
from basketry.operators.joins import broadcast_if_small, look_up
from basketry.sources.scratch import materialize
from basketry.validation import require_choice, require_positive

SEED = 42
TILE_SIZE = 1024
_SAMPLING_DIVISOR = 32
_CHUNK_ROWS = 1 << 17


def _simhash(text: str, shingle_words: int) -> int:
    words = text.encode().lower().split()
    shifted = [
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    ]
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
    majority = bits.sum(axis=0, dtype=np.uint32) > len(hashes) // 2
    return int(np.packbits(majority, bitorder="little").view("<i8")[0])


def fingerprint(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute the 64-bit SimHash of a text's word shingles, as a signed long.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than
    `shingle_words` words forms a single shingle, and a text with no words has fingerprint zero.
    """
    require_positive(shingle_words=shingle_words)
    return map_texts(
        text, lambda texts: [_simhash(value, shingle_words) for value in texts], "long"
    )


def _explode_lsh_keys(fingerprints: DataFrame) -> DataFrame:
    def explode_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy()
            keys, row_indices = compute_lsh_keys(values)
            yield pa.record_batch({"key": keys, "fingerprint": values[row_indices]})

    return fingerprints.select("fingerprint").mapInArrow(
        explode_keys, "key long, fingerprint long"
    )


def _assign_buckets(fingerprints: DataFrame, tile_size: int) -> DataFrame:
    """Return (bucket, fingerprint) rows, co-locating fingerprints that share a key in small buckets.

    Skewed keys are salted into tiles of about `tile_size` fingerprints, with one bucket per pair
    of tiles. Key frequencies are estimated from a sample, which affects only load balancing.
    """
    sampled_keys = _explode_lsh_keys(
        fingerprints.filter(F.xxhash64("fingerprint") % _SAMPLING_DIVISOR == 0)
    )
    estimated_tiles = F.ceil(F.count("*") * _SAMPLING_DIVISOR / tile_size)
    skewed_keys = (
        sampled_keys.groupBy("key")
        .agg(estimated_tiles.alias("parts"))
        .filter("parts > 1")
    )
    num_tiles = F.coalesce("parts", F.lit(1))
    tiled = look_up(
        _explode_lsh_keys(fingerprints), broadcast_if_small(skewed_keys), "key", "left"
    ).select(
        "key",
        "fingerprint",
        F.pmod(F.xxhash64("key", "fingerprint"), num_tiles).alias("own"),
        F.explode(F.sequence(F.lit(0), num_tiles - 1)).alias("other"),
    )
    low_tile = F.least("own", "other")
    high_tile = F.greatest("own", "other")
    bucket = F.when(high_tile == 0, F.col("key")).otherwise(
        F.xxhash64("key", low_tile, high_tile)
    )
    return tiled.select(bucket.alias("bucket"), "fingerprint")


def _rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch rows sorted by bucket into 2 x N arrays without splitting any bucket."""
    pending, num_rows = [], 0
    for batch in batches:
        pending.append(np.stack([batch["bucket"], batch["fingerprint"]]))
        num_rows += len(batch)
        if num_rows >= _CHUNK_ROWS:
            chunk = np.hstack(pending)
            last_bucket_start = np.searchsorted(chunk[0], chunk[0, -1])
            yield chunk[:, :last_bucket_start]
            pending = [chunk[:, last_bucket_start:]]
            num_rows = 0
    if pending:
        yield np.hstack(pending)


def _find_spanning_edges(
    buckets: np.ndarray, values: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Verify candidate pairs per bucket, and link each fingerprint to its component's minimum."""
    same_as_next = np.flatnonzero(buckets[1:] == buckets[:-1])
    candidate_rows = np.union1d(same_as_next, same_as_next + 1)
    buckets = buckets[candidate_rows]
    values = values[candidate_rows]
    nodes, node_ids = np.unique(values, return_inverse=True)
    roots = np.arange(len(nodes))
    bits = values.view(np.uint64)
    bucket_end = np.searchsorted(buckets, buckets, side="right")
    rows, offset = np.arange(len(values)), 1
    while len(rows := rows[rows + offset < bucket_end[rows]]):
        matches = rows[
            np.bitwise_count(bits[rows] ^ bits[rows + offset]) <= max_distance
        ]
        union_pairs(roots, node_ids[matches], node_ids[matches + offset])
        offset += 1
    has_parent = roots != np.arange(len(nodes))
    return pa.record_batch({"a": nodes[roots[has_parent]], "b": nodes[has_parent]})


def cluster_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Cluster distinct `fingerprints` into (fingerprint, component) rows, omitting singletons."""
    require_choice("max_distance", max_distance, range(MAX_DISTANCE + 1))

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for buckets, values in _rebatch_by_bucket(batches):
            yield _find_spanning_edges(buckets, values, max_distance)

    bucketed = (
        _assign_buckets(fingerprints, tile_size)
        .repartition("bucket")
        .sortWithinPartitions("bucket")
    )
    edges = bucketed.mapInArrow(verify_candidates, "a long, b long").distinct()
    return connected_components(edges).withColumnRenamed("node", "fingerprint")


def _assign_groups(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Return each row's row_key, fingerprint and `first`, the key of its group's representative."""
    fingerprint_col = fingerprint("text", shingle_words).alias("fingerprint")
    rows = materialize(select_id_and_text(docs).select(row_key(), fingerprint_col))
    nulls_last = F.struct(F.isnull("row_key.doc_id").alias("unnamed"), "row_key")
    distinct_fingerprints = materialize(
        rows.groupBy("fingerprint").agg(F.min(nulls_last).alias("first"))
    )
    components = cluster_fingerprints(distinct_fingerprints, max_distance)
    members = materialize(
        distinct_fingerprints.join(components, "fingerprint", "left").withColumn(
            "component", F.coalesce("component", "fingerprint")
        )
    )
    representatives = members.groupBy("component").agg(
        F.min("first")["row_key"].alias("first")
    )
    return look_up(
        rows,
        look_up(members.drop("first"), representatives, "component"),
        "fingerprint",
    )


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return doc_id, fingerprint (a signed long) and component_id for each row of `docs`.

    Fingerprints match if their Hamming distance is at most `max_distance`, with no false negatives.
    `component_id` is the smallest doc_id in the connected component. Null, empty and blank texts
    have fingerprint zero and match like any other. Duplicate rows each produce an output row. Rows
    with a null doc_id are matched too, but `component_id` is null only if all ids in the group are.
    """
    return _assign_groups(docs, shingle_words, max_distance).select(
        "row_key.doc_id", "fingerprint", F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each `find_near_duplicates` group.

    The row with the smallest doc_id is kept, nulls last; ties are broken by a hash of the row's
    content. See `row_lists` for how the texts are filtered.
    """
    grouped = _assign_groups(docs, shingle_words, max_distance)
    return select_kept_rows(
        docs, grouped.withColumn("kept", F.col("row_key") == F.col("first"))
    )
