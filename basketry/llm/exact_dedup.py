"""Exact deduplication by merging sorted runs of digests up binomial trees.

Every partition sorts its digests into runs. In each round, groups of nodes exchange and merge
runs, keeping one entry per text with its smallest id and its copy count. Each digest range has
its own tree with a different root, so a node's range narrows as fast as its number of sources
grows and its load stays constant. A text takes only one entry per run, regardless of how often
it occurs.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.llm.documents import select_id_and_text, row_key
from basketry.llm.row_lists import select_kept_rows, semi_join
from basketry.operators.joins import look_up, max_group_rows, repartition_by
from basketry.sources.scratch import materialize

DEDUP_KEYS = ["digest", "length", "witness"]
# Big-endian, so that entries sort as raw bytes: by dedup key, then by doc_id with nulls last.
_ENTRY_DTYPE = np.dtype(
    [
        ("digest", ">u4", 8),
        ("length", ">i4"),
        ("witness", ">i8"),
        ("unnamed", "?"),
        ("doc_id", ">i8"),
        ("row", ">i8"),
        ("copies", ">i8"),
    ]
)
_SIGN_BIT = np.int64(-(1 << 63))
_RUN_ARROW_SCHEMA = pa.schema({"node": pa.int64(), "run": pa.binary()})
_RUN_SCHEMA = "node long, run binary"
_GROUP_SCHEMA = (
    "digest binary, length int, witness long, keep_id long, keep_row long, copies long"
)


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse each run of ASCII whitespace into a single space."""
    return F.regexp_replace(text, r"[ \t-\r]{2,}|[\t-\r]", " ")


def _dedup_key_columns(text_col: str) -> list[Column]:
    return [
        F.unhex(F.sha2(text_col, 256)).alias("digest"),
        F.octet_length(text_col).alias("length"),
        F.xxhash64(text_col).alias("witness"),
    ]


def _entries(batch: pa.RecordBatch) -> bytes:
    entries = np.ones(len(batch), _ENTRY_DTYPE)
    entries["digest"] = np.frombuffer(b"".join(batch["digest"].to_pylist()), (">u4", 8))
    entries["unnamed"] = batch["doc_id"].is_null()
    entries["doc_id"] = batch["doc_id"].fill_null(0).to_numpy() ^ _SIGN_BIT
    for field in ("length", "witness", "row"):
        entries[field] = batch[field]
    return entries.tobytes()


def _merge_sorted_runs(runs: list[bytes]) -> np.ndarray:
    """Merge runs into one sorted run, keeping each text's first entry and summing its copies.

    The stable sort detects the presorted runs and merges them. Entries with equal digests are
    combined only if their lengths and their independent secondary hashes (`witness`) also match.
    """
    raw_entries = np.frombuffer(b"".join(runs), f"S{_ENTRY_DTYPE.itemsize}")
    entries = np.sort(raw_entries, kind="stable").view(_ENTRY_DTYPE)
    keys = entries[DEDUP_KEYS]
    group_starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    merged = entries[group_starts]
    merged["copies"] = np.add.reduceat(entries["copies"], group_starts)
    return merged


def _partition_run(run: np.ndarray, node: int, nodes: int, stride: int) -> pa.Table:
    """Partition a run by digest range among the peers whose ids differ by multiples of `stride`."""
    roots = (run["digest"][:, 0].astype(np.int64) * nodes) >> 32
    peers, offsets = np.unique(
        roots - roots % stride + node % stride, return_index=True
    )
    partitions = [
        run[start:stop].tobytes() for start, stop in pairwise([*offsets, len(run)])
    ]
    return pa.table([peers, partitions], schema=_RUN_ARROW_SCHEMA)


def _build_initial_runs(
    nodes: int, stride: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    first_node = np.random.default_rng(TaskContext.get().partitionId()).integers(nodes)
    for node, batch in enumerate(filter(len, batches), start=first_node):
        yield from _partition_run(
            _merge_sorted_runs([_entries(batch)]), node, nodes, stride
        ).to_batches()


def _merge_round(runs: DataFrame, nodes: int, stride: int) -> DataFrame:
    def merge(received: pa.Table) -> pa.Table:
        node = received["node"][0].as_py()
        return _partition_run(
            _merge_sorted_runs(received["run"].to_pylist()), node, nodes, stride
        )

    return repartition_by(runs, "node").groupBy("node").applyInArrow(merge, _RUN_SCHEMA)


def _extract_duplicate_groups(received: pa.Table) -> pa.Table:
    run = _merge_sorted_runs(received["run"].to_pylist())
    run = run[run["copies"] > 1]
    return pa.table(
        {
            "digest": pa.array(
                [digest.tobytes() for digest in run["digest"]], pa.binary()
            ),
            "length": run["length"].astype(np.int32),
            "witness": run["witness"].astype(np.int64),
            "keep_id": pa.array(run["doc_id"] ^ _SIGN_BIT, mask=run["unnamed"].copy()),
            "keep_row": run["row"].astype(np.int64),
            "copies": run["copies"].astype(np.int64),
        }
    )


def _tree_merge(digests: DataFrame, fan_in: int) -> DataFrame:
    """Return one row for each text that occurs more than once."""
    spark = digests.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    min_nodes = max(digests.count() / max_group_rows(spark), shuffle_partitions, 2)
    n_rounds = math.ceil(math.log(min_nodes, fan_in))
    radix = math.ceil(min_nodes ** (1 / n_rounds))
    nodes = radix**n_rounds
    first_stride, *remaining_strides = [
        radix**level for level in reversed(range(n_rounds))
    ]
    runs = digests.mapInArrow(
        partial(_build_initial_runs, nodes, first_stride), _RUN_SCHEMA
    )
    for stride in remaining_strides:
        runs = _merge_round(runs, nodes, stride)
    return (
        repartition_by(runs, "node")
        .groupBy("node")
        .applyInArrow(_extract_duplicate_groups, _GROUP_SCHEMA)
    )


def _check_hash_collisions(texts: DataFrame, flagged: DataFrame) -> None:
    """Raise if a group's texts are not byte-identical; a task shuffles each distinct text once."""
    duplicate_ids = (
        flagged.filter("group_size > 1")
        .select(F.struct("doc_id").alias("id"))
        .distinct()
    )
    duplicates = semi_join(
        texts.withColumn("id", F.struct("doc_id")), materialize(duplicate_ids)
    )
    distinct_texts = duplicates.select(
        normalize_whitespace("text").alias("text")
    ).distinct()
    if (
        distinct_texts.groupBy(*_dedup_key_columns("text"))
        .count()
        .filter("count > 1")
        .count()
    ):
        raise ValueError("different texts share a digest, a length and a witness hash")


def _flag_duplicates(
    docs: DataFrame, fan_in: int, compare_texts: bool, **extra_cols: Column
) -> DataFrame:
    """Return the `find_exact_duplicates` columns plus `extra_cols`, computed from id and text."""
    if fan_in < 2:
        raise ValueError(f"fan_in must be at least 2, not {fan_in}")
    texts = select_id_and_text(docs)
    digests = materialize(
        texts.withColumns({**extra_cols, "text": normalize_whitespace("text")}).select(
            "doc_id",
            F.monotonically_increasing_id().alias("row"),
            *_dedup_key_columns("text"),
            *extra_cols,
        )
    )
    flagged = look_up(digests, _tree_merge(digests, fan_in), DEDUP_KEYS, "left").select(
        "doc_id",
        F.coalesce("keep_id", "doc_id").alias("keep_id"),
        F.coalesce("copies", F.lit(1)).alias("group_size"),
        (F.coalesce("keep_row", "row") == F.col("row")).alias("kept"),
        "digest",
        *extra_cols,
    )
    if compare_texts:
        flagged = materialize(flagged)
        _check_hash_collisions(texts, flagged)
    return flagged


def find_exact_duplicates(
    docs: DataFrame, fan_in: int = 16, compare_texts: bool = True
) -> DataFrame:
    """Return doc_id, keep_id, group_size, kept and the binary SHA-256 `digest` per row of `docs`.

    Texts are compared after whitespace normalization, and null is treated as empty. Exactly one
    row per group is `kept`: the one with the smallest doc_id, nulls last, with ties broken
    arbitrarily. Up to `fan_in` nodes exchange runs in a round; 2 gives the classic binomial
    tree.

    `compare_texts` adds a final byte-for-byte comparison of the duplicates, which raises ValueError
    rather than let a hash collision drop a document. Without it, no text is ever shuffled.
    """
    return _flag_duplicates(docs, fan_in, compare_texts)


def drop_exact_duplicates(
    docs: DataFrame, fan_in: int = 16, compare_texts: bool = True
) -> DataFrame:
    """Keep exactly one row per `find_exact_duplicates` group, with all its columns unchanged.

    See `row_lists` for how the rows are filtered.
    """
    return select_kept_rows(
        docs, _flag_duplicates(docs, fan_in, compare_texts, row_key=row_key())
    )
