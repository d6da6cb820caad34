"""Split training data into shards of bounded size and aggregate the per-shard results."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from basketry.functions.arrays import pickle_column, unpickle_column
from basketry.operators.joins import join_summary, max_group_rows
from basketry.sources.scratch import checkpoint, materialize

MAX_MODELS = 256
_MIN_SHARDS = 8
_SUM_FAN_IN = 64
# Training aggregates its blocks hundreds of times, so cap the partial sums collected per call.
_MAX_DRIVER_PARTS = 2


@dataclass(frozen=True)
class ShardedDataset:
    """Training `rows` with `model` and `shard` ids; model m has `counts[m]` consecutive shards.

    `models` maps each distinct value of `keys` to a model, and `size` is the total row count.
    `split` is true if any entity was large enough to be salted across several shards, and the
    `_split` column flags the rows of those entities.
    """

    rows: DataFrame
    keys: list[str]
    models: DataFrame
    counts: list[int]
    size: int
    split: bool

    @property
    def total(self) -> int:
        return sum(self.counts)

    def group(self, df: DataFrame) -> GroupedData:
        """Group by `shard`, with one partition per shard."""
        return df.repartitionById(max(self.total, 1), "shard").groupBy("shard")

    def to_blocks(self, build_fn: Callable[[pa.Table], dict]) -> DataFrame:
        """Convert each shard to one checkpointed `block` of arrays for reuse in later steps."""

        def build_block(shard_table: pa.Table) -> pa.Table:
            return _make_shard_row(shard_table, "block", build_fn(shard_table))

        blocks = self.group(self.rows).applyInArrow(
            build_block, "model int, shard int, block binary"
        )
        return checkpoint(blocks)

    def with_keys(self, df: DataFrame) -> DataFrame:
        """Replace the `model` id with its key columns."""
        return (df.join(self.models, "model") if self.keys else df).drop("model")


def _make_shard_row(group: pa.Table, col_name: str, value: object) -> pa.Table:
    return (
        group.select(["model", "shard"])
        .slice(0, 1)
        .append_column(col_name, pickle_column([value]))
    )


def assign_shard(shard_counts: Sequence[int], shard_key: Column) -> Column:
    """Map the integer `shard_key` to one of the shards of the row's model."""
    offsets = F.lit([0, *accumulate(shard_counts)])
    counts = F.lit([*shard_counts, 1])
    model = F.col("model")
    return (
        (offsets[model] + F.pmod(shard_key, counts[model])).cast("int").alias("shard")
    )


def _collect_model_sizes(entity_sizes: DataFrame, keys: Sequence[str]) -> pa.Table:
    """Collect each model's keys, total row count (`size`) and maximum entity size (`largest`)."""
    aggs = F.sum("_rows").alias("size"), F.max("_rows").alias("largest")
    models = entity_sizes.groupBy(*keys).agg(*aggs).filter("size > 0")
    model_stats = models.orderBy(*keys, "size").limit(MAX_MODELS + 1).toArrow()
    if len(model_stats) > MAX_MODELS:
        raise ValueError(f"{keys} would need more than {MAX_MODELS} models")
    return model_stats.append_column(
        "model", pa.array(range(len(model_stats)), pa.int32())
    )


def make_shards(
    df: DataFrame,
    keys: Sequence[str],
    entity_keys: Sequence[str],
    shard_rows: int,
    salt: bool = True,
    min_rows: int = 4000,
    is_materialized: bool = False,
) -> ShardedDataset:
    """Hash-partition each model's rows by `entity_keys` into shards of about `shard_rows` rows.

    Small datasets get smaller shards, down to `min_rows`, to improve parallelism. Sharding depends
    only on the data, so training results are the same on any cluster. With `salt`, an entity that
    would skew a shard is spread across several; otherwise the caller must bound entity sizes.
    `df` is read several times, so it is materialized first unless `is_materialized` is set.
    """
    spark, keys = df.sparkSession, list(keys)
    df = df if is_materialized else materialize(df)
    entity_sizes = df.groupBy(*keys, *entity_keys).agg(F.count("*").alias("_rows"))
    model_stats = _collect_model_sizes(entity_sizes, keys)
    sizes = model_stats["size"].to_pylist()
    adaptive_shard_rows = max(sum(sizes) // _MIN_SHARDS, min_rows)
    shard_counts = [
        max(ceil(size / shard_rows), round(size / adaptive_shard_rows))
        for size in sizes
    ]
    models = F.broadcast(spark.createDataFrame(model_stats.select([*keys, "model"])))
    assigned = df.join(models, keys) if keys else df.withColumn("model", F.lit(0))

    shard_key = F.hash(*entity_keys).cast("bigint")
    is_salted = F.lit(False)
    skew_threshold = min(
        min(shard_rows, adaptive_shard_rows) // 4, max_group_rows(spark)
    )
    needs_salting = (
        salt and max(model_stats["largest"].to_pylist(), default=0) > skew_threshold
    )
    if needs_salting:
        assigned = join_summary(
            assigned,
            entity_sizes.filter(F.col("_rows") > skew_threshold),
            [*keys, *entity_keys],
        )
        num_salts = F.ceil(F.col("_rows") / skew_threshold)
        shard_key += F.zeroifnull(F.pmod(F.hash(*df.columns), num_salts))
        is_salted = F.isnotnull("_rows")
    assigned = assigned.select(
        *df.columns,
        "model",
        assign_shard(shard_counts, shard_key),
        is_salted.alias("_split"),
    )
    return ShardedDataset(
        assigned, keys, models, shard_counts, sum(sizes), needs_salting
    )


def _sum_arrays(parts: pa.Table) -> pa.Table:
    arrays = (
        unpickle_column(parts["array"].slice(i, 1))[0]
        for i in np.argsort(parts["sender"])
    )
    return _make_shard_row(parts, "array", sum(arrays))


def sum_by_model(
    parts: DataFrame, num_shards: int, max_driver_parts: int = _SUM_FAN_IN
) -> dict[int, np.ndarray]:
    """Sum the pickled fixed-size `array` of each (model, shard) by model, in shard order.

    Executors tree-reduce the arrays until each model has at most `max_driver_parts` partial sums.
    """
    while num_shards > max_driver_parts:
        num_shards = ceil(num_shards / _SUM_FAN_IN)
        parent_shard = (F.col("shard") / _SUM_FAN_IN).cast("int")
        rekeyed = parts.withColumns({"sender": F.col("shard"), "shard": parent_shard})
        grouped = rekeyed.repartition(num_shards, "model", "shard").groupBy(
            "model", "shard"
        )
        parts = grouped.applyInArrow(_sum_arrays, "model int, shard int, array binary")
    table = parts.toArrow()
    totals: dict[int, np.ndarray] = {}
    models = table["model"].to_pylist()
    arrays = unpickle_column(table["array"])
    for i in np.argsort(table["shard"]):
        totals[models[i]] = totals.get(models[i], 0) + arrays[i]
    return totals


def _map_blocks(
    blocks: DataFrame, kernel: Callable[[int, dict], object], output_col: str
) -> DataFrame:
    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, block in enumerate(unpickle_column(batch["block"])):
                yield _make_shard_row(
                    batch.slice(i), output_col, kernel(batch["shard"][i].as_py(), block)
                )

    return blocks.mapInArrow(apply_kernel, f"model int, shard int, {output_col} binary")


def update_blocks(blocks: DataFrame, update_fn: Callable[[dict], dict]) -> DataFrame:
    """Apply `update_fn` to every block without a shuffle and checkpoint the result."""
    return checkpoint(
        _map_blocks(blocks, lambda shard, block: update_fn(block), "block")
    )


def sum_over_blocks(
    blocks: DataFrame, num_shards: int, kernel: Callable[[int, dict], np.ndarray]
) -> np.ndarray:
    """Sum the fixed-size arrays returned by `kernel(shard, block)` over one model's blocks."""
    return sum_by_model(
        _map_blocks(blocks, kernel, "array"), num_shards, _MAX_DRIVER_PARTS
    )[0]
