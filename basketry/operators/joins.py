"""Skew-tolerant joins, and the size limits that operators check before broadcasting."""

from collections.abc import Iterable, Sequence
from functools import reduce
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.sources.scratch import materialize

GROUP_ROWS_SETTING = "spark.basketry.maxGroupRows"
BROADCAST_ROWS_SETTING = "spark.basketry.maxBroadcastRows"
ROWS_PER_TASK = 1_000_000


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per key in one task; larger groups are split."""
    return int(spark.conf.get(GROUP_ROWS_SETTING, "200000"))


def max_broadcast_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows in a broadcast table."""
    return int(spark.conf.get(BROADCAST_ROWS_SETTING, "100000"))


def repartition_by(df: DataFrame, *keys: str, rows: int = 0) -> DataFrame:
    """Repartition by `keys` before a step that multiplies rows, or several that share the keys.

    The partition count is explicit because adaptive query execution (AQE) would coalesce these
    small inputs. It scales with `rows`, the expected downstream row count, so sorts do not spill.
    """
    default_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(default_partitions, ceil(rows / ROWS_PER_TASK)), *keys)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def look_up(
    df: DataFrame, lookup_df: DataFrame, keys: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed `df` to `lookup_df` in a way that lets Spark split hot keys.

    AQE splits a skewed join only if no upstream or downstream step shares its partitioning,
    which rules out the usual join to an aggregate on the same keys. least(k, k) equals k but
    gives the join its own partitioning. A small `lookup_df` is still broadcast.
    """
    aliases = {
        key: f"_key_{key}" for key in ([keys] if isinstance(keys, str) else keys)
    }
    condition = " AND ".join(
        f"least(`{a}`, `{a}`) = least(`{b}`, `{b}`)" for a, b in aliases.items()
    )
    return df.join(lookup_df.withColumnsRenamed(aliases), F.expr(condition), how).drop(
        *aliases.values()
    )


def with_surrogate_key(df: DataFrame, key: str) -> DataFrame:
    """Replace a wide `key` with an integer surrogate key that preserves equality and nulls.

    Useful when a key is shuffled repeatedly and only compared for equality.
    """
    distinct_keys = df.select(key).distinct()
    key_mapping = materialize(
        distinct_keys.withColumn("_number", F.monotonically_increasing_id())
    )
    return (
        look_up(df, key_mapping, key, "left")
        .withColumn(key, F.col("_number"))
        .drop("_number")
    )


def distinct_clustered_by(df: DataFrame, cluster_keys: Sequence[str]) -> DataFrame:
    """Deduplicate rows and cluster them by `cluster_keys`.

    A wide id is then shuffled once for all its rows, and compresses well in later writes and
    shuffles. The distinct rows of each key must fit in one array, as a catalogue's ids do.
    """
    payload = F.struct(*[name for name in df.columns if name not in cluster_keys])
    collected = df.groupBy(*cluster_keys).agg(F.collect_set(payload).alias("_rows"))
    return collected.select(*cluster_keys, F.inline("_rows")).select(*df.columns)


def broadcast_stored_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized `df` unless it exceeds `max_broadcast_rows`."""
    return F.broadcast(df) if df.count() <= max_broadcast_rows(df.sparkSession) else df


def broadcast_if_small(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Compute `df` once, and add a broadcast hint if it has at most `max_rows` rows.

    Summaries are joined on low-cardinality keys, which a shuffle would concentrate in a few
    tasks. The limit defaults to `max_broadcast_rows`. `df` is cached during the size check, so
    if it exceeds the limit it is materialized from that cache and uses a shuffle join.
    """
    spark = df.sparkSession
    limit = max_broadcast_rows(spark) if max_rows is None else max_rows
    try:
        arrow_table = df.persist().limit(limit + 1).toArrow()
        if arrow_table.num_rows > limit:
            return materialize(df)
        return F.broadcast(spark.createDataFrame(arrow_table, df.schema))
    finally:
        df.unpersist()


def join_summary(
    df: DataFrame, summary: DataFrame, keys: Sequence[str], max_rows: int | None = None
) -> DataFrame:
    """Left join `summary`, which must be unique on `keys`, or a single row if `keys` is empty."""
    if keys:
        return look_up(df, broadcast_if_small(summary, max_rows), list(keys), "left")
    summary_struct = summary.select(F.struct("*")).scalar()
    return df.withColumn("_summary", summary_struct).select(*df.columns, "_summary.*")


def join_shortlist(
    df: DataFrame, shortlist: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join to `shortlist`, a top-n table with fixed n; cross join if `keys` is empty."""
    if keys:
        return look_up(df, broadcast_if_small(shortlist), list(keys))
    entries = shortlist.agg(F.collect_list(F.struct("*")).alias("_entries"))
    return join_summary(df, entries, []).select(*df.columns, F.inline("_entries"))
