"""Skew-tolerant ranks, row numbers and quantiles for groups that may not fit in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.operators.joins import broadcast_if_small, look_up, max_group_rows
from basketry.sources.scratch import materialize
from basketry.validation import require_positive

Order = Sequence[Column | str]


def top_k(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    k: int,
    rank_col: str | None = None,
) -> DataFrame:
    """Return the first `k` rows of each group, with a 1-based row number in `rank_col` if given.

    Spark also applies this kind of limit on the map side, so a hot group shuffles at most `k`
    rows per map task (for `k` up to spark.sql.optimizer.windowGroupLimitThreshold).
    """
    require_positive(k=k)
    if not keys and rank_col is None:
        return df.orderBy(*order).limit(k)
    row_number_col = rank_col or "_position"
    window = Window.partitionBy(*keys).orderBy(*order)
    ranked = df.withColumn(row_number_col, F.row_number().over(window))
    return ranked.filter(F.col(row_number_col) <= k).drop("_position")


def _window_totals(
    keys: Sequence[str], order: Order, weight_cols: Sequence[str]
) -> dict[str, Column]:
    window = Window.partitionBy(*keys).orderBy(*order)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    totals = {}
    for weight in weight_cols:
        totals[f"{weight}_before"] = F.sum(weight).over(running_window) - F.col(weight)
        totals[f"{weight}_total"] = F.sum(weight).over(full_window)
    return totals


def _range_partitioned_totals(
    df: DataFrame, order: Order, weight_cols: Sequence[str]
) -> DataFrame:
    """Range-partition each `_group`, then offset local running totals by earlier partitions."""
    partitioned = df.repartitionByRange("_group", *order)
    with_partition_id = materialize(
        partitioned.withColumn("_slice", F.spark_partition_id())
    )
    keys = ["_group", "_slice"]
    offset_exprs = _window_totals(["_group"], ["_slice"], weight_cols)
    offsets = (
        with_partition_id.groupBy(*keys)
        .agg(*[F.sum(weight).alias(weight) for weight in weight_cols])
        .withColumns(offset_exprs)
        .select(*keys, F.struct(*offset_exprs).alias("_slices"))
    )
    totals = _window_totals(keys, order, weight_cols)
    for weight in weight_cols:
        totals[f"{weight}_before"] += F.col(f"_slices.{weight}_before")
        totals[f"{weight}_total"] = F.col(f"_slices.{weight}_total")
    return (
        with_partition_id.join(broadcast_if_small(offsets), keys)
        .withColumns(totals)
        .drop("_slice", "_slices")
    )


def with_running_totals(
    df: DataFrame, keys: Sequence[str], order: Order, weight_cols: Sequence[str]
) -> DataFrame:
    """For each weight column `w`, add `w_before` (sum of preceding rows) and `w_total` per group.

    Group sizes are computed first. Groups that fit in one task use a regular window, and larger
    ones are range-partitioned across the cluster. `order` must be a total order within each
    group. If `keys` is empty, the whole DataFrame is one group.
    """
    if not keys:
        single_group = df.withColumn("_whole", F.lit(0))
        return with_running_totals(single_group, ["_whole"], order, weight_cols).drop(
            "_whole"
        )
    df = materialize(df)
    group_sizes = df.groupBy(*keys).agg(F.count("*").alias("_rows"))
    group_key = F.struct(*keys).alias("_group")
    hot_keys = group_sizes.filter(
        F.col("_rows") > max_group_rows(df.sparkSession)
    ).select(group_key)
    window_exprs = _window_totals(keys, order, weight_cols)
    if hot_keys.isEmpty():
        return df.withColumns(window_exprs)
    hot_keys = broadcast_if_small(hot_keys)
    keyed = df.select("*", group_key)
    small_groups = keyed.join(hot_keys, "_group", "left_anti").withColumns(window_exprs)
    large_groups = _range_partitioned_totals(
        keyed.join(hot_keys, "_group", "left_semi"), order, weight_cols
    )
    return small_groups.unionByName(large_groups).drop("_group")


def with_row_number(
    df: DataFrame, keys: Sequence[str], order: Order, output_col: str
) -> DataFrame:
    """Add a 1-based row number within each group, for groups of any size."""
    with_totals = with_running_totals(
        df.withColumn("_one", F.lit(1)), keys, order, ["_one"]
    )
    return with_totals.select(*df.columns, (F.col("_one_before") + 1).alias(output_col))


def rank_tie_groups(
    ties: DataFrame, keys: Sequence[str], score_col: str, size_col: str
) -> DataFrame:
    """Add the average `rank` by descending score, where each row represents `size_col` ties."""
    with_totals = with_running_totals(ties, keys, [F.desc(score_col)], [size_col])
    rank = F.col(f"{size_col}_before") + (F.col(size_col) + 1) / 2
    return with_totals.select(*ties.columns, rank.alias("rank"))


def with_average_rank(df: DataFrame, keys: Sequence[str], score_col: str) -> DataFrame:
    """Add `rank` by descending score, averaging ties: scores 5, 5, 3 get ranks 1.5, 1.5, 3."""
    ties = df.groupBy(*keys, score_col).agg(F.count("*").alias("_ties"))
    return look_up(
        df,
        rank_tie_groups(ties, keys, score_col, "_ties").drop("_ties"),
        [*keys, score_col],
    )


def average_rank(keys: Sequence[str], score_col: str) -> Column:
    """Return `with_average_rank` as a window expression, for groups that fit in one task."""
    window = Window.partitionBy(*keys).orderBy(F.desc(score_col))
    return (F.rank().over(window) + F.count("*").over(window)) / 2


def top_by_average_rank(
    df: DataFrame, keys: Sequence[str], score_col: str, limit: int
) -> DataFrame:
    """Return the rows whose average `rank` by descending float32 score is at most `limit`.

    A tie group that reaches position 2 * limit has an average rank above `limit` even when
    truncated, so only the top 2 * limit rows per group need to be ranked.
    """
    order = [F.desc("_score")]
    top_rows = top_k(
        df.withColumn("_score", F.col(score_col).cast("float")), keys, order, 2 * limit
    )
    ranked = top_rows.withColumn("rank", average_rank(keys, "_score"))
    return ranked.filter(F.col("rank") <= limit).drop("_score")


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, num_bins: int
) -> DataFrame:
    """Compute `edges`, the interpolated quantiles that split each group into `num_bins` bins.

    Unlike the built-in exact percentile, this never holds a group's values in one buffer.
    """
    non_null = df.filter(F.col(value_col).isNotNull())
    counts = non_null.groupBy(*keys, value_col).agg(F.count("*").alias("_n"))
    edges = []
    for i in range(1, num_bins):
        position = (F.col("_n_total") - 1) * i / num_bins
        low = F.max(F.when(F.col("_n_before") <= F.floor(position), F.col(value_col)))
        high = F.max(F.when(F.col("_n_before") <= F.ceil(position), F.col(value_col)))
        edges.append(low + (high - low) * F.max(position % 1))
    cumulative_counts = with_running_totals(counts, keys, [value_col], ["_n"])
    return cumulative_counts.groupBy(*keys).agg(F.array(*edges).alias("edges"))
