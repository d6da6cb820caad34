"""Candidates in wide format, with one score column per recall rule, as ranking model input."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.functions.weeks import get_week_keys
from basketry.operators.candidates.normalize import min_max_scale
from basketry.operators.joins import repartition_by
from basketry.operators.ordering import top_by_average_rank
from basketry.sources.schemas import PAIR_KEYS
from basketry.sources.scratch import materialize

# Rank cutoff (inclusive) for the fused candidates passed to the ranking models.
SHORTLIST_RANK = 50


def method_score_sums(methods: Sequence[str]) -> list[Column]:
    """Return one aggregate expression per method that sums its scores, aliased to its name."""
    return [
        F.sum(F.when(F.col("method") == name, F.col("score"))).alias(name)
        for name in methods
    ]


def pivot_methods(proposals: DataFrame, methods: Sequence[str]) -> DataFrame:
    """Pivot to one row per customer-article pair with each method's summed score, or null."""
    return proposals.groupBy(*get_week_keys(proposals), *PAIR_KEYS).agg(
        *method_score_sums(methods)
    )


def repartition_by_customer(
    proposals: DataFrame, row_count: int, customers: DataFrame | None = None
) -> DataFrame:
    """Repartition proposals once for all per-customer steps, optionally filtering to `customers`.

    `row_count` is an upper bound on the number of proposals and determines the partition count.
    No customer is a hot key as long as each method proposes a pair only once.
    """
    partitioned = repartition_by(proposals, "customer_id", rows=row_count)
    if customers is None:
        return partitioned
    week = F.col("week") if get_week_keys(proposals) else F.lit(0)
    target_weeks = customers.groupBy("customer_id").agg(
        F.collect_set(week).alias("_weeks")
    )
    filtered = partitioned.join(target_weeks, "customer_id").filter(
        F.array_contains("_weeks", week)
    )
    return filtered.select(*proposals.columns)


def fuse_methods(
    proposals: DataFrame,
    limit: int = 200,
    methods: Sequence[str] = (),
    customers: DataFrame | None = None,
    is_materialized: bool = False,
) -> DataFrame:
    """Score pairs by the sum of their min-max scaled method scores; keep ranks up to `limit`.

    Each method must propose a pair at most once; see `sum_duplicate_proposals`. The unscaled
    scores of `methods` are included as columns. Scaling uses all rows, even when the output is
    filtered to `customers`. The proposals are read several times, so they are materialized first
    unless `is_materialized` is set.
    """
    keys = [*get_week_keys(proposals), "customer_id"]
    proposals = proposals if is_materialized else materialize(proposals)
    scaled = repartition_by_customer(
        min_max_scale(proposals), proposals.count(), customers
    )
    pairs = scaled.groupBy(*keys, "article_id")
    fused = pairs.agg(*method_score_sums(methods), F.sum("norm_score").alias("score"))
    return top_by_average_rank(fused, keys, "score", limit)


def sum_duplicate_proposals(proposals: DataFrame) -> DataFrame:
    """Deduplicate to one row per pair and method by summing the scores."""
    keys = [*get_week_keys(proposals), *PAIR_KEYS, "method"]
    return proposals.groupBy(*keys).agg(F.sum("score").alias("score"))
