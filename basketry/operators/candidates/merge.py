"""Merge the proposals of multiple rules into one capped, ranked candidate list per customer."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions.lists import ranking_order, collect_repeated_list
from basketry.functions.weeks import get_week_keys
from basketry.operators.candidates.wide import method_score_sums
from basketry.operators.joins import repartition_by, union_all
from basketry.operators.ordering import top_k
from basketry.sources.schemas import PAIR_KEYS, CANDIDATE_COLUMNS
from basketry.validation import require_choice, require_columns, require_positive


@dataclass(frozen=True)
class CandidateLimits:
    """Maximum number of candidates per customer, from each rule and after merging."""

    per_rule: int = 200
    merged: int = 500

    def __post_init__(self) -> None:
        require_positive(per_rule=self.per_rule, merged=self.merged)


DEFAULT_LIMITS = CandidateLimits()


def union_proposals(rule_outputs: Iterable[DataFrame]) -> DataFrame:
    """Validate and union rule outputs, dropping rows with a null article_id or score."""
    rule_outputs = list(rule_outputs)
    if not rule_outputs:
        raise ValueError("at least one rule is needed")
    for df in rule_outputs:
        require_columns(df, CANDIDATE_COLUMNS, "rule output")
    proposals = union_all(
        df.select(*get_week_keys(df), *CANDIDATE_COLUMNS) for df in rule_outputs
    )
    return proposals.filter(
        F.col("article_id").isNotNull() & F.col("score").isNotNull()
    )


def merge_proposals(
    proposals: DataFrame, mode: str = "best", pivot_methods: Sequence[str] = ()
) -> DataFrame:
    """Return one row per customer-article pair, with the sorted `source_methods` that proposed it.

    Mode "best" keeps the highest score and its method, breaking ties by method name. Mode "sum"
    sums the scores and sets the method to "ensemble". Each method in `pivot_methods` also gets its
    own score column.
    """
    require_choice("mode", mode, ("best", "sum"))
    if mode == "best":
        method = F.min(F.struct(-F.col("score"), "method"))["method"]
        score = F.max("score")
    else:
        method, score = F.lit("ensemble"), F.sum("score")
    return proposals.groupBy(*get_week_keys(proposals), *PAIR_KEYS).agg(
        method.alias("source_method"),
        score.cast("float").alias("source_score"),
        F.sort_array(F.collect_set("method")).alias("source_methods"),
        *method_score_sums(pivot_methods),
    )


def generate_candidates(
    rule_outputs: Iterable[DataFrame],
    limits: CandidateLimits = DEFAULT_LIMITS,
    mode: str = "best",
    pivot_methods: Sequence[str] = (),
    expected_rows: int = 0,
) -> DataFrame:
    """Cap each rule's output per customer, merge, and rank the top candidates in `source_rank`.

    `expected_rows` only affects partition sizing. A rule output already partitioned by customer
    with `repartition_by` for the same row count is not shuffled, and the result has the same
    partitioning.
    """

    def apply_rule_limit(proposals: DataFrame) -> DataFrame:
        keys = [*get_week_keys(proposals), "customer_id", "method"]
        return top_k(proposals, keys, ranking_order(), limits.per_rule)

    normalised = [
        union_proposals([df]).withColumn("score", F.col("score").cast("float"))
        for df in rule_outputs
    ]
    # Capping removes customer skew, so a single shuffle can serve both the merge and the ranking.
    proposals = union_proposals(
        repartition_by(apply_rule_limit(df), "customer_id", rows=expected_rows)
        for df in normalised
    )
    customer_keys = [*get_week_keys(proposals), "customer_id"]
    # Rules that share a method also share its limit, so reapply it after the union.
    merged = merge_proposals(
        apply_rule_limit(proposals) if len(normalised) > 1 else proposals,
        mode,
        pivot_methods,
    )
    ranked = top_k(
        merged,
        customer_keys,
        ranking_order("source_score"),
        limits.merged,
        "source_rank",
    )
    return ranked.select(
        *customer_keys,
        "article_id",
        "source_method",
        "source_score",
        "source_rank",
        "source_methods",
        *pivot_methods,
    )


def distinct_pairs(candidates: DataFrame) -> DataFrame:
    """Return the distinct customer-article pairs, dropping all recall-stage metadata."""
    return candidates.select(*get_week_keys(candidates), *PAIR_KEYS).distinct()


def collect_candidate_lists(proposals: DataFrame, customers: DataFrame) -> DataFrame:
    """Return each distinct customer's proposed `article_ids` in ascending order, or an empty array."""
    keys = [*get_week_keys(customers), "customer_id"]
    counts = proposals.groupBy(*keys, "article_id").count()
    candidate_lists = counts.groupBy(*keys).agg(
        collect_repeated_list("article_id", "count").alias("article_ids")
    )
    all_customers = (
        customers.select(*keys).distinct().join(candidate_lists, keys, "left")
    )
    return all_customers.withColumn("article_ids", F.coalesce("article_ids", F.array()))
