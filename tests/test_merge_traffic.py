"""Tests for shuffle volume when limiting, merging and ranking candidates from multiple rules."""

from basketry.operators.candidates.merge import CandidateLimits, generate_candidates
from basketry.operators.joins import repartition_by
from basketry.operators.recall.shortlists import offer
from tests.shuffles import measure_shuffles
from tests.support import create_df

SHORTLIST_SCHEMA = "article_id long, method string, score double"


def test_shortlist_candidates_reuse_customer_partitioning(spark):
    customers_df = repartition_by(spark.range(20).toDF("customer_id"), "customer_id")
    popular_df = offer(
        create_df(spark, [(n, "a", n / 2) for n in range(30)], SHORTLIST_SCHEMA),
        customers_df,
    )
    personalised_df = create_df(
        spark, [(0, 99, "a", 50.0)], f"customer_id long, {SHORTLIST_SCHEMA}"
    )
    metrics = measure_shuffles(
        spark,
        lambda: generate_candidates(
            [personalised_df, popular_df], CandidateLimits(per_rule=30)
        ),
    )
    expected = {(c, n) for c in range(20) for n in range(30)} - {(0, 0)} | {(0, 99)}
    assert sorted(row[:2] for row in metrics.result) == sorted(expected)
    assert max(metrics.rows) <= 30
