"""Tests for how weekly buyer counts are partitioned, with and without key skew."""

from basketry.operators.features.sales import SalesFeatures
from tests.shuffles import measure_shuffles
from tests.support import create_df, create_purchases_df


def measure_buyer_count_shuffles(spark):
    purchases_df = create_purchases_df(
        spark, [(100, str(c), n) for c in [0, *range(30)] for n in range(20)]
    )
    features = SalesFeatures(purchases_df, create_df(spark, [], "article_id long"))
    return measure_shuffles(
        spark, lambda: features.buyers(["article"]).select("buyers", "repeat_buyers")
    )


def test_weekly_counts_for_unskewed_key_stay_in_one_task(spark):
    metrics = measure_buyer_count_shuffles(spark)
    assert metrics.result == [(30, 1)] * 120
    assert max(metrics.rows) <= 31 * 20


def test_hot_key_buyers_are_counted_once_across_salt_buckets(spark, tiny_tasks):
    assert measure_buyer_count_shuffles(spark).result == [(30, 1)] * 120
