"""Tests for the shuffle volume of weekly sales totals."""

from basketry.operators.features.sales import SalesFeatures
from tests.shuffles import measure_shuffles
from tests.support import create_df, create_purchases_df


def test_purchases_are_exploded_by_week_only_after_shuffle(spark):
    purchases_df = create_purchases_df(
        spark, [(100 + day, "c", n) for day in range(8) for n in range(100)]
    )
    features = SalesFeatures(purchases_df, create_df(spark, [], "article_id long"))
    metrics = measure_shuffles(
        spark, lambda: features.totals(["article"]).select("full_sale")
    )
    assert metrics.result == [(8,)] * 600
    assert max(metrics.rows) <= 800
