"""Tests for the shuffle behaviour of the first-purchase candidate pool."""

from basketry.operators.recall.history import PurchaseHistory
from basketry.operators.recall.shortlists import get_first_purchase_pool
from tests.shuffles import get_query_plan
from tests.support import assert_rows, create_purchases_df


def test_reading_pool_does_not_reshuffle_purchases(spark):
    purchases_df = create_purchases_df(
        spark, [(0, "a", 1), (9, "a", 1), (0, "b", 1), (1, "a", 2), (4, "b", 2)]
    )
    pool_df = get_first_purchase_pool(PurchaseHistory.of(purchases_df))
    assert "customer_id" not in get_query_plan(pool_df)
    assert_rows(pool_df, [(1, 1), (2, 2)])
