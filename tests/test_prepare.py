"""Tests for ID mappings, the stored dataset, segments, splits and numeric preprocessing."""

from datetime import date

import numpy as np
import pytest

from basketry.operators.prepare import numeric, splits
from basketry.queries.preparation import approx_purchase_ability
from tests.support import (
    assert_rows,
    connect_duckdb,
    create_df,
    create_purchases_df,
    collect_sorted_rows,
)


def test_approx_purchase_ability_is_close_to_exact_quintiles(spark, any_folder):
    result_df = approx_purchase_ability(spark, any_folder)
    expected_sql = "SELECT customer_id, avg(price) FROM purchases WHERE price IS NOT NULL GROUP BY ALL"
    assert_rows(
        result_df.drop("purchase_ability"),
        connect_duckdb(any_folder).execute(expected_sql).fetchall(),
    )
    mean_prices, buckets = np.array(
        [row[1:] for row in collect_sorted_rows(result_df)]
    ).T
    tolerance = 0.005 + 1 / len(mean_prices)
    for quintile in range(1, 5):
        low, high = np.quantile(
            mean_prices, [quintile / 5 - tolerance, quintile / 5 + tolerance]
        )
        assert (buckets[mean_prices <= low] < quintile).all() and (
            buckets[mean_prices > high] >= quintile
        ).all()


def test_history_and_labels_do_not_overlap(spark):
    purchases_df = create_purchases_df(
        spark, [(7, "a", 1), (6, "a", 9), (0, "a", 2), (0, "a", 2), (-1, "a", 3)]
    )
    history_df, labels_df = splits.split_history_and_labels(
        purchases_df, date(2020, 9, 16), date(2020, 9, 23)
    )
    assert_rows(history_df.select("article_id"), [(1,)])
    assert_rows(labels_df, [("a", [9, 2, 2])])
    with pytest.raises(KeyError, match="product_code"):
        splits.split_history_and_labels(
            purchases_df, date(2020, 9, 16), date(2020, 9, 23), "product_code"
        )


def test_targets_default_to_all_customers(spark):
    customers_df = create_df(spark, [("a",), ("b",)], "customer_id string")
    targets_df = splits.get_target_customers(
        create_purchases_df(spark, [(0, "x", 1), (1, "x", 2)]), customers_df
    )
    assert_rows(targets_df, [(0, "a"), (0, "b"), (1, "x")])


def test_nulls_are_filled_below_column_minimum(spark):
    df = create_df(
        spark,
        [(3, 1.0, None), (None, 2.0, None), (5, 3.0, None)],
        "a int, b double, c int",
    )
    filled_df, filled_columns = numeric.fill_below_minimum(df, ["a", "b", "c"])
    assert filled_columns == ["a"]
    assert_rows(filled_df, [(3, 1.0, None, 0), (2, 2.0, None, 1), (5, 3.0, None, 0)])


def test_downcasting_preserves_integer_values(spark):
    rows = [(127, 128.0, 0.5, 2**40, None, "x"), (-128, None, -0.5, 0, None, "y")]
    downcast_df = numeric.downcast_numeric_types(
        create_df(
            spark, rows, "a bigint, b double, c double, d bigint, e int, f string"
        )
    )
    assert [dtype for _, dtype in downcast_df.dtypes] == [
        "tinyint",
        "smallint",
        "float",
        "bigint",
        "float",
        "string",
    ]
    assert downcast_df.collect() == rows
