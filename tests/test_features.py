"""Tests for feature values against hand-computed results, and for their query plans."""

import re
from dataclasses import replace

import pytest
from basketry.operators.features.sales import SalesFeatures
from basketry.sources.schemas import PURCHASES
from tests.support import assert_rows, create_df, create_purchases_df

ARTICLE_LEVEL = ["article"]


@pytest.fixture(scope="module")
def catalogue(spark):
    schema = "article_id bigint, product_code bigint, product_type_no int"
    return create_df(spark, [(n, 10, 100) for n in range(1, 5)], schema)


def test_n_day_period_spans_n_plus_one_days(spark, catalogue):
    purchases_df = create_purchases_df(
        spark,
        [(days_ago, "c", 1) for days_ago in (0, 6, 7, 13, 14, 15, 21, 22, 28, 29)],
    )
    totals = (
        SalesFeatures(purchases_df, catalogue, horizon=1).totals(ARTICLE_LEVEL).first()
    )
    assert (totals.sale, totals.lw_sale, totals.full_sale, totals.days_on_sale) == (
        2,
        2,
        10,
        30,
    )
    assert (totals.sale_14, totals.sale_21, totals.sale_28) == (5, 7, 9)


def test_popularity_decays_from_latest_purchase_date(spark, catalogue):
    purchases_df = create_purchases_df(spark, [(2, "a", 1), (3, "b", 1), (5, "a", 2)])
    totals_df = SalesFeatures(purchases_df, catalogue, horizon=1).totals()
    assert_rows(
        totals_df.select("unit_id", "popularity"), [(1, 1.5), (2, 0.25), (10, 1.75)]
    )


def test_tied_sales_get_average_rank(spark, catalogue):
    purchases_df = create_purchases_df(
        spark, [(0, "c", 1), (0, "c", 2), (0, "c", 3)] * 9 + [(0, "c", 4)] * 4
    )
    ranks_df = (
        SalesFeatures(purchases_df, catalogue, horizon=1)
        .period_ranks(ARTICLE_LEVEL)
        .filter("days = 14")
    )
    expected = [(1, 2, 9 / 31), (2, 2, 9 / 31), (3, 2, 9 / 31), (4, 4, 4 / 31)]
    assert_rows(ranks_df.select("unit_id", "rank", "share"), expected)


@pytest.mark.parametrize("horizon", [1, 6])
def test_new_buyers_look_back_to_weeks_8_and_9_regardless_of_horizon(
    spark, catalogue, horizon
):
    weeks_by_customer = {"a": (1, 8), "b": (1, 9), "c": (2, 9), "d": (2, 10), "e": (1,)}
    rows = [
        (7 * (week - 1), customer_id, 1)
        for customer_id, weeks in weeks_by_customer.items()
        for week in weeks
    ]
    features = SalesFeatures(create_purchases_df(spark, rows), catalogue, horizon)
    trend = features.weekly_trend(ARTICLE_LEVEL).filter("week = 1").first()
    assert (trend.sale, trend.lw_sale, trend.sale_uni, trend.lw_sale_uni) == (
        3,
        2,
        2,
        1,
    )
    buyers = features.buyers(ARTICLE_LEVEL).filter("week = 1").first()
    assert (buyers.sale_uni, buyers.lw_sale_uni, buyers.repeat_buyers) == (2, 1, 4)
    assert buyers.repurchase_ratio == pytest.approx(0.8)
    with pytest.raises(ValueError, match="new buyers"):
        replace(features, horizon=9).buyers()


def test_buyer_counts_do_not_shuffle_string_ids_per_unit(spark, catalogue, capsys):
    purchases_df = create_purchases_df(
        spark, [(0, "a", 1), (0, "a", 2), (0, "b", 1), (0, None, 1), (1, None, 1)]
    )
    buyers_df = SalesFeatures(purchases_df, catalogue, horizon=1).buyers()
    assert_rows(
        buyers_df.select("unit", "unit_id", "buyers", "repeat_buyers"),
        [("article", 1, 3, 1), ("article", 2, 1, 0), ("product", 10, 3, 2)],
    )
    buyers_df.explain()
    unit_shuffle_pattern = (
        r"hashpartitioning\(unit#\d+, unit_id#\d+L, customer_id#\d+(L?)"
    )
    assert re.findall(unit_shuffle_pattern, capsys.readouterr().out) == ["L"]
