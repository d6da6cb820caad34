"""Tests for recall rules against hand-computed and brute-force results."""

import math
import random
from collections import defaultdict
from datetime import date
from itertools import permutations

import numpy as np
import pytest

from basketry.operators.recall import shortlists
from basketry.operators.recall.history import PurchaseHistory
from basketry.queries.recall import approx_group_buyers
from basketry.queries.shared_sql import CUSTOMER_AGE_BINS
from tests.support import (
    assert_rows,
    connect_duckdb,
    create_df,
    create_purchases_df,
    collect_sorted_rows,
)

CUSTOMER_ARTICLE_SCHEMA = "customer_id string, article_id bigint"


def test_date_filter_is_pushed_down_to_scan(odd_shop, capsys):
    PurchaseHistory.of(odd_shop.purchases, date(2020, 9, 23)).last(7).rows().explain(
        "formatted"
    )
    assert "GreaterThan(t_dat,2020-09-15)" in capsys.readouterr().out


def test_weekly_history_excludes_target_week_purchases(spark):
    purchases_df = create_purchases_df(spark, [(0, "a", 1), (9, "a", 2), (14, "a", 3)])
    history_df = (
        PurchaseHistory.weekly(purchases_df, [1, 2, 3])
        .rows()
        .select("week", "article_id", "gap")
    )
    assert_rows(history_df, [(1, 2, 0), (1, 3, 5), (2, 3, 0)])


def test_trending_articles_are_scored_by_sales_growth(spark):
    sales_by_article = {1: (1, 3), 2: (0, 5), 3: (4, 4), 4: (5, 9)}
    rows = [
        (days_ago, "a", article_id)
        for article_id, (previous_sales, current_sales) in sales_by_article.items()
        for days_ago in [7] * previous_sales + [0] * current_sales
    ]
    history = PurchaseHistory.of(create_purchases_df(spark, rows))
    assert_rows(shortlists.get_trending_articles(history).drop("method"), [(1, 2.0)])
    assert_rows(
        shortlists.get_trending_articles(history, smoothing=1).drop("method"),
        [(1, 1.0)],
    )
    with_new_articles_df = shortlists.get_trending_articles(
        history, smoothing=1, require_previous=False
    )
    assert_rows(with_new_articles_df.drop("method"), [(1, 1.0), (2, 5.0)])


def test_best_sellers_count_distinct_buyers_or_units_sold(spark):
    history = PurchaseHistory.of(
        create_purchases_df(spark, [(0, "a", 1)] * 3 + [(0, "a", 2), (0, "b", 2)])
    )
    assert_rows(shortlists.get_best_sellers(history, 1).drop("method"), [(2, 2.0)])
    assert_rows(
        shortlists.get_best_sellers(history, 1, unique=False).drop("method"), [(1, 3.0)]
    )


def test_pool_window_ends_at_latest_first_purchase_per_group(spark):
    purchases_df = create_purchases_df(
        spark,
        [
            (30, "a", 1),
            (0, "a", 1),
            (20, "a", 2),
            (24, "a", 3),
            (25, "a", 4),
            (0, "b", 1),
        ],
    )
    customer_groups_df = create_df(
        spark, [("a", 1), ("b", 2)], "customer_id string, age_bin int"
    )
    assert_rows(
        shortlists.get_first_purchase_pool(
            PurchaseHistory.of(purchases_df).within(customer_groups_df)
        ),
        [(1, 2, 1), (1, 3, 1), (2, 1, 1)],
    )


def test_approx_buyer_counts_are_within_tolerance(spark, any_folder):
    sql = f"""SELECT age_bin, article_id, count(*), count(DISTINCT customer_id)
        FROM purchases JOIN {CUSTOMER_AGE_BINS} USING (customer_id) GROUP BY ALL"""
    exact_counts = {
        row[:3]: row[3] for row in connect_duckdb(any_folder).execute(sql).fetchall()
    }
    approx_counts = {
        row[:3]: row[3]
        for row in collect_sorted_rows(approx_group_buyers(spark, any_folder))
    }
    assert approx_counts == pytest.approx(exact_counts, rel=0.05, abs=2)


def brute_force_similarity(
    rows: list[tuple], top_n: int, min_related: int
) -> list[tuple]:
    similarities = defaultdict(lambda: defaultdict(float))
    for customer_id in {row[1] for row in rows}:
        sequence = [
            a
            for _, a in sorted(
                (-days_ago, a) for days_ago, c, a in rows if c == customer_id
            )
        ]
        for i, j in permutations(range(len(sequence)), 2):
            if i < len(sequence) - 1:
                weight = (1 if j > i else 0.9) * 0.7 ** (abs(j - i) - 1)
                similarities[sequence[i]][sequence[j]] += weight / math.log1p(
                    len(sequence)
                )
    top_pairs = []
    for article_id, related in similarities.items():
        if len(related) >= min_related:
            ranked = sorted(
                (-np.float32(score), b, score) for b, score in related.items()
            )
            top_pairs += [
                (article_id, b, score, rank)
                for rank, (_, b, score) in enumerate(ranked[:top_n], 1)
            ]
    return top_pairs
