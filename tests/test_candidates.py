"""Tests for merging, normalising and limiting candidates."""

from statistics import NormalDist

import numpy as np
import pytest

from basketry.operators.candidates import merge
from basketry.queries.candidates import candidate_quantile_normal
from basketry.queries.shared_sql import VALID_FEED
from tests.support import make_sql_runner, assert_rows, create_df

CANDIDATE_SCHEMA = "customer_id string, article_id bigint, method string, score double"
WEEKLY_CANDIDATE_SCHEMA = f"week int, {CANDIDATE_SCHEMA}"
GROUND_TRUTH_SCHEMA = "week int, customer_id string, article_id bigint, units bigint"


def test_merge_is_independent_of_rule_order(spark):
    first_df = create_df(
        spark,
        [("c", 9, "m1", 0.25), ("c", 8, "m1", 0.75), ("c", None, "m1", 1.0)],
        CANDIDATE_SCHEMA,
    )
    second_df = create_df(
        spark,
        [("c", 9, "m2", 0.75), ("c", 8, "m2", 0.75), ("c", 7, "m2", None)],
        CANDIDATE_SCHEMA,
    )
    expected = [
        ("c", 8, "m1", 0.75, 1, ["m1", "m2"]),
        ("c", 9, "m2", 0.75, 2, ["m1", "m2"]),
    ]
    assert_rows(merge.generate_candidates([first_df, second_df]), expected)
    assert_rows(merge.generate_candidates([second_df, first_df, second_df]), expected)


def test_limits_apply_per_rule_and_after_merge(spark):
    rule_dfs = [
        create_df(
            spark,
            [("c", base + n, str(base), float(n)) for n in range(5)],
            CANDIDATE_SCHEMA,
        )
        for base in (10, 20)
    ]
    limited_df = merge.generate_candidates(
        rule_dfs, merge.CandidateLimits(per_rule=2, merged=3), mode="sum"
    )
    assert_rows(
        limited_df.select("article_id", "source_method", "source_rank"),
        [(14, "ensemble", 1), (24, "ensemble", 2), (13, "ensemble", 3)],
    )


def test_quantile_scores_follow_normal_distribution(spark, any_folder):
    result_df = candidate_quantile_normal(spark, any_folder)
    assert_rows(
        result_df.drop("norm_score"),
        make_sql_runner(any_folder)(f"SELECT week, * EXCLUDE (week) FROM {VALID_FEED}"),
    )
    for _, group in (
        result_df.toArrow().to_pandas().sort_values("score").groupby(["week", "method"])
    ):
        score = group["score"]
        norm_score = group["norm_score"]
        assert (np.diff(norm_score) >= 0).all() and (
            norm_score.groupby(score).nunique() == 1
        ).all()
        assert norm_score.iloc[0] == pytest.approx(-5.1993, abs=1e-3)
        assert norm_score.iloc[-1] == pytest.approx(
            5.1993 if score.nunique() > 1 else -5.1993, abs=1e-3
        )
        errors = norm_score.map(NormalDist().cdf) - (score.rank() - 0.5) / len(group)
        is_interior = score.between(score.min(), score.max(), "neither")
        assert (errors[is_interior].abs() < 0.002 + 1 / len(group)).all()
