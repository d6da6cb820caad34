"""Tests for score blending and ranking metrics against hand-computed results."""

import pytest

from basketry.operators import blending
from basketry.operators.blending import FusionInput
from basketry.sources.schemas import SCORES
from tests.support import assert_rows, create_df

GROUND_TRUTH_SCHEMA = "week int, customer_id string, article_id bigint, units bigint"
RANKED_LIST_SCHEMA = "week int, customer_id string, articles array<bigint>"


def test_unweighted_table_adds_pairs_without_affecting_blended_score(spark):
    tables = {
        "a": create_df(spark, [("c", 1, -1.0), ("c", 1, -3.0)], SCORES),
        "b": create_df(spark, [("c", 2, 5.0)], SCORES),
    }
    assert_rows(
        blending.weighted_blend(tables, {"a": 2}),
        [("c", 1, -1.0, 0.0, -2.0), ("c", 2, 0.0, 5.0, 0.0)],
    )


def test_blend_rejects_missing_tables_and_columns(spark):
    with pytest.raises(ValueError, match="at least one"):
        blending.weighted_blend({}, {})
    with pytest.raises(KeyError, match="score"):
        blending.weighted_blend({"a": create_df(spark, [], SCORES).drop("score")}, {})


def test_reciprocal_rank_fusion(spark):
    first_df = create_df(
        spark, [("c", 1, 3.0), ("c", 2, 2.0), ("c", 3, 1.0), ("d", 1, 1.0)], SCORES
    )
    second_df = create_df(spark, [("c", 1, 0.5), ("c", 2, 0.25)], SCORES)
    boost_df = create_df(spark, [("c", 2, 0.5), ("c", 9, 9.0)], SCORES)
    fusion_inputs = [FusionInput("first"), FusionInput("second", 1.3, "boost")]
    ranks_df = blending.rank_fusion_inputs(
        blending.union_model_scores(
            {"first": first_df, "second": second_df, "boost": boost_df}
        ),
        fusion_inputs,
    )
    assert_rows(
        blending.fuse_ranks(ranks_df, fusion_inputs, ["second"]),
        [("c", 2, 1.8), ("c", 1, 1.65), ("c", 3, 1 / 3)],
    )
