"""Tests for ranks, running totals, quantiles and size-aware joins against Python reference results."""

import random
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from basketry.operators import ordering
from basketry.operators.joins import (
    BROADCAST_ROWS_SETTING,
    join_summary,
    broadcast_if_small,
    join_shortlist,
    look_up,
)
from tests.support import assert_rows, create_df

SCHEMA = "key string, id int, value double"


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(1)
    keys = ["hot"] * 5 + [None] * 2 + list("abcdefgh")
    return [(rng.choice(keys), n, float(rng.randint(-30, 30))) for n in range(240)]


def group_rows_by_key(rows: list[tuple]) -> dict:
    return {
        key: [row for row in rows if row[0] == key] for key in {row[0] for row in rows}
    }


def reference_average_ranks(rows: list[tuple]) -> list[tuple]:
    return [
        (
            *row,
            sum(r[2] > row[2] for r in group)
            + (sum(r[2] == row[2] for r in group) + 1) / 2,
        )
        for group in group_rows_by_key(rows).values()
        for row in group
    ]


def test_running_totals_handle_hot_and_null_keys(spark, rows, either_way):
    expected = []
    for group in group_rows_by_key(rows).values():
        group = sorted(group, key=lambda row: (-row[2], row[1]))
        prefix_sums = [0, *accumulate(row[1] for row in group)]
        expected += [
            (*row, preceding_sum, prefix_sums[-1])
            for row, preceding_sum in zip(group, prefix_sums)
        ]
    totals_df = ordering.with_running_totals(
        create_df(spark, rows, SCHEMA), ["key"], [F.desc("value"), "id"], ["id"]
    )
    assert_rows(totals_df, expected)


def test_row_numbers_without_partition_keys_are_consecutive(spark, rows, either_way):
    numbered_df = ordering.with_row_number(
        create_df(spark, rows, SCHEMA), [], ["id"], "position"
    )
    assert_rows(numbered_df, [(*row, row[1] + 1) for row in rows])


def test_quantiles_are_exact(spark, rows, either_way):
    quantiles_df = ordering.exact_quantiles(
        create_df(spark, [*rows, ("a", 0, None)], SCHEMA), ["key"], "value", 5
    )
    probabilities = [0.2, 0.4, 0.6, 0.8]
    assert_rows(
        quantiles_df,
        [
            (key, np.quantile([row[2] for row in group], probabilities).tolist())
            for key, group in group_rows_by_key(rows).items()
        ],
    )


def test_ties_get_average_rank(spark, rows, either_way):
    non_null_key_rows = [row for row in rows if row[0] is not None]
    assert_rows(
        ordering.with_average_rank(
            create_df(spark, non_null_key_rows, SCHEMA), ["key"], "value"
        ).select("key", "id", "value", "rank"),
        reference_average_ranks(non_null_key_rows),
    )


@settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(
    values=st.lists(st.sampled_from([-1.0, 0.0, 2.0, 3.5]), max_size=14),
    limit=st.integers(1, 4),
)
def test_top_by_average_rank_handles_large_tie_groups(spark, values, limit):
    rows = [("a", n, value) for n, value in enumerate(values)]
    top_df = ordering.top_by_average_rank(
        create_df(spark, rows, SCHEMA), ["key"], "value", limit
    )
    assert_rows(
        top_df, [row for row in reference_average_ranks(rows) if row[3] <= limit]
    )


def test_top_k_applies_limit_before_shuffle(spark, rows, capsys):
    top_df = ordering.top_k(create_df(spark, rows, SCHEMA), ["key"], ["id"], 2)
    assert_rows(
        top_df, [row for group in group_rows_by_key(rows).values() for row in group[:2]]
    )
    top_df.explain()
    assert "2, Partial" in capsys.readouterr().out


def test_top_k_rejects_zero_limit(spark):
    with pytest.raises(ValueError, match="at least 1"):
        ordering.top_k(spark.range(1), [], ["id"], 0)


def test_skew_join_applies_between_aggregations_on_join_key(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    skewed_df = session.range(50_000, numPartitions=8).selectExpr(
        "if(id % 9 > 0, 0, id % 50) AS key", "id"
    )
    joined_df = look_up(
        skewed_df, skewed_df.groupBy("key").agg(F.max("id").alias("last")), "key"
    )
    result_df = joined_df.groupBy("key").agg(F.max(F.col("id") - F.col("last")))
    assert sorted(result_df.collect()) == [(key, 0) for key in range(50)]
    result_df.explain()
    assert "skew=true" in capsys.readouterr().out


@pytest.mark.parametrize("max_rows", [4, 5])
def test_dataframe_is_computed_once_and_broadcast_only_if_small(
    spark, capsys, max_rows
):
    session = spark.newSession()
    row_counter = spark.sparkContext.accumulator(0)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(BROADCAST_ROWS_SETTING, max_rows)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(len(batch))
            yield batch

    lookup_df = broadcast_if_small(
        session.range(5, numPartitions=1).mapInArrow(count_rows, "id long")
    )
    joined_df = session.range(9).join(lookup_df, "id")
    assert_rows(joined_df, [(n,) for n in range(5)])
    assert row_counter.value == 5
    joined_df.explain()
    assert ("BroadcastHashJoin" in capsys.readouterr().out) == (max_rows == 5)


@pytest.mark.parametrize("max_rows", [1, 100])
def test_join_summary_gives_same_result_above_and_below_row_limit(spark, max_rows):
    summary_df = create_df(spark, [(0, "a"), (1, "b")], "id bigint, name string")
    assert_rows(
        join_summary(spark.range(3), summary_df, ["id"], max_rows),
        [(0, "a"), (1, "b"), (2, None)],
    )


def test_join_shortlist_without_keys_has_no_join_in_plan(spark, capsys):
    result_df = join_shortlist(
        spark.range(2), create_df(spark, [("a",), ("b",)], "name string"), []
    )
    assert_rows(result_df, [(0, "a"), (0, "b"), (1, "a"), (1, "b")])
    result_df.explain()
    assert "Join" not in capsys.readouterr().out
