"""Tests that row filtering gives the same results whether or not the keys are broadcast."""

import pytest
from pyspark.sql import functions as F

from basketry.llm import row_lists
from basketry.llm.bloom import MAX_BYTES
from basketry.llm.decontamination import drop_contaminated
from basketry.llm.documents import row_key
from basketry.llm.exact_dedup import find_exact_duplicates
from basketry.llm.simhash import drop_near_duplicates
from basketry.operators.joins import BROADCAST_ROWS_SETTING
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_rows, create_df, collect_sorted_rows


@pytest.fixture(scope="module")
def unbroadcast(spark):
    session = spark.newSession()
    session.conf.set(BROADCAST_ROWS_SETTING, "0")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.mark.parametrize(
    "max_bytes", [MAX_BYTES, 256, 8], ids=["roomy", "crowded", "no filter"]
)
def test_semi_and_anti_joins_are_exact_despite_bloom_false_positives(
    unbroadcast, max_bytes
):
    df = unbroadcast.range(-1500, 1500).union(unbroadcast.range(3))
    keys_df = unbroadcast.range(-1500, 1500, 3)
    ids = [*range(-1500, 1500), 0, 1, 2]
    assert_rows(
        row_lists.semi_join(df, keys_df, max_bytes), [(n,) for n in ids if n % 3 == 0]
    )
    assert_rows(
        row_lists.anti_join(df, keys_df, max_bytes), [(n,) for n in ids if n % 3]
    )


def test_bloom_filter_prunes_most_unmatched_rows_before_join(unbroadcast, monkeypatch):
    monkeypatch.setattr(row_lists, "look_up", lambda df, *_: df)
    candidates_df = row_lists.semi_join(
        unbroadcast.range(100_000), unbroadcast.range(5000)
    )
    assert 5000 <= candidates_df.count() < 6000


def test_kept_duplicate_is_deterministic_regardless_of_row_order_and_columns(spark):
    rows = [(1, "twice", "a"), (1, "twice", "b"), (2, "goes", "c"), (3, "stays", "d")]

    def collect_kept_rows(input_rows: list[tuple]) -> list[tuple]:
        map_col = F.create_map(F.lit("key"), F.lit(1)).alias("odd `name")
        docs = documents(spark, input_rows, "source string").select("*", map_col)
        keep_flags_df = docs.select(row_key(), (F.col("doc_id") != 2).alias("kept"))
        return collect_sorted_rows(
            row_lists.select_kept_rows(docs, keep_flags_df).select("doc_id", "source")
        )

    kept_rows = collect_kept_rows(rows)
    assert [doc_id for doc_id, _ in kept_rows] == [1, 3]
    assert collect_kept_rows(rows[::-1]) == kept_rows


def decontaminate(docs):
    benchmark = create_df(
        docs.sparkSession, [(1, generate_text(908, 40))], "item_id long, text string"
    )
    return drop_contaminated(docs, benchmark)


@pytest.mark.parametrize(
    "operator", [drop_near_duplicates, decontaminate, find_exact_duplicates]
)
def test_operator_results_match_with_and_without_broadcast(
    spark, unbroadcast, operator
):
    expected = collect_sorted_rows(operator(documents(spark, EDGE_CASE_ROWS)))
    assert_rows(operator(documents(unbroadcast, EDGE_CASE_ROWS)), expected)
