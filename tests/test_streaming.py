"""Tests for streaming queries with late data, restarts and crash recovery."""

import os
from datetime import date
from functools import partial

import pytest

from basketry.sources.schemas import SCORE_FEED
from basketry.sources.tables import VersionedTable
from basketry.streaming import predictions, purchases
from basketry.streaming.upserts import FileStreamSource
from tests.shuffles import get_query_plan
from tests.support import (
    assert_rows,
    create_df,
    create_purchases_df,
    list_scratch_entries,
)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that writes a DataFrame as one input file and runs the stream.

    The helper then deletes the last checkpoint commit and reruns the stream to simulate a crash.
    """

    def run_with_replay(start_query, df) -> str:
        df.coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
        source = FileStreamSource(spark, f"{tmp_path}/in", f"{tmp_path}/checkpoint")
        start_query(source, f"{tmp_path}/out").awaitTermination()
        commits_dir = tmp_path / "checkpoint" / "commits"
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for path in commits_dir.glob(f"*{last_batch_id}*"):
            path.unlink()
        start_query(source, f"{tmp_path}/out").awaitTermination()
        return f"{tmp_path}/out"

    return run_with_replay


def test_purchases_are_ingested_exactly_once(spark, deliver):
    deliver(
        purchases.ingest_purchases,
        create_purchases_df(spark, [(0, "a", 1), (0, "a", 1)]),
    )
    log_path = deliver(
        purchases.ingest_purchases,
        create_purchases_df(spark, [(6, "b", 1), (700, "a", 1)]),
    )
    recent_range = (date(2020, 9, 16), date(2020, 9, 22))
    late_range = (date(2018, 10, 23),) * 2
    assert_rows(
        purchases.summarize_purchase_log(spark, log_path),
        [(1, 1, 3, 2, 1.5, *recent_range), (101, 1, 1, 1, 0.5, *late_range)],
    )


@pytest.mark.parametrize(("settings", "units"), [({}, 2), ({"max_file_age": "30d"}, 1)])
def test_old_file_is_read_unless_max_file_age_is_set(spark, tmp_path, settings, units):
    source = FileStreamSource(
        spark, f"{tmp_path}/in", f"{tmp_path}/checkpoint", **settings
    )
    for mtime in (1_700_000_000, 1_600_000_000):
        existing_files = set(tmp_path.glob("in/*.parquet"))
        create_purchases_df(spark, [(0, "a", 1)]).coalesce(1).write.mode(
            "append"
        ).parquet(source.folder)
        (new_file,) = set(tmp_path.glob("in/*.parquet")) - existing_files
        os.utime(new_file, (mtime, mtime))
        purchases.ingest_purchases(source, f"{tmp_path}/out").awaitTermination()
    assert spark.read.parquet(f"{tmp_path}/out").count() == units


def test_late_data_does_not_move_order_history_window_back(spark, deliver):
    def upsert_and_read(rows: list[tuple]):
        table_path = deliver(
            purchases.upsert_order_history, create_purchases_df(spark, rows)
        )
        return purchases.read_order_history(spark, table_path).drop("last_bought")

    inactive_customer_row = ("quiet", 9, 0.0)
    assert_rows(
        upsert_and_read([(20, "a", 1), (14, "a", 2), (500, "quiet", 9)]),
        [("a", 1, -6.0), ("a", 2, 0.0), inactive_customer_row],
    )
    assert_rows(
        upsert_and_read([(13, "a", 3)]),
        [("a", 2, -1.0), ("a", 3, 0.0), inactive_customer_row],
    )
    assert_rows(
        upsert_and_read([(19, "a", 4), (18, "a", 3), (99, "a", 5)]),
        [("a", 2, -1.0), ("a", 3, 0.0), ("a", 4, -6.0), inactive_customer_row],
    )


def test_batch_writes_only_updated_customers_until_compaction(spark, deliver):
    start_query = partial(purchases.upsert_order_history, compact_every=2)
    deliver(
        start_query, create_purchases_df(spark, [(30, str(n), n) for n in range(100)])
    )
    table = VersionedTable(
        spark, deliver(start_query, create_purchases_df(spark, [(0, "7", 1)])), "batch"
    )
    assert_rows(table.read([1]).select("customer_id", "article_id"), [("7", 1)])

    scratch_entries_before = list_scratch_entries(spark)
    deliver(start_query, create_purchases_df(spark, [(0, "8", 2)]))
    assert list_scratch_entries(spark) == scratch_entries_before
    expected = [(str(n), {7: 1, 8: 2}.get(n, n), 2) for n in range(100)]
    assert_rows(table.read().select("customer_id", "article_id", "batch"), expected)
    assert len(table.superseded()) == 2


def test_late_purchase_updates_weekly_trend(spark, deliver):
    table_path = deliver(
        purchases.upsert_weekly_sales,
        create_purchases_df(
            spark, [(0, "a", 1)] * 3 + [(0, "a", 2)] * 2 + [(7, "a", 1)]
        ),
    )
    assert_rows(purchases.read_weekly_trends(spark, table_path), [(1, 1, 1, 3, 1, 2.0)])
    deliver(
        purchases.upsert_weekly_sales,
        create_purchases_df(spark, [(8, "b", 1), (13, "b", 2)]),
    )
    assert_rows(purchases.read_weekly_trends(spark, table_path), [(1, 1, 2, 2, 1, 1.0)])


def test_evicted_article_reenters_top_n_with_higher_score(spark, deliver):
    initial_scores_df = create_df(
        spark, [("a", n, float(n), "m", 0) for n in range(1, 15)], SCORE_FEED
    )
    deliver(predictions.upsert_predictions, initial_scores_df)
    table_path = deliver(
        predictions.upsert_predictions,
        initial_scores_df.union(
            create_df(
                spark, [("a", 1, 14.0, "m", 0), ("a", 14, 0.0, "m", 0)], SCORE_FEED
            )
        ),
    )
    assert_rows(
        predictions.read_stored_predictions(spark, table_path),
        [(0, "m", "a", "1 14 13 12 11 10 9 8 7 6 5 4", 4.0)],
    )


def test_table_rejects_stream_with_different_checkpoint(spark, deliver, tmp_path):
    table_path = deliver(
        purchases.upsert_weekly_sales, create_purchases_df(spark, [(0, "a", 1)])
    )
    new_source = FileStreamSource(
        spark, f"{tmp_path}/in", f"{tmp_path}/other-checkpoint"
    )
    with pytest.raises(Exception, match="does not belong"):
        purchases.upsert_weekly_sales(new_source, table_path).awaitTermination()


def test_prediction_upsert_does_not_shuffle_by_article_id(spark, deliver, monkeypatch):
    deliver(
        predictions.upsert_predictions,
        create_df(spark, [("a", 1, 1.0, "m", 0)], SCORE_FEED),
    )
    plans, original_write = [], VersionedTable.write

    def capture_plan_and_write(table, df, *args, **kwargs):
        plans.append(get_query_plan(df))
        original_write(table, df, *args, **kwargs)

    monkeypatch.setattr(VersionedTable, "write", capture_plan_and_write)
    new_scores_df = create_df(spark, [("a", 2, 2.0, "m", 0)], SCORE_FEED)
    table_path = deliver(predictions.upsert_predictions, new_scores_df)
    assert_rows(
        predictions.read_stored_predictions(spark, table_path),
        [(0, "m", "a", "2 1", 1.0)],
    )
    shuffles = [line for line in plans[0].splitlines() if "hashpartitioning" in line]
    assert shuffles and not any("article_id" in line for line in shuffles)
