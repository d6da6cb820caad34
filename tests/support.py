"""Shared test helpers for building small DataFrames and comparing results."""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import date, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from basketry.operators.joins import GROUP_ROWS_SETTING
from basketry.sources.files import list_child_names
from basketry.sources.schemas import PURCHASES
from basketry.sources.scratch import materialize, new_scratch_path

TABLES = (
    "purchases",
    "shoppers",
    "articles",
    "submission_list",
    "article_vectors",
    "shopper_vectors",
    "candidate_feed",
    "score_feed",
)
LATEST_DAY = date(2020, 9, 22)
# Spark config that treats any group of more than 20 rows as too large for a single task.
SMALL_TASK_CONF = {
    GROUP_ROWS_SETTING: "20",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@contextmanager
def prefetch_query_results(
    spark: SparkSession, folder: str, queries: Sequence[Callable]
) -> Iterator[Callable[[Callable], DataFrame]]:
    """Yield a query result getter that prefetches the next few queries, as each uses few cores."""
    futures: dict[Callable, Future] = {}

    def run_query(query: Callable) -> DataFrame:
        return materialize(query(spark, folder))

    def get_result(query: Callable) -> DataFrame:
        for next_query in queries[queries.index(query) :][:6]:
            if next_query not in futures:
                futures[next_query] = pool.submit(run_query, next_query)
        return futures[query].result()

    with ThreadPoolExecutor(4) as pool:
        yield get_result


def list_scratch_entries(spark: SparkSession) -> set[str]:
    """Return the names of all entries currently in the application's scratch directory."""
    return set(
        list_child_names(spark, new_scratch_path(spark, "probe").rpartition("/")[0])
    )


def create_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a local DataFrame via Arrow so that reading it needs no Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def create_purchases_df(
    spark: SparkSession, rows: Iterable[tuple[int, str, int]]
) -> DataFrame:
    """Create a purchases DataFrame from (days before LATEST_DAY, customer, article) tuples."""
    return create_df(
        spark,
        [(LATEST_DAY - timedelta(days_ago), c, a, 0.5, 1) for days_ago, c, a in rows],
        PURCHASES,
    )


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the dataset's tables registered as views."""
    connection = duckdb.connect()
    for table in TABLES:
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM '{folder}/{table}.parquet'"
        )
    return connection


def make_sql_runner(
    folder: str, result_df: DataFrame | None = None
) -> Callable[[str], list[tuple]]:
    """Return a function that runs SQL on the dataset, with `result_df` exposed as `result`."""
    connection = connect_duckdb(folder)
    if result_df is not None:
        connection.register("result", result_df.toArrow())
    return lambda sql: connection.execute(sql).fetchall()


def _sort_key(row: Sequence) -> list:
    exact_keys = [repr(value) for value in row if not isinstance(value, float | list)]
    return exact_keys + [
        f"{value + 0.0:.5e}" for value in row if isinstance(value, float)
    ]


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples in a canonical order."""
    return sorted(
        zip(*[column.to_pylist() for column in df.toArrow().columns]), key=_sort_key
    )


def _close(left: object, right: object, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float | int):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance * 1e-3)
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(
            _close(a, b, 1e-6) for a, b in zip(left, right)
        )
    return left == right


def assert_rows(
    df: DataFrame, expected: Iterable[Sequence], tolerance: float = 1e-9
) -> None:
    """Assert that `df` has exactly the expected rows in any order, floats within `tolerance`."""
    actual = collect_sorted_rows(df)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            _close(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, folder: str, sql: str) -> None:
    cursor = connect_duckdb(folder).execute(sql)
    assert df.columns == [column[0] for column in cursor.description]
    assert_rows(df, cursor.fetchall())
