"""Tests for the calendar, column expressions and array helpers."""

from datetime import date

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from basketry.functions import arrays
from basketry.functions.lists import format_prediction
from basketry.functions.vectors import dot
from basketry.functions.weeks import DEFAULT_CALENDAR, Calendar
from tests.support import assert_rows, create_df, create_purchases_df

given_seed = given(st.integers(0, 2**32))
fast_settings = settings(max_examples=40, deadline=None, database=None)


def test_weeks_count_backwards():
    assert DEFAULT_CALENDAR.bounds(0) == (date(2020, 9, 23), date(2020, 9, 30))
    assert DEFAULT_CALENDAR.bounds(2) == (date(2020, 9, 9), date(2020, 9, 16))
    assert DEFAULT_CALENDAR.training_start == date(2020, 8, 19)
    assert Calendar(date(2024, 3, 3)).first_day(0) == date(2024, 2, 26)


def test_week_numbers_change_at_boundaries_and_can_be_negative(spark):
    purchases_df = create_purchases_df(
        spark, [(days_ago, "a", days_ago) for days_ago in (-8, -7, -1, 0, 6, 7, 14)]
    )
    expected = [(-8, -1), (-7, 0), (-1, 0), (0, 1), (6, 1), (7, 2), (14, 3)]
    assert_rows(
        DEFAULT_CALENDAR.with_week(purchases_df).select("article_id", "week"), expected
    )
    assert_rows(
        DEFAULT_CALENDAR.with_week(purchases_df, [1, 3]).select("article_id"),
        [(0,), (6,), (14,)],
    )


def test_format_prediction_joins_prefixed_ids(spark):
    ids_df = create_df(spark, [([5, 2**40],), ([],), (None,)], "ids array<bigint>")
    assert_rows(
        ids_df.select(format_prediction(F.col("ids"), "0")),
        [(f"05 0{2**40}",), ("",), ("",)],
    )


def test_dot_is_null_when_a_vector_is_null(spark):
    rows = [
        (1, [1.0, 2.0], [3.0, -0.5]),
        (2, None, [1.0, 1.0]),
        (3, [0.0, 0.0], [1.0, 1.0]),
    ]
    vectors_df = create_df(spark, rows, "id int, a array<float>, b array<float>")
    assert_rows(vectors_df.select("id", dot("a", "b")), [(1, 2.0), (2, None), (3, 0.0)])


@fast_settings
@given_seed
def test_sparse_dense_matmul_matches_dense_matmul(seed):
    rng = np.random.default_rng(seed)
    sparse = rng.normal(size=(9, 7)) * (rng.random((9, 7)) < 0.3)
    dense = rng.normal(size=(7, 3))
    rows, columns = sparse.nonzero()
    product = arrays.sparse_dense_matmul(
        (sparse != 0).sum(1), columns, sparse[rows, columns], dense
    )
    np.testing.assert_allclose(product, sparse @ dense, atol=1e-12)


@fast_settings
@given_seed
def test_scatter_add_rows_accumulates_duplicate_indices(seed):
    rng = np.random.default_rng(seed)
    row_indices = rng.integers(0, 5, seed % 12)
    updates = rng.normal(size=(seed % 12, 3))
    result = np.ones((5, 3))
    expected = np.ones((5, 3))
    arrays.scatter_add_rows(result, row_indices, updates)
    np.add.at(expected, row_indices, updates)
    np.testing.assert_allclose(result, expected, atol=1e-12)


@fast_settings
@given_seed
def test_top_n_columns_breaks_ties_by_lowest_index(seed):
    scores = np.random.default_rng(seed).choice([-2.5, -0.0, 0.0, 1e-30, 3.0], (4, 9))
    n = 1 + seed % 11
    assert (
        arrays.top_n_columns(scores, n) == np.argsort(-scores, kind="stable")[:, :n]
    ).all()


def test_matrices_round_trip_through_sliced_and_chunked_arrays():
    matrix = np.arange(12, dtype=np.float32).reshape(4, 3)
    binary_array = arrays.matrix_to_bytes(matrix)
    list_array = arrays.matrix_to_lists(matrix)
    assert (arrays.bytes_to_matrix(binary_array[1:3]) == matrix[1:3]).all()
    assert (
        arrays.bytes_to_matrix(binary_array.cast(pa.large_binary())) == matrix
    ).all()
    assert (
        arrays.lists_to_matrix(pa.chunked_array([list_array[1:2], list_array[2:]]))
        == matrix[1:]
    ).all()
