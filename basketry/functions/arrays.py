"""Arrow/NumPy conversions and array helpers used inside Spark tasks."""

import pickle
from collections.abc import Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Values = pa.Array | pa.ChunkedArray

_CACHE_BLOCK_ROWS = 512


def _whole(column: Values) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def flatten_lists(column: Values) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened elements of a list column and the length of each list."""
    lists = _whole(column)
    return lists.flatten(), lists.value_lengths().to_numpy().astype(np.int64)


def factorize_ids(ids: Values) -> tuple[pa.Array, np.ndarray]:
    """Return the sorted unique ids and the index of each input id among them."""
    unique_ids = pc.unique(ids).sort()
    return unique_ids, pc.index_in(ids, unique_ids).to_numpy()


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + length)."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )


def iter_group_chunks(
    group_ids: np.ndarray, costs: np.ndarray, target_cost: int
) -> Iterator[slice]:
    """Slice rows sorted by `group_ids` into chunks of about `target_cost`, keeping groups intact."""
    group_starts = np.flatnonzero(np.diff(group_ids, prepend=-1))
    cost_offsets = (np.cumsum(costs) - costs)[group_starts]
    chunk_starts = group_starts[
        np.unique(cost_offsets // target_cost, return_index=True)[1]
    ]
    return (
        slice(start, stop)
        for start, stop in zip(chunk_starts, [*chunk_starts[1:], len(group_ids)])
    )


def lists_to_matrix(column: Values) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix."""
    return _whole(column).flatten().to_numpy().reshape(len(column), -1)


def matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def bytes_to_matrix(column: Values) -> np.ndarray:
    """Convert a non-empty binary column of packed float32 vectors to a matrix."""
    packed = _whole(column)
    _, offset_buffer, data = packed.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int64 if pa.types.is_large_binary(packed.type) else np.int32
    )
    start = offsets[packed.offset]
    stop = offsets[packed.offset + len(packed)]
    return np.frombuffer(data[start:stop], np.float32).reshape(len(packed), -1)


def matrix_to_bytes(matrix: np.ndarray) -> pa.Array:
    data = pa.py_buffer(np.ascontiguousarray(matrix, np.float32))
    fixed_width = pa.Array.from_buffers(
        pa.binary(4 * matrix.shape[1]), len(matrix), [None, data]
    )
    return fixed_width.cast(pa.binary())


def pickle_column(values: Iterable[Any]) -> pa.Array:
    """Pickle each value into one row of a binary column, for passing arrays between tasks."""
    return pa.array(
        [pickle.dumps(value, pickle.HIGHEST_PROTOCOL) for value in values], pa.binary()
    )


def unpickle_column(column: Values) -> list[Any]:
    return [pickle.loads(value.as_buffer()) for value in column]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def sparse_dense_matmul(
    row_lengths: np.ndarray,
    col_indices: np.ndarray,
    values: np.ndarray | None,
    dense: np.ndarray,
    dtype: type | None = None,
) -> np.ndarray:
    """Multiply a CSR-style sparse matrix by `dense`.

    Row i consists of the next `row_lengths[i]` entries of `col_indices` and `values` (all ones
    if None). Rows of equal length are batched into dense blocks sized to fit the CPU cache.
    """
    result = np.empty((len(row_lengths), dense.shape[1]), dtype or dense.dtype)
    row_starts = np.cumsum(row_lengths) - row_lengths
    length_order = np.argsort(row_lengths, kind="stable")
    for bucket in np.split(
        length_order, np.flatnonzero(np.diff(row_lengths[length_order])) + 1
    ):
        length = row_lengths[bucket[0]]
        block_size = max(_CACHE_BLOCK_ROWS // max(length, 1), 1)
        for block_start in range(0, len(bucket), block_size):
            rows = bucket[block_start : block_start + block_size]
            entries = row_starts[rows, None] + np.arange(length)
            gathered = dense[col_indices[entries]]
            result[rows] = (
                gathered.sum(1)
                if values is None
                else (values[entries][:, None] @ gathered)[:, 0]
            )
    return result


def scatter_add_rows(matrix: np.ndarray, rows: np.ndarray, updates: np.ndarray) -> None:
    """Apply `matrix[rows] += updates` in place, accumulating updates for duplicate row indices."""
    unique_rows, first_indices, inverse = np.unique(
        rows, return_index=True, return_inverse=True
    )
    matrix[unique_rows] += updates[first_indices]
    dup_indices = np.flatnonzero(first_indices[inverse] != np.arange(len(rows)))
    dup_rows = np.unique(rows[dup_indices])
    matrix[dup_rows] += (dup_rows[:, None] == rows[dup_indices]).astype(
        matrix.dtype
    ) @ updates[dup_indices]


def top_n_columns(scores: np.ndarray, n: int) -> np.ndarray:
    """Return each row's top `n` column indices by descending float32 score, then lowest index."""
    num_cols = scores.shape[1]
    bits = (np.float32(0) - scores.astype(np.float32)).view(np.int32)
    # Map the negated scores to order-preserving integers and append the column as a tiebreaker.
    keys = np.where(bits < 0, bits ^ 0x7FFFFFFF, bits).astype(
        np.int64
    ) * num_cols + np.arange(num_cols)
    if n < num_cols:
        keys = np.partition(keys, n - 1, axis=1)[:, :n]
    return np.sort(keys, axis=1) % num_cols
