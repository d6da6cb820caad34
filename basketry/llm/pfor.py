"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers, in blocks of 128.

Each block has the following layout, with all numbers little-endian:

    base         4 bytes   the block's minimum, which is subtracted from every value
    width        1 byte    the bit width of the delta at the chosen percentile
    exceptions   1 byte    the number of deltas that exceed that width
    patch size   1 byte    the number of bytes used for an exception's high bits
    packed       16 bytes per bit of width: the low bits of all deltas, least significant first
    patches      for each exception, its position in the block (1 byte) and its high bits

The last block is padded with its minimum. An index of block byte offsets allows random access:
any block can be decoded without reading the others.
"""

import math

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from basketry.functions.arrays import concat_ranges

BLOCK_SIZE = 128
HEADER_DTYPE = np.dtype(
    [("base", "<u4"), ("width", "u1"), ("exceptions", "u1"), ("patch_size", "u1")]
)
_BYTES_PER_BIT = BLOCK_SIZE // 8


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1]


def _pack_bits(values: np.ndarray, width: int) -> np.ndarray:
    """Pack the low `width` bits of each row's values into a row of bytes."""
    lanes = (values & np.uint32((1 << width) - 1)).reshape(-1, 32).T.copy()
    words = np.zeros((width + 1, lanes.shape[1]), "<u4")
    for lane, lane_values in enumerate(lanes):
        word, shift = divmod(lane * width, 32)
        words[word] |= lane_values << shift
        if shift + width > 32:
            words[word + 1] |= lane_values >> (32 - shift)
    return words[:width].T.copy().view(np.uint8).reshape(len(values), -1)


def _unpack_bits(packed: np.ndarray, width: int) -> np.ndarray:
    words = packed.view("<u4").reshape(-1, width).T.copy()
    lanes = np.empty((32, words.shape[1]), np.uint32)
    for lane in range(32):
        word, shift = divmod(lane * width, 32)
        lanes[lane] = words[word] >> shift
        if shift + width > 32:
            lanes[lane] |= words[word + 1] << (32 - shift)
    return lanes.T.reshape(-1, BLOCK_SIZE) & np.uint32((1 << width) - 1)


def _block_sizes(headers: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each block's size in bytes before its patches, patch count, and bytes per patch."""
    width, patch_count, patch_size = (
        headers[field].astype(np.int64) for field in HEADER_DTYPE.names[1:]
    )
    return HEADER_DTYPE.itemsize + _BYTES_PER_BIT * width, patch_count, 1 + patch_size


def _patch_offsets(
    headers: np.ndarray, block_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the block index and byte offset of every patch."""
    prefix_bytes, patch_count, patch_bytes = _block_sizes(headers)
    block_ids = np.repeat(np.arange(len(headers)), patch_count)
    patch_indices = concat_ranges(np.zeros_like(patch_count), patch_count)
    return (
        block_ids,
        (block_offsets + prefix_bytes)[block_ids]
        + patch_indices * patch_bytes[block_ids],
    )


def encode_blocks(
    values: np.ndarray, percentile: float = 90
) -> tuple[bytes, np.ndarray]:
    """Encode a non-empty array, returning the encoded bytes and each block's byte offset."""
    pad_length = -len(values) % BLOCK_SIZE
    padding = np.full(pad_length, values[-(BLOCK_SIZE - pad_length) :].min(), np.uint32)
    blocks = np.concatenate([values.astype(np.uint32), padding]).reshape(-1, BLOCK_SIZE)
    sorted_blocks = np.sort(blocks, axis=1)
    base = sorted_blocks[:, 0]
    cutoff = sorted_blocks[:, max(math.ceil(BLOCK_SIZE * percentile / 100), 1) - 1]
    deltas = blocks - base[:, None]

    headers = np.empty(len(blocks), HEADER_DTYPE)
    headers["base"], headers["width"] = base, _bit_lengths(cutoff - base)
    high_bits = deltas >> headers["width"].astype(np.uint32)[:, None]
    exception_indices = np.flatnonzero(high_bits != 0)
    headers["exceptions"] = np.bincount(
        exception_indices // BLOCK_SIZE, minlength=len(blocks)
    )
    headers["patch_size"] = (
        _bit_lengths((sorted_blocks[:, -1] - base) >> headers["width"]) + 7
    ) // 8

    prefix_bytes, patch_count, patch_bytes = _block_sizes(headers)
    block_ends = np.cumsum(prefix_bytes + patch_count * patch_bytes)
    block_offsets = np.r_[0, block_ends[:-1]]
    output = np.empty(block_ends[-1], np.uint8)

    def write_rows(offsets: np.ndarray, rows: np.ndarray) -> None:
        sliding_window_view(output, rows.shape[1], writeable=True)[offsets] = rows

    write_rows(block_offsets, headers.view(np.uint8).reshape(len(blocks), -1))
    for width in set(headers["width"].tolist()) - {0}:
        has_width = headers["width"] == width
        write_rows(
            block_offsets[has_width] + HEADER_DTYPE.itemsize,
            _pack_bits(deltas[has_width], width),
        )
    block_ids, patch_offsets = _patch_offsets(headers, block_offsets)
    output[patch_offsets] = exception_indices % BLOCK_SIZE
    for byte in range(headers["patch_size"].max()):
        has_byte = headers["patch_size"][block_ids] > byte
        output[patch_offsets[has_byte] + 1 + byte] = (
            high_bits.ravel()[exception_indices[has_byte]] >> 8 * byte
        ) & 0xFF
    return output.tobytes(), block_offsets


def decode_blocks(encoded: bytes, block_offsets: np.ndarray) -> np.ndarray:
    """Decode the blocks at `block_offsets` into one flat array, with 128 values per block."""
    data = np.frombuffer(encoded, np.uint8)
    headers = (
        sliding_window_view(data, HEADER_DTYPE.itemsize)[block_offsets]
        .view(HEADER_DTYPE)
        .ravel()
    )
    values = np.zeros((len(block_offsets), BLOCK_SIZE), "<u4")
    for width in set(headers["width"].tolist()) - {0}:
        has_width = headers["width"] == width
        packed = sliding_window_view(data, _BYTES_PER_BIT * width)[
            block_offsets[has_width] + HEADER_DTYPE.itemsize
        ]
        values[has_width] = _unpack_bits(packed, width)
    block_ids, patch_offsets = _patch_offsets(headers, block_offsets)
    high_bits = np.zeros(len(block_ids), np.uint32)
    for byte in range(headers["patch_size"].max(initial=0)):
        has_byte = headers["patch_size"][block_ids] > byte
        high_bits[has_byte] |= (
            data[patch_offsets[has_byte] + 1 + byte].astype(np.uint32) << 8 * byte
        )
    values[block_ids, data[patch_offsets]] |= high_bits << headers["width"][block_ids]
    values += headers["base"][:, None]
    return values.ravel()
