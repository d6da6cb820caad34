"""Bit-sliced Bloom filters that test a hash for membership in several sets with one lookup."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BYTES = 1 << 25
CELLS_PER_MEMBER = 16
# Odd multipliers for the three multiply-shift hash functions.
_HASH_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93)


def _hash_to_cells(hashes: np.ndarray, num_cells: int) -> Iterator[np.ndarray]:
    shift = np.uint64(65 - num_cells.bit_length())
    for multiplier in _HASH_MULTIPLIERS:
        yield ((hashes * np.uint64(multiplier)) >> shift).view(np.int64)


@dataclass(frozen=True)
class BitSlicedBloomFilter:
    """One filter per set over shared cells: bit s of a cell in plane p belongs to set 8p + s."""

    planes: Broadcast
    false_positive_rates: np.ndarray

    def masks(self, hashes: np.ndarray) -> Iterator[np.ndarray]:
        """For each plane, yield a one-byte bitmask per hash of the sets that may contain it."""
        planes = self.planes.value
        first, second, third = _hash_to_cells(hashes, planes.shape[1])
        for plane in planes:
            yield plane.take(first) & plane.take(second) & plane.take(third)


def build_bloom_filters(
    members: DataFrame, num_sets: int, max_set_size: int, max_bytes: int = MAX_BYTES
) -> BitSlicedBloomFilter:
    """Build Bloom filters from `members` (hash long, set int), sized for `max_set_size` members.

    Bits are set on the executors; only the final table, at most `max_bytes`, is collected and
    broadcast. Oversized sets get a higher false positive rate but never false negatives.
    """
    num_planes = max(-(-num_sets // 8), 1)
    target_cells = 1 << (CELLS_PER_MEMBER * max_set_size).bit_length()
    num_cells = max(
        min(target_cells, 1 << (max_bytes // num_planes).bit_length() - 1), 8
    )

    def set_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            plane, bit = np.divmod(batch["set"].to_numpy().astype(np.int64), 8)
            for cell in _hash_to_cells(
                batch["hash"].to_numpy().view(np.uint64), num_cells
            ):
                word, byte = np.divmod(plane * num_cells + cell, 8)
                yield pa.record_batch({"word": word, "bits": 1 << (8 * byte + bit)})

    nonzero_words = (
        members.select("hash", "set")
        .mapInArrow(set_bits, "word long, bits long")
        .groupBy("word")
        .agg(F.bit_or("bits").alias("bits"))
        .toArrow()
    )
    words = np.zeros(num_planes * num_cells // 8, "<i8")
    words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    planes = words.view(np.uint8).reshape(num_planes, num_cells)
    bit_counts = [
        np.count_nonzero(planes[set_id // 8] & (1 << set_id % 8))
        for set_id in range(num_sets)
    ]
    false_positive_rates = (np.array(bit_counts) / num_cells) ** len(_HASH_MULTIPLIERS)
    return BitSlicedBloomFilter(
        members.sparkSession.sparkContext.broadcast(planes), false_positive_rates
    )
