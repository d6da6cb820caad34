"""LSH keys from the binary Golay code: fingerprints within Hamming distance 4 always share a key.

The code is perfect: every 23-bit word lies within 3 bits of exactly one of 4096 codewords, its
*nearest* codeword. Define its *nearby* codewords as the one or six within 4 bits of it. Then

- words 1 bit apart each have the other's nearest codeword nearby, and
- words 2 bits apart share a nearby codeword, the one nearest to a word between them.

A fingerprint is split into three segments. Four differing bits are distributed in one of two ways:

1. One segment has none, so another has at most 2. The key combines the matching segment with a
   nearby codeword of the other.
2. Two segments have 1 each and the third at most 2. The key combines a nearby codeword of every
   segment, at least one of which is the nearest.

This yields about 100 keys of 33 to 36 bits, long enough to keep collisions between unrelated
fingerprints rare even among billions. A single codeword would give only 4096 buckets.
"""

from itertools import combinations, permutations, product

import numpy as np

MAX_DISTANCE = 4
WORD_BITS = 23
INDEX_BITS = 12
CHECK_BITS = 11
NEARBY = 6
# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR_POLYNOMIAL = 0b110001110101
# The bit offset and width of each fingerprint segment.
SEGMENTS = ((0, 21), (21, 21), (42, 22))


def compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return each 23-bit word modulo the generator polynomial; codewords have syndrome zero."""
    for shift in reversed(range(INDEX_BITS)):
        words = words ^ ((words >> (shift + CHECK_BITS)) & 1) * (
            GENERATOR_POLYNOMIAL << shift
        )
    return words


def _build_correction_table() -> np.ndarray:
    """Map each syndrome to its error patterns of up to 4 bits, lowest Hamming weight first."""
    error_patterns = [
        sum(1 << bit for bit in bits)
        for weight in range(5)
        for bits in combinations(range(WORD_BITS), weight)
    ]
    table = [[] for _ in range(1 << CHECK_BITS)]
    for pattern, syndrome in zip(
        error_patterns, compute_syndromes(np.array(error_patterns))
    ):
        table[syndrome].append(pattern)
    return np.array([row * (NEARBY // len(row)) for row in table], np.int32)


_CORRECTION_TABLE = _build_correction_table()


def find_nearby_codewords(words: np.ndarray) -> np.ndarray:
    """Return six codeword indices per word, nearest first; a single match is repeated six times."""
    return (words[:, None] ^ _CORRECTION_TABLE[compute_syndromes(words)]) >> CHECK_BITS


def compute_lsh_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each signed 64-bit fingerprint's distinct keys, and each key's fingerprint index."""
    segments = [
        (fingerprints >> offset) & ((1 << width) - 1) for offset, width in SEGMENTS
    ]
    codewords = [find_nearby_codewords(segment) for segment in segments]
    tables = [
        table_id << 3 * INDEX_BITS
        | segments[exact][:, None] << INDEX_BITS
        | codewords[fuzzy]
        for table_id, (exact, fuzzy) in enumerate(permutations(range(3), 2), start=1)
    ]
    combos = np.array(
        [combo for combo in product(range(NEARBY), repeat=3) if 0 in combo]
    )
    tables.append(
        sum(codewords[i][:, combos[:, i]] << i * INDEX_BITS for i in range(3))
    )
    keys = np.sort(np.hstack(tables), axis=1)
    is_distinct = np.diff(keys, axis=1, prepend=-1) != 0
    return keys[is_distinct], np.nonzero(is_distinct)[0]
