"""Executor-side text utilities: size-bounded batch slicing and vectorized word tokenization."""

import unicodedata
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from basketry.llm.documents import null_to_empty

SLICE_BYTES = 1 << 18
HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
_STANDALONE_FLAG = 1 << 21


def slice_bounds(lengths: Sequence[int]) -> list[tuple[int, int]]:
    """Return (start, stop) row ranges whose `lengths` sum to roughly SLICE_BYTES each."""
    if len(lengths) == 0:
        return []
    ends = np.cumsum(np.asarray(lengths, np.int64) + 1)
    split_points = np.flatnonzero(np.diff(ends // SLICE_BYTES)) + 1
    return list(pairwise([0, *split_points.tolist(), len(ends)]))


def iter_text_slices(column: pa.Array) -> Iterator[tuple[int, list[str]]]:
    """Yield (start row index, texts) for each slice of a column, which must not contain nulls."""
    for start, stop in slice_bounds(pc.binary_length(column).to_numpy()):
        yield start, [
            str(text.as_buffer(), "utf-8", "replace") for text in column[start:stop]
        ]


def map_texts(
    text: Column | str, batch_fn: Callable[[list[str]], Iterable], return_type: str
) -> Column:
    """Apply `batch_fn` to each slice of a text column in an Arrow UDF.

    `batch_fn` must return one value per text, of the DDL type `return_type`.
    """
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    @F.arrow_udf(spark_type)
    def map_slices(column: pa.Array) -> pa.Array:
        chunks = [
            pa.array(batch_fn(texts), arrow_type)
            for _, texts in iter_text_slices(column)
        ]
        return pa.chunked_array(chunks, arrow_type).combine_chunks()

    return map_slices(null_to_empty(text))


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective uint64 bit mixer in which each input bit affects all output bits."""
    values = (values ^ (values >> 32)) * HASH_BASE
    return values ^ (values >> 29)


def encode_characters(
    texts: Sequence[str], encode_char: Callable[[str], int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the character codes of the concatenated texts and each text's start offset.

    Texts are separated and surrounded by a space. `encode_char` is called once per distinct
    character. The offsets array ends with the total length.
    """
    joined = " ".join(["", *texts, ""])
    code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32).astype(np.intp)
    lookup = np.bincount(code_points).astype(np.uint32)
    distinct_points = np.flatnonzero(lookup)
    lookup[distinct_points] = [
        encode_char(chr(point)) for point in distinct_points.tolist()
    ]
    return lookup[code_points], np.cumsum([1, *(len(text) + 1 for text in texts)])


def _word_character_code(character: str) -> int:
    if unicodedata.category(character)[0] not in "LMN":
        return 0
    is_wide = unicodedata.east_asian_width(character) == "W"
    return ord(character.lower()[0]) | (_STANDALONE_FLAG if is_wide else 0)


class TokenizedTexts:
    """A batch of texts tokenized into case-insensitive words, stored in flat arrays.

    A word is a run of letters, marks and digits, or a single wide East Asian character, since those
    scripts do not separate words with spaces. Text i contains words `bounds[i]:bounds[i + 1]`.
    """

    def __init__(self, texts: Sequence[str]):
        codes, self._origins = encode_characters(texts, _word_character_code)
        is_word_char = codes != 0
        is_joinable = is_word_char & (codes < _STANDALONE_FLAG)
        is_boundary = ~(is_joinable[1:] & is_joinable[:-1])
        self.starts = np.flatnonzero(is_word_char[1:] & is_boundary) + 1
        self.ends = np.flatnonzero(is_word_char[:-1] & is_boundary) + 1
        self.bounds = np.searchsorted(self.starts, self._origins)
        self.owners = np.repeat(np.arange(len(texts)), np.diff(self.bounds))
        self._powers = np.cumprod(np.broadcast_to(HASH_BASE, len(codes)))
        self._sums = codes * self._powers
        np.cumsum(self._sums, out=self._sums)

    def __len__(self) -> int:
        return len(self.starts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return self.piece_hashes(self.starts, self.ends)

    def piece_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return position-independent polynomial hashes of the given word substrings."""
        inverse_power = np.uint64(pow(int(HASH_BASE), -len(self._powers), 1 << 64))
        sums = self._sums[ends - 1] - self._sums[starts - 1]
        return mix_hash64(sums * self._powers[-starts] * inverse_power)

    def offsets(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's start and end offsets within its own text, in code points."""
        text_starts = self._origins[self.owners]
        return self.starts - text_starts, self.ends - text_starts
