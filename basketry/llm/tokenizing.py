"""Encode texts as token ids on executors, using a Hugging Face `tokenizers` file."""

import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched, chain
from pathlib import Path
from string import ascii_letters
from typing import Self

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from basketry.functions.arrays import concat_ranges
from basketry.llm.texts import mix_hash64

_KEY_BYTES = 24
# Cache key padding masks, indexed by word length. 0xFF never occurs in valid UTF-8.
_PADDING = np.triu(np.full((_KEY_BYTES + 1, _KEY_BYTES), 0xFF, np.uint8)).view(
    np.uint64
)
_BLANK, _LETTER, _MARK, _OTHER = range(4)
_BYTE_CLASSES = np.full(256, _OTHER, np.uint8)
_BYTE_CLASSES[list(b" \t\n\v\f\r")] = _BLANK
_BYTE_CLASSES[list(ascii_letters.encode())] = _LETTER
_BYTE_CLASSES[list(b".,")] = _MARK
_SLOT_BITS = 22
_BATCH_SIZE = 1024
# Covers every ASCII whitespace character and the kinds of words that tokenizers special-case.
_PROBE_TEXT = (
    " It's 'tis a-b\t12 34\n\nA.b,c.. ,, \r\nÉ \u0301e\vΣ ΑΣ\f中 文  The end.) "
)

Encoded = tuple[np.ndarray, np.ndarray]


def _flatten(ids: list[list[int]]) -> Encoded:
    """Return the concatenated ids and the length of each list."""
    return np.fromiter(chain.from_iterable(ids), np.uint32), np.fromiter(
        map(len, ids), np.int64
    )


def _ids(tokenizer: Tokenizer, texts: Iterable[str]) -> Iterator[list[int]]:
    for batch in batched(texts, _BATCH_SIZE):
        yield from (
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(batch, add_special_tokens=False)
        )


def _encode(tokenizer: Tokenizer, texts: list[str]) -> Encoded:
    return _flatten(list(_ids(tokenizer, texts)))


def _encode_words(tokenizer: Tokenizer, words: list[str]) -> Encoded:
    """Encode words, passing a-z words directly to the model since they need no preprocessing."""
    plain_mask = [
        word.isascii() and word.isalpha() and word.islower() for word in words
    ]
    fallback_ids = _ids(
        tokenizer, [word for word, is_plain in zip(words, plain_mask) if not is_plain]
    )
    tokenize = tokenizer.model.tokenize
    ids = [
        [token.id for token in tokenize(word)] if is_plain else next(fallback_ids)
        for word, is_plain in zip(words, plain_mask)
    ]
    return _flatten(ids)


def _split(data: bytearray) -> tuple[np.ndarray, np.ndarray]:
    """Return word start and end offsets, lowercasing each word's first letter in place.

    Words end at whitespace, and where a period or comma follows a letter.
    """
    classes = np.frombuffer(data.translate(_BYTE_CLASSES.tobytes()), np.uint8)
    before, after = classes[:-1], classes[1:]
    is_boundary = (
        (before == _BLANK) | (after == _BLANK) | (before == _LETTER) & (after == _MARK)
    )
    starts = np.flatnonzero(is_boundary & (after != _BLANK)) + 1
    # Preserve case before a possible combining mark, because it affects Unicode composition.
    initials = starts[(classes[starts] == _LETTER) & (classes[starts + 1] != _OTHER)]
    np.frombuffer(data, np.uint8)[initials] |= ord("a") - ord("A")
    return starts, np.flatnonzero(is_boundary & (before != _BLANK)) + 1


class WordCache:
    """Word-level encoding cache that calls the tokenizer only on cache misses.

    Stores about `capacity` ids in flat arrays and is cleared when full. A word's hash selects its
    slot and its bytes must match the slot's key, so a hash collision only causes a cache miss.
    """

    def __init__(self, tokenizer: Tokenizer, capacity: int = 8_000_000):
        self._tokenizer = tokenizer
        self._capacity = capacity
        self._forget()

    def _forget(self) -> None:
        self._slots = np.zeros(1 << _SLOT_BITS, np.int32)
        self._keys = _PADDING[:1].copy()
        self._ends = np.zeros(1, np.int32)
        self._ids = np.zeros(0, np.uint32)

    def _remember(self, keys: np.ndarray, words: list[str]) -> np.ndarray:
        """Tokenize and cache the words, and return their entry indices."""
        ids, lengths = _encode_words(self._tokenizer, words)
        ends = len(self._ids) + np.cumsum(lengths)
        for stored, new_values in (
            (self._keys, keys),
            (self._ends, ends),
            (self._ids, ids),
        ):
            old_size = len(stored)
            stored.resize(
                (old_size + len(new_values), *new_values.shape[1:]), refcheck=False
            )
            stored[old_size:] = new_values
        return np.arange(len(self._keys) - len(keys), len(self._keys))

    def _entries(
        self, data: bytearray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        keys = sliding_window_view(np.frombuffer(data, np.uint8), _KEY_BYTES)[starts]
        keys = keys.view(np.uint64) | _PADDING.take(ends - starts, axis=0, mode="clip")
        hashes = mix_hash64(
            mix_hash64(mix_hash64(keys[:, 0]) + keys[:, 1]) + keys[:, 2]
        )
        slots = (hashes >> (64 - _SLOT_BITS)).view(np.int64)
        entries = self._slots[slots]
        fits_key = ends - starts < _KEY_BYTES
        key_diff = self._keys.take(entries, axis=0) ^ keys
        misses = np.flatnonzero(
            key_diff[:, 0] | key_diff[:, 1] | key_diff[:, 2] | ~fits_key
        )
        text, first_seen = bytes(data), {}
        spans = zip(misses.tolist(), starts[misses].tolist(), ends[misses].tolist())
        first_indices = [
            first_seen.setdefault(text[start:end], i) for i, start, end in spans
        ]
        unique_misses = np.fromiter(first_seen.values(), np.int64)
        entries[unique_misses] = self._remember(
            keys[unique_misses], [word.decode() for word in first_seen]
        )
        entries[misses] = entries[first_indices]
        self._slots[slots[unique_misses]] = entries[unique_misses]
        return entries

    def encode(self, texts: list[str]) -> Encoded:
        if len(self._ids) + len(self._keys) > self._capacity:
            self._forget()
        utf8_texts = [text.encode() for text in texts]
        data = bytearray(b" ").join([b"", *utf8_texts, b" " * _KEY_BYTES])
        starts, ends = _split(data)
        entries = self._entries(data, starts, ends)
        id_starts = self._ends[entries - 1]
        lengths = self._ends[entries] - id_starts
        text_bounds = np.searchsorted(
            starts, np.cumsum([1, *(len(text) + 1 for text in utf8_texts)])
        )
        token_counts = np.diff(np.r_[0, np.cumsum(lengths)][text_bounds])
        return self._ids[concat_ranges(id_starts, lengths)], token_counts


def _parse_tokenizer(definition: str) -> Tokenizer:
    # Spark already runs one task per core, so tokenizer threads would oversubscribe the CPU.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _supports_word_cache(tokenizer: Tokenizer) -> bool:
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    probes = [_PROBE_TEXT, *added_tokens, *map(str.capitalize, added_tokens)]
    return np.array_equal(
        _encode(tokenizer, probes)[0], WordCache(tokenizer).encode(probes)[0]
    )


@dataclass(frozen=True)
class BroadcastTokenizer:
    """A tokenizer that is broadcast to the executors, so they do not need access to its file.

    Workers reuse a broadcast value across tasks, so the parsed tokenizer and the word cache are
    also stored in `shared`.
    """

    shared: Broadcast
    end_id: int
    by_word: bool

    @classmethod
    def from_file(cls, spark: SparkSession, path: str, end_id: int) -> Self:
        """Load and broadcast a tokenizer, using the faster word cache if it ignores case and whitespace."""
        definition = Path(path).read_text(encoding="utf-8")
        broadcast = spark.sparkContext.broadcast({"definition": definition})
        return cls(
            broadcast, end_id, _supports_word_cache(_parse_tokenizer(definition))
        )

    def encode(self, texts: list[str]) -> Encoded:
        """Return the concatenated ids, with `end_id` after each text, and the token count per text."""
        state = self.shared.value
        if "tokenizer" not in state:
            state["tokenizer"] = _parse_tokenizer(state["definition"])
            state["memory"] = WordCache(state["tokenizer"])
        if self.by_word:
            ids, lengths = state["memory"].encode(texts)
        else:
            ids, lengths = _encode(state["tokenizer"], texts)
        return np.insert(ids, np.cumsum(lengths), self.end_id), lengths + 1
