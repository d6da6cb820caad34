"""Tests for PFOR encoding and token files: lossless round trips and parity with the tokenizer."""

import zlib
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from basketry.llm.pfor import BLOCK_SIZE, HEADER_DTYPE, decode_blocks, encode_blocks
from basketry.llm.queries import END_ID, VOCABULARY, token_blocks
from basketry.llm.token_files import read_token_range, read_tokens, write_tokens
from basketry.llm.tokenizing import BroadcastTokenizer, WordCache
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_rows, collect_sorted_rows

UINT32_VALUES = st.integers(0, 32).flatmap(lambda bits: st.integers(0, 2**bits - 1))
TEXT_FRAGMENTS = st.sampled_from(
    [
        *" \n\x1c\x85\0\u0301\u0307\u030cΣ.,IJa",
        "'s",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "x" * 23,
    ]
)


@pytest.fixture(scope="module")
def tokenizer(tokenizer_dir) -> Tokenizer:
    return Tokenizer.from_file(f"{tokenizer_dir}/{VOCABULARY}")


@pytest.fixture(scope="module")
def encoder(spark, tokenizer_dir) -> BroadcastTokenizer:
    return BroadcastTokenizer.from_file(spark, f"{tokenizer_dir}/{VOCABULARY}", END_ID)


def reference_token_bytes(tokenizer: Tokenizer, text: str | None) -> bytes:
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return np.array([*ids, END_ID], "<u4").tobytes()


@given(
    st.lists(UINT32_VALUES, min_size=1, max_size=60),
    st.integers(1, 9),
    st.floats(0.1, 100),
)
@settings(deadline=None)
def test_blocks_round_trip(numbers, repeats, percentile):
    values = np.repeat(np.array(numbers, np.uint32), repeats)
    decoded = decode_blocks(*encode_blocks(values, percentile))
    assert decoded[: len(values)].tolist() == values.tolist()


def test_individual_blocks_round_trip_at_every_bit_width():
    rng = np.random.default_rng(0)
    values = np.hstack(
        [rng.integers(1 << width, size=BLOCK_SIZE) for width in range(33)]
    )
    encoded, offsets = encode_blocks(values)
    for i, expected in enumerate(values.reshape(-1, BLOCK_SIZE)):
        assert decode_blocks(encoded, offsets[i : i + 1]).tolist() == expected.tolist()


def test_outliers_are_patched_without_increasing_bit_width():
    values = 1000 + np.arange(BLOCK_SIZE) % 8
    values[[5, 77]] = 1000 + (300 << 3)
    encoded, _ = encode_blocks(values)
    assert np.frombuffer(encoded, HEADER_DTYPE, 1).tolist() == [(1000, 3, 2, 2)]
    assert encoded[HEADER_DTYPE.itemsize + 3 * 16 :] == bytes([5, 44, 1, 77, 44, 1])


@given(
    st.lists(
        st.lists(TEXT_FRAGMENTS | st.text(max_size=4)).map("".join),
        min_size=1,
        max_size=4,
    )
)
@settings(deadline=None, max_examples=500)
def test_per_word_encoding_matches_full_text_encoding(tokenizer, encoder, texts):
    assert encoder.by_word
    ids, lengths = encoder.encode(texts)
    expected = [reference_token_bytes(tokenizer, text) for text in texts]
    assert (ids.tobytes(), list(4 * lengths)) == (
        b"".join(expected),
        list(map(len, expected)),
    )


def test_word_cache_encodes_correctly_after_reset_at_capacity(tokenizer):
    cache = WordCache(tokenizer, capacity=50)
    for text in [generate_text(seed % 3, 30) for seed in range(6)] + [
        "J\u030c W\u030a I\u0307"
    ]:
        ids, _ = cache.encode([text])
        assert ids.tobytes() == reference_token_bytes(tokenizer, text)[:-4]


def test_whitespace_preserving_tokenizer_uses_full_text_encoding(spark, tokenizer_dir):
    path = f"{tokenizer_dir}/byte_bpe_50k.json"
    text = "two  blanks\nand a break"
    ids, _ = BroadcastTokenizer.from_file(spark, path, END_ID).encode([text])
    assert ids.tobytes() == reference_token_bytes(Tokenizer.from_file(path), text)


def test_edge_case_rows_round_trip_as_contiguous_stream(
    spark, tiny_tasks, tokenizer, encoder, tmp_path
):
    rows = EDGE_CASE_ROWS + [(50 - n, generate_text(n, 20)) for n in range(50)]
    path = f"{tmp_path}/tokens"
    write_tokens(documents(spark, rows), path, encoder)
    tokens_df = read_tokens(spark, path)
    assert_rows(
        tokens_df.select("doc_id", "ids"),
        [(i, reference_token_bytes(tokenizer, text)) for i, text in rows],
    )
    doc_ids, starts, lengths, ids = zip(
        *sorted(collect_sorted_rows(tokens_df), key=lambda row: row[1])
    )
    assert doc_ids == (None, None, None, *sorted(doc_ids[3:]))
    assert starts == (0, *accumulate(lengths[:-1]))

    chunks = sorted(collect_sorted_rows(read_token_range(spark, path, 301, 9000)))
    assert b"".join(chunk for _, chunk in chunks) == b"".join(ids)[4 * 301 : 4 * 9000]
    with pytest.raises(FileExistsError):
        write_tokens(documents(spark, rows), path, encoder)


def test_empty_input_writes_empty_stream(spark, encoder, tmp_path):
    write_tokens(documents(spark, []), f"{tmp_path}/tokens", encoder)
    assert read_tokens(spark, f"{tmp_path}/tokens").count() == 0


def test_query_matches_reference_tokenizer(
    spark, tokenizer, sample_folder, sample_documents
):
    expected, start = [], 0
    for row in sorted(sample_documents, key=lambda row: row["doc_id"]):
        ids = reference_token_bytes(tokenizer, row["text"])
        expected.append((row["doc_id"], start, len(ids) // 4, zlib.crc32(ids)))
        start += len(ids) // 4
    assert_rows(token_blocks(spark, sample_folder), expected)
