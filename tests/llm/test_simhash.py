"""Tests for SimHash, Golay LSH keys, connected components and near-dedup against brute force."""

import random
import re
from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from basketry.llm import golay
from basketry.llm.components import connected_components
from basketry.llm.queries import simhash_near_dedup
from basketry.llm.simhash import (
    drop_near_duplicates,
    cluster_fingerprints,
    find_near_duplicates,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, replace_words, generate_text
from tests.support import assert_rows, create_df, collect_sorted_rows

NEAR_DUPLICATES = [
    (10 + n, replace_words(generate_text(1, 600), range(0, 40 * n, 40)))
    for n in range(12)
]
ROWS = (
    EDGE_CASE_ROWS
    + NEAR_DUPLICATES
    + [(100 + n, generate_text(2, 30)) for n in range(40)]
)


def reference_fingerprint(text: str | None) -> int:
    lowered = (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * ((hashes >> bit) & 1).sum() > len(hashes)
    )


def reference_components(fingerprints: list[int]) -> list[int]:
    """Label each fingerprint with the smallest index in its connected component."""
    values = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(values[:, None] ^ values) <= 4
    labels = np.arange(len(values))
    while (
        (new_labels := np.where(adjacency, labels, len(values)).min(axis=1)) != labels
    ).any():
        labels = new_labels
    return labels.tolist()


def reference_dedup(rows: list[tuple]) -> list[tuple]:
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    groups = reference_components(fingerprints)
    min_id_by_group = {}
    for (doc_id, _), group in zip(rows, groups):
        if doc_id is not None:
            min_id_by_group[group] = min(doc_id, min_id_by_group.get(group, doc_id))
    return list(
        zip(
            [doc_id for doc_id, _ in rows],
            fingerprints,
            map(min_id_by_group.get, groups),
        )
    )


def get_duplicate_groups(assignments: list[tuple]) -> set[frozenset]:
    members = {}
    for member, label in assignments:
        members.setdefault(label, set()).add(member)
    return {frozenset(group) for group in members.values() if len(group) > 1}


def test_finds_all_codewords_within_hamming_distance_four():
    messages = np.arange(4096) << golay.CHECK_BITS
    codewords = messages | golay.compute_syndromes(messages)
    assert np.bitwise_count(codewords[1:]).min() == 7
    words = np.random.default_rng(0).integers(1 << 23, size=500)
    for word, nearby in zip(words, golay.find_nearby_codewords(words)):
        distances = np.bitwise_count(codewords ^ word)
        assert set(nearby) == set(np.flatnonzero(distances <= 4))
        assert nearby[0] == distances.argmin()


def test_fingerprints_within_hamming_distance_four_share_lsh_key():
    rng, num_pairs = np.random.default_rng(1), 40_000
    left = rng.integers(-(2**63), 2**63, num_pairs)
    right = left ^ np.bitwise_or.reduce(
        1 << rng.integers(64, size=(num_pairs, 4)), axis=1
    )
    left_keys, right_keys = (
        keys | row_indices << 40
        for keys, row_indices in map(golay.compute_lsh_keys, (left, right))
    )
    assert (
        len(set(np.intersect1d(left_keys, right_keys, assume_unique=True) >> 40))
        == num_pairs
    )


def test_lsh_keys_of_unrelated_fingerprints_rarely_collide():
    keys, _ = golay.compute_lsh_keys(
        np.random.default_rng(2).integers(-(2**63), 2**63, 10_000)
    )
    assert np.count_nonzero(np.diff(np.sort(keys)) == 0) < 100


def test_connected_components_of_path_star_and_single_edge(spark, either_way):
    edges = (
        [(n, n + 1) for n in range(150)]
        + [(n, 999) for n in range(200, 400)]
        + [(-5, -7)]
    )
    labels = connected_components(create_df(spark, edges, "a long, b long"))
    expected = [range(151), [*range(200, 400), 999], [-5, -7]]
    assert get_duplicate_groups(collect_sorted_rows(labels)) == set(
        map(frozenset, expected)
    )


def test_tiling_skewed_buckets_preserves_connectivity(spark):
    rng = random.Random(3)
    colliding_values = {rng.getrandbits(42) << 21 for _ in range(300)}
    flip_masks = [
        sum(1 << bit for bit in bits) for bits in combinations(range(21, 63, 4), 4)
    ]
    values = sorted(
        colliding_values
        | {value ^ rng.choice(flip_masks) for value in colliding_values}
    )
    fingerprints = create_df(spark, [(value,) for value in values], "fingerprint long")
    clusters_df = cluster_fingerprints(fingerprints, tile_size=16)
    assert get_duplicate_groups(
        collect_sorted_rows(clusters_df)
    ) == get_duplicate_groups(list(zip(values, reference_components(values))))


def test_groups_match_brute_force_on_edge_case_rows(spark):
    expected = [
        (i, fingerprint - (fingerprint >> 63 << 64), group)
        for i, fingerprint, group in reference_dedup(ROWS)
    ]
    assert (
        len({group for doc_id, _, group in expected if doc_id in dict(NEAR_DUPLICATES)})
        < 12
    )
    assert_rows(find_near_duplicates(documents(spark, ROWS)), expected)


def test_keeps_one_row_per_group_and_preserves_schema(spark):
    docs = documents(spark, ROWS)
    deduped_df = drop_near_duplicates(docs)
    groups = reference_components([reference_fingerprint(text) for _, text in ROWS])
    expected = {group: (row[2],) for group, row in zip(groups, reference_dedup(ROWS))}
    assert deduped_df.dtypes == docs.dtypes
    assert_rows(deduped_df.select("doc_id"), expected.values())


def test_query_matches_brute_force(spark, sample_folder, sample_documents):
    expected = reference_dedup(
        [(row["doc_id"], row["text"]) for row in sample_documents]
    )
    result = simhash_near_dedup(spark, sample_folder)
    assert_rows(
        result,
        [
            (doc_id, f"{fingerprint:016x}", group)
            for doc_id, fingerprint, group in expected
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0


def test_rejects_unsupported_max_distance(spark):
    with pytest.raises(ValueError, match="max_distance"):
        cluster_fingerprints(create_df(spark, [], "fingerprint long"), max_distance=5)
