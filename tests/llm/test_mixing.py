"""Tests for token budget allocation and for sampling against a per-leaf, per-epoch reference."""

from collections import Counter
from dataclasses import replace

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from basketry.llm.budgets import Mixture, compute_leaf_budgets
from basketry.llm.documents import row_key, unnest_document
from basketry.llm.mixing import mix
from basketry.llm.queries import MIXTURE, source_mixing
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_rows, collect_sorted_rows

TREE = Mixture(
    domain_of={"a": "web", "b": "web", "c": "books"},
    domains={"web": 3, "books": 1},
    languages={"en": 2, "de": 1},
    tokens=1200,
)
LEAVES = [
    ("web", "en", "a"),
    ("web", "en", "b"),
    ("web", "de", "a"),
    ("books", "en", "c"),
]
LANG_SOURCE_PAIRS = [
    ("en", "a"),
    ("en", "a"),
    ("en", "a"),
    ("de", "a"),
    (None, "c"),
    ("en", None),
]
TEXTS = [(n, generate_text(n, 1 + n % 9)) for n in range(400)] + EDGE_CASE_ROWS
ROWS = [(*row, *LANG_SOURCE_PAIRS[i % 6]) for i, row in enumerate(TEXTS)] + [
    (7, "rare", "en", "b")
]
METADATA_SCHEMA = "lang string, source string"


@pytest.mark.parametrize(
    "supply, expected",
    [
        pytest.param([999, 999, 999, 999], [300, 300, 300, 300], id="no shortage"),
        pytest.param(
            [999, 100, 999, 999], [500, 100, 300, 300], id="the sibling source helps"
        ),
        pytest.param(
            [200, 100, 999, 999], [200, 100, 600, 300], id="then the other language"
        ),
        pytest.param(
            [200, 100, 100, 999], [200, 100, 100, 800], id="then the other domain"
        ),
        pytest.param(
            [200, 100, 100, 0], [200, 100, 100, 0], id="the corpus is too small"
        ),
    ],
)
def test_shortfall_is_redistributed_to_siblings_before_ancestors(supply, expected):
    assert compute_leaf_budgets(dict(zip(LEAVES, supply)), TREE) == dict(
        zip(LEAVES, expected)
    )


def test_epochs_increase_capacity_and_zero_weight_excludes_source():
    mixture = replace(TREE, max_epochs=3, sources={"c": 0})
    assert list(compute_leaf_budgets(dict.fromkeys(LEAVES, 100), mixture).values()) == [
        300,
        300,
        300,
        0,
    ]


@given(st.lists(st.integers(0, 10**15), min_size=4, max_size=4), st.integers(0, 10**15))
def test_budgets_sum_exactly_and_respect_leaf_capacity(supply, tokens):
    budgets = compute_leaf_budgets(
        dict(zip(LEAVES, supply)), replace(TREE, tokens=tokens)
    ).values()
    assert sum(budgets) == min(tokens, sum(supply))
    assert all(0 <= budget <= available for budget, available in zip(budgets, supply))


def test_selects_prefix_of_shuffled_epochs_per_leaf(spark, either_way):
    mixture = replace(TREE, tokens=2500, max_epochs=3, seed=5)
    docs = documents(spark, ROWS, METADATA_SCHEMA)
    sort_key_cols = [
        F.xxhash64(F.lit(5), F.lit(n).cast("long"), F.xxhash64(row_key()))
        for n in range(3)
    ]
    rows_by_leaf = {}
    for row in docs.select(
        "doc_id", "text", "lang", "source", F.array(*sort_key_cols)
    ).collect():
        size = len((row.text or "").encode().split())
        rows_by_leaf.setdefault(mixture.leaf(row.lang, row.source), []).append(
            (row[4], row.doc_id, size)
        )
    supply = {
        leaf: sum(size for _, _, size in rows) for leaf, rows in rows_by_leaf.items()
    }
    expected = []
    for leaf, budget in compute_leaf_budgets(supply, mixture).items():
        for epoch in range(3):
            for sort_keys, doc_id, _ in rows_by_leaf[leaf]:
                offset = sum(
                    size
                    for other_keys, _, size in rows_by_leaf[leaf]
                    if other_keys[epoch] < sort_keys[epoch]
                )
                if epoch * supply[leaf] + min(offset, supply[leaf] - 1) < budget:
                    expected.append((doc_id, *leaf, epoch))
    assert {row[-1] for row in expected} == {0, 1, 2}

    mixed_df = mix(docs.repartition(3), mixture)
    columns = ["document.doc_id", "domain", "document.lang", "document.source", "epoch"]
    assert_rows(mixed_df.select(columns), expected)
    assert unnest_document(mixed_df).dtypes == docs.dtypes


def test_explicit_token_counts_override_word_counts(spark):
    rows = [(n, "same length", "en", "a", 100 if n else None) for n in range(21)]
    docs = documents(spark, rows, f"{METADATA_SCHEMA}, size int")
    assert mix(docs, TREE, F.col("size")).filter("document.size > 0").count() == 12


def test_empty_input_returns_empty_mixture(spark):
    assert mix(documents(spark, [], METADATA_SCHEMA), TREE).count() == 0


def test_query_matches_domain_weights(spark, larger_folder):
    result = source_mixing(spark, larger_folder)
    tokens = Counter(
        dict(collect_sorted_rows(result.groupBy("domain").sum("n_tokens")))
    )
    shares = {domain: 100 * count / tokens.total() for domain, count in tokens.items()}
    assert shares == pytest.approx(dict(MIXTURE.domains), abs=1)
