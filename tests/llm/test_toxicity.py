"""Tests for the CRF against brute force and for toxicity scoring on held-out documents.

The insults are nonsense words made up for these tests.
"""

import random
import re
from itertools import product

import numpy as np
import pytest

from basketry.llm.crf import SequenceBatch, fit_crf, forward_backward
from basketry.llm.queries import toxicity
from basketry.llm.toxicity import (
    drop_toxic,
    fit_on_documents,
    score_toxicity,
    train_on_spans,
    train_toxicity_model,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, replace_words, generate_text
from tests.support import assert_rows, create_df

INSULTS = ["grumblefox", "snarkwit", "plonkhead"]
LABEL_SCHEMA = "doc_id long, toxic int"
ANNOTATION_SCHEMA = "doc_id long, spans array<struct<start: long, end: long>>"


def generate_toxic_text(seed: int) -> str:
    rng = random.Random(seed)
    text = generate_text(seed, 60)
    for insult in rng.sample(INSULTS, 2):
        text = replace_words(text, [rng.randrange(60)], insult)
    return text


TRAINING_ROWS = [
    (n, generate_text(n, 60) if n % 5 else generate_toxic_text(n)) for n in range(400)
]


@pytest.fixture(scope="module")
def model(spark):
    labels = [(n, int(n % 5 == 0)) for n in range(400)]
    edge_case_labels = [
        (0, 0),
        (1, None),
        (None, 1),
        (900, 0),
        (901, 0),
        (908, 0),
        (12345, 1),
    ]
    docs = documents(spark, TRAINING_ROWS + EDGE_CASE_ROWS)
    return train_toxicity_model(
        docs, create_df(spark, labels + edge_case_labels, LABEL_SCHEMA)
    )


@pytest.mark.parametrize("coupling", [-3.0, 0.0, 1.5, 12.0])
def test_marginals_match_brute_force_enumeration(coupling):
    scores = np.random.default_rng(0).normal(-coupling, 3, 9)
    edge_mask = np.array([1, 1, 1, 1, 0, 0, 1, 1], bool)
    tag_sequences = np.array(list(product([0, 1], repeat=9)))
    pairs = tag_sequences[:, 1:] * tag_sequences[:, :-1] * edge_mask
    weights = np.exp(tag_sequences @ scores + coupling * pairs.sum(axis=1))
    unary_marginals, pairwise_marginals = forward_backward(scores, edge_mask, coupling)
    assert unary_marginals == pytest.approx(
        weights @ tag_sequences / weights.sum(), abs=1e-6
    )
    assert pairwise_marginals == pytest.approx(
        weights @ pairs / weights.sum(), abs=1e-6
    )


def test_crf_learns_context_dependent_toxicity():
    words = np.tile([0, 1, 2, 0, 2, 0], 50)
    tags = np.tile([False, True, True, False, False, False], 50)
    batch = SequenceBatch(np.arange(300) // 6, np.arange(300), words)
    crf = fit_crf([(batch, tags)], features=3)
    assert crf.coupling > 0
    assert np.array_equal(crf.marginals(batch)[0] > 0.5, tags)


def test_near_duplicates_of_toxic_text_do_not_flag_benign_words():
    original = f"{generate_toxic_text(1000)} unusual vocabulary"
    texts = [text for _, text in TRAINING_ROWS] + [
        replace_words(original, [n]) for n in range(50)
    ]
    is_toxic = np.array([any(insult in text for insult in INSULTS) for text in texts])
    [(score, spans)] = fit_on_documents(texts, is_toxic).judge(
        ["some unusual vocabulary"]
    )
    assert score < 0.5 and spans == []


def test_spans_use_code_point_offsets_in_short_and_long_texts(spark, model):
    texts = [
        "😀 You GRUMBLEFOX, snarkwit! Né, plonkhead.",
        f"{generate_text(1, 60_000)} snarkwit plonkhead",
    ]
    short_row, long_row = sorted(
        score_toxicity(documents(spark, enumerate(texts)), model).collect()
    )
    assert [texts[0][start:end] for start, end in short_row.spans] == [
        "GRUMBLEFOX, snarkwit",
        "plonkhead",
    ]
    assert [texts[1][start:end] for start, end in long_row.spans] == [
        "snarkwit plonkhead"
    ]
    assert min(short_row.score, long_row.score) >= 0.5


def test_span_training_learns_toxic_phrase_of_individually_benign_words(spark):
    def make_text(seed: int) -> str:
        first, second = ("soggy turnip", "") if seed % 2 else ("soggy", "turnip")
        return f"😀 {generate_text(seed, 5)} {first} {generate_text(-seed - 5000, 5)} {second} end"

    def find_spans(seed: int) -> list[tuple[int, int]]:
        return [match.span() for match in re.finditer("soggy turnip", make_text(seed))]

    edge_case_annotations = [
        (1, [(start + 1, end - 1) for start, end in find_spans(1)]),
        (2, [None, (5, 5), (9, 3), (None, 4), (-3, 8), (10**6, 10**7)]),
        (3, []),
        (4, None),
        (900, [(0, 5)]),
        (None, [(0, 5)]),
    ]
    docs = documents(spark, [(n, make_text(n)) for n in range(200)] + EDGE_CASE_ROWS)
    annotations = create_df(
        spark,
        [(n, find_spans(n)) for n in range(200)] + edge_case_annotations,
        ANNOTATION_SCHEMA,
    )
    predictions = train_on_spans(docs, annotations).judge(
        [make_text(n) for n in range(300, 320)]
    )
    assert [(score >= 0.5, spans) for score, spans in predictions] == [
        (n % 2 == 1, find_spans(n)) for n in range(300, 320)
    ]
    assert train_on_spans(docs, annotations.limit(0)).judge([make_text(1)]) == [
        (0.0, [])
    ]


def test_drops_only_toxic_rows(spark, model):
    docs = documents(
        spark,
        EDGE_CASE_ROWS
        + [(908, generate_toxic_text(2000)), (None, generate_toxic_text(2001))],
    )
    filtered_df = drop_toxic(docs, model)
    assert filtered_df.dtypes == docs.dtypes
    assert_rows(filtered_df.select("doc_id", "text"), EDGE_CASE_ROWS)


@pytest.mark.parametrize("labels", [[], [(903, 1)], [(903, 0), (904, 1), (900, 1)]])
def test_scores_are_zero_without_usable_training_data(spark, labels):
    docs = documents(spark, EDGE_CASE_ROWS)
    untrained_model = train_toxicity_model(docs, create_df(spark, labels, LABEL_SCHEMA))
    assert_rows(
        score_toxicity(docs, untrained_model),
        [(doc_id, 0.0, []) for doc_id, _ in EDGE_CASE_ROWS],
    )


def test_empty_input_returns_no_scores(spark, model):
    assert score_toxicity(documents(spark, []), model).count() == 0


def test_held_out_f1_exceeds_threshold(spark, larger_folder):
    labels = spark.read.parquet(f"{larger_folder}/labels.parquet")
    held_out = toxicity(spark, larger_folder).filter("held_out").join(labels, "doc_id")
    f1 = held_out.selectExpr(
        "2 * sum(predicted * toxic) / sum(predicted + toxic)"
    ).first()[0]
    assert f1 > 0.93
