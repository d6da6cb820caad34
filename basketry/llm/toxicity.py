"""Toxic span tagging and document scoring with a conditional random field (CRF).

The CRF is trained on word-level labels, taken from annotated spans or derived from document labels
by `toxic_words`. A logistic regression layer, trained on the same documents, maps a text's
marginals to its score. The model is a few arrays serialized with the tasks, so scoring takes a
single pass over the texts and no shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.functions.arrays import sigmoid
from basketry.llm.crf import LinearChainCrf, SequenceBatch, fit_crf, minimize_rprop
from basketry.llm.documents import select_id_and_text
from basketry.llm.texts import TokenizedTexts, map_texts, slice_bounds
from basketry.llm.toxic_words import (
    select_toxic_features,
    extract_word_features,
    find_unique_indices,
)
from basketry.sources.scratch import materialize
from basketry.validation import require_columns

THRESHOLD = 0.5
# Default per-class limits on the training sample.
MAX_DOCUMENTS, MAX_CHARACTERS = 3000, 6_000_000
_RESULT_SCHEMA = "score double, spans array<struct<start: long, end: long>>"
_PREFILTER_BITS = 18
_LAYER_PENALTY, _LAYER_STEPS = 0.1, 300


def _build_sequences(words: TokenizedTexts, features: np.ndarray) -> SequenceBatch:
    """Build the CRF input for `words`, keeping only features in the sorted `features` array."""
    prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
    prefilter[features >> (64 - _PREFILTER_BITS)] = True
    matches = []
    for word_indices, hashes in extract_word_features(words):
        candidates = np.flatnonzero(
            prefilter[(hashes >> (64 - _PREFILTER_BITS)).view(np.int64)]
        )
        feature_indices = np.searchsorted(features, hashes[candidates]).clip(
            max=len(features) - 1
        )
        is_match = features[feature_indices] == hashes[candidates]
        matches.append(
            np.stack([word_indices[candidates[is_match]], feature_indices[is_match]])
        )
    return SequenceBatch(words.owners, *np.hstack(matches))


def _pool_marginals(
    marginals: np.ndarray, text_indices: np.ndarray, n_texts: int
) -> np.ndarray:
    """Return per-text features: a bias term, the top two marginals and the tanh-scaled mean marginal."""
    highest, second_highest = np.zeros((2, n_texts))
    np.maximum.at(highest, text_indices, marginals)
    max_indices = np.flatnonzero(marginals == highest[text_indices])
    remaining = marginals.copy()
    remaining[
        max_indices[np.unique(text_indices[max_indices], return_index=True)[1]]
    ] = 0
    np.maximum.at(second_highest, text_indices, remaining)
    density = np.bincount(text_indices, marginals, n_texts) / np.bincount(
        text_indices, minlength=n_texts
    ).clip(1)
    return np.column_stack(
        [np.ones(n_texts), highest, second_highest, np.tanh(100 * density)]
    )


@dataclass(frozen=True)
class ToxicityModel:
    """Feature hashes, the CRF trained on them, and the weights of the document layer."""

    features: np.ndarray
    crf: LinearChainCrf
    layer: np.ndarray

    def judge(self, texts: Sequence[str]) -> list[tuple[float, list[tuple[int, int]]]]:
        """Return each text's score and its spans of consecutive words with marginals >= THRESHOLD."""
        words = TokenizedTexts(texts)
        sequences = _build_sequences(words, self.features)
        marginals, _ = self.crf.marginals(sequences)
        scores = sigmoid(
            _pool_marginals(marginals, words.owners, len(texts)) @ self.layer
        )
        toxic_indices = np.flatnonzero(marginals >= THRESHOLD)
        positions = toxic_indices + words.owners[toxic_indices]
        first_words = toxic_indices[np.diff(positions, prepend=-2) != 1]
        last_words = toxic_indices[np.diff(positions, append=-2) != 1]
        starts, ends = words.offsets()
        spans = list(zip(starts[first_words].tolist(), ends[last_words].tolist()))
        span_bounds = pairwise(np.searchsorted(first_words, words.bounds).tolist())
        return [
            (score, spans[start:stop])
            for score, (start, stop) in zip(scores.tolist(), span_bounds)
        ]

    def verdict(self, text: Column | str) -> Column:
        """Score a text column, returning a (score, spans) struct column."""
        return map_texts(text, self.judge, _RESULT_SCHEMA)


def _fit_document_layer(
    pooled_features: np.ndarray, is_toxic: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression, adding an empty text so there is always a negative example."""
    pooled_features = np.vstack([pooled_features, np.eye(1, pooled_features.shape[1])])

    def gradient(weights: np.ndarray) -> np.ndarray:
        errors = sigmoid(pooled_features @ weights) - np.r_[is_toxic, False]
        return errors @ pooled_features + _LAYER_PENALTY * np.r_[0, weights[1:]]

    return minimize_rprop(gradient, np.zeros(pooled_features.shape[1]), _LAYER_STEPS)


def fit_on_words(
    texts: Sequence[str], toxic_word_indices: Sequence[np.ndarray], is_toxic: np.ndarray
) -> ToxicityModel:
    """Fit a model on texts, the indices of the toxic words in each, and document-level labels.

    The feature set comes from the words that are labelled toxic at least once.
    """
    if not any(map(len, toxic_word_indices)):
        empty_crf = LinearChainCrf(np.empty(0), -np.inf, 0.0)
        return ToxicityModel(
            np.empty(0, np.uint64), empty_crf, np.array([-np.inf, 0, 0, 0])
        )
    toxic_hashes = [
        hashes[np.isin(word_indices, toxic_indices)]
        for text, toxic_indices in zip(texts, toxic_word_indices)
        if len(toxic_indices)
        for word_indices, hashes in extract_word_features(TokenizedTexts([text]))
    ]
    features = np.unique(np.hstack(toxic_hashes))
    slices = slice_bounds([len(text) for text in texts])
    batches = []
    for start, stop in slices:
        words = TokenizedTexts(texts[start:stop])
        tags = np.zeros(len(words), bool)
        for offset, toxic_indices in zip(words.bounds, toxic_word_indices[start:stop]):
            tags[offset + toxic_indices] = True
        batches.append((_build_sequences(words, features), tags))
    crf = fit_crf(batches, len(features))
    pooled_features = [
        _pool_marginals(crf.marginals(sequences)[0], sequences.owners, stop - start)
        for (sequences, _), (start, stop) in zip(batches, slices)
    ]
    return ToxicityModel(
        features, crf, _fit_document_layer(np.vstack(pooled_features), is_toxic)
    )


def fit_on_documents(texts: Sequence[str], is_toxic: np.ndarray) -> ToxicityModel:
    """Fit a model using only document-level labels."""
    unique_indices = find_unique_indices(texts)
    texts, is_toxic = [texts[i] for i in unique_indices], is_toxic[unique_indices]
    toxic_features = select_toxic_features(texts, is_toxic)
    toxic_word_indices = [
        (
            _build_sequences(TokenizedTexts([text]), toxic_features).tokens
            if label
            else np.empty(0, int)
        )
        for text, label in zip(texts, is_toxic)
    ]
    return fit_on_words(texts, toxic_word_indices, is_toxic)


def _sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_documents: int, max_characters: int
) -> DataFrame:
    """Sample labelled documents in hash order, within per-class limits, as (draw, doc_id, text, toxic)."""
    require_columns(labels, ["doc_id", "toxic"], "labels")
    texts = select_id_and_text(docs)
    sort_keys = [F.xxhash64("doc_id").alias("draw"), "doc_id"]
    any_toxic = F.max(F.col("toxic").cast("int") != 0).alias("toxic")
    doc_labels = (
        labels.groupBy("doc_id").agg(any_toxic).join(texts, "doc_id", "left_semi")
    )
    toxic_labels, clean_labels = (
        doc_labels.filter(F.col("toxic") == label)
        .orderBy(*sort_keys)
        .limit(max_documents)
        for label in (True, False)
    )
    sampled_texts = texts.join(F.broadcast(toxic_labels.union(clean_labels)), "doc_id")
    sample = materialize(
        sampled_texts.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
    )
    doc_lengths = sample.select(*sort_keys, "toxic", F.length("text")).collect()
    remaining_chars = dict.fromkeys((True, False), max_characters)
    selected_ids = []
    for _, doc_id, label, length in sorted(doc_lengths):
        if length <= remaining_chars[label]:
            remaining_chars[label] -= length
            selected_ids.append(doc_id)
    selected_docs = sample.filter(
        f"doc_id IN ({', '.join(map(str, [*selected_ids, 'NULL']))})"
    )
    return selected_docs.select(*sort_keys, "text", "toxic")


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = MAX_DOCUMENTS,
    max_characters: int = MAX_CHARACTERS,
) -> ToxicityModel:
    """Train a model on a bounded sample of the `docs` that appear in `labels` (doc_id, toxic).

    Whole texts are sampled by hash, up to `max_documents` and `max_characters` per class. Null
    labels and ids are ignored, a document with conflicting labels counts as toxic, and only one
    text is used per id. Without any training signal, the model scores every text 0.
    """
    rows = sorted(
        _sample_labelled_documents(
            docs, labels, max_documents, max_characters
        ).collect()
    )
    return fit_on_documents(
        [row.text for row in rows], np.array([row.toxic for row in rows], bool)
    )


def _find_words_in_spans(text: str, spans: Sequence[tuple[int, int]]) -> np.ndarray:
    starts, ends = TokenizedTexts([text]).offsets()
    overlaps_span = np.zeros(len(starts), bool)
    for start, end in spans:
        overlaps_span[
            np.searchsorted(ends, start, "right") : np.searchsorted(starts, end)
        ] = True
    return np.flatnonzero(overlaps_span)


def train_on_spans(
    docs: DataFrame,
    annotations: DataFrame,
    max_documents: int = MAX_DOCUMENTS,
    max_characters: int = MAX_CHARACTERS,
) -> ToxicityModel:
    """Train a model on `annotations` (doc_id, spans), such as corrected `score_toxicity` output.

    A word is toxic if it overlaps any span in its document, and an empty list marks a clean
    document. Null ids and lists are ignored, as are spans that are null, empty or start outside
    their text. The sample is bounded as in `train_toxicity_model`.
    """
    require_columns(annotations, ["doc_id", "spans"], "annotations")
    span_labels = (
        annotations.dropna(subset="spans")
        .select("doc_id", F.explode_outer("spans").alias("span"))
        .selectExpr(
            "doc_id",
            "span.start",
            "span.end",
            "(span.start < span.end) IS TRUE AS toxic",
        )
    )
    sample = _sample_labelled_documents(
        docs, span_labels, max_documents, max_characters
    )
    lengths = F.broadcast(sample.select("doc_id", F.length("text").alias("length")))
    valid_spans = span_labels.join(lengths, "doc_id").filter(
        "toxic AND start >= 0 AND start < length"
    )
    # Keep one span per start offset, so the character limit also bounds the number of spans.
    longest_spans = valid_spans.groupBy("doc_id", "start").agg(
        F.max("end").alias("end")
    )
    spans = longest_spans.groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "end")).alias("spans")
    )
    rows = sorted(sample.join(spans, "doc_id", "left").collect())
    toxic_word_indices = [
        _find_words_in_spans(row.text, row.spans or []) for row in rows
    ]
    is_toxic = np.array([len(indices) > 0 for indices in toxic_word_indices], bool)
    return fit_on_words([row.text for row in rows], toxic_word_indices, is_toxic)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return doc_id, a score from 0 to 1 and the toxic `spans` (start, end) for each row of `docs`.

    Offsets are in code points, with the end exclusive. Scores depend only on the text, so duplicate
    rows and null ids need no special handling. Null and empty texts get no spans and the score of
    a clean text.
    """
    scored = select_id_and_text(docs).select(
        "doc_id", model.verdict("text").alias("verdict")
    )
    return scored.select("doc_id", "verdict.*")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below `threshold`, preserving all columns."""
    require_columns(docs, ["text"], "documents")
    return docs.filter(model.verdict("text")["score"] < threshold)
