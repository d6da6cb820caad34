"""Derive word-level toxicity labels from document-level labels (weak supervision).

A feature is a word or a stem (a word without a short suffix). A feature is selected if it occurs
mostly in toxic documents and is statistically significant after correcting for multiple testing.
Words in toxic documents that have a selected feature are labelled toxic.
"""

from collections.abc import Iterator, Sequence

import numpy as np

from basketry.llm.texts import HASH_BASE, TokenizedTexts, mix_hash64

MIN_STEM, MAX_ENDING = 3, 4
MIN_PRECISION = 0.7
_MARGIN = 1.0
_SKETCH_SIZE = 8


def extract_word_features(
    words: TokenizedTexts,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (word indices, feature hashes) for whole words, then for the stems of each suffix length."""
    yield np.arange(len(words)), words.hashes()
    lengths = words.ends - words.starts
    for suffix_length in range(1, MAX_ENDING + 1):
        eligible = np.flatnonzero(lengths >= MIN_STEM + suffix_length)
        yield eligible, ~words.piece_hashes(
            words.starts[eligible], words.ends[eligible] - suffix_length
        )


def find_unique_indices(texts: Sequence[str]) -> list[int]:
    """Return the indices of the texts that are not near-duplicates of an earlier text.

    Duplicates would make every rare word in a single toxic text appear significant. They are
    detected with a bottom-k MinHash sketch of word trigrams.
    """
    seen_hashes, unique_indices = set(), []
    for index, text in enumerate(texts):
        hashes = TokenizedTexts([text]).hashes()
        trigrams = mix_hash64(
            (hashes[:-2] * HASH_BASE + hashes[1:-1]) * HASH_BASE + hashes[2:]
        )
        sketch = set(np.unique(trigrams)[:_SKETCH_SIZE].tolist())
        if 2 * len(sketch & seen_hashes) <= len(sketch):
            unique_indices.append(index)
            seen_hashes |= sketch
    return unique_indices


def _chernoff_score(hits: np.ndarray, trials: np.ndarray, rate: float) -> np.ndarray:
    """Return the negative log Chernoff bound on the probability of at least `hits` successes."""
    p_hat = np.clip(hits / np.maximum(trials, 1), rate, 1 - 1e-12)
    return trials * (
        p_hat * np.log(p_hat / rate) + (1 - p_hat) * np.log((1 - p_hat) / (1 - rate))
    )


def _select_significant_features(
    doc_features: list[np.ndarray], is_toxic: np.ndarray, is_covered: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the significant features and the updated mask of documents covered by a feature.

    `doc_features` holds each document's distinct features. Features are tested on all documents
    first, then iteratively on those that are not yet covered.
    """
    toxic_indices = np.flatnonzero(is_toxic)
    candidates, feature_idx = np.unique(
        np.hstack([doc_features[i] for i in toxic_indices]), return_inverse=True
    )
    doc_idx = np.repeat(toxic_indices, [len(doc_features[i]) for i in toxic_indices])
    clean_features = np.sort(
        np.hstack([doc_features[i] for i in np.flatnonzero(~is_toxic)])
    )
    clean_counts = np.searchsorted(
        clean_features, candidates, "right"
    ) - np.searchsorted(clean_features, candidates)
    toxic_counts = np.bincount(feature_idx, minlength=len(candidates))
    is_precise = toxic_counts >= MIN_PRECISION * (toxic_counts + clean_counts)

    def is_significant(doc_mask: np.ndarray) -> np.ndarray:
        hits = np.bincount(feature_idx[doc_mask[doc_idx]], minlength=len(candidates))
        trials = hits + clean_counts
        base_rate = (hits.sum() + 1) / (hits.sum() + len(clean_features) + 2)
        n_tests = np.cumsum(np.bincount(trials)[::-1])[::-1][trials]
        return (
            is_precise
            & (hits > 1)
            & (_chernoff_score(hits, trials, base_rate) > np.log(n_tests) + _MARGIN)
        )

    selected = is_significant(is_toxic)
    while True:
        is_covered = is_covered | (
            np.bincount(doc_idx[selected[feature_idx]], minlength=len(is_toxic)) > 0
        )
        if not (newly_selected := is_significant(~is_covered)).any():
            return candidates[selected], is_covered
        selected |= newly_selected


def select_toxic_features(texts: Sequence[str], is_toxic: np.ndarray) -> np.ndarray:
    """Return the sorted hashes of the features that predict toxic documents.

    Whole words are selected first, and stems are then tested only on the remaining words. This
    prevents one toxic word from flagging every word that shares its prefix.
    """
    if is_toxic.all() or not is_toxic.any():
        return np.empty(0, np.uint64)
    vocabularies = [np.unique(TokenizedTexts([text]).hashes()) for text in texts]
    toxic_words, is_covered = _select_significant_features(
        vocabularies, is_toxic, np.zeros_like(is_toxic)
    )

    def get_remaining_stems(text: str) -> np.ndarray:
        (_, word_hashes), *stems = extract_word_features(TokenizedTexts([text]))
        unselected = np.searchsorted(toxic_words, word_hashes) == np.searchsorted(
            toxic_words, word_hashes, "right"
        )
        return np.unique(
            np.hstack(
                [hashes[unselected[word_indices]] for word_indices, hashes in stems]
            )
        )

    toxic_stems, _ = _select_significant_features(
        list(map(get_remaining_stems, texts)), is_toxic, is_covered
    )
    return np.union1d(toxic_words, toxic_stems)
