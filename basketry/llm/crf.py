"""A linear-chain conditional random field with two tags: outside a span (0) and inside one (1).

With two tags, the transition weights reduce to a single parameter, `coupling`: the score added
when two adjacent tokens are both inside. The other transition terms are absorbed into `bias`.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np

_TOLERANCE = 1e-8
_MAX_LOG_ODDS = 50.0
_DEFAULT_STEPS = 40


def _forward_messages(
    odds: np.ndarray, has_next: np.ndarray, coupling: float
) -> np.ndarray:
    """Compute forward messages: the factor by which earlier tokens scale each token's inside odds.

    `has_next[i]` is true if tokens i and i + 1 are in the same sequence. The recurrence is
    vectorized over all tokens, then reapplied wherever the predecessor changed until convergence.
    """
    pair_potential = np.exp(coupling)

    def propagate(prev_odds: np.ndarray) -> np.ndarray:
        return (1 + pair_potential * prev_odds) / (1 + prev_odds)

    messages = np.ones(len(odds))
    messages[1:] = np.where(has_next, propagate(odds[:-1]), 1)
    max_delta = np.abs((pair_potential - 1) * (messages - 1)) * odds
    active = np.flatnonzero(has_next & (max_delta[:-1] > _TOLERANCE))
    while len(active):
        new_messages = propagate(odds[active] * messages[active])
        changed = (
            np.abs(new_messages - messages[active + 1]) > _TOLERANCE * new_messages
        )
        active = active[changed] + 1
        messages[active] = new_messages[changed]
        active = active[active < len(has_next)]
        active = active[has_next[active]]
    return messages


def forward_backward(
    scores: np.ndarray, has_next: np.ndarray, coupling: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the marginal probabilities that each token, and each adjacent pair, is inside."""
    odds = np.exp(np.clip(scores, -_MAX_LOG_ODDS, _MAX_LOG_ODDS))
    forward_odds = odds * _forward_messages(odds, has_next, coupling)
    posterior_odds = (
        forward_odds * _forward_messages(odds[::-1], has_next[::-1], coupling)[::-1]
    )
    token_probs = posterior_odds / (1 + posterior_odds)
    odds_given_next = forward_odds[:-1] * np.exp(coupling)
    return token_probs, has_next * token_probs[1:] * odds_given_next / (
        1 + odds_given_next
    )


@dataclass(frozen=True)
class SequenceBatch:
    """Concatenated sequences with sparse features: token `tokens[i]` has feature `features[i]`."""

    owners: np.ndarray
    tokens: np.ndarray
    features: np.ndarray

    @property
    def linked(self) -> np.ndarray:
        return self.owners[1:] == self.owners[:-1]


@dataclass(frozen=True)
class LinearChainCrf:
    """CRF parameters for the inside tag: feature weights, a bias and a transition weight."""

    weights: np.ndarray
    bias: float
    coupling: float

    def marginals(self, batch: SequenceBatch) -> tuple[np.ndarray, np.ndarray]:
        scores = np.bincount(
            batch.tokens, self.weights[batch.features], len(batch.owners)
        )
        return forward_backward(scores + self.bias, batch.linked, self.coupling)


def minimize_rprop(
    gradient_fn: Callable[[np.ndarray], np.ndarray], initial: np.ndarray, num_steps: int
) -> np.ndarray:
    """Minimise with Rprop: each step size grows until its gradient changes sign, then shrinks."""
    params = initial.copy()
    step = np.full(len(initial), 0.5)
    prev_sign = np.zeros(len(initial))
    for _ in range(num_steps):
        sign = np.sign(gradient_fn(params))
        sign_product = sign * prev_sign
        step = np.minimum(
            step * np.choose(sign_product.astype(int) + 1, [0.5, 1.0, 1.2]), 2.0
        )
        prev_sign = np.where(sign_product < 0, 0, sign)
        params -= step * prev_sign
    return params


def fit_crf(
    batches: Sequence[tuple[SequenceBatch, np.ndarray]],
    features: int,
    l2_penalty: float = 0.1,
) -> LinearChainCrf:
    """Fit a CRF to the batches' boolean tags by maximum likelihood with L2 regularisation."""
    n_pairs = sum(
        np.count_nonzero(tags[1:] & tags[:-1] & batch.linked) for batch, tags in batches
    )

    def build_model(params: np.ndarray) -> LinearChainCrf:
        return LinearChainCrf(params[2:], params[0], params[1])

    def compute_gradient(params: np.ndarray) -> np.ndarray:
        grad = np.r_[0, l2_penalty * params[1] - n_pairs, l2_penalty * params[2:]]
        for batch, tags in batches:
            token_probs, pair_probs = build_model(params).marginals(batch)
            residuals = token_probs - tags
            feature_grad = np.bincount(
                batch.features, residuals[batch.tokens], features
            )
            grad += np.r_[residuals.sum(), pair_probs.sum(), feature_grad]
        return grad

    n_outside, n_inside = sum(np.bincount(tags, minlength=2) for _, tags in batches) + 1
    initial_params = np.r_[np.log(n_inside / n_outside), np.zeros(1 + features)]
    return build_model(minimize_rprop(compute_gradient, initial_params, _DEFAULT_STEPS))
