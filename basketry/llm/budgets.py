"""Token budget allocation across a hierarchy of domains, languages and sources."""

from collections import defaultdict
from collections.abc import Hashable, Mapping
from dataclasses import dataclass, field
from fractions import Fraction

Leaf = tuple[str, str | None, str | None]


@dataclass(frozen=True)
class Mixture:
    """Target composition of a corpus.

    Weights are relative among siblings: domains, then languages within a domain, then sources
    within a language. Unlisted names, including null, get `unlisted_weight`, and sources without
    a domain belong to `default_domain`. A weight of zero excludes the branch.

    The budget is `tokens` if set, otherwise `share` times the corpus size. No document is used
    more than `max_epochs` times, and `seed` determines which are sampled for a partial epoch.
    """

    domain_of: Mapping[str, str] = field(default_factory=dict)
    domains: Mapping[str, float] = field(default_factory=dict)
    languages: Mapping[str, float] = field(default_factory=dict)
    sources: Mapping[str, float] = field(default_factory=dict)
    default_domain: str = "other"
    unlisted_weight: float = 1.0
    tokens: int | None = None
    share: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self):
        weights = [
            *self.domains.values(),
            *self.languages.values(),
            *self.sources.values(),
        ]
        if min(*weights, self.unlisted_weight, self.share, self.tokens or 0) < 0:
            raise ValueError("weights and budgets cannot be negative")
        if self.max_epochs < 1:
            raise ValueError(f"max_epochs must be at least 1, not {self.max_epochs}")

    def leaf(self, lang: str | None, source: str | None) -> Leaf:
        return self.domain_of.get(source, self.default_domain), lang, source

    def weight(self, level: int, name: str | None) -> Fraction:
        level_weights = (self.domains, self.languages, self.sources)[level]
        return Fraction(str(level_weights.get(name, self.unlisted_weight)))


def allocate_budget[Name: Hashable](
    budget: int, weights: Mapping[Name, Fraction], capacities: Mapping[Name, int]
) -> dict[Name, int]:
    """Split `budget` by positive weights, redistributing any excess over capacity by weight."""
    allocations = {}
    remaining_weight = sum(weights.values())
    for name in sorted(
        weights, key=lambda name: (capacities[name] / weights[name], repr(name))
    ):
        allocations[name] = min(
            capacities[name], round(budget * weights[name] / remaining_weight)
        )
        budget -= allocations[name]
        remaining_weight -= weights[name]
    return allocations


def _allocate_recursively(
    budget: int, capacities: Mapping[Leaf, int], mixture: Mixture, level: int
) -> dict[Leaf, int]:
    if level == 3:
        return dict.fromkeys(capacities, budget)
    branches = defaultdict(dict)
    for leaf, capacity in capacities.items():
        branches[leaf[level]][leaf] = capacity
    allocations = allocate_budget(
        budget,
        {name: mixture.weight(level, name) for name in branches},
        {
            name: sum(leaf_capacities.values())
            for name, leaf_capacities in branches.items()
        },
    )
    budgets = {}
    for name, leaf_capacities in branches.items():
        budgets |= _allocate_recursively(
            allocations[name], leaf_capacities, mixture, level + 1
        )
    return budgets


def compute_leaf_budgets(
    available_tokens: Mapping[Leaf, int], mixture: Mixture
) -> dict[Leaf, int]:
    """Return the token budget of each leaf, given its available tokens.

    A branch is capped only by the combined capacity of its leaves. A source's shortfall is
    therefore covered first by its sibling sources, then by the domain's other languages, and
    finally by other domains. If the whole corpus is too small, the total stays below the budget.
    """
    capacities = {
        leaf: tokens * mixture.max_epochs
        for leaf, tokens in available_tokens.items()
        if all(mixture.weight(level, name) for level, name in enumerate(leaf))
    }
    budget = mixture.tokens
    if budget is None:
        budget = round(mixture.share * sum(available_tokens.values()))
    return dict.fromkeys(available_tokens, 0) | _allocate_recursively(
        budget, capacities, mixture, 0
    )
