"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

WORDS = [
    "".join(syllables)
    for syllables in product(*[["ba", "do", "ki", "lu", "me", "né", "ra"]] * 4)
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "fingerprint",
    "row_key",
    "document",
    "content",
    "digest",
    "row",
    "first",
    "leaf",
    "epoch",
    "domain",
    "tokens",
    "identity",
    "score",
    "spans",
    "verdict",
    "toxic",
    "origin",
    "_position",
    "a.b",
)


def generate_text(seed: int, num_words: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=num_words))


def replace_words(text: str, positions: Iterable[int], replacement: str = "zzz") -> str:
    """Replace the words at `positions` in `text` with `replacement`."""
    position_set = set(positions)
    return " ".join(
        replacement if i in position_set else word
        for i, word in enumerate(text.split())
    )


EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\r\n\x0b\x0c"),
    (903, "One"),
    (904, "oNE"),
    (905, "Ünï\xa0code 中文 😀 \x00 İß"),
    (906, generate_text(906, 60_000)),
    (907, "x" * 20_000),
    (908, generate_text(908, 40)),
    (908, generate_text(908, 40)),
    (908, generate_text(909, 40)),
    (None, generate_text(910, 40)),
    (None, generate_text(908, 40)),
    (None, None),
    (-(2**63), "lowest id"),
    (2**63 - 1, "lowest  id"),
]


def documents(
    spark: SparkSession, rows: Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    """Create a DataFrame of (doc_id, text) and `extra_schema`, plus columns to test name collisions."""
    docs = create_df(
        spark, rows, f"doc_id long, text string{extra_schema and ', '}{extra_schema}"
    )
    return docs.select("*", *[F.lit(name).alias(name) for name in CONFLICTING_COLUMNS])
