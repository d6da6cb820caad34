"""Mix sources to target weights by sampling each leaf of the budget tree up to its token budget.

Each epoch of a leaf is a separate seeded permutation of its documents. The leaf's budget covers
some full epochs and a prefix of the next. Planning computes the cutoff of that prefix from token
counts alone, so the texts can then be filtered without a shuffle.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.llm.budgets import Mixture, compute_leaf_budgets
from basketry.llm.documents import null_to_empty, row_key, nest_document
from basketry.operators.ordering import with_running_totals
from basketry.sources.scratch import materialize
from basketry.validation import require_columns

MAX_LEAVES = 200_000
_BUDGET_SCHEMA = pa.struct(
    {
        "domain": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "supply": pa.int64(),
        "budget": pa.int64(),
    }
)


def word_count(text: Column | str) -> Column:
    """Count words separated by ASCII whitespace, as an approximation of the token count."""
    return F.regexp_count(null_to_empty(text), F.lit(r"\S+")).cast("long")


def _leaf_key() -> Column:
    return F.struct("lang", "source").cast("struct<lang: string, source: string>")


def _sampling_columns(docs: DataFrame) -> list[Column]:
    require_columns(docs, ["doc_id", "text", "lang", "source"], "documents")
    return [_leaf_key().alias("leaf"), F.xxhash64(row_key()).alias("identity")]


def _sampling_position(mixture: Mixture) -> Column:
    """Return the seeded hash that orders a document within its leaf's partial epoch."""
    return F.xxhash64(F.lit(mixture.seed), "whole_epochs", "identity")


def _find_epoch_cutoffs(positions: DataFrame) -> DataFrame:
    """Find each leaf's `last_place`: the position where its running token total reaches `rest`.

    A 256-bucket histogram per leaf, aggregated map-side, locates the bucket that contains the
    cutoff. Only the documents in that bucket are then sorted.
    """
    positions = positions.withColumn("stretch", F.shiftright("place", 56))
    token_sum = F.sum("tokens").alias("tokens")
    running_total = F.sum("tokens").over(Window.partitionBy("leaf").orderBy("stretch"))
    cutoff_buckets = (
        positions.groupBy("leaf", "rest", "stretch")
        .agg(token_sum)
        .withColumn("missing", F.col("rest") - running_total + F.col("tokens"))
        .filter("missing BETWEEN 1 AND tokens")
        .select("leaf", "stretch", "missing")
    )
    candidates = positions.join(F.broadcast(cutoff_buckets), ["leaf", "stretch"])
    tokens_by_position = candidates.groupBy("leaf", "missing", "place").agg(token_sum)
    cumulative = with_running_totals(
        tokens_by_position, ["leaf"], ["place"], ["tokens"]
    )
    selected = cumulative.filter("tokens_before < missing")
    return selected.groupBy("leaf").agg(F.max("place").alias("last_place"))


def plan_mixture(
    docs: DataFrame, mixture: Mixture, tokens: Column | None = None
) -> DataFrame:
    """Build the sampling plan: domain, lang, source, and token `supply` and `budget` per leaf.

    The budget covers `whole_epochs` full epochs plus the next epoch up to `last_place`, which is
    null if no partial epoch is needed. `tokens` is each row's token count and defaults to its word
    count. Raises ValueError if there are more than MAX_LEAVES leaves.
    """
    token_count = (
        word_count("text")
        if tokens is None
        else F.greatest(tokens.cast("long"), F.lit(0))
    )
    doc_sizes = materialize(
        docs.select(*_sampling_columns(docs), token_count.alias("tokens"))
    )
    totals = (
        doc_sizes.groupBy("leaf")
        .sum("tokens")
        .limit(MAX_LEAVES + 1)
        .toArrow()
        .to_pylist()
    )
    if len(totals) > MAX_LEAVES:
        raise ValueError(
            f"the corpus has more than {MAX_LEAVES} pairs of language and source"
        )
    supply = {mixture.leaf(**row["leaf"]): row["sum(tokens)"] for row in totals}
    rows = [
        (*leaf, supply[leaf], budget)
        for leaf, budget in compute_leaf_budgets(supply, mixture).items()
    ]
    table = pa.Table.from_struct_array(pa.array(rows, _BUDGET_SCHEMA))
    budgets = docs.sparkSession.createDataFrame(table).withColumns(
        {"leaf": _leaf_key(), "whole_epochs": F.expr("budget div greatest(supply, 1)")}
    )
    remainder = (F.col("budget") - F.col("whole_epochs") * F.col("supply")).alias(
        "rest"
    )
    partial_epochs = budgets.select("leaf", "whole_epochs", remainder).filter(
        "rest > 0"
    )
    positions = doc_sizes.join(F.broadcast(partial_epochs), "leaf").withColumn(
        "place", _sampling_position(mixture)
    )
    return materialize(
        budgets.join(F.broadcast(_find_epoch_cutoffs(positions)), "leaf", "left").drop(
            "leaf"
        )
    )


def mix(docs: DataFrame, mixture: Mixture, tokens: Column | None = None) -> DataFrame:
    """Return one row per sampled document and epoch: the `document` struct, domain and epoch.

    Documents are never truncated: a partial epoch ends with the document that reaches the leaf's
    budget. A null language or source forms a regular leaf, and a null text or token count is
    treated as zero tokens. Rows with the same id and text share a sampling position, so they are
    selected together. The result depends on the seed, not on the order or partitioning of `docs`.
    """
    plan = plan_mixture(docs, mixture, tokens).withColumn("leaf", _leaf_key())
    in_partial_epoch = F.coalesce(
        _sampling_position(mixture) <= F.col("last_place"), F.lit(False)
    )
    return (
        nest_document(docs, *_sampling_columns(docs))
        .join(F.broadcast(plan), "leaf")
        .withColumn(
            "uses", F.col("whole_epochs").cast("int") + in_partial_epoch.cast("int")
        )
        .filter("uses > 0")
        .select(
            "document",
            "domain",
            F.explode(F.expr("sequence(0, uses - 1)")).alias("epoch"),
        )
    )
