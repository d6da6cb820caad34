"""Turn model scores into ranked lists: ranking, weighted blending and reciprocal rank fusion.

A score table has columns (customer_id, article_id, score); unioned tables also have `model`. If a
model scores a customer-article pair more than once, only the highest score is used.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.functions.lists import (
    LIST_LENGTH,
    ranking_order,
    map_lookup,
    collect_sorted_list,
    format_prediction,
)
from basketry.functions.weeks import get_week_keys
from basketry.operators.joins import look_up, union_all
from basketry.operators.ordering import top_k, with_row_number
from basketry.sources.schemas import PAIR_KEYS
from basketry.validation import require_columns


def get_list_keys(scores: DataFrame) -> list[str]:
    """Return the key columns that identify a ranked list."""
    return [name for name in ("week", "model", "customer_id") if name in scores.columns]


def union_model_scores(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the score tables, storing each table's name in the `model` column."""
    if not tables:
        raise ValueError("at least one score table is needed")
    for name, table in tables.items():
        require_columns(table, [*PAIR_KEYS, "score"], f"score table {name!r}")
    return union_all(
        table.select(
            *get_week_keys(table),
            F.lit(name).alias("model"),
            *PAIR_KEYS,
            F.col("score").cast("float"),
        )
        for name, table in tables.items()
    )


def deduplicate_scores(scores: DataFrame) -> DataFrame:
    """Return one row per list and article, with its highest `score` and its row count in `copies`."""
    grouped = scores.groupBy(*get_list_keys(scores), "article_id")
    return grouped.agg(F.max("score").alias("score"), F.count("*").alias("copies"))


def top_articles(scores: DataFrame, k: int = LIST_LENGTH) -> DataFrame:
    """Return the top `k` distinct articles in each list, with their `rank`."""
    return top_k(scores, get_list_keys(scores), ranking_order(), k, "rank")


def with_rank(scores: DataFrame) -> DataFrame:
    """Add a `rank` column that numbers each list's distinct articles by descending score."""
    ranked = with_row_number(scores, get_list_keys(scores), ranking_order(), "rank")
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def collect_ranked_lists(scores: DataFrame) -> DataFrame:
    """Collect each list into `article_ids` by descending score, with `top_score` and `dropped_rows`."""
    return (
        deduplicate_scores(scores)
        .groupBy(*get_list_keys(scores))
        .agg(
            collect_sorted_list("article_id", -F.col("score")).alias("article_ids"),
            F.max("score").alias("top_score"),
            F.sum(F.col("copies") - 1).alias("dropped_rows"),
        )
    )


def format_predictions(
    scores: DataFrame, k: int = LIST_LENGTH, prefix: str = ""
) -> DataFrame:
    """Format each list's top `k` distinct articles as a string, with `top_score` and `last_score`."""
    grouped = top_articles(scores, k).groupBy(*get_list_keys(scores))
    return grouped.agg(
        format_prediction(collect_sorted_list("article_id", "rank"), prefix).alias(
            "prediction"
        ),
        F.max("score").alias("top_score"),
        F.min("score").alias("last_score"),
    )


def align_to_customers(predictions: DataFrame, customers: DataFrame) -> DataFrame:
    """Left-join predictions onto `customers`, filling missing predictions with an empty string."""
    join_keys = [*get_week_keys(customers), "customer_id"]
    joined = look_up(
        customers.select(*join_keys),
        predictions.select(*join_keys, "prediction"),
        join_keys,
        "left",
    )
    return joined.fillna({"prediction": ""})


def _model_score(model: str) -> Column:
    return F.max(F.when(F.col("model") == model, F.col("score")))


def weighted_blend(
    tables: Mapping[str, DataFrame], weights: Mapping[str, float]
) -> DataFrame:
    """Return every pair in any table, with `score_<name>` (0 if missing) and the weighted sum `score`.

    Missing weights default to 0. A single aggregation is used regardless of the number of tables.
    """
    all_scores = union_model_scores(tables)
    score_columns = [
        F.zeroifnull(_model_score(name)).cast("float").alias(f"score_{name}")
        for name in tables
    ]
    weighted_sum = sum(
        F.col(f"score_{name}") * float(weights.get(name, 0)) for name in tables
    )
    return (
        all_scores.groupBy(*get_week_keys(all_scores), *PAIR_KEYS)
        .agg(*score_columns)
        .withColumn("score", weighted_sum.cast("float"))
    )


@dataclass(frozen=True)
class FusionInput:
    """A rank fusion input: `model`'s pairs, ranked by its score plus the optional `boost` model's."""

    model: str
    weight: float = 1.0
    boost: str | None = None

    @property
    def inputs(self) -> set[str]:
        return {self.model, self.boost} - {None}

    def entry(self) -> Column:
        """Aggregate a pair's scores into (model, score); score is null if `model` lacks the pair."""
        score = _model_score(self.model)
        if self.boost:
            score += F.zeroifnull(_model_score(self.boost))
        return F.struct(
            F.lit(self.model).alias("model"), score.cast("float").alias("score")
        )


def get_required_models(fusion_inputs: Sequence[FusionInput]) -> list[str]:
    """Return the sorted names of the models that the fusion inputs depend on."""
    return sorted(
        {name for fusion_input in fusion_inputs for name in fusion_input.inputs}
    )


def rank_fusion_inputs(
    scores: DataFrame, fusion_inputs: Sequence[FusionInput]
) -> DataFrame:
    """Rank all pairs of each fusion input from unioned scores, returning rows with `model` and `rank`."""
    keys = [*get_week_keys(scores), *PAIR_KEYS]
    entries = F.array(*[fusion_input.entry() for fusion_input in fusion_inputs]).alias(
        "entries"
    )
    pairs = (
        scores.filter(F.col("model").isin(get_required_models(fusion_inputs)))
        .groupBy(*keys)
        .agg(entries)
    )
    return with_rank(
        pairs.select(*keys, F.inline("entries")).filter(F.col("score").isNotNull())
    )


def fuse_ranks(
    ranks: DataFrame,
    fusion_inputs: Sequence[FusionInput],
    required_models: Sequence[str] = (),
) -> DataFrame:
    """Score each pair by the sum of weight / rank over the fusion inputs that contain it.

    Customers missing a list from any model in `required_models` are excluded.
    """
    customer_keys = [*get_week_keys(ranks), "customer_id"]
    weight = map_lookup(
        {
            fusion_input.model: float(fusion_input.weight)
            for fusion_input in fusion_inputs
        },
        "model",
    )
    fused = ranks.groupBy(*customer_keys, "article_id").agg(
        F.sum(weight / F.col("rank")).alias("score")
    )
    if not required_models:
        return fused
    top_ranked = ranks.filter(
        F.col("model").isin(*required_models) & (F.col("rank") == 1)
    )
    eligible_customers = (
        top_ranked.groupBy(*customer_keys)
        .count()
        .filter(F.col("count") == len(set(required_models)))
    )
    return look_up(fused, eligible_customers, customer_keys, "left_semi")
