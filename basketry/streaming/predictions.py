"""Streaming job that maintains each customer's top-k articles from incoming score files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from basketry.functions.lists import LIST_LENGTH
from basketry.operators.blending import (
    deduplicate_scores,
    format_predictions,
    top_articles,
)
from basketry.sources.schemas import SCORE_FEED
from basketry.streaming.upserts import (
    COMPACT_EVERY,
    FileStreamSource,
    read_current_rows,
)

_LIST_KEYS = ("week", "model", "customer_id")


def upsert_predictions(
    arrivals: FileStreamSource,
    table_path: str,
    k: int = LIST_LENGTH,
    compact_every: int = COMPACT_EVERY,
) -> StreamingQuery:
    """Upsert scores into a table of the top `k` articles per week, model and customer.

    Each customer-article pair keeps its highest score, so an evicted article can only re-enter
    through a new row. No state beyond the top `k` is therefore needed.
    """

    def select_top_k(df: DataFrame) -> DataFrame:
        return top_articles(deduplicate_scores(df).drop("copies"), k)

    return arrivals.upsert(
        arrivals.read(SCORE_FEED), table_path, _LIST_KEYS, select_top_k, compact_every
    )


def read_stored_predictions(
    spark: SparkSession, table_path: str, k: int = LIST_LENGTH
) -> DataFrame:
    """Read the stored top-k lists as prediction strings, along with each list's cutoff score."""
    return format_predictions(read_current_rows(spark, table_path, _LIST_KEYS), k).drop(
        "top_score"
    )
