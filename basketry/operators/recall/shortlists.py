"""Recall rules that select top articles globally or per customer group.

Each returns a shortlist, (keys, article_id, method, score) with at most `n` rows per key of
the history; `offer` joins it to customers. `n` may be a mapping from week to row limit.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.functions.lists import ranking_order, map_lookup
from basketry.functions.weeks import get_week_keys
from basketry.operators.joins import join_summary, broadcast_if_small, join_shortlist
from basketry.operators.ordering import Order, top_k
from basketry.operators.recall.history import PurchaseHistory
from basketry.operators.recall.repeats import decay_value, period_of
from basketry.sources.schemas import CANDIDATE_COLUMNS
from basketry.sources.scratch import materialize

TopNLimit = int | Mapping[int, int]

POOL_SIZE = 1000


def _select_top_articles(
    scored: DataFrame, history: PurchaseHistory, order: Order, n: TopNLimit, method: str
) -> DataFrame:
    if isinstance(n, Mapping):
        top_articles = top_k(scored, history.keys, order, max(n.values()), "rank")
        top_articles = top_articles.filter(F.col("rank") <= map_lookup(n, "week"))
    else:
        top_articles = top_k(scored, history.keys, order, n)
    score = F.col("score").cast("double")
    return top_articles.select(
        *history.keys, "article_id", F.lit(method).alias("method"), score
    )


def offer(shortlist: DataFrame, customers: DataFrame) -> DataFrame:
    """Join a shortlist to `customers` on its keys, or cross join if it has none."""
    join_keys = [name for name in shortlist.columns if name not in CANDIDATE_COLUMNS]
    candidates = join_shortlist(customers, shortlist, join_keys)
    return candidates.select(*get_week_keys(candidates), *CANDIDATE_COLUMNS)


def get_best_sellers(
    history: PurchaseHistory,
    n: TopNLimit = 12,
    unique: bool = True,
    scale: bool = False,
    method: str = "TimeHistory_1",
) -> DataFrame:
    """Return the top articles by distinct buyers, or by units sold if `unique` is false.

    With `scale`, scores are divided by the maximum across all groups, so the top score is 1.
    """
    count = F.count_distinct("customer_id") if unique else F.count("*")
    counts = (
        history.rows().groupBy(*history.keys, "article_id").agg(count.alias("score"))
    )
    top_articles = _select_top_articles(
        counts, history, [F.desc("score"), "article_id"], n, method
    )
    if not scale:
        return top_articles
    top_articles = broadcast_if_small(top_articles)
    max_scores = top_articles.groupBy(*history.scope).agg(
        F.max("score").alias("_largest")
    )
    scaled_score = F.col("score") / F.col("_largest")
    return (
        join_summary(top_articles, max_scores, history.scope)
        .withColumn("score", scaled_score)
        .drop("_largest")
    )


def get_decayed_best_sellers(
    history: PurchaseHistory,
    days: int = 7,
    n: TopNLimit = 12,
    method: str = "TimeHistoryDecay_1",
) -> DataFrame:
    """Return the top articles by time-decayed sales, rescaling each period to the current one."""
    article_keys = [*history.keys, "article_id"]
    by_period = history.rows().groupBy(*article_keys, period_of(days))
    period_stats = by_period.agg(
        F.count("*").alias("units"), F.avg(decay_value()).alias("mean_value")
    )
    current_units = F.sum(F.when(F.col("period") == 0, F.col("units")).otherwise(0))
    scored = period_stats.groupBy(*article_keys).agg(
        (current_units * F.sum("mean_value")).alias("score")
    )
    return _select_top_articles(scored, history, ranking_order(), n, method)


def filter_trending(
    sales: DataFrame,
    min_growth: float = 0.8,
    smoothing: int = 0,
    require_previous: bool = True,
) -> DataFrame:
    """Keep the rows whose `score`, (cur - prev) / (prev + smoothing), exceeds `min_growth`."""
    smoothed_prev = F.col("prev") + smoothing
    growth = F.coalesce(
        F.try_divide(F.col("cur") - F.col("prev"), smoothed_prev), F.lit(float("inf"))
    )
    eligible = sales.filter(F.col("prev") >= int(require_previous))
    return eligible.withColumn("score", growth).filter(F.col("score") > min_growth)


def get_trending_sort_order() -> list[Column]:
    """Return the sort order for trending articles: sales volume first, then growth rate."""
    return [F.desc("cur"), F.desc("score"), F.asc("article_id")]


def get_trending_articles(
    history: PurchaseHistory,
    days: int = 7,
    n: TopNLimit = 12,
    min_growth: float = 0.8,
    smoothing: int = 0,
    require_previous: bool = True,
    method: str = "SaleTrend_1",
) -> DataFrame:
    """Return the best sellers whose growth over the previous `days`-day period exceeds `min_growth`.

    Use a `smoothing` of 1 for customer groups, where counts are small. Articles with no sales in
    the previous period qualify only if `require_previous` is false.
    """
    sales = (
        history.last(2 * days)
        .rows()
        .groupBy(*history.keys, "article_id")
        .agg(
            F.count_if(F.col("gap") < days).alias("cur"),
            F.count_if(F.col("gap") >= days).alias("prev"),
        )
    )
    trending = filter_trending(sales, min_growth, smoothing, require_previous)
    return _select_top_articles(trending, history, get_trending_sort_order(), n, method)


def get_popular_pool(
    history: PurchaseHistory, days: int = 5, size: int = POOL_SIZE
) -> DataFrame:
    """Return (keys, article_id, pool_units) for the top articles by units in the last `days` days."""
    recent = history.last(days).rows()
    units = recent.groupBy(*history.keys, "article_id").agg(
        F.count("*").alias("pool_units")
    )
    return top_k(units, history.keys, [F.desc("pool_units"), "article_id"], size)


def get_first_purchase_pool(
    history: PurchaseHistory, days: int = 5, size: int = POOL_SIZE
) -> DataFrame:
    """Like `get_popular_pool`, but count only first purchases, in a window ending on each group's latest."""
    keys = history.keys
    pairs = history.rows().groupBy(*keys, "article_id", "customer_id")
    first_purchases = pairs.agg(F.min("t_dat").alias("day"))
    daily_counts = materialize(
        first_purchases.groupBy(*keys, "article_id", "day").count()
    )
    with_latest_date = join_summary(
        daily_counts,
        daily_counts.groupBy(*keys).agg(F.max("day").alias("_latest")),
        keys,
    )
    recent = with_latest_date.filter(F.datediff("_latest", "day") < days)
    units = recent.groupBy(*keys, "article_id").agg(F.sum("count").alias("pool_units"))
    return top_k(units, keys, [F.desc("pool_units"), "article_id"], size)


def estimate_buyers(history: PurchaseHistory) -> DataFrame:
    """Return (keys, article_id, units, buyers), using a HyperLogLog sketch that merges map-side."""
    sketch = F.hll_sketch_agg(F.xxhash64("customer_id"), 13)
    buyers = F.least(F.hll_sketch_estimate(sketch), F.count("*"))
    by_article = history.rows().groupBy(*history.keys, "article_id")
    return by_article.agg(F.count("*").alias("units"), buyers.alias("buyers"))
