"""Queries that run a single recall (candidate retrieval) rule or a full recall job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.weeks import DEFAULT_CALENDAR, TEST_WEEK, VALID_WEEK
from basketry.operators.joins import broadcast_if_small
from basketry.operators.prepare.segments import age_groups
from basketry.operators.recall import (
    factors,
    itemcf,
    pairs,
    repeats,
    shortlists,
    stock,
    vectors,
)
from basketry.operators.recall.catalogue_search import search_catalogue_top_n
from basketry.operators.recall.history import PurchaseHistory
from basketry.plans.prepare import store_dataset
from basketry.plans.recall import run_recall
from basketry.plans.weekly_recall import run_large_recall, run_small_recall
from basketry.sources.scratch import new_scratch_path
from basketry.sources.shop import ShopDataset

_RANKED_COLUMNS = ("customer_id", "rank", "article_id", "score")


def _load_history(spark: SparkSession, data_dir: str) -> PurchaseHistory:
    return PurchaseHistory.of(ShopDataset(spark, data_dir).purchases)


def _load_pre_validation_history(spark: SparkSession, data_dir: str) -> PurchaseHistory:
    return PurchaseHistory.of(
        ShopDataset(spark, data_dir).purchases, DEFAULT_CALENDAR.first_day(VALID_WEEK)
    )


def _load_age_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return age_groups(ShopDataset(spark, data_dir).shoppers)


def _select_tower_vectors(df: DataFrame, id_col: str) -> DataFrame:
    return df.select(id_col, F.col("tower_vec").alias("vector")).filter(
        F.col("vector").isNotNull()
    )


def recall_order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrieve the articles each customer bought in the five weeks up to their latest purchase."""
    return repeats.order_history(_load_history(spark, data_dir), days=35, n=200)


def recall_history_decay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrieve each customer's past purchases, scored by time decay and current popularity."""
    return repeats.decayed_history(_load_history(spark, data_dir), days=7, n=50)


def recall_item_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrieve the top co-purchased article for each article a customer has bought."""
    return pairs.bought_together(ShopDataset(spark, data_dir).purchases)


def item_pair_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequently co-purchased article for each article."""
    return pairs.best_partners(ShopDataset(spark, data_dir).purchases)


def recall_chained_item_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrieve co-purchased articles using only each customer's latest week of purchases."""
    return pairs.bought_together(
        repeats.order_history(_load_history(spark, data_dir), days=7),
        "ItemPairRetrieve_2",
    )


def itemcf_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's 20 most similar articles from the last 80 days of purchase sequences."""
    return itemcf.similar_articles(_load_history(spark, data_dir).last(80))


def recall_itemcf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrieve articles similar to each customer's purchases from the last two weeks."""
    return itemcf.similar_to_recent(_load_history(spark, data_dir).last(80))


def recall_group_itemcf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrieve ItemCF candidates using the last 60 days of purchases in the customer's age group."""
    history = (
        _load_history(spark, data_dir)
        .last(60)
        .within(_load_age_groups(spark, data_dir))
    )
    return itemcf.similar_to_recent(history, method="UGItemCF_1")


def recall_group_popular(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrieve last week's best sellers in each customer's age group."""
    age_groups_df = _load_age_groups(spark, data_dir)
    history = _load_history(spark, data_dir).last(7).within(age_groups_df)
    return shortlists.offer(
        shortlists.get_best_sellers(history, 50, scale=True, method="UGTimeHistory_1"),
        age_groups_df,
    )


def recall_group_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrieve the trending articles in each customer's age group."""
    age_groups_df = _load_age_groups(spark, data_dir)
    history = _load_history(spark, data_dir).within(age_groups_df)
    return shortlists.offer(
        shortlists.get_trending_articles(
            history, n=50, smoothing=1, method="UGSaleTrend_1"
        ),
        age_groups_df,
    )


def recall_popular(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrieve last week's best sellers for every customer."""
    best_sellers_df = shortlists.get_best_sellers(
        _load_history(spark, data_dir).last(7), 50
    )
    return shortlists.offer(best_sellers_df, ShopDataset(spark, data_dir).shoppers)


def recall_popular_decay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrieve the articles with the highest time-decayed sales for every customer."""
    best_sellers_df = shortlists.get_decayed_best_sellers(
        _load_history(spark, data_dir), n=50
    )
    return shortlists.offer(best_sellers_df, ShopDataset(spark, data_dir).shoppers)


def recall_sale_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrieve the articles with strong week-over-week sales growth for every customer."""
    trending_df = shortlists.get_trending_articles(_load_history(spark, data_dir), n=50)
    return shortlists.offer(trending_df, ShopDataset(spark, data_dir).shoppers)


def out_of_stock_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return articles presumed out of stock because sales dropped sharply in the latest month."""
    return stock.out_of_stock(ShopDataset(spark, data_dir).purchases)


def hot_article_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the factor models' candidate pool: the 1,000 best sellers of the last five days."""
    return shortlists.get_popular_pool(_load_history(spark, data_dir))


def approx_group_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units sold and the approximate distinct buyer count per article and age group."""
    return shortlists.estimate_buyers(
        _load_history(spark, data_dir).within(_load_age_groups(spark, data_dir))
    )


def recall_vector_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrieve each customer's top 12 from the popular pool by precomputed embedding dot product."""
    dataset = ShopDataset(spark, data_dir)
    pool_df = broadcast_if_small(hot_article_pool(spark, data_dir))
    article_vectors_df = _select_tower_vectors(
        dataset.article_vectors, "article_id"
    ).join(pool_df, "article_id", "left_semi")
    top_articles_df = vectors.best_of_pool(
        _select_tower_vectors(dataset.shopper_vectors, "customer_id"),
        article_vectors_df,
    )
    return top_articles_df.join(pool_df, "article_id").select(
        *_RANKED_COLUMNS, "pool_units"
    )


def approx_vector_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrieve each customer's top 12 from the full catalogue by approximate embedding search."""
    dataset = ShopDataset(spark, data_dir)
    return search_catalogue_top_n(
        _select_tower_vectors(dataset.shopper_vectors, "customer_id"),
        _select_tower_vectors(dataset.article_vectors, "article_id"),
    )


def recall_als(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top 12 from the popular pool for the validation week using ALS."""
    history = _load_pre_validation_history(spark, data_dir)
    return factors.fit_als(history).recommend(shortlists.get_popular_pool(history))


def recall_group_als(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like `recall_als`, with one model and one candidate pool per age group."""
    history = _load_pre_validation_history(spark, data_dir).within(
        _load_age_groups(spark, data_dir)
    )
    pool_df = shortlists.get_first_purchase_pool(history)
    return (
        factors.fit_als(history, iterations=3)
        .recommend(pool_df)
        .select(*_RANKED_COLUMNS)
    )


def recall_bpr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top 12 from the popular pool for the validation week using BPR."""
    history = _load_pre_validation_history(spark, data_dir)
    return factors.fit_bpr(history).recommend(shortlists.get_popular_pool(history))


def recall_group_bpr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like `recall_bpr`, with one model per age group and the global candidate pool."""
    history = _load_pre_validation_history(spark, data_dir)
    model = factors.fit_bpr(history.within(_load_age_groups(spark, data_dir)))
    return model.recommend(shortlists.get_popular_pool(history)).select(
        *_RANKED_COLUMNS
    )


def write_prepared_data(dataset: ShopDataset) -> str:
    """Write the encoded tables to a scratch directory for downstream jobs and return its path."""
    prepared_dir = new_scratch_path(dataset.spark, "data")
    store_dataset(dataset.purchases, dataset.shoppers, dataset.articles, prepared_dir)
    return prepared_dir


def rule_recall_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge and rank each customer's candidates from the four standard rules."""
    prepared_dir = write_prepared_data(ShopDataset(spark, data_dir))
    return run_recall(
        spark, prepared_dir, new_scratch_path(spark, "candidates"), with_factors=False
    )


def recall_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge and rank each customer's candidates from the standard rules and a factor model."""
    return run_recall(
        spark,
        write_prepared_data(ShopDataset(spark, data_dir)),
        new_scratch_path(spark, "candidates"),
    )


def weekly_small_recall_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the small candidate set and return only the labelled weeks."""
    candidates_df = run_small_recall(
        ShopDataset(spark, data_dir), new_scratch_path(spark, "small-recall")
    )
    return candidates_df.filter(F.col("week") != TEST_WEEK)


def weekly_large_recall_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the large candidate set for all weeks."""
    return run_large_recall(
        ShopDataset(spark, data_dir), new_scratch_path(spark, "large-recall")
    )
