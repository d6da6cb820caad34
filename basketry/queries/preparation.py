"""Queries that encode, enrich and split the raw tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.weeks import DEFAULT_CALENDAR, VALID_WEEK
from basketry.operators.prepare import attributes, categories, numeric, segments, splits
from basketry.plans.prepare import IdMaps
from basketry.sources.scratch import new_scratch_path
from basketry.sources.shop import ShopDataset
from basketry.sources.tables import write_table


def id_index_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the mappings from customer and article IDs to dense indices."""
    dataset = ShopDataset(spark, data_dir)
    id_maps = IdMaps(spark, new_scratch_path(spark, "data"))
    id_maps.extend(dataset.shoppers, dataset.articles)
    return id_maps.listing().drop("is_new")


def article_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each article as men's (1), women's (2) or unisex (0)."""
    return attributes.with_article_gender(ShopDataset(spark, data_dir).articles).select(
        "article_id", "article_gender"
    )


def article_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each article as summer (1), winter (2) or all-season (0)."""
    return attributes.with_season(ShopDataset(spark, data_dir).articles).select(
        "article_id", "season_type"
    )


def customer_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each customer as buying mostly men's (1) or women's (2) articles, or neither (0)."""
    dataset = ShopDataset(spark, data_dir)
    return attributes.customer_genders(
        dataset.purchases,
        dataset.shoppers,
        attributes.with_article_gender(dataset.articles),
    )


def encode_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode the categorical customer columns."""
    return categories.encode_customer_categories(ShopDataset(spark, data_dir).shoppers)


def encode_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode the twelve categorical article columns."""
    return categories.encode_article_categories(ShopDataset(spark, data_dir).articles)


def purchase_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the week index to each purchase."""
    return DEFAULT_CALENDAR.with_week(ShopDataset(spark, data_dir).purchases)


def compact_shoppers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute nulls in numeric customer columns and downcast each to the smallest type that fits."""
    numeric_cols = ["fn", "active", "age"]
    customers_df = ShopDataset(spark, data_dir).shoppers.select(
        "customer_id", *numeric_cols
    )
    imputed_df, _ = numeric.fill_below_minimum(customers_df, numeric_cols)
    return numeric.downcast_numeric_types(imputed_df)


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the validation week's label lists and return them with each buyer's history stats."""
    history_df, labels_df = splits.split_history_and_labels(
        ShopDataset(spark, data_dir).purchases, *DEFAULT_CALENDAR.bounds(VALID_WEEK)
    )
    history_stats_df = history_df.groupBy("customer_id").agg(
        F.count("*").alias("history_rows"), F.max("t_dat").alias("last_history_date")
    )
    saved_labels_df = write_table(labels_df, new_scratch_path(spark, "labels"))
    return saved_labels_df.join(history_stats_df, "customer_id", "left").fillna(
        {"history_rows": 0}
    )


def weekly_target_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's target customers, with `start_date` inclusive and `end_date` exclusive."""
    dataset = ShopDataset(spark, data_dir)
    last_day = DEFAULT_CALENDAR.last_day_of(F.col("week"))
    targets_df = splits.get_target_customers(
        dataset.purchases, dataset.shoppers, dataset.submission_list
    )
    return targets_df.withColumns(
        {"start_date": F.date_sub(last_day, 6), "end_date": F.date_add(last_day, 1)}
    )


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's age bin and exact spending quintile."""
    dataset = ShopDataset(spark, data_dir)
    return segments.segments(dataset.purchases, dataset.shoppers)


def approx_purchase_ability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's spending quintile, using approximate quantile boundaries."""
    return segments.spending_classes(
        ShopDataset(spark, data_dir).purchases, exact=False
    )


def article_week_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pad the purchase log so that every candidate article has a row in each recent week."""
    dataset = ShopDataset(spark, data_dir)
    return splits.pad_recent_weeks(dataset.purchases, dataset.candidate_feed)
