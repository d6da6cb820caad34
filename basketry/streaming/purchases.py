"""Streaming jobs for purchases: log ingestion, order history and trending articles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from basketry.functions.lists import LIST_LENGTH
from basketry.functions.weeks import DEFAULT_CALENDAR, Calendar
from basketry.operators.ordering import top_k
from basketry.operators.recall.repeats import latest_shopping
from basketry.operators.recall.shortlists import (
    filter_trending,
    get_trending_sort_order,
)
from basketry.sources.schemas import PAIR_KEYS, PURCHASES
from basketry.sources.tables import VersionedTable
from basketry.streaming.upserts import (
    COMPACT_EVERY,
    FileStreamSource,
    read_current_rows,
)


def ingest_purchases(
    arrivals: FileStreamSource, log_path: str, calendar: Calendar = DEFAULT_CALENDAR
) -> StreamingQuery:
    """Append purchases to a log partitioned by week; the file sink commits batches exactly once."""
    purchases_df = calendar.with_week(arrivals.read(PURCHASES))
    return arrivals.start(
        purchases_df.writeStream.format("parquet")
        .partitionBy("week")
        .option("path", log_path)
    )


def summarize_purchase_log(spark: SparkSession, log_path: str) -> DataFrame:
    """Aggregate the log's units, buyers, revenue and date range by week and sales channel."""
    log_df = spark.read.schema(f"{PURCHASES}, week int").parquet(log_path)
    return log_df.groupBy("week", "sales_channel_id").agg(
        F.count("*").alias("units"),
        F.count_distinct("customer_id").alias("buyers"),
        F.sum("price").alias("revenue"),
        F.min("t_dat").alias("first_date"),
        F.max("t_dat").alias("last_date"),
    )


def upsert_order_history(
    arrivals: FileStreamSource,
    table_path: str,
    days: int = 7,
    compact_every: int = COMPACT_EVERY,
) -> StreamingQuery:
    """Upsert each customer's most recent purchases into a candidate table.

    A customer's lookback window only moves forward, so expired rows are never needed again
    and no state is required beyond the table itself.
    """
    purchases_df = arrivals.read(PURCHASES).select(
        *PAIR_KEYS, F.col("t_dat").alias("last_bought")
    )

    def select_recent_purchases(df: DataFrame) -> DataFrame:
        return latest_shopping(df.withColumnRenamed("last_bought", "t_dat"), days)

    return arrivals.upsert(
        purchases_df,
        table_path,
        ["customer_id"],
        select_recent_purchases,
        compact_every,
    )


def read_order_history(spark: SparkSession, table_path: str) -> DataFrame:
    """Read (customer_id, article_id, last_bought, score) as of the last committed batch."""
    return read_current_rows(spark, table_path, ["customer_id"])


def upsert_weekly_sales(
    arrivals: FileStreamSource, table_path: str, calendar: Calendar = DEFAULT_CALENDAR
) -> StreamingQuery:
    """Maintain (week, article_id, units) totals; a late row only rewrites its week's partition."""
    sales_df = calendar.with_week(arrivals.read(PURCHASES)).select(
        "week", "article_id", F.lit(1).alias("units")
    )

    def sum_units(df: DataFrame) -> DataFrame:
        return df.groupBy("week", "article_id").agg(F.sum("units").alias("units"))

    table = VersionedTable(arrivals.spark, table_path, "week")
    return arrivals.fold(sales_df, table, sum_units)


def read_weekly_trends(
    spark: SparkSession, table_path: str, n: int = LIST_LENGTH
) -> DataFrame:
    """Return the top `n` trending articles per week from the `upsert_weekly_sales` table."""
    sales_df = VersionedTable(spark, table_path).read()
    current_df = sales_df.withColumnRenamed("units", "cur")
    previous_df = sales_df.select(
        (F.col("week") - 1).alias("week"), "article_id", F.col("units").alias("prev")
    )
    trending_df = top_k(
        filter_trending(current_df.join(previous_df, ["week", "article_id"])),
        ["week"],
        get_trending_sort_order(),
        n,
        "rank",
    )
    return trending_df.select(
        "week", "rank", "article_id", "cur", "prev", F.col("score").alias("trend")
    )
