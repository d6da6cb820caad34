"""Time-based splits of purchases: history and labels, weekly targets, and the article-week grid."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions.lists import collect_repeated_list
from basketry.functions.weeks import (
    ALL_WEEKS,
    DEFAULT_CALENDAR,
    LABELLED_WEEKS,
    TEST_WEEK,
    Calendar,
    before,
    explode_weeks,
    get_week_keys,
)
from basketry.operators.joins import look_up, union_all
from basketry.sources.schemas import PAIR_KEYS
from basketry.validation import require_columns


def collect_label_lists(
    purchases: DataFrame, item_col: str = "article_id"
) -> DataFrame:
    """Collect each customer's purchases into `<item_col>s` by date and id, keeping duplicates."""
    keys = [*get_week_keys(purchases), "customer_id"]
    daily_counts = purchases.groupBy(*keys, "t_dat", item_col).count()
    return daily_counts.groupBy(*keys).agg(
        collect_repeated_list(item_col, "count", "t_dat").alias(f"{item_col}s")
    )


def split_history_and_labels(
    purchases: DataFrame, start: date, end: date, item_col: str = "article_id"
) -> tuple[DataFrame, DataFrame]:
    """Return the history before `start` and the label lists for the interval [`start`, `end`)."""
    require_columns(purchases, ["t_dat", "customer_id", item_col], "the purchase log")
    holdout = before(purchases, end).filter(F.col("t_dat") >= start)
    return before(purchases, start), collect_label_lists(holdout, item_col)


def get_weekly_ground_truth(
    purchases: DataFrame,
    weeks: Sequence[int] = LABELLED_WEEKS,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Return the actual purchases in `weeks` as (week, customer_id, article_id, units)."""
    return (
        calendar.with_week(purchases, weeks)
        .groupBy("week", *PAIR_KEYS)
        .agg(F.count("*").alias("units"))
    )


def get_target_customers(
    purchases: DataFrame,
    customers: DataFrame,
    submission_list: DataFrame | None = None,
    weeks: Sequence[int] = ALL_WEEKS,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Return the (week, customer_id) pairs to make predictions for.

    A past week targets the customers who bought in that week. The test week targets the
    `customers` in `submission_list`, or all of them if no list is given.
    """
    target_dfs = []
    if past_weeks := [week for week in weeks if week != TEST_WEEK]:
        target_dfs.append(
            calendar.with_week(purchases, past_weeks)
            .select("week", "customer_id")
            .distinct()
        )
    if TEST_WEEK in weeks:
        if submission_list is not None:
            customers = customers.join(
                submission_list.select("customer_id").distinct(), "customer_id"
            )
        target_dfs.append(
            customers.select(F.lit(TEST_WEEK).alias("week"), "customer_id")
        )
    return union_all(target_dfs)


def pad_recent_weeks(
    purchases: DataFrame,
    candidates: DataFrame,
    num_weeks: int = 7,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Pad purchases so that every candidate article has a row in each of weeks 1 to `num_weeks`.

    Real rows have `valid` = 1. Padding rows have `valid` = 0 and are dated the day after their
    week ends. Those weeks are filtered to candidate articles; all older purchases are kept.
    """
    articles = candidates.select("article_id").dropna().distinct()
    flagged = calendar.with_week(purchases).withColumn("valid", F.lit(1))
    older = before(flagged, calendar.first_day(num_weeks))
    recent = calendar.with_week(flagged, range(1, num_weeks + 1))
    keys = ["article_id", "week"]
    padding = (
        articles.select("article_id", explode_weeks(range(1, num_weeks + 1)))
        .join(recent.select(*keys).distinct(), keys, "left_anti")
        .withColumns(
            {
                "t_dat": F.date_add(calendar.last_day_of(F.col("week")), 1),
                "valid": F.lit(0),
            }
        )
    )
    valid_rows = older.unionByName(look_up(recent, articles, "article_id", "left_semi"))
    return padding.unionByName(valid_rows, allowMissingColumns=True).select(
        *keys, *[name for name in flagged.columns if name not in keys]
    )
