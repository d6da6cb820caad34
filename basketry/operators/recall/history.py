"""Point-in-time views of the purchase log for recall rules."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import date, timedelta
from functools import cache
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.functions.weeks import (
    DEFAULT_CALENDAR,
    TEST_WEEK,
    Calendar,
    before,
    get_week_keys,
)
from basketry.operators.joins import look_up
from basketry.sources.schemas import PAIR_KEYS
from basketry.validation import require_columns


@dataclass(frozen=True)
class PurchaseHistory:
    """The purchase log as of a single cutoff, or as of the start of each of several weeks.

    Lookback windows end on the latest purchase date before the cutoff. That date is computed once,
    so each window becomes a literal date filter on the scan. Rules group by `keys`: the `scope`
    (the week column for a weekly history) plus the group columns of `members`.
    """

    purchases: DataFrame
    latest_days: Callable[[], dict[int, date]]
    scope: tuple[str, ...] = ()
    members: DataFrame | None = None
    days: int | None = None

    @classmethod
    def of(
        cls, purchases: DataFrame, end: date | None = None, item_col: str = "article_id"
    ) -> Self:
        """Build a history of all purchases before `end`, using `item_col` as the article ID."""
        require_columns(
            purchases, ["t_dat", "customer_id", item_col], "the purchase log"
        )
        df = before(purchases, end).select(
            "t_dat", "customer_id", F.col(item_col).alias("article_id")
        )
        return cls(
            df, cache(lambda: _get_latest_purchase_dates(df, {TEST_WEEK: F.lit(True)}))
        )

    @classmethod
    def weekly(
        cls,
        purchases: DataFrame,
        weeks: Sequence[int],
        calendar: Calendar = DEFAULT_CALENDAR,
    ) -> Self:
        """Build a history of the purchases made before the start of each of `weeks`."""
        df = cls.of(purchases, calendar.first_day(min(weeks))).purchases
        cutoff_filters = {
            week: F.col("t_dat") < calendar.first_day(week) for week in weeks
        }
        return cls(
            df, cache(lambda: _get_latest_purchase_dates(df, cutoff_filters)), ("week",)
        )

    @classmethod
    def preceding_weeks(
        cls,
        purchases: DataFrame,
        weeks: Sequence[int],
        calendar: Calendar = DEFAULT_CALENDAR,
    ) -> Self:
        """Use the calendar week before each of `weeks`, even if its final days had no sales."""
        end_dates = {week: calendar.last_day(week + 1) for week in weeks}
        return replace(
            cls.weekly(purchases, weeks, calendar), latest_days=lambda: end_dates
        ).last(7)

    @property
    def keys(self) -> list[str]:
        columns = [] if self.members is None else self.members.columns
        return [
            *self.scope,
            *[name for name in columns if name not in ("week", "customer_id")],
        ]

    def last(self, days: int) -> Self:
        """Restrict the history to the `days` days ending on the latest purchase date."""
        return replace(self, days=min(days, self.days or days))

    def within(self, members: DataFrame) -> Self:
        """Segment by the group columns of `members`, excluding customers without a group."""
        return replace(self, members=members.dropna())

    def rows(self) -> DataFrame:
        """Return the purchases in the window with their keys and `gap` (days to the latest date)."""
        df = self._visible()
        if self.members is None:
            return df
        return look_up(df, self.members, [*get_week_keys(self.members), "customer_id"])

    def _visible(self) -> DataFrame:
        df = self.purchases
        latest_dates = self.latest_days()
        if not latest_dates:
            return df.limit(0).withColumns(
                dict.fromkeys([*self.scope, "gap"], F.lit(0))
            )
        if self.days is not None:
            df = df.filter(
                F.col("t_dat") > min(latest_dates.values()) - timedelta(days=self.days)
            )
        if not self.scope:
            return df.withColumn(
                "gap", F.datediff(F.lit(latest_dates[TEST_WEEK]), "t_dat")
            )
        cutoffs = [
            F.struct(F.lit(week).alias("week"), F.lit(day).alias("_day"))
            for week, day in latest_dates.items()
        ]
        weekly_df = df.select("*", F.inline(F.array(*cutoffs)))
        weekly_df = (
            weekly_df.withColumn("gap", F.datediff("_day", "t_dat"))
            .drop("_day")
            .filter("gap >= 0")
        )
        return (
            weekly_df
            if self.days is None
            else weekly_df.filter(F.col("gap") < self.days)
        )


def _get_latest_purchase_dates(
    purchases: DataFrame, cutoff_filters: dict[int, Column]
) -> dict[int, date]:
    max_dates = purchases.agg(
        *[
            F.max(F.when(condition, F.col("t_dat")))
            for condition in cutoff_filters.values()
        ]
    ).first()
    return {
        week: day for week, day in zip(cutoff_filters, max_dates) if day is not None
    }


def select_candidate_columns(df: DataFrame, method: str, *extra_cols: str) -> DataFrame:
    """Project scored pairs to the candidate schema shared by all recall rules."""
    score = F.col("score").cast("double")
    return df.select(
        *get_week_keys(df),
        *PAIR_KEYS,
        F.lit(method).alias("method"),
        score,
        *extra_cols
    )
