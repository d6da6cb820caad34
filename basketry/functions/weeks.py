"""Week indexing: weeks are numbered backwards from the last day of the prediction week."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TEST_WEEK = 0
VALID_WEEK = 1
TRAIN_WEEKS = (2, 3, 4, 5)
LABELLED_WEEKS = (VALID_WEEK, *TRAIN_WEEKS)
ALL_WEEKS = (TEST_WEEK, *LABELLED_WEEKS)


@dataclass(frozen=True)
class Calendar:
    """Maps dates to week indices: week 0 ends on `last_date`, week 1 precedes it, and so on."""

    last_date: date = date(2020, 9, 29)

    def first_day(self, week: int) -> date:
        return self.last_day(week) - timedelta(days=6)

    def last_day(self, week: int) -> date:
        return self.last_date - timedelta(weeks=week)

    def bounds(self, week: int) -> tuple[date, date]:
        """Return the week's start date (inclusive) and end date (exclusive)."""
        return self.first_day(week), self.first_day(week - 1)

    @property
    def training_start(self) -> date:
        """First day of the training weeks; statistics on earlier data cannot leak their labels."""
        return self.first_day(max(TRAIN_WEEKS))

    def week_of(self, date_col: Column | str = "t_dat") -> Column:
        return F.floor(F.datediff(F.lit(self.last_date), date_col) / 7).cast("int")

    def last_day_of(self, week: Column) -> Column:
        return F.date_sub(F.lit(self.last_date), week * 7)

    def with_week(
        self, purchases: DataFrame, weeks: Sequence[int] | None = None
    ) -> DataFrame:
        """Add a `week` column and, if given, filter to `weeks` with date predicate pushdown."""
        with_week_df = purchases.withColumn("week", self.week_of())
        if weeks is None:
            return with_week_df
        in_date_range = F.col("t_dat").between(
            self.first_day(max(weeks)), self.last_day(min(weeks))
        )
        return with_week_df.filter(in_date_range & F.col("week").isin(list(weeks)))


DEFAULT_CALENDAR = Calendar()


def before(purchases: DataFrame, cutoff_date: date | None) -> DataFrame:
    """Return the purchases made before `cutoff_date`, or all purchases if it is None."""
    return (
        purchases
        if cutoff_date is None
        else purchases.filter(F.col("t_dat") < cutoff_date)
    )


def explode_weeks(weeks: Sequence[int]) -> Column:
    """Return a `week` column that explodes each row into one row per entry of `weeks`."""
    return F.explode(F.lit(list(weeks))).alias("week")


def week_to_split(valid_week: int = VALID_WEEK) -> Column:
    """Map `week` to a `split` column: "test", "valid" or "train"."""
    held_out = F.when(F.col("week") == TEST_WEEK, "test").when(
        F.col("week") == valid_week, "valid"
    )
    return held_out.otherwise("train").alias("split")


def get_week_keys(df: DataFrame) -> list[str]:
    """Return the extra grouping keys that make operators run per week if `df` has that column."""
    return ["week"] if "week" in df.columns else []
