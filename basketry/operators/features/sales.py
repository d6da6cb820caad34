"""Weekly sales features for articles, products and product types.

Features are keyed by (unit, unit_id, week), where `unit` is the aggregation level, and are
computed as of the week's last day. All weeks and units are computed in one pass over the purchases.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.weeks import DEFAULT_CALENDAR, Calendar, explode_weeks
from basketry.operators.joins import (
    join_summary,
    look_up,
    max_group_rows,
    with_surrogate_key,
)
from basketry.sources.scratch import materialize

UNIT_COLUMNS = {
    "article": "article_id",
    "product": "product_code",
    "type": "product_type_no",
}
UNIT_PREFIXES = {"article": "i", "product": "p", "type": "type"}
ALL_UNITS = tuple(UNIT_COLUMNS)
ITEM_UNITS = ("article", "product")
FEATURE_KEYS = ["unit", "unit_id", "week"]

# An n-day period starts n days before the week's last day, so it covers n + 1 days.
PERIODS = (14, 21, 28)
# A customer counts as a new buyer in the first week they buy a unit, starting from this week.
NEW_BUYER_WEEK = 8
# Added to denominators to avoid division by zero.
EPSILON = 1e-6


def explode_units(
    df: DataFrame, articles: DataFrame, units: Sequence[str]
) -> DataFrame:
    """Explode each row into one row per aggregation level, adding `unit` and `unit_id`.

    Articles missing from the catalogue get only an article-level row. Besides the three standard
    units, any integer column of the catalogue can be used as a unit.
    """
    columns = {unit: UNIT_COLUMNS.get(unit, unit) for unit in units}
    if parent_cols := [name for name in columns.values() if name != "article_id"]:
        df = look_up(
            df, articles.select("article_id", *parent_cols), "article_id", "left"
        )
    unit_structs = [
        F.struct(F.lit(unit).alias("unit"), F.col(name).cast("bigint").alias("unit_id"))
        for unit, name in columns.items()
    ]
    return df.select("*", F.inline(F.array(*unit_structs))).filter(
        F.col("unit_id").isNotNull()
    )


def _ratio(numerator: Column | str, denominator: str) -> Column:
    return F.try_divide(numerator, F.col(denominator) + EPSILON)


def _sale_trend() -> Column:
    """Return week-over-week growth in new buyers for product types, or in sales otherwise."""
    sales_growth = _ratio(F.col("sale") - F.col("lw_sale"), "lw_sale")
    buyer_growth = _ratio(F.col("sale_uni") - F.col("lw_sale_uni"), "lw_sale_uni")
    return F.when(F.col("unit") == "type", buyer_growth).otherwise(sales_growth)


def _ratio_columns() -> dict[str, Column]:
    """Return an article's share of its product's sales, and sales per new buyer for both."""
    columns = {}
    for lag in ("", "lw_"):
        columns[f"{lag}i_sale_ratio"] = _ratio(f"i_{lag}sale", f"p_{lag}sale")
        columns[f"{lag}i_sale_uni_ratio"] = _ratio(
            f"i_{lag}sale_uni", f"p_{lag}sale_uni"
        )
    for lag in ("", "lw_"):
        columns[f"{lag}i_uni_ratio"] = _ratio(f"i_{lag}sale", f"i_{lag}sale_uni")
        columns[f"{lag}p_uni_ratio"] = _ratio(f"p_{lag}sale", f"p_{lag}sale_uni")
    return columns


def _velocity_columns() -> dict[str, Column]:
    """Return expressions that compare recent and lifetime sales velocity.

    Product velocity uses the article's days on sale as its denominator.
    """
    col = F.col
    article_velocity = col("i_full_sale") / col("i_days_on_sale")
    product_velocity = col("p_full_sale") / col("i_days_on_sale")
    type_velocity = col("type_full_sale") / col("type_days_on_sale")
    return {
        "days_on_sale": col("i_days_on_sale"),
        "i_daily_sale": article_velocity,
        "p_daily_sale": product_velocity,
        "type_daily_sale": type_velocity,
        "i_daily_sale_ratio": article_velocity / product_velocity,
        "i_type_daily_ratio": article_velocity / type_velocity,
        "p_type_daily_ratio": product_velocity / type_velocity,
        "i_w_full_ratio": col("i_sale") / col("i_full_sale"),
        "p_w_full_ratio": col("p_sale") / col("p_full_sale"),
        "i_2w_full_ratio": col("i_sale_14") / col("i_full_sale"),
        "p_2w_full_ratio": col("p_sale_14") / col("p_full_sale"),
        "i_w_above_daily": col("i_sale") / 7 - article_velocity,
        "i_2w_above_daily": col("i_sale_14") / 14 - article_velocity,
        "p_2w_above_daily": col("p_sale_14") / 14 - product_velocity,
    }


def _rank_periods(totals: DataFrame) -> DataFrame:
    """Return `days`, `sale`, `rank` and `share` for each feature key and period with sales.

    Ranks are computed on a histogram of sales counts. It has at most sqrt(2 * quantity sold)
    distinct values, so the window partition stays small regardless of catalogue size.
    """
    periods = [
        F.struct(F.lit(d).alias("days"), F.col(f"sale_{d}").alias("sale"))
        for d in PERIODS
    ]
    sales = totals.select(*FEATURE_KEYS, F.inline(F.array(*periods))).filter("sale > 0")
    partition_keys = ["unit", "week", "days"]
    window = Window.partitionBy(*partition_keys).orderBy(F.desc("sale"))
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranks = (
        sales.groupBy(*partition_keys, "sale")
        .count()
        .select(
            *partition_keys,
            "sale",
            F.floor(F.sum("count").over(window) - (F.col("count") - 1) / 2).alias(
                "rank"
            ),
            (
                F.col("sale") / F.sum(F.col("sale") * F.col("count")).over(full_window)
            ).alias("share"),
        )
    )
    return look_up(sales, ranks, [*partition_keys, "sale"]).select(
        *FEATURE_KEYS, "days", "sale", "rank", "share"
    )


@dataclass(frozen=True)
class SalesFeatures:
    """Sales features for weeks 1 to `horizon`. A week's values do not depend on the horizon."""

    purchases: DataFrame
    articles: DataFrame
    horizon: int = 6
    calendar: Calendar = DEFAULT_CALENDAR
    new_since: int = NEW_BUYER_WEEK

    @property
    def weeks(self) -> range:
        return range(1, self.horizon + 1)

    def totals(
        self, units: Sequence[str] = ITEM_UNITS, lookback_days: int | None = None
    ) -> DataFrame:
        """Compute sales volume metrics for each unit sold by the end of each week.

        The metrics are `sale` and `lw_sale` (current and previous week), `sale_<period>`,
        `full_sale`, `days_on_sale` and `popularity`, which weights each purchase by 1 / (1 + its
        age in days at the latest purchase date). Set `lookback_days` to skip older purchases
        when only the short-term metrics are needed.
        """
        purchases = self._log(lookback_days)
        dates_as_of_week = [
            F.when(F.col("t_dat") <= self.calendar.last_day(w), F.col("t_dat"))
            for w in self.weeks
        ]
        latest_days = purchases.agg(F.array(*map(F.max, dates_as_of_week))).scalar()
        age = F.datediff(self.calendar.last_day_of(F.col("week")), "t_dat")

        def sum_sales_if(condition: Column) -> Column:
            return F.zeroifnull(F.sum(F.when(condition, F.col("count"))))

        additive_metrics = {
            "sale": sum_sales_if(age < 7),
            "lw_sale": sum_sales_if(age.between(7, 13)),
            **{f"sale_{days}": sum_sales_if(age <= days) for days in PERIODS},
            "full_sale": F.sum("count"),
            "popularity": F.sum(
                F.col("count") / (1 + F.datediff("latest_day", "t_dat"))
            ),
        }
        # Each article has few daily rows, so repartition by article before exploding by week.
        daily = (
            purchases.groupBy("article_id", "t_dat").count().repartition("article_id")
        )
        per_article = (
            daily.select("*", explode_weeks(self.weeks))
            .filter(age >= 0)
            .withColumn("latest_day", F.element_at(latest_days, F.col("week")))
            .groupBy("article_id", "week")
            .agg(
                *[c.alias(name) for name, c in additive_metrics.items()],
                F.max(age + 1).alias("days_on_sale"),
            )
        )
        return (
            explode_units(per_article, self.articles, units)
            .groupBy(*FEATURE_KEYS)
            .agg(
                *[F.sum(name).alias(name) for name in additive_metrics],
                F.max("days_on_sale").alias("days_on_sale"),
            )
        )

    def buyers(
        self, units: Sequence[str] = ITEM_UNITS, lookback_days: int | None = None
    ) -> DataFrame:
        """Compute buyer metrics for each unit sold by the end of each week.

        The metrics are `buyers`, `repeat_buyers`, `repurchase_ratio`, and the new buyers in the
        current week (`sale_uni`) and previous week (`lw_sale_uni`). A buyer is new if they have no
        prior purchase of the unit since week `new_since`; `lw_sale_uni` starts one week earlier.
        """
        if self.horizon > self.new_since:
            raise ValueError(
                f"new buyers are counted from week {self.new_since} on only"
            )
        purchase_week = F.col("bought")
        week = F.col("week")
        purchases = self._log(lookback_days).withColumn(
            "bought", self.calendar.week_of()
        )
        repeat_weeks = [
            F.when(F.count_if(purchase_week >= w) > 1, w) for w in reversed(self.weeks)
        ]
        per_customer = (
            explode_units(
                with_surrogate_key(purchases, "customer_id"), self.articles, units
            )
            .groupBy("unit", "unit_id", "customer_id")
            .agg(
                F.max(purchase_week).alias("first"),
                F.coalesce(*repeat_weeks).alias("second"),
                F.max(F.when(purchase_week <= self.new_since, purchase_week)).alias(
                    "new"
                ),
                F.max(F.when(purchase_week <= self.new_since + 1, purchase_week)).alias(
                    "lw_new"
                ),
            )
        )
        return (
            self._in_lanes(per_customer, purchases, units)
            .select("*", explode_weeks(self.weeks))
            .filter(week <= F.col("first"))
            .groupBy(*FEATURE_KEYS)
            .agg(
                F.count("*").alias("buyers"),
                F.count_if(week <= F.col("second")).alias("repeat_buyers"),
                F.count_if(week == F.col("new")).alias("sale_uni"),
                F.count_if(week + 1 == F.col("lw_new")).alias("lw_sale_uni"),
            )
            .withColumn("repurchase_ratio", _ratio("repeat_buyers", "buyers"))
        )

    def weekly_trend(self, units: Sequence[str] = ALL_UNITS) -> DataFrame:
        """Compare sales and new buyers week over week, for units sold in either week."""
        totals = self.totals(units, lookback_days=13).filter("sale + lw_sale > 0")
        lookback_days = 7 * (self.new_since + 2 - self.horizon) - 1
        metrics = totals.join(self.buyers(units, lookback_days), FEATURE_KEYS)
        count_cols = ["sale", "lw_sale", "sale_uni", "lw_sale_uni"]
        return metrics.select(
            *FEATURE_KEYS, *count_cols, _sale_trend().alias("sale_trend")
        )

    def period_ranks(self, units: Sequence[str] = ITEM_UNITS) -> DataFrame:
        """Compute each unit's sales, rank and share within its aggregation level, per period."""
        return _rank_periods(self.totals(units, lookback_days=max(PERIODS)))

    def sale_ratios(self) -> DataFrame:
        """Compute sales ratios for articles whose product sold in the current or previous week."""
        wide = self._side_by_side(
            self.articles, materialize(self.weekly_trend(ITEM_UNITS)), ITEM_UNITS
        )
        ratios = [column.alias(name) for name, column in _ratio_columns().items()]
        return (
            wide.dropna(subset="p_sale").fillna(0).select("article_id", "week", *ratios)
        )

    def velocity(self) -> DataFrame:
        """Compute sales velocity for each catalogue article, from the week of its first sale."""
        totals = self.totals(ALL_UNITS).select(
            *FEATURE_KEYS, "sale", "sale_14", "full_sale", "days_on_sale"
        )
        wide = self._side_by_side(self.articles, materialize(totals), ALL_UNITS)
        velocities = [
            column.alias(name) for name, column in _velocity_columns().items()
        ]
        return wide.filter(F.col("i_full_sale").isNotNull()).select(
            "article_id", "week", *velocities
        )

    def feature_table(self, candidates: DataFrame) -> DataFrame:
        """Build all sales features per candidate article and week, filling nulls with 0."""
        totals = materialize(self.totals(ALL_UNITS))
        period_aggs = [
            F.max(F.when(F.col("days") == days, F.col(name))).alias(f"{name}_{days}")
            for name in ("rank", "share")
            for days in PERIODS
        ]
        ranks = (
            _rank_periods(totals.filter(F.col("unit").isin(*ITEM_UNITS)))
            .groupBy(*FEATURE_KEYS)
            .agg(*period_aggs)
        )
        metrics = totals.join(self.buyers(ALL_UNITS), FEATURE_KEYS).join(
            ranks, FEATURE_KEYS, "left"
        )
        metrics = materialize(metrics.withColumn("sale_trend", _sale_trend()))
        candidate_articles = (
            candidates.select("article_id")
            .dropna()
            .distinct()
            .join(self.articles, "article_id", "left")
        )
        wide = self._side_by_side(candidate_articles, metrics, ALL_UNITS)

        count_cols = ["sale", "lw_sale", "sale_uni", "lw_sale_uni"]
        count_cols += [
            f"{name}_{days}" for name in ("sale", "rank") for days in PERIODS
        ]
        rate_cols = [
            *[f"share_{days}" for days in PERIODS],
            "sale_trend",
            "repurchase_ratio",
            "popularity",
        ]
        in_catalogue = F.col("product_code").isNotNull()
        has_sales = in_catalogue & F.col("i_full_sale").isNotNull()
        return wide.select(
            "article_id",
            "week",
            *[
                f"{prefix}_{name}"
                for names in (count_cols, rate_cols)
                for prefix in "ip"
                for name in names
            ],
            "type_sale_trend",
            *[
                F.when(in_catalogue, column).alias(name)
                for name, column in _ratio_columns().items()
            ],
            *[
                F.when(has_sales, column).alias(name)
                for name, column in _velocity_columns().items()
            ],
        ).fillna(0)

    def _log(self, lookback_days: int | None) -> DataFrame:
        purchases = self.purchases.filter(F.col("t_dat") <= self.calendar.last_day(1))
        if lookback_days is None:
            return purchases
        return purchases.filter(
            F.col("t_dat")
            >= self.calendar.last_day(self.horizon) - timedelta(lookback_days)
        )

    def _in_lanes(
        self, df: DataFrame, purchases: DataFrame, units: Sequence[str]
    ) -> DataFrame:
        """Repartition `df` by unit, salting hot units by customer to spread them across tasks.

        Each task then holds weekly counts only for its own units rather than the whole catalogue.
        """
        unit_keys = ["unit", "unit_id"]
        max_rows = max_group_rows(purchases.sparkSession)
        by_unit = explode_units(
            purchases.groupBy("article_id").count(), self.articles, units
        ).groupBy(*unit_keys)
        hot_units = by_unit.agg(
            F.ceil(F.sum("count") / max_rows).alias("lanes")
        ).filter("lanes > 1")
        salt = F.pmod(F.xxhash64("customer_id"), F.coalesce("lanes", F.lit(1)))
        return (
            join_summary(df, hot_units, unit_keys)
            .withColumn("lane", salt)
            .repartition(*unit_keys, "lane")
        )

    def _side_by_side(
        self, articles: DataFrame, metrics: DataFrame, units: Sequence[str]
    ) -> DataFrame:
        """Join each unit's metrics as prefixed columns, giving one row per article and week."""
        metric_cols = [name for name in metrics.columns if name not in FEATURE_KEYS]
        wide = articles.select(
            *[UNIT_COLUMNS[unit] for unit in units], explode_weeks(self.weeks)
        )
        # Join coarser units first: fewer of their columns are used, so rows stay narrow longer.
        for unit in reversed(units):
            unit_metrics = metrics.filter(F.col("unit") == unit).select(
                F.col("unit_id").alias(UNIT_COLUMNS[unit]),
                "week",
                *[
                    F.col(name).alias(f"{UNIT_PREFIXES[unit]}_{name}")
                    for name in metric_cols
                ],
            )
            wide = look_up(wide, unit_metrics, [UNIT_COLUMNS[unit], "week"], "left")
        return wide
