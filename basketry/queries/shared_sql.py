"""SQL fragments shared by the _sql modules."""

WEEK_INDEX = "CAST(floor((DATE '2020-09-29' - t_dat) / 7) AS INT)"

PURCHASE_LOG = f"(SELECT *, {WEEK_INDEX} AS week, max(t_dat) OVER () - t_dat AS gap FROM purchases)"

VALID_FEED = (
    "(SELECT * FROM candidate_feed WHERE article_id IS NOT NULL AND score IS NOT NULL)"
)

GROUND_TRUTH = f"(SELECT week, customer_id, article_id, count(*) AS units FROM {PURCHASE_LOG} GROUP BY ALL)"

WEEKLY_BUYERS = f"(SELECT week, customer_id, count(*) AS m FROM {PURCHASE_LOG} WHERE week BETWEEN 1 AND 5 GROUP BY ALL)"

AGE_BIN = """CASE WHEN coalesce(age, 0) <= -1 THEN NULL WHEN coalesce(age, 0) <= 19 THEN 1
    WHEN age <= 29 THEN 2 WHEN age <= 39 THEN 3 WHEN age <= 49 THEN 4 WHEN age <= 59 THEN 5
    WHEN age <= 69 THEN 6 WHEN age <= 119 THEN 7 END"""

CUSTOMER_AGE_BINS = f"(SELECT customer_id, {AGE_BIN} AS age_bin FROM shoppers WHERE age_bin IS NOT NULL)"


def average_rank_sql(partition_by: str, score_expr: str) -> str:
    """Build SQL that ranks by descending `score_expr` within `partition_by`, averaging tied ranks."""
    return f"""(rank() OVER (PARTITION BY {partition_by} ORDER BY {score_expr} DESC)
        + (count(*) OVER (PARTITION BY {partition_by}, {score_expr}) - 1) / 2)"""


def dot_product_sql(left: str, right: str) -> str:
    return f"list_dot_product({left}::DOUBLE[], {right}::DOUBLE[])"
