"""DuckDB SQL equivalents of the data preparation queries."""

from basketry.operators.prepare.attributes import (
    SUMMER_TYPES,
    WINTER_TYPES,
    WOMENS_TYPES,
)
from basketry.operators.prepare.categories import ARTICLE_CATEGORIES
from basketry.queries.shared_sql import AGE_BIN, WEEKLY_BUYERS, PURCHASE_LOG

ID_INDEX_MAPS = """
SELECT 'customer' AS kind, customer_id AS source_id, row_number() OVER (ORDER BY customer_id) AS idx
FROM shoppers
UNION ALL
SELECT 'article', article_id::VARCHAR, row_number() OVER (ORDER BY article_id) FROM articles
"""

ARTICLE_GENDER = f"""
SELECT article_id, CASE
    WHEN index_group_name = 'Ladieswear' THEN 2
    WHEN index_group_name = 'Menswear' THEN 1
    WHEN department_name ILIKE '%girl%' OR department_name ILIKE '%ladies%' THEN 2
    WHEN product_type_name IN {WOMENS_TYPES} THEN 2
    WHEN department_name ILIKE '%boy%' OR department_name ILIKE '%men%' THEN 1
    ELSE 0 END AS article_gender
FROM articles
"""

ARTICLE_SEASON = f"""
SELECT article_id, CASE WHEN product_type_name IN {SUMMER_TYPES} THEN 1
    WHEN product_type_name IN {WINTER_TYPES} THEN 2 ELSE 0 END AS season_type
FROM articles
"""

CUSTOMER_GENDER = f"""
SELECT customer_id, count(t_dat) AS units,
    count(*) FILTER (article_gender = 1) AS male_units,
    count(*) FILTER (article_gender = 2) AS female_units,
    CASE WHEN units = 0 THEN 0 WHEN 5 * male_units >= 4 * units THEN 1
        WHEN 5 * female_units >= 4 * units THEN 2 ELSE 0 END AS user_gender
FROM shoppers LEFT JOIN purchases USING (customer_id)
LEFT JOIN ({ARTICLE_GENDER}) USING (article_id)
GROUP BY customer_id
"""


def _label_encode_sql(column: str, fill_value: str) -> str:
    return f"(dense_rank() OVER (ORDER BY coalesce({column}::VARCHAR, '{fill_value}')))::INT AS {column}"


ENCODE_CUSTOMERS = f"""
SELECT customer_id, {_label_encode_sql("fn", "-1.0")}, {_label_encode_sql("active", "-1.0")},
    {_label_encode_sql("club_member_status", "-1")}, {_label_encode_sql("fashion_news_frequency", "-1")},
    trunc(coalesce(age, 0))::INT AS age, {_label_encode_sql("postal_code", "-1")}
FROM shoppers
"""

ENCODE_ARTICLES = f"""
SELECT article_id, {", ".join(_label_encode_sql(column, "nan") for column in ARTICLE_CATEGORIES)} FROM articles
"""

PURCHASE_WEEKS = f"SELECT * EXCLUDE (gap) FROM {PURCHASE_LOG}"

COMPACT_SHOPPERS = """
SELECT customer_id, coalesce(fn, min(fn) OVER () - 1) AS fn,
    coalesce(active, min(active) OVER () - 1) AS active, coalesce(age, min(age) OVER () - 1) AS age,
    (s.fn IS NULL AND count(s.fn) OVER () > 0)::INT
        + (s.active IS NULL AND count(s.active) OVER () > 0)::INT
        + (s.age IS NULL AND count(s.age) OVER () > 0)::INT AS n_filled
FROM shoppers s
"""

TEMPORAL_SPLIT = f"""
SELECT customer_id, list(article_id ORDER BY t_dat, article_id) FILTER (week = 1) AS article_ids,
    count(*) FILTER (week > 1) AS history_rows, max(t_dat) FILTER (week > 1) AS last_history_date
FROM {PURCHASE_LOG} GROUP BY customer_id HAVING bool_or(week = 1)
"""

WEEKLY_TARGET_CUSTOMERS = f"""
SELECT week, customer_id, DATE '2020-09-23' - 7 * week AS start_date,
    DATE '2020-09-30' - 7 * week AS end_date
FROM (SELECT week, customer_id FROM {WEEKLY_BUYERS}
      UNION SELECT 0, customer_id FROM submission_list JOIN shoppers USING (customer_id))
"""

CUSTOMER_SEGMENTS = f"""
WITH means AS (
    SELECT customer_id, avg(price) AS mean_price FROM purchases WHERE price IS NOT NULL GROUP BY ALL
), edges AS (
    SELECT unnest(quantile_cont(mean_price, [0.2, 0.4, 0.6, 0.8])) AS edge FROM means
), classes AS (
    SELECT *, (SELECT count(*) FROM edges WHERE edge::FLOAT < mean_price::FLOAT)::INT AS ability
    FROM means
)
SELECT customer_id, {AGE_BIN} AS age_bin, mean_price, ability AS purchase_ability
FROM shoppers LEFT JOIN classes USING (customer_id)
"""

ARTICLE_WEEK_GRID = f"""
WITH grid AS (
    SELECT DISTINCT article_id, w.n::INT AS week FROM candidate_feed, range(1, 8) w(n)
    WHERE article_id IS NOT NULL
)
SELECT article_id, week, coalesce(t_dat, DATE '2020-09-30' - 7 * week) AS t_dat, customer_id, price,
    sales_channel_id, (customer_id IS NOT NULL)::INT AS valid
FROM grid LEFT JOIN {PURCHASE_LOG} USING (article_id, week)
UNION ALL
SELECT article_id, week, t_dat, customer_id, price, sales_channel_id, 1 FROM {PURCHASE_LOG} WHERE week >= 8
"""
