"""DuckDB SQL reference implementations of the feature queries."""

from basketry.plans.features import ARTICLE_FEATURES, CUSTOMER_FEATURES
from basketry.queries import preparation_sql as prepared
from basketry.queries.candidates_sql import PIVOTED_FEED
from basketry.queries.shared_sql import (
    GROUND_TRUTH,
    WEEKLY_BUYERS,
    VALID_FEED,
    PURCHASE_LOG,
    average_rank_sql,
    dot_product_sql,
)
from basketry.sources.schemas import FEED_METHODS

# One row per purchase, aggregation level (`unit`) and snapshot week ending on or after the purchase.
_POINT_IN_TIME_SALES = f"""(
    SELECT unit, unit_id, w::INT AS week, customer_id, t_dat, p.week AS bought,
        DATE '2020-09-29' - t_dat - 7 * w AS age
    FROM (
        SELECT 'article' AS unit, article_id AS unit_id, * FROM {PURCHASE_LOG}
        UNION ALL SELECT 'product', product_code, l.* FROM {PURCHASE_LOG} l JOIN articles USING (article_id)
        UNION ALL SELECT 'type', product_type_no, l.* FROM {PURCHASE_LOG} l JOIN articles USING (article_id)
    ) p JOIN range(1, 7) r(w) ON p.week >= w
)"""
_ARTICLE_AND_PRODUCT_SALES = (
    f"(SELECT * FROM {_POINT_IN_TIME_SALES} WHERE unit <> 'type')"
)

WEEKLY_SALES_TREND = f"""
SELECT unit, unit_id, week,
    count(*) FILTER (bought = week) AS sale, count(*) FILTER (bought = week + 1) AS lw_sale,
    count(DISTINCT customer_id) FILTER (bought BETWEEN week AND 8)
        - count(DISTINCT customer_id) FILTER (bought BETWEEN week + 1 AND 8) AS sale_uni,
    count(DISTINCT customer_id) FILTER (bought BETWEEN week + 1 AND 9)
        - count(DISTINCT customer_id) FILTER (bought BETWEEN week + 2 AND 9) AS lw_sale_uni,
    if(unit = 'type', (sale_uni - lw_sale_uni) / (lw_sale_uni + 1e-6),
        (sale - lw_sale) / (lw_sale + 1e-6)) AS sale_trend
FROM {_POINT_IN_TIME_SALES} GROUP BY unit, unit_id, week HAVING sale + lw_sale > 0
"""

PERIOD_SALES_RANK = f"""
WITH sales AS (
    SELECT unit, unit_id, week, days, count(*) AS sale
    FROM {_ARTICLE_AND_PRODUCT_SALES} JOIN (VALUES (14), (21), (28)) d(days) ON age <= days GROUP BY ALL
)
SELECT *, floor({average_rank_sql("unit, week, days", "sale")})::BIGINT AS rank,
    sale / sum(sale) OVER (PARTITION BY unit, week, days) AS share
FROM sales
"""

REPURCHASE_RATIO = f"""
SELECT unit, unit_id, week, count(*) AS buyers, count(*) FILTER (n > 1) AS repeat_buyers,
    repeat_buyers / (buyers + 1e-6) AS repurchase_ratio
FROM (SELECT unit, unit_id, week, customer_id, count(*) AS n FROM {_ARTICLE_AND_PRODUCT_SALES} GROUP BY ALL)
GROUP BY unit, unit_id, week
"""

RECENCY_POPULARITY = f"""
SELECT unit, unit_id, week, sum(1 / (1 + ago)) AS popularity
FROM (SELECT *, max(t_dat) OVER (PARTITION BY week) - t_dat AS ago FROM {_ARTICLE_AND_PRODUCT_SALES}) GROUP BY ALL
"""

CUMULATIVE_SALES_REFRESH = f"""
SELECT unit, unit_id, week, count(*) AS full_sale,
    count(DISTINCT (customer_id, bought)) AS full_sale_uni
FROM {_ARTICLE_AND_PRODUCT_SALES} GROUP BY ALL
"""


def _ratio_sql(numerator: str, denominator: str) -> str:
    return f"coalesce({numerator}, 0) / (coalesce({denominator}, 0) + 1e-6)"


ARTICLE_SALE_RATIOS = f"""
WITH trend AS ({WEEKLY_SALES_TREND})
SELECT article_id, p.week,
    {_ratio_sql("i.sale", "p.sale")} AS i_sale_ratio,
    {_ratio_sql("i.sale_uni", "p.sale_uni")} AS i_sale_uni_ratio,
    {_ratio_sql("i.lw_sale", "p.lw_sale")} AS lw_i_sale_ratio,
    {_ratio_sql("i.lw_sale_uni", "p.lw_sale_uni")} AS lw_i_sale_uni_ratio,
    {_ratio_sql("i.sale", "i.sale_uni")} AS i_uni_ratio,
    {_ratio_sql("p.sale", "p.sale_uni")} AS p_uni_ratio,
    {_ratio_sql("i.lw_sale", "i.lw_sale_uni")} AS lw_i_uni_ratio,
    {_ratio_sql("p.lw_sale", "p.lw_sale_uni")} AS lw_p_uni_ratio
FROM articles JOIN trend p ON p.unit = 'product' AND p.unit_id = product_code
LEFT JOIN trend i ON i.unit = 'article' AND i.unit_id = article_id AND i.week = p.week
"""

SALES_VELOCITY = f"""
WITH pace AS (
    SELECT unit, unit_id, week, count(*) AS f, count(*) FILTER (age < 7) AS w,
        count(*) FILTER (age < 15) AS t, max(age) + 1 AS days
    FROM {_POINT_IN_TIME_SALES} GROUP BY ALL
)
SELECT article_id, i.week, i.days::INT AS days_on_sale, i.f / i.days AS i_daily_sale,
    p.f / i.days AS p_daily_sale, k.f / k.days AS type_daily_sale,
    i_daily_sale / p_daily_sale AS i_daily_sale_ratio,
    i_daily_sale / type_daily_sale AS i_type_daily_ratio,
    p_daily_sale / type_daily_sale AS p_type_daily_ratio,
    i.w / i.f AS i_w_full_ratio, p.w / p.f AS p_w_full_ratio,
    i.t / i.f AS i_2w_full_ratio, p.t / p.f AS p_2w_full_ratio,
    i.w / 7 - i_daily_sale AS i_w_above_daily, i.t / 14 - i_daily_sale AS i_2w_above_daily,
    p.t / 14 - p_daily_sale AS p_2w_above_daily
FROM articles JOIN pace i ON i.unit = 'article' AND i.unit_id = article_id
JOIN pace p ON p.unit = 'product' AND p.unit_id = product_code AND p.week = i.week
JOIN pace k ON k.unit = 'type' AND k.unit_id = product_type_no AND k.week = i.week
"""

_PERIOD_COLUMNS = {
    f"{name}_{days}": f"max({name}) FILTER (days = {days})"
    for name in ("sale", "rank", "share")
    for days in (14, 21, 28)
}
_COUNT_COLUMNS = [
    "sale",
    "lw_sale",
    "sale_uni",
    "lw_sale_uni",
    *list(_PERIOD_COLUMNS)[:6],
]
_RATE_COLUMNS = [
    *list(_PERIOD_COLUMNS)[6:],
    "sale_trend",
    "repurchase_ratio",
    "popularity",
]
_PREFIXED_SALES_COLUMNS = [
    f"{prefix}.{col} AS {prefix}_{col}"
    for cols in (_COUNT_COLUMNS, _RATE_COLUMNS)
    for prefix in "ip"
    for col in cols
]

SALES_FEATURE_JOB = f"""
WITH periods AS (
    SELECT unit, unit_id, week,
        {", ".join(f"{sql} AS {name}" for name, sql in _PERIOD_COLUMNS.items())}
    FROM ({PERIOD_SALES_RANK}) GROUP BY ALL
), figures AS (
    SELECT * FROM ({RECENCY_POPULARITY}) JOIN ({REPURCHASE_RATIO}) USING (unit, unit_id, week)
    FULL JOIN ({WEEKLY_SALES_TREND}) USING (unit, unit_id, week)
    LEFT JOIN periods USING (unit, unit_id, week)
), grid AS (
    SELECT DISTINCT article_id, n::INT AS week, product_code, product_type_no
    FROM candidate_feed LEFT JOIN articles USING (article_id), range(1, 7) w(n)
    WHERE article_id IS NOT NULL
)
SELECT coalesce(COLUMNS(*), 0) AS "\\0" FROM (
    SELECT g.article_id, g.week,
        {", ".join(_PREFIXED_SALES_COLUMNS)},
        k.sale_trend AS type_sale_trend, r.* EXCLUDE (article_id, week),
            v.* EXCLUDE (article_id, week)
    FROM grid g
    LEFT JOIN figures i ON i.unit = 'article' AND i.unit_id = g.article_id AND i.week = g.week
    LEFT JOIN figures p ON p.unit = 'product' AND p.unit_id = product_code AND p.week = g.week
    LEFT JOIN figures k ON k.unit = 'type' AND k.unit_id = product_type_no AND k.week = g.week
    LEFT JOIN ({ARTICLE_SALE_RATIOS}) r ON r.article_id = g.article_id AND r.week = g.week
    LEFT JOIN ({SALES_VELOCITY}) v ON v.article_id = g.article_id AND v.week = g.week
)
"""


def _trailing_year_sales_sql(first_week: int) -> str:
    return f"""
    WITH counts AS (
        SELECT article_id, product_code, n::INT AS w, count(*) FILTER (week = n + 1) AS recent_sale,
            count(*) FILTER (week BETWEEN n + 1 AND n + 53 AND t_dat < DATE '2020-08-19') AS past
        FROM articles LEFT JOIN {PURCHASE_LOG} USING (article_id), range({first_week}, 6) r(n) GROUP BY ALL
    )
    SELECT article_id, w AS week, recent_sale, nullif(past, 0) AS article_year_sale,
        nullif(sum(past) OVER (PARTITION BY product_code, w), 0)::BIGINT AS product_year_sale,
        recent_sale / article_year_sale AS article_ratio,
        recent_sale / product_year_sale AS product_ratio
    FROM counts
    """


TRAILING_YEAR_SALES = _trailing_year_sales_sql(1)

CUSTOMER_ACTIVITY = f"""
SELECT customer_id, count(*) AS units, max(week) AS first_week, min(week) AS last_week,
    first_week - last_week AS week_gap, avg(week) AS mean_week,
    units / nullif(week_gap, 0) AS units_per_week, median(price) AS median_price
FROM {PURCHASE_LOG} WHERE t_dat < DATE '2020-08-19' GROUP BY customer_id
"""

CANDIDATE_HISTORY_FEATURES = f"""
SELECT week, customer_id, article_id, article_mean_week, median_price, last_price,
    median_price - last_price AS price_gap
FROM {PIVOTED_FEED} LEFT JOIN ({CUSTOMER_ACTIVITY}) USING (customer_id)
LEFT JOIN (
    SELECT article_id, avg(week) AS article_mean_week FROM {PURCHASE_LOG}
    WHERE t_dat < DATE '2020-08-19' GROUP BY ALL
) USING (article_id)
LEFT JOIN (
    SELECT week - 1 AS week, article_id,
        last(price ORDER BY t_dat, customer_id, price) AS last_price
    FROM {PURCHASE_LOG} WHERE price IS NOT NULL GROUP BY ALL
) USING (week, article_id)
"""

EMBEDDING_SIMILARITY = f"""
SELECT customer_id, article_id, {dot_product_sql("s.tower_vec", "a.tower_vec")} AS tower_similarity,
    {dot_product_sql("s.deep_vec", "a.deep_vec")} AS deep_similarity
FROM (SELECT DISTINCT customer_id, article_id FROM {VALID_FEED})
LEFT JOIN shopper_vectors s USING (customer_id) LEFT JOIN article_vectors a USING (article_id)
"""

_SALE_ORDER = "ORDER BY t_dat, customer_id, price NULLS FIRST, sales_channel_id"

_DATASET_JOINS = f"""
JOIN ({prepared.ENCODE_CUSTOMERS}) USING (customer_id)
JOIN ({prepared.CUSTOMER_GENDER}) USING (customer_id)
JOIN ({prepared.ENCODE_ARTICLES}) USING (article_id)
JOIN ({prepared.ARTICLE_GENDER}) USING (article_id)
JOIN ({prepared.ARTICLE_SEASON}) USING (article_id)
LEFT JOIN {GROUND_TRUTH} b USING (week, customer_id, article_id)
LEFT JOIN (
    SELECT week - 1 AS week, article_id, last(sales_channel_id {_SALE_ORDER}) AS channel,
        (last(price {_SALE_ORDER}) FILTER (price IS NOT NULL))::FLOAT AS paid
    FROM {PURCHASE_LOG} SEMI JOIN shoppers USING (customer_id) GROUP BY ALL
) USING (week, article_id)
"""

FEATURE_BUILD_JOB = f"""
SELECT customer_id, article_id, (b.units IS NOT NULL)::INT AS label,
    coalesce(paid, min(paid) OVER () - 1) AS price,
    coalesce(channel, min(channel) OVER () - 1) AS sales_channel_id,
    {", ".join(CUSTOMER_FEATURES + ARTICLE_FEATURES)}
FROM (SELECT DISTINCT week, customer_id, article_id FROM candidate_feed WHERE week = 1)
JOIN {WEEKLY_BUYERS} USING (week, customer_id) {_DATASET_JOINS}
"""

WEEKLY_FEATURE_JOB = f"""
WITH labelled AS (
    SELECT f.*, if(f.week = 0, NULL, (b.units IS NOT NULL)::INT) AS label, paid AS price,
        channel AS sales_channel_id, {", ".join(CUSTOMER_FEATURES + ARTICLE_FEATURES)}
    FROM {PIVOTED_FEED} f LEFT JOIN {WEEKLY_BUYERS} USING (week, customer_id) {_DATASET_JOINS}
    WHERE f.week = 0 OR m IS NOT NULL
), activity AS ({CUSTOMER_ACTIVITY}), past_year AS ({_trailing_year_sales_sql(0)}), sales AS (
    SELECT * REPLACE (week - 1 AS week) FROM ({SALES_FEATURE_JOB})
), ages AS (
    SELECT DISTINCT article_id, article_mean_week FROM ({CANDIDATE_HISTORY_FEATURES})
)
SELECT *, median_price - price AS price_gap,
    CASE week WHEN 0 THEN 'test' WHEN 1 THEN 'valid' ELSE 'train' END AS split
FROM labelled JOIN ({EMBEDDING_SIMILARITY}) USING (customer_id, article_id)
LEFT JOIN activity USING (customer_id) JOIN ages USING (article_id)
JOIN past_year USING (article_id, week) JOIN sales USING (article_id, week)
"""

TRAINING_SET_JOB = f"""
WITH earlier AS (
    SELECT unit, unit_id, week - 1 AS w, count(*) FILTER (bought = week) AS sale, count(*) AS total
    FROM {_ARTICLE_AND_PRODUCT_SALES} GROUP BY ALL
)
SELECT week, customer_id, article_id, if(week = 1, 'valid', 'train') AS split,
    (units IS NOT NULL)::INT AS label, {", ".join(FEED_METHODS)},
    coalesce(i.sale, 0) AS i_sale, coalesce(i.total, 0) AS i_full_sale,
    if(product_code IS NULL, NULL, coalesce(p.sale, 0)) AS p_sale,
    age, product_type_no, tower_similarity, deep_similarity
FROM {PIVOTED_FEED} JOIN {WEEKLY_BUYERS} USING (week, customer_id)
JOIN ({EMBEDDING_SIMILARITY}) USING (customer_id, article_id)
LEFT JOIN {GROUND_TRUTH} USING (week, customer_id, article_id)
LEFT JOIN shoppers USING (customer_id) LEFT JOIN articles USING (article_id)
LEFT JOIN earlier i ON i.unit = 'article' AND i.unit_id = article_id AND i.w = week
LEFT JOIN earlier p ON p.unit = 'product' AND p.unit_id = product_code AND p.w = week
"""
