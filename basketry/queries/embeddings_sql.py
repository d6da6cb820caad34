"""DuckDB SQL reference implementations of the embedding queries that have an exact result."""


def _mean_pooling_sql(
    entity_table: str, entity_articles: str, key: str, vector_col: str
) -> str:
    return f"""(
        WITH used AS (
            SELECT {key}, {vector_col} AS v FROM {entity_articles} JOIN article_vectors USING (article_id)
            WHERE {vector_col} IS NOT NULL
        ), sums AS (
            SELECT {key}, max(n) AS n, list(x ORDER BY i) AS total, sqrt(sum(x * x)) AS length
            FROM (SELECT {key}, i, count(*) AS n, sum(v[i]::DOUBLE) AS x
                  FROM used, range(1, 129) r(i) GROUP BY ALL)
            GROUP BY ALL
        )
        SELECT {key}, coalesce(n, 0) AS n_used,
            if(length > 0, [x / length FOR x IN total],
                [1 / 128 FOR i IN range(128)])::FLOAT[] AS vector
        FROM (SELECT DISTINCT {key} FROM {entity_table}) LEFT JOIN sums USING ({key})
    )"""


_EARLY_PURCHASES = "(SELECT * FROM purchases WHERE t_dat < DATE '2020-08-19')"

CUSTOMER_MEAN_VECTORS = f"""
SELECT * FROM {_mean_pooling_sql("shoppers", _EARLY_PURCHASES, "customer_id", "tower_vec")}
"""

PRODUCT_VECTORS = " UNION ALL ".join(
    f"""SELECT product_code, '{family}' AS family, n_used, vector
    FROM {_mean_pooling_sql("articles", "articles", "product_code", f"{family}_vec")}"""
    for family in ("tower", "deep")
)

ARTICLE_TEXT_TFIDF = r"""
WITH fields AS (
    SELECT article_id, lower(coalesce(field, 'nan')) AS field
    FROM (SELECT article_id, unnest([*COLUMNS('_name$|^detail_desc$')]) AS field FROM articles)
), counts AS (
    SELECT article_id, term, count(*) AS times, count(*) OVER (PARTITION BY term) AS df
    FROM (SELECT article_id, unnest(regexp_extract_all(field, '[\pL\pN_]{2,}')) AS term FROM fields)
    GROUP BY article_id, term QUALIFY df >= 3
), raw AS (
    SELECT *, times * (1 + ln((1 + (SELECT count(*) FROM articles)) / (1 + df))) AS w FROM counts
)
SELECT article_id, term, w / sqrt(sum(w * w) OVER (PARTITION BY article_id)) AS weight FROM raw
"""
