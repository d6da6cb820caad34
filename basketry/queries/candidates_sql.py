"""DuckDB SQL reference implementations of the candidate queries."""

from basketry.queries.recall_sql import (
    OUT_OF_STOCK_ARTICLES,
    adaptive_cut_ctes,
    merge_by_max_score_sql,
)
from basketry.queries.shared_sql import (
    GROUND_TRUTH,
    WEEKLY_BUYERS,
    VALID_FEED,
    average_rank_sql,
)
from basketry.sources.schemas import FEED_METHODS

_MIN_MAX_SCORE = """coalesce((score - min(score) OVER rule)
    / nullif(max(score) OVER rule - min(score) OVER rule, 0), 0)"""
_RULE_WINDOW = "WINDOW rule AS (PARTITION BY week, method)"

PIVOTED_FEED = f"""(
    SELECT week, customer_id, article_id,
        {", ".join(f"sum(score) FILTER (method = '{name}') AS {name}" for name in FEED_METHODS)}
    FROM {VALID_FEED} GROUP BY week, customer_id, article_id
)"""

CANDIDATE_MERGE_BEST = merge_by_max_score_sql(VALID_FEED, "week, customer_id")

CANDIDATE_MERGE_SUM = f"""
SELECT week, customer_id, article_id, 'ensemble' AS source_method,
    sum(score)::FLOAT AS source_score,
    list_sort(list(DISTINCT method)) AS source_methods
FROM {VALID_FEED} GROUP BY week, customer_id, article_id
"""

CANDIDATE_MIN_MAX = f"""
SELECT week, customer_id, article_id, method, score, {_MIN_MAX_SCORE} AS norm_score FROM {VALID_FEED} {_RULE_WINDOW}
"""

CANDIDATE_ADAPTIVE_CUT = f"WITH {adaptive_cut_ctes(VALID_FEED)} SELECT * FROM decisions"

CANDIDATE_COLLECTOR = f"""
WITH stocked AS (
    SELECT week, customer_id, article_id, method, norm_score AS score
    FROM ({CANDIDATE_MIN_MAX}) ANTI JOIN ({OUT_OF_STOCK_ARTICLES}) USING (article_id)
    WHERE week BETWEEN 1 AND 5
), {adaptive_cut_ctes("stocked")}
SELECT stocked.* FROM stocked LEFT JOIN decisions USING (week, method)
WHERE coalesce(decision, 'keep') = 'keep'
UNION ALL
SELECT week, customer_id, article_id, method, score
FROM labelled JOIN decisions USING (week, method) WHERE place <= threshold
"""

CANDIDATE_TEST_WEEK_LISTS = f"""
WITH {adaptive_cut_ctes(VALID_FEED)}, retained AS (
    SELECT * FROM (SELECT * FROM {VALID_FEED} WHERE week = 0)
    LEFT JOIN (SELECT method, decision, threshold FROM decisions WHERE week = 1) USING (method)
    QUALIFY coalesce(decision, 'keep') = 'keep'
        OR {average_rank_sql("method, customer_id", "score")} <= threshold
)
SELECT customer_id,
    coalesce(list(article_id ORDER BY article_id) FILTER (article_id IS NOT NULL),
        []) AS article_ids
FROM (SELECT DISTINCT customer_id FROM submission_list) LEFT JOIN retained USING (customer_id)
GROUP BY customer_id
"""

CANDIDATE_WIDE_FILLED = f"""
SELECT week, customer_id, article_id,
    {", ".join(f"coalesce({name}, min({name}) OVER w - 1) AS {name}" for name in FEED_METHODS)},
    {" + ".join(f"({name} IS NULL AND count({name}) OVER w > 0)::INT" for name in FEED_METHODS)}
        AS n_filled
FROM {PIVOTED_FEED} WINDOW w AS (PARTITION BY week)
"""

CANDIDATE_FUSED_RANK = f"""
WITH sums AS (
    SELECT week, customer_id, article_id, method, sum(score) AS score FROM {VALID_FEED} GROUP BY ALL
), fused AS (
    SELECT week, customer_id, article_id, sum(scaled) AS score
    FROM (SELECT *, {_MIN_MAX_SCORE} AS scaled FROM sums {_RULE_WINDOW}) GROUP BY ALL
)
SELECT *, {average_rank_sql("week, customer_id", "score::FLOAT")} AS rank, rank <= 50 AS shortlisted
FROM fused QUALIFY rank <= 200
"""

RANKING_GROUPS = f"""
WITH kept AS (
    SELECT week, customer_id, count(*) AS group_size, count(units) AS positives
    FROM {PIVOTED_FEED} SEMI JOIN {WEEKLY_BUYERS} USING (week, customer_id)
    LEFT JOIN {GROUND_TRUTH} USING (week, customer_id, article_id)
    GROUP BY week, customer_id HAVING week = 1 OR positives > 0
)
SELECT *, sum(positives) OVER w / sum(group_size) OVER w AS week_pos_rate
FROM kept WINDOW w AS (PARTITION BY week)
"""
