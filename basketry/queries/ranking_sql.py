"""DuckDB SQL equivalents of the blending and evaluation queries."""

from basketry.queries.candidates_sql import CANDIDATE_MERGE_BEST
from basketry.queries.recall_sql import RECALL_HISTORY_DECAY, RECALL_POPULAR
from basketry.queries.shared_sql import (
    GROUND_TRUTH,
    WEEKLY_BUYERS,
    PURCHASE_LOG,
    average_rank_sql,
)

_DEDUPLICATED_SCORES = """(
    SELECT week, model, customer_id, article_id, max(score) AS score, count(*) AS copies
    FROM score_feed GROUP BY ALL
)"""


def rank_by_score_sql(scores: str, partition_by: str) -> str:
    """Build SQL that adds `place`, the 1-based rank within `partition_by`.

    Rows are ordered by descending float32 score, with ties broken by ascending article ID.
    """
    return f"""(SELECT *, row_number() OVER (
        PARTITION BY {partition_by} ORDER BY score::FLOAT DESC, article_id) AS place FROM {scores})"""


def rank_fusion_sql(week: int, binary_weight: float) -> str:
    """Build SQL for each customer's top 12 by weighted reciprocal rank fusion.

    The result has one row per customer and article; `models` lists the models that scored
    that customer.
    """
    model_scores = f"""(
        SELECT a.week, a.model, a.customer_id, a.article_id, a.score + coalesce(b.score, 0) AS score
        FROM {_DEDUPLICATED_SCORES} a LEFT JOIN {_DEDUPLICATED_SCORES} b
            ON (a.week, a.customer_id, a.article_id) = (b.week, b.customer_id, b.article_id)
            AND b.model = replace(a.model, 'binary', 'nn') AND b.model <> a.model
        WHERE a.week = {week}
            AND a.model IN ('small_rank', 'small_binary', 'large_rank', 'large_binary')
    )"""
    fused_scores = f"""(
        SELECT week, customer_id, article_id, any_value(models) AS models,
            sum(if(model LIKE '%rank', 1, {binary_weight})::DOUBLE / place) AS score
        FROM (SELECT *, list(DISTINCT model) OVER (PARTITION BY customer_id) AS models
              FROM {rank_by_score_sql(model_scores, "model, customer_id")})
        GROUP BY ALL
    )"""
    return f"(SELECT * FROM {rank_by_score_sql(fused_scores, 'customer_id')} WHERE place <= 12)"


def _ranking_metrics_sql(rankings: str, model_weeks: str) -> str:
    """Build SQL for per-buyer top-12 ranking metrics for each week and model in `model_weeks`."""
    return f"""(
        WITH hits AS (
            SELECT week, model, customer_id, place, units,
                row_number() OVER (PARTITION BY week, model, customer_id ORDER BY place) AS so_far
            FROM {rankings} JOIN {GROUND_TRUTH} USING (week, customer_id, article_id) WHERE place <= 12
        )
        SELECT week, model, customer_id, count(place)::INT AS hits,
            coalesce(sum(so_far / place), 0) / least(m, 12) AS ap,
            coalesce(sum(units), 0) / m AS recall, coalesce(min(place) <= 10, false)::INT AS hit
        FROM {model_weeks} JOIN {WEEKLY_BUYERS} USING (week) LEFT JOIN hits USING (week, model, customer_id)
        GROUP BY week, model, customer_id, m
    )"""


BASELINE_PREDICTIONS = f"""
WITH scores AS (
    SELECT customer_id, article_id, max(score) AS score FROM (
        {RECALL_HISTORY_DECAY}
        UNION ALL SELECT * REPLACE (score / max(score) OVER () AS score) FROM ({RECALL_POPULAR})
    ) SEMI JOIN shoppers USING (customer_id) GROUP BY ALL
)
SELECT customer_id, string_agg(article_id, ' ' ORDER BY place) AS prediction
FROM {rank_by_score_sql("scores", "customer_id")} WHERE place <= 12 GROUP BY ALL
"""

BASELINE_HOLDOUT_METRICS = f"""
WITH earlier AS (SELECT * FROM purchases WHERE t_dat < DATE '2020-09-16'), lists AS (
    WITH purchases AS (FROM earlier)
    SELECT 1 AS week, '' AS model, customer_id, unnest(articles) AS article_id,
        generate_subscripts(articles, 1) AS place
    FROM (SELECT *, split(prediction, ' ')::BIGINT[] AS articles FROM ({BASELINE_PREDICTIONS}))
)
SELECT 1 AS week, count(*) AS n_buyers, avg(ap) AS map, avg(recall) AS recall, avg(hit) AS hit_rate
FROM {_ranking_metrics_sql("lists", "(SELECT 1 AS week, '' AS model)")}
"""

RANKED_LISTS = f"""
SELECT week, model, customer_id, list(article_id ORDER BY score DESC, article_id) AS article_ids,
    max(score) AS top_score, (sum(copies) - count(*))::BIGINT AS dropped_rows
FROM {_DEDUPLICATED_SCORES} GROUP BY ALL
"""

WEIGHTED_SCORE_BLEND = """
SELECT week, customer_id, article_id,
    coalesce(max(score) FILTER (model = 'large_rank'), 0) AS score_rank,
    coalesce(max(score) FILTER (model = 'large_binary'), 0) AS score_clf,
    coalesce(max(score) FILTER (model = 'large_nn'), 0) AS score_dnn,
    score_rank + score_clf AS score
FROM score_feed WHERE model IN ('large_rank', 'large_binary', 'large_nn')
GROUP BY week, customer_id, article_id
"""

ENSEMBLE_JOB = f"""
WITH sums AS (
    SELECT customer_id, article_id, sum(score)::FLOAT AS score FROM {_DEDUPLICATED_SCORES}
    WHERE week = 0 AND model IN ('small_rank', 'small_binary', 'small_nn') GROUP BY ALL
)
SELECT customer_id, string_agg(article_id, ' ' ORDER BY place) FILTER (place <= 12) AS prediction,
    max(score) AS top_score, count(*) AS n_scored
FROM {rank_by_score_sql("sums", "customer_id")} GROUP BY ALL
"""

CANDIDATE_RECALL_AT_K = f"""
WITH lists AS (
    SELECT week, k, customer_id, count(*) FILTER (source_rank <= k) AS listed,
        coalesce(sum(units) FILTER (source_rank <= k), 0) / m AS found
    FROM {WEEKLY_BUYERS} LEFT JOIN ({CANDIDATE_MERGE_BEST}) USING (week, customer_id)
    LEFT JOIN {GROUND_TRUTH} USING (week, customer_id, article_id), (VALUES (12), (50), (200), (500)) l(k)
    GROUP BY week, k, customer_id, m
)
SELECT week, k, count(*) AS n_buyers, sum(listed)::BIGINT AS n_candidates, avg(found) AS recall,
    avg((found > 0)::INT) AS hit_rate
FROM lists GROUP BY ALL
"""

HOLDOUT_RANKING_METRICS = f"""
WITH models AS (SELECT DISTINCT week, model FROM score_feed WHERE week = 1)
SELECT model, count(customer_id) AS n_buyers, avg(ap) AS map_12, avg(recall) AS recall_12,
    avg(hit) AS hit_rate_10
FROM models LEFT JOIN {_ranking_metrics_sql(rank_by_score_sql(_DEDUPLICATED_SCORES, "week, model, customer_id"), "models")} USING (model)
GROUP BY ALL
"""

HOLDOUT_AUC_NDCG = f"""
WITH pairs AS (
    SELECT *, (units IS NOT NULL)::INT AS label, {average_rank_sql("model", "-score")} AS from_below,
        row_number() OVER (PARTITION BY model, customer_id ORDER BY units IS NULL) AS best_place
    FROM {rank_by_score_sql(_DEDUPLICATED_SCORES, "week, model, customer_id")} JOIN {WEEKLY_BUYERS} USING (week, customer_id)
    LEFT JOIN {GROUND_TRUTH} USING (week, customer_id, article_id) WHERE week = 1
), gains AS (
    SELECT model, sum(label / log2(place + 1)) FILTER (place <= 12) AS gain,
        sum(label / log2(best_place + 1)) FILTER (best_place <= 12) AS ideal
    FROM pairs GROUP BY model, customer_id
)
SELECT * FROM (
    SELECT model, count(*) AS n_pairs, avg(label) AS pos_rate,
        (sum(label * from_below) - sum(label) * (sum(label) + 1) / 2)
            / nullif(sum(label) * sum(1 - label), 0) AS auc
    FROM pairs GROUP BY model
) JOIN (SELECT model, avg(if(ideal > 0, gain / ideal, 1)) AS ndcg_12 FROM gains
    GROUP BY ALL) USING (model)
"""

BLEND_VALIDATION = f"""
WITH lists AS (
    SELECT 'equal' AS model, * FROM {rank_fusion_sql(1, 1.0)} WHERE len(models) = 4
    UNION ALL SELECT 'tuned', * FROM {rank_fusion_sql(1, 1.3)} WHERE len(models) = 4
)
SELECT model AS blend, customer_id, coalesce(prediction, []) AS prediction, hits, ap AS ap_12
FROM {_ranking_metrics_sql("lists", "(VALUES (1, 'equal'), (1, 'tuned')) v(week, model)")}
LEFT JOIN (
    SELECT model, customer_id, list(article_id ORDER BY place) AS prediction FROM lists GROUP BY ALL
) USING (model, customer_id)
"""

RULE_BACKTEST = f"""
WITH own AS (
    SELECT b.week, customer_id, article_id, -min(gap) AS score
    FROM {WEEKLY_BUYERS} b JOIN {PURCHASE_LOG} l USING (customer_id) WHERE l.week > b.week
    GROUP BY b.week, customer_id, article_id
    QUALIFY score > max(score) OVER (PARTITION BY b.week, customer_id) - 7
), popular AS (
    SELECT week - 1 AS week, article_id, count(*) AS score FROM {GROUND_TRUTH} GROUP BY ALL
), lists AS (
    SELECT 'history' AS model, * FROM {rank_by_score_sql("own", "week, customer_id")}
    UNION ALL BY NAME
    SELECT 'popular' AS model, * FROM {rank_by_score_sql("popular", "week")} JOIN {WEEKLY_BUYERS} USING (week)
), rules AS (
    SELECT n::INT AS week, unnest(['history', 'popular']) AS model FROM range(1, 6) r(n)
)
SELECT model AS rule, week, count(*) AS n_buyers, avg(ap) AS map_12, avg(recall) AS recall_12
FROM {_ranking_metrics_sql("lists", "rules")} GROUP BY ALL
"""
