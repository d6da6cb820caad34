"""Tests for model-based queries: invariants and accuracy on held-out purchases."""

import numpy as np
import pytest
from basketry.queries import recall
from basketry.queries.shared_sql import CUSTOMER_AGE_BINS, GROUND_TRUTH, dot_product_sql
from tests.support import make_sql_runner

TRAIN_PURCHASES = "(SELECT * FROM purchases WHERE t_dat < DATE '2020-09-16')"
EARLY_PURCHASES = "(SELECT * FROM purchases WHERE t_dat < DATE '2020-08-19')"
HOLDOUT_PURCHASES = f"(SELECT * FROM {GROUND_TRUTH} WHERE week = 1)"
GLOBAL_POOL = f"""(SELECT DISTINCT customer_id, article_id
    FROM (SELECT DISTINCT customer_id FROM result),
    (SELECT article_id FROM {TRAIN_PURCHASES} QUALIFY max(t_dat) OVER () - t_dat < 5))"""
GROUP_POOL = f"""(SELECT DISTINCT customer_id, article_id FROM {CUSTOMER_AGE_BINS}
    SEMI JOIN result USING (customer_id) JOIN (
    SELECT age_bin, article_id FROM {TRAIN_PURCHASES} JOIN {CUSTOMER_AGE_BINS} USING (customer_id)
    GROUP BY age_bin, article_id, customer_id
    QUALIFY max(min(t_dat)) OVER (PARTITION BY age_bin) - min(t_dat) < 5) USING (age_bin))"""


def test_catalogue_search_recalls_most_of_exact_top_n(spark, any_folder):
    run_sql = make_sql_runner(
        any_folder, recall.approx_vector_recall(spark, any_folder)
    )
    [(recall_at_12, row_count, customer_count)] = run_sql(f"""
        SELECT avg((score >= twelfth)::INT), count(score), count(DISTINCT customer_id) FROM (
            SELECT customer_id, max({dot_product_sql("s.tower_vec", "a.tower_vec")}, 12)[12] AS twelfth
            FROM shopper_vectors s, article_vectors a
            WHERE s.tower_vec IS NOT NULL AND a.tower_vec IS NOT NULL GROUP BY ALL
        ) LEFT JOIN result USING (customer_id)""")
    assert recall_at_12 > 0.9 and row_count == 12 * customer_count


def bag_weights_sql(document_col: str, term_col: str, source: str) -> str:
    return f"""
        WITH counts AS (SELECT {document_col} AS r, {term_col} AS c, count(*) AS n FROM {source}
            JOIN articles USING (article_id) WHERE t_dat <= DATE '2020-08-19' GROUP BY ALL)
        SELECT r, c, n * (1 + ln((1 + (SELECT count(DISTINCT r)
            FROM counts)) / (1 + count(*) OVER w)))
        FROM counts WINDOW w AS (PARTITION BY c) QUALIFY count(*) OVER w >= 3"""


def compute_cosine_gain(data_dir: str, vectors: dict[int, list]) -> float:
    """Return the mean cosine similarity of consecutively purchased articles minus that of random pairs."""
    adjacent_pairs = make_sql_runner(data_dir)(
        f"""SELECT article_id, lead(article_id) OVER (
        PARTITION BY customer_id ORDER BY t_dat, article_id) FROM {EARLY_PURCHASES}"""
    )
    similarities = [
        np.dot(vectors[a], vectors[b])
        for a, b in adjacent_pairs
        if a != b and a in vectors and b in vectors
    ]
    mean_vector = np.mean(
        [
            vectors[article_id]
            for article_id in {a for a, _ in adjacent_pairs} & set(vectors)
        ],
        axis=0,
    )
    return np.mean(similarities) - mean_vector @ mean_vector
