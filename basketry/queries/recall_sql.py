"""DuckDB SQL equivalents of the recall queries, as brute-force implementations over all pairs."""

from basketry.queries.preparation_sql import CUSTOMER_GENDER
from basketry.queries.shared_sql import (
    CUSTOMER_AGE_BINS,
    GROUND_TRUTH,
    WEEKLY_BUYERS,
    PURCHASE_LOG,
    average_rank_sql,
    dot_product_sql,
)

_GLOBAL_SEGMENT = "(SELECT customer_id, 0 AS segment FROM shoppers)"
_AGE_SEGMENTS = f"(SELECT customer_id, age_bin AS segment FROM {CUSTOMER_AGE_BINS})"


def _whole(purchases: str) -> str:
    return f"(SELECT *, 0 AS segment FROM {purchases})"


def _join_segments_sql(purchases: str, customer_segments: str = _AGE_SEGMENTS) -> str:
    return f"(SELECT * FROM {purchases} JOIN {customer_segments} USING (customer_id))"


def _tag_method_sql(candidates: str, method: str) -> str:
    return f"SELECT customer_id, article_id, '{method}' AS method, score::DOUBLE AS score FROM {candidates}"


def _top_n_sql(
    scores: str, partition_by: str, n: int, order_by: str = "score::FLOAT DESC"
) -> str:
    return f"""(SELECT * FROM {scores}
        QUALIFY row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by}, article_id) <= {n})"""


def _expand_to_customers_sql(segment_candidates: str, customer_segments: str) -> str:
    return (
        f"(SELECT * FROM {customer_segments} JOIN {segment_candidates} USING (segment))"
    )


def _order_history_sql(purchases: str, days: int) -> str:
    return f"""(SELECT customer_id, article_id, -min(ago) AS score
        FROM (SELECT *, max(t_dat) OVER (PARTITION BY customer_id) - t_dat AS ago FROM {purchases})
        WHERE ago < {days} GROUP BY ALL)"""


def _decayed_scores_sql(purchases: str, days: int) -> str:
    return f"""(SELECT customer_id, article_id,
        greatest(0, 25000 / sqrt(greatest(gap, 1)) + 150000 * exp(-0.2 * greatest(gap, 1)) - 1000)
        * count(*) FILTER (gap < {days}) OVER (PARTITION BY article_id)
        / count(*) OVER (PARTITION BY article_id, gap // {days}) AS worth FROM {purchases})"""


def _history_decay_sql(purchases: str, days: int) -> str:
    scores = f"""(SELECT customer_id, article_id, sum(worth) AS score
        FROM {_decayed_scores_sql(purchases, days)} GROUP BY ALL HAVING score > 150)"""
    return _top_n_sql(scores, "customer_id", 50)


def _popular_decay_sql(purchases: str, days: int) -> str:
    scores = f"""(SELECT 0 AS segment, article_id, sum(worth) AS score
        FROM {_decayed_scores_sql(purchases, days)} GROUP BY ALL)"""
    return _top_n_sql(scores, "segment", 50)


def _popular_sql(purchases: str, days: int, scale: bool = False) -> str:
    divisor = "max(count(DISTINCT customer_id)) OVER ()" if scale else "1"
    buyer_counts = f"""(SELECT segment, article_id, count(DISTINCT customer_id) / {divisor} AS score
        FROM {purchases} WHERE gap < {days} GROUP BY segment, article_id)"""
    return _top_n_sql(buyer_counts, "segment", 50)


def _sales_trend_sql(purchases: str, smoothing: int) -> str:
    trending = f"""(SELECT segment, article_id, count(*) FILTER (gap < 7) AS cur,
            count(*) FILTER (gap >= 7) AS prev, (cur - prev) / (prev + {smoothing}) AS score
        FROM {purchases} WHERE gap < 14 GROUP BY segment, article_id HAVING prev >= 1 AND score > 0.8)"""
    return _top_n_sql(trending, "segment", 50, "cur DESC, score DESC")


def _item_partners_sql(purchases: str) -> str:
    return f"""(WITH owned AS (SELECT DISTINCT customer_id, article_id FROM {purchases})
        SELECT a.article_id, b.article_id AS partner_id, count(*) AS shared_buyers
        FROM owned a JOIN owned b ON a.customer_id = b.customer_id AND a.article_id <> b.article_id
        GROUP BY a.article_id, b.article_id
        QUALIFY row_number() OVER (PARTITION BY a.article_id ORDER BY count(*) DESC,
            b.article_id) = 1)"""


def _item_pair_recall_sql(purchases: str) -> str:
    return f"""(SELECT customer_id, partner_id AS article_id, max(shared_buyers) AS score
        FROM {purchases} JOIN {_item_partners_sql(purchases)} USING (article_id) GROUP BY customer_id, partner_id)"""


def _itemcf_similarity_sql(purchases: str, days: int) -> str:
    return f"""(WITH placed AS (
            SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY t_dat, article_id) AS i,
                count(*) OVER (PARTITION BY customer_id) AS n
            FROM {purchases} WHERE gap < {days}
        ), sums AS (
            SELECT a.segment, a.article_id, b.article_id AS related_id,
                sum(if(b.i > a.i, 1, 0.9) * pow(0.7,
                    abs(b.i - a.i) - 1) / ln(1 + a.n)) AS similarity
            FROM placed a JOIN placed b ON a.customer_id = b.customer_id AND a.i <> b.i
            WHERE a.i < a.n GROUP BY ALL
        )
        SELECT *, (row_number() OVER (
            PARTITION BY segment, article_id ORDER BY similarity::FLOAT DESC,
                related_id))::INT AS rank
        FROM sums QUALIFY rank <= 20 AND count(*) OVER (PARTITION BY segment, article_id) >= 5)"""


def _itemcf_recall_sql(purchases: str, days: int, method: str) -> str:
    return f"""SELECT customer_id, related_id AS article_id, '{method}' AS method,
            sum(similarity) AS score, count(*) AS offers
        FROM {purchases} JOIN {_itemcf_similarity_sql(purchases, days)} USING (segment, article_id)
        WHERE gap < 14 GROUP BY customer_id, related_id"""


RECALL_ORDER_HISTORY = _tag_method_sql(
    _top_n_sql(_order_history_sql(PURCHASE_LOG, 35), "customer_id", 200),
    "OrderHistory_1",
)
RECALL_HISTORY_DECAY = _tag_method_sql(
    _history_decay_sql(PURCHASE_LOG, 7), "OrderHistoryDecay_1"
)
RECALL_ITEM_PAIR = _tag_method_sql(
    _item_pair_recall_sql("purchases"), "ItemPairRetrieve_1"
)
RECALL_CHAINED_ITEM_PAIR = _tag_method_sql(
    _item_pair_recall_sql(_order_history_sql(PURCHASE_LOG, 7)), "ItemPairRetrieve_2"
)
RECALL_ITEMCF = _itemcf_recall_sql(_whole(PURCHASE_LOG), 80, "ItemCF_1")
RECALL_GROUP_ITEMCF = _itemcf_recall_sql(
    _join_segments_sql(PURCHASE_LOG), 60, "UGItemCF_1"
)
RECALL_POPULAR = _tag_method_sql(
    _expand_to_customers_sql(_popular_sql(_whole(PURCHASE_LOG), 7), _GLOBAL_SEGMENT),
    "TimeHistory_1",
)
RECALL_POPULAR_DECAY = _tag_method_sql(
    _expand_to_customers_sql(_popular_decay_sql(PURCHASE_LOG, 7), _GLOBAL_SEGMENT),
    "TimeHistoryDecay_1",
)
RECALL_SALE_TREND = _tag_method_sql(
    _expand_to_customers_sql(
        _sales_trend_sql(_whole(PURCHASE_LOG), 0), _GLOBAL_SEGMENT
    ),
    "SaleTrend_1",
)
RECALL_GROUP_POPULAR = _tag_method_sql(
    _expand_to_customers_sql(
        _popular_sql(_join_segments_sql(PURCHASE_LOG), 7, True), _AGE_SEGMENTS
    ),
    "UGTimeHistory_1",
)
RECALL_GROUP_TREND = _tag_method_sql(
    _expand_to_customers_sql(
        _sales_trend_sql(_join_segments_sql(PURCHASE_LOG), 1), _AGE_SEGMENTS
    ),
    "UGSaleTrend_1",
)

ITEMCF_SIMILARITY = f"SELECT * EXCLUDE (segment) FROM {_itemcf_similarity_sql(_whole(PURCHASE_LOG), 80)}"

ITEM_PAIR_PARTNERS = f"""
SELECT * FROM {_item_partners_sql("purchases")}
JOIN (SELECT article_id, count(DISTINCT customer_id) AS buyers FROM purchases GROUP BY ALL)
USING (article_id)
"""

OUT_OF_STOCK_ARTICLES = """
SELECT article_id, count(*) FILTER (strftime(t_dat, '%Y-%m') = '2020-08') AS previous_units,
    count(*) FILTER (strftime(t_dat, '%Y-%m') = '2020-09') AS current_units
FROM purchases WHERE t_dat >= DATE '2020-08-01' GROUP BY article_id
HAVING current_units = 0 OR 5 * current_units < previous_units
"""

HOT_ARTICLE_POOL = f"""
SELECT article_id, count(*) AS pool_units FROM {PURCHASE_LOG} WHERE gap < 5 GROUP BY ALL
ORDER BY pool_units DESC, article_id LIMIT 1000
"""

RECALL_VECTOR_POOL = f"""
WITH scored AS (
    SELECT customer_id, article_id, {dot_product_sql("s.tower_vec", "a.tower_vec")} AS score, pool_units
    FROM ({HOT_ARTICLE_POOL}) JOIN article_vectors a USING (article_id), shopper_vectors s
    WHERE a.tower_vec IS NOT NULL AND s.tower_vec IS NOT NULL
)
SELECT customer_id,
    (row_number() OVER (PARTITION BY customer_id ORDER BY score::FLOAT DESC,
        article_id))::INT AS rank,
    article_id, score, pool_units
FROM scored QUALIFY rank <= 12
"""


def merge_by_max_score_sql(candidates: str, partition_by: str) -> str:
    """Build SQL that deduplicates and ranks candidates by max score.

    Within each partition, keep the top 200 per method before merging and the top 500 after.
    """
    float32_candidates = f"(SELECT * REPLACE (score::FLOAT AS score) FROM {candidates})"
    return f"""
    SELECT {partition_by}, article_id, first(method ORDER BY score DESC, method) AS source_method,
        max(score) AS source_score,
        (row_number() OVER (PARTITION BY {partition_by} ORDER BY max(score) DESC,
            article_id))::INT AS source_rank,
        list_sort(list(DISTINCT method)) AS source_methods
    FROM {_top_n_sql(float32_candidates, f"{partition_by}, method", 200)}
    GROUP BY {partition_by}, article_id QUALIFY source_rank <= 500
    """


_SEGMENT_BEST_SELLERS = _popular_sql(
    _join_segments_sql("known", "peers"), days=10**6, scale=True
)

RULE_RECALL_JOB = f"""
WITH known AS (
    SELECT *, max(t_dat) OVER () - t_dat AS gap FROM purchases
    SEMI JOIN shoppers USING (customer_id) SEMI JOIN articles USING (article_id)
), peers AS (
    SELECT customer_id, [coalesce(age, 0), user_gender] AS segment
    FROM shoppers JOIN ({CUSTOMER_GENDER}) USING (customer_id)
), proposals AS (
    {_tag_method_sql(_history_decay_sql("known", 14), "OrderHistoryDecay_14d")}
    UNION ALL {_tag_method_sql(_item_pair_recall_sql("known"), "ItemPairRetrieve_pair")}
    UNION ALL {_tag_method_sql(_expand_to_customers_sql(_popular_decay_sql("known", 7), _GLOBAL_SEGMENT), "TimeHistoryDecay_pop7d")}
    UNION ALL {_tag_method_sql(_expand_to_customers_sql(_SEGMENT_BEST_SELLERS, "peers"), "UGTimeHistory_ug_pop")}
)
{merge_by_max_score_sql("proposals", "customer_id")}
"""


def adaptive_cut_ctes(candidates: str, score_expr: str = "score") -> str:
    """Build the CTEs that choose a rank cutoff for each week and method by positive rate.

    `labelled` holds the buyers' ranked candidates, and `decisions` records whether to keep,
    cut or skip each method.
    """
    return f"""labelled AS (
        SELECT p.*, (units IS NOT NULL)::INT AS label,
            {average_rank_sql("week, method, customer_id", score_expr)} AS place
        FROM {candidates} p SEMI JOIN {WEEKLY_BUYERS} USING (week, customer_id)
        LEFT JOIN {GROUND_TRUTH} USING (week, customer_id, article_id)
    ), rates AS (
        SELECT week, method, count(*) AS n_rows, sum(label)::BIGINT AS positives,
            sum(label) / count(*) AS pos_rate, max(place) AS deepest
        FROM labelled GROUP BY week, method
    ), cuts AS (
        SELECT week, method, deepest - step AS cut, sum(n) AS kept, sum(hits) / sum(n) AS rate
        FROM (SELECT *, unnest(range(ceil(deepest)::INT)) AS step FROM rates WHERE pos_rate < 0.006)
        JOIN (SELECT week, method, place, count(*) AS n, sum(label) AS hits FROM labelled
            GROUP BY ALL)
        USING (week, method)
        WHERE place <= deepest - step GROUP BY week, method, cut HAVING rate >= 0.006
        QUALIFY row_number() OVER (PARTITION BY week, method ORDER BY rate > 0.006 DESC,
            cut DESC) = 1
    ), decisions AS (
        SELECT week, method, n_rows, positives, pos_rate,
            CASE WHEN pos_rate >= 0.006 THEN 'keep' WHEN cut IS NULL THEN 'skip'
                ELSE 'cut' END AS decision,
            cut AS threshold, if(pos_rate >= 0.006, n_rows, coalesce(kept, 0))::BIGINT AS kept_rows
        FROM rates LEFT JOIN cuts USING (week, method)
    )"""


def _small_recall_rules_sql(week: int) -> str:
    buyers = (
        f"(SELECT customer_id, 0 AS segment FROM {WEEKLY_BUYERS} WHERE week = {week})"
    )
    buyer_age_segments = (
        f"(SELECT * FROM {_AGE_SEGMENTS} SEMI JOIN {buyers} USING (customer_id))"
    )
    rules = {
        "group_trend_7": _expand_to_customers_sql(
            _sales_trend_sql(_join_segments_sql("seen"), 1), buyer_age_segments
        ),
        "trend_7": _expand_to_customers_sql(
            _sales_trend_sql(_whole("seen"), 0), buyers
        ),
    }
    for days in (3, 7):
        rules |= {
            f"history_{days}": _order_history_sql("seen", days),
            f"decay_{days}": _history_decay_sql("seen", days),
            f"pair_history_{days}": _item_pair_recall_sql(
                _order_history_sql("seen", days)
            ),
            f"pair_decay_{days}": _item_pair_recall_sql(
                _history_decay_sql("seen", days)
            ),
            f"group_popular_{days}": _expand_to_customers_sql(
                _popular_sql(_join_segments_sql("seen"), days, True), buyer_age_segments
            ),
            f"popular_{days}": _expand_to_customers_sql(
                _popular_sql(_whole("seen"), days), buyers
            ),
            f"popular_decay_{days}": _expand_to_customers_sql(
                _popular_decay_sql("seen", days), buyers
            ),
        }
    return f"""(
        WITH seen AS (SELECT * REPLACE (gap - min(gap) OVER () AS gap)
            FROM {PURCHASE_LOG} WHERE week > {week})
        SELECT {week} AS week, *
        FROM ({" UNION ALL ".join(_tag_method_sql(rule_sql, method) for method, rule_sql in rules.items())})
    )"""


# The small weekly candidate set in long format, one row per non-null score. SQL has no inverse
# normal CDF, so `share` is the cumulative probability that the normalised score must map to.
SMALL_RECALL_SHARES = f"""
WITH proposals AS ({" UNION ALL ".join(_small_recall_rules_sql(week) for week in range(1, 6))}),
shares AS (
    SELECT *, count(*) OVER rule AS n, CASE
        WHEN score = min(score) OVER rule THEN 0 WHEN score = max(score) OVER rule THEN 1
        ELSE 1 - ({average_rank_sql("week, method", "score")} - 0.5) / n END AS share
    FROM (SELECT * REPLACE (score::FLOAT AS score) FROM proposals)
    WINDOW rule AS (PARTITION BY week, method)
), {adaptive_cut_ctes(f"(SELECT * FROM shares ANTI JOIN ({OUT_OF_STOCK_ARTICLES}) USING (article_id))")}
SELECT week, customer_id, article_id, method, share, n
FROM labelled JOIN decisions USING (week, method) WHERE decision = 'keep' OR place <= threshold
"""
