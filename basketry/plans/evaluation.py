"""Jobs that evaluate predictions, blends and recall rules against ground-truth purchases."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions.lists import LIST_LENGTH, collect_sorted_list
from basketry.functions.weeks import (
    DEFAULT_CALENDAR,
    LABELLED_WEEKS,
    VALID_WEEK,
    Calendar,
    explode_weeks,
)
from basketry.operators.blending import (
    rank_fusion_inputs,
    fuse_ranks,
    union_model_scores,
    top_articles,
)
from basketry.operators.features.labels import GROUP, of_buyers
from basketry.operators.metrics import list_quality, mean_quality, ranks_of_lists
from basketry.operators.prepare.splits import get_weekly_ground_truth
from basketry.operators.recall.history import PurchaseHistory
from basketry.operators.recall.repeats import order_history
from basketry.operators.recall.shortlists import get_best_sellers, offer
from basketry.plans.blending import family_ballots
from basketry.sources.files import write_json
from basketry.sources.scratch import materialize
from basketry.validation import require_columns

log = logging.getLogger(__name__)


def evaluate_predictions(
    predictions: DataFrame,
    purchases: DataFrame,
    week: int = VALID_WEEK,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Compute MAP@12, recall@12 and hit rate@10 of (customer_id, prediction) strings for a past week."""
    require_columns(predictions, ["customer_id", "prediction"], "the prediction table")
    if "week" in predictions.columns:
        predictions = predictions.filter(F.col("week") == week)
    article_ids = F.regexp_extract_all("prediction", F.lit(r"\S+"), 0).cast(
        "array<bigint>"
    )
    prediction_lists = predictions.select(
        explode_weeks([week]), "customer_id", article_ids.alias("articles")
    )
    ground_truth = get_weekly_ground_truth(purchases, [week], calendar)
    variants = predictions.sparkSession.range(1).select(explode_weeks([week]))
    return mean_quality(
        ranks_of_lists(prediction_lists, "articles"), ground_truth, variants
    )


def validate_blends(
    scores: DataFrame,
    purchases: DataFrame,
    binary_weights: Mapping[str, float],
    report_path: str,
    week: int = VALID_WEEK,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Evaluate one blend per named classifier weight on the unioned model `scores` of a past week.

    Returns each buyer's fused top 12 with its hits and average precision, and writes each blend's
    MAP@12 to `report_path` as JSON. Buyers missing any of the four input lists get an empty list.
    """
    ground_truth = materialize(get_weekly_ground_truth(purchases, [week], calendar))
    fusion_inputs = family_ballots()
    buyer_scores = of_buyers(scores.filter(F.col("week") == week), ground_truth)
    input_ranks = materialize(rank_fusion_inputs(buyer_scores, fusion_inputs))
    blends = {
        name: fuse_ranks(
            input_ranks,
            family_ballots(weight),
            [fusion_input.model for fusion_input in fusion_inputs],
        )
        for name, weight in binary_weights.items()
    }
    ranked = materialize(top_articles(union_model_scores(blends)))
    keys = ["model", *GROUP]
    prediction_lists = ranked.groupBy(*keys).agg(
        collect_sorted_list("article_id", "rank").alias("prediction")
    )
    buyers = (
        ground_truth.select(*GROUP)
        .distinct()
        .withColumn("model", F.explode(F.lit(list(blends))))
    )
    result = materialize(
        buyers.join(prediction_lists, keys, "left")
        .join(list_quality(ranked, ground_truth, ["model"]), keys, "left")
        .select(
            F.col("model").alias("blend"),
            "customer_id",
            F.coalesce("prediction", F.array()).alias("prediction"),
            F.zeroifnull("hits").alias("hits"),
            F.zeroifnull("ap").alias("ap_12"),
        )
    )
    report = dict(result.groupBy("blend").avg("ap_12").collect())
    log.info("MAP@12 by blend: %s", report)
    write_json(scores.sparkSession, report_path, report)
    return result


def backtest_rules(
    purchases: DataFrame,
    weeks: Sequence[int] = LABELLED_WEEKS,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Compute MAP@12 and recall@12 of the history and best-seller rules for each past week."""
    ground_truth = materialize(get_weekly_ground_truth(purchases, weeks, calendar))
    buyers = ground_truth.select(*GROUP).distinct()
    buyer_history = PurchaseHistory.weekly(purchases, weeks, calendar).within(buyers)
    previous_week_history = PurchaseHistory.preceding_weeks(purchases, weeks, calendar)
    candidates_by_rule = {
        "history": order_history(buyer_history, days=7, n=LIST_LENGTH),
        "popular": offer(get_best_sellers(previous_week_history, LIST_LENGTH), buyers),
    }
    rule_col = F.explode(F.lit(list(candidates_by_rule))).alias("model")
    variants = ground_truth.select("week").distinct().select(rule_col, "week")
    metrics = mean_quality(
        top_articles(union_model_scores(candidates_by_rule)), ground_truth, variants
    ).drop("hit_rate")
    return metrics.withColumnsRenamed(
        {"model": "rule", "map": "map_12", "recall": "recall_12"}
    )
