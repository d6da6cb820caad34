"""Queries that blend model scores from the score feed and evaluate rankings against purchases."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.lists import LIST_LENGTH
from basketry.functions.weeks import DEFAULT_CALENDAR, TEST_WEEK, VALID_WEEK
from basketry.operators import blending, metrics
from basketry.operators.candidates.merge import union_proposals, generate_candidates
from basketry.operators.features.labels import of_buyers, with_label
from basketry.operators.prepare.splits import get_weekly_ground_truth
from basketry.operators.recall.history import PurchaseHistory
from basketry.operators.recall.repeats import decayed_history
from basketry.operators.recall.shortlists import get_best_sellers, offer
from basketry.plans.blending import run_ranked_lists, store_ensemble
from basketry.plans.evaluation import (
    backtest_rules,
    evaluate_predictions,
    validate_blends,
)
from basketry.sources.scratch import materialize, new_scratch_path
from basketry.sources.shop import ShopDataset

RECALL_K_VALUES = (12, 50, 200, 500)
BLEND_WEIGHTS = {"equal": 1.0, "tuned": 1.3}


def _split_family_scores(scores_df: DataFrame, family: str) -> dict[str, DataFrame]:
    model_suffixes = {"rank": "rank", "clf": "binary", "dnn": "nn"}
    return {
        name: scores_df.filter(F.col("model") == f"{family}_{suffix}")
        for name, suffix in model_suffixes.items()
    }


def _load_validation_data(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load the model scores and ground truth for the validation week."""
    dataset = ShopDataset(spark, data_dir)
    ground_truth_df = materialize(
        get_weekly_ground_truth(dataset.purchases, [VALID_WEEK])
    )
    return dataset.score_feed.filter(F.col("week") == VALID_WEEK), ground_truth_df


def _predict_baseline(
    dataset: ShopDataset, history_end: date | None = None
) -> DataFrame:
    history = PurchaseHistory.of(dataset.purchases, history_end)
    repurchase_df = decayed_history(history, n=LIST_LENGTH).join(
        dataset.shoppers, "customer_id"
    )
    popular_df = offer(
        get_best_sellers(history.last(7), LIST_LENGTH, scale=True), dataset.shoppers
    )
    predictions_df = blending.format_predictions(
        blending.deduplicate_scores(union_proposals([repurchase_df, popular_df]))
    )
    return predictions_df.select("customer_id", "prediction")


def baseline_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's rule-based top 12: past purchases first, then best sellers."""
    return _predict_baseline(ShopDataset(spark, data_dir))


def baseline_holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the baseline on the validation week, as a benchmark for the models."""
    dataset = ShopDataset(spark, data_dir)
    predictions_df = _predict_baseline(dataset, DEFAULT_CALENDAR.first_day(VALID_WEEK))
    return evaluate_predictions(predictions_df, dataset.purchases)


def ranked_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each model's full ranked list per week and customer."""
    return run_ranked_lists(
        spark,
        ShopDataset(spark, data_dir).path("score_feed"),
        new_scratch_path(spark, "lists"),
    )


def weighted_score_blend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the large model family's three scores into columns and sum the two tree model scores."""
    return blending.weighted_blend(
        _split_family_scores(ShopDataset(spark, data_dir).score_feed, "large"),
        {"rank": 1, "clf": 1},
    )


def ensemble_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's test-week top 12 by the sum of the small model family's three scores."""
    scores_df = (
        ShopDataset(spark, data_dir)
        .score_feed.filter(F.col("week") == TEST_WEEK)
        .drop("week")
    )
    scores_by_model = _split_family_scores(scores_df, "small")
    work_dir = new_scratch_path(spark, "ensemble")
    return store_ensemble(
        scores_by_model,
        dict.fromkeys(scores_by_model, 1.0),
        f"{work_dir}/scores",
        f"{work_dir}/top",
    )


def candidate_recall_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly recall@k of the merged candidates for several values of k."""
    dataset = ShopDataset(spark, data_dir)
    ground_truth_df = materialize(get_weekly_ground_truth(dataset.purchases))
    candidates_df = generate_candidates(
        [of_buyers(dataset.candidate_feed, ground_truth_df)]
    )
    return metrics.coverage(
        candidates_df.withColumnRenamed("source_rank", "rank"),
        ground_truth_df,
        RECALL_K_VALUES,
    )


def holdout_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's MAP@12, recall@12 and hit rate@10 on the validation week."""
    scores_df, ground_truth_df = _load_validation_data(spark, data_dir)
    ranked_df = blending.top_articles(blending.deduplicate_scores(scores_df))
    metrics_df = metrics.mean_quality(
        ranked_df, ground_truth_df, scores_df.select("week", "model").distinct()
    )
    return metrics_df.drop("week").withColumnsRenamed(
        {"map": "map_12", "recall": "recall_12", "hit_rate": "hit_rate_10"}
    )


def holdout_auc_ndcg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's positive rate, AUC and NDCG@12 over the validation week's buyers."""
    scores_df, ground_truth_df = _load_validation_data(spark, data_dir)
    labelled_df = materialize(
        with_label(blending.deduplicate_scores(scores_df), ground_truth_df)
    )
    ndcg_df = metrics.ndcg(labelled_df, ["model"]).withColumnRenamed("ndcg", "ndcg_12")
    return metrics.auc(labelled_df, ["model"]).join(ndcg_df, "model")


def blend_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each validation buyer's rank-fused top 12 and its AP@12 for two sets of weights."""
    dataset = ShopDataset(spark, data_dir)
    report_path = new_scratch_path(spark, "blend-report")
    return validate_blends(
        dataset.score_feed, dataset.purchases, BLEND_WEIGHTS, report_path
    )


def rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MAP@12 and recall@12 of the history and best-seller rules for each of five past weeks."""
    return backtest_rules(ShopDataset(spark, data_dir).purchases)
