"""Queries that normalise, prune and merge the candidates in the candidate feed."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.weeks import LABELLED_WEEKS, TEST_WEEK, VALID_WEEK
from basketry.operators.candidates import cuts, merge, normalize, wide
from basketry.operators.features import labels
from basketry.operators.joins import join_summary
from basketry.operators.prepare.numeric import fill_below_minimum
from basketry.operators.prepare.splits import get_weekly_ground_truth
from basketry.operators.recall.stock import out_of_stock
from basketry.sources.schemas import FEED_METHODS
from basketry.sources.scratch import materialize
from basketry.sources.shop import ShopDataset

log = logging.getLogger(__name__)


def _load_candidates(spark: SparkSession, folder: str, *weeks: int) -> DataFrame:
    candidates = merge.union_proposals([ShopDataset(spark, folder).candidate_feed])
    return candidates.filter(F.col("week").isin(*weeks)) if weeks else candidates


def _load_ground_truth(spark: SparkSession, folder: str, *weeks: int) -> DataFrame:
    return materialize(
        get_weekly_ground_truth(ShopDataset(spark, folder).purchases, weeks)
    )


def candidate_merge_best(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's capped and ranked candidates, with the maximum score across rules."""
    return merge.generate_candidates([ShopDataset(spark, folder).candidate_feed])


def candidate_merge_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Return each candidate pair with its summed score and source rules."""
    return merge.merge_proposals(_load_candidates(spark, folder), "sum")


def candidate_quantile_normal(spark: SparkSession, folder: str) -> DataFrame:
    """Quantile-transform candidate scores to a standard normal distribution."""
    return normalize.quantile_normal_scale(_load_candidates(spark, folder))


def candidate_min_max(spark: SparkSession, folder: str) -> DataFrame:
    """Min-max scale candidate scores to [0, 1] within each week and rule."""
    return normalize.min_max_scale(_load_candidates(spark, folder))


def candidate_adaptive_cut(spark: SparkSession, folder: str) -> DataFrame:
    """Return each rule's weekly positive rate and the decision to keep, cut or skip it."""
    return cuts.judge_rules(
        _load_candidates(spark, folder, *LABELLED_WEEKS),
        _load_ground_truth(spark, folder, *LABELLED_WEEKS),
    )


def candidate_collector(spark: SparkSession, folder: str) -> DataFrame:
    """Scale the labelled weeks' candidates, drop out-of-stock articles and prune low-precision rules."""
    candidate_dfs = [_load_candidates(spark, folder, *LABELLED_WEEKS)]
    out_of_stock_articles = out_of_stock(ShopDataset(spark, folder).purchases)
    ground_truth = _load_ground_truth(spark, folder, *LABELLED_WEEKS)
    return cuts.collect_proposals(
        candidate_dfs, ground_truth, [out_of_stock_articles], "minmax"
    ).proposals


def candidate_test_week_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Return each submission customer's test-week candidates, pruned with validation-week cutoffs."""
    decisions = cuts.judge_rules(
        _load_candidates(spark, folder, VALID_WEEK),
        _load_ground_truth(spark, folder, VALID_WEEK),
    )
    retained = cuts.apply_decisions(
        _load_candidates(spark, folder, TEST_WEEK), decisions.drop("week")
    )
    return merge.collect_candidate_lists(
        retained, ShopDataset(spark, folder).submission_list
    )


def candidate_wide_filled(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot candidates to one score column per rule, imputing nulls below the minimum score."""
    pivoted = materialize(
        wide.pivot_methods(_load_candidates(spark, folder), FEED_METHODS)
    )
    imputed, imputed_cols = fill_below_minimum(pivoted, FEED_METHODS, by=["week"])
    log.info("filled gaps in %s", imputed_cols)
    return imputed


def candidate_fused_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's top 200 by summed scaled rule scores, flagging the top 50 as shortlisted."""
    fused = wide.fuse_methods(
        wide.sum_duplicate_proposals(_load_candidates(spark, folder))
    )
    return fused.withColumn("shortlisted", F.col("rank") <= wide.SHORTLIST_RANK)


def ranking_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ranker's query groups, excluding training groups with no positive label."""
    pairs = merge.distinct_pairs(_load_candidates(spark, folder, *LABELLED_WEEKS))
    ranking_data = labels.rankable(
        labels.with_label(pairs, _load_ground_truth(spark, folder, *LABELLED_WEEKS))
    )
    positive_rates = ranking_data.groups.groupBy("week").agg(
        (F.sum("positives") / F.sum("group_size")).alias("week_pos_rate")
    )
    return join_summary(ranking_data.groups, positive_rates, ["week"])
