"""Jobs that rank lists with rule-based baselines and evaluate or export the results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from slotrank.operators import metrics, recommend, scores, shares
from slotrank.operators.candidates import expand
from slotrank.operators.in_list import is_last_item
from slotrank.operators.log import build_log, clicks, get_hidden_targets
from slotrank.operators.splits import is_holdout
from slotrank.plans.run import export
from slotrank.queries.reading import read_clickouts, expand_target_slots
from slotrank.schema import ACTION_ORDER, SLOT_COLUMNS
from slotrank.sources.inputs import Inputs
from slotrank.sources.staging import new_folder


def _read_test_slots(inputs: Inputs) -> DataFrame:
    return expand(get_hidden_targets(inputs.test_actions()))


def last_item_baseline_mrr(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the MRR of ranking the last interacted item first against the display order, per device."""
    slots = expand_target_slots(build_log(Inputs(spark, folder).train_actions()))
    ranks = metrics.compute_click_ranks(
        slots, {"lifted": is_last_item(), "shown": scores.display_order()}, ["device"]
    )
    return ranks.groupBy("device").agg(
        count("*").alias("n_lists"),
        metrics.count_no_click("lifted").alias("n_no_click"),
        metrics.mrr("lifted").alias("mrr"),
        metrics.mrr("lifted", no_click="zero").alias("mrr_strict"),
        metrics.mrr("shown").alias("display_mrr"),
    )


def baseline_mrr_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the holdout MRR of four baselines that a trained ranker should outperform."""
    holdout = expand_target_slots(
        build_log(Inputs(spark, folder).train_actions())
    ).filter(is_holdout())
    slots = scores.with_popularity_score(holdout, clicks(read_clickouts(spark, folder)))
    baselines = {
        "display": scores.display_order(),
        "cheapest": scores.cheapest_first(),
        "popular": "score",
        "last_item": is_last_item(),
    }
    return metrics.mrr_by_scorer(slots, baselines).withColumnRenamed(
        "scorer", "baseline"
    )


def popularity_ndcg(spark: SparkSession, folder: str) -> DataFrame:
    """Compute holdout nDCG at 1, 3 and 5 using click counts as scores, which produces many ties."""
    clickouts = read_clickouts(spark, folder)
    slots = scores.with_popularity_score(
        expand_target_slots(clickouts).filter(is_holdout()), clicks(clickouts)
    )
    return metrics.ndcg_by_cutoff(slots, "score")


def list_rank_normalised_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Convert click counts to rank weights that sum to one per list."""
    clickouts = read_clickouts(spark, folder)
    slots = scores.with_popularity_score(
        expand_target_slots(clickouts), clicks(clickouts)
    )
    return scores.with_rank_weight(slots).select(*SLOT_COLUMNS, "score", "rank_weight")


def global_score_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each test slot's city click share and its rank among all test slots."""
    city_shares = shares.compute_click_shares(
        clicks(read_clickouts(spark, folder)), ["city"], "score"
    )
    slots = shares.with_click_share(
        _read_test_slots(Inputs(spark, folder)), city_shares
    )
    return scores.with_global_rank(
        slots.select(*SLOT_COLUMNS, "score").drop("is_train")
    )


def rule_based_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Re-rank the test lists without a model: by interaction recency, then by popularity in the city."""
    inputs = Inputs(spark, folder)
    clicks_df = clicks(read_clickouts(spark, folder))
    lists = recommend.rule_based_lists(
        _read_test_slots(inputs), inputs.test_actions(), clicks_df
    )
    return lists.select("session_id", *ACTION_ORDER, "user_id", "recommendations")


def export_popularity_submission(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write a submission to ``output`` that ranks each list by click count, then read it back and return it."""
    inputs = Inputs(spark, folder)
    slots = scores.with_popularity_score(
        _read_test_slots(inputs), clicks(read_clickouts(spark, folder))
    )
    return export(inputs, slots, "score", output or new_folder(spark, "submission"))
