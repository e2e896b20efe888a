"""Jobs that compute item impression, interaction and click statistics."""

from pyspark.sql import DataFrame, SparkSession

from slotrank.functions.actions import has_reference, is_clickout
from slotrank.operators import candidates, items, quantiles, sessions, sketches
from slotrank.operators.log import clicks
from slotrank.queries.reading import read_item_actions, read_log
from slotrank.sources.inputs import Inputs


def item_exposure_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each item's impression count and mean reciprocal position across all displayed lists."""
    exposure = items.exposure(
        candidates.explode_impressions(Inputs(spark, folder).actions())
    )
    return exposure.select("item_id", "n_shown", "impsocre")


def item_click_popularity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each item's click count, popularity index and number of sessions that start with a click on it."""
    totals = items.aggregate_item_actions(
        clicks(read_log(spark, folder)), *items.click_count_aggregates()
    )
    return items.with_popularity_index(totals).select(
        "item_id", "cocntall", "ctrbyitem", "nosearch_cnt"
    )


def item_dwell_times(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each item's dwell time, measured up to the user's next action."""
    return items.aggregate_item_actions(
        read_log(spark, folder), *items.dwell_time_aggregates()
    ).dropna(subset="next_elapsed_time")


def item_approach_times(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the time gap before actions on each item, overall and by action type."""
    return items.aggregate_item_actions(
        read_log(spark, folder), *items.time_gap_aggregates()
    ).dropna(subset="ref_elapsed_mean")


def item_dropout_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the rate at which sessions interact with each item without clicking it."""
    return items.compute_dropout_rates(
        sessions.count_interactions(read_item_actions(spark, folder))
    )


def position_click_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Measure position bias as the click-through rate per list position and device."""
    labelled_clickouts = (
        Inputs(spark, folder).actions().filter(is_clickout() & has_reference())
    )
    return candidates.position_click_rates(
        candidates.explode_impressions(labelled_clickouts)
    )


def approx_item_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct users and sessions that were shown each item."""
    return sketches.estimate_item_reach(
        candidates.expand(Inputs(spark, folder).actions())
    )


def approx_city_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate quantiles of displayed prices per city, as a baseline for price comparisons."""
    return quantiles.compute_price_quantiles(
        candidates.explode_impressions(Inputs(spark, folder).actions())
    )


def approx_most_shown_items(spark: SparkSession, folder: str) -> DataFrame:
    """Find the items that account for at least 0.1% of all impressions."""
    return sketches.find_frequent_items(
        candidates.explode_impressions(Inputs(spark, folder).actions())
    )
