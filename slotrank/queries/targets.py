"""Jobs that return one row per target."""

from pyspark.sql import DataFrame, SparkSession

from slotrank.operators import context
from slotrank.operators.log import deduplicate_actions, targets
from slotrank.operators.splits import build_ranking_groups
from slotrank.queries.reading import read_clickouts, read_log, expand_target_slots
from slotrank.schema import ACTION_KEY
from slotrank.sources.inputs import Inputs


def target_context_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Return each target's user, platform and city, with flags for the device and active filters."""
    flags_df = context.with_context_flags(targets(read_clickouts(spark, folder)))
    return flags_df.select(
        *ACTION_KEY,
        "user_id",
        "platform",
        "city",
        *context.DEVICE_FLAGS,
        *context.FILTER_FLAGS,
    )


def target_durations(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the time spent in the session and in the current city before each target."""
    durations_df = context.with_durations(targets(read_log(spark, folder)))
    return durations_df.select(*ACTION_KEY, "session_duration", "step_duration")


def target_previous_action(spark: SparkSession, folder: str) -> DataFrame:
    """Return the type of the action preceding each target and the time elapsed since."""
    previous_action_df = context.with_previous_action(targets(read_log(spark, folder)))
    return previous_action_df.select(
        *ACTION_KEY, "previous_action", "elapsed_time", *context.PREVIOUS_ACTION_FLAGS
    )


def target_frequency_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency-encode city, platform and country by their share of all actions."""
    log = deduplicate_actions(Inputs(spark, folder).actions())
    encoded_df = context.with_place_frequencies(
        targets(read_clickouts(spark, folder)), log
    )
    location_cols = ["city", "platform", "country_name"]
    return encoded_df.select(
        *ACTION_KEY, *location_cols, *[f"{name}_prob" for name in location_cols]
    )


def time_holdout_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each list's split (training, holdout or prediction) and ranking group size."""
    return build_ranking_groups(expand_target_slots(read_clickouts(spark, folder)))
