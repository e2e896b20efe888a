"""Target-level context features: device, filters, timing and location. Inputs are the targets from ``build_log``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from slotrank.functions.columns import to_indicator, one_hot
from slotrank.functions.text import extract_country
from slotrank.functions.times import seconds_between
from slotrank.operators.joins import attach
from slotrank.schema import ACTION_TYPES

# Tablets, and any other device, have neither flag.
DEVICE_FLAGS = {"desktop": "desktop", "mobile": "mobile"}

# Maps each flag column to its filter name, spelled exactly as on the site.
FILTER_FLAGS = {
    "cf_sbp": "Sort by Price",
    "cf_sbd": "Sort By Distance",
    "cf_sbr": "Sort By Rating",
    "cf_fod": "Focus on Distance",
    "cf_fsr": "Focus on Rating",
    "cf_bev": "Best Value",
}

PREVIOUS_ACTION_FLAGS = {
    f"lat_{action.replace(' ', '_')}": action for action in ACTION_TYPES
}


def with_context_flags(targets: DataFrame) -> DataFrame:
    """Add the device flags, and a flag for each filter name found in ``current_filters``."""
    filters = {
        name: to_indicator(col("current_filters").contains(phrase))
        for name, phrase in FILTER_FLAGS.items()
    }
    return targets.withColumns({**one_hot("device", DEVICE_FLAGS), **filters})


def with_durations(targets: DataFrame, wrap_days: bool = True) -> DataFrame:
    """Add the seconds elapsed in the session and in the target's city, by default modulo one day."""
    return targets.withColumns(
        {
            "session_duration": seconds_between(
                "session_start", "timestamp", wrap_days
            ),
            "step_duration": seconds_between("sub_start", "timestamp", wrap_days),
        }
    )


def with_previous_action(targets: DataFrame) -> DataFrame:
    """Add the seconds since the previous action and a one-hot encoding of its type."""
    elapsed = seconds_between("previous_timestamp", "timestamp")
    return targets.withColumns(
        {"elapsed_time": elapsed, **one_hot("previous_action", PREVIOUS_ACTION_FLAGS)}
    )


def build_frequency_table(log: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per combination of values, with each value's relative frequency as ``<column>_prob``."""
    combinations = log.groupBy(*columns).count()
    total = combinations.agg(F.sum("count")).scalar()
    table = combinations
    for column in columns:
        counts = combinations.groupBy(column).agg(F.sum("count").alias("n"))
        table = attach(
            table,
            counts.select(column, (col("n") / total).alias(f"{column}_prob")),
            [column],
        )
    # Referencing the count here keeps all uses of the aggregate identical, so Spark computes it only once.
    return table.filter(col("count") > 0).drop("count")


def with_place_frequencies(targets: DataFrame, log: DataFrame) -> DataFrame:
    """Add ``country_name`` and the relative frequencies of the target's city, platform and country in the log."""
    frequencies = build_frequency_table(
        log.withColumn("country_name", extract_country("city")),
        ["city", "platform", "country_name"],
    )
    return attach(targets, frequencies, ["city", "platform"])
