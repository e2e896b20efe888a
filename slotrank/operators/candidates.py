"""Candidate slots: one row per item in an impression list."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, get, posexplode_outer, size

from slotrank.functions.actions import has_impressions
from slotrank.functions.columns import to_indicator
from slotrank.functions.text import parse_price, split_list
from slotrank.operators.log import deduplicate_actions


def expand(actions: DataFrame) -> DataFrame:
    """Explode impression lists into one row per displayed item, keeping the action's other columns.

    Adds the 0-based ``position``, ``impression``, ``price`` (null if missing or malformed), the list length
    ``n_imps``, the 1-based ``pos``, ``pos_rate`` (0 at the top) and the label ``clicked``.
    """
    impression_lists = actions.filter(has_impressions())
    impression_lists = impression_lists.withColumns(
        {"impressions": split_list("impressions"), "prices": split_list("prices")}
    )
    slots = impression_lists.select(
        "*", posexplode_outer("impressions").alias("position", "impression")
    )
    position = col("position")
    n_impressions = size("impressions")
    derived_cols = {
        "price": parse_price(get("prices", position)),
        "n_imps": n_impressions,
        "pos": position + 1,
        "pos_rate": position / n_impressions,
        "clicked": to_indicator(col("impression") == col("reference")),
    }
    return slots.withColumns(derived_cols).drop("impressions", "prices")


def explode_impressions(actions: DataFrame) -> DataFrame:
    """Deduplicate batch or streaming actions and explode their impression lists into slots."""
    return expand(deduplicate_actions(actions.filter(has_impressions())))


def position_click_rates(
    slots: DataFrame, group_cols: Sequence[str] = ("device",)
) -> DataFrame:
    """Compute impressions, clicks and click-through rate per group and list position."""
    counts = slots.groupBy(*group_cols, "position").agg(
        count("*").alias("n_shown"), F.sum("clicked").alias("n_clicked")
    )
    return counts.withColumn("click_rate", col("n_clicked") / col("n_shown"))
