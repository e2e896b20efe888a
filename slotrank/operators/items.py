"""Per-item statistics over the whole log, as tables keyed by ``item_id``."""

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, expr, nullifzero, try_divide, when

from slotrank.functions.actions import is_action, is_clickout
from slotrank.functions.columns import safe_divide
from slotrank.functions.times import seconds_between
from slotrank.operators.joins import attach_by_item
from slotrank.operators.log import get_item_history
from slotrank.schema import ITEM_ACTIONS

ACTION_RATES = tuple(f"{prefix}_at_rate" for prefix in ITEM_ACTIONS)
TIME_GAP_COLUMNS = (
    "ref_elapsed_mean",
    *(f"{prefix}_ref_elapsed_mean" for prefix in ITEM_ACTIONS),
)

# Defaults for items with no interactions. Times and dropout rates stay null.
DEFAULTS = {
    "impsocre": 0.0,
    "cocntall": 0,
    "ctrbyitem": 0.0,
    "ctrbyprops": 0.0,
    "nosearch_cnt": 0,
    **dict.fromkeys(ACTION_RATES, 0.0),
}


def with_item_table(slots: DataFrame, item_stats: DataFrame) -> DataFrame:
    """Join one of this module's tables, or several combined with ``join_lookup_tables``, to the slots by item."""
    return attach_by_item(slots, item_stats, defaults=DEFAULTS)


def exposure(slots: DataFrame) -> DataFrame:
    """Return each item's impression count, mean reciprocal position (``impsocre``) and mean displayed price."""
    return slots.groupBy(col("impression").alias("item_id")).agg(
        F.count("*").alias("n_shown"),
        avg(1 / col("pos")).alias("impsocre"),
        avg("price").alias("shown_price_mean"),
    )


def compute_mean_prices(slots: DataFrame) -> DataFrame:
    """Return the mean price of each item in ``slots``."""
    return exposure(slots).select(
        "item_id", col("shown_price_mean").alias("item_price_mean")
    )


def with_discount_rate(slots: DataFrame) -> DataFrame:
    """Add the ratio of price to the item's mean price. Requires ``item_price_mean`` from ``compute_mean_prices``."""
    return slots.withColumn("discount_rate", try_divide("price", "item_price_mean"))


def count_clicks(clicks: DataFrame) -> DataFrame:
    return clicks.groupBy("item_id").agg(F.count("*").alias("cocntall"))


def aggregate_item_actions(log: DataFrame, *aggregates: Column) -> DataFrame:
    """Compute any of the aggregates below in one pass over each item's non-target actions from ``build_log``."""
    return get_item_history(log).groupBy("item_id").agg(*aggregates)


def click_count_aggregates() -> list[Column]:
    """Count the clicks on the item (``cocntall``) and the sessions that start with one (``nosearch_cnt``)."""
    is_initial_clickout = is_clickout() & expr("seq = 1")
    return [
        count_if(is_clickout()).alias("cocntall"),
        count_if(is_initial_clickout).alias("nosearch_cnt"),
    ]


def dwell_time_aggregates() -> list[Column]:
    """Return the mean seconds from an action on the item to the session's next action, overall and for clickouts."""
    dwell = seconds_between("timestamp", "next_timestamp")
    clickout_dwell = when(is_clickout(), dwell)
    return [
        avg(dwell).alias("next_elapsed_time"),
        avg(clickout_dwell).alias("next_elapsed_time_byco"),
    ]


def time_gap_aggregates() -> list[Column]:
    """Return the mean positive time gap before an action on the item, overall and by action type."""
    elapsed = nullifzero(seconds_between("previous_timestamp", "timestamp"))
    gaps = [
        elapsed,
        *(when(is_action(action), elapsed) for action in ITEM_ACTIONS.values()),
    ]
    return [avg(gap).alias(name) for name, gap in zip(TIME_GAP_COLUMNS, gaps)]


def action_rate_aggregates() -> list[Column]:
    """Return each action type's share of the actions on the item."""
    total = F.count("*")
    counts = [count_if(is_action(action)) for action in ITEM_ACTIONS.values()]
    return [(count / total).alias(name) for name, count in zip(ACTION_RATES, counts)]


def with_popularity_index(
    item_stats: DataFrame, denominator: Literal["items", "clicks"] = "items"
) -> DataFrame:
    """Add ``ctrbyitem``: ``cocntall`` divided by the number of clicked items. The result can exceed 1.

    ``denominator="clicks"`` makes it the item's share of all clicks instead.
    """
    totals = {"items": count_if(col("cocntall") > 0), "clicks": F.sum("cocntall")}
    return item_stats.withColumn(
        "ctrbyitem",
        safe_divide("cocntall", item_stats.agg(totals[denominator]).scalar()),
    )


def compute_dropout_rates(
    interactions: DataFrame, viewed_only: bool = False
) -> DataFrame:
    """Compute the share of sessions that viewed each item without clicking it, from session ``count_interactions``.

    ``dropout_rate`` counts image interactions as views; ``all_dropout_rate`` counts any non-clickout item action.
    Sessions that clicked without viewing are included in the denominator unless ``viewed_only`` is set.
    """
    clicked = col("n_co") > 0

    def compute_rate(viewed: Column) -> Column:
        return try_divide(
            count_if(viewed & ~clicked),
            count_if(viewed if viewed_only else viewed | clicked),
        )

    nonzero_interactions = interactions.filter(col("n_actions") > 0)
    return nonzero_interactions.groupBy("item_id").agg(
        compute_rate(col("n_iii") > 0).alias("dropout_rate"),
        compute_rate(col("n_actions") > col("n_co")).alias("all_dropout_rate"),
    )
