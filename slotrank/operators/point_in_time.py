"""Point-in-time features, computed as of each target's timestamp.

Targets and past events are unioned and ordered by time, and features are computed as running aggregates. This avoids
range joins and lets a hot item or city key be sliced across many tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from slotrank.functions.actions import has_reference, is_item_action, action_order_key
from slotrank.functions.columns import safe_divide
from slotrank.operators.candidates import expand
from slotrank.operators.ordered import (
    SLICE,
    OrderedGroups,
    latest_before,
    scan_groups,
    sum_before,
)
from slotrank.schema import ACTION_ORDER, SESSION_KEY

_IS_EVENT = "_is_event"

# Targets sort before events with the same timestamp. Session and step are included only so that a timestamp
# with many rows can be split across slices.
_TIME_ORDER = ("timestamp", _IS_EVENT, "session_id", "step")


def _union_with_events(df: DataFrame, events: DataFrame) -> DataFrame:
    flagged_events = events.withColumn(_IS_EVENT, lit(1))
    return df.withColumn(_IS_EVENT, lit(0)).unionByName(
        flagged_events, allowMissingColumns=True
    )


def _drop_events(df: DataFrame) -> DataFrame:
    return df.filter(col(_IS_EVENT) == 0).drop(_IS_EVENT, SLICE)


def count_clicks_before_target(targets: DataFrame, clicks: DataFrame) -> DataFrame:
    """Return the targets' slots with counts of strictly earlier clicks per item, city and city-item pair.

    ``city_share`` is the item's share of the city's earlier clicks. Both inputs are read several times.
    """
    events = clicks.select(
        "city", col("item_id").alias("impression"), "session_id", *ACTION_ORDER
    )
    n_prior_clicks = sum_before(col(_IS_EVENT))

    city_timeline = _union_with_events(targets, events.drop("impression"))
    with_city_clicks = _drop_events(
        scan_groups(
            city_timeline, ["city"], _TIME_ORDER, {"city_clicks": n_prior_clicks}
        )
    )

    unshuffled = _union_with_events(expand(targets), events)
    item_groups = OrderedGroups.of(unshuffled, ["impression"], _TIME_ORDER)
    by_item = item_groups.scan(
        _union_with_events(expand(with_city_clicks), events),
        {"item_clicks": n_prior_clicks},
        source=unshuffled,
    )
    slots = _drop_events(
        item_groups.scan(
            by_item,
            {"city_item_clicks": n_prior_clicks},
            within=["city"],
            source=unshuffled,
        )
    )
    return slots.withColumn(
        "city_share", safe_divide("city_item_clicks", "city_clicks")
    )


def with_last_touch(slots: DataFrame, actions: DataFrame) -> DataFrame:
    """Add ``last_touch``: the timestamp and step of the session's latest prior interaction with the slot's item."""
    interactions = actions.filter(is_item_action() & has_reference())
    events = interactions.select(
        *SESSION_KEY, col("reference").alias("impression"), *ACTION_ORDER
    )
    measures = {
        "last_touch": latest_before(when(col(_IS_EVENT) == 1, action_order_key()))
    }
    timeline = _union_with_events(slots, events)
    return _drop_events(
        scan_groups(
            timeline, [*SESSION_KEY, "impression"], [*ACTION_ORDER, _IS_EVENT], measures
        )
    )
