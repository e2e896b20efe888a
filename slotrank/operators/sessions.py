"""Session and session-item features. These are aggregations, so long sessions are combined map-side."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    get,
    lit,
    max_by,
    struct,
    try_divide,
    when,
)

from slotrank.functions.actions import (
    has_reference,
    is_action,
    is_clickout,
    is_item_action,
    action_order_key,
)
from slotrank.functions.columns import to_indicator, one_hot, safe_divide
from slotrank.functions.text import is_numeric, parse_price, split_list
from slotrank.functions.times import seconds_between
from slotrank.operators.joins import attach, attach_by_item
from slotrank.operators.log import get_history
from slotrank.schema import ITEM_ACTIONS, SESSION_KEY

# One-hot column for each action type that can start a search.
FIRST_ACTION_FLAGS = {
    "at_fa_coi": "clickout item",
    "at_fa_coso": "change of sort order",
    "at_fa_fis": "filter selection",
    "at_fa_iidea": "interaction item deals",
    "at_fa_iii": "interaction item image",
    "at_fa_iiinfo": "interaction item info",
    "at_fa_iirat": "interaction item rating",
    "at_fa_sfd": "search for destination",
    "at_fa_sfi": "search for item",
    "at_fa_sfp": "search for poi",
}

# Output column names mapped to their item action prefixes.
INTERACTION_FLAGS = {
    "clickouted": "co",
    "iired": "iir",
    "iifed": "iif",
    "iiied": "iii",
    "iided": "iid",
    "sfied": "sfi",
}
INTERACTION_SHARES = {
    "clickout_share": "co",
    "deals_share": "iid",
    "image_share": "iii",
    "info_share": "iif",
    "rating_share": "iir",
    "search_share": "sfi",
}

ACTION_COUNTS = tuple(f"{prefix}_cnt" for prefix in ITEM_ACTIONS)

NO_PRICE = -1.0

# Defaults for sessions with no clicks, and for slots whose item had no interactions in the session.
CLICK_STATS_DEFAULTS = {
    "co_pos_min": 1,
    "co_pos_max": 1,
    "co_pos_mean": 1.0,
    "couted_price_mean": NO_PRICE,
}
INTERACTION_DEFAULTS = {**dict.fromkeys(INTERACTION_FLAGS, 0), "precnt_ratio": 0.0}


def compute_activity_stats(log: DataFrame) -> DataFrame:
    """Compute each session's length, mean positive time gap, item action counts by type and distinct item ratio."""
    gap = seconds_between("previous_timestamp", "timestamp")
    is_history = col("is_y") == 0
    item = when(is_history & is_item_action(), col("reference"))
    return log.groupBy(*SESSION_KEY).agg(
        count("*").alias("it_count"),
        to_indicator(count("*") == 1).alias("is_zeroit"),
        avg(when(gap > 0, gap)).alias("step_elapsed_mean"),
        *[
            count_if(is_history & is_action(action)).alias(f"{prefix}_cnt")
            for prefix, action in ITEM_ACTIONS.items()
        ],
        try_divide(count_distinct(item), count(item)).alias("uniqueref_ratio"),
    )


def first_action(log: DataFrame, city_ids: DataFrame | None = None) -> DataFrame:
    """Return each session's first non-target action type in the last new city it visited, with one-hot flags.

    If ``city_ids`` is given, use the city with the lexicographically largest id instead.
    """
    earliest_action = F.min(
        when(col("is_y") == 0, struct(action_order_key(), "action_type"))
    )
    per_city = log.groupBy(*SESSION_KEY, "city").agg(earliest_action.alias("opening"))
    sort_key = col("opening")
    if city_ids is not None:
        per_city = attach(per_city, city_ids.select("city", "city_id"), ["city"])
        sort_key = when(sort_key.isNotNull(), col("city_id").cast("string"))
    per_session = per_city.groupBy(*SESSION_KEY).agg(
        max_by("opening.action_type", sort_key).alias("first_action")
    )
    return per_session.withColumns(one_hot("first_action", FIRST_ACTION_FLAGS))


def compute_click_stats(clicks: DataFrame) -> DataFrame:
    """Compute each session's min, max and mean click position and its mean clicked price.

    A click on an item that is missing from its impression list counts as position 1 and price 0.
    """
    with_position = clicks.withColumn(
        "place", array_position(split_list("impressions"), col("item_id")).cast("int")
    )
    is_listed = col("place") > 0
    position = when(is_listed, col("place")).otherwise(1)
    price = when(
        is_listed, parse_price(get(split_list("prices"), col("place") - 1))
    ).otherwise(0)
    return with_position.groupBy(*SESSION_KEY).agg(
        F.min(position).alias("co_pos_min"),
        F.max(position).alias("co_pos_max"),
        avg(position).alias("co_pos_mean"),
        avg(price).alias("couted_price_mean"),
    )


def with_session_table(targets: DataFrame, session_features: DataFrame) -> DataFrame:
    """Join per-session features to targets. Sessions with no clicks default to position 1 and ``NO_PRICE``."""
    return attach(targets, session_features, SESSION_KEY, CLICK_STATS_DEFAULTS)


def with_habit_differences(slots: DataFrame) -> DataFrame:
    """Compare each slot's position and price with its session's click statistics.

    ``slots`` must already include the columns from ``compute_click_stats``.
    """
    pos = col("pos")
    mean_clicked_price = col("couted_price_mean")
    price_ratio = when(mean_clicked_price == NO_PRICE, 0.0).otherwise(
        try_divide("price", mean_clicked_price)
    )
    return slots.withColumns(
        {
            "co_pos_min_diff": pos - col("co_pos_min"),
            "co_pos_mean_diff": pos - col("co_pos_mean"),
            "clickouted_pos_max_diff": col("co_pos_max") - pos,
            "clickouted_price_diff": when(col("price").isNotNull(), price_ratio),
        }
    )


def count_interactions(log: DataFrame) -> DataFrame:
    """Count non-target actions per session and reference (``item_id``).

    ``n_<prefix>`` counts each item action type and ``n_actions`` counts all six. ``n_mentions`` counts
    non-clickout actions with a numeric reference.
    """
    is_mention = ~is_clickout() & is_numeric("reference")
    interactions = get_history(log).filter(
        has_reference() & (is_item_action() | is_mention)
    )
    return interactions.groupBy(*SESSION_KEY, col("reference").alias("item_id")).agg(
        *[
            count_if(is_action(action)).alias(f"n_{prefix}")
            for prefix, action in ITEM_ACTIONS.items()
        ],
        count_if(is_item_action()).alias("n_actions"),
        count_if(is_mention).alias("n_mentions"),
    )


def attention(
    interaction_counts: DataFrame, share_names: Mapping[str, str] = INTERACTION_SHARES
) -> DataFrame:
    """Normalise the output of ``count_interactions`` by session totals.

    Returns the interaction flags, ``precnt_ratio`` (the item's share of the session's mentions), ``cnt`` (the
    session's item action count), and the item's count of each action type as a share of ``cnt``. The shares are
    null for references with no item actions.
    """
    totals = interaction_counts.groupBy(*SESSION_KEY).agg(
        F.sum("n_actions").alias("cnt"), F.sum("n_mentions").alias("mentions")
    )
    session_total = when(col("n_actions") > 0, col("cnt"))
    return attach(interaction_counts, totals, SESSION_KEY).select(
        *SESSION_KEY,
        "item_id",
        session_total.alias("cnt"),
        *[
            (col(f"n_{prefix}") / session_total).alias(name)
            for name, prefix in share_names.items()
        ],
        *[
            to_indicator(col(f"n_{prefix}") > 0).alias(name)
            for name, prefix in INTERACTION_FLAGS.items()
        ],
        safe_divide("n_mentions", "mentions").alias("precnt_ratio"),
    )


def with_attention(slots: DataFrame, interaction_features: DataFrame) -> DataFrame:
    """Join ``attention`` features to slots. Items with no interactions get zero flags and null shares."""
    return attach_by_item(
        slots, interaction_features, SESSION_KEY, INTERACTION_DEFAULTS
    )


def with_clicked_in_session(slots: DataFrame, clicks: DataFrame) -> DataFrame:
    """Add only the ``clickouted`` flag, which can be computed from clicks alone."""
    return with_attention(
        slots,
        clicks.select(*SESSION_KEY, "item_id")
        .distinct()
        .withColumn("clickouted", lit(1)),
    )
