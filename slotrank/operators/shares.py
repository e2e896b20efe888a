"""Item click shares within a context: a city, platform, time period or quality segment."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    lit,
    map_from_entries,
    struct,
    try_element_at,
)

from slotrank.functions.actions import is_clickout
from slotrank.functions.times import time_bin
from slotrank.operators.catalogue import UNKNOWN_SEGMENT
from slotrank.operators.joins import SHARD, attach, attach_by_item


def _counts_to_shares(
    counts: DataFrame, context: Sequence[str], share_col: str
) -> DataFrame:
    # Join the totals instead of using a window, because one context can span most of the catalogue.
    totals = counts.groupBy(*context).agg(F.sum("count").alias("total"))
    return attach(counts, totals, context).select(
        *context, "item_id", (col("count") / col("total")).alias(share_col)
    )


def compute_click_shares(
    clicks: DataFrame, context: Sequence[str], share_col: str
) -> DataFrame:
    """Compute each clicked item's share of the clicks in each context, as column ``share_col``."""
    return _counts_to_shares(
        clicks.groupBy(*context, "item_id").count(), context, share_col
    )


def with_click_share(slots: DataFrame, shares: DataFrame) -> DataFrame:
    """Join ``compute_click_shares`` output to slots on the displayed item and target's context, defaulting to 0."""
    *context, _, share_col = shares.drop(SHARD).columns
    return attach_by_item(slots, shares, context, {share_col: 0.0})


def collect_shares_by_item(shares: DataFrame) -> DataFrame:
    """Collect ``compute_click_shares`` output into one context-to-share map per item.

    Intended for contexts whose cardinality stays low regardless of log size.
    """
    context, _, share_col = shares.columns
    entries = collect_list(struct(struct(context), share_col))
    return shares.groupBy("item_id").agg(map_from_entries(entries).alias(share_col))


def lookup_share(share_col: str, context: str) -> Column:
    """Look up a slot's click share in the joined ``collect_shares_by_item`` map, defaulting to 0."""
    return coalesce(try_element_at(share_col, struct(context)), lit(0.0))


def with_period(log: DataFrame, actions: DataFrame, hours: int = 24) -> DataFrame:
    """Add ``tsh<hours>``: the 1-based period of each row, counted from the earliest clickout in ``actions``."""
    origin = actions.filter(is_clickout()).agg(F.min("timestamp")).scalar()
    return log.withColumn(f"tsh{hours}", time_bin("timestamp", origin, hours))


def compute_segment_click_shares(clicks: DataFrame, levels: DataFrame) -> DataFrame:
    """Compute ``ctrbyprops``: each clicked item's share of clicks on items with the same star and rating levels."""
    segment_cols = list(UNKNOWN_SEGMENT)
    counts = attach(
        clicks.groupBy("item_id").count(),
        levels.select("item_id", *segment_cols),
        ["item_id"],
        UNKNOWN_SEGMENT,
    )
    return _counts_to_shares(counts, segment_cols, "ctrbyprops").drop(*segment_cols)
