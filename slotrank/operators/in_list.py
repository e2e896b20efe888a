"""Features that compare a slot with the rest of its list, as named columns for ``withColumns``.

Pass all required features in one call, so Spark evaluates windows with the same ordering in one sort and one pass.
``key`` names the columns that identify a list; for sharded slots it is ``shards.SHARDED_LIST_KEY``.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    lead,
    lit,
    stddev_pop,
    stddev_samp,
    try_divide,
    when,
)

from slotrank.functions.columns import to_indicator, zscore
from slotrank.functions.lists import (
    average_rank,
    display_order_window,
    full_list_window,
)
from slotrank.functions.times import seconds_between
from slotrank.schema import LIST_KEY

Columns = dict[str, Column]

SLOTS_ABOVE = 5
SLOTS_BELOW = 2


def ranks(columns: Sequence[str], key: Sequence[str] = LIST_KEY) -> Columns:
    """Return ``<column>_rank``, each value's average rank within its list in descending order."""
    return {f"{column}_rank": average_rank(column, key=key) for column in columns}


def _zscore_columns(prefix: str, column: str, mean: Column, stddev: Column) -> Columns:
    return {
        f"{prefix}_mean": mean,
        f"{prefix}_std": stddev,
        f"{prefix}_norm": zscore(column, mean, stddev),
    }


def zscores(
    column: str, population: bool = False, key: Sequence[str] = LIST_KEY
) -> Columns:
    """Return ``<column>_mean`` and ``_std`` over the list's non-null values, and the z-score ``_norm``."""
    stddev = stddev_pop(column) if population else stddev_samp(column)
    return _zscore_columns(
        column,
        column,
        avg(column).over(full_list_window(key=key)),
        stddev.over(full_list_window(key=key)),
    )


def price_rank_features(key: Sequence[str] = LIST_KEY) -> Columns:
    """Return the price's population ``zscores`` and, where the z-score is defined, its descending rank."""
    scores = zscores("price", population=True, key=key)
    return {
        **scores,
        "price_norm_rank": when(
            scores["price_std"] > 0, average_rank("price", key=key)
        ),
    }


def peer_price_zscores(key: Sequence[str] = LIST_KEY) -> Columns:
    """Standardise prices among list items with the same ``rating`` (``r_price_*``) or ``star`` (``s_price_*``).

    With fewer than two prices the standard deviation defaults to 1, so a single item scores 0.
    """
    columns = {}
    for prefix, group_column in (("r_price", "rating"), ("s_price", "star")):
        peer_window = full_list_window(group_column, key=key)
        stddev = coalesce(stddev_samp("price").over(peer_window), lit(1.0))
        columns |= _zscore_columns(
            prefix, "price", avg("price").over(peer_window), stddev
        )
    return columns


def co_click_score_stats(
    standardise: bool = False, key: Sequence[str] = LIST_KEY
) -> Columns:
    """Return the list's mean and standard deviation of ``sv2v_score``, and ``sv2v_score_norm``.

    By default the normalised value is ``score - (mean / std)``; ``standardise`` makes it a z-score.
    """
    columns = zscores("sv2v_score", key=key)
    shifted = col("sv2v_score") - try_divide(
        columns["sv2v_score_mean"], columns["sv2v_score_std"]
    )
    return columns if standardise else {**columns, "sv2v_score_norm": shifted}


def is_last_item() -> Column:
    """Return 1 for slots that show the last item interacted with before the target."""
    return to_indicator(col("impression") == col("last_reference"))


def last_item(key: Sequence[str] = LIST_KEY) -> Columns:
    """Return flags for the last interacted item and the item two actions back, and the time since the last interaction.

    The elapsed time is set on every slot of a list that shows the last item, because it indicates how far
    the user may have scrolled since; ``etbil_x_pr`` multiplies it by the relative position.
    """
    has_last_item = F.max(is_last_item()).over(full_list_window(key=key)) == 1
    elapsed = when(has_last_item, seconds_between("last_timestamp", "timestamp"))
    return {
        "is_last": is_last_item(),
        "is_last_last": to_indicator(col("impression") == col("last_last_reference")),
        "elapsed_time_between_is_last": elapsed,
        "etbil_x_pr": elapsed * col("pos_rate"),
    }


def neighbour_column_names(
    prefix: str, n_above: int = SLOTS_ABOVE, n_below: int = SLOTS_BELOW
) -> list[str]:
    """Return the ``neighbour_features`` column names: ``_upK`` is K positions below, and ``_uK`` is K above."""
    below_names = [f"{prefix}_up{distance}" for distance in range(n_below, 0, -1)]
    return [
        *below_names,
        *(f"{prefix}_u{distance}" for distance in range(1, n_above + 1)),
        f"{prefix}_sum",
    ]


def neighbour_features(
    prefix: str,
    value: Column,
    n_above: int = SLOTS_ABOVE,
    n_below: int = SLOTS_BELOW,
    key: Sequence[str] = LIST_KEY,
) -> Columns:
    """Return the binary ``value`` at each neighbouring slot (0 beyond the list bounds) and the sum over neighbours."""
    window = display_order_window(key=key)
    flags = [
        lead(value, offset, 0).over(window)
        for offset in range(n_below, -n_above - 1, -1)
        if offset
    ]
    return dict(
        zip(
            neighbour_column_names(prefix, n_above, n_below),
            [*flags, sum(flags, lit(0))],
        )
    )
