"""Exact quantiles of displayed prices per group, computed from the count of each distinct price.

Prices are low-cardinality integers, so counting them reduces the data map-side, as a sketch would, and distributes
even the largest group across all tasks. Cumulative counts are then computed in two levels: within bands of adjacent
prices and across bands. For any 32-bit prices, neither window has more than 2^16 rows per partition.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright, when

from slotrank.operators.joins import attach

PRICE_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}

_BAND_BITS = 16


def _cumulative_price_counts(slots: DataFrame, group_col: str) -> DataFrame:
    """Return the cumulative count (``at_or_below``) and group total (``n_prices``) per group and distinct price."""
    counts = slots.filter(col("price").isNotNull()).groupBy(group_col, "price").count()
    counts = counts.withColumn("band", shiftright("price", _BAND_BITS))
    total = F.sum("count")
    group_window = Window.partitionBy(group_col)
    bands = counts.groupBy(group_col, "band").agg(total.alias("count"))
    bands = bands.select(
        group_col,
        "band",
        total.over(group_window).alias("n_prices"),
        (total.over(group_window.orderBy("band")) - col("count")).alias("below_band"),
    )
    band_cumsum = total.over(Window.partitionBy(group_col, "band").orderBy("price"))
    return attach(counts, bands, [group_col, "band"]).withColumn(
        "at_or_below", col("below_band") + band_cumsum
    )


def compute_price_quantiles(slots: DataFrame, group_col: str = "city") -> DataFrame:
    """Compute the price count, min, max and ``PRICE_QUANTILES`` for each group with at least one price.

    Quantile q is the lowest price such that at least a fraction q of the group's prices are at or below it.
    """
    price = col("price")
    cdf = col("at_or_below") / col("n_prices")
    return (
        _cumulative_price_counts(slots, group_col)
        .groupBy(group_col)
        .agg(
            F.max("n_prices").alias("n_prices"),
            F.min(price).alias("min_price"),
            F.max(price).alias("max_price"),
            *[
                F.min(when(cdf >= q, price)).alias(name)
                for name, q in PRICE_QUANTILES.items()
            ],
        )
    )
