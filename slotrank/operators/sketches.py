"""Approximate aggregations over all displayed slots, using fixed-size sketches that merge map-side."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    spark_partition_id,
    xxhash64,
)

from slotrank.schema import SESSION_KEY

# For a frequent-items sketch tracking m items, the count error is at most this factor * (total slots) / m.
_FREQUENT_ITEMS_ERROR = 3.5
_MERGE_FAN_IN = 32


def estimate_item_reach(slots: DataFrame, precision: int = 13) -> DataFrame:
    """Estimate how many distinct users and sessions saw each item. Duplicate actions do not affect the result.

    A HyperLogLog sketch of 2^``precision`` registers has a relative error of about 2^(-``precision`` / 2).
    """
    hashed_keys = {
        "approx_users": xxhash64("user_id"),
        "approx_sessions": xxhash64(*SESSION_KEY),
    }
    estimates = [
        hll_sketch_estimate(hll_sketch_agg(key, precision)).alias(name)
        for name, key in hashed_keys.items()
    ]
    return slots.groupBy(col("impression").alias("item_id")).agg(*estimates)


def find_frequent_items(slots: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return every item shown in at least ``min_share`` of all slots, and none below half that threshold.

    The count error is at most ``min_share`` / 4 of the total slot count. Each task builds one sketch, and the sketches
    are merged by tree aggregation, starting with one node per shuffle partition, so the merge work per task does not
    grow with cluster size.
    """
    tolerance = min_share / 4
    max_tracked = math.ceil(_FREQUENT_ITEMS_ERROR / tolerance)
    tree_width = int(slots.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sketches = slots.groupBy((spark_partition_id() % tree_width).alias("node")).agg(
        count("*").alias("n_slots"),
        expr(f"approx_top_k_accumulate(impression, {max_tracked})").alias("sketch"),
    )
    merge_aggs = F.sum("n_slots").alias("n_slots"), expr(
        f"approx_top_k_combine(sketch, {max_tracked})"
    ).alias("sketch")
    while tree_width > 1:
        tree_width //= _MERGE_FAN_IN
        sketches = sketches.groupBy(
            (col("node") % max(tree_width, 1)).alias("node")
        ).agg(*merge_aggs)
    merged = sketches.withColumn(
        "top", expr(f"approx_top_k_estimate(sketch, {math.ceil(2 / min_share)})")
    )
    items = merged.select("n_slots", inline("top").alias("item_id", "approx_shown"))
    frequent_items = items.filter(
        col("approx_shown") >= (min_share - tolerance) * col("n_slots")
    )
    return frequent_items.select("item_id", "n_slots", "approx_shown")
