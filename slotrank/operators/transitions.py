"""Item-to-item transition features, based on the interaction immediately before each click."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from slotrank.functions.actions import is_item_action
from slotrank.operators.joins import SHARD, attach, attach_by_item


def build_transition_table(clicks: DataFrame) -> DataFrame:
    """Compute transition statistics for each pair of clicked item and the item in the immediately preceding action.

    ``clicks`` must come from ``build_log`` output. ``likelihood`` is the pair's share of the transitions to the clicked
    item. ``prior`` is the number of those transitions divided by the number of items with incoming transitions, and
    ``posterior`` is the product of the two.
    """
    transitions = clicks.filter(
        is_item_action("previous_action") & col("previous_reference").isNotNull()
    )
    pair_counts = transitions.groupBy(
        "item_id", col("previous_reference").alias("prev_item_id")
    ).agg(count("*").alias("n"))
    item_totals = pair_counts.groupBy("item_id").agg(F.sum("n").alias("arrivals"))
    n_items = item_totals.agg(count("arrivals")).scalar()
    stats = attach(pair_counts, item_totals, ["item_id"])
    stats = stats.withColumns(
        {"likelihood": col("n") / col("arrivals"), "prior": col("arrivals") / n_items}
    )
    return stats.withColumn("posterior", col("likelihood") * col("prior")).drop(
        "arrivals"
    )


def with_transition_score(slots: DataFrame, transitions: DataFrame) -> DataFrame:
    """Add ``bayes_li``: the likelihood of the target's ``last_reference`` given a click on the slot's item."""
    shard_cols = [SHARD] if SHARD in transitions.columns else []
    scores = transitions.select(
        *shard_cols,
        "item_id",
        col("prev_item_id").alias("last_reference"),
        col("likelihood").alias("bayes_li")
    )
    return attach_by_item(slots, scores, ["last_reference"], {"bayes_li": 0.0})
