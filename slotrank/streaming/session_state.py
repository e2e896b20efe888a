"""Running aggregates per session."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    isnull,
    lit,
    sort_array,
    struct,
    when,
)

from slotrank.functions.actions import (
    has_reference,
    is_clickout,
    is_item_action,
    action_order_key,
)
from slotrank.operators.log import deduplicate_actions
from slotrank.schema import ACTION_KEY, ACTION_ORDER, SESSION_KEY
from slotrank.streaming.runtime import UpsertJob

_TIMESTAMPED_VALUE_TYPE = "struct<timestamp long, step int, value string>"


class SessionState(UpsertJob):
    """Maintain each session's action count, time range, last action, last item and clicked items.

    Everything is one aggregation in Spark's state store, so a batch reads no stored table. Values carry their
    timestamp and step and are merged with sum, min and max, so results are independent of arrival order and long
    sessions are combined map-side. Each session has one row with a null ``item_id`` and one row per clicked item.
    These are only combined in ``read``, so a batch writes item rows just for the items clicked in that batch.
    """

    key = (*SESSION_KEY, "item_id")
    bucket_by = "session_id"
    columns = (
        "is_train int, session_id string, item_id string, it_count long, first struct<timestamp long, step int>, "
        f"last_action {_TIMESTAMPED_VALUE_TYPE}, last_item {_TIMESTAMPED_VALUE_TYPE}"
    )

    def prepare(self, actions: DataFrame) -> DataFrame:
        null_id = lit(None).cast("string")
        reference = col("reference")
        item_ids = when(
            is_clickout() & has_reference(), array(null_id, reference)
        ).otherwise(array(null_id))
        timestamped_item = struct(*ACTION_ORDER, reference.alias("value"))
        return (
            deduplicate_actions(actions.select(*ACTION_KEY, "action_type", "reference"))
            .withColumn("item_id", explode(item_ids))
            .groupBy(*self.key)
            .agg(
                count("*").alias("it_count"),
                F.min(action_order_key()).alias("first"),
                F.max(struct(*ACTION_ORDER, col("action_type").alias("value"))).alias(
                    "last_action"
                ),
                F.max(when(is_item_action() & has_reference(), timestamped_item)).alias(
                    "last_item"
                ),
            )
        )

    def read(self) -> DataFrame:
        stored = super().read()
        is_session_row = isnull("item_id")
        sorted_clicks = sort_array(collect_list(struct("first", "item_id"))).alias(
            "clicked"
        )
        clicked_items = (
            stored.filter(~is_session_row).groupBy(*SESSION_KEY).agg(sorted_clicks)
        )
        sessions = stored.filter(is_session_row).join(
            clicked_items, list(SESSION_KEY), "left"
        )
        return sessions.select(
            *SESSION_KEY,
            "it_count",
            col("first.timestamp").alias("first_timestamp"),
            col("last_action.timestamp").alias("last_timestamp"),
            col("last_action.value").alias("last_action"),
            col("last_item.value").alias("last_item"),
            coalesce("clicked.item_id", array()).alias("clicked_items"),
        )
