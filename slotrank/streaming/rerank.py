"""Rerank the impressions of test targets as they arrive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    json_tuple,
    struct,
    to_json,
    when,
)

from slotrank.functions.actions import (
    has_impressions,
    is_hidden_clickout,
    is_item_action,
)
from slotrank.functions.text import split_list
from slotrank.operators.splits import is_test
from slotrank.schema import ACTION_ORDER
from slotrank.streaming.predecessors import SPANS, STATE_ROWS, find_last_references
from slotrank.streaming.runtime import UpsertJob


class LastItemReranker(UpsertJob):
    """Rerank each test target's impressions so that the item from the most recent interaction comes first.

    A late action can change a target's predecessor, and a late target can fall between any two actions. Item actions
    are therefore kept in Spark's state store, bucketed by time ``spans``. A batch reads no stored table, and writes
    only the targets that are new or have a new predecessor. See ``find_last_references`` for ``state_rows``.
    """

    key = ("session_id", *ACTION_ORDER)
    bucket_by = "session_id"
    columns = (
        "session_id string, timestamp long, step int, user_id string, "
        "last_reference string, item_recommendations string"
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        drop_own_superseded: bool = False,
        spans: Sequence[int] = SPANS,
        state_rows: int = STATE_ROWS,
    ):
        super().__init__(spark, folder, drop_own_superseded)
        self.spans = spans
        self.state_rows = state_rows

    def prepare(self, actions: DataFrame) -> DataFrame:
        request = when(is_hidden_clickout(), to_json(struct("user_id", "impressions")))
        item_actions = actions.filter(is_test() & is_item_action()).withColumn(
            "request", request
        )
        request_fields = json_tuple("request", "user_id", "impressions").alias(
            "user_id", "impressions"
        )
        targets = find_last_references(
            item_actions, self.spans, self.state_rows
        ).select(*self.key, "last_reference", request_fields)
        items = split_list("impressions")
        last_item = col("last_reference")
        promoted = F.filter(items, lambda x: x == last_item)
        remaining = F.filter(items, lambda x: ~x.eqNullSafe(last_item))
        recommendations = when(
            has_impressions(), array_join(concat(promoted, remaining), " ")
        )
        return targets.select(
            *self.key,
            "user_id",
            last_item,
            recommendations.alias("item_recommendations")
        )
