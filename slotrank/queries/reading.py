"""Shared helpers for reading and staging job inputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from slotrank.functions.actions import is_item_action
from slotrank.operators.candidates import expand
from slotrank.operators.log import build_log, mark_clickouts, mark_targets, targets
from slotrank.operators.shards import ListShards
from slotrank.schema import ACTION_KEY
from slotrank.sources.inputs import Inputs
from slotrank.sources.staging import stage


def read_log(spark: SparkSession, folder: str) -> DataFrame:
    return build_log(Inputs(spark, folder).actions())


def read_marked(spark: SparkSession, folder: str) -> DataFrame:
    return mark_targets(Inputs(spark, folder).actions())


def read_item_actions(spark: SparkSession, folder: str) -> DataFrame:
    return mark_targets(Inputs(spark, folder).actions().filter(is_item_action()))


def read_clickouts(spark: SparkSession, folder: str) -> DataFrame:
    return mark_clickouts(Inputs(spark, folder).actions())


def stage_log(marked_actions: DataFrame, *context_cols: str) -> DataFrame:
    """Stage marked actions with ``context_cols`` for repeated reads. Only targets keep their impressions and prices."""
    list_cols = [
        when(col("is_y") == 1, col(name)).alias(name)
        for name in ("impressions", "prices")
    ]
    projected_df = marked_actions.select(
        *ACTION_KEY, "is_y", "action_type", "reference", *context_cols, *list_cols
    )
    return stage(projected_df, "marked", partition_by=["is_y"])


def stage_clickouts(spark: SparkSession, folder: str, *context_cols: str) -> DataFrame:
    return stage_log(read_clickouts(spark, folder), *context_cols)


def expand_target_slots(log: DataFrame) -> DataFrame:
    return expand(targets(log))


def build_target_shards(log: DataFrame) -> ListShards:
    """Stage and shard the target lists, for jobs that join features to slots and compare them within each list."""
    lists = targets(log).select(
        *ACTION_KEY, "city", "reference", "impressions", "prices"
    )
    return ListShards.of(stage(lists, "target-lists"))
