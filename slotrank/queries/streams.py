"""Streaming jobs that process all available data in the action tables. Reuse an ``output`` path to resume a job."""

from pyspark.sql import DataFrame, SparkSession

from slotrank.sources.inputs import Inputs
from slotrank.sources.staging import new_folder
from slotrank.streaming.co_clicks import CoClickCounts
from slotrank.streaming.ingest import ingest_available
from slotrank.streaming.item_counters import DailyClickouts, ItemExposure
from slotrank.streaming.rerank import LastItemReranker
from slotrank.streaming.runtime import read_action_stream
from slotrank.streaming.session_state import SessionState


def _read_table_stream(
    spark: SparkSession, folder: str, table: str, is_train: int
) -> DataFrame:
    # A plain path must be a directory; a glob also matches a single-file table.
    return read_action_stream(spark, f"{folder}/{{{table}.parquet}}", is_train)


def _read_combined_log_stream(spark: SparkSession, folder: str) -> DataFrame:
    return _read_table_stream(spark, folder, "train_actions", 1).unionByName(
        _read_table_stream(spark, folder, "test_actions", 0)
    )


def stream_action_ingest(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Ingest each action exactly once into a table partitioned by day."""
    return ingest_available(
        _read_combined_log_stream(spark, folder), output or new_folder(spark, "landing")
    )


def stream_daily_item_clickouts(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Maintain daily clickout counts per item, enriched with the item's star level."""
    job = DailyClickouts(
        spark,
        output or new_folder(spark, "daily-clickouts"),
        Inputs(spark, folder).items(),
    )
    return job.catch_up(_read_combined_log_stream(spark, folder))


def stream_item_exposure(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Maintain each item's exposure score and mean displayed price."""
    return ItemExposure(spark, output or new_folder(spark, "exposure")).catch_up(
        _read_combined_log_stream(spark, folder)
    )


def stream_session_state(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Maintain the state that ranking needs for each active session."""
    return SessionState(spark, output or new_folder(spark, "session-state")).catch_up(
        _read_combined_log_stream(spark, folder)
    )


def stream_co_click_counts(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Update the co-click graph incrementally as actions arrive."""
    return CoClickCounts(spark, output or new_folder(spark, "co-clicks")).catch_up(
        _read_combined_log_stream(spark, folder)
    )


def stream_rerank_targets(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Rank the last-interacted item first in each test target's list, updating the result when late actions arrive."""
    job = LastItemReranker(spark, output or new_folder(spark, "answers"))
    return job.catch_up(_read_table_stream(spark, folder, "test_actions", 0))
