"""Ingest the action stream into a date-partitioned table."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from slotrank.functions.times import utc_date
from slotrank.operators.log import deduplicate_actions
from slotrank.schema import ACTION_COLUMNS
from slotrank.sources.staging import read_table
from slotrank.streaming.runtime import start


def _deduplicate_with_event_date(actions: DataFrame) -> DataFrame:
    return deduplicate_actions(actions).select(
        *ACTION_COLUMNS, utc_date("timestamp").alias("event_date")
    )


def start_ingestion(
    actions: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Append deduplicated actions to ``<folder>/actions``, partitioned by UTC ``event_date``."""
    writer = (
        _deduplicate_with_event_date(actions)
        .writeStream.format("parquet")
        .partitionBy("event_date")
    )
    return start(
        actions.sparkSession,
        writer.option("path", f"{folder}/actions"),
        folder,
        interval,
    )


def ingest_available(actions: DataFrame, folder: str) -> DataFrame:
    """Ingest all available data, stop the query, and return the table."""
    start_ingestion(actions, folder).awaitTermination()
    return read_table(
        actions.sparkSession,
        f"{folder}/actions",
        _deduplicate_with_event_date(actions).schema,
    )
