"""Action stream source and shared runtime for streaming jobs.

Actions may be arbitrarily late or duplicated, so no job sets a watermark. Upserts are versioned by micro-batch ID,
which makes replaying a batch after a restart idempotent.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from slotrank import schema
from slotrank.session import session_defaults
from slotrank.sources.staging import scratch, stage
from slotrank.sources.tables import StoredTable

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Tracking row counts for progress reports adds a lookup before every write, which slows down as state grows.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_action_stream(
    spark: SparkSession,
    path: str,
    is_train: int,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Stream an action log from the Parquet files in a directory or matching a glob pattern."""
    reader = spark.readStream.schema(schema.ACTIONS_SCHEMA)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    # By default Spark ignores files that are a week older than the newest one it has seen.
    return (
        reader.option("maxFileAge", "36500d")
        .parquet(path)
        .withColumn("is_train", lit(is_train))
    )


def start(
    spark: SparkSession, writer: DataStreamWriter, folder: str, interval: str | None
) -> StreamingQuery:
    """Start or resume a query that triggers every ``interval``, or uses ``availableNow`` if none is given.

    State grows with the log, so it is kept on disk in RocksDB unless the session configures a state store provider.
    """
    trigger_writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    checkpointed_writer = trigger_writer.option(
        "checkpointLocation", f"{folder}/checkpoint"
    )
    # A query copies the session config at startup, so the original config can be restored afterwards.
    with session_defaults(spark, _STATE_SETTINGS):
        return checkpointed_writer.start()


class UpsertJob(ABC):
    """A streaming job that upserts into a keyed table. It owns ``folder`` for its checkpoint, state and result.

    With ``drop_own_superseded``, a running job deletes the table versions it wrote once they are no longer needed.
    """

    key: tuple[str, ...]
    bucket_by: str
    columns: str

    def __init__(
        self, spark: SparkSession, folder: str, drop_own_superseded: bool = False
    ):
        self.spark = spark
        self.folder = folder
        self.table = StoredTable(
            spark,
            f"{folder}/result",
            self.key,
            bucket_by=self.bucket_by,
            drop_own_superseded=drop_own_superseded,
        )

    @abstractmethod
    def prepare(self, actions: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations."""

    def changes(self, batch: DataFrame) -> DataFrame:
        """Return the rows to upsert for one micro-batch of ``prepare`` output."""
        return batch

    def read(self) -> DataFrame:
        """Return the current result table."""
        return self.table.read(empty=self.columns)

    def start(self, actions: DataFrame, interval: str | None = None) -> StreamingQuery:
        writer = (
            self.prepare(actions)
            .writeStream.outputMode("update")
            .foreachBatch(self._commit)
        )
        return start(self.spark, writer, self.folder, interval)

    def catch_up(self, actions: DataFrame) -> DataFrame:
        """Process all available data, stop the query, and return the result."""
        self.start(actions).awaitTermination()
        return self.read()

    def _commit(self, batch: DataFrame, batch_id: int) -> None:
        # Staging runs the stateful operators exactly once, even on replay, and enables adaptive execution for joins.
        with scratch(self.spark):
            staged_batch = stage(batch, "micro-batch", reader=self.spark)
            if not self.table.has_version(batch_id):
                self.table.upsert(self.changes(staged_batch), batch_id)
