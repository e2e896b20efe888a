"""An action log bucketed by session, for building features repeatedly from the same actions.

Ordering actions within sessions is the only step that shuffles the whole log. Bucketing pays that cost once, at write
time: windows over ordinary sessions then run in the task that reads their bucket. Because each bucket is read by a
single task, oversized sessions are stored separately and sliced as usual.
"""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from slotrank.operators.log import build_log
from slotrank.operators.ordered import OrderedGroups
from slotrank.schema import ACTION_ORDER, SESSION_KEY
from slotrank.sources import files
from slotrank.sources.staging import read_table
from slotrank.sources.submission import require_empty_folder


@contextmanager
def _temporary_external_table(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary table name, which Spark requires for bucketed reads and writes.

    The table is dropped on exit. Because it is external, its data files are kept.
    """
    table_name = f"slotrank_log_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def _qualified_bucket_path(spark: SparkSession, folder: str) -> str:
    """Return the fully qualified bucket path, as the catalog resolves relative paths against the warehouse."""
    fs, path = files.resolve_path(spark, f"{folder}/ordinary")
    return fs.makeQualified(path).toString()


@dataclass(frozen=True)
class BucketedLog:
    """A stored action log, split into bucketed ``ordinary`` sessions and unbucketed ``oversized`` sessions."""

    ordinary: DataFrame
    oversized: DataFrame

    @classmethod
    def write(
        cls, actions: DataFrame, folder: str, n_buckets: int | None = None
    ) -> "BucketedLog":
        """Write actions to a new or empty folder, with one bucket per shuffle partition by default.

        The layout metadata is written last, so a partially written log cannot be opened.
        """
        spark = actions.sparkSession
        require_empty_folder(spark, folder)
        n_buckets = n_buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        slice_number = OrderedGroups.of(actions, SESSION_KEY, ACTION_ORDER).slice_number
        is_oversized = lit(False) if slice_number is None else slice_number > 0
        actions.filter(is_oversized).write.parquet(f"{folder}/oversized")
        writer = (
            actions.filter(~is_oversized)
            .repartition(n_buckets, "session_id")
            .write.format("parquet")
        )
        with _temporary_external_table(spark) as table_name:
            writer.bucketBy(n_buckets, "session_id").saveAsTable(
                table_name, path=_qualified_bucket_path(spark, folder)
            )
        layout = {
            "n_buckets": n_buckets,
            "schema": actions.schema.toNullable().jsonValue(),
        }
        files.publish_text(spark, f"{folder}/layout.json", json.dumps(layout))
        return cls.open(spark, folder)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "BucketedLog":
        """Open a log written by any Spark session. It does not need to be registered in a metastore."""
        layout = json.loads(files.read_text(spark, f"{folder}/layout.json"))
        schema = StructType.fromJson(layout["schema"])
        with _temporary_external_table(spark) as table_name:
            bucket_clause = (
                f"CLUSTERED BY (session_id) INTO {layout['n_buckets']:d} BUCKETS"
            )
            statement = f"CREATE TABLE {table_name} ({schema.toDDL()}) USING parquet {bucket_clause} LOCATION :folder"
            spark.sql(statement, {"folder": _qualified_bucket_path(spark, folder)})
            return cls(
                spark.table(table_name),
                read_table(spark, f"{folder}/oversized", schema),
            )

    def ordered(self) -> DataFrame:
        """Apply ``build_log`` to all actions, shuffling only the oversized sessions."""
        return build_log(self.ordinary, may_be_oversized=False).unionByName(
            build_log(self.oversized)
        )
