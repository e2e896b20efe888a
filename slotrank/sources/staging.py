"""Intermediate tables in the cluster's shared folder.

A staged table truncates lineage and survives executor loss. Storing it as Parquet also enables column
pruning and gives the optimiser an accurate size for choosing join strategies.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from slotrank.functions.columns import quoted
from slotrank.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Takes a DataFrame and a label, and returns the materialised DataFrame.
StageFunction = Callable[[DataFrame, str], DataFrame]

# Folders allocated by ``new_folder`` in the innermost ``scratch`` block.
_scratch_folders: ContextVar[list[str]] = ContextVar("scratch_folders")


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    configured_folder = spark.conf.get(SHARED_FOLDER_SETTING, None)
    if sc.getCheckpointDir() is None:
        if not configured_folder and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(configured_folder or tempfile.mkdtemp(prefix="slotrank-"))
    return configured_folder or sc.getCheckpointDir()


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder. It is deleted when the enclosing ``scratch`` block, if any, exits."""
    folder = f"{shared_folder(spark)}/slotrank/{label}-{uuid.uuid4().hex}"
    _scratch_folders.get([]).append(folder)
    return folder


def read_table(
    spark: SparkSession, path: str, expected_schema: StructType
) -> DataFrame:
    """Read a Parquet table with its columns in schema order, even if it is partitioned or empty."""
    df = spark.read.schema(expected_schema).parquet(path)
    return (
        df
        if df.columns == expected_schema.names
        else df.selectExpr(*map(quoted, expected_schema.names))
    )


def stage(
    rows: DataFrame,
    label: str,
    partition_by: Sequence[str] = (),
    reader: SparkSession | None = None,
) -> DataFrame:
    """Materialise ``rows`` as Parquet, to reuse the result or truncate a long lineage.

    ``reader`` is the session used to read it back, and defaults to the session of ``rows``.
    """
    spark = reader or rows.sparkSession
    folder = new_folder(spark, label)
    rows.write.partitionBy(*partition_by).parquet(folder)
    return read_table(spark, folder, rows.schema)


@contextmanager
def scratch(spark: SparkSession) -> Iterator[StageFunction]:
    """Delete the folders created inside the block on exit. DataFrames that read them become unusable.

    Yields a function of ``(rows, label)`` that stages rows in the enclosing scope, so they outlive the block.
    """
    created_folders: list[str] = []
    outer_context = copy_context()
    token = _scratch_folders.set(created_folders)
    try:
        yield lambda rows, label: outer_context.copy().run(stage, rows, label)
    finally:
        _scratch_folders.reset(token)
        for folder in created_folders:
            files.remove_own_folder(spark, folder)
