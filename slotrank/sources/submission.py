"""Read and write submissions: CSV files with a header and one re-ranked list per template row."""

from pyspark.sql import DataFrame, SparkSession

from slotrank import schema
from slotrank.sources import files
from slotrank.sources.inputs import CSV_OPTIONS


def require_empty_folder(spark: SparkSession, folder: str) -> None:
    """Raise if the folder is not empty, so that a submission never overwrites existing files."""
    if files.list_child_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")


def write_submission(df: DataFrame, folder: str) -> DataFrame:
    """Write one file per partition to a new or empty folder, then read the submission back."""
    require_empty_folder(df.sparkSession, folder)
    df.select(*schema.SUBMISSION_SCHEMA.names).write.mode("append").options(
        **CSV_OPTIONS
    ).csv(folder)
    return read_submission(df.sparkSession, folder)


def read_submission(spark: SparkSession, folder: str) -> DataFrame:
    df = (
        spark.read.options(**CSV_OPTIONS, multiLine=True, lineSep="\n")
        .schema(schema.SUBMISSION_SCHEMA)
        .csv(folder)
    )
    # The CSV reader parses empty strings as null, but the ids are non-nullable.
    return df.fillna("", ["user_id", "session_id"])
