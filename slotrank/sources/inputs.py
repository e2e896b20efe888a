"""Read a run's four inputs with explicit schemas from Parquet tables or CSV files with headers."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StringType, StructField, StructType

from slotrank import schema
from slotrank.sources import files

# Quotes inside a quoted field are escaped by doubling, and whitespace is preserved.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Maps each input's table name to its CSV file name.
CSV_NAMES = {
    "train_actions": "train.csv",
    "test_actions": "test.csv",
    "item_metadata": "item_metadata.csv",
    "submission_template": "template.csv",
}


def read_csv(spark: SparkSession, path: str, expected_schema: StructType) -> DataFrame:
    """Read the schema's columns from a CSV file, matching them by header name. A malformed value fails the job."""
    header = spark.read.options(**CSV_OPTIONS).csv(path).columns
    missing_cols = [name for name in expected_schema.names if name not in header]
    if missing_cols:
        raise ValueError(f"{path} lacks the columns {missing_cols}")
    fields = [
        (
            expected_schema[name]
            if name in expected_schema.names
            else StructField(name, StringType())
        )
        for name in header
    ]
    reader = spark.read.options(
        **CSV_OPTIONS, mode="FAILFAST", enforceSchema=False
    ).schema(StructType(fields))
    return reader.csv(path).select(*expected_schema.names)


def union_logs(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Union the train and test logs, adding an ``is_train`` flag."""
    return train_df.withColumn("is_train", lit(1)).unionByName(
        test_df.withColumn("is_train", lit(0))
    )


@dataclass(frozen=True)
class Inputs:
    """Reads each input in a folder from ``<table>.parquet``, falling back to the file named in ``CSV_NAMES``."""

    spark: SparkSession
    folder: str

    def actions(self) -> DataFrame:
        """Return all rows of the train and test logs, including duplicates."""
        return union_logs(
            self._read("train_actions", schema.ACTIONS_SCHEMA),
            self._read("test_actions", schema.ACTIONS_SCHEMA),
        )

    def train_actions(self) -> DataFrame:
        return self._read("train_actions", schema.ACTIONS_SCHEMA).withColumn(
            "is_train", lit(1)
        )

    def test_actions(self) -> DataFrame:
        return self._read("test_actions", schema.ACTIONS_SCHEMA).withColumn(
            "is_train", lit(0)
        )

    def items(self) -> DataFrame:
        return self._read("item_metadata", schema.ITEMS_SCHEMA)

    def template(self) -> DataFrame:
        return self._read("submission_template", schema.TEMPLATE_SCHEMA)

    def _read(self, name: str, expected_schema: StructType) -> DataFrame:
        parquet_path = f"{self.folder}/{name}.parquet"
        if files.exists(self.spark, parquet_path):
            return self.spark.read.schema(expected_schema).parquet(parquet_path)
        return read_csv(self.spark, f"{self.folder}/{CSV_NAMES[name]}", expected_schema)
