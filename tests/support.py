"""Test helpers for comparing results and running SQL against a folder of input tables."""

import math
import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path
from unittest import mock

import duckdb
from pyspark.sql import DataFrame, SparkSession

from slotrank.queries.definitions import load_sql_definition
from slotrank.sources import files
from tests.made_up import TABLE_SCHEMAS


@contextmanager
def spark_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def crash_before_commit(table_path: str) -> AbstractContextManager:
    """Simulate a crash after a job writes rows to a matching table but before it commits them."""
    publish_text = files.publish_text

    def publish_or_crash(spark: SparkSession, path: str, text: str) -> None:
        if table_path in path:
            raise SimulatedCrash(path)
        publish_text(spark, path, text)

    return mock.patch.object(files, "publish_text", publish_or_crash)


def run_sql(
    folder: str, statement: str, tables: Iterable[str] = TABLE_SCHEMAS
) -> list[dict]:
    with duckdb.connect() as connection:
        for table in tables:
            connection.read_parquet(str(Path(folder, f"{table}.parquet"))).create_view(
                table
            )
        result = connection.execute(statement)
        column_names = [column[0] for column in result.description]
        return [dict(zip(column_names, row)) for row in result.fetchall()]


def run_reference_sql(folder: str, job: str) -> list[dict]:
    return run_sql(folder, load_sql_definition(job))


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect rows as dictionaries, converting timestamps to naive UTC."""
    rows = df.toArrow().to_pylist()
    for name in (name for name, dtype in df.dtypes if dtype == "timestamp"):
        for row in rows:
            row[name] = row[name].replace(tzinfo=None)
    return rows


def collect_column(df: DataFrame, column: str, order: str = "position") -> list:
    return [row[column] for row in sorted(collect_rows(df), key=lambda row: row[order])]


def _row_sort_key(row: dict) -> str:
    return repr(
        [
            (name, None if isinstance(value, float) else value)
            for name, value in sorted(row.items())
        ]
    )


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected


def assert_same_rows(
    actual: DataFrame | list[dict], expected: list[dict], tolerance: float = 1e-10
) -> None:
    """Assert that the rows match, ignoring order and comparing floats within the tolerance."""
    actual_rows = collect_rows(actual) if isinstance(actual, DataFrame) else actual
    assert len(actual_rows) == len(
        expected
    ), f"{len(actual_rows)} rows, expected {len(expected)}"
    for row, expected_row in zip(
        sorted(actual_rows, key=_row_sort_key), sorted(expected, key=_row_sort_key)
    ):
        assert (
            row.keys() == expected_row.keys()
        ), f"columns {list(row)}, expected {list(expected_row)}"
        mismatches = {
            name: (row[name], expected_row[name])
            for name in expected_row
            if not _values_match(row[name], expected_row[name], tolerance)
        }
        assert not mismatches, f"(found, expected) {mismatches} in {expected_row}"


def final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("\n+- == Initial Plan ==")[0]
    )


def collect_row_counts(
    spark: SparkSession,
    job: Callable[[], object],
    metric: str = "number of output rows",
) -> list[int]:
    """Run the job and return the given row-count metric for each operator across all its SQL executions."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    counts = []

    def list_finished_executions() -> list:
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        return list(
            spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(
                status_store.executionsList()
            )
        )

    prior_execution_ids = {
        execution.executionId() for execution in list_finished_executions()
    }
    job()
    for execution in list_finished_executions():
        if execution.executionId() not in prior_execution_ids:
            accumulator_ids = set(
                re.findall(rf"\({metric},(\d+),", execution.metrics().toString())
            )
            metric_values = re.findall(
                r"(\d+) -> ([\d,]*\d)",
                status_store.executionMetrics(execution.executionId()).toString(),
            )
            counts += [
                int(value.replace(",", ""))
                for accumulator_id, value in metric_values
                if accumulator_id in accumulator_ids
            ]
    return counts


def count_shuffled_rows(spark: SparkSession, job: Callable[[], object]) -> int:
    return sum(collect_row_counts(spark, job, "shuffle records written"))
