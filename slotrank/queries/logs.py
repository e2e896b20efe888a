"""Jobs that load, sample and validate the full action log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from slotrank.operators import cities, quality
from slotrank.operators.log import build_log, get_hidden_targets, with_readable_keys
from slotrank.operators.sampling import DEFAULT_SEED, sample_actions
from slotrank.plans.bucketed_log import BucketedLog
from slotrank.schema import ACTION_COLUMNS, ACTION_KEY
from slotrank.sources.inputs import Inputs
from slotrank.sources.staging import new_folder


def load_action_log(spark: SparkSession, folder: str) -> DataFrame:
    """Union and deduplicate the train and test logs, adding a per-session sequence number and a target flag."""
    log = with_readable_keys(build_log(Inputs(spark, folder).actions()))
    return log.select(
        *ACTION_COLUMNS,
        col("seq").cast("int"),
        "is_y",
        "tagged_session_id",
        "timestamp_dt"
    )


def bucket_action_log(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the log to ``output`` bucketed by session, then read it back with lag and lead columns."""
    log = BucketedLog.write(
        Inputs(spark, folder).actions(), output or new_folder(spark, "bucketed-log")
    ).ordered()
    lag_lead_cols = "previous_action", "last_reference", "next_timestamp"
    return log.select(
        *ACTION_KEY,
        "action_type",
        "reference",
        col("seq").cast("int"),
        "is_y",
        *lag_lead_cols
    )


def sample_action_rows(
    spark: SparkSession, folder: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return a deterministic 10% sample of the actions, for quick experiments."""
    return sample_actions(
        Inputs(spark, folder).actions(), seed=seed, unit="row"
    ).select(*ACTION_COLUMNS)


def sample_whole_sessions(
    spark: SparkSession, folder: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return a deterministic 10% sample of complete sessions, so that session features remain valid."""
    return sample_actions(
        Inputs(spark, folder).actions(), seed=seed, unit="session"
    ).select(*ACTION_COLUMNS)


def city_first_seen_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return each city with its country and an ID assigned in order of first appearance."""
    return cities.first_seen_ids(Inputs(spark, folder).actions())


def city_sub_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each action's step number within its session and city, and the start time of that sub-session."""
    log = build_log(Inputs(spark, folder).actions())
    return log.select(*ACTION_KEY, "city", col("sub_step").cast("int"), "sub_start")


def action_log_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows, lists and sessions in each log that violate the features' data quality assumptions."""
    return quality.build_log_quality_report(Inputs(spark, folder).actions())


def template_coverage_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether template rows and test targets match one-to-one. Run this before an export."""
    inputs = Inputs(spark, folder)
    return quality.check_template_coverage(
        inputs.template(), get_hidden_targets(inputs.test_actions())
    )
