"""Jobs that ingest deliveries and keep stored tables up to date. Tables are written under ``output``."""

from pyspark.sql import DataFrame, SparkSession

from slotrank.operators.log import mark_targets
from slotrank.plans import deliveries
from slotrank.plans.daily_statistics import DailyItemStatistics
from slotrank.schema import ACTION_COLUMNS
from slotrank.sources.inputs import Inputs
from slotrank.sources.lines import judge_lines, line_counts, read_lines
from slotrank.sources.staging import new_folder


def _load_delivery(
    spark: SparkSession, folder: str, output: str | None
) -> deliveries.Delivery:
    return deliveries.Delivery(
        read_lines(spark, folder), output or new_folder(spark, "delivery")
    )


def ingest_action_files(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Ingest the raw train and test lines as typed actions."""
    return _load_delivery(spark, folder, output).ingest_actions()


def ingest_item_file(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Ingest the raw catalogue lines as items with tag lists."""
    return _load_delivery(spark, folder, output).ingest_items()


def ingest_template_file(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Ingest the raw template lines as the typed keys that a submission must contain."""
    return _load_delivery(spark, folder, output).ingest_template()


def quarantine_bad_lines(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Quarantine each invalid line of the delivery with its rejection reason."""
    return _load_delivery(spark, folder, output).quarantine()


def delivery_line_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count header, valid and invalid lines per file to validate a delivery before ingestion."""
    return line_counts(judge_lines(read_lines(spark, folder)))


def merge_action_delivery(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Merge the delivered actions into the stored log (created on the first run) and recompute the target flags."""
    output = output or new_folder(spark, "merged-log")
    table = deliveries.open_log(Inputs(spark, folder), f"{output}/log")
    merged_df = deliveries.merge_actions(table, _load_delivery(spark, folder, output))
    return mark_targets(merged_df).select(*ACTION_COLUMNS, "status", "is_y")


def upsert_item_catalogue(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Upsert the delivered items into the stored catalogue (created on the first run) and report the changes."""
    output = output or new_folder(spark, "merged-catalogue")
    table = deliveries.open_catalogue(Inputs(spark, folder), f"{output}/catalogue")
    return deliveries.merge_items(table, _load_delivery(spark, folder, output))


def incremental_item_statistics(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Update the stored item click and exposure statistics in daily increments and return them."""
    statistics = DailyItemStatistics(
        spark, output or new_folder(spark, "item-statistics")
    )
    statistics.apply(Inputs(spark, folder).actions())
    return statistics.read()
