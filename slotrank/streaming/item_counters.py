"""Running aggregates per item, held in Spark's state store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from slotrank.functions.actions import has_reference, is_clickout
from slotrank.functions.times import utc_date
from slotrank.operators.candidates import explode_impressions
from slotrank.operators.catalogue import UNKNOWN_SEGMENT, quality_levels
from slotrank.operators.items import exposure
from slotrank.operators.joins import attach
from slotrank.operators.log import deduplicate_actions
from slotrank.schema import ACTION_KEY
from slotrank.sources.staging import stage
from slotrank.streaming.runtime import UpsertJob


class ItemExposure(UpsertJob):
    """Maintain each item's impression count, position score and mean displayed price."""

    key = ("item_id",)
    bucket_by = "item_id"
    columns = "item_id string, n_shown long, impsocre double, shown_price_mean double"

    def prepare(self, actions: DataFrame) -> DataFrame:
        return exposure(
            explode_impressions(
                actions.select(*ACTION_KEY, "reference", "impressions", "prices")
            )
        )


class DailyClickouts(UpsertJob):
    """Count clickouts per UTC day and item, including each session's last one, and add the item's star rating."""

    key = ("event_date", "item_id")
    bucket_by = "item_id"
    columns = "event_date date, item_id string, n_clickouts long, last_timestamp long, star int"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        items: DataFrame,
        drop_own_superseded: bool = False,
    ):
        super().__init__(spark, folder, drop_own_superseded)
        self._stars = stage(quality_levels(items).select("item_id", "star"), "stars")

    def prepare(self, actions: DataFrame) -> DataFrame:
        clickouts = deduplicate_actions(
            actions.filter(is_clickout() & has_reference()).select(
                *ACTION_KEY, "reference"
            )
        )
        grouped = clickouts.groupBy(
            utc_date("timestamp").alias("event_date"), col("reference").alias("item_id")
        )
        return grouped.agg(
            count("*").alias("n_clickouts"), F.max("timestamp").alias("last_timestamp")
        )

    def changes(self, batch: DataFrame) -> DataFrame:
        return attach(batch, self._stars, ["item_id"], UNKNOWN_SEGMENT)
