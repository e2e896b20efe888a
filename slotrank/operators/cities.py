"""Id encoding for searched cities."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from slotrank.functions.text import extract_country
from slotrank.operators.ordered import scan_table, sum_before


def first_seen_ids(actions: DataFrame) -> DataFrame:
    """Assign 0-based city ids in order of first appearance, train log first, and add each city's country."""
    order_cols = ["is_test", "timestamp", "session_id", "step"]
    by_city = actions.withColumn("is_test", 1 - col("is_train")).groupBy("city")
    first_seen = by_city.agg(F.min(struct(*order_cols)).alias("first")).select(
        "city", "first.*"
    )
    indexed_cities = scan_table(first_seen, order_cols, {"city_id": sum_before(lit(1))})
    return indexed_cities.select(
        "city", "city_id", extract_country("city").alias("country_name")
    )
