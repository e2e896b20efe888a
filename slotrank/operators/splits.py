"""Split lists into training, time-based holdout and test sets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from slotrank.schema import LIST_KEY

# 2018-11-05 09:00:00 UTC
DEFAULT_CUTOFF = 1541408400


def is_labelled() -> Column:
    return col("is_train") == 1


def is_test() -> Column:
    return col("is_train") == 0


def is_fit(cutoff: int = DEFAULT_CUTOFF) -> Column:
    return is_labelled() & (col("timestamp") < cutoff)


def is_holdout(cutoff: int = DEFAULT_CUTOFF) -> Column:
    return is_labelled() & (col("timestamp") >= cutoff)


def build_ranking_groups(slots: DataFrame, cutoff: int = DEFAULT_CUTOFF) -> DataFrame:
    """Return one row per list with its ``split``, slot count and clicked slot count."""
    split = (
        when(is_fit(cutoff), "fit")
        .when(is_holdout(cutoff), "holdout")
        .otherwise("test")
    )
    return slots.groupBy(*LIST_KEY).agg(
        split.alias("split"),
        count("*").alias("n_candidates"),
        F.sum("clicked").alias("n_clicked"),
    )
