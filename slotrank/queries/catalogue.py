"""Jobs that derive features from the item catalogue."""

from pyspark.sql import DataFrame, SparkSession

from slotrank.operators import catalogue
from slotrank.operators.embedding import compute_tag_embedding
from slotrank.sources.inputs import Inputs
from slotrank.sources.staging import stage


def item_tag_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the catalogue as a sparse item-by-tag matrix."""
    return catalogue.tag_matrix(Inputs(spark, folder).items())


def tag_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the fraction of catalogue items with each tag, which is used to select tag features."""
    return catalogue.tag_coverage(catalogue.item_tags(Inputs(spark, folder).items()))


def item_quality_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Return each item's star level and rating level."""
    return catalogue.quality_levels(Inputs(spark, folder).items())


def item_tag_embedding(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a 10-dimensional embedding of each item's tags."""
    return compute_tag_embedding(
        stage(catalogue.item_tags(Inputs(spark, folder).items()), "item-tags")
    )
