"""Tag features from the item catalogue."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_intersect,
    array_repeat,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    explode_outer,
    greatest,
    least,
    lit,
    sort_array,
    transform,
    when,
)

from slotrank.functions.columns import to_indicator
from slotrank.functions.text import split_tags
from slotrank.operators.joins import SHARD, attach_by_item

# Tags that encode an item's star level and rating level.
STAR_TAGS = {level: f"{level} Star" for level in range(1, 6)}
RATING_TAGS = {
    6: "Satisfactory Rating",
    7: "Good Rating",
    8: "Very Good Rating",
    9: "Excellent Rating",
}

# Tags that are always used as features, regardless of frequency.
FIXED_TAGS = (
    *STAR_TAGS.values(),
    *RATING_TAGS.values(),
    "Business Centre",
    "Business Hotel",
    "Conference Rooms",
)

COMMON_COVERAGE = 0.2

UNKNOWN_SEGMENT = {"star": -1, "rating": -1.0}
UNKNOWN_LEVELS = {**UNKNOWN_SEGMENT, **{f"r{level}": 0 for level in RATING_TAGS}}


def tag_matrix(items: DataFrame) -> DataFrame:
    """Build the sparse item-by-tag matrix of tag counts over each item's catalogue rows."""
    exploded_tags = items.select(
        "item_id", explode(split_tags("properties")).alias("tag")
    )
    return exploded_tags.groupBy("item_id", "tag").agg(count("*").alias("occurrences"))


def item_tags(items: DataFrame) -> DataFrame:
    """Return one row per item with the sorted, distinct ``tags`` of all its catalogue rows.

    Sets are merged map-side, so an item's aggregation state is bounded by its distinct tags, regardless of duplicates.
    """
    exploded_tags = items.select(
        "item_id", explode_outer(split_tags("properties")).alias("tag")
    )
    return exploded_tags.groupBy("item_id").agg(
        sort_array(collect_set("tag")).alias("tags")
    )


def tag_coverage(
    tagged_items: DataFrame, min_coverage: float = COMMON_COVERAGE
) -> DataFrame:
    """Compute each tag's item count, its share of all items, and whether that reaches ``min_coverage``."""
    counts = (
        tagged_items.select(explode("tags").alias("tag"))
        .groupBy("tag")
        .agg(count("*").alias("cnt"))
    )
    coverage = counts.withColumn(
        "coverage", col("cnt") / tagged_items.agg(count("*")).scalar()
    )
    return coverage.withColumn(
        "is_common", to_indicator(col("coverage") >= min_coverage)
    )


def tag_vocabulary(
    tagged_items: DataFrame,
    fixed_tags: Sequence[str] = FIXED_TAGS,
    min_coverage: float = COMMON_COVERAGE,
) -> list[str]:
    """Return the sorted union of ``fixed_tags`` and the tags that reach ``min_coverage``.

    At most (mean tags per item) / ``min_coverage`` tags are collected, regardless of catalogue size.
    """
    common_tags = (
        tag_coverage(tagged_items, min_coverage)
        .filter(col("is_common") == 1)
        .select("tag")
        .collect()
    )
    return sorted({*fixed_tags, *(row.tag for row in common_tags)})


def with_tag_flags(df: DataFrame, vocabulary: Sequence[str]) -> DataFrame:
    """Restrict ``tags`` to the vocabulary and add their multi-hot encoding as ``tag_flags``."""
    tags = coalesce("tags", array())
    vocabulary_array = lit(list(vocabulary)).cast("array<string>")
    flags = transform(
        vocabulary_array, lambda tag: to_indicator(array_contains(tags, tag))
    )
    return df.withColumns(
        {"tag_flags": flags, "tags": array_intersect(vocabulary_array, tags)}
    )


def attach_tag_flags(
    slots: DataFrame, tagged_items: DataFrame, vocabulary: Sequence[str]
) -> DataFrame:
    """Add ``tag_flags`` and ``tags`` to slots; unknown items get zeros and no tags."""
    joined = attach_by_item(slots, with_tag_flags(tagged_items, vocabulary))
    zeros = array_repeat(lit(0), len(vocabulary))
    return joined.withColumns(
        {"tag_flags": coalesce("tag_flags", zeros), "tags": coalesce("tags", array())}
    )


def quality_levels(items: DataFrame) -> DataFrame:
    """Compute each item's highest ``star``, its rating levels (``r6`` to ``r9``, 0 if absent) and its ``rating``.

    The rating is the sum of the levels divided by their span (max - min + 1), so a gap lowers it.
    ``star`` and ``rating`` default to -1.
    """
    stars = [
        when(array_contains("tags", tag), level) for level, tag in STAR_TAGS.items()
    ]
    ratings = {
        f"r{level}": when(array_contains("tags", tag), level)
        for level, tag in RATING_TAGS.items()
    }
    tagged_items = items.select("item_id", split_tags("properties").alias("tags"))
    levels = tagged_items.groupBy("item_id").agg(
        F.max(greatest(*stars)).alias("star"),
        *[F.max(level).alias(name) for name, level in ratings.items()],
    )
    level_sum = sum(coalesce(name, lit(0)) for name in ratings)
    rated_items = levels.withColumn(
        "rating", level_sum / (greatest(*ratings) - least(*ratings) + 1)
    )
    return rated_items.fillna(UNKNOWN_LEVELS)


def with_segment(slots: DataFrame, levels: DataFrame) -> DataFrame:
    """Add the ``star`` and ``rating`` from ``quality_levels`` to slots."""
    shard_cols = [SHARD] if SHARD in levels.columns else []
    return attach_by_item(
        slots,
        levels.select(*shard_cols, "item_id", *UNKNOWN_SEGMENT),
        defaults=UNKNOWN_SEGMENT,
    )
