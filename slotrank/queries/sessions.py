"""Jobs that summarise sessions."""

from pyspark.sql import DataFrame, SparkSession

from slotrank.operators import sessions
from slotrank.operators.cities import first_seen_ids
from slotrank.queries.reading import read_item_actions, read_log, read_marked
from slotrank.schema import SESSION_KEY
from slotrank.sources.inputs import Inputs


def session_first_action(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first action in each session's most recent city."""
    return sessions.first_action(read_marked(spark, folder))


def session_first_action_by_city_id(spark: SparkSession, folder: str) -> DataFrame:
    """Return each session's first action in the city whose first-seen id sorts last lexicographically."""
    return sessions.first_action(
        read_marked(spark, folder), first_seen_ids(Inputs(spark, folder).actions())
    )


def session_activity_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each session's length, pace, diversity and action counts."""
    return sessions.compute_activity_stats(read_log(spark, folder))


def session_item_action_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the distribution of each session's interactions across items and action types."""
    shares_df = sessions.attention(
        sessions.count_interactions(read_item_actions(spark, folder))
    )
    return shares_df.select(
        *SESSION_KEY, "item_id", "cnt", *sessions.INTERACTION_SHARES
    )
