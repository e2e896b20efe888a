"""Jobs that compute co-click and transition statistics for item pairs."""

from pyspark.sql import DataFrame, SparkSession

from slotrank.operators.centrality import centrality
from slotrank.operators.co_clicks import CoClickGraph, baskets, edge_list
from slotrank.operators.log import clicks
from slotrank.operators.transitions import build_transition_table
from slotrank.queries.reading import read_clickouts, read_log
from slotrank.sources.staging import stage


def co_click_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the full co-click edge list, with the number of sessions that clicked both items of each pair."""
    return edge_list(stage(baskets(clicks(read_clickouts(spark, folder))), "baskets"))


def top_co_clicked_items(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` items most often clicked in the same session as each item."""
    return CoClickGraph(clicks(read_clickouts(spark, folder))).top_partners(k)


def co_click_centrality(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each item's centrality in the co-click graph, a popularity signal that accounts for its neighbours."""
    return centrality(CoClickGraph(clicks(read_clickouts(spark, folder))))


def transition_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the likelihood, prior and posterior of transitions from the last interacted item to the clicked item."""
    return build_transition_table(clicks(read_log(spark, folder)))
