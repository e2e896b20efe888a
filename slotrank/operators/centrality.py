"""Weighted PageRank on the co-click graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from slotrank.operators.co_clicks import CoClickGraph
from slotrank.operators.joins import inner_join, join_lookup_tables
from slotrank.schema import SESSION_KEY
from slotrank.sources.staging import stage

ITERATIONS_PER_STAGE = 5

_HUB = ["hub_kind", "hub_id"]
_OWN_HUB = -1


def _build_hub_edges(session_items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the non-isolated items with their ``strength``, and the edges of the bipartite item-hub graph.

    Each session is a hub that sums rank / strength over its items and sends the total to each of them.
    This adds a self-loop per session, which a dedicated hub per item cancels with a negative weight.
    """
    session_sizes = session_items.groupBy(*SESSION_KEY).count().filter(col("count") > 1)
    members = inner_join(session_items, session_sizes, SESSION_KEY)
    items = members.groupBy("item_id").agg(
        F.sum(col("count") - 1).alias("strength"), count("*").alias("n_hubs")
    )
    items = stage(items, "linked-items")
    session_edges = inner_join(members, items, ["item_id"]).select(
        *SESSION_KEY, "item_id", 1 / col("strength")
    )
    correction_edges = items.select(
        lit(_OWN_HUB), "item_id", "item_id", -col("n_hubs") / col("strength")
    )
    return items, stage(
        session_edges.union(correction_edges).toDF(*_HUB, "item_id", "weight"), "spokes"
    )


def centrality(
    graph: CoClickGraph, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each non-isolated item's ``degree``, weighted degree (``strength``) and PageRank (``centrality``).

    Rank propagates from items to their sessions and back, so an iteration is linear in the number of clicks rather
    than the number of item-item edges.
    """
    items, hub_edges = _build_hub_edges(graph.baskets)
    uniform_rank = 1 / max(items.count(), 1)
    ranks = items.select("item_id", lit(uniform_rank).alias("centrality"))
    for iteration in range(1, iterations + 1):
        by_hub = inner_join(hub_edges, ranks, ["item_id"]).groupBy(*_HUB)
        hub_flows = by_hub.agg(F.sum(col("weight") * col("centrality")).alias("flow"))
        by_item = inner_join(hub_edges, hub_flows, _HUB).groupBy("item_id")
        ranks = by_item.agg(
            ((1 - damping) * uniform_rank + damping * F.sum("flow")).alias("centrality")
        )
        if iteration % ITERATIONS_PER_STAGE == 0:
            ranks = stage(ranks, "centrality")
    return join_lookup_tables(
        ["item_id"], graph.degrees(), items.select("item_id", "strength"), ranks
    )
