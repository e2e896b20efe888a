"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each step is an aggregation and a lookup join, so a high-degree node's edges are never collected in one task, and the
edge count never grows. Each iteration is staged to truncate the lineage.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from slotrank.operators.joins import attach
from slotrank.sources.staging import stage


def _with_min_neighbour(edges: DataFrame, node_col: str) -> DataFrame:
    min_neighbours = edges.groupBy(col("high").alias(node_col)).agg(
        F.min("low").alias("least")
    )
    return attach(edges, min_neighbours, [node_col])


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return _with_min_neighbour(edges, "low").select(
        "high", coalesce("least", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return (
        _with_min_neighbour(edges, "high")
        .select(new_high.alias("high"), col("least").alias("low"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("degree"), F.max("is_high").alias("has_lesser")
    )
    return degrees.filter((col("has_lesser") == 1) & (col("degree") > 1)).count() == 0


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, root) for each non-root node of a two-column edge list. The root is the component's minimum node.

    Self-loops and edges with a null endpoint are ignored. Duplicates and edge direction do not affect the result.
    """
    oriented = edges.select(
        greatest(*edges.columns).alias("high"), least(*edges.columns).alias("low")
    )
    forest = stage(oriented.filter(col("high") != col("low")).distinct(), "links")
    while not _is_star_forest(forest):
        forest = stage(_small_star(_large_star(forest)), "links")
    return forest.select(col("high").alias("node"), col("low").alias("root"))
