"""The co-click graph: the edge between two items is weighted by the number of sessions that clicked both.

A session with n clicked items produces n(n - 1) edges, so oversized sessions, typically crawlers, would dominate
the cost. ``CoClickGraph`` counts the edges of ordinary sessions and delegates the rest to
``giants.OversizedSessions``, which uses bitmaps instead of materializing the edges. All results are exact.
"""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    greatest,
    inline,
    least,
    lit,
    min_by,
    struct,
    when,
)

from slotrank.functions.actions import action_order_key
from slotrank.operators.giants import OversizedSessions
from slotrank.operators.joins import (
    attach,
    attach_by_item,
    anti_join,
    inner_join,
    semi_join,
    tiled_join,
)
from slotrank.operators.ordered import top_k_per_group
from slotrank.schema import PAIR_KEY, SESSION_KEY
from slotrank.session import job_pool
from slotrank.sources.staging import stage

LARGE_SESSION_THRESHOLD = 100

# Clicks probed per oversized session in the first pass. Two or more resolve every item the session itself clicked.
INITIAL_PROBES = 4

_LOOKUP_KEY = (*SESSION_KEY, "item_id")


def baskets(clicks: DataFrame) -> DataFrame:
    """Return each session's distinct clicked items, with the order key of the ``first_click`` on each."""
    return clicks.groupBy(*SESSION_KEY, "item_id").agg(
        F.min(action_order_key()).alias("first_click")
    )


def _rename_to_other_id(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("item_id", "other_id")


def _count_ascending_pairs(pairs: DataFrame) -> DataFrame:
    return (
        pairs.filter(col("item_id") < col("other_id"))
        .groupBy(*PAIR_KEY)
        .agg(count("*").alias("n_sessions"))
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    reverse_edge = struct(
        col("other_id").alias("item_id"), col("item_id").alias("other_id")
    )
    return edges.select(
        inline(array(struct(*PAIR_KEY), reverse_edge)), *edges.drop(*PAIR_KEY).columns
    )


def edge_list(session_items: DataFrame) -> DataFrame:
    """Build the edges in both directions, weighted by ``n_sessions``, from the output of ``baskets``.

    A tiled join spreads long sessions over tasks, and edges are counted in one direction before the shuffle.
    """
    members = session_items.select(*SESSION_KEY, "item_id")
    return _symmetrize_edges(
        _count_ascending_pairs(
            tiled_join(members, _rename_to_other_id(members), SESSION_KEY)
        )
    )


class CoClickGraph:
    """Queries over the co-click graph. Sessions with more than ``giant_items`` items are treated as oversized."""

    def __init__(self, clicks: DataFrame, giant_items: int = LARGE_SESSION_THRESHOLD):
        self.baskets = self._ordinary_baskets = stage(baskets(clicks), "baskets")
        self._giants: OversizedSessions | None = None
        sizes = (
            self.baskets.groupBy(*SESSION_KEY)
            .agg(count("*").alias("n_items"))
            .filter(f"n_items > {giant_items}")
        )
        n_oversized, max_items = sizes.agg(count("*"), F.max("n_items")).first()
        if n_oversized:
            self._giant_sizes = stage(sizes, "giants")
            self._giants = OversizedSessions(
                semi_join(self.baskets, self._giant_sizes, SESSION_KEY),
                n_oversized,
                max_items,
            )
            self._ordinary_baskets = stage(
                anti_join(self.baskets, self._giant_sizes, SESSION_KEY),
                "ordinary-baskets",
            )

    def degrees(self) -> DataFrame:
        """Return the degree of each item that has at least one neighbour."""
        counts = (
            _symmetrize_edges(self._with_shared(self._ordinary_links))
            .filter("shared = 0")
            .groupBy("item_id")
            .count()
        )
        if self._giants:
            counts = counts.unionByName(self._giants.degrees())
        return counts.groupBy("item_id").agg(F.sum("count").alias("degree"))

    def top_partners(self, k: int) -> DataFrame:
        """Return each item's top ``k`` edges by weight, ranked in ``place``; ties go to the lexicographically lower id."""
        edges = _symmetrize_edges(self._with_shared(self._ordinary_links))
        edges = edges.selectExpr(*PAIR_KEY, "n_sessions + shared AS n_sessions")
        if self._giants:
            # A neighbour connected only through oversized sessions can rank only if it is in their own top k.
            edges = edges.union(self._giants.top_partners(k))
            edges = edges.groupBy(*PAIR_KEY).agg(
                F.max("n_sessions").alias("n_sessions")
            )
        top_edges = top_k_per_group(
            edges, k, ["item_id"], desc("n_sessions"), "other_id"
        )
        return top_edges.select("item_id", "place", "other_id", "n_sessions")

    def earliest_link_weights(self, queries: DataFrame) -> DataFrame:
        """Compute ``sv2v_score`` for each session and ``item_id`` in ``queries``: the weight of the edge to the
        item's earliest clicked neighbour in that session. Items without such an edge are omitted.

        An oversized session's clicks are probed in order. The first few resolve most items, and later clicks are
        searched only for the unresolved ones.
        """
        if not self._giants:
            return self._first_weights(
                inner_join(queries, _rename_to_other_id(self.baskets), SESSION_KEY),
                self._ordinary_links,
            )
        with job_pool(queries.sparkSession) as submit:
            indexes = submit(lambda: (self._ordinary_links, self._giants.giant_bitmaps))
            oversized_queries = submit(
                stage,
                inner_join(queries, self._giant_sizes, SESSION_KEY).distinct(),
                "wanted-in-giants",
            )
            initial_clicks = self._giants.clicks.filter(
                col("place") < INITIAL_PROBES
            ).drop("place")
            probes = stage(
                inner_join(
                    queries,
                    _rename_to_other_id(
                        self._ordinary_baskets.unionByName(initial_clicks)
                    ),
                    SESSION_KEY,
                ),
                "probes",
            )
        resolved = stage(
            self._first_weights(probes, indexes.result()[0]), "early-links"
        )
        unresolved = stage(
            anti_join(oversized_queries.result(), resolved, _LOOKUP_KEY), "unanswered"
        )
        return resolved.unionByName(self._late_weights(unresolved))

    def _first_weights(self, probes: DataFrame, ordinary_edges: DataFrame) -> DataFrame:
        """Join (queried item, clicked item) probes to edge weights, and keep each query's earliest clicked neighbour.

        Probes far outnumber edges, so the weights from ordinary and oversized sessions are summed first and the probes
        are shuffled only once.
        """
        item, other = map(col, PAIR_KEY)
        canonical_pair = {
            "item_id": least(*PAIR_KEY),
            "other_id": greatest(*PAIR_KEY),
            "wants_lower": item < other,
        }
        probes = probes.filter(item != other).withColumns(canonical_pair)
        weights = ordinary_edges.toDF(*PAIR_KEY, "weight")
        if self._giants:
            weights = weights.union(self._giants.shared_links(probes))
            weights = weights.groupBy(*PAIR_KEY).agg(F.sum("weight").alias("weight"))
        matches = inner_join(probes, weights, PAIR_KEY).withColumn(
            "item_id", when(col("wants_lower"), item).otherwise(other)
        )
        return matches.groupBy(*_LOOKUP_KEY).agg(
            min_by("weight", "first_click").alias("sv2v_score")
        )

    def _late_weights(self, queries: DataFrame) -> DataFrame:
        """Compute ``earliest_link_weights`` for items queried, but not clicked, in oversized sessions of size ``n_items``.

        Edges from oversized sessions are looked up in their bitmaps. For edges from ordinary sessions, each query joins
        through the item's neighbours or the session's clicks, whichever are fewer.
        """
        incident_edges = stage(
            semi_join(_symmetrize_edges(self._ordinary_links), queries, ["item_id"]),
            "nearby-links",
        )
        with_degree = inner_join(
            queries, incident_edges.groupBy("item_id").count(), ["item_id"]
        )
        clicks = _rename_to_other_id(self._giants.clicks)
        is_low_degree = col("count") <= col("n_items")
        by_neighbour = inner_join(
            inner_join(with_degree.filter(is_low_degree), incident_edges, ["item_id"]),
            clicks,
            [*SESSION_KEY, "other_id"],
        )
        by_click = inner_join(
            inner_join(with_degree.filter(~is_low_degree), clicks, SESSION_KEY),
            incident_edges,
            PAIR_KEY,
        )
        positions = by_neighbour.unionByName(by_click).select(*_LOOKUP_KEY, "place")
        positions = positions.unionByName(self._giants.earliest_sharing(queries))
        earliest = positions.groupBy(*_LOOKUP_KEY).agg(F.min("place").alias("place"))
        canonical_edges = incident_edges.select(
            least(*PAIR_KEY), greatest(*PAIR_KEY), "n_sessions"
        ).distinct()
        return self._first_weights(
            stage(inner_join(earliest, clicks, [*SESSION_KEY, "place"]), "probes"),
            canonical_edges,
        )

    def _with_shared(self, edges: DataFrame) -> DataFrame:
        return (
            self._giants.with_shared(edges)
            if self._giants
            else edges.withColumn("shared", lit(0))
        )

    @cached_property
    def _ordinary_links(self) -> DataFrame:
        """The distinct edges of ordinary sessions, lower id first. There are fewer than ``giant_items`` / 2 per click."""
        members = self._ordinary_baskets.select(*SESSION_KEY, "item_id")
        edges = _count_ascending_pairs(
            members.join(_rename_to_other_id(members), list(SESSION_KEY))
        )
        return stage(edges, "ordinary-links") if self._giants else edges


def co_click_scores(slots: DataFrame, graph: CoClickGraph) -> DataFrame:
    """Compute ``earliest_link_weights`` for the items shown in each session's slots."""
    return graph.earliest_link_weights(
        slots.select(*SESSION_KEY, col("impression").alias("item_id"))
    )


def with_co_click_score(slots: DataFrame, scores: DataFrame) -> DataFrame:
    return attach_by_item(slots, scores, SESSION_KEY)
