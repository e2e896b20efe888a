"""Bitmap-based queries on the co-click graph edges from oversized ("giant") sessions, typically crawlers.

Clicks are indexed in two ways, both split into chunks of bounded size:

* per item, a bitmap of its oversized sessions. The co-click count of two items is the popcount of the intersection;
* per oversized session, a bitmap of its items. An item's neighbours are the union of its sessions' bitmaps, and its
  edge weights are their sum.

No step materialises all item pairs or all session pairs, regardless of how the sessions overlap.
"""

import math
from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    bit_xor,
    col,
    collect_list,
    count,
    desc,
    expr,
    floor,
    lit,
    pmod,
    reverse,
    row_number,
    struct,
    when,
    xxhash64,
)

from slotrank.operators.bit_counters import WORD_BITS, BitCounters
from slotrank.operators.joins import (
    attach,
    inner_join,
    semi_join,
    split_by_bloom_filter,
)
from slotrank.operators.ordered import (
    top_k_per_group,
    count_before,
    scan_groups,
    scan_table,
)
from slotrank.schema import ACTION_ORDER, PAIR_KEY, SESSION_KEY
from slotrank.sources.staging import stage

# Tuning parameters that do not affect results: words per chunk of each bitmap type, item equivalence classes per
# task, and the branching factor of the search tree over a session's clicks.
GIANT_CHUNK_WORDS = 16
ITEM_CHUNK_WORDS = 512
BLOCK_CLASSES = 512
SEARCH_BRANCHES = 32

# Sessions are assigned to chunks by hash, so the target load factor leaves some headroom.
_CHUNK_FILL = 0.9


class OversizedSessions:
    """Bitmap index over the ``baskets`` of ``n_sessions`` oversized sessions, the longest having ``max_items``."""

    def __init__(self, baskets: DataFrame, n_sessions: int, max_items: int):
        self._baskets = stage(baskets, "giant-baskets")
        self._n_giants = n_sessions
        self._most_items = max_items
        self._words = range(min(GIANT_CHUNK_WORDS, math.ceil(n_sessions / WORD_BITS)))

    @cached_property
    def clicks(self) -> DataFrame:
        """The baskets with ``place``, each item's 0-based position in its session, ordered by first click."""
        first_clicks = self._baskets.select("*", "first_click.*")
        indexed_clicks = scan_groups(
            first_clicks, SESSION_KEY, ACTION_ORDER, {"place": count_before()}
        )
        return stage(indexed_clicks.drop(*ACTION_ORDER), "giant-clicks")

    def with_shared(self, links: DataFrame) -> DataFrame:
        """Add ``shared``, the number of oversized sessions that clicked both items. ``links`` is read twice."""
        return attach(links, self._count_shared(links), PAIR_KEY, {"shared": 0})

    def shared_links(self, pairs: DataFrame) -> DataFrame:
        """Return the distinct ``pairs`` with ``shared`` > 0, prefiltered by a Bloom filter of the indexed items."""
        for item_column in PAIR_KEY:
            pairs, _ = split_by_bloom_filter(
                pairs, [item_column], self._baskets.select("item_id")
            )
        return self._count_shared(pairs).filter("shared > 0")

    def _count_shared(self, links: DataFrame) -> DataFrame:
        pairs = links.select(*PAIR_KEY).distinct()
        item_ids = array(*PAIR_KEY)
        if self._n_giants > GIANT_CHUNK_WORDS * WORD_BITS:
            # Bitmaps span several chunks, so it is cheaper to join the item with fewer chunks first.
            sizes = self.giant_bitmaps.groupBy("item_id").agg(
                count("*").alias("n_chunks")
            )
            pairs = inner_join(
                inner_join(pairs, sizes, ["item_id"]),
                sizes.toDF("other_id", "n_other_chunks"),
                ["other_id"],
            )
            item_ids = when(
                col("n_chunks") <= col("n_other_chunks"), item_ids
            ).otherwise(reverse(item_ids))
        pairs = pairs.select(
            *PAIR_KEY, item_ids[0].alias("rarer"), item_ids[1].alias("commoner")
        )
        pairs = inner_join(
            pairs, self.giant_bitmaps.toDF("rarer", "chunk", "bits"), ["rarer"]
        )
        pairs = inner_join(
            pairs,
            self.giant_bitmaps.toDF("commoner", "chunk", "other_bits"),
            ["commoner", "chunk"],
        )
        return pairs.groupBy(*PAIR_KEY).agg(F.sum(self._common_bits()).alias("shared"))

    def earliest_sharing(self, queries: DataFrame) -> DataFrame:
        """For each session and ``item_id``, find the first ``place`` whose item shares an oversized session with it.

        Bitmaps of consecutive clicks are ORed into a tree. The search descends only into the earliest range that
        intersects the queried item's bitmap, so its cost grows slowly with session length.
        """
        click_bitmaps = inner_join(
            semi_join(self.clicks, queries, SESSION_KEY),
            self.giant_bitmaps,
            ["item_id"],
        )
        parent = expr(f"place DIV {SEARCH_BRANCHES}")
        union_bits = array(
            *(bit_or(col("other_bits")[word]) for word in self._words)
        ).alias("other_bits")
        levels = [
            click_bitmaps.select(
                *SESSION_KEY, "chunk", "place", col("bits").alias("other_bits")
            )
        ]
        while SEARCH_BRANCHES ** len(levels) < self._most_items:
            if len(levels) > 1:
                levels[-1] = stage(levels[-1], "click-stretches")
            levels.append(
                levels[-1]
                .groupBy(*SESSION_KEY, "chunk", parent.alias("place"))
                .agg(union_bits)
            )
        frontier = queries.select(
            *SESSION_KEY, "item_id", lit(0).cast("long").alias("place")
        )
        for level in reversed(levels):
            probes = inner_join(
                frontier.withColumnRenamed("place", "parent"),
                self.giant_bitmaps,
                ["item_id"],
            )
            candidates = inner_join(
                probes,
                level.withColumn("parent", parent),
                [*SESSION_KEY, "chunk", "parent"],
            )
            matches = candidates.filter(self._common_bits() > 0)
            frontier = matches.groupBy(*SESSION_KEY, "item_id").agg(
                F.min("place").alias("place")
            )
        return frontier

    def degrees(self) -> DataFrame:
        """Return, for each indexed item, the ``count`` of other items that share an oversized session with it."""

        def count_neighbours(counters: BitCounters) -> tuple[np.ndarray, ...]:
            counts = counters.n_positive()
            return np.flatnonzero(counts), counts[counts > 0]

        by_class = (
            self._tally(count_neighbours, "count")
            .groupBy("kin")
            .agg((F.sum("count") - 1).alias("count"))
        )
        return inner_join(self._items, by_class, ["kin"]).select("item_id", "count")

    def top_partners(self, k: int) -> DataFrame:
        """Return at least the top ``k`` neighbours of each item by ``shared`` count; ties go to the lower id."""
        # Take k + 1 because a class's top items may include the item itself.
        by_chunk = self._tally(
            lambda counters: counters.highest(k + 1), "number", "shared"
        )
        top_by_class = top_k_per_group(
            by_chunk, k + 1, ["kin"], desc("shared"), "number"
        )
        top_items = inner_join(
            top_by_class,
            self._items.select("number", col("item_id").alias("other_id")),
            ["number"],
        )
        neighbours = inner_join(
            self._items.select("item_id", "kin"), top_items, ["kin"]
        )
        return neighbours.filter(col("item_id") != col("other_id")).select(
            *PAIR_KEY, "shared"
        )

    def _common_bits(self) -> Column:
        return expr(
            " + ".join(
                f"bit_count(bits[{word}] & other_bits[{word}])" for word in self._words
            )
        )

    def _tally(
        self, extract: Callable[[BitCounters], tuple[np.ndarray, ...]], *columns: str
    ) -> DataFrame:
        """Sum the item bitmaps of the sessions in each equivalence class (``kin``) and apply ``extract`` to the sums.

        A tile is a block of classes by a chunk of items. It receives one row from each session that overlaps both,
        and holds only its counters in memory, regardless of the number of sessions.
        """
        n_rows = BLOCK_CLASSES
        n_words = min(ITEM_CHUNK_WORDS, math.ceil(self._items.count() / WORD_BITS))
        n_columns = n_words * WORD_BITS
        names = ["kin", *columns]
        session_items = inner_join(
            self._baskets.select(*SESSION_KEY, "item_id"), self._items, ["item_id"]
        )
        classes = (
            session_items.filter("number = kin")
            .groupBy(*SESSION_KEY, expr(f"kin DIV {n_rows} AS block"))
            .agg(collect_list(col("kin") % n_rows).alias("rows"))
        )
        bitmaps = (
            session_items.groupBy(*SESSION_KEY, expr(f"number DIV {WORD_BITS} AS word"))
            .agg(expr(f"bit_or(shiftleft(1L, int(number % {WORD_BITS}))) AS bits"))
            .groupBy(*SESSION_KEY, expr(f"word DIV {n_words} AS chunk"))
            .agg(
                collect_list(
                    struct((col("word") % n_words).alias("word"), "bits")
                ).alias("bitmap")
            )
        )

        def count_tile(
            tile: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            counters = BitCounters(n_rows, n_words)
            for batch in batches:
                for session in zip(batch["rows"], batch["word"], batch["bits"]):
                    counters.add(*(field.values.to_numpy() for field in session))
            offsets = {
                "kin": tile[0].as_py() * n_rows,
                "number": tile[1].as_py() * n_columns,
            }
            yield pa.record_batch(
                {
                    name: values + offsets.get(name, 0)
                    for name, values in zip(names, extract(counters))
                }
            )

        # Counting is CPU-heavy for its input size, so set the partition count explicitly to prevent AQE coalescing.
        partitions = int(
            session_items.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        tiles = inner_join(classes, bitmaps, SESSION_KEY).select(
            "block", "chunk", "rows", "bitmap.word", "bitmap.bits"
        )
        tiles = tiles.repartition(partitions, "block", "chunk").groupBy(
            "block", "chunk"
        )
        return tiles.applyInArrow(
            count_tile, ", ".join(f"{name} long" for name in names)
        )

    @cached_property
    def giant_bitmaps(self) -> DataFrame:
        """The bitmap (``bits``) of oversized sessions for each ``item_id`` and non-empty ``chunk``."""
        chunk_bits = WORD_BITS * len(self._words)
        n_buckets = math.ceil(self._n_giants / (_CHUNK_FILL * chunk_bits))
        bucket = pmod(xxhash64(*SESSION_KEY), lit(n_buckets))
        index = row_number().over(Window.partitionBy(bucket).orderBy(*SESSION_KEY)) - 1
        positions = self._baskets.select(*SESSION_KEY).distinct()
        positions = positions.withColumns(
            {
                "chunk": bucket + n_buckets * floor(index / chunk_bits),
                "bit": index % chunk_bits,
            }
        )
        words = (
            f"bit_or(if(bit DIV {WORD_BITS} = {word}, shiftleft(1L, bit), 0))"
            for word in self._words
        )
        bitmaps = inner_join(self._baskets, positions, SESSION_KEY).groupBy(
            "item_id", "chunk"
        )
        return stage(
            bitmaps.agg(array(*map(expr, words)).alias("bits")), "giant-bitmaps"
        )

    @cached_property
    def _items(self) -> DataFrame:
        """Each item's ``number`` in id order and equivalence class ``kin``, the lowest number with the same sessions.

        Session sets are compared by a 128-bit digest.
        """
        digest = array(
            *(bit_xor(xxhash64(lit(salt), *SESSION_KEY)) for salt in range(2))
        ).alias("digest")
        items = scan_table(
            self._baskets.groupBy("item_id").agg(digest),
            ["item_id"],
            {"number": count_before()},
        )
        classes = items.groupBy("digest").agg(F.min("number").alias("kin"))
        return stage(
            inner_join(items, classes, ["digest"]).drop("digest"), "giant-items"
        )
