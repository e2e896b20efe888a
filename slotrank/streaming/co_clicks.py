"""Incrementally build the co-click graph from the action stream."""

import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import islice

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, explode, greatest, least, lit, pmod, xxhash64
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from slotrank.functions.actions import is_clickout
from slotrank.operators.joins import TILE_ROWS
from slotrank.schema import ACTION_KEY, ACTION_ORDER, PAIR_KEY, SESSION_KEY
from slotrank.streaming.runtime import UpsertJob

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Python call overhead far exceeds the work per session, so sessions are hashed into this many state rows.
STATE_ROWS = 2**14

_SESSION_SCHEMA = "is_train int, session_id string, clicked array<string>, timestamp long, step int, reference string"
_STATE_SCHEMA = f"sessions array<struct<{_SESSION_SCHEMA}>>"
_TILE_SCHEMA = (
    "session_id string, items array<string>, others array<string>, both_new boolean"
)
_TILES_PER_FRAME = 1024


def _prefilter_clickouts(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Reduce shuffle input by keeping each session's first clickout per item and its last clickout overall."""
    for batch in batches:
        pdf = batch.sort_values(list(ACTION_ORDER))
        yield pdf[
            ~pdf.duplicated([*SESSION_KEY, "reference"])
            | ~pdf.duplicated(list(SESSION_KEY), keep="last")
        ]


def _generate_pair_tiles(
    session_id: str, seen_items: list[str], new_items: list[str]
) -> Iterator[tuple]:
    """Yield tiles (two item lists each) that pair a session's ``new_items`` with each other and with ``seen_items``."""

    def split_into_chunks(items: list[str]) -> list[list[str]]:
        return [
            items[start : start + TILE_ROWS]
            for start in range(0, len(items), TILE_ROWS)
        ]

    for index, chunk in enumerate(new_chunks := split_into_chunks(new_items)):
        yield from (
            (session_id, chunk, other_chunk, False)
            for other_chunk in split_into_chunks(seen_items)
        )
        if len(new_items) > 1:
            yield from (
                (session_id, chunk, other_chunk, True)
                for other_chunk in new_chunks[index:]
            )


def _update_state_and_emit_tiles(
    _: tuple, batches: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Update the clicked items and latest clickout of each session in a state row, and emit tiles of new pairs."""
    sessions = list(map(tuple, state.get[0])) if state.exists else []
    seen = {row[:2]: list(row[2]) for row in sessions}
    latest = {row[:2]: row[3:] for row in sessions}
    clicked = defaultdict(set)
    for batch in batches:
        columns = (batch[name].tolist() for name in (*ACTION_KEY, "reference"))
        for is_train, session_id, timestamp, step, reference in zip(*columns):
            session, incoming = (is_train, session_id), (
                timestamp,
                step,
                None if pd.isna(reference) else reference,
            )
            last = latest.get(session, incoming)
            earlier, latest[session] = (
                (last, incoming) if last[:2] < incoming[:2] else (incoming, last)
            )
            if not is_train:
                clicked[session].add(incoming[2])
            elif last[:2] != incoming[:2]:
                clicked[session].add(earlier[2])
    new = {
        session: sorted(items.difference(seen.get(session, []), [None]))
        for session, items in clicked.items()
    }
    state.update(
        (
            [
                (*key, seen.get(key, []) + new.get(key, []), *last)
                for key, last in latest.items()
            ],
        )
    )

    tiles = (
        tile
        for session, items in new.items()
        for tile in _generate_pair_tiles(session[1], seen.get(session, []), items)
    )
    while tile_batch := list(islice(tiles, _TILES_PER_FRAME)):
        yield pd.DataFrame(
            tile_batch, columns=["session_id", "items", "others", "both_new"]
        )


class CoClickCounts(UpsertJob):
    """Count the sessions that clicked both items of each pair, keyed with the lower id first.

    In a train session, an item counts as clicked once any clickout follows the item's first clickout. In a test
    session it counts immediately. Clicks are never retracted, so each batch only pairs newly counted items with the
    session's other counted items, and duplicates have no effect. Session items and pair counts both live in Spark's
    state store, so a batch reads no stored table. A long session's pairs are distributed across tasks in tiles.

    Sessions are hashed into ``state_rows`` rows, and a batch rewrites every row it touches. Use one row per few
    hundred expected sessions. The value does not affect the counts, but must not change across restarts.
    """

    key = PAIR_KEY
    bucket_by = "item_id"
    columns = "item_id string, other_id string, n_sessions long"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        drop_own_superseded: bool = False,
        state_rows: int = STATE_ROWS,
    ):
        super().__init__(spark, folder, drop_own_superseded)
        self.state_rows = state_rows

    def prepare(self, actions: DataFrame) -> DataFrame:
        clickouts = actions.where(is_clickout()).select(*ACTION_KEY, "reference")
        return (
            clickouts.mapInPandas(_prefilter_clickouts, clickouts.schema.toNullable())
            .withColumn("state_row", pmod(xxhash64(*SESSION_KEY), lit(self.state_rows)))
            .groupBy("state_row")
            .applyInPandasWithState(
                _update_state_and_emit_tiles,
                _TILE_SCHEMA,
                _STATE_SCHEMA,
                "append",
                GroupStateTimeout.NoTimeout,
            )
            .repartition("session_id", "items", "others")
            .withColumn("one", explode("items"))
            .withColumn("other", explode("others"))
            .where("one < other OR NOT both_new")
            .groupBy(
                least("one", "other").alias("item_id"),
                greatest("one", "other").alias("other_id"),
            )
            .agg(count("*").alias("n_sessions"))
        )
