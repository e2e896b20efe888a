"""Compute ``lag`` over an out-of-order action stream without storing a whole session in one state row.

Time is divided into nested spans, so each session forms a shallow tree with its actions in the leaves. Every node
lives in Spark's state store and retains only the first and last action of each child. Two consecutive actions in a
session are the last of one child and the first of the next in exactly one node, their lowest common ancestor. That
node alone resolves the later action's predecessor, independently of all other nodes. A long session is therefore
distributed across many state rows and tasks, and each incoming action touches one row per level.

Python call overhead far exceeds the work per node, so nodes from many sessions share a state row.
"""

import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    get,
    lit,
    pmod,
    posexplode,
    struct,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from slotrank.schema import ACTION_ORDER

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Span lengths in seconds: one day, subdivided into five-minute spans.
SPANS = (86_400, 300)

# Number of state rows per tree level.
STATE_ROWS = 2**13

_NODE_KEY = ["session_id", "level", "start"]
_ACTION_SCHEMA = "session_id string, start long, timestamp long, step int, child long, reference string, request string"
_STATE_SCHEMA = f"actions array<struct<{_ACTION_SCHEMA}>>"
_OUTPUT_TYPES = {
    "session_id": "string",
    "timestamp": "long",
    "step": "int",
    "request": "string",
    "last_reference": "string",
}


class _Action(NamedTuple):
    """An action in a node. ``child`` is the start of its span one level down, or its timestamp in a leaf."""

    timestamp: int
    step: int
    child: int
    reference: str | None
    request: str | None


def _group_by_node(rows: Iterable[tuple]) -> dict[tuple, list[_Action]]:
    """Group one level's ``_ACTION_SCHEMA`` rows into action lists keyed by (session_id, start)."""
    nodes = defaultdict(list)
    for session_id, start, *action in rows:
        nodes[session_id, start].append(_Action(*action))
    return nodes


def _iter_tuples(pdf: pd.DataFrame) -> Iterator[tuple]:
    int_cols = (pdf[name].tolist() for name in ("start", *ACTION_ORDER, "child"))
    str_cols = (pdf[name].tolist() for name in ("session_id", "reference", "request"))
    sessions, references, requests = (
        [value if isinstance(value, str) else None for value in col] for col in str_cols
    )
    return zip(sessions, *int_cols, references, requests)


def _prune_actions(actions: Iterable[_Action], is_leaf: bool) -> list[_Action]:
    """Deduplicate and sort a node's actions. Non-leaf nodes keep only the first and last action of each child."""
    sorted_actions = sorted({action[:2]: action for action in actions}.values())
    if is_leaf:
        return sorted_actions
    child_groups = (
        list(group) for _, group in groupby(sorted_actions, lambda action: action.child)
    )
    return [action for group in child_groups for action in group[:1] + group[1:][-1:]]


def _resolve_requests(
    actions: Sequence[_Action], is_root: bool, is_leaf: bool
) -> set[tuple]:
    """Return a node's own requests with their predecessor references. The root handles a session's first action."""
    return {
        (
            action.timestamp,
            action.step,
            action.request,
            previous.reference if previous else None,
        )
        for previous, action in zip([None, *actions], actions)
        if action.request is not None
        and ((is_leaf or previous.child != action.child) if previous else is_root)
    }


def _assign_to_nodes(actions: DataFrame, spans: Sequence[int]) -> DataFrame:
    """Explode each action into one row per tree level, pruning the non-leaf levels before the shuffle."""

    def prune_batches(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            pdf = batch.sort_values(list(ACTION_ORDER))
            child_key = [*_NODE_KEY, "child"]
            yield pdf[
                (pdf["level"] == len(spans))
                | ~pdf.duplicated(child_key)
                | ~pdf.duplicated(child_key, keep="last")
            ]

    timestamp = F.col("timestamp")
    starts = [
        lit(0).cast("long"),
        *(timestamp - pmod(timestamp, lit(span)) for span in spans),
        timestamp,
    ]
    path = array(
        *(
            struct(start.alias("start"), child.alias("child"))
            for start, child in zip(starts, starts[1:])
        )
    )
    df = actions.select(
        "session_id",
        *ACTION_ORDER,
        "reference",
        "request",
        posexplode(path).alias("level", "at"),
    )
    df = df.select("*", "at.*").drop("at")
    return df.mapInPandas(prune_batches, df.schema.toNullable())


def find_last_references(
    actions: DataFrame, spans: Sequence[int] = SPANS, state_rows: int = STATE_ROWS
) -> DataFrame:
    """For each action with a ``request``, emit ``last_reference``, the reference of the session's previous action.

    ``actions`` is a stream of (session_id, timestamp, step, reference, request). The request is an opaque string that
    is passed through. The result is for update mode: a row is emitted when such an action first arrives and again
    when late data changes its ``last_reference``, at most once per batch. ``last_reference`` is null for a session's
    first action. Duplicate actions count once.

    Each of the ``spans`` must divide the previous one. The largest node holds one session's actions within the last
    span, or two actions per child. Each level's nodes are distributed across ``state_rows`` rows, and a batch rewrites
    every row it changes, so use one row per few hundred expected sessions. Neither parameter affects the results, but
    both must stay the same across restarts.
    """
    if min(spans, default=0) < 1 or any(
        longer % shorter for longer, shorter in zip(spans, spans[1:])
    ):
        raise ValueError(
            f"Spans must be positive, and each must divide the one before it: {spans}"
        )

    def update_state(
        key: tuple, batches: Iterable[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        level, _ = key
        is_root, is_leaf = level == 0, level == len(spans)
        stored = _group_by_node(state.get[0] if state.exists else [])
        merged = {}
        for batch in batches:
            for node, incoming in _group_by_node(_iter_tuples(batch)).items():
                merged[node] = _prune_actions(
                    [*incoming, *merged.get(node, stored[node])], is_leaf
                )
        changed = {
            node: retained
            for node, retained in merged.items()
            if retained != stored[node]
        }
        if changed:
            state.update(
                (
                    [
                        (*node, *action)
                        for node, retained in (stored | changed).items()
                        for action in retained
                    ],
                )
            )
        output_rows = [
            (node[0], *result)
            for node, retained in changed.items()
            for result in _resolve_requests(retained, is_root, is_leaf)
            - _resolve_requests(stored[node], is_root, is_leaf)
        ]
        if output_rows:
            yield pd.DataFrame(output_rows, columns=list(_OUTPUT_TYPES))

    output_schema = ", ".join(map(" ".join, _OUTPUT_TYPES.items()))
    # Assign a session's consecutive nodes to consecutive state rows to avoid skew from long sessions.
    span_index = call_function(
        "div", F.col("start"), get(lit([1, *spans]), F.col("level"))
    )
    state_row = pmod(F.hash("session_id") + span_index % state_rows, lit(state_rows))
    nodes = (
        _assign_to_nodes(actions, spans)
        .withColumn("state_row", state_row)
        .groupBy("level", "state_row")
    )
    return nodes.applyInPandasWithState(
        update_state,
        output_schema,
        _STATE_SCHEMA,
        "update",
        GroupStateTimeout.NoTimeout,
    )
