"""The action log: deduplicated actions in session order, with the targets flagged.

A *target* is a clickout whose list is to be re-ranked: the last clickout of a train session, or a test
clickout with a hidden reference. Its reference is the label, so statistics use ``get_history`` to avoid leakage.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, equal_null, expr, struct, when

from slotrank.functions.actions import (
    has_reference,
    is_clickout,
    is_hidden_clickout,
    is_item_action,
    action_order_key,
)
from slotrank.functions.columns import to_indicator
from slotrank.functions.times import epoch_to_timestamp
from slotrank.operators.ordered import (
    OrderedGroups,
    annotate_groups,
    group_max,
    group_min,
    latest_before,
    next_value,
    count_before,
)
from slotrank.schema import ACTION_ORDER

# Spark resolves most sort comparisons on a prefix of the first column, so the high-cardinality column goes first.
_SESSION_SORT_KEY = ("session_id", "is_train")


def deduplicate_actions(actions: DataFrame) -> DataFrame:
    """Drop duplicate actions. Rows with the same action key are identical, so only the key is compared."""
    return actions.dropDuplicates([*_SESSION_SORT_KEY, *ACTION_ORDER])


def _deduplicate_and_mark_targets(
    sessions: OrderedGroups, actions: DataFrame
) -> DataFrame:
    # The window normally drops duplicates, but heavily duplicated rows must be deduplicated before the shuffle.
    rows = deduplicate_actions(actions) if sessions.has_long_ties else actions
    order_key = action_order_key()
    scans = {
        "_before": latest_before(order_key),
        "_end": group_max(when(is_clickout(), order_key)),
    }
    deduplicated = sessions.scan(rows, scans, source=actions).filter(
        ~equal_null(order_key, "_before")
    )
    is_target = when(expr("is_train = 1"), order_key == col("_end")).otherwise(
        is_hidden_clickout()
    )
    return deduplicated.withColumn("is_y", to_indicator(is_target)).drop(
        "_before", "_end"
    )


def mark_targets(actions: DataFrame, partitions: int | None = None) -> DataFrame:
    """Deduplicate actions and set ``is_y`` to 1 on targets. Spark chooses the number of ``partitions`` if omitted."""
    return annotate_groups(
        actions,
        _SESSION_SORT_KEY,
        ACTION_ORDER,
        _deduplicate_and_mark_targets,
        partitions,
    )


def mark_clickouts(actions: DataFrame, partitions: int | None = None) -> DataFrame:
    """Apply ``mark_targets`` to clickouts only, the small subset of the log that ``targets`` and ``clicks`` need."""
    return mark_targets(actions.filter(is_clickout()), partitions)


def build_log(actions: DataFrame, may_be_oversized: bool = True) -> DataFrame:
    """Deduplicate actions, flag targets and add session context columns. Spark prunes any that go unused.

    ``seq``, ``session_start``: the action's 1-based position in the session, and the session's first timestamp.
    ``sub_step``, ``sub_start``: the same among the session's actions in that city, consecutive or not.
    ``previous_action``, ``previous_reference``, ``previous_timestamp``: the preceding action.
    ``last_last_reference``: the reference two actions back.
    ``last_reference``, ``last_timestamp``: the most recent prior item action.
    ``next_timestamp``: the timestamp of the next action.

    Disable ``may_be_oversized`` to skip oversized session detection if every session is known to fit in one task.
    """
    if not may_be_oversized:
        return _with_session_context(
            OrderedGroups(_SESSION_SORT_KEY, ACTION_ORDER, None, False), actions
        )
    return annotate_groups(
        actions, _SESSION_SORT_KEY, ACTION_ORDER, _with_session_context
    )


def _with_session_context(sessions: OrderedGroups, actions: DataFrame) -> DataFrame:
    rows = _deduplicate_and_mark_targets(sessions, actions)
    timestamp = col("timestamp")
    session_scans = {
        "_n_earlier": count_before(),
        "_previous": latest_before(struct("action_type", "reference", "timestamp")),
        "_last_item": latest_before(
            when(is_item_action(), struct("reference", "timestamp"))
        ),
        "session_start": group_min(timestamp),
        "next_timestamp": next_value(timestamp),
    }
    city_scans = {"_n_in_city": count_before(), "sub_start": group_min(timestamp)}
    rows = sessions.scan(rows, session_scans, source=actions)
    rows = sessions.scan(rows, {"_second_previous": latest_before(col("_previous"))})
    rows = sessions.scan(rows, city_scans, within=["city"], source=actions)
    return rows.selectExpr(
        *actions.columns,
        "is_y",
        "_n_earlier + 1 AS seq",
        "session_start",
        "_n_in_city + 1 AS sub_step",
        "sub_start",
        "_previous.action_type AS previous_action",
        "_previous.reference AS previous_reference",
        "_previous.timestamp AS previous_timestamp",
        "_second_previous.reference AS last_last_reference",
        "_last_item.reference AS last_reference",
        "_last_item.timestamp AS last_timestamp",
        "next_timestamp",
    )


def with_readable_keys(log: DataFrame) -> DataFrame:
    """Add a single-column session key, prefixed with ``t`` in the train log, and the epoch time as a timestamp."""
    prefix = when(col("is_train") == 1, "t").otherwise("")
    return log.withColumns(
        {
            "tagged_session_id": concat(prefix, "session_id"),
            "timestamp_dt": epoch_to_timestamp("timestamp"),
        }
    )


def targets(log: DataFrame) -> DataFrame:
    return log.filter("is_y = 1")


def get_hidden_targets(test_actions: DataFrame) -> DataFrame:
    """Return the targets of the stored test log, which can be identified without sorting its sessions."""
    return deduplicate_actions(test_actions.filter(is_hidden_clickout()))


def get_history(log: DataFrame) -> DataFrame:
    """Return all non-target actions, including those that occur after a target."""
    return log.filter("is_y = 0")


def get_item_history(log: DataFrame) -> DataFrame:
    """Return the non-target actions that reference an item, with the reference added as ``item_id``."""
    return (
        get_history(log)
        .filter(is_item_action() & has_reference())
        .withColumn("item_id", col("reference"))
    )


def clicks(log: DataFrame) -> DataFrame:
    """Return the non-target clickouts that reference an item, with the reference added as ``item_id``."""
    return get_item_history(log).filter(is_clickout())
