"""Predicates on the rows of an action log."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, isnotnull, isnull, struct

from slotrank.schema import ACTION_ORDER, CLICKOUT, ITEM_ACTIONS


def is_action(action_type: str) -> Column:
    return expr(f"action_type = {action_type!r}")


def is_clickout() -> Column:
    return is_action(CLICKOUT)


def is_item_action(column: str = "action_type") -> Column:
    return expr(f"{column} IN {tuple(ITEM_ACTIONS.values())}")


def is_hidden_clickout() -> Column:
    """Return whether the action is a clickout with a null item reference; in the test log these are the targets."""
    return is_clickout() & isnull("reference")


def has_reference() -> Column:
    return isnotnull("reference")


def has_impressions() -> Column:
    """Return whether the action has a non-empty impression list. The result is never null."""
    return expr("impressions IS NOT NULL AND impressions <> ''")


def action_order_key() -> Column:
    """Return a struct sort key that orders actions within a session."""
    return struct(*ACTION_ORDER)
