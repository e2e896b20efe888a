"""Input schemas, key columns and action types."""

from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

ACTIONS_SCHEMA = StructType(
    [
        StructField("user_id", StringType(), False),
        StructField("session_id", StringType(), False),
        StructField("timestamp", LongType(), False),
        StructField("step", IntegerType(), False),
        StructField("action_type", StringType(), False),
        StructField("reference", StringType()),
        StructField("platform", StringType(), False),
        StructField("city", StringType(), False),
        StructField("device", StringType(), False),
        StructField("current_filters", StringType()),
        StructField("impressions", StringType()),
        StructField("prices", StringType()),
    ]
)

ITEMS_SCHEMA = StructType(
    [
        StructField("item_id", StringType(), False),
        StructField("properties", StringType()),
    ]
)

TEMPLATE_SCHEMA = StructType(
    [ACTIONS_SCHEMA[name] for name in ("user_id", "session_id", "timestamp", "step")]
)

SUBMISSION_SCHEMA = StructType(
    [*TEMPLATE_SCHEMA, StructField("item_recommendations", StringType())]
)

# The same session id in the train and test logs refers to two different sessions.
SESSION_KEY = ("is_train", "session_id")
ACTION_ORDER = ("timestamp", "step")
ACTION_KEY = (*SESSION_KEY, *ACTION_ORDER)
ACTION_VALUES = tuple(name for name in ACTIONS_SCHEMA.names if name not in ACTION_KEY)
ACTION_COLUMNS = (*ACTION_KEY, *ACTION_VALUES)

# An impression list is keyed by the action that displays it, and a slot by its position in that list.
LIST_KEY = ACTION_KEY
SLOT_COLUMNS = (*LIST_KEY, "position", "impression")

PAIR_KEY = ("item_id", "other_id")

CLICKOUT = "clickout item"

# Action types whose reference is an item id, keyed by their column name prefix.
ITEM_ACTIONS = {
    "co": CLICKOUT,
    "iid": "interaction item deals",
    "iii": "interaction item image",
    "iif": "interaction item info",
    "iir": "interaction item rating",
    "sfi": "search for item",
}

# Action types whose reference is free text.
TEXT_ACTIONS = (
    "change of sort order",
    "filter selection",
    "search for destination",
    "search for poi",
)

ACTION_TYPES = tuple(sorted([*ITEM_ACTIONS.values(), *TEXT_ACTIONS]))
