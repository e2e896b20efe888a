"""Data quality checks for the assumptions that the features and the export make about their inputs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    bool_and,
    col,
    count,
    count_distinct,
    count_if,
    exists,
    greatest,
    lit,
    size,
    when,
)

from slotrank.functions.actions import has_impressions, is_clickout
from slotrank.functions.columns import to_indicator
from slotrank.functions.text import parse_price, split_list
from slotrank.operators.recommend import TEMPLATE_KEY
from slotrank.schema import ACTION_KEY, ACTION_TYPES, SESSION_KEY


def _action_checks() -> dict[str, Column]:
    items = col("items")
    prices = col("item_prices")
    has_malformed_price = exists(
        F.slice(prices, 1, size(items)),
        lambda raw_price: parse_price(raw_price).isNull(),
    )
    list_checks = {
        "n_no_slots": ~has_impressions(),
        "n_bad_price": (size(prices) < size(items)) | has_malformed_price,
        "n_item_twice": size(array_distinct(items)) < size(items),
        "n_not_listed": has_impressions() & ~array_contains(items, col("reference")),
    }
    return {
        "n_unknown_type": ~col("action_type").isin(*ACTION_TYPES),
        "n_clickouts": is_clickout(),
        **{name: is_clickout() & check for name, check in list_checks.items()},
    }


def build_log_quality_report(actions: DataFrame) -> DataFrame:
    """Report each log's raw row count and how many distinct actions, lists and sessions fail each check."""
    checks = _action_checks()
    parsed = actions.withColumns(
        {"items": split_list("impressions"), "item_prices": split_list("prices")}
    )
    per_action = parsed.groupBy(*ACTION_KEY).agg(
        count("*").alias("n_rows"),
        lit(1).alias("n_actions"),
        *[F.max(to_indicator(check)).alias(name) for name, check in checks.items()],
    )
    totals = [F.sum(name).alias(name) for name in ("n_rows", "n_actions", *checks)]
    per_session = per_action.groupBy(*SESSION_KEY).agg(
        *totals, count_distinct("step").alias("n_steps")
    )
    per_session = per_session.withColumn(
        "n_logs", count("*").over(Window.partitionBy("session_id"))
    )
    return per_session.groupBy("is_train").agg(
        *totals,
        count("*").alias("n_sessions"),
        count_if(col("n_steps") < col("n_actions")).alias("n_step_repeated"),
        count_if(col("n_clickouts") == 0).alias("n_no_clickout"),
        count_if(col("n_logs") > 1).alias("n_in_both"),
    )


def check_template_coverage(template: DataFrame, targets: DataFrame) -> DataFrame:
    """Reconcile the template with the test targets, returning both row counts and a ``status`` for each key."""
    template_counts = template.groupBy(*TEMPLATE_KEY).agg(
        count("*").alias("n_template_rows")
    )
    target_counts = targets.groupBy(*TEMPLATE_KEY).agg(
        count("*").alias("n_targets"), bool_and(has_impressions()).alias("shown")
    )
    joined = template_counts.join(target_counts, list(TEMPLATE_KEY), "full").fillna(
        0, ["n_template_rows", "n_targets"]
    )
    status = (
        when(col("n_targets") == 0, "no_target")
        .when(col("n_template_rows") == 0, "not_in_template")
        .when(greatest("n_targets", "n_template_rows") > 1, "repeated")
        .when(~col("shown"), "no_list")
        .otherwise("ok")
    )
    return joined.withColumn("status", status).drop("shown")
