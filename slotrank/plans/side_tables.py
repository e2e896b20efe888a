"""Features that do not depend on a slot's position in its list, each staged at its own grain."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from slotrank.functions.actions import has_impressions
from slotrank.operators import (
    catalogue,
    co_clicks,
    context,
    items,
    sessions,
    shares,
    transitions,
)
from slotrank.operators.candidates import expand
from slotrank.operators.embedding import project_onto_basis, tag_basis
from slotrank.operators.joins import join_lookup_tables
from slotrank.operators.log import build_log, clicks, targets
from slotrank.plans.bucketed_log import BucketedLog
from slotrank.plans.model_inputs import INTERACTION_RATIOS
from slotrank.schema import LIST_KEY, SESSION_KEY
from slotrank.session import job_pool
from slotrank.sources.staging import stage

# Struct columns for the features that the per-list windows do not read. The windows sort each slot a dozen times,
# and a struct is copied as one block of bytes instead of field by field.
INTERACTION_STRUCT = "_attention"
ITEM_STRUCT = "_item"
TARGET_STRUCT = "_target"
STRUCT_COLUMNS = (INTERACTION_STRUCT, ITEM_STRUCT, TARGET_STRUCT)

_LOOKUP_KEYS = ("city", "platform", "tsh24", "last_reference")
_LIST_COLUMNS = (
    "reference",
    "impressions",
    "prices",
    "last_timestamp",
    "last_last_reference",
    *_LOOKUP_KEYS,
)
_TARGET_CONTEXT = ("user_id", "platform", "city", "device", "sub_step")


# Platform and day have low cardinality, so their click shares are stored in the item table to avoid extra joins.
MAPPED_SHARES = {"ctrbyplatform": "platform", "ctrbytsh24": "tsh24"}


@dataclass(frozen=True)
class TagSpace:
    """The encoding of the catalogue features: the tag flag vocabulary and the ``tag_basis`` of the embedding."""

    vocabulary: Sequence[str]
    basis: DataFrame


@dataclass(frozen=True)
class SideTables:
    """Feature lookup tables. ``lists`` holds the targets with only the columns needed to explode and join them."""

    lists: DataFrame
    tags: TagSpace
    items: DataFrame
    targets: DataFrame
    attention: DataFrame
    transitions: DataFrame
    city_shares: DataFrame


def _pack_into_struct(
    df: DataFrame, struct_name: str, flat_cols: Sequence[str]
) -> DataFrame:
    return df.select(
        *flat_cols,
        struct(*[name for name in df.columns if name not in flat_cols]).alias(
            struct_name
        ),
    )


def _build_catalogue_table(
    items_df: DataFrame, vocabulary: Sequence[str] | None, basis: DataFrame | None
) -> tuple[DataFrame, TagSpace]:
    tags_df = stage(catalogue.item_tags(items_df), "item-tags")
    vocabulary = catalogue.tag_vocabulary(tags_df) if vocabulary is None else vocabulary
    basis = tag_basis(tags_df) if basis is None else basis
    flags = catalogue.with_tag_flags(tags_df, vocabulary).select(
        "item_id", col("tag_flags").cast("array<tinyint>")
    )
    table = join_lookup_tables(
        ["item_id"],
        catalogue.quality_levels(items_df),
        flags,
        project_onto_basis(tags_df, basis),
    )
    return stage(table, "catalogue"), TagSpace(vocabulary, basis)


def _build_item_table(log: DataFrame, catalogue_df: DataFrame) -> DataFrame:
    action_stats = items.aggregate_item_actions(
        log,
        *items.click_count_aggregates(),
        *items.dwell_time_aggregates(),
        *items.time_gap_aggregates(),
        *items.action_rate_aggregates(),
    )
    table = join_lookup_tables(
        ["item_id"],
        items.compute_mean_prices(expand(targets(log))),
        items.exposure(expand(log)).select("item_id", "impsocre"),
        items.compute_dropout_rates(sessions.count_interactions(log)),
        shares.compute_segment_click_shares(clicks(log), catalogue_df),
        items.with_popularity_index(action_stats),
        catalogue_df,
        *(
            shares.collect_shares_by_item(
                shares.compute_click_shares(clicks(log), [key], name)
            )
            for name, key in MAPPED_SHARES.items()
        ),
    )
    flat_cols = [
        "item_id",
        "cocntall",
        *catalogue.UNKNOWN_SEGMENT,
        *items.ACTION_RATES,
        *MAPPED_SHARES,
    ]
    return _pack_into_struct(table, ITEM_STRUCT, flat_cols)


def _build_target_table(log: DataFrame) -> DataFrame:
    session_features = join_lookup_tables(
        SESSION_KEY,
        sessions.compute_activity_stats(log),
        sessions.first_action(log),
        sessions.compute_click_stats(clicks(log)),
    )
    table = (
        targets(log)
        .filter(has_impressions())
        .transform(context.with_place_frequencies, log)
        .transform(sessions.with_session_table, session_features)
        .transform(context.with_context_flags)
        .transform(context.with_durations)
        .transform(context.with_previous_action)
        .drop(*set(log.columns) - {*LIST_KEY, *_TARGET_CONTEXT})
    )
    return _pack_into_struct(table, TARGET_STRUCT, LIST_KEY)


def _build_interaction_table(log: DataFrame) -> DataFrame:
    """Build the interaction features and co-click score for each session and item."""
    join_key = [*SESSION_KEY, "item_id"]
    interactions = sessions.attention(
        sessions.count_interactions(log), INTERACTION_RATIOS
    )
    scores = co_clicks.co_click_scores(
        expand(targets(log)), co_clicks.CoClickGraph(clicks(log))
    )
    return _pack_into_struct(
        interactions, INTERACTION_STRUCT, [*join_key, "clickouted"]
    ).join(scores, join_key, "full")


def build_side_tables(
    actions: DataFrame | BucketedLog,
    items_df: DataFrame,
    vocabulary: Sequence[str] | None = None,
    basis: DataFrame | None = None,
) -> SideTables:
    """Stage the ordered log and the catalogue features, then stage all side tables concurrently."""
    with job_pool(items_df.sparkSession) as submit:
        catalogue_job = submit(_build_catalogue_table, items_df, vocabulary, basis)
        ordered_log = (
            actions.ordered()
            if isinstance(actions, BucketedLog)
            else build_log(actions)
        )
        log = stage(ordered_log, "log", partition_by=["is_y"])
        log_with_period = shares.with_period(log, log)
        clicks_df = clicks(log)
        lists = targets(log_with_period).select(*LIST_KEY, *_LIST_COLUMNS)
        builders: dict[str, Callable[[], DataFrame]] = {
            "attention": lambda: _build_interaction_table(log),
            "items": lambda: _build_item_table(
                log_with_period, catalogue_job.result()[0]
            ),
            "targets": lambda: _build_target_table(log),
            "transitions": lambda: transitions.build_transition_table(clicks_df).drop(
                "prior", "posterior"
            ),
            "city_shares": lambda: shares.compute_click_shares(
                clicks_df, ["city"], "ctrbycity"
            ),
        }
        jobs = {
            name: submit(
                lambda table_name: stage(builders[table_name](), table_name), name
            )
            for name in builders
        }
        return SideTables(
            lists,
            catalogue_job.result()[1],
            **{name: job.result() for name, job in jobs.items()},
        )
