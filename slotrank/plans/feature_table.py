"""Build the labelled feature table, with one row per displayed item of each target.

The log is sorted once and staged. Features are computed at their own grain as side tables, whose rows are then
distributed to shards of complete lists. This lets the much larger slot table be built and written without a
shuffle. The staged log, the side tables and their shuffle files are deleted before that write.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from slotrank.functions.columns import quoted
from slotrank.learning.binning import feature_vector
from slotrank.operators import (
    candidates,
    catalogue,
    context,
    in_list,
    items,
    sessions,
    shares,
    transitions,
)
from slotrank.operators.embedding import embedding_columns
from slotrank.operators.joins import SHARD, attach, attach_by_item, with_defaults
from slotrank.operators.log import build_log, clicks, mark_clickouts, targets
from slotrank.operators.shards import SHARDED_LIST_KEY, ListShards
from slotrank.plans.bucketed_log import BucketedLog
from slotrank.plans.model_inputs import get_feature_families, tag_columns
from slotrank.plans.side_tables import (
    STRUCT_COLUMNS,
    ITEM_STRUCT,
    MAPPED_SHARES,
    TARGET_STRUCT,
    SideTables,
    TagSpace,
    build_side_tables,
)
from slotrank.schema import LIST_KEY, SESSION_KEY, SLOT_COLUMNS
from slotrank.session import zstd_compression, job_pool, eager_shuffle_cleanup
from slotrank.sources.staging import StageFunction, new_folder, scratch
from slotrank.sources.tables import StoredTable

TOP_SIGNALS = (
    "pos_rate",
    "elapsed_time",
    "elapsed_time_between_is_last",
    "price_norm",
    "clickouted_price_diff",
)

_DEFAULTS = {
    **items.DEFAULTS,
    **sessions.INTERACTION_DEFAULTS,
    **catalogue.UNKNOWN_LEVELS,
    **dict.fromkeys(embedding_columns(), 0.0),
}


@dataclass(frozen=True)
class FeatureTable:
    """The stored feature ``rows`` and the names of the model's input columns.

    ``path`` is a plain Parquet folder containing only these rows, for use by external readers.
    """

    rows: DataFrame
    families: Mapping[str, Sequence[str]]
    tags: TagSpace
    path: str

    @property
    def inputs(self) -> list[str]:
        return [name for family in self.families.values() for name in family]

    def count_lists(self, condition: Column) -> int:
        return self.rows.filter(condition & (col("position") == 0)).count()

    def vectors(self) -> DataFrame:
        """Return the IDs, the label and the ``inputs`` assembled into a feature vector for training and scoring."""
        return self.rows.select(
            *SLOT_COLUMNS, "clicked", feature_vector(self.inputs).alias("features")
        )


@dataclass(frozen=True)
class DealtTables:
    """The sharded lists and the side table rows each shard needs, keyed by table name."""

    shards: ListShards
    tables: Mapping[str, DataFrame]

    @classmethod
    def of(cls, side_tables: SideTables) -> "DealtTables":
        shards = ListShards.of(side_tables.lists)
        tables = {
            "attention": shards.needed_by_item(side_tables.attention, SESSION_KEY),
            "transitions": shards.needed_by_item(
                side_tables.transitions, prev_item_id="last_reference"
            ),
            "items": shards.needed_by_item(side_tables.items),
            "city_shares": shards.needed_by_item(side_tables.city_shares, ["city"]),
            "targets": shards.needed_by_list(
                side_tables.targets, city=f"{TARGET_STRUCT}.city"
            ),
        }
        return cls(shards, tables)

    def staged(self, stage_fn: StageFunction) -> "DealtTables":
        """Return a materialised copy that no longer depends on the side tables or the slot key shuffles."""
        with job_pool(self.shards.lists.sparkSession) as submit:
            futures = {
                name: submit(stage_fn, df, f"dealt-{name}")
                for name, df in self.tables.items()
            }
            shards = replace(
                self.shards, lists=stage_fn(self.shards.lists, "dealt-lists")
            )
        return DealtTables(
            shards, {name: future.result() for name, future in futures.items()}
        )


def assemble_features(side_tables: SideTables | DealtTables) -> DataFrame:
    """Return the slots with all features. Only slot keys are shuffled, and only if the tables are not yet sharded."""
    sharded = (
        side_tables
        if isinstance(side_tables, DealtTables)
        else DealtTables.of(side_tables)
    )
    key = SHARDED_LIST_KEY
    tables = {
        name: sharded.shards.beside_slots(df) for name, df in sharded.tables.items()
    }
    enriched_slots = (
        sharded.shards.slots()
        .transform(shares.with_click_share, tables["city_shares"])
        .drop("reference", "city")
        .transform(transitions.with_transition_score, tables["transitions"])
        .transform(sessions.with_attention, tables["attention"])
        .transform(
            attach_by_item, tables["items"].drop(ITEM_STRUCT), defaults=_DEFAULTS
        )
        .withColumns(
            {
                name: shares.lookup_share(name, column)
                for name, column in MAPPED_SHARES.items()
            }
        )
        .drop("platform")
    )
    window_features = {
        **in_list.ranks(["ctrbycity", "ctrbyplatform", *items.ACTION_RATES], key=key),
        **in_list.peer_price_zscores(key=key),
        **in_list.price_rank_features(key=key),
        **in_list.zscores("cocntall", key=key),
        **in_list.co_click_score_stats(key=key),
        **in_list.last_item(key=key),
        **in_list.neighbour_features("clickouted", col("clickouted"), key=key),
        **in_list.neighbour_features("is_last", in_list.is_last_item(), key=key),
    }
    # Each sort buffers a copy of the task's slots, so item features that no window reads are joined last.
    return (
        enriched_slots.select(*LIST_KEY, *enriched_slots.drop(*LIST_KEY).columns)
        .withColumns(window_features)
        .transform(
            attach_by_item, tables["items"].select(SHARD, "item_id", ITEM_STRUCT)
        )
        .transform(attach, tables["targets"], LIST_KEY)
        .select("*", *[f"{struct_name}.*" for struct_name in STRUCT_COLUMNS])
        .drop(SHARD, *STRUCT_COLUMNS)
        .transform(with_defaults, _DEFAULTS)
        .transform(sessions.with_habit_differences)
        .transform(items.with_discount_rate)
    )


def build_feature_table(
    actions: DataFrame | BucketedLog,
    items_df: DataFrame,
    path: str | None = None,
    vocabulary: Sequence[str] | None = None,
    basis: DataFrame | None = None,
) -> FeatureTable:
    """Build all features and overwrite the table at ``path``, partitioned by ``is_train``.

    Without ``path``, the table is written to the shared folder. To score with an existing model, pass the
    ``vocabulary`` and ``basis`` of its ``TagSpace``; by default both are derived from the catalogue.
    """
    spark = items_df.sparkSession
    table = StoredTable(
        spark, path or new_folder(spark, "features"), partition_by=["is_train"]
    )
    basis_table = StoredTable(spark, new_folder(spark, "tag-basis"))
    with scratch(spark), eager_shuffle_cleanup(spark), zstd_compression(spark):
        with scratch(spark) as stage_result:
            side_tables = build_side_tables(actions, items_df, vocabulary, basis)
            tags = TagSpace(
                side_tables.tags.vocabulary, basis_table.replace(side_tables.tags.basis)
            )
            sharded = DealtTables.of(side_tables).staged(stage_result)
        features_df = assemble_features(sharded)
        flag_names = tag_columns(tags.vocabulary, taken=features_df.columns)
        flag_exprs = [
            f"coalesce(tag_flags[{index}], 0) AS {quoted(name)}"
            for index, name in enumerate(flag_names)
        ]
        stored_df = table.replace(
            features_df.selectExpr("*", *flag_exprs).drop("tag_flags")
        )
    return FeatureTable(
        stored_df, get_feature_families(flag_names), tags, table.data_path()
    )


def build_top_signal_table(actions: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with labelled slots and only the ``TOP_SIGNALS``, which need no item lookups."""
    click_stats = sessions.compute_click_stats(clicks(mark_clickouts(actions)))
    slots = (
        targets(build_log(actions))
        .transform(context.with_previous_action)
        .transform(sessions.with_session_table, click_stats)
        .transform(candidates.expand)
        .withColumns(
            {**in_list.last_item(), **in_list.zscores("price", population=True)}
        )
        .transform(sessions.with_habit_differences)
    )
    table = StoredTable(actions.sparkSession, path, partition_by=["is_train"])
    return table.replace(slots.select(*SLOT_COLUMNS, "clicked", *TOP_SIGNALS))
