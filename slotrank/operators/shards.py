"""Partition lists into shards with roughly equal slot counts, so the exploded slots never need a shuffle.

Each task explodes one shard's lists, joins lookup data to the slots and compares them. Only join keys are shuffled
to a lookup table, and each matching row is returned once per shard that needs it. Lists from the same city tend to
show the same items, so they are co-located. This only reduces shuffle volume: shard assignment does not affect results.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    lit,
    pmod,
    size,
    xxhash64,
    zeroifnull,
)

from slotrank.functions.actions import has_impressions
from slotrank.functions.text import split_list
from slotrank.operators.candidates import expand
from slotrank.operators.joins import SHARD, inner_join
from slotrank.schema import ACTION_ORDER, LIST_KEY

SHARD_SLOTS_SETTING = "spark.slotrank.shardSlots"
DEFAULT_SHARD_SLOTS = 2**16

# Partition key for list windows over sharded slots. Spark's sort compares a prefix of the first column,
# so the most selective column comes first.
SHARDED_LIST_KEY = ("session_id", "is_train", *ACTION_ORDER, SHARD)

# Number of hash buckets for cities, which caps the number of counts that are collected and broadcast.
_CITY_GROUPS = 2**16


def _slot_count() -> Column:
    return zeroifnull(F.sum(size(split_list("impressions"))))


def _n_shards(spark: SparkSession, n_slots: int) -> int:
    slots_per_shard = int(spark.conf.get(SHARD_SLOTS_SETTING, str(DEFAULT_SHARD_SLOTS)))
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(n_slots / slots_per_shard)
    )


def compute_shard_count(lists: DataFrame) -> int:
    """Return the partition count for ``lists`` at the configured slots per shard, at least the default parallelism."""
    return _n_shards(lists.sparkSession, lists.agg(_slot_count()).first()[0])


def _city_group(city: str) -> Column:
    return pmod(xxhash64(city), lit(_CITY_GROUPS)).alias("_cities")


@dataclass(frozen=True)
class ListShards:
    """The non-empty ``lists`` with their ``SHARD`` assignments.

    ``with_shard`` adds that column to any DataFrame derived from these lists, given the name of its city column.
    """

    lists: DataFrame
    n_shards: int
    with_shard: Callable[[DataFrame, str], DataFrame]

    @classmethod
    def of(cls, lists: DataFrame) -> "ListShards":
        """Range-partition lists into even shards by cumulative slot count over city hash buckets.

        A high-volume city can span several shards. ``lists`` is read multiple times.
        """
        spark = lists.sparkSession
        non_empty = lists.filter(has_impressions())
        groups = (
            non_empty.groupBy(_city_group("city"))
            .agg(_slot_count().alias("_size"))
            .toArrow()
            .sort_by("_cities")
        )
        sizes = groups["_size"].to_numpy()
        n_slots = max(1, int(sizes.sum()))
        n_shards = _n_shards(spark, n_slots)
        city_ranges = broadcast(
            spark.createDataFrame(
                groups.append_column("_start", pa.array(np.cumsum(sizes) - sizes))
            )
        )
        offset_sql = f"_start + pmod(xxhash64({', '.join(LIST_KEY)}), _size)"
        shard = expr(f"coalesce(int(({offset_sql}) * {n_shards} DIV {n_slots}), 0)")

        def with_shard(df: DataFrame, city: str) -> DataFrame:
            return (
                df.select("*", _city_group(city))
                .join(city_ranges, "_cities")
                .select(*df.columns, shard.alias(SHARD))
            )

        return cls(with_shard(non_empty, "city"), n_shards, with_shard)

    def slots(self) -> DataFrame:
        """Explode the lists into slots, with one partition per shard.

        Joins to co-partitioned tables and windows over ``SHARDED_LIST_KEY`` preserve this partitioning.
        """
        return expand(self._placed(self.lists))

    def deal_by_item(
        self, lookup_df: DataFrame, context: Sequence[str] = (), **key_mapping: str
    ) -> DataFrame:
        """Select lookup rows with ``needed_by_item`` and co-partition them with the slots using ``beside_slots``."""
        return self.beside_slots(self.needed_by_item(lookup_df, context, **key_mapping))

    def needed_by_item(
        self, lookup_df: DataFrame, context: Sequence[str] = (), **key_mapping: str
    ) -> DataFrame:
        """Return the lookup rows that match each shard's slots on ``item_id`` and the ``context`` columns.

        ``key_mapping`` maps additional join keys in ``lookup_df`` to their column names in the slots.
        """
        join_keys = {
            **dict(zip(context, context)),
            **key_mapping,
            "item_id": "impression",
        }
        slot_keys = self.slots().select(
            SHARD, *(col(slot_col).alias(key) for key, slot_col in join_keys.items())
        )
        return inner_join(slot_keys.distinct(), lookup_df, list(join_keys)).select(
            SHARD, *lookup_df.columns
        )

    def needed_by_list(self, lookup_df: DataFrame, city: str = "city") -> DataFrame:
        """Assign shards to a table with one row per list, using the list key and ``city``. No shuffle is needed."""
        return self.with_shard(lookup_df, city)

    def beside_slots(self, sharded_lookup: DataFrame) -> DataFrame:
        """Co-partition the sharded lookup rows with their slots."""
        # Each shard receives at most one row per slot, so the rows fit in the join's hash table.
        return self._placed(sharded_lookup).hint("shuffle_hash")

    def _placed(self, df: DataFrame) -> DataFrame:
        return df.repartitionById(self.n_shards, SHARD)
