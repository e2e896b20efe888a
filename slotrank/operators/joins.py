"""Join helpers that tolerate skewed keys."""

import zlib
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    xxhash64,
)

Defaults = Mapping[str, int | float | str]

TILE_ROWS = 128

# Column holding the partition that ``shards.ListShards`` assigned to a row.
SHARD = "_shard"

# Maximum size of a broadcast Bloom filter in 64-bit words, regardless of key count. At the default, the false
# positive rate is 1% at five million keys and 50% at thirty million.
BLOOM_WORDS_SETTING = "spark.slotrank.bloomWords"
DEFAULT_BLOOM_WORDS = 2**20

_BLOOM_BITS_PER_KEY = 4


def _lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Run a null-safe join that lets adaptive query execution (AQE) broadcast a small table or split a hot key.

    Spark splits a skewed partition only if both sides come directly from a shuffle and nothing downstream
    relies on their partitioning. A plain join to an aggregate on the same keys does not qualify. Adding a hash
    with a table-specific salt to the join key gives a partitioning no adjacent operator shares, which always does.

    A sharded table is joined shard by shard, reusing the existing partitioning of ``rows``.
    """
    key_types = [[dict(side.dtypes)[key] for key in keys] for side in (rows, table)]
    if key_types[0] != key_types[1]:
        raise TypeError(
            f"Keys {list(keys)} must have the same types on both sides to hash alike, not {key_types}"
        )
    aliases = {key: f"_lookup_{key}" for key in keys}
    salt = zlib.crc32(repr((how, table.columns)).encode())
    hash_condition = f"xxhash64({salt}, {', '.join(aliases)}) = xxhash64({salt}, {', '.join(aliases.values())})"
    join_condition = " AND ".join(
        [hash_condition, *(f"{key} <=> {alias}" for key, alias in aliases.items())]
    )
    if SHARD in table.columns:
        aliases[SHARD] = f"_lookup{SHARD}"
        join_condition += f" AND {SHARD} = {aliases[SHARD]}"
    return rows.join(table.withColumnsRenamed(aliases), expr(join_condition), how).drop(
        *aliases.values()
    )


def with_defaults(rows: DataFrame, defaults: Defaults) -> DataFrame:
    """Fill nulls in the columns of ``rows`` that have a default."""
    fill_values = {name: defaults[name] for name in rows.columns if name in defaults}
    return rows.fillna(fill_values) if fill_values else rows


def attach(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    defaults: Defaults | None = None,
) -> DataFrame:
    """Left join ``table``, which must have one row per key. Unmatched rows get ``defaults`` or null."""
    table_defaults = {
        name: value for name, value in (defaults or {}).items() if name in table.columns
    }
    return with_defaults(_lookup(rows, table, keys, "left"), table_defaults)


def inner_join(rows: DataFrame, table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run a null-safe inner join on ``keys``."""
    return _lookup(rows, table, keys, "inner")


def split_by_bloom_filter(
    rows: DataFrame, key: Sequence[Column | str], filter_keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without shuffling them, into those whose ``key`` may be in ``filter_keys`` and the rest.

    Builds a Bloom filter from ``filter_keys`` in which each key sets a few bits of one word. Only nonzero words are
    broadcast, so a small key set is cheap. Keys must have the same types on both sides. Matching is null-safe.
    """
    n_words = int(
        rows.sparkSession.conf.get(BLOOM_WORDS_SETTING, str(DEFAULT_BLOOM_WORDS))
    )

    def get_word_and_mask(digest: Column) -> tuple[Column, Column]:
        positions = (
            shiftrightunsigned(digest, 58 - 6 * probe) % 64
            for probe in range(_BLOOM_BITS_PER_KEY)
        )
        bits = (
            call_function("shiftleft", lit(1).cast("long"), position.cast("int"))
            for position in positions
        )
        return pmod(digest, lit(n_words)), reduce(
            lambda acc, bit: acc.bitwiseOR(bit), bits
        )

    word, mask = get_word_and_mask(xxhash64(*filter_keys.columns))
    bloom = broadcast(
        filter_keys.groupBy(word.alias("_bloom_word")).agg(
            bit_or(mask).alias("_bloom_bits")
        )
    )
    word, mask = get_word_and_mask(xxhash64(*key))
    might_contain = (word == bloom["_bloom_word"]) & (
        bloom["_bloom_bits"].bitwiseAND(mask) == mask
    )
    return rows.join(bloom, might_contain, "left_semi"), rows.join(
        bloom, might_contain, "left_anti"
    )


def semi_join(rows: DataFrame, table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key is in ``table``, which is read twice. Only rows passing a Bloom filter are shuffled."""
    candidates, _ = split_by_bloom_filter(rows, keys, table.select(*keys))
    return _lookup(candidates, table.select(*keys).distinct(), keys, "left_semi")


def anti_join(rows: DataFrame, table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key is not in ``table``."""
    return _lookup(rows, table.select(*keys).distinct(), keys, "left_anti")


def attach_by_item(
    slots: DataFrame,
    table: DataFrame,
    context: Sequence[str] = (),
    defaults: Defaults | None = None,
) -> DataFrame:
    """Left join a table keyed by ``item_id`` and the ``context`` columns to the slots."""
    return attach(
        slots,
        table.withColumnRenamed("item_id", "impression"),
        [*context, "impression"],
        defaults,
    )


def join_lookup_tables(
    keys: Sequence[str], first: DataFrame, *others: DataFrame
) -> DataFrame:
    """Left join tables with one row per key onto ``first``, so that a large table needs only one lookup join."""
    return reduce(
        lambda left, right: left.join(right, list(keys), "left"), others, first
    )


def tiled_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Run a salted many-to-many join that distributes hot keys across all tasks.

    A key with more than ``tile_rows`` rows on either side is split into a grid. Each left row is replicated across
    one row of tiles and each right row across one column, so each pair is joined exactly once.
    """

    def count_buckets(side: DataFrame, name: str) -> DataFrame:
        return (
            side.groupBy(*keys)
            .agg(ceil(count("*") / tile_rows).alias(name))
            .filter(col(name) > 1)
        )

    grid_sizes = count_buckets(left, "_n_rows").join(
        count_buckets(right, "_n_columns"), list(keys), "full"
    )
    tile_key = [*keys, "_row", "_column"]
    # The output is far larger than the input, so set the partition count explicitly to prevent AQE coalescing.
    partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def salt_and_replicate(
        side: DataFrame, salt_column: str, replica_column: str
    ) -> DataFrame:
        with_grid_sizes = attach(
            side, grid_sizes, keys, {"_n_rows": 1, "_n_columns": 1}
        )
        salted_rows = with_grid_sizes.select(
            *side.columns,
            pmod(xxhash64(*side.columns), col(f"_n{salt_column}s")).alias(salt_column),
            explode(sequence(lit(0), col(f"_n{replica_column}s") - 1)).alias(
                replica_column
            ),
        )
        return salted_rows.repartition(partitions, *tile_key)

    return (
        salt_and_replicate(left, "_row", "_column")
        .join(salt_and_replicate(right, "_column", "_row"), tile_key)
        .drop("_row", "_column")
    )
