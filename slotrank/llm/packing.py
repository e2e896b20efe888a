"""Constrained best-fit packing of documents into training sequences, without truncation (Ding et al., 2024).

A document is split only if it exceeds the sequence length. A sequence holds at most one piece per duplicate cluster
and a limited number per source. Open sequences are sorted by free space, and each tracks two bitmaps: the sources
that have reached their limit and the clusters it contains. Pieces are placed longest first. The search starts at
the smallest free space that fits and scans forward until neither bitmap conflicts, giving the tightest valid fit.

Pieces are hash-partitioned into shards of a fixed expected size that are packed independently. That spreads a hot
source or a large cluster evenly, and bounds a task's time and memory at any corpus size. Each shard leaves some
underfilled sequences, so further sharded passes regroup those and repack their pieces.
"""

import math
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    xxhash64,
)

from slotrank.sources.staging import stage

SEQUENCE_TOKENS = 2048
SHARD_PIECES = 2**12
MIN_FILL = 0.9

_SHARD_SHIFT = 32
_PLACEMENT_COLUMNS = ["sequence_id", "sequence_offset", "sequence_tokens"]


@dataclass
class _Sequence:
    n_tokens: int = 0
    closed_sources: int = 0
    clusters: int = 0
    pieces_by_source: Counter = field(default_factory=Counter)


def pack_best_fit(
    sizes: list[int],
    sources: list[int],
    clusters: list[int],
    capacity: int,
    max_per_source: int | None,
) -> list[tuple[int, int]]:
    """Pack pieces in the given order and return each one's (sequence index, offset). Ties go to the oldest sequence.

    ``sources`` and ``clusters`` hold a single-bit mask for each piece, or 0 if the piece has no conflicts.
    """
    sequences: list[_Sequence] = []
    by_free_space: list[tuple[int, int]] = []
    placements = []
    for size, source, cluster in zip(sizes, sources, clusters):
        for position in range(
            bisect_left(by_free_space, (size, 0)), len(by_free_space)
        ):
            seq_index = by_free_space[position][1]
            sequence = sequences[seq_index]
            if not (sequence.closed_sources & source or sequence.clusters & cluster):
                del by_free_space[position]
                break
        else:
            seq_index, sequence = len(sequences), _Sequence()
            sequences.append(sequence)
        placements.append((seq_index, sequence.n_tokens))
        sequence.n_tokens += size
        sequence.clusters |= cluster
        sequence.pieces_by_source[source] += 1
        if sequence.pieces_by_source[source] == max_per_source:
            sequence.closed_sources |= source
        if sequence.n_tokens < capacity:
            insort(by_free_space, (capacity - sequence.n_tokens, seq_index))
    return placements


def _conflict_bits(values: pa.ChunkedArray) -> list[int]:
    """Map each non-null value that occurs more than once in the shard to a unique bit, and all others to 0."""
    keys = values.to_pylist()
    duplicate_keys = [
        key for key, count in Counter(keys).items() if count > 1 and key is not None
    ]
    bits = {key: 1 << index for index, key in enumerate(duplicate_keys)}
    return [bits.get(key, 0) for key in keys]


def _pack_shard(
    pieces: pa.Table, capacity: int, max_per_source: int | None
) -> pa.Table:
    tiebreakers = [
        (name, "ascending") for name in ("doc_id", "piece", "source", "cluster")
    ]
    pieces = pieces.sort_by([("n_tokens", "descending"), *tiebreakers])
    non_empty = pieces[: np.count_nonzero(pieces["n_tokens"])]
    conflicts = _conflict_bits(non_empty["source"]), _conflict_bits(
        non_empty["cluster"]
    )
    placements = pack_best_fit(
        non_empty["n_tokens"].to_pylist(), *conflicts, capacity, max_per_source
    )
    first_id = pieces["shard"][0].as_py() << _SHARD_SHIFT
    null_padding = [None] * (len(pieces) - len(non_empty))
    ids = pa.array(
        [first_id + seq_index for seq_index, _ in placements] + null_padding, pa.int64()
    )
    offsets = pa.array([offset for _, offset in placements] + null_padding, pa.int64())
    ends = {
        seq_index: offset + size
        for (seq_index, offset), size in zip(
            placements, non_empty["n_tokens"].to_pylist()
        )
    }
    totals = pa.array(
        [ends[seq_index] for seq_index, _ in placements] + null_padding, pa.int64()
    )
    pieces = pieces.drop_columns("shard")
    return pa.table(
        [*pieces.columns, ids, offsets, totals],
        [*pieces.column_names, *_PLACEMENT_COLUMNS],
    )


def _sequence_count_lower_bound(
    pieces: pa.Table, capacity: int, max_per_source: int | None
) -> int:
    """Return a lower bound on the number of sequences needed to pack these non-empty pieces."""
    bounds = [sum(pieces["n_tokens"].to_pylist()) / capacity]
    for name, limit in (("source", max_per_source or math.inf), ("cluster", 1)):
        bounds += [
            count / limit
            for count in Counter(pieces[name].drop_null().to_pylist()).values()
        ]
    return math.ceil(max(bounds))


def _repack_shard(
    pieces: pa.Table, capacity: int, max_per_source: int | None
) -> pa.Table:
    """Repack the pieces of whole sequences, keeping the existing placement unless the new one uses fewer sequences."""
    n_sequences = len(pieces["sequence_id"].unique())
    if n_sequences > _sequence_count_lower_bound(pieces, capacity, max_per_source):
        repacked = _pack_shard(
            pieces.drop_columns(_PLACEMENT_COLUMNS), capacity, max_per_source
        )
        if len(repacked["sequence_id"].unique()) < n_sequences:
            return repacked
    return pieces.drop_columns("shard")


def _pack_by_shard(
    sharded: DataFrame, pack: Callable[[pa.Table], pa.Table], partitions: int
) -> DataFrame:
    """Apply ``pack`` to each ``shard`` and return the pieces with their ``_PLACEMENT_COLUMNS``."""
    template = sharded.drop("shard").withColumns(
        dict.fromkeys(_PLACEMENT_COLUMNS, lit(None).cast("long"))
    )
    # Packing is CPU-heavy relative to the data size, so repartition explicitly to prevent AQE coalescing.
    return (
        sharded.repartition(partitions, "shard")
        .groupBy("shard")
        .applyInArrow(pack, template.schema.toNullable())
    )


def _repack_underfilled(
    packed: DataFrame,
    n_shards: int,
    repack: Callable[[pa.Table], pa.Table],
    min_tokens: float,
    shard_pieces: int,
    partitions: int,
) -> DataFrame:
    """Repeatedly hash whole sequences below ``min_tokens`` into shards with unused IDs and ``repack`` them."""
    is_underfilled = coalesce(col("sequence_tokens") < min_tokens, lit(False))
    finalized = []
    first_shard = 0
    prev_count = math.inf
    while n_shards > 1:
        packed = stage(packed, "packed-pieces")
        underfilled = packed.filter(is_underfilled)
        n_pieces, n_sequences = underfilled.agg(
            F.count("*"), count_if(col("sequence_offset") == 0)
        ).first()
        if n_sequences < 2 or n_sequences == prev_count:
            break
        finalized.append(packed.filter(~is_underfilled))
        first_shard = first_shard + n_shards
        n_shards = math.ceil(n_pieces / shard_pieces)
        prev_count = n_sequences
        shard = first_shard + pmod(xxhash64("sequence_id"), lit(n_shards))
        packed = _pack_by_shard(
            underfilled.withColumn("shard", shard), repack, partitions
        )
    return reduce(DataFrame.unionByName, finalized, packed)


def _replicate_rows(
    row_counts: DataFrame, block_rows: int, partitions: int
) -> DataFrame:
    """Repeat each row ``count`` times with a ``copy`` number. High-count rows are spread across tasks in blocks."""
    count, first = col("count"), col("first_copy")
    single_block = row_counts.filter(count <= block_rows).withColumn(
        "first_copy", lit(1)
    )
    block_starts = explode(F.sequence(lit(1), count, lit(block_rows)))
    multi_block = row_counts.filter(count > block_rows).withColumn(
        "first_copy", block_starts
    )
    blocks = single_block.unionByName(
        multi_block.repartition(partitions, *multi_block.columns)
    )
    return blocks.withColumn(
        "copy", explode(F.sequence(first, least(first + block_rows - 1, count)))
    )


def pack_documents(
    docs: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    max_per_source: int | None = 1,
    shard_pieces: int = SHARD_PIECES,
    min_fill: float = MIN_FILL,
) -> DataFrame:
    """Pack documents (doc_id, n_tokens, source, cluster) into sequences of ``capacity`` tokens, without truncation.

    The result has one row per piece: ``doc_id``, ``source``, ``cluster``, the ``piece`` number, its ``token_start``
    in the document and its ``n_tokens``, then its ``sequence_id`` and ``sequence_offset``. ``max_per_source=None``
    disables the per-source limit, which is needed to fill sequences when a corpus has few sources.

    Best fit applies within each shard of about ``shard_pieces`` pieces. Sequences with a fill ratio below ``min_fill``
    are repacked across shards until they all share one shard or a pass stops reducing their count, for example
    when a dominant source prevents merging. Repacking never increases the number of sequences.

    A document with a zero or null token count becomes one empty piece with no sequence. A null source or cluster
    never conflicts. Pieces of equal size are placed in doc_id order. Duplicate rows and null IDs are packed
    like any other row, other columns are ignored, and empty input gives an empty result.
    """
    if min(capacity, shard_pieces, 1 if max_per_source is None else max_per_source) < 1:
        raise ValueError("capacity, max_per_source and shard_pieces must be positive")
    total = greatest(col("n_tokens").cast("long"), lit(0))
    start = col("token_start")
    row_counts = stage(
        docs.groupBy("doc_id", "source", "cluster", total.alias("total")).count(),
        "document-sizes",
    )
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    starts = F.sequence(lit(0), greatest(col("total") - 1, lit(0)), lit(capacity))
    pieces = (
        _replicate_rows(row_counts, shard_pieces, partitions)
        .withColumn("token_start", explode(starts))
        .withColumn("piece", (start / capacity).cast("int"))
        .withColumn("n_tokens", least(col("total") - start, lit(capacity)))
    )
    n_shards = max(1, math.ceil(pieces.count() / shard_pieces))
    shard = pmod(
        xxhash64("doc_id", "source", "cluster", "total", "copy", "piece"), lit(n_shards)
    )
    sharded = pieces.select(
        "doc_id",
        "source",
        "cluster",
        "piece",
        "token_start",
        "n_tokens",
        shard.alias("shard"),
    )
    packed = _pack_by_shard(
        sharded, lambda table: _pack_shard(table, capacity, max_per_source), partitions
    )

    def repack(table: pa.Table) -> pa.Table:
        return _repack_shard(table, capacity, max_per_source)

    repacked = _repack_underfilled(
        packed, n_shards, repack, min_fill * capacity, shard_pieces, partitions
    )
    return repacked.drop("sequence_tokens")
