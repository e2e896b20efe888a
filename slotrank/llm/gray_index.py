"""An exact Hamming-distance self-join on a Gray-ordered hierarchical index (after Tang et al., 2015).

Fingerprints that are close in Gray rank share most bits. Each index node covers a contiguous range of the sorted
fingerprints and stores their common bits, excluding those already stored by its ancestors. A search accumulates the
Hamming distance to these patterns as it descends, and prunes a subtree once the distance exceeds the radius.

Spark builds the top of the hierarchy. If a group is too large for one task, its varying bits are assigned round-robin
to radius + 1 masks. Two fingerprints within the radius match under at least one mask, so grouping by each masked
pattern misses no pair. This repeats until all groups are small, regardless of cluster density. Spark then sorts the
groups by Gray rank, and tasks build and search the lower levels.
"""

from collections.abc import Iterable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_and,
    bit_count,
    bit_or,
    col,
    count,
    explode,
    lit,
    shiftrightunsigned,
    transform,
    xxhash64,
)

from slotrank.llm.expressions import constant, indices
from slotrank.llm.ragged import lengths_to_offsets, run_starts
from slotrank.operators.joins import anti_join, inner_join
from slotrank.sources.staging import stage

BITS = 64
MAX_GROUP_ROWS = 2**15

_FAN_OUT = 4
_BATCH_ROWS = 2**16
_FRONTIER_ROWS = 2**16


class Level(NamedTuple):
    """An index level. Node ``i`` fixes bits ``masks[i]`` to ``patterns[i]`` and has ``children[i]:children[i + 1]``."""

    masks: np.ndarray
    patterns: np.ndarray
    children: np.ndarray | None


def gray_rank(code: Column) -> Column:
    """Return the rank of a 64-bit word in the reflected Gray code, offset to sort as a signed integer."""
    for shift in (1, 2, 4, 8, 16, 32):
        code = code.bitwiseXOR(shiftrightunsigned(code, shift))
    return code.bitwiseXOR(-(2**63))


def build_index(codes: np.ndarray, trees: np.ndarray) -> list[Level]:
    """Build a tree per run of ``codes`` sharing an ID in ``trees`` (0, 1, ...) and return the levels, roots first."""
    levels: list[Level] = []
    and_bits, or_bits, children = codes, codes, None
    while len(trees) > trees[-1] + 1:
        positions = np.arange(len(trees)) - np.flatnonzero(run_starts(trees))[trees]
        starts = np.flatnonzero(positions % _FAN_OUT == 0)
        parent_and = np.bitwise_and.reduceat(and_bits, starts)
        parent_or = np.bitwise_or.reduceat(or_bits, starts)
        bounds = np.append(starts, len(trees))
        parent_varying_bits = np.repeat(parent_and ^ parent_or, np.diff(bounds))
        levels.append(
            Level(~(and_bits ^ or_bits) & parent_varying_bits, and_bits, children)
        )
        and_bits = parent_and
        or_bits = parent_or
        children = bounds
        trees = trees[starts]
    return [Level(~(and_bits ^ or_bits), and_bits, children), *reversed(levels)]


def find_close_pairs(
    codes: np.ndarray, trees: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of all index pairs i > j in the same tree whose codes differ in at most ``radius`` bits."""
    levels = build_index(codes, trees)
    first_leaves = [np.arange(len(codes))]
    for level in reversed(levels[:-1]):
        first_leaves.insert(0, first_leaves[0][level.children[:-1]])

    stack = [(0, np.arange(len(codes)), trees, np.zeros(len(codes), np.uint8))]
    while stack:
        depth, queries, nodes, distances = stack.pop()
        masks, patterns, children = levels[depth]
        distances = distances + np.bitwise_count(
            (codes[queries] ^ patterns[nodes]) & masks[nodes]
        )
        candidates = np.flatnonzero(
            (distances <= radius) & (first_leaves[depth][nodes] < queries)
        )
        queries = queries[candidates]
        nodes = nodes[candidates]
        distances = distances[candidates]
        if children is None:
            yield queries, nodes
            continue
        sizes = children[nodes + 1] - children[nodes]
        child_nodes = np.arange(sizes.sum()) + np.repeat(
            children[nodes] - lengths_to_offsets(sizes)[:-1], sizes
        )
        frontier = np.repeat(queries, sizes), child_nodes, np.repeat(distances, sizes)
        for start in range(0, len(child_nodes), _FRONTIER_ROWS):
            stack.append(
                (
                    depth + 1,
                    *(part[start : start + _FRONTIER_ROWS] for part in frontier),
                )
            )


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the sets of each pair in a union-find forest where every element points to its set's minimum."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _rebatch_by_group(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch sorted (group, code) rows into two-row matrices without splitting a group."""
    buffer = np.empty((2, 0), np.int64)
    for batch in batches:
        buffer = np.hstack([buffer, [column.to_numpy() for column in batch.columns]])
        last_group_start = np.searchsorted(buffer[0], buffer[0, -1])
        if last_group_start >= _BATCH_ROWS:
            yield buffer[:, :last_group_start]
            buffer = buffer[:, last_group_start:]
    if buffer.size:
        yield buffer


def _search_groups(
    batches: Iterable[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for groups, codes in _rebatch_by_group(batches):
        unique_codes, code_ids = np.unique(codes, return_inverse=True)
        roots = np.arange(len(unique_codes))
        for left, right in find_close_pairs(
            codes.view(np.uint64), np.cumsum(run_starts(groups)) - 1, radius
        ):
            roots = _union_sets(roots, code_ids[left], code_ids[right])
        non_roots = np.flatnonzero(roots != np.arange(len(unique_codes)))
        yield pa.record_batch(
            [unique_codes[non_roots], unique_codes[roots[non_roots]]], ["code", "other"]
        )


def _words(unsigned: list[int]) -> Column:
    return constant(
        np.array(unsigned, np.uint64).view(np.int64).tolist(), "array<long>"
    )


def _round_robin_masks(varying_bits: Column, n_masks: int) -> Column:
    """Distribute the set bits of ``varying_bits`` round-robin across ``n_masks`` masks."""
    bits = F.filter(
        _words([1 << bit for bit in range(BITS)]),
        lambda bit: varying_bits.bitwiseAND(bit) != 0,
    )

    def build_mask(mask_index: Column) -> Column:
        mask_bits = F.filter(bits, lambda _, i: i % n_masks == mask_index)
        return aggregate(
            mask_bits, lit(0).cast("long"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return transform(indices(lit(n_masks)), build_mask)


def _build_candidate_groups(
    codes: DataFrame, radius: int, max_group_rows: int
) -> DataFrame:
    """Return (group, code) rows such that any two codes within the radius share a group."""
    code, mask = col("code"), col("mask")
    initial_masks = [
        sum(1 << bit for bit in range(offset, BITS, radius + 1))
        for offset in range(radius + 1)
    ]
    to_split = codes.withColumns({"group": lit(0), "masks": _words(initial_masks)})
    varying_bits = bit_or(code).bitwiseXOR(bit_and(code))
    # A group with at most `radius` varying bits cannot be split further, and contains few codes.
    too_large = (col("size") > max_group_rows) & (bit_count("undecided") > radius)
    small_groups = []
    while True:
        groups = to_split.select("group", code, explode("masks").alias("mask")).select(
            xxhash64("group", mask, code.bitwiseAND(mask)).alias("group"), code
        )
        groups = stage(groups, "code-groups")
        large = (
            groups.groupBy("group")
            .agg(count("*").alias("size"), varying_bits.alias("undecided"))
            .filter(too_large)
        )
        large = stage(
            large.select(
                "group", _round_robin_masks(col("undecided"), radius + 1).alias("masks")
            ),
            "splits",
        )
        if not large.count():
            return reduce(DataFrame.unionByName, small_groups, groups)
        small_groups.append(anti_join(groups, large, ["group"]))
        to_split = inner_join(groups, large, ["group"])


def spanning_links(
    codes: DataFrame, radius: int, max_group_rows: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Return (code, other) edges with the same connected components as the graph of all pairs within ``radius``.

    The ``code`` column must hold distinct, non-null 64-bit values. Tasks return a spanning forest instead of all
    close pairs, so the result is linear in the number of codes.
    """
    if not 0 <= radius < BITS:
        raise ValueError(f"The radius must be from 0 to {BITS - 1}, not {radius}")
    groups = _build_candidate_groups(codes.select("code"), radius, max_group_rows)
    sorted_groups = groups.repartition("group").sortWithinPartitions(
        "group", gray_rank(col("code"))
    )
    return sorted_groups.mapInArrow(
        lambda batches: _search_groups(batches, radius), "code long, other long"
    )
