"""Token overlaps between two tokenizations of the same bytes, using merge-path partitioning (Odeh et al., 2012).

Merging the two sorted lists of token end offsets traces a path through a grid. A binary search along evenly spaced
diagonals finds where the path crosses them, which splits the merge into independent partitions of equal size. All
partitions then advance in lockstep using array operations, so one very long text vectorizes as well as many short
ones.
"""

from typing import NamedTuple

import numpy as np

from slotrank.llm.ragged import lengths_to_offsets

PIECE_STEPS = 64


class Overlaps(NamedTuple):
    """Overlapping token pairs in text order: the token index on each side and the pair's group ID."""

    a: np.ndarray
    b: np.ndarray
    group: np.ndarray


def find_diagonal_crossings(
    a_ends: np.ndarray, b_ends: np.ndarray, diagonals: np.ndarray
) -> np.ndarray:
    """For each d in ``diagonals``, count how many of the first d merged offsets come from A. A goes first on ties."""
    low = np.maximum(diagonals - len(b_ends), 0)
    high = np.minimum(diagonals, len(a_ends))
    while len(active := np.flatnonzero(low < high)):
        middle = (low[active] + high[active]) // 2
        take_a = a_ends[middle] <= b_ends[diagonals[active] - 1 - middle]
        low[active[take_a]] = middle[take_a] + 1
        high[active[~take_a]] = middle[~take_a]
    return low


def find_overlaps(
    a_offsets: np.ndarray, b_offsets: np.ndarray, partition_size: int = PIECE_STEPS
) -> Overlaps:
    """Find all overlapping token pairs between two tokenizations.

    On each side, token ``i`` spans offsets ``i`` to ``i + 1``. Offsets must increase strictly from 0 to the same
    total. A group ends at each token boundary shared by both sides.
    """
    a_ends, b_ends = a_offsets[1:], b_offsets[1:]
    diagonals = np.arange(0, len(a_ends) + len(b_ends), partition_size)
    a = find_diagonal_crossings(a_ends, b_ends, diagonals)
    b = diagonals - a
    prev_end = np.maximum(a_offsets[a], b_offsets[b])
    n_closed_groups = np.zeros(len(diagonals), np.int32)
    a_indices, groups = np.empty((2, partition_size, len(diagonals)), np.int32)
    is_overlap = np.empty(a_indices.shape, bool)
    for step in range(partition_size):
        # The last partition runs past the end, where it consumes no bytes and so emits nothing.
        a_end = a_ends.take(a, mode="clip")
        b_end = b_ends.take(b, mode="clip")
        end = np.minimum(a_end, b_end)
        a_indices[step], groups[step], is_overlap[step] = (
            a,
            n_closed_groups,
            end > prev_end,
        )
        n_closed_groups += a_end == b_end
        take_a = a_end <= b_end
        a, b, prev_end = a + take_a, b + ~take_a, end
    # Convert partition-local group IDs to global ones, so a group that spans partitions keeps a single ID.
    groups += lengths_to_offsets(n_closed_groups)[:-1]
    steps = np.flatnonzero(is_overlap.T)
    a_indices = a_indices.T.ravel()[steps]
    return Overlaps(a_indices, steps - a_indices, groups.T.ravel()[steps])
