"""Bit-sliced counters, used within a task to aggregate the item bitmaps of one tile of oversized sessions.

Plane p holds bit p of every counter, so one word operation adds to, or compares, 64 counters (Rinfret, O'Neil and
O'Neil, Bit-Sliced Index Arithmetic, 2001).
"""

import sys

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

WORD_BITS = 64


class BitCounters:
    """A zero-initialized matrix of counters with ``n_words * WORD_BITS`` columns."""

    def __init__(self, n_rows: int, n_words: int):
        self._planes = [np.zeros((n_rows, n_words), np.uint64)]

    def add(self, rows: np.ndarray, words: np.ndarray, bits: np.ndarray) -> None:
        """Increment the columns set in a sparse bitmap in each of ``rows``, which must be distinct.

        ``words`` holds the indices of the bitmap's non-zero words and ``bits`` their values.
        """
        flat_indices = (rows[:, None] * self._planes[0].shape[1] + words).ravel()
        carry = np.tile(bits.view(np.uint64), len(rows))
        level = 0
        while len(flat_indices):
            if level == len(self._planes):
                self._planes.append(np.zeros_like(self._planes[0]))
            plane = self._planes[level].reshape(-1)
            old_bits = plane[flat_indices]
            plane[flat_indices] = old_bits ^ carry
            carry &= old_bits
            flat_indices = flat_indices[carry != 0]
            carry = carry[carry != 0]
            level = level + 1

    def n_positive(self) -> np.ndarray:
        """Count the non-zero counters in each row, i.e. the cardinality of the union of its bitmaps."""
        return self._sizes(np.bitwise_or.reduce(self._planes))

    def highest(self, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row, column and count of each row's top ``k`` positive counters; ties go to the lower column.

        The k-th highest count is found bit by bit, starting from the most significant. This yields the columns above
        that threshold and those tied with it.
        """
        tied = np.bitwise_or.reduce(self._planes)
        above = np.zeros_like(tied)
        for plane in reversed(self._planes):
            at_or_above = above | tied & plane
            has_at_least_k = (self._sizes(at_or_above) >= k)[:, None]
            above = np.where(has_at_least_k, above, at_or_above)
            tied = tied & np.where(has_at_least_k, plane, ~plane)
        ties_per_word = np.bitwise_count(tied)
        tied[ties_per_word.cumsum(axis=1) - ties_per_word >= k] = 0
        rows, words = np.nonzero(candidates := above | tied)
        entries, bits = np.nonzero(
            candidates[rows, words, None] >> np.arange(WORD_BITS, dtype=np.uint8) & 1
        )
        rows, words, bits = rows[entries], words[entries], bits.astype(np.uint8)
        counts = sum(
            (plane[rows, words] >> bits & 1) << level
            for level, plane in enumerate(self._planes)
        )
        top_k = np.lexsort((~counts, rows))[
            np.arange(len(rows)) - np.searchsorted(rows, rows) < k
        ]
        return (
            rows[top_k],
            (words * WORD_BITS + bits)[top_k],
            counts[top_k].astype(np.int64),
        )

    @staticmethod
    def _sizes(bitmaps: np.ndarray) -> np.ndarray:
        return np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)
