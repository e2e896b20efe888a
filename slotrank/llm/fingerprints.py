"""Document fingerprints based on locally consistent parsing.

A text is split into phrases of a few bytes, which are recursively merged up to a single root. Phrase boundaries are
chosen by deterministic coin tossing (Cole and Vishkin, 1986; Mehlhorn, Sundar and Uhrig, 1997), which depends only
on the six symbols before a position and the one after it. Each phrase is identified by a hash of its children. Equal
substrings therefore produce the same phrases and hashes at any offset, except near their boundaries.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_remove,
    inline,
    lit,
    sequence,
    size,
    substring,
    transform,
    when,
    zip_with,
)

from slotrank.llm.expressions import let
from slotrank.llm.ragged import Ragged, map_texts, run_starts, splitmix64, utf8_bytes

SKETCH_BITS = 7
SKETCH_CELLS = 2**SKETCH_BITS
# Shorter phrases occur in any two texts in the same language and would inflate their similarity.
MIN_PHRASE_BYTES = 10

# A fingerprint is the root hash followed by a one-permutation MinHash of the phrase hashes. Empty cells are 0.
_FINGERPRINT_DTYPE = np.dtype([("root", ">u8"), ("cells", ">u2", SKETCH_CELLS)])

# Four rounds reduce 64-bit hashes to six colours, leaving at most nine symbols between consecutive local minima.
_COIN_TOSS_ROUNDS = 4
_POSITION_MULTIPLIERS = splitmix64(
    np.arange(16, dtype=np.uint64) + np.uint64(2**32)
) | np.uint64(1)
_BYTE_HASHES = splitmix64(np.arange(256, dtype=np.uint64))


class Level(NamedTuple):
    """The phrases at one parse level: their hashes (``names``) and their byte ranges in the batch."""

    names: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def _compute_colours(hashes: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Label each symbol by the lowest bit in which it differs from its left neighbour, and that bit's value.

    Distinct neighbours remain distinct, while each round shrinks the alphabet to logarithmic size.
    """
    colours = hashes
    for _ in range(_COIN_TOSS_ROUNDS):
        diff_bits = colours ^ np.roll(colours, 1)
        diff_bits[text_starts] = 1
        lowest_bit = diff_bits & -diff_bits
        colours = 2 * np.bitwise_count(lowest_bit - 1) + ((colours & lowest_bit) != 0)
    return colours


def _collapse_runs(level: Level, is_first: np.ndarray) -> tuple[Level, np.ndarray]:
    """Collapse each run of identical symbols into one, since coin tossing requires distinct neighbours."""
    offsets = np.flatnonzero(run_starts(level.names) | is_first)
    if len(offsets) == len(is_first):
        return level, is_first
    sizes = np.diff(offsets, append=len(is_first))
    hashes = level.names[offsets]
    runs = np.flatnonzero(sizes > 1)
    hashes[runs] = splitmix64(hashes[runs] + sizes[runs].astype(np.uint64))
    return (
        Level(hashes, level.starts[offsets], level.ends[offsets + sizes - 1]),
        is_first[offsets],
    )


def _merge_into_phrases(level: Level, is_first: np.ndarray) -> tuple[Level, np.ndarray]:
    """Start a phrase at each text's first symbol and at each interior local minimum of the colours."""
    colours = _compute_colours(level.names, np.flatnonzero(is_first))
    is_start = is_first.copy()
    is_start[1:-1] |= (
        (colours[1:-1] < colours[:-2])
        & (colours[1:-1] < colours[2:])
        & ~is_first[:-2]
        & ~is_first[2:]
    )
    first_idx = np.flatnonzero(is_start)
    sizes = np.diff(first_idx, append=len(is_start))
    pos = np.arange(len(is_start)) - np.repeat(first_idx, sizes)
    last_idx = first_idx + sizes - 1
    hashes = splitmix64(
        np.diff(
            np.cumsum(level.names * _POSITION_MULTIPLIERS[pos])[last_idx],
            prepend=np.uint64(0),
        )
    )
    return (
        Level(hashes, level.starts[first_idx], level.ends[last_idx]),
        is_first[first_idx],
    )


def parse_levels(texts: Ragged) -> Iterator[Level]:
    """Yield each parse level above the bytes for the whole batch. A text is dropped once its root has been yielded."""
    positions = np.arange(len(texts.data) + 1, dtype=np.int32)
    level = Level(_BYTE_HASHES[texts.data], positions[:-1], positions[1:])
    is_first = np.zeros(len(texts.data), bool)
    is_first[texts.offsets[:-1][texts.lengths > 0]] = True
    while len(is_first):
        level, is_first = _merge_into_phrases(*_collapse_runs(level, is_first))
        yield level
        unfinished = ~(is_first & np.roll(is_first, -1))
        if not unfinished.all():
            level, is_first = (
                Level(*(field[unfinished] for field in level)),
                is_first[unfinished],
            )


def _fingerprint_batch(texts: pa.Array, min_phrase_bytes: int) -> pa.Array:
    ragged = utf8_bytes(texts)
    lengths = ragged.lengths
    empty = np.iinfo(np.uint64).max
    fingerprints = np.zeros(len(texts), _FINGERPRINT_DTYPE)
    minima = np.full(len(texts) * SKETCH_CELLS, empty, np.uint64)
    for level in parse_levels(ragged):
        text_indices = Ragged(
            level.names, np.searchsorted(level.starts, ragged.offsets)
        ).owners()
        sizes = level.ends - level.starts
        is_root = sizes == lengths[text_indices]
        fingerprints["root"][text_indices[is_root]] = level.names[is_root]
        eligible = np.flatnonzero(is_root | (sizes >= min_phrase_bytes))
        hashes = level.names[eligible]
        cells = (hashes >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)
        np.minimum.at(minima, text_indices[eligible] * SKETCH_CELLS + cells, hashes)
    fingerprints["cells"] = np.where(minima == empty, 0, minima % 0xFFFF + 1).reshape(
        -1, SKETCH_CELLS
    )
    buffers = [None, pa.py_buffer(fingerprints.tobytes())]
    return pa.Array.from_buffers(
        pa.binary(_FINGERPRINT_DTYPE.itemsize), len(texts), buffers
    ).cast(pa.binary())


def fingerprint(text: Column | str, min_phrase_bytes: int = MIN_PHRASE_BYTES) -> Column:
    """Compute a 264-byte fingerprint, treating null as empty text.

    Equal texts have equal fingerprints, and texts that share passages match in part.
    """
    return map_texts(
        text, lambda texts: _fingerprint_batch(texts, min_phrase_bytes), "binary"
    )


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Estimate the Jaccard similarity of two texts' phrase sets from their fingerprints.

    Return null if either fingerprint is null. Equal texts, including empty ones, have similarity 1.
    """
    empty = lit(bytes(2))

    def extract_cells(sketch: Column) -> Column:
        starts = sequence(
            lit(_FINGERPRINT_DTYPE["root"].itemsize + 1),
            lit(_FINGERPRINT_DTYPE.itemsize),
            lit(2),
        )
        return transform(starts, lambda start: substring(sketch, start, 2))

    def cells_match(left_cell: Column, right_cell: Column) -> Column:
        """Return whether the cells are equal, or null if both are empty."""
        return when(left_cell != right_cell, False).when(left_cell != empty, True)

    def estimate_jaccard(matches: Column) -> Column:
        n_used = size(array_compact(matches))
        return when(n_used == 0, 1.0).otherwise(
            (SKETCH_CELLS - size(array_remove(matches, True))) / n_used
        )

    def compare_pair(pair: Column) -> Column:
        matches = zip_with(extract_cells(pair[0]), extract_cells(pair[1]), cells_match)
        return when(
            pair[0].isNotNull() & pair[1].isNotNull(), let(matches, estimate_jaccard)
        )

    return let(array(left, right), compare_pair)


def with_fingerprints(
    docs: DataFrame, text: str = "text", min_phrase_bytes: int = MIN_PHRASE_BYTES
) -> DataFrame:
    """Add or replace a ``fingerprint`` column computed from each row's full text, without a shuffle.

    Null and empty texts get an all-zero fingerprint. Rows are parsed independently, so duplicates are preserved,
    other columns may contain nulls, and empty input yields an empty result.
    """
    return docs.withColumn("fingerprint", fingerprint(text, min_phrase_bytes))


def _signature_batch(texts: pa.Array, min_phrase_bytes: int) -> pa.Array:
    ragged = utf8_bytes(texts)
    by_level = [np.empty((4, 0), np.int64)]
    for height, (hashes, starts, ends) in enumerate(parse_levels(ragged), 1):
        keep = np.flatnonzero(ends - starts >= min_phrase_bytes)
        by_level.append(
            np.stack(
                [
                    np.full(len(keep), height),
                    starts[keep],
                    ends[keep],
                    hashes[keep].view(np.int64),
                ]
            )
        )
    phrases = np.hstack(by_level)
    heights, starts, ends, hashes = phrases[:, np.argsort(phrases[1], kind="stable")]
    by_text = Ragged(hashes, np.searchsorted(starts, ragged.offsets))
    columns = [
        heights,
        starts - ragged.offsets[by_text.owners()],
        ends - starts,
        hashes,
    ]
    rows = pa.StructArray.from_arrays(
        columns, ["level", "start", "length", "signature"]
    )
    return pa.ListArray.from_arrays(by_text.offsets.astype(np.int32), rows)


def phrase_signatures(docs: DataFrame, min_phrase_bytes: int = 64) -> DataFrame:
    """Return (doc_id, level, start, length, signature) for each phrase of at least ``min_phrase_bytes`` bytes.

    Documents that share a passage share the signatures inside it, so grouping by signature finds and locates
    reused text. Offsets and lengths are in bytes. Null and short texts yield no rows, and other columns are ignored.
    """
    row_type = "array<struct<level: long, start: long, length: long, signature: long>>"
    phrases = map_texts(
        "text", lambda texts: _signature_batch(texts, min_phrase_bytes), row_type
    )
    return docs.select("doc_id", inline(phrases))
