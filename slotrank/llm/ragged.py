"""Utilities for processing batches of texts as flat NumPy arrays in Python workers.

A task reads its texts in chunks of a few hundred kilobytes. A text is never split, so a task's memory usage scales
with its longest text rather than its partition size.
"""

import ctypes
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from slotrank.functions.columns import as_column

CHUNK_BYTES = 2**18
CHUNK_ROWS = 2**12

BATCH_BYTES = 2**22
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


class Ragged(NamedTuple):
    """A ragged array in which sequence ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the sequence index of each element."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def sums(self) -> np.ndarray:
        """Sum each sequence of integers or booleans. Empty sequences sum to 0."""
        non_empty = np.flatnonzero(self.lengths)
        sums = np.zeros(len(self.offsets) - 1, np.int64)
        sums[non_empty] = np.add.reduceat(
            self.data, self.offsets[non_empty], dtype=np.int64
        )
        return sums


def lengths_to_offsets(lengths) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def utf8_bytes(texts: pa.Array, before: bytes = b"", after: bytes = b"") -> Ragged:
    """Return the UTF-8 bytes of non-null texts, each prefixed with ``before`` and suffixed with ``after``."""
    binary = texts.cast(pa.large_binary())
    if before or after:
        prefix, suffix, separator = (
            pa.scalar(part, pa.large_binary()) for part in (before, after, b"")
        )
        binary = pc.binary_join_element_wise(prefix, binary, suffix, separator)
    _, offset_buffer, data_buffer = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return Ragged(
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def byte_windows(data: np.ndarray, width: int) -> np.ndarray:
    """Pack the ``width`` (at most 7) bytes at each position into a big-endian integer, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    windows = np.ndarray(len(data), ">u8", padded, strides=(1,)).astype(np.uint64)
    windows >>= np.uint64(64 - 8 * width)
    return windows.view(np.int64)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    starts = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=starts[1:])
    return starts


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 output function, a bijection on 64-bit words with full avalanche."""
    mixed = values + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))


def release_memory() -> None:
    """Release freed memory to the OS. Workers are reused across tasks and would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.pythonapi, "malloc_trim", None):
        trim(0)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python, unless the session already configures one.

    Several copies of a batch are held off-heap, where executor memory is limited.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def iter_chunks(
    texts: pa.Array, max_bytes: int = CHUNK_BYTES, max_rows: int = CHUNK_ROWS
) -> Iterator[slice]:
    """Yield consecutive row slices within both limits. A text larger than ``max_bytes`` gets its own slice."""
    offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        byte_limit_end = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        )
        end = min(max(byte_limit_end, start + 1), start + max_rows)
        yield slice(start, end)
        start = end


def sanitize_text(text: Column | str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with U+FFFD, as Python tasks expect."""
    return make_valid_utf8(coalesce(as_column(text).cast("string"), lit("")))


def _sanitize_text_array(texts: pa.Array) -> pa.Array:
    texts = texts.fill_null("")
    try:
        texts.validate(full=True)
        return texts
    except pa.ArrowInvalid:
        return pa.array(
            [
                raw.decode(errors="replace")
                for raw in texts.cast(pa.large_binary()).to_pylist()
            ]
        )


def map_texts(
    text: Column | str,
    kernel: Callable[[pa.Array], pa.Array],
    result_type: str,
    max_bytes: int = CHUNK_BYTES,
    max_rows: int = CHUNK_ROWS,
) -> Column:
    """Apply ``kernel`` to a text column in chunks, sanitizing the input as ``sanitize_text`` does.

    Sanitizing happens inside the UDF, so chaining it after another Arrow UDF does not need a second Python worker.
    """
    limit_arrow_batch_size(SparkSession.active())

    @arrow_udf(result_type)
    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        results = pa.concat_arrays(
            [
                kernel(_sanitize_text_array(texts[chunk]))
                for chunk in iter_chunks(texts, max_bytes, max_rows)
            ]
        )
        release_memory()
        return results

    return apply_in_chunks(as_column(text).cast("string"))
