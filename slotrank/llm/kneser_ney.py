"""An interpolated modified Kneser-Ney language model (Chen and Goodman, 1998) stored in a DataFrame.

The symbols are UTF-8 bytes, so the model needs no tokenizer, has no out-of-vocabulary words in any language, and
encodes each n-gram as one integer without hash collisions. Tasks only count n-grams; estimation and lookup are
aggregations and joins partitioned by context, and the full model is never collected to one node.
"""

from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    least,
    lit,
    map_from_entries,
    shiftright,
    struct,
    transform_values,
    try_element_at,
    when,
)

from slotrank.llm.expressions import constant
from slotrank.llm.ragged import (
    Ragged,
    byte_windows,
    iter_chunks,
    limit_arrow_batch_size,
    lengths_to_offsets,
    sanitize_text,
    release_memory,
    run_starts,
    utf8_bytes,
)
from slotrank.operators.joins import attach
from slotrank.sources.staging import stage

DEFAULT_ORDER = 5
MAX_ORDER = 7
N_SYMBOLS = 256

# Start- and end-of-text markers. Neither byte occurs in valid UTF-8.
BEGIN, END = 0xFE, 0xFF

# Discounts for counts of 1, 2 and 3+, used when there are too few n-grams to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

_COUNTING_BYTES = 2**21
_MAX_BUFFERED_GRAMS = 2**21
# Contexts of these orders are at most one byte long, so each table has at most 256 rows of 256 entries.
_BROADCAST_ORDERS = (1, 2)


class NgramModel(NamedTuple):
    """An n-gram model whose ``contexts`` table has one row per order ``n`` and ``context``.

    ``shares`` maps each next byte to its discounted probability. The full probability of a byte is that value plus
    the ``backoff`` weight times its probability at the next lower order.
    """

    order: int
    contexts: DataFrame


def text_grams(texts: pa.Array, order: int) -> Ragged:
    """Return the n-gram ending at each byte of each text, including the end-of-text marker."""
    padded = utf8_bytes(texts, bytes([BEGIN]) * (order - 1), bytes([END]))
    last_bytes = padded.data[order - 1 :]
    grams = byte_windows(padded.data, order)[: len(last_bytes)][last_bytes != BEGIN]
    return Ragged(grams, lengths_to_offsets(padded.lengths - (order - 1)))


def _partial_counts(
    batches: Iterable[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate n-gram counts in a sorted buffer, flushing it whenever it is full."""
    grams = counts = empty = np.empty(0, np.int64)
    for batch in batches:
        for rows in iter_chunks(batch[0], _COUNTING_BYTES):
            new_grams, new_counts = np.unique(
                text_grams(batch[0][rows], order).data, return_counts=True
            )
            grams = np.append(grams, new_grams)
            counts = np.append(counts, new_counts)
            sort_indices = np.argsort(grams, kind="stable")
            starts = np.flatnonzero(run_starts(grams[sort_indices]))
            grams = grams[sort_indices[starts]]
            counts = np.add.reduceat(counts[sort_indices], starts)
            if len(grams) >= _MAX_BUFFERED_GRAMS:
                yield pa.record_batch([grams, counts], ["gram", "count"])
                grams = counts = empty
        release_memory()
    yield pa.record_batch([grams, counts], ["gram", "count"])


def count_grams(docs: DataFrame, order: int) -> DataFrame:
    """Return the ``count`` of every ``gram`` in the ``text`` column. Nulls are treated as empty strings."""
    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.select(sanitize_text("text").alias("text"))
    partial_counts = texts.mapInArrow(
        lambda batches: _partial_counts(batches, order), "gram long, count long"
    )
    return partial_counts.groupBy("gram").agg(F.sum("count").alias("count"))


def _last_bytes(length: str) -> Column:
    return expr(f"gram & (shiftleft(1L, 8 * ({length})) - 1)")


def _adjusted_counts(counts: DataFrame, order: int) -> DataFrame:
    """Return (n, gram, count) rows, using continuation counts (distinct preceding bytes) below the highest order.

    N-grams at the start of a text have no preceding byte, so they keep their raw counts.
    """
    highest_order = counts.select(lit(order).alias("n"), "gram", "count")
    if order == 1:
        return highest_order
    extensions = (
        counts.withColumn("n", explode(lit(list(range(1, order)))))
        .groupBy("n", _last_bytes("n + 1").alias("gram"))
        .agg(F.sum("count").alias("count"))
        .withColumn("gram", _last_bytes("n"))
    )
    weight = when(
        expr("shiftright(gram, 8 * (n - 1))") == BEGIN, col("count")
    ).otherwise(1)
    return highest_order.unionByName(
        extensions.groupBy("n", "gram").agg(F.sum(weight).alias("count"))
    )


def discounts(counts_of_counts: Mapping[int, int]) -> tuple[float, float, float]:
    """Estimate the discounts for counts of 1, 2 and 3+ from the number of n-grams with each count up to 4."""
    t = [counts_of_counts.get(count, 0) for count in range(5)]
    if not all(t[1:]):
        return FALLBACK_DISCOUNTS
    y = t[1] / (t[1] + 2 * t[2])
    estimates = tuple(k - (k + 1) * y * t[k + 1] / t[k] for k in (1, 2, 3))
    return estimates if min(estimates) > 0 else FALLBACK_DISCOUNTS


def fit_kneser_ney(train_docs: DataFrame, order: int = DEFAULT_ORDER) -> NgramModel:
    """Fit the model on every non-empty ``text``, without pruning. With no text, the distribution is uniform."""
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"The order must be from 1 to {MAX_ORDER}, not {order}")
    count = col("count")
    adjusted = stage(
        _adjusted_counts(
            count_grams(train_docs.filter(col("text") != ""), order), order
        ),
        "gram-counts",
    )
    histogram = (
        adjusted.filter(count <= 4).groupBy("n", count.alias("k")).count().collect()
    )
    by_order = [
        discounts({k: size for level, k, size in histogram if level == n})
        for n in range(1, order + 1)
    ]
    discount = constant(by_order, "array<array<double>>")[col("n") - 1][
        least(count, lit(3)).cast("int") - 1
    ]

    discounted = struct(col("gram").bitwiseAND(0xFF).cast("short"), count - discount)
    contexts = adjusted.groupBy("n", shiftright("gram", 8).alias("context")).agg(
        F.sum(count).alias("total"),
        F.sum(discount).alias("freed"),
        collect_list(discounted).alias("kept"),
    )
    probs = transform_values(
        map_from_entries("kept"), lambda _, mass: mass / col("total")
    )
    model = contexts.select(
        "n",
        "context",
        probs.alias("shares"),
        (col("freed") / col("total")).alias("backoff"),
    )
    return NgramModel(order, stage(model, "language-model"))


def with_probabilities(grams: DataFrame, model: NgramModel) -> DataFrame:
    """Add the ``probability`` of each ``gram``'s last byte given its context, using one join per order."""
    lower_order_prob = col("probability")
    discounted_prob = try_element_at(
        "shares", col("gram").bitwiseAND(0xFF).cast("short")
    )
    interpolated = (
        coalesce(discounted_prob, lit(0.0))
        + coalesce("backoff", lit(1.0)) * lower_order_prob
    )
    scored = grams.withColumn("probability", lit(1 / N_SYMBOLS))
    for n in range(1, model.order + 1):
        contexts = model.contexts.filter(col("n") == n).drop("n")
        scored = scored.withColumn("context", shiftright(_last_bytes(str(n)), 8))
        scored = attach(
            scored,
            broadcast(contexts) if n in _BROADCAST_ORDERS else contexts,
            ["context"],
        )
        scored = scored.select(*grams.columns, interpolated.alias("probability"))
    return scored
