"""Feature vector assembly and histogram binning for tree splits."""

import math
import sys
from collections.abc import Iterator, Sequence
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    expr,
    floor,
    least,
    row_number,
    sort_array,
    when,
)

from slotrank.functions.columns import quoted
from slotrank.learning.kernels import (
    BYTE_VALUES,
    LOWEST_VALUE,
    Field,
    coarse,
    feature_columns,
)
from slotrank.sources.staging import scratch, stage

DEFAULT_BINS = 64

_BATCHES_PER_COUNT = 8


def feature_vector(feature_names: Sequence[str]) -> Column:
    """Assemble the named columns, in order, into one ``array<float>`` with NaN for missing values."""
    exprs = (f"coalesce(float({quoted(name)}), float('NaN'))" for name in feature_names)
    return expr(f"array({', '.join(exprs)})")


def _value_counts(
    slots: DataFrame, feature_names: Sequence[str], max_bins: int
) -> DataFrame:
    """Count the occurrences of each value of each feature, in column ``n``.

    If a feature has more than ``max_bins`` distinct values, they are grouped by their ``coarse`` value and each
    group is represented by its minimum.
    """
    n_features = len(feature_names)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := [
            feature_columns(batch.column(0), n_features)
            for batch in islice(batches, _BATCHES_PER_COUNT)
        ]:
            for feature, column in enumerate(np.hstack(chunk)):
                values, n = np.unique(column, return_counts=True)
                if is_coarse := len(values) > max_bins:
                    group_starts = np.unique(coarse(values), return_index=True)[1]
                    values = values[group_starts]
                    n = np.add.reduceat(n, group_starts)
                exact = pa.array(values, mask=np.full(len(n), is_coarse))
                columns = {
                    "feature": np.full(len(n), feature),
                    "coarse": coarse(values),
                    "exact": exact,
                }
                yield pa.record_batch({**columns, "value": values, "n": n})

    merge_aggs = F.min("value").alias("value"), F.sum("n").alias("n")
    vectors = slots.select(feature_vector(feature_names).alias("x"))
    partial_counts = vectors.mapInArrow(
        count_partition, "feature long, coarse float, exact float, value float, n long"
    )
    counts = stage(
        partial_counts.groupBy("feature", "coarse", "exact").agg(*merge_aggs),
        "value-counts",
    )
    exact_checks = count("exact") == count("*"), count("*") <= max_bins
    exact_features = [
        feature
        for feature, *checks in counts.groupBy("feature").agg(*exact_checks).collect()
        if all(checks)
    ]
    group_key = when(col("feature").isin(exact_features), col("exact")).otherwise(
        col("coarse")
    )
    return counts.groupBy("feature", group_key).agg(*merge_aggs)


def compute_bin_edges(
    slots: DataFrame, feature_names: Sequence[str], max_bins: int = DEFAULT_BINS
) -> list[list[float]]:
    """Return, per feature, the lower edge of every bin except the first, using exact counts over all slots.

    If there are missing values, the first bin is reserved for them. Other values get one bin each if ``max_bins``
    allows, and otherwise bins of roughly equal weight, with a dominant value's weight capped at about one bin.
    """
    if not 2 <= max_bins <= BYTE_VALUES:
        raise ValueError(
            f"max_bins must lie between 2 and {BYTE_VALUES}, not {max_bins}"
        )
    value_window = Window.partitionBy("feature").orderBy("value")
    full_window = value_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_missing = col("value") == -math.inf
    non_missing_count = when(is_missing, 0).otherwise(col("n"))
    weight = least(
        non_missing_count, ceil(F.sum(non_missing_count).over(full_window) / max_bins)
    )
    preceding_weight = F.sum("weight").over(value_window) - col("weight")
    bin_number = (
        when(is_missing, -1)
        .when(count("*").over(full_window) <= max_bins, row_number().over(value_window))
        .otherwise(
            floor(preceding_weight / F.sum("weight").over(full_window) * (max_bins - 1))
        )
    )
    with scratch(slots.sparkSession):
        weighted_values = _value_counts(slots, feature_names, max_bins).withColumn(
            "weight", weight
        )
        bins = (
            weighted_values.withColumn("bin", bin_number)
            .groupBy("feature", "bin")
            .agg(F.min("value").alias("start"))
        )
        starts_by_feature = dict(
            bins.groupBy("feature").agg(sort_array(collect_list("start"))).collect()
        )

    def starts_to_edges(starts: list[float]) -> list[float]:
        return [
            LOWEST_VALUE if prev_start == -math.inf else start
            for prev_start, start in pairwise(starts)
        ]

    return [
        starts_to_edges(starts_by_feature.get(feature, []))
        for feature in range(len(feature_names))
    ]


def upper_edge(field: Field, bin_index: int) -> float:
    """Return the largest double that falls in the bin after rounding to float32, which is applied to all inputs."""
    if bin_index == len(field.edges):
        return sys.float_info.max
    next_start = field.edges[bin_index]
    max_in_bin = float(np.nextafter(next_start, np.float32(-np.inf)))
    midpoint = (
        (max_in_bin + float(next_start)) / 2 if np.isfinite(next_start) else max_in_bin
    )
    return (
        midpoint
        if np.float32(midpoint) < next_start
        else math.nextafter(midpoint, -math.inf)
    )


def pack_fields(edges: Sequence[Sequence[float]]) -> list[Field]:
    """Bit-pack features into bytes using first-fit decreasing by bit width.

    Most features are binary flags, and features in the same byte are aggregated together.
    """
    bit_widths = [len(feature_edges).bit_length() for feature_edges in edges]
    used_bits: list[int] = []
    fields = {}
    for feature in sorted(range(len(edges)), key=lambda index: -bit_widths[index]):
        byte_index = next(
            (
                index
                for index, used in enumerate(used_bits)
                if used + bit_widths[feature] <= 8
            ),
            len(used_bits),
        )
        if byte_index == len(used_bits):
            used_bits.append(0)
        shift = used_bits[byte_index] if bit_widths[feature] else 0
        fields[feature] = Field(
            np.array(edges[feature], np.float32), byte_index, shift, bit_widths[feature]
        )
        used_bits[byte_index] += bit_widths[feature]
    return [fields[feature] for feature in range(len(edges))]
