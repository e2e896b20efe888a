"""Skew-tolerant window functions over ordered groups that may be too large for one task.

A plain window processes each group in a single task, which a hot key such as a crawler session or popular item would
overload. ``OrderedGroups`` measures group sizes and splits oversized groups into slices of consecutive rows.
Windows then run per slice, and one summary row per slice carries values across slice boundaries. The result
is exact for any choice of boundaries. If no group is oversized, a plain window is used.
"""

import itertools
import json
import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    count,
    count_distinct,
    expr,
    from_json,
    get,
    greatest,
    last,
    lead,
    least,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

from slotrank.sources.staging import stage

SLICE = "_slice"
SLICE_ROWS_SETTING = "spark.slotrank.minSliceRows"
DEFAULT_SLICE_ROWS = 25_000

# Together these cap the sample size and the number of slice boundaries, regardless of data volume.
MAX_SLICES = 32_768
SAMPLES_PER_SLICE = 16


class WindowMeasure(NamedTuple):
    """A window function that can be computed slice by slice."""

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summarise: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def latest_before(value: Column) -> WindowMeasure:
    """Return a measure for the last non-null value in the group's preceding rows."""
    return WindowMeasure(
        value,
        over=lambda col, window: last(col, ignorenulls=True).over(
            _preceding_frame(window)
        ),
        summarise=lambda sort_key: max_by(value, when(value.isNotNull(), sort_key)),
        merge=coalesce,
    )


def next_value(value: Column) -> WindowMeasure:
    """Return a measure for the next row's value. ``value`` must never be null."""
    return WindowMeasure(
        value,
        over=lambda col, window: lead(col).over(window),
        summarise=lambda sort_key: min_by(value, sort_key),
        merge=coalesce,
    )


def sum_before(value: Column) -> WindowMeasure:
    """Return a measure for the running sum over the group's preceding rows (0 for the first row)."""
    return WindowMeasure(
        value,
        over=lambda col, window: coalesce(
            F.sum(col).over(_preceding_frame(window)), lit(0)
        ),
        summarise=lambda _: F.sum(value),
        merge=lambda slice_sum, offset: slice_sum + zeroifnull(offset),
    )


def count_before() -> WindowMeasure:
    """Return a measure for the number of preceding rows. Sort keys must be unique within each group."""
    return sum_before(lit(1))._replace(summarise=count_distinct)


def group_min(value: Column) -> WindowMeasure:
    return WindowMeasure(
        value,
        lambda col, window: F.min(col).over(_unbounded_frame(window)),
        lambda _: F.min(value),
        least,
    )


def group_max(value: Column) -> WindowMeasure:
    return WindowMeasure(
        value,
        lambda col, window: F.max(col).over(_unbounded_frame(window)),
        lambda _: F.max(value),
        greatest,
    )


def _find_slice_boundaries(keys_df: DataFrame, keys: Sequence[str]) -> list[Row]:
    """Return the sorted rows at which oversized groups start a new slice, each with its group key hash."""
    group_sizes = keys_df.groupBy(*keys).agg(count("*").alias("_size"))
    n_rows, max_group_size = group_sizes.agg(
        zeroifnull(F.sum("_size")), zeroifnull(F.max("_size"))
    ).first()
    min_slice_rows = int(
        keys_df.sparkSession.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS))
    )
    slice_rows = max(min_slice_rows, n_rows // MAX_SLICES)
    if max_group_size <= slice_rows:
        return []
    stride = min(SAMPLES_PER_SLICE, slice_rows)
    # Safe to broadcast: fewer than MAX_SLICES groups can exceed the slice size.
    oversized = broadcast(group_sizes.filter(F.col("_size") > slice_rows))
    sample = (
        keys_df.sample(fraction=stride / slice_rows, seed=0)
        .dropna()
        .join(oversized, list(keys), "left_semi")
    )
    sorted_sample = sorted(sample.withColumn("_group", xxhash64(*keys)).collect())
    groups = itertools.groupby(sorted_sample, key=operator.itemgetter(*keys))
    return [
        row
        for _, group_rows in groups
        for row in itertools.islice(group_rows, stride - 1, None, stride)
    ]


def _slice_number(
    keys_df: DataFrame, keys: Sequence[str], boundaries: list[Row]
) -> Column:
    """Return 0 for unsliced groups, otherwise 1 + the number of boundaries at or before the row (binary search)."""
    boundary_array = from_json(
        lit(json.dumps([row.asDict() for row in boundaries])), ArrayType(keys_df.schema)
    )
    row_key = struct(*keys_df.columns)
    steps = lit([2**power for power in reversed(range(len(boundaries).bit_length()))])
    insertion_index = aggregate(
        steps,
        lit(0),
        lambda acc, step: when(
            get(boundary_array, acc + step - 1) <= row_key, acc + step
        ).otherwise(acc),
    )
    oversized_hashes = ", ".join(
        f"{group_hash}L" for group_hash in {row["_group"] for row in boundaries}
    )
    return when(
        expr(f"xxhash64({', '.join(keys)}) IN ({oversized_hashes})"),
        insertion_index + 1,
    ).otherwise(0)


@dataclass(frozen=True)
class OrderedGroups:
    """The grouping keys and sort order of a DataFrame, plus slice assignments for its oversized groups.

    Rows with identical grouping and sort keys cannot be split across slices. ``has_long_ties`` is true when such
    a run of rows fills a slice.
    """

    keys: Sequence[str]
    order: Sequence[str]
    slice_number: Column | None
    has_long_ties: bool

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> "OrderedGroups":
        """Compute slice assignments from the key and order columns of ``df``, which must not contain nulls."""
        keys_df = df.select(*keys, *order)
        boundaries = _find_slice_boundaries(keys_df, keys)
        return cls(
            keys,
            order,
            _slice_number(keys_df, keys, boundaries) if boundaries else None,
            len(set(boundaries)) < len(boundaries),
        )

    def scan(
        self,
        df: DataFrame,
        measures: Mapping[str, WindowMeasure],
        within: Sequence[str] = (),
        source: DataFrame | None = None,
    ) -> DataFrame:
        """Add one column per measure, partitioning by the grouping keys and the ``within`` columns.

        If given, ``source`` is used for the slice summaries: a cheaper DataFrame that must yield the same ones.
        A sliced result keeps the ``SLICE`` column so that a subsequent scan avoids another shuffle.
        """
        group_cols = [*self.keys, *within]
        if self.slice_number is None:
            return self._windowed(df, measures, group_cols)

        oversized = self._numbered(df if source is None else source).filter(
            F.col(SLICE) > 0
        )
        summaries = [
            measure.summarise(struct(*self.order)).alias(name)
            for name, measure in measures.items()
        ]
        cross_slice_window = Window.partitionBy(*group_cols).orderBy(SLICE)
        carry_cols = {
            f"_carried_{name}": measure.over(F.col(name), cross_slice_window)
            for name, measure in measures.items()
        }
        carry_df = (
            oversized.groupBy(*group_cols, SLICE)
            .agg(*summaries)
            .withColumns(carry_cols)
            .drop(*measures)
        )
        if not within:
            # Safe to broadcast: one row per slice, and at most twice as many slices as boundaries.
            carry_df = broadcast(carry_df)

        partial_df = self._windowed(self._numbered(df), measures, [*group_cols, SLICE])
        merged_cols = {
            name: measure.merge(F.col(name), F.col(f"_carried_{name}"))
            for name, measure in measures.items()
        }
        return (
            partial_df.join(carry_df, [*group_cols, SLICE], "left")
            .withColumns(merged_cols)
            .drop(*carry_cols)
        )

    def _numbered(self, df: DataFrame) -> DataFrame:
        return df if SLICE in df.columns else df.withColumn(SLICE, self.slice_number)

    def _windowed(
        self,
        df: DataFrame,
        measures: Mapping[str, WindowMeasure],
        partition_cols: Sequence[str],
    ) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(*self.order)
        return df.withColumns(
            {
                name: measure.over(measure.value, window)
                for name, measure in measures.items()
            }
        )


def annotate_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    annotate: Callable[[OrderedGroups, DataFrame], DataFrame],
    n_partitions: int | None = None,
) -> DataFrame:
    """Apply a series of scans so that the resulting plan reads ``df`` only once.

    Each sliced scan rereads its input to compute slice summaries, so oversized groups are staged separately.
    Set ``n_partitions`` to repartition the result when its rows are about to be exploded.
    """
    groups = OrderedGroups.of(df, keys, order)
    if groups.slice_number is None:
        return annotate(
            groups, df.repartition(n_partitions, *keys) if n_partitions else df
        )
    oversized = stage(df.filter(groups.slice_number > 0), "oversized-groups")
    unsliced = annotate(
        replace(groups, slice_number=None, has_long_ties=False),
        df.filter(groups.slice_number == 0),
    )
    annotated = unsliced.unionByName(annotate(groups, oversized).drop(SLICE))
    return (
        annotated.repartition(n_partitions, *keys, *order)
        if n_partitions
        else annotated
    )


def scan_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    measures: Mapping[str, WindowMeasure],
) -> DataFrame:
    """Add one column per measure, over groups of any size."""
    return OrderedGroups.of(df, keys, order).scan(df, measures).drop(SLICE)


def scan_table(
    df: DataFrame, order: Sequence[str], measures: Mapping[str, WindowMeasure]
) -> DataFrame:
    """Add one column per measure, treating the whole DataFrame as one ordered group."""
    single_group = stage(df.withColumn("_table", lit(0)), "ordered")
    return scan_groups(single_group, ["_table"], order, measures).drop("_table")


def top_k_per_group(
    df: DataFrame, k: int, group_cols: Sequence[str], *order: Column | str
) -> DataFrame:
    """Return the top ``k`` rows per group, ranked in ``place``. Spark also applies the limit before the shuffle."""
    ranked = df.withColumn(
        "place", row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    )
    return ranked.filter(F.col("place") <= k)
