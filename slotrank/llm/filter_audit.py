"""Audit what each filter in a cleaning pipeline removes, for every possible filter order.

The texts are scanned once to stage one table of failing ids per filter. Everything else is computed by joins on ids:

* the *survivors* of a prefix are those of the previous prefix, left-anti joined with its last filter's ids;
* a filter's *removals* after a prefix are that prefix's survivors, left-semi joined with its ids;
* its *redundancies* are its ids, left-anti joined with those survivors.

A prefix's survivors do not depend on the order of its filters, so n filters need 2^n prefixes rather than n!.
Prefixes are encoded as bitmasks and processed together in each join. Ids are unique, so the joins have no hot keys.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from itertools import permutations
from math import factorial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    bit_count,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    getbit,
    length,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    sha2,
    size,
    split,
    unhex,
    when,
    zeroifnull,
)

from slotrank.functions.columns import as_column
from slotrank.operators.joins import attach, inner_join
from slotrank.sources.staging import stage

# The report has n * n! rows per part, which is 35,280 at this limit.
MAX_FILTERS = 7

_GROUP_KEY = ("part", "filter", "prefix")
_COUNT_COLUMNS = ("kept", "removed", "redundant", "good_lost", "toxic_lost")

# A filter that needs the whole table. It takes rows (id, doc_id, digest) and returns those that fail.
TableFilter = Callable[[DataFrame], DataFrame]


class Failures(NamedTuple):
    """The audited documents and their filter failures.

    ``documents`` has a unique ``id``, a ``part`` and the flags ``good`` and ``toxic``.
    ``failing`` maps each filter name to the ``id`` of the documents that fail it.
    """

    documents: DataFrame
    failing: Mapping[str, DataFrame]


def later_copies(rows: DataFrame) -> DataFrame:
    """Return rows that duplicate the text of a smaller doc_id, ignoring null doc_ids. Usable as a ``TableFilter``."""
    min_id = F.min("doc_id")
    by_digest = rows.groupBy("digest").agg(
        min_id.alias("first"), (min_id < F.max("doc_id")).alias("is_copied")
    )
    return inner_join(rows, by_digest.filter("is_copied"), ["digest"]).filter(
        col("doc_id") > col("first")
    )


def basic_filters(text_col: Column | str = "text") -> dict[str, Column | TableFilter]:
    """Return the failure rules: A too short, B repetitive, C too much uppercase, D markup, E exact duplicate."""
    text = coalesce(as_column(text_col), lit(""))
    words = array_remove(split(text, r"[\x20\x09-\x0D]+"), "")
    n_words = size(words).cast("long")
    n_distinct = size(array_distinct(words)).cast("long")
    n_uppercase = length(regexp_replace(text, "[^A-Z]+", "")).cast("long")
    return {
        "A": n_words < 200,
        "B": 100 * n_distinct < 50 * n_words,
        "C": 100 * n_uppercase > 2 * length(text).cast("long"),
        "D": text.rlike("[#$%&*|]"),
        "E": later_copies,
    }


def find_failures(
    docs: DataFrame,
    labels: DataFrame,
    filters: Mapping[str, Column | TableFilter],
    part: Column | str = "source",
) -> Failures:
    """Stage each filter's failing ids in one scan of ``docs``. A filter is a row-level condition or a ``TableFilter``.

    Every row of ``docs`` (doc_id, text) gets a unique id, even if it is a duplicate or its doc_id is null. Null texts
    and parts are treated as empty strings, and a null condition counts as a pass. Texts are not truncated and other
    columns are ignored. A document is good or toxic if any of its ``labels`` (doc_id, quality, toxic) has a 1 in the
    corresponding column; a null doc_id has no label.
    """
    conditions = {
        name: rule for name, rule in filters.items() if isinstance(rule, Column)
    }
    scanned = docs.select(
        "doc_id",
        coalesce(as_column(part).cast("string"), lit("")).alias("part"),
        unhex(sha2(coalesce("text", lit("")), 256)).alias("digest"),
        *(
            condition.alias(f"fails_{i}")
            for i, condition in enumerate(conditions.values())
        ),
    )
    rows = stage(
        scanned.withColumn("id", monotonically_increasing_id()), "filtered-documents"
    )
    failing = {name: rows.filter(f"fails_{i}") for i, name in enumerate(conditions)}
    failing |= {
        name: filters[name](rows.select("id", "doc_id", "digest"))
        for name in filters.keys() - conditions
    }
    flags = bool_or(col("quality") == 1).alias("good"), bool_or(
        col("toxic") == 1
    ).alias("toxic")
    doc_labels = labels.filter(col("doc_id").isNotNull()).groupBy(
        col("doc_id").cast(dict(rows.dtypes)["doc_id"])
    )
    documents = attach(
        rows, doc_labels.agg(*flags).toDF("doc_id", "good", "toxic"), ["doc_id"]
    )
    return Failures(
        stage(documents.select("id", "part", "good", "toxic"), "audited-documents"),
        {name: stage(failing[name].select("id"), "failing-ids") for name in filters},
    )


def _union(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def _shuffle_join_ids(
    rows: DataFrame, ids: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Force a sort-merge join. Both sides grow with the corpus, so broadcasting is unsafe even if ids compress well."""
    return rows.join(ids.select(*keys).hint("merge"), list(keys), how)


def _survivors_by_prefix(
    documents: DataFrame, failing: Sequence[DataFrame]
) -> DataFrame:
    """Return one row per document and ``prefix`` it passes. Each filter extends all prefixes of the earlier filters."""
    levels = [documents.withColumn("prefix", lit(0))]
    for i, ids in enumerate(failing):
        passed = _shuffle_join_ids(_union(levels), ids, ["id"], "left_anti")
        levels.append(
            stage(passed.withColumn("prefix", col("prefix") + 2**i), "survivors")
        )
    return _union(levels)


def _counts_by_prefix(documents: DataFrame, failing: Sequence[DataFrame]) -> DataFrame:
    """Compute ``_COUNT_COLUMNS`` for every part, ``filter`` and ``prefix`` of other filters, including zero counts."""
    every_filter, every_prefix = (
        explode(lit(list(range(n)))) for n in (len(failing), 2 ** len(failing))
    )
    has_run = getbit("prefix", "filter") == 1
    n = count("*")
    failed_ids = _union(
        [ids.withColumn("filter", lit(i)) for i, ids in enumerate(failing)]
    )
    # Documents that pass all filters survive every prefix, so count them once and exclude them from the joins.
    rejected = stage(
        _shuffle_join_ids(documents, failed_ids, ["id"], "left_semi"),
        "failing-documents",
    )
    clean = _union(
        [
            documents.groupBy("part").agg(n.alias("kept")),
            rejected.groupBy("part").agg((-n).alias("kept")),
        ]
    )
    survivors = _survivors_by_prefix(rejected, failing)
    kept = (
        survivors.groupBy("part", "prefix")
        .agg(n.alias("kept"))
        .withColumn("filter", every_filter)
        .filter(has_run)
    )

    candidates = survivors.withColumn("filter", every_filter).filter(~has_run)
    removals = _shuffle_join_ids(candidates, failed_ids, ["id", "filter"], "left_semi")
    failures = _shuffle_join_ids(
        rejected.withColumn("filter", every_filter),
        failed_ids,
        ["id", "filter"],
        "left_semi",
    )
    failures = failures.withColumn("prefix", every_prefix).filter(~has_run)
    redundancies = _shuffle_join_ids(failures, survivors, ["id", "prefix"], "left_anti")
    lost_counts = (
        count_if(label).alias(f"{label}_lost") for label in ("good", "toxic")
    )
    counts = [
        clean.withColumn("filter", every_filter)
        .withColumn("prefix", every_prefix)
        .filter(~has_run),
        kept.withColumn("prefix", expr("prefix - shiftleft(1, filter)")),
        removals.groupBy(*_GROUP_KEY).agg(n.alias("removed"), *lost_counts),
        redundancies.groupBy(*_GROUP_KEY).agg(n.alias("redundant")),
    ]
    return (
        _union(counts)
        .groupBy(*_GROUP_KEY)
        .agg(*(zeroifnull(F.sum(name)).alias(name) for name in _COUNT_COLUMNS))
    )


def _build_filter_steps(spark: SparkSession, names: Sequence[str]) -> DataFrame:
    """Build one row per ``filter_order`` and ``step``, with its ``filter`` and the preceding ``prefix``."""
    separator = "" if all(len(name) == 1 for name in names) else ">"
    rows = [
        (
            separator.join(names[i] for i in order),
            step + 1,
            order[step],
            sum(2**i for i in order[:step]),
        )
        for order in permutations(range(len(names)))
        for step in range(len(names))
    ]
    schema = pa.schema(
        {
            "filter_order": pa.string(),
            "step": pa.int32(),
            "filter": pa.int32(),
            "prefix": pa.int32(),
        }
    )
    return spark.createDataFrame(
        pa.table([list(column) for column in zip(*rows)], schema)
    )


def audit_filters(failures: Failures) -> DataFrame:
    """Return document counts per ``part``, ``filter_order`` and 1-based ``step``, including zero counts.

    ``kept`` counts documents remaining after the step. ``removed`` counts those it drops, including ``good_lost`` and
    ``toxic_lost``. ``redundant`` counts those that fail its filter but were removed earlier, and ``unique_fails``
    those that fail only this filter. ``shapley`` sums the filter's removals over all orders: n! times its Shapley
    value. ``filter_order`` joins the filter names with ``>``, or with no separator if all are single characters.
    Empty input yields no rows.
    """
    n_filters = len(failures.failing)
    if not 1 <= n_filters <= MAX_FILTERS:
        raise ValueError(f"An audit takes 1 to {MAX_FILTERS} filters, not {n_filters}")
    counts = _counts_by_prefix(
        failures.documents, [ids.select("id") for ids in failures.failing.values()]
    )
    n_before = bit_count("prefix")
    filter_window = Window.partitionBy("part", "filter")
    n_orders = lit(
        [factorial(k) * factorial(n_filters - 1 - k) for k in range(n_filters)]
    )[n_before]
    counts = counts.withColumns(
        {
            "unique_fails": F.max(when(n_before == n_filters - 1, col("removed"))).over(
                filter_window
            ),
            "shapley": F.sum(n_orders * col("removed")).over(filter_window),
        }
    )
    steps = broadcast(_build_filter_steps(counts.sparkSession, list(failures.failing)))
    metric_cols = (
        "kept",
        "removed",
        "redundant",
        "unique_fails",
        "good_lost",
        "toxic_lost",
        "shapley",
    )
    return counts.join(steps, ["filter", "prefix"]).select(
        "part", "filter_order", "step", *metric_cols
    )
