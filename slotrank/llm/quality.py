"""Quality filtering by perplexity under a Kneser-Ney model trained on trusted text.

1. Count the corpus's distinct n-grams and compute each one's cost (negative log-probability) through sharded joins
   with the model.
2. Frequent n-grams would be hot join keys, so a bounded number of them are sent to the tasks, which sum their costs
   locally. The remaining n-grams are joined with the cost table. Costs are integers, so perplexity does not depend
   on the hot/cold cutoff or on the partitioning.
3. Derive each language's threshold from a quantile of its perplexities. The model memorizes heavily duplicated
   texts, so exact and near duplicates count once; otherwise they would pull the threshold below all clean texts.

Texts are scanned and never shuffled.
"""

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    exp,
    inline,
    length,
    lit,
    log,
    monotonically_increasing_id,
    percentile,
    when,
)

from slotrank.llm.families import band_keys, with_families
from slotrank.llm.kneser_ney import (
    NgramModel,
    count_grams,
    text_grams,
    with_probabilities,
)
from slotrank.llm.ragged import Ragged, map_texts, run_starts
from slotrank.llm.selection import (
    DOCUMENT_KEY,
    filter_by_doc_id,
    text_digest,
    exclude_documents,
)
from slotrank.operators.joins import attach, inner_join
from slotrank.sources.staging import stage

MAX_HOT_GRAMS = 2**21
QUANTILE = 0.5
TOLERANCE = 1.25
# Extra cost allowed above the language's limit, so that a short text is not rejected for one unusual word.
ALLOWANCE_NATS = 50.0

_UNITS_PER_NAT = 2**24
# Rarer n-grams are not worth sending to every task.
_MIN_HOT_COUNT = 16
# Log-perplexities are rounded to this many decimals, which keeps the state of exact quantiles small at any scale.
_QUANTILE_DECIMALS = 3

_TALLY_TYPE = "bands array<long>, n_symbols long, hot_cost long, cold array<struct<gram: long, count: long>>"


class _HotGrams(NamedTuple):
    grams: pd.Index
    costs: np.ndarray


def _collect_hot_grams(costs: DataFrame, max_grams: int) -> _HotGrams:
    """Collect frequent n-grams, using the lowest power-of-two count cutoff that selects at most ``max_grams``."""
    bit_length = length(F.bin("count"))
    frequent = costs.where(col("count") >= _MIN_HOT_COUNT)
    buckets = sorted(frequent.groupBy(bit_length).count().collect(), reverse=True)
    cumulative_sizes = np.cumsum([size for _, size in buckets])
    hot_buckets = [
        bucket
        for (bucket, _), total in zip(buckets, cumulative_sizes)
        if total <= max_grams
    ]
    table = (
        frequent.where(bit_length.isin(hot_buckets)).select("gram", "cost").toArrow()
    )
    return _HotGrams(
        pd.Index(table["gram"].to_numpy(), np.int64),
        np.append(table["cost"].to_numpy(), 0),
    )


def _tally(texts: pa.Array, order: int, hot: _HotGrams) -> pa.Array:
    """Compute each text's band keys, symbol count, total hot n-gram cost and cold n-gram counts."""
    grams = text_grams(texts, order)
    hot_idx = hot.grams.get_indexer(grams.data)
    cold_positions = np.flatnonzero(hot_idx < 0)
    text_idx = np.searchsorted(grams.offsets, cold_positions, "right") - 1
    cold = grams.data[cold_positions]
    cold = cold[np.lexsort((cold, text_idx))]
    starts = np.flatnonzero(run_starts(text_idx) | run_starts(cold))
    entries = pa.StructArray.from_arrays(
        [cold[starts], np.diff(starts, append=len(cold))], ["gram", "count"]
    )
    cold_counts = pa.ListArray.from_arrays(
        np.searchsorted(text_idx[starts], np.arange(len(texts) + 1)), entries
    )
    columns = [
        band_keys(texts),
        grams.lengths,
        Ragged(hot.costs[hot_idx], grams.offsets).sums(),
        cold_counts,
    ]
    return pa.StructArray.from_arrays(
        columns, ["bands", "n_symbols", "hot_cost", "cold"]
    )


def perplexities(
    docs: DataFrame, model: NgramModel, max_hot_grams: int = MAX_HOT_GRAMS
) -> DataFrame:
    """Return ``doc_id``, ``text_digest``, ``lang``, ``family``, ``n_bytes`` and ``perplexity`` for each input row.

    Perplexity is per byte and includes the end-of-text symbol. It is null for null and empty texts.
    """
    cost = F.round(-log("probability") * _UNITS_PER_NAT).cast("long")
    costs = with_probabilities(count_grams(docs, model.order), model).select(
        "gram", "count", cost.alias("cost")
    )
    costs = stage(costs, "gram-costs")
    order = model.order
    hot = _collect_hot_grams(costs, max_hot_grams)

    stats = map_texts("text", lambda texts: _tally(texts, order, hot), _TALLY_TYPE)
    doc_stats = (
        docs.select("doc_id", text_digest(), "lang", stats.alias("tally"))
        .select("*", "tally.*")
        .drop("tally")
    )
    # Stage to keep the row ids stable; a retried task could otherwise assign different ones.
    doc_stats = stage(
        doc_stats.withColumn("row", monotonically_increasing_id()), "tallies"
    )
    cold_costs = (
        inner_join(
            doc_stats.select("row", inline("cold")),
            costs.select("gram", "cost"),
            ["gram"],
        )
        .groupBy("row")
        .agg(F.sum(col("count") * col("cost")).alias("cold_cost"))
    )
    nats = (col("hot_cost") + col("cold_cost")) / _UNITS_PER_NAT
    n_symbols = col("n_symbols")
    return attach(
        with_families(doc_stats.drop("cold")), cold_costs, ["row"], {"cold_cost": 0}
    ).select(
        *DOCUMENT_KEY,
        "lang",
        "family",
        (n_symbols - 1).alias("n_bytes"),
        when(n_symbols > 1, exp(nats / n_symbols)).alias("perplexity"),
    )


def language_quantiles(scored: DataFrame, quantile: float = QUANTILE) -> DataFrame:
    """Compute ``lang_quantile`` per ``lang`` over the geometric mean perplexity of each near-duplicate family."""
    log_perplexity_bin = ceil(log("perplexity") * 10**_QUANTILE_DECIMALS)
    families = scored.groupBy("lang", "family").agg(
        ceil(avg(log_perplexity_bin)).alias("level")
    )
    lang_quantile = exp(percentile("level", quantile) / 10**_QUANTILE_DECIMALS)
    return families.groupBy("lang").agg(lang_quantile.alias("lang_quantile"))


def evaluate_quality(
    docs: DataFrame,
    model: NgramModel,
    quantile: float = QUANTILE,
    tolerance: float = TOLERANCE,
    allowance_nats: float = ALLOWANCE_NATS,
    max_hot_grams: int = MAX_HOT_GRAMS,
) -> DataFrame:
    """Compute ``perplexities`` for ``docs`` (doc_id, text, lang) and add ``lang_quantile``, ``threshold`` and ``keep``.

    The threshold is ``tolerance`` times the language's quantile, raised by the allowance spread over the text's
    length. By default a text is kept unless it is well above its language's median, so very little of a clean corpus
    is dropped; a tolerance of 1 with no allowance keeps a fixed fraction instead. The threshold is inclusive.

    Null and empty texts are rejected, and a null language forms its own group. Texts are not truncated. Duplicate
    rows and rows with a null or duplicate id each produce an output row, but a near-duplicate family counts once in
    the quantiles. Other columns are ignored, and empty input returns an empty result.
    """
    scored = stage(perplexities(docs, model, max_hot_grams), "perplexities")
    threshold = (
        tolerance * col("lang_quantile") * exp(allowance_nats / (col("n_bytes") + 1))
    )
    result = attach(scored, language_quantiles(scored, quantile), ["lang"]).withColumn(
        "threshold", threshold
    )
    return result.withColumn(
        "keep", coalesce(col("perplexity") <= col("threshold"), lit(False))
    ).drop("family")


def trusted_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the texts labelled 1 and never 0 in ``labels`` (doc_id, quality). Null labels are ignored."""
    approved = (
        labels.groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
        .where(col("quality") == 1)
    )
    return filter_by_doc_id(docs.select("doc_id", "text"), approved).select("text")


def drop_low_quality(docs: DataFrame, model: NgramModel, **options: float) -> DataFrame:
    """Return the rows of ``docs`` that pass ``evaluate_quality``, preserving all columns."""
    return exclude_documents(
        docs, evaluate_quality(docs, model, **options).where(~col("keep"))
    )
