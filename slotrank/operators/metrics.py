"""Ranking metrics for any DataFrame of scored slots.

``compute_click_ranks`` reduces each list to the rank of its clicked slot; the metrics aggregate those ranks.
"""

import math
from collections.abc import Mapping, Sequence
from itertools import accumulate
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    count,
    count_if,
    get,
    inline,
    least,
    lit,
    log2,
    min_by,
    struct,
    when,
)

from slotrank.functions.columns import ColumnOrName
from slotrank.functions.lists import comparable_score, full_list_window
from slotrank.schema import LIST_KEY

NDCG_CUTOFFS = (1, 3, 5)
RANK_FIELDS = ("rank", "higher", "tied", "earlier")

TiePolicy = Literal["block", "position"]
NoClickPolicy = Literal["one", "zero", "skip"]
_NO_CLICK_SCORES = {"one": 1.0, "zero": 0.0, "skip": None}


def compute_click_ranks(
    slots: DataFrame, scores: Mapping[str, ColumnOrName], by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per list and ``by`` value, with one struct column per scorer (null if no slot was clicked).

    ``rank`` is the 1-based rank of the top-scoring clicked slot, with ties broken by display order. The other fields
    count slots relative to the first clicked slot: ``higher`` (higher score), ``tied`` (same score, including the slot
    itself) and ``earlier`` (same score and displayed before it).
    """
    score_cols = {
        f"_score_{name}": comparable_score(score) for name, score in scores.items()
    }
    scored = slots.select(
        *LIST_KEY,
        *by,
        "position",
        "clicked",
        *[col.alias(name) for name, col in score_cols.items()],
    )
    is_clicked = F.col("clicked") == 1

    def sort_key(name: str) -> Column:
        return struct(
            F.col(f"_score_{name}").alias("score"),
            (-F.col("position")).alias("earliness"),
        )

    click_keys = {}
    for name in scores:
        click_keys[f"_best_{name}"] = F.max(when(is_clicked, sort_key(name))).over(
            full_list_window(*by)
        )
        click_keys[f"_first_{name}"] = min_by(
            sort_key(name), when(is_clicked, F.col("position"))
        ).over(full_list_window(*by))

    def rank_stats(name: str) -> Column:
        score = F.col(f"_score_{name}")
        first_click = F.col(f"_first_{name}")
        is_tied = score == first_click["score"]
        counts = struct(
            count_if(sort_key(name) >= F.col(f"_best_{name}")).alias("rank"),
            count_if(score > first_click["score"]).alias("higher"),
            count_if(is_tied).alias("tied"),
            count_if(is_tied & (sort_key(name) > first_click)).alias("earlier"),
        )
        return when(F.max("clicked") == 1, counts).alias(name)

    return (
        scored.withColumns(click_keys)
        .groupBy(*LIST_KEY, *by)
        .agg(*map(rank_stats, scores))
    )


def _mean(scorer: str, value: Column, no_click: NoClickPolicy) -> Column:
    return avg(
        when(F.col(scorer).isNotNull(), value).otherwise(_NO_CLICK_SCORES[no_click])
    )


def count_no_click(scorer: str) -> Column:
    """Count the lists with no clicked slot. Report this alongside any metric that assigns them a score."""
    return count_if(F.col(scorer).isNull())


def mrr(scorer: str, no_click: NoClickPolicy = "one") -> Column:
    """Compute mean reciprocal rank. Lists with no clicked slot score 1 by default, as no ordering could do better."""
    return _mean(scorer, 1 / F.col(scorer)["rank"], no_click)


def ndcg(
    scorer: str, k: int, ties: TiePolicy = "block", no_click: NoClickPolicy = "zero"
) -> Column:
    """Compute mean nDCG at ``k`` with binary relevance.

    ``ties="position"`` breaks ties by display order. With ``"block"``, tied slots share the relevance of the one
    displayed first: the whole block is relevant if that is the first clicked slot, and irrelevant otherwise.
    """
    rank, higher, tied, earlier = (F.col(scorer)[field] for field in RANK_FIELDS)
    if ties == "position":
        return _mean(
            scorer, when(rank <= k, 1 / log2(rank + 1)).otherwise(0.0), no_click
        )
    if ties != "block":
        raise ValueError(f"ties must be 'block' or 'position', not {ties!r}")

    def ideal_dcg(n_positions: Column) -> Column:
        cumulative_gains = accumulate(
            (1 / math.log2(position + 1) for position in range(1, k + 1)), initial=0.0
        )
        return get(lit(list(cumulative_gains)), n_positions.cast("int"))

    block_size = least(tied, k - higher)
    block_ndcg = (ideal_dcg(higher + block_size) - ideal_dcg(higher)) / ideal_dcg(
        block_size
    )
    return _mean(
        scorer,
        when((earlier == 0) & (block_size > 0), block_ndcg).otherwise(0.0),
        no_click,
    )


def aggregate_metrics(
    click_ranks: DataFrame, metric_structs: Sequence[Column]
) -> DataFrame:
    """Aggregate ``compute_click_ranks`` output into one row per metric struct, even if the input is empty."""
    return click_ranks.agg(array(*metric_structs).alias("rows")).select(inline("rows"))


def mrr_by_scorer(slots: DataFrame, scores: Mapping[str, ColumnOrName]) -> DataFrame:
    """Return ``mrr`` and ``mrr_strict`` per ``scorer``. The strict variant scores lists with no click as 0."""
    metric_structs = [
        struct(
            lit(name).alias("scorer"),
            count("*").alias("n_lists"),
            count_no_click(name).alias("n_no_click"),
            mrr(name).alias("mrr"),
            mrr(name, "zero").alias("mrr_strict"),
        )
        for name in scores
    ]
    return aggregate_metrics(compute_click_ranks(slots, scores), metric_structs)


def ndcg_by_cutoff(
    slots: DataFrame, score: ColumnOrName, cutoffs: Sequence[int] = NDCG_CUTOFFS
) -> DataFrame:
    """Return one row per cutoff ``k``, with nDCG under both tie policies."""
    metric_structs = [
        struct(
            lit(k).alias("k"),
            count("*").alias("n_lists"),
            ndcg("scored", k).alias("ndcg"),
            ndcg("scored", k, "position").alias("ndcg_by_position"),
        )
        for k in cutoffs
    ]
    return aggregate_metrics(
        compute_click_ranks(slots, {"scored": score}), metric_structs
    )
