import math
import random

import pytest

from slotrank.operators import metrics
from tests.support import collect_rows

SLOTS_SCHEMA = "is_train int, session_id string, timestamp long, step int, position int, score double, clicked int"


def scored(spark, *lists):
    rows = [
        (1, "s", index, 1, position, score, int(position in clicked_positions))
        for index, (scores, clicked_positions) in enumerate(lists)
        for position, score in enumerate(scores)
    ]
    return spark.createDataFrame(rows, SLOTS_SCHEMA)


def collect_metrics_per_list(slots, **metric_exprs):
    ranks_by_list = metrics.compute_click_ranks(slots, {"model": "score"}).groupBy(
        "timestamp"
    )
    rows = collect_rows(
        ranks_by_list.agg(
            *[expr.alias(name) for name, expr in metric_exprs.items()]
        ).orderBy("timestamp")
    )
    return {name: [row[name] for row in rows] for name in metric_exprs}


def test_mrr_and_ndcg_match_hand_computed_values(spark):
    descending = [0.9, 0.5, 0.1]
    slots = scored(
        spark,
        (descending, {0}),
        (descending, {1}),
        (descending, {}),
        ([0.5, 0.5, 0.1], {1}),
        ([0.9, 0.5, 0.5], {1}),
    )
    actual = collect_metrics_per_list(
        slots,
        lenient=metrics.mrr("model"),
        strict=metrics.mrr("model", "zero"),
        skipping=metrics.mrr("model", "skip"),
        top=metrics.ndcg("model", 1),
        block=metrics.ndcg("model", 3),
        position=metrics.ndcg("model", 3, "position"),
    )
    assert actual["lenient"] == [1, 0.5, 1, 0.5, 0.5]
    assert actual["strict"] == [1, 0.5, 0, 0.5, 0.5]
    assert actual["skipping"] == [1, 0.5, None, 0.5, 0.5]
    assert actual["top"] == [1, 0, 0, 0, 0]
    assert actual["block"] == pytest.approx([1, 0.630930, 0, 0, 0.693426], abs=1e-6)
    assert actual["position"] == pytest.approx(
        [1, 0.630930, 0, 0.630930, 0.630930], abs=1e-6
    )


def test_block_ndcg_uses_first_clicked_slot_and_mrr_uses_best_ranked(spark):
    slots = scored(spark, ([0.1, 0.5, 0.9], {0, 2}))
    assert collect_metrics_per_list(
        slots, mrr=metrics.mrr("model"), block=metrics.ndcg("model", 3)
    ) == {
        "mrr": [1],
        "block": [pytest.approx(0.5)],
    }


def test_ranks_match_stable_sort_with_missing_scores_last(spark):
    rng = random.Random(0)
    choices = [None, math.nan, -1.0, -0.0, 0.0, 0.5, 2.0]
    lists = [
        (rng.choices(choices, k=n), set(rng.choices(range(n), k=2)))
        for n in rng.choices(range(1, 12), k=80)
    ]

    def get_best_click_rank(scores, clicked_positions):
        order = sorted(
            range(len(scores)),
            key=lambda i: math.inf if scores[i] in (None, math.nan) else -scores[i],
        )
        return 1 + min(order.index(position) for position in clicked_positions)

    expected_ranks = [get_best_click_rank(*entry) for entry in lists]
    actual = collect_metrics_per_list(
        scored(spark, *lists),
        mrr=metrics.mrr("model"),
        ndcg=metrics.ndcg("model", 7, "position"),
    )
    assert actual["mrr"] == pytest.approx([1 / rank for rank in expected_ranks])
    assert actual["ndcg"] == pytest.approx(
        [(rank <= 7) / math.log2(rank + 1) for rank in expected_ranks]
    )


def test_ndcg_rejects_unknown_tie_rule(spark):
    with pytest.raises(ValueError):
        metrics.ndcg("model", 3, "random")
