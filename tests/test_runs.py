"""End-to-end tests that run the job through its public entry points."""

import ast
import json
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from slotrank.plans.feature_table import build_feature_table
from slotrank.queries import logs, ranking
from tests.made_up import write_inputs
from tests.support import run_reference_sql, collect_rows


def sort_recommendations(rows):
    return [
        row
        | {"item_recommendations": sorted(str(row["item_recommendations"]).split(" "))}
        for row in rows
    ]


def get_last_item_rank_gains(submission, slots):
    """Return how many positions the last interacted item gains in each recommendation list.

    Also assert that each recommendation list is a permutation of its impression list.
    """
    impression_lists = {}
    rank_gains = []
    recommendations = {}
    for slot in sorted(
        (slot for slot in slots if not slot["is_train"]),
        key=lambda slot: slot["position"],
    ):
        impression_lists.setdefault((slot["session_id"], slot["step"]), {}).setdefault(
            slot["timestamp"], []
        ).append(slot)
    for row in submission.dropna().collect():
        lists_by_timestamp = impression_lists[row.session_id, row.step]
        displayed_slots, ranked_items = lists_by_timestamp[
            max(lists_by_timestamp)
        ], row.item_recommendations.split(" ")
        assert sorted(ranked_items) == sorted(
            slot["impression"] for slot in displayed_slots
        )
        assert (
            recommendations.setdefault((row.session_id, row.step), ranked_items)
            == ranked_items
        )
        rank_gains += [
            slot["position"] - ranked_items.index(slot["impression"])
            for slot in displayed_slots
            if slot["is_last"]
        ]
    return rank_gains


def test_check_run_marks_targets_after_sampling(spark, small_tables, tmp_path, capsys):
    sample = collect_rows(logs.sample_action_rows(spark, small_tables))
    train, test = (
        [row for row in sample if row["is_train"] == is_train] for is_train in (1, 0)
    )
    sampled_tables = write_inputs(tmp_path, train_actions=train, test_actions=test)
    splits = [
        row["split"] for row in run_reference_sql(sampled_tables, "time_holdout_groups")
    ]
    action_counts = {
        row["is_train"]: row["n_actions"]
        for row in run_reference_sql(small_tables, "action_log_quality_report")
    }

    (summary,) = ranking.check_run_on_sample(spark, small_tables).collect()

    assert (
        len(
            ast.literal_eval(
                capsys.readouterr().err.partition("Most important features: ")[2]
            )
        )
        == 10
    )
    assert summary[:6] == (
        action_counts[1],
        action_counts[0],
        len(train),
        len(test),
        splits.count("fit"),
        splits.count("holdout"),
    )
    assert (
        0 < summary.ndcg_1 <= summary.ndcg_3 <= summary.ndcg_5 <= 1
        and summary.ndcg_1 <= summary.mrr <= 1
    )
