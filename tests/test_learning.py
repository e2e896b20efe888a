"""Test gradient boosting on synthetic impression lists with a known signal."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from slotrank.learning.binning import compute_bin_edges
from slotrank.operators.metrics import mrr_by_scorer
from slotrank.sources.staging import stage
from tests.support import collect_column

FEATURE_NAMES = ["appeal", "odd. `name`", "gappy", "noise", "constant"]
N_LISTS, LIST_SIZE = 600, 8
TRAIN_FILTER = "timestamp < 400"


@pytest.fixture(scope="module")
def table():
    rng = np.random.default_rng(0)
    row_ids = np.arange(N_LISTS * LIST_SIZE)
    appeal = rng.integers(0, 10, len(row_ids))
    binary_feature = rng.integers(0, 2, len(row_ids))
    nullable_feature = np.where(
        rng.random(len(row_ids)) < 0.3, np.nan, rng.integers(-3, 3, len(row_ids))
    )
    utility = (
        appeal * binary_feature
        + 3 * np.isnan(nullable_feature)
        + rng.gumbel(size=len(row_ids))
    ).reshape(N_LISTS, LIST_SIZE)
    clicked = utility == utility.max(axis=1, keepdims=True)
    clicked[::25] = False
    clicked[1::25, -1] = True
    keys = {
        "is_train": 1,
        "session_id": "s",
        "timestamp": row_ids // LIST_SIZE,
        "step": 1,
        "position": row_ids % LIST_SIZE,
    }
    features = dict(
        zip(
            FEATURE_NAMES,
            [
                appeal,
                binary_feature,
                nullable_feature,
                rng.integers(0, 30, len(row_ids)),
                7,
            ],
        )
    )
    return pd.DataFrame(
        {
            "row": row_ids,
            **keys,
            **features,
            "clicked": clicked.ravel().astype(np.int32),
        }
    )


@pytest.fixture(scope="module")
def slots(spark, table):
    return stage(
        spark.createDataFrame(table.sample(frac=1, random_state=0)).coalesce(3),
        "planted",
    )


def collect_scores(slots, score):
    return np.array(
        collect_column(slots.select("row", score.alias("score")), "score", order="row")
    )


def assert_same_trees(actual, expected):
    assert len(actual.trees) == len(expected.trees)
    for actual_tree, expected_tree in zip(actual.trees, expected.trees):
        np.testing.assert_array_equal(actual_tree.splits, expected_tree.splits)
        np.testing.assert_array_equal(actual_tree.values, expected_tree.values)
        np.testing.assert_array_equal(actual_tree.sums, expected_tree.sums)


def fit_exact_best_first_tree(features, negative_gradients, hessians, settings):
    """Fit a best-first tree and return each slot's leaf value.

    Each split is chosen by exhaustive search over leaves, features, thresholds and missing-value directions.
    """

    def leaf_score(indices):
        return negative_gradients[indices].sum() ** 2 / (
            hessians[indices].sum() + settings.l2
        )

    def meets_leaf_constraints(indices):
        return (
            len(indices) >= settings.min_leaf_slots
            and hessians[indices].sum() >= settings.min_leaf_weight
        )

    def find_best_split(indices, depth):
        left_masks = [
            (column <= threshold) | (np.isnan(column) & missing_left)
            for column in (features[indices].T if depth != settings.depth else [])
            for threshold in [-np.inf, *np.unique(column)]
            for missing_left in (True, False)[: 1 + settings.learn_missing]
        ]
        valid_splits = [
            split
            for mask in left_masks
            if all(
                map(meets_leaf_constraints, split := (indices[mask], indices[~mask]))
            )
        ]
        best_split = max(
            valid_splits, key=lambda split: sum(map(leaf_score, split)), default=()
        )
        return {
            "gain": sum(map(leaf_score, best_split)) - leaf_score(indices),
            "halves": best_split,
            "slots": indices,
            "depth": depth,
        }

    leaves, predictions = [find_best_split(np.arange(len(features)), 0)], np.zeros(
        len(features)
    )
    while (
        len(leaves) != settings.leaves
        and max(leaf["gain"] for leaf in leaves) > settings.min_gain
    ):
        parent = leaves.pop(np.argmax([leaf["gain"] for leaf in leaves]))
        leaves += [
            find_best_split(indices, parent["depth"] + 1)
            for indices in parent["halves"]
        ]
    for indices in (leaf["slots"] for leaf in leaves):
        predictions[indices] = (
            settings.learning_rate
            * negative_gradients[indices].sum()
            / (hessians[indices].sum() + settings.l2)
        )
    return predictions


def expected_tree_output(nodes, slot, known_features, node):
    if node.feature is None:
        return node.value
    left, right = children = [
        child for child in nodes if (child.tree, child.parent) == (node.tree, node.node)
    ]
    if node.feature not in known_features:
        return (
            sum(
                child.n_slots * expected_tree_output(nodes, slot, known_features, child)
                for child in children
            )
            / node.n_slots
        )
    goes_left = (
        node.missing_left
        if pd.isna(slot[node.feature])
        else slot[node.feature] <= node.threshold
    )
    return expected_tree_output(
        nodes, slot, known_features, left if goes_left else right
    )


def test_close_values_get_separate_bins_only_if_global_cardinality_fits_max_bins(spark):
    df = spark.range(40, numPartitions=4).selectExpr(
        "100000 + id AS x", "100000 + id % 20 AS y"
    )
    assert compute_bin_edges(df, ["x", "y"], max_bins=20) == [
        [],
        list(range(100_001, 100_020)),
    ]
