"""Test the ranker export, explanation, tuning and monitoring jobs against their input feature table."""

from dataclasses import replace
from unittest import mock

import numpy as np
import pytest
from pyspark.sql.functions import array_distinct
from slotrank.operators.metrics import mrr_by_scorer
from slotrank.operators.splits import is_fit, is_test
from slotrank.plans.feature_table import build_feature_table
from slotrank.queries import ranking
from slotrank.sources.inputs import Inputs


@pytest.fixture(scope="module")
def features(spark, small_tables):
    """Build the feature table once and patch the ranking jobs to reuse it throughout this module."""
    inputs = Inputs(spark, small_tables)
    table = build_feature_table(inputs.actions(), inputs.items())
    with mock.patch.object(ranking, "_features", return_value=table):
        yield table


@pytest.fixture(scope="module")
def nodes(spark, small_tables, features, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("export") / "nodes")
    ranking.export_ranker_trees(spark, small_tables, path)
    return spark.read.parquet(path)


def test_exported_node_statistics_match_training_slots(features, nodes):
    slots = (
        features.rows.where(is_fit()).select(*features.inputs).toPandas().astype(float)
    )
    trees = nodes.toPandas().sort_values("node").groupby("tree")
    assert trees.size().to_dict() == dict.fromkeys(range(1, 11), 61)
    for _, tree in trees:
        tree = tree.set_index("node")
        slots_by_node = {0: slots}
        node_scores = tree.gradient**2 / tree.hessian
        for left, right in zip(range(1, 61, 2), range(2, 61, 2)):
            parent = tree.loc[int(tree.parent[left])]
            values = slots_by_node[parent.name][parent.feature]
            goes_left = (values <= parent.threshold) | (
                values.isna() & parent.missing_left
            )
            slots_by_node |= {
                left: slots_by_node[parent.name][goes_left],
                right: slots_by_node[parent.name][~goes_left],
            }
            assert tree.parent[right] == parent.name and parent.gain > 0
            assert parent.gain == pytest.approx(
                node_scores[left] + node_scores[right] - node_scores[parent.name]
            )
            assert parent.gain == tree.gain[:left].drop(tree.parent[1:left]).max()
        assert (
            tree.n_slots.tolist() == list(map(len, slots_by_node.values()))
            and tree.n_slots.min() >= 20
        )
        np.testing.assert_allclose(tree.value, -0.1 * tree.gradient / tree.hessian)
        assert set(tree[["feature", "threshold", "missing_left", "gain"]].count()) == {
            30
        }


def test_empty_training_set_yields_no_nodes_and_zero_scores(
    spark, small_tables, features
):
    with mock.patch.object(
        ranking,
        "_features",
        return_value=replace(features, rows=features.rows.where(is_test())),
    ):
        assert ranking.export_ranker_trees(spark, small_tables).collect() == []
        explanations = ranking.explain_test_scores(spark, small_tables)
    assert explanations.select(
        "prob", "base", array_distinct("contributions")
    ).distinct().collect() == [(0, 0, [0])]


def test_drift_report_includes_mean_of_every_feature(spark, small_tables, features):
    report = (
        ranking.feature_drift_report(spark, small_tables)
        .orderBy("input_index")
        .toPandas()
    )
    expected_means = (
        features.rows.where(is_test())
        .select(*features.inputs)
        .toPandas()
        .astype(float)
        .mean()
    )
    assert report.feature.tolist() == features.inputs
    np.testing.assert_allclose(report.test_mean, expected_means, atol=1e-9)
