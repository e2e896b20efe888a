"""Check that a bucketed log matches an unbucketed one and shuffles only oversized sessions."""

import pytest

from slotrank.operators.log import build_log
from slotrank.operators.ordered import SLICE_ROWS_SETTING
from slotrank.plans.bucketed_log import BucketedLog
from slotrank.plans.feature_table import build_feature_table
from slotrank.sources.inputs import Inputs
from tests.support import (
    assert_same_rows,
    final_plan,
    collect_rows,
    count_shuffled_rows,
    spark_settings,
)


def test_new_spark_session_orders_bucketed_log_without_shuffle(
    spark, tiny_tables, tmp_path
):
    actions_df = Inputs(spark, tiny_tables).actions()
    folder = str(tmp_path / "it's a log")
    BucketedLog.write(actions_df, folder, n_buckets=3)
    ordered_df = BucketedLog.open(spark.newSession(), folder).ordered()
    assert_same_rows(ordered_df, collect_rows(build_log(actions_df)))
    plan_above_scan, bucket_marker, _ = final_plan(ordered_df).partition(
        "SelectedBucketsCount: 3"
    )
    assert (
        bucket_marker
        and "Window" in plan_above_scan
        and "Exchange" not in plan_above_scan
    )
    assert not spark.catalog.listTables()
    with pytest.raises(FileExistsError):
        BucketedLog.write(actions_df, folder)


def test_only_oversized_sessions_are_stored_separately_and_shuffled(
    spark, small_tables, tmp_path
):
    actions_df = Inputs(spark, small_tables).actions()
    actual = []
    with spark_settings(spark, {SLICE_ROWS_SETTING: "150"}):
        log = BucketedLog.write(actions_df, str(tmp_path))
        n_shuffled = count_shuffled_rows(
            spark, lambda: actual.extend(collect_rows(log.ordered()))
        )
    assert 150 < log.oversized.count() < n_shuffled < actions_df.count() / 4
    assert_same_rows(actual, collect_rows(build_log(actions_df)))


def test_bucketed_and_unbucketed_inputs_produce_same_features(
    spark, tiny_tables, tmp_path
):
    inputs = Inputs(spark, tiny_tables)
    bucketed_features = build_feature_table(
        BucketedLog.write(inputs.actions(), str(tmp_path)), inputs.items()
    )
    assert_same_rows(
        bucketed_features.rows,
        collect_rows(build_feature_table(inputs.actions(), inputs.items()).rows),
    )
