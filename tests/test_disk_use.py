"""Check that intermediate tables are deleted from disk as soon as they are no longer needed."""

from dataclasses import replace
from unittest import mock

import pyarrow.parquet as pq
import pytest
from slotrank.sources import files
from slotrank.sources.staging import new_folder, scratch, stage

LEARNING_JOBS = [
    "validate_ranker",
    "explain_test_scores",
    "export_ranker_trees",
    "feature_drift_report",
    "feature_family_ablation",
    "holdout_candidate_scores",
    "pointwise_click_model",
    "ranker_feature_importance",
    "ranker_learning_curve",
    "refit_and_score_test",
    "tune_ranker",
]


def list_staged_folders(spark):
    return set(
        files.list_child_names(spark, new_folder(spark, "unused").rpartition("/")[0])
    )


def get_new_staging_labels(spark, initial_folders):
    return {
        name.rpartition("-")[0] for name in list_staged_folders(spark) - initial_folders
    }


@pytest.fixture(scope="module", autouse=True)
def own_shared_folder(spark):
    """Use an isolated staging folder, since other applications may stage tables in the session's shared folder."""
    with mock.patch(
        "slotrank.sources.staging.shared_folder",
        return_value=new_folder(spark, "shared"),
    ):
        yield


def test_retained_table_exists_until_outer_scratch_context_exits(spark):
    initial_folders = list_staged_folders(spark)
    with scratch(spark):
        with scratch(spark) as retain:
            retained_df = retain(stage(spark.range(5), "passing"), "kept")
        assert (
            get_new_staging_labels(spark, initial_folders) == {"kept"}
            and retained_df.count() == 5
        )
    assert not get_new_staging_labels(spark, initial_folders)
