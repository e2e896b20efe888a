from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError

from slotrank import schema
from slotrank.session import job_pool
from slotrank.sources import files
from slotrank.sources.inputs import read_csv
from slotrank.sources.staging import (
    SHARED_FOLDER_SETTING,
    scratch,
    shared_folder,
    stage,
)
from slotrank.sources.submission import write_submission
from tests.support import assert_same_rows, collect_rows

# Synthetic item metadata and template CSV lines, most of them intentionally malformed.
LINE_CLASSIFICATION_CASES = [
    ("item_metadata.csv", "item_id,properties", "header"),
    ("item_metadata.csv", '"item_id",properties', "good"),
    ("item_metadata.csv", "1,", "good"),
    ("item_metadata.csv", '1,"' + '"",' * 50_000 + '"', "good"),
    ("item_metadata.csv", '"",x', "missing"),
    ("item_metadata.csv", "", "shape"),
    ("item_metadata.csv", "1,a,", "shape"),
    ("item_metadata.csv", '1,40"', "shape"),
    ("item_metadata.csv", '1, "a"', "shape"),
    ("item_metadata.csv", '1,"a"b', "shape"),
    ("item_metadata.csv", '1,"a""', "shape"),
    ("template.csv", f'u,s,"{"9" * 18}",000000001', "good"),
    ("template.csv", f"u,s,{'9' * 19},1", "number"),
    ("template.csv", "u,s,1,+1", "number"),
    ("template.csv", "u,s,1,1\n", "number"),
    ("template.csv", "u,s,x,", "missing"),
    ("Template.csv", "u,s,1,1", "unknown_file"),
]


def test_read_csv_resolves_columns_by_name_and_preserves_strings(spark, tmp_path):
    path = tmp_path / "template.csv"
    path.write_text(
        'step,extra,user_id,session_id,timestamp\n3,x,007," a, ""b"" ",12\n'
    )
    assert read_csv(spark, str(path), schema.TEMPLATE_SCHEMA).collect() == [
        ("007", ' a, "b" ', 12, 3)
    ]
    with pytest.raises(ValueError, match="properties"):
        read_csv(spark, str(path), schema.ITEMS_SCHEMA)


def test_read_csv_fails_on_malformed_value(spark, tmp_path):
    path = tmp_path / "template.csv"
    path.write_text("user_id,session_id,timestamp,step\nu,s,soon,1\n")
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        read_csv(spark, str(path), schema.TEMPLATE_SCHEMA).collect()


def test_write_submission_round_trips_and_does_not_overwrite(spark, tmp_path):
    edge_case_rows = [
        (" u,1 ", 'a"b\\', 1, 2, " "),
        ("", "x\r\ny", 3, 4, None),
        ("#", "user_id", -5, 6, "1  2"),
    ]
    df = spark.createDataFrame(edge_case_rows, schema.SUBMISSION_SCHEMA).repartition(2)
    assert_same_rows(write_submission(df, str(tmp_path)), collect_rows(df))
    assert {path.read_text().split("\n")[0] for path in tmp_path.glob("*.csv")} == {
        ",".join(schema.SUBMISSION_SCHEMA.names)
    }
    with pytest.raises(FileExistsError):
        write_submission(df, str(tmp_path))


def test_scratch_context_deletes_only_tables_staged_within_it(spark):
    df = spark.range(3, numPartitions=1)
    previously_staged = stage(df, "earlier")
    with scratch(spark), job_pool(spark) as submit:
        (path,) = submit(stage, df, "inside").result().inputFiles()
        assert shared_folder(spark).removeprefix("file:") in path
    assert not files.exists(spark, path)
    assert previously_staged.count() == 3


def fake_session(master, settings):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        setCheckpointDir=checkpoint_dirs.append,
        getCheckpointDir=lambda: next(iter(checkpoint_dirs), None),
    )
    return SimpleNamespace(sparkContext=context, conf=settings)


def test_shared_folder_setting_is_optional_only_in_local_mode():
    assert (
        shared_folder(fake_session("yarn", {SHARED_FOLDER_SETTING: "hdfs:///shared"}))
        == "hdfs:///shared"
    )
    assert shared_folder(fake_session("local[2]", {}))
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        shared_folder(fake_session("yarn", {}))
