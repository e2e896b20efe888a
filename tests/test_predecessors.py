"""Test that the streaming ``lag`` matches a full sort of the input after each micro-batch and keeps state rows small."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import size
from pyspark.sql.pandas.types import from_arrow_schema

from slotrank.streaming.predecessors import SPANS, find_last_references
from slotrank.streaming.runtime import start

INPUT_SCHEMA = pa.schema(
    {
        "session_id": pa.string(),
        "timestamp": pa.int64(),
        "step": pa.int32(),
        "reference": pa.string(),
        "request": pa.string(),
    }
)


@pytest.fixture
def answer(spark, tmp_path):
    """Provide a function that appends input rows, restarts the stream for one micro-batch and returns its output."""
    source_dir = tmp_path / "inbox"
    source_dir.mkdir()

    def run_micro_batch(rows, spans=SPANS):
        table = pa.Table.from_pylist(
            [dict(zip(INPUT_SCHEMA.names, row)) for row in rows], INPUT_SCHEMA
        )
        pq.write_table(table, source_dir / f"{len(list(source_dir.iterdir()))}.parquet")
        emitted = []
        last_references = find_last_references(
            spark.readStream.schema(from_arrow_schema(INPUT_SCHEMA)).parquet(
                str(source_dir)
            ),
            spans,
        )
        writer = last_references.writeStream.outputMode("update").foreachBatch(
            lambda batch, _: emitted.extend(batch.collect())
        )
        start(spark, writer, str(tmp_path), None).awaitTermination()
        return sorted(map(tuple, emitted), key=lambda row: row[:3])

    return run_micro_batch


def find_predecessors_by_sorting(rows):
    sorted_rows = sorted(set(rows))
    return {
        row[:3]: (row[4], previous[3] if previous and previous[0] == row[0] else None)
        for previous, row in zip([None, *sorted_rows], sorted_rows)
        if row[4] is not None
    }


@pytest.mark.parametrize("spans", [SPANS, (64, 8, 1), (10,)])
def test_results_match_full_sort_after_each_batch(answer, spans):
    rng = random.Random(5)
    action_keys = {
        (f"s{n % 12}", rng.randint(-(3 ** (n % 12)), 3 ** (n % 12)), rng.randint(1, 4))
        for n in range(600)
    }
    rows = [
        (*key, rng.choice([None, "", *"abcdef"]), rng.choice([None, "", str(key)]))
        for key in sorted(action_keys)
    ]
    ingested_rows, actual = [], {}
    for batch_size in (40, 200, 900):
        ingested_rows += (batch := rng.choices(rows, k=batch_size))
        emitted = answer(batch, spans)
        assert len({row[:3] for row in emitted}) == len(emitted)
        actual |= {row[:3]: row[3:] for row in emitted}
        assert actual == find_predecessors_by_sorting(ingested_rows)


def test_emits_update_only_when_immediate_predecessor_changes(answer):
    target = ("s", 200_000, 9, None, "list")
    assert answer([target]) == [("s", 200_000, 9, "list", None)]
    assert answer([("s", 5, 1, "days before", None)]) == [
        ("s", 200_000, 9, "list", "days before")
    ]
    assert answer([("s", 200_000, 8, "same second", None)]) == [
        ("s", 200_000, 9, "list", "same second")
    ]
    assert (
        answer(
            [
                target,
                ("s", 190_000, 2, "hours before", None),
                ("s", 200_000, 10, "after", None),
            ]
        )
        == []
    )


def test_large_session_is_split_into_small_state_rows(spark, tmp_path, answer):
    rows = [
        ("crawler", 5 * n, n, str(n), "list" if n % 7 == 0 else None)
        for n in range(40_000)
    ]
    assert {row[:3]: row[3:] for row in answer(rows)} == find_predecessors_by_sorting(
        rows
    )
    assert answer([("crawler", 2_099, 0, "late", None)]) == [
        ("crawler", 2_100, 420, "list", "late")
    ]

    state = spark.read.format("statestore").load(str(tmp_path / "checkpoint"))
    max_size_by_level = state.groupBy("key.level").agg(
        F.max(size("value.groupState.actions"))
    )
    assert dict(max_size_by_level.collect()) == {0: 2 * 3, 1: 2 * 288, 2: 60 + 1}


@pytest.mark.parametrize("spans", [(), (0,), (100, 30), (10, 100)])
def test_rejects_invalid_spans(spark, spans):
    with pytest.raises(ValueError, match="divide"):
        find_last_references(
            spark.createDataFrame([], from_arrow_schema(INPUT_SCHEMA)), spans
        )
