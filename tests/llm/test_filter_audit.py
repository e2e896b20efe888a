"""Test the filter audit against a pure-Python reference that applies the filters in every order."""

import random
import re
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql.functions import length

from slotrank.llm import queries
from slotrank.llm.filter_audit import (
    Failures,
    audit_filters,
    basic_filters,
    find_failures,
)
from tests.llm.support import (
    documents,
    sorted_row_reprs,
    edge_case_rows,
    uses_python_udf,
    with_clashing_columns,
)
from tests.support import assert_same_rows, final_plan, run_sql, spark_settings

LABELS_SCHEMA = "doc_id long, quality int, toxic int"


def failed_filters(doc_id, text, rows):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    conditions = {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
        "D": any(symbol in text for symbol in "#$%&*|"),
        "E": any(
            None not in (doc_id, row[0]) and row[0] < doc_id and (row[1] or "") == text
            for row in rows
        ),
    }
    return {name for name, fails in conditions.items() if fails}


def reference_audit(rows, labels):
    good_ids, toxic_ids = (
        {label[0] for label in labels if label[column] == 1} - {None}
        for column in (1, 2)
    )
    report, shapley = [], Counter()
    for source in {row[3] or "" for row in rows}:
        docs = [
            (row[0], failed_filters(row[0], row[1] or "", rows))
            for row in rows
            if (row[3] or "") == source
        ]
        for order in map("".join, permutations("ABCDE")):
            remaining = docs
            for step, name in enumerate(order, 1):
                removed = [doc_id for doc_id, failed in remaining if name in failed]
                remaining = [doc for doc in remaining if name not in doc[1]]
                redundant = sum(name in failed for _, failed in docs) - len(removed)
                unique = sum(failed == {name} for _, failed in docs)
                removed_by_label = [
                    sum(doc_id in ids for doc_id in removed)
                    for ids in (good_ids, toxic_ids)
                ]
                report.append(
                    (
                        source,
                        order,
                        step,
                        len(remaining),
                        len(removed),
                        redundant,
                        unique,
                        *removed_by_label,
                    )
                )
                shapley[source, name] += len(removed)
    return [(*row, shapley[row[0], row[1][row[2] - 1]]) for row in report]


def make_boundary_texts():
    """Yield rows just above and below each filter threshold, with many duplicates and a third from one source."""
    rng = random.Random(0)
    for doc_id in range(150):
        n_words, n_distinct = rng.choice([199, 200]), rng.choice([99, 100, 200])
        text = (
            rng.choice(" \t\r").join(
                f"é{word % n_distinct:03}" for word in range(n_words)
            )
            + " "
        )
        text = text.replace("é", "É", 30).replace(
            "0", "O", rng.choice([0, 20, 21])
        ) + rng.choice(["", "", "|"])
        yield doc_id, text, "aa", (
            "hot" if doc_id % 3 == 0 else rng.choice(["s", "", None])
        )


@pytest.mark.parametrize("broadcast_bytes", ["10m", "-1"])
def test_audit_matches_reference_on_edge_cases(spark, broadcast_bytes):
    rows = [
        *make_boundary_texts(),
        *edge_case_rows(),
        (500, " ".join(f"w{word}" for word in range(300)), "aa", "clean"),
    ]
    labels = [(doc_id, doc_id % 2, doc_id % 3) for doc_id in range(0, 150, 5)]
    labels += [(9005, 1, None), (9005, 1, 1), (9005, 0, 0), (None, 1, 1), (777, 1, 1)]
    docs_df = with_clashing_columns(documents(spark, rows))
    labels_df = spark.createDataFrame(labels, LABELS_SCHEMA)
    with spark_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}
    ):
        actual = audit_filters(
            find_failures(docs_df, with_clashing_columns(labels_df), basic_filters())
        ).collect()
    assert sorted_row_reprs(actual) == sorted_row_reprs(reference_audit(rows, labels))


def test_empty_input_returns_no_rows(spark):
    failures = find_failures(
        documents(spark, []),
        spark.createDataFrame([], LABELS_SCHEMA),
        {"short": length("text") < 9},
    )
    assert audit_filters(failures).collect() == []


def test_audit_accepts_arbitrary_failing_id_dataframes(spark):
    docs_df = spark.range(10).selectExpr(
        "id", "'all' AS part", "id < 2 AS good", "false AS toxic"
    )
    failing_ids = {
        "low": spark.range(4),
        "even": spark.range(0, 20, 2).union(spark.range(1)),
    }
    assert sorted(
        row[1:] for row in audit_filters(Failures(docs_df, failing_ids)).collect()
    ) == [
        ("even>low", 1, 5, 5, 0, 3, 1, 0, 8),
        ("even>low", 2, 3, 2, 2, 2, 1, 0, 6),
        ("low>even", 1, 6, 4, 0, 2, 2, 0, 6),
        ("low>even", 2, 3, 3, 2, 3, 0, 0, 8),
    ]
    with pytest.raises(ValueError, match="filters"):
        audit_filters(Failures(docs_df, {}))


def test_job_matches_reference_sql_and_joins_on_ids_only(spark, small_tables):
    actual_df = queries.filter_interactions(spark, small_tables)
    assert_same_rows(
        actual_df,
        run_sql(small_tables, queries.FILTER_INTERACTIONS_SQL, ["documents", "labels"]),
    )
    plan = final_plan(actual_df)
    assert (
        "LeftSemi" in plan
        and "LeftAnti" in plan
        and "text" not in plan
        and not uses_python_udf(actual_df)
    )
