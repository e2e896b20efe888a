"""Test the pipeline stages on a synthetic corpus containing documents for each filter to remove."""

import pytest

import corpus_pipeline
from slotrank.llm import queries, selection
from slotrank.llm.quality import trusted_texts
from slotrank.llm.selection import (
    stage_join_keys,
    filter_by_document_key,
    text_digest,
    exclude_documents,
)
from slotrank.sources.staging import stage
from tests.llm.support import (
    documents,
    sorted_row_reprs,
    make_near_duplicate,
    edge_case_rows,
    prose,
    read_sample_rows,
    with_clashing_columns,
)
from tests.support import final_plan, count_shuffled_rows, spark_settings

CLEAN_DOCUMENTS = [
    (doc_id, prose(doc_id, 120, lang), lang, f"s{doc_id % 7}")
    for doc_id, lang in enumerate(["aa", "bb"] * 30)
]
LONG, LEAKED = prose(500, 2500), prose(501, 30)
# Synthetic test data: deliberately low-quality, near-duplicate and contaminated texts.
INJECTED_DOCUMENTS = [
    (101, "123 456", "aa", "s"),
    (102, prose(102).replace(" ", "$$$ "), "aa", "s"),
    (103, LONG, "aa", "s"),
    (104, f"{LONG} ka", "aa", "t"),
    (105, f"{prose(105)} {LEAKED}", "aa", "s"),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    spark.range(40).selectExpr("id AS doc_id", "1 AS quality").write.parquet(
        f"{path}/labels.parquet"
    )
    spark.createDataFrame([(1, LEAKED)], "item_id long, text string").write.parquet(
        f"{path}/benchmark.parquet"
    )
    return str(path)


def test_each_stage_removes_only_expected_documents(spark, folder):
    docs_df = stage(
        with_clashing_columns(
            documents(spark, CLEAN_DOCUMENTS + INJECTED_DOCUMENTS + edge_case_rows())
        ),
        "corpus",
    )
    *filters, (_, pack) = corpus_pipeline.STAGES
    removed_ids = {}
    for name, apply in filters:
        filtered_df = stage(apply(spark, docs_df, folder), name)
        assert (
            filtered_df.columns == docs_df.columns
            and filtered_df.exceptAll(docs_df).isEmpty()
        )
        removed_ids[name] = [
            row.doc_id
            for row in docs_df.exceptAll(filtered_df).orderBy("doc_id").collect()
        ]
        docs_df = filtered_df
    assert removed_ids == {
        "language_id": [None, 101, 9001, 9002, 9003],
        "quality": [102],
        "simhash_near_dedup": [104, 9005],
        "decontamination": [105],
    }
    assert {row.doc_id for row in pack(spark, docs_df, folder).collect()} == {
        *range(60),
        103,
        9004,
        9005,
        None,
    }


@pytest.mark.parametrize(("name", "apply"), corpus_pipeline.STAGES)
def test_each_stage_handles_empty_and_all_null_input(spark, folder, name, apply):
    assert apply(spark, documents(spark, []), folder).collect() == []
    expected_count = {
        "language_id": 0,
        "quality": 0,
        "simhash_near_dedup": 1,
        "decontamination": 2,
        "packing": 2,
    }[name]
    assert (
        len(apply(spark, documents(spark, [(None, None)] * 2), folder).collect())
        == expected_count
    )


def test_join_keys_above_row_limit_are_not_broadcast(spark):
    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plans = [
            final_plan(
                spark.range(9).join(
                    stage_join_keys(spark.range(5), "keys", limit), "id"
                )
            )
            for limit in (5, 4)
        ]
    assert ["Broadcast" in plan for plan in plans] == [True, False]


def test_shuffles_only_matching_texts_above_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(selection, "MAX_BROADCAST_ROWS", 0)
    rows = [
        (doc_id, f"text {doc_id}", "aa", "s") for doc_id in range(5000)
    ] + edge_case_rows()
    actual = []
    docs_df = documents(spark, rows)
    keys_df = docs_df.filter("doc_id IS NULL OR doc_id % 100 = 5").select(
        "doc_id", text_digest()
    )
    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        filtered_df = exclude_documents(docs_df, keys_df)
        # Each matching document shuffles up to three rows: its text, its join key and its Bloom filter word.
        assert (
            count_shuffled_rows(spark, lambda: actual.extend(filtered_df.collect()))
            <= 3 * keys_df.count()
        )
        assert sorted_row_reprs(
            actual + filter_by_document_key(docs_df, keys_df).collect()
        ) == sorted_row_reprs(rows)
    assert sorted_row_reprs(actual) == sorted_row_reprs(
        row for row in rows if row[0] is not None and row[0] % 100 != 5
    )


@pytest.mark.parametrize("id_type", ["long", "int"])
def test_shuffles_only_trusted_texts_above_broadcast_limit(spark, monkeypatch, id_type):
    monkeypatch.setattr(selection, "MAX_BROADCAST_ROWS", 0)
    docs_df = documents(
        spark,
        [(doc_id, f"text {doc_id}", "aa", "s") for doc_id in [*range(5000), None]],
    )
    actual = []
    labels = [(doc_id, 1) for doc_id in [*range(0, 5000, 100), None]] + [
        (7, 0),
        (100, 0),
    ]
    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        trusted_df = trusted_texts(
            docs_df, spark.createDataFrame(labels, f"doc_id {id_type}, quality int")
        )
        assert count_shuffled_rows(
            spark, lambda: actual.extend(trusted_df.collect())
        ) <= 3 * len(labels)
    assert sorted(row.text for row in actual) == sorted(
        f"text {doc_id}" for doc_id in range(0, 5000, 100) if doc_id != 100
    )


def test_packing_separates_near_duplicates_and_fills_sequences_from_one_source(
    spark, folder
):
    duplicates = [
        (doc_id, make_near_duplicate(prose(0, 100), doc_id), "aa", "s")
        for doc_id in range(12)
    ]
    distinct_rows = [
        (doc_id, prose(doc_id, doc_id // 2, "bb"), "bb", "s")
        for doc_id in range(12, 400)
    ]
    pieces = corpus_pipeline.pack(
        spark, documents(spark, duplicates + distinct_rows), folder, max_per_source=None
    ).collect()
    assert len({piece.sequence_id for piece in pieces if piece.doc_id < 12}) == 12
    pieces = corpus_pipeline.pack(
        spark, documents(spark, distinct_rows), folder, max_per_source=None
    ).collect()
    assert sum(piece.n_tokens for piece in pieces) > 0.95 * 2048 * len(
        {piece.sequence_id for piece in pieces}
    )


def test_run_packs_clean_deduplicated_documents_from_sample_corpus(spark, small_tables):
    packed_ids = {
        row.doc_id for row in corpus_pipeline.run(spark, small_tables).collect()
    }
    groups = {
        row.doc_id: row.component_id
        for row in queries.near_duplicates(spark, small_tables).collect()
    }
    contaminated_ids = {
        row.doc_id
        for row in queries.benchmark_overlap(spark, small_tables)
        .filter("contaminated")
        .collect()
    }
    good_ids = {
        row["doc_id"]
        for row in read_sample_rows(small_tables, "labels")
        if row["quality"] == 1
    }
    assert (
        len({groups[doc_id] for doc_id in packed_ids}) == len(packed_ids)
        and not packed_ids & contaminated_ids
    )
    assert {groups[doc_id] for doc_id in good_ids - contaminated_ids} <= {
        groups[doc_id] for doc_id in packed_ids
    }
