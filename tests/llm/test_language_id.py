"""Test the n-gram kernel against a set-based reference, the regression against a dense solver, and held-out accuracy."""

import re
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr, length, lit

from slotrank.llm import queries
from slotrank.llm.language_id import (
    fit_language_model,
    keep_known_languages,
    presence_matrix,
    extract_distinct_ngrams,
    with_language,
)
from slotrank.llm.selection import sample_per_class
from tests.llm.support import (
    SYLLABLES,
    documents,
    edge_case_rows,
    prose,
    read_sample_rows,
    with_clashing_columns,
)


def kernel(texts, other_texts):
    def ngrams(text):
        padded = re.sub(rb"[^a-z\x80-\xff]", b" ", f" {text.lower()}   ".encode())
        return {
            padded[start : start + n]
            for n in range(1, 5)
            for start in range(len(padded) - 3)
        }

    return np.array(
        [
            [len(a & b) / (len(a) * len(b)) ** 0.5 for b in map(ngrams, other_texts)]
            for a in map(ngrams, texts)
        ]
    )


@pytest.fixture(scope="module")
def model(spark):
    languages = ["aa"] * 300 + ["bb"] * 30 + ["cc"] * 5
    rows = [
        (doc_id, prose(doc_id, lang=lang), lang)
        for doc_id, lang in enumerate(languages)
    ]
    return fit_language_model(
        with_clashing_columns(documents(spark, rows + edge_case_rows())),
        40,
        n_landmarks=24,
    )


@settings(deadline=None, database=None, max_examples=50)
@given(st.lists(st.text("abAÉя語 .1", max_size=12), min_size=1, max_size=5))
def test_presence_matrix_product_matches_blended_kernel(texts):
    landmarks = pa.array(["abab é", "я語 ba"])
    vocabulary = pd.Index(np.unique(extract_distinct_ngrams(landmarks)[1]))
    actual = (
        presence_matrix(pa.array(texts), vocabulary)
        @ presence_matrix(landmarks, vocabulary).T
    )
    np.testing.assert_allclose(actual, kernel(texts, landmarks.to_pylist()), atol=1e-6)


def test_model_matches_exact_kernel_ridge_when_all_texts_are_landmarks(spark):
    rows = [
        (doc_id, prose(doc_id, 20, lang), lang)
        for doc_id, lang in enumerate(list(SYLLABLES) * 4)
    ]
    fitted = fit_language_model(documents(spark, rows), n_landmarks=12, ridge=0.3)
    train_texts = [row[1] for row in rows]
    test_texts = [prose(99, 10, lang) for lang in SYLLABLES]
    dual_coef = np.linalg.solve(
        kernel(train_texts, train_texts) + 0.3 * np.eye(12), np.tile(np.eye(3), (4, 1))
    )
    actual = presence_matrix(pa.array(test_texts), fitted.grams) @ fitted.weights
    np.testing.assert_allclose(
        actual, kernel(test_texts, train_texts) @ dual_coef, atol=1e-3
    )


def test_landmarks_use_requested_length_or_full_text(spark):
    text = f"{prose(0, 2000)} {prose(1, 20, 'cc')}"
    docs_df = documents(spark, [(0, text, "aa")])
    short_model, full_model = (
        fit_language_model(docs_df, landmark_chars=n_chars) for n_chars in (10, None)
    )
    assert len(short_model.grams) <= 4 * 11 < len(full_model.grams)
    assert (
        set(full_model.grams) == set(extract_distinct_ngrams(pa.array([text]))[1])
        and full_model.weights.all()
    )
    with pytest.raises(ValueError):
        fit_language_model(docs_df, landmark_chars=0)


def test_rare_languages_and_short_texts_are_recognised(spark, model):
    rows = [
        (doc_id, prose(-doc_id, 4, lang).upper(), lang)
        for doc_id, lang in enumerate(list(SYLLABLES) * 20)
    ]
    assert all(
        row.lang_pred == row.lang
        for row in with_language(documents(spark, rows), model).collect()
    )


def test_handles_edge_case_rows(spark, model):
    long_prefix_row = (1, "1 " * 50_000 + prose(1, lang="cc"))
    unknown_rows = [(2, "12 — ½ !"), (3, "これは別の言語です")]
    docs_df = with_clashing_columns(
        documents(spark, [*edge_case_rows(), long_prefix_row, *unknown_rows])
    )
    rows = with_language(docs_df, model).collect()
    assert [row.lang_pred for row in rows[:-1]] == ["und"] * 3 + ["aa"] * 5 + [
        "und",
        "cc",
        "und",
    ]
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0 < row.score <= 1 for row in rows
    )
    assert keep_known_languages(docs_df, model).collect() == [
        docs_df.collect()[i] for i in (3, 4, 5, 6, 7, 9)
    ]
    assert [
        row.doc_id for row in keep_known_languages(docs_df, model, ["cc"]).collect()
    ] == [1]


@pytest.mark.parametrize("languages", [["aa"], ["aa", "bb"]])
def test_rejects_unknown_language_with_few_training_languages(spark, languages):
    rows = [
        (doc_id, prose(doc_id, lang=lang), lang)
        for doc_id, lang in enumerate(languages * 20)
    ]
    docs_df = documents(
        spark, [(1, prose(101)), (2, prose(102, lang="cc")), (3, prose(103, 4))]
    )
    filtered_df = keep_known_languages(
        docs_df, fit_language_model(documents(spark, rows))
    )
    assert [row.doc_id for row in filtered_df.collect()] == [1, 3]


def test_recognises_language_dominated_by_near_duplicates(spark):
    rows = [
        (doc_id, prose(doc_id, lang=lang), lang)
        for doc_id, lang in enumerate(["aa", "cc"] * 300 + ["bb"] * 10)
    ]
    duplicates = [
        (doc_id, f"{prose(0, 60, 'bb')} {prose(doc_id, 1, 'bb')}", "bb")
        for doc_id in range(1000, 1300)
    ]
    test_df = documents(
        spark, [(doc_id, prose(doc_id, 30, "bb")) for doc_id in range(2000, 2030)]
    )
    assert (
        keep_known_languages(
            test_df,
            fit_language_model(documents(spark, rows + duplicates), 100),
            ["bb"],
        ).count()
        == 30
    )


def test_empty_tables(spark, model):
    assert with_language(documents(spark, []), model).collect() == []
    docs_df = documents(spark, [(1, "text"), (2, "12")])
    untrained_model = fit_language_model(documents(spark, []))
    assert [
        (row.lang_pred, row.score)
        for row in with_language(docs_df, untrained_model).collect()
    ] == [("und", 0)] * 2
    assert [
        row.doc_id for row in keep_known_languages(docs_df, untrained_model).collect()
    ] == [1]


def test_sample_is_bounded_per_class_and_independent_of_partitioning(spark):
    df = spark.range(5000).selectExpr(
        "id", "CASE WHEN id < 7 THEN 'rare' WHEN id > 20 THEN 'common' END AS lang"
    )
    first, second = (
        sorted(sample_per_class(df.repartition(n), "lang", 50, ["id"]).collect())
        for n in (1, 3)
    )
    assert (
        first == second
        and [row.lang for row in first] == ["rare"] * 7 + ["common"] * 50
    )


def test_predictions_are_unaffected_by_many_null_and_duplicate_texts(
    spark, tiny_tables, tmp_path
):
    docs_df = queries.read_table(spark, tiny_tables, "documents").select(
        "doc_id", "text", "lang"
    )
    duplicate_text = (
        docs_df.where("lang = 'es' AND crc32(binary(string(doc_id))) % 4 <> 2")
        .orderBy(length("text"))
        .first()
        .text
    )
    text_col = lit([None, "1 2 3", duplicate_text])[expr("int(id % 3)")]
    noise_df = spark.range(10**6, 10**6 + 300_000).select("id", text_col, lit("es"))
    docs_df.union(noise_df).write.parquet(f"{tmp_path}/documents.parquet")
    actual = (
        queries.language_predictions(spark, str(tmp_path))
        .where(col("doc_id") < 10**6)
        .collect()
    )
    baseline = queries.language_predictions(spark, tiny_tables).collect()
    assert {row[:3] for row in actual} == {row[:3] for row in baseline}
    assert "es" in {row.lang_pred for row in actual}


@pytest.mark.parametrize("unlearned", ["es", "de"])
def test_rejects_unknown_language_in_known_script(spark, small_tables, unlearned):
    docs_df = queries.read_table(spark, small_tables, "documents")
    retained_rows = keep_known_languages(
        docs_df, fit_language_model(docs_df.where(col("lang") != unlearned))
    ).collect()
    unknown_lang_ids = {
        row["doc_id"]
        for row in read_sample_rows(small_tables, "documents")
        if row["lang"] == unlearned
    }
    good_ids = {
        row["doc_id"]
        for row in read_sample_rows(small_tables, "labels")
        if row["quality"] == 1
    }
    assert good_ids - unknown_lang_ids <= {row.doc_id for row in retained_rows}
    assert sum(row.lang == unlearned for row in retained_rows) < 0.05 * len(
        unknown_lang_ids
    )


def test_job_matches_dense_kernel_ridge_fitted_on_training_split(spark, tmp_path):
    rows = [
        (doc_id, prose(doc_id, 5 + doc_id, lang), lang)
        for doc_id, lang in enumerate(list(SYLLABLES) * 8)
    ]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    _, train_texts, train_langs = zip(
        *(row for row in rows if zlib.crc32(str(row[0]).encode()) % 4 != 2)
    )
    targets = [[lang == name for name in SYLLABLES] for lang in train_langs]
    dual_coef = np.linalg.solve(
        kernel(train_texts, train_texts) + 0.01 * np.eye(len(train_texts)), targets
    )
    odds = np.exp(10 * kernel([row[1] for row in rows], train_texts) @ dual_coef)
    actual = (
        queries.language_predictions(spark, str(tmp_path)).orderBy("doc_id").toPandas()
    )
    assert actual.lang_pred.tolist() == [
        list(SYLLABLES)[best] for best in odds.argmax(axis=1)
    ]
    np.testing.assert_allclose(
        actual.score, odds.max(axis=1) / (2 + odds.sum(axis=1)), atol=1e-3
    )


def test_job_is_accurate_on_held_out_documents(spark, small_tables):
    true_langs = {
        row["doc_id"]: row["lang"]
        for row in read_sample_rows(small_tables, "documents")
    }
    rows = queries.language_predictions(spark, small_tables).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert len(rows) == len(true_langs)
    assert (
        np.mean(
            [row.lang_pred == true_langs[row.doc_id] for row in rows if row.held_out]
        )
        > 0.98
    )
