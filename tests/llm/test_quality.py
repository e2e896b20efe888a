"""Test the sharded Kneser-Ney model against a recursive reference, and its quality predictions against labels."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, explode, lit

from slotrank.llm import kneser_ney
from slotrank.llm.kneser_ney import fit_kneser_ney, with_probabilities
from slotrank.llm.quality import (
    drop_low_quality,
    evaluate_quality,
    language_quantiles,
    perplexities,
    trusted_texts,
)
from slotrank.llm.queries import quality_verdicts, read_table
from tests.llm.support import (
    documents,
    make_near_duplicate,
    edge_case_rows,
    prose,
    read_sample_rows,
    with_clashing_columns,
)


class ReferenceNgramModel:
    def __init__(self, texts, order):
        self.order = order
        ngrams = [ngram for text in texts for ngram in self.grams(text)]
        raw_counts = {
            n: Counter(ngram[-n:] for ngram in ngrams) for n in range(1, order + 1)
        }
        self.successors = defaultdict(dict)
        self.discounts = {}
        for n, counts in raw_counts.items():
            if n < order:
                continuations = Counter(longer[1:] for longer in raw_counts[n + 1])
                counts = {
                    ngram: count if ngram[0] == 0xFE else continuations[ngram]
                    for ngram, count in counts.items()
                }
            self.discounts[n] = (0, *kneser_ney.discounts(Counter(counts.values())))
            for ngram, count in counts.items():
                self.successors[ngram[:-1]][ngram[-1]] = count

    def grams(self, text):
        padded = b"\xfe" * (self.order - 1) + text.encode() + b"\xff"
        return [
            padded[start : start + self.order]
            for start in range(len(padded) - self.order + 1)
        ]

    def probability(self, ngram):
        if not ngram:
            return 1 / 256
        counts = self.successors.get(ngram[:-1])
        discount = self.discounts[len(ngram)]
        if not counts:
            return self.probability(ngram[1:])
        freq = counts.get(ngram[-1], 0)
        backoff_mass = sum(discount[min(count, 3)] for count in counts.values())
        return (
            freq - discount[min(freq, 3)] + backoff_mass * self.probability(ngram[1:])
        ) / sum(counts.values())

    def perplexity(self, text):
        ngrams = self.grams(text)
        return math.exp(
            -sum(math.log(self.probability(ngram)) for ngram in ngrams) / len(ngrams)
        )


@pytest.fixture(scope="module")
def model(spark):
    return fit_kneser_ney(
        documents(
            spark,
            [
                (doc_id, prose(doc_id, lang=("aa", "bb")[doc_id % 2]))
                for doc_id in range(80)
            ],
        )
    )


def test_discounts_are_estimated_from_counts_of_counts():
    assert kneser_ney.discounts({1: 100, 2: 50, 3: 20, 4: 10}) == pytest.approx(
        (0.5, 1.4, 2.0)
    )
    assert kneser_ney.discounts({1: 100, 2: 50}) == kneser_ney.FALLBACK_DISCOUNTS
    assert (
        kneser_ney.discounts({1: 100, 2: 1, 3: 50, 4: 1})
        == kneser_ney.FALLBACK_DISCOUNTS
    )


@pytest.mark.parametrize(("order", "max_hot_grams"), [(5, 2**20), (3, 40), (1, 0)])
def test_perplexities_match_reference_for_any_hot_ngram_limit(
    spark, tiny_tables, order, max_hot_grams
):
    texts = [row["text"] for row in read_sample_rows(tiny_tables, "documents")][:30] + [
        "日本語 😀",
        "x",
    ]
    reference = ReferenceNgramModel(texts[:15], order)
    fitted = fit_kneser_ney(documents(spark, enumerate([*texts[:15], None, ""])), order)
    actual = (
        perplexities(documents(spark, enumerate(texts)), fitted, max_hot_grams)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.perplexity for row in actual] == pytest.approx(
        [reference.perplexity(text) for text in texts], rel=1e-6
    )


def test_probabilities_sum_to_one_for_seen_and_unseen_contexts(spark, model):
    contexts = [
        int.from_bytes(context) for context in (b"\xfe" * 4, b" kat", b"qqka", b"####")
    ]
    ngrams_df = spark.range(256).select("id", explode(lit(contexts)).alias("before"))
    probs_df = with_probabilities(
        ngrams_df.selectExpr("before", "before * 256 + id AS gram"), model
    )
    assert [
        row[1] for row in probs_df.groupBy("before").sum("probability").collect()
    ] == pytest.approx([1] * 4)


def test_quantiles_are_per_language_and_count_duplicates_once(spark):
    rows = [
        ("aa", family, value) for family, value in enumerate([2.0, 4.0, 90.0, None])
    ] + [("aa", 2, 90.0)] * 9
    scored_df = spark.createDataFrame(
        [*rows, ("bb", 5, 30.0), (None, 6, 7.0)], ["lang", "family", "perplexity"]
    )
    assert dict(language_quantiles(scored_df).collect()) == pytest.approx(
        {"aa": 4, "bb": 30, None: 7}, rel=2e-3
    )


def test_drops_corrupted_and_empty_texts_but_keeps_other_edge_cases(spark, model):
    clean = [
        (doc_id, prose(doc_id, lang=lang), lang)
        for doc_id, lang in enumerate(["aa", "bb"] * 10, 100)
    ]
    # Synthetic test data: deliberately corrupted text.
    corrupted = [(1, prose(1).upper(), "aa"), (2, prose(2).replace(" ", "### "), "bb")]
    docs_df = with_clashing_columns(
        documents(spark, clean + corrupted + edge_case_rows())
    )
    filtered_df = drop_low_quality(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    removed = {
        (row.doc_id, row.text) for row in docs_df.exceptAll(filtered_df).collect()
    }
    assert removed == {
        corrupted[0][:2],
        corrupted[1][:2],
        (9001, None),
        (9002, ""),
        (None, None),
    }


def test_threshold_is_not_skewed_when_a_third_of_rows_are_near_duplicates(spark):
    clean = [
        (doc_id, prose(doc_id, 300, lang), lang)
        for doc_id, lang in enumerate(["aa", "bb", "bb", "bb"] * 50)
    ]
    duplicates = [
        (doc_id, f"{prose(999, 300)} {prose(doc_id, 2)}", "aa")
        for doc_id in range(1000, 1100)
    ]
    # Synthetic test data: deliberately corrupted text.
    corrupted = [(2000, prose(2000, 300).replace(" ", "### "), "aa")]
    scored_df = evaluate_quality(
        documents(spark, clean + duplicates + corrupted),
        fit_kneser_ney(documents(spark, clean + duplicates)),
    )
    assert [row.doc_id for row in scored_df.where("NOT keep").collect()] == [2000]


@pytest.mark.parametrize("originals", [[997], [998], [994, 995, 996]])
def test_duplicates_with_scattered_edits_do_not_skew_rare_language_threshold(
    spark, originals
):
    clean = [
        (doc_id, prose(doc_id, 300, lang), lang)
        for doc_id, lang in enumerate(["aa"] * 20 + ["bb"] * 880)
    ]
    duplicates = [
        (
            doc_id,
            make_near_duplicate(prose(originals[doc_id % len(originals)], 300), doc_id),
            "aa",
        )
        for doc_id in range(1000, 1450)
    ]
    # Synthetic test data: deliberately corrupted text.
    corrupted = [(2000, prose(2000, 300).replace(" ", "### "), "aa")]
    fitted = fit_kneser_ney(documents(spark, clean + duplicates[:180]))
    scored_rows = evaluate_quality(
        documents(spark, clean + duplicates + corrupted), fitted
    ).collect()
    assert sorted(row.doc_id for row in scored_rows if row.perplexity) == [
        row[0] for row in clean + duplicates + corrupted
    ]
    assert [row.doc_id for row in scored_rows if not row.keep] == [2000]


def test_empty_tables(spark, model):
    assert evaluate_quality(documents(spark, []), model).collect() == []
    untrained_scores_df = evaluate_quality(
        documents(spark, [(1, "some text"), (2, "###")]),
        fit_kneser_ney(documents(spark, [])),
    )
    assert [
        (round(row.perplexity), row.keep) for row in untrained_scores_df.collect()
    ] == [(256, True)] * 2


def test_trusted_texts_exclude_conflicting_and_missing_labels(spark):
    labels = [(1, 1), (1, 1), (2, 1), (2, 0), (3, None), (None, 1)]
    docs_df = documents(spark, [(1, "a"), (2, "b"), (3, "c"), (4, "d"), (None, "e")])
    assert trusted_texts(
        docs_df, spark.createDataFrame(labels, "doc_id long, quality int")
    ).collect() == [("a",)]


def test_job_matches_reference_model_with_per_language_median_thresholds(
    spark, tmp_path
):
    rows = [
        (doc_id, prose(doc_id, 40 + doc_id, lang), lang)
        for doc_id, lang in enumerate(["aa", "bb"] * 20)
    ]
    # Synthetic test data: deliberately corrupted text.
    rows += [(40, prose(40).replace(" ", "### "), "aa"), (41, prose(41).upper(), "bb")]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    spark.range(42).selectExpr("id AS doc_id", "int(id < 14) AS quality").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    reference = ReferenceNgramModel([row[1] for row in rows[:14]], 5)
    expected_perplexities = np.array([reference.perplexity(row[1]) for row in rows])
    medians = np.tile(np.median(expected_perplexities.reshape(-1, 2), axis=0), 21)
    thresholds = (
        1.25 * medians * np.exp([50 / (len(row[1].encode()) + 1) for row in rows])
    )
    actual = quality_verdicts(spark, str(tmp_path)).orderBy("doc_id").toPandas()
    np.testing.assert_allclose(actual.perplexity, expected_perplexities, rtol=1e-6)
    np.testing.assert_allclose(actual.threshold, thresholds, rtol=2e-3)
    assert (
        actual.keep.tolist()
        == (expected_perplexities <= thresholds).tolist()
        == [True] * 40 + [False] * 2
    )


def test_predictions_agree_with_held_out_labels(spark, small_tables):
    docs_df, labels_df = (
        read_table(spark, small_tables, name) for name in ("documents", "labels")
    )
    scored_df = evaluate_quality(
        docs_df,
        fit_kneser_ney(trusted_texts(docs_df, labels_df.where("doc_id % 2 = 0"))),
    )
    held_out_df = scored_df.join(labels_df.where("doc_id % 2 = 1"), "doc_id")
    keep_rates = dict(
        held_out_df.groupBy("quality").agg(avg(col("keep").cast("int"))).collect()
    )
    assert keep_rates[1] > 0.98 and keep_rates[0] < 0.2
