"""Toxicity scoring with gradient-boosted trees over dense features, calibrated by isotonic regression.

The classifier is trained on a bounded sample of the labelled texts. Term counts and features are computed on the
executors; only the toxic terms and the feature matrix are collected to the driver, which fits the trees.
Scoring is a single scan with no shuffle.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, lit, xxhash64

from slotrank.llm.calibrated_trees import (
    CalibratedTrees,
    TreeSettings,
    fit_calibrated_trees,
)
from slotrank.llm.families import deduplicate_by_family
from slotrank.llm.ragged import (
    iter_chunks,
    limit_arrow_batch_size,
    map_texts,
    sanitize_text,
    release_memory,
)
from slotrank.llm.selection import sample_per_class
from slotrank.llm.toxicity_features import (
    FEATURE_NAMES,
    TIERS,
    Lexicon,
    count_terms,
    features,
    smoothed_toxic_rate,
)
from slotrank.sources.staging import scratch, stage

MAX_TRAINING_TEXTS = 50_000

# Each distinct token is processed once per chunk, so larger chunks avoid more repeated work.
_CHUNK_BYTES = 2**22


class ToxicityModel(NamedTuple):
    lexicon: Lexicon
    trees: CalibratedTrees


def _labelled_chunks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    for batch in batches:
        for rows in iter_chunks(batch["text"], _CHUNK_BYTES):
            yield batch["text"][rows], batch["toxic"][rows].to_numpy()
        release_memory()


def _training_sample(docs: DataFrame, labels: DataFrame, max_texts: int) -> DataFrame:
    """Sample distinct (text, toxic) rows. Ids are sampled before the join to bound the broadcast size."""
    doc_labels = (
        labels.filter(col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
    )
    sampled_labels = sample_per_class(
        doc_labels.withColumn("all", lit(0)), "all", max_texts, ["doc_id"]
    ).drop("all")
    texts = docs.select("doc_id", sanitize_text("text").alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    return texts.groupBy("text").agg(F.max("toxic").alias("toxic"))


def _learn_lexicon(sample: DataFrame) -> Lexicon:
    """Collect the bounded sample's terms that reach the lowest tier, or would with one non-toxic text left out."""
    base_rate = sample.agg(avg("toxic")).first()[0] or 0.0
    n_toxic = col("n_toxic")
    n_texts = col("n_texts")
    partial_counts = sample.mapInArrow(
        lambda batches: (count_terms(*chunk) for chunk in _labelled_chunks(batches)),
        "term string, n_toxic long, n_texts long",
    )
    term_counts = (
        partial_counts.groupBy("term")
        .agg(F.sum(n_toxic).alias("n_toxic"), F.sum(n_texts).alias("n_texts"))
        .filter(
            (n_toxic > 1)
            & (smoothed_toxic_rate(n_toxic, n_texts - 1, base_rate) >= TIERS[0])
        )
        .orderBy(n_toxic.desc(), n_texts, "term")
        .toArrow()
    )
    terms = term_counts["term"].combine_chunks().cast(pa.string())
    return Lexicon(
        terms,
        term_counts["n_toxic"].to_numpy(),
        term_counts["n_texts"].to_numpy(),
        base_rate,
    )


def _labelled_features(
    sample: DataFrame, lexicon: Lexicon, max_texts: int
) -> np.ndarray:
    """Return one (label, *features) row per text, in an order that is independent of the partitioning."""
    n_columns = 1 + len(FEATURE_NAMES)

    def featurize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts, labels in _labelled_chunks(batches):
            values = np.column_stack([labels, features(texts, lexicon, labels)]).ravel()
            yield pa.record_batch(
                [
                    pa.ListArray.from_arrays(
                        np.arange(len(texts) + 1) * n_columns, values
                    )
                ],
                ["row"],
            )

    # The sample can exceed max_texts only if several texts share a doc_id.
    rows = (
        sample.mapInArrow(featurize, "row array<double>")
        .orderBy(xxhash64("row"))
        .limit(max_texts)
        .toArrow()
    )
    return rows["row"].combine_chunks().flatten().to_numpy().reshape(-1, n_columns)


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_training_texts: int = MAX_TRAINING_TEXTS,
    settings: TreeSettings = TreeSettings(),
) -> ToxicityModel:
    """Train on at most ``max_training_texts`` untruncated texts from ``docs`` (doc_id, text), sampled by hash.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). Null ids and labels are ignored. Exact duplicates count once,
    and are toxic if any of their labels is. Near-duplicates with the same label are also deduplicated; otherwise
    every word of a heavily duplicated toxic text would be learned as an insult. With no toxic examples, the model
    scores everything 0.
    """
    limit_arrow_batch_size(docs.sparkSession)
    with scratch(docs.sparkSession):
        sample = deduplicate_by_family(
            stage(
                _training_sample(docs, labels, max_training_texts), "toxicity-sample"
            ),
            "toxic",
        )
        lexicon = _learn_lexicon(sample)
        training_matrix = _labelled_features(sample, lexicon, max_training_texts)
    return ToxicityModel(
        lexicon,
        fit_calibrated_trees(training_matrix[:, 1:], training_matrix[:, 0], settings),
    )


def predict_toxicity(text: Column | str, model: ToxicityModel) -> Column:
    """Return the calibrated probability that the full text is toxic."""

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(model.trees.probabilities(features(texts, model.lexicon)))

    return map_texts(text, score_batch, "double", _CHUNK_BYTES)


def with_toxicity(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1 to every row, replacing any existing column of that name.

    Null text is scored as an empty string, which has no toxicity signal. Only the text column is read, so identical
    texts get the same score and other columns may contain nulls. Duplicate rows are preserved, and empty input gives
    an empty result.
    """
    return docs.withColumn("score", predict_toxicity(text_col, model))
