"""Language identification by string-kernel ridge regression.

The blended-spectrum presence kernel counts the byte n-grams, of all lengths up to ``MAX_GRAM``, shared by two texts,
and is normalised to 1 for identical texts (Ionescu, Popescu and Cahill, 2014). The Nystroem approximation represents
a text by its kernel values against a few hundred landmarks, and a one-vs-rest ridge regression is fitted for each
language.

A batch's kernel values are the product of its presence matrix and that of the landmarks. For scoring, the product of
the landmark matrix and the coefficients is precomputed, leaving one matrix multiplication per batch.
"""

from collections.abc import Collection, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, pmod, substring, xxhash64

from slotrank.llm.families import deduplicate_by_family
from slotrank.llm.ragged import (
    Ragged,
    byte_windows,
    iter_chunks,
    limit_arrow_batch_size,
    map_texts,
    sanitize_text,
    release_memory,
    run_starts,
    utf8_bytes,
)
from slotrank.llm.selection import sample_per_class
from slotrank.sources.staging import scratch, stage

UNDETERMINED = "und"
MAX_GRAM = 4
MIN_SCORE = 0.3
# Familiarity is coverage relative to the language's median. It is about 0.5 if only half the text is in the language.
MIN_FAMILIARITY = 0.4
LANDMARK_CHARS = 1000

_BATCH_ROWS = 128
# Regression outputs lie near 1 for a text's language and near 0 otherwise; this scales them for the softmax.
_SOFTMAX_SCALE = 10.0
# A text that resembles no trained language scores at most the reciprocal of this, which is below ``MIN_SCORE``.
_MIN_COMPETING_LANGUAGES = 5
# An n-gram is typical of a language if it occurs in at least this fraction of its landmarks.
_TYPICAL_SHARE = 1 / 8
# Pseudocount of typical n-grams added to every text, so that a few unusual words do not dominate its coverage.
_CREDITED_GRAMS = 8
_LETTERS_ONLY = np.array(
    [byte if byte >= 0x80 or chr(byte).isalpha() else ord(" ") for byte in range(256)],
    np.uint8,
)


class LanguageModel(NamedTuple):
    """A fitted language identification model.

    ``weights`` and ``is_typical`` have one row per landmark n-gram in ``grams`` and one column per language.
    ``usual_coverage`` holds the median coverage of each language's own text by its typical n-grams.
    """

    languages: list[str]
    grams: pd.Index
    weights: np.ndarray
    is_typical: np.ndarray
    usual_coverage: np.ndarray


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def extract_distinct_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, n-gram) pairs of the lowercased texts, treating ASCII non-letters as spaces."""
    padded = utf8_bytes(pc.utf8_lower(texts), b" ", b" " * (MAX_GRAM - 1))
    keys = (
        byte_windows(_LETTERS_ONLY[padded.data], MAX_GRAM)
        | padded.owners() << 8 * MAX_GRAM
    )
    for offset_from_end in range(1, MAX_GRAM):
        keys[padded.offsets[1:] - offset_from_end] = keys[padded.offsets[:-1]]
    keys.sort()
    text_indices, grams = [], []
    # Dropping the last byte keeps the keys sorted, so one sort covers all lengths. A leading 1 encodes the length.
    for length in range(MAX_GRAM, 0, -1):
        keys = keys[run_starts(keys)]
        text_indices.append(keys >> 8 * length)
        grams.append(keys & (256**length - 1) | 256**length)
        keys = keys >> 8
    return np.concatenate(text_indices), np.concatenate(grams)


def presence_matrix(texts: pa.Array, grams: pd.Index) -> np.ndarray:
    """Build the text-by-``grams`` indicator matrix, dividing each row by sqrt(total distinct n-grams in the text)."""
    text_indices, text_grams = extract_distinct_ngrams(texts)
    scale = 1 / np.sqrt(
        np.bincount(text_indices, minlength=len(texts)), dtype=np.float32
    )
    # Out-of-vocabulary n-grams get index -1, so they go to an extra last column that is then dropped.
    matrix = np.zeros((len(texts), len(grams) + 1), np.float32)
    matrix[text_indices, grams.get_indexer(text_grams)] = scale[text_indices]
    return matrix[:, :-1]


def coverage(
    texts: pa.Array, lang_ids: np.ndarray, grams: pd.Index, is_typical: np.ndarray
) -> np.ndarray:
    """Return the fraction of each text's longest n-grams that are typical of its language in ``lang_ids``.

    Repeated n-grams count every time, and n-grams without a letter are ignored. Unlike a kernel value, coverage does
    not decrease with text length.
    """
    padded = utf8_bytes(pc.utf8_lower(texts), b" ", b" " * MAX_GRAM)
    windows = byte_windows(_LETTERS_ONLY[padded.data], MAX_GRAM)
    is_valid = windows != int.from_bytes(b" " * MAX_GRAM, "big")
    is_valid[padded.offsets[1:, None] - np.arange(1, MAX_GRAM)] = False
    gram_ids = grams.get_indexer(windows | 256**MAX_GRAM)
    is_covered = (
        is_valid
        & (gram_ids >= 0)
        & is_typical[gram_ids, np.repeat(lang_ids, padded.lengths)]
    )
    return np.divide(
        *(
            Ragged(flags, padded.offsets).sums() + _CREDITED_GRAMS
            for flags in (is_covered, is_valid)
        )
    )


def _typical_grams(
    landmarks: pa.Array, lang_ids: np.ndarray, grams: pd.Index, basis: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each language's typical n-grams and the median leave-one-out ``coverage`` of its landmarks."""
    masks = [lang_ids == lang_id for lang_id in range(lang_ids.max() + 1)]
    margin = np.column_stack(
        [
            np.count_nonzero(basis[mask], axis=0) - _TYPICAL_SHARE * mask.sum()
            for mask in masks
        ]
    )
    held_out_coverage = coverage(landmarks, lang_ids, grams, margin >= 1)
    return margin >= 0, np.array([np.median(held_out_coverage[mask]) for mask in masks])


def _select_landmarks(
    sample: DataFrame, per_language: int, n_chars: int | None
) -> pa.RecordBatch:
    """Select passages from the sampled texts after removing near-duplicates. Passage length bounds the model size."""
    passage = col("text")
    if n_chars is not None:
        start = 1 + pmod(
            xxhash64("text"), greatest(F.length("text") - n_chars, lit(1))
        ).cast("int")
        passage = substring("text", start, n_chars)
    passages = deduplicate_by_family(sample, "lang").select(
        "lang", passage.alias("text")
    )
    landmarks = sample_per_class(passages, "lang", per_language, ["text"])
    return pa.RecordBatch.from_pylist(
        [row.asDict() for row in sorted(landmarks.collect())]
    )


def _compute_normal_equations(
    sample: DataFrame, languages: list[str], grams: pd.Index, basis: np.ndarray
) -> np.ndarray:
    """Return [K'K | K'Y], where K holds the kernel values of all sampled texts and Y their one-hot languages."""
    packed_presence = np.packbits(basis > 0, axis=1)
    scales = basis.max(axis=1)
    shape = len(basis), len(basis) + len(languages)

    def compute_partial_sums(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        landmarks, sums = None, np.zeros(shape)
        for batch in batches:
            if landmarks is None:
                landmarks = np.unpackbits(
                    packed_presence, axis=1, count=len(grams)
                ).astype(np.float32)
            targets = np.eye(len(languages))[
                pc.index_in(batch["lang"], pa.array(languages)).to_numpy()
            ]
            for rows in iter_chunks(batch["text"], max_rows=_BATCH_ROWS):
                kernel = (
                    presence_matrix(batch["text"][rows], grams) @ landmarks.T * scales
                ).astype(np.float64)
                sums += kernel.T @ np.hstack([kernel, targets[rows]])
        del landmarks
        release_memory()
        cells = np.flatnonzero(sums)
        yield pa.record_batch([cells, sums.ravel()[cells]], ["cell", "value"])

    totals = (
        sample.mapInArrow(compute_partial_sums, "cell long, value double")
        .groupBy("cell")
        .sum("value")
        .toArrow()
    )
    return np.bincount(
        totals[0].to_numpy(), totals[1].to_numpy(), shape[0] * shape[1]
    ).reshape(shape)


def fit_language_model(
    labelled: DataFrame,
    max_texts_per_language: int = 2000,
    n_landmarks: int = 192,
    ridge: float = 0.01,
    landmark_chars: int | None = LANDMARK_CHARS,
) -> LanguageModel:
    """Fit the model on (text, lang) rows, using a hash-based sample of up to ``max_texts_per_language`` full texts.

    ``n_landmarks`` is divided evenly among the languages, with at least one each, so increase it for many
    languages. A landmark is a passage of ``landmark_chars`` characters, or a full text if that is None. Only n-grams
    that occur in a landmark get a weight, and fitting keeps the full landmark-by-n-gram matrix in memory.

    Rows without a language or without a letter are ignored. Duplicate texts count once, so they do not affect the
    model. If no rows remain, the model has no languages.
    """
    if landmark_chars is not None and landmark_chars < 1:
        raise ValueError("landmark_chars must be positive or None")
    valid_docs = labelled.select(
        sanitize_text("text").alias("text"), col("lang").cast("string")
    )
    valid_docs = valid_docs.where((col("lang") != UNDETERMINED) & _has_letter())
    limit_arrow_batch_size(labelled.sparkSession)
    with scratch(labelled.sparkSession):
        sample = stage(
            sample_per_class(valid_docs, "lang", max_texts_per_language, ["text"]),
            "language-sample",
        )
        languages = sorted(
            row.lang for row in sample.select("lang").distinct().collect()
        )
        if not languages:
            return LanguageModel(
                [],
                pd.Index([], np.int64),
                *np.zeros((2, 0, 0), np.float32),
                np.zeros(0)
            )
        landmarks = _select_landmarks(
            sample, max(1, n_landmarks // len(languages)), landmark_chars
        )
        grams = pd.Index(np.unique(extract_distinct_ngrams(landmarks["text"])[1]))
        basis = presence_matrix(landmarks["text"], grams)
        gram_matrix, targets = np.hsplit(
            _compute_normal_equations(sample, languages, grams, basis), [len(basis)]
        )
    coefficients = np.linalg.lstsq(
        gram_matrix + ridge * (basis @ basis.T), targets, rcond=1e-10
    )[0]
    lang_ids = pc.index_in(landmarks["lang"], pa.array(languages)).to_numpy()
    coverage_stats = _typical_grams(landmarks["text"], lang_ids, grams, basis)
    return LanguageModel(
        languages, grams, basis.T @ coefficients.astype(np.float32), *coverage_stats
    )


def _identify_batch(model: LanguageModel, texts: pa.Array) -> pa.Array:
    outputs = (presence_matrix(texts, model.grams) @ model.weights).astype(np.float64)
    odds = np.exp(_SOFTMAX_SCALE * outputs)
    # Include unknown languages in the softmax denominator, each with an output of 0.
    n_unknown = max(1, _MIN_COMPETING_LANGUAGES - len(model.languages))
    probs = np.column_stack(
        [np.zeros(len(texts)), odds / (n_unknown + odds.sum(axis=1, keepdims=True))]
    )
    probs[~np.array(pc.match_substring_regex(texts, r"\pL"))] = 0
    predictions = pa.array([UNDETERMINED, *model.languages]).take(probs.argmax(axis=1))
    return pa.StructArray.from_arrays(
        [predictions, probs.max(axis=1).round(4)], ["lang_pred", "score"]
    )


def predict_language(text: Column | str, model: LanguageModel) -> Column:
    """Return a struct of the full text's most likely language, ``lang_pred``, and a ``score`` from 0 to 1."""
    result_type = "struct<lang_pred: string, score: double>"
    return map_texts(
        text,
        lambda texts: _identify_batch(model, texts),
        result_type,
        max_rows=_BATCH_ROWS,
    )


def with_language(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add or replace the ``lang_pred`` and ``score`` columns, without a shuffle.

    A text that is null or has no letter is ``und`` with score 0, as is every text if the model has no languages.
    Ties go to the first language alphabetically. Only the text column is read, so duplicate rows are preserved,
    other columns may contain nulls, and empty input gives an empty result.
    """
    prediction = col("lang_pred")
    scored = docs.withColumn("lang_pred", predict_language(text_col, model))
    return scored.withColumns(
        {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
    )


def keep_known_languages(
    docs: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float = MIN_SCORE,
    min_familiarity: float = MIN_FAMILIARITY,
) -> DataFrame:
    """Filter to rows predicted as one of ``languages`` (default: any trained language) with at least ``min_score``.

    An unseen language scores highly as the most similar trained one, so a text's coverage must also reach
    ``min_familiarity`` times that language's ``usual_coverage``. Both thresholds are inclusive.

    By default, a model fitted on no data rejects only the texts without a letter.
    """
    if languages is None and not model.languages:
        return docs.where(_has_letter())
    allowed_languages = pa.array(
        model.languages if languages is None else list(languages), pa.string()
    )

    def is_accepted(texts: pa.Array) -> pa.Array:
        predictions, scores = _identify_batch(model, texts).flatten()
        accepted = np.array(pc.is_in(predictions, allowed_languages)) & (
            scores.to_numpy() >= min_score
        )
        if accepted.any():
            lang_ids = pc.index_in(
                predictions.filter(accepted), pa.array(model.languages)
            ).to_numpy()
            text_coverage = coverage(
                texts.filter(accepted), lang_ids, model.grams, model.is_typical
            )
            accepted[accepted] = (
                text_coverage >= min_familiarity * model.usual_coverage[lang_ids]
            )
        return pa.array(accepted)

    return docs.where(map_texts("text", is_accepted, "boolean", max_rows=_BATCH_ROWS))
