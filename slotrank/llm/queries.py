"""Jobs that run the corpus operators on a folder of Parquet tables.

The folder contains ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic), ``benchmark``
(item_id, text) and ``pages`` (page_id, url).
"""

import os
from importlib.resources import files
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    when,
)

from slotrank.llm.alignment import (
    SIZE_COLUMNS,
    TokenizerPair,
    with_link_support,
    with_alignment,
)
from slotrank.llm.bpe import load_vocabulary, with_round_trip
from slotrank.llm.decontamination import find_contamination
from slotrank.llm.filter_audit import audit_filters, basic_filters, find_failures
from slotrank.llm.fingerprints import with_fingerprints
from slotrank.llm.kneser_ney import fit_kneser_ney
from slotrank.llm.language_id import fit_language_model, with_language
from slotrank.llm.licenses import (
    PRIORITIES,
    Signature,
    distinct_labels,
    standard_signatures,
    with_licenses,
)
from slotrank.llm.packing import pack_documents
from slotrank.llm.quality import evaluate_quality, trusted_texts
from slotrank.llm.selection import DOCUMENT_KEY, text_digest
from slotrank.llm.simhash import near_duplicate_groups
from slotrank.llm.token_counts import (
    MergeTable,
    load_merge_table,
    token_count,
    with_token_counts,
)
from slotrank.llm.toxicity import fit_toxicity_model, with_toxicity
from slotrank.llm.url_filter import ALLOW, BLOCK, apply_url_rules, rule_table
from slotrank.operators.joins import attach

TOKENIZER_FILE = "byte_bpe_50k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"
TOKEN_LIMIT = 512
TOXICITY_THRESHOLD = 0.7

URL_RULES = [
    (BLOCK, "net", "/"),
    (ALLOW, "example.net", "/en/"),
    (BLOCK, "example.com", "/de/"),
    (ALLOW, "org", "/fr/"),
]

# Phrases that are always reported, even when a more specific signature covers them.
BASE_PHRASES = [
    Signature("mit", PRIORITIES["name"], "mit", "under the mit license", pinned=True),
    Signature(
        "apache-2",
        PRIORITIES["version"],
        "apache",
        "apache license version 2",
        pinned=True,
    ),
    Signature("cc-by-nc", PRIORITIES["version"], "cc", "cc by nc", pinned=True),
]

FILTER_INTERACTIONS_SQL = (
    files(__package__) / "sql" / "filter_interactions.sql"
).read_text(encoding="utf-8")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_path(
    name: str = TOKENIZER_FILE, tokenizer_dir: str | None = None
) -> Path:
    """Return the path to a file in ``tokenizer_dir``, which defaults to the TOKENIZER_DIR environment variable."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def standard_tokenizer(tokenizer_dir: str | None = None) -> MergeTable:
    return load_merge_table(tokenizer_path(TOKENIZER_FILE, tokenizer_dir))


def standard_tokenizer_pair(tokenizer_dir: str | None = None) -> TokenizerPair:
    return TokenizerPair.load(
        *(
            tokenizer_path(name, tokenizer_dir)
            for name in (TOKENIZER_FILE, PIECE_MODEL_FILE)
        )
    )


def _in_fold(fold: int, n_folds: int) -> Column:
    """Check whether a document is in a fold. A null id yields null, so it is in neither the train nor holdout set."""
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds == fold


def token_counts(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents over the token limit."""
    counts = with_token_counts(
        read_table(spark, folder, "documents"), standard_tokenizer(tokenizer_dir)
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages, and hash the matching item ids."""
    overlap = find_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    item_ids = sort_array(col("item_ids").cast("array<string>"))
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        size(item_ids).cast("long").alias("n_items"),
        sha2(array_join(item_ids, ","), 256).alias("items_sha256"),
        "contaminated",
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's perplexity and keep flag, using a model trained on documents labelled high quality."""
    docs = read_table(spark, folder, "documents")
    model = fit_kneser_ney(trusted_texts(docs, read_table(spark, folder, "labels")))
    return evaluate_quality(docs, model).drop("text_digest")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's probability of being toxic. A third of the labels is held out for evaluation."""
    docs = read_table(spark, folder, "documents")
    held_out = _in_fold(1, 3)
    model = fit_toxicity_model(
        docs, read_table(spark, folder, "labels").filter(~held_out)
    )
    return with_toxicity(docs, model).select(
        "doc_id",
        coalesce(held_out, lit(False)).alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def packed_sequences(
    spark: SparkSession,
    folder: str,
    tokenizer_dir: str | None = None,
    max_per_source: int | None = 1,
) -> DataFrame:
    """Assign document chunks to sequences, with no repeated source or near duplicates within a sequence.

    A corpus with few sources needs a higher ``max_per_source``, or None, to fill its sequences.
    """
    docs = read_table(spark, folder, "documents")
    n_tokens = token_count("text", standard_tokenizer(tokenizer_dir))
    clusters = (
        near_duplicate_groups(docs)
        .select(*DOCUMENT_KEY, col("root").alias("cluster"))
        .distinct()
    )
    doc_lengths = docs.select(
        "doc_id", text_digest(), "source", n_tokens.alias("n_tokens")
    )
    return pack_documents(
        attach(doc_lengths, clusters, DOCUMENT_KEY), max_per_source=max_per_source
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash and the minimum doc_id in its connected component of near duplicates."""
    groups = near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.select(
        "doc_id",
        lpad(lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id",
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return whether each page's URL is allowed or blocked, and the matching rule. Unmatched URLs are allowed."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return apply_url_rules(pages, rule_table(spark, URL_RULES)).drop("url")


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents is held out for evaluation."""
    docs = read_table(spark, folder, "documents")
    held_out = _in_fold(2, 4)
    predictions = with_language(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", coalesce(held_out, lit(False)).alias("held_out"), "lang_pred", "score"
    )


def license_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the licences detected in each document, with the count and positions of base phrase matches."""
    scanned = with_licenses(
        read_table(spark, folder, "documents"), BASE_PHRASES + standard_signatures()
    )
    base_detections = F.filter("detections", lambda detection: detection["pinned"])
    return scanned.select(
        "doc_id",
        "n_words",
        size(base_detections).cast("long").alias("n_base"),
        array_min(base_detections["start"]).cast("long").alias("first_word"),
        array_max(base_detections["start"]).cast("long").alias("last_word"),
        array_join(distinct_labels(base_detections), ",").alias("base_labels"),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's fingerprint, for use with ``fingerprints.fingerprint_similarity``."""
    return with_fingerprints(read_table(spark, folder, "documents")).select(
        "doc_id", "fingerprint"
    )


def token_alignments(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's tokens across two tokenizers; return sizes, link support and a digest of the groups."""
    docs = read_table(spark, folder, "documents")
    tokenizers = standard_tokenizer_pair(tokenizer_dir)
    digest = (
        when(col("n_groups") > 0, sha2("groups", 256))
        .otherwise("")
        .alias("groups_sha256")
    )
    aligned = with_alignment(docs, tokenizers, [*SIZE_COLUMNS, "groups", "linked_ids"])
    link_stats = with_link_support(
        aligned.select("doc_id", *SIZE_COLUMNS, digest, "linked_ids")
    )
    return link_stats.select(
        "doc_id", *SIZE_COLUMNS, "n_best", "count_sum", "groups_sha256"
    )


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Report per source what each of the five basic filters keeps, removes and costs at each step of every ordering."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels")
    return audit_filters(find_failures(docs, labels, basic_filters()))


def token_round_trips(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    vocabulary = load_vocabulary(tokenizer_path(TOKENIZER_FILE, tokenizer_dir))
    return with_round_trip(read_table(spark, folder, "documents"), vocabulary).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
