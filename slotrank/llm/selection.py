"""Filtering and sampling of corpus rows with minimal shuffling of their texts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_distinct,
    create_map,
    lit,
    pmod,
    xxhash64,
)

from slotrank.operators.joins import split_by_bloom_filter
from slotrank.sources.staging import stage

# Join key for operators that shuffle their results separately from the texts. The text digest distinguishes rows
# with a duplicate or null id.
DOCUMENT_KEY = ("doc_id", "text_digest")

MAX_BROADCAST_ROWS = 500_000

_SAMPLE_HASH_RANGE = 2**40


def text_digest(text: Column | str = "text") -> Column:
    return xxhash64(text).alias("text_digest")


def stage_join_keys(
    keys: DataFrame, label: str, max_broadcast_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Stage a table of fixed-width join keys, adding a broadcast hint if it has at most ``max_broadcast_rows`` rows."""
    staged = stage(keys, label)
    return broadcast(staged) if staged.count() <= max_broadcast_rows else staged


def _join_on_document_key(docs: DataFrame, doc_keys: DataFrame, how: str) -> DataFrame:
    """Join on ``DOCUMENT_KEY``. With too many keys to broadcast, a Bloom filter limits the shuffle to candidates."""
    keys = stage(doc_keys.select(*DOCUMENT_KEY).distinct(), "listed-documents")
    join_key = docs["doc_id"], xxhash64(docs["text"])
    join_condition = join_key[0].eqNullSafe(keys["doc_id"]) & (
        join_key[1] == keys["text_digest"]
    )
    if keys.count() <= MAX_BROADCAST_ROWS:
        return docs.join(broadcast(keys), join_condition, how)
    candidates, unmatched = split_by_bloom_filter(docs, join_key, keys)
    joined = candidates.join(keys, join_condition, how)
    return joined.union(unmatched) if how == "left_anti" else joined


def exclude_documents(docs: DataFrame, doc_keys: DataFrame) -> DataFrame:
    """Return the rows of ``docs``, unchanged, whose ``DOCUMENT_KEY`` is not in ``doc_keys``."""
    return _join_on_document_key(docs, doc_keys, "left_anti")


def filter_by_document_key(docs: DataFrame, doc_keys: DataFrame) -> DataFrame:
    """Return the rows of ``docs``, unchanged, whose ``DOCUMENT_KEY`` is in ``doc_keys``."""
    return _join_on_document_key(docs, doc_keys, "left_semi")


def filter_by_doc_id(docs: DataFrame, doc_ids: DataFrame) -> DataFrame:
    """Keep rows whose non-null ``doc_id`` is in ``doc_ids``, using a Bloom filter if it is too large to broadcast."""
    ids = stage(doc_ids.select("doc_id"), "listed-ids")
    if ids.count() <= MAX_BROADCAST_ROWS:
        return docs.join(broadcast(ids), "doc_id", "left_semi")
    # Cast to a common type, since equal ids of different types hash differently.
    join_key = col("doc_id").cast(docs.select("doc_id").union(ids).schema[0].dataType)
    candidates, _ = split_by_bloom_filter(docs, [join_key], ids.select(join_key))
    return candidates.join(ids, "doc_id", "left_semi")


def sample_per_class(
    rows: DataFrame, label: str, max_rows: int, hash_cols: Sequence[str]
) -> DataFrame:
    """Sample at most ``max_rows`` distinct rows per value of a low-cardinality ``label``, by hashing ``hash_cols``.

    Each class is first downsampled to slightly above ``max_rows``, so no task processes a whole class. The sampling
    fraction is based on distinct hashes, so duplicate rows do not reduce the sample size.
    """
    target_size = 1.1 * max_rows + 100
    sample_hash = pmod(xxhash64(*hash_cols), lit(_SAMPLE_HASH_RANGE))
    class_sizes = rows.groupBy(label).agg(count_distinct(sample_hash)).collect()
    fractions = {
        name: min(1.0, target_size / size)
        for name, size in class_sizes
        if name is not None
    }
    if not fractions:
        return rows.limit(0)
    fraction = create_map(
        *(lit(part) for entry in fractions.items() for part in entry)
    )[col(label)]
    row_number = F.row_number().over(
        Window.partitionBy(label).orderBy(sample_hash, *hash_cols)
    )
    sampled = rows.filter(sample_hash < fraction * _SAMPLE_HASH_RANGE).distinct()
    return (
        sampled.withColumn("_place", row_number)
        .filter(col("_place") <= max_rows)
        .drop("_place")
    )
