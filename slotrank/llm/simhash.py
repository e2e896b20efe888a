"""Near-duplicate detection by the Hamming distance between SimHash fingerprints (Charikar, 2002).

Texts are read once and never shuffled. Fingerprints are deduplicated before the search, ``gray_index`` links the
distinct fingerprints, and each connected component forms a group.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, min_by, struct, to_json

from slotrank.llm.components import connected_components
from slotrank.llm.gray_index import MAX_GROUP_ROWS, spanning_links
from slotrank.llm.ragged import Ragged, map_texts, lengths_to_offsets, utf8_bytes
from slotrank.llm.selection import (
    DOCUMENT_KEY,
    filter_by_document_key,
    text_digest,
    exclude_documents,
)
from slotrank.llm.slice_hashes import xxh64_of_slices
from slotrank.operators.joins import attach
from slotrank.sources.staging import stage

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

_SPACE = ord(" ")
_NORMALIZATION_TABLE = bytes.maketrans(
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t\n\v\f\r", b"abcdefghijklmnopqrstuvwxyz     "
)
_BYTE_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


def _shingle_hashes(texts: pa.Array, shingle_words: int) -> Ragged:
    """Hash each text's shingles. Normalizing to one space after each word makes every shingle a slice of one buffer."""
    raw = utf8_bytes(texts, after=b" ")
    normalized = np.frombuffer(
        raw.data.tobytes().translate(_NORMALIZATION_TABLE), np.uint8
    )
    in_word = normalized != _SPACE
    follows_word = np.roll(in_word, 1)
    word_offsets = np.searchsorted(np.flatnonzero(in_word & ~follows_word), raw.offsets)
    buffer = normalized[in_word | follows_word]
    word_starts = np.append(0, np.flatnonzero(buffer == _SPACE) + 1)

    n_words = np.diff(word_offsets)
    n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
    offsets = lengths_to_offsets(n_shingles)
    first_word_idx = np.arange(offsets[-1]) + np.repeat(
        word_offsets[:-1] - offsets[:-1], n_shingles
    )
    ends = (
        word_starts[
            first_word_idx + np.repeat(np.minimum(n_words, shingle_words), n_shingles)
        ]
        - 1
    )
    return Ragged(
        xxh64_of_slices(buffer, word_starts[first_word_idx], ends, HASH_SEED), offsets
    )


def _majority_bits(hashes: Ragged) -> np.ndarray:
    """Return the bits that are set in more than half of each text's hashes, counting one byte at a time."""
    n_texts = len(hashes.lengths)
    bin_offsets = hashes.owners() * 256
    bit_counts = [
        np.bincount(bin_offsets + column, minlength=256 * n_texts).reshape(n_texts, 256)
        @ _BYTE_BITS
        for column in hashes.data.view(np.uint8).reshape(-1, 8).T
    ]
    return np.packbits(
        2 * np.hstack(bit_counts) > hashes.lengths[:, None], bitorder="little"
    ).view("<i8")


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash fingerprint of the full text, as a long.

    Words are split on ASCII whitespace and A to Z are lowercased. Each bit is a majority vote over the shingles' XXH64
    hashes, with ties giving 0. A text with too few words is a single shingle; null or wordless text hashes to 0.
    """
    return map_texts(
        text,
        lambda texts: pa.array(_majority_bits(_shingle_hashes(texts, shingle_words))),
        "long",
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Return ``doc_id``, ``text_digest``, ``fingerprint`` and the group for each row of ``docs`` (doc_id, text).

    Fingerprints within Hamming distance ``max_distance`` are connected, with no false negatives. ``component_id`` is
    the component's minimum doc_id and ``root`` its minimum fingerprint, which also identifies groups whose ids are
    all null. ``max_group_rows`` only affects how the search is partitioned.

    Null and empty texts have fingerprint 0, which is matched like any other. Duplicate rows and rows with a null or
    duplicate id each produce an output row. Other columns are ignored, and empty input returns an empty result.
    """
    hashed = stage(
        docs.select(
            "doc_id", text_digest(), simhash("text", shingle_words).alias("code")
        ),
        "simhashes",
    )
    codes = stage(
        hashed.groupBy("code").agg(F.min("doc_id").alias("first_id")),
        "distinct-simhashes",
    )
    roots = connected_components(
        spanning_links(codes, max_distance, max_group_rows)
    ).withColumnRenamed("node", "code")
    code_roots = attach(codes, roots, ["code"]).withColumn(
        "root", coalesce("root", "code")
    )
    components = attach(
        code_roots,
        code_roots.groupBy("root").agg(F.min("first_id").alias("component_id")),
        ["root"],
    )
    return attach(hashed, components.drop("first_id"), ["code"]).withColumnRenamed(
        "code", "fingerprint"
    )


def drop_near_duplicates(docs: DataFrame, **options: int) -> DataFrame:
    """Deduplicate ``docs`` to one row per group from ``near_duplicate_groups``, preserving all columns.

    The row with the minimum doc_id is kept. Null ids sort last, and ties are broken by content.
    """
    members = (
        near_duplicate_groups(docs, **options)
        .groupBy("root", *DOCUMENT_KEY)
        .agg(count("*").alias("n_rows"))
    )
    sort_key = struct(isnull("doc_id").alias("unnamed"), *DOCUMENT_KEY)
    with_min_key = attach(
        members, members.groupBy("root").agg(F.min(sort_key).alias("first")), ["root"]
    )
    # Most groups contain a single document, so the duplicates are the smaller set to join against.
    duplicates = with_min_key.select(
        *DOCUMENT_KEY, "n_rows", sort_key.eqNullSafe(col("first")).alias("stays")
    )
    duplicates = stage(
        duplicates.filter(~col("stays") | (col("n_rows") > 1)), "duplicates"
    )
    unique = exclude_documents(docs, duplicates)
    tied_keys = duplicates.filter("stays")
    if not tied_keys.count():
        return unique
    ties = filter_by_document_key(docs, tied_keys).select(
        "doc_id", text_digest(), struct("*").alias("row")
    )
    return unique.union(
        ties.groupBy(*DOCUMENT_KEY)
        .agg(min_by("row", to_json("row")).alias("row"))
        .select("row.*")
    )
