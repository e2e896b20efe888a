"""Cluster near-duplicate texts into families, so that a large cluster counts only once in an estimate.

Texts are compared by MinHash LSH over byte shingles a few words long. ``with_families`` clusters texts that share
any of many bands; ``deduplicate_by_family`` deduplicates a training set on a few cheap keys. Families only weight
what is learned from a corpus; ``simhash`` decides which documents are duplicates.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, struct, xxhash64

from slotrank.llm.components import connected_components
from slotrank.llm.ragged import byte_windows, map_texts, splitmix64, utf8_bytes
from slotrank.llm.selection import stage_join_keys, text_digest
from slotrank.operators.joins import attach, inner_join

SHINGLE_BYTES = 28
# The false negative rate is 1 in 300,000 at similarity 0.8; the false positive rate is 1 in 400 at similarity 0.1.
N_BANDS = 24
BAND_HASHES = 4

# A near-duplicate missed by one band is almost always caught by another.
_BANDS = ("first", "second", "third")


def _hash_shingles(
    texts: pa.Array, multipliers: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shingle hash at each byte offset, and the interleaved start and end offsets of each text's hashes."""
    padded = utf8_bytes(texts, after=bytes(SHINGLE_BYTES))
    hashes = byte_windows(padded.data, SHINGLE_BYTES // 4).view(np.uint64)
    for width, multiplier in zip((SHINGLE_BYTES // 4, SHINGLE_BYTES // 2), multipliers):
        hashes = hashes[:-width] * multiplier + hashes[width:]
    starts = padded.offsets[:-1]
    ends = np.maximum(padded.offsets[1:] - 2 * SHINGLE_BYTES, starts) + 1
    return hashes, np.column_stack([starts, ends]).ravel()


def band_keys(texts: pa.Array) -> pa.Array:
    """Return ``N_BANDS`` longs per non-null text. At similarity s, each matches with probability s ** BAND_HASHES."""
    multipliers = splitmix64(
        np.arange(2 + N_BANDS * BAND_HASHES, dtype=np.uint64)
    ) | np.uint64(1)
    hashes, bounds = _hash_shingles(texts, multipliers[:2])
    # SIMD multiplication and comparison are several times faster on 32-bit values.
    hashes = splitmix64(hashes).astype(np.uint32)
    permuted = np.empty_like(hashes)
    keys = np.tile(
        np.arange(N_BANDS, dtype=np.uint64) << np.uint64(32), (len(texts), 1)
    )
    for i, multiplier in enumerate(multipliers[2:].astype(np.uint32)):
        minhashes = np.minimum.reduceat(
            np.multiply(hashes, multiplier, out=permuted), bounds
        )[::2]
        keys[:, i // BAND_HASHES] = splitmix64(keys[:, i // BAND_HASHES] ^ minhashes)
    return pa.ListArray.from_arrays(
        np.arange(len(texts) + 1) * N_BANDS, keys.ravel().view(np.int64)
    )


def with_families(df: DataFrame) -> DataFrame:
    """Replace ``bands`` (from ``band_keys``) with ``family``, the minimum ``text_digest`` in the connected component.

    Each text is linked to the minimum digest in each of its LSH buckets, so a large family is never expanded into
    all pairs or collected. All rows are preserved. ``df`` is read three times, so it should be staged.
    """
    members = df.select("text_digest", explode("bands").alias("band"))
    buckets = members.groupBy("band").agg(
        F.min("text_digest").alias("least"), F.max("text_digest").alias("greatest")
    )
    shared_buckets = buckets.filter(col("least") != col("greatest")).drop("greatest")
    roots = connected_components(
        inner_join(members, shared_buckets, ["band"]).select("text_digest", "least")
    )
    with_roots = attach(
        df.drop("bands"), roots.toDF("text_digest", "family"), ["text_digest"]
    )
    return with_roots.withColumn("family", coalesce("family", "text_digest"))


def family_keys(texts: pa.Array, band: int = 0) -> pa.Array:
    """Return one long key per non-null text. At Jaccard similarity s, two keys match with probability s * s."""
    multipliers = splitmix64(
        np.arange(4 * band, 4 * band + 4, dtype=np.uint64)
    ) | np.uint64(1)
    hashes, bounds = _hash_shingles(texts, multipliers[:2])
    minhash_a, minhash_b = (
        np.minimum.reduceat(hashes * multiplier, bounds)[::2]
        for multiplier in multipliers[2:]
    )
    return pa.array((splitmix64(minhash_a) ^ minhash_b).view(np.int64))


def _keys_by_band(texts: pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays(
        [family_keys(texts, band) for band in range(len(_BANDS))], _BANDS
    )


def deduplicate_by_family(examples: DataFrame, label_col: str) -> DataFrame:
    """Keep one training example per family and value of ``label_col``. Input texts must be distinct."""
    families = map_texts(
        "text", _keys_by_band, ", ".join(f"{band} long" for band in _BANDS)
    )
    keys = examples.select(text_digest(), label_col, families.alias("families"))
    for band in _BANDS:
        min_row = F.min(struct(*keys.columns)).alias("least")
        keys = (
            keys.groupBy(label_col, f"families.{band}").agg(min_row).select("least.*")
        )
    representatives = stage_join_keys(keys.select("text_digest"), "family-heads")
    return examples.join(
        representatives,
        xxhash64(examples["text"]) == representatives["text_digest"],
        "left_semi",
    )
