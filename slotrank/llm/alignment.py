"""Token alignment between a byte-level BPE tokenizer (A) and a SentencePiece model (B).

Both encode the text with a leading space and treat special tokens as plain text. A *link* is a pair of tokens whose
byte spans overlap, and a *group* is the tokens between two consecutive boundaries shared by both tokenizers. Groups
transfer labels or probabilities between the tokenizers, and link counts map one vocabulary onto the other.

Each text is tokenized once, during the scan, and is never shuffled. Link counts are pre-aggregated before the
shuffle, and frequent id pairs are looked up in a size-bounded broadcast table; only rare pairs, which have no hot
keys, go through a shuffle join.
"""

from collections.abc import Iterator, Sequence
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    explode_outer,
    expr,
    isnull,
    length,
    monotonically_increasing_id,
    shiftleft,
    struct,
    when,
)

from slotrank.functions.columns import quoted
from slotrank.llm.bpe import (
    Vocabulary,
    encode_plain_words,
    concat_token_bytes,
    load_vocabulary,
)
from slotrank.llm.merge_path import Overlaps, find_overlaps
from slotrank.llm.ragged import (
    BATCH_BYTES,
    Ragged,
    iter_chunks,
    limit_arrow_batch_size,
    lengths_to_offsets,
    sanitize_text,
    release_memory,
    run_starts,
    utf8_bytes,
)
from slotrank.llm.word_cache import WordCache, as_lists, split_words
from slotrank.operators.joins import attach
from slotrank.sources.staging import stage

SIZE_COLUMNS = dict.fromkeys(["n_a", "n_b", "n_groups", "n_links"], "long")
COLUMNS = {
    **SIZE_COLUMNS,
    "groups": "string",
    "a_ids": "array<int>",
    "b_ids": "array<int>",
    "links": "array<struct<a: int, b: int, group: int>>",
    "linked_ids": "array<long>",
}

# Maximum number of id pairs to broadcast, and the minimum link count to qualify. Neither affects results.
MAX_FREQUENT_PAIRS = 2**20
MIN_FREQUENT_LINKS = 16

_BATCH_ROWS = 2**20
_ID_BITS = 32
_SENTENCEPIECE_SPACE = "▁"
# Delimiter before an id: within one side of a group, and at the start of the B side, a group and a text.
_DELIMITERS = (",", "|", ";", "")


class TokenizerPair:
    """A BPE vocabulary (A) and a serialised SentencePiece model (B), whose pieces must not span word boundaries."""

    def __init__(self, a_vocabulary: Vocabulary, b_model: bytes):
        self._a = a_vocabulary
        self._b = sentencepiece.SentencePieceProcessor(model_proto=b_model)
        pieces = [
            self._piece_bytes(token_id) for token_id in range(self._b.vocab_size())
        ]
        if any(b" " in piece.lstrip(b" ") for piece in pieces):
            raise ValueError("The SentencePiece model has pieces that span words")
        self.spellings = a_vocabulary.spellings, pa.array(pieces, pa.large_binary())

    @classmethod
    def load(cls, a_path: str | Path, b_path: str | Path) -> "TokenizerPair":
        """Load a ``tokenizers`` JSON file and a SentencePiece model on the driver."""
        return cls(load_vocabulary(a_path), Path(b_path).read_bytes())

    def encode_words(self, words: pa.Array) -> pa.StructArray:
        """Encode space-prefixed words with both tokenizers, flagging words that fail to round-trip in either."""
        b_ids = pa.chunked_array(
            [self._b_ids(words[rows]) for rows in iter_chunks(words)],
            pa.list_(pa.int32()),
        )
        encodings = (encode_plain_words(self._a, words), b_ids.combine_chunks())
        word_bytes = words.cast(pa.large_binary())
        mismatches = (
            pc.not_equal(
                concat_token_bytes(
                    token_bytes, Ragged(ids.values, ids.offsets.to_numpy())
                ),
                word_bytes,
            )
            for token_bytes, ids in zip(self.spellings, encodings)
        )
        return pa.StructArray.from_arrays(
            [*encodings, pc.or_(*mismatches)], ["a", "b", "is_misspelled"]
        )

    def _b_ids(self, words: pa.Array) -> list[list[int]]:
        """Encode words with B, stripping the leading space because SentencePiece adds its own."""
        return self._b.encode(
            pc.utf8_slice_codeunits(words, 1).to_numpy(zero_copy_only=False).tolist(),
            num_threads=1,
        )

    def _piece_bytes(self, token_id: int) -> bytes:
        piece = self._b.id_to_piece(token_id)
        return (
            bytes.fromhex(piece[3:-1])
            if self._b.is_byte(token_id)
            else piece.replace(_SENTENCEPIECE_SPACE, " ").encode()
        )


class Alignment:
    """Alignment results for a chunk of texts, with an attribute for each of the ``COLUMNS``.

    Indices in ``overlaps`` are relative to the whole chunk. ``id_strings`` holds every id as a string, prefixed
    with each of the ``_DELIMITERS``.
    """

    def __init__(self, a: Ragged, b: Ragged, overlaps: Overlaps, id_strings: pa.Array):
        self._a = a
        self._b = b
        self._overlaps = overlaps
        self._numerals = id_strings
        self._link_offsets = np.searchsorted(overlaps.a, a.offsets)
        self.n_a, self.n_b, self.n_links = (
            a.lengths,
            b.lengths,
            np.diff(self._link_offsets),
        )
        self.a_ids, self.b_ids = as_lists(a), as_lists(b)

    @property
    def linked_ids(self) -> pa.Array:
        a_ids = self._a.data[self._overlaps.a]
        b_ids = self._b.data[self._overlaps.b]
        return as_lists(
            Ragged(a_ids.astype(np.int64) << _ID_BITS | b_ids, self._link_offsets)
        )

    @property
    def n_groups(self) -> np.ndarray:
        return np.diff(self._group_offsets)

    @property
    def links(self) -> pa.Array:
        text_offsets = self._a.offsets, self._b.offsets, self._group_offsets
        local_indices = [
            indices - np.repeat(offsets[:-1], self.n_links)
            for indices, offsets in zip(self._overlaps, text_offsets)
        ]
        fields = pa.StructArray.from_arrays(
            [indices.astype(np.int32) for indices in local_indices], Overlaps._fields
        )
        return pa.ListArray.from_arrays(self._link_offsets, fields)

    @property
    def groups(self) -> pa.Array:
        (a_starts, b_starts), vocab_size = self._group_starts, len(
            self._numerals
        ) // len(_DELIMITERS)
        run_lengths = np.column_stack([np.diff(a_starts), np.diff(b_starts)]).ravel()
        is_a = np.repeat(np.tile([True, False], len(a_starts) - 1), run_lengths)
        string_indices = np.empty(len(is_a), np.int32)
        offsets = self._a.offsets + self._b.offsets
        string_indices[is_a], string_indices[~is_a] = self._a.data, self._b.data
        string_indices[a_starts[1:] + b_starts[:-1]] += vocab_size
        string_indices[a_starts[:-1] + b_starts[:-1]] += 2 * vocab_size
        string_indices[offsets[:-1][self.n_a > 0]] += vocab_size
        return concat_token_bytes(self._numerals, Ragged(string_indices, offsets)).cast(
            pa.string()
        )

    @cached_property
    def _group_starts(self) -> list[np.ndarray]:
        """For each tokenizer, the index of each group's first token, followed by the total token count."""
        first_links = np.flatnonzero(run_starts(self._overlaps.group))
        return [
            np.append(indices[first_links], len(ids.data))
            for indices, ids in zip(self._overlaps, (self._a, self._b))
        ]

    @property
    def _group_offsets(self) -> np.ndarray:
        return np.searchsorted(self._group_starts[0], self._a.offsets)


class Aligner:
    """Aligns the batches of one task. Words are tokenized per batch, and texts are aligned one chunk at a time."""

    def __init__(self, tokenizers: TokenizerPair):
        self._cache = WordCache(tokenizers.encode_words)
        self._widths = [
            pc.binary_length(token_bytes).to_numpy()
            for token_bytes in tokenizers.spellings
        ]
        ids = pa.array(np.arange(max(map(len, self._widths)))).cast(pa.string())
        self._numerals = pa.concat_arrays(
            [
                pc.binary_join_element_wise(delimiter, ids, "")
                for delimiter in _DELIMITERS
            ]
        )

    def __call__(self, texts: pa.Array) -> Iterator[Alignment]:
        words = split_words(utf8_bytes(texts, before=b" "))
        *word_encodings, has_mismatch = self._cache(words.distinct).flatten()
        is_lossless = (
            Ragged(np.array(has_mismatch.take(words.places)), words.offsets).sums() == 0
        )
        for rows in iter_chunks(texts):
            encodings, is_valid = [
                words.of_texts(rows).joined(ids) for ids in word_encodings
            ], is_lossless[rows]
            if not is_valid.all():
                encodings = [
                    Ragged(
                        ids.data[is_valid[ids.owners()]],
                        lengths_to_offsets(ids.lengths * is_valid),
                    )
                    for ids in encodings
                ]
            # Every text ends on a token boundary in both encodings, so a chunk can be merged as a single text.
            boundaries = (
                lengths_to_offsets(lengths.take(ids.data))
                for lengths, ids in zip(self._widths, encodings)
            )
            yield Alignment(*encodings, find_overlaps(*boundaries), self._numerals)


def with_alignment(
    docs: DataFrame,
    tokenizers: TokenizerPair,
    columns: Sequence[str] = tuple(COLUMNS),
    text_col: str = "text",
) -> DataFrame:
    """Add the requested ``COLUMNS`` to every row, replacing columns with the same names. Requires no shuffle.

    ``links`` holds indices into ``a_ids`` and ``b_ids`` and the group index, all 0-based. ``groups`` formats the
    groups' ids as in ``1,2|7;3|8,9``, and ``linked_ids`` packs each link as ``a_id * 2^32 + b_id``.

    A text has no tokens if it is null or empty, or if it fails to round-trip in either tokenizer, e.g. because it
    contains U+2581. No text is truncated. Rows are aligned independently, so duplicate rows are preserved, other
    columns may contain nulls, and empty input produces empty output.
    """
    aligner = Aligner(tokenizers)
    limit_arrow_batch_size(docs.sparkSession)

    # The output is many times larger than the input text, so yield it one chunk at a time.
    @arrow_udf(f"struct<{', '.join(f'{name}: {COLUMNS[name]}' for name in columns)}>")
    def align_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for alignment in (
                chunk
                for rows in iter_chunks(texts, BATCH_BYTES, _BATCH_ROWS)
                for chunk in aligner(texts[rows])
            ):
                yield pa.StructArray.from_arrays(
                    [getattr(alignment, name) for name in columns], columns
                )
            release_memory()

    aligned = docs.withColumn(columns[0], align_batches(sanitize_text(text_col)))
    return aligned.withColumns({name: col(columns[0])[name] for name in columns})


def count_links(aligned: DataFrame) -> DataFrame:
    """Return the link ``count`` per (``a_id``, ``b_id``) over the ``linked_ids`` of all rows, including duplicates.

    ``is_best`` marks the pairs with the highest count for their B id, including ties.
    """
    counts = (
        aligned.select(explode_outer("linked_ids").alias("pair"))
        .groupBy("pair")
        .count()
        .dropna()
    )
    counts = counts.selectExpr(
        f"int(pair >> {_ID_BITS}) AS a_id",
        f"int(pair % {2**_ID_BITS}) AS b_id",
        "count",
    )
    # Each window partition is bounded by the size of A's vocabulary.
    return counts.withColumn(
        "is_best", col("count") == F.max("count").over(Window.partitionBy("b_id"))
    )


def _frequent_pair_threshold(counts: DataFrame, max_pairs: int) -> int:
    """Return the smallest power-of-two count >= ``MIN_FREQUENT_LINKS`` that at most ``max_pairs`` pairs reach."""
    bit_length_histogram = counts.groupBy(length(F.bin("count"))).count().collect()
    threshold = MIN_FREQUENT_LINKS
    while (
        sum(
            n_pairs
            for bits, n_pairs in bit_length_histogram
            if bits >= threshold.bit_length()
        )
        > max_pairs
    ):
        threshold *= 2
    return threshold


def with_link_support(
    aligned: DataFrame,
    counts: DataFrame | None = None,
    max_frequent_pairs: int = MAX_FREQUENT_PAIRS,
) -> DataFrame:
    """Replace ``linked_ids`` with ``n_best`` (number of ``is_best`` links) and ``count_sum`` (sum of link counts).

    ``counts`` is the output of ``count_links``, computed from ``aligned`` by default; pairs missing from it contribute
    nothing. Texts without tokens get zeros. All rows are preserved, including duplicates and rows with nulls, and
    empty input produces empty output. The other columns are staged and shuffled, so drop large unused ones first.
    """
    passthrough = struct(
        *map(quoted, aligned.drop("linked_ids", "n_best", "count_sum").columns)
    ).alias("others")
    rows = stage(
        aligned.select(
            passthrough, "linked_ids", monotonically_increasing_id().alias("row")
        ),
        "aligned-texts",
    )
    pair_key = (shiftleft(col("a_id").cast("long"), _ID_BITS) + col("b_id")).alias(
        "pair"
    )
    counts = stage(
        (count_links(rows) if counts is None else counts).select(
            pair_key, "count", "is_best"
        ),
        "link-counts",
    )
    is_frequent = col("count") >= _frequent_pair_threshold(counts, max_frequent_pairs)
    partial_totals = (
        rows.select("row", explode("linked_ids").alias("pair"))
        .join(broadcast(counts.filter(is_frequent)), "pair", "left")
        .groupBy("row", when(isnull("count"), col("pair")).alias("pair"))
        .agg(
            count("*").alias("n"),
            count_if("is_best").alias("n_best"),
            F.sum("count").alias("count_sum"),
        )
    )
    # The subtotal of a text's frequent links has a null pair. Give it a unique negative join key to avoid skew.
    partial_totals = partial_totals.withColumn(
        "pair", coalesce("pair", -1 - col("row"))
    )
    totals = attach(partial_totals, counts.filter(~is_frequent), ["pair"]).groupBy(
        "row"
    )
    totals = totals.agg(
        expr("sum(if(is_best, n, n_best)) AS n_best"),
        expr("sum(coalesce(n * count, count_sum)) AS count_sum"),
    )
    rows_with_totals = attach(rows, totals, ["row"], {"n_best": 0, "count_sum": 0})
    return rows_with_totals.select("others.*", "n_best", "count_sum")
