"""Exact token counts for a byte-level BPE tokenizer, using vectorized merges over ragged arrays.

A task holds the distinct pre-tokens of a batch as one flat array of symbols. Each step merges the lowest-ranked pair
of every sequence at once. A sequence with no mergeable pair is finished, and its length is its token count.
Nothing is shuffled, and only the merge table, whose size is bounded by the vocabulary, is sent to the tasks.
"""

import json
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tokenizers
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import octet_length

from slotrank.llm.ragged import (
    BATCH_BYTES,
    Ragged,
    iter_chunks,
    map_texts,
    lengths_to_offsets,
    sanitize_text,
    run_starts,
    utf8_bytes,
)

# The pattern that byte-level BPE uses to split text into pre-tokens.
PRE_TOKEN_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

_MAX_REMEMBERED_BYTES = 2**23
_BATCH_ROWS = 2**20
_NO_MERGE = np.iinfo(np.int32).max

# Possible leading bytes of a whitespace character in UTF-8.
MAY_BEGIN_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])


class MergeTable(NamedTuple):
    """BPE merge rules: ``pairs`` holds ``left << 32 | right`` in rank order, and ``products`` the merged symbols."""

    byte_symbols: np.ndarray
    pairs: pd.Index
    products: np.ndarray
    special_strings: tuple[str, ...]

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_idx = self.pairs.get_indexer(left.astype(np.int64) << 32 | right)
        return np.where(pair_idx < 0, _NO_MERGE, pair_idx).astype(np.int32)


def bytes_to_unicode() -> list[str]:
    """Map bytes to vocabulary characters: printable bytes to themselves, the rest to code points from U+0100."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    substitutes = iter(range(0x100, 0x200))
    return [
        chr(byte if byte in printable else next(substitutes)) for byte in range(256)
    ]


def load_merge_table(path: str | Path) -> MergeTable:
    """Read a ``tokenizers`` JSON file on the submitting machine. Raise ValueError unless it is plain byte-level BPE."""
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens = config["added_tokens"]
    unsupported_options = [
        config.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    vocabulary = model["vocab"]
    merges = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    ]
    return MergeTable(
        np.array([vocabulary[char] for char in bytes_to_unicode()], np.int32),
        pd.Index(
            [vocabulary[left] << 32 | vocabulary[right] for left, right in merges],
            np.int64,
        ),
        np.array([vocabulary[left + right] for left, right in merges], np.int32),
        tuple(
            sorted((token["content"] for token in added_tokens), key=len, reverse=True)
        ),
    )


def count_symbols_after_merges(table: MergeTable, pre_tokens: Ragged) -> np.ndarray:
    """Count the symbols in each byte sequence after applying all possible merges."""
    counts = pre_tokens.lengths
    symbols = table.byte_symbols[pre_tokens.data]
    seq_ids = pre_tokens.owners().astype(np.int32)
    ranks = np.full(len(symbols), _NO_MERGE, np.int32)
    stale_idx = np.arange(len(symbols))
    while len(symbols):
        ranks[stale_idx] = _NO_MERGE
        stale_idx = stale_idx[stale_idx < len(symbols) - 1]
        stale_idx = stale_idx[seq_ids[stale_idx] == seq_ids[stale_idx + 1]]
        ranks[stale_idx] = table.ranks(symbols[stale_idx], symbols[stale_idx + 1])

        starts = np.flatnonzero(run_starts(seq_ids))
        counts[seq_ids[starts]] = lengths = np.diff(starts, append=len(symbols))
        min_ranks = np.repeat(np.minimum.reduceat(ranks, starts), lengths)
        keep_mask = min_ranks != _NO_MERGE
        merge_idx = np.flatnonzero(keep_mask & (ranks == min_ranks))
        # Pairs overlap in a run such as "aaa", so merge every other one, starting from the left.
        first_of_run = np.maximum.accumulate(
            np.where(np.diff(merge_idx, prepend=-2) == 1, 0, merge_idx)
        )
        merge_idx = merge_idx[(merge_idx - first_of_run) & 1 == 0]

        symbols[merge_idx] = table.products[ranks[merge_idx]]
        keep_mask[merge_idx + 1] = False
        ranks[merge_idx] = -1
        keep_idx = np.flatnonzero(keep_mask)
        symbols = symbols[keep_idx]
        seq_ids = seq_ids[keep_idx]
        ranks = ranks[keep_idx]
        new_symbol_idx = np.flatnonzero(ranks < 0)
        stale_idx = np.concatenate(
            [new_symbol_idx, new_symbol_idx[new_symbol_idx > 0] - 1]
        )
    return counts


def pre_tokenize(words: pa.Array) -> pa.Array:
    """Split words into pre-tokens.

    Regex engines disagree on recent Unicode characters, so words with code points above the Cyrillic blocks use the
    tokenizer's own, slower engine.
    """
    strings = words.to_numpy(zero_copy_only=False)
    pieces = list(map(regex.compile(PRE_TOKEN_PATTERN).findall, strings))
    pre_tokenizer = tokenizers.pre_tokenizers.Split(
        tokenizers.Regex(PRE_TOKEN_PATTERN), "isolated"
    )
    for index in np.flatnonzero(pc.match_substring_regex(words, r"[^\x00-\x{52F}]")):
        pieces[index] = [
            piece for piece, _ in pre_tokenizer.pre_tokenize_str(strings[index])
        ]
    return pa.array(pieces, pa.list_(pa.large_string()))


def _count_tokens_per_word(table: MergeTable, words: pa.Array) -> np.ndarray:
    """Count tokens per word. Words differing only in surrounding punctuation share pre-tokens, each merged once."""
    pieces = pa.concat_arrays(
        [pre_tokenize(words[chunk]) for chunk in iter_chunks(words)]
    )
    pre_tokens = pieces.flatten().dictionary_encode()
    distinct = pre_tokens.dictionary
    counts = [
        count_symbols_after_merges(table, utf8_bytes(distinct[chunk]))
        for chunk in iter_chunks(distinct, max_rows=_BATCH_ROWS)
    ]
    tokens_per_piece = np.concatenate(counts)[pre_tokens.indices.to_numpy()]
    return Ragged(
        tokens_per_piece, lengths_to_offsets(pieces.value_lengths().to_numpy())
    ).sums()


def _words(
    table: MergeTable, texts: pa.Array
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split texts into words and return them with each text's word count and special token count.

    A space before a visible character always starts a pre-token, so texts are split there and at special tokens.
    """
    parts = texts
    n_parts = np.ones(len(texts), np.int64)
    if table.special_strings:
        split_texts = pc.split_pattern_regex(
            texts, "|".join(rf"\Q{special}\E" for special in table.special_strings)
        )
        parts = split_texts.flatten()
        n_parts = split_texts.value_lengths().to_numpy()
    data, offsets = utf8_bytes(parts)
    is_boundary = np.zeros(len(data) + 1, bool)
    space_idx = np.flatnonzero(data[:-1] == ord(" "))
    is_boundary[space_idx] = ~MAY_BEGIN_SPACE[data[space_idx + 1]]
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    words = pa.StringArray.from_buffers(
        len(bounds) - 1, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)
    )
    return (
        words,
        np.diff(np.searchsorted(bounds, offsets[lengths_to_offsets(n_parts)])),
        n_parts - 1,
    )


class TokenCounter:
    """Counts tokens across a task's batches, with a bounded word cache to avoid repeating merges."""

    def __init__(self, table: MergeTable):
        self._table = table
        self._words = pa.array([], pa.string())
        self._counts = np.empty(0, np.int64)

    def __call__(self, texts: pa.Array) -> pa.Array:
        """Return the token count of each non-null text."""
        words, n_words, n_special = _words(self._table, texts)
        encoded = words.dictionary_encode()
        tokens_per_word = self._look_up(encoded.dictionary)[encoded.indices.to_numpy()]
        return pa.array(
            Ragged(tokens_per_word, lengths_to_offsets(n_words)).sums() + n_special
        )

    def _look_up(self, distinct_words: pa.Array) -> np.ndarray:
        counts = np.zeros(len(distinct_words), np.int64)
        word_idx = pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        counts[word_idx[word_idx >= 0]] = self._counts[word_idx >= 0]
        if (is_cache_miss := counts == 0).any():
            new_words = distinct_words.filter(is_cache_miss)
            counts[is_cache_miss] = _count_tokens_per_word(self._table, new_words)
            if self._words.nbytes < _MAX_REMEMBERED_BYTES:
                self._words = pa.concat_arrays([self._words, new_words])
                self._counts = np.append(self._counts, counts[is_cache_miss])
        return counts


def token_count(text: Column | str, table: MergeTable) -> Column:
    """Count the tokens in the full text, without adding BOS or EOS tokens. Null and empty texts count as 0."""
    return map_texts(text, TokenCounter(table), "long", BATCH_BYTES, _BATCH_ROWS)


def with_token_counts(
    docs: DataFrame, table: MergeTable, text: str = "text"
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` to every row, replacing existing columns with those names.

    Both are 0 for null and empty texts, and no text is truncated. Rows are counted independently, so duplicates are
    preserved, other columns may contain nulls, and empty input returns an empty result.
    """
    n_bytes = octet_length(sanitize_text(text)).cast("long")
    return docs.withColumns({"n_bytes": n_bytes, "n_tokens": token_count(text, table)})
