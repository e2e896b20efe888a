"""Exact byte-level BPE encoding by dynamic programming over prefixes, and decoding.

A token sequence is the encoding of its bytes if and only if every adjacent pair is *compatible*: encoding the pair's
bytes yields the same two tokens (Berglund and van der Merwe, 2023). Each prefix of a pre-token therefore has exactly
one possible last token. An automaton lists the tokens that are suffixes of the prefix, and the correct one is the
one compatible with the last token stored for the preceding bytes. Following these back-pointers from the end yields
the ids. Runtime is linear in the text length regardless of word length, and words with a common prefix share its
DP table entries.

No shuffle is required, and only the vocabulary is sent to the tasks.
"""

import json
import math
import re
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

from slotrank.functions.columns import as_column
from slotrank.llm.ragged import (
    BATCH_BYTES,
    Ragged,
    iter_chunks,
    limit_arrow_batch_size,
    map_texts,
    lengths_to_offsets,
    utf8_bytes,
)
from slotrank.llm.token_counts import bytes_to_unicode, pre_tokenize, load_merge_table
from slotrank.llm.word_cache import WordCache, Words, as_binary, as_lists, split_words

_BATCH_ROWS = 2**20
_MAX_TESTED_PAIRS = 2**19


class SuffixAutomaton(NamedTuple):
    """An Aho-Corasick automaton over token bytes, with start state 0.

    ``moves[state << 8 | byte]`` is the next state; if it is missing, the failure link ``fallbacks[state]`` is followed.
    ``matches[state]`` holds the tokens that are suffixes of the bytes read, longest first.
    """

    moves: dict[int, int]
    fallbacks: list[int]
    matches: list[tuple[int, ...]]

    @classmethod
    def of(cls, tokens: Mapping[bytes, int]) -> "SuffixAutomaton":
        prefixes = sorted(
            {token[:end] for token in tokens for end in range(len(token) + 1)}, key=len
        )
        states = {prefix: state for state, prefix in enumerate(prefixes)}
        transitions = {}
        failure_links = [0]
        matches = [()]
        for prefix in prefixes[1:]:
            transitions[states[prefix[:-1]] << 8 | prefix[-1]] = states[prefix]
            suffixes = (prefix[start:] for start in range(1, len(prefix) + 1))
            failure_links.append(
                next(states[suffix] for suffix in suffixes if suffix in states)
            )
            suffix_matches = matches[failure_links[-1]]
            matches.append(
                (tokens[prefix], *suffix_matches)
                if prefix in tokens
                else suffix_matches
            )
        return cls(transitions, failure_links, matches)


class Vocabulary:
    """A BPE vocabulary: the bytes of each token id, (left, right, merged) rules in rank order, and special token ids."""

    def __init__(
        self,
        token_bytes: Sequence[bytes],
        merges: Iterable[tuple[int, int, int]],
        special_ids: Mapping[str, int],
    ):
        self.spellings = pa.array(token_bytes, pa.large_binary())
        self.special_ids = dict(special_ids)
        self._lengths = [len(token) for token in token_bytes]
        self._ranks: dict[tuple[int, int], int] = {}
        self._tested: dict[int, bool] = {}
        # Map each token to the (rank, left, right) merge that produces it. Single bytes precede all merges (rank -1).
        self._origins = {
            token: (-1, token, token)
            for token, length in enumerate(self._lengths)
            if length == 1
        }
        merge_inputs = set()
        for rank, (left, right, merged) in enumerate(merges):
            # A merge is unreachable if earlier merges split the bytes of its inputs differently.
            if (
                left in self._origins
                and right in self._origins
                and self.compatible(left, right)
            ):
                if merged in merge_inputs:
                    raise ValueError(
                        f"Token {merged} is merged with another before it is made"
                    )
                self._ranks[left, right], self._origins[merged] = rank, (
                    rank,
                    left,
                    right,
                )
            merge_inputs.update((left, right))
        self._automaton = SuffixAutomaton.of(
            {token_bytes[token]: token for token in self._origins}
        )

    def compatible(self, left: int, right: int) -> bool:
        """Return whether encoding the concatenated bytes of two tokens yields the same two tokens.

        Their merges are undone in reverse rank order. At each step, the pair spanning the boundary must not take
        priority over the merge that consumed one of its tokens. On equal rank, the leftmost merge takes priority.
        """
        rank_limit = math.inf
        while self._ranks.get((left, right), math.inf) >= rank_limit:
            (left_rank, _, left_tail), (right_rank, right_head, _) = (
                self._origins[left],
                self._origins[right],
            )
            if left_rank > right_rank:
                left, rank_limit = left_tail, left_rank
            elif right_rank >= 0:
                right, rank_limit = right_head, right_rank + 1
            else:
                return True
        return False

    def encode_pre_tokens(self, pre_tokens: pa.Array) -> pa.ListArray:
        """Return the ids of each pre-token. Inputs are processed in sorted order to reuse shared-prefix DP entries."""
        (transitions, failure_links, matches), lengths, pair_cache = (
            self._automaton,
            self._lengths,
            self._tested,
        )
        vocab_size = len(lengths)
        order = pc.sort_indices(pre_tokens)
        states, last_tokens, prev_word = [0], [None], b""
        reversed_ids, offsets = [], [0]
        for word in (
            pre_tokens.take(order)
            .cast(pa.large_binary())
            .to_numpy(zero_copy_only=False)
        ):
            end = 0
            for byte, prev_byte in zip(word, prev_word):
                if byte != prev_byte:
                    break
                end += 1
            del states[end + 1 :], last_tokens[end + 1 :]
            state, prev_word = states[end], word
            for byte in word[end:]:
                while (transition_key := state << 8 | byte) not in transitions:
                    state = failure_links[state]
                state, end = transitions[transition_key], end + 1
                for token in matches[state]:
                    if (prev_token := last_tokens[end - lengths[token]]) is None:
                        break
                    if (
                        is_compatible := pair_cache.get(
                            pair_key := prev_token * vocab_size + token
                        )
                    ) is None:
                        if len(pair_cache) >= _MAX_TESTED_PAIRS:
                            pair_cache.clear()
                        is_compatible = pair_cache[pair_key] = self.compatible(
                            prev_token, token
                        )
                    if is_compatible:
                        break
                states.append(state)
                last_tokens.append(token)
            while end:
                reversed_ids.append(token := last_tokens[end])
                end -= lengths[token]
            offsets.append(len(reversed_ids))
        encodings_desc = Ragged(
            np.array(reversed_ids[::-1], np.int32),
            len(reversed_ids) - np.array(offsets[::-1]),
        )
        return as_lists(encodings_desc).take(np.argsort(order.to_numpy()[::-1]))


def load_vocabulary(path: str | Path) -> Vocabulary:
    """Load a ``tokenizers`` JSON file on the driver, rejecting anything other than plain byte-level BPE."""
    table = load_merge_table(path)
    tokenizer = json.loads(Path(path).read_text(encoding="utf-8"))
    char_to_byte = {char: byte for byte, char in enumerate(bytes_to_unicode())}
    special_ids = {token["content"]: token["id"] for token in tokenizer["added_tokens"]}
    id_to_bytes = {token: special.encode() for special, token in special_ids.items()}
    for entry, token in tokenizer["model"]["vocab"].items():
        if token not in id_to_bytes:
            id_to_bytes[token] = bytes(char_to_byte[char] for char in entry)
    merges = [
        (*divmod(pair, 2**32), merged)
        for pair, merged in zip(table.pairs.tolist(), table.products.tolist())
    ]
    return Vocabulary(
        [id_to_bytes.get(token, b"") for token in range(max(id_to_bytes) + 1)],
        merges,
        special_ids,
    )


def encode_plain_words(vocabulary: Vocabulary, words: pa.Array) -> pa.ListArray:
    """Return the token ids of each word, treating special tokens as plain text."""
    if not len(words):
        return pa.array([], pa.list_(pa.int32()))
    pieces = pa.concat_arrays(
        [pre_tokenize(words[rows]) for rows in iter_chunks(words)]
    )
    pre_tokens = Words.of(pieces.flatten(), pieces.offsets.to_numpy())
    return as_lists(
        pre_tokens.joined(vocabulary.encode_pre_tokens(pre_tokens.distinct))
    )


class Encoder:
    """Encodes the batches of one task. Special tokens map to their own ids, or are plain text if ``plain`` is set."""

    def __init__(self, vocabulary: Vocabulary, plain: bool = False):
        self._vocabulary, self._cache = vocabulary, WordCache(self._encode_words)
        self._specials = (
            [] if plain else sorted(vocabulary.special_ids, key=len, reverse=True)
        )
        if any(" " in special for special in self._specials):
            raise ValueError("Special strings with a blank are not supported")

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        words = split_words(
            utf8_bytes(texts), bytes(special.encode()[0] for special in self._specials)
        )
        return as_lists(words.joined(self._cache(words.distinct)))

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        if not any(
            pc.any(pc.match_substring(words, special)).as_py()
            for special in self._specials
        ):
            return encode_plain_words(self._vocabulary, words)
        split_on_specials = re.compile(
            f"({'|'.join(map(re.escape, self._specials))})"
        ).split
        splits = pa.array(
            map(split_on_specials, words.to_pylist()), pa.list_(pa.large_string())
        )
        segments = Words.of(splits.flatten(), splits.offsets.to_numpy())
        plain_ids = encode_plain_words(self._vocabulary, segments.distinct)
        special_id_lookup = pa.array(
            [[self._vocabulary.special_ids[special]] for special in self._specials],
            plain_ids.type,
        )
        special_ids = special_id_lookup.take(
            pc.index_in(segments.distinct, pa.array(self._specials, pa.large_string()))
        )
        return as_lists(segments.joined(pc.coalesce(special_ids, plain_ids)))


def concat_token_bytes(token_bytes: pa.Array, ids: Ragged) -> pa.LargeBinaryArray:
    """Concatenate the ``token_bytes`` of each sequence of ids."""
    data, token_starts = utf8_bytes(token_bytes.take(ids.data))
    return as_binary(Ragged(data, token_starts[ids.offsets]))


def decode_lists(vocabulary: Vocabulary, ids: pa.ListArray) -> pa.Array:
    """Decode each list of token ids to text."""
    flat_ids = ids.flatten().fill_null(-1).to_numpy()
    is_known = (flat_ids >= 0) & (flat_ids < len(vocabulary.spellings))
    n_known = Ragged(
        is_known, lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
    ).sums()
    text_bytes = concat_token_bytes(
        vocabulary.spellings, Ragged(flat_ids[is_known], lengths_to_offsets(n_known))
    )
    return pa.array(
        [
            text.decode(errors="replace")
            for text in text_bytes.to_numpy(zero_copy_only=False)
        ],
        pa.string(),
    )


def encode(text: Column | str, vocabulary: Vocabulary, plain: bool = False) -> Column:
    """Encode the full text as token ids, without BOS or EOS tokens. Null or empty text yields an empty array."""
    return map_texts(
        text, Encoder(vocabulary, plain), "array<int>", BATCH_BYTES, _BATCH_ROWS
    )


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids to text, including special tokens. A null array yields an empty string.

    Null and unknown ids are skipped. Invalid UTF-8, e.g. when the ids end mid-character, is replaced with U+FFFD.
    """
    limit_arrow_batch_size(SparkSession.active())

    @arrow_udf("string")
    def decode_batch(id_lists: pa.Array) -> pa.Array:
        return decode_lists(vocabulary, id_lists)

    return decode_batch(as_column(ids).cast("array<long>"))


def with_round_trip(
    docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Add each text's ``token_ids`` and their ``decoded`` text, replacing columns with the same names.

    Null or empty text has no ids and decodes to an empty string, and no text is truncated. Merges of equal rank are
    applied leftmost first. Rows are encoded independently, so duplicate rows are preserved, other columns may
    contain nulls, and empty input produces empty output.
    """
    encoder = Encoder(vocabulary)

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = encoder(texts)
        return pa.StructArray.from_arrays(
            [ids, decode_lists(vocabulary, ids)], ["ids", "text"]
        )

    round_trip = map_texts(
        text_col,
        encode_and_decode,
        "struct<ids: array<int>, text: string>",
        BATCH_BYTES,
        _BATCH_ROWS,
    )
    result = col("decoded")
    return docs.withColumn("decoded", round_trip).withColumns(
        {"token_ids": result["ids"], "decoded": result["text"]}
    )
