"""Word-level caching, so that a task tokenizes each distinct word only once.

Subword tokenizers start a new token at a single space, so a text's token ids are the concatenated ids of its words.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from slotrank.llm.ragged import Ragged, lengths_to_offsets
from slotrank.llm.token_counts import MAY_BEGIN_SPACE

MAX_CACHED_BYTES = 2**25

_SPACE = ord(" ")


def as_lists(sequences: Ragged) -> pa.ListArray:
    return pa.ListArray.from_arrays(sequences.offsets, sequences.data)


def as_binary(sequences: Ragged) -> pa.LargeBinaryArray:
    """Return a zero-copy Arrow view of byte sequences."""
    buffers = [None, pa.py_buffer(sequences.offsets), pa.py_buffer(sequences.data)]
    return pa.Array.from_buffers(pa.large_binary(), len(sequences.offsets) - 1, buffers)


class Words(NamedTuple):
    """Dictionary-encoded words: text ``i`` is the ``distinct`` words at indices ``places[offsets[i]:offsets[i + 1]]``."""

    distinct: pa.Array
    places: pa.Array
    offsets: np.ndarray

    @classmethod
    def of(cls, words: pa.Array, offsets: np.ndarray) -> "Words":
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices, offsets)

    def of_texts(self, rows: slice) -> "Words":
        offsets = self.offsets[rows.start : rows.stop + 1]
        return Words(
            self.distinct, self.places[offsets[0] : offsets[-1]], offsets - offsets[0]
        )

    def joined(self, token_ids: pa.ListArray) -> Ragged:
        """Assemble each text's token ids from those of the distinct words."""
        ids_by_position = token_ids.take(self.places)
        return Ragged(
            ids_by_position.flatten().to_numpy(),
            lengths_to_offsets(ids_by_position.value_lengths().to_numpy())[
                self.offsets
            ],
        )


def split_words(texts: Ragged, no_split_bytes: bytes = b"") -> Words:
    """Split UTF-8 texts before each single space, unless whitespace or a byte in ``no_split_bytes`` follows it."""
    data, offsets = texts
    prevents_split = MAY_BEGIN_SPACE | np.isin(np.arange(256), list(no_split_bytes))
    space_positions = 1 + np.flatnonzero(data[1:-1] == _SPACE)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[space_positions] = (
        data[space_positions - 1] != _SPACE
    ) & ~prevents_split[data[space_positions + 1]]
    is_boundary[offsets - 1] = False
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return Words.of(
        as_binary(Ragged(data, boundaries)).view(pa.large_string()),
        np.searchsorted(boundaries, offsets),
    )


class WordCache:
    """Memoizes ``tokenize`` per word. The cache is reset once it exceeds ``max_bytes``."""

    def __init__(
        self,
        tokenize: Callable[[pa.Array], pa.Array],
        max_bytes: int = MAX_CACHED_BYTES,
    ):
        self._tokenize = tokenize
        self._max_bytes = max_bytes
        self._words = self._results = None

    def __call__(self, distinct_words: pa.Array) -> pa.Array:
        if (
            self._words is None
            or self._words.nbytes + self._results.nbytes > self._max_bytes
        ):
            self._words, self._results = distinct_words, self._tokenize(distinct_words)
            return self._results
        input_indices = (
            pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        new_words = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        self._words = pa.concat_arrays([self._words, new_words])
        self._results = pa.concat_arrays([self._results, self._tokenize(new_words)])
        return self._results.take(cache_indices)
