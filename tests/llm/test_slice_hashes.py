"""Test batched XXH64 hashing against the xxhash library."""

import random

import numpy as np
import pytest
import xxhash

from slotrank.llm.slice_hashes import MAX_BATCHED_BYTES, xxh64_of_slices


def hash_slices(data, slices, seed):
    starts, ends = np.array(slices, np.int64).reshape(-1, 2).T
    return xxh64_of_slices(np.frombuffer(data, np.uint8), starts, ends, seed).tolist()


@pytest.mark.parametrize("seed", [0, 42, 2**64 - 1])
def test_matches_xxhash_for_every_slice_length_and_alignment(seed):
    data = random.Random(seed).randbytes(2 * MAX_BATCHED_BYTES)
    slices = [(start, end) for start in range(9) for end in range(start, len(data) + 1)]
    slices += [(start, len(data)) for start in range(len(data) + 1)]
    assert hash_slices(data, slices, seed) == [
        xxhash.xxh64_intdigest(data[start:end], seed) for start, end in slices
    ]


def test_handles_empty_slice_list_and_empty_buffer():
    assert hash_slices(b"", [], 42) == hash_slices(b"abc", [], 42) == []
    assert hash_slices(b"", [(0, 0)], 42) == [xxhash.xxh64_intdigest(b"", 42)]
