"""Vectorized XXH64 over many slices of one buffer, following the public xxHash specification.

A corpus has about as many shingles as words, and the overhead of a library call exceeds the cost of hashing so few
bytes. Each step of the algorithm therefore runs as one array operation over all the slices that need it.
"""

import numpy as np
import xxhash

# Longer slices amortize the call overhead, so they are hashed individually by the library.
MAX_BATCHED_BYTES = 256

# The five primes from the specification.
_P1 = np.uint64(0x9E3779B185EBCA87)
_P2 = np.uint64(0xC2B2AE3D27D4EB4F)
_P3 = np.uint64(0x165667B19E3779F9)
_P4 = np.uint64(0x85EBCA77C2B2AE63)
_P5 = np.uint64(0x27D4EB2F165667C5)

_STRIPE_BYTES = 32


def _rotate_left(words: np.ndarray, bits: int) -> np.ndarray:
    rotated = words << bits
    rotated |= words >> 64 - bits
    return rotated


def _xxh64_round(lanes: np.ndarray, accumulators: np.ndarray | int = 0) -> np.ndarray:
    return _rotate_left(accumulators + lanes * _P2, 31) * _P1


def _consume_stripes(
    lanes: np.ndarray, starts: np.ndarray, lengths: np.ndarray, seed: int
) -> np.ndarray:
    """Return the hash state after consuming all full stripes. Each slice must contain at least one."""
    seeds = np.full(len(starts), seed, np.uint64)
    accumulators = [seeds + _P1 + _P2, seeds + _P2, seeds, seeds - _P1]
    for consumed in range(0, lengths.max(initial=0) - _STRIPE_BYTES + 1, _STRIPE_BYTES):
        active = np.flatnonzero(lengths >= consumed + _STRIPE_BYTES)
        offsets = starts[active] + consumed
        for lane, acc in enumerate(accumulators):
            acc[active] = _xxh64_round(lanes[offsets + 8 * lane], acc[active])
    state = sum(map(_rotate_left, accumulators, (1, 7, 12, 18)))
    for acc in accumulators:
        state = (state ^ _xxh64_round(acc)) * _P1 + _P4
    return state


def _xxh64_batch(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, seed: int
) -> np.ndarray:
    # Element i holds the eight bytes starting at offset i.
    lanes = np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )
    state = np.full(len(starts), seed, np.uint64) + _P5
    active = np.flatnonzero(lengths >= _STRIPE_BYTES)
    state[active] = _consume_stripes(lanes, starts[active], lengths[active], seed)
    state += lengths.astype(np.uint64)

    ends = starts + lengths
    remaining = lengths & (_STRIPE_BYTES - 1)
    for consumed in (0, 8, 16):
        active = np.flatnonzero(remaining >= consumed + 8)
        state[active] = (
            _rotate_left(
                state[active]
                ^ _xxh64_round(lanes[(ends - remaining)[active] + consumed]),
                27,
            )
            * _P1
            + _P4
        )
    active = np.flatnonzero(remaining & 4 != 0)
    remaining = remaining & 3
    offsets = ends - remaining
    state[active] = (
        _rotate_left(
            state[active] ^ (lanes[offsets[active] - 4] & 0xFFFFFFFF) * _P1, 23
        )
        * _P2
        + _P3
    )
    for consumed in range(3):
        active = np.flatnonzero(remaining > consumed)
        state[active] = (
            _rotate_left(state[active] ^ data[offsets[active] + consumed] * _P5, 11)
            * _P1
        )

    for shift, factor in ((33, _P2), (29, _P3)):
        state ^= state >> shift
        state *= factor
    return state ^ state >> 32


def xxh64_of_slices(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int
) -> np.ndarray:
    """Return the unsigned hash of ``data[start:end]`` for each start and end. Slices may overlap or be empty."""
    is_long = ends - starts > MAX_BATCHED_BYTES
    hashes = _xxh64_batch(data, starts, np.where(is_long, 0, ends - starts), seed)
    for index in np.flatnonzero(is_long):
        hashes[index] = xxhash.xxh64_intdigest(data[starts[index] : ends[index]], seed)
    return hashes
