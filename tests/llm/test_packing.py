"""Test sequence packing against a brute-force best-fit reference and check its invariants."""

import random
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from slotrank.llm import queries
from slotrank.llm.packing import pack_best_fit, pack_documents
from tests.llm.support import sorted_row_reprs, with_clashing_columns

BIT = st.sampled_from([0, 1, 2, 4, 2**70])


def reference_best_fit(pieces, capacity, max_per_source):
    sequences, placements = [], []
    for size, source, cluster in pieces:
        candidates = [
            (capacity - sum(piece[0] for piece in sequence), sequence_id)
            for sequence_id, sequence in enumerate(sequences)
            if sum(piece[0] for piece in sequence) + size <= capacity
            and not (cluster and any(piece[2] == cluster for piece in sequence))
            and not (
                source
                and sum(piece[1] == source for piece in sequence) == max_per_source
            )
        ]
        remaining, sequence_id = min(candidates, default=(capacity, len(sequences)))
        sequences += [[]] * (sequence_id == len(sequences))
        sequences[sequence_id].append((size, source, cluster))
        placements.append((sequence_id, capacity - remaining))
    return placements


def make_token_counts_df(spark, rows):
    return spark.createDataFrame(
        rows, "doc_id long, n_tokens long, source string, cluster long"
    ).coalesce(2)


def assert_valid_packing(pieces, capacity, max_per_source=1):
    """Assert the packing invariants and return the fraction of total sequence capacity used."""
    sequences = defaultdict(list)
    for piece in sorted(
        (piece for piece in pieces if piece.n_tokens),
        key=lambda piece: piece.sequence_offset,
    ):
        sequence = sequences[piece.sequence_id]
        assert (
            piece.sequence_offset
            == sum(other.n_tokens for other in sequence)
            <= capacity - piece.n_tokens
        )
        assert piece.cluster is None or piece.cluster not in [
            other.cluster for other in sequence
        ]
        assert (
            piece.source is None
            or [other.source for other in sequence].count(piece.source)
            != max_per_source
        )
        sequence.append(piece)
    assert None not in sequences
    return sum(piece.n_tokens for piece in pieces) / (capacity * len(sequences))


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(1, 10), BIT, BIT), min_size=1, max_size=40),
    st.sampled_from([1, 2, None]),
)
def test_best_fit_matches_reference(pieces, max_per_source):
    assert pack_best_fit(
        *map(list, zip(*pieces)), 10, max_per_source
    ) == reference_best_fit(pieces, 10, max_per_source)


def test_shards_are_balanced_under_source_and_cluster_skew(spark):
    rng = random.Random(0)
    rows = [
        (
            doc_id,
            rng.randint(1, 250),
            "hot" if doc_id % 3 == 0 else f"s{doc_id % 20}",
            doc_id if doc_id % 4 else -1,
        )
        for doc_id in range(3000)
    ]
    pieces = pack_documents(
        make_token_counts_df(spark, rows), 100, shard_pieces=500
    ).collect()
    assert assert_valid_packing(pieces, 100) > 0.95
    assert max(Counter(piece.sequence_id >> 32 for piece in pieces).values()) < 600
    expected = [
        (doc_id, start, min(100, size - start))
        for doc_id, size, *_ in rows
        for start in range(0, size, 100)
    ]
    assert (
        sorted((piece.doc_id, piece.token_start, piece.n_tokens) for piece in pieces)
        == expected
    )
    reshuffled_df = pack_documents(
        make_token_counts_df(spark, rows[::-1]).repartition(5), 100, shard_pieces=500
    )
    assert sorted_row_reprs(reshuffled_df.collect()) == sorted_row_reprs(pieces)


def test_preserves_duplicate_rows_exceeding_shard_size(spark):
    rows = [(7, 30, None, None)] * 1001 + [(8, 5, None, None)] * 100
    pieces = pack_documents(
        make_token_counts_df(spark, rows), 100, shard_pieces=100
    ).collect()
    assert Counter(piece.doc_id for piece in pieces) == {7: 1001, 8: 100}
    assert assert_valid_packing(pieces, 100) > 0.85
    assert max(Counter(piece.sequence_id >> 32 for piece in pieces).values()) < 130


def test_merges_underfilled_sequences_across_shards(spark):
    rng = random.Random(0)
    rows = [(doc_id, rng.randint(1, 60), None, None) for doc_id in range(3000)] + [
        (3000, 0, None, None)
    ]
    pieces = pack_documents(
        make_token_counts_df(spark, rows), 100, shard_pieces=100
    ).collect()
    assert sorted((piece.doc_id, piece.n_tokens) for piece in pieces) == [
        row[:2] for row in rows
    ]
    assert_valid_packing(pieces, 100)
    tokens_by_sequence = Counter()
    for piece in pieces:
        tokens_by_sequence[piece.sequence_id] += piece.n_tokens
    assert sum(0 < n_tokens <= 50 for n_tokens in tokens_by_sequence.values()) <= 1


def test_handles_edge_case_rows(spark):
    rows = [
        (1, 0, "a", 1),
        (2, None, "a", 2),
        *[(3, 4, None, None)] * 2,
        (None, 2, "a", 3),
        (4, 20, "a", 4),
    ]
    pieces = pack_documents(
        with_clashing_columns(make_token_counts_df(spark, rows)), 10
    ).collect()
    assert assert_valid_packing(pieces, 10) == 1
    expected = [
        (1, 0, None),
        (2, 0, None),
        (4, 10, 0),
        (4, 10, 1),
        (3, 4, 2),
        (3, 4, 2),
        (None, 2, 2),
    ]
    assert sorted_row_reprs(
        (p.doc_id, p.n_tokens, p.sequence_id) for p in pieces
    ) == sorted_row_reprs(expected)
    assert pack_documents(make_token_counts_df(spark, []), 10).collect() == []
    with pytest.raises(ValueError):
        pack_documents(make_token_counts_df(spark, rows), 0)


def test_job_packs_every_token_and_separates_near_duplicates(spark, small_tables):
    pieces = queries.packed_sequences(spark, small_tables).collect()
    tokens_by_doc = Counter()
    for piece in pieces:
        tokens_by_doc[piece.doc_id] += piece.n_tokens
    assert dict(tokens_by_doc) == {
        row.doc_id: row.n_tokens
        for row in queries.token_counts(spark, small_tables).collect()
    }
    assert assert_valid_packing(pieces, 2048) > 0.98
    assert len({piece.cluster for piece in pieces}) < len(tokens_by_doc)


@pytest.mark.parametrize("max_per_source", [1, None])
def test_job_matches_reference_best_fit(spark, tiny_tables, max_per_source):
    pieces = queries.packed_sequences(
        spark, tiny_tables, max_per_source=max_per_source
    ).collect()
    pieces.sort(key=lambda piece: (-piece.n_tokens, piece.doc_id, piece.piece))
    reference_input = [
        (piece.n_tokens, piece.source, str(piece.cluster)) for piece in pieces
    ]
    assert [piece[-2:] for piece in pieces] == reference_best_fit(
        reference_input, 2048, max_per_source
    )
    assert assert_valid_packing(pieces, 2048, max_per_source) > 0.95
