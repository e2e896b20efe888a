"""Test SimHash fingerprints, the Gray code index and connected components against brute-force pairwise comparison."""

import random
import re

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from slotrank.llm import gray_index, queries
from slotrank.llm.components import connected_components
from slotrank.llm.gray_index import (
    build_index,
    find_close_pairs,
    gray_rank,
    spanning_links,
)
from slotrank.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tests.llm.support import (
    ascii_lower,
    documents,
    sorted_row_reprs,
    edge_case_rows,
    prose,
    read_sample_rows,
    with_clashing_columns,
)


def reference_simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def brute_force_groups(codes, radius):
    """Return the smallest index in each code's connected component, linking codes within the Hamming radius."""
    codes = np.array(codes, np.uint64)
    adjacency = np.bitwise_count(codes[:, None] ^ codes) <= radius
    groups = np.arange(len(codes))
    while (
        (next_groups := np.where(adjacency, groups, len(codes)).min(axis=1)) != groups
    ).any():
        groups = next_groups
    return groups.tolist()


def expected_groups(rows):
    codes = [reference_simhash(row[1]) for row in rows]
    groups = brute_force_groups(codes, 4)
    id_group_pairs = sorted(
        ((row[0], group) for row, group in zip(rows, groups) if row[0] is not None),
        reverse=True,
    )
    min_id_by_group = {group: doc_id for doc_id, group in id_group_pairs}
    return [
        (row[0], code, min_id_by_group.get(group))
        for row, code, group in zip(rows, codes, groups)
    ]


def clustered_codes(seed, n_codes, n_bits=64):
    """Generate clustered codes by random walks from a few starting codes, flipping a few bits per step."""
    rng = random.Random(seed)
    codes = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(3))]
    while len(codes) < n_codes:
        codes.append(
            rng.choice(codes)
            ^ sum(1 << bit for bit in rng.sample(range(n_bits), rng.randint(1, 6)))
        )
    return sorted(set(codes))


@settings(deadline=None, database=None, max_examples=40)
@given(
    st.integers(0, 1000), st.integers(5, 300), st.integers(1, 300), st.integers(0, 6)
)
def test_close_pairs_match_brute_force_within_each_tree(
    seed, n_codes, tree_size, radius
):
    codes = np.array(clustered_codes(seed, n_codes), np.uint64)
    tree_ids = np.arange(len(codes)) // tree_size
    actual = sorted(
        pair
        for batch in find_close_pairs(codes, tree_ids, radius)
        for pair in np.column_stack(batch).tolist()
    )
    is_close = (np.bitwise_count(codes[:, None] ^ codes) <= radius) & (
        tree_ids[:, None] == tree_ids
    )
    assert actual == np.argwhere(np.tril(is_close, -1)).tolist()


def test_shared_bits_are_stored_once_in_highest_common_node():
    root, inner, leaves = build_index(
        np.arange(0xF0, 0xF8, dtype=np.uint64), np.zeros(8, int)
    )
    assert (root.masks.tolist(), inner.masks.tolist(), leaves.masks.tolist()) == (
        [2**64 - 8],
        [4, 4],
        [3] * 8,
    )


def test_gray_rank_sorts_in_reflected_gray_code_order(spark):
    ranks = np.array([0, 1, 2, 3, 77, 2**63 - 1, 2**63, 2**64 - 1], np.uint64)
    codes = (ranks ^ ranks >> np.uint64(1)).view(np.int64).tolist()
    codes_df = spark.createDataFrame([(code,) for code in sorted(codes)], "code long")
    assert [
        row.code for row in codes_df.orderBy(gray_rank(col("code"))).collect()
    ] == codes


@pytest.mark.parametrize(
    ("radius", "n_bits", "max_group_rows"), [(4, 64, 10_000), (4, 64, 60), (2, 9, 3)]
)
def test_splitting_dense_groups_preserves_connectivity(
    spark, monkeypatch, radius, n_bits, max_group_rows
):
    monkeypatch.setattr(gray_index, "_BATCH_ROWS", 50)
    monkeypatch.setattr(gray_index, "_FRONTIER_ROWS", 500)
    unsigned_codes = clustered_codes(radius, 700, n_bits)
    codes = np.array(unsigned_codes, np.uint64).view(np.int64).tolist()
    edges_df = spanning_links(
        spark.createDataFrame([(code,) for code in codes], "code long"),
        radius,
        max_group_rows,
    )
    roots = dict(connected_components(edges_df).collect())
    actual = [roots.get(code, code) for code in codes]
    assert [actual.index(root) for root in actual] == brute_force_groups(
        unsigned_codes, radius
    )


def test_connected_components_of_long_chain_and_star_graph(spark):
    chain = random.Random(0).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((5000, leaf) for leaf in range(1000, 1500)),
        (7, 7),
        (None, 9000),
        (1000, 5000),
    ]
    roots = dict(
        connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    )
    assert roots == dict.fromkeys(range(1, 200), 0) | dict.fromkeys(
        [*range(1001, 1500), 5000], 1000
    )


@pytest.fixture(scope="module")
def corpus():
    original = prose(0, 1500)
    duplicates = [(50 - i, f"{original} {prose(i, 2)}") for i in range(30)]
    short_rows = [
        (60, "A b"),
        (61, "a\t\x0bB\r\n"),
        (62, "É b"),
        (63, "é b"),
        (64, "a\xa0b"),
        (65, "a b c d e"),
    ]
    return [*duplicates, (None, original), *short_rows, *edge_case_rows()]


def test_groups_match_reference_on_near_duplicates_and_edge_cases(spark, corpus):
    groups = near_duplicate_groups(
        with_clashing_columns(documents(spark, corpus))
    ).collect()
    actual = [(row.doc_id, row.fingerprint % 2**64, row.component_id) for row in groups]
    assert sorted_row_reprs(actual) == sorted_row_reprs(expected_groups(corpus))
    assert near_duplicate_groups(documents(spark, [])).collect() == []


def test_deduplication_keeps_one_row_per_group(spark, corpus):
    docs_df = with_clashing_columns(documents(spark, corpus))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert (
        deduplicated_df.columns == docs_df.columns
        and deduplicated_df.exceptAll(docs_df).isEmpty()
    )
    ids = [row.doc_id for row in deduplicated_df.orderBy("doc_id").collect()]
    assert ids == [None, 21, 60, *range(62, 66), 9001, 9004, 9005, 9005]


def test_job_matches_reference_on_sample_corpus(spark, small_tables):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_sample_rows(small_tables, "documents")
    ]
    expected = [
        (doc_id, f"{code:016x}", component_id)
        for doc_id, code, component_id in expected_groups(rows)
    ]
    assert sorted_row_reprs(
        queries.near_duplicates(spark, small_tables).collect()
    ) == sorted_row_reprs(expected)
