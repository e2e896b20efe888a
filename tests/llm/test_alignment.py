"""Test token alignment against a byte-by-byte reference that runs both tokenizer libraries on full texts."""

import hashlib
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from slotrank.llm import queries
from slotrank.llm.alignment import (
    COLUMNS,
    SIZE_COLUMNS,
    Aligner,
    count_links,
    with_link_support,
    with_alignment,
)
from slotrank.llm.merge_path import find_diagonal_crossings, find_overlaps
from slotrank.sources.staging import stage
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    sorted_row_reprs,
    edge_case_rows,
    read_sample_rows,
    with_clashing_columns,
)
from tests.support import final_plan

CUTS = st.sets(st.integers(1, 59)).map(lambda offsets: [0, *sorted(offsets), 60])


@pytest.fixture(scope="module")
def tokenizers():
    return queries.standard_tokenizer_pair()


@cache
def libraries():
    bpe = Tokenizer.from_file(str(queries.tokenizer_path()))
    bpe.encode_special_tokens = True
    return bpe, SentencePieceProcessor(
        model_file=str(queries.tokenizer_path(queries.PIECE_MODEL_FILE))
    )


def reference_links(a_offsets, b_offsets):
    positions = np.arange(a_offsets[-1])
    boundaries = (a_offsets, b_offsets, sorted({*a_offsets} & {*b_offsets}))
    return sorted(
        set(
            zip(
                *(
                    (np.searchsorted(offsets, positions, "right") - 1).tolist()
                    for offsets in boundaries
                )
            )
        )
    )


@cache
def plain_alignment(text):
    bpe, sp = libraries()
    text = text or ""
    encoded = bpe.encode(" " + text, add_special_tokens=False)
    b_ids = sp.encode(text)
    pieces = [
        (
            bytes([int(piece[1:-1], 16)])
            if sp.is_byte(token)
            else piece.replace("▁", " ").encode()
        )
        for token, piece in zip(b_ids, map(sp.id_to_piece, b_ids))
    ]
    if b"".join(pieces) != (" " + text).encode():
        return {
            **dict.fromkeys(SIZE_COLUMNS, 0),
            "groups": "",
            "a_ids": [],
            "b_ids": [],
            "links": [],
            "linked_ids": [],
        }
    a_ids = encoded.ids
    members = defaultdict(lambda: ({}, {}))
    links = reference_links(
        [0, *accumulate(map(len, encoded.tokens))], [0, *accumulate(map(len, pieces))]
    )
    for a_index, b_index, group in links:
        members[group][0][a_index], members[group][1][b_index] = str(
            a_ids[a_index]
        ), str(b_ids[b_index])
    groups = ";".join(
        "|".join(",".join(side.values()) for side in sides)
        for sides in members.values()
    )
    sizes = dict(zip(SIZE_COLUMNS, map(len, (a_ids, b_ids, members, links))))
    pairs = [a_ids[a_index] * 2**32 + b_ids[b_index] for a_index, b_index, _ in links]
    links = [dict(zip(("a", "b", "group"), link)) for link in links]
    return {
        **sizes,
        "groups": groups,
        "a_ids": a_ids,
        "b_ids": b_ids,
        "links": links,
        "linked_ids": pairs,
    }


def linked_ids(text):
    return [divmod(pair, 2**32) for pair in plain_alignment(text)["linked_ids"]]


def reference_counts(texts):
    counts = Counter(pair for text in texts for pair in linked_ids(text))
    max_counts = Counter()
    for (_, b_id), count in counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    return {
        pair: (count, count == max_counts[pair[1]]) for pair, count in counts.items()
    }


def reference_support(text, counts):
    stats = [counts.get(pair, (0, False)) for pair in linked_ids(text)]
    return (
        *map(plain_alignment(text).get, SIZE_COLUMNS),
        sum(is_best for _, is_best in stats),
        sum(count for count, _ in stats),
    )


@settings(deadline=None, database=None, max_examples=300)
@given(CUTS, CUTS, st.sampled_from([1, 2, 3, 7, 64, 200]))
def test_overlaps_match_bytewise_reference_for_any_chunk_size(
    a_offsets, b_offsets, chunk_size
):
    actual = find_overlaps(np.array(a_offsets), np.array(b_offsets), chunk_size)
    assert list(zip(*actual)) == reference_links(a_offsets, b_offsets)


@settings(deadline=None, database=None)
@given(CUTS, CUTS)
def test_diagonal_crossings_match_sequential_merge(a_ends, b_ends):
    merged = sorted([(end, "a") for end in a_ends] + [(end, "b") for end in b_ends])
    actual = find_diagonal_crossings(
        np.array(a_ends), np.array(b_ends), np.arange(len(merged) + 1)
    )
    assert actual.tolist() == [0, *accumulate(side == "a" for _, side in merged)]


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(EDGE_CASE_TEXTS, min_size=1, max_size=5))
def test_alignment_matches_reference_for_arbitrary_texts(tokenizers, texts):
    (aligned,) = Aligner(tokenizers)(pa.array(texts))
    assert pa.table(
        {name: getattr(aligned, name) for name in COLUMNS}
    ).to_pylist() == list(map(plain_alignment, texts))


def test_edge_case_rows_are_fully_aligned_in_one_pass(spark, tokenizers):
    rows = [*edge_case_rows(), (1, "not ▁ spelled")]
    actual = with_alignment(
        with_clashing_columns(documents(spark, rows)), tokenizers
    ).select("doc_id", "row", *COLUMNS)
    expected = [(row[0], "extra", *plain_alignment(row[1]).values()) for row in rows]
    assert sorted_row_reprs(
        row.values() for row in actual.toArrow().to_pylist()
    ) == sorted_row_reprs(expected)
    assert final_plan(actual.select(*SIZE_COLUMNS)).count("describe") == 1


@pytest.mark.parametrize("max_frequent_pairs", [0, 20, 2**21])
def test_link_support_is_independent_of_broadcast_limit(
    spark, tokenizers, max_frequent_pairs
):
    rows = [*edge_case_rows(), (1, "not ▁ spelled"), (2, "Rare words: 語 and 😀 tie.")]
    docs = with_clashing_columns(documents(spark, rows))
    counts = reference_counts(row[1] for row in rows)
    aligned = stage(
        with_alignment(docs, tokenizers, [*SIZE_COLUMNS, "linked_ids"]), "aligned"
    )
    assert {row[:2]: row[2:] for row in count_links(aligned).collect()} == counts
    actual = with_link_support(aligned, None, max_frequent_pairs).select(
        "doc_id", "row", *SIZE_COLUMNS, "n_best", "count_sum"
    )
    expected = [(row[0], "extra", *reference_support(row[1], counts)) for row in rows]
    assert sorted_row_reprs(actual.collect()) == sorted_row_reprs(expected)


def test_handles_empty_input_and_unseen_pairs(spark, tokenizers):
    empty_df, one_row_df = (
        with_alignment(documents(spark, rows), tokenizers)
        for rows in ([], [(1, "a b")])
    )
    assert empty_df.collect() == with_link_support(empty_df).collect() == []
    assert with_link_support(one_row_df, count_links(empty_df)).select(
        "n_links", "n_best", "count_sum"
    ).collect() == [(2, 0, 0)]


def test_job_aligns_the_sample_corpus(spark, tiny_tables):
    texts = {
        row["doc_id"]: row["text"] for row in read_sample_rows(tiny_tables, "documents")
    }
    counts = reference_counts(texts.values())
    expected = [
        (
            doc_id,
            *reference_support(text, counts),
            hashlib.sha256(plain_alignment(text)["groups"].encode()).hexdigest(),
        )
        for doc_id, text in texts.items()
    ]
    assert sorted_row_reprs(
        queries.token_alignments(spark, tiny_tables).collect()
    ) == sorted_row_reprs(expected)


def test_job_returns_empty_digest_for_text_without_tokens(spark, tmp_path):
    documents(spark, [(1, None), (2, ""), (3, "a▁b")]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert {
        row[1:] for row in queries.token_alignments(spark, str(tmp_path)).collect()
    } == {(0, 0, 0, 0, 0, 0, "")}
