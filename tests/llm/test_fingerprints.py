"""Test phrase parsing against a pure-Python reference and check its local consistency guarantee."""

import struct
from itertools import groupby

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from slotrank.llm import queries
from slotrank.llm.fingerprints import (
    MIN_PHRASE_BYTES,
    SKETCH_CELLS,
    fingerprint,
    fingerprint_similarity,
    parse_levels,
    phrase_signatures,
    with_fingerprints,
)
from slotrank.llm.ragged import utf8_bytes
from tests.llm.support import (
    documents,
    edge_case_rows,
    prose,
    read_sample_rows,
    with_clashing_columns,
)

TEXT = st.text(max_size=60) | st.text("ab", max_size=200)


def levels_of(*texts):
    return [
        list(zip(*(array.tolist() for array in level)))
        for level in parse_levels(utf8_bytes(pa.array(texts, pa.string())))
    ]


def reference_phrase_starts(symbols):
    """Find phrase starts by deterministic coin tossing on one text's (hash, start, end) symbols; adjacent hashes must differ."""
    colours = [signature for signature, _, _ in symbols]
    for _ in range(4):
        prev_colours = [colours[0] ^ 1, *colours]
        bits = [
            next(bit for bit in range(64) if (colour ^ prev) >> bit & 1)
            for colour, prev in zip(colours, prev_colours)
        ]
        colours = [2 * bit + (colour >> bit & 1) for colour, bit in zip(colours, bits)]
    assert max(colours) < 6
    minima = [
        i
        for i in range(2, len(colours) - 1)
        if colours[i - 1] > colours[i] < colours[i + 1]
    ]
    return [symbols[i][1] for i in [0, *minima]]


@settings(deadline=None, database=None)
@given(TEXT)
def test_each_level_covers_text_and_at_least_halves_phrase_count(text):
    size = len(text.encode())
    levels = levels_of(text)
    assert not size or len(levels[-1]) == 1
    for level in levels:
        assert [start for _, start, _ in level] + [size] == [0] + [
            end for _, _, end in level
        ]
    for children, parents in zip(levels, levels[1:]):
        assert 2 * len(parents) <= len(children)
        if len(list(groupby(signature for signature, _, _ in children))) == len(
            children
        ):
            assert [start for _, start, _ in parents] == reference_phrase_starts(
                children
            )


@settings(deadline=None, database=None)
@given(st.lists(TEXT, min_size=1, max_size=4))
def test_signatures_are_collision_free_and_independent_of_batching(texts):
    data = "".join(texts).encode()
    batched = [phrase for level in levels_of(*texts) for phrase in level]
    unbatched_signatures = [
        signature
        for text in texts
        for level in levels_of(text)
        for signature, _, _ in level
    ]
    assert sorted(signature for signature, _, _ in batched) == sorted(
        unbatched_signatures
    )
    assert len(
        {(signature, data[start:end]) for signature, start, end in batched}
    ) == len(set(unbatched_signatures))


@pytest.mark.parametrize("offset", range(1, 30, 3))
def test_shifting_a_passage_changes_few_phrases_per_level(offset):
    passage = prose(1, 2000)
    shifted_levels = levels_of(prose(2)[:offset] + passage + prose(offset))
    for original, shifted in zip(levels_of(passage), shifted_levels):
        assert (
            len(
                set(original)
                - {
                    (signature, start - offset, end - offset)
                    for signature, start, end in shifted
                }
            )
            <= 10
        )


def test_similarity_reflects_text_overlap(spark):
    first, second, third = (prose(seed, 1000, "bb") for seed in range(3))
    pairs = [
        (first, first),
        (None, ""),
        (first + second, second + first),
        (first + second, first + third),
    ]
    pairs += [(first, second), (first, ""), ("a" * 500, "a" * 501)]
    pairs_df = spark.createDataFrame(pairs, "a string, b string").coalesce(1)
    actual = [
        row[0]
        for row in pairs_df.select(
            fingerprint_similarity(fingerprint("a"), fingerprint("b"))
        ).collect()
    ]
    assert actual[:2] == [1, 1] and actual[-2:] == [0, 0]
    assert actual[2:5] == pytest.approx([1, 1 / 3, 0], abs=0.15)
    assert pairs_df.selectExpr("binary(NULL) AS a", "b").select(
        fingerprint_similarity("a", fingerprint("b"))
    ).first() == (None,)


def test_shared_signatures_locate_a_reused_passage(spark):
    texts = [
        prose(1) + prose(0, 300),
        prose(2, 33) + prose(0, 300) + prose(3),
        None,
        "short",
    ]
    signatures = phrase_signatures(
        with_clashing_columns(documents(spark, enumerate(texts)))
    ).collect()
    first, second = (
        {row.signature: row.start for row in signatures if row.doc_id == doc_id}
        for doc_id in (0, 1)
    )
    assert {first[sig] - second[sig] for sig in first.keys() & second.keys()} == {
        len(prose(1)) - len(prose(2, 33))
    }
    assert {row.doc_id for row in signatures} == {0, 1}


def test_handles_edge_case_rows(spark):
    rows = [*edge_case_rows(), (1, prose(9004, 60_000)[:-1] + "!"), (2, "a"), (3, "b")]
    result = with_fingerprints(with_clashing_columns(documents(spark, rows))).collect()
    pairs = {(row.text or "", bytes(row.fingerprint)) for row in result}
    assert len(result) == len(rows) and len(pairs) == len(dict(pairs)) == len(
        set(dict(pairs).values())
    )
    assert (
        not any(dict(pairs)[""])
        and with_fingerprints(documents(spark, [])).collect() == []
    )


def test_job_fingerprints_match_iff_texts_are_identical(spark, small_tables):
    texts = {
        row["doc_id"]: row["text"]
        for row in read_sample_rows(small_tables, "documents")
    }
    pairs = {
        (texts[doc_id], bytes(value))
        for doc_id, value in queries.document_fingerprints(
            spark, small_tables
        ).collect()
    }
    assert len(pairs) == len(set(texts.values())) == len({value for _, value in pairs})


def test_job_sketch_uses_min_phrase_signature_per_cell(spark, tiny_tables):
    actual = dict(queries.document_fingerprints(spark, tiny_tables).collect())
    for row in read_sample_rows(tiny_tables, "documents"):
        n_bytes = len(row["text"].encode())
        cells = [0] * SKETCH_CELLS
        phrases = [
            (signature, end - start)
            for level in levels_of(row["text"])
            for signature, start, end in level
        ]
        for signature, size in sorted(phrases, reverse=True):
            if size >= min(MIN_PHRASE_BYTES, n_bytes):
                cells[signature * SKETCH_CELLS >> 64] = signature % 0xFFFF + 1
        assert actual[row["doc_id"]] == struct.pack(
            f">Q{SKETCH_CELLS}H", phrases[-1][0], *cells
        )
