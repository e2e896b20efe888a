"""Compare token counts with the Hugging Face tokenizers library."""

import os
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from slotrank.llm import queries, token_counts
from slotrank.llm.ragged import iter_chunks
from slotrank.llm.token_counts import TokenCounter, load_merge_table, with_token_counts
from tests.llm.support import (
    documents,
    sorted_row_reprs,
    edge_case_rows,
    prose,
    read_sample_rows,
    with_clashing_columns,
)
from tests.support import final_plan

TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\x1c",
    "\x85",
    "\xa0",
    "\u2003",
    "\u3000",
    "\u180e",
    "\x00",
    "'s",
    "'ll",
    "'",
    "a",
]
TEXT_FRAGMENTS += [
    "aa",
    "The",
    "ing",
    "é",
    "語",
    "😀",
    "\u0558",
    "1",
    "½",
    "!",
    "=",
    "—",
    "<|endoftext|>",
    "<|endof",
]


@pytest.fixture(scope="module")
def table():
    return queries.standard_tokenizer()


@pytest.fixture(scope="module")
def library_count():
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE))
    )
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False).ids)


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=20).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_counts_match_library_on_arbitrary_text(table, library_count, texts):
    assert TokenCounter(table)(pa.array(texts)).tolist() == [
        library_count(text) for text in texts
    ]


def test_overlapping_pairs_merge_left_to_right(table, library_count):
    texts = [
        unit * length
        for unit in ("a", " ", "=", "ab", "0")
        for length in (*range(1, 40), 50_001)
    ]
    assert TokenCounter(table)(pa.array(texts)).tolist() == [
        library_count(text) for text in texts
    ]


@pytest.mark.parametrize("memory", [0, 2000, 2**23])
def test_word_cache_does_not_affect_later_batches(
    table, library_count, monkeypatch, memory
):
    monkeypatch.setattr(token_counts, "_MAX_REMEMBERED_BYTES", memory)
    counter = TokenCounter(table)
    for text in [*map(prose, range(10)), "", prose(0)]:
        assert counter(pa.array([text])).tolist() == [library_count(text)]


def test_invalid_utf8_counts_as_replacement_character(spark, table, library_count):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    counts_df = with_token_counts(spark.sql("SELECT string(X'61FF62') AS text"), table)
    assert counts_df.select("n_bytes", "n_tokens").first() == (
        5,
        library_count("a\ufffdb"),
    )


def test_edge_case_rows_are_counted_without_truncation(spark, table, library_count):
    counts_df = with_token_counts(
        with_clashing_columns(documents(spark, edge_case_rows())), table
    )
    expected = [
        (row[0], len((row[1] or "").encode()), library_count(row[1]), "extra")
        for row in edge_case_rows()
    ]
    assert sorted_row_reprs(
        counts_df.select("doc_id", "n_bytes", "n_tokens", "score").collect()
    ) == sorted_row_reprs(expected)
    assert with_token_counts(documents(spark, []), table).collect() == []


def test_job_counts_sample_corpus_without_shuffle(spark, small_tables, library_count):
    texts = {
        row["doc_id"]: row["text"]
        for row in read_sample_rows(small_tables, "documents")
    }
    expected = [
        (doc_id, len(text.encode()), n := library_count(text), n > 512)
        for doc_id, text in texts.items()
    ]
    counts_df = queries.token_counts(spark, small_tables)
    assert sorted_row_reprs(counts_df.collect()) == sorted_row_reprs(expected)
    assert (
        "Exchange" not in final_plan(counts_df)
        and final_plan(counts_df).count("by_chunk") == 1
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        load_merge_table(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_chunks_cover_all_rows_without_splitting_texts():
    texts = pa.array(["ab", "", "c" * 50, "d", "e", "f", "gh"])
    assert [(chunk.start, chunk.stop) for chunk in iter_chunks(texts, 4, 2)] == [
        (0, 2),
        (2, 3),
        (3, 5),
        (5, 7),
    ]
