"""Test BPE encoding and decoding against the ``tokenizers`` library and a naive pairwise merge."""

import hashlib
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from slotrank.llm import queries
from slotrank.llm.bpe import (
    Encoder,
    Vocabulary,
    decode,
    decode_lists,
    encode,
    load_vocabulary,
    with_round_trip,
)
from slotrank.llm.word_cache import WordCache
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    sorted_row_reprs,
    edge_case_rows,
    read_sample_rows,
    with_clashing_columns,
)
from tests.support import final_plan

BYTES = [bytes([byte]) for byte in range(256)]


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary(queries.tokenizer_path())


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(queries.tokenizer_path()))


def encode_with_library(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def reference_bpe_merge(merges, word):
    ranks = {merge[:2]: rank for rank, merge in enumerate(merges)}
    tokens = list(word)
    while candidates := [
        (ranks[pair], index)
        for index, pair in enumerate(zip(tokens, tokens[1:]))
        if pair in ranks
    ]:
        rank, index = min(candidates)
        tokens[index : index + 2] = [merges[rank][2]]
    return tokens


@settings(deadline=None, database=None, max_examples=400)
@given(st.lists(EDGE_CASE_TEXTS, min_size=1, max_size=5))
def test_encoding_matches_library_and_round_trips(vocabulary, library, texts):
    ids = Encoder(vocabulary)(pa.array(texts))
    assert ids.tolist() == [encode_with_library(library, text) for text in texts]
    assert decode_lists(vocabulary, ids).tolist() == texts


@pytest.mark.parametrize("seed", range(40))
def test_encoding_matches_reference_for_random_merge_rules(seed):
    """Cover unreachable merge rules and the overlapping merges caused by runs of a single letter."""
    rng = random.Random(seed)
    token_bytes = list(BYTES)
    token_ids = list(b"abc")
    merges = []
    while len(merges) < 30:
        left, right = rng.choices(
            token_ids, [1 / len(token_bytes[token]) ** 2 for token in token_ids], k=2
        )
        if token_bytes[left] + token_bytes[right] not in token_bytes:
            merges.append((left, right, len(token_bytes)))
            token_ids.append(len(token_bytes))
            token_bytes.append(token_bytes[left] + token_bytes[right])
    words = [bytes(rng.choices(b"aaabbc", k=rng.randrange(25))) for _ in range(200)]
    actual = Vocabulary(token_bytes, merges, {}).encode_pre_tokens(pa.array(words))
    assert actual.tolist() == [reference_bpe_merge(merges, word) for word in words]


def test_rejects_merge_rule_with_forward_reference():
    with pytest.raises(ValueError, match="before it is made"):
        Vocabulary(
            [*BYTES, b"ab", b"abc"],
            [(256, ord("c"), 257), (ord("a"), ord("b"), 256)],
            {},
        )


def test_encodes_contiguous_runs_of_any_length(vocabulary, library):
    texts = [
        unit * length
        for unit in ("a", " ", "=", "ab", "0", "語")
        for length in (*range(1, 70), 50_001)
    ]
    texts.append("".join(random.Random(0).choices("etaoinshr", k=500_000)))
    assert Encoder(vocabulary)(pa.array(texts)).tolist() == [
        encode_with_library(library, text) for text in texts
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.integers(0, 300) | st.integers(0, 50_300), max_size=12),
        min_size=1,
        max_size=4,
    )
)
def test_decoding_matches_library_for_arbitrary_ids(vocabulary, library, id_lists):
    actual = decode_lists(vocabulary, pa.array(id_lists, pa.list_(pa.int32())))
    assert actual.tolist() == [
        library.decode(ids, skip_special_tokens=False) for ids in id_lists
    ]


@pytest.mark.parametrize("max_bytes, n_tokenized", [(0, 7), (2**20, 4)])
def test_results_are_independent_of_cache_size(max_bytes, n_tokenized):
    cache_misses = []

    def compute_lengths(words):
        cache_misses.extend(words)
        return pa.array(map(len, words.tolist()), pa.int64())

    cache = WordCache(compute_lengths, max_bytes)
    for words in (["a", "bb"], ["ccc", "a"], [], ["bb", "dddd", "ccc"]):
        assert cache(pa.array(words, pa.string())).tolist() == list(map(len, words))
    assert len(cache_misses) == n_tokenized


def test_column_functions_handle_special_tokens_and_invalid_ids(spark, vocabulary):
    docs = documents(spark, [(1, "a<|endoftext|>")])
    special_ids, plain_ids = docs.select(
        encode("text", vocabulary), encode("text", vocabulary, plain=True)
    ).first()
    assert special_ids == [64, 50256] and len(plain_ids) > 2
    rows = [(plain_ids,), (None,), ([],), ([64, None, -1, 2**40, 50256],)]
    decoded = (
        spark.createDataFrame(rows, "ids array<long>")
        .select(decode("ids", vocabulary))
        .collect()
    )
    assert [row[0] for row in decoded] == ["a<|endoftext|>", "", "", "a<|endoftext|>"]


def test_edge_case_rows_are_fully_encoded(spark, vocabulary, library):
    actual = with_round_trip(
        with_clashing_columns(documents(spark, edge_case_rows())), vocabulary
    )
    expected = [
        (row[0], encode_with_library(library, row[1]), row[1] or "", "extra")
        for row in edge_case_rows()
    ]
    assert sorted_row_reprs(
        actual.select("doc_id", "token_ids", "decoded", "score").collect()
    ) == sorted_row_reprs(expected)
    assert with_round_trip(documents(spark, []), vocabulary).collect() == []


def test_job_encodes_the_sample_corpus_once_and_without_a_shuffle(
    spark, small_tables, library
):
    expected = []
    for row in read_sample_rows(small_tables, "documents"):
        ids = encode_with_library(library, row["text"])
        texts = ",".join(map(str, ids)), library.decode(ids, skip_special_tokens=False)
        expected.append(
            (
                row["doc_id"],
                len(ids),
                *(hashlib.sha256(text.encode()).hexdigest() for text in texts),
            )
        )
    actual = queries.token_round_trips(spark, small_tables)
    assert sorted_row_reprs(actual.collect()) == sorted_row_reprs(expected)
    assert (
        "Exchange" not in final_plan(actual)
        and final_plan(actual).count("by_chunk") == 1
    )
