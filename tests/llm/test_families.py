"""Test the grouping of near-duplicate texts by family key."""

from collections import Counter

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from slotrank.llm.families import band_keys, family_keys, with_families
from tests.llm.support import make_near_duplicate, prose


def keys(texts):
    return family_keys(pa.array(texts)).to_pylist()


@settings(deadline=None, database=None)
@given(st.lists(st.text(max_size=60), min_size=1, max_size=6))
def test_keys_are_independent_of_other_texts_in_batch(texts):
    assert keys(texts) == [keys([text])[0] for text in texts]
    assert band_keys(pa.array(texts)).to_pylist() == [
        band_keys(pa.array([text]))[0].as_py() for text in texts
    ]


def test_most_near_duplicates_share_a_key():
    words = prose(0, 500).split()
    near_duplicates = [
        " ".join([*words[:index], "changed", *words[index + 1 :]])
        for index in range(500)
    ]
    assert max(Counter(keys(near_duplicates)).values()) > 450


def test_groups_near_duplicates_but_not_texts_sharing_only_a_header(spark):
    texts = [make_near_duplicate(prose(0, 300), seed) for seed in range(500)]
    texts += [f"{prose(1, 30)} {prose(seed, 200)}" for seed in range(500, 1000)]
    df = spark.createDataFrame(
        pa.table({"text_digest": range(1000), "bands": band_keys(pa.array(texts))})
    )
    families = [
        row.family for row in with_families(df).orderBy("text_digest").collect()
    ]
    assert families[:500] == [0] * 500
    assert len(families) == 1000 and len(set(families[500:]) - {0}) > 475


def test_most_texts_sharing_only_a_header_have_distinct_keys():
    assert (
        len(set(keys([f"{prose(0, 30)} {prose(seed, 200)}" for seed in range(1, 501)])))
        > 450
    )
