"""Synthetic corpora and helpers for testing the corpus operators."""

import random
import re
import string
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import strategies as st
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import final_plan

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

# Synthetic languages, each with a distinct set of syllables.
SYLLABLES = {
    "aa": ["ka", "to", "mi", "su", "ne", "ra", "ki", "no"],
    "bb": ["sch", "ber", "ung", "ein", "lö", "ver", "zu", "ach"],
    "cc": ["при", "во", "ста", "ни", "ко", "ло", "де", "мы"],
}

# Output and intermediate column names used by the operators.
CLASHING_NAMES = """
    code component_id count detections fingerprint gram group host keep labels lang_pred n_bytes n_tokens n_words
    path perplexity position root row rule score shard text_digest verdict words
    count_sum decoded digest fails_0 good groups id kept links n_a n_best pair part prefix rare_pairs token_ids
""".split()

# Tokenizer edge cases: whitespace variants, contractions, rare characters and special tokens.
_EDGE_CASE_FRAGMENTS = [
    " ",
    " ",
    "  ",
    "\n",
    "\t",
    "\x1c",
    "\x85",
    "\xa0",
    "\u2003",
    "\u3000",
    "\x00",
    "'s",
    "'ll",
    "'",
    "a",
]
_EDGE_CASE_FRAGMENTS += [
    "aa",
    "The",
    "ing",
    "é",
    "語",
    "😀",
    "\u0558",
    "1",
    "½",
    "=",
    "—",
    "▁",
]
_EDGE_CASE_FRAGMENTS += ["<|endoftext|>", "<|endof", "<s>", "<0x41>"]
EDGE_CASE_TEXTS = st.text() | st.lists(
    st.sampled_from(_EDGE_CASE_FRAGMENTS), max_size=20
).map("".join)

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER)


def reference_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def prose(seed: int, n_words: int = 80, lang: str = "aa") -> str:
    rng = random.Random(seed)
    return (
        " ".join(
            "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
            for _ in range(n_words)
        )
        + "."
    )


def make_near_duplicate(text: str, seed: int, fraction: float = 0.02) -> str:
    """Return the text with a randomly chosen ``fraction`` of its words replaced."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), round(fraction * len(words))):
        words[index] = "".join(rng.choices(SYLLABLES["aa"], k=2))
    return " ".join(words)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from (doc_id, text, lang, source) tuples. Trailing fields may be omitted."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in rows], DOCUMENTS_SCHEMA
    )
    return spark.createDataFrame(table).coalesce(2)


def edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, empty, blank and very long texts, and duplicate rows and ids."""
    return [
        (9001, None, "aa", "s"),
        (9002, "", None, None),
        (9003, " \t\n", "aa", "s"),
        (9004, prose(9004, 60_000), "aa", None),
        (9005, prose(9005), None, "s"),
        (9005, prose(9005), None, "s"),
        (9005, prose(9006), "aa", "t"),
        (None, prose(9007), "aa", "s"),
        (None, None, None, None),
    ]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    extra_columns = [
        name for name in [*CLASHING_NAMES, "odd. name"] if name not in df.columns
    ]
    return df.withColumns(dict.fromkeys(extra_columns, lit("extra")))


def read_sample_rows(folder: str, table: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def sorted_row_reprs(rows: Iterable) -> list[str]:
    return sorted(repr(tuple(row)) for row in rows)


def uses_python_udf(df: DataFrame) -> bool:
    return bool(re.search("Python|Pandas|InArrow", final_plan(df)))
