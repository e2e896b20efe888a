"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the table directory. The four filter stages
return input rows unchanged, including any extra columns; the last stage returns the packing assignments.
Null and empty texts are dropped in the first stage, and duplicate rows in the third. Nulls in other columns never
cause a row to be dropped, no text is truncated, and empty input produces empty output. A text exactly at a language
or quality threshold is kept, and chunks of equal size are packed in doc_id order.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from slotrank.llm.decontamination import drop_contaminated
from slotrank.llm.families import band_keys, with_families
from slotrank.llm.kneser_ney import fit_kneser_ney
from slotrank.llm.language_id import fit_language_model, keep_known_languages
from slotrank.llm.packing import pack_documents
from slotrank.llm.quality import drop_low_quality, trusted_texts
from slotrank.llm.queries import read_table, standard_tokenizer
from slotrank.llm.ragged import map_texts
from slotrank.llm.selection import text_digest
from slotrank.llm.simhash import drop_near_duplicates
from slotrank.llm.token_counts import token_count
from slotrank.sources.staging import new_folder, scratch, stage


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents identified as one of the languages present in the ``lang`` column."""
    return keep_known_languages(docs, fit_language_model(docs))


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop per-language perplexity outliers, using a model trained on the documents labelled as good."""
    return drop_low_quality(
        docs, fit_kneser_ney(trusted_texts(docs, read_table(spark, sf_dir, "labels")))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each group of near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with benchmark passages."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(
    spark: SparkSession, docs: DataFrame, sf_dir: str, max_per_source: int | None = 1
) -> DataFrame:
    """Pack all tokens into sequences. Near duplicates missed by SimHash are clustered and never share a sequence."""
    n_tokens = token_count("text", standard_tokenizer())
    bands = map_texts("text", band_keys, "array<long>")
    doc_stats = docs.select(
        "doc_id",
        "source",
        text_digest(),
        n_tokens.alias("n_tokens"),
        bands.alias("bands"),
    )
    clustered = with_families(stage(doc_stats, "sized-documents")).withColumnRenamed(
        "family", "cluster"
    )
    return pack_documents(clustered, max_per_source=max_per_source)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language_id", filter_language),
    ("quality", filter_quality),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, max_per_source: int | None = 1) -> DataFrame:
    """Run all stages on ``documents``. Each stage's output is written to the shared folder as Parquet and read back.

    A stage's intermediate tables are deleted as soon as its output is written. A corpus with few sources needs a
    higher ``max_per_source``, or None, to fill its sequences.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage_fn in STAGES:
        output_path = new_folder(spark, name)
        step = (
            partial(pack, max_per_source=max_per_source)
            if stage_fn is pack
            else stage_fn
        )
        with scratch(spark):
            step(spark, docs, sf_dir).write.parquet(output_path)
        docs = spark.read.parquet(output_path)
    return docs
