"""Finding licence statements with ordered signature rules, with built-in functions only.

A text's words are first looked up in the rules' keywords, and only the rules that this admits are run. Where
detections overlap, the one of higher priority wins; at equal priority, one that contains the other; and for the
same span, the earlier rule. So "CC BY-NC-SA" is not also reported as "CC BY-NC". The scan shuffles nothing, and
its work per text is linear in the text and in the number of detections.
"""

from collections.abc import Sequence
from importlib.resources import files
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    exists,
    flatten,
    greatest,
    lit,
    regexp_like,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from slotrank.llm.expressions import constant, indices, let, normalized_words

# The priority of each kind of evidence, which is also the confidence in it, in percent.
PRIORITIES = {"tag": 99, "text": 95, "link": 90, "version": 85, "name": 70, "hint": 40}

_RULE_TYPE = "struct<label: string, priority: int, keyword: string, pattern: string, pinned: boolean, rule: int>"
_DETECTION_TYPE = "struct<start: int, end: int, rule: int, label: string, priority: int, pinned: boolean>"


class Signature(NamedTuple):
    """``pattern`` is a Java regex for one or more whole ``plain_words`` joined by blanks, ``keyword`` among them.

    ``priority`` runs from 0 to 100. Detections of a ``pinned`` rule are never suppressed.
    """

    label: str
    priority: int
    keyword: str
    pattern: str
    pinned: bool = False


def standard_signatures() -> list[Signature]:
    """The rules of ``license_rules.tsv``, in order."""
    lines = (
        (files(__package__) / "license_rules.tsv")
        .read_text(encoding="utf-8")
        .splitlines()
    )
    rows = (line.split("\t") for line in lines if line and not line.startswith("#"))
    return [
        Signature(label, PRIORITIES[kind], keyword, pattern)
        for label, kind, keyword, pattern in rows
    ]


def _find_detections(line: Column, rule: Column) -> Column:
    """Where a rule matches, in words. Matches are put in angle brackets, which no word contains, and read off."""
    whole_words = concat(lit("(?<![^ ])(?:"), rule["pattern"], lit(")(?![^ ])"))
    described = [
        rule[field].alias(field) for field in ("rule", "label", "priority", "pinned")
    ]

    def read_off(marked: Column) -> Column:
        firsts = F.filter(indices(size(marked)), lambda i: marked[i].startswith("<"))
        lasts = F.filter(indices(size(marked)), lambda i: marked[i].endswith(">"))
        return zip_with(
            firsts,
            lasts,
            lambda i, j: struct(i.alias("start"), (j + 1).alias("end"), *described),
        )

    spans = let(split(regexp_replace(line, whole_words, lit("<$0>")), " "), read_off)
    return when(regexp_like(line, rule["pattern"]), spans).otherwise(
        constant([], f"array<{_DETECTION_TYPE}>")
    )


def _suppresses(rival: Column, found: Column) -> Column:
    overlaps = (rival["start"] < found["end"]) & (found["start"] < rival["end"])
    contains = (rival["start"] <= found["start"]) & (found["end"] <= rival["end"])
    precedes = (rival["end"] - rival["start"] > found["end"] - found["start"]) | (
        rival["rule"] < found["rule"]
    )
    level = rival["priority"] == found["priority"]
    return overlaps & (
        (rival["priority"] > found["priority"]) | (level & contains & precedes)
    )


def _suppress_overlaps(by_start: Column) -> Column:
    """Each rule has at most one detection per start, so all that overlap one lie within ``reach`` places of it."""
    longest = array_max(
        transform(by_start, lambda found: found["end"] - found["start"])
    )

    def within(reach: Column) -> Column:
        def stands(found: Column, place: Column) -> Column:
            rivals = F.slice(
                by_start, greatest(place + 1 - reach, lit(1)), 2 * reach + 1
            )
            return found["pinned"] | ~exists(
                rivals, lambda rival: _suppresses(rival, found)
            )

        return F.filter(by_start, stands)

    return let(longest * size(array_distinct(by_start["rule"])), within)


def scan_licenses(text: Column, signatures: Sequence[Signature]) -> Column:
    """A struct of the text's ``n_words`` and its surviving ``detections``, in order of their half-open word ranges."""
    numbered = [
        {**rule._asdict(), "rule": order} for order, rule in enumerate(signatures)
    ]
    rules = constant(numbered, f"array<{_RULE_TYPE}>")
    keywords = constant(sorted({rule.keyword for rule in signatures}), "array<string>")

    def scan(words: Column) -> Column:
        def run_admitted(present: Column) -> Column:
            admitted = F.filter(
                rules, lambda rule: array_contains(present, rule["keyword"])
            )
            by_rule = let(
                array_join(words, " "),
                lambda line: transform(admitted, lambda r: _find_detections(line, r)),
            )
            surviving = let(sort_array(flatten(by_rule)), _suppress_overlaps)
            return when(size(present) > 0, surviving).otherwise(
                constant([], f"array<{_DETECTION_TYPE}>")
            )

        detections = let(array_intersect(words, keywords), run_admitted)
        return struct(
            size(words).cast("long").alias("n_words"), detections.alias("detections")
        )

    return let(normalized_words(text), scan)


def distinct_labels(detections: Column) -> Column:
    return sort_array(array_distinct(detections["label"]))


def with_licenses(
    docs: DataFrame, signatures: Sequence[Signature] | None = None, text: str = "text"
) -> DataFrame:
    """Add ``n_words``, ``detections``, their sorted ``labels`` and a ``score``, replacing columns of those names.

    The score is the confidence in the strongest detection, from 0 to 1. Null and empty texts have no words, no
    detections and score 0. Every text is scanned whole and on its own, so repeated rows stay repeated, other
    columns may hold nulls, and an empty table gives an empty result.
    """
    scan = scan_licenses(
        col(text), standard_signatures() if signatures is None else signatures
    )
    detections = col("detections")
    score = coalesce(array_max(detections["priority"]) / 100, lit(0.0))
    return (
        docs.withColumn("detections", scan)
        .withColumns(
            {"n_words": detections["n_words"], "detections": detections["detections"]}
        )
        .withColumns({"labels": distinct_labels(detections), "score": score})
    )
