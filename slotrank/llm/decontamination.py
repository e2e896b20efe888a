"""Finding benchmark passages in a corpus by winnowing, with built-in functions only.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) keeps the smallest k-gram hash of every sliding window. Two texts
that share a whole window therefore share its fingerprint, although only about a fifth of the hashes are kept.

1. Each benchmark window is filed under its fingerprint, and the corpus is winnowed in a single scan.
2. A bitmap of fixed size discards, before any shuffle, nearly all corpus fingerprints that the benchmark lacks.
3. The rest are joined with the benchmark's fingerprints. Each hit is extended to the windows around it, which
   count if they equal a benchmark window word for word. Hash collisions cannot change the result.
4. Overlapping windows are merged into spans.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    expr,
    flatten,
    get,
    greatest,
    inline,
    inline_outer,
    least,
    lit,
    sha2,
    shiftright,
    sort_array,
    struct,
    to_json,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from slotrank.llm.expressions import indices, let, normalized_words
from slotrank.llm.selection import DOCUMENT_KEY, text_digest, exclude_documents
from slotrank.operators.joins import attach, inner_join
from slotrank.sources.staging import stage

WINDOW_WORDS = 13
GRAM_WORDS = 5
# A document is contaminated if at least one in this many of its words is hit.
WORDS_PER_HIT = 20

# The broadcast bitmap has at most this many rows of 64 bits, however large the benchmark is.
_BITMAP_ROWS = 2**20
_POSITION_BITS = 31


def _sliding_reduce(
    values: Column, width: int, combine: Callable[[Column, Column], Column]
) -> Column:
    """``combine`` over every run of ``width`` values, from two runs of half the width that may overlap."""
    if width == 1:
        return values
    shift = width // 2

    def paired(halves: Column) -> Column:
        n_runs = greatest(F.size(halves) - shift, lit(0))
        return zip_with(
            F.slice(halves, 1, n_runs),
            F.slice(halves, 1 + shift, n_runs),
            lambda a, b: combine(a, b),
        )

    return let(_sliding_reduce(values, width - shift, combine), paired)


def winnow(words: Column, guarantee: int, gram_words: int = GRAM_WORDS) -> Column:
    """The (position, fingerprint) of the leftmost smallest k-gram in every run of ``guarantee`` words."""
    k = min(gram_words, guarantee)
    position_mask = 2**_POSITION_BITS - 1

    def selected(hashes: Column) -> Column:
        def described(ranked: Column) -> Column:
            position = ranked.bitwiseAND(position_mask).cast("int")
            return struct(
                position.alias("position"), get(hashes, position).alias("fingerprint")
            )

        # With the position in its low bits, one number tells which k-gram is smallest and where it stands.
        ranked = transform(
            hashes,
            lambda value, position: value.bitwiseAND(~position_mask).bitwiseOR(
                position
            ),
        )
        return transform(
            array_distinct(_sliding_reduce(ranked, guarantee - k + 1, least)), described
        )

    return let(
        _sliding_reduce(transform(words, lambda word: xxhash64(word)), k, xxhash64),
        selected,
    )


def _guarantee_thresholds(window_words: int) -> list[int]:
    """The run lengths to winnow by. Items shorter than a window share a few, to keep the passes over a text few."""
    return [
        window_words,
        *(2**power for power in reversed(range((window_words - 1).bit_length()))),
    ]


def _benchmark_windows(
    benchmark: DataFrame, window_words: int, gram_words: int
) -> DataFrame:
    """Each item's windows, with the fingerprint that any occurrence must show and its offset in the window."""
    words, window = col("words"), col("window")
    n_windows = greatest(F.size(words) - window_words + 1, least(F.size(words), lit(1)))
    windows = benchmark.select(
        "item_id", normalized_words(col("text")).alias("words")
    ).select("item_id", explode(indices(n_windows)).alias("start"), "words")
    anchor = coalesce(
        *(
            when(
                F.size(window) >= size,
                winnow(window, size, gram_words)[0].withField("guarantee", lit(size)),
            )
            for size in _guarantee_thresholds(window_words)
        )
    )
    return (
        windows.select(
            "item_id", F.slice(words, col("start") + 1, window_words).alias("window")
        )
        .select(
            "item_id",
            array_join(window, " ").alias("phrase"),
            F.size(window).alias("length"),
            anchor.alias("a"),
        )
        .select(
            "item_id",
            "phrase",
            "length",
            "a.guarantee",
            "a.fingerprint",
            col("a.position").alias("offset"),
        )
        .distinct()
    )


def _prefilter_fingerprints(
    docs: DataFrame,
    windows: DataFrame,
    guarantees: Sequence[int],
    window_words: int,
    gram_words: int,
) -> DataFrame:
    """The fingerprints that pass the bitmap, with the words around them, and one row without for each document."""
    fingerprint = col("fingerprint")
    words = col("words")
    # Winnowing prefers small high bits, so the bitmap is addressed by the low ones.
    cell = shiftright(fingerprint, 12).bitwiseAND(_BITMAP_ROWS - 1).alias("cell")
    probes = expr(
        "shiftleft(1L, int(fingerprint & 63)) | shiftleft(1L, int(fingerprint >> 6 & 63))"
    )
    bitmap = windows.groupBy(cell).agg(bit_or(probes).alias("bits"))

    own_row = array(lit(None).cast("struct<position: int, fingerprint: bigint>"))
    selected = concat(
        own_row, *(winnow(words, size, gram_words) for size in guarantees)
    )
    context_start = greatest(col("position") - window_words + 1, lit(0))
    return (
        docs.select(
            "doc_id", text_digest(), normalized_words(col("text")).alias("words")
        )
        # Exploding a finished column is compiled together with the join, so the words are not copied for each row.
        .withColumn("selected", selected)
        .select(*DOCUMENT_KEY, words, inline_outer("selected"))
        .select("*", cell)
        .join(broadcast(bitmap), "cell", "left")
        .filter(fingerprint.isNull() | (col("bits").bitwiseAND(probes) == probes))
        .select(
            *DOCUMENT_KEY,
            F.size(words).cast("long").alias("n_words"),
            "fingerprint",
            "position",
            context_start.alias("context_start"),
            when(
                fingerprint.isNotNull(),
                F.slice(words, context_start + 1, 2 * window_words - 1),
            ).alias("context"),
        )
    )


def _extend_hits(screened: DataFrame, windows: DataFrame) -> DataFrame:
    """Extend each fingerprint hit to the ``span`` and ``phrase`` of every window that it may belong to."""
    reaches = windows.groupBy("fingerprint").agg(
        collect_set(struct("offset", "length")).alias("reaches")
    )
    start = col("position") - col("offset")
    return (
        inner_join(screened, reaches, ["fingerprint"])
        .select("*", inline("reaches"))
        .filter((start >= 0) & (start + col("length") <= col("n_words")))
        .select(
            *DOCUMENT_KEY,
            struct(start.alias("start"), (start + col("length")).alias("end")).alias(
                "span"
            ),
            array_join(
                F.slice("context", start - col("context_start") + 1, col("length")), " "
            ).alias("phrase"),
        )
    )


def _aggregate_matches(extended: DataFrame, windows: DataFrame) -> DataFrame:
    """Per document, the ``spans`` of the phrases that the benchmark has, and their ``item_ids``.

    An occurrence meets one row, which names its phrase's set of items. A document fetches each such set once, so a
    prompt that many items share costs no more rows than any other phrase.
    """
    phrases = windows.groupBy("phrase").agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )
    phrases = stage(
        phrases.withColumn("item_set", unhex(sha2(to_json("item_ids"), 256))),
        "benchmark-phrases",
    )
    occurrences = inner_join(extended, phrases.drop("item_ids"), ["phrase"])
    by_set = occurrences.groupBy(*DOCUMENT_KEY, "item_set").agg(
        collect_set("span").alias("spans")
    )
    named = inner_join(
        by_set, phrases.drop("phrase").dropDuplicates(["item_set"]), ["item_set"]
    )
    spans, item_ids = (flatten(collect_list(name)) for name in ("spans", "item_ids"))
    item_ids = sort_array(array_distinct(item_ids))
    return named.groupBy(*DOCUMENT_KEY).agg(
        spans.alias("spans"), item_ids.alias("item_ids")
    )


def _merge_spans(spans: Column) -> Column:
    """The union of half-open ranges. With starts and ends sorted apart, a gap is a start beyond the previous end."""

    def between_gaps(bounds: Column) -> Column:
        starts, ends = bounds["starts"], bounds["ends"]
        opening = F.filter(
            starts, lambda start, i: coalesce(start > get(ends, i - 1), lit(True))
        )
        closing = F.filter(
            ends, lambda end, i: coalesce(get(starts, i + 1) > end, lit(True))
        )
        return zip_with(
            opening,
            closing,
            lambda start, end: struct(start.alias("start"), end.alias("end")),
        )

    bounds = struct(
        sort_array(spans["start"]).alias("starts"),
        sort_array(spans["end"]).alias("ends"),
    )
    return let(bounds, between_gaps)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    gram_words: int = GRAM_WORDS,
    words_per_hit: int = WORDS_PER_HIT,
) -> DataFrame:
    """For each row of ``docs`` (doc_id, text), what it shares with the ``benchmark`` (item_id, text).

    A window is ``window_words`` consecutive ``plain_words`` of an item, or the whole of a shorter item. The result
    has ``doc_id``, ``text_digest``, ``n_words``, the half-open word ``spans`` that occurring windows cover, their
    total length ``n_hit``, the sorted ``item_ids`` of those windows, and ``contaminated``.

    Null and empty texts have no words and are clean; such items have no window. An item without id makes hits but
    is not listed. Repeated items count once; repeated documents, and those with a null or shared id, each get their
    own row. Texts are read whole and other columns are ignored. An empty benchmark leaves every document clean.
    """
    if min(window_words, gram_words, words_per_hit) < 1:
        raise ValueError("window_words, gram_words and words_per_hit must be positive")
    windows = stage(
        _benchmark_windows(benchmark, window_words, gram_words), "benchmark-windows"
    )
    guarantees = sorted(
        row.guarantee for row in windows.select("guarantee").distinct().collect()
    )
    screened = stage(
        _prefilter_fingerprints(docs, windows, guarantees, window_words, gram_words),
        "winnowed",
    )

    findings = _aggregate_matches(
        _extend_hits(screened.filter(col("fingerprint").isNotNull()), windows), windows
    )
    findings = findings.withColumn("spans", _merge_spans(col("spans")))
    documents = screened.filter(col("fingerprint").isNull()).select(
        *DOCUMENT_KEY, "n_words"
    )
    n_hit = aggregate(
        "spans",
        lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )
    return (
        attach(documents, findings, DOCUMENT_KEY)
        .withColumns({name: coalesce(name, array()) for name in ("spans", "item_ids")})
        .withColumn("n_hit", n_hit)
        .withColumn(
            "contaminated",
            (col("n_hit") > 0) & (words_per_hit * col("n_hit") >= col("n_words")),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """The rows of ``docs``, with all their columns, that ``find_contamination`` calls clean."""
    return exclude_documents(
        docs, find_contamination(docs, benchmark, **options).filter("contaminated")
    )
