"""URL filtering by host and path rules, as a sort-merge range join that uses only built-in functions.

With host labels reversed, a host and all its subdomains share a key prefix, so they form an interval of the
sorted keys. The same holds for paths that start with a rule's path. These intervals are nested or disjoint, so in
key order the rules covering a URL form a stack: an interval's start pushes its rule and its end pops it.

URLs and interval endpoints are shuffled once into range buckets (the ``lane`` column). Each bucket is swept twice:
by host to find the matching rule hosts, then by path to find the most specific rule of each. The rules are never
broadcast. A bucket is a range of the sorted hosts with an even share of the URLs and rules, and a rule is replicated
only to the buckets that its interval overlaps. Keys are salted so that a boundary can fall within a host, which
spreads a skewed host over many tasks.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    bool_or,
    coalesce,
    col,
    concat,
    desc,
    explode,
    explode_outer,
    expr,
    get,
    getbit,
    inline,
    last,
    left,
    length,
    lit,
    regexp_extract,
    reverse,
    row_number,
    sequence,
    shiftrightunsigned,
    size,
    spark_partition_id,
    split,
    struct,
    when,
    xxhash64,
)

from slotrank.functions.columns import quoted
from slotrank.llm.expressions import ascii_lower, constant

ALLOW, BLOCK = "allow", "block"

# The stack of rule hosts is an integer bitmask, with one bit per label count.
MAX_RULE_LABELS = 62

# These cap the sample used to choose bucket boundaries, regardless of data size. Boundaries do not affect verdicts.
_MAX_BUCKETS = 2**14
_SAMPLES_PER_BUCKET = 16
_BOUNDARY_CHARS = 256

_BUCKETS_PER_PARTITION = 8
_PUSH, _URL, _POP = 1, 0, -1
_URL_PARTS = r"://([^/?#]*)([^?#]*)"


def rule_table(spark: SparkSession, rules: Iterable[tuple[str, str, str]]) -> DataFrame:
    """Create a DataFrame from a short list of (verdict, host, path) rules."""
    rows = [
        {"verdict": verdict, "host": host, "path": path}
        for verdict, host, path in rules
    ]
    rule_array = constant(
        rows, "array<struct<verdict: string, host: string, path: string>>"
    )
    return spark.range(1, numPartitions=1).select(inline(rule_array))


def host_key(host: Column) -> Column:
    """Convert ``www.example.com`` to ``com.example.www.``, so that every parent domain's key is a prefix of it."""
    return concat(array_join(reverse(split(host, r"\.")), "."), lit("."))


def _canonical_rules(rules: DataFrame) -> DataFrame:
    """Deduplicate rules by host and path. ``carries_host`` marks the one rule per host that sets its stack bit."""
    host, path = col("host"), col("path")
    distinct_rules = (
        rules.filter((host != "") & col("verdict").isin(ALLOW, BLOCK))
        .groupBy(ascii_lower(host).alias("host"), coalesce(path, lit("")).alias("path"))
        .agg(
            when(bool_or(col("verdict") == BLOCK), BLOCK)
            .otherwise(ALLOW)
            .alias("verdict")
        )
    )
    name = concat(host, path)
    rule = struct(
        length(name).alias("length"),
        length(host).alias("host_length"),
        name.alias("name"),
        "verdict",
    )
    first_paths = distinct_rules.groupBy("host").agg(F.min(path).alias("first_path"))
    return distinct_rules.join(first_paths, "host").select(
        host_key(host).alias("host_key"),
        "path",
        size(split(host, r"\.")).alias("n_labels"),
        (path == col("first_path")).alias("carries_host"),
        rule.alias("rule"),
    )


def _salted_key(key: Column, salt: Column) -> Column:
    return struct(key.alias("key"), salt.cast("long").alias("salt"))


def _range_bucket(key: Column, boundaries: list[dict]) -> Column:
    """Return a key's bucket index: the number of sorted boundaries below it, found by binary search."""
    boundary_array = constant(boundaries, "array<struct<key: string, salt: bigint>>")
    steps = lit([2**power for power in range(len(boundaries).bit_length(), -1, -1)])
    return aggregate(
        steps,
        lit(0),
        lambda acc, step: when(
            get(boundary_array, acc + step - 1) < key, acc + step
        ).otherwise(acc),
    )


def _build_sweep_events(
    urls: DataFrame, rules: DataFrame, n_rows: int, n_buckets: int
) -> DataFrame:
    """Assign each URL to one bucket, and replicate each rule's endpoints to every bucket that may hold a match."""
    key, sentinel_salt = col("host_key"), lit(-1)
    # Hashing the partition id spreads even duplicate rows, and is stable across task retries.
    salt = shiftrightunsigned(
        xxhash64(col("page").cast("string"), spark_partition_id()), 1
    )
    urls = urls.withColumn("salt", salt)
    keys = urls.select(key, "salt").union(rules.select(key, sentinel_salt))
    sample = keys.sample(
        min(1.0, _SAMPLES_PER_BUCKET * n_buckets / max(n_rows, 1)), seed=0
    )
    sorted_sample = sorted(
        sample.select(left(key, lit(_BOUNDARY_CHARS)).alias("key"), "salt").collect()
    )
    boundaries = [
        row.asDict()
        for row in sorted(set(sorted_sample[_SAMPLES_PER_BUCKET::_SAMPLES_PER_BUCKET]))
    ]

    url_events = urls.withColumns(
        {
            "lane": _range_bucket(_salted_key(key, col("salt")), boundaries),
            "step": lit(_URL),
        }
    ).drop("salt")
    # A key ends in ".", so replacing that with the next ASCII character, "/", gives an exclusive upper bound.
    key_range = key, concat(left(key, length(key) - 1), lit("/"))
    buckets = sequence(
        *(
            _range_bucket(_salted_key(bound, sentinel_salt), boundaries)
            for bound in key_range
        )
    )
    rule_events = rules.withColumn("lane", explode(buckets)).withColumn(
        "step", explode(lit([_PUSH, _POP]))
    )
    return url_events.unionByName(rule_events, allowMissingColumns=True)


def _sweep_key(prefix: Column) -> Column:
    """Build an event's sort key. Interval ends append 0xFF to the prefix, which sorts after any UTF-8 byte."""
    key = prefix.cast("binary")
    return when(col("step") == _POP, concat(key, lit(b"\xff"))).otherwise(key)


def _cumulative_window(*partition_cols: str) -> WindowSpec:
    window = Window.partitionBy("lane", *partition_cols)
    return window.orderBy("key", desc("step")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def _sweep_hosts(events: DataFrame) -> DataFrame:
    """Explode each URL into one row per matching rule host, identified by ``n_labels`` (null if none matches)."""
    stack_delta = when(
        col("carries_host"), col("step") * expr("shiftleft(1L, n_labels - 1)")
    ).otherwise(0)
    with_stack = events.withColumn("key", _sweep_key(col("host_key"))).withColumns(
        {
            "stack": F.sum(stack_delta).over(_cumulative_window()),
            "serial": row_number().over(_cumulative_window()),
        }
    )
    label_counts = sequence(lit(1), length(F.bin("stack")))
    active_hosts = F.filter(
        label_counts, lambda n_labels: getbit("stack", n_labels - 1) == 1
    )
    hosts = when(col("step") == _URL, active_hosts).otherwise(array("n_labels"))
    return with_stack.withColumn("n_labels", explode_outer(hosts))


def _sweep_paths(events: DataFrame) -> DataFrame:
    """Return the URL rows with the rule on top of the stack, i.e. the last one pushed at the current height."""
    prefix = concat(expr("substring_index(host_key, '.', n_labels)"), lit("/"), "path")
    top_rule = last(when(col("step") == _PUSH, col("rule")), ignorenulls=True)
    return (
        events.withColumn("key", _sweep_key(prefix))
        .withColumn("height", F.sum("step").over(_cumulative_window()))
        .withColumn("rule", top_rule.over(_cumulative_window("height")))
        .filter(col("step") == _URL)
    )


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    url_col: str = "url",
    max_lanes: int | None = None,
) -> DataFrame:
    """Add ``host``, ``path``, the best matching ``rule`` and the ``verdict``, replacing any columns of those names.

    ``rules`` has a verdict (allow or block), a host and a path. A rule matches its host and all subdomains if its path
    is a prefix of the URL's path. The longest rule wins, with ties broken by the longer host; a rule listed with both
    verdicts blocks. If no rule matches, ``rule`` is null and the verdict is ``default``.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#`` and is compared ignoring ASCII case. A null URL, or
    one without ``://``, has an empty host and path. Rules without a host or a known verdict are ignored, and a null
    path matches every path. URLs are never truncated, duplicate rows are preserved, and either DataFrame may be
    empty. All columns of ``pages`` are shuffled, so drop large ones that are not needed.
    """
    canonical_rules = _canonical_rules(rules)
    host_counts = canonical_rules.groupBy("host_key", "n_labels").count()
    n_rules, max_rules_per_host, max_labels = host_counts.agg(
        F.sum("count"), F.max("count"), F.max("n_labels")
    ).first()
    if n_rules and max_labels > MAX_RULE_LABELS:
        raise ValueError(
            f"A rule's host has {max_labels} labels; at most {MAX_RULE_LABELS} are supported"
        )

    url = coalesce(col(url_col).cast("string"), lit(""))
    passthrough_cols = [
        col(quoted(name))
        for name in pages.drop("host", "path", "rule", "verdict").columns
    ]
    urls = pages.select(
        struct(*passthrough_cols).alias("page"),
        ascii_lower(regexp_extract(url, _URL_PARTS, 1)).alias("host"),
        regexp_extract(url, _URL_PARTS, 2).alias("path"),
    ).withColumn("host_key", host_key(col("host")))

    n_rows = pages.count() + (n_rules or 0)
    max_lanes = max_lanes or _BUCKETS_PER_PARTITION * int(
        pages.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    # Each boundary replicates the rules of the hosts that span it, so give a bucket at least as many rows of its own.
    n_buckets = min(max_lanes, _MAX_BUCKETS, n_rows // (max_rules_per_host or 1))
    matches = _sweep_paths(
        _sweep_hosts(_build_sweep_events(urls, canonical_rules, n_rows, n_buckets))
    )
    longest_first = Window.partitionBy("lane", "serial").orderBy(desc("rule"))
    return (
        matches.withColumn("place", row_number().over(longest_first))
        .filter(col("place") == 1)
        .select(
            "page.*",
            "host",
            "path",
            col("rule.name").alias("rule"),
            coalesce("rule.verdict", lit(default)).alias("verdict"),
        )
    )
