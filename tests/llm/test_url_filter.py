"""Compare the sweep-based URL filter with a brute-force check of every rule against every URL."""

import random
import re

import pytest
from pyspark.sql.functions import spark_partition_id

from slotrank.llm import queries
from slotrank.llm.url_filter import apply_url_rules, rule_table
from tests.llm.support import (
    ascii_lower,
    sorted_row_reprs,
    uses_python_udf,
    read_sample_rows,
    with_clashing_columns,
)
from tests.support import count_shuffled_rows, spark_settings

COLUMNS = ("page_id", "host", "path", "rule", "verdict")


def reference_verdicts(pages, rules, default="allow"):
    valid_rules = [
        (verdict, ascii_lower(host), path or "")
        for verdict, host, path in rules
        if host and verdict
    ]
    for page_id, url in pages:
        parts = re.search(r"://([^/?#]*)([^?#]*)", url or "")
        host, path = (ascii_lower(parts[1]), parts[2]) if parts else ("", "")
        matching_rules = [
            (len(rule_host + prefix), len(rule_host), verdict, rule_host + prefix)
            for verdict, rule_host, prefix in valid_rules
            if f".{host}".endswith(f".{rule_host}") and path.startswith(prefix)
        ]
        *_, verdict, rule = max(matching_rules, default=(default, None))
        yield page_id, host, path, rule, verdict


def assert_matches_reference(spark, pages, rules, default="allow", **options):
    pages_df = with_clashing_columns(
        spark.createDataFrame(pages, "page_id long, url string").coalesce(2)
    )
    verdicts_df = apply_url_rules(
        pages_df, rule_table(spark, rules), default, **options
    )
    assert set(verdicts_df.columns) == set(pages_df.columns)
    assert sorted_row_reprs(verdicts_df.select(*COLUMNS).collect()) == sorted_row_reprs(
        reference_verdicts(pages, rules, default)
    )


@pytest.mark.parametrize("max_lanes", [1, 20, 10_000])
def test_nested_rules_with_shared_host_and_path_prefixes(spark, max_lanes):
    rng = random.Random(max_lanes)

    def random_host(max_labels):
        return ".".join(
            rng.choices(["a", "aa", "a-", "B", "é"], k=rng.randint(1, max_labels))
        )

    def random_path(max_parts):
        return "/" + "".join(
            rng.choices(["x", "y/", "\U0010ffff"], k=rng.randint(0, max_parts))
        )

    rules = [
        (rng.choice(["allow", "block"]), random_host(3), random_path(3))
        for _ in range(200)
    ]
    pages = [
        (
            page_id,
            f"http://{random_host(4)}{random_path(4)}{rng.choice(['', '?q=/x', '#y/'])}",
        )
        for page_id in range(1500)
    ]
    assert_matches_reference(spark, pages, rules, "block", max_lanes=max_lanes)


def test_edge_case_urls_and_rules(spark):
    urls = [
        None,
        "",
        "a.net/",
        "://",
        "x://net",
        "x://net/",
        "x://NET?/",
        "x://a.net#/",
        "x://a.net:80/",
    ]
    urls += [
        "x://.net/",
        "x://planet/",
        "x://u@a.net/\n",
        "x://b.org/fr",
        "?to=x://b.org/fr/://c.net/",
        "x://c.io",
    ]
    urls += [
        "x://example.net/EN/",
        f"x://{'w.' * 200}example.net/en/{'p' * 100_000}",
        "x://d.io/",
        "x://a.net./",
    ]
    edge_rules = [
        (None, "io", "/"),
        ("block", None, "/"),
        ("block", "", ""),
        ("block", "C.io", None),
        ("allow", "net", "/"),
    ]
    assert_matches_reference(
        spark,
        [*enumerate(urls), (None, "x://net/"), (None, "x://net/")],
        queries.URL_RULES + edge_rules,
    )


def test_empty_tables(spark):
    assert_matches_reference(spark, [], queries.URL_RULES)
    assert_matches_reference(spark, [(1, "http://a.net/")], [])


def test_rejects_rule_host_with_too_many_labels(spark):
    assert_matches_reference(
        spark, [(1, f"x://{'w.' * 70}net/")], [("block", f"{'w.' * 61}net", "/")]
    )
    with pytest.raises(ValueError, match="labels"):
        assert_matches_reference(spark, [], [("block", f"{'w.' * 62}net", "/")])


@pytest.mark.parametrize("page_id", ["id", "7"])
def test_hot_url_is_spread_across_partitions_even_with_duplicate_rows(spark, page_id):
    pages_df = spark.range(8000, numPartitions=80).selectExpr(
        f"{page_id} AS page_id", "'http://a.example.net/en/' AS url"
    )
    settings = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with spark_settings(spark, settings):
        verdicts_df = apply_url_rules(pages_df, rule_table(spark, queries.URL_RULES))
        partition_sizes = (
            verdicts_df.groupBy(spark_partition_id(), "rule").count().collect()
        )
    assert {row.rule for row in partition_sizes} == {"example.net/en/"} and max(
        row["count"] for row in partition_sizes
    ) < 1500


@pytest.mark.parametrize(
    "rule", ["concat('site', id, '.co.uk'), '/'", "'co.uk', concat('/', id, '/')"]
)
def test_rules_with_shared_suffix_are_not_replicated_to_every_partition(spark, rule):
    rules_df = spark.sql(f"SELECT 'block', {rule} FROM range(100000)").toDF(
        "verdict", "host", "path"
    )
    pages_df = spark.range(0, 200_000, 10).selectExpr(
        "id", "printf('x://site%d.co.uk/%d/', id, id) AS url"
    )
    verdicts = []

    def collect_verdicts():
        verdicts.extend(
            apply_url_rules(pages_df, rules_df).select("id", "verdict").collect()
        )

    with spark_settings(spark, {"spark.sql.shuffle.partitions": "200"}):
        assert count_shuffled_rows(spark, collect_verdicts) < 10 * (100_000 + 20_000)
    assert sorted(verdicts) == [
        (page_id, "block" if page_id < 100_000 else "allow")
        for page_id in range(0, 200_000, 10)
    ]


def test_job_matches_reference_on_sample_pages(spark, small_tables):
    pages = [
        (row["page_id"], row["url"]) for row in read_sample_rows(small_tables, "pages")
    ]
    verdicts_df = queries.url_verdicts(spark, small_tables)
    assert sorted_row_reprs(verdicts_df.collect()) == sorted_row_reprs(
        reference_verdicts(pages, queries.URL_RULES)
    )
    assert not uses_python_udf(verdicts_df)
