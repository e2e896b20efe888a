"""Compare samples and sketch estimates with exact results."""

import math
from collections import Counter

import pytest

from slotrank.operators import quantiles, sketches
from slotrank.queries import items, logs
from slotrank.schema import ACTION_COLUMNS
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    final_plan,
    collect_rows,
    spark_settings,
)

IMPRESSIONS_SQL = """(
    SELECT *, unnest(string_split(impressions, '|')) AS item_id, unnest(string_split(prices, '|')) AS price
    FROM (SELECT 1 AS is_train, * FROM train_actions UNION SELECT 0, * FROM test_actions) WHERE impressions <> ''
) WHERE item_id IS NOT NULL"""


@pytest.fixture(params=["large_tables", "small_tables", "messy_tables", "empty_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def log(small_tables):
    return [
        {name: row[name] for name in ACTION_COLUMNS}
        for row in run_reference_sql(small_tables, "load_action_log")
    ]


def assert_ten_percent_sample(sample_counts: Counter, population_counts: Counter):
    for group, n in population_counts.items():
        assert abs(sample_counts[group] - n / 10) <= 1.5 * math.sqrt(n) + 1, group


def test_row_sample_contains_ten_percent_of_each_stratum(spark, small_tables, log):
    sample = collect_rows(logs.sample_action_rows(spark, small_tables))
    assert not Counter(tuple(row.values()) for row in sample) - Counter(
        tuple(row.values()) for row in log
    )
    for stratum_key in (
        lambda row: None,
        lambda row: row["action_type"],
        lambda row: row["timestamp"] // 86400,
    ):
        assert_ten_percent_sample(
            *(
                Counter((row["is_train"], stratum_key(row)) for row in rows)
                for rows in (sample, log)
            )
        )


def test_session_sample_contains_ten_percent_of_sessions_with_all_their_rows(
    spark, small_tables, log
):
    sample = collect_rows(logs.sample_whole_sessions(spark, small_tables))
    sampled_keys, all_keys = (
        {(row["is_train"], row["session_id"]) for row in rows} for rows in (sample, log)
    )
    assert_same_rows(
        sample,
        [row for row in log if (row["is_train"], row["session_id"]) in sampled_keys],
    )
    assert_ten_percent_sample(
        *(
            Counter(is_train for is_train, _ in keys)
            for keys in (sampled_keys, all_keys)
        )
    )


def test_price_quantiles_are_exact_for_high_volume_city_with_wide_price_range(spark):
    city_expr = "CASE WHEN id % 3 = 0 THEN 'busy' WHEN id = 1 THEN 'single' WHEN id = 2 THEN 'unpriced' ELSE 'even' END"
    price_expr = "CASE WHEN id % 3 = 0 THEN int(id * id % 999999937) WHEN id <> 2 THEN int(id % 10) END"
    slots_df = spark.range(60_000, numPartitions=7).selectExpr(
        f"{city_expr} AS city", f"{price_expr} AS price"
    )
    priced_rows = [row for row in slots_df.collect() if row.price is not None]
    expected = []
    for city in ("busy", "even", "single"):
        prices = sorted(row.price for row in priced_rows if row.city == city)
        percentiles = [
            prices[math.ceil(percent * len(prices) / 100) - 1]
            for percent in (10, 50, 90, 99)
        ]
        expected.append((city, len(prices), prices[0], prices[-1], *percentiles))
    assert (
        sorted(map(tuple, quantiles.compute_price_quantiles(slots_df).collect()))
        == expected
    )


def test_price_quantiles_scan_each_action_table_once(spark, small_tables):
    assert (
        final_plan(items.approx_city_price_quantiles(spark, small_tables)).count(
            "Scan parquet"
        )
        == 2
    )


def assert_heavy_hitters(estimates, exact_counts, min_share):
    total = sum(exact_counts.values())
    assert {row["item_id"] for row in estimates} >= {
        item for item, n in exact_counts.items() if n >= min_share * total
    }
    for row in estimates:
        assert (
            row["n_slots"] == total
            and exact_counts[row["item_id"]] >= min_share / 2 * total
        )
        assert (
            abs(row["approx_shown"] - exact_counts[row["item_id"]])
            <= min_share / 4 * total
        )


@pytest.mark.parametrize(
    ("shuffle_partitions", "n_levels"), [(1, 1), (4, 2), (2000, 3)]
)
def test_finds_heavy_hitters_when_sketches_overflow(
    spark, shuffle_partitions, n_levels
):
    item_expr = "CASE WHEN id % 10 = 0 THEN 'hot' WHEN id % 25 = 1 THEN 'warm' ELSE string(id) END AS impression"
    slots_df = spark.range(100_000, numPartitions=12).selectExpr(item_expr)
    with spark_settings(
        spark, {"spark.sql.shuffle.partitions": str(shuffle_partitions)}
    ):
        estimates_df = sketches.find_frequent_items(slots_df, min_share=0.1)
        assert final_plan(estimates_df).count("Exchange") == n_levels
        estimates = collect_rows(estimates_df)
    assert_heavy_hitters(
        estimates, Counter(row["impression"] for row in collect_rows(slots_df)), 0.1
    )
