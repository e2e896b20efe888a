"""Test that skewed groups are distributed across tasks without changing the results."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    last,
    lead,
    spark_partition_id,
    when,
    zeroifnull,
)

from slotrank.operators import co_clicks, in_list, ordered
from slotrank.operators.joins import (
    BLOOM_WORDS_SETTING,
    attach,
    semi_join,
    split_by_bloom_filter,
    tiled_join,
)
from slotrank.operators.log import clicks, mark_targets
from slotrank.queries import pairs, slots
from slotrank.queries.reading import read_clickouts, expand_target_slots
from slotrank.sources.inputs import Inputs
from tests.made_up import make_action, write_inputs
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    final_plan,
    collect_rows,
    count_shuffled_rows,
    spark_settings,
)

AGGRESSIVE_SKEW_JOIN_CONF = {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame in which a third of the rows share the same key and timestamp."""
    key_expr = "if(id % 3 = 0, 'hot', string(id % 1000)) AS key"
    return spark.range(30_000, numPartitions=8).selectExpr(
        key_expr, "0 AS timestamp", "id", "nullif(id % 7, 0) AS value"
    )


def test_skewed_group_is_sliced_and_matches_window_functions(spark, skewed):
    value, row_id = col("value"), col("id")
    sparse_id = when(row_id % 9000 == 0, row_id)
    measures = {
        "latest": ordered.latest_before(sparse_id),
        "next": ordered.next_value(row_id),
        "total": ordered.sum_before(value),
        "place": ordered.count_before(),
        "low": ordered.group_min(sparse_id),
        "high": ordered.group_max(sparse_id),
    }
    with spark_settings(spark, {ordered.SLICE_ROWS_SETTING: "500"}):
        actual = ordered.OrderedGroups.of(skewed, ["key"], ["timestamp", "id"]).scan(
            skewed, measures
        )
    assert (
        actual.groupBy("key", ordered.SLICE).count().agg(F.max("count")).first()[0]
        < 1500
    )

    key_window = Window.partitionBy("key")
    preceding_window = key_window.orderBy("id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    expected_columns = {
        "latest": last(sparse_id, ignorenulls=True).over(preceding_window),
        "next": lead(row_id).over(key_window.orderBy("id")),
        "total": zeroifnull(F.sum(value).over(preceding_window)),
        "place": count("*").over(preceding_window),
        "low": F.min(sparse_id).over(key_window),
        "high": F.max(sparse_id).over(key_window),
    }
    assert_same_rows(
        actual.drop(ordered.SLICE), collect_rows(skewed.withColumns(expected_columns))
    )


def test_consecutive_lookups_on_hot_key_all_use_skew_join(spark, skewed):
    with spark_settings(spark, AGGRESSIVE_SKEW_JOIN_CONF):
        with_counts = attach(skewed, skewed.groupBy("key").count(), ["key"])
        plan = final_plan(
            attach(
                with_counts,
                skewed.groupBy("key").agg(F.max("id").alias("last")),
                ["key"],
            )
        )
    assert plan.count("(skew=true)") == 2


def test_lookup_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError):
        attach(
            spark.range(3),
            spark.range(3).selectExpr("int(id) AS id", "1 AS value"),
            ["id"],
        )


@pytest.mark.parametrize("bloom_words, most_shuffled", [(2**20, 600), (1, 31_000)])
def test_semi_join_shuffles_only_rows_that_pass_bloom_filter(
    spark, skewed, bloom_words, most_shuffled
):
    lookup = skewed.filter("id % 299 = 0").union(skewed.filter("id = 0"))
    actual = []
    with spark_settings(
        spark, {**AGGRESSIVE_SKEW_JOIN_CONF, BLOOM_WORDS_SETTING: str(bloom_words)}
    ):
        matched = semi_join(skewed, lookup, ["id", "value"])
        n_shuffled = count_shuffled_rows(
            spark, lambda: actual.extend(collect_rows(matched))
        )
        assert (
            sum(
                part.count()
                for part in split_by_bloom_filter(skewed, ["id"], lookup.select("id"))
            )
            == 30_000
        )
    assert_same_rows(actual, collect_rows(lookup.distinct()))
    assert most_shuffled / 2 < n_shuffled < most_shuffled


def test_tiled_join_matches_inner_join_and_distributes_hot_key(spark):
    left = spark.range(400).selectExpr("if(id < 300, 0, id % 7) AS g", "id AS a")
    right = spark.range(250).selectExpr("if(id < 200, 0, id % 9) AS g", "id AS b")
    joined = tiled_join(left, right, ["g"], tile_rows=16)
    assert_same_rows(joined, collect_rows(left.join(right, "g")))
    partition_sizes = [
        row["count"] for row in joined.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < 0.4 * sum(partition_sizes)


def test_actions_are_deduplicated_before_shuffle(spark, tmp_path, thin_slices):
    rows = [make_action("s", 1, 1, "clickout item", "1")] * 100 + [
        make_action("s", 2, 2, "clickout item", "2")
    ]
    marked = mark_targets(
        Inputs(spark, write_inputs(tmp_path, train_actions=rows)).actions()
    )
    assert "partial_first" in final_plan(marked)
    assert sorted((row.step, row.is_y) for row in marked.collect()) == [(1, 0), (2, 1)]


@pytest.fixture(scope="module")
def crawled_tables(tmp_path_factory):
    """Write input tables with 70 sessions of three or more clicked items (a few much longer) and many of two."""
    rng = random.Random(0)
    items = [str(item) for item in range(90)]

    def make_session(session_id, length):
        references = [*rng.sample(items, length), None]
        return [
            make_action(
                session_id,
                step,
                step,
                "clickout item",
                item,
                impressions="|".join(rng.sample(items, 25)),
            )
            for step, item in enumerate(references)
        ]

    lengths = [40, 30, 25, *[3] * 66, *[2] * 60, 1]
    train = [
        row
        for index, length in enumerate(lengths)
        for row in make_session(f"s{index}", length)
    ]
    test = make_session("s0", 35) + [
        make_action("s0", 99, 1, "clickout item", None, impressions="|".join(items))
    ]
    return write_inputs(
        tmp_path_factory.mktemp("crawled"), train_actions=train, test_actions=test
    )


@pytest.mark.parametrize("giant_items", [2, 20])
def test_co_click_graph_with_large_sessions_matches_reference_sql(
    spark, crawled_tables, giant_items
):
    clickouts = read_clickouts(spark, crawled_tables)
    graph = co_clicks.CoClickGraph(clicks(clickouts), giant_items)

    assert_same_rows(
        graph.top_partners(10),
        run_reference_sql(crawled_tables, "top_co_clicked_items"),
    )
    nodes = run_reference_sql(crawled_tables, "co_click_centrality")
    assert_same_rows(
        graph.degrees(),
        [{"item_id": row["item_id"], "degree": row["degree"]} for row in nodes],
    )
    target_slots = expand_target_slots(clickouts)
    expected = run_reference_sql(crawled_tables, "candidate_co_click_scores")
    scored = co_clicks.with_co_click_score(
        target_slots, co_clicks.co_click_scores(target_slots, graph)
    )
    assert_same_rows(
        scored.withColumns(in_list.co_click_score_stats()).select(*expected[0]),
        expected,
    )


def test_co_click_graph_handles_crawler_sessions_without_materializing_pairs(spark):
    """Query 200 crawler sessions whose edges would take 1.8 billion rows to materialize.

    Crawler n clicks 3,000 consecutive items, starting at item 1,000 * (n mod 3).
    """
    item_expr = "format_string('%04d', 1000 * (id DIV 3000 % 3) + id % 3000) AS item_id"
    crawler_clicks = spark.range(200 * 3000).selectExpr(
        "1 AS is_train",
        "string(id DIV 3000) AS session_id",
        "id AS timestamp",
        "1 AS step",
        item_expr,
    )
    graph = co_clicks.CoClickGraph(crawler_clicks)
    degrees = graph.degrees().selectExpr("left(item_id, 1)", "degree").distinct()
    assert dict(degrees.collect()) == {
        "0": 2999,
        "1": 3999,
        "2": 4999,
        "3": 3999,
        "4": 2999,
    }
    neighbors = (
        graph.top_partners(2)
        .filter("item_id IN ('2000', '4999')")
        .orderBy("item_id", "place")
    )
    assert [row[2:] for row in neighbors.collect()] == [
        ("2001", 200),
        ("2002", 200),
        ("2000", 66),
        ("2001", 66),
    ]
    candidates = spark.createDataFrame(
        [(1, "0", "1500"), (1, "0", "3000"), (1, "2", "2000")], graph.baskets.schema[:3]
    )
    scores = (
        graph.earliest_link_weights(candidates)
        .orderBy("session_id", "item_id")
        .collect()
    )
    assert [row.sv2v_score for row in scores] == [67, 67, 200]


def test_session_slicing_does_not_rescan_action_log(spark, tiny_tables, thin_slices):
    with spark_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert (
            final_plan(slots.last_item_features(spark, tiny_tables)).count(
                "train_actions.parquet"
            )
            == 1
        )
        assert "train_actions.parquet" not in final_plan(
            slots.candidate_city_platform_shares(spark, tiny_tables)
        )


def test_top_co_clicked_items_are_limited_before_shuffle(spark, crawled_tables):
    plan = final_plan(pairs.top_co_clicked_items(spark, crawled_tables))
    assert any(
        "WindowGroupLimit" in line and "Partial" in line for line in plan.splitlines()
    )


def test_list_features_use_single_shuffle_and_prune_scan(spark, tiny_tables):
    with spark_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = final_plan(slots.list_price_zscores(spark, tiny_tables))
    assert plan.count("Exchange") == 1
    assert "EqualTo(action_type,clickout item)" in plan
    assert "current_filters" not in plan and "Python" not in plan
