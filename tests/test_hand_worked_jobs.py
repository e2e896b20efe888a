"""Test the audit, graph, point-in-time and streaming jobs on a synthetic log with hand-computed expected results."""

from datetime import date

import pytest

from slotrank.queries import baselines, logs, pairs, slots, streams
from slotrank.schema import CLICKOUT, TEMPLATE_SCHEMA
from tests.made_up import make_action, write_inputs

IMAGE_INTERACTION = "interaction item image"
FIRST_DAY = date(1970, 1, 1)
SECOND_DAY = date(1970, 1, 2)

# The clicks are A and B in train session s, and B and C in train session t, which is in another city.
TRAIN_ACTIONS = [
    make_action("s", 10, 1, CLICKOUT, "A", impressions="A|B", prices="10|20"),
    make_action("s", 10, 1, CLICKOUT, "A", impressions="A|B", prices="10|20"),
    make_action("s", 20, 2, CLICKOUT, "B"),
    make_action("s", 30, 2, CLICKOUT, "C", impressions="B|A|B", prices="40|x|60"),
    make_action("t", 15, 1, CLICKOUT, "B", city="Elsewhere"),
    make_action("t", 50, 2, CLICKOUT, "C", city="Elsewhere"),
    make_action("t", 90_000, 3, CLICKOUT, "B", city="Elsewhere"),
    make_action("u", 5, 1, "scroll", None),
]
TEST_ACTIONS = [
    make_action("s", 40, 1, IMAGE_INTERACTION, "D"),
    make_action("s", 50, 2, CLICKOUT, None, impressions="C|B|D", prices="1|120|3"),
    make_action("v", 60, 1, CLICKOUT, None),
    make_action("w", 70, 1, CLICKOUT, None),
    make_action("x", 80, 1, CLICKOUT, None),
]
TEMPLATE_ROWS = [
    ("u1", "s", 51, 2),
    ("u1", "v", 60, 1),
    ("u1", "x", 80, 1),
    ("u1", "x", 80, 1),
    ("u1", "y", 0, 1),
]
ITEM_METADATA = [
    {"item_id": "B", "properties": "2 Star"},
    {"item_id": "B", "properties": "4 Star|From 5 Stars"},
]


@pytest.fixture(scope="module")
def result(spark, tmp_path_factory):
    template = [dict(zip(TEMPLATE_SCHEMA.names, row)) for row in TEMPLATE_ROWS]
    tables = {
        "train_actions": TRAIN_ACTIONS,
        "test_actions": TEST_ACTIONS,
        "item_metadata": ITEM_METADATA,
        "submission_template": template,
    }
    input_dir = write_inputs(tmp_path_factory.mktemp("worked"), **tables)
    return lambda job, *columns: sorted(
        map(tuple, job(spark, input_dir).select(*columns or "*").collect())
    )


def test_centrality_on_three_node_path_graph(result):
    # The middle node's score follows the recurrence m' = 0.05 + 0.85 (1 - m), starting at 1/3, with fixed point 18/37.
    middle_score = 18 / 37 + (1 / 3 - 18 / 37) * 0.85**20
    endpoint_score = pytest.approx((1 - middle_score) / 2)
    assert result(pairs.co_click_centrality) == [
        ("A", 1, 1, endpoint_score),
        ("B", 2, 2, pytest.approx(middle_score)),
        ("C", 1, 1, endpoint_score),
    ]


def test_point_in_time_counts_exclude_clicks_with_same_timestamp(result):
    feature_columns = ("item_clicks", "city_clicks", "city_item_clicks", "city_share")
    assert result(
        slots.point_in_time_click_features,
        "timestamp",
        "position",
        "impression",
        *feature_columns,
    ) == [
        (30, 0, "B", 2, 2, 1, 0.5),
        (30, 1, "A", 1, 2, 1, 0.5),
        (30, 2, "B", 2, 2, 1, 0.5),
        (50, 0, "C", 0, 2, 0, 0),
        (50, 1, "B", 2, 2, 1, 0.5),
        (50, 2, "D", 0, 2, 0, 0),
    ]


def test_rules_rank_interacted_item_above_most_clicked_item_in_city(result):
    assert result(baselines.rule_based_recommendations) == [
        ("s", 50, 2, "u1", ["D", "B", "C"])
    ]


def test_quality_report(result):
    assert result(logs.action_log_quality_report) == [
        (0, 5, 5, 0, 4, 3, 0, 0, 0, 4, 0, 0, 1),
        (1, 8, 7, 1, 6, 4, 1, 1, 1, 3, 1, 1, 1),
    ]


def test_template_audit_reports_every_status(result):
    assert result(
        logs.template_coverage_audit,
        "session_id",
        "n_template_rows",
        "n_targets",
        "status",
    ) == [
        ("s", 1, 1, "ok"),
        ("v", 1, 1, "no_list"),
        ("w", 0, 1, "not_in_template"),
        ("x", 2, 1, "repeated"),
        ("y", 1, 0, "no_target"),
    ]


def test_ingest_deduplicates_actions_and_adds_event_date(result):
    first_day_rows = [
        (timestamp, FIRST_DAY)
        for timestamp in (5, 10, 15, 20, 30, 40, 50, 50, 60, 70, 80)
    ]
    assert result(streams.stream_action_ingest, "timestamp", "event_date") == [
        *first_day_rows,
        (90_000, SECOND_DAY),
    ]


def test_daily_clickouts_include_targets(result):
    assert result(streams.stream_daily_item_clickouts) == [
        (FIRST_DAY, "A", 1, 10, -1),
        (FIRST_DAY, "B", 2, 20, 4),
        (FIRST_DAY, "C", 2, 50, -1),
        (SECOND_DAY, "B", 1, 90_000, 4),
    ]


def test_exposure_counts_duplicate_impressions_and_skips_invalid_prices(result):
    assert result(streams.stream_item_exposure) == [
        ("A", 2, 0.75, 10),
        ("B", 4, pytest.approx((1 / 2 + 1 + 1 / 3 + 1 / 2) / 4), 60),
        ("C", 1, 1, 1),
        ("D", 1, pytest.approx(1 / 3), 3),
    ]


def test_session_state(result):
    assert result(streams.stream_session_state) == [
        (0, "s", 2, 40, 50, CLICKOUT, "D", []),
        (0, "v", 1, 60, 60, CLICKOUT, None, []),
        (0, "w", 1, 70, 70, CLICKOUT, None, []),
        (0, "x", 1, 80, 80, CLICKOUT, None, []),
        (1, "s", 3, 10, 30, CLICKOUT, "C", ["A", "B", "C"]),
        (1, "t", 3, 15, 90_000, CLICKOUT, "B", ["B", "C"]),
        (1, "u", 1, 5, 5, "scroll", None, []),
    ]


def test_streaming_co_clicks_exclude_last_clickout_per_session(result):
    assert result(streams.stream_co_click_counts) == [("A", "B", 1), ("B", "C", 1)]


def test_streaming_rerank_puts_last_interacted_item_first(result):
    recommendations = result(
        streams.stream_rerank_targets,
        "session_id",
        "last_reference",
        "item_recommendations",
    )
    assert recommendations == [
        ("s", "D", "D C B"),
        ("v", None, None),
        ("w", None, None),
        ("x", None, None),
    ]
