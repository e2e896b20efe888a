"""Check features against hand-computed values for a small synthetic log read from CSV files."""

import pytest

from slotrank.operators import context, in_list, items, sessions, shares
from slotrank.operators.candidates import expand
from slotrank.operators.log import build_log, clicks, targets
from slotrank.plans.feature_table import build_feature_table
from slotrank.schema import ACTIONS_SCHEMA
from slotrank.sources.inputs import Inputs
from tests.made_up import make_action, write_inputs
from tests.support import collect_column, collect_rows

ACTIONS_CSV_HEADER = ",".join(ACTIONS_SCHEMA.names)
IMPRESSIONS_AND_PRICES = "11|12|13|14,100|100|200|400"
INPUT_FILES = {
    "train.csv": f"""{ACTIONS_CSV_HEADER}
u1,s1,0,1,search for destination,"Alpha, North",AA,"Alpha, North",desktop,,,
u1,s1,10,2,clickout item,11,AA,"Alpha, North",desktop,,{IMPRESSIONS_AND_PRICES}
u1,s1,30,3,interaction item image,12,AA,"Alpha, North",desktop,,,
u1,s1,30,4,clickout item,12,AA,"Alpha, North",desktop,,{IMPRESSIONS_AND_PRICES}
u1,s1,60,5,interaction item image,13,AA,"Alpha, North",desktop,,,
u1,s1,70,6,filter selection,Sort by Price,AA,"Alpha, North",desktop,,,
u1,s1,100,7,clickout item,13,AA,"Alpha, North",desktop,Sort by Price,{IMPRESSIONS_AND_PRICES}
u2,s2,200,1,clickout item,13,AA,"Alpha, North",mobile,,{IMPRESSIONS_AND_PRICES}
u2,s2,210,2,clickout item,13,AA,"Alpha, North",mobile,,{IMPRESSIONS_AND_PRICES}
u2,s2,90200,3,clickout item,99,AA,"Alpha, North",mobile,,{IMPRESSIONS_AND_PRICES}
u2,s2,90210,4,interaction item info,14,AA,"Alpha, North",mobile,,,
""",
    "test.csv": f"""{ACTIONS_CSV_HEADER}
u3,s1,300,1,clickout item,,BB,"Beta, South",tablet,,11,50
""",
    "item_metadata.csv": """item_id,properties
11,3 Star|Satisfactory Rating|Good Rating|Hotel
12,3 Star|Satisfactory Rating|Very Good Rating
13,5 Star|Hotel
""",
}

EXPECTED_FIRST_LIST = {
    "clicked": [0, 0, 1, 0],
    "pos_rate": [0, 0.25, 0.5, 0.75],
    "price_norm": [-0.816497, -0.816497, 0, 1.632993],
    "price_norm_rank": [3.5, 3.5, 2, 1],
    "discount_rate": [1.2, 1, 1, 1],
    "star": [3, 3, 5, -1],
    "rating": [6.5, 14 / 3, -1, -1],
    "pHotel": [1, 0, 1, 0],
    "s_price_norm": [None, None, 0, 0],
    "r_price_norm": [0, 0, -0.707107, 0.707107],
    "is_last": [0, 0, 1, 0],
    "elapsed_time_between_is_last": [40] * 4,
    "elapsed_time": [30] * 4,
    "step_elapsed_mean": [20] * 4,
    "cf_sbp": [1] * 4,
    "clickouted": [1, 1, 0, 0],
    "clickouted_u1": [0, 1, 1, 0],
    "clickouted_up1": [1, 0, 0, 0],
    "clickouted_sum": [1, 1, 2, 2],
    "clickouted_pos_max_diff": [1, 0, -1, -2],
    "clickouted_price_diff": [1, 1, 2, 4],
    "ctrbyitem": [1 / 3, 1 / 3, 2 / 3, 0],
    "ctrbycity": [0.25, 0.25, 0.5, 0],
    "dropout_rate": [0, 0, 0.5, None],
    "bayes_li": [0, 0, 1, 0],
    "sv2v_score": [1, 1, None, None],
    "precnt_ratio": [0, 0.5, 0.5, 0],
    "interaction_item_rating_ratio": [0.25, 0.25, 0, None],
    "next_elapsed_time": [20, 15, 90010 / 3, None],
    "ref_elapsed_mean": [10, 20, 20, 10],
}
EXPECTED_AFTER_ONE_DAY = {
    "session_duration": [3600] * 4,
    "clicked": [0] * 4,
    "iifed": [0, 0, 0, 1],
}
EXPECTED_TARGET_ONLY = {
    "is_zeroit": [1],
    "price_norm": [None],
    "price_norm_rank": [None],
    "elapsed_time": [None],
    "co_pos_min": [1],
    "couted_price_mean": [-1],
    "clickouted_price_diff": [0],
}


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("hand-worked")
    for name, text in INPUT_FILES.items():
        (folder / name).write_text(text)
    return Inputs(spark, str(folder))


@pytest.fixture(scope="module")
def log(inputs):
    return build_log(inputs.actions())


@pytest.fixture(scope="module")
def feature_rows(inputs):
    return sorted(
        collect_rows(build_feature_table(inputs.actions(), inputs.items()).rows),
        key=lambda row: row["position"],
    )


@pytest.mark.parametrize(
    "session, expected",
    [
        ((1, "s1"), EXPECTED_FIRST_LIST),
        ((1, "s2"), EXPECTED_AFTER_ONE_DAY),
        ((0, "s1"), EXPECTED_TARGET_ONLY),
    ],
)
def test_features_match_hand_computed_values(feature_rows, session, expected):
    session_rows = [
        row for row in feature_rows if (row["is_train"], row["session_id"]) == session
    ]
    for name, values in expected.items():
        assert [row[name] for row in session_rows] == pytest.approx(
            values, abs=1e-6
        ), name


def test_durations_include_full_days_when_wrapping_is_disabled(log):
    durations_df = context.with_durations(targets(log), wrap_days=False)
    assert collect_column(durations_df, "session_duration", order="timestamp") == [
        100,
        0,
        90000,
    ]


def test_popularity_can_use_total_clicks_as_denominator(log):
    popularity_df = items.with_popularity_index(
        items.count_clicks(clicks(log)), denominator="clicks"
    )
    assert collect_column(popularity_df, "ctrbyitem", order="item_id") == [
        0.25,
        0.25,
        0.5,
    ]


def test_dropout_rate_can_exclude_click_only_sessions(log):
    rates_df = items.compute_dropout_rates(
        sessions.count_interactions(log), viewed_only=True
    )
    assert collect_column(rates_df, "dropout_rate", order="item_id") == [
        None,
        0,
        1,
        None,
    ]


def test_co_click_score_can_be_standardised_to_zscore(log):
    slots_df = (
        expand(targets(log).filter("timestamp = 100"))
        .filter("position < 3")
        .withColumnRenamed("pos", "sv2v_score")
    )
    slots_df = slots_df.withColumn("sv2v_score", slots_df.sv2v_score * 2)
    assert collect_column(
        slots_df.withColumns(in_list.co_click_score_stats()), "sv2v_score_norm"
    ) == [0, 2, 4]
    assert collect_column(
        slots_df.withColumns(in_list.co_click_score_stats(standardise=True)),
        "sv2v_score_norm",
    ) == [-1, 0, 1]


def test_first_action_can_order_city_ids_lexicographically(spark, tmp_path):
    rows = [
        make_action("s", 1, 1, "search for poi", "x", city="A"),
        make_action("s", 2, 2, "filter selection", "x", city="B"),
    ]
    log = build_log(Inputs(spark, write_inputs(tmp_path, train_actions=rows)).actions())
    city_ids_df = spark.createDataFrame(
        [("A", 9), ("B", 10)], "city string, city_id long"
    )
    assert sessions.first_action(log).first().first_action == "filter selection"
    assert (
        sessions.first_action(log, city_ids_df).first().first_action == "search for poi"
    )


def test_periods_start_at_first_clickout_with_inclusive_lower_bound(spark, tmp_path):
    rows = [
        make_action("s", timestamp, 1, "clickout item", "1")
        for timestamp in (500, 86_899, 86_900)
    ]
    actions_df = Inputs(
        spark,
        write_inputs(
            tmp_path, train_actions=[make_action("s", 1, 1, "other", "1"), *rows]
        ),
    ).actions()
    assert collect_column(
        shares.with_period(actions_df, actions_df), "tsh24", order="timestamp"
    ) == [0, 1, 1, 2]
