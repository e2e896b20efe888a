import math

import numpy as np
import pytest
from slotrank.plans.feature_table import build_feature_table
from slotrank.plans.model_inputs import (
    INTERACTION_RATIOS,
    get_feature_families,
    tag_columns,
)
from slotrank.queries import slots
from slotrank.schema import ACTION_KEY, SESSION_KEY, SLOT_COLUMNS

SLOT_JOBS = [
    "expand_labelled_candidates",
    "list_price_zscores",
    "candidate_discount_rates",
    "peer_price_zscores",
    "clicked_position_features",
    "clicked_price_features",
    "last_item_features",
    "neighbour_slot_flags",
    "candidate_interaction_flags",
    "candidate_action_mix_ranks",
    "candidate_city_platform_shares",
    "candidate_daily_click_share",
    "candidate_segment_click_share",
    "candidate_click_count_zscores",
    "candidate_transition_scores",
    "candidate_co_click_scores",
    "candidate_item_statistics",
]
JOB_KEYS = {
    **dict.fromkeys(SLOT_JOBS, SLOT_COLUMNS),
    "city_sub_sessions": ACTION_KEY,
    "target_context_flags": ACTION_KEY,
    "target_durations": ACTION_KEY,
    "target_previous_action": ACTION_KEY,
    "target_frequency_encoding": ACTION_KEY,
    "session_first_action": SESSION_KEY,
    "session_activity_profile": SESSION_KEY,
    "session_item_action_mix": (*SESSION_KEY, "impression"),
    "item_dwell_times": ("impression",),
    "item_approach_times": ("impression",),
    "item_dropout_rates": ("impression",),
}
SHARE_COLUMNS = [
    "clickout_share",
    "deals_share",
    "image_share",
    "info_share",
    "rating_share",
    "search_share",
]
COLUMN_RENAMES = {
    "item_id": "impression",
    **dict(zip(SHARE_COLUMNS, INTERACTION_RATIOS)),
}


def select_slot_features(rows, feature_names):
    return [
        {name: row[name] for name in (*SLOT_COLUMNS, *feature_names)} for row in rows
    ]


def test_46_tags_produce_186_distinct_features_excluding_ids_and_label():
    tags = tag_columns([f"Tag {index}" for index in range(46)], taken=[])
    feature_names = [
        name for family in get_feature_families(tags).values() for name in family
    ]
    assert len(feature_names) == len(set(feature_names)) == 186
    assert not {*SLOT_COLUMNS, "reference", "clicked"} & set(feature_names)


def test_tag_columns_avoid_name_collisions():
    assert tag_columns(["Hotel", "hotel", "rice"], taken=["price"]) == [
        "pHotel",
        "photel_",
        "price_",
    ]
    assert tag_columns(["St. Anne", "St Anne"], taken=[]) == ["pSt_Anne", "pSt_Anne_"]
