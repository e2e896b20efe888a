"""The model's ordered input columns, grouped by feature family."""

import re
from collections.abc import Collection, Sequence

from slotrank.operators.context import DEVICE_FLAGS, FILTER_FLAGS, PREVIOUS_ACTION_FLAGS
from slotrank.operators.embedding import embedding_columns
from slotrank.operators.in_list import neighbour_column_names
from slotrank.operators.items import ACTION_RATES, TIME_GAP_COLUMNS
from slotrank.operators.sessions import (
    ACTION_COUNTS,
    FIRST_ACTION_FLAGS,
    INTERACTION_FLAGS,
)

# Maps the established column name of each session interaction ratio to the action it actually measures.
# Only iii_ratio holds what its name suggests.
INTERACTION_RATIOS = {
    "interaction_item_rating_ratio": "co",
    "iif_ratio": "iid",
    "iii_ratio": "iii",
    "iid_ratio": "iif",
    "sfi_ratio": "iir",
    "co_ratio": "sfi",
}

# All model inputs except the tag flags, which depend on the catalogue.
FEATURE_FAMILIES = {
    "position": (
        "pos_rate",
        "co_pos_min",
        "co_pos_max",
        "co_pos_mean",
        "co_pos_min_diff",
        "co_pos_mean_diff",
        "clickouted_pos_max_diff",
    ),
    "price": (
        "price_norm",
        "price_norm_rank",
        "discount_rate",
        "r_price_norm",
        "s_price_norm",
        "couted_price_mean",
        "clickouted_price_diff",
    ),
    "recency": (
        "is_last",
        "is_last_last",
        "elapsed_time_between_is_last",
        "etbil_x_pr",
        *neighbour_column_names("is_last"),
        "elapsed_time",
        *PREVIOUS_ACTION_FLAGS,
    ),
    "session": (
        "sub_step",
        "session_duration",
        "step_duration",
        "it_count",
        "is_zeroit",
        "step_elapsed_mean",
        "uniqueref_ratio",
        *ACTION_COUNTS,
        *FIRST_ACTION_FLAGS,
        *INTERACTION_FLAGS,
        *neighbour_column_names("clickouted"),
        "precnt_ratio",
        *INTERACTION_RATIOS,
    ),
    "item": (
        "impsocre",
        "ctrbyitem",
        "dropout_rate",
        "all_dropout_rate",
        "next_elapsed_time",
        "next_elapsed_time_byco",
        *TIME_GAP_COLUMNS,
        *ACTION_RATES,
        *(f"{rate}_rank" for rate in ACTION_RATES),
    ),
    "context": (
        *DEVICE_FLAGS,
        *FILTER_FLAGS,
        "city_prob",
        "country_name_prob",
        "platform_prob",
        "ctrbycity",
        "ctrbycity_rank",
        "ctrbyplatform",
        "ctrbyplatform_rank",
        "ctrbytsh24",
    ),
    "pair": (
        "bayes_li",
        "sv2v_score",
        "sv2v_score_mean",
        "sv2v_score_std",
        "sv2v_score_norm",
    ),
    "catalogue": ("star", "rating", "ctrbyprops", *embedding_columns()),
}


def tag_columns(vocabulary: Sequence[str], taken: Collection[str]) -> list[str]:
    """Return a SQL-safe ``p<Tag>`` column name per tag, appending underscores on case-insensitive collisions."""
    used_names = {name.lower() for name in taken}
    names = []
    for tag in vocabulary:
        name = "p" + re.sub("[^0-9A-Za-z]+", "_", tag)
        while name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        names.append(name)
    return names


def get_feature_families(tag_flags: Sequence[str]) -> dict[str, tuple[str, ...]]:
    """Return all model inputs by family, with the tag flags added to the catalogue family."""
    return {
        **FEATURE_FAMILIES,
        "catalogue": (*FEATURE_FAMILIES["catalogue"], *tag_flags),
    }
