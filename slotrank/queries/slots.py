"""Jobs that return one row per displayed item of each target. Each builds one group of feature table columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from slotrank.operators import (
    candidates,
    catalogue,
    co_clicks,
    in_list,
    items,
    sessions,
    shares,
    transitions,
)
from slotrank.operators.embedding import embedding_columns, with_embedding
from slotrank.operators.joins import join_lookup_tables
from slotrank.operators.log import clicks, mark_clickouts, targets
from slotrank.operators.point_in_time import count_clicks_before_target
from slotrank.operators.shards import SHARDED_LIST_KEY, ListShards, compute_shard_count
from slotrank.queries.catalogue import item_tag_embedding
from slotrank.queries.reading import (
    read_clickouts,
    read_item_actions,
    read_log,
    read_marked,
    stage_clickouts,
    stage_log,
    build_target_shards,
    expand_target_slots,
)
from slotrank.schema import SESSION_KEY, SLOT_COLUMNS
from slotrank.sources.inputs import Inputs
from slotrank.sources.staging import stage


def _select_with_comparisons(
    slots: DataFrame, passthrough_cols: Sequence[str], comparisons: in_list.Columns
) -> DataFrame:
    return slots.withColumns(comparisons).select(
        *SLOT_COLUMNS, *passthrough_cols, *comparisons
    )


def expand_labelled_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each slot with its price, position and click label."""
    slots = expand_target_slots(read_clickouts(spark, folder))
    return slots.select(*SLOT_COLUMNS, "price", "n_imps", "pos", "pos_rate", "clicked")


def list_price_zscores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the z-score and rank of each price within its list."""
    actions = Inputs(spark, folder).actions()
    # The tasks that sort sessions also sort their slots, so size partitions by slot count rather than shuffle bytes.
    clickouts = mark_clickouts(actions, compute_shard_count(actions))
    return _select_with_comparisons(
        expand_target_slots(clickouts), ["price"], in_list.price_rank_features()
    )


def candidate_discount_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each price with the item's mean price across the target lists."""
    slots = expand_target_slots(read_clickouts(spark, folder))
    discounts_df = items.with_discount_rate(
        items.with_item_table(slots, items.compute_mean_prices(slots))
    )
    return discounts_df.select(
        *SLOT_COLUMNS, "price", "item_price_mean", "discount_rate"
    )


def peer_price_zscores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute price z-scores within each list, grouped separately by rating and by star level."""
    levels = catalogue.quality_levels(Inputs(spark, folder).items())
    shards = build_target_shards(read_clickouts(spark, folder))
    slots = catalogue.with_segment(shards.slots(), shards.deal_by_item(levels))
    return _select_with_comparisons(
        slots,
        ["price", "star", "rating"],
        in_list.peer_price_zscores(key=SHARDED_LIST_KEY),
    )


def candidate_tag_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Build indicators for the fixed and common tags, in ``catalogue.tag_vocabulary`` order."""
    item_tags_df = stage(
        catalogue.item_tags(Inputs(spark, folder).items()), "item-tags"
    )
    slots = expand_target_slots(read_clickouts(spark, folder))
    flags_df = catalogue.attach_tag_flags(
        slots, item_tags_df, catalogue.tag_vocabulary(item_tags_df)
    )
    return flags_df.select(*SLOT_COLUMNS, "tag_flags", "tags")


def candidate_embedding_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return each candidate's tag embedding."""
    slots = with_embedding(
        expand_target_slots(read_clickouts(spark, folder)),
        item_tag_embedding(spark, folder),
    )
    return slots.select(*SLOT_COLUMNS, *embedding_columns())


def _slots_with_click_stat_diffs(clickouts: DataFrame) -> DataFrame:
    targets_df = sessions.with_session_table(
        targets(clickouts), sessions.compute_click_stats(clicks(clickouts))
    )
    return sessions.with_habit_differences(candidates.expand(targets_df))


def clicked_position_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each candidate's position with the positions clicked in the session."""
    stat_cols = ["co_pos_min", "co_pos_max", "co_pos_mean"]
    diff_cols = ["co_pos_min_diff", "co_pos_mean_diff", "clickouted_pos_max_diff"]
    return _slots_with_click_stat_diffs(read_clickouts(spark, folder)).select(
        *SLOT_COLUMNS, *stat_cols, *diff_cols
    )


def clicked_price_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each candidate's price with the prices clicked in the session."""
    slots = _slots_with_click_stat_diffs(read_clickouts(spark, folder))
    return slots.select(
        *SLOT_COLUMNS, "price", "couted_price_mean", "clickouted_price_diff"
    )


def last_item_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return the last items the user interacted with before the target, and the time elapsed since."""
    slots = expand_target_slots(read_log(spark, folder))
    return _select_with_comparisons(
        slots, ["last_reference", "last_last_reference"], in_list.last_item()
    )


def neighbour_slot_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Flag whether adjacent slots hold a clicked item or the last item the user interacted with."""
    log = read_log(spark, folder)
    columns = {}
    for name, value in {
        "clickouted": col("clickouted"),
        "is_last": in_list.is_last_item(),
    }.items():
        columns |= {name: value, **in_list.neighbour_features(name, value)}
    return _select_with_comparisons(
        sessions.with_clicked_in_session(expand_target_slots(log), clicks(log)),
        [],
        columns,
    )


def candidate_interaction_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each candidate's interaction type flags and interaction ratio within the session."""
    log = read_marked(spark, folder)
    slots = sessions.with_attention(
        expand_target_slots(log), sessions.attention(sessions.count_interactions(log))
    )
    return slots.select(*SLOT_COLUMNS, *sessions.INTERACTION_FLAGS, "precnt_ratio")


def candidate_action_mix_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each candidate's overall action type rates and rank each rate within the list."""
    log = stage_log(read_item_actions(spark, folder), "city")
    shards = ListShards.of(targets(log))
    slots = items.with_item_table(
        shards.slots(),
        shards.deal_by_item(
            items.aggregate_item_actions(log, *items.action_rate_aggregates())
        ),
    )
    return _select_with_comparisons(
        slots,
        items.ACTION_RATES,
        in_list.ranks(items.ACTION_RATES, key=SHARDED_LIST_KEY),
    )


def candidate_city_platform_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each candidate's click shares for the target's city and platform, ranked within the list."""
    clickouts = stage_clickouts(spark, folder, "city", "platform")
    return (
        expand_target_slots(clickouts)
        .transform(
            shares.with_click_share,
            shares.compute_click_shares(clicks(clickouts), ["city"], "ctrbycity"),
        )
        .transform(
            shares.with_click_share,
            shares.compute_click_shares(
                clicks(clickouts), ["platform"], "ctrbyplatform"
            ),
        )
        .withColumns(in_list.ranks(["ctrbycity", "ctrbyplatform"]))
        .select(
            *SLOT_COLUMNS,
            "ctrbycity",
            "ctrbycity_rank",
            "ctrbyplatform",
            "ctrbyplatform_rank"
        )
    )


def candidate_daily_click_share(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each candidate's click share in the target's 24-hour period."""
    staged_df = stage_clickouts(spark, folder)
    clickouts = shares.with_period(staged_df, staged_df)
    shares_df = shares.compute_click_shares(clicks(clickouts), ["tsh24"], "ctrbytsh24")
    return shares.with_click_share(expand_target_slots(clickouts), shares_df).select(
        *SLOT_COLUMNS, "tsh24", "ctrbytsh24"
    )


def candidate_segment_click_share(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each candidate's click share among items with the same star and rating levels."""
    clickouts = stage_clickouts(spark, folder)
    levels = catalogue.quality_levels(Inputs(spark, folder).items())
    slots = items.with_item_table(
        expand_target_slots(clickouts),
        shares.compute_segment_click_shares(clicks(clickouts), levels),
    )
    return catalogue.with_segment(slots, levels).select(
        *SLOT_COLUMNS, "star", "rating", "ctrbyprops"
    )


def candidate_click_count_zscores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the z-scores of each candidate's click count within its list."""
    clickouts = stage_clickouts(spark, folder)
    slots = items.with_item_table(
        expand_target_slots(clickouts), items.count_clicks(clicks(clickouts))
    )
    return _select_with_comparisons(slots, ["cocntall"], in_list.zscores("cocntall"))


def candidate_transition_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score how often a click on each candidate follows the last item the user interacted with."""
    log = read_log(spark, folder)
    slots = transitions.with_transition_score(
        expand_target_slots(log), transitions.build_transition_table(clicks(log))
    )
    return slots.select(*SLOT_COLUMNS, "last_reference", "bayes_li")


def candidate_co_click_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score how often each candidate is co-clicked with the session's clicked items."""
    clickouts = stage_clickouts(spark, folder, "city")
    shards = ListShards.of(targets(clickouts))
    scores = co_clicks.co_click_scores(
        expand_target_slots(clickouts), co_clicks.CoClickGraph(clicks(clickouts))
    )
    slots = co_clicks.with_co_click_score(
        shards.slots(), shards.deal_by_item(scores, SESSION_KEY)
    )
    return _select_with_comparisons(
        slots, ["sv2v_score"], in_list.co_click_score_stats(key=SHARDED_LIST_KEY)
    )


def candidate_item_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each candidate's item statistics over the full log, with defaults for items with no actions."""
    log = read_log(spark, folder)
    statistics = join_lookup_tables(
        ["item_id"],
        items.exposure(candidates.explode_impressions(Inputs(spark, folder).actions())),
        items.with_popularity_index(
            items.aggregate_item_actions(
                log, *items.click_count_aggregates(), *items.dwell_time_aggregates()
            )
        ),
        items.compute_dropout_rates(sessions.count_interactions(log)),
    )
    slots = items.with_item_table(expand_target_slots(log), statistics)
    return slots.select(
        *SLOT_COLUMNS,
        "impsocre",
        "ctrbyitem",
        "nosearch_cnt",
        "next_elapsed_time",
        "dropout_rate"
    )


def point_in_time_click_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute click popularity as of each target's timestamp to avoid leaking future data into validation."""
    clickouts = stage_clickouts(spark, folder, "city")
    slots = count_clicks_before_target(targets(clickouts), clicks(clickouts))
    return slots.select(
        *SLOT_COLUMNS, "item_clicks", "city_clicks", "city_item_clicks", "city_share"
    )
