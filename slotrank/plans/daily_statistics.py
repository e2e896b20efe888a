"""Item click and exposure statistics, updated incrementally by day without rereading other days.

A batch holds the unprocessed actions of one UTC day. It is first written to a journal, which is used to
deduplicate later input, so a day may arrive in parts, late or twice. The other tables use the journal entry's
number as their version, which makes applying a batch idempotent and lets a restarted job resume.

A train session's last clickout is a target and is not counted as a click until a later clickout of the session
arrives. A separate state table therefore tracks each session's pending clickout.
"""

import re
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from slotrank.functions.actions import has_reference, has_impressions, is_clickout
from slotrank.functions.columns import safe_divide
from slotrank.functions.times import utc_day
from slotrank.operators.candidates import expand
from slotrank.operators.joins import anti_join
from slotrank.operators.log import deduplicate_actions
from slotrank.operators.splits import is_labelled
from slotrank.schema import ACTION_KEY, ACTION_ORDER
from slotrank.sources import files
from slotrank.sources.staging import scratch, stage
from slotrank.sources.tables import StoredTable

_TOTALS_SCHEMA = "item_id string, cocntall long, n_shown long, prominence double"
_MEASURES = ("cocntall", "n_shown", "prominence")
_ENTRY_NAME_PATTERN = re.compile(r"batch(\d+)-day(-?\d+)")


class _Entry(NamedTuple):
    number: int
    day: int


def _sum_by_item(df: DataFrame) -> DataFrame:
    return (
        df.toDF("item_id", *_MEASURES)
        .groupBy("item_id")
        .agg(*[F.sum(name).alias(name) for name in _MEASURES])
    )


class DailyItemStatistics:
    """Incrementally updated item statistics stored under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._journal = f"{folder}/journal"
        self._totals = StoredTable(
            spark, f"{folder}/totals", ["item_id"], bucket_by="item_id"
        )
        self._pending = StoredTable(
            spark, f"{folder}/pending_clickouts", ["session_id"], bucket_by="session_id"
        )

    def last_day(self) -> int | None:
        """Return the latest fully or partially applied day, in days since 1970-01-01."""
        version = self._totals.version()
        return (
            None
            if version is None
            else max(entry.day for entry in self._entries() if entry.number <= version)
        )

    def read(self) -> DataFrame:
        """Return the click count, impression count and mean reciprocal position of each item shown or clicked."""
        totals = self._totals.read(empty=_TOTALS_SCHEMA)
        return totals.select(
            "item_id",
            "cocntall",
            "n_shown",
            safe_divide("prominence", "n_shown").alias("impsocre"),
        )

    def apply(self, actions: DataFrame) -> None:
        """Merge all unprocessed actions into the statistics in daily batches, oldest first."""
        entries = self._entries()
        version = self._totals.version()
        if version is not None and version >= len(entries):
            raise FileNotFoundError(
                f"{self._journal} lacks batches that the statistics already count"
            )
        for entry in entries[0 if version is None else version + 1 :]:
            self._apply_entry(entry)

        relevant_actions = actions.filter(is_clickout() | has_impressions())
        new_actions = relevant_actions.select(
            *ACTION_KEY, "action_type", "reference", "impressions", "prices"
        )
        day_col = utc_day("timestamp").alias("day")
        affected_days = {
            row.day for row in new_actions.select(day_col).distinct().collect()
        }
        if applied_batches := [
            self._batch(entry).read() for entry in entries if entry.day in affected_days
        ]:
            new_actions = anti_join(
                new_actions, reduce(DataFrame.union, applied_batches), ACTION_KEY
            )
        with scratch(self._spark):
            by_day = stage(
                deduplicate_actions(new_actions).select("*", day_col),
                "new-actions",
                partition_by=["day"],
            )
            new_days = sorted(
                row.day for row in by_day.select("day").distinct().collect()
            )
            for entry in map(_Entry._make, enumerate(new_days, len(entries))):
                self._batch(entry).replace(
                    by_day.filter(col("day") == entry.day).drop("day")
                )
                self._apply_entry(entry)

    def _batch(self, entry: _Entry) -> StoredTable:
        return StoredTable(
            self._spark, f"{self._journal}/batch{entry.number}-day{entry.day}"
        )

    def _entries(self) -> list[_Entry]:
        """Return the journal entries of all committed batches, numbered from 0."""
        matches = filter(
            None,
            map(
                _ENTRY_NAME_PATTERN.fullmatch,
                files.list_child_names(self._spark, self._journal),
            ),
        )
        entries = sorted(_Entry(int(match[1]), int(match[2])) for match in matches)
        return [entry for entry in entries if self._batch(entry).version() is not None]

    def _apply_entry(self, entry: _Entry) -> None:
        actions = self._batch(entry).read()
        clickouts = actions.filter(is_clickout())
        incoming = clickouts.filter(is_labelled()).select(
            "session_id", *ACTION_ORDER, "reference"
        )
        old_pending = self._pending.rows_for(
            incoming, ["session_id"], incoming.schema, before=entry.number
        )
        latest = F.max(struct(*ACTION_ORDER, "reference")).alias("latest")
        new_pending = (
            old_pending.union(incoming)
            .groupBy("session_id")
            .agg(latest)
            .select("session_id", "latest.*")
        )
        self._pending.upsert(new_pending, entry.number)

        def build_click_deltas(df: DataFrame, delta: int) -> DataFrame:
            return df.filter(has_reference()).select(
                "reference", lit(delta), lit(0), lit(0.0)
            )

        deltas = _sum_by_item(
            expand(actions)
            .select("impression", lit(0), lit(1), 1 / col("pos"))
            .union(build_click_deltas(clickouts, 1))
            .union(build_click_deltas(new_pending, -1))
            .union(build_click_deltas(old_pending, 1))
        )
        with scratch(self._spark):
            # An item referenced only by a pending clickout has a net delta of zero.
            deltas = stage(deltas.filter("cocntall > 0 OR n_shown > 0"), "item-changes")
            # Upsert the totals last, because this write marks the batch as applied.
            existing_totals = self._totals.rows_for(deltas, ["item_id"], _TOTALS_SCHEMA)
            self._totals.upsert(
                _sum_by_item(existing_totals.union(deltas)), entry.number
            )
