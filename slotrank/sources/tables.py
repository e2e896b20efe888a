"""Versioned Parquet tables with atomic overwrites and upserts.

Each write goes to its own folder and is committed only once its marker file exists, so a job that fails
midway leaves the table unchanged. An upsert writes only the changed rows as a delta, which is merged with
the last full snapshot on read. A table supports one writer at a time.
"""

import json
import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import cache, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, pmod, xxhash64
from pyspark.sql.types import StructType

from slotrank.operators.joins import anti_join, semi_join, split_by_bloom_filter
from slotrank.sources import files
from slotrank.sources.staging import read_table

BUCKETS_SETTING = "spark.slotrank.tableBuckets"
DEFAULT_BUCKETS = 16

_LAYER = "_layer"
_BUCKET = "key_bucket"
_COMMIT_MARKER = "_COMMITTED"
_COMMIT_NAME_PATTERN = re.compile(r"v(-?\d+)-(full|changes)(?:_since(-?\d+))?-\w+")


class _Commit(NamedTuple):
    """A full snapshot of the table, or a delta covering versions ``since`` to ``version``."""

    version: int
    is_full: bool
    since: int
    folder: str


def _next_version(commits: list[_Commit], requested_version: int | None) -> int | None:
    """Return the version to write, or None if the requested version has already been reached."""
    if requested_version is None:
        return commits[-1].version + 1 if commits else 0
    return (
        None
        if commits and commits[-1].version >= requested_version
        else requested_version
    )


def _union_layers(layers: list[DataFrame]) -> DataFrame:
    return reduce(
        DataFrame.unionByName,
        (df.withColumn(_LAYER, lit(index)) for index, df in enumerate(layers)),
    )


@dataclass(frozen=True)
class StoredTable:
    """A versioned Parquet table stored at ``path``.

    If ``bucket_by`` names one of the key columns, rows are bucketed by its hash and a lookup reads only the buckets
    it needs. Beyond ``max_overlays`` deltas the latest are compacted, and the snapshot is rewritten only once they
    are comparable to it in size. With ``drop_own_superseded``, this instance deletes the ``superseded_folders`` that
    it wrote; nothing else is ever deleted.
    """

    spark: SparkSession
    path: str
    key: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    bucket_by: str | None = None
    max_overlays: int = 12
    drop_own_superseded: bool = False
    _own_folders: set[str] = field(
        default_factory=set, init=False, repr=False, compare=False
    )

    def version(self) -> int | None:
        """Return the latest committed version, or None if there are no commits."""
        commits = self._live_writes()
        return commits[-1].version if commits else None

    def has_version(self, version: int) -> bool:
        """Return whether the table has already reached ``version``."""
        current_version = self.version()
        return current_version is not None and current_version >= version

    def data_path(self) -> str:
        """Return the folder holding exactly the current rows as plain Parquet. Raises if there are unmerged deltas."""
        commits = self._live_writes()
        if len(commits) != 1:
            raise FileNotFoundError(
                f"The table at {self.path} is not in one folder; replace() puts it there"
            )
        return commits[0].folder

    def read(
        self, empty: StructType | str | None = None, before: int | None = None
    ) -> DataFrame:
        """Read the current rows, or those before a version. A missing table reads as empty given the schema ``empty``."""
        return self._overlay(self._layers(self._live_writes(before), empty))

    def rows_for(
        self,
        keys_df: DataFrame,
        join_keys: Sequence[str],
        empty: StructType | str | None = None,
        before: int | None = None,
    ) -> DataFrame:
        """Read the current rows, or those before a version, that match ``keys_df`` on the key columns ``join_keys``.

        Layers are filtered before they are merged, so a small lookup shuffles only a fraction of a large table.
        """
        layers = self._layers(
            self._live_writes(before),
            empty,
            keys_df if self.bucket_by in join_keys else None,
        )
        if len(layers) == 1:
            return semi_join(layers[0], keys_df, join_keys)
        return self._newest(semi_join(_union_layers(layers), keys_df, join_keys))

    def replace(self, rows: DataFrame, version: int | None = None) -> DataFrame:
        """Overwrite the table with ``rows`` unless it has already reached ``version``, then read it back."""
        version = _next_version(self._live_writes(), version)
        if version is not None:
            self._write(rows, version, "full")
        return self.read()

    def upsert(self, updates_df: DataFrame, version: int | None = None) -> None:
        """Insert or replace rows, which must be unique by key. Does nothing if ``version`` was already reached."""
        commits = self._live_writes()
        version = _next_version(commits, version)
        if version is None:
            return
        if len(commits) <= self.max_overlays:
            self._write(updates_df, version, "changes" if commits else "full")
            return
        commits_to_compact = self._worth_merging(commits)
        commit_type = (
            "full"
            if commits_to_compact[0].is_full
            else f"changes_since{commits_to_compact[0].since}"
        )
        self._write(
            self._overlay([*self._layers(commits_to_compact), updates_df]),
            version,
            commit_type,
        )

    def superseded_folders(self) -> list[str]:
        """List the folders a retention policy may delete: those needed by neither the current nor the previous version."""
        version = self.version()
        retained_commits = {*self._live_writes(), *self._live_writes(before=version)}
        unused_commits = [
            commit for commit in self._attempts() if commit not in retained_commits
        ]
        return [
            commit.folder
            for commit in unused_commits
            if version is not None and commit.version < version
        ]

    def _attempts(self) -> list[_Commit]:
        """List all write attempts, committed or not, oldest first."""
        matches = filter(
            None,
            map(
                _COMMIT_NAME_PATTERN.fullmatch,
                files.list_child_names(self.spark, self.path),
            ),
        )
        return sorted(
            _Commit(
                int(match[1]),
                match[2] == "full",
                int(match[3] or match[1]),
                f"{self.path}/{match[0]}",
            )
            for match in matches
        )

    def _live_writes(self, before: int | None = None) -> list[_Commit]:
        """Return the last committed snapshot and the deltas committed after it, oldest first."""
        active_commits = []
        for commit in reversed(self._attempts()):
            if (before is None or commit.version < before) and files.exists(
                self.spark, f"{commit.folder}/{_COMMIT_MARKER}"
            ):
                active_commits.append(commit)
                before = commit.since
                if commit.is_full:
                    break
        return active_commits[::-1]

    def _worth_merging(self, commits: list[_Commit]) -> list[_Commit]:
        """Select the latest commits to compact, going back while each is at most twice the total size of later ones."""
        sizes = [files.total_bytes(self.spark, commit.folder) for commit in commits]
        start = len(commits) - 1
        while start and sizes[start - 1] <= 2 * sum(sizes[start:]):
            start -= 1
        return commits[start:]

    def _bucket(self, n_buckets: int) -> Column:
        return pmod(xxhash64(self.bucket_by), lit(n_buckets)).cast("int")

    def _write(self, rows: DataFrame, version: int, commit_type: str) -> None:
        folder = f"{self.path}/v{version:08d}-{commit_type}-{uuid.uuid4().hex}"
        partition_cols = list(self.partition_by)
        n_buckets = None
        if self.bucket_by:
            n_buckets = int(self.spark.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS)))
            partition_cols.append(_BUCKET)
            rows = rows.withColumn(_BUCKET, self._bucket(n_buckets)).hint(
                "rebalance", *partition_cols
            )
        rows.write.partitionBy(*partition_cols).parquet(folder)
        metadata = {**rows.schema.jsonValue(), "buckets": n_buckets}
        files.publish_text(
            self.spark, f"{folder}/{_COMMIT_MARKER}", json.dumps(metadata)
        )
        if self.drop_own_superseded:
            self._own_folders.add(folder)
            for superseded_folder in self._own_folders.intersection(
                self.superseded_folders()
            ):
                files.remove_own_folder(self.spark, superseded_folder)
                self._own_folders.remove(superseded_folder)

    def _layers(
        self,
        commits: list[_Commit],
        empty: StructType | str | None = None,
        keys_df: DataFrame | None = None,
    ) -> list[DataFrame]:
        """Read one DataFrame per commit, pruned to the buckets of ``keys_df`` if given."""

        @cache
        def collect_bucket_ids(n_buckets: int) -> list[int]:
            return [
                row[0]
                for row in keys_df.select(self._bucket(n_buckets)).distinct().collect()
            ]

        def read_commit(commit: _Commit) -> DataFrame:
            metadata = json.loads(
                files.read_text(self.spark, f"{commit.folder}/{_COMMIT_MARKER}")
            )
            df = read_table(self.spark, commit.folder, StructType.fromJson(metadata))
            if not metadata.get("buckets"):
                return df
            if keys_df is not None:
                df = df.filter(
                    col(_BUCKET).isin(collect_bucket_ids(metadata["buckets"]))
                )
            return df.drop(_BUCKET)

        if commits:
            return list(map(read_commit, commits))
        if empty is None:
            raise FileNotFoundError(f"No table at {self.path}")
        return [self.spark.createDataFrame([], empty).limit(0)]

    def _newest(self, layers_df: DataFrame) -> DataFrame:
        columns = [name for name in layers_df.columns if name != _LAYER]
        latest_values = [
            max_by(name, _LAYER).alias(name) for name in columns if name not in self.key
        ]
        return layers_df.groupBy(*self.key).agg(*latest_values).select(*columns)

    def _overlay(self, layers: list[DataFrame]) -> DataFrame:
        base_df, *deltas = layers
        if not deltas:
            return base_df
        updates_df = (
            deltas[0] if len(deltas) == 1 else self._newest(_union_layers(deltas))
        )
        # Only the rows that an upsert may have replaced are shuffled.
        maybe_updated_df, unchanged_df = split_by_bloom_filter(
            base_df, self.key, _union_layers(deltas).select(*self.key)
        )
        return unchanged_df.unionByName(
            anti_join(maybe_updated_df, updates_df, self.key)
        ).unionByName(updates_df)
