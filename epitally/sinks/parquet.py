"""A keyed table backed by plain Parquet folders, for clusters without a serving database."""

import re
from collections import deque
from collections.abc import Callable, Collection, Iterable, Sequence
from datetime import UTC, datetime, timedelta
from itertools import chain
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from epitally import storage
from epitally.operators.ordered import latest_per_key
from epitally.schemas import Layout
from epitally.sinks.table import TOMBSTONE_COL, KeyedTable

RETENTION = timedelta(minutes=30)

_VERSION_COL = "_version"
_SLICE_COL = "table_slice"
_PART_NAME_PATTERN = re.compile(r"(?P<last>[0-9]{12})-from-(?P<first>[0-9]+)-[0-9a-f]+")


class _Part(NamedTuple):
    """A folder holding the merged changes of versions `first` through `last`."""

    first: int
    last: int
    path: str


class ParquetTable(KeyedTable):
    """A merge-on-read table. Each write adds a versioned folder, committed by its success marker.

    An upsert writes only its own rows, so its cost does not grow with the table; `read` returns the
    latest version of each key. To keep reads fast, tiered compaction merges every `fold_every`
    folders into one. Files are never overwritten, which suits object stores, and superseded folders
    are kept for `retention` so that in-flight reads can finish.

    `slice_by` is an integer expression over the keys, such as a day number. Each folder is
    partitioned by it, so that reads can prune partitions with `slices`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: Layout,
        fold_every: int = 16,
        retention: timedelta = RETENTION,
        slice_by: Column | None = None,
    ):
        super().__init__(spark, layout)
        if fold_every < 2:
            raise ValueError("fold_every must be at least 2")
        self.path = self.location = path
        self._stored_schema = (
            f"{layout.schema}, {TOMBSTONE_COL} BOOLEAN, {_VERSION_COL} BIGINT"
        )
        self._fold_every = fold_every
        self._retention = retention
        self._slice_by = slice_by
        self._written: dict[str, storage.OwnedFolder] = {}
        self._retired: deque[tuple[datetime, storage.OwnedFolder]] = deque()

    def read(
        self, matching: DataFrame | None = None, slices: Collection[int] | None = None
    ) -> DataFrame:
        """Return a snapshot of the table or selected partitions, readable for `retention`."""
        changes_df = self._latest(self._live_parts(), matching, slices)
        return changes_df.filter(~col(TOMBSTONE_COL)).select(*self.columns)

    def expired_folders(self) -> list[str]:
        """List the folders that were superseded more than `retention` ago.

        A run deletes only the folders it wrote. This list also includes those left by earlier runs,
        so that they can be cleaned up externally.
        """
        cutoff = datetime.now(UTC) - self._retention
        live_at_cutoff = self._live_parts(
            lambda path: storage.completed_at(self.spark, path) <= cutoff
        )
        return [
            part.path
            for part in self._parts()
            if part not in live_at_cutoff
            and any(
                live.first <= part.first and part.last <= live.last
                for live in live_at_cutoff
            )
        ]

    def _write(self, changes_df: DataFrame, whole: bool) -> None:
        while (
            self._retired and self._retired[0][0] <= datetime.now(UTC) - self._retention
        ):
            self._retired.popleft()[1].remove()
        version = max((part.last for part in self._live_parts()), default=0) + 1
        versioned_df = changes_df.withColumn(_VERSION_COL, lit(version).cast("long"))
        self._add_part(versioned_df, 1 if whole else version, version)

        compaction_span = 1
        while version % (compaction_span * self._fold_every) == 0:
            compaction_span *= self._fold_every
        if compaction_span > 1 and not whole:
            parts = [
                part
                for part in self._live_parts()
                if part.last > version - compaction_span
            ]
            compacted_df = self._latest(parts).filter(
                ~col(TOMBSTONE_COL) | lit(parts[0].first > 1)
            )
            self._add_part(compacted_df.hint("rebalance"), parts[0].first, version)

    def _add_part(self, df: DataFrame, first_version: int, last_version: int) -> None:
        folder = storage.OwnedFolder(
            self.spark, self.path, f"{last_version:012d}-from-{first_version}"
        )
        self._written[folder.path] = folder
        if self._slice_by is None:
            storage.write_with_success_marker(df, folder.path)
        else:
            partitioned_df = df.withColumn(_SLICE_COL, self._slice_by).hint(
                "rebalance", _SLICE_COL
            )
            storage.write_with_success_marker(partitioned_df, folder.path, [_SLICE_COL])
        if first_version < last_version:
            for path in self._written.keys() - {
                part.path for part in self._live_parts()
            }:
                self._retired.append((datetime.now(UTC), self._written.pop(path)))

    def _parts(self) -> list[_Part]:
        return [
            _Part(int(match["first"]), int(match["last"]), f"{self.path}/{match[0]}")
            for match in map(
                _PART_NAME_PATTERN.fullmatch, storage.list_names(self.spark, self.path)
            )
            if match
        ]

    def _live_parts(self, path_filter: Callable[[str], bool] = bool) -> list[_Part]:
        """Return the committed, non-superseded parts that pass `path_filter`, oldest first."""
        live_parts: list[_Part] = []
        for part in sorted(self._parts(), key=lambda part: (-part.last, part.first)):
            superseded = live_parts and part.last >= live_parts[0].first
            if (
                not superseded
                and storage.is_complete(self.spark, part.path)
                and path_filter(part.path)
            ):
                live_parts.insert(0, part)
        return live_parts

    def _folders(self, part: _Part, slices: Collection[int] | None) -> list[str]:
        if self._slice_by is None:
            return [part.path]
        if slices is None:
            names = storage.list_names(self.spark, part.path)
            return [
                f"{part.path}/{name}" for name in names if name.startswith(_SLICE_COL)
            ]
        partition_paths = (f"{part.path}/{_SLICE_COL}={value}" for value in slices)
        return [
            folder for folder in partition_paths if storage.exists(self.spark, folder)
        ]

    def _latest(
        self,
        parts: Sequence[_Part],
        matching: DataFrame | None = None,
        slices: Collection[int] | None = None,
    ) -> DataFrame:
        """Return the latest change for each key, including tombstones.

        The oldest part usually holds most of the rows, so it is anti-joined instead of deduplicated.
        """

        def read_folders(folders: Iterable[str]) -> DataFrame:
            df = self.spark.read.schema(self._stored_schema).parquet(*folders)
            return (
                df
                if matching is None
                else df.join(matching, matching.columns, "left_semi")
            )

        folders_by_part = [
            folders for part in parts if (folders := self._folders(part, slices))
        ]
        if not folders_by_part:
            metadata_columns = {
                TOMBSTONE_COL: lit(False),
                _VERSION_COL: lit(0).cast("long"),
            }
            return self._no_rows().withColumns(metadata_columns)
        base_folders, *delta_folders_by_part = folders_by_part
        if not delta_folders_by_part:
            return read_folders(base_folders)
        changes_df = read_folders(chain.from_iterable(delta_folders_by_part))
        unchanged_df = read_folders(base_folders).join(
            changes_df, self.keys, "left_anti"
        )
        if len(delta_folders_by_part) > 1:
            value_columns = [
                name for name in changes_df.columns if name not in self.keys
            ]
            changes_df = latest_per_key(
                changes_df, self.keys, value_columns, order=[_VERSION_COL]
            )
        return unchanged_df.unionByName(changes_df)
