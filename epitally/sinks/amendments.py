"""Multi-table transactions that recover from interruption without partial or duplicate updates."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from epitally import storage
from epitally.sinks.table import KeyedTable


class WriteAheadLog:
    """A directory-backed log that records each transaction before it is applied.

    Each entry stores the new rows. Interrupted writes are replayed from the entry instead of
    being recomputed from tables that have already changed.
    """

    def __init__(self, spark: SparkSession, log_dir: str):
        self._spark, self._folder = spark, log_dir

    def settle(self, tables: Mapping[str, KeyedTable]) -> int:
        """Replay the last entry if it was interrupted and return the committed entry count."""
        entry_paths = [
            f"{self._folder}/{name}"
            for name in storage.list_names(self._spark, self._folder)
            if storage.is_complete(self._spark, f"{self._folder}/{name}")
        ]
        if entry_paths and not storage.is_complete(
            self._spark, f"{entry_paths[-1]}/made"
        ):
            self._carry_out(entry_paths[-1], tables)
        return len(entry_paths)

    def make(
        self,
        tables: Mapping[str, KeyedTable],
        build_updates: Callable[[], Mapping[str, DataFrame]],
    ) -> None:
        """Log the DataFrames from `build_updates()`, then upsert them into `tables` by name."""
        entry_path = storage.OwnedFolder(
            self._spark, self._folder, f"{self.settle(tables):06d}"
        ).path
        for name, df in build_updates().items():
            storage.write_with_success_marker(df, f"{entry_path}/rows/{name}")
        storage.mark_complete(self._spark, entry_path)
        self._carry_out(entry_path, tables)

    def _carry_out(self, entry_path: str, tables: Mapping[str, KeyedTable]) -> None:
        names = storage.list_names(self._spark, f"{entry_path}/rows")
        if not tables.keys() >= set(names):
            raise RuntimeError(
                f"a change to {' and '.join(names)} was interrupted; run it again"
            )
        for name in names:
            tables[name].upsert(self._spark.read.parquet(f"{entry_path}/rows/{name}"))
        storage.mark_complete(self._spark, f"{entry_path}/made")
