"""Keyed table wrappers that add column renaming or console output."""

import threading
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame

from epitally.schemas import Layout
from epitally.sinks.table import TOMBSTONE_COL, KeyedTable
from epitally.storage import cached

_console_lock = threading.Lock()


class _View(KeyedTable):
    def __init__(self, table: KeyedTable, layout: Layout):
        super().__init__(table.spark, layout)
        self.table = table
        self.location = table.location
        self.key_length = table.key_length


class RenamedTable(_View):
    """A wrapper that maps `layout` column names to their stored names using `column_mapping`."""

    def __init__(
        self, table: KeyedTable, layout: Layout, column_mapping: Mapping[str, str]
    ):
        super().__init__(table, layout)
        self._own_names = column_mapping

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        df = self.table.read(None if matching is None else self._as_stored(matching))
        return df.toDF(*self.columns)

    def _write(self, changes_df: DataFrame, whole: bool) -> None:
        self.table._write(self._as_stored(changes_df), whole)

    def _as_stored(self, rows: DataFrame) -> DataFrame:
        return rows.toDF(*(self._own_names.get(name, name) for name in rows.columns))


class PrintingTable(_View):
    """A wrapper that prints up to `rows` rows of each write, without truncating values.

    Spark's console sink would collect the entire batch on the driver. This writes all rows to the
    table and collects only those it prints.
    """

    def __init__(
        self, table: KeyedTable, rows: int, order: Sequence[Column | str] = ()
    ):
        super().__init__(table, Layout(table.schema.toDDL(), tuple(table.keys)))
        self._rows = rows
        self._order = [*order, *table.keys]

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        return self.table.read(matching)

    def _write(self, changes_df: DataFrame, whole: bool) -> None:
        with cached(changes_df):
            self.table._write(changes_df, whole)
            written_df = changes_df.filter(~changes_df[TOMBSTONE_COL]).drop(
                TOMBSTONE_COL
            )
            heading = f"{written_df.count()} rows written to {self.location}"
            with _console_lock:
                print(heading)
                written_df.orderBy(*self._order).show(self._rows, truncate=False)
