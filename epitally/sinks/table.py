"""The storage-independent interface for serving tables."""

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit
from pyspark.sql.types import StructType

from epitally.operators.merge import require_non_null_keys
from epitally.schemas import Layout

# Flags a change as a delete of its key rather than an upsert.
TOMBSTONE_COL = "_removed"


class KeyedTable(ABC):
    """A single-writer table with one row per key.

    Writes are atomic, so a failed write leaves the previous data readable. They are also
    idempotent, because they contain full rows rather than increments.
    """

    # The human-readable table location, and the maximum length of a string key, if any.
    location: str
    key_length: int | None = None

    def __init__(self, spark: SparkSession, layout: Layout):
        self.spark = spark
        self.schema = StructType.fromDDL(layout.schema)
        self.keys = list(layout.keys)
        self.columns = self.schema.fieldNames()
        if not self.keys or not set(self.keys) <= set(self.columns):
            raise ValueError(
                f"keys {self.keys} must be some of the columns {self.columns}"
            )

    @abstractmethod
    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Read all rows, or semi-join with `matching`, whose columns are a subset of the keys."""

    def upsert(self, df: DataFrame, replacing: DataFrame | None = None) -> None:
        """Insert new keys and replace existing ones. `df` must have at most one row per key.

        Keys present in `replacing` but not in `df` are deleted in the same write. A null key fails
        the write.
        """
        if replacing is None:
            self._write(
                self._changes(df.withColumn(TOMBSTONE_COL, lit(False))), whole=False
            )
            return
        upserts_df = df.withColumn("_kept", lit(True))
        joined_df = upserts_df.join(replacing.select(*self.keys), self.keys, "full")
        self._write(
            self._changes(joined_df.withColumn(TOMBSTONE_COL, isnull("_kept"))),
            whole=False,
        )

    def replace_all(self, df: DataFrame) -> None:
        """Overwrite the table with `df`."""
        self._write(self._changes(df.withColumn(TOMBSTONE_COL, lit(False))), whole=True)

    @abstractmethod
    def _write(self, changes_df: DataFrame, whole: bool) -> None:
        """Apply `changes_df` atomically, overwriting the entire table if `whole` is true."""

    def _changes(self, flagged_df: DataFrame) -> DataFrame:
        return require_non_null_keys(flagged_df, self.keys).select(
            *self._typed_columns(), TOMBSTONE_COL
        )

    def _typed_columns(self) -> list[Column]:
        return [col(field.name).cast(field.dataType) for field in self.schema]

    def _no_rows(self) -> DataFrame:
        empty_df = self.spark.range(0).select(
            *(lit(None).alias(name) for name in self.columns)
        )
        return empty_df.select(*self._typed_columns()).limit(0)
