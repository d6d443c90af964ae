"""Per-run working directory for a named query's tables and checkpoints."""

from pyspark.sql import DataFrame, SparkSession

from epitally.operators.quarantine import REJECTS_LAYOUT
from epitally.schemas import Layout
from epitally.sinks.parquet import ParquetTable
from epitally.storage import work_folder


class Workspace:
    """A new directory on the cluster's shared storage, so a run never writes to its capture."""

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.folder = work_folder(spark, label)
        self.restart_dir = self.path("restart")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def table(
        self, name: str, layout: Layout, copy_of: DataFrame | None = None
    ) -> ParquetTable:
        """Return the keyed table `name`, overwriting its contents with `copy_of` if given."""
        table = ParquetTable(self.spark, self.path(name), layout)
        if copy_of is not None:
            table.replace_all(copy_of)
        return table

    def rejects(self) -> ParquetTable:
        return self.table("rejects", REJECTS_LAYOUT)
