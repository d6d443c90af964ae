"""Readers for a capture: a folder containing both message logs and tables from previous runs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from epitally.operators.targets import PROVINCES
from epitally.schemas import LEDGER_LAYOUT, OFFSETS_LAYOUT, POPULATION_LAYOUT, Layout
from epitally.sources.logs import ParquetLog

REPORT_LOG = "report_log"
SUPPLY_LOG = "supply_log"


@dataclass(frozen=True)
class Capture:
    """A captured dataset. Each table is a file or folder named `<table>.parquet` in `folder`."""

    spark: SparkSession
    folder: str

    @property
    def reports(self) -> ParquetLog:
        return self.log(REPORT_LOG)

    @property
    def supplies(self) -> ParquetLog:
        return self.log(SUPPLY_LOG)

    def log(self, log_name: str) -> ParquetLog:
        return ParquetLog(self.spark, self._path(log_name))

    def all_messages(self) -> DataFrame:
        """Return the union of both logs, with a `log_name` column identifying the source."""
        reports_df, supplies_df = (
            self.log(name).read().withColumn("log_name", lit(name))
            for name in (REPORT_LOG, SUPPLY_LOG)
        )
        return reports_df.unionByName(supplies_df)

    def stored_offsets(self) -> DataFrame:
        return self._stored("stored_offsets", OFFSETS_LAYOUT)

    def stored_ledger(self) -> DataFrame:
        return self._stored("stored_ledger", LEDGER_LAYOUT)

    def stored_provinces(self) -> DataFrame:
        return self._stored("stored_provinces", PROVINCES.layout)

    def province_population(self) -> DataFrame:
        return self._stored("province_population", POPULATION_LAYOUT)

    def _stored(self, table: str, layout: Layout) -> DataFrame:
        return self.spark.read.schema(layout.schema).parquet(self._path(table))

    def _path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"
