"""Queries that decode both feeds, forward valid records and quarantine invalid ones."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, lit, struct, to_json

from epitally.operators import archive, decode, drift, ledger, log_health, reports
from epitally.plans import inputs
from epitally.plans.workspace import Workspace
from epitally.schemas import (
    COUNT_COLUMNS,
    LEDGER_TOTALS,
    MOVEMENT_FIELDS,
    LOCATION_ID_COLUMNS,
    REPORT_FIELDS,
)
from epitally.sources.capture import REPORT_LOG, SUPPLY_LOG, Capture
from epitally.streaming import monitor, report_jobs, supply_jobs
from epitally.streaming.runtime import DRAIN

_MESSAGE = ("partition", "offset")


def decode_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every valid report as a typed row, including duplicates."""
    return inputs.reports(spark, data_dir).select(
        *_MESSAGE, "timestamp", *REPORT_FIELDS
    )


def province_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date, location and five case counts of every province report."""
    return reports.province_snapshots(inputs.provinces(spark, data_dir))


def city_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date, location and five case counts of every valid non-province report."""
    return inputs.cities(spark, data_dir).select(
        *_MESSAGE,
        "datetime",
        "provinceShortName",
        "cityName",
        *LOCATION_ID_COLUMNS,
        *COUNT_COLUMNS
    )


def explode_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each province report's daily history into rows that include the province's keys."""
    return inputs.history_entries(spark, data_dir).drop("timestamp")


def decode_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every valid supply movement as a typed row, including retries."""
    movements = inputs.movements(spark, data_dir)
    return movements.select(*_MESSAGE, "timestamp", "name", "category", "count")


def route_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert every valid movement to a signed ledger entry."""
    movements = inputs.movements(spark, data_dir)
    return ledger.with_ledger_columns(movements).select(
        *_MESSAGE, "name", *LEDGER_TOTALS
    )


def stream_decode_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream valid reports as typed rows to an append-only directory and read it back."""
    log = Capture(spark, data_dir).reports
    workspace = Workspace(spark, "decoded-feed")
    report_jobs.start_decoded_feed(
        log, workspace.path("feed"), workspace.restart_dir, DRAIN
    ).wait()
    return spark.read.parquet(workspace.path("feed"))


def stream_province_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream province snapshots to an append-only directory and read it back."""
    log = Capture(spark, data_dir).reports
    workspace = Workspace(spark, "snapshot-feed")
    report_jobs.start_snapshot_feed(
        log, workspace.path("feed"), workspace.restart_dir, DRAIN
    ).wait()
    return spark.read.parquet(workspace.path("feed"))


def archive_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream reports to date-partitioned province, city and history archives and summarise them."""
    log = Capture(spark, data_dir).reports
    workspace = Workspace(spark, "archive")
    report_jobs.start_archive(
        log, workspace.path("archive"), workspace.restart_dir, DRAIN
    ).wait()
    schema = "archive STRING, sent_date DATE, locationId BIGINT, confirmedCount INT"
    return archive.summarise_partitions(
        spark.read.schema(schema).parquet(workspace.path("archive"))
    )


def report_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and list the reports that cannot be decoded, flattened or served."""
    log = Capture(spark, data_dir).reports
    workspace = Workspace(spark, "report-quarantine")
    report_jobs.start_quarantine(
        log, workspace.path("rejects"), workspace.restart_dir, DRAIN
    ).wait()
    return _read_rejects(workspace)


def movement_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and list the supply messages that cannot be applied to the ledger."""
    log = Capture(spark, data_dir).supplies
    workspace = Workspace(spark, "movement-quarantine")
    supply_jobs.start_quarantine(
        log, workspace.path("rejects"), workspace.restart_dir, DRAIN
    ).wait()
    return _read_rejects(workspace)


def strict_feed_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the offset in each partition at which the services would stop with `strict=True`."""
    capture = Capture(spark, data_dir)

    def select_reasons(log_name: str, validated: DataFrame) -> DataFrame:
        return validated.select(lit(log_name).alias("log_name"), *_MESSAGE, "reason")

    reports_df = decode.validate_histories(
        decode.validate_reports(capture.reports.read())
    )
    supplies_df = decode.validate_movements(capture.supplies.read())
    results = select_reasons(REPORT_LOG, reports_df).unionByName(
        select_reasons(SUPPLY_LOG, supplies_df)
    )
    return log_health.first_invalid_offsets(results, ["log_name", "partition"])


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile field presence and JSON types per day for both feeds."""
    capture = Capture(spark, data_dir)
    report_profile, supply_profile = (
        drift.profile_fields(capture.log(log_name).read(), expected_fields).select(
            lit(log_name).alias("log_name"), "*"
        )
        for log_name, expected_fields in (
            (REPORT_LOG, REPORT_FIELDS),
            (SUPPLY_LOG, MOVEMENT_FIELDS),
        )
    )
    return report_profile.unionByName(supply_profile)


def console_monitor(
    spark: SparkSession, data_dir: str, rows: int = monitor.PRINTED_ROWS
) -> DataFrame:
    """Print the first rows of the report results and ledger entries; return all rows as JSON."""
    capture = Capture(spark, data_dir)
    restart_dir = Workspace(spark, "monitor").restart_dir
    monitor.start_console_monitor(
        capture.reports, capture.supplies, restart_dir, DRAIN, rows
    ).wait()
    row_json = to_json(struct("*"), {"timeZone": "UTC"}).alias("row")
    views = [
        table.read().select(lit(name).alias("view"), row_json)
        for name, table in monitor.view_tables(spark, restart_dir).items()
    ]
    return reduce(DataFrame.unionByName, views)


def _read_rejects(workspace: Workspace) -> DataFrame:
    size = length("value").cast("long").alias("value_bytes")
    return workspace.spark.read.parquet(workspace.path("rejects")).select(
        *_MESSAGE, "reason", size
    )
