"""The dashboard's tables: computed in one batch, served from the stream, or loaded in bulk."""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from epitally.operators import decode, reports, targets
from epitally.operators.targets import Target
from epitally.plans import inputs
from epitally.plans.workspace import Workspace
from epitally.schemas import COUNT_COLUMNS
from epitally.sinks import loads
from epitally.sinks.table import KeyedTable
from epitally.sources.capture import Capture
from epitally.sources.logs import MessageLog
from epitally.streaming import report_jobs
from epitally.streaming.report_service import start_report_service
from epitally.streaming.runtime import DRAIN

BOARD_DAYS = (date(2024, 1, 15), date(2024, 2, 1), date(2024, 3, 1))


def daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the national totals per report date in one batch, including undated reports."""
    return reports.daily_totals(inputs.provinces(spark, data_dir))


def history_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the national trend per history day in one batch, including undated entries."""
    return reports.history_trend(inputs.history_entries(spark, data_dir))


def imported_top_provinces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten provinces by imported cases on each report date."""
    return reports.top_provinces_by_imported_cases(
        decode.decode_imported_reports(Capture(spark, data_dir).reports.read())
    )


def province_board_as_of(
    spark: SparkSession, data_dir: str, days: Sequence[date] = BOARD_DAYS
) -> DataFrame:
    """Return point-in-time province snapshots as of each date in `days`."""
    return reports.province_snapshots_as_of(inputs.provinces(spark, data_dir), days)


def case_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole case-report service, and return its four tables labelled by `target`."""
    return serve_dashboard(
        Capture(spark, data_dir).reports, Workspace(spark, "case-reports")
    )


def serve_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve the national totals per report date."""
    return _serve_target(Capture(spark, data_dir), targets.TOTALS)


def serve_province_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve the latest snapshot per date and province into a copy of the stored province table."""
    capture = Capture(spark, data_dir)
    return _serve_target(capture, targets.PROVINCES, stored=capture.stored_provinces())


def serve_history_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve the national trend per history day."""
    return _serve_target(Capture(spark, data_dir), targets.TREND)


def serve_imported_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve the imported cases per report date and province."""
    return _serve_target(Capture(spark, data_dir), targets.IMPORTED)


def serve_city_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve the latest report per date, province and city."""
    return _serve_target(Capture(spark, data_dir), targets.CITIES)


def imported_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the live ranking of imported cases, and return the last one published."""
    log = Capture(spark, data_dir).reports
    workspace = Workspace(spark, "imported-ranking")
    table = workspace.table("ranking", report_jobs.RANKING_LAYOUT)
    report_jobs.start_imported_ranking(log, table, workspace.restart_dir, DRAIN).wait()
    return table.read().orderBy("rank_no")


def stream_daily_totals_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve daily totals that count only each province's latest snapshot."""
    log = Capture(spark, data_dir).reports
    workspace = Workspace(spark, "latest-totals")
    table = workspace.table("totals", report_jobs.LATEST_TOTALS_LAYOUT)
    report_jobs.start_latest_totals(log, table, workspace.restart_dir, DRAIN).wait()
    return table.read()


def stream_imported_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve each province's cases split into local and imported."""
    log = Capture(spark, data_dir).reports
    workspace = Workspace(spark, "imported-share")
    table = workspace.table("shares", report_jobs.IMPORTED_SHARE_LAYOUT)
    report_jobs.start_imported_share(log, table, workspace.restart_dir, DRAIN).wait()
    return table.read()


def stream_silent_provinces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain alerts for provinces with a reporting gap of more than two days."""
    log = Capture(spark, data_dir).reports
    workspace = Workspace(spark, "silences")
    table = workspace.table("alerts", report_jobs.SILENCES_LAYOUT)
    report_jobs.start_silence_alerts(log, table, workspace.restart_dir, DRAIN).wait()
    return table.read()


def keyed_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest snapshots into a copy of the province table; report each row's action."""
    snapshots = reports.latest_snapshots(inputs.provinces(spark, data_dir))
    return loads.merge_into(_province_table(spark, data_dir), snapshots)


def province_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a copy of the province table, replacing all dates that the log covers."""
    table = _province_table(spark, data_dir)
    snapshots = reports.latest_snapshots(inputs.provinces(spark, data_dir))
    rebuilt_dates = loads.replace_groups(table, snapshots, by=["datetime"])
    rebuilt_flags = rebuilt_dates.withColumn("rebuilt", lit(True))
    return (
        table.read().join(rebuilt_flags, "datetime", "left").fillna({"rebuilt": False})
    )


def serve_dashboard(log: MessageLog, workspace: Workspace) -> DataFrame:
    """Update the four tables in `workspace` from `log`, and return their union."""
    tables = {
        target: workspace.table(target.name, target.layout)
        for target in targets.DASHBOARD
    }
    start_report_service(
        log, tables, workspace.rejects(), workspace.restart_dir, DRAIN
    ).wait()
    return _union_tables(tables)


def _union_tables(tables: Mapping[Target, KeyedTable]) -> DataFrame:
    """Union the tables under common column names, filling missing columns with null."""
    column_renames = {
        "datetime": "date_key",
        "dateId": "date_key",
        "locationId": "location_id",
        "pid": "location_id",
    }
    table_dfs = [
        table.read()
        .withColumnsRenamed(column_renames)
        .withColumn("target", lit(target.name))
        for target, table in tables.items()
    ]
    combined = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), table_dfs
    )
    measures = (col(name).cast("long") for name in (*COUNT_COLUMNS, "confirmedIncr"))
    return combined.select(
        "target", "date_key", "location_id", "provinceShortName", *measures
    )


def _serve_target(
    capture: Capture, target: Target, stored: DataFrame | None = None
) -> DataFrame:
    workspace = Workspace(capture.spark, target.name)
    tables = {target: workspace.table(target.name, target.layout, copy_of=stored)}
    start_report_service(
        capture.reports, tables, workspace.rejects(), workspace.restart_dir, DRAIN
    ).wait()
    return tables[target].read()


def _province_table(spark: SparkSession, data_dir: str) -> KeyedTable:
    stored = Capture(spark, data_dir).stored_provinces()
    return Workspace(spark, "provinces").table(
        "provinces", targets.PROVINCES.layout, stored
    )
