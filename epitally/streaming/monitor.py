"""Console monitoring for the report and supply feeds, independent of the services' tables."""

from pyspark.sql import SparkSession
from pyspark.sql.functions import desc

from epitally.operators import decode, ledger
from epitally.operators.quarantine import REJECTS_LAYOUT
from epitally.operators.targets import IMPORTED, SNAPSHOTS, TOTALS, TREND, Target
from epitally.schemas import LEDGER_LAYOUT, SEND_ORDER, Layout
from epitally.sinks.parquet import ParquetTable
from epitally.sinks.table import KeyedTable
from epitally.sinks.views import PrintingTable
from epitally.sources.logs import MessageLog
from epitally.streaming.report_service import build_report_output
from epitally.streaming.runtime import (
    EVERY_FIVE_SECONDS,
    Job,
    foreach_batch_writer,
    start_job,
)

PRINTED_ROWS = 20

_REPORT_VIEWS = (TOTALS, SNAPSHOTS, TREND, IMPORTED)
_LINES_LAYOUT = Layout(
    f"timestamp TIMESTAMP, partition BIGINT, offset BIGINT, {LEDGER_LAYOUT.schema}",
    ("partition", "offset"),
)


def view_tables(spark: SparkSession, restart_dir: str) -> dict[str, KeyedTable]:
    """Return the tables that store the full results previewed by the monitor."""
    layouts = {
        **{view.name: view.layout for view in _REPORT_VIEWS},
        "supplies": _LINES_LAYOUT,
    }
    return {
        name: ParquetTable(spark, f"{restart_dir}/views/{name}", layout)
        for name, layout in layouts.items()
    }


def with_console_output(target: Target, table: KeyedTable, rows: int) -> KeyedTable:
    """Wrap `table` to print each write, highest imported case counts or latest dates first."""
    if target.copied:
        return PrintingTable(table, rows)
    sort_column = "confirmedCount" if target is IMPORTED else target.keys[0]
    return PrintingTable(table, rows, [desc(sort_column)])


def start_console_monitor(
    report_log: MessageLog,
    supply_log: MessageLog,
    restart_dir: str,
    refresh: str = EVERY_FIVE_SECONDS,
    rows: int = PRINTED_ROWS,
) -> Job:
    """Start a job that writes each batch's results to `view_tables` and prints up to `rows` of each.

    The results are the changed totals, trend days and imported cases, plus new province snapshots
    and ledger entries.
    """
    tables = view_tables(report_log.spark, restart_dir)
    views = {
        view: with_console_output(view, tables[view.name], rows)
        for view in _REPORT_VIEWS
    }
    rejects_table = ParquetTable(
        report_log.spark, f"{restart_dir}/report_rejects", REJECTS_LAYOUT
    )
    entries_df = ledger.with_ledger_columns(
        decode.decode_movements(supply_log.stream())
    )
    return start_job(
        report_log.spark,
        restart_dir,
        refresh,
        reports=build_report_output(report_log, views, rejects_table, strict=False),
        supplies=foreach_batch_writer(
            entries_df,
            PrintingTable(tables["supplies"], rows, SEND_ORDER).upsert,
            "append",
        ),
    )
