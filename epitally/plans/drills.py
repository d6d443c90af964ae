"""Recovery drills: replay a capture through the services with a restart, a crash or a late start.

Run them on real traffic before deploying the services to a new cluster or storage system.
"""

from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from epitally.operators import offsets
from epitally.plans.dashboard import serve_dashboard
from epitally.plans.workspace import Workspace
from epitally.schemas import (
    ENVELOPE_COLUMNS,
    LEDGER_GROUP,
    LEDGER_LAYOUT,
    OFFSETS_LAYOUT,
)
from epitally.sinks.parquet import ParquetTable
from epitally.sinks.table import KeyedTable
from epitally.sources.capture import SUPPLY_LOG, Capture
from epitally.sources.logs import MessageLog, ParquetLog
from epitally.storage import checkpoint
from epitally.streaming.membership import ConsumerGroupState
from epitally.streaming.runtime import DRAIN
from epitally.streaming.supply_jobs import start_running_ledger
from epitally.streaming.supply_service import start_supply_service

DRILL_TIME = datetime(2024, 2, 1, tzinfo=UTC)


def case_report_restart(
    spark: SparkSession, data_dir: str, stop_at: datetime = DRILL_TIME
) -> DataFrame:
    """Stop and restart the case-report service, summarising its four tables after each run."""
    workspace = Workspace(spark, "report-restart")
    messages = Capture(spark, data_dir).reports.read()
    return (
        _run_with_restart(
            workspace, messages, stop_at, lambda log: serve_dashboard(log, workspace)
        )
        .groupBy("run_no", "target", "date_key")
        .agg(
            count("*").alias("table_rows"),
            F.sum("confirmedCount").alias("confirmedCount"),
        )
    )


def supply_ledger_restart(
    spark: SparkSession, data_dir: str, stop_at: datetime = DRILL_TIME
) -> DataFrame:
    """Stop and restart the running ledger job, returning a table snapshot after each run."""
    workspace = Workspace(spark, "ledger-restart")

    def run_job(log: MessageLog) -> DataFrame:
        ledger = workspace.table("ledger", LEDGER_LAYOUT)
        start_running_ledger(log, ledger, workspace.restart_dir, DRAIN).wait()
        return ledger.read()

    return _run_with_restart(
        workspace, Capture(spark, data_dir).supplies.read(), stop_at, run_job
    )


def supply_crash_recovery(
    spark: SparkSession, data_dir: str, group: str = LEDGER_GROUP
) -> DataFrame:
    """Crash the supply service between its ledger write and its offset commit, and restart it.

    Returns both tables: each item's stock, and the group's offset in each partition.
    """
    capture = Capture(spark, data_dir)
    workspace = Workspace(spark, "crash-recovery")
    ledger = workspace.table("ledger", LEDGER_LAYOUT, copy_of=capture.stored_ledger())
    offsets_table = workspace.table(
        "offsets", OFFSETS_LAYOUT, copy_of=capture.stored_offsets()
    )

    ConsumerGroupState(
        capture.supplies, group, ledger, offsets_table, workspace.restart_dir
    )
    try:
        unwritable_offsets = _UnwritableTable(spark, offsets_table.path, OFFSETS_LAYOUT)
        _drain_supplies(capture.supplies, group, ledger, unwritable_offsets, workspace)
    except StreamingQueryException as exc:
        if _UnwritableTable.COMPLAINT not in str(exc):
            raise
    _drain_supplies(capture.supplies, group, ledger, offsets_table, workspace)

    stock_levels = ledger.read().select(
        lit("ledger").alias("kind"), "name", col("stock").alias("amount")
    )
    committed_offsets = offsets.get_group_offsets(offsets_table.read(), group).select(
        lit("offset").alias("kind"),
        col("topic").alias("name"),
        "partition",
        col("offset").alias("amount"),
    )
    return committed_offsets.unionByName(stock_levels, allowMissingColumns=True)


def supply_start_from_latest(
    spark: SparkSession,
    data_dir: str,
    group: str = LEDGER_GROUP,
    join_at: datetime = DRILL_TIME,
) -> DataFrame:
    """Start a new consumer group from the latest offsets at `join_at` and return its ledger."""
    workspace = Workspace(spark, "late-start")
    log = ParquetLog(spark, workspace.path("inbox"))
    ledger = workspace.table("ledger", LEDGER_LAYOUT)
    offsets_table = workspace.table("offsets", OFFSETS_LAYOUT)
    capture = Capture(spark, data_dir)
    start_offsets = offsets.offsets_for_timestamp(
        capture.log(SUPPLY_LOG).read(), join_at
    )
    messages = offsets.with_pending_flag(
        capture.supplies.read(), checkpoint(start_offsets)
    )

    _append_messages(messages.filter(~col("pending")), log)
    ConsumerGroupState(log, group, ledger, offsets_table, workspace.restart_dir)
    _append_messages(messages.filter("pending"), log)
    _drain_supplies(log, group, ledger, offsets_table, workspace)
    return ledger.read()


class _UnwritableTable(ParquetTable):
    """A table that fails every write to simulate a storage outage."""

    COMPLAINT = "drill: the table cannot be written"

    def _write(self, changes: DataFrame, whole: bool) -> None:
        raise OSError(self.COMPLAINT)


def _run_with_restart(
    workspace: Workspace,
    messages: DataFrame,
    stop_at: datetime,
    run: Callable[[MessageLog], DataFrame],
) -> DataFrame:
    """Append the messages before `stop_at` and call `run`, then append the rest and rerun."""
    log = ParquetLog(workspace.spark, workspace.path("inbox"))

    def append_and_run(batch: DataFrame, run_no: int) -> DataFrame:
        _append_messages(batch, log)
        return run(log).select(lit(run_no).alias("run_no"), "*")

    is_before_stop = col("timestamp") < stop_at
    first_result = append_and_run(messages.filter(is_before_stop), 1)
    return first_result.unionByName(append_and_run(messages.filter(~is_before_stop), 2))


def _append_messages(messages: DataFrame, log: ParquetLog) -> None:
    messages.select(*ENVELOPE_COLUMNS).write.mode("append").parquet(log.path)


def _drain_supplies(
    log: MessageLog,
    group: str,
    ledger: KeyedTable,
    positions: KeyedTable,
    workspace: Workspace,
) -> None:
    start_supply_service(
        log, group, ledger, positions, workspace.rejects(), workspace.restart_dir, DRAIN
    ).wait()
