"""Queries for the supply ledger and its derived balances, rankings, alerts and estimates."""

from pyspark.sql import DataFrame, SparkSession

from epitally.operators import (
    decode,
    inventory,
    ledger,
    lots,
    offsets,
    shortages,
    sketches,
    supply_audit,
)
from epitally.plans import inputs
from epitally.plans.workspace import Workspace
from epitally.schemas import LEDGER_GROUP, LEDGER_LAYOUT, OFFSETS_LAYOUT
from epitally.sources.capture import Capture
from epitally.storage import write_and_read_back
from epitally.streaming import shortage_alerts, supply_jobs
from epitally.streaming.runtime import DRAIN
from epitally.streaming.supply_service import start_supply_service


def supply_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute item totals over the whole log in one batch; unnamed movements share an extra row."""
    return ledger.totals(inputs.movements(spark, data_dir))


def supply_ledger_job(
    spark: SparkSession, data_dir: str, group: str = LEDGER_GROUP
) -> DataFrame:
    """Run the full supply service on copies of the stored tables and return the ledger."""
    capture = Capture(spark, data_dir)
    workspace = Workspace(spark, "supplies")
    ledger_table = workspace.table(
        "ledger", LEDGER_LAYOUT, copy_of=capture.stored_ledger()
    )
    offsets_table = workspace.table(
        "offsets", OFFSETS_LAYOUT, copy_of=capture.stored_offsets()
    )
    start_supply_service(
        capture.supplies,
        group,
        ledger_table,
        offsets_table,
        workspace.rejects(),
        workspace.restart_dir,
        DRAIN,
    ).wait()
    return ledger_table.read()


def serve_supply_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the whole log into an empty ledger table."""
    log = Capture(spark, data_dir).supplies
    workspace = Workspace(spark, "running-ledger")
    table = workspace.table("ledger", LEDGER_LAYOUT)
    supply_jobs.start_running_ledger(log, table, workspace.restart_dir, DRAIN).wait()
    return table.read()


def stream_ledger_without_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the whole log into an empty ledger table, deduplicating retried movements."""
    log = Capture(spark, data_dir).supplies
    workspace = Workspace(spark, "ledger-without-retries")
    table = workspace.table("ledger", supply_jobs.COUNTED_LEDGER_LAYOUT)
    supply_jobs.start_ledger_without_retries(
        log, table, workspace.restart_dir, DRAIN
    ).wait()
    return table.read()


def stream_supply_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each item's inflow and outflow over 24-hour windows sliding every six hours."""
    log = Capture(spark, data_dir).supplies
    workspace = Workspace(spark, "flow-windows")
    table = workspace.table("windows", supply_jobs.WINDOWS_LAYOUT)
    supply_jobs.start_flow_windows(log, table, workspace.restart_dir, DRAIN).wait()
    return table.read()


def stream_shortage_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain an alert for each period in which an item's running stock is negative."""
    log = Capture(spark, data_dir).supplies
    workspace = Workspace(spark, "shortages")
    table = workspace.table("alerts", shortage_alerts.ALERTS_LAYOUT)
    shortage_alerts.start_shortage_alerts(
        log, table, workspace.restart_dir, DRAIN
    ).wait()
    return table.read()


def ledger_carry_forward(
    spark: SparkSession, data_dir: str, group: str = LEDGER_GROUP
) -> DataFrame:
    """Write a new ledger by applying the group's unconsumed movements to the stored ledger."""
    capture = Capture(spark, data_dir)
    output_dir = Workspace(spark, "carry-forward").path("ledger")
    group_offsets = offsets.get_group_offsets(capture.stored_offsets(), group)
    pending = offsets.filter_pending_messages(
        capture.supplies.read(), group_offsets, offsets.EARLIEST
    )
    updated_ledger = ledger.apply_movements(
        capture.stored_ledger(), decode.decode_named_movements(pending)
    )
    return write_and_read_back(updated_ledger, output_dir)


def ledger_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's running totals after every five-second interval in which it moved."""
    return ledger.build_change_log(inputs.named_movements(spark, data_dir))


def ledger_daily_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily stock balances partitioned by date and read them back."""
    output_dir = Workspace(spark, "daily-balances").path("statement")
    balances = inventory.compute_daily_balances(inputs.named_movements(spark, data_dir))
    balances.hint("rebalance", "stock_date").write.partitionBy("stock_date").parquet(
        output_dir
    )
    return (
        spark.read.schema(balances.schema).parquet(output_dir).select(*balances.columns)
    )


def stock_days_of_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each item's days of stock remaining from the last two weeks of consumption."""
    return inventory.compute_days_of_cover(inputs.named_movements(spark, data_dir))


def stock_floor_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute unmet demand by replaying movements with each item's stock floored at zero."""
    return shortages.replay_with_zero_floor(
        shortages.stock_changes(inputs.named_movements(spark, data_dir))
    )


def stock_lot_tracing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match outflows to lots in FIFO order, including remaining stock and backorders."""
    return lots.match_lots_fifo(inputs.named_movements(spark, data_dir))


def supply_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum purchased, allocated and donated quantities per week and unit of measure."""
    return inventory.compute_source_mix(inputs.named_movements(spark, data_dir))


def consumption_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all items by quantity consumed, with cumulative shares."""
    return inventory.consumption_ranking(inputs.named_movements(spark, data_dir))


def supply_use_per_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each item's weekly consumption per new confirmed case nationwide."""
    movements = inputs.named_movements(spark, data_dir)
    return inventory.compute_consumption_per_case(
        movements, inputs.series(spark, data_dir)
    )


def item_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spelling variants that split an item across ledger rows, with their combined stock."""
    return inventory.group_name_variants(inputs.named_movements(spark, data_dir))


def ledger_recounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored items with manually adjusted stock and the difference from recorded movements."""
    return supply_audit.find_stock_discrepancies(
        Capture(spark, data_dir).stored_ledger()
    )


def suspect_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find movements that are unusually large for their item and may be data entry errors."""
    return supply_audit.find_outlier_movements(inputs.named_movements(spark, data_dir))


def approx_movement_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate movement size quantiles per category and week to help detect data entry errors."""
    return sketches.movement_quantiles(inputs.movements(spark, data_dir))


def approx_active_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct items with movements per day, per week and overall."""
    return sketches.active_items(inputs.named_movements(spark, data_dir))


def approx_frequent_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find items that account for at least 0.5% of all movements."""
    return sketches.frequent_items(inputs.named_movements(spark, data_dir))
