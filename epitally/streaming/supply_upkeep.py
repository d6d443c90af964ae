"""Maintenance jobs that correct the ledger while the supply service is stopped.

Both jobs take the service's `restart_dir` and log their changes there before applying them, so
rerunning a job, even after an interruption, never double-counts movements.
"""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from epitally.operators import decode, offsets, repairs
from epitally.operators.ledger import apply_movements
from epitally.sinks.table import KeyedTable
from epitally.sources.logs import MessageLog
from epitally.storage import checkpoint
from epitally.streaming.membership import amend_tables


def rewind_ledger(
    log: MessageLog,
    group: str,
    timestamp: datetime,
    ledger: KeyedTable,
    offsets_table: KeyedTable,
    restart_dir: str,
) -> None:
    """Rewind the offsets of `group` to `timestamp` and reverse the movements it will reprocess."""

    def compute_updates() -> dict[str, DataFrame]:
        old_offsets = checkpoint(offsets.get_group_offsets(offsets_table.read(), group))
        new_offsets = checkpoint(
            offsets.rewind_positions(log.read(), old_offsets, timestamp)
        )
        to_replay = decode.validate_movements(
            offsets.between(log.read(), new_offsets, old_offsets)
        )
        applied_movements = decode.filter_valid(
            decode.validate_item_names(to_replay, ledger.key_length)
        )
        reversals = applied_movements.withColumn("count", -col("count").cast("long"))
        return {
            "ledger": _updated_ledger_rows(ledger, reversals),
            "offsets": offsets.to_offset_rows(new_offsets, group),
        }

    amend_tables(
        {"ledger": ledger, "offsets": offsets_table}, restart_dir, compute_updates
    )


def redrive(
    rejects: KeyedTable,
    ledger: KeyedTable,
    redriven: KeyedTable,
    restart_dir: str,
    corrections: Mapping[str, str] = repairs.CATEGORY_CORRECTIONS,
) -> None:
    """Repair rejected messages, apply the valid ones to the ledger and record them in `redriven`.

    `rejects` keeps every message unmodified. Redrive status is stored separately because the service
    overwrites a reject whenever it is reprocessed after a rewind.
    """

    def compute_updates() -> dict[str, DataFrame]:
        pending_rejects = (
            rejects.read()
            .drop("reason")
            .join(redriven.read(), redriven.keys, "left_anti")
        )
        repaired = decode.filter_valid(
            repairs.inspect_repaired(pending_rejects, corrections, ledger.key_length)
        )
        movements = checkpoint(repaired.select(*redriven.columns))
        return {
            "ledger": _updated_ledger_rows(ledger, movements),
            "redriven": movements,
        }

    amend_tables({"ledger": ledger, "redriven": redriven}, restart_dir, compute_updates)


def _updated_ledger_rows(ledger: KeyedTable, movements: DataFrame) -> DataFrame:
    return apply_movements(ledger.read(), movements).filter(col("movements") > 0)
