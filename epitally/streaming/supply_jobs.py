"""Additional supply stream jobs: basic ledgers, windowed aggregates and an offset audit trail."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, collect_set, isnull, lit, struct, when

from epitally.functions.dates import SECONDS_PER_DAY, epoch_period_index
from epitally.operators import decode, ledger, offsets
from epitally.schemas import LEDGER_LAYOUT, Layout
from epitally.sinks.parquet import ParquetTable
from epitally.sinks.table import KeyedTable
from epitally.sources.logs import MessageLog
from epitally.storage import cached
from epitally.streaming.runtime import (
    EVERY_FIVE_SECONDS,
    Job,
    parquet_append_writer,
    start_job,
    upsert_writer,
)

COUNTED_LEDGER_LAYOUT = Layout(
    f"{LEDGER_LAYOUT.schema}, movements BIGINT, retries BIGINT", LEDGER_LAYOUT.keys
)
WINDOWS_LAYOUT = Layout(
    "name STRING, window_start TIMESTAMP, movements BIGINT, inflow BIGINT, outflow BIGINT",
    ("name", "window_start"),
)
AUDIT_LAYOUT = Layout(
    "batch_id BIGINT, topic STRING, partition BIGINT, from_offset BIGINT, until_offset BIGINT, "
    "messages BIGINT",
    ("batch_id", "topic", "partition"),
)
_SEEN_LAYOUT = Layout(
    "timestamp TIMESTAMP, fingerprint BINARY, batch_id BIGINT",
    ("timestamp", "fingerprint"),
)
_ITEMS_LAYOUT = Layout(
    f"{COUNTED_LEDGER_LAYOUT.schema}, batch_id BIGINT", LEDGER_LAYOUT.keys
)


def start_running_ledger(
    log: MessageLog,
    table: KeyedTable,
    restart_dir: str,
    refresh: str = EVERY_FIVE_SECONDS,
) -> Job:
    """Maintain per-item running totals starting from zero, for a feed that needs no offset table."""
    totals = ledger.totals(decode.decode_named_movements(log.stream()))
    return start_job(
        log.spark, restart_dir, refresh, totals=upsert_writer(table, totals)
    )


def start_ledger_without_retries(
    log: MessageLog,
    table: KeyedTable,
    restart_dir: str,
    refresh: str = EVERY_FIVE_SECONDS,
) -> Job:
    """Maintain per-item totals, deduplicating retried movements even across restarts.

    A retry has the same timestamp as the original, so each batch is checked only against fingerprints
    from the days it covers. Fingerprints and totals store the ID of the batch that wrote them, which
    makes replays idempotent.
    """
    day_index = epoch_period_index("timestamp", SECONDS_PER_DAY)
    fingerprints = ParquetTable(
        log.spark, f"{restart_dir}/seen", _SEEN_LAYOUT, slice_by=day_index
    )
    totals = ParquetTable(log.spark, f"{restart_dir}/items", _ITEMS_LAYOUT)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(ledger.deduplicate_movements(batch)) as deduplicated:
            batch_days = set(deduplicated.agg(collect_set(day_index)).first()[0])
            if not batch_days:
                return
            prior_fingerprints = fingerprints.read(slices=batch_days).filter(
                col("batch_id") < batch_id
            )
            with cached(
                deduplicated.join(prior_fingerprints, fingerprints.keys, "left")
            ) as joined:
                is_new = isnull("batch_id")
                fingerprints.upsert(
                    joined.filter(is_new).withColumn("batch_id", lit(batch_id))
                )
                increments = ledger.compute_deduplicated_totals(joined, is_new)
                with cached(
                    _add_increments_idempotently(totals, increments, batch_id)
                ) as updated_totals:
                    totals.upsert(updated_totals)
                    table.upsert(updated_totals)

    writer = decode.decode_named_movements(log.stream()).writeStream.foreachBatch(
        process_batch
    )
    return start_job(log.spark, restart_dir, refresh, movements=writer)


def start_flow_windows(
    log: MessageLog,
    table: KeyedTable,
    restart_dir: str,
    refresh: str = EVERY_FIVE_SECONDS,
) -> Job:
    """Maintain per-item flows over sliding 24-hour windows. Late movements are never dropped."""
    windows = ledger.sliding_flows(decode.decode_named_movements(log.stream()))
    return start_job(
        log.spark, restart_dir, refresh, windows=upsert_writer(table, windows)
    )


def start_quarantine(
    log: MessageLog,
    output_dir: str,
    restart_dir: str,
    refresh: str = EVERY_FIVE_SECONDS,
) -> Job:
    """Append rejected messages to `output_dir` without maintaining a ledger."""
    writer = parquet_append_writer(
        output_dir, decode.get_rejected_movements(log.stream())
    )
    return start_job(log.spark, restart_dir, refresh, rejects=writer)


def start_offset_audit(
    log: MessageLog,
    audit_table: KeyedTable,
    restart_dir: str,
    refresh: str = EVERY_FIVE_SECONDS,
) -> Job:
    """Record the offset ranges of each batch. A replayed batch has the same ID and rows."""

    def record_offset_ranges(batch: DataFrame, batch_id: int) -> None:
        if not batch.isEmpty():
            audit_table.upsert(
                offsets.offset_ranges(batch).withColumn("batch_id", lit(batch_id))
            )

    message_offsets = log.stream().select(*offsets.TOPIC_PARTITION, "offset")
    writer = message_offsets.writeStream.foreachBatch(record_offset_ranges)
    return start_job(log.spark, restart_dir, refresh, audit=writer)


def _add_increments_idempotently(
    totals: KeyedTable, increments: DataFrame, batch_id: int
) -> DataFrame:
    """Return updated totals for the items in `increments`, without reapplying the same batch."""
    stored_totals = totals.read().select("name", struct("*").alias("stored"))
    already_applied = col("stored.batch_id").eqNullSafe(batch_id)
    updated_columns = {
        column: coalesce(f"stored.{column}", lit(0))
        + when(already_applied, 0).otherwise(col(column))
        for column in increments.drop("name").columns
    }
    joined = increments.join(stored_totals, "name", "left")
    return joined.withColumns({**updated_columns, "batch_id": lit(batch_id)}).drop(
        "stored"
    )
