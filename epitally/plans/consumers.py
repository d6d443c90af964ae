"""Consumer group offset management and message log health checks."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from epitally.operators import log_health, offsets
from epitally.plans.workspace import Workspace
from epitally.schemas import LEDGER_GROUP, OFFSETS_LAYOUT, SUPPLY_TOPIC
from epitally.sinks.table import KeyedTable
from epitally.sources.capture import SUPPLY_LOG, Capture
from epitally.streaming import supply_jobs
from epitally.streaming.runtime import DRAIN

REWIND_TO = datetime(2024, 1, 10, tzinfo=UTC)

_LOG_PARTITION = ["log_name", "partition"]


def offset_lookup(
    spark: SparkSession,
    data_dir: str,
    group: str = LEDGER_GROUP,
    topic: str = SUPPLY_TOPIC,
) -> DataFrame:
    """Return a consumer group's committed offsets for a topic."""
    return offsets.get_group_offsets(
        Capture(spark, data_dir).stored_offsets(), group, topic
    )


def resume_from_offsets(
    spark: SparkSession,
    data_dir: str,
    group: str = LEDGER_GROUP,
    missing: str = offsets.LATEST,
) -> DataFrame:
    """Return the supply messages that a group has not yet consumed."""
    capture = Capture(spark, data_dir)
    group_offsets = offsets.get_group_offsets(capture.stored_offsets(), group)
    pending = offsets.filter_pending_messages(
        capture.log(SUPPLY_LOG).read(), group_offsets, missing
    )
    return pending.select("topic", "partition", "offset", "timestamp", "start_offset")


def offset_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the supply log, record each batch's offset ranges, and return the combined ranges."""
    log = Capture(spark, data_dir).log(SUPPLY_LOG)
    workspace = Workspace(spark, "offset-audit")
    audit = workspace.table("audit", supply_jobs.AUDIT_LAYOUT)
    supply_jobs.start_offset_audit(log, audit, workspace.restart_dir, DRAIN).wait()
    return offsets.combine_ranges(audit.read())


def offset_commit(
    spark: SparkSession, data_dir: str, group: str = LEDGER_GROUP
) -> DataFrame:
    """Commit the supply log's end offsets to a copy of the offset table, and return that table."""
    capture = Capture(spark, data_dir)
    table = _offset_table(capture)
    table.upsert(offsets.to_offset_rows(capture.log(SUPPLY_LOG).end_offsets(), group))
    return table.read()


def offsets_rewind(
    spark: SparkSession,
    data_dir: str,
    group: str = LEDGER_GROUP,
    topic: str = SUPPLY_TOPIC,
    instant: datetime = REWIND_TO,
) -> DataFrame:
    """Rewind a group to `instant` in a copy of the offset table, and return the offset changes."""
    capture = Capture(spark, data_dir)
    table = _offset_table(capture)
    group_offsets = offsets.get_group_offsets(table.read(), group, topic)
    offset_changes = offsets.rewind(
        capture.log(SUPPLY_LOG).read(), group_offsets, instant
    )
    table.upsert(
        offsets.to_offset_rows(
            offset_changes.withColumn("offset", col("new_offset")), group
        )
    )
    return offset_changes


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the consumer lag per group and partition, flagging offsets that are no longer valid."""
    capture = Capture(spark, data_dir)
    return log_health.consumer_lag(capture.all_messages(), capture.stored_offsets())


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gaps in each partition's offsets, which may indicate lost messages."""
    return log_health.offset_gaps(
        Capture(spark, data_dir).all_messages(), _LOG_PARTITION
    )


def late_message_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the lateness of out-of-order messages, which shows how long results can change."""
    return log_health.lateness_profile(
        Capture(spark, data_dir).all_messages(), _LOG_PARTITION
    )


def _offset_table(capture: Capture) -> KeyedTable:
    workspace = Workspace(capture.spark, "offsets")
    return workspace.table("offsets", OFFSETS_LAYOUT, copy_of=capture.stored_offsets())
