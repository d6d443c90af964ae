"""Streaming service that updates the dashboard tables from a single case-report stream."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set

from epitally.operators import quarantine
from epitally.operators.targets import Target, target_records, target_results
from epitally.sinks.table import KeyedTable
from epitally.sources.logs import MessageLog
from epitally.storage import cached
from epitally.streaming.runtime import (
    AS_FAST_AS_POSSIBLE,
    Job,
    StagedOutput,
    run_concurrently,
    foreach_batch_writer,
    start_job,
)


def start_report_service(
    log: MessageLog,
    tables: Mapping[Target, KeyedTable],
    rejects: KeyedTable | None,
    restart_dir: str,
    refresh: str = AS_FAST_AS_POSSIBLE,
    strict: bool = False,
) -> Job:
    """Start a job that updates each target's table and upserts invalid records into `rejects`.

    Each message is decoded once and staged under `restart_dir`. That directory also holds the Spark
    state for the running aggregates, so it is specific to this set of tables. Each micro-batch
    upserts only the rows it changed. These are totals rather than increments, so replaying a batch
    after a crash is idempotent. A failure in any table stops the whole job.

    If `strict`, an invalid message or history fails its batch instead, and no table advances past it.
    """
    output = build_report_output(log, tables, rejects, strict)
    return start_job(log.spark, restart_dir, refresh, reports=output)


def build_report_output(
    log: MessageLog,
    tables: Mapping[Target, KeyedTable],
    rejects: KeyedTable | None,
    strict: bool,
) -> StagedOutput:
    """Build the service's staged output, so it can run in a job alongside other outputs."""
    targets = sorted(tables, key=lambda target: target.name)
    key_length = min(
        (t.key_length for t in tables.values() if t.key_length), default=None
    )

    def upsert_batch(batch: DataFrame) -> None:
        with cached(batch):
            changed_targets = batch.agg(collect_set("target")).first()[0]
            writes = [
                partial(tables[target].upsert, target.rows(batch, key_length))
                for target in targets
                if target.name in changed_targets
            ]
            if quarantine.REJECTED_COL in changed_targets:
                writes.append(
                    partial(
                        rejects.upsert, quarantine.extract_rejects(batch).distinct()
                    )
                )
            run_concurrently(log.spark, writes)

    records = target_records(
        log.stream(), targets, strict, rejects is not None, key_length
    )
    return StagedOutput(
        records,
        lambda staged: foreach_batch_writer(
            target_results(staged, targets), upsert_batch
        ),
    )
