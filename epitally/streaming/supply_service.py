"""Supply service: a consumer group that maintains the ledger table and commits its offsets."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, when
from pyspark.sql.streaming import DataStreamWriter

from epitally import storage
from epitally.functions.measures import sum_columns
from epitally.operators import decode, quarantine
from epitally.operators.ledger import with_ledger_columns
from epitally.operators.offsets import (
    EARLIEST,
    LATEST,
    TOPIC_PARTITION,
    positions_to_dict,
    with_pending_flag,
)
from epitally.operators.quarantine import REJECTED_COL
from epitally.schemas import LEDGER_TOTALS
from epitally.sinks.table import KeyedTable
from epitally.sources.logs import MessageLog
from epitally.streaming.membership import OUTPUT_NAME, ConsumerGroupState
from epitally.streaming.runtime import (
    EVERY_FIVE_SECONDS,
    Job,
    StagedOutput,
    run_concurrently,
    foreach_batch_writer,
    start_job,
)


def start_supply_service(
    log: MessageLog,
    group: str,
    ledger: KeyedTable,
    offsets: KeyedTable,
    rejects: KeyedTable | None,
    restart_dir: str,
    refresh: str = EVERY_FIVE_SECONDS,
    missing: str = LATEST,
    strict: bool = False,
) -> Job:
    """Start a job that applies movements not yet consumed by `group` to the totals in `ledger`.

    Each partition starts at the group's committed offset in `offsets`, falling back to the `missing`
    reset policy. Each message is decoded once and staged under `restart_dir`. Each staged batch
    upserts the items it changed, then commits the offsets past its messages, including invalid ones.
    Both writes come from the same state version, so after a crash between them the replayed batch
    produces the same totals and the tables become consistent again.

    Invalid movements, and those whose item name the ledger cannot store, are written to `rejects`
    before the commit. If `strict`, an invalid movement fails its batch instead, and that batch
    writes and commits nothing.

    The service fails to start if its offsets were moved back by anything other than a ledger rewind,
    since it would have to either ignore the change or double-count movements.
    """
    spark = log.spark
    group_state = ConsumerGroupState(log, group, ledger, offsets, restart_dir, missing)

    def upsert_and_commit(batch: DataFrame) -> None:
        with storage.cached(batch):
            end_offsets = positions_to_dict(batch.filter(isnotnull("topic")))
            if not end_offsets:
                return
            updated_totals = batch.filter(isnotnull("name") & isnotnull("offset"))
            run_concurrently(
                spark,
                [partial(ledger.upsert, updated_totals), partial(write_rejects, batch)],
            )
            group_state.commit(end_offsets)

    def write_rejects(batch: DataFrame) -> None:
        if rejects is not None and not quarantine.extract_rejects(batch).isEmpty():
            rejects.upsert(quarantine.extract_rejects(batch))

    def build_ledger_writer(staged: DataFrame) -> DataStreamWriter:
        return foreach_batch_writer(
            _changes(staged, group_state.balances), upsert_and_commit
        )

    # A partition that did not exist when the group joined has no backlog to skip.
    pending = with_pending_flag(
        log.stream(group_state.start), group_state.start, EARLIEST
    ).filter("pending")
    movements = _validate_movements(
        pending, strict, rejects is not None, ledger.key_length
    )
    return start_job(
        spark,
        group_state.run_dir,
        refresh,
        **{OUTPUT_NAME: StagedOutput(movements, build_ledger_writer)},
    )


def _validate_movements(
    messages: DataFrame, strict: bool, keep_rejects: bool, key_length: int | None
) -> DataFrame:
    """Validate each message and return its movement with the next offset to consume.

    Rejected messages get a null name, so they advance the partition offset without changing the ledger.
    """
    validated = decode.validate_movements(messages)
    if strict:
        validated = decode.fail_on_invalid(validated)
    return quarantine.with_reject_struct(
        decode.validate_item_names(validated, key_length)
    ).select(
        when(isnull("reason"), col("name")).alias("name"),
        "category",
        "count",
        when(lit(keep_rejects), col(REJECTED_COL)).alias(REJECTED_COL),
        *TOPIC_PARTITION,
        (col("offset") + 1).alias("offset"),
    )


def _changes(staged: DataFrame, opening_balances: DataFrame) -> DataFrame:
    """Compute per-item and per-partition rows in one aggregation, then union the unaggregated rejects.

    Opening balances are included in the aggregation once, so an item with no movements has a null offset.
    """
    totals = (
        with_ledger_columns(staged)
        .unionByName(opening_balances, allowMissingColumns=True)
        .groupingSets([["name"], TOPIC_PARTITION], "name", *TOPIC_PARTITION)
        .agg(*sum_columns(LEDGER_TOTALS), F.max("offset").alias("offset"))
    )
    rejected = staged.select(REJECTED_COL).filter(isnotnull(f"{REJECTED_COL}.reason"))
    return totals.unionByName(rejected, allowMissingColumns=True)
