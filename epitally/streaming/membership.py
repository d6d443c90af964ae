"""Keep the supply service's checkpoint state consistent with its ledger and offset tables."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from epitally import storage
from epitally.operators.offsets import (
    LATEST,
    POSITIONS_SCHEMA,
    positions_to_dict,
    to_offset_rows,
    positions_from_dict,
    get_group_offsets,
    start_positions,
    starts_from_earliest,
)
from epitally.schemas import LEDGER_LAYOUT, OFFSETS_LAYOUT
from epitally.sinks.amendments import WriteAheadLog
from epitally.sinks.parquet import ParquetTable
from epitally.sinks.table import KeyedTable
from epitally.sources.logs import MessageLog
from epitally.streaming.runtime import run_concurrently, has_unfinished_batch

# The output name under which the service checkpoints its ledger query.
OUTPUT_NAME = "ledger"


class ConsumerGroupState:
    """The service's consumer group state: `start` offsets, opening `balances` and offset commits.

    Start offsets and balances are snapshotted from the tables when the group first joins, and again
    only after `amend_tables`. The live tables change with every batch, so rereading them on restart
    would double-count movements. `run_dir` holds all checkpoint state since that snapshot.
    """

    def __init__(
        self,
        log: MessageLog,
        group: str,
        ledger: KeyedTable,
        offsets: KeyedTable,
        restart_dir: str,
        missing: str = LATEST,
    ):
        spark = log.spark
        self._group = group
        self._offsets = offsets
        self.run_dir = _recover_run_dir(
            spark, restart_dir, {"ledger": ledger, "offsets": offsets}
        )
        snapshot_dir = self._earlier_opening(spark) or self._copy_opening(
            log, ledger, missing
        )
        start_offsets = positions_to_dict(
            spark.read.schema(POSITIONS_SCHEMA).parquet(f"{snapshot_dir}/positions")
        )
        self.start = positions_from_dict(spark, start_offsets)
        self.balances = spark.readStream.schema(LEDGER_LAYOUT.schema).parquet(
            f"{snapshot_dir}/balances"
        )

        # The offset table can be modified externally; keep a private copy of commits to detect that.
        self._own_commits = ParquetTable(
            spark, f"{self.run_dir}/committed", OFFSETS_LAYOUT
        )
        self._committed = positions_to_dict(get_group_offsets(offsets.read(), group))
        for (topic, partition), last_offset in positions_to_dict(
            self._own_commits.read()
        ).items():
            if self._committed.get((topic, partition), last_offset) < last_offset:
                raise RuntimeError(
                    f"group {group} was moved back from offset {last_offset} in {topic}, partition "
                    f"{partition}, but the ledger was not. Restore the offset and use rewind."
                )
        self.commit(start_offsets)

    def commit(self, positions: Mapping[tuple[str, int], int]) -> None:
        """Commit offsets for partitions that are new or have advanced since the last commit."""
        new_offsets = {
            key: offset
            for key, offset in positions.items()
            if offset > self._committed.get(key, -1)
        }
        if new_offsets:
            offsets_df = to_offset_rows(
                positions_from_dict(self._offsets.spark, new_offsets), self._group
            ).coalesce(1)
            self._offsets.upsert(offsets_df)
            self._own_commits.upsert(offsets_df)
            self._committed |= new_offsets

    def _earlier_opening(self, spark: SparkSession) -> str | None:
        parent = f"{self.run_dir}/opening"
        folders = (f"{parent}/{name}" for name in storage.list_names(spark, parent))
        return next(
            (folder for folder in folders if storage.is_complete(spark, folder)), None
        )

    def _copy_opening(self, log: MessageLog, ledger: KeyedTable, missing: str) -> str:
        positions_df = get_group_offsets(self._offsets.read(), self._group)
        if not starts_from_earliest(missing):
            positions_df = start_positions(positions_df, log.end_offsets())
        snapshot_dir = storage.OwnedFolder(
            log.spark, f"{self.run_dir}/opening", "copy"
        ).path
        write_tasks = [
            lambda: ledger.read().write.parquet(f"{snapshot_dir}/balances"),
            lambda: positions_df.write.parquet(f"{snapshot_dir}/positions"),
        ]
        run_concurrently(log.spark, write_tasks)
        storage.mark_complete(log.spark, snapshot_dir)
        return snapshot_dir


def amend_tables(
    tables: Mapping[str, KeyedTable],
    restart_dir: str,
    build_updates: Callable[[], Mapping[str, DataFrame]],
) -> None:
    """Atomically update a stopped service's `ledger` and other tables; see `WriteAheadLog.make`.

    The next run with this `restart_dir` resumes from the tables instead of its checkpointed state.
    """
    spark = tables["ledger"].spark
    if has_unfinished_batch(
        spark, _recover_run_dir(spark, restart_dir, tables), OUTPUT_NAME
    ):
        raise RuntimeError(
            "the supply service stopped within a batch; let it finish that first"
        )
    _open_write_ahead_log(spark, restart_dir).make(tables, build_updates)


def _open_write_ahead_log(spark: SparkSession, restart_dir: str) -> WriteAheadLog:
    return WriteAheadLog(spark, f"{restart_dir}/amendments")


def _recover_run_dir(
    spark: SparkSession, restart_dir: str, tables: Mapping[str, KeyedTable]
) -> str:
    return f"{restart_dir}/after-{_open_write_ahead_log(spark, restart_dir).settle(tables)}-amendments"
