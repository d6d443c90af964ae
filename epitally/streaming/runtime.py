"""Utilities to start, monitor and stop the streaming queries that make up a job."""

import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from functools import partial
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from epitally import storage
from epitally.sinks.table import KeyedTable

# Trigger presets for `refresh`, which also accepts any other processing-time interval.
AS_FAST_AS_POSSIBLE = "0 seconds"
EVERY_FIVE_SECONDS = "5 seconds"
DRAIN = "drain"

_DOWNSTREAM_TRIGGER_INTERVAL = "100 milliseconds"
_STATE_STORE = "spark.sql.streaming.stateStore"

# Defaults for a job's queries. Values already set on the session take precedence.
STREAM_SETTINGS = {
    # Late data is never dropped, so state is unbounded and must be kept off the heap.
    f"{_STATE_STORE}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count costs an extra read for every write.
    f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
    # Without this, session windows shuffle all rows for a key to a single task.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}
_start_lock = threading.Lock()


class StagedOutput(NamedTuple):
    """A two-step output: `rows` are appended to Parquet staging files, which `output` streams from.

    Spark rereads and recomputes a stream for each of its branches. With staging, the expensive work
    runs once, and each branch reads only the typed columns it needs.
    """

    rows: DataFrame
    output: Callable[[DataFrame], DataStreamWriter]


class Job:
    """A group of streaming queries managed as a unit: if one fails, the others are stopped.

    `followers` are downstream queries that read the data staged by the upstream `leaders`. They
    process the remaining staged data before stopping.
    """

    def __init__(
        self,
        leaders: Sequence[StreamingQuery],
        followers: Sequence[StreamingQuery] = (),
    ):
        self.queries = [*leaders, *followers]
        self._leaders = leaders
        self._followers = followers
        self._failures: list[StreamingQueryException] = []
        tasks = [
            *(partial(self._watch, query) for query in self.queries),
            self._wind_down,
        ]
        self._watchers = [threading.Thread(target=task, daemon=True) for task in tasks]
        for watcher in self._watchers:
            watcher.start()

    def wait(self) -> None:
        """Block until the job drains its input or is stopped, then raise its first failure, if any."""
        for watcher in self._watchers:
            watcher.join()
        if self._failures:
            raise self._failures[0]

    def catch_up(self) -> None:
        """Block until all available input is processed, leaving the job running."""
        for query in self.queries:
            query.processAllAvailable()

    def stop(self) -> None:
        for query in self.queries:
            query.stop()

    def __enter__(self) -> "Job":
        return self

    def __exit__(self, *_exc_info) -> None:
        self.stop()

    def _watch(self, query: StreamingQuery) -> None:
        try:
            query.awaitTermination()
        except StreamingQueryException as exc:
            self._failures.append(exc)
            for leader in self._leaders:
                leader.stop()

    def _wind_down(self) -> None:
        for watcher in self._watchers[: len(self._leaders)]:
            watcher.join()
        for follower in self._followers:
            # Any failure is recorded by this query's own watcher thread.
            with suppress(StreamingQueryException):
                follower.processAllAvailable()
            follower.stop()


def start_job(
    spark: SparkSession,
    restart_dir: str,
    refresh: str,
    **outputs: DataStreamWriter | StagedOutput,
) -> Job:
    """Start the queries for each output, checkpointing their progress and state in `restart_dir`.

    Restarting with the same `restart_dir` resumes after the last committed batch. With
    `refresh=DRAIN`, the job processes all available input and then terminates.
    """

    def start_query(
        writer: DataStreamWriter, name: str, interval: str
    ) -> StreamingQuery:
        trigger = (
            {"availableNow": True}
            if interval == DRAIN
            else {"processingTime": interval}
        )
        return writer.trigger(**trigger).start(
            checkpointLocation=f"{restart_dir}/{name}"
        )

    leaders, followers = [], []
    try:
        with _start_lock, _temporary_conf_defaults(spark, STREAM_SETTINGS):
            for name, output in outputs.items():
                if not isinstance(output, StagedOutput):
                    leaders.append(start_query(output, name, refresh))
                    continue
                staging_dir = f"{restart_dir}/{name}-stage"
                leaders.append(
                    start_query(
                        parquet_append_writer(staging_dir, output.rows),
                        f"{name}-staging",
                        refresh,
                    )
                )
                staged = spark.readStream.schema(output.rows.schema).parquet(
                    staging_dir
                )
                followers.append(
                    start_query(
                        output.output(staged), name, _DOWNSTREAM_TRIGGER_INTERVAL
                    )
                )
    except BaseException:
        Job(leaders, followers).stop()
        raise
    return Job(leaders, followers)


def has_unfinished_batch(
    spark: SparkSession, restart_dir: str, output_name: str
) -> bool:
    """Return whether a stopped job's output has an uncommitted batch that a restart would replay."""
    started_ids, committed_ids = (
        set(
            filter(
                str.isdigit,
                storage.list_names(spark, f"{restart_dir}/{output_name}/{log_dir}"),
            )
        )
        for log_dir in ("offsets", "commits")
    )
    return bool(started_ids) and max(started_ids, key=int) not in committed_ids


def foreach_batch_writer(
    df: DataFrame, process_batch: Callable[[DataFrame], None], mode: str = "update"
) -> DataStreamWriter:
    """Build a writer that calls `process_batch` on each batch. A crash may replay the last batch."""
    return df.writeStream.outputMode(mode).foreachBatch(
        lambda batch, _batch_id: process_batch(batch)
    )


def upsert_writer(table: KeyedTable, aggregate: DataFrame) -> DataStreamWriter:
    """Build a writer that upserts the changed rows of a streaming aggregate into `table`."""
    return foreach_batch_writer(aggregate, table.upsert)


def parquet_append_writer(
    path: str, df: DataFrame, partition_by: Sequence[str] = ()
) -> DataStreamWriter:
    """Build a writer for Spark's Parquet sink, whose metadata log prevents duplicates on replay."""
    writer = df.writeStream.format("parquet").option("path", path)
    return writer.partitionBy(*partition_by) if partition_by else writer


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], None]]
) -> None:
    """Run independent Spark actions concurrently. Raise the first failure once all have finished."""
    with_thread_context = inheritable_thread_target(spark)
    with ThreadPoolExecutor() as pool:
        for future in [pool.submit(with_thread_context(action)) for action in actions]:
            future.result()


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys. Queries copy the session config at startup."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
