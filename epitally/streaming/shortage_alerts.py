"""Streaming alerts for periods in which an item's running stock is negative."""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    explode_outer,
    greatest,
    isnotnull,
    isnull,
    lag,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    struct,
    unix_date,
    when,
    xxhash64,
)

from epitally.functions.dates import utc_date
from epitally.operators import decode, shortages
from epitally.schemas import SEND_ORDER, Layout
from epitally.sinks.parquet import ParquetTable
from epitally.sinks.table import KeyedTable
from epitally.sources.logs import MessageLog
from epitally.storage import cached
from epitally.streaming.runtime import (
    EVERY_FIVE_SECONDS,
    Job,
    run_concurrently,
    foreach_batch_writer,
    start_job,
)

_START_EVENT_DDL = "partition BIGINT, offset BIGINT, opened_at TIMESTAMP"
ALERTS_LAYOUT = Layout(
    f"name STRING, {_START_EVENT_DDL}, closed_at TIMESTAMP, lowest_stock BIGINT",
    ("partition", "offset"),
)

# Per-item state: the stock level and, if it is negative, the open shortage.
_STATE_FIELDS = ("stock", "partition", "offset", "opened_at", "lowest_stock")
_STATE_DDL = f"state STRUCT<stock BIGINT, {_START_EVENT_DDL}, lowest_stock BIGINT>"
_SEND_ORDER_DDL = "timestamp TIMESTAMP, partition BIGINT, offset BIGINT"

_ITEMS_LAYOUT = Layout(
    f"name STRING, newest STRUCT<{_SEND_ORDER_DDL}>, {_STATE_DDL}", ("name",)
)
_OPENING_STATES_LAYOUT = Layout(f"name STRING, day DATE, {_STATE_DDL}", ("name", "day"))
_JOURNAL_LAYOUT = Layout(
    f"name STRING, day DATE, {_SEND_ORDER_DDL}, change BIGINT",
    ("name", "day", "partition", "offset"),
)


def start_shortage_alerts(
    log: MessageLog,
    alerts: KeyedTable,
    restart_dir: str,
    refresh: str = EVERY_FIVE_SECONDS,
    item_buckets: int = 2,
) -> Job:
    """Start a job that keeps `alerts` consistent with a replay of all movements in send order.

    In-order movements are applied incrementally to a single state row per item. A late movement can
    open, shift or cancel any later alert, so its item is replayed from the start of that day. To
    support this, the job stores a journal of movements and each item's daily opening state, both
    partitioned by day and item hash bucket. `item_buckets` must not change for a given `restart_dir`.
    Only the partitions for late items and their affected days are read, regardless of history size.
    """
    processor = _ShortageAlertProcessor(alerts, restart_dir, item_buckets)
    changes = shortages.stock_changes(decode.decode_named_movements(log.stream()))
    writer = foreach_batch_writer(
        changes.withColumn("day", utc_date("timestamp")), processor.take_in, "append"
    )
    return start_job(log.spark, restart_dir, refresh, alerts=writer)


class _ShortageAlertProcessor:
    def __init__(self, alerts: KeyedTable, state_dir: str, num_buckets: int):
        spark = alerts.spark
        slice_id = _slice_id(col("day"), num_buckets)
        self._alerts, self._buckets = alerts, num_buckets
        self._items = ParquetTable(spark, f"{state_dir}/items", _ITEMS_LAYOUT)
        self._journal = ParquetTable(
            spark, f"{state_dir}/movements", _JOURNAL_LAYOUT, slice_by=slice_id
        )
        self._mornings = ParquetTable(
            spark, f"{state_dir}/mornings", _OPENING_STATES_LAYOUT, slice_by=slice_id
        )

    def take_in(self, batch: DataFrame) -> None:
        send_order = struct(*SEND_ORDER)
        affected_items = (
            batch.groupBy("name")
            .agg(F.min(send_order).alias("first"), F.max(send_order).alias("last"))
            .join(self._items.read(), "name", "left")
            .withColumn("is_late", (col("first") <= col("newest")).eqNullSafe(True))
            .withColumn("from_day", utc_date("first.timestamp"))
        )
        first_slice = _slice_id(col("from_day"), self._buckets)
        last_slice = _slice_id(utc_date("newest.timestamp"), self._buckets)
        replay_slices = when(
            col("is_late"), sequence(first_slice, last_slice, lit(self._buckets))
        )
        with cached(batch), cached(affected_items):
            distinct_slices = affected_items.select(
                explode_outer(replay_slices)
            ).distinct()
            if slice_ids := {slice_id for (slice_id,) in distinct_slices.collect()}:
                self._replay(batch, affected_items, slice_ids - {None})

    def _replay(
        self, batch: DataFrame, affected_items: DataFrame, late_slices: set[int]
    ) -> None:
        """Recompute alerts and state. Item rows are written last, so an earlier failure retries from the same state."""
        late_items = affected_items.filter("is_late").select("name", "from_day")

        def read_replay_range(table: ParquetTable) -> DataFrame:
            df = table.read(slices=late_slices).join(late_items, "name")
            return df.filter(col("day") >= col("from_day")).drop("from_day")

        stored_movements = read_replay_range(self._journal).join(
            batch, ["partition", "offset"], "left_anti"
        )
        new_movements = batch.withColumn("is_new", lit(True))
        steps = shortages.replay_steps(
            new_movements.unionByName(stored_movements, allowMissingColumns=True),
            _get_opening_states(affected_items, read_replay_range(self._mornings)),
        )
        existing_steps = steps.filter(isnull("is_new"))
        alerts_to_replace = (
            shortages.shortage_start_events(existing_steps) if late_slices else None
        )

        with cached(shortages.shortage_days(steps)) as daily_shortages:
            closing_states = shortages.closing_states(daily_shortages).withColumn(
                "state", struct(*_STATE_FIELDS)
            )
            previous_state = lag("state").over(
                Window.partitionBy("name").orderBy("day")
            )
            opening_states = closing_states.withColumn("state", previous_state).filter(
                isnotnull("state")
            )
            writes = [
                partial(
                    self._alerts.upsert,
                    shortages.shortage_alerts(daily_shortages),
                    replacing=alerts_to_replace,
                ),
                partial(self._journal.upsert, batch),
                partial(self._mornings.upsert, opening_states),
            ]
            run_concurrently(self._alerts.spark, writes)
            latest_states = closing_states.groupBy("name").agg(
                max_by("state", "day").alias("state")
            )
            high_water_marks = affected_items.select(
                "name", greatest("newest", "last").alias("newest")
            )
            self._items.upsert(latest_states.join(high_water_marks, "name"))


def _slice_id(day: Column, num_buckets: int) -> Column:
    return unix_date(day).cast("long") * num_buckets + pmod(
        xxhash64("name"), num_buckets
    )


def _get_opening_states(
    affected_items: DataFrame, daily_states: DataFrame
) -> DataFrame:
    """Return each item's initial replay state, dated no later than its first replayed movement."""
    earliest_states = daily_states.groupBy("name").agg(
        min_by("state", "day").alias("morning")
    )
    previous_day = date_sub("from_day", 1)
    day = when(col("is_late"), previous_day).otherwise(
        coalesce(utc_date("newest.timestamp"), previous_day)
    )
    return (
        affected_items.join(earliest_states, "name", "left")
        .select("name", day.alias("day"), coalesce("morning", "state").alias("state"))
        .select("name", "day", "state.*")
        .fillna({"stock": 0})
    )
