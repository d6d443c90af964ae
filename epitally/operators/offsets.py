"""Consumer offset tracking: where a group resumes and which messages it has consumed.

A position is a row of `topic`, `partition` and the next `offset` to read. Payloads are never
inspected, so invalid messages are counted like any other.
"""

from collections.abc import Mapping
from datetime import datetime
from heapq import nlargest

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, exists, expr, least, lit

from epitally.operators.joins import broadcast_if_small
from epitally.storage import checkpoint

TOPIC_PARTITION = ["topic", "partition"]
POSITIONS_SCHEMA = "topic STRING, partition BIGINT, offset BIGINT"

# Offset reset policies: where a group starts in a partition with no stored offset.
LATEST = "latest"
EARLIEST = "earliest"

_MAX_PUSHDOWN_RANGES = 64
_POSITIONS_ARROW_SCHEMA = pa.schema(
    {"topic": pa.string(), "partition": pa.int64(), "offset": pa.int64()}
)


def get_group_offsets(
    stored_offsets: DataFrame, group: str, topic: str | None = None
) -> DataFrame:
    """Return a consumer group's positions, optionally filtered to one topic."""
    group_offsets = stored_offsets.filter(col("groupid") == group)
    if topic is not None:
        group_offsets = group_offsets.filter(col("topic") == topic)
    return group_offsets.select(*TOPIC_PARTITION, "offset")


def to_offset_rows(positions: DataFrame, group: str) -> DataFrame:
    """Convert positions to rows of the offset table."""
    return positions.select(*TOPIC_PARTITION, lit(group).alias("groupid"), "offset")


def positions_to_dict(positions: DataFrame) -> dict[tuple[str, int], int]:
    """Collect one group's offsets into a dict keyed by topic and partition.

    The result is small, with one entry per partition that the group reads.
    """
    rows = positions.select(*TOPIC_PARTITION, "offset").collect()
    return {(topic, partition): offset for topic, partition, offset in rows}


def positions_from_dict(
    spark: SparkSession, offsets: Mapping[tuple[str, int], int]
) -> DataFrame:
    """Convert `positions_to_dict` output to a local relation, which needs no Spark job to read."""
    rows = [(*key, offset) for key, offset in offsets.items()]
    columns = [[row[i] for row in rows] for i in range(len(_POSITIONS_ARROW_SCHEMA))]
    return spark.createDataFrame(pa.table(columns, schema=_POSITIONS_ARROW_SCHEMA))


def next_offsets(messages: DataFrame) -> DataFrame:
    """Return the offset after the last message in each partition."""
    return messages.groupBy(*TOPIC_PARTITION).agg((F.max("offset") + 1).alias("offset"))


def offsets_for_timestamp(messages: DataFrame, timestamp: datetime) -> DataFrame:
    """Return the offset of each partition's first message sent at or after `timestamp`, if any."""
    messages_since = messages.filter(col("timestamp") >= timestamp)
    return messages_since.groupBy(*TOPIC_PARTITION).agg(F.min("offset").alias("offset"))


def offset_ranges(messages: DataFrame) -> DataFrame:
    """Return the offset range (end exclusive) and message count for each partition."""
    return messages.groupBy(*TOPIC_PARTITION).agg(
        F.min("offset").alias("from_offset"),
        (F.max("offset") + 1).alias("until_offset"),
        count("*").alias("messages"),
    )


def combine_ranges(ranges: DataFrame) -> DataFrame:
    """Roll up the `offset_ranges` of several batches into one row per partition."""
    return ranges.groupBy(*TOPIC_PARTITION).agg(
        F.min("from_offset").alias("from_offset"),
        F.max("until_offset").alias("until_offset"),
        F.sum("messages").alias("messages"),
    )


def start_positions(stored_offsets: DataFrame, end_offsets: DataFrame) -> DataFrame:
    """Return each partition's stored offset, falling back to its end offset."""
    joined = stored_offsets.join(
        end_offsets.withColumnRenamed("offset", "end"), TOPIC_PARTITION, "full"
    )
    return joined.select(*TOPIC_PARTITION, coalesce("offset", "end").alias("offset"))


def starts_from_earliest(missing: str) -> bool:
    if missing not in (LATEST, EARLIEST):
        raise ValueError(f"missing must be {LATEST!r} or {EARLIEST!r}, not {missing!r}")
    return missing == EARLIEST


def skip_consumed(messages: DataFrame, positions: DataFrame) -> DataFrame:
    """Filter out messages before `positions` with a literal predicate that can be pushed down.

    To keep the predicate short, adjacent partitions may share their minimum offset, so some
    consumed messages can remain. Use `with_pending_flag` for an exact check.
    """
    offsets = positions_to_dict(positions)
    partitions_per_range = len(offsets) // _MAX_PUSHDOWN_RANGES + 1
    ranges = []
    for (topic, partition), offset in sorted(offsets.items()):
        first = partition
        if (
            ranges
            and ranges[-1][:2] == (topic, partition - 1)
            and partition % partitions_per_range
        ):
            _, _, first, min_offset = ranges.pop()
            offset = min(offset, min_offset)
        ranges.append((topic, partition, first, offset))

    # With whole-stage codegen, dozens of ranges produce a method too long for the JVM to compile.
    # An always-true lambda excludes the filter from it, so Spark can split it into short methods.
    predicate = exists(array("offset"), lambda _: lit(True))
    for topic, last, first, offset in nlargest(
        2 * _MAX_PUSHDOWN_RANGES, ranges, lambda r: r[1] - r[2]
    ):
        outside_consumed_range = expr(
            f"partition < {first} OR partition > {last} OR offset >= {offset}"
        )
        predicate &= outside_consumed_range | (col("topic") != topic)
    return messages.filter(predicate)


def with_pending_flag(
    messages: DataFrame, positions: DataFrame, missing: str = LATEST
) -> DataFrame:
    """Add the partition's `start_offset` and a `pending` flag marking unconsumed messages.

    If a partition has no position, none of its messages are pending under `LATEST` and all are
    pending under `EARLIEST`. `messages` may be a streaming DataFrame.
    """
    start_offsets = broadcast_if_small(
        positions.withColumnRenamed("offset", "start_offset")
    )
    is_pending = col("offset") >= col("start_offset")
    return messages.join(start_offsets, TOPIC_PARTITION, "left").withColumn(
        "pending", coalesce(is_pending, lit(starts_from_earliest(missing)))
    )


def filter_pending_messages(
    messages: DataFrame, positions: DataFrame, missing: str = LATEST
) -> DataFrame:
    """Return the messages at or after `positions`, each with its partition's `start_offset`."""
    positions = positions_from_dict(messages.sparkSession, positions_to_dict(positions))
    flagged = with_pending_flag(skip_consumed(messages, positions), positions, missing)
    return flagged.filter("pending").drop("pending")


def between(messages: DataFrame, start: DataFrame, end: DataFrame) -> DataFrame:
    """Return the messages between the `start` (inclusive) and `end` (exclusive) positions."""
    from_start = filter_pending_messages(
        messages, start.select(*TOPIC_PARTITION, "offset")
    ).drop("start_offset")
    return (
        with_pending_flag(from_start, end)
        .filter(~col("pending"))
        .select(*messages.columns)
    )


def rewind_positions(
    messages: DataFrame, positions: DataFrame, timestamp: datetime
) -> DataFrame:
    """Rewind positions to `timestamp`, never advancing them. `old_offset` holds the original."""
    return (
        positions.withColumnRenamed("offset", "old_offset")
        .join(offsets_for_timestamp(messages, timestamp), TOPIC_PARTITION, "left")
        .withColumn("offset", least("old_offset", "offset"))
    )


def rewind(messages: DataFrame, positions: DataFrame, timestamp: datetime) -> DataFrame:
    """Return the old and new offsets from `rewind_positions`, with the replayed message count."""
    rewound = rewind_positions(messages, positions, timestamp)
    rewound = checkpoint(rewound.withColumnRenamed("offset", "new_offset"))
    replay_counts = (
        messages.join(broadcast_if_small(rewound), TOPIC_PARTITION)
        .filter(
            (col("offset") >= col("new_offset")) & (col("offset") < col("old_offset"))
        )
        .groupBy(*TOPIC_PARTITION)
        .agg(count("*").alias("replayed"))
    )
    return rewound.join(replay_counts, TOPIC_PARTITION, "left").fillna({"replayed": 0})
