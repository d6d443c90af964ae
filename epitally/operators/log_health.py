"""Log health checks: consumer lag, offset gaps, out-of-order events and invalid messages.

Partitions can be heavily skewed, so calculations that depend on offset order run on chunks of
consecutive offsets. Duplicate rows are counted once.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    asc_nulls_last,
    bit_count,
    bit_or,
    bitwise_not,
    coalesce,
    col,
    count,
    desc,
    expr,
    getbit,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    sequence,
    shiftleft,
    shiftrightunsigned,
    unix_micros,
    when,
    zeroifnull,
)

from epitally.operators.joins import broadcast_if_small
from epitally.operators.offsets import TOPIC_PARTITION
from epitally.operators.ordered import (
    CHUNK_COL,
    CHUNK_ROWS,
    running_max,
    running_min,
    running_sum,
    with_running_aggregates,
)
from epitally.storage import checkpoint

# Inclusive upper bound of each lateness bucket, in seconds. Anything later is "longer".
LATENESS_BUCKETS = {"on_time": 0, "minute": 60, "hour": 3_600, "day": 86_400}


def consumer_lag(
    messages: DataFrame, stored_offsets: DataFrame, chunk_rows: int = CHUNK_ROWS
) -> DataFrame:
    """Compute the backlog and offset status for each row of the offset table.

    The status is idle (no messages), expired (before the first offset), ahead (past the end),
    current or behind. To avoid joining consumer groups to whole partitions, offsets are packed into
    64-bit bitmaps. A running total from the partition's end covers the bitmaps after a stored
    offset, and only the messages in its own bitmap are checked individually.
    """
    bitmaps = checkpoint(
        _build_offset_bitmaps(
            messages,
            TOPIC_PARTITION,
            F.min("timestamp").alias("timestamp"),
            F.min("offset").alias("first"),
            F.max("offset").alias("last"),
        )
    )
    bitmap_keys = [*TOPIC_PARTITION, "base"]
    consumers = stored_offsets.withColumn(
        "base", _bitmap_base_offset()
    ).withColumnRenamed("offset", "stored")

    combined = bitmaps.unionByName(consumers, allowMissingColumns=True)
    later_bitmaps_backlog = with_running_aggregates(
        combined.withColumn(CHUNK_COL, -_chunk_id("base", chunk_rows)),
        TOPIC_PARTITION,
        [desc("base"), asc_nulls_last("groupid")],
        messages=running_sum(bit_count("present")),
        oldest=running_min("timestamp"),
    ).filter(isnotnull("groupid"))

    candidate_messages = messages.withColumn("base", _bitmap_base_offset()).join(
        broadcast_if_small(consumers.select(*bitmap_keys)), bitmap_keys, "left_semi"
    )
    current_bitmap_backlog = (
        consumers.join(
            _deduplicate_messages(candidate_messages, bitmap_keys), bitmap_keys
        )
        .filter(col("offset") >= col("stored"))
        .withColumns({"messages": lit(1), "oldest": col("timestamp")})
    )

    backlog = (
        later_bitmaps_backlog.unionByName(
            current_bitmap_backlog, allowMissingColumns=True
        )
        .groupBy(*TOPIC_PARTITION, "groupid", "stored")
        .agg(
            zeroifnull(F.sum("messages")).alias("pending"),
            F.min("oldest").alias("oldest_pending"),
        )
    )
    offset_bounds = bitmaps.groupBy(*TOPIC_PARTITION).agg(
        F.min("first").alias("from_offset"), (F.max("last") + 1).alias("until_offset")
    )
    return backlog.join(offset_bounds, TOPIC_PARTITION, "left").select(
        *TOPIC_PARTITION,
        "groupid",
        "until_offset",
        "pending",
        "oldest_pending",
        _lag_status(),
    )


def offset_gaps(
    messages: DataFrame, keys: Sequence[str], chunk_rows: int = CHUNK_ROWS
) -> DataFrame:
    """Find each range of missing offsets between two existing offsets, grouped by `keys`."""
    present = col("present")
    start_bits = present.bitwiseAND(bitwise_not(shiftleft(present, 1)))
    end_bits = present.bitwiseAND(bitwise_not(shiftrightunsigned(present, 1)))
    run_bounds = arrays_zip(
        _set_bit_positions(start_bits).alias("first"),
        _set_bit_positions(end_bits).alias("last"),
    )
    runs = checkpoint(
        _build_offset_bitmaps(messages, keys)
        .select(*keys, "base", inline(run_bounds))
        .select(
            *keys,
            (col("base") + col("first")).alias("run_start"),
            (col("base") + col("last") + 1).alias("run_end"),
            _chunk_id("base", chunk_rows).alias(CHUNK_COL),
        )
    )
    gap_size = col("run_start") - col("from_offset")
    return (
        with_running_aggregates(
            runs, keys, ["run_start"], from_offset=running_max("run_end").before_row()
        )
        .filter(gap_size > 0)
        .select(
            *keys,
            "from_offset",
            col("run_start").alias("until_offset"),
            gap_size.alias("missing"),
        )
    )


def lateness_profile(
    messages: DataFrame, keys: Sequence[str], chunk_rows: int = CHUNK_ROWS
) -> DataFrame:
    """Count messages per lateness bucket, relative to the running max timestamp in offset order."""
    chunked = _deduplicate_messages(messages, keys).withColumn(
        CHUNK_COL, _chunk_id("offset", chunk_rows)
    )
    with_max_timestamp = with_running_aggregates(
        chunked, keys, ["offset"], clock=running_max("timestamp")
    )
    late_us = unix_micros("clock") - unix_micros("timestamp")
    bucket = coalesce(
        *(
            when(late_us <= limit * 1_000_000, name)
            for name, limit in LATENESS_BUCKETS.items()
        ),
        lit("longer"),
    )
    return with_max_timestamp.groupBy(*keys, bucket.alias("band")).agg(
        count("*").alias("messages"), F.max(late_us).alias("max_late_us")
    )


def first_invalid_offsets(inspected: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find the first offset with a reject `reason` per key, where the strict policy would stop."""
    is_fatal = isnotnull("reason")
    bitmaps = checkpoint(
        _build_offset_bitmaps(
            inspected,
            keys,
            bit_or(when(is_fatal, _offset_bit()).otherwise(0)).alias("fatal"),
            F.min(when(is_fatal, col("offset"))).alias("first_fatal"),
        )
    )
    first_bad_offsets = bitmaps.groupBy(*keys).agg(
        F.min("first_fatal").alias("first_bad_offset")
    )

    # Number of bit positions before the first invalid offset, or all 64 if there is none.
    prefix_length = least(col("first_bad_offset") - col("base"), lit(64))
    valid_prefix = expr(
        "if(reached = 64, present, present & ~shiftleft(-1L, int(greatest(reached, 0))))"
    )
    return (
        bitmaps.join(broadcast_if_small(first_bad_offsets), list(keys))
        .withColumn("reached", prefix_length)
        .groupBy(*keys, isnull("first_bad_offset").alias("passed"), "first_bad_offset")
        .agg(
            F.sum(bit_count(valid_prefix)).alias("good_before"),
            F.sum(bit_count("fatal")).alias("bad_messages"),
        )
    )


def _lag_status() -> Column:
    stored_offset = col("stored")
    until_offset = col("until_offset")
    return (
        when(until_offset.isNull(), "idle")
        .when(stored_offset < col("from_offset"), "expired")
        .when(stored_offset > until_offset, "ahead")
        .when(stored_offset == until_offset, "current")
        .otherwise("behind")
        .alias("status")
    )


def _deduplicate_messages(messages: DataFrame, keys: Sequence[str]) -> DataFrame:
    return messages.select(*keys, "offset", "timestamp").distinct()


def _chunk_id(offset_col: str, chunk_rows: int) -> Column:
    return expr(f"{offset_col} div {chunk_rows}")


def _build_offset_bitmaps(
    messages: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return one row per 64-offset block starting at `base`, with its offset bitmap in `present`.

    Packing offsets before the shuffle removes duplicates and shuffles 1/64 of the rows.
    """
    present = bit_or(_offset_bit()).alias("present")
    return messages.groupBy(*keys, _bitmap_base_offset().alias("base")).agg(
        present, *aggregates
    )


def _bitmap_base_offset() -> Column:
    return col("offset").bitwiseAND(~63)


def _offset_bit() -> Column:
    return expr("shiftleft(1L, int(offset & 63))")


def _set_bit_positions(bitmap: Column) -> Column:
    """Return the positions of the set bits in a 64-bit bitmap, in ascending order."""
    return F.filter(sequence(lit(0), lit(63)), lambda bit: getbit(bitmap, bit) == 1)
