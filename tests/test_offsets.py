import random
from itertools import accumulate, pairwise

import pytest

from epitally.operators import log_health, offsets
from epitally.schemas import OFFSETS_LAYOUT
from tests.support import (
    make_timestamp,
    create_df,
    create_log_df,
    make_message,
    make_messages,
    rows,
)


@pytest.fixture
def two_partitions(spark):
    return create_log_df(
        spark, make_messages([None] * 5) + make_messages([None] * 2, partition=1)
    )


@pytest.fixture(scope="module")
def holey():
    """Map one partition's offsets to timestamps, with varied gaps around bitmap word boundaries."""
    rng = random.Random(4)
    present_offsets = {
        *range(60, 200),
        *rng.sample(range(200, 700), 250),
        1023,
        1024,
        2**32 + 63,
    }
    return {
        n: make_timestamp(hours=n % 1000 - rng.choice([0, 0, 2, 25, 40]))
        for n in sorted(present_offsets)
    }


@pytest.fixture
def holey_log(spark, holey):
    messages = [
        make_message(None, offset, sent=timestamp)
        for offset, timestamp in holey.items()
    ]
    return create_log_df(spark, messages + messages[::3])


def create_position_df(spark, offset):
    return create_df(spark, [("supplies", 0, offset)], offsets.POSITIONS_SCHEMA)


@pytest.mark.parametrize(
    ("missing", "unknown_partition"),
    [(offsets.LATEST, []), (offsets.EARLIEST, [(1, 0), (1, 1)])],
)
def test_resume_includes_stored_offset(
    spark, two_partitions, missing, unknown_partition
):
    pending_df = offsets.filter_pending_messages(
        two_partitions, create_position_df(spark, 3), missing
    )
    assert rows(pending_df, "partition", "offset") == [
        (0, 3),
        (0, 4),
        *unknown_partition,
    ]


def test_no_pending_messages_after_commit(two_partitions):
    committed_df = offsets.next_offsets(two_partitions)
    assert rows(committed_df) == [("supplies", 0, 5), ("supplies", 1, 2)]
    assert offsets.filter_pending_messages(two_partitions, committed_df).isEmpty()


def test_rejects_unknown_offset_reset_policy(spark, two_partitions):
    with pytest.raises(ValueError, match="newest"):
        offsets.filter_pending_messages(
            two_partitions, create_position_df(spark, 0), "newest"
        )


@pytest.mark.parametrize(
    ("second", "expected"), [(1, (3, 1, 2)), (4, (3, 3, 0)), (9, (3, 3, 0))]
)
def test_rewind_never_advances_offset(spark, two_partitions, second, expected):
    rewound_df = offsets.rewind(
        two_partitions, create_position_df(spark, 3), make_timestamp(seconds=second)
    )
    assert rows(rewound_df, "old_offset", "new_offset", "replayed") == [expected]


def test_consumer_lag_at_every_offset(spark, holey, holey_log):
    end_offset = max(holey) + 1
    start_offsets = [*range(0, 1100), end_offset - 1, end_offset, end_offset + 1]
    stored_offsets = [("supplies", 0, str(start), start) for start in start_offsets] + [
        ("other", 0, "idle", 5)
    ]
    lag_df = log_health.consumer_lag(
        holey_log, create_df(spark, stored_offsets, OFFSETS_LAYOUT.schema), 128
    )

    expected = [("idle", None, 0, None, "idle")]
    for start in start_offsets:
        pending = [timestamp for offset, timestamp in holey.items() if offset >= start]
        status = "expired" if start < min(holey) else "behind"
        status = {end_offset: "current", end_offset + 1: "ahead"}.get(start, status)
        expected.append(
            (str(start), end_offset, len(pending), min(pending, default=None), status)
        )
    assert rows(lag_df.drop("topic", "partition")) == sorted(expected)


def test_detects_offset_gaps(holey, holey_log):
    gaps_df = log_health.offset_gaps(holey_log, ["partition"], chunk_rows=128)
    assert rows(gaps_df) == [
        (0, a + 1, b, b - a - 1) for a, b in pairwise(holey) if b > a + 1
    ]


def test_lateness_profile_groups_messages_by_band(holey, holey_log):
    bands = {}
    for timestamp, max_timestamp in zip(
        holey.values(), accumulate(holey.values(), max), strict=True
    ):
        delay = (max_timestamp - timestamp).total_seconds()
        limits = {
            "on_time": 0,
            "minute": 60,
            "hour": 3600,
            "day": 86400,
            "longer": delay,
        }
        band = next(band for band, limit in limits.items() if delay <= limit)
        bands.setdefault(band, []).append(int(delay * 1e6))
    profile_df = log_health.lateness_profile(holey_log, ["partition"], chunk_rows=8)
    assert rows(profile_df) == sorted(
        (0, band, len(delays), max(delays)) for band, delays in bands.items()
    )


def test_first_invalid_offsets_at_bitmap_word_boundaries(spark, holey):
    stop_offsets = [60, 63, 64, 127, 1024, 2**32 + 63, 2**33]
    validation_rows = [
        (stop, n, "bad" if n >= stop else None) for stop in stop_offsets for n in holey
    ]
    validated_df = create_df(
        spark, validation_rows * 2, "partition BIGINT, offset BIGINT, reason STRING"
    )

    expected = []
    for stop in stop_offsets:
        num_invalid = sum(offset >= stop for offset in holey)
        expected.append(
            (
                stop,
                not num_invalid,
                stop if num_invalid else None,
                len(holey) - num_invalid,
                num_invalid,
            )
        )
    assert (
        rows(log_health.first_invalid_offsets(validated_df, ["partition"])) == expected
    )


@pytest.mark.parametrize("missing", [offsets.EARLIEST, offsets.LATEST])
def test_resume_is_exact_when_partitions_share_scan_predicate(spark, missing):
    stored_offsets = {
        partition: partition % 4 for partition in range(900) if partition % 7
    }
    messages = [
        make_message(None, offset, partition)
        for partition in range(900)
        for offset in range(3)
    ]
    position_rows = [("supplies", *pair) for pair in stored_offsets.items()]
    positions_df = create_df(spark, position_rows, offsets.POSITIONS_SCHEMA)
    default_offset = 0 if missing == offsets.EARLIEST else 3
    expected = [
        row[3:5]
        for row in messages
        if row[4] >= stored_offsets.get(row[3], default_offset)
    ]
    pending_df = offsets.filter_pending_messages(
        create_log_df(spark, messages), positions_df, missing
    )
    assert rows(pending_df, "partition", "offset") == expected
