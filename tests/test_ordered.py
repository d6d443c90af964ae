import random
from itertools import accumulate

import pytest
from pyspark.sql.functions import desc, lit

from epitally.operators.ordered import (
    CHUNK_COL,
    latest_per_key,
    running_max,
    running_min,
    running_sum,
    sort_into_chunks,
    with_running_aggregates,
)
from tests.support import make_timestamp, create_df, rows


@pytest.fixture(scope="module")
def values():
    """Return skewed rows, about half of which share one key."""
    rng = random.Random(0)
    return [
        (rng.choice([0, rng.randrange(30)]), n, rng.randrange(-9, 10))
        for n in range(400)
    ]


@pytest.fixture
def steps(spark, values):
    return create_df(spark, values, "key INT, step INT, value INT")


def test_latest_per_key_orders_by_timestamp_partition_offset_and_keeps_nulls(spark):
    records = [
        ("time", make_timestamp(hours=1), 0, 0, "wins"),
        ("time", make_timestamp(), 9, 9, "loses"),
        ("partition", make_timestamp(), 1, 0, None),
        ("partition", make_timestamp(), 0, 9, "loses"),
        (None, make_timestamp(), 0, 2, "wins"),
        (None, make_timestamp(), 0, 1, "loses"),
    ]
    schema = "key STRING, timestamp TIMESTAMP, partition INT, offset INT, value STRING"
    assert rows(
        latest_per_key(create_df(spark, records, schema), ["key"], ["value"])
    ) == [
        (None, "wins"),
        ("partition", None),
        ("time", "wins"),
    ]


@pytest.mark.parametrize("chunk_rows", [1, 7, 1000])
def test_running_aggregates_match_reference_for_any_chunk_size(
    steps, values, chunk_rows
):
    result_df = with_running_aggregates(
        sort_into_chunks(steps, ["key", "step"], chunk_rows),
        ["key"],
        total=running_sum("value"),
        low=running_min("value"),
        high_before=running_max("value").before_row(),
        total_before=running_sum("value").before_row(),
    )
    expected = []
    for key in {row[0] for row in values}:
        _, group_steps, group_values = zip(
            *(row for row in values if row[0] == key), strict=True
        )
        expected += zip(
            group_steps,
            accumulate(group_values),
            accumulate(group_values, min),
            [None, *accumulate(group_values[:-1], max)],
            [None, *accumulate(group_values[:-1])],
            strict=True,
        )
    assert rows(
        result_df, "step", "total", "low", "high_before", "total_before"
    ) == sorted(expected)


def test_global_rank_without_partition_key(steps, values):
    sorted_df = sort_into_chunks(steps, [desc("value"), "step"], chunk_rows=16)
    ranked_rows = rows(
        with_running_aggregates(sorted_df, [], rank=running_sum(lit(1))), "rank", "step"
    )
    sorted_rows = sorted(values, key=lambda row: -row[2])
    assert ranked_rows == [(rank, row[1]) for rank, row in enumerate(sorted_rows, 1)]


def test_chunk_size_is_bounded_with_duplicate_sort_keys(steps):
    chunk_sizes_df = (
        sort_into_chunks(steps, ["key"], chunk_rows=16).groupBy(CHUNK_COL).count()
    )
    assert max(size for (size,) in rows(chunk_sizes_df, "count")) == 16
