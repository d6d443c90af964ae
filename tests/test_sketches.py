"""Compare sketch estimates with exact counts, using enough rows to force approximation."""

import random
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import timedelta

import pytest

from epitally.operators import sketches
from tests.support import (
    BOUGHT,
    INT_MAX,
    INT_MIN,
    USED,
    make_timestamp,
    create_df,
    rows,
)


@pytest.fixture(scope="module")
def traffic():
    rng = random.Random(6)
    names = [""] * 20_000 + ["on the bar"] * 300 + ["under the bar"] * 239
    names += [f"rare {rng.randrange(10**5)}" for _ in range(60_000 - len(names))]
    rng.shuffle(names)
    return [
        (
            name,
            rng.choice([BOUGHT, USED]),
            (
                rng.choice([INT_MIN, INT_MAX])
                if rng.random() < 0.002
                else rng.randrange(-9, 10**5)
            ),
            make_timestamp(minutes=rng.randrange(9 * 24 * 60)),
        )
        for name in names
    ]


@pytest.fixture(scope="module")
def movements(spark, traffic):
    return create_df(
        spark, traffic, "name STRING, category STRING, count INT, timestamp TIMESTAMP"
    )


def get_week_start(timestamp):
    return timestamp.date() - timedelta(days=timestamp.weekday())


def test_quantiles_are_input_values_within_rank_error(movements, traffic):
    groups = defaultdict(list)
    for _, category, count, timestamp in sorted(traffic, key=lambda row: row[2]):
        groups[category, get_week_start(timestamp)].append(count)
    estimates = rows(sketches.movement_quantiles(movements))
    assert [row[:3] for row in estimates] == [
        (*g, p) for g in sorted(groups) for p in (50, 90, 99)
    ]
    for category, week, percentile, size, estimate in estimates:
        counts = groups[category, week]
        assert size == len(counts) and estimate in counts
        assert bisect_left(counts, estimate) <= (percentile / 100 + 0.002) * size
        assert bisect_right(counts, estimate) >= (percentile / 100 - 0.002) * size


def test_active_item_estimates_are_within_five_percent(movements, traffic):
    names_by_period = defaultdict(list)
    for name, _, _, timestamp in traffic:
        for period in (
            ("day", timestamp.date()),
            ("week", get_week_start(timestamp)),
            ("all", None),
        ):
            names_by_period[period].append(name)
    assert {row[:2]: row[2:] for row in rows(sketches.active_items(movements))} == {
        period: (len(names), pytest.approx(len(set(names)), rel=0.05))
        for period, names in names_by_period.items()
    }


def test_empty_name_counts_as_active_item(movements):
    active_items_df = sketches.active_items(movements.filter("name = ''"))
    assert set(rows(active_items_df, "active_items")) == {(1,)}


def test_frequent_items_excludes_items_just_below_threshold(movements):
    assert rows(sketches.frequent_items(movements)) == [
        ("", pytest.approx(20_000, abs=60), 60_000),
        ("on the bar", pytest.approx(300, abs=60), 60_000),
    ]
