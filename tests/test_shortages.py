"""Compare parallel replays with sequential ones, using small chunks so shortages span many."""

import random

import pytest
from pyspark.sql.functions import col

from epitally.operators import shortages
from epitally.operators.ordered import latest_per_key
from tests.support import make_timestamp, make_date, create_df, rows

SCHEMA = (
    "name STRING, timestamp TIMESTAMP, partition BIGINT, offset BIGINT, change BIGINT"
)


@pytest.fixture(scope="module")
def changes():
    rng = random.Random(3)
    return sorted(
        (
            rng.choice(["busy", f"item {rng.randrange(25)}"]),
            make_timestamp(hours=12 * rng.randrange(20)),
            rng.randrange(3),
            offset,
            rng.randrange(-4, 5),
        )
        for offset in range(600)
    )


def compute_shortage_days(changes_df, opening_state_df=None):
    return shortages.shortage_days(
        shortages.replay_steps(changes_df, opening_state_df, chunk_rows=5)
    )


def compute_expected_alerts(changes):
    stock_by_item, alerts = {}, []
    for name, timestamp, partition, offset, change in changes:
        stock_before = stock_by_item.get(name, 0)
        stock_by_item[name] = stock_after = stock_before + change
        if stock_after < 0 <= stock_before:
            alerts.append([name, partition, offset, timestamp, None, stock_after])
        elif stock_before < 0:
            alerts[-1][4:] = timestamp if stock_after >= 0 else None, min(
                alerts[-1][5], stock_after
            )
    return sorted(map(tuple, alerts))


def test_zero_floor_replay_matches_reference(spark, changes):
    expected = {}
    for name, timestamp, _, _, change in changes:
        on_hand, unmet, stockouts, first_stockout_at = expected.get(
            name, (0, 0, 0, None)
        )
        on_hand += change
        if on_hand < 0:
            on_hand, unmet, stockouts, first_stockout_at = (
                0,
                unmet - on_hand,
                stockouts + 1,
                first_stockout_at or timestamp,
            )
        expected[name] = (on_hand, unmet, stockouts, first_stockout_at)
    replayed_df = shortages.replay_with_zero_floor(
        create_df(spark, changes, SCHEMA), chunk_rows=5
    )
    assert {row[0]: row[1:] for row in rows(replayed_df)} == expected


def test_shortage_alerts_match_reference(spark, changes):
    shortage_days_df = compute_shortage_days(create_df(spark, changes, SCHEMA))
    assert rows(shortages.shortage_alerts(shortage_days_df)) == compute_expected_alerts(
        changes
    )


def test_replay_from_closing_state_finds_alerts_not_closed_before_cutoff(
    spark, changes
):
    changes_df = create_df(spark, changes, SCHEMA)
    cutoff = make_timestamp(days=5)
    closing_states_df = shortages.closing_states(compute_shortage_days(changes_df))
    opening_state_df = latest_per_key(
        closing_states_df.filter(col("day") < make_date(5)),
        ["name"],
        closing_states_df.columns[1:],
        ["day"],
    )
    later_changes_df = changes_df.filter(col("timestamp") >= cutoff)
    shortage_days_df = compute_shortage_days(later_changes_df, opening_state_df)

    expected = [
        alert
        for alert in compute_expected_alerts(changes)
        if (alert[4] or cutoff) >= cutoff
    ]
    assert any(alert[3] < cutoff for alert in expected)
    assert rows(shortages.shortage_alerts(shortage_days_df)) == expected
