"""Test that streaming jobs produce the same tables regardless of batch boundaries and restarts."""

from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from epitally.operators import archive, offsets
from epitally.schemas import IMPORTED_LABEL, LEDGER_LAYOUT
from epitally.streaming import monitor, report_jobs, supply_jobs
from epitally.streaming.runtime import DRAIN
from epitally.streaming.shortage_alerts import ALERTS_LAYOUT, start_shortage_alerts
from tests.messy import supply_log
from tests.support import (
    ALLOCATED,
    BOUGHT,
    DONATED,
    NEEDED,
    USED,
    FailOnceTable,
    assert_matches_sql,
    make_timestamp,
    make_city_report,
    collect_ordered_rows,
    make_message,
    make_messages,
    make_movement,
    make_province_report,
    count_records_read,
    rows,
)

split_into_three_batches = {
    "imported_ranking": (
        report_jobs.start_imported_ranking,
        report_jobs.RANKING_LAYOUT,
    ),
    "stream_daily_totals_latest": (
        report_jobs.start_latest_totals,
        report_jobs.LATEST_TOTALS_LAYOUT,
    ),
    "stream_imported_share": (
        report_jobs.start_imported_share,
        report_jobs.IMPORTED_SHARE_LAYOUT,
    ),
    "stream_silent_provinces": (
        report_jobs.start_silence_alerts,
        report_jobs.SILENCES_LAYOUT,
    ),
}
SUPPLY_JOBS = {
    "serve_supply_ledger": (supply_jobs.start_running_ledger, LEDGER_LAYOUT),
    "stream_ledger_without_retries": (
        supply_jobs.start_ledger_without_retries,
        supply_jobs.COUNTED_LEDGER_LAYOUT,
    ),
    "stream_supply_windows": (
        supply_jobs.start_flow_windows,
        supply_jobs.WINDOWS_LAYOUT,
    ),
    "stream_shortage_alerts": (start_shortage_alerts, ALERTS_LAYOUT),
}


def thirds(messages):
    """Split messages into three time-ordered batches, delaying every 40th to the last batch."""
    ordered = sorted(messages, key=lambda row: row[-1])
    late_messages = ordered[::40]
    del ordered[::40]
    batch_size = len(ordered) // 3
    return (
        ordered[:batch_size],
        ordered[batch_size : 2 * batch_size],
        ordered[2 * batch_size :] + late_messages,
    )


def delete_last_commit(work):
    """Delete each query's last checkpoint commit to simulate a crash after writing the batch."""
    for commits_dir in Path(work.restart_dir).glob("*/commits"):
        last_batch_id = max(
            path.name for path in commits_dir.iterdir() if path.name.isdigit()
        )
        for path in commits_dir.glob(f"*{last_batch_id}*"):
            path.unlink()


def test_archive_partitions_by_level_and_date_and_keeps_invalid_payloads(
    spark, inbox, work
):
    # The truncated payload is synthetic test data.
    messages = make_messages(
        [
            make_province_report("d", 1, history=[{}]),
            make_province_report("d", 2, history=""),
            '{"pid',
        ]
    )
    inbox.deliver(
        [
            *messages,
            make_message(
                make_city_report("d", 1, "c", 3), 3, sent=make_timestamp(days=1)
            ),
        ]
    )
    report_jobs.start_archive(
        inbox.log, work.path("out"), work.restart_dir, DRAIN
    ).wait()
    assert Path(work.path("out/archive=city/sent_date=2024-01-02")).is_dir()
    archive_df = spark.read.parquet(work.path("out"))
    assert rows(archive_df, "offset", "archive", "locationId", "reason", "value") == [
        (0, "history", 1, None, None),
        (0, "province", 1, None, None),
        (1, "province", 2, None, None),
        (1, "rejected", None, "bad_history", messages[1][1]),
        (2, "rejected", None, "malformed", b'{"pid'),
        (3, "city", 3, None, None),
    ]


def test_offset_audit_records_each_non_empty_batch_once(inbox, work):
    audit_table = FailOnceTable(
        work, "audit", supply_jobs.AUDIT_LAYOUT, nth=2, after=True
    )
    inbox.deliver(
        [
            make_message(None, 5),
            make_message({}, 9),
            make_message({}, 2**32, partition=1),
        ]
    )
    inbox.deliver([])
    inbox.deliver([make_message({}, 10)])
    with pytest.raises(StreamingQueryException):
        supply_jobs.start_offset_audit(
            inbox.log, audit_table, work.restart_dir, DRAIN
        ).wait()
    supply_jobs.start_offset_audit(
        inbox.log, audit_table, work.restart_dir, DRAIN
    ).wait()
    assert rows(audit_table.read().drop("topic")) == [
        (0, 0, 5, 10, 2),
        (0, 1, 2**32, 2**32 + 1, 1),
        (2, 0, 10, 11, 1),
    ]
    assert rows(offsets.combine_ranges(audit_table.read()))[0] == (
        "supplies",
        0,
        5,
        11,
        3,
    )


def test_ranking_is_written_in_order_with_ties_broken_by_key(inbox, work):
    cases = [
        ("d2", "A", 4),
        ("d1", "B", 4),
        (None, "C", 4),
        ("d1", "A", 9),
        ("d1", None, 4),
    ]
    inbox.deliver(
        make_messages(
            make_city_report(d, 1, IMPORTED_LABEL, province_name=p, confirmedCount=n)
            for d, p, n in cases
        )
    )
    table = work.table("ranking", report_jobs.RANKING_LAYOUT)
    report_jobs.start_imported_ranking(inbox.log, table, work.restart_dir, DRAIN).wait()
    files = sorted(Path(table.path).glob("*/*.parquet"))
    assert [
        row[:3] for file in files for row in collect_ordered_rows(pq.read_table(file))
    ] == [
        (1, "d1", "A"),
        (2, None, "C"),
        (3, "d1", None),
        (4, "d1", "B"),
        (5, "d2", "A"),
    ]


def test_silence_alert_opens_closes_and_is_retracted_by_late_report(inbox, work):
    alerts_table = work.table("alerts", report_jobs.SILENCES_LAYOUT)

    def process_batch(*reports):
        inbox.deliver(
            [
                make_message(make_province_report("d", location_id), sent=timestamp)
                for location_id, timestamp in reports
            ]
        )
        report_jobs.start_silence_alerts(
            inbox.log, alerts_table, work.restart_dir, DRAIN
        ).wait()
        return rows(alerts_table.read())

    assert process_batch((1, make_timestamp()), (2, make_timestamp(hours=48))) == []
    assert process_batch((2, make_timestamp(hours=48, microseconds=1))) == [
        (1, make_timestamp(), None)
    ]
    assert process_batch((1, make_timestamp(hours=96))) == [
        (1, make_timestamp(), make_timestamp(hours=96))
    ]
    assert process_batch((1, make_timestamp(hours=48))) == []


def test_shortage_spans_batches_and_is_recomputed_on_late_data(inbox, work):
    alerts_table = work.table("alerts", ALERTS_LAYOUT)

    def process_batch(*movements):
        inbox.deliver(
            [
                make_message(make_movement("a", c, n), h, sent=make_timestamp(hours=h))
                for h, c, n in movements
            ]
        )
        start_shortage_alerts(inbox.log, alerts_table, work.restart_dir, DRAIN).wait()
        return rows(alerts_table.read(), "offset", "closed_at", "lowest_stock")

    assert process_batch((24, USED, 5), (25, USED, 4), (26, BOUGHT, 6)) == [
        (24, None, -9)
    ]
    assert process_batch((72, USED, 1), (73, BOUGHT, 4)) == [
        (24, make_timestamp(hours=73), -9)
    ]
    assert process_batch((1, BOUGHT, 5)) == [(25, make_timestamp(hours=26), -4)]


def test_retries_are_deduplicated_across_partitions_after_restart(inbox, work):
    ledger_table = work.table("ledger", supply_jobs.COUNTED_LEDGER_LAYOUT)
    purchase = make_movement("a", BOUGHT, 5)
    retries = make_messages([purchase] * 3000, partition=1, sent=make_timestamp())
    first_message = make_message(purchase, 0, sent=make_timestamp())
    next_day_message = make_message(purchase, 1, sent=make_timestamp(days=1))
    for batch in ([first_message], [*retries, next_day_message]):
        inbox.deliver(batch)
        supply_jobs.start_ledger_without_retries(
            inbox.log, ledger_table, work.restart_dir, DRAIN
        ).wait()
    assert rows(ledger_table.read(), "stock", "movements", "retries") == [(10, 2, 3000)]


@pytest.mark.parametrize(
    "name", ["stream_ledger_without_retries", "stream_shortage_alerts"]
)
def test_replaying_completed_batch_is_idempotent(inbox, work, messy_capture, name):
    start_job, layout = SUPPLY_JOBS[name]
    table = work.table("table", layout)
    for batch in thirds(supply_log()):
        inbox.deliver(batch)
        start_job(inbox.log, table, work.restart_dir, DRAIN).wait()
        delete_last_commit(work)
    assert_matches_sql(table.read(), name, messy_capture)


@pytest.mark.parametrize(
    "name",
    [
        "stream_daily_totals_latest",
        "stream_ledger_without_retries",
        "stream_shortage_alerts",
    ],
)
def test_records_read_per_batch_do_not_grow_with_history(spark, inbox, work, name):
    start_job, layout = (split_into_three_batches | SUPPLY_JOBS)[name]
    table = work.table("table", layout)
    offset_counter = count()

    def process_days(days):
        messages = []
        for timestamp, n in (
            (make_timestamp(days=d, minutes=n), n) for d in days for n in range(100)
        ):
            movement = make_movement(f"item {n % 20}", [BOUGHT, USED, USED][n % 3], n)
            payload = (
                make_province_report(str(timestamp.date()), n)
                if name in split_into_three_batches
                else movement
            )
            messages.append(make_message(payload, next(offset_counter), sent=timestamp))
        inbox.deliver(messages)
        start_job(inbox.log, table, work.restart_dir, DRAIN).wait()

    process_days(range(3))
    baseline_records_read = count_records_read(spark, lambda: process_days([3]))
    process_days(range(4, 40))
    assert (
        100
        <= count_records_read(spark, lambda: process_days([40]))
        < baseline_records_read + 200
    )


def test_monitor_prints_first_rows_and_stores_full_results(spark, inbox, work, capfd):
    long_name = "a name that is much longer than twenty characters"
    reports = [
        make_province_report("d", 1, long_name, [{"dateId": 1}]),
        make_city_report("d", 1, IMPORTED_LABEL),
    ]
    inbox.deliver(
        make_messages(
            reports + [make_movement(f"item-{n}", BOUGHT, 1) for n in range(3)]
        )
    )
    inbox.deliver(
        make_messages([make_province_report("d", 1, "resent")], first_offset=5)
    )
    monitor.start_console_monitor(
        inbox.log, inbox.log, work.restart_dir, DRAIN, rows=2
    ).wait()

    stdout = capfd.readouterr().out
    tables = monitor.view_tables(spark, work.restart_dir)
    assert stdout.count(long_name) == stdout.count("resent") == 1
    assert "item-1" in stdout and "item-2" not in stdout
    row_counts = {name: table.read().count() for name, table in tables.items()}
    assert row_counts == {
        "totals": 1,
        "snapshots": 2,
        "trend": 1,
        "imported": 1,
        "supplies": 3,
    }
    assert all(
        f"rows written to {table.location}" in stdout for table in tables.values()
    )


def test_ledger_matches_worked_example_across_restarts_and_retains_idle_items(
    inbox, work
):
    # For each item, two batches of (movements, six expected totals after the batch).
    batches_by_item = {
        "一次性橡胶手套/副": (
            ([(DONATED, 386)], (0, 0, 386, 0, 0, 386)),
            ([(USED, 923)], (0, 0, 386, -923, 0, -537)),
        ),
        "N95口罩/个": (
            ([(NEEDED, 937), (BOUGHT, 494)], (494, 0, 0, 0, -937, -443)),
            ([(ALLOCATED, 895), (NEEDED, 828)], (494, 895, 0, 0, -1765, -376)),
        ),
        "医用防护服/套": (
            ([(USED, 848), (USED, 518), (USED, 689)], (0, 0, 0, -2055, 0, -2055)),
            ([(DONATED, 321)], (0, 0, 321, -2055, 0, -1734)),
        ),
        "电子体温计/个": (
            ([(USED, 931)], (0, 0, 0, -931, 0, -931)),
            ([(NEEDED, 821)], (0, 0, 0, -931, -821, -1752)),
        ),
        "84消毒液/瓶": (
            ([(DONATED, 590), (NEEDED, 544)], (0, 0, 590, 0, -544, 46)),
            ([(ALLOCATED, 574)], (0, 574, 590, 0, -544, 620)),
        ),
        "医用外科口罩/个": (
            ([(ALLOCATED, 876)], (0, 876, 0, 0, 0, 876)),
            ([(ALLOCATED, 140), (BOUGHT, 155)], (155, 1016, 0, 0, 0, 1171)),
        ),
        "防护目镜/副": (
            ([], None),
            ([(USED, 19), (DONATED, 928)], (0, 0, 928, -19, 0, 909)),
        ),
    }
    ledger_table = work.table("ledger", LEDGER_LAYOUT)

    def process_batch(movements) -> dict:
        inbox.deliver(make_messages(movements))
        supply_jobs.start_running_ledger(
            inbox.log, ledger_table, work.restart_dir, DRAIN
        ).wait()
        return {row[0]: row[1:] for row in rows(ledger_table.read())}

    for batch_index in range(2):
        batch = {
            name: batches[batch_index] for name, batches in batches_by_item.items()
        }
        movements = [
            make_movement(name, *movement)
            for name, (item_movements, _) in batch.items()
            for movement in item_movements
        ]
        expected = {name: totals for name, (_, totals) in batch.items() if totals}
        assert process_batch(movements) == expected
    expected["防护目镜/副"] = (1, 0, 928, -19, 0, 910)
    assert process_batch([make_movement("防护目镜/副", BOUGHT, 1)]) == expected
