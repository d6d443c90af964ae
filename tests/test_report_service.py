import pytest
from pyspark.errors import StreamingQueryException

from epitally.operators.targets import DASHBOARD, IMPORTED, PROVINCES, TOTALS, TREND
from epitally.schemas import COUNT_COLUMNS, IMPORTED_LABEL
from epitally.streaming.report_service import start_report_service
from epitally.streaming.runtime import DRAIN
from tests.support import (
    FailOnceTable,
    make_timestamp,
    make_city_report,
    make_message,
    make_messages,
    make_province_report,
    rows,
    count_state_rows,
)


def make_counts(*values):
    return {
        name: value
        for name, value in zip(COUNT_COLUMNS, values, strict=True)
        if value is not None
    }


def make_history_entry(date_id, new_cases, total_cases, **extra_fields):
    return {
        "dateId": date_id,
        "confirmedIncr": new_cases,
        "confirmedCount": total_cases,
        **extra_fields,
    }


DAY_1, DAY_2 = "2020-03-01", "2020-03-02"
PROVINCE_A_HISTORY = [
    make_history_entry(20200301, 8, 8),
    make_history_entry(20200302, 2, 10),
]
PROVINCE_B_HISTORY = [make_history_entry(20200302, 20, 20, locationId=999)]
REPORT_MESSAGES = make_messages(
    [
        make_province_report(
            DAY_2, 100, "A", PROVINCE_A_HISTORY, **make_counts(6, 10, 1, 3, 1)
        ),
        make_province_report(
            DAY_2, 200, "B", PROVINCE_B_HISTORY, **make_counts(15, 20, None, 5, 0)
        ),
        make_city_report(
            DAY_2, 100, IMPORTED_LABEL, 0, "A", **make_counts(4, 4, 0, 0, 0)
        ),
        make_city_report(
            DAY_2, 200, IMPORTED_LABEL, 0, "B", **make_counts(7, 7, 0, 0, 0)
        ),
        make_city_report(DAY_2, 100, "A-city", 101, "A", **make_counts(2, 6, 1, 3, 1)),
        make_province_report(
            DAY_2,
            100,
            "A",
            [make_history_entry(20200302, 3, 11)],
            **make_counts(7, 11, 1, 3, 1),
        ),
        make_province_report(DAY_1, 300, "C", [], **make_counts(1, 1, 0, 0, 0)),
    ]
)
EXPECTED_ROWS = {
    TOTALS: [(DAY_1, 1, 1, 0, 0, 0), (DAY_2, 28, 41, 2, 11, 2)],
    PROVINCES: [
        (DAY_1, 300, "C", 1, 1, 0, 0, 0),
        (DAY_2, 100, "A", 7, 11, 1, 3, 1),
        (DAY_2, 200, "B", 15, 20, 0, 5, 0),
    ],
    TREND: [("20200301", 8, 8, 0, 0, 0), ("20200302", 25, 41, 0, 0, 0)],
    IMPORTED: [(DAY_2, "A", 100, 4), (DAY_2, "B", 200, 7)],
}


@pytest.fixture
def tables(work):
    return {target: work.table(target.name, target.layout) for target in DASHBOARD}


@pytest.fixture
def start(inbox, work, tables):
    return lambda **options: start_report_service(
        inbox.log, tables, work.rejects(), work.restart_dir, **options
    )


def read_table_rows(tables):
    return {target: rows(table.read()) for target, table in tables.items()}


def test_running_service_processes_new_messages(inbox, tables, start):
    with start() as job:
        inbox.deliver(REPORT_MESSAGES[:1])
        job.catch_up()
        assert rows(tables[TOTALS].read()) == [(DAY_2, 6, 10, 1, 3, 1)]
        inbox.deliver(REPORT_MESSAGES[1:])
        job.catch_up()
    job.wait()
    assert read_table_rows(tables) == EXPECTED_ROWS


def test_restart_preserves_aggregates_of_expired_messages(inbox, tables, start):
    inbox.deliver(REPORT_MESSAGES[:4])
    start(refresh=DRAIN).wait()
    (inbox.folder / "1.parquet").unlink()
    inbox.deliver(REPORT_MESSAGES[4:])
    start(refresh=DRAIN).wait()
    assert read_table_rows(tables) == EXPECTED_ROWS


def test_late_snapshot_does_not_overwrite_newer_snapshot(inbox, tables, start):
    inbox.deliver(REPORT_MESSAGES[5:])
    inbox.deliver(REPORT_MESSAGES[:5])
    start(refresh=DRAIN).wait()
    assert read_table_rows(tables) == EXPECTED_ROWS


def test_table_failure_stops_job_and_replay_is_idempotent(inbox, work, tables, start):
    tables[TREND] = FailOnceTable(work, TREND.name, TREND.layout, nth=2)
    inbox.deliver(REPORT_MESSAGES[:3])
    inbox.deliver(REPORT_MESSAGES[3:])
    job = start()
    with pytest.raises(StreamingQueryException, match="storage went away"):
        job.wait()
    assert not any(query.isActive for query in job.queries)
    assert rows(tables[TOTALS].read()) == EXPECTED_ROWS[TOTALS]

    start(refresh=DRAIN).wait()
    assert read_table_rows(tables) == EXPECTED_ROWS


def test_invalid_messages_are_quarantined_once(inbox, work, tables, start):
    # The truncated payload is synthetic test data.
    invalid_messages = make_messages(
        [b'{"pid":', make_province_report(None, 100, confirmedCount=50)], first_offset=7
    )
    inbox.deliver(REPORT_MESSAGES + invalid_messages + invalid_messages)
    start(refresh=DRAIN).wait()
    start(refresh=DRAIN).wait()
    assert read_table_rows(tables) == EXPECTED_ROWS
    assert rows(work.rejects().read()) == [
        (*invalid_messages[1], "null_key"),
        (*invalid_messages[0], "malformed"),
    ]


def test_invalid_messages_are_skipped_without_rejects_table(inbox, work, tables):
    inbox.deliver(
        REPORT_MESSAGES
        + make_messages([None, make_province_report(None, 100)], first_offset=7)
    )
    start_report_service(inbox.log, tables, None, work.restart_dir, DRAIN).wait()
    assert read_table_rows(tables) == EXPECTED_ROWS


def test_each_message_is_read_once_for_all_tables(inbox, start):
    inbox.deliver(REPORT_MESSAGES)
    job = start(refresh=DRAIN)
    job.wait()
    decoding_query, serving_query = job.queries
    assert decoding_query.lastProgress.numInputRows == len(REPORT_MESSAGES)
    plan = serving_query._jsq.explainInternal(False)
    sum_lines = [line for line in plan.splitlines() if "sum(" in line]
    assert (
        "from_json" not in plan
        and sum_lines
        and all("HashAggregate" in line for line in sum_lines)
    )


def test_invalid_messages_do_not_grow_state_store(spark, inbox, work, start):
    state_row_counts = []
    # The malformed payloads are synthetic test data.
    for batch in (
        REPORT_MESSAGES,
        make_messages((f"broken {n}" for n in range(10_000)), len(REPORT_MESSAGES)),
    ):
        inbox.deliver(batch)
        (job := start(refresh=DRAIN)).wait()
        state_row_counts.append(count_state_rows(spark, job))
    assert state_row_counts == [sum(map(len, EXPECTED_ROWS.values()))] * 2
    assert work.rejects().read().count() == 10_000


def test_key_exceeding_table_length_limit_is_quarantined(inbox, work, tables, start):
    tables[TREND].key_length = len(DAY_1)
    reports = [
        make_province_report(DAY_1 + "!", 1),
        make_province_report(DAY_1, 2, history=[{"dateId": "😀" * 6}]),
    ]
    inbox.deliver(make_messages(reports))
    start(refresh=DRAIN).wait()
    assert rows(work.rejects().read(), "reason") == [("long_key",)] * 2
    assert [len(table_rows) for table_rows in read_table_rows(tables).values()] == [
        1,
        1,
        0,
        0,
    ]


def test_strict_mode_does_not_commit_invalid_batch(inbox, tables, start):
    inbox.deliver(REPORT_MESSAGES)
    inbox.deliver(
        [
            make_message(make_province_report(DAY_1, 400), 7),
            make_message({"pid": "x"}, 8, sent=make_timestamp(days=1)),
        ]
    )
    for _ in range(2):
        with pytest.raises(
            StreamingQueryException, match="bad_number .* partition 0, offset 8"
        ):
            start(refresh=DRAIN, strict=True).wait()
    assert read_table_rows(tables) == EXPECTED_ROWS
