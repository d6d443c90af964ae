"""Test named queries on captures small enough to verify by hand. Day 0 is Monday, 1 January 2024."""

import json

import pytest

from epitally.plans.catalog import named_queries
from epitally.schemas import IMPORTED_LABEL
from tests.support import (
    ALLOCATED,
    BOUGHT,
    DONATED,
    NEEDED,
    USED,
    make_timestamp,
    make_city_report,
    make_date,
    make_message,
    make_messages,
    make_movement,
    make_province_report,
    rows,
    write_capture,
)


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name, *columns, **tables):
        return rows(
            named_queries()[name](spark, write_capture(tmp_path, **tables)), *columns
        )

    return run_query


def make_history_entry(day, **measures):
    return {"dateId": make_date(day).strftime("%Y%m%d"), **measures}


def make_history_messages(*province_histories):
    return make_messages(
        make_province_report("d", pid, history=history)
        for pid, history in enumerate(province_histories, 1)
    )


def make_messages_by_day(*payloads_by_day):
    return [
        make_message(payload, offset, sent=make_timestamp(days=day))
        for offset, (day, payload) in enumerate(payloads_by_day)
    ]


SERIES_MESSAGES = make_history_messages(
    [
        make_history_entry(5, confirmedCount=0),
        make_history_entry(6, confirmedCount=5, confirmedIncr=5),
        make_history_entry(
            7, confirmedCount=8, confirmedIncr=5, curedCount=4, curedIncr=4, deadCount=2
        ),
    ],
    [make_history_entry(7, confirmedIncr=9), make_history_entry(7, confirmedIncr=-1)],
)


def test_weekly_rollup(run):
    assert run("province_weekly_rollup", report_log=SERIES_MESSAGES) == [
        ("all", None, None, 9, 4, 0, 4),
        ("province", 1, None, 10, 4, 0, 3),
        ("province", 2, None, -1, 0, 0, 1),
        ("province_week", 1, make_date(0), 5, 0, 0, 2),
        ("province_week", 1, make_date(7), 5, 4, 0, 1),
        ("province_week", 2, make_date(7), -1, 0, 0, 1),
        ("week", None, make_date(0), 5, 0, 0, 2),
        ("week", None, make_date(7), 4, 4, 0, 2),
    ]


def test_outbreak_summary(run):
    assert run("province_outbreak_summary", report_log=SERIES_MESSAGES) == [
        (1, make_date(6), make_date(6), 5, make_date(7), 8, 0.25, 0.5),
        (2, None, make_date(7), -1, make_date(7), 0, None, None),
    ]


def test_increment_audit(run):
    assert run("history_increment_audit", report_log=SERIES_MESSAGES) == [
        (1, make_date(7), "confirmedCount", 5, 3),
        (1, make_date(7), "deadCount", 0, 2),
    ]


def test_latest_trend_ignores_duplicate_histories(run):
    assert run("history_trend_latest", report_log=SERIES_MESSAGES * 2) == [
        (make_date(5), 1, 0, 0, 0, 0, 0),
        (make_date(6), 1, 5, 5, 0, 0, 0),
        (make_date(7), 2, 4, 8, 0, 4, 2),
    ]


def test_use_per_case(run):
    usage_log = make_messages_by_day(
        *((day, make_movement("a", USED, 10)) for day in (0, 6, 7, 14))
    )
    assert run(
        "supply_use_per_case", report_log=SERIES_MESSAGES, supply_log=usage_log
    ) == [
        ("a", make_date(0), 20, 5, 4.0),
        ("a", make_date(7), 10, 4, 2.5),
        ("a", make_date(14), 10, None, None),
    ]


def test_board_as_of(run):
    reports = [
        (13, "2024-01-10", 1),
        (13.5, "2024-01-09", 2),
        (14, "2024-01-14", 3),
        (15, "x", 4),
    ]
    log = make_messages_by_day(
        *(
            (sent_day, make_province_report(date, 1, confirmedCount=n))
            for sent_day, date, n in reports
        )
    )
    assert run("province_board_as_of", "as_of", "confirmedCount", report_log=log) == [
        (make_date(14), 1),
        (make_date(31), 3),
        (make_date(60), 3),
    ]


def test_top_provinces_by_imported_cases(run):
    counts = [(12, 99), *((pid, 1) for pid in range(1, 12)), (12, 9)]
    log = make_messages(
        make_city_report("d", pid, IMPORTED_LABEL, confirmedCount=n)
        for pid, n in counts
    )
    assert run("imported_top_provinces", "rank_no", "pid", "share", report_log=log) == [
        (1, 12, 0.45),
        *((pid + 1, pid, 0.05) for pid in range(1, 10)),
    ]


def test_city_new_cases(run):
    reports = [
        (0, "old", 7, 5),
        (3, "new", 7, 1),
        (3, "new", 7, 4),
        (4, "pseudo", 0, 9),
    ]
    log = make_messages(
        make_city_report(str(make_date(day)), 1, *location, confirmedCount=n)
        for day, *location, n in reports
    )
    assert run("city_new_cases", report_log=log) == [
        (7, make_date(0), "old", None, None, None, None),
        (7, make_date(3), "new", -1, 0, 0, 3),
    ]


def test_report_quality(run):
    valid_report = make_province_report(
        "2024-01-01", 1, currentConfirmedCount=2, confirmedCount=3, deadCount=1
    )
    invalid_report = make_city_report(
        "2024-02-30", 1, "c", province_name=None, curedCount=-1
    )
    log = make_messages(
        [
            valid_report,
            valid_report,
            invalid_report,
            make_city_report("2024-01-01", None, "c"),
        ]
    )
    assert run("report_quality_by_province", report_log=log) == [
        (0, 1, 0, 0, 0, 0, 0),
        (1, 3, 1, 1, 1, 1, 1),
    ]


LOCATION_MESSAGES = make_messages(
    [
        make_province_report("d", 1, confirmedCount=99),
        make_province_report(
            "d",
            1,
            confirmedCount=8,
            cities=json.dumps([{"cityName": name} for name in "abb"]),
        ),
        make_city_report("d", 1, "a", confirmedCount=6),
        make_city_report("d", 1, IMPORTED_LABEL, confirmedCount=1),
        make_city_report("d", 1, IMPORTED_LABEL, confirmedCount=2),
        make_province_report(
            "d", 2, confirmedCount=5, cities='[{"cityName": "cut off"'
        ),
        make_city_report("d", 2, "b", confirmedCount=4),
        make_city_report("d", 3, IMPORTED_LABEL, confirmedCount=3),
        make_province_report("e", 1, confirmedCount=7),
    ]
)


def test_reconciliation(run):
    assert run("province_city_reconciliation", report_log=LOCATION_MESSAGES) == [
        ("d", 1, 8, 8, 2, 0, "match"),
        ("d", 2, 5, 4, 1, 1, "differs"),
        ("d", 3, None, 3, 1, None, "no_province"),
        ("e", 1, 7, None, 0, None, "no_cities"),
    ]


def test_missing_cities(run):
    assert run("missing_city_reports", report_log=LOCATION_MESSAGES) == [
        ("d", 1, "b", "P")
    ]


def test_imported_share(run):
    assert run("stream_imported_share", report_log=LOCATION_MESSAGES) == [
        ("d", 1, 8, 2, 6, 0.25)
    ]


def test_latest_daily_totals(run):
    assert run("stream_daily_totals_latest", report_log=LOCATION_MESSAGES) == [
        ("d", 2, 3, 0, 13, 0, 0, 0),
        ("e", 1, 1, 0, 7, 0, 0, 0),
    ]


def test_source_mix(run):
    log = make_messages_by_day(
        (0, make_movement("a/b/box", BOUGHT, 3)),
        (6, make_movement("c/box", DONATED, 1)),
        (6, make_movement("d/box", USED, 9)),
        (7, make_movement("loose", ALLOCATED, -2)),
    )
    assert run("supply_source_mix", supply_log=log) == [
        ("", make_date(7), 0, -2, 0, 1, None),
        ("box", make_date(0), 3, 0, 1, 2, 0.25),
    ]


def test_consumption_ranking(run):
    usage = [
        ("b", 2),
        ("a", 2),
        ("c", 7),
        ("c", -1),
        ("corrected", 1),
        ("corrected", -1),
    ]
    log = make_messages(
        [
            *(make_movement(name, USED, n) for name, n in usage),
            make_movement("a", NEEDED, 50),
        ]
    )
    assert run("consumption_ranking", supply_log=log) == [
        ("a", 2, 2, 0.8),
        ("b", 2, 3, 1.0),
        ("c", 6, 1, 0.6),
    ]


def test_supply_windows(run):
    log = make_messages_by_day(
        (0, make_movement("a", BOUGHT, 5)), (0.25, make_movement("a", NEEDED, 2))
    )
    assert run("stream_supply_windows", supply_log=log) == [
        ("a", make_timestamp(hours=-18), 1, 5, 0),
        *(("a", make_timestamp(hours=start), 2, 5, 2) for start in (-12, -6, 0)),
        ("a", make_timestamp(hours=6), 1, 0, 2),
    ]


def test_lot_tracing(run):
    movements = [
        ("a", USED, 2),
        ("a", BOUGHT, 5),
        ("a", BOUGHT, -3),
        ("a", USED, -4),
        ("a", NEEDED, 1),
    ]
    log = make_messages(
        make_movement(*movement)
        for movement in [*movements, ("b", USED, 6), ("b", BOUGHT, 0)]
    )
    columns = "name", "lot_offset", "issue_offset", "units", "held_us"
    assert run("stock_lot_tracing", *columns, supply_log=log) == [
        ("a", 1, 0, 2, -1_000_000),
        ("a", 1, 2, 3, 1_000_000),
        ("a", 3, None, 3, None),
        ("a", 3, 4, 1, 1_000_000),
        ("b", None, 5, 6, None),
    ]


def test_schema_drift(run):
    valid_payload = make_movement("a", USED, 1)
    log = make_messages_by_day(
        (0, valid_payload),
        (1, valid_payload),
        (1, {"name": None, "count": "1", "From.": {}}),
        (1, [1]),
    )
    result = run("feed_schema_drift", supply_log=log + log[1:2])
    assert [row[2:] for row in result if row[1] == make_date(1)] == [
        ("From.", "object", False, 1, 0.5, make_date(1)),
        ("count", "number", True, 1, 0.5, make_date(0)),
        ("count", "string", True, 1, 0.5, make_date(1)),
        ("from", "absent", True, 1, 0.5, make_date(1)),
        ("from", "string", True, 1, 0.5, make_date(0)),
        ("name", "null", True, 1, 0.5, make_date(1)),
        ("name", "string", True, 1, 0.5, make_date(0)),
    ]


def test_outbreak_signals(run):
    cases = {0: 2, 1: 4, 2: 6, 3: -5, 5: 10, 6: 11, 12: 99}
    log = make_history_messages(
        [
            make_history_entry(day, confirmedIncr=new_cases)
            for day, new_cases in cases.items()
        ]
    )
    result = run("outbreak_signals", report_log=log)
    assert [row[3:] for row in result[2:6]] == [
        (6, 0, None, None, False),
        (0, 1, 2.0, None, False),
        (10, 3, 4.0, 3.0, False),
        (11, 4, 3.0, pytest.approx(8 / (20 / 3) ** 0.5), True),
    ]
    assert result[6][4:6] == (3, 7.0)


def test_outcome_delays(run):
    cases = [10 * (day * day % 11) + 10 * day for day in range(25)]
    deaths = [0] * 4 + [new_cases // 10 for new_cases in cases]
    log = make_history_messages(
        [
            make_history_entry(day, confirmedIncr=cases[day], deadIncr=deaths[day])
            for day in range(25)
        ]
    )
    assert run("outcome_delay_fit", report_log=log) == [
        (1, "cured", None, None, None, None),
        (1, "dead", 4, 21, pytest.approx(1), pytest.approx(0.1)),
    ]


def test_rates_per_capita(run):
    log = make_history_messages(
        *(
            [make_history_entry(0, currentConfirmedCount=n, deadCount=1)]
            for n in (30, 10, 500)
        )
    )
    populations = [(1, "P", 100_000), (2, None, 300_000), (3, "P", 0), (4, "P", 5)]
    assert run(
        "province_rates_per_capita", report_log=log, province_population=populations
    ) == [
        (1, make_date(0), 100_000, 30.0, 0.0, 1.0, 3.0),
        (
            2,
            make_date(0),
            300_000,
            pytest.approx(10 / 3),
            0.0,
            *[pytest.approx(1 / 3)] * 2,
        ),
        (3, make_date(0), None, None, None, None, None),
    ]
