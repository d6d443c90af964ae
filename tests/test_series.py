from epitally.operators import decode, series
from epitally.sinks import loads
from tests.support import (
    make_date,
    create_log_df,
    make_messages,
    make_province_report,
    rows,
    create_series_df,
)


def decode_history_entries(spark, messages):
    return decode.explode_history(
        decode.decode_province_reports(create_log_df(spark, messages))
    )


def create_new_cases_df(spark, cases_by_day):
    return create_series_df(
        spark,
        [(1, day, {"confirmedIncr": cases}) for day, cases in cases_by_day.items()],
    )


def test_daily_series_keeps_only_valid_eight_digit_dates(spark):
    date_ids = [
        20240229,
        "20240101",
        20230229,
        2024011,
        "2024-01-03",
        " 20240104",
        "00000101",
        None,
    ]
    messages = make_messages(
        [
            make_province_report(
                "d", 1, history=[{"dateId": date_id} for date_id in date_ids]
            )
        ]
    )
    assert rows(
        series.daily_series(decode_history_entries(spark, messages)), "stat_date"
    ) == [(make_date(0),), (make_date(59),)]


def test_reverting_to_earlier_count_is_a_revision(spark):
    messages = make_messages(
        make_province_report(
            "d", 1, history=[{"dateId": 1, "confirmedCount": n} for n in counts]
        )
        for counts in ([5], [9, 5], [6], [5])
    )
    revisions_df = series.revisions(decode_history_entries(spark, messages + messages))
    assert rows(revisions_df, "offset", "old_count", "new_count") == [
        (2, 5, 6),
        (3, 6, 5),
    ]


def test_fills_multi_year_gap(spark):
    filled_rows = rows(
        series.fill_gaps(create_new_cases_df(spark, {-5000: 1, 0: 1})),
        "stat_date",
        "is_filled",
    )
    assert filled_rows == [(make_date(n), n not in (-5000, 0)) for n in range(-5000, 1)]


def test_growth_requires_complete_fourteen_day_window(spark):
    rolling_df = series.rolling_incidence(
        create_new_cases_df(spark, {n: 1 + n // 7 for n in [*range(14), 15]})
    )
    assert rows(rolling_df)[-3:] == [
        (1, make_date(12), 13, 7, 6, None),
        (1, make_date(13), 14, 7, 7, 2.0),
        (1, make_date(15), 13, 6, 9, None),
    ]


def test_missing_day_ends_zero_case_streak(spark):
    streaks_df = series.zero_case_streaks(
        create_new_cases_df(spark, {0: 0, 1: -2, 3: 0, 4: 1, 5: 0})
    )
    assert rows(streaks_df) == [
        (1, make_date(0), make_date(1), 2, False),
        (1, make_date(3), make_date(3), 1, False),
        (1, make_date(5), make_date(5), 1, True),
    ]
