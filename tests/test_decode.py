import json

import pytest
from pyspark.errors import SparkRuntimeException

from epitally.operators import decode, ledger
from epitally.operators.targets import CITIES, TOTALS, report_rejects
from epitally.schemas import IMPORTED_LABEL, Category
from tests.support import (
    BOUGHT,
    INT_MAX,
    INT_MIN,
    USED,
    make_city_report,
    create_log_df,
    make_message,
    make_messages,
    make_movement,
    make_province_report,
    rows,
)

# The malformed payloads in this module are synthetic test data.
NON_OBJECT_PAYLOADS = [
    "{bad",
    " ",
    "null",
    "17",
    "[]",
    '[{"a":1}]',
    '{"a":1',
    b'{"a":"\xe4\xb8"}',
]
INVALID_NUMBERS = ["x", "", "+7", " 7", "7 ", "7\n", "-", "1,000", "７", "2.0"]
INVALID_NUMBERS += [1.9, 2.0, True, [7], INT_MAX + 1]
VALID_NUMBERS = {
    7: 7,
    "7": 7,
    "-7": -7,
    "007": 7,
    INT_MAX: INT_MAX,
    str(INT_MIN): INT_MIN,
}


def collect_by_offset(df, column):
    return [value for _, value in rows(df, "offset", column)]


def create_log_from_payloads(spark, payloads):
    return create_log_df(spark, make_messages(payloads))


def test_report_numbers_may_be_quoted_null_or_absent(spark):
    payloads = [{"deadCount": value} for value in VALID_NUMBERS] + [
        {"deadCount": None},
        {},
    ]
    decoded_df = decode.decode_reports(create_log_from_payloads(spark, payloads))
    assert collect_by_offset(decoded_df, "deadCount") == [*VALID_NUMBERS.values(), 0, 0]


def test_validate_reports_assigns_reject_reasons(spark):
    payloads = [
        None,
        b"",
        *NON_OBJECT_PAYLOADS,
        *({"pid": value} for value in INVALID_NUMBERS),
    ]
    reasons = collect_by_offset(
        decode.validate_reports(create_log_from_payloads(spark, payloads)), "reason"
    )
    assert reasons == (
        ["empty"] * 2
        + ["malformed"] * len(NON_OBJECT_PAYLOADS)
        + ["bad_number"] * len(INVALID_NUMBERS)
    )


def test_strings_are_unescaped_and_other_values_become_compact_json(spark):
    json_values = ['" \\u7532\\n"', "12", "true", '{"b": [1, "x"], "a": null}', "null"]
    decoded_df = decode.decode_reports(
        create_log_from_payloads(
            spark, [f'{{ "cityName" : {value} }}' for value in json_values]
        )
    )
    assert collect_by_offset(decoded_df, "cityName") == [
        " 甲\n",
        "12",
        "true",
        '{"b":[1,"x"],"a":null}',
        None,
    ]


def test_ignores_unknown_nested_and_case_mismatched_fields(spark):
    payload = {
        "DeadCount": "x",
        "meta": {"deadCount": 3, "statisticsData": "[]"},
        "_unparsed": "x",
    }
    assert rows(
        decode.decode_city_reports(create_log_from_payloads(spark, [payload])),
        "deadCount",
    ) == [(0,)]


def test_non_null_history_identifies_province_even_with_escaped_key(spark):
    payloads = [{"statisticsData": history} for history in ("[]", "", "{bad", [], None)]
    log_df = create_log_from_payloads(
        spark, [*payloads, {}, '{"\\u0073tatisticsData": "[]"}']
    )
    assert rows(decode.decode_province_reports(log_df), "offset") == [
        (0,),
        (1,),
        (2,),
        (3,),
        (6,),
    ]
    assert rows(decode.decode_city_reports(log_df), "offset") == [(4,), (5,)]


def test_history_entries_inherit_province_from_report(spark):
    history = [
        {
            "dateId": 20240101,
            "confirmedIncr": 2,
            "locationId": 999,
            "provinceShortName": "wrong",
        },
        {"dateId": "20240101", "confirmedIncr": "3"},
        {},
    ]
    log_df = create_log_from_payloads(
        spark, [make_province_report("d", None, name=None, history=history)]
    )
    entries_df = decode.explode_history(decode.decode_province_reports(log_df))
    columns = ["entry_no", "dateId", "provinceShortName", "locationId", "confirmedIncr"]
    assert rows(entries_df, *columns) == [
        (0, "20240101", None, 0, 2),
        (1, "20240101", None, 0, 3),
        (2, None, None, 0, 0),
    ]


def test_invalid_history_is_rejected_entirely_but_report_is_kept(spark):
    invalid_histories = [
        "",
        "{}",
        '{"data":[{}]}',
        "[{},null]",
        "[{},1]",
        "[{},[]]",
        "[{},{}",
        "null",
    ]
    invalid_histories += [
        'null,"items":[{"dateId":9}]',
        '[{"dateId":1}],"x":1',
        '[{"dateId":1}]}',
    ]
    invalid_histories += [
        "[{}],[{}]",
        "[{}],[{}]]}",
        '[{}]],"x":[1',
        '[]],"items":[[{}],[{}]',
        "[{}] x",
    ]
    invalid_histories += [
        json.dumps([{}, {"locationId": value}]) for value in INVALID_NUMBERS
    ]
    log_df = create_log_from_payloads(
        spark,
        [make_province_report("d", 1, history=text) for text in invalid_histories],
    )
    assert decode.decode_province_reports(log_df).count() == len(invalid_histories)
    assert decode.explode_history(decode.decode_province_reports(log_df)).isEmpty()
    assert collect_by_offset(report_rejects(log_df), "reason") == ["bad_history"] * len(
        invalid_histories
    )


def test_report_rejects_depend_on_targets(spark):
    log_df = create_log_from_payloads(
        spark,
        [
            make_province_report(None, 1),
            make_province_report("d", 1, history=[{"confirmedCount": 1}]),
            make_city_report("d", 1, IMPORTED_LABEL, province_name=None),
            make_city_report("d", 1, None),
            make_province_report("d", 1, history=""),
        ],
    )
    assert rows(report_rejects(log_df), "offset") == [(0,), (1,), (2,), (4,)]
    assert rows(report_rejects(log_df, [TOTALS]), "offset", "reason") == [
        (0, "null_key")
    ]
    assert rows(report_rejects(log_df, [CITIES]), "offset", "reason") == [
        (3, "null_key")
    ]


def test_rejected_movement_gets_first_matching_reason(spark):
    payloads_by_reason = {
        "empty": [None, b""],
        "malformed": NON_OBJECT_PAYLOADS,
        "bad_count": [
            {},
            *(
                make_movement(None, "other", count)
                for count in [None, *INVALID_NUMBERS]
            ),
        ],
        "bad_category": [
            make_movement(None, category, 1)
            for category in (None, "", f"{USED} ", "other")
        ],
        "null_key": [make_movement(None, USED, 1)],
    }
    invalid_payloads = [
        payload for payloads in payloads_by_reason.values() for payload in payloads
    ]
    log_df = create_log_from_payloads(
        spark, [*invalid_payloads, make_movement("", USED, "0")]
    )
    expected_reasons = [
        reason for reason, payloads in payloads_by_reason.items() for _ in payloads
    ]
    assert (
        collect_by_offset(decode.get_rejected_movements(log_df), "reason")
        == expected_reasons
    )
    assert collect_by_offset(decode.get_rejected_movements(log_df), "value") == [
        row[1] for row in make_messages(invalid_payloads)
    ]
    assert rows(decode.decode_named_movements(log_df), "name", "category", "count") == [
        ("", USED, 0)
    ]


@pytest.mark.parametrize(
    ("decoder", "payload", "reason"),
    [
        (decode.decode_reports, "{bad", "malformed"),
        (
            decode.decode_reports,
            make_province_report("d", 1, history="[null]"),
            "bad_history",
        ),
        (decode.decode_movements, make_movement("a", "other", 1), "bad_category"),
    ],
)
def test_strict_decoding_error_includes_reason_partition_and_offset(
    spark, decoder, payload, reason
):
    log_df = create_log_df(
        spark, [make_message(payload, offset=3_000_000_000, partition=4)]
    )
    with pytest.raises(
        SparkRuntimeException, match=f"{reason} .* partition 4, offset 3000000000"
    ):
        decoder(log_df, strict=True).count()


def test_downstream_filter_does_not_suppress_strict_decoding_error(spark):
    reports_df = decode.decode_reports(
        create_log_from_payloads(spark, ["{bad", make_province_report("d", 1)]),
        strict=True,
    )
    with pytest.raises(SparkRuntimeException, match="offset 0"):
        reports_df.filter(decode.is_province()).select("datetime").collect()


def test_labels_and_categories_are_configurable(spark):
    report_log_df = create_log_from_payloads(
        spark,
        [make_city_report("d", 1, "abroad"), make_city_report("d", 1, IMPORTED_LABEL)],
    )
    assert rows(
        decode.decode_imported_reports(report_log_df, label="abroad"), "offset"
    ) == [(0,)]

    categories = [Category("in", "received", 1), Category("out", "issued", -1)]
    supply_log_df = create_log_from_payloads(
        spark,
        [
            make_movement("a", "in", 5),
            make_movement("a", "out", 2),
            make_movement("a", BOUGHT, 9),
        ],
    )
    totals_df = ledger.totals(
        decode.decode_movements(supply_log_df, categories=categories), categories
    )
    assert totals_df.first().asDict() == {
        "name": "a",
        "received": 5,
        "issued": -2,
        "stock": 3,
    }
