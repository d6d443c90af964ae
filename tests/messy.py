"""Generate a small random capture with far more data quality issues than real traffic.

All data, including the corrupted messages, is synthetic. Keys are skewed (a third of the rows
share one key), timestamps have ties, and messages arrive out of order.
"""

import json
import random
from datetime import timedelta
from pathlib import Path

from epitally.operators.decode import ENTRY_MEASURES
from epitally.schemas import COUNT_COLUMNS, IMPORTED_LABEL
from tests.support import (
    ALLOCATED,
    BOUGHT,
    DONATED,
    INT_MAX,
    INT_MIN,
    NEEDED,
    USED,
    make_timestamp,
    make_message,
    write_capture,
)

_ABSENT = object()
_GARBAGE = [
    None,
    b"",
    b" ",
    b"null",
    b"17",
    b"[]",
    b'[{"count":1}]',
    b"ping",
    b'{"name":"\xff"}',
]
_BAD_NUMBERS = [
    "n/a",
    "",
    "+5",
    " 5",
    "5 ",
    "1,000",
    "５",
    1.5,
    2.0,
    True,
    INT_MAX + 1,
    [1],
]
_ITEMS = [
    "mask/box",
    "Mask/box",
    " mask/box ",
    "ｍａｓｋ／box　",
    "a/5ml/瓶",
    "手套",
    "",
    "𠀀/个",
    "￥/个",
]
_CITIES = [
    "甲",
    "乙",
    "丙",
    "丁",
    "甲 ",
    IMPORTED_LABEL,
    IMPORTED_LABEL,
    f" {IMPORTED_LABEL}",
]
_FIRST_OFFSETS = {0: 1, 1: 65_500, 2: 3_000_000_000, 3: 120}


def report_log() -> list[tuple]:
    rng = random.Random(1)
    log = _generate_log(rng, "reports", 1200, _generate_report)
    return log + rng.sample(log, 40)


def supply_log() -> list[tuple]:
    return _generate_log(random.Random(2), "supplies", 900, _generate_movement)


def write(folder: Path) -> str:
    end_offsets = {row[3]: row[4] + 1 for row in supply_log()}
    offsets_by_group = {
        "ledger": {0: 150, 1: 3, 2: end_offsets[2] + 9, 7: 5},
        "Ledger": {3: 130},
        "audit": end_offsets,
    }
    stored_offsets = [
        (topic, partition, group, offset)
        for topic in ("supplies", "reports")
        for group, offsets in offsets_by_group.items()
        for partition, offset in offsets.items()
    ]
    return write_capture(
        folder,
        report_log=report_log(),
        supply_log=supply_log(),
        stored_offsets=stored_offsets,
        stored_ledger=[
            ("mask/box", 2**40, 1, 2, -3, -4, 77),
            ("idle/box", 5, 0, 0, 0, 0, 5),
        ],
        stored_provinces=[
            (date, location_id, name, 1, 2, 3, 4, 5)
            for date in ("2023-12-01", "2024-01-02", "2024-01-03")
            for location_id, name in ((100, "P100"), (200, None), (900, "gone"))
        ],
        province_population=[
            (100, "P100", 7000),
            (200, None, 3),
            (300, "P", 0),
            (400, "P", None),
        ],
    )


def _generate_log(rng, topic, num_messages, generate_payload) -> list[tuple]:
    next_offsets, messages = dict(_FIRST_OFFSETS), []
    for _ in range(num_messages):
        moment = make_timestamp(
            hours=6 * rng.randrange(240), seconds=rng.choice([0, 0, 0, 4, 5, 60, 3600])
        )
        new_message = (_encode_payload(rng, generate_payload(rng, moment)), moment)
        messages.append(
            rng.choice(messages) if messages and rng.random() < 0.05 else new_message
        )
    log = []
    for value, moment in messages:
        partition = rng.choice([0, 0, 1, 2, 3])
        log.append(
            make_message(value, next_offsets[partition], partition, moment, topic)
        )
        next_offsets[partition] += _sample_with_noise(rng, 1, [2, 3, 64, 200])
    return log


def _sample_with_noise(rng, default, noise_values, noise_rate=0.08):
    return rng.choice(noise_values) if rng.random() < noise_rate else default


def _drop_absent_fields(fields: dict) -> dict:
    return {name: value for name, value in fields.items() if value is not _ABSENT}


def _generate_number(rng, value=None, bad=0.003):
    value = rng.randrange(-1, 6) if value is None else value
    valid_value = _sample_with_noise(
        rng, value, [str(value), f"{value:03d}", None, _ABSENT, INT_MAX, INT_MIN]
    )
    return _sample_with_noise(rng, valid_value, _BAD_NUMBERS, bad)


def _encode_payload(rng, fields: dict) -> bytes | None:
    unknown_fields = _sample_with_noise(
        rng, {}, [{"meta": {"count": "x", "statisticsData": "[]"}}, {"Count": "x"}]
    )
    items = list(_drop_absent_fields(fields | unknown_fields).items())
    rng.shuffle(items)
    text = json.dumps(
        dict(items),
        ensure_ascii=rng.random() < 0.3,
        indent=_sample_with_noise(rng, None, [1]),
    )
    for name in ("statisticsData", "cityName"):
        text = _sample_with_noise(
            rng, text, [text.replace(f'"{name}"', f'"\\u{ord(name[0]):04x}{name[1:]}"')]
        )
    value = text.encode()
    return _sample_with_noise(
        rng, value, [*_GARBAGE, value[:-1], value[: len(value) // 2]], 0.04
    )


def _generate_movement(rng, _moment) -> dict:
    name = rng.choice([_ITEMS[0], rng.choice(_ITEMS), f"item {rng.randrange(20)}/箱"])
    category = rng.choice([BOUGHT, ALLOCATED, DONATED, USED, USED, NEEDED])
    return {
        "name": _sample_with_noise(rng, name, [None, _ABSENT, 7, ["a", 1]]),
        "from": _sample_with_noise(
            rng, category, [None, _ABSENT, f"{category} ", "other"], 0.03
        ),
        "count": _generate_number(rng, bad=0.03),
    }


def _generate_report(rng, moment) -> dict:
    province_id = rng.choice([100, 200, 100 * rng.randrange(1, 15)])
    date = rng.choice(
        [moment, moment - timedelta(days=3), make_timestamp(days=1)]
    ).date()
    invalid_dates = [
        None,
        _ABSENT,
        "",
        "2024-02-30",
        "2024-1-2",
        f"{date} ",
        f"{date}\n",
        20240102,
    ]
    report = {
        "provinceShortName": _sample_with_noise(
            rng, f"P{province_id}", [None, _ABSENT, f"p{province_id}", True]
        ),
        "datetime": _sample_with_noise(rng, str(date), invalid_dates),
        **{name: _generate_number(rng) for name in COUNT_COLUMNS},
    }
    if rng.random() < 0.6:
        name = rng.choice(_CITIES)
        location_id = (
            rng.choice([0, -1])
            if IMPORTED_LABEL in name
            else province_id + _CITIES.index(name)
        )
        return report | {
            "cityName": _sample_with_noise(
                rng, name, [None, _ABSENT, *_CITIES[:3]], 0.05
            ),
            "locationId": _generate_number(rng, location_id),
            "pid": _generate_number(rng, province_id),
            "statisticsData": _sample_with_noise(rng, _ABSENT, [None]),
        }
    history_dates = [
        date - timedelta(days=rng.randrange(5)) for _ in range(rng.randrange(5))
    ]
    cities = [{"cityName": name} for name in rng.choices([*_CITIES, None], k=3)]
    return report | {
        "provinceName": f"Province {province_id}",
        "locationId": _generate_number(rng, province_id),
        "cities": _encode_nested_json(rng, cities),
        "statisticsData": _encode_nested_json(
            rng, [_generate_history_entry(rng, day) for day in history_dates]
        ),
    }


def _generate_history_entry(rng, day) -> dict:
    date_id = day.strftime("%Y%m%d")
    edge_case_ids = [
        date_id,
        None,
        _ABSENT,
        0,
        20240230,
        str(day),
        f"{date_id}\n",
        "00000101",
    ]
    return _drop_absent_fields(
        {
            "dateId": _sample_with_noise(rng, int(date_id), edge_case_ids),
            "locationId": _generate_number(rng, 999),
            **{name: _generate_number(rng, bad=0.001) for name in ENTRY_MEASURES},
        }
    )


def _encode_nested_json(rng, items: list):
    text = json.dumps(items)
    malformed_values = [
        "",
        text[:-1],
        json.dumps({"data": items}),
        json.dumps([*items, None]),
        "[1]",
        "null",
    ]
    return _sample_with_noise(rng, text, [items, f" {text} ", *malformed_values], 0.12)
