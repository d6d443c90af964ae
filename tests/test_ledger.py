import pytest

from epitally.operators import decode, inventory, ledger, supply_audit
from epitally.schemas import LEDGER_TOTALS
from tests.support import (
    ALLOCATED,
    BOUGHT,
    DONATED,
    INT_MAX,
    INT_MIN,
    NEEDED,
    USED,
    make_timestamp,
    make_date,
    create_log_df,
    make_message,
    make_movement,
    rows,
)


@pytest.fixture
def moves(spark):
    """Return a factory that builds movements from (name, category, count[, timestamp]) tuples."""

    def create_movements_df(*entries):
        log_rows = [
            make_message(
                make_movement(name, category, count), offset, 0, *optional_timestamp
            )
            for offset, (name, category, count, *optional_timestamp) in enumerate(
                entries
            )
        ]
        return decode.decode_named_movements(create_log_df(spark, log_rows))

    return create_movements_df


def test_each_category_maps_to_ledger_column_and_sign(moves):
    ledger_df = ledger.with_ledger_columns(
        moves(*(("a", c, 3) for c in (BOUGHT, ALLOCATED, DONATED, USED, NEEDED)))
    )
    assert rows(ledger_df, "offset", *LEDGER_TOTALS) == [
        (0, 3, 0, 0, 0, 0, 3),
        (1, 0, 3, 0, 0, 0, 3),
        (2, 0, 0, 3, 0, 0, 3),
        (3, 0, 0, 0, -3, 0, -3),
        (4, 0, 0, 0, 0, -3, -3),
    ]


def test_totals_handle_negative_corrections_and_avoid_int32_overflow(moves):
    movements_df = moves(
        ("a", BOUGHT, INT_MAX), ("a", BOUGHT, INT_MAX), ("b", USED, INT_MIN)
    )
    assert rows(ledger.totals(movements_df)) == [
        ("a", 4294967294, 0, 0, 0, 0, 4294967294),
        ("b", 0, 0, 0, 2147483648, 0, 2147483648),
    ]


def test_apply_movements_upserts_items_and_preserves_inactive_items(moves):
    first_batch_df = moves(
        ("masks", NEEDED, 937), ("masks", BOUGHT, 494), ("gloves", DONATED, 386)
    )
    second_batch_df = moves(
        ("masks", ALLOCATED, 895),
        ("masks", NEEDED, 828),
        ("goggles", USED, 19),
        ("goggles", DONATED, 928),
    )
    assert rows(
        ledger.apply_movements(ledger.totals(first_batch_df), second_batch_df)
    ) == [
        ("gloves", 0, 0, 386, 0, 0, 386, 0),
        ("goggles", 0, 0, 928, -19, 0, 909, 2),
        ("masks", 494, 895, 0, 0, -1765, -376, 2),
    ]


def test_change_log_groups_by_interval_and_accumulates_across_weeks(moves):
    change_log_df = ledger.build_change_log(
        moves(
            ("a", USED, 100, make_timestamp(days=30)),
            ("a", BOUGHT, 1, make_timestamp()),
            ("a", BOUGHT, 2, make_timestamp(seconds=4.999999)),
            ("a", BOUGHT, 4, make_timestamp(seconds=5)),
        )
    )
    assert rows(change_log_df, "interval_start", "movements", "stock") == [
        (make_timestamp(), 2, 3),
        (make_timestamp(seconds=5), 1, 7),
        (make_timestamp(days=30), 1, -93),
    ]


def test_daily_balances_fill_inactive_days_through_end_of_log(moves):
    movements_df = moves(
        ("a", BOUGHT, 5, make_timestamp(hours=23.9)),
        ("a", USED, 7, make_timestamp(days=2)),
        ("b", DONATED, 1, make_timestamp(days=3)),
    )
    assert rows(inventory.compute_daily_balances(movements_df)) == [
        ("a", make_date(0), 0, 5, 0, 5),
        ("a", make_date(1), 5, 0, 0, 5),
        ("a", make_date(2), 5, 0, 7, -2),
        ("a", make_date(3), -2, 0, 0, -2),
        ("b", make_date(3), 0, 1, 0, 1),
    ]


def test_days_of_cover_uses_14_day_consumption_window(moves):
    movements_df = moves(
        ("a", BOUGHT, 100, make_timestamp()),
        ("a", USED, 30, make_timestamp(hours=23)),
        ("a", USED, 14, make_timestamp(days=1)),
        ("b", USED, 1, make_timestamp(days=14)),
        ("c", NEEDED, 1, make_timestamp(days=14)),
    )
    assert rows(inventory.compute_days_of_cover(movements_df)) == [
        ("a", 56, 14, 56.0),
        ("b", -1, 1, 0.0),
        ("c", -1, 0, None),
    ]


def test_outlier_detection_uses_per_item_baseline(moves):
    counts_by_item = {
        "small": [0, 2, -3, 4, 2, 3, 300],
        "large": [300] * 6,
        "rare": [1, 1, INT_MIN],
    }
    movements_df = moves(
        *(
            (name, USED, count)
            for name in counts_by_item
            for count in counts_by_item[name]
        )
    )
    assert rows(
        supply_audit.find_outlier_movements(movements_df), "name", "count", "typical"
    ) == [
        ("rare", INT_MIN, pytest.approx(1)),
        ("small", 300, pytest.approx(144**0.2)),
    ]


def test_outlier_baseline_for_single_movement_falls_back_to_unit_then_category(moves):
    movements_df = moves(
        *[("gauze/box", BOUGHT, 10), ("fuel/litre", BOUGHT, 9000), ("gown", USED, 2)]
        * 2,
        ("masks/box", BOUGHT, 1000),
        ("spirit/litre", BOUGHT, 8000),
        ("tent/piece", USED, 200),
    )
    assert rows(
        supply_audit.find_outlier_movements(movements_df), "name", "typical"
    ) == [
        ("masks/box", pytest.approx(10)),
        ("tent/piece", pytest.approx(2)),
    ]


def test_name_variants_normalize_only_width_ascii_case_and_outer_spaces(moves):
    names = ["N95/个", "N95/个", "　Ｎ９５／个", "n95/个 ", "\tn95/个", "É/个", "é/个"]
    variants_df = inventory.group_name_variants(
        moves(*((name, BOUGHT, 1) for name in names))
    )
    assert set(rows(variants_df, "canonical_name", "merged_stock")) == {
        ("N95/个", 4),
        ("\tn95/个", 1),
        ("É/个", 1),
        ("é/个", 1),
    }
