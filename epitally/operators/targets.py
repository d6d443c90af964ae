"""The serving tables of the report feed.

`target_records` decodes each message once into the typed records that the given tables need, and
`target_results` computes all those tables from the records, labelling each row with its table.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import (
    array,
    col,
    exists,
    explode,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from epitally.functions.measures import sum_columns
from epitally.operators import decode
from epitally.operators.merge import has_null, is_too_long
from epitally.operators.quarantine import REJECTED_COL
from epitally.operators.records import (
    CITY,
    HISTORY,
    PROVINCE,
    message_records,
    report_level,
    with_entry_records,
)
from epitally.operators.reports import (
    IMPORTED_KEYS,
    PROVINCE_KEYS,
    PROVINCE_VALUE_COLUMNS,
)
from epitally.schemas import (
    COUNT_COLUMNS,
    IMPORTED_LABEL,
    LOCATION_ID_COLUMNS,
    SEND_ORDER,
    TREND_MEASURES,
    Layout,
)


@dataclass(frozen=True)
class Target:
    """A serving table built from the records of one `level`, optionally filtered by `city_name`.

    For each value of `keys` it holds one of: the sums of the `summed` columns, the `latest` columns
    of the most recent record, or the `copied` columns of records uniquely identified by their keys.
    """

    name: str
    level: str
    keys: tuple[str, ...]
    summed: tuple[str, ...] = ()
    latest: tuple[str, ...] = ()
    copied: tuple[str, ...] = ()
    city_name: str | None = None

    @property
    def values(self) -> tuple[str, ...]:
        return self.summed or self.latest or self.copied

    @property
    def text_keys(self) -> list[str]:
        return [key for key in self.keys if self._sql_type(key) == "STRING"]

    @property
    def layout(self) -> Layout:
        columns = (
            f"{name} {self._sql_type(name)}" for name in (*self.keys, *self.values)
        )
        return Layout(", ".join(columns), self.keys)

    def takes(self, level: Column) -> Column:
        """Return a predicate for whether a record of the given `level` feeds this target."""
        if self.city_name is None:
            return level == self.level
        return (level == self.level) & (col("cityName") == self.city_name)

    def rows(self, results: DataFrame, key_length: int | None = None) -> DataFrame:
        """Select this target's rows from `target_results`, excluding null or oversized keys."""
        struct_col = "summed" if self.summed else "latest" if self.latest else "copied"
        target_rows = results.filter(
            (col("target") == self.name) & ~has_null(self.keys)
        )
        for key in self.text_keys:
            target_rows = target_rows.filter(~is_too_long(col(key), key_length))
        target_rows = target_rows.select(
            *self.keys, *(f"{struct_col}.{name}" for name in self.values)
        )
        return target_rows.distinct() if self.copied else target_rows

    def _sql_type(self, column: str) -> str:
        if column in (*self.summed, *LOCATION_ID_COLUMNS, "partition", "offset"):
            return "BIGINT"
        return "INT" if column in decode.ENTRY_MEASURES else "STRING"


TOTALS = Target("totals", PROVINCE, ("datetime",), summed=COUNT_COLUMNS)
PROVINCES = Target("provinces", PROVINCE, PROVINCE_KEYS, latest=PROVINCE_VALUE_COLUMNS)
TREND = Target("trend", HISTORY, ("dateId",), summed=TREND_MEASURES)
IMPORTED = Target(
    "imported",
    CITY,
    IMPORTED_KEYS,
    summed=("confirmedCount",),
    city_name=IMPORTED_LABEL,
)
CITIES = Target(
    "cities",
    CITY,
    ("datetime", "pid", "cityName"),
    latest=("provinceShortName", "locationId", *COUNT_COLUMNS),
)
SNAPSHOTS = Target(
    "snapshots",
    PROVINCE,
    ("partition", "offset"),
    copied=(*PROVINCE_KEYS, *PROVINCE_VALUE_COLUMNS),
)

DASHBOARD = (TOTALS, PROVINCES, TREND, IMPORTED)
BY_NAME = {target.name: target for target in (*DASHBOARD, CITIES, SNAPSHOTS)}


def target_records(
    log: DataFrame,
    targets: Sequence[Target],
    strict: bool = False,
    keep_rejects: bool = True,
    key_length: int | None = None,
) -> DataFrame:
    """Return the records for `targets`, pruned to the columns they use, plus `report_rejects`."""
    records = message_records(_validate_reports(log, targets, strict, key_length))
    if any(target.level == HISTORY for target in targets):
        records = with_entry_records(records)
    predicate = (col("level") == REJECTED_COL) & lit(keep_rejects)
    for target in targets:
        predicate |= target.takes(col("level"))
    columns = _ordered_union(
        (*t.keys, *t.values, *(SEND_ORDER if t.latest else ())) for t in targets
    )
    return records.filter(predicate).select(
        *_ordered_union([("level", "cityName", REJECTED_COL), columns])
    )


def target_results(records: DataFrame, targets: Sequence[Target]) -> DataFrame:
    """Compute the rows of `targets` from `target_records`, labelled by `target`; see `Target.rows`.

    Sums share one hash aggregate and latest records share another aggregate. Copied records and
    rejects (labelled `REJECTED_COL`) bypass both, so they add no state to a streaming query.
    """

    def group_by_target(selected_targets: Sequence[Target]) -> GroupedData:
        keys = []
        for key in _ordered_union(target.keys for target in selected_targets):
            target_names = [
                target.name for target in selected_targets if key in target.keys
            ]
            keys.append(when(col("target").isin(target_names), col(key)).alias(key))
        return _label_by_target(records, selected_targets).groupBy("target", *keys)

    rejects = records.filter(col("level") == REJECTED_COL)
    results = [rejects.select(col("level").alias("target"), REJECTED_COL)]
    if sum_targets := [target for target in targets if target.summed]:
        totals = group_by_target(sum_targets).agg(
            struct(*sum_columns(_value_columns(sum_targets))).alias("summed")
        )
        results.append(totals)
    if latest_targets := [target for target in targets if target.latest]:
        latest_values = max_by(
            struct(*_value_columns(latest_targets)), struct(*SEND_ORDER)
        )
        results.append(
            group_by_target(latest_targets).agg(latest_values.alias("latest"))
        )
    if copy_targets := [target for target in targets if target.copied]:
        keys = _ordered_union(target.keys for target in copy_targets)
        values = struct(*_value_columns(copy_targets))
        results.append(
            _label_by_target(records, copy_targets).select(
                "target", *keys, values.alias("copied")
            )
        )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), results)


def report_rejects(log: DataFrame, targets: Sequence[Target] = DASHBOARD) -> DataFrame:
    """Return the messages that `targets` cannot fully use, each with its rejection reason.

    This covers invalid messages, null keys and, if a target reads histories, invalid histories.
    """
    return decode.rejects(_validate_reports(log, targets))


def _label_by_target(records: DataFrame, targets: Sequence[Target]) -> DataFrame:
    labels = [when(target.takes(col("level")), target.name) for target in targets]
    return records.withColumn("target", explode(array(*labels))).filter(
        isnotnull("target")
    )


def _validate_reports(
    log: DataFrame,
    targets: Sequence[Target],
    strict: bool = False,
    key_length: int | None = None,
) -> DataFrame:
    validated = decode.validate_reports(log)
    if strict or any(target.level == HISTORY for target in targets):
        validated = decode.validate_histories(validated)
    if strict:
        validated = decode.fail_on_invalid(validated)

    def any_key_matches(predicate: Callable[[Column], Column]) -> Column:
        has_match = lit(False)
        for target in targets:
            for key in target.text_keys:
                if target.level == HISTORY:
                    has_match |= exists(
                        f"history.{key}", lambda value: predicate(value)
                    )
                else:
                    has_match |= target.takes(report_level()) & predicate(col(key))
        return has_match

    validated = decode.with_reject_reason(
        validated, any_key_matches(isnull), "null_key"
    )
    if key_length is None:
        return validated
    has_long_key = any_key_matches(partial(is_too_long, key_length=key_length))
    return decode.with_reject_reason(validated, has_long_key, "long_key")


def _value_columns(targets: Iterable[Target]) -> list[str]:
    return _ordered_union(target.values for target in targets)


def _ordered_union(groups: Iterable[Sequence[str]]) -> list[str]:
    return list(dict.fromkeys(name for group in groups for name in group))
