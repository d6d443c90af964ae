"""Flatten the report feed into one DataFrame so that a single pass can serve multiple outputs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    posexplode_outer,
    when,
)

from epitally.operators import decode, quarantine
from epitally.operators.quarantine import REJECTED_COL
from epitally.schemas import COUNT_COLUMNS

# Values of the `level` column. Rejected records use `REJECTED_COL` as their level.
PROVINCE = "province"
CITY = "city"
HISTORY = "history"


def report_level() -> Column:
    return when(decode.is_province(), PROVINCE).otherwise(CITY)


def message_records(inspected: DataFrame) -> DataFrame:
    """Return one row per valid report and one per rejected message, distinguished by `level`.

    A report with a malformed history or an unusable key still counts as valid, so it gets both.
    """
    is_valid = isnull("reason") | col("reason").isin(
        "bad_history", "null_key", "long_key"
    )
    levels = array(
        when(is_valid, report_level()), when(isnotnull("reason"), REJECTED_COL)
    )
    return (
        quarantine.with_reject_struct(inspected)
        .withColumn("level", explode(levels))
        .filter(isnotnull("level"))
        .withColumn(REJECTED_COL, when(col("level") == REJECTED_COL, col(REJECTED_COL)))
        .drop("key", "value", "reason")
    )


def with_entry_records(records: DataFrame) -> DataFrame:
    """Explode each province's `history` into one extra row per entry, keeping the original rows.

    An entry has its own `entry_no`, `dateId` and measures, and inherits its report's other columns.
    """
    entries = when(col("level") == PROVINCE, concat(array(lit(None)), "history"))
    is_entry = isnotnull("entry")

    def build_measure_expr(name: str) -> Column:
        fallback = name if name in COUNT_COLUMNS else "NULL"
        return expr(f"if(entry IS NOT NULL, coalesce(entry.{name}, 0), {fallback})")

    entry_columns = {
        "level": when(is_entry, HISTORY).otherwise(col("level")),
        "entry_no": when(is_entry, col("row_no") - 1),
        "dateId": col("entry.dateId"),
        **{name: build_measure_expr(name) for name in decode.ENTRY_MEASURES},
    }
    return (
        records.select("*", posexplode_outer(entries).alias("row_no", "entry"))
        .withColumns(entry_columns)
        .drop("history", "row_no", "entry")
    )
