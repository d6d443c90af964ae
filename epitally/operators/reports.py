"""Dashboard aggregations over decoded reports.

Reports are aggregated as sent: a second snapshot of a location adds to the sums, and dates remain
unparsed strings. `latest_daily_totals` and the `series` module count each location once.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    isnotnull,
    lit,
    max_by,
    row_number,
    struct,
    when,
)

from epitally.functions.dates import parse_iso_date, utc_midnight
from epitally.functions.measures import safe_divide, sum_columns
from epitally.operators.decode import is_imported, is_province, province_id
from epitally.operators.ordered import (
    latest_per_key,
    running_sum,
    sort_into_chunks,
    with_running_aggregates,
)
from epitally.schemas import COUNT_COLUMNS, SEND_ORDER, TREND_MEASURES

PROVINCE_KEYS = ("datetime", "locationId")
PROVINCE_VALUE_COLUMNS = ("provinceShortName", *COUNT_COLUMNS)
IMPORTED_KEYS = ("datetime", "provinceShortName", "pid")


def daily_totals(provinces: DataFrame) -> DataFrame:
    """Compute national totals of the five count columns per report date."""
    return provinces.groupBy("datetime").agg(*sum_columns(COUNT_COLUMNS))


def province_snapshots(provinces: DataFrame) -> DataFrame:
    """Select each province report's counts, with the partition and offset of its source message."""
    return provinces.select(
        "partition", "offset", *PROVINCE_KEYS, *PROVINCE_VALUE_COLUMNS
    )


def latest_snapshots(provinces: DataFrame) -> DataFrame:
    """Return the latest snapshot per report date and province, excluding undated reports."""
    return latest_per_key(
        provinces.filter(isnotnull("datetime")), PROVINCE_KEYS, PROVINCE_VALUE_COLUMNS
    )


def history_trend(entries: DataFrame) -> DataFrame:
    """Compute national totals per history date."""
    return entries.groupBy("dateId").agg(*sum_columns(TREND_MEASURES))


def imported_totals(imported: DataFrame) -> DataFrame:
    """Sum imported cases per report date and province."""
    return imported.groupBy(*IMPORTED_KEYS).agg(*sum_columns(["confirmedCount"]))


def rank_imported(totals: DataFrame) -> DataFrame:
    """Rank and sort all `imported_totals` by descending confirmed count, breaking ties by key."""
    sorted_totals = sort_into_chunks(totals, [desc("confirmedCount"), *IMPORTED_KEYS])
    ranked = with_running_aggregates(sorted_totals, [], rank_no=running_sum(lit(1)))
    return ranked.select("rank_no", *totals.columns).orderBy("rank_no")


def top_provinces_by_imported_cases(imported: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` provinces by imported cases per report date, using their latest reports.

    `share` is relative to all provinces on that date, including those outside the top N.
    """
    dated = imported.filter(isnotnull("datetime"))
    latest = latest_per_key(
        dated, ["datetime", "pid"], ["provinceShortName", "confirmedCount"]
    )
    totals = latest.groupBy("datetime").agg(F.sum("confirmedCount").alias("total"))
    # Spark applies the rank limit within each task before shuffling by date.
    rank_window = Window.partitionBy("datetime").orderBy(desc("confirmedCount"), "pid")
    ranked = latest.withColumn("rank_no", row_number().over(rank_window))
    return (
        ranked.filter(col("rank_no") <= top_n)
        .join(totals, "datetime")
        .withColumn("share", safe_divide(col("confirmedCount"), col("total")))
        .select(
            "datetime", "rank_no", "pid", "provinceShortName", "confirmedCount", "share"
        )
    )


def imported_share(reports: DataFrame) -> DataFrame:
    """Split each province's cases per report date into local and imported.

    A single aggregation replaces a join, so on a stream the two report types can arrive in any
    order and with any delay, and the state holds one row per date and province.
    """

    def get_latest_count(condition):
        latest = max_by("confirmedCount", when(condition, struct(*SEND_ORDER)))
        return latest.cast("long")

    confirmed = col("confirmedCount")
    imported = col("imported_count")
    return (
        reports.filter(isnotnull("datetime") & (is_province() | is_imported()))
        .groupBy("datetime", province_id().alias("locationId"))
        .agg(
            get_latest_count(is_province()).alias("confirmedCount"),
            get_latest_count(~is_province()).alias("imported_count"),
        )
        .filter(confirmed.isNotNull() & imported.isNotNull())
        .withColumn("local_count", confirmed - imported)
        .withColumn("imported_share", safe_divide(imported, confirmed))
    )


def latest_snapshots_with_report_count(provinces: DataFrame) -> DataFrame:
    """Return the latest counts and the number of `reports` per report date and province."""
    latest = max_by(struct(*COUNT_COLUMNS), struct(*SEND_ORDER))
    return (
        provinces.filter(isnotnull("datetime"))
        .groupBy(*PROVINCE_KEYS)
        .agg(count("*").alias("reports"), latest.alias("latest"))
        .select(*PROVINCE_KEYS, "reports", "latest.*")
    )


def latest_daily_totals(snapshots: DataFrame) -> DataFrame:
    """Sum `latest_snapshots_with_report_count` nationally, counting each province once per date."""
    return snapshots.groupBy("datetime").agg(
        count("*").alias("provinces"), *sum_columns(["reports", *COUNT_COLUMNS])
    )


def province_snapshots_as_of(
    provinces: DataFrame, as_of_dates: Sequence[date]
) -> DataFrame:
    """Return point-in-time province snapshots as of 00:00 UTC on each of `as_of_dates`.

    Each province uses its latest report date, so a late report for an older date has no effect.
    """
    available_reports = (
        provinces.withColumn("report_date", parse_iso_date(col("datetime")))
        .filter(isnotnull("report_date"))
        .withColumn("as_of", explode(array(*map(lit, as_of_dates))))
        .filter(col("timestamp") < utc_midnight(col("as_of")))
    )
    return latest_per_key(
        available_reports,
        ["as_of", "locationId"],
        ["report_date", *PROVINCE_VALUE_COLUMNS],
        order=["report_date", *SEND_ORDER],
    )
