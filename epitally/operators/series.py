"""The provinces' daily series, merged from overlapping and revised histories, and its analyses.

The series has one row per province and day. A province's row count is bounded by the number of
days, regardless of how many reports it sends, so windows partitioned by province are safe.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_sub,
    datediff,
    explode,
    grouping_id,
    inline,
    isnotnull,
    lag,
    lead,
    lit,
    max_by,
    row_number,
    struct,
    unix_date,
    when,
)

from epitally.functions.dates import parse_compact_date, date_range, week_start
from epitally.functions.measures import safe_divide, sum_columns
from epitally.operators.decode import ENTRY_MEASURES
from epitally.operators.ordered import (
    CHUNK_ROWS,
    SORT_POSITION_COL,
    latest_per_key,
    running_max,
    sort_into_chunks,
    with_running_aggregates,
)
from epitally.schemas import (
    COUNT_COLUMNS,
    INCREMENT_COLUMNS,
    SEND_ORDER,
    TREND_MEASURES,
    Layout,
    columns_ddl,
)

# Each row stores its source message's position, so a later load can tell which record is newer.
SERIES_LAYOUT = Layout(
    f"locationId BIGINT, stat_date DATE, provinceShortName STRING, {columns_ddl(ENTRY_MEASURES, 'INT')}, "
    "timestamp TIMESTAMP, partition BIGINT, offset BIGINT",
    ("locationId", "stat_date"),
)


def daily_series(entries: DataFrame) -> DataFrame:
    """Return the latest history entry per province and valid date, with its message metadata.

    If that message has several entries for the date, the last one is kept.
    """
    dated_entries = entries.withColumn("stat_date", parse_compact_date(col("dateId")))
    return latest_per_key(
        dated_entries.filter(isnotnull("stat_date")),
        SERIES_LAYOUT.keys,
        ["provinceShortName", *ENTRY_MEASURES, *SEND_ORDER],
        order=[*SEND_ORDER, "entry_no"],
    )


def revisions(entries: DataFrame, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Return each change to a day's confirmed count between consecutive messages for that day."""
    day_keys = ["locationId", "dateId"]
    dated_entries = entries.filter(isnotnull("dateId")).withColumnRenamed(
        "confirmedCount", "new_count"
    )
    published = latest_per_key(
        dated_entries, [*day_keys, *SEND_ORDER], ["new_count"], order=["entry_no"]
    )
    # A day can be resent any number of times, so the row count per key is unbounded.
    sorted_counts = sort_into_chunks(published, [*day_keys, *SEND_ORDER], chunk_rows)
    previous = running_max(struct(SORT_POSITION_COL, "new_count")).before_row()
    return (
        with_running_aggregates(sorted_counts, day_keys, previous=previous)
        .withColumn("old_count", col("previous.new_count"))
        .filter(col("old_count") != col("new_count"))
        .select(*day_keys, "partition", "offset", "timestamp", "old_count", "new_count")
    )


def increment_mismatches(series: DataFrame) -> DataFrame:
    """Return the reported increments that differ from their count's day-over-day change."""
    checks = [
        struct(
            lit(count_col).alias("measure"),
            col(increment_col).cast("long").alias("supplied"),
            (col(count_col).cast("long") - col(f"before.{count_col}")).alias("derived"),
        )
        for count_col, increment_col in zip(
            COUNT_COLUMNS, INCREMENT_COLUMNS, strict=True
        )
    ]
    return (
        series.withColumn(
            "before",
            lag(struct("stat_date", *COUNT_COLUMNS)).over(province_date_window()),
        )
        .filter(datediff("stat_date", "before.stat_date") == 1)
        .select("locationId", "stat_date", inline(array(*checks)))
        .filter(col("supplied") != col("derived"))
    )


def national_trend(series: DataFrame) -> DataFrame:
    """Return the national totals per day, counting each province once."""
    return series.groupBy("stat_date").agg(
        count("*").alias("provinces"), *sum_columns(TREND_MEASURES)
    )


def fill_gaps(series: DataFrame) -> DataFrame:
    """Forward-fill the missing days between each province's first and last reported dates."""
    fill_end_date = coalesce(
        date_sub(lead("stat_date").over(province_date_window()), 1), "stat_date"
    )
    return (
        series.withColumns({"source_date": col("stat_date"), "until": fill_end_date})
        .withColumn("stat_date", explode(date_range("source_date", "until")))
        .select("locationId", "stat_date", "source_date", *COUNT_COLUMNS)
        .withColumn("is_filled", col("source_date") < col("stat_date"))
    )


def rolling_incidence(series: DataFrame) -> DataFrame:
    """Compute new cases over a rolling seven calendar days, and the week-over-week growth ratio.

    Growth is null unless all fourteen days were reported.
    """
    day_window = Window.partitionBy("locationId").orderBy(unix_date("stat_date"))
    week_window = day_window.rangeBetween(-6, 0)
    prior_week_window = day_window.rangeBetween(-13, -7)
    rolling_totals = series.select(
        "locationId",
        "stat_date",
        F.sum("confirmedIncr").over(week_window).alias("cases_7d"),
        count("*").over(week_window).alias("days_7d"),
        F.sum("confirmedIncr").over(prior_week_window).alias("prior_7d"),
        count("*").over(prior_week_window).alias("prior_days"),
    )
    is_complete = col("days_7d") + col("prior_days") == 14
    growth = when(is_complete, safe_divide(col("cases_7d"), col("prior_7d")))
    return rolling_totals.withColumn("growth", growth).drop("prior_days")


def weekly_rollup(series: DataFrame) -> DataFrame:
    """Sum new cases, recoveries and deaths at four grains: province_week, province, week, all."""
    grain = lit(["province_week", "province", "week", "all"])[grouping_id().cast("int")]
    measures = ["confirmedIncr", "curedIncr", "deadIncr"]
    return (
        series.withColumn("week_start", week_start("stat_date"))
        .cube("locationId", "week_start")
        .agg(
            grain.alias("grain"),
            *sum_columns(measures),
            count("*").alias("province_days"),
        )
        .select("grain", "locationId", "week_start", *measures, "province_days")
    )


def outbreak_summary(series: DataFrame) -> DataFrame:
    """Return each province's onset, first peak, latest total, and fatality and recovery rates."""
    day = col("stat_date")
    confirmed = max_by("confirmedCount", day)
    dead = max_by("deadCount", day)
    cured = max_by("curedCount", day)
    return series.groupBy("locationId").agg(
        F.min(when(col("confirmedCount") > 0, day)).alias("first_case_date"),
        max_by(day, struct("confirmedIncr", -unix_date(day))).alias("peak_date"),
        F.max("confirmedIncr").alias("peak_incr"),
        F.max(day).alias("last_date"),
        confirmed.alias("confirmedCount"),
        safe_divide(dead, confirmed).alias("fatality_rate"),
        safe_divide(cured, confirmed).alias("recovery_rate"),
    )


def zero_case_streaks(series: DataFrame) -> DataFrame:
    """Find streaks of consecutive reported days without new cases, and flag the ongoing ones."""
    # Gaps and islands: the date minus the row number among zero-case days is constant per streak.
    streak_id = unix_date("stat_date") - row_number().over(province_date_window())
    return (
        series.withColumn(
            "is_latest", lead("stat_date").over(province_date_window()).isNull()
        )
        .filter(col("confirmedIncr") <= 0)
        .withColumn("run", streak_id)
        .groupBy("locationId", "run")
        .agg(
            F.min("stat_date").alias("start_date"),
            F.max("stat_date").alias("end_date"),
            count("*").alias("streak_days"),
            F.max("is_latest").alias("ongoing"),
        )
        .drop("run")
    )


def province_date_window() -> WindowSpec:
    """Return a window partitioned by province and ordered by date."""
    return Window.partitionBy("locationId").orderBy("stat_date")
