"""Early-warning signals and normalized rates from daily counts.

Each location has at most one row per day, so the number of days bounds every window's size.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    covar_pop,
    create_map,
    datediff,
    explode,
    greatest,
    lit,
    stddev_pop,
    stddev_samp,
    struct,
    unix_date,
    when,
)

from epitally.functions.measures import clip_non_negative, safe_divide
from epitally.operators.joins import broadcast_if_small
from epitally.storage import checkpoint

PER_CAPITA_SCALE = 100_000

# Values this close are treated as equal, so floating-point error does not affect comparisons.
_TOLERANCE = 1e-9


def daily_cases(series: DataFrame, city_changes: DataFrame) -> DataFrame:
    """Union the new `cases` of provinces and cities, labelled by `level` and clipped at zero.

    A city's day is included only if the city also reported the day before.
    """

    def select_cases(
        df: DataFrame, level: str, date_col: str, cases_col: str
    ) -> DataFrame:
        selected = df.select(
            lit(level),
            "locationId",
            date_col,
            clip_non_negative(cases_col).cast("long"),
        )
        return selected.toDF("level", "locationId", "stat_date", "cases")

    consecutive_days = city_changes.filter(col("days_since") == 1)
    provinces = select_cases(series, "province", "stat_date", "confirmedIncr")
    return provinces.unionByName(
        select_cases(consecutive_days, "city", "report_date", "new_confirmed")
    )


def outbreak_signals(
    daily_counts: DataFrame,
    max_lag_days: int = 9,
    min_lag_days: int = 3,
    threshold: float = 3.0,
) -> DataFrame:
    """Flag the `daily_cases` rows more than `threshold` standard deviations above their baseline.

    The baseline is the location's counts from `max_lag_days` to `min_lag_days` days earlier. The
    gap keeps a slowly rising outbreak from inflating the baseline, and flooring the standard
    deviation at 1 keeps low-incidence locations from alerting on every case.
    """
    location_window = Window.partitionBy("level", "locationId").orderBy(
        unix_date("stat_date")
    )
    baseline_window = location_window.rangeBetween(-max_lag_days, -min_lag_days)
    with_baseline = daily_counts.withColumns(
        {
            "baseline_days": count("*").over(baseline_window),
            "expected": avg("cases").over(baseline_window),
            "spread": greatest(stddev_samp("cases").over(baseline_window), lit(1.0)),
        }
    )
    z_score = (col("cases") - col("expected")) / col("spread")
    score = when(col("baseline_days") >= 2, z_score)
    is_flagged = (score > threshold + _TOLERANCE).eqNullSafe(True)
    return with_baseline.withColumns({"score": score, "flagged": is_flagged}).drop(
        "spread"
    )


def outcome_delays(
    series: DataFrame, max_lag_days: int = 28, min_pairs: int = 14
) -> DataFrame:
    """Find the lags at which each province's deaths and recoveries best correlate with new cases.

    `adjusted_rate` is the outcomes per case at that lag. A lag needs `min_pairs` pairs of days and
    non-zero variance in both series; a province without such a lag keeps its rows, with nulls.
    """
    day_window = Window.partitionBy("locationId").orderBy(unix_date("stat_date"))
    later_days = collect_list(struct("stat_date", "deadIncr", "curedIncr"))
    outcomes = create_map(
        lit("dead"), "later.deadIncr", lit("cured"), "later.curedIncr"
    )
    x = clip_non_negative("confirmedIncr")
    y = clip_non_negative("events")
    has_variance = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    correlation = safe_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    fits = (
        series.withColumn(
            "later", later_days.over(day_window.rangeBetween(0, max_lag_days))
        )
        .withColumn("later", explode("later"))
        .withColumn("delay_days", datediff("later.stat_date", "stat_date"))
        .select("*", explode(outcomes).alias("outcome", "events"))
        .groupBy("locationId", "outcome", "delay_days")
        .agg(
            count("*").alias("pairs"),
            when(has_variance & (count("*") >= min_pairs), correlation).alias(
                "correlation"
            ),
            safe_divide(F.sum(y), F.sum(x)).alias("adjusted_rate"),
        )
    )
    max_correlation = F.max("correlation").over(
        Window.partitionBy("locationId", "outcome")
    )
    fit = struct("delay_days", "pairs", "correlation", "adjusted_rate")
    return (
        fits.withColumn(
            "fit", when(col("correlation") >= max_correlation - _TOLERANCE, fit)
        )
        .groupBy("locationId", "outcome")
        .agg(F.min("fit").alias("fit"))
        .select("locationId", "outcome", "fit.*")
    )


def rates_per_capita(series: DataFrame, populations: DataFrame) -> DataFrame:
    """Compute active cases, total cases and deaths per `PER_CAPITA_SCALE` residents.

    Rates are null where the population is unknown. `national_ratio` divides the active rate by
    that day's combined rate for all provinces with a known population.
    """
    population = col("population")

    def compute_rate(count_col: str) -> Column:
        return col(count_col).cast("double") * PER_CAPITA_SCALE / population

    active_col = "currentConfirmedCount"
    daily_counts = series.select(
        "locationId", "stat_date", active_col, "confirmedCount", "deadCount"
    )
    daily_counts = checkpoint(
        daily_counts.join(populations.filter(population > 0), "locationId", "left")
    )
    national_rate = (
        F.sum(active_col).cast("double") * PER_CAPITA_SCALE / F.sum(population)
    )
    national_daily = (
        daily_counts.filter(population > 0)
        .groupBy("stat_date")
        .agg(national_rate.alias("national"))
    )
    return daily_counts.join(
        broadcast_if_small(national_daily), "stat_date", "left"
    ).select(
        "locationId",
        "stat_date",
        "population",
        compute_rate(active_col).alias("active_rate"),
        compute_rate("confirmedCount").alias("case_rate"),
        compute_rate("deadCount").alias("death_rate"),
        safe_divide(compute_rate(active_col), col("national")).alias("national_ratio"),
    )
