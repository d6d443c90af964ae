"""Per-province curve fitting on the daily time series."""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    col,
    collect_list,
    count,
    datediff,
    exp,
    inline,
    lag,
    lit,
    log1p,
    pandas_udf,
    regr_intercept,
    regr_slope,
    sort_array,
    sqrt,
    struct,
    when,
)

from epitally.functions.dates import week_start
from epitally.functions.measures import clip_non_negative, safe_divide
from epitally.operators.series import province_date_window

_Z_95_PERCENT = 1.96


def fit_exponential_growth(
    series: DataFrame, lookback_days: int = 14, min_points: int = 3
) -> DataFrame:
    """Fit exponential growth to new cases over each province's last `lookback_days` calendar days.

    Uses linear regression on log(1 + new cases). `daily_factor` is the implied daily growth factor,
    and `level` is the fitted value on the last day.
    """
    with_last_date = series.withColumn(
        "last_date", F.max("stat_date").over(Window.partitionBy("locationId"))
    )
    x = datediff("stat_date", "last_date")
    y = log1p(clip_non_negative("confirmedIncr"))
    return (
        with_last_date.where(x > -lookback_days)
        .groupBy("locationId", "last_date")
        .agg(
            count("*").alias("points"),
            exp(regr_slope(y, x)).alias("daily_factor"),
            exp(regr_intercept(y, x)).alias("level"),
        )
        .where(col("points") >= min_points)
    )


def enforce_monotonicity(series: DataFrame) -> DataFrame:
    """Add `repaired`, the non-decreasing least-squares fit to the confirmed counts.

    Each province's curve is collected into one array, with at most one element per calendar day.
    """
    daily_counts = sort_array(collect_list(struct("stat_date", "confirmedCount")))
    return (
        series.groupBy("locationId")
        .agg(daily_counts.alias("days"))
        .select("locationId", "days.stat_date", "days.confirmedCount")
        .withColumn("repaired", _isotonic_regression(col("confirmedCount")))
        .select(
            "locationId", inline(arrays_zip("stat_date", "confirmedCount", "repaired"))
        )
    )


def fit_sird_model(series: DataFrame) -> DataFrame:
    """Fit a SIRD model per province, with rates that are constant within each week.

    Each active case causes `infection_rate` new cases per day, and recovers or dies at
    `recovery_rate` and `death_rate`. Assuming Poisson counts, the maximum likelihood estimate of a
    rate is its event count divided by the exposure in active case-days. Population sizes are
    unreliable, so the infection rate includes the effect of immunity and `reproduction_number` is
    the effective reproduction number; its 95% confidence interval accounts for Poisson noise only.
    `rmse` is the model's error in predicting the next day's active cases.

    A day is valid if the previous day is present and had active cases; `days` is the number of
    valid days. Every week of the series has a row, with null estimates if it has no valid days.
    """
    prev_active = lag("currentConfirmedCount").over(province_date_window())
    gap_days = datediff("stat_date", lag("stat_date").over(province_date_window()))
    is_valid_day = (gap_days == 1) & (prev_active > 0)

    def daily_delta(column: str) -> Column:
        return when(
            is_valid_day,
            col(column).cast("double") - lag(column).over(province_date_window()),
        )

    deltas = series.select(
        "locationId",
        week_start("stat_date").alias("week_start"),
        when(is_valid_day, prev_active.cast("double")).alias("active"),
        daily_delta("currentConfirmedCount").alias("growth"),
        daily_delta("curedCount").alias("cured"),
        daily_delta("deadCount").alias("dead"),
    )

    # Data corrections can make a weekly total negative, so clip it to zero.
    active, growth = col("active"), col("growth")
    infections = clip_non_negative(F.sum(growth + col("cured") + col("dead")))
    recoveries = clip_non_negative(F.sum("cured"))
    deaths = clip_non_negative(F.sum("dead"))
    exposure = F.sum(active)
    removals = recoveries + deaths

    reproduction_number = safe_divide(infections, removals)
    ci_factor = exp(
        _Z_95_PERCENT
        * sqrt(safe_divide(lit(1), infections) + safe_divide(lit(1), removals))
    )
    net_rate = (infections - removals) / exposure
    mean_squared_error = (
        avg(growth**2)
        - 2 * net_rate * avg(growth * active)
        + net_rate**2 * avg(active**2)
    )
    return deltas.groupBy("locationId", "week_start").agg(
        count(active).alias("days"),
        (infections / exposure).alias("infection_rate"),
        (recoveries / exposure).alias("recovery_rate"),
        (deaths / exposure).alias("death_rate"),
        reproduction_number.alias("reproduction_number"),
        (reproduction_number / ci_factor).alias("reproduction_low"),
        (reproduction_number * ci_factor).alias("reproduction_high"),
        when(exposure > 0, sqrt(clip_non_negative(mean_squared_error))).alias("rmse"),
    )


def _isotonic_regression(counts: Column) -> Column:
    """Apply isotonic regression to an array using the pool adjacent violators algorithm (PAVA).

    The helpers are nested so they are serialized with the task, and executors do not need this
    package installed.
    """

    def pool_adjacent_violators(values: np.ndarray) -> np.ndarray:
        totals, sizes = [], []
        for total in values.tolist():
            size = 1
            while totals and totals[-1] * size > total * sizes[-1]:
                total = total + totals.pop()
                size = size + sizes.pop()
            totals.append(total)
            sizes.append(size)
        return np.repeat(np.divide(totals, sizes), sizes)

    @pandas_udf("array<double>")
    def isotonic(curves: pd.Series) -> pd.Series:
        return curves.map(pool_adjacent_violators)

    return isotonic(counts)
