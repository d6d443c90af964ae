"""Forecast new cases for each province.

A single regression is pooled over all provinces and past days, so provinces with short histories
benefit from the others' data. It predicts a day's log-scale deviation from the trailing seven-day
mean, using the recent trend, the lead time, and the origin and target weekdays as features.
"""

from datetime import date, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    datediff,
    explode,
    expm1,
    inline,
    lead,
    least,
    lit,
    log1p,
    row_number,
    struct,
    unix_date,
    weekday,
)

from epitally.functions.measures import clip_non_negative
from epitally.operators.series import province_date_window
from epitally.storage import checkpoint

MIN_HISTORY_DAYS = 14

# Low counts are mostly noise, so they are down-weighted. The weight is 0.5 near this daily count.
_HALF_WEIGHT_CASES = 30


def forecast_cases(
    series: DataFrame, start_date: date, horizon_days: int = 7
) -> DataFrame:
    """Forecast `horizon_days` days from `start_date`, training only on earlier dates.

    Provinces need two weeks of history. `baseline` is the mean of their last seven reported days,
    and `actual` is the value reported later, if any. Negative increments are clipped to zero.
    """
    cases = checkpoint(
        series.select(
            "locationId", "stat_date", clip_non_negative("confirmedIncr").alias("cases")
        )
    )
    origins = _build_forecast_origins(
        cases.filter(col("stat_date") < start_date), horizon_days
    )

    forecast_dates = lit([start_date + timedelta(days=n) for n in range(horizon_days)])
    scoring_df = origins.filter("is_last").withColumn(
        "stat_date", explode(forecast_dates)
    )
    scoring_df = scoring_df.withColumn("features", _feature_vector(horizon_days))
    predictions = _predict_change(
        _build_training_examples(origins, horizon_days), scoring_df
    )
    forecast = clip_non_negative(expm1(log1p("baseline") + col("prediction")))

    actuals = cases.select(
        "locationId", "stat_date", col("cases").cast("long").alias("actual")
    )
    return predictions.join(actuals, ["locationId", "stat_date"], "left").select(
        "locationId",
        "stat_date",
        "actual",
        "baseline",
        F.round(forecast, 3).alias("forecast"),
    )


def _build_forecast_origins(history: DataFrame, horizon_days: int) -> DataFrame:
    """Return each eligible forecast origin with its trailing means and subsequent outcomes."""

    def rolling_mean(start: int, end: int) -> Column:
        return avg("cases").over(province_date_window().rowsBetween(start, end))

    date_window = Window.partitionBy("locationId").orderBy(unix_date("stat_date"))
    horizon_window = date_window.rangeBetween(1, horizon_days)
    outcomes = collect_list(struct("stat_date", "cases")).over(horizon_window)
    return history.select(
        "locationId",
        col("stat_date").alias("origin"),
        rolling_mean(-6, 0).alias("baseline"),
        rolling_mean(-2, 0).alias("last_days"),
        rolling_mean(-13, -7).alias("week_before"),
        outcomes.alias("outcomes"),
        row_number().over(province_date_window()).alias("history_days"),
        lead("stat_date").over(province_date_window()).isNull().alias("is_last"),
    ).filter(col("history_days") >= MIN_HISTORY_DAYS)


def _build_training_examples(origins: DataFrame, horizon_days: int) -> DataFrame:
    smoothed_baseline = col("baseline") + 1
    return origins.select("*", inline("outcomes")).select(
        _feature_vector(horizon_days).alias("features"),
        (log1p("cases") - log1p("baseline")).alias("label"),
        (smoothed_baseline / (smoothed_baseline + _HALF_WEIGHT_CASES)).alias("weight"),
    )


def _feature_vector(horizon_days: int) -> Column:
    # If a province has stopped reporting, extrapolate its trend for at most twice the horizon.
    lead_time = least(datediff("stat_date", "origin") / horizon_days, lit(2))
    trends = [log1p(name) - log1p("baseline") for name in ("last_days", "week_before")]
    weekday_dummies = [
        (weekday(date_col) == n).cast("double")
        for date_col in ("origin", "stat_date")
        for n in range(1, 7)
    ]
    return array_to_vector(
        array(
            *trends,
            *(trend * lead_time for trend in trends),
            lead_time,
            lead_time * lead_time,
            *weekday_dummies
        )
    )


def _predict_change(training_df: DataFrame, scoring_df: DataFrame) -> DataFrame:
    """Fit the model and add `prediction`, or 0 (the baseline forecast) without training data."""
    if training_df.isEmpty():
        return scoring_df.withColumn("prediction", lit(0.0))
    regression = LinearRegression(solver="normal", regParam=1e-3, weightCol="weight")
    return regression.fit(training_df).transform(scoring_df)
