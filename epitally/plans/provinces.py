"""Queries for the daily province time series and the epidemic curves derived from it."""

from pyspark.sql import DataFrame, SparkSession

from epitally.operators import cities, series, surveillance
from epitally.plans import inputs
from epitally.plans.workspace import Workspace
from epitally.schemas import SEND_ORDER
from epitally.sinks import loads
from epitally.sources.capture import Capture


def province_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all histories into a table holding the latest row per province and day."""
    table = Workspace(spark, "daily-series").table("series", series.SERIES_LAYOUT)
    loads.upsert_if_newer(table, inputs.series(spark, data_dir))
    return table.read().drop(*SEND_ORDER)


def history_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every revision to a province's previously published case count for a day."""
    return series.revisions(inputs.history_entries(spark, data_dir))


def history_increment_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days whose reported increments do not match the change in their counts."""
    return series.increment_mismatches(inputs.series(spark, data_dir))


def history_trend_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the national trend without double-counting resent histories."""
    return series.national_trend(inputs.series(spark, data_dir))


def province_series_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each province's counts over unreported days."""
    return series.fill_gaps(inputs.series(spark, data_dir))


def province_rolling_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each province's rolling seven-day new cases and week-over-week growth."""
    return series.rolling_incidence(inputs.series(spark, data_dir))


def province_weekly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate new cases, recoveries and deaths by province and week, with all subtotals."""
    return series.weekly_rollup(inputs.series(spark, data_dir))


def province_outbreak_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise outbreak onset, peak, latest size, and fatality and recovery rates per province."""
    return series.outbreak_summary(inputs.series(spark, data_dir))


def zero_case_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each province's streaks of consecutive days without new cases."""
    return series.zero_case_streaks(inputs.series(spark, data_dir))


def province_rates_per_capita(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each province's cases and deaths per 100,000 residents with the national level."""
    population = Capture(spark, data_dir).province_population()
    return surveillance.rates_per_capita(inputs.series(spark, data_dir), population)


def outbreak_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily province and city cases, flagging spikes far above the recent baseline."""
    city_cases = cities.compute_new_cases(inputs.cities(spark, data_dir))
    daily_cases = surveillance.daily_cases(inputs.series(spark, data_dir), city_cases)
    return surveillance.outbreak_signals(daily_cases)


def outcome_delay_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the lag from cases to deaths and recoveries, and the lag-adjusted rates."""
    return surveillance.outcome_delays(inputs.series(spark, data_dir))
