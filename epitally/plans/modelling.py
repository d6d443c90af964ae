"""Queries that fit models to province case curves and supply movements."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from epitally.models import clusters, curves, forecast, shortage_risk
from epitally.plans import inputs
from epitally.plans.workspace import Workspace

FORECAST_FROM = date(2024, 2, 19)
RISK_AS_OF = datetime(2024, 2, 26, tzinfo=UTC)


def history_monotone_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimally adjust cumulative case curves so that they do not decrease after corrections."""
    return curves.enforce_monotonicity(inputs.series(spark, data_dir))


def province_growth_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit recent exponential growth per province to show where the outbreak is accelerating."""
    return curves.fit_exponential_growth(inputs.series(spark, data_dir))


def transmission_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit infection, recovery and death rates and the reproduction number per province and week."""
    return curves.fit_sird_model(inputs.series(spark, data_dir))


def province_curve_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster provinces into four groups by epidemic curve shape, regardless of outbreak size."""
    return clusters.cluster_curves(inputs.series(spark, data_dir))


def case_forecast(
    spark: SparkSession, data_dir: str, first_day: date = FORECAST_FROM
) -> DataFrame:
    """Return forecast and reported new cases per province for the week starting on `first_day`."""
    return forecast.forecast_cases(inputs.series(spark, data_dir), first_day)


def shortage_risk_model(
    spark: SparkSession, data_dir: str, now: datetime = RISK_AS_OF
) -> DataFrame:
    """Return each item's predicted shortage risk a week after `now`, with the actual outcome."""
    model_dir = Workspace(spark, "shortage-risk").path("model")
    return shortage_risk.predict_shortage_risk(
        inputs.named_movements(spark, data_dir), now, model_dir
    )
