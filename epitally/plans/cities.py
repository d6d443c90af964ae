"""City report queries, data quality checks and reconciliation against province reports."""

from pyspark.sql import DataFrame, SparkSession

from epitally.operators import cities, quality
from epitally.plans import inputs
from epitally.plans.workspace import Workspace


def city_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three cities by active cases per province and report date."""
    return cities.rank_hotspots(inputs.cities(spark, data_dir))


def city_new_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive new cases, recoveries and deaths for cities, which report only cumulative totals."""
    return cities.compute_new_cases(inputs.cities(spark, data_dir))


def city_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dimension table that tracks city name and province changes, and read it back."""
    table = Workspace(spark, "city-directory").table(
        "directory", cities.CITY_DIMENSION_LAYOUT
    )
    table.replace_all(cities.build_city_dimension(inputs.named_cities(spark, data_dir)))
    return table.read()


def city_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each city's aliases across name and id changes, so its reports form one series."""
    return cities.resolve_city_aliases(inputs.named_cities(spark, data_dir))


def report_quality_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each province's unbalanced, negative, undated, unnamed and duplicate reports."""
    return quality.quality_by_province(inputs.reports(spark, data_dir))


def province_city_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each province's case count with the sum of its cities, per report date."""
    return quality.reconcile_cities(inputs.reports(spark, data_dir))


def missing_city_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cities that a province lists for a date but that sent no report for it."""
    return quality.missing_cities(inputs.reports(spark, data_dir))
