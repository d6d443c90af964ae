"""Data quality checks on valid reports: inconsistent counts and province-city mismatches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    least,
    when,
)

from epitally.functions.dates import parse_iso_date
from epitally.functions.measures import fingerprint, sum_columns
from epitally.functions.payload import parse_json_array
from epitally.operators.decode import is_province, province_id
from epitally.operators.ordered import latest_per_key
from epitally.schemas import COUNT_COLUMNS


def quality_by_province(reports: DataFrame) -> DataFrame:
    """Count the reports that fail each quality check per province, including its city reports."""
    active = col("confirmedCount").cast("long") - col("curedCount") - col("deadCount")
    violations = {
        "unbalanced": col("currentConfirmedCount") != active,
        "negative_counts": least(*COUNT_COLUMNS) < 0,
        "undated": parse_iso_date(col("datetime")).isNull(),
        "nameless": isnull("provinceShortName"),
    }
    payload_counts = reports.groupBy(
        province_id().alias("province_id"), fingerprint("value")
    ).agg(
        count("*").alias("reports"),
        *(count_if(condition).alias(name) for name, condition in violations.items()),
    )
    return payload_counts.groupBy("province_id").agg(
        *sum_columns(["reports", *violations]),
        F.sum(col("reports") - 1).alias("repeats"),
    )


def reconcile_cities(reports: DataFrame) -> DataFrame:
    """Compare each province's confirmed count with the sum over its cities, per report date."""
    is_city = isnotnull("city")
    confirmed = col("confirmedCount")
    status = (
        when(isnull("province_count"), "no_province")
        .when(col("cities") == 0, "no_cities")
        .when(col("difference") == 0, "match")
        .otherwise("differs")
    )
    return (
        _latest_per_location(reports, ["confirmedCount"])
        .groupBy("datetime", "province_id")
        .agg(
            F.sum(when(~is_city, confirmed)).alias("province_count"),
            F.sum(when(is_city, confirmed)).alias("city_count"),
            count_if(is_city).alias("cities"),
        )
        .withColumn("difference", col("province_count") - col("city_count"))
        .withColumn("status", status)
    )


def missing_cities(reports: DataFrame) -> DataFrame:
    """Find cities listed in a province's latest report that have no city report for that date."""
    is_city = isnotnull("city")
    listed_cities = parse_json_array("cities", texts=["cityName"])["cityName"]
    city_names = when(is_city, array("city")).otherwise(listed_cities)
    return (
        _latest_per_location(reports, ["provinceShortName", "cities"])
        .withColumn("cityName", explode(city_names))
        .filter(isnotnull("cityName"))
        .groupBy("datetime", col("province_id").alias("locationId"), "cityName")
        .agg(
            F.max("provinceShortName").alias("provinceShortName"),
            F.max(is_city).alias("reported"),
        )
        .filter(~col("reported"))
        .drop("reported")
    )


def _latest_per_location(reports: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the latest report per date for each province (null `city`) and named city.

    Aggregating both levels together scans the log once and avoids a join between them.
    """
    location_reports = reports.filter(
        isnotnull("datetime") & (is_province() | isnotnull("cityName"))
    )
    keyed = location_reports.withColumns(
        {"province_id": province_id(), "city": when(~is_province(), col("cityName"))}
    )
    return latest_per_key(keyed, ["datetime", "province_id", "city"], columns)
