"""City report analytics. Pseudo-cities, which have no positive id, are always excluded."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    desc,
    isnotnull,
    lag,
    lead,
    row_number,
    shiftleft,
    struct,
)

from epitally.functions.dates import parse_iso_date
from epitally.operators.components import connected_components
from epitally.operators.ordered import latest_per_key
from epitally.schemas import Layout
from epitally.storage import checkpoint

CITY_DIMENSION_LAYOUT = Layout(
    "locationId BIGINT, valid_from DATE, valid_to DATE, cityName STRING, pid BIGINT",
    ("locationId", "valid_from"),
)


def rank_hotspots(cities: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the top cities by active cases per report date and province. Ties share a rank.

    Ranks distinct counts rather than cities, so that many ties cannot skew a window partition.
    """
    active_col = "currentConfirmedCount"
    valid_reports = cities.filter(isnotnull("datetime") & (col("locationId") > 0))
    latest = latest_per_key(
        valid_reports, ["datetime", "locationId"], ["pid", "cityName", active_col]
    )
    candidates = latest.filter(col(active_col) > 0)

    rank_keys = ["datetime", "pid", active_col]
    rank_window = Window.partitionBy("datetime", "pid").orderBy(desc(active_col))
    ranks = (
        candidates.groupBy(*rank_keys)
        .agg(count("*").alias("tied"))
        .withColumn("level_no", row_number().over(rank_window))
        .filter(col("level_no") <= top_n)
        .withColumn("rank_no", F.sum("tied").over(rank_window) - col("tied") + 1)
        .filter(col("rank_no") <= top_n)
    )
    return candidates.join(ranks, rank_keys).select(
        *latest.columns, col("rank_no").cast("int")
    )


def compute_new_cases(cities: DataFrame) -> DataFrame:
    """Compute the change in each city's cumulative counts since its previous report date."""
    cumulative_cols = {
        "new_confirmed": "confirmedCount",
        "new_cured": "curedCount",
        "new_dead": "deadCount",
    }
    return _get_latest_daily_reports(
        cities, ["cityName", *cumulative_cols.values()]
    ).select(
        "locationId",
        "report_date",
        "cityName",
        *(
            (
                col(total_col).cast("long") - lag(total_col).over(_city_date_window())
            ).alias(delta_col)
            for delta_col, total_col in cumulative_cols.items()
        ),
        datediff("report_date", lag("report_date").over(_city_date_window())).alias(
            "days_since"
        ),
    )


def build_city_dimension(cities: DataFrame) -> DataFrame:
    """Build an SCD Type 2 dimension that tracks changes to each city's name and province."""
    tracked_attrs = struct("cityName", "pid")
    return (
        _get_latest_daily_reports(
            _filter_identified_cities(cities), ["cityName", "pid"]
        )
        .withColumn(
            "changed",
            ~tracked_attrs.eqNullSafe(lag(tracked_attrs).over(_city_date_window())),
        )
        .filter("changed")
        .select(
            "locationId",
            col("report_date").alias("valid_from"),
            lead("report_date").over(_city_date_window()).alias("valid_to"),
            "cityName",
            "pid",
        )
    )


def resolve_city_aliases(cities: DataFrame) -> DataFrame:
    """Map each alias (province, id, name) to its city's smallest id and alias count.

    Aliases within a province belong to the same city if they are transitively connected by shared
    ids or names. Each id is linked only to the smallest id with the same name, which connects them
    without generating all pairs.
    """
    aliases = checkpoint(
        _filter_identified_cities(cities)
        .select("pid", "locationId", "cityName")
        .distinct()
    )
    # Both ids are positive 32-bit integers, so they can be packed into one unique 64-bit node id.
    aliases = aliases.withColumn("node", shiftleft("pid", 32) + col("locationId"))
    min_node_per_name = aliases.groupBy("pid", "cityName").agg(
        F.min("node").alias("neighbour")
    )
    edges = aliases.join(min_node_per_name, ["pid", "cityName"]).select(
        "node", "neighbour"
    )

    alias_components = aliases.join(
        connected_components(edges), "node", "left"
    ).withColumn("component", coalesce("component", "node"))
    component_stats = alias_components.groupBy("component").agg(
        F.min("locationId").alias("city_id"), count("*").alias("aliases")
    )
    return alias_components.join(component_stats, "component").select(
        "pid", "locationId", "cityName", "city_id", "aliases"
    )


def _filter_identified_cities(cities: DataFrame) -> DataFrame:
    return cities.filter(
        (col("pid") > 0) & (col("locationId") > 0) & isnotnull("cityName")
    )


def _get_latest_daily_reports(cities: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Deduplicate to the latest report per city and date, dropping invalid dates."""
    dated_reports = cities.withColumn("report_date", parse_iso_date(col("datetime")))
    valid_reports = dated_reports.filter(
        isnotnull("report_date") & (col("locationId") > 0)
    )
    return latest_per_key(valid_reports, ["locationId", "report_date"], columns)


def _city_date_window() -> WindowSpec:
    return Window.partitionBy("locationId").orderBy("report_date")
