"""Decode the report feed into archive rows so that downstream jobs do not have to parse it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, when

from epitally.functions.dates import utc_date
from epitally.operators import decode
from epitally.operators.quarantine import REJECTED_COL
from epitally.operators.records import (
    CITY,
    PROVINCE,
    message_records,
    with_entry_records,
)
from epitally.schemas import REPORT_FIELDS

PARTITION_COLUMNS = ("archive", "sent_date")


def build_archive_rows(log: DataFrame) -> DataFrame:
    """Build archive rows with the partition columns `sent_date` (UTC) and `archive`.

    `archive` is province, city, history or rejected. Only rejected rows retain the raw message
    bytes and the `reason`. A province report with an unparseable history is both archived and
    rejected.
    """
    validated = decode.validate_histories(decode.validate_reports(log))
    level = col("level")
    fields = {name: when(level != REJECTED_COL, col(name)) for name in REPORT_FIELDS}
    # Avoid duplicating the parent report's large string columns in every history entry.
    for column in ("cities", "statisticsData"):
        fields[column] = when(level.isin(PROVINCE, CITY), col(column))
    return (
        with_entry_records(message_records(validated))
        .withColumns({**fields, "archive": level, "sent_date": utc_date("timestamp")})
        .withColumns(
            {name: col(REJECTED_COL)[name] for name in ("key", "value", "reason")}
        )
        .drop("level", REJECTED_COL)
    )


def summarise_partitions(archived: DataFrame) -> DataFrame:
    """Count rows, locations and confirmed cases in each province, city and history partition."""
    return (
        archived.filter(col("archive") != REJECTED_COL)
        .groupBy(*PARTITION_COLUMNS)
        .agg(
            count("*").alias("stored_rows"),
            count_distinct("locationId").alias("locations"),
            F.sum("confirmedCount").alias("confirmedCount"),
        )
    )
