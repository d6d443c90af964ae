"""Detection of reporting gaps: periods in which a province sent no report."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lead, session_window, unix_micros

INACTIVITY_THRESHOLD = timedelta(hours=48)


def sessionize_reports(
    provinces: DataFrame, max_gap: timedelta = INACTIVITY_THRESHOLD
) -> DataFrame:
    """Group each province's reports into sessions, with at most `max_gap` between reports.

    In a streaming query the sessions are the only state, and a late report extends or merges them.
    """
    session = session_window("timestamp", f"{_to_microseconds(max_gap)} microseconds")
    return (
        provinces.groupBy("locationId", session)
        .agg(
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
        )
        .drop("session_window")
    )


def find_reporting_gaps(
    sessions: DataFrame, max_gap: timedelta = INACTIVITY_THRESHOLD
) -> DataFrame:
    """Return the gaps longer than `max_gap` that follow the sessions from `sessionize_reports`.

    An ongoing gap has a null `resumed_at`. It is measured up to the latest report of any province,
    so the result does not depend on wall-clock time.
    """
    province_window = Window.partitionBy("locationId").orderBy("first_seen")
    max_event_time = sessions.select(F.max("last_seen")).scalar()
    gap_micros = unix_micros(coalesce("resumed_at", max_event_time)) - unix_micros(
        "last_seen"
    )
    return sessions.select(
        "locationId",
        "last_seen",
        lead("first_seen").over(province_window).alias("resumed_at"),
    ).filter(gap_micros > _to_microseconds(max_gap))


def _to_microseconds(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)
