"""UTC date arithmetic and strict parsing of date strings from producers."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    date_from_unix_date,
    floor,
    lit,
    sequence,
    timestamp_seconds,
    transform,
    trunc,
    unix_date,
    unix_seconds,
    when,
)

SECONDS_PER_DAY = 86_400


def epoch_period_index(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the index, from the Unix epoch, of the fixed-length period containing `timestamp`."""
    return floor(unix_seconds(timestamp) / period_seconds)


def utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(
        epoch_period_index(timestamp, SECONDS_PER_DAY).cast("int")
    )


def utc_midnight(day: Column | date) -> Column:
    """Return the timestamp at the start of `day` in UTC."""
    return timestamp_seconds(unix_date(lit(day)).cast("long") * SECONDS_PER_DAY)


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before `day`."""
    return trunc(day, "week")


def parse_iso_date(text: Column) -> Column:
    """Parse `text` strictly as yyyy-MM-dd, returning null if it is not a valid date."""
    well_formed = text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z")
    return when(well_formed, text.try_cast("date"))


def parse_compact_date(text: Column) -> Column:
    """Parse `text` strictly as yyyyMMdd, returning null if it is not a valid date."""
    iso_text = concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    return when(text.rlike(r"\A(?!0000)[0-9]{8}\z"), iso_text.try_cast("date"))


def date_range(start: Column | str, end: Column | str) -> Column:
    """Return an array of all dates from `start` to `end`, inclusive."""
    return transform(sequence(unix_date(start), unix_date(end)), date_from_unix_date)
