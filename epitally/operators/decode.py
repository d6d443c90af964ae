"""Decode raw messages into typed reports, history entries and supply movements.

All transformations are stateless and support both batch and streaming. The `validate_` functions
keep every message and record any failure in `reason`; the `decode_` functions return only valid
messages.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    format_string,
    isnull,
    length,
    posexplode,
    raise_error,
    struct,
    when,
)

from epitally.functions import payload
from epitally.operators.merge import is_too_long
from epitally.schemas import (
    CATEGORIES,
    COUNT_COLUMNS,
    ENVELOPE_COLUMNS,
    IMPORTED_LABEL,
    INCREMENT_COLUMNS,
    MOVEMENT_FIELDS,
    LOCATION_ID_COLUMNS,
    LOCATION_NAME_COLUMNS,
    REPORT_DETAILS,
    SEND_ORDER,
    Category,
)

ENTRY_MEASURES = (*COUNT_COLUMNS, *INCREMENT_COLUMNS)


def is_province() -> Column:
    """Match province reports: any with a history, even empty or unparseable. Others are cities."""
    return col("statisticsData").isNotNull()


def is_imported(label: str = IMPORTED_LABEL) -> Column:
    return ~is_province() & (col("cityName") == label)


def province_id() -> Column:
    """Return the province id of a province or city report."""
    return when(is_province(), col("locationId")).otherwise(col("pid"))


def prefilter_by_field(log: DataFrame, field: str) -> DataFrame:
    """Filter out messages that cannot contain `field`, without parsing them."""
    return log.filter(payload.may_have_field("value", field))


def validate_reports(log: DataFrame) -> DataFrame:
    """Add the parsed report fields and a `reason`: empty, malformed, bad_number or null."""
    numeric_fields = (*COUNT_COLUMNS, *LOCATION_ID_COLUMNS)
    return _parse_payload(
        log, (*LOCATION_NAME_COLUMNS, *numeric_fields, *REPORT_DETAILS)
    ).select(
        *log.columns,
        *(f"sent.{name}" for name in LOCATION_NAME_COLUMNS),
        *payload.cast_numeric_fields("sent", COUNT_COLUMNS),
        *payload.cast_numeric_fields("sent", LOCATION_ID_COLUMNS, "BIGINT"),
        *(f"sent.{name}" for name in REPORT_DETAILS),
        _common_reject_reason()
        .when(payload.has_invalid_number("sent", numeric_fields), "bad_number")
        .alias("reason"),
    )


def with_history(reports: DataFrame) -> DataFrame:
    """Add `history`: a province's daily entries, or null for a city or an unparseable history."""
    history = payload.parse_json_array(
        "statisticsData", texts=["dateId"], numbers=[*ENTRY_MEASURES, "locationId"]
    )
    return _with_column_evaluated_once(reports, "history", history)


def validate_histories(validated_reports: DataFrame) -> DataFrame:
    """Add `history`, flagging otherwise valid reports as bad_history if it cannot be parsed."""
    is_unparseable = is_province() & col("history").isNull()
    return with_reject_reason(
        with_history(validated_reports), is_unparseable, "bad_history"
    )


def validate_movements(
    log: DataFrame, categories: Sequence[Category] = CATEGORIES
) -> DataFrame:
    """Parse and validate each message, adding `name`, `category`, `count` and `reason`.

    The reason is empty, malformed, bad_count, bad_category or null.
    """
    return validate_parsed_movements(_parse_payload(log, MOVEMENT_FIELDS), categories)


def validate_parsed_movements(
    parsed: DataFrame, categories: Sequence[Category] = CATEGORIES
) -> DataFrame:
    """Like `validate_movements`, but with `payload.parse_json_fields` output already in `sent`."""
    category = col("sent.from")
    is_known_category = category.isNotNull() & category.isin(
        [c.label for c in categories]
    )
    reason = (
        _common_reject_reason()
        .when(~payload.is_int32("sent.count"), "bad_count")
        .when(~is_known_category, "bad_category")
    )
    return parsed.select(
        *parsed.drop("sent").columns,
        "sent.name",
        category.alias("category"),
        col("sent.count").try_cast("int").alias("count"),
        reason.alias("reason"),
    )


def validate_item_names(
    validated_movements: DataFrame, key_length: int | None = None
) -> DataFrame:
    """Flag otherwise valid movements as null_key or long_key if `name` is an invalid ledger key."""
    null_checked = with_reject_reason(validated_movements, isnull("name"), "null_key")
    return with_reject_reason(
        null_checked, is_too_long(col("name"), key_length), "long_key"
    )


def with_reject_reason(
    validated: DataFrame, condition: Column, reason: str
) -> DataFrame:
    """Set `reason` on messages that match `condition`, preserving any existing reason."""
    return validated.withColumn("reason", coalesce("reason", when(condition, reason)))


def filter_valid(validated: DataFrame) -> DataFrame:
    return validated.filter(col("reason").isNull()).drop("reason")


def rejects(validated: DataFrame) -> DataFrame:
    """Return the rejected messages with their original bytes and `reason`."""
    return validated.filter(col("reason").isNotNull()).select(
        *ENVELOPE_COLUMNS, "reason"
    )


def fail_on_invalid(validated: DataFrame) -> DataFrame:
    """Fail the job on any invalid message, reporting its partition and offset (strict mode).

    All columns pass through the check so that no downstream filter can be pushed below it.
    """
    error_message = format_string(
        "%s message in topic %s, partition %d, offset %d",
        "reason",
        "topic",
        "partition",
        "offset",
    )
    checked = when(col("reason").isNull(), struct("*")).otherwise(
        raise_error(error_message)
    )
    return validated.select(explode(array(checked)).alias("checked")).select(
        "checked.*"
    )


def decode_reports(log: DataFrame, strict: bool = False) -> DataFrame:
    """Return valid reports with their envelopes. If `strict`, fail on a bad message or history."""
    validated = validate_reports(log)
    if strict:
        validated = fail_on_invalid(validate_histories(validated)).drop("history")
    return filter_valid(validated)


def decode_province_reports(log: DataFrame) -> DataFrame:
    return decode_reports(prefilter_by_field(log, "statisticsData")).filter(
        is_province()
    )


def decode_city_reports(log: DataFrame) -> DataFrame:
    return decode_reports(log).filter(~is_province())


def decode_named_city_reports(log: DataFrame) -> DataFrame:
    return decode_city_reports(prefilter_by_field(log, "cityName")).filter(
        col("cityName").isNotNull()
    )


def decode_imported_reports(log: DataFrame, label: str = IMPORTED_LABEL) -> DataFrame:
    """Return reports for the pseudo-city that represents cases imported from abroad."""
    return decode_named_city_reports(log).filter(col("cityName") == label)


def explode_history(provinces: DataFrame) -> DataFrame:
    """Explode each parseable history into one row per entry, indexed from 0 within its message.

    The province name and id always come from the parent report because an entry's can be wrong.
    """
    entries = with_history(provinces).select(
        "*", posexplode("history").alias("entry_no", "entry")
    )
    return entries.select(
        *SEND_ORDER,
        "entry_no",
        "entry.dateId",
        "provinceShortName",
        "locationId",
        *payload.cast_numeric_fields("entry", ENTRY_MEASURES),
    )


def decode_movements(
    log: DataFrame, strict: bool = False, categories: Sequence[Category] = CATEGORIES
) -> DataFrame:
    """Return valid movements with their envelopes. If `strict`, fail on a bad message."""
    validated = validate_movements(log, categories)
    return filter_valid(fail_on_invalid(validated) if strict else validated)


def decode_named_movements(log: DataFrame) -> DataFrame:
    """Return valid movements with a non-null item name, as required by the ledger."""
    return decode_movements(log).filter(col("name").isNotNull())


def get_rejected_movements(log: DataFrame) -> DataFrame:
    """Return all messages dropped by `decode_named_movements`, each with its reason."""
    return rejects(validate_item_names(validate_movements(log)))


def _parse_payload(log: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Add `sent`, which holds the payload fields parsed as strings."""
    return _with_column_evaluated_once(
        log, "sent", payload.parse_json_fields("value", fields)
    )


def _with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated once, regardless of how many downstream filters use it.

    Catalyst inlines a column's expression into every filter on it, but does not push those filters
    through a generator. `expr` stays outside the generator to avoid disabling code generation.
    """
    return df.withColumn(name, expr).withColumn(name, explode(array(name)))


def _common_reject_reason() -> Column:
    """Return the reject reasons shared by both feeds as a `when` chain that callers can extend."""
    is_empty = col("value").isNull() | (length("value") == 0)
    return when(
        payload.is_malformed("sent"), when(is_empty, "empty").otherwise("malformed")
    )
