"""JSON payload parsing with lenient formatting rules and strict value validation.

A numeric field may be quoted, null or missing, but any value present must be a signed 32-bit
integer written in digits. Numbers are therefore parsed as strings first: a typed parse would turn
an invalid number into null, making it indistinguishable from a missing one.

Arguments are column names. The rules apply to dozens of fields, and building them as SQL strings
takes one JVM call instead of thousands.
"""

import secrets
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, expr

# Corrupt records keep their raw text in the `_unparsed` field.
_STRICT_JSON_OPTIONS = """map(
    'allowSingleQuotes', 'false',
    'allowNonNumericNumbers', 'false',
    'columnNameOfCorruptRecord', '_unparsed'
)"""

_SENTINEL = secrets.token_hex(8)


def may_have_field(payload: str, field: str) -> Column:
    """Return a cheap raw-byte prefilter that is false only if the payload cannot contain `field`.

    A JSON key made of ASCII letters appears either literally or with Unicode escapes.
    """
    text = col(payload).cast("string")
    return text.contains(f'"{field}"') | text.contains("\\u00")


def parse_json_fields(payload: str, fields: Sequence[str]) -> Column:
    """Parse `fields` of a UTF-8 JSON object as strings; non-string values become compact JSON."""
    text = f"string({payload})"
    return expr(
        f"if(is_valid_utf8({text}), {_from_json_sql(text, _build_schema_ddl(fields))}, NULL)"
    )


def parse_json_map(payload: str) -> Column:
    """Parse a JSON object into a string map. Only meaningful when `is_malformed` is false."""
    return expr(
        f"from_json(string({payload}), 'MAP<STRING, STRING>', {_STRICT_JSON_OPTIONS})"
    )


def is_malformed(record: str) -> Column:
    """Check whether a `parse_json_fields` record came from anything other than a JSON object."""
    return expr(f"{record} IS NULL OR {record}._unparsed IS NOT NULL")


def is_int32(text: str) -> Column:
    """Check whether `text` is a 32-bit integer written in digits; false for null."""
    return expr(_is_int32_sql(text))


def has_invalid_number(record: str, fields: Sequence[str]) -> Column:
    """Check whether any of the record's `fields` is non-null and not a valid 32-bit integer."""
    return expr(
        " OR ".join(_is_invalid_number_sql(f"{record}.{field}") for field in fields)
    )


def cast_numeric_fields(
    record: str, fields: Sequence[str], sql_type: str = "INT"
) -> list[Column]:
    """Cast the record's `fields` to numeric columns, defaulting null and missing values to 0."""
    return [
        expr(f"coalesce(try_cast({record}.{f} AS {sql_type}), 0) AS {f}")
        for f in fields
    ]


def parse_json_array(
    text: str, texts: Sequence[str], numbers: Sequence[str] = ()
) -> Column:
    """Parse `text` as an array of structs with string fields `texts` and integer fields `numbers`.

    At least one string field is required. Returns null unless `text` is a JSON array of objects
    with no invalid numbers. Most arrays have unquoted numbers and need only one typed parse; those
    that fail it are reparsed as strings to distinguish quoted numbers from invalid ones.
    """

    def build_parse_sql(schema_ddl: str, is_invalid: str) -> str:
        # Placing the input between two sentinel arrays rejects a bare object instead of wrapping it.
        # Input that closes or reopens the wrapper loses a sentinel and cannot forge a replacement.
        sentinel_array = f'[{{"{texts[0]}":"{_SENTINEL}"}}]'
        wrapped = f"""concat('{{"items":[{sentinel_array},', {text}, ',{sentinel_array}]}}')"""
        parsed = _from_json_sql(wrapped, f"items ARRAY<ARRAY<STRUCT<{schema_ddl}>>>")
        sentinel_checks = (
            f"get(get(it.items, {index}), 0).{texts[0]} = '{_SENTINEL}'"
            for index in (0, 2)
        )
        all_items_valid = (
            f"NOT exists(get(it.items, 1), item -> item IS NULL OR {is_invalid})"
        )
        is_valid = " AND ".join(
            ["it._unparsed IS NULL", *sentinel_checks, all_items_valid]
        )
        # Bind the parsed value by transforming a one-element array, so it is evaluated only once.
        return f"transform(array({parsed}), it -> if({is_valid}, it.items[1], NULL))[0]"

    typed_schema = _build_schema_ddl(texts, numbers)
    typed_sql = build_parse_sql(typed_schema, "false")
    if not numbers:
        return expr(typed_sql)
    values = ", ".join(f"item.{field}" for field in numbers)
    any_invalid = (
        f"exists(array({values}), number -> {_is_invalid_number_sql('number')})"
    )
    fallback_sql = build_parse_sql(_build_schema_ddl([*texts, *numbers]), any_invalid)
    coalesced_sql = (
        f"coalesce({typed_sql}, CAST({fallback_sql} AS ARRAY<STRUCT<{typed_schema}>>))"
    )
    return expr(f"if({text} IS NULL, NULL, {coalesced_sql})")


def _from_json_sql(text: str, schema_ddl: str) -> str:
    return (
        f"from_json({text}, '{schema_ddl}, _unparsed STRING', {_STRICT_JSON_OPTIONS})"
    )


def _build_schema_ddl(texts: Sequence[str], numbers: Sequence[str] = ()) -> str:
    return ", ".join(
        [f"`{name}` STRING" for name in texts] + [f"`{name}` INT" for name in numbers]
    )


def _is_int32_sql(text: str) -> str:
    """Validate format and range with a cast; the trim rejects spaces and plus signs it allows."""
    return f"(try_cast({text} AS INT) IS NOT NULL AND trim(LEADING '-0123456789' FROM {text}) = '')"


def _is_invalid_number_sql(text: str) -> str:
    return f"({text} IS NOT NULL AND NOT {_is_int32_sql(text)})"
