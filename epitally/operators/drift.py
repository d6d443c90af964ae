"""Detect schema drift, since decoding ignores unknown fields and reads missing ones as zero."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    concat,
    create_map,
    inline,
    is_valid_utf8,
    isnotnull,
    lit,
    map_entries,
    schema_of_variant,
    sort_array,
    struct,
    substring_index,
    transform,
    transform_values,
    try_element_at,
    try_parse_json,
    when,
)

from epitally.functions.dates import utc_date
from epitally.operators.joins import broadcast_if_small
from epitally.storage import checkpoint

# Maps Spark variant type name prefixes to JSON types. All other types are numbers.
_JSON_TYPE_NAMES = {
    "VOID": "null",
    "BOOLEAN": "boolean",
    "STRING": "string",
    "ARRAY": "array",
    "OBJECT": "object",
}


def profile_fields(log: DataFrame, declared_fields: Sequence[str]) -> DataFrame:
    """Count the log's JSON objects per UTC day, top-level field and JSON type (`kind`).

    A declared field missing from a message has the kind "absent". `share` is the fraction of that
    day's objects, and `first_date` is the first day the field appeared with that kind. Duplicate
    rows are counted once.
    """
    text = col("value").cast("string")
    field_map = when(is_valid_utf8(text), try_parse_json(text)).try_cast(
        "map<string, variant>"
    )
    message_schema = sort_array(
        map_entries(transform_values(field_map, _json_type))
    ).alias("shape")
    # Most messages share a few schemas, so aggregate by schema before exploding into fields.
    schema_counts = checkpoint(
        log.select(
            "partition",
            "offset",
            utc_date("timestamp").alias("sent_date"),
            message_schema,
        )
        .distinct()
        .groupBy("sent_date", "shape")
        .count()
    ).filter(isnotnull("shape"))
    daily_totals = schema_counts.groupBy("sent_date").agg(
        F.sum("count").alias("objects")
    )

    absent_fields = transform(
        array_except(lit(list(declared_fields)), col("shape.key")),
        lambda field: struct(field.alias("key"), lit("absent").alias("value")),
    )
    fields = inline(concat("shape", absent_fields)).alias("field", "kind")
    return (
        schema_counts.select("sent_date", "count", fields)
        .groupBy("sent_date", "field", "kind")
        .agg(F.sum("count").alias("messages"))
        .join(broadcast_if_small(daily_totals), "sent_date")
        .select(
            "sent_date",
            "field",
            "kind",
            col("field").isin(list(declared_fields)).alias("declared"),
            "messages",
            (col("messages") / col("objects")).alias("share"),
            F.min("sent_date")
            .over(Window.partitionBy("field", "kind"))
            .alias("first_date"),
        )
    )


def _json_type(_field: Column, value: Column) -> Column:
    type_map = create_map(
        *(lit(text) for pair in _JSON_TYPE_NAMES.items() for text in pair)
    )
    type_name = substring_index(schema_of_variant(value), "<", 1)
    return coalesce(try_element_at(type_map, type_name), lit("number"))
