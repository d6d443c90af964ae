"""Repair known producer errors in supply messages."""

import string
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    map_contains_key,
    map_filter,
    map_values,
    size,
    translate,
    trim,
    when,
)

from epitally.functions import payload
from epitally.operators import decode
from epitally.schemas import PURCHASED

# Maps category aliases to canonical labels, here "purchased" in Traditional Chinese.
CATEGORY_CORRECTIONS = {"採購": PURCHASED.label}


def inspect_repaired(
    messages: DataFrame,
    corrections: Mapping[str, str] = CATEGORY_CORRECTIONS,
    key_length: int | None = None,
) -> DataFrame:
    """Repair and validate each message, adding its movement and any remaining reject `reason`.

    A missing field falls back to its unique ASCII case-insensitive match. The category is trimmed
    and then mapped through `corrections`. Commas are removed from the count.
    """
    parsed = messages.withColumns(
        {
            "sent": payload.parse_json_fields("value", ["name"]),
            "members": payload.parse_json_map("value"),
        }
    )
    category = trim(_field("from"))
    corrected = [
        when(category == alias, canonical) for alias, canonical in corrections.items()
    ]
    repaired = (
        col("sent")
        .withField("name", _field("name"))
        .withField("from", coalesce(*corrected, category))
        .withField("count", translate(_field("count"), ",", ""))
    )
    inspected = decode.validate_parsed_movements(
        parsed.withColumn("sent", repaired).drop("members")
    )
    return decode.validate_item_names(inspected, key_length)


def _field(name: str) -> Column:
    """Return JSON field `name` if present, even if null, else its unique case-insensitive match."""

    def matches_ignoring_case(key: Column, _value: Column) -> Column:
        return translate(key, string.ascii_uppercase, string.ascii_lowercase) == name

    members = col("members")
    matching_values = map_values(map_filter(members, matches_ignoring_case))
    exact_match = when(map_contains_key(members, name), members[name])
    return exact_match.when(size(matching_values) == 1, matching_values[0])
