"""Column expressions for JSON Schema validation and canonical JSON serialisation.

Values are Spark variants. A variant keeps object keys sorted and has a single representation for
each string and number, so equal values produce identical `to_json` output.
"""

import json
from collections.abc import Iterator, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    char_length,
    concat,
    flatten,
    lit,
    map_contains_key,
    map_keys,
    parse_json,
    size,
    struct,
    to_json,
    transform,
    try_element_at,
    when,
)

from epitally.llm.expressions import let

_ANNOTATION_KEYWORDS = {
    "title",
    "description",
    "default",
    "examples",
    "format",
    "$schema",
    "$comment",
}
_STRUCTURAL_KEYWORDS = {
    "type",
    "enum",
    "pattern",
    "required",
    "properties",
    "additionalProperties",
    "items",
}

# Maps each min/max keyword to (the JSON type it applies to, whether it is a lower bound).
_BOUND_KEYWORDS = {
    "minimum": ("number", True),
    "maximum": ("number", False),
    "minLength": ("string", True),
    "maxLength": ("string", False),
    "minItems": ("array", True),
    "maxItems": ("array", False),
}

# Patterns that identify a JSON type from the first character of the serialised value.
_TYPE_PREFIX_PATTERNS = {
    "object": r"^\{",
    "array": r"^\[",
    "string": '^"',
    "boolean": "^[tf]",
    "null": "^n",
    "number": r"^[-\d]",
}


def to_canonical_json(**fields: Column) -> Column:
    """Serialise `fields` as a compact JSON object with sorted keys, omitting SQL nulls."""
    members = (fields[name].alias(name) for name in sorted(fields))
    return to_json(struct(*members), {"ignoreNullFields": "true"})


def find_schema_violations(value: Column, schema: Mapping, path: str = "$") -> Column:
    """Validate a variant against `schema`, returning an array of violations like `type:$.days`.

    Unsupported keywords raise `ValueError` instead of being silently ignored.
    """
    unsupported = (
        schema.keys()
        - _ANNOTATION_KEYWORDS
        - _STRUCTURAL_KEYWORDS
        - _BOUND_KEYWORDS.keys()
    )
    if unsupported or not isinstance(schema.get("additionalProperties", True), bool):
        raise ValueError(
            f"unsupported in a schema: {sorted(unsupported) or 'additionalProperties'}"
        )
    value_violations = [
        when(is_violated, f"{keyword}:{path}")
        for keyword, is_violated in _iter_value_checks(value, schema)
    ]
    violations = [array_compact(array(*value_violations).cast("array<string>"))]
    if schema.keys() & {"required", "properties", "additionalProperties"}:
        members = value.try_cast("map<string, variant>")
        violations.append(
            let(members, lambda obj: _find_property_violations(obj, schema, path))
        )
    if "items" in schema:
        item_violations = transform(
            _items(value),
            lambda item: find_schema_violations(item, schema["items"], f"{path}[]"),
        )
        violations.append(array_distinct(flatten(item_violations)))
    return flatten(array_compact(array(*violations)))


def _iter_value_checks(value: Column, schema: Mapping) -> Iterator[tuple[str, Column]]:
    """Yield `(keyword, is_violated)` for each keyword that constrains the value as a whole."""
    if "type" in schema:
        type_names = (
            [schema["type"]] if isinstance(schema["type"], str) else schema["type"]
        )
        yield "type", ~reduce(
            or_, (_has_type(value, type_name) for type_name in type_names)
        )
    if "enum" in schema:
        allowed = [
            to_json(parse_json(lit(json.dumps(option)))) for option in schema["enum"]
        ]
        yield "enum", ~to_json(value).isin(allowed)
    if "pattern" in schema:
        unmatched = ~value.try_cast("string").rlike(schema["pattern"])
        yield "pattern", _has_type(value, "string") & unmatched
    for keyword, (type_name, is_lower_bound) in _BOUND_KEYWORDS.items():
        if keyword in schema:
            operand = _bound_operand(value, type_name)
            bound = schema[keyword]
            out_of_bounds = operand < bound if is_lower_bound else operand > bound
            yield keyword, _has_type(value, type_name) & out_of_bounds


def _find_property_violations(members: Column, schema: Mapping, path: str) -> Column:
    """Return an object's property violations. A non-object has null `members` and reports none."""
    properties = schema.get("properties", {})
    violations = [
        when(~map_contains_key(members, name), array(lit(f"required:{path}.{name}")))
        for name in schema.get("required", ())
    ]
    for name, subschema in properties.items():
        member = try_element_at(members, lit(name))
        violations.append(
            when(
                member.isNotNull(),
                find_schema_violations(member, subschema, f"{path}.{name}"),
            )
        )
    if not schema.get("additionalProperties", True):
        extra_keys = array_except(
            map_keys(members), lit(list(properties)).cast("array<string>")
        )
        prefix = lit(f"additionalProperties:{path}.")
        violations.append(transform(extra_keys, lambda name: concat(prefix, name)))
    return flatten(array_compact(array(*violations).cast("array<array<string>>")))


def _has_type(value: Column, type_name: str) -> Column:
    if type_name == "integer":
        return _has_type(value, "number") & (value.try_cast("double") % 1 == 0)
    return to_json(value).rlike(_TYPE_PREFIX_PATTERNS[type_name])


def _bound_operand(value: Column, type_name: str) -> Column:
    if type_name == "number":
        return value.try_cast("double")
    return (
        char_length(value.try_cast("string"))
        if type_name == "string"
        else size(_items(value))
    )


def _items(value: Column) -> Column:
    return value.try_cast("array<variant>")
