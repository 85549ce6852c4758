"""Strict parsing of JSON stored in string columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    coalesce,
    concat,
    expr,
    from_json,
    is_variant_null,
    lit,
    map_entries,
    map_filter,
    map_from_entries,
    map_keys,
    reverse,
    schema_of_variant,
    size,
    substring_index,
    transform,
    try_element_at,
    when,
)

from trackflow.functions import ColumnOrName

NUMBER = "NUMBER"
STRING = "STRING"
OTHER = "OTHER"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_SENTINEL = "end of the checked text"


def parse_json(text: ColumnOrName, schema: str) -> Column:
    """Parse standard JSON with the given schema; fields that don't match it become null."""
    return from_json(text, schema, _STRICT_JSON_OPTIONS)


def is_json_object(text: ColumnOrName) -> Column:
    """Check whether the entire string is a single well-formed JSON object. Never returns null.

    Spark stops parsing after the first value and ignores trailing content. To catch that, the string is parsed as
    the first element of an array and is valid only if an appended sentinel is parsed as the second.
    """
    wrapped = concat(lit("["), text, lit(f',{{"{_END_SENTINEL}":true}}]'))
    expected = expr(
        f"array(named_struct('{_END_SENTINEL}', boolean(null)), named_struct('{_END_SENTINEL}', true))"
    )
    return parse_json(wrapped, f"array<struct<`{_END_SENTINEL}`: boolean>>").eqNullSafe(
        expected
    )


def value_kind(value: Column) -> Column:
    """Classify a variant as NUMBER, STRING or OTHER; return null for a JSON null."""
    kind_by_type = expr(
        f"map('STRING', '{STRING}', 'BIGINT', '{NUMBER}', 'DECIMAL', '{NUMBER}', 'DOUBLE', '{NUMBER}',"
        f" 'BOOLEAN', '{OTHER}', 'ARRAY', '{OTHER}', 'OBJECT', '{OTHER}')"
    )
    type_name = substring_index(
        substring_index(schema_of_variant(value), "<", 1), "(", 1
    )
    return try_element_at(kind_by_type, type_name)


def string_value(value: Column) -> Column:
    """Return the decoded value of a variant that holds a JSON string, or null for any other type."""
    return when(schema_of_variant(value) == STRING, value.try_cast("string"))


def members(text: ColumnOrName) -> Column:
    """Parse a JSON object's non-null top-level fields into a map of variants, or null if it isn't a valid object.

    For duplicate keys, the last value is used.
    """

    def drop_duplicates_and_nulls(fields: Column) -> Column:
        keys = map_keys(fields)
        last_entry_per_key = F.filter(
            reverse(map_entries(fields)),
            lambda entry, i: array_position(reverse(keys), entry["key"]) == i + 1,
        )
        has_duplicates = size(array_distinct(keys)) < size(keys)
        deduplicated = when(
            has_duplicates, map_from_entries(last_entry_per_key)
        ).otherwise(fields)
        return map_filter(deduplicated, lambda _, value: ~is_variant_null(value))

    # Transforming a one-element array binds the map to a lambda variable, so the JSON is parsed only once.
    parsed = array(parse_json(text, "map<string, variant>"))
    return when(is_json_object(text), transform(parsed, drop_duplicates_and_nulls)[0])


def parse_nested_array(
    text: ColumnOrName, outer_field: str, inner_field: str, element_schema: str
) -> Column:
    """Parse the array at ``outer_field.inner_field`` using ``element_schema``; return null if there is no such array.

    A single non-object element makes Spark return null for the whole array. Only in that case, fall back to parsing
    each element separately, which preserves the valid elements and their positions.
    """
    parsed_array = parse_json(
        text, f"{outer_field} struct<{inner_field}: array<{element_schema}>>"
    )[outer_field][inner_field]
    raw_elements = parse_json(
        text, f"{outer_field} struct<{inner_field}: array<string>>"
    )[outer_field][inner_field]
    return coalesce(
        parsed_array,
        transform(raw_elements, lambda item: parse_json(item, element_schema)),
    )
