"""Strict JSON parsing on top of `from_json`, and JSON serialization."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    coalesce,
    concat,
    concat_ws,
    from_json,
    ifnull,
    json_array_length,
    lit,
    map_entries,
    regexp_replace,
    schema_of_variant,
    substr,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from rivalgauge.functions.arrays import deduplicate_by_key, let

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damaged",
}
_STRING = r'(?s)"((?:[^"\\]++|\\.)*+"?)'
_STRING_MARKER = "_"


def parse_strict_json(text: Column, schema: str) -> Column:
    """Parse exactly one JSON value matching the DDL `schema`, or return null.

    If an object has duplicate keys, only the last value must match the schema. `from_json` also
    rejects mismatches in overridden values, so rejected input is parsed again without them. A
    parsed map may still contain duplicate keys, with the final value last.
    """
    # Prefix JSON strings with a marker to distinguish them from other values parsed as strings.
    marked = regexp_replace(text, _STRING, f'"{_STRING_MARKER}$1')
    deduplicated = let(
        _parse_or_null(marked, "string"),
        lambda raw: _deduplicate_keys(raw, DataType.fromDDL(schema)),
    )
    # Only a single value is valid both as one array element here and as an object member
    # in `_parse_or_null`.
    is_single_value = json_array_length(_wrap_text("[", text, ",0]")) == 2
    return when(
        is_single_value,
        coalesce(_parse_or_null(text, schema), _parse_or_null(deduplicated, schema)),
    )


def _parse_or_null(text: Column, schema: str) -> Column:
    """Parse JSON, returning null unless the entire value matches `schema`.

    `from_json` returns partial results, so wrap the value in a struct with a corrupt record column.
    """
    wrapped = _wrap_text('{"value":', text, "}")
    parsed = from_json(wrapped, f"value {schema}, damaged string", _STRICT_JSON_OPTIONS)
    return let(parsed, lambda record: when(record["damaged"].isNull(), record["value"]))


def _deduplicate_keys(raw: Column, schema: DataType) -> Column:
    """Rebuild marked JSON as plain JSON, keeping each key's last value to the depth of `schema`."""
    leaf_json = when(raw.startswith(_STRING_MARKER), _strip_marker(raw)).otherwise(
        ifnull(raw, lit("null"))
    )
    if isinstance(schema, ArrayType):
        items = from_json(raw, "array<string>")
        brackets = "[]"
        parts = transform(
            items, lambda item: _deduplicate_keys(item, schema.elementType)
        )
    elif isinstance(schema, MapType):

        def serialize_entry(entry: Column) -> Column:
            value = _deduplicate_keys(entry["value"], schema.valueType)
            return concat_ws(":", _strip_marker(entry["key"]), value)

        entries = map_entries(from_json(raw, "map<string, string>"))
        brackets = "{}"
        parts = transform(deduplicate_by_key(entries, "key"), serialize_entry)
    elif isinstance(schema, StructType):

        def serialize_fields(record: Column) -> Column:
            values = {
                field.name: _deduplicate_keys(
                    record[_STRING_MARKER + field.name], field.dataType
                )
                for field in schema
            }
            return array(*(concat(lit(f'"{name}":'), values[name]) for name in values))

        marked_schema = ", ".join(
            f"{_STRING_MARKER}{name} string" for name in schema.names
        )
        brackets = "{}"
        parts = let(from_json(raw, marked_schema), serialize_fields)
    else:
        return leaf_json
    rebuilt_json = _wrap_text(brackets[0], array_join(parts, ","), brackets[1])
    return when(raw.startswith(brackets[0]), rebuilt_json).otherwise(leaf_json)


def _strip_marker(text: Column) -> Column:
    return json_string(substr(text, lit(len(_STRING_MARKER) + 1)))


def _wrap_text(prefix: str, text: Column, suffix: str) -> Column:
    return concat(lit(prefix), text, lit(suffix))


def json_string(text: Column | str) -> Column:
    """Serialize text as a quoted JSON string, or as JSON `null` if it is null."""
    return btrim(to_json(array(text)), lit("[]"))


def is_text_or_null(value: Column) -> Column:
    """Check whether a `variant` is a JSON string, a JSON null or missing."""
    return value.isNull() | schema_of_variant(value).isin("STRING", "VOID")
