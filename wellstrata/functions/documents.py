"""Parse JSON documents against a schema, treating values of the wrong JSON type as missing.

By default, `from_json` coerces numbers and objects to strings, and returns null for an entire array if one element
is invalid. To avoid this, every JSON string is prefixed with a marker and array elements are parsed individually.
The variant type needs neither workaround, but it decodes text in the JVM's default charset, which may be ASCII.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    from_json,
    lit,
    regexp_replace,
    size,
    struct,
    substr,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from wellstrata.functions.expressions import ColumnOrName, bind

LeafReader = Callable[[Column], Column]

# Prepended to every string, including keys. No other JSON value starts with it when coerced to a string.
_STRING_MARKER = "_"
_JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+"?)'
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false"}
_MIN_BATCHED_FIELDS = 3


def parse_object(
    payload: ColumnOrName, schema: str, leaf: LeafReader = lambda text: text
) -> Column:
    """Parse a JSON object into a struct, returning null for any other payload.

    `schema` is a DDL string whose leaf fields are all strings. Missing arrays become empty arrays, and missing objects
    become structs with every field missing. `leaf` is applied to every string in the result, including nulls.
    """
    marked_json = regexp_replace(payload, _JSON_STRING_PATTERN, f'"{_STRING_MARKER}$1')
    # The parser ignores trailing content after the first value. Wrapping the payload in an array turns that
    # content into a parse error or an extra element.
    values = from_json(
        concat(lit("["), marked_json, lit(",null]")),
        "array<string>",
        _STRICT_JSON_OPTIONS,
    )

    def parse_single_object(elements: Column) -> Column:
        is_object = (size(elements) == 2) & elements[0].startswith("{")
        return when(
            is_object, _parse_element(elements[0], StructType.fromDDL(schema), leaf)
        )

    return bind(values, parse_single_object)


def _parse_element(text: Column, data_type: DataType, leaf: LeafReader) -> Column:
    """Parse an array element that `from_json` returned as a raw string."""
    if isinstance(data_type, StringType):
        return _read(text, data_type, leaf)
    return bind(
        from_json(text, _parsed_type(data_type)),
        lambda value: _read(value, data_type, leaf),
    )


def _parsed_type(data_type: DataType) -> str:
    if isinstance(data_type, StructType):
        fields = (
            f"`{_STRING_MARKER}{field.name}`: {_parsed_type(field.dataType)}"
            for field in data_type
        )
        return f"struct<{', '.join(fields)}>"
    return "array<string>" if isinstance(data_type, ArrayType) else "string"


def _read(value: Column, data_type: DataType, leaf: LeafReader) -> Column:
    """Convert a value from its intermediate type (see `_parsed_type`) to `data_type`."""
    if isinstance(data_type, StructType):
        return _read_object(value, data_type, leaf)
    if isinstance(data_type, ArrayType):
        return coalesce(
            transform(
                value, lambda text: _parse_element(text, data_type.elementType, leaf)
            ),
            array(),
        )
    return leaf(
        when(
            value.startswith(_STRING_MARKER),
            substr(value, lit(len(_STRING_MARKER) + 1)),
        )
    )


def _read_object(value: Column, schema: StructType, leaf: LeafReader) -> Column:
    """Convert a struct, batching string fields into an array so the plan does not repeat `leaf` for each one."""
    string_fields = [
        field.name for field in schema if isinstance(field.dataType, StringType)
    ]

    def build_struct(leaves: Column | None = None) -> Column:
        def read_field(name: str, data_type: DataType) -> Column:
            is_batched = leaves is not None and name in string_fields
            return (
                leaves[string_fields.index(name)]
                if is_batched
                else _read(value[_STRING_MARKER + name], data_type, leaf)
            )

        return struct(
            *(
                read_field(field.name, field.dataType).alias(field.name)
                for field in schema
            )
        )

    if len(string_fields) < _MIN_BATCHED_FIELDS:
        return build_struct()
    string_values = array(*(value[_STRING_MARKER + name] for name in string_fields))
    return bind(
        transform(string_values, lambda text: _read(text, StringType(), leaf)),
        build_struct,
    )
