"""Serialise rows as JSON objects and strictly decode them against declared column types."""

import json
import math
import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
    VarcharType,
)

from rowferry.batches import register_pickle_by_value, values_of
from rowferry.functions.columns import named

# By default, Spark omits null fields and truncates timestamps to milliseconds.
LOSSLESS_JSON = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# The JSON value types, as reported by `schema_of_variant`, that each column type accepts.
_ACCEPTED_VARIANT_TYPES = {
    IntegralType: ["BIGINT"],
    FractionalType: ["BIGINT", "DECIMAL", "DOUBLE"],
    BooleanType: ["BOOLEAN"],
    (StringType, VarcharType, DateType, TimestampType, TimestampNTZType): ["STRING"],
}
# Spark's parser allows up to 1,000 digits or nesting levels, so shorter lines are within limits.
_SAFE_PARSE_LENGTH = 1000
_JSON_TOKEN_PATTERN = r'(?s)"[^"\\]*(?:\\.[^"\\]*)*"?|[][{}]|[^][{}"]+'


def to_json_record(columns: Sequence[str]) -> Column:
    """Serialise columns as a single-line JSON object keyed by column name, including nulls."""
    return F.to_json(F.struct(*map(named, columns)), LOSSLESS_JSON)


def fit_to_parser_limits(line: Column, field_names: Sequence[str]) -> Column:
    """Prune valid objects that exceed Spark's parser limits to ``field_names``; keep other lines.

    Spark rejects very long numbers, names and strings, and very deep nesting. Only long lines that
    it rejects fall back to strict parsing in Python, which has no such limits.
    """

    def prune_lines(lines: pa.Array) -> pa.Array:
        return pa.array(
            [text and _prune_json(text, field_names) for text in values_of(lines)],
            pa.string(),
        )

    needs_fallback = (F.octet_length(line) >= _SAFE_PARSE_LENGTH) & parse_with_sentinel(
        line
    ).isNull()
    return F.coalesce(
        F.arrow_udf(prune_lines, "string")(F.when(needs_fallback, line)), line
    )


def _prune_json(line: str, field_names: Sequence[str]) -> str | None:
    """Keep only ``field_names``, replacing nested values and overflowing numbers with ``[]``.

    Return None unless the line is exactly one strictly valid JSON object.
    """
    parse_number = _parse_bounded_number
    # int() rejects NaN and Infinity, which Python's parser would otherwise accept.
    decoder = json.JSONDecoder(
        parse_int=parse_number, parse_float=parse_number, parse_constant=int
    )
    # Parse each array or object separately as it closes, to avoid recursion on deep nesting.
    stack, root = [[]], None
    for token in re.findall(_JSON_TOKEN_PATTERN, line):
        if token in ("[", "{"):
            stack.append([])
        stack[-1].append(token)
        if token in ("]", "}") and len(stack) > 1:
            try:
                root = decoder.decode("".join(stack.pop()))
            except ValueError:
                return None
            stack[-1].append("[]")
    is_single_value = len(stack) == 1 and "".join(stack[0]).strip(" \t\r\n") == "[]"
    if not (is_single_value and isinstance(root, dict)):
        return None
    return json.dumps({name: root.get(name) for name in field_names})


def _parse_bounded_number(text: str) -> int | float | list:
    if math.isinf(float(text)):
        return []
    return int(text) if text.lstrip("-").isdigit() else float(text)


def parse_with_sentinel(line: Column) -> Column:
    """Parse ``[line, sentinel]`` as a variant, returning null if it is not strictly valid JSON.

    Spark's parser stops after the first value and would accept trailing text. The sentinel is a
    string as long as the whole line, so the line cannot contain it. It is therefore the second
    element only if the line is exactly one value.
    """
    return F.try_parse_json(
        F.concat(F.lit("["), line, F.lit(',"'), _sentinel(line), F.lit('"]'))
    )


def extract_single_object(parsed: Column, line: Column) -> Column:
    """Return the line's members as a map, or null unless the line is exactly one JSON object."""
    is_single_value = F.try_variant_get(parsed, "$[1]", "string") == _sentinel(line)
    return F.when(
        is_single_value, F.try_variant_get(parsed, "$[0]", "map<string,variant>")
    )


def has_value(members: Column, name: str) -> Column:
    """Check that a member with this exact name exists and is not JSON null. Never returns null."""
    member = F.try_element_at(members, F.lit(name))
    return member.isNotNull() & ~F.is_variant_null(member)


def decode_member(members: Column, field: StructField) -> Column:
    """Decode the member named exactly ``field.name``; return null if missing, null or incompatible.

    Values are never coerced: a quoted number is invalid for a numeric column, ``1.0`` for an
    integer column, and a string longer than ``n`` for ``varchar(n)``.
    """
    member = F.try_element_at(members, F.lit(field.name))
    variant_type = F.substring_index(F.schema_of_variant(member), "(", 1)
    is_accepted = variant_type.isin(_accepted_variant_types(field.dataType))
    if not isinstance(field.dataType, VarcharType):
        return F.when(is_accepted, member.try_cast(field.dataType))
    text = member.try_cast("string")
    return F.when(is_accepted & (F.length(text) <= field.dataType.length), text)


def _sentinel(line: Column) -> Column:
    return F.repeat(F.lit("x"), F.octet_length(line))


def _accepted_variant_types(data_type: DataType) -> list[str]:
    for column_types, variant_types in _ACCEPTED_VARIANT_TYPES.items():
        if isinstance(data_type, column_types):
            return variant_types
    raise TypeError(
        f"JSON members cannot be checked against {data_type.simpleString()}"
    )


register_pickle_by_value(__name__)
