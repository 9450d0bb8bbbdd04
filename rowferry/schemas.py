"""Schema parsing and enforcement with the semantics of a positional SQL insert."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    MapType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)
from pyspark.sql.types import StringType, StructField, StructType, VarcharType

from rowferry.functions.columns import any_of, named
from rowferry.functions.json_records import LOSSLESS_JSON

Schema = StructType | str

# Spark casts between types within each of these families even when the cast is lossy.
_TYPE_FAMILIES = [NumericType, (DateType, TimestampType, TimestampNTZType)]
# By default, Spark's JSON parser rejects strings over 20 million characters; its writer does not.
_STRICT_JSON_OPTIONS = {"mode": "FAILFAST", "maxStringLen": str(2**31 - 1)}


def parse_schema(schema: Schema) -> StructType:
    """Build a nullable schema from a StructType or DDL such as ``id bigint, name varchar(100)``."""
    parsed = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return StructType(
        [StructField(field.name, field.dataType) for field in parsed]
    ).toNullable()


def get_length_limits(schema: Schema) -> dict[str, int]:
    """Return the maximum length, in code points, of each ``varchar(n)`` column."""
    return {
        field.name: field.dataType.length
        for field in parse_schema(schema)
        if isinstance(field.dataType, VarcharType)
    }


def strip_length_limits(schema: Schema) -> StructType:
    """Return the schema used during processing, with ``varchar(n)`` columns as plain strings."""
    return StructType(
        [
            (
                StructField(field.name, StringType())
                if isinstance(field.dataType, VarcharType)
                else field
            )
            for field in parse_schema(schema)
        ]
    )


def drop_field(schema: StructType, name: str) -> StructType:
    """Return ``schema`` without the named field."""
    if name not in schema.names:
        raise ValueError(f"there is no column {name!r} among {schema.names}")
    return StructType([field for field in schema if field.name != name])


def stored_length(field: StructField) -> Column:
    """Return the length, in code points, of a column's value when stored as text."""
    value = named(field.name)
    return F.length(
        F.to_json(value, LOSSLESS_JSON) if is_nested(field.dataType) else value
    )


def enforce_length_limits(
    value: Column, source_schema: StructType, target_schema: StructType
) -> Column:
    """Wrap ``value`` to raise an error for rows that exceed a length limit. Never truncates."""
    for name, limit in get_length_limits(target_schema).items():
        error = F.raise_error(f"a value of {name} is longer than {limit} characters")
        value = F.when(stored_length(source_schema[name]) > limit, error).otherwise(
            value
        )
    return value


def is_nested(data_type: DataType) -> bool:
    """Return whether the type is an array, map or struct."""
    return isinstance(data_type, (ArrayType, MapType, StructType))


def is_lossy_cast(
    value: Column, from_type: DataType, to_type: DataType
) -> Column | None:
    """Flag values the cast would round, truncate or overflow; return None if no check applies."""
    checks = []
    if from_type != to_type and any(
        isinstance(from_type, f) and isinstance(to_type, f) for f in _TYPE_FAMILIES
    ):
        checks = [~value.try_cast(to_type).try_cast(from_type).eqNullSafe(value)]
    elif isinstance(from_type, StructType) and isinstance(to_type, StructType):
        common_names = [name for name in from_type.names if name in to_type.names]
        checks = [
            is_lossy_cast(value[n], from_type[n].dataType, to_type[n].dataType)
            for n in common_names
        ]
    elif isinstance(from_type, ArrayType) and isinstance(to_type, ArrayType):
        checks = [_any_lossy_cast(value, from_type.elementType, to_type.elementType)]
    elif isinstance(from_type, MapType) and isinstance(to_type, MapType):
        checks = [
            _any_lossy_cast(F.map_keys(value), from_type.keyType, to_type.keyType),
            _any_lossy_cast(
                F.map_values(value), from_type.valueType, to_type.valueType
            ),
        ]
    checks = [check for check in checks if check is not None]
    return any_of(checks) if checks else None


def _any_lossy_cast(
    items: Column, from_type: DataType, to_type: DataType
) -> Column | None:
    if is_lossy_cast(F.get(items, 0), from_type, to_type) is None:
        return None
    return F.exists(items, lambda item: is_lossy_cast(item, from_type, to_type))


def convert_json_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Convert between nested columns and JSON strings to match ``schema`` by position."""
    converted = {}
    for source_field, target_field in zip(df.schema, strip_length_limits(schema)):
        if is_nested(source_field.dataType) and target_field.dataType == StringType():
            converted[source_field.name] = F.to_json(
                named(source_field.name), LOSSLESS_JSON
            )
        elif is_nested(target_field.dataType) and source_field.dataType == StringType():
            converted[source_field.name] = F.from_json(
                named(source_field.name), target_field.dataType, _STRICT_JSON_OPTIONS
            )
    return df.withColumns(converted) if converted else df


def cast_by_position(df: DataFrame, schema: StructType) -> DataFrame:
    """Rename and cast the columns of ``df`` to match ``schema`` by position.

    A column count mismatch or an incompatible type fails immediately, before anything is written.
    A value that is too long, or that the cast would round or truncate, fails at write time.
    Nested values are serialized to JSON for string columns and parsed from JSON for nested columns.
    """
    if len(df.columns) != len(schema):
        raise ValueError(f"cannot write the columns {df.columns} into {schema.names}")
    renamed_df = convert_json_columns(df.toDF(*schema.names), schema)
    cast_checks = {}
    for source_field, target_field in zip(renamed_df.schema, schema):
        is_lossy = is_lossy_cast(
            named(source_field.name), source_field.dataType, target_field.dataType
        )
        if is_lossy is not None:
            message = f"a value of {source_field.name} does not fit {target_field.dataType.simpleString()}"
            cast_checks[source_field.name] = F.when(
                is_lossy, F.raise_error(message)
            ).otherwise(named(source_field.name))
    typed_df = (renamed_df.withColumns(cast_checks) if cast_checks else renamed_df).to(
        strip_length_limits(schema)
    )
    length_checks = {
        name: enforce_length_limits(
            named(name), typed_df.schema, StructType([schema[name]])
        )
        for name in get_length_limits(schema)
    }
    return typed_df.withColumns(length_checks) if length_checks else typed_df
