"""Type mapping between Spark and SQLite, which stores only numbers, text and blobs.

SQLite does not enforce declared types, so lossy conversions on read or write raise an error here.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    TimestampNTZType,
    VarcharType,
)

from rowferry.functions.columns import named
from rowferry.schemas import is_nested

_TYPES_BY_NAME = {
    "TINYINT": ByteType(),
    "SMALLINT": ShortType(),
    "INT": IntegerType(),
    "BOOLEAN": BooleanType(),
    "DATE": DateType(),
    "DATETIME": TimestampNTZType(),
    "TIMESTAMP": TimestampNTZType(),
}
# Other types match by substring, like SQLite's type affinity. The rest, e.g. UUID, map to string.
_TYPES_BY_PATTERN = {
    "INT": LongType(),
    "BLOB": BinaryType(),
    "REAL|FLOA|DOUB|NUMERIC|DECIMAL": DoubleType(),
}
_DDL_TYPE_OVERRIDES = {"string": "TEXT", "binary": "BLOB", "timestamp_ntz": "TIMESTAMP"}
# In columns of any other type, SQLite coerces numeric strings to numbers.
_TEXT_TYPE_PATTERN = re.compile("CHAR|CLOB|TEXT|^$", re.IGNORECASE)
_NUMBER_PATTERN = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"
# Decimal digits that a double and a 64-bit integer are guaranteed to preserve.
_FLOAT_DIGITS, _INTEGER_DIGITS = 15, 18
# Only these formats compare correctly as text against any datetime in years 0 to 9999. Later years
# are prefixed with "Y", which sorts after all digits, instead of Spark's "+", which sorts before.
_DATE_PATTERN = r"(\d{4}|-\d{4,}|Y[1-9]\d{4,})-\d\d-\d\d"
_DATETIME_PATTERNS = {
    DateType(): rf"^{_DATE_PATTERN}$",
    TimestampNTZType(): rf"^{_DATE_PATTERN} \d\d:\d\d:\d\d(\.\d{{1,6}})?$",
}


def to_sqlite_type(dtype: DataType) -> str:
    """Return the SQLite DDL type. Nested types and high-precision fractional decimals use text."""
    if (
        isinstance(dtype, DecimalType)
        and dtype.scale
        and dtype.precision > _FLOAT_DIGITS
    ):
        return f"DECIMAL TEXT({dtype.precision}, {dtype.scale})"
    name = "string" if is_nested(dtype) else dtype.simpleString()
    return _DDL_TYPE_OVERRIDES.get(name, name.upper())


def read_type(declared_type: str) -> DataType:
    """Return the Spark type used to read a column of the declared type."""
    name, type_args = _parse_declared_type(declared_type)
    if type_args and name.startswith(("DECIMAL", "NUMERIC")):
        return DecimalType(*type_args)
    matches = (
        dtype
        for pattern, dtype in _TYPES_BY_PATTERN.items()
        if re.search(pattern, name)
    )
    return _TYPES_BY_NAME.get(name) or next(matches, StringType())


def storage_type(declared_type: str) -> DataType:
    """Return the Spark type whose values fit the declared type and are stored losslessly."""
    dtype, (name, type_args) = read_type(declared_type), _parse_declared_type(
        declared_type
    )
    if isinstance(dtype, DecimalType) and not _TEXT_TYPE_PATTERN.search(name):
        precision = min(
            dtype.precision, _FLOAT_DIGITS if dtype.scale else _INTEGER_DIGITS
        )
        return DecimalType(precision, min(dtype.scale, precision))
    return VarcharType(type_args[0]) if type_args and "CHAR" in name else dtype


def transfer_type(dtype: DataType) -> DataType:
    """Return the type used to transfer values between Spark and SQLite."""
    if dtype in _DATETIME_PATTERNS or isinstance(dtype, DecimalType):
        return StringType()
    return LongType() if dtype == BooleanType() else dtype


def storable(name: str, source_type: DataType, declared_type: str) -> Column:
    """Return column ``name`` with a check that fails on values SQLite cannot store losslessly."""
    value = named(name)
    target_type = read_type(declared_type)
    if target_type in _DATETIME_PATTERNS:
        is_lossy = (
            ~encode_column(name, source_type)
            .cast("string")
            .rlike(_DATETIME_PATTERNS[target_type])
        )
    elif target_type == DoubleType():
        is_lossy = F.isnan(value)
    elif target_type == StringType() and not _TEXT_TYPE_PATTERN.search(declared_type):
        is_lossy = value.rlike(_NUMBER_PATTERN)
    else:
        return value
    return _raise_if_lossy(is_lossy, value, name, declared_type)


def encode_column(name: str, dtype: DataType) -> Column:
    """Convert column ``name`` from ``dtype`` to its `transfer_type`."""
    value = named(name).cast(transfer_type(dtype))
    return (
        F.replace(value, F.lit("+"), F.lit("Y"))
        if dtype in _DATETIME_PATTERNS
        else value
    )


def decode_column(name: str, dtype: DataType) -> Column:
    """Convert column ``name`` from its `transfer_type` to ``dtype``, failing on lossy casts."""
    encoded = named(name)
    if transfer_type(dtype) == dtype:
        return encoded
    if dtype in _DATETIME_PATTERNS:
        value = F.replace(encoded, F.lit("Y"), F.lit("+")).try_cast(dtype)
        is_exact = encoded.rlike(_DATETIME_PATTERNS[dtype])
    else:
        value = encoded.try_cast(dtype)
        is_exact = value.cast("double") == encoded.try_cast("double")
    is_lossy = encoded.isNotNull() & ~(value.isNotNull() & is_exact)
    return _raise_if_lossy(is_lossy, value, name, dtype.simpleString())


def _raise_if_lossy(
    is_lossy: Column, value: Column, name: str, type_name: str
) -> Column:
    error = F.raise_error(f"a value of {name} does not fit {type_name}")
    return F.when(is_lossy, error).otherwise(value).alias(name)


def _parse_declared_type(declared_type: str) -> tuple[str, list[int]]:
    name, _, type_args = declared_type.upper().partition("(")
    return name.strip(), list(map(int, re.findall(r"\d+", type_args)))
