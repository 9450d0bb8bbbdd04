"""Encode and decode the TSV format used by database bulk loaders such as PostgreSQL's ``COPY``."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, DataType, StringType, StructType

from rowferry.functions.columns import named

SEPARATOR = "\t"
BACKSLASH = "\\"
NULL_FIELD = "\\N"
BYTES_PREFIX = "\\x"
# Escape sequences for field and line delimiters.
ESCAPES = {"\t": "\\t", "\n": "\\n", "\r": "\\r"}


def encode_line(schema: StructType) -> Column:
    """Encode a row as one TSV line whose fields round-trip losslessly through `decode_field`."""
    return F.concat_ws(
        SEPARATOR,
        *(_encode_field(named(field.name), field.dataType) for field in schema),
    )


def split_line(line: Column, n_fields: int) -> Column:
    """Split a line into fields without unescaping. The read fails unless there are ``n_fields``."""
    fields = F.split(line, SEPARATOR)
    field_count_error = F.raise_error(
        f"a line does not have {n_fields} tab-separated fields"
    )
    return F.when(F.size(fields) == n_fields, fields).otherwise(field_count_error)


def decode_field(field: Column, data_type: DataType) -> Column:
    """Decode one escaped field into a value of ``data_type``."""
    if isinstance(data_type, StringType):
        value = _unescape(field)
    elif isinstance(data_type, BinaryType):
        value = F.to_binary(F.substring_index(field, BYTES_PREFIX, -1), F.lit("hex"))
    else:
        value = field.cast(data_type)
    return F.when(field != NULL_FIELD, value)


def _encode_field(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StringType):
        text = _escape(value)
    elif isinstance(data_type, BinaryType):
        text = _escape(F.concat(F.lit(BYTES_PREFIX), F.hex(value)))
    elif isinstance(data_type, AtomicType):
        text = value.cast("string")
    else:
        raise TypeError(
            f"{data_type.simpleString()} has no lossless form in tab-separated text"
        )
    return F.coalesce(text, F.lit(NULL_FIELD))


def _escape(text: Column) -> Column:
    text = F.replace(text, F.lit(BACKSLASH), F.lit(BACKSLASH * 2))
    for character, escape in ESCAPES.items():
        text = F.replace(text, F.lit(character), F.lit(escape))
    return text


def _unescape(text: Column) -> Column:
    def unescape_segment(segment: Column) -> Column:
        for character, escape in ESCAPES.items():
            segment = F.replace(segment, F.lit(escape), F.lit(character))
        return segment

    # Split on escaped backslashes first, so the second backslash cannot start an escape sequence.
    segments = F.split(text, r"\\\\")
    unescaped = F.array_join(F.transform(segments, unescape_segment), BACKSLASH)
    return F.when(text.contains(BACKSLASH), unescaped).otherwise(text)
