"""Convert between Python tuples and the Arrow record batches Spark passes to Python code."""

import datetime as dt
import sys
from collections.abc import Iterable, Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def register_pickle_by_value(module_name: str) -> None:
    """Serialise a module's code with each task, so executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def values_of(column: pa.Array) -> list:
    """Convert an Arrow array to a list, mapping nulls to None and preserving integer precision."""
    # For the two most common types, converting via NumPy is many times faster than to_pylist.
    if pa.types.is_string(column.type):
        return column.to_numpy(zero_copy_only=False).tolist()
    if pa.types.is_integer(column.type):
        is_null = column.is_null().to_numpy(zero_copy_only=False)
        return np.where(is_null, None, column.fill_null(0).to_numpy()).tolist()
    return column.to_pylist()


def tuples_of(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Iterate over the rows of a record batch as tuples."""
    return zip(*map(values_of, batch.columns))


def chunked(size: int, items: Iterable) -> Iterator[list]:
    """Yield lists of ``size`` items. The last chunk may be shorter but is never empty."""
    iterator = iter(items)
    while chunk := list(islice(iterator, size)):
        yield chunk


def to_arrow_array(values: Sequence, data_type: pa.DataType) -> pa.Array:
    """Convert values to an Arrow array, raising on a type mismatch or truncation."""
    array = pa.array(values, data_type)
    _check_no_truncation(values, data_type)
    return array


def _check_no_truncation(values: Sequence, data_type: pa.DataType) -> None:
    """Raise TypeError if Arrow would silently drop a fractional part or a time component."""
    non_null_values = (value for value in values if value is not None)
    if pa.types.is_integer(data_type) and set(map(type, values)) - {int, type(None)}:
        if any(value != int(value) for value in non_null_values):
            raise TypeError("a number with a fraction does not fit an integer column")
    elif pa.types.is_date(data_type):
        if any(
            isinstance(value, dt.datetime) and value.time() != dt.time()
            for value in non_null_values
        ):
            raise TypeError("a time of day does not fit a date column")
    elif pa.types.is_map(data_type):
        entries = [entry for value in non_null_values for entry in dict(value).items()]
        _check_no_truncation(
            entries, pa.struct([data_type.key_field, data_type.item_field])
        )
    elif pa.types.is_list(data_type):
        _check_no_truncation(
            [item for value in non_null_values for item in value], data_type.value_type
        )
    elif pa.types.is_struct(data_type):
        names = [field.name for field in data_type]
        records = (
            map(value.get, names) if isinstance(value, dict) else value
            for value in non_null_values
        )
        for column, field in zip(zip(*records), data_type):
            _check_no_truncation(column, field.type)


def to_record_batch(rows: Sequence[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """Convert tuples to a record batch, validating row lengths and values via `to_arrow_array`."""
    return pa.RecordBatch.from_struct_array(to_arrow_array(rows, pa.struct(schema)))


def to_arrow_table(rows: Sequence[tuple], schema: StructType) -> pa.Table:
    """Convert tuples to an Arrow table matching the given Spark schema."""
    return pa.Table.from_batches([to_record_batch(rows, to_arrow_schema(schema))])


register_pickle_by_value(__name__)
