"""Run user-defined Python transformations between a read and a write.

Rows are sent to Python in Arrow batches, and no step triggers a shuffle. If the logic can be
expressed with Spark's built-in functions, a plain ``DataFrame.transform`` is several times faster.
"""

from abc import ABC, abstractmethod
from collections import namedtuple
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StringType, StructField, StructType

from rowferry.batches import (
    to_arrow_array,
    to_record_batch,
    chunked,
    register_pickle_by_value,
    tuples_of,
    values_of,
)
from rowferry.functions.columns import named
from rowferry.schemas import Schema, strip_length_limits

ERROR_TEXT_COLUMN = "error_text"
_OUTPUT_BATCH_ROWS = 10_000


class Step(ABC):
    """A user-defined transformation that emits zero or more output rows per input row.

    Store configuration in instance attributes. Each task gets its own copy and calls `start`, then
    `process` for each row, then `finish`. `close` is called even if `process` or `finish` fails.
    """

    def start(self) -> None:
        """Initialize state before the task's first row."""

    @abstractmethod
    def process(self, row: tuple) -> Iterable[tuple] | None:
        """Return the output rows for ``row``, whose fields are accessible by position or name."""

    def finish(self) -> Iterable[tuple] | None:
        """Flush any buffered output rows after the task's last input row."""

    def close(self) -> None:
        """Release resources acquired in `start`."""


def flat_map(df: DataFrame, step: Step, schema: Schema) -> DataFrame:
    """Apply ``step`` to every row and return its output with the given ``schema``."""
    columns = df.columns
    output_schema = strip_length_limits(schema)
    arrow_schema = to_arrow_schema(output_schema)

    def generate_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        make_row = namedtuple("Row", columns, rename=True)._make
        step.start()
        try:
            for batch in batches:
                for row in map(make_row, tuples_of(batch)):
                    yield from step.process(row) or ()
            yield from step.finish() or ()
        finally:
            step.close()

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunked(_OUTPUT_BATCH_ROWS, generate_rows(batches)):
            yield to_record_batch(chunk, arrow_schema)

    return df.mapInArrow(process_partition, output_schema)


def map_values(
    df: DataFrame,
    function: Callable[..., Any],
    inputs: Sequence[str],
    output: str,
    data_type: DataType | str,
) -> DataFrame:
    """Add the column ``output = function(*inputs)``. Only ``inputs`` are sent to Python."""
    result_type = _parse_data_type(data_type)
    arrow_type = to_arrow_type(result_type)

    def map_batch(*columns: pa.Array) -> pa.Array:
        return to_arrow_array(list(map(function, *map(values_of, columns))), arrow_type)

    return df.withColumn(
        output, _apply_nondeterministic_udf(map_batch, result_type, inputs)
    )


def filter_by_predicate(
    df: DataFrame, predicate: Callable[..., Any], inputs: Sequence[str]
) -> DataFrame:
    """Return the rows for which ``predicate(*inputs)`` is truthy."""
    flagged_df = map_values(
        df, lambda *values: bool(predicate(*values)), inputs, "_kept", "boolean"
    )
    return flagged_df.where("_kept").drop("_kept")


def try_map_values(
    df: DataFrame,
    function: Callable[..., Any],
    inputs: Sequence[str],
    output: str,
    data_type: DataType | str,
) -> DataFrame:
    """Like `map_values`, but rows where ``function`` raises get a null and an ``error_text``.

    A result that cannot be converted to ``data_type`` is also treated as a row-level error.
    """
    result_type = _parse_data_type(data_type)
    arrow_type = to_arrow_type(result_type)

    def validate_type(value: Any) -> Any:
        to_arrow_array([value], arrow_type)
        return value

    def to_struct_array(results: list[tuple]) -> pa.Array:
        values = to_arrow_array([value for value, _ in results], arrow_type)
        errors = pa.array([error for _, error in results], pa.string())
        return pa.StructArray.from_arrays([values, errors], ["value", "error"])

    def map_batch(*columns: pa.Array) -> pa.Array:
        results = [
            _attempt(function, *values) for values in zip(*map(values_of, columns))
        ]
        try:
            return to_struct_array(results)
        except (pa.ArrowException, OverflowError, TypeError, ValueError):
            return to_struct_array(
                [
                    result if result[1] else _attempt(validate_type, result[0])
                    for result in results
                ]
            )

    udf_schema = StructType(
        [StructField("value", result_type), StructField("error", StringType())]
    )
    return (
        df.withColumn(
            "_attempt", _apply_nondeterministic_udf(map_batch, udf_schema, inputs)
        )
        .withColumns(
            {
                output: F.col("_attempt.value"),
                ERROR_TEXT_COLUMN: F.col("_attempt.error"),
            }
        )
        .drop("_attempt")
    )


def _attempt(function: Callable[..., Any], *args: Any) -> tuple[Any, str | None]:
    try:
        return function(*args), None
    except Exception as error:
        return None, f"{type(error).__name__}: {error}"


def _apply_nondeterministic_udf(
    function: Callable[..., pa.Array], result_type: DataType, inputs: Sequence[str]
):
    # Spark would inline a deterministic UDF into a downstream filter and evaluate it twice.
    return F.arrow_udf(function, result_type).asNondeterministic()(*map(named, inputs))


def _parse_data_type(data_type: DataType | str) -> DataType:
    return DataType.fromDDL(data_type) if isinstance(data_type, str) else data_type


register_pickle_by_value(__name__)
