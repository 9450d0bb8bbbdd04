"""Assign consecutive row numbers to a table of any size."""

from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowferry.functions.columns import named
from rowferry.operators.ordered import (
    SLICE_COLUMN,
    RunningAggregate,
    assign_range_slices,
    with_running_aggregates,
)
from rowferry.sources.memory import from_rows

# Maximum number of files whose starting row numbers are broadcast (about 10 MB of file names).
MAX_BROADCAST_FILES = 2**17


class NumberedRows(NamedTuple):
    """Numbered rows and the next available row number."""

    rows: DataFrame
    next_number: int


def number_in_order(
    df: DataFrame, key: str, output_column: str, first: int = 1
) -> DataFrame:
    """Number the rows starting at ``first``, ordered by a unique ``key``, with one shuffle."""
    with_offsets = with_running_aggregates(
        assign_range_slices(df, [key]), [key], _before=RunningAggregate("sum", F.lit(1))
    )
    return with_offsets.withColumn(output_column, F.col("_before") + first).drop(
        SLICE_COLUMN, "_before"
    )


def number_by_file(
    parquet_df: DataFrame,
    output_column: str,
    first: int = 1,
    max_files: int = MAX_BROADCAST_FILES,
) -> NumberedRows:
    """Number rows read directly from a single Parquet directory.

    Numbers are derived from the file name and row index, so they are deterministic even for
    duplicate rows or after a retry. Rows are shuffled only if there are more than ``max_files`` files.
    """
    with_position = parquet_df.withColumn(
        "_place", F.struct("_metadata.file_name", "_metadata.row_index")
    )
    columns = [named(name) for name in (output_column, *parquet_df.columns)]
    rows_per_file = dict(
        sorted(with_position.groupBy("_place.file_name").count().take(max_files + 1))
    )
    if len(rows_per_file) > max_files:
        numbered = number_in_order(with_position, "_place", output_column, first)
        return NumberedRows(numbered.select(columns), first + parquet_df.count())

    *starts, next_number = accumulate(rows_per_file.values(), initial=first)
    file_offsets = from_rows(
        parquet_df.sparkSession,
        zip(rows_per_file, starts),
        "_file string, _start bigint",
    )
    joined = with_position.join(
        F.broadcast(file_offsets), F.col("_place.file_name") == F.col("_file")
    )
    numbered = joined.withColumn(
        output_column, F.col("_start") + F.col("_place.row_index")
    )
    return NumberedRows(numbered.select(columns), next_number)
