"""Text file sinks, written by all tasks in parallel. Existing directories are never overwritten."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowferry.functions.json_records import to_json_record
from rowferry.functions.tab_separated import encode_line


def write_lines(df: DataFrame, folder: str) -> None:
    """Write a single-column DataFrame as text, one unquoted value per line."""
    df.toDF("line").select(F.col("line").cast("string")).write.text(folder)


def write_tab_separated(rows: DataFrame, folder: str) -> None:
    """Write rows as tab-separated lines that a database bulk loader can read losslessly."""
    write_lines(rows.select(encode_line(rows.schema)), folder)


def write_json_records(rows: DataFrame, folder: str) -> None:
    """Write one JSON object per row, with a field for every column."""
    write_lines(rows.select(to_json_record(rows.columns)), folder)
