"""Projections and filters that Spark pushes down to the database or file scan."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowferry.functions.columns import named


def select_by_position(df: DataFrame, *positions: int) -> DataFrame:
    """Select columns by zero-based position."""
    return df.select(*(named(df.columns[position]) for position in positions))


def to_records(df: DataFrame, column: str = "record") -> DataFrame:
    """Pack each row into a single struct column, using the column names as field names."""
    return df.select(F.struct("*").alias(column))


def filter_between_keys(
    df: DataFrame, key: str | None, above: int | None = None, up_to: int | None = None
) -> DataFrame:
    """Filter to ``above < key <= up_to``. With no bounds, return all rows, including null keys."""
    if key is None and (above, up_to) != (None, None):
        raise ValueError("limits need a key column")
    if above is not None:
        df = df.filter(named(key) > above)
    if up_to is not None:
        df = df.filter(named(key) <= up_to)
    return df


def in_key_range(
    df: DataFrame, key: str, lower_bound: int, upper_bound: int
) -> DataFrame:
    """Filter to ``lower_bound <= key < upper_bound``, so adjacent ranges do not overlap."""
    return df.filter((named(key) >= lower_bound) & (named(key) < upper_bound))


def keep_positive(df: DataFrame, column: str) -> DataFrame:
    """Return the rows where ``column`` is greater than 0, excluding nulls."""
    return df.filter(named(column) > 0)
