"""Create DataFrames from in-memory collections."""

from collections.abc import Iterable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry.batches import to_arrow_table
from rowferry.schemas import Schema, strip_length_limits


def from_rows(spark: SparkSession, rows: Iterable[tuple], schema: Schema) -> DataFrame:
    """Create a DataFrame from tuples, using Arrow so the plan needs no Python workers."""
    output_schema = strip_length_limits(schema)
    return spark.createDataFrame(
        to_arrow_table(list(rows), output_schema), output_schema
    )


def from_values(
    spark: SparkSession,
    values: Iterable[Any],
    column: str = "value",
    data_type: str = "string",
) -> DataFrame:
    """Create a single-column DataFrame from ``values`` that can be written to any sink."""
    return from_rows(spark, [(value,) for value in values], f"value {data_type}").toDF(
        column
    )


def empty_dataframe(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create an empty DataFrame that the optimizer prunes from any query plan."""
    null_cols = [
        F.lit(None).cast(field.dataType).alias(field.name)
        for field in strip_length_limits(schema)
    ]
    return spark.range(1).select(null_cols).limit(0)
