"""File-based data sources."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowferry import storage
from rowferry.errors import MissingTableError
from rowferry.functions.tab_separated import decode_field, split_line
from rowferry.operators.selection import filter_between_keys
from rowferry.schemas import Schema, strip_length_limits
from rowferry.sources.base import Source


class ParquetFiles(Source):
    """A read-only source for an externally managed Parquet file or directory."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = storage.absolute(spark, path)
        self._schema: StructType | None = None

    def __repr__(self) -> str:
        return f"ParquetFiles({self.path!r})"

    def schema(self) -> StructType:
        if self._schema is None:
            if not storage.exists(self.spark, self.path):
                raise MissingTableError(f"{self.path} does not exist")
            self._schema = self.spark.read.parquet(self.path).schema
        return self._schema

    def read(
        self, key: str | None = None, above: int | None = None, up_to: int | None = None
    ) -> DataFrame:
        df = self.spark.read.schema(self.schema()).parquet(self.path)
        return filter_between_keys(df, key, above, up_to)


def read_lines(spark: SparkSession, folder: str, column: str = "line") -> DataFrame:
    """Read a directory of UTF-8 text files as one row per line, without line terminators."""
    return spark.read.text(folder).toDF(column)


def read_tab_separated(
    spark: SparkSession, folder: str, schema: Schema, keep_line_as: str | None = None
) -> DataFrame:
    """Parse tab-separated lines using ``schema``. A malformed line fails the read."""
    output_schema = strip_length_limits(schema)
    df = read_lines(spark, folder).withColumn(
        "fields", split_line(F.col("line"), len(output_schema))
    )
    decoded_cols = [
        decode_field(F.col("fields")[index], field.dataType).alias(field.name)
        for index, field in enumerate(output_schema)
    ]
    raw_cols = [F.col("line").alias(keep_line_as)] if keep_line_as else []
    return df.select(*raw_cols, *decoded_cols)


def read_json_records(
    spark: SparkSession, folder: str, schema: Schema, keep_line_as: str | None = None
) -> DataFrame:
    """Parse trusted JSON lines using ``schema``. A malformed line fails the read."""
    record = F.from_json("line", strip_length_limits(schema), {"mode": "FAILFAST"})
    raw_cols = [F.col("line").alias(keep_line_as)] if keep_line_as else []
    return (
        read_lines(spark, folder)
        .withColumn("record", record)
        .select("record.*", *raw_cols)
    )
