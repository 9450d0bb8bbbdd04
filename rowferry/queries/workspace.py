"""Access to a query's input tables and output directory."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from rowferry import storage
from rowferry.schemas import Schema
from rowferry.sources.files import ParquetFiles
from rowferry.tables.parquet import ParquetTable

NAMES = "id bigint, first_name string"
# Exclusive lower bound for queries that filter on a key threshold.
ID_THRESHOLD = 299_000


class Workspace:
    """Reads ``<data_dir>/<table>.parquet`` and writes to a unique output directory."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    @cached_property
    def _folder(self) -> str:
        return storage.make_unique_path(storage.get_shared_folder(self.spark), "query")

    def path(self, name: str) -> str:
        """Return a path inside the query's output directory."""
        return f"{self._folder}/{name}"

    def source(self, name: str) -> ParquetFiles:
        """Return an input table as a Parquet source."""
        return ParquetFiles(self.spark, f"{self.data_dir}/{name}.parquet")

    def read(self, name: str) -> DataFrame:
        """Read an input table into a DataFrame."""
        return self.source(name).read()

    def table(self, name: str, schema: Schema | None = None) -> ParquetTable:
        """Return a handle to an output table, creating it empty only if ``schema`` is given."""
        table = ParquetTable(self.spark, self.path(name))
        if schema is not None:
            table.create(schema)
        return table

    def working_copy(self, name: str, schema: Schema | None = None) -> ParquetTable:
        """Create a writable copy of an input table."""
        table = self.table(name)
        table.create_from(self.source(name), schema)
        return table
