"""Resolve the short table addresses used on the command line.

An address is a path, or ``db:ALIAS:TABLE`` for a database table. Connection settings come from
environment variables, which keeps them out of process listings: ``ROWFERRY_ALIAS_URL`` holds the
JDBC URL, and any other ``ROWFERRY_ALIAS_NAME`` sets a JDBC option such as ``USER`` or ``PASSWORD``.
"""

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from rowferry.errors import UnknownDatabaseError
from rowferry.sources.base import Source
from rowferry.sources.database import Database
from rowferry.sources.files import ParquetFiles, read_lines
from rowferry.tables.base import Table
from rowferry.tables.jdbc import JdbcTable
from rowferry.tables.parquet import ParquetTable


@dataclass(frozen=True)
class AddressResolver:
    """Resolves addresses to tables. See `Database` and `JdbcTable` for the option fields."""

    spark: SparkSession
    readers: int = Database.readers
    writers: int = Database.writers
    batch_size: int = Database.batch_size
    staged: bool = True
    balanced: bool = True
    spread_by: str | None = None

    def database(self, alias: str) -> Database:
        """Build a `Database` from the environment variables for ``alias``."""
        prefix = f"ROWFERRY_{alias.upper()}_"
        options = {
            name.removeprefix(prefix).lower(): value
            for name, value in os.environ.items()
            if name.startswith(prefix)
        }
        if "url" not in options:
            raise UnknownDatabaseError(
                f"set {prefix}URL to the JDBC URL of the database {alias!r}"
            )
        url = options.pop("url")
        return Database(
            self.spark, url, options, self.readers, self.writers, self.batch_size
        )

    def table(self, address: str) -> Table:
        """Resolve an address to a writable table."""
        if not address.startswith("db:"):
            return ParquetTable(self.spark, address)
        alias, _, table_name = address.removeprefix("db:").partition(":")
        return JdbcTable(
            self.database(alias), table_name, self.staged, self.balanced, self.spread_by
        )

    def source(self, address: str) -> Source:
        """Resolve an address to a readable source: a table or plain Parquet files."""
        table = self.table(address)
        is_plain_parquet = isinstance(table, ParquetTable) and not table.exists()
        return ParquetFiles(self.spark, address) if is_plain_parquet else table

    def rows(self, address: str) -> DataFrame:
        """Read a source into a DataFrame, or ``text:FOLDER`` into a ``line`` column.

        ``db:ALIAS:TABLE:KEY`` reads a database table in parallel, partitioned by key range.
        """
        match address.split(":"):
            case ["text", *_]:
                return read_lines(self.spark, address.removeprefix("text:"))
            case ["db", alias, table_name, key]:
                return self.table(f"db:{alias}:{table_name}").read(key)
        return self.source(address).read()
