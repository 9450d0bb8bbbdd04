"""A table in a SQLite file."""

from collections.abc import Sequence

from pyspark.sql.types import StructField, StructType

from rowferry.sources.database import Database, spoken_name
from rowferry.sources.sqlite import SqliteDatabase
from rowferry.sources.sqlite_types import storage_type
from rowferry.storage import StagedRows
from rowferry.tables.base import Load
from rowferry.tables.jdbc import JdbcTable
from rowferry.tables.staging import StagedChunk


class SqliteTable(JdbcTable):
    """A table in a `SqliteDatabase`, with the same write operations and guarantees as `JdbcTable`.

    A plain `append` needs no staging tables, since each task writes its chunks exactly once.
    """

    database: SqliteDatabase

    def __repr__(self) -> str:
        return f"SqliteTable({self.name!r})"

    def schema(self) -> StructType:
        self.require()
        types = {
            column.name: storage_type(column.declared_type)
            for column in self._columns()
        }
        return StructType(
            [
                StructField(spoken_name(name), data_type)
                for name, data_type in types.items()
            ]
        )

    def _create_plain(self, schema: StructType) -> None:
        self.database.create_table(self.name, schema)

    def _create_keyed(self, schema: StructType, key: str) -> None:
        self.database.create_table(self.name, schema, key)

    def _staging(self, chunks: Sequence[StagedChunk]):
        validated_chunks = [
            StagedChunk(self.database.storable(df, self.name), n_rows)
            for df, n_rows in chunks
        ]
        return super()._staging(validated_chunks)

    def _insert(
        self,
        staged_rows: StagedRows,
        load: Load | None,
        whole: bool = True,
        first: Sequence[str] = (),
    ) -> None:
        if whole:
            super()._insert(staged_rows, load, whole, first)
        else:
            self._send(staged_rows.read())


def get_database_table(database: Database, name: str) -> JdbcTable:
    """Return a `SqliteTable` or a `JdbcTable`, depending on the database type."""
    return (SqliteTable if isinstance(database, SqliteDatabase) else JdbcTable)(
        database, name
    )
