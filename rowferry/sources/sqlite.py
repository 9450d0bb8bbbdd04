"""SQLite backend that executors read and write directly, without a server or JDBC driver."""

import re
import sqlite3
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import closing, contextmanager, suppress
from functools import partial
from itertools import chain, islice
from math import ceil
from pathlib import Path

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.types import DecimalType, StructField, StructType

from rowferry.batches import chunked, register_pickle_by_value, tuples_of
from rowferry.functions.columns import named
from rowferry.sinks.statement import receipts_table
from rowferry.sources import catalog, sql_text
from rowferry.sources.client import Client, Connect, transaction
from rowferry.sources.database import Database, spoken_name
from rowferry.sources.sqlite_types import (
    transfer_type,
    to_sqlite_type,
    decode_column,
    encode_column,
    read_type,
    storable,
)
from rowferry.storage import read_once

_LOCK_TIMEOUT_SECONDS = 3600
_BATCHES_PER_CHUNK = 50
_STAGING_TABLE = "temp.rowferry_share"
_PLAIN_TYPE = re.compile(r"[\w ]*(\([\d, ]+\))?")


class SqliteDatabase(Database):
    """A SQLite database, where ``url`` is the file path and ``options`` are pragmas.

    The file must exist (it may be empty) on a file system that supports locking and is mounted at
    the same path on all executors. Concurrent reads are unlimited, so a large table is read by more
    than ``readers`` tasks instead of being throttled. Writers stage their rows in parallel, but
    their commits are serialized.

    The schema comes from declared column types, so use a `Client` for computed columns.
    """

    def __post_init__(self) -> None:
        self._check_limits()

    @property
    def dialect(self) -> str:
        return "sqlite"

    @property
    def connect(self) -> Connect:
        """A connection factory that works on both the driver and executors."""
        return partial(
            _open_connection, Path(self.url).absolute().as_uri(), dict(self.options)
        )

    def read_where(
        self,
        table: str,
        predicate: str,
        key: str | None = None,
        balanced: bool = True,
        spread_by: str | None = None,
        columns: Sequence[str] = (),
    ) -> DataFrame:
        """Read the rows matching ``predicate``, range-partitioned by the table's storage key.

        The storage key is the integer primary key or the rowid, so each task scans only its own
        part of the file, even without a primary key. ``key`` is used only if neither is available.
        """
        storage_key = self._storage_key(table)
        if storage_key is None:
            return super().read_where(
                table, predicate, key, balanced, spread_by, columns
            )
        relation = self.table_sql(table)
        df = self._scan(
            relation, self._ranges_of(relation, storage_key, f"({predicate})")
        )
        return df.select(*map(named, columns)) if columns else df

    def send(self, df: DataFrame, table: str) -> None:
        """Append ``df`` to ``table``, creating it if needed. Task retries skip committed chunks."""
        if not catalog.has_table(self, table):
            self.create_table(table, df.schema)
        aliases = {name: f"p{index}" for index, name in enumerate(df.columns)}
        encoded_cols = [
            encode_column(field.name, field.dataType) for field in df.schema
        ]
        encoded_df = (
            self.storable(df, table).select(encoded_cols).toDF(*aliases.values())
        )
        keys = [
            aliases[name]
            for name in catalog.primary_key(self, table)
            if name in aliases
        ]
        relation = self.table_sql(table)
        names = list(map(self.quoted, aliases))
        with read_once(encoded_df) as staged_df, receipts_table(
            self.connect
        ) as commit_log:
            write_df = staged_df.coalesce(self.writers)
            if keys:
                # Sort so each writer makes one pass over the table, in the same order on retries.
                write_df = write_df.sortWithinPartitions(
                    *keys, *write_df.drop(*keys).columns
                )
            writer = _make_partition_writer(
                self.connect, relation, names, self.batch_size, commit_log
            )
            write_df.mapInArrow(writer, "share_no bigint").collect()

    def create_table(
        self, table: str, schema: StructType, generated_key: str | None = None
    ) -> None:
        """Create a table, with ``generated_key`` as an auto-generated primary key if given."""
        types = {field.name: to_sqlite_type(field.dataType) for field in schema}
        if generated_key in types:
            types[generated_key] = "INTEGER PRIMARY KEY"
        columns = ", ".join(
            f"{self.quoted(name)} {sql_type}" for name, sql_type in types.items()
        )
        self.execute(f"CREATE TABLE {self.table_sql(table)} ({columns})")

    def storable(self, df: DataFrame, table: str) -> DataFrame:
        """Add checks to ``df`` that fail on values the same-named target column would alter."""
        types = {
            column.name: column.declared_type
            for column in catalog.columns_of(self, table)
        }
        validated = [
            storable(field.name, field.dataType, types[field.name])
            for field in df.schema
        ]
        return df.select(validated)

    def fetch(self, sql: str, params: Sequence = ()) -> list[tuple]:
        with closing(self.connect()) as connection:
            return connection.execute(sql, params).fetchall()

    def stored_schema(self, relation: str) -> StructType:
        with closing(self.connect()) as connection:
            connection.execute(
                f"CREATE TEMP VIEW rowferry_shape AS SELECT * FROM {relation}"
            )
            cursor = connection.execute(
                "SELECT name, type FROM pragma_table_info('rowferry_shape')"
            )
            return StructType(
                [StructField(name, read_type(sql_type)) for name, sql_type in cursor]
            )

    def execute(self, *statements: str) -> None:
        with self.transaction() as connection:
            for statement in statements:
                connection.execute(statement)

    def update(self, connection: sqlite3.Connection, statement: str) -> int:
        return connection.execute(statement).rowcount

    @contextmanager
    def transaction(self) -> Iterator[sqlite3.Connection]:
        """Yield a connection that holds the write lock, and commit if the block succeeds."""
        with closing(self.connect()) as connection, connection:
            connection.execute("BEGIN IMMEDIATE")
            yield connection

    def _storage_key(self, table: str) -> str | None:
        columns = catalog.columns_of(self, table)
        column_names = {column.name.lower() for column in columns}
        candidates = [
            self.quoted(column.name) for column in columns if column.is_generated
        ]
        candidates += [
            name for name in ("rowid", "_rowid_", "oid") if name not in column_names
        ]
        # Views and WITHOUT ROWID tables have no rowid.
        with suppress(sqlite3.OperationalError):
            relation = self.table_sql(table)
            if (
                candidates
                and self.number(f"SELECT MIN({candidates[0]}) FROM {relation}")
                is not None
            ):
                return candidates[0]
        return None

    def _ranges_of(self, relation: str, key: str, predicate: str) -> list[str]:
        """Return predicates for evenly sized partitions, paging through the key without sorting."""
        n_rows = self.number(f"SELECT COUNT(*) FROM {relation} WHERE {predicate}")
        step = min(ceil(n_rows / self.readers), self.rows_per_task) or 1
        predicates, remaining = [], predicate
        while boundary_rows := self.fetch(
            f"SELECT {key} FROM {relation} WHERE {remaining} ORDER BY {key} LIMIT 1 OFFSET {step}"
        ):
            [(boundary,)] = boundary_rows
            predicates.append(f"{remaining} AND {key} < {boundary}")
            remaining = f"{predicate} AND {key} >= {boundary}"
        return [*predicates, remaining]

    def _locators(self, table: str, key: str) -> list[str]:
        """Return no row locators, as only relations without rowids are partitioned by ``key``."""
        return []

    def _scan(self, relation: str, predicates: list[str] | None = None) -> DataFrame:
        schema = self.stored_schema(relation)
        transfer_schema = StructType()
        select_exprs = []
        for index, field in enumerate(schema):
            column = self.quoted(field.name)
            if isinstance(field.dataType, DecimalType):
                column = f"CAST({column} AS TEXT)"
            select_exprs.append(f"{column} AS p{index}")
            transfer_schema.add(f"p{index}", transfer_type(field.dataType))
        query = f"SELECT {', '.join(select_exprs)} FROM {relation}"
        queries = (
            [f"{query} WHERE {pred}" for pred in predicates] if predicates else [query]
        )
        client = Client(self.spark, self.connect, len(queries), self.batch_size)
        df = client.query_each(queries, transfer_schema).toDF(
            *map(spoken_name, schema.names)
        )
        return df.select(
            [decode_column(spoken_name(field.name), field.dataType) for field in schema]
        )


def _open_connection(uri: str, pragmas: Mapping[str, str]) -> sqlite3.Connection:
    connection = sqlite3.connect(
        f"{uri}?mode=rw", timeout=_LOCK_TIMEOUT_SECONDS, uri=True
    )
    for name, value in pragmas.items():
        connection.execute(f"PRAGMA {name} = {value}")
    return connection


def _make_partition_writer(
    connect: Connect,
    table: str,
    column_names: Sequence[str],
    batch_size: int,
    commit_log: str,
) -> Callable:
    """Build the function that writes one partition.

    Each chunk of batches is staged in a temporary table, which needs no lock on the database file.
    One short transaction then copies the chunk to the target and records it in ``commit_log``.
    """
    columns = ", ".join(column_names)
    staging_sql = (
        f"INSERT INTO {_STAGING_TABLE} VALUES ({', '.join('?' * len(column_names))})"
    )

    def write_partition(
        record_batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        batches = chunked(
            batch_size, chain.from_iterable(map(tuples_of, record_batches))
        )
        with closing(connect()) as connection:
            connection.execute(f"CREATE TABLE {_STAGING_TABLE} ({columns})")
            for chunk_id, first_batch in enumerate(batches):
                with transaction(connection) as cursor:
                    cursor.execute(f"DELETE FROM {_STAGING_TABLE}")
                    for batch in chain(
                        [first_batch], islice(batches, _BATCHES_PER_CHUNK - 1)
                    ):
                        cursor.executemany(staging_sql, batch)
                with transaction(connection) as cursor:
                    cursor.execute("BEGIN IMMEDIATE")
                    cursor.execute(
                        f"INSERT OR IGNORE INTO {commit_log} VALUES {partition_id, chunk_id}"
                    )
                    if cursor.rowcount:
                        cursor.execute(
                            f"INSERT INTO {table} ({columns}) SELECT * FROM {_STAGING_TABLE}"
                        )
                yield pa.record_batch({"share_no": [chunk_id]})

    return write_partition


def _fetch_table_metadata(
    database: SqliteDatabase, query: str, table: str
) -> list[tuple]:
    return database.fetch(query, [sql_text.parse_qualified_name(table)[-1].text])


@catalog.table_names.register
def _list_table_names(database: SqliteDatabase) -> list[str]:
    rows = database.fetch(
        "SELECT name FROM sqlite_master WHERE type = 'table' ORDER BY name"
    )
    return [name for (name,) in rows if not name.startswith("sqlite_")]


@catalog.has_table.register
def _has_table(database: SqliteDatabase, table: str) -> bool:
    return bool(_get_columns(database, table))


@catalog.columns_of.register
def _get_columns(database: SqliteDatabase, table: str) -> list[catalog.ColumnMetadata]:
    query = (
        'SELECT name, type, "notnull", pk FROM pragma_table_xinfo(?) WHERE hidden <> 1'
    )
    # A primary key without its own index is an alias for the rowid, which SQLite generates.
    pk_index = _fetch_table_metadata(
        database, "SELECT 1 FROM pragma_index_list(?) WHERE origin = 'pk'", table
    )
    return [
        catalog.ColumnMetadata(
            name,
            sql_type if _PLAIN_TYPE.fullmatch(sql_type) else sql_text.quoted(sql_type),
            catalog.OTHER,
            bool(not_null),
            bool(pk_position and not pk_index),
        )
        for name, sql_type, not_null, pk_position in _fetch_table_metadata(
            database, query, table
        )
    ]


@catalog.primary_key.register
def _get_primary_key(database: SqliteDatabase, table: str) -> list[str]:
    query = "SELECT name FROM pragma_table_info(?) WHERE pk ORDER BY pk"
    return [name for (name,) in _fetch_table_metadata(database, query, table)]


@catalog.foreign_keys.register
def _get_foreign_keys(database: SqliteDatabase, table: str) -> list[catalog.ForeignKey]:
    query = 'SELECT id, "table", "from", "to" FROM pragma_foreign_key_list(?) ORDER BY id DESC, seq'
    column_mappings = defaultdict(dict)
    for constraint_id, parent, column, parent_column in _fetch_table_metadata(
        database, query, table
    ):
        column_mappings[constraint_id, parent][column] = parent_column
    foreign_keys = []
    for (_, parent), mapping in column_mappings.items():
        # A foreign key with no explicit parent columns references the parent's primary key.
        parent_columns = [*filter(None, mapping.values())] or _get_primary_key(
            database, sql_text.quoted(parent)
        )
        foreign_keys.append(catalog.ForeignKey([*mapping], parent, parent_columns))
    return foreign_keys


register_pickle_by_value(__name__)
