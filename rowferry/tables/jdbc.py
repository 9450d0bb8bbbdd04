"""A table in a relational database, read and written through Spark's JDBC support."""

import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    ShortType,
    StringType,
    StructField,
    StructType,
    VarcharType,
)

from rowferry.batches import chunked
from rowferry.errors import VerificationError
from rowferry.functions.columns import named
from rowferry.operators.changes import NetChanges
from rowferry.operators.numbering import number_by_file
from rowferry.operators.ranges import Coverage
from rowferry.operators.reconcile import find_mismatched_keys
from rowferry.operators.skew import lookup_join
from rowferry.plans.readers import build_span_predicates
from rowferry.plans.spans import Span
from rowferry.schemas import (
    Schema,
    parse_schema,
    cast_by_position,
    is_nested,
    get_length_limits,
    drop_field,
)
from rowferry.sources import catalog, sql_text
from rowferry.sources.base import KeyBounds
from rowferry.sources.database import Database, spoken_name
from rowferry.sources.memory import empty_dataframe
from rowferry.storage import StagedRows, scratch
from rowferry.tables.base import Load, Table
from rowferry.tables.staging import (
    INTERNAL_TABLE_PREFIX,
    StagedChunk,
    split_into_chunks,
    staging_tables,
)
from rowferry.threads import map_concurrently

LEDGER_TABLE = f"{INTERNAL_TABLE_PREFIX}loads"
IDENTITY_CLAUSE = "GENERATED BY DEFAULT AS IDENTITY"
_LEDGER_COLUMNS = (
    "table_name VARCHAR(128) NOT NULL, load_name VARCHAR(256) NOT NULL, load_no BIGINT NOT NULL, "
    "PRIMARY KEY (table_name, load_name, load_no)"
)
# Spark types that have a different name in standard SQL.
_STANDARD_TYPES = {
    "double": "double precision",
    "float": "real",
    "timestamp_ntz": "timestamp",
}
# Metadata key under which Spark records the declared type of a text column read as a string.
_DECLARED_TYPE_METADATA_KEY = "__CHAR_VARCHAR_TYPE_STRING"


class JdbcTable(Table):
    """A database table. If ``name`` needs quoting, use double quotes, as in standard SQL.

    Rows are materialized once in the shared directory and loaded from there in chunks; see
    `staging`. A plain `append` commits each chunk separately, using one connection per writer, so
    a failure can leave a partial write. Every other write, including an append identified by a
    `Load`, runs in a single transaction.

    ``staged=False`` appends directly instead. That halves the database's work and needs no CREATE
    TABLE privilege, but a failure can leave rows missing or duplicated.

    For ``balanced`` and ``spread_by``, see `Database.read_table`.
    """

    changes_in_place = True

    def __init__(
        self,
        database: Database,
        name: str,
        staged: bool = True,
        balanced: bool = True,
        spread_by: str | None = None,
    ):
        self.spark = database.spark
        self.database = database
        self.name = name
        self.staged = staged
        self.balanced = balanced
        self.spread_by = spread_by
        self._sql = database.table_sql(name)

    def __repr__(self) -> str:
        return f"JdbcTable({self.name!r})"

    def exists(self) -> bool:
        return catalog.has_table(self.database, self.name)

    def schema(self) -> StructType:
        self.require()
        pairs = zip(self.database.stored_schema(self._sql), self._columns())
        return StructType(
            [_narrow_to_declared_type(field, column) for field, column in pairs]
        )

    def create(self, schema: Schema, generated_key: str | None = None) -> bool:
        """See `Table.create`. Nested types the database does not support become JSON text."""
        if self.exists():
            return False
        self._forget_loads()
        if generated_key is None:
            self._create_plain(parse_schema(schema))
        else:
            self._create_keyed(parse_schema(schema), generated_key)
        return True

    def read(
        self, key: str | None = None, above: int | None = None, up_to: int | None = None
    ) -> DataFrame:
        return self.database.read_table(
            self.name, key, above, up_to, self.balanced, self.spread_by
        )

    def read_keys(self, key: str, above: int | None = None) -> DataFrame:
        predicate = sql_text.key_range_predicate(self.column_sql(key), above, None)
        return self.database.read_where(
            self.name, predicate, key, self.balanced, self.spread_by, [key]
        )

    def read_spans(self, key: str, spans: Sequence[Span]) -> DataFrame:
        return self.database.read_spans(self.name, key, spans)

    def count(self, key: str | None = None, above: int | None = None) -> int:
        predicate = sql_text.key_range_predicate(
            key and self.column_sql(key), above, None
        )
        return self.database.number(
            f"SELECT COUNT(*) FROM {self._sql} WHERE {predicate}"
        )

    def key_bounds(self, key: str) -> KeyBounds:
        key = self.column_sql(key)
        [bounds] = self.database.fetch(
            f"SELECT COUNT(*) AS n_rows, COUNT(*) - COUNT({key}) AS n_null_keys, "
            f"MIN({key}) AS min_key, MAX({key}) AS max_key FROM {self._sql}"
        )
        return KeyBounds(*(None if value is None else int(value) for value in bounds))

    def max_key(self, key: str) -> int | None:
        return self.database.number(
            f"SELECT MAX({self.column_sql(key)}) FROM {self._sql}"
        )

    def column_sql(self, name: str) -> str:
        """Return the quoted SQL identifier for one of the table's columns."""
        return self.database.quoted(self.database.find_column(self._sql, name).name)

    def last_load(self, name: str) -> int | None:
        ledger = self._ledger()
        if not ledger.exists():
            return None
        predicate = "table_name = %(table)s AND load_name = %(load)s"
        predicate = sql_text.bind(
            predicate, {"table": self._in_ledger, "load": name}, self.database.dialect
        )
        return self.database.number(
            f"SELECT MAX(load_no) FROM {ledger._sql} WHERE {predicate}"
        )

    def append(self, df: DataFrame, load: Load | None = None) -> None:
        self._append(df, load, whole=load is not None)

    def append_whole(self, df: DataFrame) -> None:
        self._append(df, None, whole=self.staged)

    @contextmanager
    def appending(self, df: DataFrame, load: Load | None = None) -> Iterator[DataFrame]:
        with self._kept(df) as staged_rows:
            if not self.has_load(load):
                self._insert(staged_rows, load, whole=load is not None)
            yield staged_rows.read().toDF(*df.columns)

    def append_generating_key(
        self, df: DataFrame, key: str, load: Load | None = None
    ) -> None:
        schema = self.schema()
        values_df = cast_by_position(df, drop_field(schema, key))
        if not self.has_load(load):
            with scratch(self.spark) as scratch_dir:
                keyed_df, _ = number_by_file(
                    scratch_dir.stage(values_df).read(), key, self.next_key(key)
                )
                self.append(keyed_df.select(*map(named, schema.names)), load)

    def replace(
        self, df: DataFrame, load: Load | None = None, expected_rows: int | None = None
    ) -> None:
        if not self.has_load(load):
            with self._kept(df) as staged_rows:
                if expected_rows is not None:
                    self._check_arrived(staged_rows.read().count(), expected_rows)
                self._insert(staged_rows, load, first=[f"DELETE FROM {self._sql}"])

    def rewrite(
        self,
        transform: Callable[[DataFrame], DataFrame],
        key: str | None = None,
        load: Load | None = None,
    ) -> None:
        """See `Table.rewrite`. If ``key`` is given, write only the rows for keys that changed."""
        if key is None or self.has_load(load):
            return super().rewrite(transform, key, load)
        with self.frozen(key) as snapshot_df, self._kept(
            transform(snapshot_df)
        ) as staged_rows:
            self.converge(
                staged_rows.read(),
                find_mismatched_keys(staged_rows.read(), snapshot_df, key),
                load,
            )

    def converge(
        self,
        source_df: DataFrame,
        mismatched_keys_df: DataFrame,
        load: Load | None = None,
    ) -> None:
        [key] = mismatched_keys_df.columns
        key_sql = self.column_sql(key)
        with scratch(self.spark) as scratch_dir:
            staged_keys = scratch_dir.stage(self._fitted_by_name(mismatched_keys_df))
            changed_df = lookup_join(
                source_df, staged_keys.read(), [key], "left_semi", nulls_match=True
            )
            with self._kept(changed_df) as staged_rows, self._staging(
                self._shares(staged_keys)
            ) as key_tables:
                deletes = [
                    self._delete_listed(key_sql, key_table) for key_table in key_tables
                ]
                if not staged_keys.read().filter(named(key).isNull()).isEmpty():
                    deletes.append(f"DELETE FROM {self._sql} WHERE {key_sql} IS NULL")
                self._insert(staged_rows, load, first=deletes)

    def replace_ranges(self, key: str, coverage: Coverage, df: DataFrame) -> None:
        predicates = build_span_predicates(self.column_sql(key), coverage.spans, 1)
        with scratch(self.spark) as scratch_dir:
            if not coverage.is_exact:
                existing_df = scratch_dir.stage(
                    self.read_spans(key, coverage.spans)
                ).read()
                df = coverage.outside(existing_df, key).union(
                    cast_by_position(df, self.schema())
                )
            with self._kept(df) as staged_rows:
                deletes = [
                    f"DELETE FROM {self._sql} WHERE {predicate}"
                    for predicate in predicates
                ]
                self._insert(staged_rows, None, first=deletes)

    def change_by_key(self, changes: NetChanges, load: Load | None = None) -> None:
        """Apply the changes inside the database, without reading the table's rows into Spark."""
        self.require()
        if self.has_load(load):
            return
        key = self.column_sql(changes.key)
        statements = self._ledger_entry(load)
        with scratch(self.spark) as scratch_dir, ExitStack() as stack:

            def stage_changes(df: DataFrame, is_insert: bool = False) -> list[str]:
                staged_rows = scratch_dir.stage(self._fitted_by_name(df))
                if is_insert:
                    self._reserve_keys(staged_rows.read())
                return stack.enter_context(self._staging(self._shares(staged_rows)))

            delete_tables = (
                [] if changes.deletes is None else stage_changes(changes.deletes)
            )
            insert_tables = (
                []
                if changes.inserts is None
                else stage_changes(changes.inserts, is_insert=True)
            )
            statements += [
                self._delete_listed(key, staging_table)
                for staging_table in delete_tables
            ]
            if changes.updates is not None:
                for staging_table in (
                    insert_tables
                    if changes.updates is changes.inserts
                    else stage_changes(changes.updates)
                ):
                    index_name = f"{INTERNAL_TABLE_PREFIX}key_{uuid.uuid4().hex[:12]}"
                    self.database.execute(
                        f"CREATE UNIQUE INDEX {index_name} ON {staging_table} ({key})"
                    )
                    statements += self._update_from(
                        key, staging_table, changes.updates.columns
                    )
            if insert_tables:
                anti_join = f"LEFT JOIN {self._sql} t ON t.{key} = s.{key} WHERE t.{key} IS NULL"
                statements += [
                    f"{insert} {anti_join}"
                    for insert in self._moves(insert_tables, changes.inserts)
                ]
            self.database.execute(*statements)

    def delete_where(
        self, predicate: str, expected_rows: int, load: Load | None = None
    ) -> None:
        """Delete rows matching a SQL ``predicate``; roll back unless ``expected_rows`` match."""
        statements = [
            *self._ledger_entry(load),
            f"DELETE FROM {self._sql} WHERE {predicate}",
        ]
        with self.database.transaction() as connection:
            *_, n_rows = (
                self.database.update(connection, statement) for statement in statements
            )
            if n_rows != expected_rows:
                raise VerificationError(
                    f"{n_rows} rows of {self} matched, not {expected_rows}"
                )

    def _columns(self) -> list[catalog.ColumnMetadata]:
        return catalog.columns_of(self.database, self.name)

    def _spelling(self, names: Sequence[str]) -> list[str]:
        db_column_names = {
            spoken_name(column.name): column.name for column in self._columns()
        }
        return [db_column_names[name] for name in names]

    def _create_plain(self, schema: StructType) -> None:
        def to_storage_type(data_type: DataType) -> DataType:
            is_flat_array = isinstance(data_type, ArrayType) and not is_nested(
                data_type.elementType
            )
            is_supported = not is_nested(data_type) or (
                is_flat_array and self.database.traits.has_arrays
            )
            return data_type if is_supported else StringType()

        names = catalog.normalize_column_names(self.database, schema.names)
        types = [to_storage_type(field.dataType) for field in schema]
        storage_schema = StructType(list(map(StructField, names, types)))
        writer = empty_dataframe(self.spark, storage_schema).write
        length_limits = get_length_limits(storage_schema).items()
        if varchar_columns := [
            f"{sql_text.quoted(name, '`')} VARCHAR({n})" for name, n in length_limits
        ]:
            writer = writer.option("createTableColumnTypes", ", ".join(varchar_columns))
        writer.jdbc(
            self.database.url, self._sql, "errorifexists", self.database.properties
        )

    def _create_keyed(self, schema: StructType, key: str) -> None:
        column_defs = []
        for field, name in zip(
            schema, catalog.normalize_column_names(self.database, schema.names)
        ):
            spark_type = field.dataType.simpleString()
            if spark_type == "string":
                raise ValueError(
                    f"declare {field.name} as varchar(n) in a table with a made key"
                )
            column_def = f"{self.database.quoted(name)} {_STANDARD_TYPES.get(spark_type, spark_type)}"
            column_defs.append(
                f"{column_def} {IDENTITY_CLAUSE} PRIMARY KEY"
                if field.name == key
                else column_def
            )
        self.database.execute(f"CREATE TABLE {self._sql} ({', '.join(column_defs)})")

    def _fitted_by_name(self, df: DataFrame) -> DataFrame:
        schema = self.schema()
        return cast_by_position(df, StructType([schema[name] for name in df.columns]))

    @contextmanager
    def _kept(self, df: DataFrame) -> Iterator[StagedRows]:
        cast_df = cast_by_position(df, self.schema())
        with scratch(self.spark) as scratch_dir:
            yield scratch_dir.stage(cast_df)

    def _shares(self, staged_rows: StagedRows) -> list[StagedChunk]:
        return split_into_chunks(
            staged_rows, self._spelling(staged_rows.schema.names), self.database
        )

    def _staging(self, chunks: Sequence[StagedChunk]):
        return staging_tables(self.database, self.name, chunks)

    def _append(self, df: DataFrame, load: Load | None, whole: bool) -> None:
        self.require()
        if self.has_load(load):
            return
        if (
            whole
            or self.staged
            or any(column.is_generated for column in self._columns())
        ):
            with self._kept(df) as staged_rows:
                self._insert(staged_rows, load, whole)
        else:
            self._send(cast_by_position(df, self.schema()))

    def _send(self, df: DataFrame) -> None:
        self.database.send(df.toDF(*self._spelling(df.columns)), self.name)

    def _insert(
        self,
        staged_rows: StagedRows,
        load: Load | None,
        whole: bool = True,
        first: Sequence[str] = (),
    ) -> None:
        """Insert rows. If ``whole``, one transaction records the load, runs ``first`` and inserts."""
        df, database = staged_rows.read(), self.database
        self._reserve_keys(df)
        if whole:
            with self._staging(self._shares(staged_rows)) as tables:
                database.execute(
                    *self._ledger_entry(load), *first, *self._moves(tables, df)
                )
        elif not self.staged:
            self._send(df)
        else:
            for chunks in chunked(database.writers, self._shares(staged_rows)):
                with self._staging(chunks) as tables:
                    inserts = self._moves(tables, df)
                    map_concurrently(
                        self.spark, database.execute, inserts, database.writers
                    )

    def _reserve_keys(self, df: DataFrame) -> None:
        """Advance each identity column past the keys in ``df`` so later inserts do not collide."""
        template = self.database.traits.restart_keys
        for column in self._columns():
            key = spoken_name(column.name)
            if template and column.is_generated and key in df.columns:
                [(max_key,)] = df.agg(F.max(named(key))).collect()
                if max_key is not None and max_key >= self.next_key(key):
                    name_literals = sql_text.literal(
                        (self._sql, column.name), self.database.dialect
                    )
                    restart_sql = template.format(
                        table=self._sql,
                        column=self.database.quoted(column.name),
                        names_as_text=name_literals,
                        next_key=max_key + 1,
                    )
                    self.database.execute(restart_sql)

    def _moves(self, tables: Sequence[str], df: DataFrame) -> list[str]:
        """Build an INSERT ... SELECT for each staging table (alias ``s``) with a chunk of ``df``."""
        names = [self.database.quoted(name) for name in self._spelling(df.columns)]
        insert = f"INSERT INTO {self._sql} ({', '.join(names)}) {self.database.traits.overriding}"
        select_list = ", ".join(f"s.{name}" for name in names)
        return [f"{insert} SELECT {select_list} FROM {table} s" for table in tables]

    def _delete_listed(self, key: str, staging_table: str) -> str:
        return f"DELETE FROM {self._sql} WHERE {key} IN (SELECT {key} FROM {staging_table})"

    def _update_from(
        self, key: str, staging_table: str, columns: Sequence[str]
    ) -> list[str]:
        assignments = ", ".join(
            f"{name} = (SELECT s.{name} FROM {staging_table} s WHERE s.{key} = {self._sql}.{key})"
            for name in map(self.database.quoted, self._spelling(columns))
            if name != key
        )
        predicate = f"{key} IN (SELECT {key} FROM {staging_table})"
        return (
            [f"UPDATE {self._sql} SET {assignments} WHERE {predicate}"]
            if assignments
            else []
        )

    def _ledger(self) -> "JdbcTable":
        return JdbcTable(
            self.database, sql_text.qualify_sibling_table(self.name, LEDGER_TABLE)
        )

    @property
    def _in_ledger(self) -> str:
        identifier = sql_text.parse_qualified_name(self.name)[-1]
        return (
            spoken_name(identifier.text)
            if identifier.is_quoted
            else identifier.text.lower()
        )

    def _forget_loads(self) -> None:
        """Delete stale ledger entries left by a dropped table with the same name."""
        ledger = self._ledger()
        if ledger.exists():
            name = sql_text.literal(self._in_ledger, self.database.dialect)
            self.database.execute(
                f"DELETE FROM {ledger._sql} WHERE table_name = {name}"
            )

    def _ledger_entry(self, load: Load | None) -> list[str]:
        """Build the INSERT that records a load. The primary key rejects a concurrent duplicate."""
        if load is None:
            return []
        ledger = self._ledger()
        if not ledger.exists():
            self.database.execute(f"CREATE TABLE {ledger._sql} ({_LEDGER_COLUMNS})")
        entry = sql_text.literal((self._in_ledger, *load), self.database.dialect)
        return [f"INSERT INTO {ledger._sql} VALUES {entry}"]


def _narrow_to_declared_type(
    field: StructField, column: catalog.ColumnMetadata
) -> StructField:
    """Restore declared SMALLINT and VARCHAR(n) types, which Spark widens on read."""
    data_type = ShortType() if column.type_code == catalog.SMALLINT else field.dataType
    if varchar_match := re.fullmatch(
        r"varchar\((\d+)\)", field.metadata.get(_DECLARED_TYPE_METADATA_KEY, "")
    ):
        data_type = VarcharType(int(varchar_match[1]))
    return StructField(spoken_name(field.name), data_type)
