"""Migrate all tables from one database to another, given only the two connections."""

import logging

from rowferry.sources import catalog, sql_text
from rowferry.sources.database import Database, is_integer_column
from rowferry.tables.base import Load
from rowferry.tables.jdbc import IDENTITY_CLAUSE
from rowferry.tables.sqlite import get_database_table
from rowferry.tables.staging import INTERNAL_TABLE_PREFIX

log = logging.getLogger(__name__)


def migrate_database(
    source: Database, target: Database, load: Load | None = None
) -> list[str]:
    """Recreate and copy every table in the source schema, and return the table names.

    Names, column order, types, primary keys and foreign keys are preserved, and generated keys
    continue after the copied ones. The DDL uses the source's type names, so the target must support
    them. Defaults, check constraints, other indexes and views are not migrated.

    None of the tables may exist in the target unless a ``load`` is given. With a ``load``, an
    interrupted migration can be resumed and skips the tables it has already completed.
    """
    table_names = [
        name
        for name in catalog.table_names(source)
        if not name.lower().startswith(INTERNAL_TABLE_PREFIX)
    ]
    tables = [get_database_table(target, sql_text.quoted(name)) for name in table_names]
    for table in tables:
        if table.exists() and (
            load is None or (table.count() and not table.has_load(load))
        ):
            raise ValueError(f"the target has {table} already")
    for table in tables:
        primary_key = catalog.primary_key(source, table.name)
        if not table.exists():
            target.execute(_create_table_sql(source, target, table.name, primary_key))
        if not table.has_load(load):
            partition_column = _find_partition_column(source, table.name, primary_key)
            table.append(source.read_table(table.name, partition_column), load)
            log.info("migrated %s", table)
    for table in tables:
        _add_foreign_keys(source, target, table.name)
    return table_names


def _create_table_sql(
    source: Database, target: Database, table: str, primary_key: list[str]
) -> str:
    definitions = [
        f"{target.quoted(column.name)} {_target_column_type(target, column, primary_key)}"
        + (" NOT NULL" if column.is_required else "")
        for column in catalog.columns_of(source, table)
    ]
    if primary_key:
        definitions.append(f"PRIMARY KEY {_column_list_sql(target, primary_key)}")
    if not target.traits.adds_foreign_keys:
        definitions += [
            _foreign_key_sql(target, key) for key in catalog.foreign_keys(source, table)
        ]
    return f"CREATE TABLE {target.table_sql(table)} ({', '.join(definitions)})"


def _target_column_type(
    target: Database, column: catalog.ColumnMetadata, primary_key: list[str]
) -> str:
    if not column.is_generated:
        return column.declared_type
    if target.traits.generated_key_type and primary_key != [column.name]:
        raise ValueError(
            f"the target cannot generate {column.name}, which is not the primary key"
        )
    return (
        target.traits.generated_key_type or f"{column.declared_type} {IDENTITY_CLAUSE}"
    )


def _find_partition_column(
    source: Database, table: str, primary_key: list[str]
) -> str | None:
    """Return an integer column for partitioned reads, preferring one from the primary key."""
    schema = source.stored_schema(source.table_sql(table))
    integer_columns = [field.name for field in schema if is_integer_column(field)]
    return next(
        (
            sql_text.quoted(name)
            for name in primary_key + integer_columns
            if name in integer_columns
        ),
        None,
    )


def _add_foreign_keys(source: Database, target: Database, table: str) -> None:
    existing_keys = catalog.foreign_keys(target, table)
    for key in catalog.foreign_keys(source, table):
        if key not in existing_keys:
            target.execute(
                f"ALTER TABLE {target.table_sql(table)} ADD {_foreign_key_sql(target, key)}"
            )


def _foreign_key_sql(database: Database, key: catalog.ForeignKey) -> str:
    parent_sql = f"{database.quoted(key.parent)} {_column_list_sql(database, key.parent_columns)}"
    return (
        f"FOREIGN KEY {_column_list_sql(database, key.columns)} REFERENCES {parent_sql}"
    )


def _column_list_sql(database: Database, column_names: list[str]) -> str:
    return f"({', '.join(map(database.quoted, column_names))})"
