"""Database catalog introspection. All identifiers use the case stored in the database.

Lookups use JDBC metadata unless a `Database` subclass registers its own implementation.
"""

from collections import defaultdict
from functools import singledispatch
from typing import NamedTuple

from rowferry.sources import sql_text
from rowferry.sources.database import Database, read_result_set

# Type codes from java.sql.Types.
SMALLINT = 5
OTHER = 1111
_TYPES_WITH_LENGTH = {1, 12, -2, -3, -9, -15}
_TYPES_WITH_SCALE = {2, 3}
# PostgreSQL reports serial pseudo-types as types, and a length for the unbounded text and bytea.
_DDL_TYPE_OVERRIDES = {
    "smallserial": "smallint",
    "serial": "integer",
    "bigserial": "bigint",
    "text": "text",
    "bytea": "bytea",
}
_UNBOUNDED_LENGTH = 2**31 - 1


class ColumnMetadata(NamedTuple):
    """Metadata for a column, including its SQL type and ``java.sql.Types`` code."""

    name: str
    declared_type: str
    type_code: int
    is_required: bool
    is_generated: bool


class ForeignKey(NamedTuple):
    """A foreign key whose ``columns`` reference ``parent_columns`` in the ``parent`` table."""

    columns: list[str]
    parent: str
    parent_columns: list[str]


@singledispatch
def table_names(database: Database) -> list[str]:
    """List the tables in the connection's default schema."""
    with database.transaction() as connection:
        tables = _find_tables(connection, connection.getSchema(), None)
    return [name for name, table_type in tables if table_type == "TABLE"]


@singledispatch
def has_table(database: Database, table: str) -> bool:
    """Return whether a table or view with this SQL identifier exists."""
    with database.transaction() as connection:
        return bool(_find_tables(connection, *_resolve_table_name(connection, table)))


@singledispatch
def columns_of(database: Database, table: str) -> list[ColumnMetadata]:
    """Return metadata for a table's columns, in order."""
    with database.transaction() as connection:
        schema_query = f"SELECT * FROM {database.table_sql(table)} WHERE 1 = 0"
        metadata = connection.createStatement().executeQuery(schema_query).getMetaData()
        return [
            ColumnMetadata(
                metadata.getColumnName(position),
                _declared_type(metadata, position),
                metadata.getColumnType(position),
                not metadata.isNullable(position),
                metadata.isAutoIncrement(position),
            )
            for position in range(1, metadata.getColumnCount() + 1)
        ]


@singledispatch
def primary_key(database: Database, table: str) -> list[str]:
    """Return a table's primary key columns in order, or an empty list if it has no primary key."""
    with database.transaction() as connection:
        table_ref = [connection.getCatalog(), *_resolve_table_name(connection, table)]
        rows = read_result_set(
            connection.getMetaData().getPrimaryKeys(*table_ref),
            "KEY_SEQ",
            "COLUMN_NAME",
        )
    return [name for _, name in sorted(rows)]


@singledispatch
def foreign_keys(database: Database, table: str) -> list[ForeignKey]:
    """Return the foreign keys defined on a table."""
    fields = ["FK_NAME", "PKTABLE_NAME", "KEY_SEQ", "FKCOLUMN_NAME", "PKCOLUMN_NAME"]
    with database.transaction() as connection:
        table_ref = [connection.getCatalog(), *_resolve_table_name(connection, table)]
        rows = read_result_set(
            connection.getMetaData().getImportedKeys(*table_ref), *fields
        )
    column_mappings = defaultdict(dict)
    for constraint, parent, _, column, parent_column in sorted(rows):
        column_mappings[constraint, parent][column] = parent_column
    return [
        ForeignKey([*mapping], parent, [*mapping.values()])
        for (_, parent), mapping in column_mappings.items()
    ]


def normalize_column_names(database: Database, names: list[str]) -> list[str]:
    """Case-fold plain lowercase column names as unquoted identifiers, leaving others unchanged."""
    with database.transaction() as connection:
        metadata = connection.getMetaData()
        return [
            (
                _fold_identifier_case(metadata, name)
                if name.islower() and sql_text.is_plain_identifier(name)
                else name
            )
            for name in names
        ]


def _declared_type(metadata, position: int) -> str:
    name = metadata.getColumnTypeName(position)
    type_code = metadata.getColumnType(position)
    size = metadata.getPrecision(position)
    if name in _DDL_TYPE_OVERRIDES or not 0 < size < _UNBOUNDED_LENGTH:
        return _DDL_TYPE_OVERRIDES.get(name, name)
    if type_code in _TYPES_WITH_SCALE:
        return f"{name}({size}, {metadata.getScale(position)})"
    # The length goes before a suffix such as FOR BIT DATA.
    base, sep, suffix = name.partition(" FOR ")
    return (
        f"{base.removesuffix(' ()')}({size}){sep}{suffix}"
        if type_code in _TYPES_WITH_LENGTH
        else name
    )


def _resolve_table_name(connection, table: str) -> tuple[str | None, str]:
    metadata = connection.getMetaData()
    *qualifiers, name = [
        part.text if part.is_quoted else _fold_identifier_case(metadata, part.text)
        for part in sql_text.parse_qualified_name(table)
    ]
    return (qualifiers[-1] if qualifiers else connection.getSchema()), name


def _fold_identifier_case(metadata, name: str) -> str:
    if metadata.storesUpperCaseIdentifiers():
        return name.upper()
    return name.lower() if metadata.storesLowerCaseIdentifiers() else name


def _find_tables(
    connection, namespace: str | None, table: str | None
) -> list[tuple[str, str]]:
    """Return table names and types, rechecking matches as some databases can't escape wildcards."""
    metadata = connection.getMetaData()
    patterns = [_escape_like_pattern(metadata, name) for name in (namespace, table)]
    result_set = metadata.getTables(connection.getCatalog(), *patterns, None)
    return [
        (name, table_type)
        for schema, name, table_type in read_result_set(
            result_set, "TABLE_SCHEM", "TABLE_NAME", "TABLE_TYPE"
        )
        if schema in (None, namespace or schema) and name == (table or name)
    ]


def _escape_like_pattern(metadata, name: str | None) -> str | None:
    escape = metadata.getSearchStringEscape()
    return name and "".join(escape + c if c in ("_", "%", escape) else c for c in name)
