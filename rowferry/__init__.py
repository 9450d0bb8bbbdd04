"""Copy, verify and sync relational tables using Apache Spark."""

from rowferry.operators.changes import ChangeLog
from rowferry.operators.user_code import Step
from rowferry.session import build_session
from rowferry.sinks.statement import Statement
from rowferry.sources.base import Source
from rowferry.sources.client import Client
from rowferry.sources.database import Database, JdbcQuery
from rowferry.sources.files import ParquetFiles
from rowferry.sources.sqlite import SqliteDatabase
from rowferry.tables.base import Load, Table
from rowferry.tables.jdbc import JdbcTable
from rowferry.tables.parquet import ParquetTable
from rowferry.tables.sqlite import SqliteTable

__all__ = [
    "ChangeLog",
    "Client",
    "Database",
    "JdbcQuery",
    "JdbcTable",
    "Load",
    "ParquetFiles",
    "ParquetTable",
    "Source",
    "SqliteDatabase",
    "SqliteTable",
    "Statement",
    "Step",
    "Table",
    "build_session",
]
