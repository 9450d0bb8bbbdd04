import os
import sqlite3
import uuid
from contextlib import closing
from functools import partial

import pytest

from rowferry import Database, JdbcTable, ParquetTable, build_session
from rowferry.sources.memory import from_rows
from tests.made_up_tables import write_edge_case_tables, write_empty_tables
from tests.support import NAMES, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "rowferry-tests",
        {
            # Retry a failed task once, to mimic task retries on a cluster.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "4g",
            # Most plans run once on a few rows, too briefly for the optimizing JIT to pay off.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_dir / "shared"),
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    session._jvm.java.lang.System.setProperty(
        "derby.stream.error.file", str(tmp_dir / "derby.log")
    )
    return session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def data_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(data_root, tmp_path_factory):
    return write_edge_case_tables(
        f"{data_root}/sf0.001", tmp_path_factory.mktemp("awkward")
    )


@pytest.fixture(scope="session")
def empty_dir(data_root, tmp_path_factory):
    return write_empty_tables(f"{data_root}/sf0.001", tmp_path_factory.mktemp("empty"))


@pytest.fixture
def frame(spark):
    """Build a DataFrame from tuples; the default columns are id and first_name."""
    return lambda rows, schema=NAMES: from_rows(spark, rows, schema)


@pytest.fixture
def new_database(spark):
    """Create an empty, embedded, in-memory Derby database."""
    return lambda **db_options: Database(
        spark, f"jdbc:derby:memory:{uuid.uuid4().hex};create=true", **db_options
    )


@pytest.fixture
def connect(tmp_path):
    """Return a connection factory for a SQLite file containing an empty ``names`` table."""
    connection_factory = partial(
        sqlite3.connect, str(tmp_path / "names.db"), timeout=60
    )
    with closing(connection_factory()) as connection:
        connection.execute("CREATE TABLE names (id INTEGER UNIQUE, first_name TEXT)")
    return connection_factory


def _populate_table(table, rows, schema):
    if rows is not None:
        table.create(schema)
        if rows:
            table.append(from_rows(table.spark, rows, schema))
    return table


@pytest.fixture
def parquet_table(spark, tmp_path):
    """Build a Parquet table with the given rows; it is not created if ``rows`` is None."""
    return lambda rows=None, schema=NAMES: _populate_table(
        ParquetTable(spark, str(tmp_path / uuid.uuid4().hex)), rows, schema
    )


@pytest.fixture
def jdbc_table(new_database):
    """Build a ``names`` table in a fresh database; it is not created if ``rows`` is None."""
    return lambda rows=None, schema=NAMES, **db_options: _populate_table(
        JdbcTable(new_database(**db_options), "names"), rows, schema
    )


@pytest.fixture(params=["parquet_table", "jdbc_table"])
def any_table(request):
    """Run a test once for each table type."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def large_tables(spark):
    """Disable automatic broadcast joins to get the query plans used for large tables."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
