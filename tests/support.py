"""Test helpers for comparing results and inspecting query plans."""

import re
from collections import Counter
from contextlib import closing, contextmanager
from pathlib import Path

import duckdb
from pyspark.sql.pandas.types import from_arrow_schema

NAMES = "id bigint, first_name varchar(1000)"
# Disable AQE coalescing so that small shuffles keep their partitions, as large ones would.
NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}

# Synthetic names that incorrect escaping, trimming or encoding would corrupt.
EDGE_CASE_NAMES = [
    *(
        None,
        "",
        " ",
        "hannah",
        "Hugh",
        "HHH",
        " Hugh ",
        "O'Shea",
        'say "h"',
        "100%",
        "%(id)s",
    ),
    *(
        "NULL",
        "\\N",
        "\\",
        "a\\tb",
        "\\\\n",
        "tab\th",
        "line\nh",
        "cr\rh",
        "crlf\r\n",
        "a.b",
    ),
    *("h\U0001f600h", "ĥ", "ĥ", "һ", "é", "é", " ", "h" * 1000),
]
EDGE_CASE_ROWS = [(index * 7 - 20, name) for index, name in enumerate(EDGE_CASE_NAMES)]


def _to_hashable(value):
    if isinstance(value, dict):
        return tuple(map(_to_hashable, value.values()))
    if isinstance(value, (list, tuple)):
        return tuple(map(_to_hashable, value))
    if isinstance(value, float):
        return f"{value:.10e}"
    return bytes(value) if isinstance(value, bytearray) else value


def to_multiset(rows):
    """Convert a DataFrame or iterable of rows to a multiset for order-independent comparison."""
    return Counter(
        map(_to_hashable, rows.collect() if hasattr(rows, "collect") else rows)
    )


def run_sql(sql, data_dir):
    """Run a DuckDB query over the Parquet tables in a directory and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def fetch_sql_rows(sql, data_dir):
    """Run a DuckDB query and return its rows as tuples."""
    return list(zip(*(column.to_pylist() for column in run_sql(sql, data_dir).columns)))


def assert_matches_sql(actual_df, sql, data_dir):
    """Assert that a DataFrame's column names, types and rows match a DuckDB query result."""
    expected = run_sql(sql, data_dir)
    expected_schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    assert actual_df.schema.simpleString() == expected_schema.simpleString()
    actual_rows = to_multiset(actual_df.toArrow().to_pylist())
    expected_rows = to_multiset(expected.to_pylist())
    extra = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert not (extra or missing), f"surplus {extra[:3]}, lacking {missing[:3]}"


def stored(connect, sql="SELECT * FROM names ORDER BY id"):
    """Query the SQLite test database and return all result rows."""
    with closing(connect()) as connection:
        return connection.execute(sql).fetchall()


def largest_group_fraction(df, group_by):
    """Return the fraction of rows in the largest group."""
    counts = [n for _, n in df.groupBy(group_by).count().collect()]
    return max(counts) / sum(counts)


def get_physical_plan(df):
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(df):
    """Return the number of rows written by shuffles, accurate to three significant digits.

    The DataFrame must already have been collected.
    """
    execution = df._jdf.queryExecution()
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(execution, "formatted")
    counts = re.findall(r"ShuffleQueryStage .*rowCount=([0-9.E+]+)", plan)
    assert counts, plan
    return sum(map(float, counts))


@contextmanager
def settings(spark, values):
    """Temporarily override the Spark session configuration."""
    original_values = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)
