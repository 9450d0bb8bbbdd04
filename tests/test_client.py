"""Tests for queries and statements executed through a Python DB-API client."""

from contextlib import closing

import pytest
from pyspark import TaskContext
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from rowferry import Client, Statement
from rowferry.jobs.user_job import lookup_and_load
from rowferry.operators.skew import fits_broadcast
from rowferry.operators.user_code import map_values
from tests.support import NAMES, EDGE_CASE_ROWS, to_multiset, stored

RANGE_QUERY_SQL = "SELECT * FROM names WHERE id >= :lower_bound AND id < :upper_bound"
LIST_TABLES_SQL = "SELECT name FROM sqlite_master WHERE type = 'table'"


def insert_names(connect, rows):
    with closing(connect()) as connection, connection:
        connection.executemany("INSERT INTO names VALUES (?, ?)", rows)


@pytest.mark.parametrize("repeatable", [False, True])
@pytest.mark.parametrize(
    "n_rows, n_batches", [(0, 0), (1, 1), (10_000, 1), (10_001, 2), (20_001, 3)]
)
def test_statement_commits_per_batch(spark, connect, n_rows, n_batches, repeatable):
    sql = "INSERT INTO names (id) VALUES (?)"
    insert = Statement(connect, sql, writers=1, repeatable=repeatable)
    assert insert(spark.range(n_rows)) == (n_rows, n_batches)
    assert len(stored(connect)) == n_rows


def test_insert_update_delete_and_upsert_bind_values_unchanged(frame, connect):
    rows = EDGE_CASE_ROWS + [(2**63 - 1, "'); DROP TABLE names; --")]
    insert_sql = "INSERT INTO names VALUES (?, ?)"
    Statement(connect, insert_sql, batch_size=4)(frame(rows))
    assert stored(connect) == rows
    Statement(connect, "DELETE FROM names WHERE id = ?")(frame(rows[2:]).select("id"))
    update = Statement(
        connect, "UPDATE names SET first_name = ? WHERE id = ? OR id = -?"
    )
    update(frame([(20, "O'Shea"), (None, "nobody")]).select("first_name", "id", "id"))
    upsert_sql = (
        f"{insert_sql} ON CONFLICT DO UPDATE SET first_name = excluded.first_name"
    )
    Statement(connect, upsert_sql)(frame([(-13, None), (5, "new")]))
    assert stored(connect) == [(-20, "O'Shea"), (-13, None), (5, "new")]


def test_failed_batch_rolls_back_and_fails_job(frame, connect):
    insert = Statement(
        connect, "INSERT INTO names VALUES (?, ?)", batch_size=2, writers=1
    )
    with pytest.raises(PythonException, match="UNIQUE"):
        insert(frame([(1, "a"), (2, "b"), (3, "c"), (1, "again"), (4, "d")]))
    assert stored(connect) == [(1, "a"), (2, "b")]
    assert stored(connect, LIST_TABLES_SQL) == [("names",)]


@pytest.mark.parametrize(
    "rows", [EDGE_CASE_ROWS, [(7, "one")], []], ids=["odd", "one", "none"]
)
def test_reads_each_keyed_row_once_for_any_reader_count(spark, connect, rows):
    insert_names(connect, rows)
    for readers, n_ranges in [(1, 1), (3, None), (8, 5)]:
        client = Client(spark, connect, readers, batch_size=4)
        df = client.query_per_range(
            RANGE_QUERY_SQL, NAMES, "names", "id", n_ranges=n_ranges
        )
        assert to_multiset(df) == to_multiset(rows)
        assert df.rdd.getNumPartitions() <= readers


def test_dense_key_range_is_balanced_across_readers(spark, connect):
    insert_names(connect, [(key, "h") for key in [*range(1000), 4000]])
    df = Client(spark, connect, readers=4).query_per_range(
        RANGE_QUERY_SQL, NAMES, "names", "id"
    )
    assert max(n for _, n in df.groupBy(F.spark_partition_id()).count().collect()) < 260


def test_result_of_unknown_size_is_not_broadcastable(spark, connect):
    assert not fits_broadcast(
        Client(spark, connect).query("SELECT * FROM names", NAMES)
    )


def test_client_binds_parameters_as_values(spark, connect):
    insert_names(connect, EDGE_CASE_ROWS)
    client = Client(spark, connect, readers=2)
    range_query = f"{RANGE_QUERY_SQL} AND first_name = :name"
    for name in ["O'Shea", "\\", "x' OR 'a'='a"]:
        params = {"name": name}
        expected = to_multiset(row for row in EDGE_CASE_ROWS if row[1] == name)
        result_df = client.query(
            "SELECT * FROM names WHERE first_name = :name", NAMES, params
        )
        assert to_multiset(result_df) == expected
        assert (
            to_multiset(
                client.query_per_range(range_query, NAMES, "names", "id", params)
            )
            == expected
        )


@pytest.mark.parametrize(
    "sql, table, key, params",
    [
        ("SELECT * FROM names WHERE id >= :lower_bound", "names", "id", None),
        (RANGE_QUERY_SQL, "names", "id", {"upper_bound": 5}),
        (RANGE_QUERY_SQL, "names; DROP TABLE names", "id", None),
        (RANGE_QUERY_SQL, "names", "first_name", None),
    ],
)
def test_rejects_range_queries_that_risk_duplicates_or_sql_injection(
    spark, connect, sql, table, key, params
):
    insert_names(connect, [(1, "h")])
    with pytest.raises(ValueError):
        Client(spark, connect).query_per_range(sql, NAMES, table, key, params)


def test_query_accepts_positional_parameters(spark, connect):
    insert_names(connect, EDGE_CASE_ROWS)
    query = "SELECT * FROM names WHERE id = ? OR first_name = ?"
    result_df = Client(spark, connect).query(query, NAMES, (-20, "O'Shea"))
    assert to_multiset(result_df) == to_multiset([(-20, None), (29, "O'Shea")])


@pytest.mark.parametrize(
    "columns, complaint",
    [
        ("id AS key, first_name", "returns the columns"),
        ("id * 1.9 AS id, first_name", "fraction"),
    ],
)
def test_query_rejects_column_mismatch_and_lossy_cast(
    spark, connect, columns, complaint
):
    insert_names(connect, [(1, "h")])
    with pytest.raises(PythonException, match=complaint):
        Client(spark, connect).query(f"SELECT {columns} FROM names", NAMES).collect()


def test_named_parameters_bind_by_column_name(frame, connect):
    df = frame(EDGE_CASE_ROWS).select("first_name", F.lit("unused"), "id")
    with pytest.raises(ValueError, match="nickname"):
        Statement(connect, "INSERT INTO names VALUES (:id, :nickname)")(df)
    Statement(
        connect, "INSERT INTO names SELECT :id, :first_name WHERE ':no' <> '' -- :nor"
    )(df)
    assert stored(connect) == EDGE_CASE_ROWS


@pytest.mark.parametrize("repeatable", [False, True])
def test_statement_preserves_upstream_parallelism(spark, connect, repeatable):
    df = spark.range(0, 64, numPartitions=64)
    partition_ids_df = map_values(
        df, lambda _: TaskContext.get().partitionId(), ["id"], "task", "int"
    )
    Statement(
        connect, "INSERT INTO names VALUES (?, ?)", writers=2, repeatable=repeatable
    )(partition_ids_df)
    assert stored(connect, "SELECT COUNT(DISTINCT first_name) FROM names") == [(64,)]


def test_lookup_queries_hot_key_once(spark, frame, connect, large_tables):
    insert_names(connect, [(1, "one"), (2, None)])
    with closing(connect()) as connection:
        connection.execute("CREATE TABLE found (id, old_name, draw, has_source)")
    query = "SELECT first_name AS old_name, random() AS draw FROM names WHERE id = ?"
    insert = Statement(
        connect, "INSERT INTO found VALUES (:id, :old_name, :draw, :has_source)"
    )
    df = frame([(1, "x")] * 300 + [(2, "x"), (3, "x"), (None, "x")])
    lookup_and_load(
        df, Client(spark, connect), query, ["id"], insert, ["string", "bigint"]
    )
    counts_sql = "SELECT id, old_name, has_source, COUNT(*), COUNT(DISTINCT draw) FROM found GROUP BY 1"
    unmatched = [(None, None, 0, 1, 0), (3, None, 0, 1, 0)]
    assert to_multiset(stored(connect, counts_sql)) == to_multiset(
        [(1, "one", 1, 300, 1), (2, None, 1, 1, 1), *unmatched]
    )
