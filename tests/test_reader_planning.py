"""Tests for the planning queries issued before a parallel read, and their concurrency."""

from threading import Barrier

import pytest

from rowferry import Client, Database
from rowferry.plans import readers
from tests.support import NAMES, to_multiset
from tests.test_client import RANGE_QUERY_SQL, insert_names

ROWS = [(key, "h") for key in range(-300, 900, 3)]
BOUNDED_QUERY = (
    "SELECT * FROM names WHERE id >= %(lower_bound)s AND id < %(upper_bound)s"
)


@pytest.fixture
def statements(monkeypatch):
    """Record the SQL a method executes. Range count queries fail unless two run concurrently."""
    monkeypatch.setattr(readers, "_ROWS_PER_COUNTER", 100)

    def spy_on(cls, method_name):
        original_fetch = getattr(cls, method_name)
        barrier = Barrier(2, timeout=20)
        queries = []

        def record_and_fetch(self, sql):
            queries.append(sql)
            if "GROUP BY stretch" in sql:
                barrier.wait()
            return original_fetch(self, sql)

        monkeypatch.setattr(cls, method_name, record_and_fetch)
        return queries

    return spy_on


def test_client_counts_key_ranges_concurrently(spark, connect, statements):
    insert_names(connect, ROWS)
    queries = statements(Client, "_fetch")
    client = Client(spark, connect, readers=2)
    assert to_multiset(
        client.query_per_range(RANGE_QUERY_SQL, NAMES, "names", "id")
    ) == to_multiset(ROWS)
    assert sum("GROUP BY" in sql for sql in queries) == 2


def test_table_read_fetches_count_and_bounds_in_one_scan(jdbc_table, statements):
    rows = [*ROWS, (None, "keyless")]
    table = jdbc_table(rows, readers=2)
    queries = statements(Database, "fetch")
    assert to_multiset(table.read("id")) == to_multiset(rows)
    assert ["GROUP BY" in sql for sql in queries] == [False, True, True]


def test_query_by_key_fetches_count_and_bounds_in_one_scan(jdbc_table, statements):
    database = jdbc_table(ROWS, readers=2).database
    queries = statements(Database, "fetch")
    assert to_multiset(
        database.query_by_key(BOUNDED_QUERY, "names", "id")
    ) == to_multiset(ROWS)
    assert ["GROUP BY" in sql for sql in queries] == [False, True, True]


def test_query_per_range_counts_key_ranges_concurrently(jdbc_table, statements):
    database = jdbc_table(ROWS, readers=2).database
    queries = statements(Database, "fetch")
    assert to_multiset(
        database.query_per_range(BOUNDED_QUERY, "names", "id")
    ) == to_multiset(ROWS)
    assert ["GROUP BY" in sql for sql in queries] == [False, True, True]
