"""Tests for parallel and parameterised JDBC reads from an embedded database."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from rowferry import Database, JdbcQuery, JdbcTable
from rowferry.jobs.copy import copy_above
from rowferry.sources.catalog import table_names
from rowferry.sources.dialects import DIALECTS
from tests.support import EDGE_CASE_ROWS, to_multiset, get_physical_plan

KEY_SETS = {
    "dense": list(range(1, 11)),
    "skewed": [1, 2, 1000],
    "negative": list(range(-5, 6)),
    "one key": [7, 7, 7],
    "empty": [],
    "some null": [1, 2, None, None],
    "all null": [None, None],
    "extreme": [-(2**63), -1, 0, 2**63 - 1, 2**63 - 1],
}
RANGE_PREDICATE = "id >= %(lower_bound)s AND id < %(upper_bound)s"


def count_rows_per_partition(df):
    return [n for _, n in df.groupBy(F.spark_partition_id()).count().collect()]


@pytest.mark.parametrize("keys", KEY_SETS.values(), ids=KEY_SETS)
def test_reads_each_row_once_for_any_reader_count(jdbc_table, keys):
    rows = [(key, "h" * index or None) for index, key in enumerate(keys)]
    table = jdbc_table(rows)
    for readers in (1, 3, 16):
        database = replace(table.database, readers=readers)
        for df in (
            database.read_table("names", "id"),
            database.read_table("names", "id", balanced=False),
            database.read_table("names", "id", spread_by="-LENGTH(first_name)"),
            database.query_by_key("SELECT * FROM names", "names", "id"),
        ):
            assert to_multiset(df) == to_multiset(rows)
            assert df.rdd.getNumPartitions() <= readers


@pytest.mark.parametrize(
    "locator", [None, "1 - LENGTH(first_name)", "not_in_this_table"]
)
def test_hot_and_clustered_keys_are_balanced_across_readers(
    jdbc_table, monkeypatch, locator
):
    monkeypatch.setitem(
        DIALECTS, "derby", replace(DIALECTS["derby"], row_locator=locator)
    )
    rows = [(0, "h" * (n % 50)) for n in range(1000)] + [
        (None, "h" * (n % 50)) for n in range(500)
    ]
    rows += [(start + n, "h") for start in (1, 10**12, 10**15) for n in range(500)]
    df = jdbc_table(rows).database.read_table("names", "id")
    assert to_multiset(df) == to_multiset(rows)
    assert max(count_rows_per_partition(df)) <= 1.5 * len(rows) / 8


def test_balanced_read_partitions_evenly_within_key_bounds(jdbc_table):
    rows = [(key, "h") for key in [*range(900), 10**9]]
    table = JdbcTable(jdbc_table(rows, readers=4).database, "names", balanced=True)
    df = table.read("id", above=99)
    assert to_multiset(df) == to_multiset(rows[100:])
    assert max(count_rows_per_partition(df)) <= 1.5 * 801 / 4


@pytest.mark.parametrize("name", ["source_names", "target_names"])
def test_sample_table_partitions_hold_at_most_20_percent_of_rows(
    spark, jdbc_table, data_dir, name
):
    table = jdbc_table([], "id bigint, first_name varchar(2000)")
    table.append(spark.read.parquet(f"{data_dir}/{name}.parquet"))
    query = f"SELECT * FROM names WHERE {RANGE_PREDICATE}"
    for df in (
        table.read("id"),
        table.database.query_by_key(query, "names", "id"),
        table.database.query_per_range(query, "names", "id"),
    ):
        partition_sizes = count_rows_per_partition(df)
        assert len(partition_sizes) <= 8 and max(partition_sizes) <= 0.2 * sum(
            partition_sizes
        )


def test_large_table_read_uses_more_tasks_than_connections(jdbc_table, monkeypatch):
    rows = [(key * key, "h") for key in range(1200)]
    original_scan = Database._scan
    connection_counts = []
    table = jdbc_table(rows, readers=3, rows_per_task=100)

    def counting_scan(database, relation, predicates=None):
        connection_counts.append(len(predicates or [None]))
        return original_scan(database, relation, predicates)

    monkeypatch.setattr(Database, "_scan", counting_scan)
    df = table.read("id")
    table.database.execute("DELETE FROM names")
    assert to_multiset(df) == to_multiset(rows)
    assert max(connection_counts) == 3 and max(count_rows_per_partition(df)) <= 150


def test_read_without_key_repartitions_to_default_parallelism(spark, jdbc_table):
    table = jdbc_table([(key, "h") for key in range(1000)])
    for df in (table.read(), table.database.query("SELECT * FROM names")):
        assert (
            len(count_rows_per_partition(df)) == spark.sparkContext.defaultParallelism
        )


def test_jdbc_query_works_as_job_source(jdbc_table, parquet_table):
    database = jdbc_table([(key, "h") for key in range(9)]).database
    target = parquet_table([])
    query = f"SELECT id, first_name || %(mark)s AS first_name FROM names WHERE {RANGE_PREDICATE}"
    copy_above(
        JdbcQuery(database, query, "names", "id", {"mark": "!"}), target, "id", 6
    )
    assert to_multiset(target.read()) == to_multiset([(7, "h!"), (8, "h!")])


def test_key_bounds_are_pushed_down_and_split_across_readers(jdbc_table):
    table = jdbc_table([(key, "h") for key in range(1000)], readers=4)
    df = table.read("id", above=899, up_to=979)
    assert sorted(row.id for row in df.collect()) == list(range(900, 980))
    assert count_rows_per_partition(df) == [20] * 4


def test_downstream_filters_and_projections_are_pushed_down(jdbc_table):
    plan = get_physical_plan(
        jdbc_table(EDGE_CASE_ROWS).read("id").filter("id > 5").select("id")
    )
    assert "GreaterThan(ID,5)" in plan and "ReadSchema: struct<ID:bigint>" in plan


def test_string_filter_is_exact_regardless_of_collation(jdbc_table):
    df = jdbc_table([(1, "delete"), (2, "delete ")]).read("id")
    assert to_multiset(df.filter("first_name = 'delete'")) == to_multiset(
        [(1, "delete")]
    )


def test_query_parameters_are_not_interpreted_as_sql(jdbc_table):
    database = jdbc_table(EDGE_CASE_ROWS).database
    query = f"SELECT * FROM names WHERE {RANGE_PREDICATE} AND first_name = %(name)s -- by name"
    for name in ["O'Shea", "\\", "100%", "%(id)s", "x' OR 'a'='a"]:
        result_df = database.query_by_key(query, "names", "id", {"name": name})
        assert to_multiset(result_df) == to_multiset(
            row for row in EDGE_CASE_ROWS if row[1] == name
        )


@pytest.mark.parametrize("name", ["lower_bound", "upper_bound"])
def test_rejects_reserved_range_parameters(new_database, name):
    for run_query in (new_database().query_by_key, new_database().query_per_range):
        with pytest.raises(ValueError, match=name):
            run_query(
                f"SELECT * FROM names WHERE {RANGE_PREDICATE}", "names", "id", {name: 1}
            )


def test_group_spanning_multiple_ranges_is_returned_once(jdbc_table):
    database = jdbc_table([(key, "ab"[key % 2]) for key in range(100)]).database
    query = "SELECT MAX(id) AS id, first_name, COUNT(*) AS n FROM names GROUP BY first_name;"
    for once in (False, True):
        groups_df = database.query_by_key(query, "names", "id", once=once)
        assert to_multiset(groups_df) == to_multiset([(98, "a", 50), (99, "b", 50)])
    assert table_names(database) == ["NAMES"]


def test_query_per_range_does_not_require_key_in_result(jdbc_table):
    database = jdbc_table([(key, "h") for key in range(100)], readers=4).database
    query = f"SELECT COUNT(*) AS n FROM names WHERE {RANGE_PREDICATE}"
    counts_df = database.query_per_range(query, "names", "id")
    assert to_multiset(counts_df) == to_multiset([(25,)] * 4)
    with pytest.raises(ValueError, match="placeholders"):
        database.query_per_range("SELECT * FROM names", "names", "id")


def test_query_runs_against_its_own_database(jdbc_table):
    first_table = jdbc_table([(1, "one")])
    second_table = jdbc_table([(2, "other")])
    [row] = first_table.database.query("SELECT * FROM names").collect()
    assert row.asDict() == {"id": 1, "first_name": "one"}
    assert to_multiset(
        second_table.database.query("SELECT * FROM names")
    ) == to_multiset([(2, "other")])


def test_rejects_invalid_table_names_and_key_columns(jdbc_table):
    database = jdbc_table([(1, "h")]).database
    invalid_args = [
        ("names; DROP TABLE names", "id"),
        ("names", "id)--"),
        ("names", "first_name"),
    ]
    invalid_args += [('"NAMES"; DROP TABLE "NAMES"', "id"), ("names", '"ID" OR "ID"')]
    for table, key in invalid_args:
        for balanced in (False, True):
            with pytest.raises(ValueError):
                database.read_table(table, key, balanced=balanced)


def test_credentials_do_not_leak_into_reprs_plans_or_errors(spark, jdbc_table):
    # Dummy password used only by this test.
    secret = "made-up-password"
    url = f"{jdbc_table([(1, 'h')]).database.url};password={secret}"
    table = JdbcTable(
        Database(spark, url, {"user": "app", "password": secret}), "names"
    )
    with pytest.raises(Exception) as exc_info:
        JdbcTable(
            Database(spark, f"jdbc:nowhere://host?password={secret}"), "names"
        ).exists()
    outputs = [
        repr(table),
        repr(table.database),
        get_physical_plan(table.read("id")),
        str(exc_info.value),
    ]
    assert not any(secret in text for text in outputs)
