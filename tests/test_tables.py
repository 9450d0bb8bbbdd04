"""Tests for the shared table contract and for Parquet- and JDBC-specific behavior."""

import datetime as dt
from decimal import Decimal
from functools import partial

import pytest
from pyspark.sql import functions as F

from rowferry import Database, JdbcTable, Load, ParquetFiles, ParquetTable
from rowferry.errors import ConcurrentWriteError, MissingTableError, VerificationError
from rowferry.schemas import get_length_limits
from rowferry.sinks.routing import route_rows
from tests.support import NAMES, EDGE_CASE_NAMES, EDGE_CASE_ROWS, to_multiset


def reopen_table(table):
    """Return a new handle to the same table, simulating a process restart."""
    if isinstance(table, ParquetTable):
        return ParquetTable(table.spark, table.path)
    return JdbcTable(table.database, table.name)


def make_df_with_failing_partition(spark):
    """Return a DataFrame whose last partition raises an error when evaluated."""
    name_col = F.when(F.col("id") < 399, "new").otherwise(F.raise_error("broken row"))
    return spark.range(0, 400, numPartitions=4).select("id", name_col)


def test_append_matches_columns_by_position_and_preserves_values(frame, any_table):
    table = any_table([])
    df = frame(EDGE_CASE_ROWS + [(None, None)], "first_name int, id string")
    table.append(df)
    table.append(df)
    assert table.read().dtypes == [("id", "bigint"), ("first_name", "string")]
    assert to_multiset(table.read("id")) == to_multiset(
        (EDGE_CASE_ROWS + [(None, None)]) * 2
    )
    assert table.key_bounds("id") == (
        2 * len(EDGE_CASE_ROWS) + 2,
        2,
        -20,
        EDGE_CASE_ROWS[-1][0],
    )


def test_write_does_not_create_missing_table(frame, any_table):
    table = any_table()
    for write in (
        table.append,
        table.replace,
        partial(table.append_generating_key, key="id"),
    ):
        with pytest.raises(MissingTableError):
            write(frame([(1, "h")]))
    assert not table.exists()


def test_column_count_mismatch_fails_before_writing(frame, any_table):
    with pytest.raises(ValueError, match="cannot write"):
        any_table([]).append(frame([(1,)], "id bigint"))


@pytest.mark.parametrize("name", ["h" * 1001, "h" * 1000 + " "])
def test_append_rejects_value_exceeding_length_limit(frame, any_table, name):
    table = any_table([(1, "old")])
    with pytest.raises(Exception, match="longer than 1000"):
        table.append(frame([(2, "fits"), (3, name)]))
    assert to_multiset(table.read()) == to_multiset([(1, "old")])


def test_create_preserves_existing_table(any_table):
    table = any_table([(1, "old")])
    assert not table.create("other int")
    assert get_length_limits(reopen_table(table).schema()) == {"first_name": 1000}
    assert table.count() == 1


def test_failed_write_preserves_existing_data(spark, frame, any_table):
    table = any_table([(1, "old")])
    for write in (table.append, table.replace):
        with pytest.raises(Exception, match="broken row"):
            write(make_df_with_failing_partition(spark), Load("doomed"))
    with pytest.raises(VerificationError):
        table.replace(frame([(2, "new")]), expected_rows=2)
    assert to_multiset(reopen_table(table).read()) == to_multiset([(1, "old")])
    assert not table.has_load(Load("doomed"))


def test_load_is_idempotent_across_restarts(frame, any_table):
    table = any_table([])
    for key, load in enumerate(
        [Load("it's", 0), Load("it's", 1), Load("it's", 0), Load("other")]
    ):
        for _ in range(2):
            reopen_table(table).append(frame([(key, "h")]), load)
    table.replace(frame([]), Load("other"))
    assert sorted(row.id for row in table.read().collect()) == [0, 1, 3]


def test_recreating_table_clears_only_its_load_history(frame, jdbc_table):
    table = jdbc_table([])
    other_table = JdbcTable(table.database, "others")
    other_table.create(NAMES)
    for target in (table, other_table):
        target.append(frame([(1, "h")]), Load("monday"))
    table.database.execute("DROP TABLE names")
    table.create(NAMES)
    assert not table.has_load(Load("monday")) and other_table.has_load(Load("monday"))


def test_rewrite_can_read_from_target_table(any_table):
    table = any_table([(key, "h") for key in range(50)])
    table.rewrite(lambda df: df.filter("id >= 48"), "id")
    assert to_multiset(table.read()) == to_multiset([(48, "h"), (49, "h")])


def test_generated_keys_continue_without_gaps(frame, any_table):
    table = any_table()
    table.create(NAMES, generated_key="id")
    names = [(name,) for name in EDGE_CASE_NAMES + ["same"] * 50]
    table.append_generating_key(frame(names, "value string").repartition(5), "id")
    first_load_rows = to_multiset(table.read())
    table.append_generating_key(frame(names, "value string"), "id")
    assert sorted(row.id for row in table.read().collect()) == list(
        range(1, 2 * len(names) + 1)
    )
    assert to_multiset(table.read().select("first_name")) == to_multiset(names * 2)
    assert to_multiset(table.read("id", up_to=len(names))) == first_load_rows


def test_key_generation_scans_max_key_only_after_other_write_types(
    frame, parquet_table, monkeypatch
):
    table = parquet_table([(5, "old")])
    name_df = frame([("new",)], "value string")
    table.append_generating_key(name_df, "id")
    with monkeypatch.context() as patch:
        patch.setattr(ParquetTable, "max_key", None)
        reopen_table(table).append_generating_key(name_df, "id")
    table.append(frame([(20, "given")]))
    table.append_generating_key(name_df, "id")
    assert sorted(row.id for row in table.read().collect()) == [5, 6, 7, 20, 21]


def test_routing_writes_matching_rows_and_columns_to_each_table(frame, any_table):
    even_table = any_table([])
    odd_table = any_table([], "id int")
    unused_table = any_table([])
    df = frame([(key, "h") for key in range(6)])
    for _ in range(2):
        route_rows(
            df,
            F.col("id") % 2,
            {0: even_table, 1: odd_table, None: unused_table},
            Load("once"),
        )
    assert to_multiset(even_table.read()) == to_multiset([(0, "h"), (2, "h"), (4, "h")])
    assert to_multiset(odd_table.read()) == to_multiset([(1,), (3,), (5,)])
    assert unused_table.read().collect() == []


@pytest.mark.parametrize(
    "row, complaint", [((2, "h"), "no table"), ((1, "h" * 1001), "longer than")]
)
def test_routing_failure_leaves_all_tables_unchanged(
    frame, parquet_table, row, complaint
):
    tables = {0: parquet_table([]), 1: parquet_table([])}
    with pytest.raises(Exception, match=complaint):
        route_rows(frame([(0, "h"), row]), F.col("id"), tables)
    assert [table.count() for table in tables.values()] == [0, 0]


def test_snapshot_is_isolated_from_later_writes(frame, any_table):
    table = any_table([(1, "old")])
    with table.frozen("id") as snapshot_df:
        table.replace(frame([(2, "new")]))
        assert to_multiset(snapshot_df) == to_multiset([(1, "old")])


def test_reader_sees_original_version_after_replace(frame, parquet_table):
    table = parquet_table([(1, "old")])
    snapshot_df = table.read()
    table.replace(frame([(2, "new")]))
    assert to_multiset(snapshot_df) == to_multiset([(1, "old")])


def test_rewrite_does_not_overwrite_concurrent_append(frame, parquet_table):
    table = parquet_table([(1, "old")])

    def transform_with_concurrent_append(df):
        reopen_table(table).append(frame([(2, "meanwhile")]))
        return df

    with pytest.raises(ConcurrentWriteError):
        table.rewrite(transform_with_concurrent_append)
    assert table.count() == 2


def test_compaction_preserves_rows_and_load_history(frame, parquet_table):
    table = parquet_table([])
    for load_number in range(11):
        table.append(frame([(load_number, "h")]), Load("stream", load_number))
    reopen_table(table).compact()
    assert len(table.folders_in_use()) == 1
    assert (table.count(), table.last_load("stream")) == (11, 10)


def test_table_created_from_files_does_not_modify_source(
    spark, frame, parquet_table, tmp_path
):
    frame(EDGE_CASE_ROWS).write.parquet(str(tmp_path / "given"))
    files = ParquetFiles(spark, str(tmp_path / "given"))
    table = parquet_table()
    table.create_from(files)
    table.rewrite(lambda df: df.filter("id < 0"))
    assert (table.count(), to_multiset(files.read())) == (
        3,
        to_multiset(EDGE_CASE_ROWS),
    )


def test_column_types_round_trip_through_jdbc(jdbc_table):
    schema = (
        "id bigint, ok boolean, n int, x double, d decimal(18,2), born date, seen timestamp_ntz, "
        "b binary"
    )
    date = dt.date(1900, 1, 1)
    timestamp = dt.datetime(2024, 3, 1, 9, 50, 28, 968_192)
    rows = [
        (
            1,
            True,
            -7,
            0.1,
            Decimal("9999999999999999.99"),
            date,
            timestamp,
            b"\x00\xff",
        ),
        (2, None, None, None, None, None, None, None),
    ]
    table = jdbc_table(rows, schema)
    assert (
        table.schema().toDDL().lower().replace(",", ", ").replace("18, 2", "18,2")
        == schema
    )
    assert to_multiset(table.read("id")) == to_multiset(rows)


@pytest.mark.parametrize("n_rows", [0, 1, 10, 11, 21])
def test_unstaged_append_flushes_final_partial_batch(frame, jdbc_table, n_rows):
    table = JdbcTable(
        jdbc_table([], batch_size=10, writers=1).database, "app.names", staged=False
    )
    table.append(frame([(key, "h") for key in range(n_rows)]))
    assert table.count() == n_rows


def test_task_retry_does_not_duplicate_rows(frame, jdbc_table, monkeypatch):
    table = jdbc_table([], batch_size=7)
    original_send = Database.send
    sent_counts = []
    retries = iter([True])

    def send_with_one_retry(database, df, name):
        sent_counts.append(df.count())
        original_send(database, df, name)
        if next(retries, False):
            original_send(database, df, name)

    monkeypatch.setattr(Database, "send", send_with_one_retry)
    table.append(frame(EDGE_CASE_ROWS[:28]))
    assert to_multiset(table.read()) == to_multiset(EDGE_CASE_ROWS[:28])
    # Of the four partitions, only the one whose task was retried is resent.
    assert sent_counts == [7] * 5
    user_tables = table.database.fetch(
        "SELECT tablename FROM sys.systables WHERE tabletype = 'T'"
    )
    assert user_tables == [("NAMES",)]


def test_only_plain_append_commits_per_partition(spark, jdbc_table):
    table = jdbc_table(batch_size=10, writers=4)
    table.database.execute("CREATE TABLE names (id BIGINT CHECK (id <> 39))")
    df = spark.range(0, 40, numPartitions=3)
    for write in (
        table.append_whole,
        table.replace,
        partial(table.append, load=Load("once")),
    ):
        with pytest.raises(Exception, match="check constraint"):
            write(df)
    assert table.count() == 0
    with pytest.raises(Exception, match="check constraint"):
        table.append(df)
    assert sorted(row.id for row in table.read().collect()) == list(range(30))


def test_jdbc_rewrite_sends_only_changed_keys(jdbc_table, monkeypatch):
    rows = [(key, "h") for key in range(100)]
    table = jdbc_table(rows + [(7, "h"), (None, "x"), (None, "x")])
    original_send = Database.send
    sent_counts = []

    def count_and_send(database, df, name):
        sent_counts.append(df.count())
        original_send(database, df, name)

    monkeypatch.setattr(Database, "send", count_and_send)
    table.rewrite(lambda df: df.distinct(), "id")
    assert to_multiset(table.read()) == to_multiset(rows + [(None, "x")])
    assert max(sent_counts) == 2


@pytest.mark.parametrize(
    "given, wanted, fits, too_fine",
    [
        ("double", "bigint", 2.0, 1.9),
        ("decimal(9,3)", "decimal(9,2)", Decimal("1.250"), Decimal("1.255")),
        ("timestamp_ntz", "date", dt.datetime(2024, 3, 1), dt.datetime(2024, 3, 1, 9)),
    ],
)
def test_append_rejects_lossy_cast(frame, any_table, given, wanted, fits, too_fine):
    table = any_table([], f"x {wanted}")
    table.append(frame([(fits,), (None,)], f"x {given}"))
    with pytest.raises(Exception, match="does not fit"):
        table.append(frame([(too_fine,)], f"x {given}"))
    assert table.count() == 2


def test_append_rejects_lossy_cast_in_nested_types(frame, parquet_table):
    table = parquet_table([], "x array<struct<n:int>>")
    source_schema = "x array<struct<n:double>>"
    table.append(frame([([(2.0,), None],), (None,)], source_schema))
    with pytest.raises(Exception, match="does not fit"):
        table.append(frame([([(2.0,), (1.9,)],)], source_schema))
    assert to_multiset(table.read()) == to_multiset([([(2,), None],), (None,)])
