"""Tests for jobs that use database names, types and keys: migration, conforming loads, archival."""

import datetime as dt
from decimal import Decimal
from graphlib import CycleError

import pytest
from pyspark.sql import functions as F

from rowferry import JdbcTable, Load
from rowferry.errors import MissingTableError, VerificationError
from rowferry.jobs import copy, merge, repair
from rowferry.jobs.archive import DAY_COLUMN, Archive, archive_old_rows
from rowferry.jobs.load import load_conforming
from rowferry.jobs.migrate import migrate_database
from rowferry.jobs.references import (
    ForeignKeyReference,
    RelatedTable,
    load_related_tables,
)
from rowferry.operators.changes import ChangeLog
from rowferry.schemas import convert_json_columns
from rowferry.sources import catalog
from tests.support import EDGE_CASE_ROWS, to_multiset

QUOTED_NOTES_TABLE = '"x""; DROP TABLE ""User""; --"'


def test_copy_and_update_support_quoted_identifiers(frame, new_database, parquet_table):
    table = JdbcTable(new_database(), 'app."old.Names"')
    table.create("UserId bigint, `First Name` varchar(1000)", generated_key="UserId")
    copy.copy_table(parquet_table(EDGE_CASE_ROWS), table, "id", Load("first"))
    schema = "change_id int, change_kind string, changed_at int, UserId int, `First Name` string"
    merge.update_by_key(
        table, frame([(1, "update", 1, -20, "new")], schema), ChangeLog("UserId")
    )
    for key in ("UserId", '"UserId"'):
        assert to_multiset(table.read(key)) == to_multiset(
            [(-20, "new"), *EDGE_CASE_ROWS[1:]]
        )
    assert (
        table.has_load(Load("first"))
        and not JdbcTable(table.database, '"old_Names"').exists()
    )


def test_migration_preserves_tables_and_continues_identity_sequence(new_database):
    source, target = new_database(), new_database()
    source.execute(
        'CREATE TABLE "User" ("Id" INT GENERATED ALWAYS AS IDENTITY PRIMARY KEY, "a.b" VARCHAR(9))',
        f'CREATE TABLE {QUOTED_NOTES_TABLE} ("order" SMALLINT NOT NULL, price DECIMAL(7, 2), seen TIMESTAMP, '
        'tag VARCHAR(4) FOR BIT DATA, owner INT REFERENCES "User", PRIMARY KEY (owner, "order"))',
        "CREATE TABLE words (word CLOB)",
        """INSERT INTO "User" ("a.b") VALUES '', 'two ', NULL""",
        f"INSERT INTO {QUOTED_NOTES_TABLE} VALUES (1, 2.50, '2024-03-01 09:50:28.968192', X'00ff', 3)",
    )
    for _ in range(2):
        assert len(migrate_database(source, target, Load("move"))) == 3
    for table in ('"User"', QUOTED_NOTES_TABLE, "words"):
        for get_metadata in (
            catalog.columns_of,
            catalog.primary_key,
            catalog.foreign_keys,
        ):
            assert get_metadata(target, table) == get_metadata(source, table)
        assert to_multiset(target.read_table(table)) == to_multiset(
            source.read_table(table)
        )
    target.execute("""INSERT INTO "User" ("a.b") VALUES ('later')""")
    assert JdbcTable(target, '"User"').max_key("Id") == 4
    with pytest.raises(ValueError, match="already"):
        migrate_database(source, target)


def test_arrays_and_structs_round_trip_through_jdbc_as_json(jdbc_table, parquet_table):
    schema = "id bigint, aliases array<string>, home struct<town:string,district:int>"
    rows = [(1, ["h", None, 'a"\\'], ("é", 7)), (2, [], (None, None)), (3, None, None)]
    source = parquet_table(rows, schema)
    target = jdbc_table()
    copy.copy_to_new_table(source, target, "id")
    repair.verify_copy(source, target, "id")
    assert to_multiset(
        convert_json_columns(target.read("id"), source.schema())
    ) == to_multiset(rows)
    copy.copy_table(target, source, "id")
    assert to_multiset(source.read()) == to_multiset(rows * 2)


def test_quarantines_rows_that_do_not_fit_target_column_types(
    frame, jdbc_table, parquet_table
):
    table, quarantine = jdbc_table(), parquet_table()
    valid_rows = [(["h"], Decimal("9.990"), -32768, "x"), (None, None, None, "x")]
    rejected_by_column = {
        "n": (["too long"], Decimal("1.001"), 32768, "x"),
        "price": ([], Decimal("1.001"), 1, "x"),
        "tags": (["too long"], None, 1, "x"),
    }
    schema = "tags array<string>, price decimal(9,3), n int, unused string"
    source_df = frame([*valid_rows, *rejected_by_column.values()], schema)
    with pytest.raises(MissingTableError):
        load_conforming(source_df, table, quarantine)
    assert not quarantine.exists()
    table.database.execute(
        "CREATE TABLE names (n SMALLINT, price DECIMAL(3, 2), tags VARCHAR(8))"
    )
    load_conforming(source_df, table, quarantine)
    assert to_multiset(table.read()) == to_multiset(
        [(-32768, Decimal("9.99"), '["h"]'), (None, None, None)]
    )
    assert to_multiset(quarantine.read()) == to_multiset(
        (*row, column) for column, row in rejected_by_column.items()
    )


def test_archives_rows_exactly_once_despite_failure_and_late_row(
    spark, frame, jdbc_table, monkeypatch, tmp_path
):
    def make_timestamp(day, hour=0):
        return dt.datetime(2024, 3, day, hour)

    schema = "id bigint, seen timestamp_ntz"
    archive_dir = str(tmp_path / "archive")
    rows = [
        (day, make_timestamp(day, hour)) for day in (9, 10, 11) for hour in (0, 0, 23)
    ] + [(None, None)]
    table = jdbc_table(rows, schema)
    late_rows = [(9, make_timestamp(9))]
    archive = Archive(spark, archive_dir, table.schema())
    original_delete = table.delete_where

    def insert_late_row_then_delete(*args):
        table.append(frame(late_rows, schema))
        original_delete(*args)

    with monkeypatch.context() as patch, pytest.raises(VerificationError):
        patch.setattr(table, "delete_where", insert_late_row_then_delete)
        archive_old_rows(table, "seen", make_timestamp(10, 12), archive_dir)
    assert (table.count(), archive.read().count()) == (11, 5)
    cutoffs = [make_timestamp(1), make_timestamp(11), make_timestamp(11)]
    assert [
        archive_old_rows(table, "seen", cutoff, archive_dir, "id") for cutoff in cutoffs
    ] == [6, 1, 0]
    assert to_multiset(table.read()) == to_multiset(rows[6:])
    assert to_multiset(archive.read()) == to_multiset(
        (*row, row[1].date()) for row in rows[:6] + late_rows
    )
    partition_df = archive.read().filter(F.col(DAY_COLUMN) == dt.date(2024, 3, 10))
    assert all(
        "=2024-03-10/" in path
        for (path,) in partition_df.select(F.input_file_name()).collect()
    )


def test_row_rejection_cascades_to_descendants(
    new_database, parquet_table, large_tables
):
    target = new_database()
    target.execute(
        "CREATE TABLE a (id BIGINT PRIMARY KEY, up BIGINT)",
        "CREATE TABLE b (id BIGINT PRIMARY KEY, up BIGINT REFERENCES a)",
        "CREATE TABLE c (id BIGINT, up BIGINT REFERENCES b)",
    )
    expected_outcomes = {
        "c": [(5, 3, "loaded")] * 50
        + [(6, 4, "parent_refused"), (7, None, "no_parent")],
        "b": [(3, 1, "loaded"), (4, 2, "parent_refused"), (8, 9, "no_parent")],
        "a": [(1, None, "loaded"), (2, -1, "failed_check")],
    }
    tables = {}
    for name, rows in expected_outcomes.items():
        source = parquet_table([row[:2] for row in rows], "id bigint, up bigint")
        outputs = JdbcTable(target, name), parquet_table()
        tables[name] = RelatedTable(source, *outputs, "id", F.col("up") > 0)
    references = [
        ForeignKeyReference("c", "up", "b"),
        ForeignKeyReference("b", "up", "a"),
    ]
    with pytest.raises(CycleError):
        load_related_tables(tables, [*references, ForeignKeyReference("a", "up", "c")])
    load_related_tables(tables, references)
    for name, table in tables.items():
        loaded_df = table.target.read().withColumn("outcome", F.lit("loaded"))
        assert to_multiset(loaded_df.union(table.quarantine.read())) == to_multiset(
            expected_outcomes[name]
        )
