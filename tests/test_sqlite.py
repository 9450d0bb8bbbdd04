"""Tests for SQLite tables, which Spark tasks read and write from separate processes."""

import datetime as dt
import sqlite3
import uuid
from decimal import Decimal
from functools import partial

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from rowferry import Load, SqliteDatabase, SqliteTable
from rowferry.errors import MissingTableError, VerificationError
from rowferry.jobs.archive import Archive, archive_old_rows
from rowferry.jobs.load import create_and_load, load_conforming
from rowferry.jobs.migrate import migrate_database
from rowferry.schemas import convert_json_columns
from rowferry.sources import catalog
from tests.support import NAMES, EDGE_CASE_ROWS, to_multiset

# Synthetic test table name that would inject SQL if it were not quoted correctly.
QUOTED_NOTES_TABLE = '"x""; DROP TABLE ""User""; --"'


@pytest.fixture
def new_sqlite(spark, tmp_path):
    def make_database(database_cls=SqliteDatabase, **options):
        path = tmp_path / f"{uuid.uuid4().hex} #?.db"
        path.touch()
        return database_cls(spark, str(path), **options)

    return make_database


@pytest.mark.parametrize("load", [None, Load("first")])
def test_all_types_round_trip(frame, new_sqlite, load):
    schema = (
        "id bigint, `a.b` string, n smallint, ok boolean, score double, price decimal(15,2), "
        "balance decimal(18,2), day date, seen timestamp_ntz, badge binary"
    )
    numeric_values = (
        -32768,
        True,
        0.1,
        Decimal("-9999999999999.99"),
        Decimal("1234567890123456.70"),
    )
    other_values = (dt.date(1, 1, 1), dt.datetime(2024, 3, 10, 2, 30, 0, 10), b"\0\xff")
    rows = [
        (*row, *numeric_values, *other_values)
        for row in [*EDGE_CASE_ROWS, (2**63 - 1, "007"), (0, "a\0b")]
    ]
    rows += [(None,) * 10, (*[None] * 9, b"")]
    table = SqliteTable(new_sqlite(), "things")
    create_and_load(frame(rows, schema), table, load=load)
    assert table.read().dtypes == frame(rows, schema).dtypes
    assert to_multiset(table.read("id").toArrow().to_pylist()) == to_multiset(rows)


@pytest.mark.parametrize("load", [None, Load("first")])
def test_extreme_years_round_trip_and_filter_correctly(frame, new_sqlite, load):
    early_rows = [
        ("-5877641-06-23", "-290308-12-21 19:59:05.224192"),
        ("-0001-12-31", "-0001-12-31 23:59:59.999999"),
        ("0000-01-01", "0000-01-01 00:00:00"),
    ]
    late_rows = [
        ("+10000-01-01", "+10000-01-01 00:00:00"),
        ("+5881580-07-11", "+294247-01-10 04:00:54.775807"),
    ]
    strings_df = frame(early_rows + late_rows, "day string, seen string")
    df = strings_df.select(
        F.col("day").cast("date"), F.col("seen").cast("timestamp_ntz")
    )
    table = SqliteTable(new_sqlite(), "times")
    create_and_load(df, table, load=load)
    for predicate, expected in [
        ("1 = 1", early_rows + late_rows),
        ("day < '0001-01-01' AND seen < '0001-01-01 00:00:00'", early_rows),
        ("day > '9999-12-31' AND seen > '9999-12-31 23:59:59.999999'", late_rows),
    ]:
        assert to_multiset(
            table.database.read_where("times", predicate).to(strings_df.schema)
        ) == to_multiset(expected)


def test_very_long_string_in_array_round_trips(frame, new_sqlite):
    lengths_df = frame([(20_000_001,)], "n int")
    df = lengths_df.select(F.array(F.repeat(F.lit("h"), F.col("n"))).alias("tags"))
    table = SqliteTable(new_sqlite(), "things")
    create_and_load(df, table)
    stored_df = convert_json_columns(table.read(), df.schema)
    assert to_multiset(stored_df.select(F.xxhash64("tags"))) == to_multiset(
        df.select(F.xxhash64("tags"))
    )


def test_read_partitions_are_balanced_regardless_of_key(frame, new_sqlite):
    rows = [(None, 7), (1, None), (1, 7), (1, 7)] * 25
    table = SqliteTable(new_sqlite(readers=4), "pairs")
    create_and_load(frame(rows, "id bigint, rowid bigint"), table)
    for df in (table.read(), table.read("id")):
        assert to_multiset(df) == to_multiset(rows)
        assert list(to_multiset(df.select(F.spark_partition_id())).values()) == [25] * 4


def test_reads_all_rows_from_views_and_tables_without_rowid(frame, new_sqlite):
    database = new_sqlite()
    database.execute(
        "CREATE TABLE names (id INTEGER PRIMARY KEY, first_name TEXT) WITHOUT ROWID",
        "CREATE VIEW seen AS SELECT * FROM names",
    )
    SqliteTable(database, "names").append(frame(EDGE_CASE_ROWS))
    for name in ("names", "seen"):
        assert to_multiset(database.read_table(name, "id")) == to_multiset(
            EDGE_CASE_ROWS
        )


def test_task_retry_after_commit_does_not_duplicate_rows(frame, new_sqlite):
    class FailAfterCommitConnection(sqlite3.Connection):
        n_commits = 0

        def commit(self):
            super().commit()
            self.n_commits += 1
            task_context = TaskContext.get()
            if (
                task_context
                and task_context.attemptNumber() == 0
                and self.n_commits == 2
            ):
                raise ConnectionError("the executor is gone")

    class FlakyDatabase(SqliteDatabase):
        @property
        def connect(self):
            return partial(
                sqlite3.connect, self.url, timeout=60, factory=FailAfterCommitConnection
            )

    rows = [(key % 300, "h") for key in range(400)]
    table = SqliteTable(new_sqlite(FlakyDatabase, writers=2, batch_size=1), "names")
    create_and_load(frame(rows), table, NAMES)
    assert to_multiset(table.read()) == to_multiset(rows)


@pytest.mark.parametrize("microsecond", [0, 500_000])
def test_archives_only_rows_before_cutoff(frame, new_sqlite, tmp_path, microsecond):
    cutoff = dt.datetime(2024, 3, 10, 0, 0, 0, microsecond)
    archive_dir = str(tmp_path / "archive")
    rows = [(1, cutoff + dt.timedelta(microseconds=n)) for n in (-1, -1, 0, 1)] + [
        (None, None)
    ]
    table = SqliteTable(new_sqlite(), "changes")
    create_and_load(frame(rows, "id bigint, seen timestamp_ntz"), table)
    with pytest.raises(VerificationError):
        table.delete_where("id = 1", 3, Load("miscounted"))
    assert table.count() == 5 and not table.has_load(Load("miscounted"))
    assert [
        archive_old_rows(table, "seen", cutoff, archive_dir, "id") for _ in range(2)
    ] == [2, 0]
    assert to_multiset(table.read()) == to_multiset(rows[2:])
    archived_df = Archive(table.spark, archive_dir, table.schema()).read()
    assert to_multiset(archived_df) == to_multiset(
        (*row, row[1].date()) for row in rows[:2]
    )


def test_quarantines_rows_that_violate_declared_types(frame, new_sqlite, parquet_table):
    table = SqliteTable(new_sqlite(), "things")
    quarantine = parquet_table()
    schema = "n int, price decimal(19,3), tags array<string>, home struct<town:string>, code string"
    code = str(uuid.UUID(int=1))
    max_price = Decimal("9999999999999.99")
    valid_rows = [(-32768, max_price, ["h"], (None,), code), (None,) * 5]
    rejected_rows = [
        (32768, Decimal("1.001"), None, None, None, "n"),
        (1, Decimal("1.001"), None, None, None, "price"),
        # Within the declared precision, but SQLite would round it to a float.
        (1, Decimal("1234567890123456.78"), None, None, None, "price"),
        (1, None, ["too long"], None, None, "tags"),
    ]
    df = frame([*valid_rows, *(row[:-1] for row in rejected_rows)], schema)
    with pytest.raises(MissingTableError):
        load_conforming(df, table, quarantine)
    assert not (table.exists() or quarantine.exists())
    columns_ddl = (
        "n SMALLINT, price DECIMAL(18, 2), tags VARCHAR(8), home JSON, code UUID"
    )
    table.database.execute(f"CREATE TABLE things ({columns_ddl})")
    load_conforming(df, table, quarantine)
    assert to_multiset(table.read()) == to_multiset(
        [(-32768, max_price, '["h"]', '{"town":null}', code), valid_rows[1]]
    )
    assert to_multiset(quarantine.read()) == to_multiset(rejected_rows)


@pytest.mark.parametrize("load", [None, Load("first")])
@pytest.mark.parametrize(
    "declared, given, value",
    [("UUID", "string", "007"), ("DOUBLE", "double", float("nan"))],
)
def test_append_rejects_values_sqlite_would_coerce(
    frame, new_sqlite, declared, given, value, load
):
    table = SqliteTable(new_sqlite(), "things")
    table.database.execute(f"CREATE TABLE things (x {declared})")
    with pytest.raises(Exception, match=f"a value of x does not fit {declared}"):
        table.append(frame([(value,)], f"x {given}"), load)
    assert table.count() == 0


@pytest.mark.parametrize(
    "declared, value",
    [("DECIMAL(3, 2)", "1.001"), ("TIMESTAMP", "'2024-03-01 10:00:00+02:00'")],
)
def test_read_rejects_lossy_cast_to_declared_type(new_sqlite, declared, value):
    database = new_sqlite()
    database.execute(
        f"CREATE TABLE things (x {declared})", f"INSERT INTO things VALUES ({value})"
    )
    with pytest.raises(Exception, match="a value of x does not fit"):
        database.read_table("things").collect()


@pytest.mark.parametrize("loads", [[None], [Load("move")] * 2])
def test_migration_preserves_tables_and_continues_key_sequence(new_sqlite, loads):
    source, target = new_sqlite(), new_sqlite()
    source.execute(
        'CREATE TABLE "User" ("Id" INTEGER PRIMARY KEY AUTOINCREMENT, "a.b" VARCHAR(9))',
        f'CREATE TABLE {QUOTED_NOTES_TABLE} ("order" SMALLINT NOT NULL, PRICE DECIMAL(7, 2), seen TIMESTAMP, '
        'tag BLOB, odd "x); --", owner INT REFERENCES "User", PRIMARY KEY (owner, "order"))',
        "CREATE TABLE words (word TEXT)",
        """INSERT INTO "User" VALUES (-4, ''), (3, 'two '), (70, NULL)""",
        f"INSERT INTO {QUOTED_NOTES_TABLE} VALUES (1, 2.50, '2024-03-01 09:50:28.968192', X'00ff', 'h', 3)",
    )
    for load in loads:
        assert migrate_database(source, target, load) == catalog.table_names(source)
    for table in ('"User"', QUOTED_NOTES_TABLE, "words"):
        for get_metadata in (
            catalog.columns_of,
            catalog.primary_key,
            catalog.foreign_keys,
        ):
            assert get_metadata(target, table) == get_metadata(source, table)
        assert target.fetch(f"SELECT * FROM {table}") == source.fetch(
            f"SELECT * FROM {table}"
        )
    assert catalog.primary_key(target, QUOTED_NOTES_TABLE) == ["owner", "order"]
    assert catalog.foreign_keys(target, QUOTED_NOTES_TABLE) == [
        (["owner"], "User", ["Id"])
    ]
    target.execute("""INSERT INTO "User" ("a.b") VALUES ('later')""")
    assert SqliteTable(target, '"User"').max_key("Id") == 71
    with pytest.raises(ValueError, match="already"):
        migrate_database(source, target)


def test_jdbc_identity_columns_are_migrated_or_rejected(new_database, new_sqlite):
    source, target = new_database(), new_sqlite()
    source.execute(
        "CREATE TABLE names (id BIGINT GENERATED ALWAYS AS IDENTITY PRIMARY KEY, name VARCHAR(9))",
        "INSERT INTO names (name) VALUES '007', NULL",
    )
    migrate_database(source, target)
    target.execute("INSERT INTO names (name) VALUES ('later')")
    assert to_multiset(target.read_table("names", "id")) == to_multiset(
        [(1, "007"), (2, None), (3, "later")]
    )
    source.execute("CREATE TABLE loose (n INT GENERATED ALWAYS AS IDENTITY)")
    with pytest.raises(ValueError, match="cannot generate"):
        migrate_database(source, new_sqlite())
