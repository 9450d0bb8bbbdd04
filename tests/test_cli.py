"""Tests for the command-line interface."""

import pytest

from rowferry import ParquetTable
from rowferry.cli import main
from rowferry.commands import COMMANDS
from rowferry.errors import VerificationError
from tests.support import NAMES, EDGE_CASE_ROWS, to_multiset, stored


@pytest.mark.parametrize("command", COMMANDS)
def test_help_prints_usage_for_every_command(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([command, "--help"])
    usage = capsys.readouterr().out.partition("\n\n")[0]
    positionals = [
        word for word in usage.split()[3:] if word.isidentifier() and word.islower()
    ]
    assert "--batch-size" in usage
    assert positionals and len(set(positionals)) == len(positionals)


def test_seed_copy_and_verify_between_two_databases(jdbc_table, monkeypatch, tmp_path):
    source, target = jdbc_table(), jdbc_table()
    monkeypatch.setenv("ROWFERRY_SHOP_URL", source.database.url)
    monkeypatch.setenv("ROWFERRY_ARCHIVE_URL", target.database.url)
    monkeypatch.setenv(
        "ROWFERRY_ARCHIVE_DRIVER", "org.apache.derby.iapi.jdbc.AutoloadedDriver"
    )
    tables = ["db:shop:names", "db:archive:names"]
    main(["seed-then-copy", *tables, "200", str(tmp_path / "hits"), "--readers", "3"])
    main(["seed", tables[0], "50", "--length", "7"])
    with pytest.raises(VerificationError, match="50 rows"):
        main(["verify", *tables, "id"])
    main(["copy-incremental", *tables, "id", "--direct", "--batch-size", "7"])
    main(["verify", *tables, "id"])
    assert target.count() == 250


def test_accepts_plain_parquet_files_as_source(spark, frame, tmp_path):
    source_path = str(tmp_path / "files")
    table_path = str(tmp_path / "table")
    frame(EDGE_CASE_ROWS).write.parquet(source_path)
    main(["copy-to-new-table", source_path, table_path, "id"])
    main(["copy-above", table_path, table_path, "id", str(EDGE_CASE_ROWS[-2][0])])
    assert to_multiset(ParquetTable(spark, table_path).read()) == to_multiset(
        EDGE_CASE_ROWS + EDGE_CASE_ROWS[-1:]
    )


def test_unknown_database_reports_missing_env_var(spark):
    with pytest.raises(SystemExit, match="ROWFERRY_NOWHERE_URL"):
        main(["seed", "db:nowhere:names", "1"])


def test_parameterised_copy_query_and_balanced_load(
    jdbc_table, parquet_table, monkeypatch
):
    source = jdbc_table(EDGE_CASE_ROWS)
    target = parquet_table([])
    monkeypatch.setenv("ROWFERRY_SHOP_URL", source.database.url)
    query = "SELECT * FROM names WHERE id < %(below)s OR first_name = %(name)s"
    params = ["--params", "below=0", 'name="O\'Shea"']
    main(["copy-query", query, "db:shop:names", target.path, "id", *params])
    main(["load", "db:shop:names:id", target.path, "--balanced"])
    assert to_multiset(target.read()) == to_multiset(
        EDGE_CASE_ROWS + EDGE_CASE_ROWS[:3] + [(29, "O'Shea")]
    )


def test_copy_tables_expands_path_templates(frame, tmp_path, capsys):
    frame(EDGE_CASE_ROWS).write.parquet(str(tmp_path / "old" / "names"))
    frame([(1,)], "n int").write.parquet(str(tmp_path / "old" / "numbers"))
    main(
        [
            "copy-tables",
            f"{tmp_path}/old/{{}}",
            f"{tmp_path}/new/{{}}",
            "names:id",
            "numbers:n",
        ]
    )
    assert capsys.readouterr().out.count("n_differing=0") == 2


def test_upsert_accepts_change_log_column_options(parquet_table):
    table = parquet_table([(1, "old"), (2, "kept")])
    schema = "op string, at int, n int, id bigint, first_name string"
    changes = parquet_table(
        [("update", 2, 1, 1, "new"), ("update", 1, 2, 1, "older")], schema
    )
    main(
        [
            "upsert",
            table.path,
            changes.path,
            "--kind",
            "op",
            "--time",
            "at",
            "--number",
            "n",
        ]
    )
    assert to_multiset(table.read()) == to_multiset([(1, "new"), (2, "kept")])


def test_json_export_and_load_round_trip(parquet_table, tmp_path):
    table = parquet_table([])
    quarantine = parquet_table()
    main(["export-json", parquet_table(EDGE_CASE_ROWS).path, f"{tmp_path}/records"])
    main(
        [
            "load-json",
            f"text:{tmp_path}/records",
            "line",
            NAMES,
            table.path,
            quarantine.path,
        ]
    )
    assert (to_multiset(table.read()), quarantine.count()) == (
        to_multiset(EDGE_CASE_ROWS),
        0,
    )


def test_report_is_printed_or_written_to_parquet(
    spark, parquet_table, tmp_path, capsys
):
    table = parquet_table([(1, "a"), (5, "b")])
    main(["key-gaps", table.path, "id"])
    assert "n_missing" in capsys.readouterr().out
    main(["key-gaps", table.path, "id", "--to", f"{tmp_path}/gaps"])
    assert spark.read.parquet(f"{tmp_path}/gaps").collect() == [(2, 5, 3)]


def test_stream_resumes_from_checkpoint_without_duplicates(
    frame, parquet_table, tmp_path
):
    table = parquet_table([])
    input_dir = f"{tmp_path}/inbox"
    checkpoint_dir = f"{tmp_path}/progress"
    for rows in (EDGE_CASE_ROWS[:20], EDGE_CASE_ROWS[10:]):
        frame(rows).write.parquet(input_dir, "append")
        main(
            [
                "stream-land-once",
                input_dir,
                table.path,
                "id",
                checkpoint_dir,
                "--stream-schema",
                NAMES,
            ]
        )
    assert to_multiset(table.read()) == to_multiset(EDGE_CASE_ROWS)
    main(["compact", table.path])
    assert (len(table.folders_in_use()), to_multiset(table.read())) == (
        1,
        to_multiset(EDGE_CASE_ROWS),
    )


def test_stream_changes_and_settle_leave_replica_up_to_date(
    frame, parquet_table, tmp_path
):
    table = parquet_table([(1, "old"), (2, "old")])
    changes = parquet_table()
    input_dir = f"{tmp_path}/inbox"
    schema = f"change_id int, change_kind string, changed_at int, {NAMES}"
    frame(
        [(1, "delete", 1, 1, None), (2, "update", 1, 2, "new")], schema
    ).write.parquet(input_dir)
    args = [input_dir, table.path, changes.path, f"{input_dir}-progress"]
    main(["stream-changes", *args, "--stream-schema", schema])
    assert to_multiset(table.read()) == to_multiset([(2, "new")])
    changes.append(frame([(3, "update", 2, 2, "newer")], schema))
    main(["settle", table.path, changes.path])
    assert to_multiset(table.read()) == to_multiset([(2, "newer")])


def test_run_imports_connection_factory_and_steps_from_user_module(
    parquet_table, connect, monkeypatch, tmp_path
):
    (tmp_path / "my_job.py").write_text(
        "import sqlite3\n"
        f"def connect(): return sqlite3.connect({connect.args[0]!r}, timeout=60)\n"
        "def negative(rows): return rows.where('id < 0')\n"
    )
    monkeypatch.syspath_prepend(tmp_path)
    source_path = parquet_table(EDGE_CASE_ROWS).path
    insert_sql = "INSERT INTO names VALUES (?, ?)"
    main(
        ["run", source_path, "my_job:connect", insert_sql, "--steps", "my_job:negative"]
    )
    assert stored(connect) == EDGE_CASE_ROWS[:3]
