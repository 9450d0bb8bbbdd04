"""Tests for jobs whose tasks fail partway through and are retried, as after executor loss."""

import sqlite3
from functools import partial

from pyspark import TaskContext

from rowferry import Statement
from rowferry.jobs import copy
from rowferry.operators.user_code import map_values
from rowferry.sources.files import read_lines
from tests.support import NAMES, to_multiset, settings, stored

ROWS = [(key, "h" * (key % 4)) for key in range(400)]
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxRecordsPerBatch": "10"}


def fail_first_task_attempt(df):
    """Return the same rows from tasks whose first attempt fails after emitting partial output."""

    def inject_failure(key):
        if key % 50 == 40 and TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("the executor is gone")
        return key

    return map_values(df, inject_failure, ["id"], "id", "bigint")


def test_statement_is_applied_exactly_once_per_row(spark, connect):
    class FailAfterCommitConnection(sqlite3.Connection):
        def commit(self):
            super().commit()
            task = TaskContext.get()
            if task and task.attemptNumber() == 0 and self.total_changes >= 20:
                raise ConnectionError("the executor is gone")

    upsert_sql = "INSERT INTO names VALUES (?, 'x') ON CONFLICT DO UPDATE SET first_name = 'twice'"
    upsert = Statement(
        partial(connect, factory=FailAfterCommitConnection), upsert_sql, 10, writers=3
    )
    assert upsert(spark.range(400)).n_rows == 400
    assert stored(connect) == [(key, "x") for key in range(400)]


def test_copy_and_analyze_writes_each_row_exactly_once(
    spark, any_table, monkeypatch, tmp_path
):
    source, target = any_table(ROWS), any_table([])
    original_read = source.read
    monkeypatch.setattr(
        source, "read", lambda key: fail_first_task_attempt(original_read(key))
    )
    with settings(spark, SMALL_BATCH_CONF):
        copy.copy_and_analyze(source, target, "id", str(tmp_path / "hits"))
    assert to_multiset(target.read()) == to_multiset(ROWS)
    assert read_lines(spark, str(tmp_path / "hits")).count() == 300


def test_generated_keys_have_no_gaps_or_duplicates(spark, frame, any_table):
    table = any_table()
    table.create(NAMES, generated_key="id")
    with settings(spark, SMALL_BATCH_CONF):
        table.append_generating_key(
            fail_first_task_attempt(frame(ROWS)).selectExpr("string(id)"), "id"
        )
    keys, names = zip(*table.read().collect())
    assert sorted(keys) == list(range(1, 401))
    assert sorted(map(int, names)) == list(range(400))
