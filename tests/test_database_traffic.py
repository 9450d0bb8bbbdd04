"""Tests for database read volume in jobs that affect only a few rows."""

import random

import pytest
from pyspark.sql import functions as F

from rowferry import Database
from rowferry.jobs import copy, merge, repair
from rowferry.jobs.restartable import copy_in_rounds
from rowferry.operators import ranges
from rowferry.operators.user_code import filter_by_predicate
from rowferry.plans.spans import find_covering_spans, filter_by_spans
from tests.made_up_tables import generate_changes
from tests.support import to_multiset, get_physical_plan
from tests.test_changes import CHANGES_SCHEMA

ROWS = [(key, "old") for key in range(2000)]
CHANGE_JOBS = ["update_by_key", "delete_by_key", "upsert_by_key", "apply_changes"]
RANGES_SCHEMA = "lower_bound bigint, upper_bound bigint"


@pytest.fixture
def pulled(spark, monkeypatch):
    """Count the rows Spark reads from the ``names`` table, excluding aggregate queries."""
    n_rows = spark.sparkContext.accumulator(0)
    original_scan = Database._scan

    def counting_scan(database, relation, predicates=None):
        df = original_scan(database, relation, predicates)
        if relation != "names":
            return df
        return filter_by_predicate(df, lambda _: n_rows.add(1) or True, ["id"])

    monkeypatch.setattr(Database, "_scan", counting_scan)
    return n_rows


@pytest.mark.parametrize("job", CHANGE_JOBS)
def test_merge_is_pushed_down_to_database_and_matches_spark_result(
    frame, jdbc_table, parquet_table, pulled, job
):
    changes_df = frame(
        generate_changes(random.Random(1), list(range(60)), 200), CHANGES_SCHEMA
    )
    requires_unique_keys = job in ("upsert_by_key", "apply_changes")
    rows = ROWS[:80:2] + (
        [] if requires_unique_keys else [*ROWS[:9], (None, "keyless")]
    )
    jdbc_target = jdbc_table(rows, batch_size=20, writers=2)
    parquet_target = parquet_table(rows)
    for table in (jdbc_target, parquet_target):
        quarantine_args = [parquet_table()] if job == "apply_changes" else []
        getattr(merge, job)(table, changes_df, *quarantine_args)
    assert pulled.value == 0
    assert (
        to_multiset(jdbc_target.read())
        == to_multiset(parquet_target.read())
        != to_multiset(rows)
    )


def test_reads_only_requested_ranges(frame, jdbc_table, pulled):
    source = jdbc_table(ROWS)
    target = jdbc_table([(1, "stale"), (500, "kept")])
    requests_df = frame([(0, 2), (1998, 5000)], RANGES_SCHEMA).withColumn(
        "above_id", F.lit(None)
    )
    copy.copy_requested_ranges(source, target, "id", requests_df)
    assert pulled.value == 4
    repair.reload_key_ranges(source, target, "id", requests_df)
    assert pulled.value == 8
    assert to_multiset(target.read()) == to_multiset(
        ROWS[:2] + ROWS[-2:] + [(500, "kept")]
    )


def test_repair_scans_both_tables_once_then_rereads_drifted_ranges(jdbc_table, pulled):
    source = jdbc_table(ROWS)
    target = jdbc_table([(0, "stale"), *ROWS[1:-1], (1999, None)])
    repair.repair_drifted_ranges(source, target, "id", width=10)
    assert pulled.value == 2 * len(ROWS) + 20
    assert to_multiset(target.read()) == to_multiset(ROWS)


def test_copy_in_rounds_reads_keys_once_and_rows_once(
    jdbc_table, parquet_table, pulled
):
    target = parquet_table([])
    assert len(copy_in_rounds(jdbc_table(ROWS), target, "id", 700)) == 3
    assert (pulled.value, to_multiset(target.read())) == (
        2 * len(ROWS),
        to_multiset(ROWS),
    )


def test_ranges_over_inline_limit_use_covering_spans(
    frame, jdbc_table, pulled, monkeypatch
):
    monkeypatch.setattr(ranges, "MAX_SPANS", 5)
    bounds = [(key, key + 2) for key in [*range(0, 60, 5), *range(1900, 1960, 5)]] + [
        (60, 300)
    ]
    coverage = ranges.Coverage.of(frame(bounds, RANGES_SCHEMA), max_inline=10)
    table = jdbc_table(ROWS)
    covered_rows = [
        row for row in ROWS if any(lower <= row[0] < upper for lower, upper in bounds)
    ]
    with table.covered("id", coverage) as df:
        assert to_multiset(df) == to_multiset(covered_rows)
    assert len(covered_rows) < pulled.value < 400
    table.replace_ranges("id", coverage, frame([(0, "new")]))
    assert to_multiset(table.read()) == to_multiset(ROWS) - to_multiset(
        covered_rows
    ) + to_multiset([(0, "new")])


def test_read_spans_finds_sparse_keys_in_parquet_and_jdbc(frame, any_table):
    boundary_rows = [(-(2**63), "lowest"), (2**63 - 1, "highest")]
    expected_rows = ROWS[::3] + ROWS[1:200:3] + boundary_rows
    spans = find_covering_spans(frame([*expected_rows, (None, "keyless")]), "id")
    assert to_multiset(
        any_table(ROWS + boundary_rows).read_spans("id", spans)
    ) == to_multiset(expected_rows)


def test_widely_separated_spans_are_pushed_down_to_parquet(parquet_table):
    plan = get_physical_plan(
        filter_by_spans(parquet_table(ROWS).read(), "id", [(1, 2), (1500, 1501)])
    )
    assert "Or(And(GreaterThanOrEqual(id,1),LessThanOrEqual(id,2))" in plan


def test_changes_are_pushed_in_key_order(spark):
    changes_df = spark.range(600).selectExpr(
        "id AS change_id",
        "if(id % 3 = 0, 'delete', 'update') AS change_kind",
        "id * 7919 % 601 AS id",
        "'new' AS first_name",
        "timestamp_ntz '2024-03-01 00:00:00' AS changed_at",
    )
    ids_per_call = []

    def record_ids(df):
        ids_per_call.append([row.id for row in df.collect()])

    merge.push_changes(changes_df, record_ids, record_ids)
    assert list(map(len, ids_per_call)) == [400, 200] and ids_per_call == list(
        map(sorted, ids_per_call)
    )
