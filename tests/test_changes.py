"""Tests for change log processing against a sequential reference implementation."""

import random

import pytest

from rowferry import ChangeLog, Load
from rowferry.jobs import merge
from rowferry.operators.changes import history, replay_change_log
from tests.made_up_tables import HOT_ID, generate_changes
from tests.support import to_multiset

CHANGES_SCHEMA = "change_id bigint, change_kind string, id bigint, first_name string, changed_at timestamp_ntz"
INITIAL_ROWS = [(key, f"stored {key}") for key in [*range(0, 120, 2), HOT_ID]]


def in_commit_order(changes):
    valid_kinds = ("insert", "update", "delete")
    valid_changes = {
        row for row in changes if row[1] in valid_kinds and row[2] is not None
    }
    return sorted(valid_changes, key=lambda row: (row[4], row[0]))


def replay_sequentially(initial_rows, changes):
    table = dict(initial_rows)
    for _, kind, key, name, _ in in_commit_order(changes):
        if kind == "delete":
            table.pop(key, None)
        elif (kind == "update") == (key in table):
            table[key] = name
    return table.items()


@pytest.fixture
def changes():
    return generate_changes(random.Random(0), list(range(120)), 300)


@pytest.mark.parametrize("seed", range(4))
def test_replay_matches_sequential_reference(frame, large_tables, seed):
    changes = generate_changes(random.Random(seed), list(range(120)), 800)
    assert to_multiset(
        replay_change_log(frame(INITIAL_ROWS), frame(changes, CHANGES_SCHEMA))
    ) == to_multiset(replay_sequentially(INITIAL_ROWS, changes))


@pytest.mark.parametrize("seed", range(3))
def test_history_matches_sequential_reference(frame, seed):
    changes = generate_changes(random.Random(seed), list(range(120)), 2500)
    versions_by_key = {}
    for _, kind, key, name, changed_at in in_commit_order(changes):
        versions = versions_by_key.setdefault(key, [])
        is_open = bool(versions) and versions[-1][4] is None
        if is_open and kind != "delete" and versions[-1][2] == name:
            continue
        if is_open:
            versions[-1][4] = changed_at
        if kind != "delete":
            versions.append([key, len(versions) + 1, name, changed_at, None])
    assert to_multiset(history(frame(changes, CHANGES_SCHEMA))) == to_multiset(
        sum(versions_by_key.values(), [])
    )


def test_replay_supports_custom_column_names_and_multiple_value_columns(frame):
    change_log = ChangeLog(key="account", kind="op", time="lsn", number="seq")
    schema = "op string, lsn int, seq int, town string, account int, visits int"
    changes_df = frame(
        [("update", 1, 1, None, 1, 5), ("insert", 1, 2, "Ulm", 2, None)], schema
    )
    initial_df = frame([(1, 1, "Bern")], "visits int, account int, town string")
    assert to_multiset(
        replay_change_log(initial_df, changes_df, change_log)
    ) == to_multiset([(5, 1, None), (None, 2, "Ulm")])


@pytest.mark.parametrize(
    "job", [merge.update_by_key, merge.delete_by_key, merge.upsert_by_key]
)
def test_merge_is_idempotent_and_consistent_across_parquet_and_jdbc(
    frame, parquet_table, jdbc_table, changes, job
):
    snapshots = []
    for table in (parquet_table(INITIAL_ROWS), jdbc_table(INITIAL_ROWS)):
        for _ in range(2):
            job(table, frame(changes, CHANGES_SCHEMA))
            snapshots.append(to_multiset(table.read()))
    assert snapshots[0] != to_multiset(INITIAL_ROWS)
    assert all(snapshot == snapshots[0] for snapshot in snapshots)


def test_named_load_applies_changes_once_and_quarantines_invalid_rows(
    frame, any_table, changes
):
    table = any_table(INITIAL_ROWS)
    quarantine = any_table()
    for _ in range(2):
        merge.apply_changes(
            table, frame(changes, CHANGES_SCHEMA), quarantine, load=Load("march")
        )
    assert to_multiset(table.read()) == to_multiset(
        replay_sequentially(INITIAL_ROWS, changes)
    )
    valid_changes = set(in_commit_order(changes))
    assert to_multiset(quarantine.read()) == to_multiset(
        row for row in changes if row not in valid_changes
    )
