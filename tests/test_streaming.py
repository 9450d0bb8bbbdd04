"""Tests for streams that crash after writing a micro-batch and restart from their checkpoint."""

import datetime as dt
import uuid
from types import SimpleNamespace

import pytest
from pyspark.errors import StreamingQueryException

from rowferry.streaming import loads, replica, totals
from rowferry.streaming.portions import drain, get_new_rows, read_arriving_files
from rowferry.tables import parquet
from tests.support import (
    NAMES,
    EDGE_CASE_ROWS,
    to_multiset,
    count_shuffled_rows,
    settings,
)
from tests.test_changes import CHANGES_SCHEMA


def make_timestamp(hour, minute=0):
    return dt.datetime(2024, 3, 10, hour, minute)


@pytest.fixture
def feed(spark, frame, tmp_path):
    """Return a factory for a file stream and a function that sends it one micro-batch."""

    def make_feed(schema):
        input_dir = tmp_path / f"inbox-{uuid.uuid4().hex}"
        input_dir.mkdir()
        return SimpleNamespace(
            stream=read_arriving_files(
                spark, str(input_dir), schema, files_per_portion=1
            ),
            send=lambda rows: frame(rows, schema)
            .coalesce(1)
            .write.parquet(str(input_dir), "append"),
            checkpoint=f"{input_dir}-progress",
        )

    return make_feed


def crash_after_write(monkeypatch, table, method_name, writer):
    """Run the stream and inject a failure right after the table's next write commits."""
    original_write = getattr(table, method_name)

    def write_and_crash(*args, **kwargs):
        original_write(*args, **kwargs)
        raise RuntimeError("lost before progress was stored")

    with monkeypatch.context() as patch:
        patch.setattr(table, method_name, write_and_crash)
        with pytest.raises(StreamingQueryException, match="lost before"):
            drain(writer)


def test_crash_between_sinks_does_not_duplicate_rows(feed, any_table, monkeypatch):
    name_feed = feed(NAMES)
    target = any_table([])
    letter_counts = any_table([], "id bigint, n_h bigint")
    job = loads.copy_and_analyze_stream(
        name_feed.stream,
        target,
        letter_counts,
        "id",
        "first_name",
        name_feed.checkpoint,
    )
    name_feed.send(EDGE_CASE_ROWS[10:])
    crash_after_write(monkeypatch, target, "append", job)
    assert (target.count(), letter_counts.count()) == (len(EDGE_CASE_ROWS) - 10, 0)
    name_feed.send(EDGE_CASE_ROWS[:10])
    drain(job)
    assert to_multiset(target.read()) == to_multiset(EDGE_CASE_ROWS)
    assert to_multiset(letter_counts.read()) == to_multiset(
        (key, name.count("h")) for key, name in EDGE_CASE_ROWS if "h" in (name or "")
    )


def test_generated_keys_are_stable_and_increase_across_batches(
    feed, parquet_table, monkeypatch
):
    name_feed = feed("first_name string")
    table = parquet_table([])
    quarantine = parquet_table()
    job = loads.load_stream_with_generated_keys(
        name_feed.stream, table, "id", quarantine, name_feed.checkpoint
    )
    name_feed.send([("a",), ("a",), ("h" * 1001,)])
    crash_after_write(monkeypatch, table, "append_generating_key", job)
    name_feed.send([(None,)])
    drain(job)
    assert to_multiset(table.read()) == to_multiset([(1, "a"), (2, "a"), (3, None)])
    assert quarantine.count() == 1


def test_deduplicates_changes_across_streams(feed, parquet_table, monkeypatch):
    table = parquet_table([], CHANGES_SCHEMA)
    first = (9, None, None, None, make_timestamp(5))
    second = (3, "touch", 1, "h", make_timestamp(1))
    third = (5, "delete", 1, None, make_timestamp(0))
    change_feed = feed(CHANGES_SCHEMA)
    job = loads.land_once(
        change_feed.stream, table, "change_id", change_feed.checkpoint
    )
    for batch in ([first, first], [], [second, first]):
        change_feed.send(batch)
    crash_after_write(monkeypatch, table, "append", job)
    drain(job)
    new_feed = feed(CHANGES_SCHEMA)
    new_feed.send([first, third])
    drain(loads.land_once(new_feed.stream, table, "change_id", new_feed.checkpoint))
    assert to_multiset(table.read()) == to_multiset([first, second, third])


def test_counts_late_and_duplicate_changes_once_by_event_hour(
    spark, feed, parquet_table, monkeypatch
):
    early_change = (1, "insert", None, "hannah", make_timestamp(2, 30))
    # DST skips 02:00-03:00 on this date in this time zone; change timestamps must not shift.
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        change_feed = feed(CHANGES_SCHEMA)
        table = parquet_table()
        job = totals.keep_hourly_letter_totals(
            change_feed.stream,
            table,
            parquet_table(),
            "first_name",
            change_feed.checkpoint,
        )
        change_feed.send(
            [
                early_change,
                (2, "update", 1, None, make_timestamp(23)),
                (3, "delete", 1, "h", make_timestamp(4)),
            ]
        )
        crash_after_write(monkeypatch, table, "rewrite", job)
        change_feed.send(
            [early_change, (4, "update", 1, "Hugh", make_timestamp(2, 59))]
        )
        drain(job)
    assert sorted(table.read().collect()) == [
        (make_timestamp(2), 2, 2, 3),
        (make_timestamp(23), 1, 0, 0),
    ]


def test_late_changes_do_not_overwrite_newer_rows_or_undo_deletes(
    feed, any_table, monkeypatch
):
    change_feed = feed(CHANGES_SCHEMA)
    target = replica.Replica(
        any_table([(1, "one"), (2, "two"), (3, "three")]), any_table()
    )
    job = replica.replicate_changes(change_feed.stream, target, change_feed.checkpoint)
    change_feed.send(
        [
            (10, "delete", 1, None, make_timestamp(9)),
            (11, "update", 2, None, make_timestamp(9)),
        ]
    )
    crash_after_write(monkeypatch, target.changes, "append", job)
    assert to_multiset(target.read()) == to_multiset([(2, None), (3, "three")])
    change_feed.send(
        [
            (12, "insert", 1, "late", make_timestamp(8)),
            (9, "update", 2, "late", make_timestamp(9)),
        ]
    )
    change_feed.send(
        [
            (13, "update", 4, "four", make_timestamp(1)),
            (14, "DELETE", 3, None, make_timestamp(9)),
        ]
    )
    replica.keep_current(change_feed.stream, target, change_feed.checkpoint)
    assert (
        to_multiset(target.rows.read())
        == to_multiset(target.read())
        == to_multiset([(2, None), (3, "three"), (4, "four")])
    )


def test_jdbc_replica_is_up_to_date_after_each_batch(frame, jdbc_table, parquet_table):
    target = replica.Replica(jdbc_table([(1, "one"), (2, "two")]), parquet_table())
    batches = [
        (
            [
                (10, "delete", 1, None, make_timestamp(9)),
                (11, "update", 2, "new", make_timestamp(9)),
            ],
            [(2, "new")],
        ),
        (
            [
                (5, "insert", 1, "late", make_timestamp(8)),
                (6, "insert", 3, None, make_timestamp(8)),
            ],
            [(2, "new"), (3, None)],
        ),
        ([(7, "touch", 3, "invalid", make_timestamp(9))], [(2, "new"), (3, None)]),
    ]
    for batch, expected in batches:
        target.apply(frame(batch, CHANGES_SCHEMA))
        assert to_multiset(target.rows.read()) == to_multiset(expected)


def test_old_duplicate_key_does_not_shuffle_full_history(
    spark, frame, parquet_table, large_tables
):
    table = parquet_table([], "id bigint")
    table.append(spark.range(200_000))
    keys = [3, *range(199_900, 200_100, 2)]
    new_df = get_new_rows(table, frame([(key,) for key in keys], "id bigint"), "id")
    assert to_multiset(new_df) == to_multiset((key,) for key in keys if key >= 200_000)
    assert count_shuffled_rows(new_df) <= 2 * len(keys)


def test_long_running_stream_compacts_table_directories(
    spark, feed, parquet_table, monkeypatch
):
    monkeypatch.setattr(parquet, "MAX_FOLDERS", 3)
    id_feed = feed("id bigint")
    table = parquet_table([], "id bigint")
    table.append(spark.range(-50_000, 0))
    [history_dir] = table.folders_in_use()
    for key in range(7):
        id_feed.send([(key,), (-1,)])
    drain(loads.land_once(id_feed.stream, table, "id", id_feed.checkpoint))
    assert table.key_bounds("id") == (50_007, 0, -50_000, 6)
    assert len(table.folders_in_use()) <= 3 and table.folders_in_use()[0] == history_dir


def test_replica_catches_up_with_live_source(feed, frame, parquet_table, monkeypatch):
    source_state = {key: "first" for key in range(40)}
    source = parquet_table(list(source_state.items()))
    change_feed = feed(CHANGES_SCHEMA)
    target = replica.Replica(parquet_table([]), parquet_table())
    plan_table = parquet_table()
    pending_changes = []
    original_append = target.rows.append

    def append_and_mutate_source(df, load):
        original_append(df, load)
        load_number = load.number
        writes = [
            ("update", load_number, "copied already"),
            ("delete", 39 - load_number, None),
            ("insert", -load_number, "new"),
        ]
        for offset, (operation, key, name) in enumerate(writes):
            source_state[key] = name
            pending_changes.append(
                (
                    load_number * 10 + offset,
                    operation,
                    key,
                    name,
                    make_timestamp(load_number),
                )
            )
        del source_state[39 - load_number]
        source.replace(frame(list(source_state.items())))

    monkeypatch.setattr(target.rows, "append", append_and_mutate_source)
    assert not replica.copy_live_source(
        source, change_feed.stream, target, plan_table, change_feed.checkpoint, 4
    )
    change_feed.send(pending_changes)
    assert replica.copy_live_source(
        source, change_feed.stream, target, plan_table, change_feed.checkpoint, 4
    )
    assert to_multiset(target.rows.read()) == to_multiset(source_state.items())
