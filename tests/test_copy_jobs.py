"""Tests for copy and seed jobs on JDBC and Parquet tables."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from rowferry import Load
from rowferry.errors import MissingTableError
from rowferry.functions.letters import ALPHABET
from rowferry.jobs import copy, related, seed
from rowferry.jobs.restartable import copy_in_rounds, copy_resumable
from rowferry.operators.user_code import map_values
from rowferry.sources.files import read_lines
from tests.support import EDGE_CASE_ROWS, to_multiset

ROWS = [(key * 3, f"name {key}") for key in range(100)]


class InjectedFailure(Exception):
    pass


def inject_append_failure(monkeypatch, table, fail_on_call, after_writing):
    """Make the nth call to ``table.append`` fail, either before or after it writes."""
    original_append, calls = table.append, []

    def failing_append(df, load=None):
        calls.append(load)
        if len(calls) != fail_on_call or after_writing:
            original_append(df, load)
        if len(calls) == fail_on_call:
            raise InjectedFailure

    monkeypatch.setattr(table, "append", failing_append)


def count_rows_read(spark, monkeypatch, source):
    """Return an accumulator counting the ``source`` rows whose ``first_name`` is read."""
    n_read = spark.sparkContext.accumulator(0)
    original_read = source.read

    def count_row(name):
        n_read.add(1)
        return name

    def counting_read(*args, **kwargs):
        df = original_read(*args, **kwargs)
        return map_values(df, count_row, ["first_name"], "first_name", "string")

    monkeypatch.setattr(source, "read", counting_read)
    return n_read


@pytest.mark.parametrize(
    "rows", [EDGE_CASE_ROWS, [(7, "hannah")], []], ids=["odd", "one", "none"]
)
def test_copy_and_analyze_reads_source_once(
    spark, any_table, monkeypatch, tmp_path, rows
):
    source = any_table(rows)
    target = any_table([], "number bigint, label varchar(1000)")
    n_read = count_rows_read(spark, monkeypatch, source)
    copy.copy_and_analyze(source, target, "id", str(tmp_path / "hits"))
    assert to_multiset(target.read()) == to_multiset(rows)
    assert to_multiset(read_lines(spark, str(tmp_path / "hits"))) == to_multiset(
        (str(name.count("h")),) for _, name in rows if "h" in (name or "")
    )
    assert n_read.value == len(rows)


def test_named_load_rerun_writes_analysis_without_recopying(spark, any_table, tmp_path):
    source = any_table([(7, "hannah")])
    target = any_table([])
    for output_dir in ("first", "second"):
        copy.copy_and_analyze(
            source, target, "id", str(tmp_path / output_dir), load=Load("once")
        )
    assert (target.count(), read_lines(spark, str(tmp_path / "second")).collect()) == (
        1,
        [("2",)],
    )


def test_copy_and_analyze_validates_outputs_before_writing(any_table, tmp_path):
    source, target = any_table(ROWS), any_table([])
    with pytest.raises(MissingTableError):
        copy.copy_and_analyze(source, any_table(), "id", str(tmp_path / "hits"))
    with pytest.raises(FileExistsError):
        copy.copy_and_analyze(source, target, "id", str(tmp_path))
    assert not (tmp_path / "hits").exists() and target.count() == 0


@pytest.mark.parametrize("readers, batch_size", [(1, 10_000), (7, 3)])
def test_copy_result_is_independent_of_readers_and_batch_size(
    jdbc_table, readers, batch_size
):
    source = jdbc_table(EDGE_CASE_ROWS, readers=readers)
    target = jdbc_table(ROWS, batch_size=batch_size)
    copy.copy_table(source, target, "id")
    assert to_multiset(target.read()) == to_multiset(ROWS + EDGE_CASE_ROWS)


def test_copy_is_idempotent_per_load_name(parquet_table):
    source = parquet_table(ROWS)
    target = parquet_table([])
    for load_name in ("monday", "monday", "tuesday"):
        copy.copy_table(source, target, "id", Load(load_name))
    assert to_multiset(target.read()) == to_multiset(ROWS * 2)


def test_copy_above_threshold_is_exclusive(any_table):
    source, target = any_table(ROWS), any_table([])
    copy.copy_above(source, target, "id", 291)
    copy.copy_above(source, target, "id", 297)
    assert to_multiset(target.read()) == to_multiset(ROWS[98:])


def test_incremental_copy_uses_target_high_watermark(frame, any_table):
    source = any_table(ROWS[:50])
    target = any_table([(None, "keyless")])
    copy.copy_incremental(source, target, "id")
    source.append(frame(ROWS[50:] + [(1, "too low")]))
    for _ in range(2):
        copy.copy_incremental(source, target, "id")
    assert to_multiset(target.read()) == to_multiset(ROWS + [(None, "keyless")])


def test_full_refresh_overwrites_target(any_table):
    target = any_table(ROWS)
    copy.copy_full_refresh(any_table(EDGE_CASE_ROWS), target, "id")
    assert to_multiset(target.read()) == to_multiset(EDGE_CASE_ROWS)


@pytest.mark.parametrize("after_writing", [False, True])
def test_resumed_copy_skips_completed_ranges(any_table, monkeypatch, after_writing):
    rows = ROWS + [(None, "keyless")]
    source = any_table(rows)
    target = any_table([])
    plan_table = any_table()
    inject_append_failure(monkeypatch, target, 2, after_writing)
    with pytest.raises(InjectedFailure):
        copy_resumable(source, target, "id", plan_table, n_ranges=4)
    copied_bounds = target.key_bounds("id")
    assert copied_bounds.n_rows == (50 if after_writing else 25)
    # Modify the already copied source rows so that rereading a completed range shows in the target.
    updated_name = F.when(F.col("id") <= copied_bounds.max_key, "changed").otherwise(
        F.col("first_name")
    )
    source.rewrite(lambda df: df.withColumn("first_name", updated_name))
    for _ in range(2):
        copy_resumable(source, target, "id", plan_table, n_ranges=9)
    assert to_multiset(target.read()) == to_multiset(rows)


def test_copy_in_rounds_resumes_after_last_completed_round(any_table, monkeypatch):
    source, target = any_table(ROWS), any_table([])
    inject_append_failure(monkeypatch, target, 3, after_writing=False)
    with pytest.raises(InjectedFailure):
        copy_in_rounds(source, target, "id", 30)
    remaining_rounds = copy_in_rounds(source, target, "id", 30)
    assert remaining_rounds == [(3, 180, 267, 30, 90), (4, 270, 297, 10, 100)]
    assert to_multiset(target.read()) == to_multiset(ROWS)


def test_copy_tables_reports_mismatches_per_table(
    jdbc_table, parquet_table, monkeypatch
):
    corrupt_target = parquet_table()
    original_append = corrupt_target.append
    monkeypatch.setattr(
        corrupt_target,
        "append",
        lambda df, _: original_append(df.replace("name 5", "name  5")),
    )
    reports = copy.copy_tables(
        [
            copy.TableCopy("sound", parquet_table(ROWS * 2), jdbc_table(), "id"),
            copy.TableCopy("lossy", jdbc_table(ROWS), corrupt_target, "id"),
            copy.TableCopy("empty", jdbc_table([]), parquet_table(), "id"),
        ]
    )
    assert reports == [
        ("sound", 200, 100, 0, 297, 0),
        ("lossy", 100, 100, 0, 297, 2),
        ("empty", 0, 0, None, None, 0),
    ]


def test_copy_to_new_table_rejects_non_empty_target(parquet_table):
    with pytest.raises(ValueError, match="already holds rows"):
        copy.copy_to_new_table(parquet_table(ROWS), parquet_table(ROWS), "id")


def make_related_tables(parent_table, child_table):
    return related.ParentChildTables(
        parent_table, "id", child_table, "child_id", "name_id"
    )


def test_sample_is_deterministic_and_preserves_referential_integrity(
    parquet_table, large_tables
):
    child_rows = [
        (child_id, key) for child_id, key in enumerate([None, *range(300), *range(300)])
    ]
    child_table = parquet_table(child_rows, "child_id bigint, name_id int")
    samples = []
    for parent_rows, sample_seed in [(ROWS, 1), (ROWS[::-1], 1), (ROWS, 2)]:
        names, profiles = parquet_table(), parquet_table()
        source_tables = make_related_tables(parquet_table(parent_rows), child_table)
        related.copy_sample(source_tables, names, profiles, 0.3, sample_seed)
        samples.append({row.id for row in names.read().collect()})
        assert to_multiset(profiles.read()) == to_multiset(
            row for row in child_rows if row[1] in samples[-1]
        )
    assert samples[0] == samples[1] != samples[2]


def test_rekey_retry_writes_parents_children_and_key_map_exactly_once(
    any_table, monkeypatch
):
    child_table = any_table(
        [(1, 9), (2, 9), (3, 4), (4, None)], "child_id bigint, name_id bigint"
    )
    source_tables = make_related_tables(
        any_table([(9, "nine"), (-2, None)]), child_table
    )
    names = any_table([(50, "earlier")])
    profiles = any_table()
    key_map = any_table()
    inject_append_failure(monkeypatch, profiles, 1, after_writing=False)
    with pytest.raises(InjectedFailure):
        related.copy_rekeyed(source_tables, names, profiles, key_map, Load("move"))
    related.copy_rekeyed(source_tables, names, profiles, key_map, Load("move"))
    assert to_multiset(names.read()) == to_multiset(
        [(50, "earlier"), (51, None), (52, "nine")]
    )
    assert to_multiset(key_map.read()) == to_multiset([(-2, 51), (9, 52)])
    assert to_multiset(profiles.read()) == to_multiset(
        [(1, 52), (2, 52), (3, None), (4, None)]
    )


def test_seeded_names_have_uniform_letter_distribution(parquet_table):
    table = parquet_table([(10, "earlier")])
    seed.seed_table(table, 100_000)
    seeded = table.read("id", above=10).toArrow().to_pydict()
    assert sorted(seeded["id"]) == list(range(11, 100_011))
    assert len(set(seeded["first_name"])) >= 99_900
    for letters in zip(*seeded["first_name"], strict=True):
        counts = Counter(letters)
        assert all(abs(counts[letter] * 52 / 100_000 - 1) < 0.15 for letter in ALPHABET)


def test_seed_requires_existing_table(any_table):
    with pytest.raises(MissingTableError):
        seed.seed_table(any_table(), 5)


def test_seed_then_copy_creates_tables_and_runs_end_to_end(spark, any_table, tmp_path):
    source, target = any_table(), any_table()
    seed.seed_then_copy(source, target, 500, str(tmp_path / "hits"))
    copied_rows = target.read().collect()
    assert sorted(row.id for row in copied_rows) == list(range(1, 501))
    assert to_multiset(copied_rows) == to_multiset(source.read())
    n_matches = sum("h" in name for _, name in copied_rows)
    assert read_lines(spark, str(tmp_path / "hits")).count() == n_matches
