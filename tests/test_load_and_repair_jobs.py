"""Tests for load, quarantine, reconciliation and repair jobs."""

import pytest
from pyspark.sql import functions as F

from rowferry import Load
from rowferry.errors import VerificationError
from rowferry.jobs import load, merge, repair, seed
from rowferry.jobs.filler import train_detector
from rowferry.operators.profile import approx_copy_drift, frequent_values
from rowferry.operators.reconcile import count_mismatched_rows
from tests.support import NAMES, EDGE_CASE_ROWS, to_multiset

CORRUPTED_ROWS = (
    EDGE_CASE_ROWS[5:]
    + EDGE_CASE_ROWS[20:]
    + [(EDGE_CASE_ROWS[0][0], "stale"), (None, None)]
    + [(0, "x")] * 60
)


def test_overlong_names_are_quarantined_without_truncation(frame, any_table):
    table, quarantine = any_table(), any_table()
    table.create("id bigint, first_name varchar(5)", generated_key="id")
    names_df = frame([("Hugh",), ("Hugh",), (None,), ("Hugh  ",)], "value string")
    load.load_with_generated_keys(names_df, table, "id", quarantine)
    assert to_multiset(table.read().select("first_name")) == to_multiset(
        [("Hugh",), ("Hugh",), (None,)]
    )
    assert to_multiset(quarantine.read()) == to_multiset([("Hugh  ",)])


def test_generated_keys_continue_after_explicit_keys(frame, any_table):
    table = any_table()
    name_df = frame([("new",)], "value string")
    table.create(NAMES, generated_key="id")
    table.append(frame([(1, "a"), (2, "b"), (900, "c")]))
    seed.seed_table(table, 3)
    load.insert_new_values(name_df, table, "id")
    load.load_with_generated_keys(name_df, table, "id", any_table())
    assert sorted(row.id for row in table.read().collect()) == [1, 2, *range(900, 906)]


def test_each_row_goes_to_one_output_when_source_changes_mid_job(
    jdbc_table, parquet_table, monkeypatch
):
    def make_source_mutating_quarantine(source, statement):
        quarantine = parquet_table()
        original_append = quarantine.append

        def append_and_mutate_source(*args):
            original_append(*args)
            source.database.execute(statement)

        monkeypatch.setattr(quarantine, "append", append_and_mutate_source)
        return quarantine

    names = jdbc_table([("too long",), ("fits",)], "x varchar(9)")
    table = parquet_table([], "id bigint, first_name varchar(5)")
    quarantine = make_source_mutating_quarantine(names, "UPDATE names SET x = 'short'")
    load.load_with_generated_keys(names.read(), table, "id", quarantine)
    assert (to_multiset(table.read()), quarantine.count()) == (
        to_multiset([(1, "fits")]),
        1,
    )

    changes_schema = f"change_id int, change_kind varchar(9), changed_at int, {NAMES}"
    changes = jdbc_table([(1, "touch", 1, 7, "h")], changes_schema)
    quarantine = make_source_mutating_quarantine(
        changes, "UPDATE names SET change_kind = 'insert'"
    )
    merge.apply_changes(table, changes.read("id"), quarantine)
    assert (table.count(), quarantine.count()) == (1, 1)


def test_insert_new_values_skips_existing_values(frame, any_table):
    table = any_table()
    table.create(NAMES, generated_key="id")
    for names in (["Hugh", "Hugh", ""], ["Hugh", "hugh", "Hugh ", None], ["hugh", ""]):
        load.insert_new_values(
            frame([(name,) for name in names], "value string"), table, "id"
        )
    assert sorted(row.first_name for row in table.read().collect()) == [
        "",
        "Hugh",
        "Hugh ",
        "hugh",
    ]


def test_accumulate_counts_applies_each_load_once_in_any_order(frame, any_table):
    counts_table = any_table()
    df = frame([(1, "h"), (2, "h"), (3, None)])
    for load_name in ["second", "first", "second", "first"]:
        load.accumulate_counts(df, "first_name", counts_table, Load(load_name))
    assert to_multiset(counts_table.read()) == to_multiset([("h", 4)])


def test_jdbc_load_with_primary_key_quarantines_constraint_violations(
    frame, jdbc_table
):
    table, quarantine = jdbc_table(), jdbc_table()
    table.create("id bigint, first_name varchar(3)", generated_key="id")
    rows = [(1, None), (1, "b"), (1, "b"), (1, "aaaa"), (2, None), (None, "aaaa")]
    load.load_with_quarantine(frame(rows), table, "id", quarantine)
    assert to_multiset(table.read()) == to_multiset([(1, "b"), (2, None)])
    duplicate_rows = [(1, None, "repeated_key"), (1, "b", "repeated_key")]
    invalid_rows = [(1, "aaaa", "too_long"), (None, "aaaa", "null_key")]
    assert to_multiset(quarantine.read()) == to_multiset(duplicate_rows + invalid_rows)


def test_backfill_and_reload_are_idempotent(frame, any_table):
    source = any_table([(key, "new") for key in range(6)])
    target = any_table([(1, "old"), (4, "old"), (4, "old"), (None, "old")])
    requests_df = frame(
        [(3, 9, None)], "lower_bound bigint, upper_bound bigint, above_id bigint"
    )
    for _ in range(2):
        repair.backfill_missing_rows(source, target, "id")
        repair.reload_key_ranges(source, target, "id", requests_df)
    expected = [(key, "new") for key in (0, 2, 3, 4, 5)] + [(1, "old"), (None, "old")]
    assert to_multiset(target.read()) == to_multiset(expected)


def test_dedupe_removes_and_reports_duplicates(any_table):
    target = any_table(CORRUPTED_ROWS)
    report = any_table()
    repair.dedupe_target(target, report, "id")
    assert to_multiset(target.read()) == to_multiset(set(CORRUPTED_ROWS))
    assert to_multiset(report.read()) == to_multiset(
        (*row, n - 1) for row, n in to_multiset(CORRUPTED_ROWS).items() if n > 1
    )


def test_mirror_target_matches_source_and_is_idempotent(any_table, large_tables):
    rows = EDGE_CASE_ROWS + EDGE_CASE_ROWS[:2]
    source = any_table(rows)
    target = any_table(CORRUPTED_ROWS)
    report = any_table()
    repair.mirror_target(source, target, "id", report)
    assert to_multiset(target.read()) == to_multiset(rows)
    n_changed = sum(row.n_rows for row in report.read().collect())
    assert (
        n_changed
        == (to_multiset(rows) - to_multiset(CORRUPTED_ROWS)).total()
        + (to_multiset(CORRUPTED_ROWS) - to_multiset(rows)).total()
    )
    repair.mirror_target(source, target, "id", report)
    assert report.count() == 0


def test_mirror_target_fails_verification_when_write_is_not_published(
    parquet_table, monkeypatch
):
    target = parquet_table(CORRUPTED_ROWS)
    monkeypatch.setattr(target, "_publish", lambda *_: None)
    with pytest.raises(VerificationError):
        repair.mirror_target(
            parquet_table(EDGE_CASE_ROWS), target, "id", parquet_table()
        )


@pytest.mark.parametrize(
    "schema, one, other",
    [
        ("a string, b string", (None, "x"), ("x", None)),
        ("a string, b string", ("", "x"), (None, "x")),
        ("a array<string>", ([None, "x"],), (["x", None],)),
        ("a array<string>", ([],), (None,)),
        ("a struct<x:int,y:int>", ((None, None),), (None,)),
    ],
)
def test_checksums_are_sensitive_to_null_position(frame, schema, one, other):
    assert (
        count_mismatched_rows(frame([one, other], schema), frame([other, one], schema))
        == 0
    )
    assert (
        count_mismatched_rows(frame([one, one], schema), frame([other, other], schema))
        == 4
    )


def test_sampled_drift_estimate_is_within_error_bound(spark):
    source_df = spark.range(400_000).withColumn("name", F.lit("h"))
    target_df = source_df.filter("id < 300000").withColumn(
        "name", F.when(F.col("id") % 10 > 0, "h")
    )
    [drift] = approx_copy_drift(
        source_df, target_df.union(target_df), "id", error=0.02
    ).collect()
    assert list(drift) == pytest.approx([400_000, 0.25, 0.075], abs=0.02)


def test_sampling_finds_all_frequent_values(spark):
    value = (
        F.when(F.col("id") % 100 == 0, -1)
        .when(F.col("id") % 3 == 1, -2)
        .otherwise(F.col("id"))
    )
    df = spark.range(600_000).select(value.alias("value"))
    assert to_multiset(frequent_values(df, "value", 0.01, 0.005)) == to_multiset(
        [(-1, 6000), (-2, 198_000)]
    )


def test_held_out_labels_do_not_leak_into_training(frame):
    names_df = frame([(key, ["xQzRt", "Hannah"][key % 2]) for key in range(200)])

    def train(flip_held_out):
        labels = [
            (key, (key % 2 == 0) != (flip_held_out and key % 5 == 0))
            for key in range(200)
        ]
        labels_df = frame(labels, "id bigint, is_filler boolean")
        return train_detector(names_df, labels_df, "id", "first_name")

    baseline, flipped = train(False), train(True)
    assert flipped.model.intercept == pytest.approx(baseline.model.intercept)
    assert sum(flipped.model.weights, []) == pytest.approx(
        sum(baseline.model.weights, [])
    )
    assert (baseline.n_held_out, baseline.agreement, flipped.agreement) == (
        40,
        1.0,
        0.0,
    )
