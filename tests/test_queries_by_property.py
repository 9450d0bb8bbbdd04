"""Tests for the invariants of queries that are approximate or have multiple valid results."""

import json
import math
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from rowferry.queries import copying, filler, loading, profiling, records, verifying
from tests.support import to_multiset, fetch_sql_rows
from tests.test_records import parse_expected_record


@pytest.fixture(params=["data_dir", "awkward_dir", "empty_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


def column(sql, tables):
    return [value for (value,) in fetch_sql_rows(sql, tables)]


def test_generated_keys_are_contiguous_after_max_id(spark, tables):
    loaded = loading.append_generated_key(spark, tables).collect()
    names = column("FROM incoming_names", tables)
    max_id = max(column("SELECT id FROM source_names", tables), default=0)
    assert Counter(row.first_name for row in loaded) == Counter(
        name for name in names if len(name or "") <= 1000
    )
    assert sorted(row.id for row in loaded) == list(
        range(max_id + 1, max_id + 1 + len(loaded))
    )


def test_new_names_are_inserted_once_with_higher_ids(spark, tables):
    inserted = loading.insert_new_names(spark, tables).collect()
    existing = dict(fetch_sql_rows("FROM source_names", tables))
    incoming = set(
        column("FROM incoming_names WHERE length(first_name) <= 1000", tables)
    )
    assert sorted(row.first_name for row in inserted) == sorted(
        incoming - set(existing.values())
    )
    assert len({row.id for row in inserted}) == len(inserted)
    assert not inserted or min(row.id for row in inserted) > max(existing)


def test_sample_is_uniform_and_includes_all_related_profiles(spark, tables):
    sampled = {row.id: row for row in copying.copy_sample(spark, tables).collect()}
    source = sorted(fetch_sql_rows("FROM source_names", tables))
    profile_counts = Counter(column("SELECT name_id FROM name_profiles", tables))
    assert to_multiset(sampled.values()) == to_multiset(
        (key, name, profile_counts[key]) for key, name in source if key in sampled
    )
    quartiles = [
        source[len(source) * n // 4 : len(source) * (n + 1) // 4] for n in range(4)
    ]
    for subset in [source, *quartiles]:
        n_sampled = sum(key in sampled for key, _ in subset)
        assert abs(n_sampled - 0.1 * len(subset)) <= 1.5 * math.sqrt(len(subset)) + 1


def test_exported_records_decode_to_source_rows(spark, tables):
    exported = records.export_named_records(spark, tables).collect()
    assert to_multiset(row[:2] for row in exported) == to_multiset(
        fetch_sql_rows("FROM source_names", tables)
    )
    for key, name, text in exported:
        assert list(json.loads(text).items()) == [("id", key), ("first_name", name)]


def test_loaded_records_match_python_json_parser(spark, tables):
    lines = fetch_sql_rows("FROM name_lines", tables)
    expected = [(line_no, *parse_expected_record(line)) for line_no, line in lines]
    assert to_multiset(records.load_named_records(spark, tables)) == to_multiset(
        expected
    )


def test_distinct_estimates_are_within_five_percent(spark, tables):
    estimates = profiling.approx_distinct_counts(spark, tables).collect()
    assert len(estimates) == 4
    for table, column_name, n_values, estimate in estimates:
        values = column(
            f"SELECT {column_name} FROM {table} WHERE {column_name} IS NOT NULL", tables
        )
        assert n_values == len(values)
        assert abs(estimate - len(set(values))) <= 0.05 * len(set(values))


def test_split_points_are_existing_ids_within_rank_tolerance(spark, tables):
    split_points = sorted(profiling.approx_split_points(spark, tables).collect())
    ids = column("SELECT id FROM target_names WHERE id IS NOT NULL ORDER BY id", tables)
    assert [point.cut_no for point in split_points] == (
        list(range(1, 32)) if ids else []
    )
    assert [point.cut_id for point in split_points] == sorted(
        point.cut_id for point in split_points
    )
    tolerance = 0.001 * len(ids) + 1
    for split_no, key in split_points:
        lower_rank = bisect_left(ids, key)
        upper_rank = bisect_right(ids, key)
        assert lower_rank < upper_rank
        assert (
            lower_rank - tolerance <= split_no * len(ids) / 32 <= upper_rank + tolerance
        )


def test_frequent_names_include_all_heavy_hitters_and_no_rare_names(spark, tables):
    estimates = dict(profiling.approx_frequent_names(spark, tables).collect())
    counts = Counter(
        column("SELECT first_name FROM source_names WHERE first_name NOTNULL", tables)
    )
    total = counts.total()
    assert {
        name for name, n in counts.items() if n >= 0.002 * total
    } <= estimates.keys()
    for name, estimate in estimates.items():
        assert counts[name] >= 0.001 * total
        assert abs(estimate - counts[name]) <= 0.001 * total


def test_drift_estimates_are_within_half_a_percent(spark, tables):
    [drift] = verifying.approx_copy_drift(spark, tables).collect()
    source = fetch_sql_rows("FROM source_names", tables)
    target = set(fetch_sql_rows("FROM target_names", tables))
    target_keys = {key for key, _ in target}
    n_missing = sum(key not in target_keys for key, _ in source)
    n_stale = sum(row not in target for row in source) - n_missing
    fractions = [n / len(source) if source else None for n in (n_missing, n_stale)]
    assert list(drift) == pytest.approx([len(source), *fractions], abs=0.005)


def test_each_name_gets_one_score_that_depends_only_on_name(spark, tables):
    scored = filler.detect_filler_names(spark, tables).collect()
    names = dict(
        fetch_sql_rows("FROM source_names WHERE first_name IS NOT NULL", tables)
    )
    assert sorted(row.id for row in scored) == sorted(names)
    assert all(0 <= row.filler_score <= 1 for row in scored)
    assert all(row.predicted_filler == (row.filler_score >= 0.5) for row in scored)
    assert len({(names[row.id], row.filler_score) for row in scored}) == len(
        set(names.values())
    )


def test_filler_model_accuracy_on_held_out_labels(spark, data_root):
    tables = f"{data_root}/sf0.1"
    held_out = filler.detect_filler_names(spark, tables).filter("held_out").collect()
    labels = dict(
        fetch_sql_rows(
            "SELECT id, is_filler FROM name_labels JOIN source_names USING (id) "
            "WHERE id % 5 = 0 AND first_name IS NOT NULL",
            tables,
        )
    )
    assert sorted(row.id for row in held_out) == sorted(labels)
    assert sum(
        row.predicted_filler == labels[row.id] for row in held_out
    ) >= 0.95 * len(labels)
