"""Tests for key range planning and range requests against pure Python reference results."""

import random
from bisect import bisect_left
from collections import defaultdict
from itertools import groupby, pairwise

import pytest
from pyspark.sql import functions as F

from rowferry.operators.key_sets import missing_keys, rows_with_keys
from rowferry.operators.ranges import (
    Coverage,
    aggregate_by_range,
    normalize_range_requests,
)
from rowferry.operators.runs import lost_and_repeated_runs
from rowferry.operators.selection import in_key_range
from rowferry.plans.balanced import balanced_key_ranges, fixed_size_key_ranges
from rowferry.plans.halving import split_until_fit
from rowferry.plans.key_profile import key_gaps, key_range_profile
from tests.support import to_multiset, get_physical_plan

rng = random.Random(11)
KEY_SETS = {
    "dense": list(range(-70, 400)),
    "hot": [0] * 300
    + [-1] * 40
    + [None] * 50
    + [rng.randrange(10**6) for _ in range(500)],
    "sparse": [rng.randrange(-(2**62), 2**62) for _ in range(400)],
    "clustered": [
        start + n for start in (-(2**61), 5, 2**35, 2**62) for n in range(0, 300, 2)
    ],
    "one key": [7] * 30,
    "null only": [None],
}
REQUESTS_SCHEMA = (
    "request_id bigint, lower_bound bigint, upper_bound bigint, above_id bigint"
)


@pytest.fixture(params=KEY_SETS)
def keys(request):
    return KEY_SETS[request.param]


@pytest.fixture
def rows(frame, keys):
    return frame([(key,) for key in keys], "id bigint")


def sorted_non_null_keys(keys):
    return sorted(key for key in keys if key is not None)


def group_keys(keys, group_fn):
    groups = defaultdict(list)
    for key in keys:
        groups[group_fn(key)].append(key)
    return groups.items()


@pytest.mark.parametrize("limit", [1, 25, 10_000])
def test_split_until_fit_matches_recursive_bisection(rows, keys, limit):
    def bisect_range(range_keys, lower, upper, depth):
        if len(range_keys) <= limit or upper - lower == 1:
            return [(lower, upper, depth, len(range_keys))] if range_keys else []
        midpoint = lower + (upper - lower) // 2
        split_index = bisect_left(range_keys, midpoint)
        left = bisect_range(range_keys[:split_index], lower, midpoint, depth + 1)
        return left + bisect_range(range_keys[split_index:], midpoint, upper, depth + 1)

    ids = sorted_non_null_keys(keys)
    expected = bisect_range(ids, ids[0], ids[-1] + 1, 0) if ids else []
    assert to_multiset(split_until_fit(rows, "id", limit)) == to_multiset(expected)


def test_count_based_ranges_match_exact_ranks(rows, keys):
    ids = sorted_non_null_keys(keys)
    for ranges_df, range_id_fn in [
        (
            balanced_key_ranges(rows, "id", 7),
            lambda key: 7 * bisect_left(ids, key) // len(ids),
        ),
        (
            fixed_size_key_ranges(rows, "id", 33),
            lambda key: bisect_left(ids, key) // 33,
        ),
    ]:
        assert to_multiset(ranges_df) == to_multiset(
            (range_id, group[0], group[-1], len(group))
            for range_id, group in group_keys(ids, range_id_fn)
        )


def test_profile_counts_rows_and_keys_per_range(rows, keys):
    ids = sorted_non_null_keys(keys)
    expected = [
        (start, start + 100, len(group), len(set(group)))
        for start, group in group_keys(ids, lambda key: key - (key - ids[0]) % 100)
    ]
    expected += [(None, None, keys.count(None), 0)] if None in keys else []
    assert to_multiset(key_range_profile(rows, "id", 100)) == to_multiset(expected)


def test_finds_gaps_between_adjacent_keys(rows, keys):
    adjacent_pairs = pairwise(sorted_non_null_keys(keys))
    gaps = [
        (low + 1, high, high - low - 1)
        for low, high in adjacent_pairs
        if high - low > 1
    ]
    assert to_multiset(key_gaps(rows, "id")) == to_multiset(gaps)


def test_missing_keys_select_rows_absent_from_target(frame, keys):
    ids = set(sorted_non_null_keys(keys))
    target_ids = keys[::3] + [-(2**63), 2**63 - 1]
    source_df, target_df = (
        frame([(key,) for key in side], "id bigint") for side in (ids, target_ids)
    )
    missing_df = rows_with_keys(
        source_df, "id", missing_keys(source_df, target_df, "id")
    )
    assert to_multiset(missing_df) == to_multiset(
        (key,) for key in ids - set(target_ids)
    )


@pytest.mark.parametrize("batch", [1, 100])
def test_missing_and_duplicate_runs_match_sequential_scan(frame, keys, batch):
    ids = sorted(set(sorted_non_null_keys(keys)))
    copy_counts = {
        key: [0, 1, 2, 2, 0, 0, 3, 1][index // batch % 8]
        for index, key in enumerate(ids)
    }
    target_ids = [key for key in ids for _ in range(copy_counts[key])] + [
        None,
        2**63 - 1,
    ] * 2
    target_ids += [key + 1 for key in ids[::9] if key + 1 not in copy_counts] * 2
    source_df, target_df = (
        frame([(key,) for key in side], "id bigint") for side in (ids, target_ids)
    )
    runs = [(n, list(run)) for n, run in groupby(ids, copy_counts.get) if n != 1]
    assert to_multiset(
        lost_and_repeated_runs(source_df, target_df, "id")
    ) == to_multiset((run[0], run[-1], len(run), n) for n, run in runs)


def generate_requests(ids):
    request_rng = random.Random(5)
    requests = [
        (None, 5, None),
        (5, None, None),
        (9, 3, None),
        (0, 9, 2**63 - 1),
        (0, 1, None),
    ]
    for _ in range(60):
        index = request_rng.randrange(len(ids))
        lower = ids[index] + request_rng.randrange(-1, 2)
        upper = ids[
            min(index + request_rng.choice([0, 1, 2, 30]), len(ids) - 1)
        ] + request_rng.randrange(2)
        above_id = request_rng.choice([None, lower, lower - 5])
        requests += [(lower, upper, above_id), (upper, upper + 1, None)]
    return [(request_id, *request) for request_id, request in enumerate(requests)]


def matches_request(request, key):
    _, lower, upper, above_id = request
    in_range = None not in (key, lower, upper) and lower <= key < upper
    return in_range and (above_id is None or key > above_id)


@pytest.mark.parametrize("max_inline", [0, 1000])
def test_coverage_splits_covered_and_uncovered_rows(
    frame, rows, keys, large_tables, max_inline
):
    requests = generate_requests(sorted_non_null_keys(keys) or [0])
    coverage = Coverage.of(
        normalize_range_requests(frame(requests, REQUESTS_SCHEMA)), max_inline
    )
    covered = {
        key
        for key in keys
        if any(matches_request(request, key) for request in requests)
    }
    assert to_multiset(coverage.inside(rows, "id")) == to_multiset(
        (key,) for key in keys if key in covered
    )
    assert to_multiset(coverage.outside(rows, "id")) == to_multiset(
        (key,) for key in keys if key not in covered
    )


def test_small_range_set_filters_without_shuffle_or_join(spark, frame):
    coverage = Coverage.of(
        frame([(1, 3, 6, None), (2, 5, 8, None), (3, 20, 21, None)], REQUESTS_SCHEMA)
    )
    covered_df = coverage.inside(spark.range(100), "id")
    assert "Exchange" not in get_physical_plan(
        covered_df
    ) and "Join" not in get_physical_plan(covered_df)
    assert [row.id for row in covered_df.collect()] == [3, 4, 5, 6, 7, 20]


@pytest.mark.parametrize("max_inline", [0, 1000])
def test_range_aggregates_match_per_request_filter(frame, rows, keys, max_inline):
    requests = generate_requests(sorted_non_null_keys(keys) or [0]) + [
        (-1, -(2**63), 2**63 - 1, None)
    ]
    ranges_df = normalize_range_requests(frame(requests, REQUESTS_SCHEMA))
    is_odd = F.pmod("id", F.lit(2))
    totals_df = aggregate_by_range(
        rows, "id", ranges_df, "request_id", max_inline, n_odd=is_odd
    )
    expected = []
    for request in requests:
        matched_keys = [key for key in keys if matches_request(request, key)]
        bounds = min(matched_keys, default=None), max(matched_keys, default=None)
        expected.append(
            (
                request[0],
                len(matched_keys),
                *bounds,
                sum(key % 2 for key in matched_keys),
            )
        )
    assert to_multiset(totals_df) == to_multiset(expected)
    assert "NestedLoop" not in get_physical_plan(
        totals_df
    ) and "Cartesian" not in get_physical_plan(totals_df)


def test_key_range_excludes_upper_bound(spark):
    assert [row.id for row in in_key_range(spark.range(10), "id", 3, 6).collect()] == [
        3,
        4,
        5,
    ]
