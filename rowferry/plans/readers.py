"""Partition a database table for parallel reads, using aggregates computed in the database."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal
from heapq import heapreplace
from itertools import chain, groupby, pairwise
from math import ceil
from typing import NamedTuple

Fetch = Callable[[str], list]

# Histogram buckets per reader; finer buckets give more evenly sized partitions.
_BUCKETS_PER_READER = 16
# A bucket larger than this fraction of the target partition size is split and recounted.
_MAX_BUCKET_FRACTION = 0.5
# Counting fewer rows than this does not justify an additional connection.
_ROWS_PER_COUNTER = 100_000
_SPANS_PER_STATEMENT = 200
_MATCH_ALL_PREDICATE = "1 = 1"


class _Bucket(NamedTuple):
    lowest: int
    highest: int
    n_rows: int


class _ReadPartition(NamedTuple):
    condition: str
    n_rows: int


def equal_width_edges(min_key: int, max_key: int, n_ranges: int) -> list[int]:
    """Return the edges of up to ``n_ranges`` non-empty half-open ranges covering both bounds."""
    width = max_key - min_key + 1
    return sorted({min_key + width * step // n_ranges for step in range(n_ranges + 1)})


def fetch_key_bounds(fetch: Fetch, table: str, key: str) -> tuple[int, int] | None:
    """Fetch the minimum and maximum key with the query that full-table partitioning runs first."""
    _, bounds = _fetch_count_and_bounds(fetch, table, _MATCH_ALL_PREDICATE, key)
    return bounds and (bounds.lowest, bounds.highest)


def compute_balanced_edges(
    fetch: Fetch, table: str, key: str, n_ranges: int, readers: int = 1
) -> list[int]:
    """Return edges splitting all keys into about ``n_ranges`` half-open ranges of similar row count."""
    _, bounds = _fetch_count_and_bounds(fetch, table, _MATCH_ALL_PREDICATE, key)
    if bounds is None:
        return [0, 0]
    target_rows = bounds.n_rows / n_ranges
    buckets = _merge_buckets(
        _build_histogram(
            fetch, table, _MATCH_ALL_PREDICATE, key, bounds, target_rows, readers
        ),
        target_rows,
    )
    return [*(bucket.lowest for bucket in buckets or [bounds]), bounds.highest + 1]


def build_span_predicates(
    key: str, spans: Sequence[tuple[int, int]], readers: int
) -> list[str]:
    """Build bounded-length SQL predicates for the keys in ``spans``, one per reader if possible."""
    batch_size = min(_SPANS_PER_STATEMENT, ceil(len(spans) / readers)) or 1
    predicates = []
    for batch in (
        spans[start : start + batch_size] for start in range(0, len(spans), batch_size)
    ):
        clauses = [
            f"{key} BETWEEN {first} AND {last}" for first, last in batch if first < last
        ]
        if single_keys := [str(first) for first, last in batch if first == last]:
            clauses.append(f"{key} IN ({', '.join(single_keys)})")
        # The outer bounds let a database use its index even if it cannot for a list of ranges.
        bounds_clause = f"{key} BETWEEN {batch[0][0]} AND {batch[-1][1]}"
        predicates.append(f"{bounds_clause} AND ({' OR '.join(clauses)})")
    return predicates


def build_balanced_predicates(
    fetch: Fetch,
    table: str,
    predicate: str,
    keys: Sequence[str],
    readers: int,
    rows_per_partition: int,
) -> list[str]:
    """Build SQL predicates such that each row matching ``predicate`` satisfies exactly one.

    Returns up to ``readers`` predicates, or a multiple of that to stay near ``rows_per_partition``.
    The table is partitioned on the first of ``keys``. A skewed value that exceeds one partition is
    split on the next key. Row counts only affect balancing, so concurrent writes are still covered.
    """
    n_rows, bounds = _fetch_count_and_bounds(fetch, table, predicate, keys[0])
    n_partitions = readers * ceil(n_rows / (readers * rows_per_partition))
    if n_partitions <= 1:
        return [predicate]
    splits = _split_partition(
        fetch,
        table,
        _ReadPartition(predicate, n_rows),
        keys,
        n_rows / n_partitions,
        readers,
        bounds,
    )
    partition_heap: list[tuple[int, list[str]]] = [(0, []) for _ in range(n_partitions)]
    for split in sorted(splits, key=lambda split: -split.n_rows):
        n_assigned, clauses = partition_heap[0]
        heapreplace(
            partition_heap,
            (n_assigned + split.n_rows, [*clauses, f"({split.condition})"]),
        )
    return [" OR ".join(clauses) for _, clauses in partition_heap if clauses]


def _split_partition(
    fetch: Fetch,
    table: str,
    whole: _ReadPartition,
    keys: Sequence[str],
    share: float,
    readers: int,
    bounds: _Bucket | None = None,
) -> list[_ReadPartition]:
    if whole.n_rows <= share or not keys:
        return [whole]
    key, remaining_keys = keys[0], keys[1:]
    bounds = bounds or _fetch_count_and_bounds(fetch, table, whole.condition, key)[1]
    if bounds is None:
        return _split_partition(fetch, table, whole, remaining_keys, share, readers)
    null_partition = _ReadPartition(
        f"{whole.condition} AND {key} IS NULL", whole.n_rows - bounds.n_rows
    )
    splits = _split_partition(
        fetch, table, null_partition, remaining_keys, share, readers
    )
    buckets = _merge_buckets(
        _build_histogram(fetch, table, whole.condition, key, bounds, share, readers),
        share,
    )
    for index, (min_key, max_key, n_rows) in enumerate(buckets):
        clauses = [
            whole.condition,
            f"{key} >= {min_key}" if index else f"{key} IS NOT NULL",
        ]
        if index + 1 < len(buckets):
            clauses.append(f"{key} < {buckets[index + 1].lowest}")
        split = _ReadPartition(" AND ".join(clauses), n_rows)
        subpartition_keys = remaining_keys if min_key == max_key else []
        splits += _split_partition(
            fetch, table, split, subpartition_keys, share, readers
        )
    return splits


def _fetch_count_and_bounds(
    fetch: Fetch, table: str, predicate: str, key: str
) -> tuple[int, _Bucket | None]:
    """Fetch the total row count and a bucket covering all non-null keys in a single scan."""
    [(*key_stats, n_rows)] = fetch(
        f"SELECT MIN({key}) AS lowest, MAX({key}) AS highest, COUNT({key}) AS n_keyed, "
        f"COUNT(*) AS n_rows FROM {table} WHERE {predicate}"
    )
    if key_stats[2] and not all(
        isinstance(n, (int, Decimal)) and n == int(n) for n in key_stats
    ):
        raise ValueError(f"the key column {key} must hold integers")
    return int(n_rows), _Bucket(*map(int, key_stats)) if key_stats[2] else None


def _build_histogram(
    fetch: Fetch,
    table: str,
    predicate: str,
    key: str,
    bounds: _Bucket,
    share: float,
    readers: int,
) -> list[_Bucket]:
    """Return buckets in key order, refined until each is well under ``share`` rows or has one key.

    Count queries run concurrently on up to ``readers`` connections, each over its own key range.
    """

    def refine_bucket(bucket: _Bucket) -> list[_Bucket]:
        min_key, max_key, n_rows = bucket
        if n_rows <= _MAX_BUCKET_FRACTION * share or min_key == max_key:
            return [bucket]
        width = (max_key - min_key) // round(_BUCKETS_PER_READER * n_rows / share) + 1
        midpoint = (min_key + max_key + 1) // 2
        edges = equal_width_edges(
            min_key, max_key, min(readers, ceil(n_rows / _ROWS_PER_COUNTER))
        )
        queries = [
            "SELECT MIN(k) AS lowest, MAX(k) AS highest, COUNT(*) AS n_rows FROM "
            f"(SELECT {key} AS k, FLOOR(({key} - ({midpoint})) / {width}) AS stretch FROM {table} "
            f"WHERE {predicate} AND {key} BETWEEN {lower} AND {upper - 1}) s GROUP BY stretch"
            for lower, upper in pairwise(edges)
        ]
        sub_buckets = sorted(
            _Bucket(*map(int, row)) for row in _fetch_concurrently(fetch, queries)
        )
        return [
            refined
            for sub_bucket in sub_buckets
            for refined in refine_bucket(sub_bucket)
        ]

    if bounds.n_rows != bounds.highest - bounds.lowest + 1:
        return refine_bucket(bounds)
    # Dense keys (one row per value, e.g. a serial key with no deletes) need no count queries.
    edges = equal_width_edges(
        bounds.lowest, bounds.highest, max(1, round(bounds.n_rows / share))
    )
    return [
        _Bucket(lower, upper - 1, upper - lower) for lower, upper in pairwise(edges)
    ]


def _fetch_concurrently(fetch: Fetch, queries: Sequence[str]) -> list:
    if len(queries) == 1:
        return fetch(queries[0])
    with ThreadPoolExecutor(len(queries)) as pool:
        return list(chain.from_iterable(pool.map(fetch, queries)))


def _merge_buckets(buckets: list[_Bucket], share: float) -> list[_Bucket]:
    """Merge adjacent buckets whose middle rows are assigned to the same reader.

    A skewed key with more than ``share`` rows keeps its own bucket.
    """
    row_offset, assignments = 0, {}
    for bucket in buckets:
        reader_index = (row_offset + bucket.n_rows / 2) // share
        assignments[bucket] = (reader_index, bucket.n_rows > share)
        row_offset += bucket.n_rows
    groups = (list(group) for _, group in groupby(buckets, assignments.get))
    return [
        _Bucket(group[0].lowest, group[-1].highest, sum(b.n_rows for b in group))
        for group in groups
    ]
