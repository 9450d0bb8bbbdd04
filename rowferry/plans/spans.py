"""Compact lists of key spans used to restrict reads and deletes to the relevant rows.

A span is an inclusive ``(first, last)`` key range. Lists are sorted, with no overlapping or
adjacent spans.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from rowferry.functions.columns import any_of, named
from rowferry.operators.ordered import RangeBoundaries

Span = tuple[int, int]

# Maximum number of spans embedded in a query plan (2 MB of keys).
MAX_SPANS = 2**17
_MAX_PUSHDOWN_SPANS = 16
_MAX_KEY = 2**63 - 1


def merge_spans(spans: Iterable[Span]) -> list[Span]:
    """Sort spans, drop empty ones and merge those that overlap or are adjacent."""
    merged: list[Span] = []
    for first, last in sorted(span for span in spans if span[0] <= span[1]):
        if merged and first <= merged[-1][1] + 1:
            first, previous_last = merged.pop()
            last = max(last, previous_last)
        merged.append((first, last))
    return merged


def find_key_clusters(
    df: DataFrame, key: Column, limit: int
) -> list[tuple[int, int, int]]:
    """Return the minimum key, maximum key and row count of each non-empty bucket, in key order.

    Buckets start as single keys and are widened until there are at most ``limit`` of them.
    """
    keys_df = df.select(key.cast("bigint").alias("key")).dropna()
    for shift_bits in [*range(0, 64, 6), 63]:
        buckets = keys_df.groupBy(F.shiftright("key", shift_bits))
        bucket_stats = (
            buckets.agg(F.min("key"), F.max("key"), F.count("*"))
            .limit(limit + 2)
            .toArrow()
        )
        if len(bucket_stats) <= limit:
            break
    return sorted(zip(*(column.to_pylist() for column in bucket_stats.columns[1:])))


def find_covering_spans(df: DataFrame, key: str, limit: int = MAX_SPANS) -> list[Span]:
    """Return spans covering every key in ``df``; exact for up to ``limit`` distinct keys."""
    return merge_spans(
        (first, last) for first, last, _ in find_key_clusters(df, named(key), limit)
    )


def filter_by_spans(df: DataFrame, key: str, spans: Sequence[Span]) -> DataFrame:
    """Filter to rows whose key falls within a span, without a shuffle.

    The widest gaps between spans are excluded by a predicate pushed down to the files or database.
    """
    if not spans:
        return df.limit(0)
    indices_by_gap = sorted(
        range(1, len(spans)), key=lambda i: spans[i - 1][1] - spans[i][0]
    )
    starts = [0, *sorted(indices_by_gap[: _MAX_PUSHDOWN_SPANS - 1])]
    pushdown_spans = [
        (spans[start][0], spans[end - 1][1])
        for start, end in zip(starts, [*starts[1:], 0])
    ]
    prefiltered_df = df.filter(
        any_of(named(key).between(*span) for span in pushdown_spans)
    )
    if len(pushdown_spans) == len(spans):
        return prefiltered_df
    edges = [
        edge for first, last in spans for edge in (first, last + 1) if edge <= _MAX_KEY
    ]
    indexed_df = RangeBoundaries(edges, LongType()).locate(
        prefiltered_df, named(key), "_n_edges"
    )
    return indexed_df.filter(F.col("_n_edges") % 2 == 1).drop("_n_edges")
