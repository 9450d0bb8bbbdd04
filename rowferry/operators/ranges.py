"""Filter and aggregate a table by many key ranges.

Ranges may overlap heavily, so a range join could explode the row count. These operators work on
range endpoints instead, so their cost is independent of range width.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from rowferry.functions.columns import named, sum_or_zero
from rowferry.functions.keys import bit_mask, bits_up_to, bit_offset, word_index
from rowferry.operators.ordered import (
    SLICE_COLUMN,
    RangeBoundaries,
    RunningAggregate,
    assign_range_slices,
    with_running_aggregates,
)
from rowferry.operators.skew import lookup_join
from rowferry.plans.spans import (
    MAX_SPANS,
    Span,
    find_key_clusters,
    merge_spans,
    filter_by_spans,
)
from rowferry.storage import checkpointed

MAX_INLINE_EDGES = 2 * MAX_SPANS


def normalize_range_requests(requests: DataFrame) -> DataFrame:
    """Merge each request's optional ``above_id`` into its ``lower_bound`` and ``upper_bound``.

    A request selects ``lower_bound <= key < upper_bound`` and ``key > above_id``. Requests with a
    missing bound or an empty or reversed range are kept, with both bounds set to null.
    """
    lower = F.col("lower_bound")
    upper = F.col("upper_bound")
    above = F.col("above_id")
    start = F.when(above.isNull() | (above < lower), lower).when(
        above < upper, above + 1
    )
    is_valid = lower.isNotNull() & (start < upper)
    return requests.withColumns(
        {"lower_bound": F.when(is_valid, start), "upper_bound": F.when(is_valid, upper)}
    ).drop("above_id")


def _explode_endpoints(ranges: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Emit two rows per range, with ``step`` 1 at the start ``point`` and -1 at the end."""
    start = F.struct(
        F.col("lower_bound").cast("bigint").alias("point"), F.lit(1).alias("step")
    )
    end = F.struct(
        F.col("upper_bound").cast("bigint").alias("point"), F.lit(-1).alias("step")
    )
    return ranges.select(*passthrough_columns, F.inline(F.array(start, end)))


def _collect_inline_cuts(
    endpoints: DataFrame, max_inline: int
) -> RangeBoundaries | None:
    """Collect endpoints as sorted boundaries, or return None if there are over ``max_inline``."""
    points = endpoints.select("point").limit(max_inline + 1).toArrow()["point"]
    return (
        RangeBoundaries(sorted(points.to_pylist()), LongType())
        if len(points) <= max_inline
        else None
    )


class Coverage:
    """A set of keys represented by the sorted endpoints of disjoint half-open ranges.

    A key is covered if an odd number of endpoints are at or below it. Up to ``max_inline``
    endpoints are searched inline during the scan, without a shuffle. Larger sets stay distributed
    and are joined to the rows as one bitmap per 64-key word.

    ``spans`` is a short list of intervals containing all covered keys. If ``is_exact`` is true,
    they contain no other keys.
    """

    def __init__(self, edges: DataFrame, max_inline: int = MAX_INLINE_EDGES):
        self._edges = checkpointed(edges.select("point"))
        self._cuts = _collect_inline_cuts(self._edges, max_inline)
        self.is_exact = self._cuts is not None
        self.spans = merge_spans(
            self._exact_spans() if self.is_exact else self._outline()
        )
        self.is_empty = not self.spans

    @classmethod
    def of_disjoint(
        cls, ranges: DataFrame, max_inline: int = MAX_INLINE_EDGES
    ) -> "Coverage":
        """Build coverage from non-empty ranges that may be adjacent but must not overlap."""
        return cls(_explode_endpoints(ranges), max_inline)

    @classmethod
    def of(cls, ranges: DataFrame, max_inline: int = MAX_INLINE_EDGES) -> "Coverage":
        """Build coverage from the union of ``[lower_bound, upper_bound)`` ranges."""
        endpoints = _explode_endpoints(
            ranges.filter(F.col("lower_bound") < F.col("upper_bound"))
        )
        deltas = endpoints.groupBy("point").agg(F.sum("step").alias("step"))
        cumulative_df = with_running_aggregates(
            assign_range_slices(deltas, ["point"], like=endpoints),
            ["point"],
            n_open=RunningAggregate("sum", F.col("step")),
        )
        is_boundary = (F.col("n_open") > 0) != (F.col("n_open") + F.col("step") > 0)
        return cls(cumulative_df.filter(is_boundary), max_inline)

    def inside(self, df: DataFrame, key: str) -> DataFrame:
        """Return the rows whose key is covered."""
        candidates = filter_by_spans(df, key, self.spans)
        return candidates if self.is_exact else self._with_parity(candidates, key, 1)

    def outside(self, df: DataFrame, key: str) -> DataFrame:
        """Return the rows whose key is null or not covered."""
        return self._with_parity(df, key, 0)

    def _exact_spans(self) -> list[Span]:
        edges = self._cuts.values
        return [(lower, upper - 1) for lower, upper in zip(edges[::2], edges[1::2])]

    def _outline(self) -> list[Span]:
        """Return a span per endpoint cluster, extended to the previous span if a range is open."""
        spans, n_preceding = [], 0
        for first, last, n_edges in find_key_clusters(
            self._edges, F.col("point"), MAX_SPANS
        ):
            spans.append((spans[-1][1] if n_preceding % 2 else first, last))
            n_preceding += n_edges
        return spans

    def _with_parity(self, df: DataFrame, key: str, parity: int) -> DataFrame:
        if self._cuts is None:
            ranked_df = self._locate_by_word(df, key)
        else:
            ranked_df = self._cuts.locate(df, named(key), "_n_edges")
        return ranked_df.filter(F.col("_n_edges") % 2 == parity).select(
            *map(named, df.columns)
        )

    def _locate_by_word(self, df: DataFrame, key: str) -> DataFrame:
        """Add the number of endpoints at or below each key. Pairs of equal endpoints cancel out."""
        indexed_df = df.withColumn("_word", word_index(named(key)))
        point = F.col("point")
        empty_masks = indexed_df.select(
            "_word", F.lit(0).cast("bigint").alias("_bitmap")
        ).dropna()
        masks = empty_masks.union(
            self._edges.select(word_index(point), bit_mask(point))
        )
        bitmaps = checkpointed(
            masks.groupBy("_word").agg(F.bit_xor("_bitmap").alias("_bitmap"))
        )
        cumulative_df = with_running_aggregates(
            assign_range_slices(bitmaps, ["_word"]),
            ["_word"],
            _n_earlier=RunningAggregate("sum", F.bit_count("_bitmap")),
        )
        n_in_word = _bitmap_rank(named(key))
        return lookup_join(
            indexed_df, cumulative_df.drop(SLICE_COLUMN), ["_word"], "left"
        ).withColumn("_n_edges", F.coalesce(F.col("_n_earlier") + n_in_word, F.lit(0)))


def aggregate_by_range(
    df: DataFrame,
    key: str,
    ranges: DataFrame,
    range_id: str,
    max_inline: int = MAX_INLINE_EDGES,
    **measures: Column,
) -> DataFrame:
    """Compute ``n_rows``, ``min_key``, ``max_key`` and the sum of each integer measure per range.

    Range endpoints are sorted together with the rows. Each total is the prefix sum at the upper
    bound minus the prefix sum at the lower bound. Ranges with null bounds get totals of 0.
    """
    sums = {"n_rows": F.lit(1), **measures}
    is_valid = F.coalesce(F.col("lower_bound") < F.col("upper_bound"), F.lit(False))
    endpoints = _explode_endpoints(ranges.filter(is_valid), range_id).withColumn(
        "is_row", F.lit(False)
    )
    segments = _aggregate_segments(
        df, key, endpoints, _collect_inline_cuts(endpoints, max_inline), sums
    )

    # Include the range ID in the sort key so a bound shared by many ranges can span several slices.
    sort_columns = ["point", "is_row", range_id]
    events = segments.withColumn("is_row", F.lit(True)).unionByName(
        endpoints, allowMissingColumns=True
    )
    cumulative_df = with_running_aggregates(
        assign_range_slices(events, sort_columns),
        sort_columns,
        _key_before=RunningAggregate("max", F.col("last_key")),
        _key_after=RunningAggregate(
            "min", F.when(F.col("is_row"), F.col("point")), following=True
        ),
        **{f"_{name}": RunningAggregate("sum", F.col(name)) for name in sums},
    )
    totals = (
        cumulative_df.filter(~F.col("is_row"))
        .unionByName(
            ranges.filter(~is_valid).select(range_id), allowMissingColumns=True
        )
        .groupBy(range_id)
        .agg(
            F.min("_key_after").alias("min_key"),
            F.max("_key_before").alias("max_key"),
            *(
                sum_or_zero(-F.col("step") * F.col(f"_{name}")).alias(name)
                for name in sums
            ),
        )
    )
    has_rows = F.col("n_rows") > 0
    bounds = [
        F.when(has_rows, F.col(name)).alias(name) for name in ("min_key", "max_key")
    ]
    return totals.select(range_id, "n_rows", *bounds, *measures)


def _aggregate_segments(
    df: DataFrame,
    key: str,
    endpoints: DataFrame,
    boundaries: RangeBoundaries | None,
    sums: dict[str, Column],
) -> DataFrame:
    """Pre-aggregate rows into segments (``point`` to ``last_key``) that cross no range endpoint.

    With inline ``boundaries``, a segment covers all rows between two consecutive endpoints and very
    little data is shuffled. Otherwise each row is joined to the endpoint bitmap for its word, and
    segments are limited to a single word.
    """
    point = F.col("point")
    key_col = named(key).cast("bigint")
    measures_df = df.filter(key_col.isNotNull()).select(
        key_col.alias("point"), *(measure.alias(name) for name, measure in sums.items())
    )
    if boundaries is not None:
        grouped = boundaries.locate(measures_df, point, "_stretch").groupBy("_stretch")
    else:
        word = word_index(point).alias("_word")
        bitmaps = endpoints.groupBy(word).agg(
            F.bit_or(bit_mask(point)).alias("_bitmap")
        )
        joined_df = lookup_join(
            measures_df.select("*", word), bitmaps, ["_word"], "left"
        )
        grouped = joined_df.groupBy("_word", _bitmap_rank(point).alias("_stretch"))
    subtotals = grouped.agg(
        F.min(point).alias("point"),
        F.max(point).alias("last_key"),
        *(F.sum(name).alias(name) for name in sums),
    )
    return checkpointed(subtotals.select("point", "last_key", *sums))


def _bitmap_rank(key: Column) -> Column:
    """Count the set bits in ``_bitmap`` at or below the key's bit offset."""
    return F.bit_count(bits_up_to(F.col("_bitmap"), bit_offset(key)))
