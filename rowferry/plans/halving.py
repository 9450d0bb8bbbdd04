"""Bisect oversized key ranges until each fits in one write batch.

One pass per bisection would scan the table up to 64 times. Instead, each pass descends many levels
of the bisection tree at once and counts the rows in each resulting bucket. A bucket within the
limit is never split, so one weighted point can represent all its rows; only keys in oversized
buckets need another pass. The final ranges are derived from the ancestors of those points.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowferry.functions.columns import named
from rowferry.operators.ranges import Coverage
from rowferry.plans.key_profile import key_bounds
from rowferry.sources.memory import from_rows
from rowferry.storage import checkpointed

_BOUNDS = "lower_bound bigint, upper_bound bigint"
# Levels the first pass descends beyond the depth needed for uniformly distributed keys.
_EXTRA_LEVELS = 5
_REFINEMENT_LEVELS = 12


def split_until_fit(rows: DataFrame, key: str, limit: int) -> DataFrame:
    """Repeatedly bisect ranges over ``limit`` rows and return the non-empty half-open ranges.

    Bisection starts from the smallest range containing all keys and stops at width 1, so only a
    single-key range can exceed the limit. Null keys are excluded.
    """
    keys = rows.select(named(key).cast("bigint").alias("key")).dropna()
    [(n_rows, _, min_key, max_key)] = key_bounds(keys, "key").collect()
    if n_rows <= limit or min_key == max_key:
        ranges = [(min_key, max_key + 1, 0, n_rows)] if n_rows else []
        return from_rows(
            rows.sparkSession, ranges, f"{_BOUNDS}, split_depth int, n_rows bigint"
        )
    root = (min_key, max_key + 1)
    initial_depth = (n_rows // max(limit, 1)).bit_length() + _EXTRA_LEVELS
    return _find_leaf_ranges(
        _weighted_points(keys, root, limit, initial_depth), root, limit
    )


def _weighted_points(
    keys: DataFrame, root: tuple[int, int], limit: int, depth: int
) -> DataFrame:
    """Reduce each fully refined bucket to a ``key`` and ``n_rows``, valid to depth ``levels``."""
    max_depth = (root[1] - root[0] - 1).bit_length()
    exceeds_limit = F.col("n_rows") > limit
    needs_split = exceeds_limit & (F.col("spread") > 0)
    point_dfs = []
    while True:
        depth = min(depth, max_depth)
        buckets = checkpointed(
            keys.groupBy(_range_at_depth(root, F.lit(depth)).alias("cell")).agg(
                F.min("key").alias("key"),
                (F.max("key") - F.min("key")).alias("spread"),
                F.count("*").alias("n_rows"),
            )
        )
        levels = F.when(exceeds_limit, max_depth).otherwise(depth)
        point_dfs.append(
            buckets.filter(~needs_split).select("key", "n_rows", levels.alias("levels"))
        )
        [(max_spread,)] = buckets.filter(needs_split).agg(F.max("spread")).collect()
        if max_spread is None:
            return reduce(DataFrame.union, point_dfs)
        keys = Coverage.of_disjoint(
            buckets.filter(needs_split).select("cell.*")
        ).inside(keys, "key")
        # Skip levels with ranges wider than every remaining key cluster; they add no information.
        depth = max(depth, max_depth - max_spread.bit_length()) + _REFINEMENT_LEVELS


def _find_leaf_ranges(
    points: DataFrame, root: tuple[int, int], limit: int
) -> DataFrame:
    """Return the leaves on the points' paths: unsplit ranges whose parent is split."""

    def needs_split(bounds_column: str, count_column: str) -> Column:
        is_splittable = (
            F.col(bounds_column)["lower_bound"]
            < F.col(bounds_column)["upper_bound"] - 1
        )
        return is_splittable & (F.col(count_column) > limit)

    depth = F.col("split_depth")
    parent = _range_at_depth(root, depth - 1).alias("parent")
    child = _range_at_depth(root, depth).alias("own")
    return (
        points.withColumn("split_depth", F.explode(F.sequence(F.lit(1), "levels")))
        .groupBy(depth, parent, child)
        .agg(F.sum("n_rows").alias("n_rows"))
        .withColumn(
            "n_in_parent", F.sum("n_rows").over(Window.partitionBy(depth, "parent"))
        )
        .filter(needs_split("parent", "n_in_parent") & ~needs_split("own", "n_rows"))
        .select("own.*", depth, "n_rows")
    )


def _range_at_depth(root: tuple[int, int], depth: Column) -> Column:
    """Return the bounds of the range containing ``key`` after ``depth`` bisections of ``root``.

    Spark has no compiled loop construct, and NumPy is faster than chaining up to 64 projections.
    """

    def bisect_batch(key_batch: pa.Array, depth_batch: pa.Array) -> pa.Array:
        keys = key_batch.to_numpy()
        depths = depth_batch.to_numpy()
        lower, upper = (np.full_like(keys, bound) for bound in root)
        for level in range(depths.max(initial=0)):
            # Overflow-safe equivalent of lower + (upper - lower) // 2.
            midpoint = (lower & upper) + ((lower ^ upper) >> 1)
            is_active = level < depths
            lower = np.where(is_active & (keys >= midpoint), midpoint, lower)
            upper = np.where(is_active & (keys < midpoint), midpoint, upper)
        return pa.StructArray.from_arrays(
            [lower, upper], ["lower_bound", "upper_bound"]
        )

    return F.arrow_udf(bisect_batch, _BOUNDS)("key", depth)
