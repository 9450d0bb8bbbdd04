"""Partition keys into ranges by row count instead of range width."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowferry.functions.columns import named
from rowferry.functions.keys import integer_divide
from rowferry.operators.ordered import SLICE_COLUMN, assign_range_slices
from rowferry.operators.skew import group_by_task_bucket

# Use many more slices than ranges so that few slices contain a range boundary.
_NUM_SLICES = 1024


def balanced_key_ranges(rows: DataFrame, key: str, n_ranges: int) -> DataFrame:
    """Return ``range_no``, ``min_key``, ``max_key`` and ``n_rows`` for ranges balanced by count.

    Each key is assigned to exactly range ``n_ranges * rank // total``, where ``rank`` is the number
    of rows with a smaller key and ``total`` is the row count. Rows with the same key stay together,
    so a hot key leaves gaps in the range numbers. Null keys are excluded.
    """
    return _ranges_by_rank(
        rows, key, lambda rank, total: integer_divide(rank * n_ranges, total)
    )


def fixed_size_key_ranges(rows: DataFrame, key: str, size: int) -> DataFrame:
    """Like `balanced_key_ranges`, but all ranges except the last have ``size`` rows.

    Assumes the key is unique.
    """
    if size < 1:
        raise ValueError("size must be at least 1")
    return _ranges_by_rank(rows, key, lambda rank, _: integer_divide(rank, size))


def _ranges_by_rank(
    rows: DataFrame, key: str, assign_range: Callable[[Column, Column], Column]
) -> DataFrame:
    """Group keys by ``assign_range(rank, total)``, which must be non-decreasing in ``rank``.

    Slices that fall entirely within one range are aggregated before the shuffle. Only slices that
    contain a range boundary are shuffled per key.
    """
    all_keys = rows.select(named(key).cast("bigint").alias("key"))
    keys = assign_range_slices(
        all_keys.dropna(), ["key"], like=all_keys, at_least=_NUM_SLICES
    )
    n_rows = F.col("n_rows")
    start = F.col("start")
    total = F.col("total")

    # One row per slice: small enough to sort and broadcast.
    slice_stats = (
        keys.groupBy(SLICE_COLUMN)
        .agg(F.count("*").alias("n_rows"))
        .withColumns(
            {
                "start": F.sum(n_rows).over(Window.orderBy(SLICE_COLUMN)) - n_rows,
                "total": F.sum(n_rows).over(Window.partitionBy()),
            }
        )
        .withColumn(
            "is_cut",
            assign_range(start, total) != assign_range(start + n_rows - 1, total),
        )
        .drop("n_rows")
    )
    segments = (
        keys.join(F.broadcast(slice_stats), SLICE_COLUMN)
        .groupBy(SLICE_COLUMN, start, total, F.when(F.col("is_cut"), F.col("key")))
        .agg(
            F.min("key").alias("min_key"),
            F.max("key").alias("max_key"),
            F.count("*").alias("n_rows"),
        )
    )
    rank = (
        start
        + F.sum(n_rows).over(Window.partitionBy(SLICE_COLUMN).orderBy("min_key"))
        - n_rows
    )
    return (
        segments.withColumn("range_no", assign_range(rank, total).cast("int"))
        .groupBy("range_no")
        .agg(
            F.min("min_key").alias("min_key"),
            F.max("max_key").alias("max_key"),
            F.sum(n_rows).alias("n_rows"),
        )
    )


def approx_split_points(
    rows: DataFrame, key: str, n_parts: int, sketch_size: int = 8192
) -> DataFrame:
    """Estimate split points (``cut_no``, ``cut_key``) for equal-sized partitions in one scan.

    The KLL sketch stores 64-bit keys exactly, so every split point is an existing key. At the
    default sketch size, the rank error is typically within 0.03% of the row count.
    """
    if n_parts < 2:
        raise ValueError("there must be at least two parts")
    key_col = named(key).cast("bigint")
    sketch_df = (
        group_by_task_bucket(rows)
        .agg(
            F.kll_sketch_agg_bigint(key_col, sketch_size).alias("sketch"),
            F.count(key_col).alias("n"),
        )
        .agg(
            F.kll_merge_agg_bigint("sketch", sketch_size).alias("sketch"),
            F.sum("n").alias("n"),
        )
    )
    ranks = F.lit([index / n_parts for index in range(1, n_parts)])
    split_points = F.when(
        F.col("n") > 0, F.kll_sketch_get_quantile_bigint("sketch", ranks)
    )
    return sketch_df.select(
        F.posexplode(split_points).alias("offset", "cut_key")
    ).select((F.col("offset") + 1).alias("cut_no"), "cut_key")
