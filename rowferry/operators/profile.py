"""Exact column profiles and approximate statistics with stated error bounds."""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from rowferry.functions.columns import named, sum_or_zero
from rowferry.functions.hashing import in_sample
from rowferry.operators.reconcile import N_SOURCE, N_TARGET, count_row_occurrences
from rowferry.operators.skew import group_by_task_bucket

# Probability that a sample-based estimate exceeds its error bound.
_FAILURE_PROBABILITY = 1e-9


def column_profile(rows: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return row, null and exact distinct counts per column, plus maximum string lengths.

    Each column is scanned and grouped separately in its native type. Columnar files are therefore
    read once in total, and low-cardinality columns shuffle very little data.
    """

    def profile_column(name: str) -> DataFrame:
        value, count = F.col("value"), F.col("count")
        is_string = isinstance(rows.schema[name].dataType, StringType)
        string_value = value if is_string else F.lit(None).cast("string")
        value_counts = rows.groupBy(named(name).alias("value")).count()
        return value_counts.agg(
            F.lit(name).alias("column_name"),
            sum_or_zero(count).alias("n_rows"),
            sum_or_zero(F.when(value.isNull(), count)).alias("n_null"),
            F.count(value).alias("n_distinct"),
            F.max(F.length(string_value)).cast("bigint").alias("max_chars"),
            F.max(F.octet_length(string_value)).cast("bigint").alias("max_bytes"),
        )

    return reduce(DataFrame.union, map(profile_column, columns or rows.columns))


def approx_distinct_counts(
    rows: DataFrame, columns: Sequence[str], precision_bits: int = 14
) -> DataFrame:
    """Return the non-null count and a HyperLogLog distinct count estimate for each column.

    Scans the table once and shuffles only sketches. The standard error is 0.8% at 14 bits.
    """

    def build_sketch(name: str) -> Column:
        # Hash the values first: the sketch supports few types and ignores empty strings.
        hashed = F.when(named(name).isNotNull(), F.xxhash64(named(name)))
        sketch = F.hll_sketch_agg(hashed, precision_bits)
        return F.struct(F.count(named(name)).alias("n"), sketch.alias("sketch")).alias(
            name
        )

    def summarize_column(name: str) -> Column:
        return F.struct(
            F.lit(name).alias("column_name"),
            sum_or_zero(named(name)["n"]).alias("n_values"),
            F.hll_sketch_estimate(F.hll_union_agg(named(name)["sketch"])).alias(
                "approx_distinct"
            ),
        )

    sketches = group_by_task_bucket(rows).agg(*map(build_sketch, columns))
    return sketches.agg(F.array(*map(summarize_column, columns)).alias("all")).select(
        F.inline("all")
    )


def frequent_values(
    rows: DataFrame, column: str, share: float, error: float
) -> DataFrame:
    """Return values that occur in at least ``share`` of the non-null rows, with ``approx_rows``.

    Nulls and values with a frequency below ``share - error`` are never returned, and counts are off
    by less than ``error`` times the row count. Sampling yields at most ``1 / (share - error)``
    candidates and a second scan counts only those, so the long tail is never shuffled.
    """
    if not 0 < error < share <= 1:
        raise ValueError("0 < error < share <= 1 is required")
    values = rows.select(named(column)).dropna()
    n_values = values.count()
    # Chernoff bound: with high probability, every value with a frequency of at least `share`
    # reaches `share - error` in the sample.
    sample_size = 2 * share / error**2 * math.log(1 / (share * _FAILURE_PROBABILITY))
    fraction = min(1.0, sample_size / max(n_values, 1))
    min_count = (share - error) * n_values
    sample_counts = (
        values.sample(fraction, seed=1)
        .groupBy(named(column))
        .agg(F.count("*").alias("_n"))
    )
    candidates = sample_counts.filter(F.col("_n") >= min_count * fraction)
    grouped = values.join(F.broadcast(candidates), column, "left_semi").groupBy(
        named(column)
    )
    return grouped.agg(F.count("*").alias("approx_rows")).filter(
        F.col("approx_rows") >= min_count
    )


def approx_copy_drift(
    source: DataFrame, target: DataFrame, key: str, error: float = 0.005, seed: int = 1
) -> DataFrame:
    """Estimate the fractions of a keyed source that are missing or stale in the target.

    A key is stale if the target has it only with different values. Both tables are sampled by the
    same key hash, so the sample includes every row of a sampled key. The sample size is derived
    from ``error`` using Hoeffding's bound and does not grow with the tables.
    """
    n_source = source.count()
    sample_size = math.log(2 / _FAILURE_PROBABILITY) / (2 * error**2)
    is_sampled = in_sample(key, min(1.0, sample_size / max(n_source, 1)), seed)
    in_source = F.col(N_SOURCE) > 0
    in_target = F.col(N_TARGET) > 0
    per_key = (
        count_row_occurrences(
            source.filter(is_sampled), target.toDF(*source.columns).filter(is_sampled)
        )
        .groupBy(named(key))
        .agg(
            F.bool_or(in_source).alias("wanted"),
            F.bool_or(in_target).alias("present"),
            F.bool_or(in_source & in_target).alias("current"),
        )
    )
    return per_key.filter("wanted").agg(
        F.lit(n_source).cast("bigint").alias("n_source"),
        F.avg((~F.col("present")).cast("int")).alias("missing_share"),
        F.avg((F.col("present") & ~F.col("current")).cast("int")).alias("stale_share"),
    )
