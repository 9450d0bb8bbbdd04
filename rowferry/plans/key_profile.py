"""Profile the distribution of an integer key: bounds, skew and gaps."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowferry.functions.columns import named, sum_or_zero
from rowferry.functions.keys import (
    WORD_SIZE,
    bit_mask,
    bits_up_to,
    range_start,
    word_index,
)
from rowferry.operators.ordered import (
    RunningAggregate,
    assign_range_slices,
    with_running_aggregates,
)
from rowferry.storage import checkpointed


def key_bounds(rows: DataFrame, key: str) -> DataFrame:
    """Return a single row with ``n_rows``, ``n_null_keys``, ``min_key`` and ``max_key``."""
    return rows.agg(
        F.count("*").alias("n_rows"),
        F.count_if(named(key).isNull()).alias("n_null_keys"),
        F.min(named(key)).cast("bigint").alias("min_key"),
        F.max(named(key)).cast("bigint").alias("max_key"),
    )


def _words(rows: DataFrame, key: str, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate keys into bitmap words to avoid shuffling individual keys."""
    key_col = named(key).cast("bigint")
    return rows.groupBy(*by, word_index(key_col).alias("word")).agg(
        F.count("*").alias("n_rows"),
        F.bit_or(bit_mask(key_col)).alias("bitmap"),
        F.min(key_col).alias("min_key"),
        F.max(key_col).alias("max_key"),
    )


def summarize_keys(rows: DataFrame, key: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``n_rows``, exact ``n_keys``, ``min_key`` and ``max_key``, overall or per group."""
    grouped = _words(rows, key, by).groupBy(*by)
    return grouped.agg(
        sum_or_zero("n_rows").alias("n_rows"),
        sum_or_zero(F.bit_count("bitmap")).alias("n_keys"),
        F.min("min_key").alias("min_key"),
        F.max("max_key").alias("max_key"),
    )


def key_range_profile(rows: DataFrame, key: str, width: int) -> DataFrame:
    """Count rows and distinct keys per non-empty range of ``width``, starting at the minimum key.

    Rows with a null key are reported in an additional row with null bounds.
    """
    [(min_key,)] = rows.agg(F.min(named(key))).collect()
    bucketed_df = rows.select(
        named(key).alias("key"),
        range_start(named(key), width, min_key or 0).alias("lower_bound"),
    )
    return summarize_keys(bucketed_df, "key", by=["lower_bound"]).select(
        "lower_bound",
        (F.col("lower_bound") + width).alias("upper_bound"),
        "n_rows",
        "n_keys",
    )


def key_gaps(rows: DataFrame, key: str) -> DataFrame:
    """Return the half-open ranges of missing keys between the minimum and maximum key."""
    checkpointed_df = checkpointed(
        _words(rows.filter(named(key).isNotNull()), key).drop("n_rows")
    )
    words_df = with_running_aggregates(
        assign_range_slices(checkpointed_df, ["word"]),
        ["word"],
        previous_key=RunningAggregate("max", F.col("max_key")),
    )

    # A gap ends at each key whose predecessor is missing. For a word's first key, the gap starts
    # after the previous word's maximum key; otherwise it covers the zero bits just below the key.
    bitmap = F.col("bitmap")
    bit_position = F.col("place")
    gap_end_mask = bitmap.bitwiseAND(F.bitwise_not(F.shiftleft(bitmap, 1)))
    upper = F.col("word") * WORD_SIZE + bit_position
    n_zeros_below = WORD_SIZE - F.length(F.bin(bits_up_to(bitmap, bit_position - 1)))
    is_first_in_word = upper == F.col("min_key")
    lower = F.when(is_first_in_word, F.col("previous_key") + 1).otherwise(
        upper - n_zeros_below
    )
    return (
        words_df.withColumn(
            "place", F.explode(F.sequence(F.lit(0), F.lit(WORD_SIZE - 1)))
        )
        .filter(F.getbit(gap_end_mask, bit_position) == 1)
        .select(lower.alias("lower_bound"), upper.alias("upper_bound"))
        .withColumn("n_missing", F.col("upper_bound") - F.col("lower_bound"))
        .filter(F.col("n_missing") > 0)
    )
