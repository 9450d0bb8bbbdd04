"""Reconcile a target table with its source using exact, null-safe comparisons.

The tables are unioned and aggregated instead of joined. Duplicate rows are combined before the
shuffle and the rows of a hot key are partitioned by their values, so neither causes skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowferry.functions.columns import any_of, named, sum_or_zero
from rowferry.functions.hashing import row_fingerprint
from rowferry.functions.keys import range_start
from rowferry.schemas import convert_json_columns

N_SOURCE, N_TARGET = "n_source", "n_target"


def _union_by_position(source: DataFrame, target: DataFrame) -> DataFrame:
    """Union both tables by position under the source's column names, adding ``_is_source``."""
    return source.withColumn("_is_source", F.lit(True)).union(
        convert_json_columns(target, source.schema).withColumn(
            "_is_source", F.lit(False)
        )
    )


def _sign() -> Column:
    return F.when(F.col("_is_source"), 1).otherwise(-1)


def _excess_count(count_column: str, other_count_column: str) -> Column:
    return F.greatest(F.col(count_column) - F.col(other_count_column), F.lit(0))


def count_row_occurrences(source: DataFrame, target: DataFrame) -> DataFrame:
    """Count each distinct row's occurrences in both tables as ``n_source`` and ``n_target``."""
    return (
        _union_by_position(source, target)
        .groupBy(*map(named, source.columns))
        .agg(
            F.count_if("_is_source").alias(N_SOURCE),
            F.count_if(~F.col("_is_source")).alias(N_TARGET),
        )
    )


def _compare_checksums(
    source: DataFrame, target: DataFrame, *group_by: Column
) -> DataFrame:
    """Return a ``differ`` flag per group, true if the row counts or row hash sums do not match."""
    hashed_df = _union_by_position(source, target).withColumn(
        "_hash", row_fingerprint(source.schema)
    )
    # Sum the hashes in 16-bit parts to avoid overflow without slow decimal arithmetic.
    hash_parts = [
        F.shiftright("_hash", shift).bitwiseAND(0xFFFF) for shift in range(0, 64, 16)
    ]
    sign = _sign()
    has_mismatch = any_of(
        sum_or_zero(sign * part) != 0 for part in [F.lit(1), *hash_parts]
    )
    return hashed_df.groupBy(*group_by).agg(has_mismatch.alias("differ"))


def checksums_match(source: DataFrame, target: DataFrame) -> bool:
    """Compare the tables using a 64-bit checksum of all columns, without shuffling any rows."""
    [(has_mismatch,)] = _compare_checksums(source, target).collect()
    return not has_mismatch


def find_mismatched_ranges(
    source: DataFrame, target: DataFrame, key: str, width: int
) -> DataFrame:
    """Return the half-open key ranges of ``width``, aligned to 0, whose checksums differ.

    Only one checksum per range and task is shuffled. This is much cheaper than
    `reconcile_ranges`, but does not report how many rows differ.
    """
    lower = F.col("lower_bound")
    return (
        _compare_checksums(
            source, target, range_start(named(key), width).alias("lower_bound")
        )
        .filter(F.col("differ") & lower.isNotNull())
        .select(lower, (lower + width).alias("upper_bound"))
    )


def count_mismatched_rows(source: DataFrame, target: DataFrame) -> int:
    """Count the unmatched rows in both tables after matching identical rows one-to-one.

    The result is usually 0, which checksums confirm in a single scan. The row-level comparison
    runs only if the checksums differ.
    """
    if checksums_match(source, target):
        return 0
    n_unmatched = F.abs(F.col(N_SOURCE) - F.col(N_TARGET))
    return (
        count_row_occurrences(source, target)
        .agg(sum_or_zero(n_unmatched))
        .collect()[0][0]
    )


def find_mismatched_keys(source: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Return the distinct keys, including null, whose rows differ between the tables."""
    per_row = _union_by_position(source, target).groupBy(*map(named, source.columns))
    count_diffs = per_row.agg(F.sum(_sign()).alias("_balance"))
    return count_diffs.filter(F.col("_balance") != 0).select(named(key)).distinct()


def diff_rows(source: DataFrame, target: DataFrame) -> DataFrame:
    """Return the minimal row inserts and deletes that make the target match the source.

    The result has one row per ``change_kind`` and distinct row. ``n_rows`` is the number of copies
    to insert or delete.
    """
    count_diff = F.col(N_SOURCE) - F.col(N_TARGET)
    return (
        count_row_occurrences(source, target)
        .filter(count_diff != 0)
        .select(
            F.when(count_diff > 0, "insert").otherwise("delete").alias("change_kind"),
            *map(named, source.columns),
            F.abs(count_diff).alias("n_rows"),
        )
    )


def reconcile_rows(source: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Return each key on which the target differs from a keyed source, with its ``finding``.

    The first applicable finding is reported:

    - ``missing``: the key has no target row.
    - ``extra``: the key has no source row, e.g. a null key.
    - ``changed``: a target row has different values.
    - ``repeated``: the matching row is duplicated in the target.
    """
    n_target = F.col(N_TARGET)
    n_matching = F.col("n_matching")
    per_key = (
        count_row_occurrences(source, target)
        .groupBy(named(key))
        .agg(
            F.sum(N_SOURCE).alias(N_SOURCE),
            F.sum(n_target).alias(N_TARGET),
            sum_or_zero(F.when(F.col(N_SOURCE) > 0, n_target)).alias("n_matching"),
        )
    )
    finding = (
        F.when(n_target == 0, "missing")
        .when(F.col(N_SOURCE) == 0, "extra")
        .when(n_matching < n_target, "changed")
        .when(n_target > 1, "repeated")
    )
    findings = per_key.select(
        named(key), finding.alias("finding"), n_target, n_matching
    )
    return findings.filter(F.col("finding").isNotNull())


def reconcile_ranges(
    source: DataFrame, target: DataFrame, key: str, width: int
) -> DataFrame:
    """Return row counts, unmatched row counts and ``in_sync`` for each key range of ``width``.

    Ranges are aligned to 0. Rows with a null key are excluded.
    """
    per_range = (
        count_row_occurrences(source, target)
        .filter(named(key).isNotNull())
        .groupBy(range_start(named(key), width).alias("lower_bound"))
        .agg(
            F.sum(N_SOURCE).alias(N_SOURCE),
            F.sum(N_TARGET).alias(N_TARGET),
            F.sum(_excess_count(N_SOURCE, N_TARGET)).alias("n_only_source"),
            F.sum(_excess_count(N_TARGET, N_SOURCE)).alias("n_only_target"),
        )
    )
    return per_range.withColumn(
        "in_sync", F.col("n_only_source") + F.col("n_only_target") == 0
    )
