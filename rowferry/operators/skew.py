"""Mitigate data skew when one key accounts for a large fraction of the rows."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from rowferry.functions.columns import named
from rowferry.functions.keys import integer_divide

# Use more slices than shuffle partitions so that hash partitioning distributes them evenly.
_SLICES_PER_PARTITION = 4
MAX_SLICES = 2**16
_SAMPLE_ROWS_PER_SLICE = 100
_SAMPLE_SEED = 1
_COPIES_PER_CHUNK = 100_000
_TASKS_PER_GROUP = 1000


class HotKeys(NamedTuple):
    """The number of hot keys found and a predicate for their rows that never evaluates to null."""

    n_keys: int
    test: Column


def get_slice_count(spark: SparkSession) -> int:
    """Return the number of slices per table: a few per shuffle partition, up to `MAX_SLICES`."""
    return min(_SLICES_PER_PARTITION * _get_shuffle_partitions(spark), MAX_SLICES)


def sample_for_planning(df: DataFrame, sample_size: int) -> tuple[DataFrame, int]:
    """Return a sample of about ``sample_size`` rows and its expected size.

    These samples only affect how work is partitioned, never the result.
    """
    n_rows = df.count()
    return df.sample(min(1.0, sample_size / max(n_rows, 1)), _SAMPLE_SEED), min(
        sample_size, n_rows
    )


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Sample ``df`` to find keys with more rows than an average slice, at most `MAX_SLICES`."""
    n_slices = get_slice_count(df.sparkSession)
    # Hashes are type-dependent, and the predicate may be applied to wider or narrower key types.
    cast_keys = [named(name).try_cast(df.schema[name].dataType) for name in keys]
    key_expr = cast_keys[0] if len(keys) == 1 else F.xxhash64(*cast_keys)
    sample, size = sample_for_planning(
        df.select(key_expr.alias("probe")), n_slices * _SAMPLE_ROWS_PER_SLICE
    )
    hot_keys_df = (
        sample.groupBy("probe").count().filter(F.col("count") > max(size / n_slices, 1))
    )
    values = [row.probe for row in hot_keys_df.limit(n_slices).collect()]
    is_hot = key_expr.isNotNull() & key_expr.isin(
        [value for value in values if value is not None]
    )
    return HotKeys(
        len(values), key_expr.isNull() | is_hot if None in values else is_hot
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate for ``df``. For a file scan, this is the total file size."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within Spark's broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str,
    nulls_match: bool = False,
    like: DataFrame | None = None,
) -> DataFrame:
    """Join a potentially skewed ``df`` to a ``lookup_df`` with one row per join key.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. A lookup that Spark will
    broadcast automatically uses a regular join. Otherwise, rows with hot keys use a broadcast join
    against their few lookup rows, and the rest use a balanced shuffle join. AQE skew join handling
    cannot do this when the lookup is the output of an aggregation. Hot keys are sampled from
    ``df``, or from ``like``, a cheaper table with a similar key distribution.
    """
    hot_keys = (
        None
        if fits_broadcast(lookup_df)
        else find_hot_keys(df if like is None else like, on)
    )
    if hot_keys is None or not hot_keys.n_keys:
        return _join(df, lookup_df, on, how, nulls_match)
    hot_lookup_df = F.broadcast(lookup_df.filter(hot_keys.test))
    return _join(df.filter(~hot_keys.test), lookup_df, on, how, nulls_match).union(
        _join(df.filter(hot_keys.test), hot_lookup_df, on, how, nulls_match)
    )


def _join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str, nulls_match: bool
) -> DataFrame:
    aliases = {name: f"_lookup_key_{index}" for index, name in enumerate(on)}
    conditions = [
        (
            named(name).eqNullSafe(F.col(alias))
            if nulls_match
            else named(name) == F.col(alias)
        )
        for name, alias in aliases.items()
    ]
    return df.join(lookup_df.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def group_by_task_bucket(df: DataFrame) -> GroupedData:
    """Group rows into buckets by partition ID, for the first stage of a two-stage sketch merge.

    A global aggregate sends every task's sketch to a single reducer, which amounts to many
    gigabytes for a scan with a million tasks.
    """
    return df.groupBy(
        integer_divide(F.spark_partition_id(), _TASKS_PER_GROUP).alias("_task_group")
    )


def repeat_rows(df: DataFrame, count_column: str) -> DataFrame:
    """Repeat each row the number of times given in ``count_column``, then drop that column.

    Large counts are split into chunks and repartitioned, so no single task emits all the copies.
    """
    n_copies = named(count_column)
    chunk_offsets = F.explode(
        F.sequence(F.lit(0), n_copies - 1, F.lit(_COPIES_PER_CHUNK))
    )
    chunked_df = (
        df.filter(n_copies > _COPIES_PER_CHUNK)
        .withColumn("_start", chunk_offsets)
        .repartition(
            _get_shuffle_partitions(df.sparkSession), "_start", *map(named, df.columns)
        )
        .withColumn(
            count_column, F.least(n_copies - F.col("_start"), F.lit(_COPIES_PER_CHUNK))
        )
        .drop("_start")
    )
    copies = F.explode(F.array_repeat(F.lit(True), n_copies.cast("int")))
    unchunked_df = df.filter(n_copies <= _COPIES_PER_CHUNK)
    return (
        unchunked_df.union(chunked_df)
        .withColumn("_copy", copies)
        .drop(count_column, "_copy")
    )


def _get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
