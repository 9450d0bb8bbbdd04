"""Detect missing and duplicated batches in a target, reported as runs of source keys.

A *segment* is a sequence of adjacent source keys with the same occurrence count in the target.
Segments are built within 64-key bitmap words, merged within range slices, and finally merged across
slice boundaries.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowferry.functions.columns import named
from rowferry.functions.keys import WORD_SIZE, bit_mask, word_index
from rowferry.operators.ordered import SLICE_COLUMN, assign_range_slices


def lost_and_repeated_runs(source: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Return maximal runs of adjacent source keys that are missing or duplicated in the target.

    Each run has ``first_key``, ``last_key``, ``n_rows`` and ``n_copies``, the number of times each
    of its keys occurs in the target. Gaps in the source keys do not end a run.
    """
    source_keys, target_keys = (
        df.select(named(key).cast("bigint").alias("key")) for df in (source, target)
    )
    segments = _bitmaps_to_segments(_words(source_keys.dropna(), target_keys.dropna()))
    sliced_df = assign_range_slices(
        segments, ["first_key"], like=source_keys.toDF("first_key")
    )
    slice_runs = _merge_adjacent_segments(
        sliced_df, SLICE_COLUMN, "piece", may_continue=F.lit(True)
    )

    # Only the first and last run of a slice can extend into an adjacent slice. Those two are merged
    # in the shared null group; every other run is already complete and gets its own group.
    is_first = F.col("piece") == 1
    at_boundary = is_first | (
        F.col("piece") == F.max("piece").over(Window.partitionBy(SLICE_COLUMN))
    )
    grouped_df = slice_runs.withColumn(
        "group", F.when(~at_boundary, F.col("first_key"))
    )
    is_mismatch = F.col("n_copies") != 1
    candidates = grouped_df.filter(is_mismatch | F.col("group").isNull())
    runs = _merge_adjacent_segments(candidates, "group", "run", may_continue=is_first)
    return runs.filter(is_mismatch).select(
        "first_key", "last_key", "n_rows", "n_copies"
    )


def _words(source_keys: DataFrame, target_keys: DataFrame) -> DataFrame:
    """Build both tables' bitmaps and up to 64 duplicate counts for each word with a source key."""
    key = F.col("key")
    word = word_index(F.col("key")).alias("word")
    source_bitmaps = source_keys.groupBy(word).agg(
        F.min(key).alias("first_key"),
        F.max(key).alias("last_key"),
        F.bit_or(bit_mask(key)).alias("in_source"),
    )
    target_bitmaps = target_keys.groupBy(word).agg(
        F.bit_or(bit_mask(key)).alias("in_target")
    )
    duplicate_keys = target_keys.groupBy(key).count().filter(F.col("count") > 1)
    duplicate_counts = duplicate_keys.groupBy(word).agg(
        F.map_from_entries(F.collect_list(F.struct(key, "count"))).alias("repeats")
    )
    joined_df = source_bitmaps.join(target_bitmaps, "word", "left").join(
        duplicate_counts, "word", "left"
    )
    return joined_df.fillna({"in_target": 0})


def _bitmaps_to_segments(bitmaps: DataFrame) -> DataFrame:
    """Emit one segment per fully matched or fully missing word, otherwise one per source key."""
    in_source = F.col("in_source")
    offset = F.col("place")
    in_both = in_source.bitwiseAND(F.col("in_target"))
    needs_explode = F.col("repeats").isNotNull() | (
        (in_both != 0) & (in_both != in_source)
    )
    offsets = F.explode_outer(
        F.when(needs_explode, F.sequence(F.lit(0), F.lit(WORD_SIZE - 1)))
    )
    is_whole_word = offset.isNull()
    key = F.col("word") * WORD_SIZE + offset
    n_copies = F.coalesce(F.try_element_at("repeats", key), F.getbit(in_both, offset))
    return (
        bitmaps.withColumn("place", offsets)
        .filter(is_whole_word | (F.getbit(in_source, offset) == 1))
        .select(
            F.coalesce(key, "first_key").alias("first_key"),
            F.coalesce(key, "last_key").alias("last_key"),
            F.when(is_whole_word, F.bit_count(in_source)).otherwise(1).alias("n_rows"),
            F.when(is_whole_word, (in_both != 0).cast("bigint"))
            .otherwise(n_copies)
            .alias("n_copies"),
        )
    )


def _merge_adjacent_segments(
    segments: DataFrame, partition_by: str, id_column: str, may_continue: Column
) -> DataFrame:
    """Merge adjacent segments with equal ``n_copies``, numbering them from 1 in each partition."""
    window = Window.partitionBy(partition_by).orderBy("first_key")
    continues_run = may_continue & F.col("n_copies").eqNullSafe(
        F.lag("n_copies").over(window)
    )
    run_id = F.count_if(~continues_run).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        segments.withColumn(id_column, run_id)
        .groupBy(partition_by, id_column, "n_copies")
        .agg(
            F.min("first_key").alias("first_key"),
            F.max("last_key").alias("last_key"),
            F.sum("n_rows").alias("n_rows"),
        )
    )
