"""Tests for skew handling and global ordering: correct results and balanced partitions."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from rowferry.operators.numbering import number_by_file, number_in_order
from rowferry.operators.ordered import (
    SLICE_COLUMN,
    RunningAggregate,
    assign_range_slices,
    with_running_aggregates,
)
from rowferry.operators.skew import find_hot_keys, lookup_join, repeat_rows
from tests.support import (
    NO_COALESCE_SETTINGS,
    to_multiset,
    largest_group_fraction,
    get_physical_plan,
    settings,
)


@pytest.fixture
def skewed(spark):
    """Return 30,000 rows, a third with key 0 and a third with a null key."""
    bucket = F.col("id") % 3
    key = F.when(bucket == 0, 0).when(bucket == 1, F.col("id"))
    return spark.range(0, 30_000, numPartitions=8).select(
        key.alias("key"), F.col("id").alias("n")
    )


def test_finds_hot_keys_including_null(skewed):
    hot_keys = find_hot_keys(skewed, ["key"])
    assert to_multiset(
        skewed.filter(hot_keys.test).select("key").distinct()
    ) == to_multiset([(0,), (None,)])
    assert skewed.filter(~hot_keys.test).count() == 10_000


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join_without_partition_skew(
    spark, skewed, large_tables, how
):
    lookup_df = spark.range(0, 30_000, 2).groupBy(F.col("id").alias("key")).count()
    with settings(spark, NO_COALESCE_SETTINGS):
        joined_df = lookup_join(skewed, lookup_df, ["key"], how)
        assert to_multiset(joined_df) == to_multiset(skewed.join(lookup_df, "key", how))
        assert largest_group_fraction(joined_df, F.spark_partition_id()) < 0.2


def test_lookup_join_supports_null_safe_composite_keys(frame, large_tables):
    df = frame([(None, "a")] * 50 + [(1, None), (1, "a"), (None, None)])
    unmatched_df = lookup_join(
        df, frame([(None, "a"), (1, None)]), df.columns, "left_anti", True
    )
    assert to_multiset(unmatched_df) == to_multiset([(1, "a"), (None, None)])


def test_lookup_join_matches_hot_keys_against_wider_key_type(frame, large_tables):
    df = frame([(0, "hot")] * 50 + [(1, "a")], "id int, first_name string")
    unmatched_df = lookup_join(
        df, frame([(0, "hot"), (2**40, "a")]), df.columns, "left_anti"
    )
    assert to_multiset(unmatched_df) == to_multiset([(1, "a")])


def test_lookup_join_avoids_shuffle_for_small_lookup(spark, skewed):
    joined_df = lookup_join(skewed, spark.range(10).toDF("key"), ["key"], "left_anti")
    assert "hashpartitioning" not in get_physical_plan(joined_df)


def test_repeat_rows_distributes_copies_across_partitions(spark, frame):
    repeated_df = repeat_rows(
        frame([(3_000_001, "many"), (2, None), (0, "none")]), "id"
    )
    assert to_multiset(repeated_df.groupBy("first_name").count()) == to_multiset(
        [("many", 3_000_001), (None, 2)]
    )
    assert largest_group_fraction(repeated_df, F.spark_partition_id()) < 0.3


def test_range_slices_split_hot_key_by_secondary_sort_column(skewed):
    sliced_df = assign_range_slices(skewed, ["key", "n"])
    slice_ids = [row[SLICE_COLUMN] for row in sliced_df.orderBy("key", "n").collect()]
    assert slice_ids == sorted(slice_ids)
    assert largest_group_fraction(sliced_df, SLICE_COLUMN) < 0.1


def test_running_aggregates_span_slice_boundaries(frame):
    values = random.Random(3).choices(range(-50, 50), k=900)
    df = frame(list(enumerate(values)), "place bigint, value bigint")
    aggregated_df = with_running_aggregates(
        assign_range_slices(df, ["place"]),
        ["place"],
        total=RunningAggregate("sum", F.col("value")),
        peak=RunningAggregate("max", F.col("value")),
        ahead=RunningAggregate("min", F.col("value"), following=True),
    )
    totals = [0, *itertools.accumulate(values)]
    assert to_multiset(
        aggregated_df.select("place", "total", "peak", "ahead")
    ) == to_multiset(
        (
            i,
            totals[i],
            max(values[:i], default=None),
            min(values[i + 1 :], default=None),
        )
        for i in range(len(values))
    )


def test_running_aggregates_reject_unpartitioned_window(skewed):
    with pytest.raises(ValueError, match="slices"):
        with_running_aggregates(
            skewed, ["n"], total=RunningAggregate("sum", F.col("n"))
        )


def test_plan_stays_small_at_max_slice_count(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "20000"}):
        sliced_df = assign_range_slices(spark.range(2_000_000), ["id"])
    assert (
        sliced_df.filter(F.col(SLICE_COLUMN) % 2 == 1)
        .select(SLICE_COLUMN)
        .distinct()
        .count()
        > 30_000
    )


def test_row_numbers_follow_key_order(spark):
    numbered_df = number_in_order(
        spark.range(5000, -5000, -5).repartition(7), "id", "n", first=100
    )
    assert numbered_df.count() == 2000
    assert numbered_df.filter("n <> 100 + (id + 4995) / 5").isEmpty()


@pytest.mark.parametrize("max_files", [2, 5])
def test_numbers_duplicate_rows_consistently_with_and_without_broadcast(
    spark, tmp_path, max_files
):
    spark.range(0, 500, numPartitions=5).selectExpr("id div 7").write.parquet(
        f"{tmp_path}/rows"
    )
    source_df = spark.read.parquet(f"{tmp_path}/rows")
    numbered_df, next_number = number_by_file(
        source_df, "n", first=10, max_files=max_files
    )
    assert (sorted(numbered_df.collect()), next_number) == (
        [(n + 10, n // 7) for n in range(500)],
        510,
    )
    assert ("hashpartitioning" in get_physical_plan(numbered_df)) == (max_files < 5)
