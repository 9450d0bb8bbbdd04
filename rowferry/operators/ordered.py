"""Running aggregates and lag/lead values over a global order, without a single-partition window.

Rows are range-partitioned into slices of similar size. Each slice is a regular window partition,
and values from other slices come from a summary table with one row per slice. The range boundaries
are literals in the query plan, so a recomputed task assigns every row to the same slice.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

from rowferry.functions.columns import optimizer_barrier, named
from rowferry.functions.json_records import LOSSLESS_JSON
from rowferry.operators.skew import MAX_SLICES, sample_for_planning, get_slice_count

SLICE_COLUMN = "_slice"
_SAMPLES_PER_SLICE = 20


@dataclass(frozen=True)
class RangeBoundaries:
    """A short sorted list of boundary values, in JSON form, used to assign rows to ranges."""

    values: list
    data_type: DataType

    def locate(self, df: DataFrame, value: Column, output_column: str) -> DataFrame:
        """Add a column with the number of boundaries at or below ``value``, or 0 for null.

        This is a binary search unrolled into one projection per level, so it stays in generated
        code and needs no shuffle.
        """
        levels = len(self.values).bit_length()
        node = F.col(output_column)
        df = df.withColumn(output_column, F.lit(0))
        for level in range(levels):
            stride = 2 ** (levels - level)
            pivots = json.dumps(self.values[stride // 2 - 1 :: stride])
            pivot = F.get(F.from_json(F.lit(pivots), ArrayType(self.data_type)), node)
            df = df.withColumn(
                output_column, 2 * node + F.when(value >= pivot, 1).otherwise(0)
            )
        return df.withColumn(output_column, optimizer_barrier(node))


def assign_range_slices(
    df: DataFrame,
    order: Sequence[str],
    like: DataFrame | None = None,
    at_least: int = 1,
) -> DataFrame:
    """Add `SLICE_COLUMN`, a slice index that is non-decreasing in ``order`` and equal for ties.

    Boundaries are sampled from ``df``, or from ``like``, a cheaper DataFrame with the same sort
    columns. There are at most `MAX_SLICES` slices.
    """
    n_slices = min(max(get_slice_count(df.sparkSession), at_least), MAX_SLICES)
    sort_key = named(order[0]) if len(order) == 1 else F.struct(*map(named, order))
    sort_keys_df = (df if like is None else like).select(sort_key.alias("place"))
    sample, _ = sample_for_planning(sort_keys_df, n_slices * _SAMPLES_PER_SLICE)
    # Safe to collect: the sample size depends on the number of slices, not the table size.
    sorted_keys = F.sort_array(F.collect_list("place"))
    boundary_keys = F.filter(
        sorted_keys, lambda _, index: (index + 1) % _SAMPLES_PER_SLICE == 0
    )
    [(boundaries_json,)] = sample.agg(F.to_json(boundary_keys, LOSSLESS_JSON)).collect()
    boundaries = RangeBoundaries(
        json.loads(boundaries_json)[: n_slices - 1],
        sort_keys_df.schema["place"].dataType,
    )
    return boundaries.locate(df, sort_key, SLICE_COLUMN)


class RunningAggregate(NamedTuple):
    """An aggregate of ``value`` over the preceding or following rows, excluding the current row."""

    how: Literal["sum", "min", "max"]
    value: Column
    following: bool = False


_AGGREGATE_FUNCTIONS = {"sum": F.sum, "min": F.min, "max": F.max}


def with_running_aggregates(
    df: DataFrame,
    order: Sequence[str],
    group_by: Sequence[str] = (),
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates, ordered by ``order`` within each ``group_by`` group.

    An empty sum is 0; an empty minimum or maximum is null. Input sliced with `assign_range_slices`
    (on ``group_by`` followed by ``order``) can be any size but must have few groups, such as the
    hot keys of a table. For unsliced input, each group must fit in a single task.
    """
    is_sliced = SLICE_COLUMN in df.columns
    if not (is_sliced or group_by):
        raise ValueError("a running aggregate over a whole table needs slices")
    partition_by = [*group_by, SLICE_COLUMN] if is_sliced else list(group_by)
    result = df.withColumns(
        {
            name: _window_aggregate(spec, spec.value, partition_by, order)
            for name, spec in aggregates.items()
        }
    )
    if not is_sliced:
        return result

    # One row per slice plus one per group boundary, so it is small enough to sort and broadcast.
    summary = df.groupBy(*map(named, partition_by)).agg(
        *(
            _AGGREGATE_FUNCTIONS[spec.how](spec.value).alias(name)
            for name, spec in aggregates.items()
        )
    )
    carryover = summary.select(
        *map(named, partition_by),
        *(
            _window_aggregate(spec, F.col(name), group_by, [SLICE_COLUMN]).alias(
                f"_carried_{name}"
            )
            for name, spec in aggregates.items()
        ),
    )
    combined = {
        name: _combine_min_max(spec, F.col(name), F.col(f"_carried_{name}"))
        for name, spec in aggregates.items()
    }
    joined = result.join(F.broadcast(carryover), partition_by, "left")
    return joined.withColumns(combined).select(*map(named, result.columns))


def _window_aggregate(
    spec: RunningAggregate,
    value: Column,
    partition_by: Sequence[str],
    order: Sequence[str],
) -> Column:
    # An unbounded following frame takes quadratic time, so reverse the sort order instead.
    sort_columns = [
        named(name).desc() if spec.following else named(name) for name in order
    ]
    window = Window.partitionBy(*map(named, partition_by)).orderBy(*sort_columns)
    result = _AGGREGATE_FUNCTIONS[spec.how](value).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(result, F.lit(0)) if spec.how == "sum" else result


def _combine_min_max(
    spec: RunningAggregate, local: Column, carryover: Column
) -> Column:
    if spec.how == "sum":
        return local + carryover
    return (
        F.least(local, carryover) if spec.how == "min" else F.greatest(local, carryover)
    )
