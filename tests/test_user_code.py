"""Tests for user-defined steps and jobs."""

import datetime as dt

import pytest
from pyspark.errors import PythonException

from rowferry import Statement, Step
from rowferry.jobs.user_job import map_with_quarantine, run_job
from rowferry.operators.user_code import (
    flat_map,
    filter_by_predicate,
    map_values,
    try_map_values,
)
from tests.support import to_multiset, get_physical_plan, stored


def test_step_starts_and_finishes_once_per_partition(spark):
    class SubtotalStep(Step):
        def start(self):
            self.total = 0

        def process(self, row):
            self.total += row[0]
            return [("row", row.id)] * (row.id % 3)

        def finish(self):
            yield "total", self.total

    result_df = flat_map(
        spark.range(0, 6, numPartitions=2), SubtotalStep(), "kind string, n bigint"
    )
    expected_rows = [("row", key) for key in (1, 2, 2, 4, 5, 5)]
    assert to_multiset(result_df) == to_multiset(
        [*expected_rows, ("total", 3), ("total", 12)]
    )


def test_step_is_closed_after_failure(spark, tmp_path):
    class FailingStep(Step):
        def process(self, row):
            raise ValueError("no good")

        def close(self):
            (tmp_path / "closed").touch()

    with pytest.raises(PythonException, match="no good"):
        flat_map(spark.range(0, 1, numPartitions=1), FailingStep(), "n int").collect()
    assert (tmp_path / "closed").exists()


def test_udf_receives_nulls_and_exact_integers_and_runs_once(frame):
    def add_two(key, name):
        return key and name and key + 2

    df = frame([(2**62 + 1, "h"), (None, "h"), (4, None)]).repartition(1)
    mapped_df = map_values(df, add_two, ["id", "first_name"], "next", "bigint")
    filtered_df = filter_by_predicate(mapped_df, lambda value: value, ["next"])
    assert get_physical_plan(filtered_df).count("ArrowEvalPython") == 2
    assert to_multiset(filtered_df) == to_multiset([(2**62 + 1, "h", 2**62 + 3)])


def test_return_type_mismatch_fails_only_affected_row(spark):
    return_values = [1, "one", None, 2**70, 1.5]
    result_df = try_map_values(
        spark.range(0, 6, 1, 1), return_values.__getitem__, ["id"], "n", "bigint"
    )
    assert [(row.n, bool(row.error_text)) for row in result_df.collect()] == [
        *((1, False), (None, True), (None, False)),
        *((None, True), (None, True), (None, True)),
    ]


def test_quarantines_failed_rows_with_all_columns(frame, any_table):
    target = any_table([], "id bigint, n bigint")
    quarantine = any_table()
    df = frame([(1, "12"), (2, "twelve")])
    map_with_quarantine(df, int, ["first_name"], "n", "bigint", target, quarantine)
    assert to_multiset(target.read()) == to_multiset([(1, 12)])
    [(key, name, error)] = quarantine.read().collect()
    assert (key, name, error.split(":")[0]) == (2, "twelve", "ValueError")


def test_job_with_two_sinks_reads_and_maps_each_row_once(
    spark, jdbc_table, parquet_table, connect
):
    call_count = spark.sparkContext.accumulator(0)

    def to_uppercase(name):
        call_count.add(1)
        return name.upper()

    source = jdbc_table([(key, "h") for key in range(10)]).database
    target = parquet_table([])
    query = """
        SELECT * FROM names WHERE id >= %(lower_bound)s AND id < %(upper_bound)s AND id > %(n)s
    """
    write_result, _ = run_job(
        source.query_by_key(query, "names", "id", {"n": 6}),
        [
            lambda df: map_values(
                df, to_uppercase, ["first_name"], "first_name", "string"
            )
        ],
        [Statement(connect, "INSERT INTO names VALUES (?, ?)"), target.append],
    )
    assert (
        stored(connect)
        == sorted(target.read().collect())
        == [(7, "H"), (8, "H"), (9, "H")]
    )
    assert call_count.value == write_result.n_rows == 3


@pytest.mark.parametrize(
    "kind, value",
    [("bigint", 1.9), ("array<int>", [1, 1.9]), ("date", dt.datetime(2024, 3, 1, 9))],
)
def test_rejects_lossy_cast_of_step_output(spark, kind, value):
    class ConstantStep(Step):
        def process(self, row):
            return [(value,)]

    with pytest.raises(Exception, match="does not fit"):
        flat_map(spark.range(1), ConstantStep(), f"x {kind}").collect()
