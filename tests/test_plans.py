"""Tests for execution plans: shuffles, predicate pushdown, column pruning and data skew."""

import uuid

import pytest
from pyspark.sql import functions as F

from rowferry.operators.changes import history, with_updates_applied
from rowferry.operators.constraints import check_primary_key
from rowferry.queries import copying, letters, loading, records, selecting, user_steps
from tests.support import (
    NAMES,
    NO_COALESCE_SETTINGS,
    largest_group_fraction,
    get_physical_plan,
    settings,
)

ROW_WISE_QUERIES = [
    *(
        copying.copy_table,
        copying.copy_above,
        copying.copy_and_analyze,
        copying.copy_routed,
    ),
    *(
        loading.append_by_position,
        records.load_named_records,
        records.export_text_lines,
    ),
    *(letters.letter_hits, letters.random_letters),
    *(user_steps.user_flat_map, user_steps.user_step_quarantine),
]


@pytest.mark.parametrize("query", ROW_WISE_QUERIES)
def test_row_wise_queries_do_not_shuffle(spark, data_root, query):
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setJobGroup(job_group, query.__name__)
    try:
        query(spark, f"{data_root}/sf0.001").collect()
    finally:
        sc.setJobGroup("", "")
    tracker = sc.statusTracker()
    jobs = [
        tracker.getJobInfo(job_id) for job_id in tracker.getJobIdsForGroup(job_group)
    ]
    assert {len(job.stageIds) for job in jobs} == {1}


def test_file_scans_use_predicate_pushdown_and_column_pruning(spark, data_dir):
    assert "GreaterThan(id,0)" in get_physical_plan(
        selecting.filter_above(spark, data_dir)
    )
    assert "ReadSchema: struct<first_name:string>" in get_physical_plan(
        selecting.project(spark, data_dir)
    )


@pytest.fixture
def changes(spark):
    """Return 60,000 updates with distinct names, a third of which share one hot key."""
    change_id = F.col("change_id")
    return (
        spark.range(0, 60_000, numPartitions=8)
        .toDF("change_id")
        .withColumns(
            {
                "change_kind": F.lit("update"),
                "id": F.when(change_id % 3 == 0, 7).otherwise(change_id),
                "first_name": change_id.cast("string"),
                "changed_at": F.timestamp_seconds(change_id).cast("timestamp_ntz"),
            }
        )
    )


@pytest.mark.parametrize(
    "operator",
    [
        history,
        lambda changes: with_updates_applied(
            changes.select("id", "first_name"), changes
        ),
        lambda changes: check_primary_key(
            changes.select("id", "first_name"), "id", NAMES
        ),
    ],
    ids=["history", "update", "primary key"],
)
def test_hot_key_does_not_cause_partition_skew(spark, changes, large_tables, operator):
    with settings(spark, NO_COALESCE_SETTINGS):
        assert (
            largest_group_fraction(
                operator(changes).checkpoint(), F.spark_partition_id()
            )
            < 0.2
        )
