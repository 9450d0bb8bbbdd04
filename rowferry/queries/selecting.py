"""Projections and filters for source queries, each pushed down to the scan."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry.functions.letters import count_letter
from rowferry.operators import selection
from rowferry.queries.workspace import Workspace

SECOND_COLUMN_SQL = "SELECT first_name FROM source_names"


def project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the source's second column by position."""
    return selection.select_by_position(
        Workspace(spark, data_dir).read("source_names"), 1
    )


ROWS_IN_LOADED_SPAN_SQL = """
SELECT * FROM source_names
WHERE id BETWEEN (SELECT min(id) FROM target_names) AND (SELECT max(id) FROM target_names)
"""


def filter_key_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return source rows with an id between the target's minimum and maximum, inclusive."""
    workspace = Workspace(spark, data_dir)
    _, _, min_id, max_id = workspace.source("target_names").key_bounds("id")
    key_range = (0, 0) if min_id is None else (min_id, max_id + 1)
    return selection.in_key_range(workspace.read("source_names"), "id", *key_range)


ROWS_WITH_POSITIVE_IDS_SQL = "SELECT * FROM target_names WHERE id > 0"


def filter_above(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return target rows with ``id > 0``, which excludes null and placeholder ids."""
    return selection.filter_between_keys(
        Workspace(spark, data_dir).read("target_names"), "id", above=0
    )


NAMES_WITH_H_SQL = """
SELECT id, first_name, len(regexp_extract_all(first_name, 'h')) AS n_h
FROM source_names WHERE contains(first_name, 'h')
"""


def filter_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return source rows whose name contains 'h', with the number of occurrences."""
    names_df = Workspace(spark, data_dir).read("source_names")
    return selection.keep_positive(
        names_df.withColumn("n_h", count_letter("first_name", "h")), "n_h"
    )


ROWS_AS_RECORDS_SQL = (
    "SELECT {'id': id, 'first_name': first_name} AS record FROM source_names"
)


def named_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source row as a struct with fields named after the columns."""
    return selection.to_records(Workspace(spark, data_dir).read("source_names"))


NAME_TABLES = [
    *("source_names", "target_names", "incoming_names", "name_changes"),
    *("name_lines", "name_profiles", "range_requests", "name_labels"),
]
ROWS_PER_TABLE_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS n_rows FROM {name}"
    for name in NAME_TABLES
)


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each name table, read from the Parquet footers."""
    workspace = Workspace(spark, data_dir)
    count_dfs = [
        workspace.read(name).agg(
            F.lit(name).alias("table_name"), F.count("*").alias("n_rows")
        )
        for name in NAME_TABLES
    ]
    return reduce(DataFrame.union, count_dfs)
