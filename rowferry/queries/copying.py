"""Queries that run full and partial table copies."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry.jobs import copy, related, restartable
from rowferry.operators.skew import lookup_join
from rowferry.queries.workspace import ID_THRESHOLD, NAMES, Workspace
from rowferry.sources.base import Source
from rowferry.sources.files import read_lines
from rowferry.sources.memory import from_rows

COPIED_ROWS_AND_HITS_SQL = """
SELECT 'copy' AS branch, id, first_name, NULL::BIGINT AS n_h FROM source_names
UNION ALL
SELECT 'hits', NULL, NULL, len(regexp_extract_all(first_name, 'h'))
FROM source_names WHERE contains(first_name, 'h')
"""


def copy_and_analyze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the source and count "h" in its names in one read, returning both stored outputs."""
    workspace = Workspace(spark, data_dir)
    return run_copy_and_analysis(workspace, workspace.source("source_names"))


def run_copy_and_analysis(workspace: Workspace, source: Source) -> DataFrame:
    """Copy a source of names to a new table, analyze it and union the two stored outputs."""
    target = workspace.table("target", NAMES)
    copy.copy_and_analyze(source, target, "id", workspace.path("hits"))
    return union_copy_and_analysis(target.read(), workspace.path("hits"))


def union_copy_and_analysis(copied_df: DataFrame, analysis_dir: str) -> DataFrame:
    """Union the copied rows with one row per line of analysis output, tagged by ``branch``."""
    hits_df = read_lines(copied_df.sparkSession, analysis_dir).select(
        F.lit("hits").alias("branch"), F.col("line").cast("bigint").alias("n_h")
    )
    tagged_copy_df = copied_df.select(F.lit("copy").alias("branch"), "*")
    return tagged_copy_df.unionByName(hits_df, allowMissingColumns=True)


TARGET_PLUS_SOURCE_SQL = (
    "SELECT * FROM target_names UNION ALL SELECT * FROM source_names"
)


def copy_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the full source to the existing target rows and return the target."""
    workspace = Workspace(spark, data_dir)
    target = workspace.working_copy("target_names")
    copy.copy_table(workspace.source("source_names"), target, "id")
    return target.read()


ROWS_ABOVE_THRESHOLD_SQL = f"SELECT * FROM source_names WHERE id > {ID_THRESHOLD}"


def copy_above(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy source rows with an id above ``ID_THRESHOLD`` to an empty target and return it."""
    workspace = Workspace(spark, data_dir)
    target = workspace.table("target", NAMES)
    copy.copy_above(workspace.source("source_names"), target, "id", ID_THRESHOLD)
    return target.read()


TARGET_PLUS_NEWER_ROWS_SQL = """
SELECT * FROM target_names
UNION ALL
SELECT * FROM source_names WHERE coalesce(id > (SELECT max(id) FROM target_names), true)
"""


def copy_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an incremental copy twice and return the target. The second run is a no-op."""
    workspace = Workspace(spark, data_dir)
    source = workspace.source("source_names")
    target = workspace.working_copy("target_names")
    copy.copy_incremental(source, target, "id")
    copy.copy_incremental(source, target, "id")
    return target.read()


EIGHTHS_IN_KEY_ORDER_SQL = """
WITH numbered AS (
  SELECT id, row_number() OVER (ORDER BY id) AS place, (count(*) OVER () + 7) // 8 AS round_size
  FROM source_names
)
SELECT ((place - 1) // round_size + 1)::INT AS round_no, min(id) AS min_id, max(id) AS max_id,
       count(*) AS n_rows, max(place) AS n_target_rows
FROM numbered GROUP BY 1
"""


def copy_in_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the source in batches of one eighth of its rows and return per-batch statistics."""
    workspace = Workspace(spark, data_dir)
    source = workspace.source("source_names")
    target = workspace.table("target", NAMES)
    batch_stats = restartable.copy_in_rounds(
        source, target, "id", round_size=(source.count() + 7) // 8
    )
    schema = "round_no int, min_id bigint, max_id bigint, n_rows bigint, n_target_rows bigint"
    return from_rows(spark, batch_stats, schema)


REQUESTED_ROWS_SQL = """
SELECT * FROM source_names WHERE EXISTS (
  SELECT 1 FROM range_requests
  WHERE id >= lower_bound AND id < upper_bound AND (above_id IS NULL OR id > above_id)
)
"""


def copy_requested_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy each source row in any requested range once to an empty target and return the target."""
    workspace = Workspace(spark, data_dir)
    source = workspace.source("source_names")
    target = workspace.table("target", NAMES)
    copy.copy_requested_ranges(source, target, "id", workspace.read("range_requests"))
    return target.read()


ALL_PROFILES_SQL = "SELECT * FROM name_profiles"


def copy_all_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the wide profiles table to a new table with the same schema and return the copy."""
    workspace = Workspace(spark, data_dir)
    target = workspace.table("profiles")
    copy.copy_to_new_table(workspace.source("name_profiles"), target, "profile_id")
    return target.read()


ORDER_TABLE_KEYS = {
    "lineitem": "l_orderkey",
    "orders": "o_orderkey",
    "part": "p_partkey",
    "customer": "c_custkey",
    "supplier": "s_suppkey",
    "nation": "n_nationkey",
    "region": "r_regionkey",
}
ORDER_TABLE_SUMMARIES_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS n_rows, count(DISTINCT {key}) AS n_keys, "
    f"min({key})::BIGINT AS min_key, max({key})::BIGINT AS max_key, 0::BIGINT AS n_differing "
    f"FROM {name}"
    for name, key in ORDER_TABLE_KEYS.items()
)


def copy_many_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the seven tables of the order schema in one job and return metrics for each target."""
    workspace = Workspace(spark, data_dir)
    copy_specs = [
        copy.TableCopy(name, workspace.source(name), workspace.table(name), key)
        for name, key in ORDER_TABLE_KEYS.items()
    ]
    metrics_ddl = ", ".join(f"{name} bigint" for name in copy.CopyReport._fields[1:])
    return from_rows(
        spark, copy.copy_tables(copy_specs), f"table_name string, {metrics_ddl}"
    )


ROUTED_ROWS_SQL = """
SELECT id, first_name, len(regexp_extract_all(first_name, 'h')) AS n_h,
       CASE WHEN n_h > 0 THEN 'hits' WHEN n_h = 0 THEN 'no_hits' ELSE 'no_name' END AS route
FROM source_names
"""


def copy_routed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route source rows to three tables by "h" count and return each row with its table name."""
    workspace = Workspace(spark, data_dir)
    routes = ("hits", "no_hits", "no_name")
    tables = [workspace.table(name, f"{NAMES}, n_h bigint") for name in routes]
    copy.copy_routed(workspace.source("source_names"), "id", "first_name", *tables)
    routed_dfs = [
        table.read().withColumn("route", F.lit(name))
        for name, table in zip(routes, tables)
    ]
    return reduce(DataFrame.union, routed_dfs)


def _build_name_profile_tables(workspace: Workspace) -> related.ParentChildTables:
    names = workspace.source("source_names")
    profiles = workspace.source("name_profiles")
    return related.ParentChildTables(
        names, "id", profiles, "profile_id", foreign_key="name_id"
    )


PROFILES_WITH_NAMES_SQL = """
SELECT profile_id, name_id, nickname, first_name, id IS NOT NULL AS has_source
FROM name_profiles LEFT JOIN source_names ON id = name_id
"""


def copy_joined_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join profiles to their names, write the result to a new table and return it."""
    workspace = Workspace(spark, data_dir)
    target = workspace.table("named_profiles")
    related.copy_joined(
        _build_name_profile_tables(workspace),
        target,
        ["profile_id", "name_id", "nickname"],
    )
    return target.read()


REKEYED_PROFILES_SQL = """
WITH moved AS (
  SELECT id, first_name,
         (SELECT coalesce(max(id), 0) FROM target_names) + row_number() OVER (ORDER BY id) AS new_id
  FROM source_names
)
SELECT profile_id, name_id AS old_name_id, new_id AS new_name_id, first_name
FROM name_profiles LEFT JOIN moved ON id = name_id
"""


def copy_rekeyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy names to the target with new ids and remap the copied profiles' foreign keys.

    Returns each profile with its old and new foreign key and the name it references.
    """
    workspace = Workspace(spark, data_dir)
    related_tables = _build_name_profile_tables(workspace)
    target = workspace.working_copy("target_names")
    profiles = workspace.table("profiles")
    previous_max_id = target.max_key("id") or 0
    related.copy_rekeyed(related_tables, target, profiles, workspace.table("id_map"))
    old_keys_df = related_tables.children.read().select(
        "profile_id", F.col("name_id").alias("old_name_id")
    )
    new_keys_df = profiles.read().select(
        "profile_id", F.col("name_id").alias("new_name_id")
    )
    rekeyed_names_df = target.read("id", above=previous_max_id).withColumnRenamed(
        "id", "new_name_id"
    )
    return old_keys_df.join(
        lookup_join(new_keys_df, rekeyed_names_df, ["new_name_id"], "left"),
        "profile_id",
    )


def copy_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy a deterministic 10% source sample and return each row with its copied profile count."""
    workspace = Workspace(spark, data_dir)
    names = workspace.table("names")
    profiles = workspace.table("profiles")
    related.copy_sample(
        _build_name_profile_tables(workspace), names, profiles, fraction=0.1, seed=42
    )
    profiles_by_name = profiles.read().groupBy(F.col("name_id").alias("id"))
    counts_df = profiles_by_name.agg(F.count("*").alias("n_profiles"))
    return names.read().join(counts_df, "id", "left").fillna({"n_profiles": 0})
