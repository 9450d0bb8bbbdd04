"""Queries that reconcile the target against the source and repair it."""

from pyspark.sql import DataFrame, SparkSession

from rowferry.jobs import repair
from rowferry.operators import profile, reconcile, runs
from rowferry.operators.constraints import dangling_keys
from rowferry.operators.skew import lookup_join
from rowferry.queries.workspace import Workspace


def _read_source_and_target(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    workspace = Workspace(spark, data_dir)
    return workspace.read("source_names"), workspace.read("target_names")


FINDINGS_PER_ID_SQL = """
WITH compared AS (
  SELECT coalesce(s.id, t.id) AS id, count(s.id) > 0 AS in_source, count(t.stored) AS n_target,
         count(*) FILTER (s.id = t.id AND s.first_name IS NOT DISTINCT FROM t.first_name)
           AS n_matching
  FROM source_names s FULL JOIN (SELECT *, true AS stored FROM target_names) t ON s.id = t.id
  GROUP BY 1
)
SELECT id, CASE WHEN n_target = 0 THEN 'missing' WHEN NOT in_source THEN 'extra'
                WHEN n_matching < n_target THEN 'changed' WHEN n_target > 1 THEN 'repeated'
           END AS finding, n_target, n_matching
FROM compared WHERE finding IS NOT NULL
"""


def reconcile_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each id whose rows differ between source and target, with the type of mismatch."""
    return reconcile.reconcile_rows(*_read_source_and_target(spark, data_dir), "id")


MISMATCHED_ROWS_PER_RANGE_SQL = """
WITH tagged AS (
  SELECT id, 'source' AS tag FROM source_names
  UNION ALL SELECT id, 'target' FROM target_names
  UNION ALL SELECT id, 'only source' FROM (FROM source_names EXCEPT ALL FROM target_names)
  UNION ALL SELECT id, 'only target' FROM (FROM target_names EXCEPT ALL FROM source_names)
)
SELECT id - (id % 1000 + 1000) % 1000 AS lower_bound,
       count(*) FILTER (tag = 'source') AS n_source, count(*) FILTER (tag = 'target') AS n_target,
       count(*) FILTER (tag = 'only source') AS n_only_source,
       count(*) FILTER (tag = 'only target') AS n_only_target,
       n_only_source + n_only_target = 0 AS in_sync
FROM tagged WHERE id IS NOT NULL GROUP BY 1
"""


def reconcile_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both tables' total and unmatched row counts and a sync flag per range of 1,000 ids."""
    return reconcile.reconcile_ranges(
        *_read_source_and_target(spark, data_dir), "id", width=1000
    )


COPY_COUNT_RUNS_SQL = """
WITH copies AS (
  SELECT s.id, count(t.id) AS n_copies
  FROM source_names s LEFT JOIN target_names t ON s.id = t.id GROUP BY s.id
), runs AS (
  SELECT *, row_number() OVER (ORDER BY id)
            - row_number() OVER (PARTITION BY n_copies ORDER BY id) AS run
  FROM copies
)
SELECT min(id) AS first_id, max(id) AS last_id, count(*) AS n_rows, n_copies
FROM runs WHERE n_copies <> 1 GROUP BY n_copies, run
"""


def lost_and_repeated_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return runs of consecutive source rows that are missing or duplicated in the target."""
    runs_df = runs.lost_and_repeated_runs(
        *_read_source_and_target(spark, data_dir), "id"
    )
    return runs_df.withColumnsRenamed({"first_key": "first_id", "last_key": "last_id"})


def approx_copy_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fractions of source rows missing or stale in the target, to within 0.005."""
    return profile.approx_copy_drift(
        *_read_source_and_target(spark, data_dir), "id", error=0.005
    )


TARGET_PLUS_MISSING_ROWS_SQL = """
SELECT * FROM target_names
UNION ALL
SELECT * FROM source_names ANTI JOIN target_names USING (id)
"""


def backfill_missing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append source rows whose ids are missing from the target and return the updated target."""
    workspace = Workspace(spark, data_dir)
    target = workspace.working_copy("target_names")
    repair.backfill_missing_rows(workspace.source("source_names"), target, "id")
    return target.read()


TARGET_WITH_RELOADED_RANGES_SQL = """
SELECT id, first_name
FROM (SELECT *, true AS fresh FROM source_names UNION ALL SELECT *, false FROM target_names)
WHERE fresh = EXISTS (
  SELECT 1 FROM range_requests
  WHERE id >= lower_bound AND id < upper_bound AND (above_id IS NULL OR id > above_id)
)
"""


def reload_key_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the requested key ranges with source rows and return the updated target."""
    workspace = Workspace(spark, data_dir)
    source = workspace.source("source_names")
    target = workspace.working_copy("target_names")
    repair.reload_key_ranges(source, target, "id", workspace.read("range_requests"))
    return target.read()


SOURCE_PLUS_NULL_KEY_TARGET_ROWS_SQL = """
SELECT * FROM source_names UNION ALL SELECT * FROM target_names WHERE id IS NULL
"""


def repair_drifted_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload each range of 1,000 ids with a checksum mismatch and return the updated target."""
    workspace = Workspace(spark, data_dir)
    target = workspace.working_copy("target_names")
    repair.repair_drifted_ranges(
        workspace.source("source_names"), target, "id", width=1000
    )
    return target.read()


ORPHANED_NAME_IDS_SQL = """
SELECT name_id, count(*) AS n_rows FROM name_profiles ANTI JOIN source_names ON id = name_id
WHERE name_id IS NOT NULL GROUP BY name_id
"""


def dangling_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return profile name ids that are missing from the source and would violate a foreign key."""
    workspace = Workspace(spark, data_dir)
    return dangling_keys(
        workspace.read("name_profiles"), "name_id", workspace.read("source_names"), "id"
    )


DISTINCT_TARGET_ROWS_SQL = """
SELECT id, first_name, count(*) - 1 AS n_removed FROM target_names GROUP BY id, first_name
"""


def dedupe_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the target and return each row with the number of duplicates removed."""
    workspace = Workspace(spark, data_dir)
    target = workspace.working_copy("target_names")
    report = workspace.table("removed")
    repair.dedupe_target(target, report, "id")
    deduped_df = target.read()
    joined_df = lookup_join(
        deduped_df, report.read(), deduped_df.columns, "left", nulls_match=True
    )
    return joined_df.fillna({"n_removed": 0})


MINIMAL_ROW_DIFF_SQL = """
SELECT 'insert' AS change_kind, id, first_name, count(*) AS n_rows
FROM (FROM source_names EXCEPT ALL FROM target_names) GROUP BY id, first_name
UNION ALL
SELECT 'delete', id, first_name, count(*)
FROM (FROM target_names EXCEPT ALL FROM source_names) GROUP BY id, first_name
"""


def mirror_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the target to match the source and return the inserts and deletes applied."""
    workspace = Workspace(spark, data_dir)
    target = workspace.working_copy("target_names")
    report = workspace.table("changes")
    repair.mirror_target(workspace.source("source_names"), target, "id", report)
    return report.read()
