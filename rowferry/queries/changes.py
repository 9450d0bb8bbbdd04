"""Queries that apply the change log to name tables: update, delete, upsert, replay and history."""

from pyspark.sql import DataFrame, SparkSession

from rowferry.jobs import merge
from rowferry.queries.workspace import Workspace

UPDATED_TARGET_SQL = """
WITH winners AS (
  SELECT id, first_name FROM name_changes WHERE change_kind = 'update'
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT t.id, if(w.id IS NULL, t.first_name, w.first_name) AS first_name
FROM target_names t LEFT JOIN winners w ON t.id = w.id
"""


def update_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the latest update for each id to all matching rows and return the target."""
    workspace = Workspace(spark, data_dir)
    target = workspace.working_copy("target_names")
    merge.update_by_key(target, workspace.read("name_changes"))
    return target.read()


TARGET_WITHOUT_DELETED_IDS_SQL = """
SELECT * FROM target_names
ANTI JOIN (SELECT id FROM name_changes WHERE change_kind = 'delete') USING (id)
"""


def delete_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete all rows whose id has a delete event in the change log and return the target."""
    workspace = Workspace(spark, data_dir)
    target = workspace.working_copy("target_names")
    merge.delete_by_key(target, workspace.read("name_changes"))
    return target.read()


UPSERTED_SOURCE_SQL = """
WITH winners AS (
  SELECT id, first_name FROM name_changes
  WHERE change_kind IN ('insert', 'update') AND id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT * FROM source_names ANTI JOIN winners USING (id) UNION ALL SELECT * FROM winners
"""


def upsert_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest insert or update for each id into a copy of the source and return it."""
    workspace = Workspace(spark, data_dir)
    table = workspace.working_copy("source_names")
    merge.upsert_by_key(table, workspace.read("name_changes"))
    return table.read()


REPLAYED_SOURCE_SQL = """
WITH steps AS (
  SELECT id, changed_at, change_id, change_kind AS kind, first_name FROM name_changes
  WHERE id IS NOT NULL AND change_kind IN ('insert', 'update', 'delete')
  UNION SELECT id, NULL, NULL, 'insert', first_name FROM source_names
), folded AS (
  SELECT id, list_reduce(
    list({'kind': kind, 'name': first_name} ORDER BY changed_at NULLS FIRST, change_id),
    lambda state, step: CASE WHEN step.kind = 'insert' AND state.kind <> 'delete' THEN state
                             WHEN step.kind = 'update' AND state.kind = 'delete' THEN state
                             ELSE step END,
    {'kind': 'delete', 'name': NULL::VARCHAR}) AS state
  FROM steps GROUP BY id
)
SELECT id, state.name AS first_name FROM folded WHERE state.kind <> 'delete'
"""


def apply_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full change log in commit order on a copy of the source and return it."""
    workspace = Workspace(spark, data_dir)
    table = workspace.working_copy("source_names")
    merge.apply_changes(
        table, workspace.read("name_changes"), workspace.table("quarantine")
    )
    return table.read()


NAME_VERSIONS_SQL = """
WITH states AS (
  SELECT DISTINCT id, changed_at, change_id, change_kind <> 'delete' AS present,
         if(present, first_name, NULL) AS first_name
  FROM name_changes WHERE id IS NOT NULL AND change_kind IN ('insert', 'update', 'delete')
), turns AS (
  SELECT * FROM states WINDOW log AS (PARTITION BY id ORDER BY changed_at, change_id)
  QUALIFY present <> lag(present, 1, false) OVER log
          OR first_name IS DISTINCT FROM lag(first_name) OVER log
)
SELECT id, count(*) FILTER (present) OVER log AS version_no, first_name,
       changed_at AS valid_from, lead(changed_at) OVER log AS valid_to
FROM turns WINDOW log AS (PARTITION BY id ORDER BY changed_at, change_id) QUALIFY present
"""


def name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return an SCD Type 2 history of each id's names and their validity periods."""
    workspace = Workspace(spark, data_dir)
    table = workspace.table("history")
    merge.load_history(table, workspace.read("name_changes"))
    return table.read()
