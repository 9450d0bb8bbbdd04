"""Queries that serialize rows to text lines and parse them back."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry.jobs.load import load_json_lines
from rowferry.jobs.seed import NAME_SCHEMA
from rowferry.operators.constraints import LOADED, OUTCOME
from rowferry.queries.workspace import NAMES, Workspace
from rowferry.sinks.text import write_json_records, write_tab_separated
from rowferry.sources.files import read_json_records, read_tab_separated


def export_named_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the source as JSON Lines and read back each line with its parsed row."""
    workspace = Workspace(spark, data_dir)
    source_df = workspace.read("source_names")
    write_json_records(source_df, workspace.path("records"))
    return read_json_records(
        spark, workspace.path("records"), source_df.schema, keep_line_as="record_text"
    )


TAB_SEPARATED_LINES_SQL = r"""
SELECT coalesce(id::VARCHAR, '\N') || chr(9) || coalesce(
         first_name.replace('\', '\\').replace(chr(9), '\t')
                   .replace(chr(10), '\n').replace(chr(13), '\r'), '\N') AS text_line,
       id, first_name
FROM target_names
"""


def export_text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the target as TSV for bulk loading and read back each line with its parsed row."""
    workspace = Workspace(spark, data_dir)
    write_tab_separated(workspace.read("target_names"), workspace.path("lines"))
    return read_tab_separated(
        spark, workspace.path("lines"), NAMES, keep_line_as="text_line"
    )


def load_named_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw JSON lines and return each line's outcome, with its stored id and name if loaded."""
    workspace = Workspace(spark, data_dir)
    table = workspace.table("names", f"line_no bigint, {NAME_SCHEMA}")
    quarantine = workspace.table("quarantine")
    reasons = {"first_name": "bad_name"}
    load_json_lines(
        workspace.read("name_lines"),
        "raw_line",
        NAME_SCHEMA,
        table,
        quarantine,
        reasons,
    )
    loaded_df = table.read().select(
        "line_no", F.lit(LOADED).alias(OUTCOME), "id", "first_name"
    )
    rejected_df = quarantine.read().select("line_no", OUTCOME)
    return loaded_df.unionByName(rejected_df, allowMissingColumns=True)
