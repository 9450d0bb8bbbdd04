"""Detect synthetic filler names that were seeded into the source."""

from pyspark.sql import DataFrame, SparkSession

from rowferry.jobs.filler import score_names, train_detector
from rowferry.jobs.load import create_and_load
from rowferry.queries.workspace import Workspace
from rowferry.sources.memory import from_rows


def detect_filler_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a filler score for each source name. Holdout label agreement is logged and stored."""
    workspace = Workspace(spark, data_dir)
    names_df = workspace.read("source_names")
    labels_df = workspace.read("name_labels")
    model, *metrics = train_detector(names_df, labels_df, "id", "first_name")
    metrics_df = from_rows(
        spark, [tuple(metrics)], "n_held_out bigint, agreement double"
    )
    create_and_load(metrics_df, workspace.table("agreement"))
    return score_names(names_df, labels_df, "id", "first_name", model)
