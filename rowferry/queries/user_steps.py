"""Letter analysis implemented as user-defined Python code, with one query per extension point."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry.batches import register_pickle_by_value
from rowferry.jobs.user_job import map_with_quarantine
from rowferry.operators.user_code import (
    ERROR_TEXT_COLUMN,
    Step,
    flat_map,
    filter_by_predicate,
    map_values,
)
from rowferry.queries.workspace import Workspace


class LetterPositions(Step):
    """Emit the row id, position and ordinal (both 1-based) of each letter match in a name."""

    def __init__(self, letter: str):
        self.letter = letter

    def process(self, row: tuple) -> list[tuple]:
        name, matches = row.first_name or "", []
        position = name.find(self.letter) + 1
        while position:
            matches.append((row.id, position, len(matches) + 1))
            position = name.find(self.letter, position) + 1
        return matches


H_POSITIONS_SQL = """
SELECT id, place::INT AS letter_pos,
       (row_number() OVER (PARTITION BY id ORDER BY place))::INT AS hit_no
FROM (SELECT id, unnest(regexp_extract_all(first_name, '(?s).')) AS letter,
             unnest(range(1, length(first_name) + 1)) AS place FROM source_names)
WHERE letter = 'h'
"""


def user_flat_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every 'h' in the source names using a step that emits zero or more rows per name."""
    names_df = Workspace(spark, data_dir).read("source_names")
    return flat_map(
        names_df, LetterPositions("h"), "id bigint, letter_pos int, hit_no int"
    )


def count_h(name: str) -> int:
    """Count occurrences of 'h' in a name. Raises `ValueError` if the name is None."""
    if name is None:
        raise ValueError("the name is missing")
    return name.count("h")


def count_h_or_none(name: str | None) -> int | None:
    """Count occurrences of 'h' in a name, or return None if the name is None."""
    return None if name is None else name.count("h")


def is_positive(count: int | None) -> bool:
    """Return whether a count is non-null and greater than 0."""
    return count is not None and count > 0


H_PER_TARGET_ROW_SQL = """
SELECT id, len(regexp_extract_all(first_name, 'h')) AS n_h
FROM target_names WHERE contains(first_name, 'h')
"""


def user_map_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count 'h' per target row and keep positive counts, using a Python mapper and predicate."""
    target_df = Workspace(spark, data_dir).read("target_names")
    counts_df = map_values(target_df, count_h_or_none, ["first_name"], "n_h", "bigint")
    return filter_by_predicate(counts_df.select("id", "n_h"), is_positive, ["n_h"])


COUNTS_OR_ERRORS_SQL = """
SELECT id, CASE WHEN first_name IS NULL THEN 'failed' ELSE 'ok' END AS outcome,
       len(regexp_extract_all(first_name, 'h')) AS n_h,
       CASE WHEN first_name IS NULL THEN 'ValueError: the name is missing' END AS error_text
FROM source_names
"""


def user_step_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a function that raises on null names and return each source row's count or error."""
    workspace = Workspace(spark, data_dir)
    results = workspace.table("counts", "id bigint, n_h bigint")
    quarantine = workspace.table("quarantine")
    names_df = workspace.read("source_names")
    map_with_quarantine(
        names_df, count_h, ["first_name"], "n_h", "bigint", results, quarantine
    )
    succeeded_df = results.read().select("id", F.lit("ok").alias("outcome"), "n_h")
    failed_df = quarantine.read().select(
        "id", F.lit("failed").alias("outcome"), ERROR_TEXT_COLUMN
    )
    return succeeded_df.unionByName(failed_df, allowMissingColumns=True)


register_pickle_by_value(__name__)
