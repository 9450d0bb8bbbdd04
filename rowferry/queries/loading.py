"""Load queries that create tables, generate keys or quarantine invalid rows."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry.functions.columns import sum_or_zero
from rowferry.functions.letters import ALPHABET, count_letter
from rowferry.jobs import load, seed
from rowferry.operators.constraints import LOADED, OUTCOME
from rowferry.operators.selection import select_by_position
from rowferry.queries.workspace import NAMES, Workspace
from rowferry.tables.base import Load, Table

SEED = 42
N_SEEDED_NAMES = 100_000

_SEEDED_NAME_EXPR = " || ".join(
    f"'{ALPHABET}'[('0x' || md5('{SEED}:' || n || ':{position}')[:8])::BIGINT % 52 + 1]"
    for position in range(1, 6)
)
SEEDED_ROWS_SQL = f"""
SELECT (SELECT coalesce(max(id), 0) FROM source_names) + n AS id, {_SEEDED_NAME_EXPR} AS first_name
FROM range(1, {N_SEEDED_NAMES + 1}) numbers(n)
"""


def _create_keyed_source(workspace: Workspace) -> tuple[Table, int]:
    """Return a writable copy of the source with its declared schema, and its maximum id."""
    table = workspace.working_copy("source_names", seed.NAME_SCHEMA)
    return table, table.max_key("id") or 0


def seed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed a copy of the source with random five-letter names and return the new rows.

    New ids continue from the current maximum.
    """
    table, previous_max_id = _create_keyed_source(Workspace(spark, data_dir))
    seed.seed_table(table, N_SEEDED_NAMES, seed=SEED)
    return table.read("id", above=previous_max_id)


SEEDED_COPY_SQL = f"""
SELECT n AS id, {_SEEDED_NAME_EXPR} AS first_name, len(regexp_extract_all(first_name, 'h')) AS n_h,
       true AS in_source
FROM (SELECT row_number() OVER () AS n FROM source_names)
"""


def seed_then_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed and copy a new source the size of ``source_names``, then check target rows against it."""
    workspace = Workspace(spark, data_dir)
    source = workspace.table("source")
    target = workspace.table("target")
    n_names = workspace.source("source_names").count()
    seed.seed_then_copy(source, target, n_names, workspace.path("hits"), seed=SEED)
    source_df = source.read().withColumn("found", F.lit(True))
    return (
        target.read()
        .join(source_df, ["id", "first_name"], "left")
        .select(
            "id",
            "first_name",
            count_letter("first_name", "h").alias("n_h"),
            F.col("found").isNotNull().alias("in_source"),
        )
    )


TOTALS_AFTER_EACH_LOAD_SQL = """
SELECT 1 AS load_no, true AS was_created, count(*) AS n_rows, count(first_name) AS n_names,
       coalesce(sum(length(first_name)), 0)::BIGINT AS n_chars
FROM source_names
UNION ALL
SELECT 2, false, count(*), count(first_name), coalesce(sum(length(first_name)), 0)::BIGINT
FROM (SELECT * FROM source_names UNION ALL SELECT * FROM target_names)
"""


def create_and_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run two loads, the first of which creates the table, and return table totals after each."""
    workspace = Workspace(spark, data_dir)
    table = workspace.table("names")
    totals = []
    for load_no, name in enumerate(["source_names", "target_names"], start=1):
        was_created = load.create_and_load(workspace.read(name), table, NAMES)
        totals.append(
            table.read().agg(
                F.lit(load_no).alias("load_no"),
                F.lit(was_created).alias("was_created"),
                F.count("*").alias("n_rows"),
                F.count("first_name").alias("n_names"),
                sum_or_zero(F.length("first_name")).alias("n_chars"),
            )
        )
    return reduce(DataFrame.union, totals)


NICKNAMES_TWICE_SQL = """
SELECT name_id AS id, nickname AS first_name FROM name_profiles
UNION ALL
SELECT name_id, nickname FROM name_profiles
"""


def append_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the second and third profile columns to a names table twice and return the table."""
    workspace = Workspace(spark, data_dir)
    target = workspace.table("target", NAMES)
    selected_df = select_by_position(workspace.read("name_profiles"), 1, 2)
    target.append(selected_df)
    target.append(selected_df)
    return target.read()


def append_generated_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load incoming names that fit the source's name column and return them with generated ids."""
    workspace = Workspace(spark, data_dir)
    table, previous_max_id = _create_keyed_source(workspace)
    quarantine = workspace.table("quarantine")
    load.load_with_generated_keys(
        workspace.read("incoming_names"), table, "id", quarantine
    )
    return table.read("id", above=previous_max_id)


def insert_new_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert distinct incoming names missing from the source and return them with their new ids."""
    workspace = Workspace(spark, data_dir)
    table, previous_max_id = _create_keyed_source(workspace)
    load.insert_new_values(workspace.read("incoming_names"), table, "id")
    return table.read("id", above=previous_max_id).select("first_name", "id")


ROWS_PER_NAME_SQL = """
SELECT first_name, count(*) AS n_rows
FROM (SELECT first_name FROM source_names UNION ALL SELECT first_name FROM incoming_names)
WHERE first_name IS NOT NULL GROUP BY first_name
"""


def accumulate_name_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts per name after two loads, resubmitting the second to exercise idempotency."""
    workspace = Workspace(spark, data_dir)
    counts_table = workspace.table("name_counts")
    for name in ["source_names", "incoming_names", "incoming_names"]:
        load.accumulate_counts(
            workspace.read(name), "first_name", counts_table, Load(name)
        )
    return counts_table.read()


PRIMARY_KEY_OUTCOMES_SQL = """
WITH checked AS (
  SELECT *, CASE WHEN id IS NULL THEN 'null_key'
                 WHEN length(first_name) > 100 THEN 'too_long' END AS refusal
  FROM target_names
)
SELECT id, first_name, coalesce(refusal, CASE
  WHEN row_number() OVER (PARTITION BY id, refusal ORDER BY first_name NULLS LAST) = 1
  THEN 'loaded' ELSE 'repeated_key' END) AS outcome
FROM checked
"""


def copy_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the unkeyed target into a table with a primary key and return each row's outcome."""
    workspace = Workspace(spark, data_dir)
    table = workspace.table("keyed", "id bigint, first_name varchar(100)")
    quarantine = workspace.table("quarantine")
    load.load_with_quarantine(workspace.read("target_names"), table, "id", quarantine)
    return table.read().withColumn(OUTCOME, F.lit(LOADED)).union(quarantine.read())
