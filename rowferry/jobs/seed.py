"""Seed tables with random names to test a pipeline at any scale."""

import secrets

from pyspark.sql import functions as F

from rowferry.functions.letters import random_letters
from rowferry.jobs.copy import copy_and_analyze
from rowferry.tables.base import Load, Table

NAME_SCHEMA = "id bigint, first_name varchar(1000)"
_NAMES_PER_TASK = 5_000_000


def seed_table(
    table: Table,
    n_names: int,
    key: str = "id",
    length: int = 5,
    seed: int | None = None,
    load: Load | None = None,
) -> None:
    """Append ``n_names`` random names to an existing table, with keys following its maximum key.

    Names are generated on the executors. With a ``seed`` they are reproducible, including in SQL.
    """
    spark, columns = table.spark, table.schema().names
    if key not in columns or len(columns) != 2:
        raise ValueError(f"{table} must have the key {key} and one column of names")
    n_partitions = max(
        spark.sparkContext.defaultParallelism, n_names // _NAMES_PER_TASK
    )
    if seed is None:
        name_col = random_letters("id", length, secrets.randbits(62), portable=False)
    else:
        name_col = random_letters("id", length, seed)
    key_col = F.col("id") + (table.next_key(key) - 1)
    select_exprs = [
        (key_col if column == key else name_col).alias(column) for column in columns
    ]
    table.append(
        spark.range(1, n_names + 1, numPartitions=n_partitions).select(select_exprs),
        load,
    )


def seed_then_copy(
    source: Table,
    target: Table,
    n_names: int,
    text_folder: str,
    seed: int | None = None,
) -> None:
    """Run the end-to-end pipeline: create both tables, then seed, copy and analyse the source."""
    source.create(NAME_SCHEMA, generated_key="id")
    target.create(NAME_SCHEMA)
    seed_table(source, n_names, seed=seed)
    copy_and_analyze(source, target, "id", text_folder)
