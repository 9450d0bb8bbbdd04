"""Exactly-once database writes through short-lived staging tables.

Spark commits each task independently, and a task that is lost after its commit is retried. To avoid
duplicates, staged rows are split into chunks of known size. A single task writes each chunk to its
own staging table, where the row count is verified. On a mismatch, only that chunk is reloaded.
"""

import logging
import uuid
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from itertools import accumulate, pairwise
from math import ceil
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowferry.errors import VerificationError
from rowferry.plans.readers import equal_width_edges
from rowferry.sources import sql_text
from rowferry.sources.database import Database
from rowferry.storage import StagedRows
from rowferry.threads import map_concurrently

log = logging.getLogger(__name__)

INTERNAL_TABLE_PREFIX = "rowferry_"
MAX_CHUNK_ROWS = 500_000
_MAX_ATTEMPTS = 3


class StagedChunk(NamedTuple):
    """A chunk of staged rows, with column names matching those in the database."""

    rows: DataFrame
    n_rows: int


def split_into_chunks(
    staged_rows: StagedRows, db_column_names: Sequence[str], database: Database
) -> list[StagedChunk]:
    """Split rows evenly into one chunk per writer.

    Uses fewer chunks if there are fewer batches than writers, and more if a chunk would otherwise
    exceed `MAX_CHUNK_ROWS`.
    """
    row_counts = dict(
        sorted(staged_rows.read().groupBy("_metadata.file_name").count().collect())
    )
    offsets = dict(zip(row_counts, accumulate(row_counts.values(), initial=0)))
    total_rows = sum(row_counts.values())
    n_active_writers = min(database.writers, ceil(total_rows / database.batch_size))
    n_chunks = max(n_active_writers, ceil(total_rows / MAX_CHUNK_ROWS))
    file_name_col = F.col("_metadata.file_name")
    row_index_col = F.col("_metadata.row_index")
    chunks = []
    for lower, upper in pairwise(
        equal_width_edges(0, total_rows - 1, n_chunks) if total_rows else []
    ):
        files = [
            name
            for name, offset in offsets.items()
            if lower - row_counts[name] < offset < upper
        ]
        before_chunk = (file_name_col == files[0]) & (
            row_index_col < lower - offsets[files[0]]
        )
        after_chunk = (file_name_col == files[-1]) & (
            row_index_col >= upper - offsets[files[-1]]
        )
        chunk_df = staged_rows.read(files).filter(~before_chunk & ~after_chunk)
        chunks.append(StagedChunk(chunk_df.toDF(*db_column_names), upper - lower))
    return chunks


@contextmanager
def staging_tables(
    database: Database, like: str, shares: Sequence[StagedChunk]
) -> Iterator[list[str]]:
    """Load each chunk into its own staging table and yield the tables' SQL identifiers.

    The tables use the database schema and column types of table ``like`` and are dropped on exit.
    """
    names = [
        sql_text.qualify_sibling_table(
            like, f"{INTERNAL_TABLE_PREFIX}stage_{uuid.uuid4().hex[:12]}"
        )
        for _ in shares
    ]
    with ExitStack() as stack:
        # Create and drop tables sequentially, since concurrent DDL can deadlock the catalog.
        for name, chunk in zip(names, shares):
            _create_staging_table(database, name, like, chunk.rows)
            stack.callback(database.execute, f"DROP TABLE {database.table_sql(name)}")
        pairs = zip(names, shares)
        map_concurrently(
            database.spark,
            lambda pair: _load_staging_table(database, *pair),
            pairs,
            database.writers,
        )
        yield [database.table_sql(name) for name in names]


def _create_staging_table(
    database: Database, name: str, like: str, df: DataFrame
) -> None:
    text_type = database.traits.nullable_text
    if not database.traits.copies_column_types:
        return database.send(df.limit(0), name)
    columns = [
        (database.quoted(column), data_type == "string")
        for column, data_type in df.dtypes
    ]
    select_list = ", ".join(
        (
            f"CAST({column} AS {text_type}) AS {column}"
            if is_text and text_type
            else column
        )
        for column, is_text in columns
    )
    query = f"SELECT {select_list} FROM {database.table_sql(like)}"
    database.execute(f"CREATE TABLE {database.table_sql(name)} AS {query} WITH NO DATA")


def _load_staging_table(database: Database, name: str, chunk: StagedChunk) -> None:
    table = database.table_sql(name)
    for _ in range(_MAX_ATTEMPTS):
        database.send(chunk.rows.coalesce(1), name)
        if database.number(f"SELECT COUNT(*) FROM {table}") == chunk.n_rows:
            return
        log.warning(
            "a retried task repeated some of %d rows; staging those again", chunk.n_rows
        )
        database.execute(f"DELETE FROM {table}")
    raise VerificationError(f"{chunk.n_rows} rows could not be staged exactly once")
