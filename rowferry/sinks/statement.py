"""Execute a user-supplied SQL statement for every row.

Spark's JDBC writer can only insert. Updates, deletes and upserts go through the database's Python
client (DB-API 2.0) instead, with one connection per task.
"""

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from itertools import chain
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowferry.batches import chunked, register_pickle_by_value, tuples_of
from rowferry.functions.columns import named, sum_or_zero
from rowferry.sources.client import Connect, transaction
from rowferry.sources.sql_text import find_client_placeholders
from rowferry.storage import read_once

_COMMIT_LOG_COLUMNS = "writer_no INTEGER NOT NULL, batch_no INTEGER NOT NULL, PRIMARY KEY (writer_no, batch_no)"


class WriteResult(NamedTuple):
    """The number of rows sent and batches committed."""

    n_rows: int
    n_batches: int


@dataclass(frozen=True)
class Statement:
    """A parameterized insert, update, delete or upsert that is executed for each row.

    Named parameters bind to columns by name; positional parameters bind to all columns in order.

    ``connect`` opens a connection with autocommit disabled, for example
    ``functools.partial(psycopg2.connect, ...)``. ``sql`` uses that client's placeholders, and the
    client binds the values. ``writers`` caps the number of concurrent connections; a single writer
    preserves row order.

    Each batch is one transaction: a failed batch is rolled back and fails the job. Each batch is
    also recorded in a short-lived commit log table, so a task retried after executor loss skips the
    batches it already committed. ``repeatable=True`` declares the statement idempotent, as with an
    upsert. This skips the commit log, so the CREATE TABLE privilege is not required.
    """

    connect: Connect = field(repr=False)
    sql: str
    batch_size: int = 10_000
    writers: int = 8
    repeatable: bool = False

    def __post_init__(self) -> None:
        if min(self.batch_size, self.writers) < 1:
            raise ValueError("batch_size and writers must be at least 1")

    def __call__(self, df: DataFrame) -> WriteResult:
        """Execute the statement for every row of ``df``."""
        param_names = self.parameters_among(df.columns)
        selected_df = df.select(*map(named, param_names)) if param_names else df
        params_df = selected_df.toDF(
            *(f"p{index}" for index in range(len(selected_df.columns)))
        )
        if self.writers == 1:
            params_df = params_df.withColumn("place", F.monotonically_increasing_id())
        # Staging to files preserves upstream parallelism and keeps batch boundaries deterministic
        # across task attempts.
        with read_once(params_df) as staged_df:
            coalesced_df = staged_df.coalesce(self.writers)
            if self.writers == 1:
                coalesced_df = coalesced_df.sortWithinPartitions("place").drop("place")
            if self.repeatable:
                return self._send(coalesced_df, param_names, receipts=None)
            with receipts_table(self.connect) as receipts:
                return self._send(coalesced_df, param_names, receipts)

    def parameters_among(self, columns: Sequence[str]) -> list[str]:
        """Return the named parameters. Raises `ValueError` if any is missing from ``columns``."""
        param_names = find_client_placeholders(self.sql)
        if missing := [name for name in param_names if name not in columns]:
            raise ValueError(f"no column matches the parameters {missing}")
        return param_names

    def _send(
        self, df: DataFrame, param_names: Sequence[str], receipts: str | None
    ) -> WriteResult:
        write_partition = _make_partition_writer(
            self.connect, self.sql, param_names, self.batch_size, receipts
        )
        batch_sizes_df = df.mapInArrow(write_partition, "n_rows bigint")
        [totals] = batch_sizes_df.agg(sum_or_zero("n_rows"), F.count("*")).collect()
        return WriteResult(*totals)


@contextmanager
def receipts_table(connect: Connect) -> Iterator[str]:
    """Create a commit log table of writer and batch numbers, yield its name and drop it on exit."""

    def execute(sql: str) -> None:
        with closing(connect()) as connection, transaction(connection) as cursor:
            cursor.execute(sql)

    name = f"rowferry_sent_{uuid.uuid4().hex[:12]}"
    execute(f"CREATE TABLE {name} ({_COMMIT_LOG_COLUMNS})")
    try:
        yield name
    finally:
        execute(f"DROP TABLE {name}")


def _make_partition_writer(
    connect: Connect,
    sql: str,
    param_names: Sequence[str],
    batch_size: int,
    receipts: str | None,
) -> Callable:
    """Build a function that writes one partition and yields the size of each committed batch."""

    def write_partition(
        record_batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        writer_no = TaskContext.get().partitionId()
        rows = chain.from_iterable(map(tuples_of, record_batches))
        if param_names:
            rows = (dict(zip(param_names, row)) for row in rows)
        with closing(connect()) as connection:
            n_committed = (
                _count_committed_batches(connection, receipts, writer_no)
                if receipts
                else 0
            )
            for batch_no, batch in enumerate(chunked(batch_size, rows)):
                if batch_no >= n_committed:
                    with transaction(connection) as cursor:
                        if receipts:
                            cursor.execute(
                                f"INSERT INTO {receipts} VALUES {writer_no, batch_no}"
                            )
                        cursor.executemany(sql, batch)
                yield pa.record_batch({"n_rows": [len(batch)]})

    return write_partition


def _count_committed_batches(connection: Any, receipts: str, writer_no: int) -> int:
    with transaction(connection) as cursor:
        cursor.execute(f"SELECT COUNT(*) FROM {receipts} WHERE writer_no = {writer_no}")
        [(n_committed,)] = cursor.fetchall()
    return n_committed


register_pickle_by_value(__name__)
