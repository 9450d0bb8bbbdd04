"""Archive old rows from a database table to Parquet files partitioned by day."""

import json
import uuid
from collections.abc import Sequence
from datetime import datetime
from itertools import count, takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from rowferry import storage
from rowferry.errors import ConcurrentWriteError, VerificationError
from rowferry.functions.columns import named
from rowferry.operators.reconcile import checksums_match, diff_rows
from rowferry.operators.skew import repeat_rows
from rowferry.schemas import strip_length_limits
from rowferry.sources import sql_text
from rowferry.sources.memory import empty_dataframe
from rowferry.tables.base import Load
from rowferry.tables.jdbc import JdbcTable

DAY_COLUMN = "archive_day"


class ArchiveRun(NamedTuple):
    """A committed write to an archive, containing rows older than its cutoff."""

    name: str
    cutoff: datetime


class Archive:
    """A Parquet archive partitioned as ``folder/archive_run=NAME/archive_day=DAY``.

    Only runs with a commit file in ``_runs`` are visible.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: StructType):
        self.spark = spark
        self.folder = storage.absolute(spark, folder)
        self.schema = strip_length_limits(schema).add(DAY_COLUMN, DateType())

    def runs(self) -> list[ArchiveRun]:
        """Return the committed runs, oldest first."""
        commit_paths = takewhile(
            lambda path: storage.exists(self.spark, path), map(self._file, count())
        )
        commits = [
            json.loads(storage.read_control_file(self.spark, path))
            for path in commit_paths
        ]
        return [
            ArchiveRun(name, datetime.fromisoformat(cutoff)) for name, cutoff in commits
        ]

    def read(self, runs: Sequence[ArchiveRun] | None = None) -> DataFrame:
        """Read the given runs, or all by default. A filter on ``archive_day`` prunes partitions."""
        run_paths = [
            self._rows_of(run) for run in (self.runs() if runs is None else runs)
        ]
        if not run_paths:
            return empty_dataframe(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.folder)
        return reader.parquet(*run_paths).select(*map(named, self.schema.names))

    def add(
        self, df: DataFrame, time_column: str, cutoff: datetime, number: int
    ) -> ArchiveRun:
        """Write ``df`` partitioned by day and commit it atomically as run ``number``."""
        run = ArchiveRun(f"r{uuid.uuid4().hex}", cutoff)
        dated_df = df.withColumn(DAY_COLUMN, F.to_date(named(time_column))).hint(
            "rebalance", DAY_COLUMN
        )
        dated_df.write.partitionBy(DAY_COLUMN).parquet(self._rows_of(run))
        commit_json = json.dumps([run.name, cutoff.isoformat()])
        if not storage.create_control_file(self.spark, self._file(number), commit_json):
            raise ConcurrentWriteError(f"{self.folder} was changed by another writer")
        return run

    def _rows_of(self, run: ArchiveRun) -> str:
        return f"{self.folder}/archive_run={run.name}"

    def _file(self, number: int) -> str:
        return f"{self.folder}/_runs/{number:010d}.json"


def archive_old_rows(
    table: JdbcTable,
    time_column: str,
    cutoff: datetime,
    folder: str,
    key: str | None = None,
) -> int:
    """Move rows older than ``cutoff`` to the `Archive` in ``folder`` and return the number moved.

    Rows are deleted only after the archive is read back and verified to match them exactly. The
    delete also records the number of completed runs, so after an interruption the next run knows
    which rows are archived but not yet deleted, writes only the missing rows, and completes the
    earlier cutoff too. An integer ``key`` enables parallel reads.
    """
    archive = Archive(table.spark, folder, table.schema())
    runs = archive.runs()
    n_done = (table.last_load(f"archive-{runs[0].name}") or 0) if runs else 0
    cutoff = max([cutoff, *(run.cutoff for run in runs[n_done:])])
    predicate = f"{table.column_sql(time_column)} < {sql_text.literal(cutoff, table.database.dialect)}"
    with storage.read_once(
        table.database.read_where(table.name, predicate, key)
    ) as old_df:
        unarchived_df = (
            _find_missing_rows(old_df, archive.read(runs[n_done:]).drop(DAY_COLUMN))
            if runs[n_done:]
            else old_df
        )
        if not unarchived_df.isEmpty():
            runs.append(archive.add(unarchived_df, time_column, cutoff, len(runs)))
        if len(runs) == n_done:
            return 0
        if not checksums_match(old_df, archive.read(runs[n_done:]).drop(DAY_COLUMN)):
            raise VerificationError(f"{folder} does not hold the old rows of {table}")
        n_rows = old_df.count()
        table.delete_where(
            predicate, n_rows, Load(f"archive-{runs[0].name}", len(runs))
        )
    return n_rows


def _find_missing_rows(df: DataFrame, archived_df: DataFrame) -> DataFrame:
    inserts_df = diff_rows(df.toDF(*_positional_column_names(df)), archived_df).filter(
        "change_kind = 'insert'"
    )
    return repeat_rows(inserts_df.drop("change_kind"), "n_rows").toDF(*df.columns)


def _positional_column_names(df: DataFrame) -> list[str]:
    return [f"column_{i}" for i in range(len(df.columns))]
