"""Shared storage for intermediate results and small control files.

Reused DataFrames are materialized here instead of cached on executors, so an executor failure
neither loses data nor re-queries a source that may have changed.
"""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder named by ``spark.checkpoint.dir``.

    Only a session that runs on one machine may leave it unset; it gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="rowferry-"))
    return sc.getCheckpointDir()


def make_unique_path(parent: str, prefix: str) -> str:
    """Return a unique path under ``parent``."""
    return f"{parent}/{prefix}-{uuid.uuid4().hex}"


def checkpointed(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` and truncate its lineage with a checkpoint in the shared folder."""
    spark = rows.sparkSession
    folder = get_shared_folder(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return rows.checkpoint()


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def absolute(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of a file or folder in bytes."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _resolve_path(spark, path)
    fs.mkdirs(hadoop_path)


def read_control_file(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file."""
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_control_file(spark: SparkSession, path: str, text: str) -> bool:
    """Create a small text file atomically. Return False if the path already exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if not fs.exists(hadoop_path) and fs.rename(temp_path, hadoop_path):
        return True
    fs.delete(temp_path, False)
    return False


@dataclass(frozen=True)
class StagedRows:
    """Parquet files staged in the current job's scratch folder."""

    spark: SparkSession
    folder: str
    schema: StructType

    def read(self, file_names: Sequence[str] = ()) -> DataFrame:
        """Read the staged rows, optionally limited to ``file_names``."""
        paths = [f"{self.folder}/{name}" for name in file_names] or [self.folder]
        return self.spark.read.schema(self.schema).parquet(*paths)

    def hand_over(self, destination: str) -> bool:
        """Move the files to ``destination``. Return False if it is on another file system."""
        source_fs, source_path = _resolve_path(self.spark, self.folder)
        target_fs, target_path = _resolve_path(self.spark, destination)
        if not source_fs.getUri().equals(target_fs.getUri()):
            return False
        return source_fs.mkdirs(target_path.getParent()) and source_fs.rename(
            source_path, target_path
        )


@dataclass(frozen=True)
class ScratchFolder:
    """A temporary folder scoped to a ``with scratch(spark)`` block."""

    spark: SparkSession
    folder: str

    def stage(self, rows: DataFrame) -> StagedRows:
        """Materialize ``rows`` as Parquet, so later reads see the same rows in the same files."""
        folder = make_unique_path(self.folder, "rows")
        rows.write.parquet(folder)
        return StagedRows(self.spark, folder, rows.schema)

    def stage_parts(
        self, rows: DataFrame, partition_col: str, n_partitions: int
    ) -> dict[int, StagedRows]:
        """Stage ``rows`` in one pass, partitioned by a column of IDs 0 to ``n_partitions - 1``.

        Empty partitions are omitted from the result.
        """
        folder = make_unique_path(self.folder, "parts")
        rows.write.partitionBy(partition_col).parquet(folder)
        schema = rows.drop(partition_col).schema
        paths = {
            index: f"{folder}/{partition_col}={index}" for index in range(n_partitions)
        }
        return {
            index: StagedRows(self.spark, path, schema)
            for index, path in paths.items()
            if exists(self.spark, path)
        }


@contextmanager
def scratch(spark: SparkSession) -> Iterator[ScratchFolder]:
    """Create a temporary subfolder of the shared folder and delete it on exit."""
    folder = make_unique_path(get_shared_folder(spark), "scratch")
    fs, scratch_path = _resolve_path(spark, folder)
    fs.mkdirs(scratch_path)
    try:
        yield ScratchFolder(spark, folder)
    finally:
        fs.delete(scratch_path, True)


@contextmanager
def read_once(rows: DataFrame) -> Iterator[DataFrame]:
    """Yield ``rows`` as a DataFrame that supports cheap, repeatable reads.

    A deterministic file scan is yielded as is. Any other plan is materialized in a scratch folder.
    """
    plan = leaf = rows._jdf.queryExecution().optimizedPlan()
    while leaf.nodeName() in ("Project", "Filter"):
        leaf = leaf.child()
    if (
        plan.deterministic()
        and leaf.nodeName() == "LogicalRelation"
        and rows.inputFiles()
    ):
        yield rows
    else:
        with scratch(rows.sparkSession) as folder:
            yield folder.stage(rows).read()
