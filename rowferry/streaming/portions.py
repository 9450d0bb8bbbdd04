"""Helpers for exactly-once micro-batch processing."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from rowferry.functions.columns import named
from rowferry.plans.spans import find_covering_spans
from rowferry.schemas import Schema, strip_length_limits
from rowferry.tables.base import Load, Table


def read_arriving_files(
    spark: SparkSession,
    folder: str,
    schema: Schema,
    files_per_portion: int | None = None,
) -> DataFrame:
    """Stream Parquet files as they arrive in ``folder`` or its subfolders."""
    reader = spark.readStream.schema(strip_length_limits(schema)).option(
        "recursiveFileLookup", True
    )
    if files_per_portion is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_portion)
    return reader.parquet(folder)


def for_each_batch(
    stream: DataFrame, handler: Callable[[DataFrame, Load], None], checkpoint: str
) -> DataStreamWriter:
    """Return a checkpointed writer that calls ``handler(batch_df, load)`` for each micro-batch.

    After a crash, Spark replays the last batch with the same `Load`, so tables that already
    committed it skip the write. The load name includes the query ID from ``checkpoint``, so a
    stream started with a new checkpoint is not mistaken for a replay.
    """
    sc = stream.sparkSession.sparkContext

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        handler(
            batch_df,
            Load(f"stream-{sc.getLocalProperty('sql.streaming.queryId')}", batch_id),
        )

    return stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint
    )


def get_new_rows(table: Table, batch_df: DataFrame, key: str) -> DataFrame:
    """Return the distinct rows of ``batch_df`` whose ``key`` is not yet in ``table``.

    Keys must be non-null, and rows with the same key must be identical. A watermark cannot cover
    arbitrarily late duplicates and a state store would grow unbounded, so this anti-joins against
    the table's key column. Only ranges around the batch's keys are read, so one old duplicate does
    not trigger a scan of the full history.
    """
    existing_keys = table.read_spans(key, find_covering_spans(batch_df, key)).select(
        named(key)
    )
    new_df = (
        batch_df.distinct()
        .join(existing_keys, key, "left_anti")
        .sortWithinPartitions(named(key))
    )
    return new_df.select(*map(named, batch_df.columns))


def drain(writer: DataStreamWriter) -> None:
    """Process all currently available data in micro-batches, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def follow(writer: DataStreamWriter) -> None:
    """Run the streaming query until it fails or the process is interrupted."""
    query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
