"""Streaming appends to tables with exactly-once semantics across restarts."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from rowferry.jobs.load import load_with_generated_keys
from rowferry.operators.letters import letter_hits
from rowferry.streaming.portions import for_each_batch, get_new_rows
from rowferry.tables.base import Load, Table


def copy_and_analyze_stream(
    stream: DataFrame,
    target: Table,
    hits: Table,
    key: str,
    column: str,
    checkpoint: str,
    letter: str = "h",
) -> DataStreamWriter:
    """Append all rows to ``target``, and the key and ``letter`` count of each match to ``hits``."""

    def process_batch(batch_df: DataFrame, load: Load) -> None:
        target.append(batch_df, load)
        hits.append(letter_hits(batch_df, column, letter, keep=[key]), load)
        target.tidy()
        hits.tidy()

    return for_each_batch(stream, process_batch, checkpoint)


def load_stream_with_generated_keys(
    stream: DataFrame, table: Table, key: str, quarantine: Table, checkpoint: str
) -> DataStreamWriter:
    """Append rows with keys that increase across batches. Quarantine rows over a length limit."""

    def process_batch(batch_df: DataFrame, load: Load) -> None:
        load_with_generated_keys(batch_df, table, key, quarantine, load)
        table.tidy(key)
        quarantine.tidy()

    return for_each_batch(stream, process_batch, checkpoint)


def land_once(
    stream: DataFrame, table: Table, key: str, checkpoint: str
) -> DataStreamWriter:
    """Append rows deduplicated by a non-null ``key``, no matter how late duplicates arrive."""

    def process_batch(batch_df: DataFrame, load: Load) -> None:
        table.append(get_new_rows(table, batch_df, key), load)
        table.tidy(key)

    return for_each_batch(stream, process_batch, checkpoint)
