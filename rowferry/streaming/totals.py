"""Hourly letter-count aggregates over a change feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from rowferry.functions.columns import named, sum_or_zero
from rowferry.functions.letters import count_letter
from rowferry.operators.changes import DEFAULT_LOG, INSERT, UPDATE, ChangeLog
from rowferry.storage import scratch
from rowferry.streaming.portions import for_each_batch, get_new_rows
from rowferry.tables.base import Load, Table


def keep_hourly_letter_totals(
    changes: DataFrame,
    totals: Table,
    counted: Table,
    column: str,
    checkpoint: str,
    letter: str = "h",
    log: ChangeLog = DEFAULT_LOG,
) -> DataStreamWriter:
    """Maintain hourly counts of upserts, upserts containing ``letter``, and its occurrences.

    Each change is counted once in its event-time hour, even if late or duplicated. ``counted``
    stores the processed sequence numbers for deduplication. Both tables are created if missing.
    """
    # Unlike date_trunc, window preserves TIMESTAMP_NTZ values.
    upserts_df = changes.filter(named(log.kind).isin(INSERT, UPDATE)).select(
        named(log.number).alias("number"),
        F.window(named(log.time), "1 hour")["start"].alias("hour_start"),
        count_letter(named(column), letter).alias("n"),
    )
    totals.create(_aggregate_hourly(upserts_df).schema)
    counted.create(upserts_df.select("number").schema)

    def process_batch(batch_df: DataFrame, load: Load) -> None:
        with scratch(batch_df.sparkSession) as folder:
            new_changes = folder.stage(get_new_rows(counted, batch_df, "number"))
            delta_df = _aggregate_hourly(new_changes.read())
            # Commit the totals first, or a retry would drop uncounted changes as duplicates.
            totals.rewrite(
                lambda df: df.union(delta_df).groupBy("hour_start").sum(), load=load
            )
            counted.append_staged(new_changes, load)
        counted.tidy("number")

    return for_each_batch(upserts_df, process_batch, checkpoint)


def _aggregate_hourly(upserts_df: DataFrame) -> DataFrame:
    return upserts_df.groupBy("hour_start").agg(
        F.count("*").alias("n_changes"),
        F.count_if(F.col("n") > 0).alias("n_hits"),
        sum_or_zero("n").alias("n_letters"),
    )
