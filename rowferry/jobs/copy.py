"""Full and partial table copy jobs.

``key`` names the integer column used to range-partition parallel reads from a database source.
Columns are matched by position. Rows are shuffled only when joined to a very large number of
requested ranges.
"""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from rowferry import storage
from rowferry.functions.columns import named
from rowferry.functions.letters import count_letter
from rowferry.operators.letters import letter_hits
from rowferry.operators.ranges import Coverage, normalize_range_requests
from rowferry.operators.reconcile import count_mismatched_rows
from rowferry.plans.key_profile import summarize_keys
from rowferry.sinks.routing import route_rows
from rowferry.sinks.text import write_lines
from rowferry.sources.base import Source
from rowferry.tables.base import Load, Table
from rowferry.threads import map_concurrently

log = logging.getLogger(__name__)


def copy_table(
    source: Source, target: Table, key: str, load: Load | None = None
) -> None:
    """Append all source rows to an existing target without deduplicating."""
    target.append(source.read(key), load)
    log.info("copied %s to %s", source, target)


def copy_above(
    source: Source,
    target: Table,
    key: str,
    threshold: int | None,
    load: Load | None = None,
) -> None:
    """Append rows with a key greater than ``threshold``, pushing the filter down to the source."""
    target.append(source.read(key, above=threshold), load)
    log.info("copied %s above %s to %s", source, threshold, target)


def copy_incremental(source: Source, target: Table, key: str) -> None:
    """Append rows above the target's high-water mark (maximum key), or all rows if it has none.

    The append is atomic, since a partial load could cause the next run to skip the missing rows.
    """
    target.append_whole(source.read(key, above=target.max_key(key)))
    log.info("caught %s up with %s", target, source)


def copy_and_analyze(
    source: Source,
    target: Table,
    key: str,
    text_folder: str,
    column: str | None = None,
    letter: str = "h",
    load: Load | None = None,
) -> None:
    """Copy the source and, from the same read, write each positive count of ``letter`` as a line.

    The letter is counted in ``column``, which defaults to the second column. ``text_folder`` must
    not exist. This is checked first to avoid leaving a completed copy without its analysis.
    """
    if storage.exists(source.spark, text_folder):
        raise FileExistsError(f"{text_folder} exists already")
    source_df = source.read(key)
    column = source_df.schema[column or 1].name
    with target.appending(source_df, load) as copied_df:
        write_lines(letter_hits(copied_df, column, letter), text_folder)
    log.info(
        "copied %s to %s and wrote its letter counts to %s", source, target, text_folder
    )


def copy_routed(
    source: Source,
    key: str,
    column: str,
    hits: Table,
    no_hits: Table,
    no_text: Table,
    letter: str = "h",
    output: str = "n_h",
    load: Load | None = None,
) -> None:
    """Add a ``letter`` count column and route rows to tables by count: positive, zero or null."""
    counted_df = source.read(key).withColumn(
        output, count_letter(named(column), letter)
    )
    route_rows(
        counted_df, named(output) > 0, {True: hits, False: no_hits, None: no_text}, load
    )


def copy_requested_ranges(
    source: Source,
    target: Table,
    key: str,
    requests: DataFrame,
    load: Load | None = None,
) -> None:
    """Append each row matching a key range in ``requests`` once, even if ranges overlap."""
    with source.covered(
        key, Coverage.of(normalize_range_requests(requests))
    ) as matched_df:
        target.append(matched_df, load)


def copy_full_refresh(source: Source, target: Table, key: str) -> None:
    """Overwrite the target. Readers see the old data until the new row count is validated."""
    target.replace(source.read(key), expected_rows=source.count())
    log.info("refreshed %s from %s", target, source)


def copy_to_new_table(source: Source, target: Table, key: str) -> None:
    """Create the target with the source schema and load it.

    An existing empty target, such as one left by a failed attempt, is also accepted.
    """
    if not target.create(source.schema()) and target.count():
        raise ValueError(f"{target} already holds rows")
    target.append_whole(source.read(key))


class TableCopy(NamedTuple):
    """Configuration for one table in a multi-table copy job."""

    name: str
    source: Source
    target: Table
    key: str


class CopyReport(NamedTuple):
    """Target table statistics and the number of mismatched rows between source and target."""

    table_name: str
    n_rows: int
    n_keys: int
    min_key: int | None
    max_key: int | None
    n_differing: int


def copy_tables(
    copies: Sequence[TableCopy], max_concurrency: int = 4
) -> list[CopyReport]:
    """Copy each table to a new target and reconcile source and target across all columns.

    Up to ``max_concurrency`` copies run in parallel so small tables do not leave the cluster idle.
    """
    if not copies:
        return []
    return map_concurrently(
        copies[0].source.spark, _copy_and_verify, copies, max_concurrency
    )


def _copy_and_verify(copy: TableCopy) -> CopyReport:
    copy_to_new_table(copy.source, copy.target, copy.key)
    target_df = copy.target.read(copy.key)
    [summary] = summarize_keys(target_df, copy.key).collect()
    return CopyReport(
        copy.name,
        *summary,
        count_mismatched_rows(copy.source.read(copy.key), target_df),
    )
