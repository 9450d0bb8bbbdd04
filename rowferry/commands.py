"""Registry of the jobs, reports and streams exposed as CLI commands."""

import json
from collections.abc import Callable, Sequence
from pkgutil import resolve_name

from pyspark.sql import DataFrame

from rowferry.addresses import AddressResolver
from rowferry.batches import register_pickle_by_value
from rowferry.errors import VerificationError
from rowferry.jobs import (
    archive,
    copy,
    load,
    merge,
    migrate,
    related,
    repair,
    restartable,
    seed,
    user_job,
)
from rowferry.operators import constraints, letters, profile, reconcile, runs
from rowferry.plans import balanced, halving, key_profile
from rowferry.sinks import text
from rowferry.sinks.statement import Statement, WriteResult
from rowferry.sources.database import JdbcQuery
from rowferry.streaming import loads, replica, totals
from rowferry.tables.base import Table
from rowferry.tables.jdbc import JdbcTable
from rowferry.tables.parquet import ParquetTable


def copy_query(
    sql: str, table: Table, target: Table, key: str, params: Sequence[str] = ()
) -> None:
    """Append a query's result to the target, reading in parallel by a database table's key ranges.

    Each parameter is NAME=VALUE, where VALUE is JSON, and fills the placeholder of that name.
    """
    if not isinstance(table, JdbcTable):
        raise ValueError(f"{table} is not in a database")
    split_params = (param.partition("=") for param in params)
    param_values = {name: json.loads(value) for name, _, value in split_params}
    copy.copy_table(
        JdbcQuery(table.database, sql, table.name, key, param_values), target, key
    )


def copy_tables(
    addresses: AddressResolver, sources: str, targets: str, tables: Sequence[str]
) -> list[copy.CopyReport]:
    """Copy several tables to new targets, and fail if any copy differs from its source.

    Each table is NAME:KEY. In the source and target addresses, {} is replaced by the table name.
    """
    copy_specs = []
    for name, _, key in (table.partition(":") for table in tables):
        source = addresses.source(sources.format(name))
        copy_specs.append(
            copy.TableCopy(name, source, addresses.table(targets.format(name)), key)
        )
    reports = copy.copy_tables(copy_specs)
    if failed_reports := [report for report in reports if report.n_differing]:
        raise VerificationError(
            f"these copies differ from their sources: {failed_reports}"
        )
    return reports


def compact(addresses: AddressResolver, path: str) -> None:
    """Compact the small files of a Parquet table into larger ones."""
    ParquetTable(addresses.spark, path).compact()


def settle(stored: replica.Replica) -> None:
    """Merge a replica's stored changes into its base table."""
    stored.settle()


def run_job(
    addresses: AddressResolver,
    rows: DataFrame,
    connect: str,
    statements: Sequence[str],
    steps: Sequence[str] = (),
) -> list[WriteResult]:
    """Transform rows with user-defined steps, then execute each SQL statement for every output row.

    Specify functions as MODULE:NAME. ``connect`` opens a DB-API connection to the target, and each
    step takes and returns a DataFrame.
    """
    connect_fn = _load_user_function(connect)
    limits = (addresses.batch_size, addresses.writers)
    sinks = [
        Statement(connect_fn, sql, *limits, repeatable=not addresses.staged)
        for sql in statements
    ]
    return user_job.run_job(rows, [_load_user_function(step) for step in steps], sinks)


def _load_user_function(qualified_name: str) -> Callable:
    func = resolve_name(qualified_name)
    register_pickle_by_value(qualified_name.partition(":")[0])
    return func


JOBS: dict[str, Callable] = {
    "copy": copy.copy_table,
    "copy-and-analyze": copy.copy_and_analyze,
    "copy-above": copy.copy_above,
    "copy-incremental": copy.copy_incremental,
    "copy-query": copy_query,
    "copy-ranges": copy.copy_requested_ranges,
    "copy-routed": copy.copy_routed,
    "copy-to-new-table": copy.copy_to_new_table,
    "copy-tables": copy_tables,
    "copy-resumable": restartable.copy_resumable,
    "copy-in-rounds": restartable.copy_in_rounds,
    "copy-joined": related.copy_joined,
    "copy-sample": related.copy_sample,
    "copy-rekeyed": related.copy_rekeyed,
    "refresh": copy.copy_full_refresh,
    "run": run_job,
    "seed": seed.seed_table,
    "seed-then-copy": seed.seed_then_copy,
    "load": load.create_and_load,
    "load-generating-keys": load.load_with_generated_keys,
    "load-new-values": load.insert_new_values,
    "load-with-quarantine": load.load_with_quarantine,
    "load-conforming": load.load_conforming,
    "load-json": load.load_json_lines,
    "load-counts": load.accumulate_counts,
    "export-json": text.write_json_records,
    "export-tsv": text.write_tab_separated,
    "update": merge.update_by_key,
    "delete": merge.delete_by_key,
    "upsert": merge.upsert_by_key,
    "apply-changes": merge.apply_changes,
    "history": merge.load_history,
    "verify": repair.verify_copy,
    "backfill": repair.backfill_missing_rows,
    "reload-ranges": repair.reload_key_ranges,
    "repair-ranges": repair.repair_drifted_ranges,
    "dedupe": repair.dedupe_target,
    "mirror": repair.mirror_target,
    "migrate": migrate.migrate_database,
    "archive": archive.archive_old_rows,
    "compact": compact,
    "settle": settle,
}

# Reports return a DataFrame, which the CLI displays or writes to Parquet.
REPORTS: dict[str, Callable] = {
    "key-bounds": key_profile.key_bounds,
    "key-profile": key_profile.key_range_profile,
    "key-gaps": key_profile.key_gaps,
    "balanced-ranges": balanced.balanced_key_ranges,
    "split-points": balanced.approx_split_points,
    "split-until-fit": halving.split_until_fit,
    "column-profile": profile.column_profile,
    "distinct-counts": profile.approx_distinct_counts,
    "frequent-values": profile.frequent_values,
    "dangling-keys": constraints.dangling_keys,
    "letter-hits": letters.letter_hits,
    "letter-histogram": letters.letter_count_histogram,
    "characters": letters.character_frequencies,
    "drift": profile.approx_copy_drift,
    "reconcile-rows": reconcile.reconcile_rows,
    "reconcile-ranges": reconcile.reconcile_ranges,
    "lost-and-repeated": runs.lost_and_repeated_runs,
}

# Streaming jobs read Parquet files as they arrive in a directory.
STREAMS: dict[str, Callable] = {
    "stream-copy-and-analyze": loads.copy_and_analyze_stream,
    "stream-generating-keys": loads.load_stream_with_generated_keys,
    "stream-land-once": loads.land_once,
    "stream-hourly-totals": totals.keep_hourly_letter_totals,
    "stream-changes": replica.keep_current,
    "copy-live": replica.copy_live_source,
}

COMMANDS = JOBS | REPORTS | STREAMS
