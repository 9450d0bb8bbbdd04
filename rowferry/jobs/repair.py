"""Repair targets that earlier loads left with missing, duplicate or stale rows.

Every repair is atomic and idempotent.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowferry.errors import VerificationError
from rowferry.functions.columns import named
from rowferry.operators.key_sets import missing_keys, rows_with_keys
from rowferry.operators.ranges import Coverage, normalize_range_requests
from rowferry.operators.reconcile import (
    count_mismatched_rows,
    find_mismatched_ranges,
    diff_rows,
)
from rowferry.sources.base import Source
from rowferry.storage import scratch
from rowferry.tables.base import Table


def verify_copy(source: Source, target: Source, key: str) -> None:
    """Raise `VerificationError` unless the target contains exactly the source's rows."""
    if n_mismatched := count_mismatched_rows(source.read(key), target.read(key)):
        raise VerificationError(
            f"{target} differs from {source} in {n_mismatched} rows"
        )


def backfill_missing_rows(source: Source, target: Table, key: str) -> None:
    """Append the rows of a keyed source whose keys are missing from the target.

    Keys are compared first, so source rows are shuffled only if very many keys are missing.
    """
    source_df = source.read(key)
    with scratch(target.spark) as scratch_dir:
        missing_keys_df = scratch_dir.stage(
            missing_keys(source_df, target.read_keys(key), key)
        ).read()
        if not missing_keys_df.isEmpty():
            target.append_whole(rows_with_keys(source_df, key, missing_keys_df))


def reload_key_ranges(
    source: Source, target: Table, key: str, requests: DataFrame
) -> None:
    """Overwrite the requested key ranges in the target with rows from the source."""
    _reload_ranges(source, target, key, Coverage.of(normalize_range_requests(requests)))


def repair_drifted_ranges(source: Source, target: Table, key: str, width: int) -> None:
    """Reload only the key ranges whose checksums differ between source and target."""
    drifted_ranges_df = find_mismatched_ranges(
        source.read(key), target.read(key), key, width
    )
    _reload_ranges(source, target, key, Coverage.of_disjoint(drifted_ranges_df))


def _reload_ranges(source: Source, target: Table, key: str, coverage: Coverage) -> None:
    if not coverage.is_empty:
        with source.covered(key, coverage) as source_df:
            target.replace_ranges(key, coverage, source_df)


def dedupe_target(target: Table, report: Table, key: str | None = None) -> None:
    """Remove exact duplicates, writing each duplicated row and its ``n_removed`` to ``report``."""
    with scratch(target.spark) as scratch_dir:

        def deduplicate(df: DataFrame) -> DataFrame:
            columns = [named(name) for name in df.columns]
            counts_df = df.groupBy(columns).agg((F.count("*") - 1).alias("n_removed"))
            staged_df = scratch_dir.stage(counts_df).read()
            _store_report(report, staged_df.filter(F.col("n_removed") > 0))
            return staged_df.select(columns)

        target.rewrite(deduplicate, key)


def mirror_target(source: Source, target: Table, key: str, report: Table) -> None:
    """Synchronize the target with the source and verify the result.

    The minimal set of row inserts and deletes is written to ``report`` as ``change_kind``, the
    row's columns and ``n_rows``.
    """
    with source.frozen(key) as source_df:
        _store_report(report, diff_rows(source_df, target.read(key)))
        changes_df = report.read(key)
        if changes_df.isEmpty():
            return
        target.converge(source_df, changes_df.select(named(key)).distinct())
    verify_copy(source, target, key)


def _store_report(report: Table, df: DataFrame) -> None:
    report.create(df.schema)
    report.replace(df)
