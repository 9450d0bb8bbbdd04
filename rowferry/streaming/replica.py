"""Change data capture (CDC) replication and live migration of keyed tables."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from rowferry.jobs.restartable import copy_resumable
from rowferry.operators.changes import (
    DEFAULT_LOG,
    ChangeLog,
    NetChanges,
    get_latest_changes,
    net_merge,
)
from rowferry.operators.reconcile import checksums_match
from rowferry.plans.spans import find_covering_spans
from rowferry.sources.base import Source
from rowferry.storage import read_once
from rowferry.streaming.portions import drain, for_each_batch
from rowferry.tables.base import Load, Table

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Replica:
    """A keyed base table (``rows``) and its log of received changes (``changes``).

    The latest change per key wins. Deletes are kept as tombstones, so an out-of-order change cannot
    restore a deleted key. The cost of a batch depends on its own size, not the replica's. Database
    tables are updated in place and are current after every batch. Parquet files are immutable, so
    `read` uses merge-on-read until `settle` writes the changes to the base table.
    """

    rows: Table
    changes: Table
    log: ChangeLog = DEFAULT_LOG

    def apply(self, batch_df: DataFrame, load: Load | None = None) -> None:
        """Store a batch of changes, ignoring invalid ones. `read` reflects it immediately."""
        key = self.log.key
        self.changes.create(batch_df.schema)
        self.changes.append(get_latest_changes(batch_df, log=self.log), load)
        if self.rows.changes_in_place:
            affected_spans = find_covering_spans(
                batch_df.filter(self.log.is_valid()), key
            )
            with read_once(self.changes.read_spans(key, affected_spans)) as changes_df:
                self.rows.change_by_key(self._net(changes_df), load)
        self.changes.tidy(key)

    def read(self) -> DataFrame:
        """Return the base table with all stored changes applied."""
        base_df = self.rows.read(self.log.key)
        if not self.changes.exists():
            return base_df
        return self._net(self.changes.read(self.log.key)).applied_to(base_df)

    def settle(self) -> None:
        """Compact the change log to the latest change per key and merge it into ``rows``.

        Neither step changes the result of `read`, so a failure between them is safe.
        """
        if self.changes.exists():
            self.changes.rewrite(
                lambda df: get_latest_changes(df, log=self.log), self.log.key
            )
            with self.changes.frozen(self.log.key) as latest_changes_df:
                self.rows.change_by_key(net_merge(latest_changes_df, self.log))

    def _net(self, changes_df: DataFrame) -> NetChanges:
        return net_merge(get_latest_changes(changes_df, log=self.log), self.log)


def replicate_changes(
    feed: DataFrame, replica: Replica, checkpoint: str
) -> DataStreamWriter:
    """Apply each micro-batch of a change ``feed`` to the replica. Use `keep_current` to run it."""
    return for_each_batch(feed, replica.apply, checkpoint)


def keep_current(
    feed: DataFrame,
    replica: Replica,
    checkpoint: str,
    run: Callable[[DataStreamWriter], None] = drain,
) -> None:
    """Apply a change ``feed`` to the replica, leaving its base table up to date on exit."""
    try:
        run(replicate_changes(feed, replica, checkpoint))
    finally:
        if not replica.rows.changes_in_place:
            replica.settle()


def copy_live_source(
    source: Source,
    feed: DataFrame,
    replica: Replica,
    plan: Table,
    checkpoint: str,
    n_ranges: int = 16,
) -> bool:
    """Backfill from a live source, apply its change feed, and return whether the replica matches.

    The feed must start before the backfill and contain full row images. Key ranges can then be read
    at different times: a key modified during the backfill converges to its latest change whichever
    version was copied, and all other keys were already correct when read.

    Call this repeatedly; the backfill runs once and later calls only apply the feed. To cut over,
    pause source writes and call it until it returns True. ``replica.rows`` then equals the source.
    """
    key = replica.log.key
    copy_resumable(source, replica.rows, key, plan, n_ranges)
    drain(replicate_changes(feed, replica, checkpoint))
    caught_up = checksums_match(source.read(key), replica.read())
    if caught_up:
        replica.settle()
    logger.info(
        "%s %s %s", replica.rows, "equals" if caught_up else "is behind", source
    )
    return caught_up
