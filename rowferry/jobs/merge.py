"""Jobs that merge large change data capture (CDC) logs into tables.

Spark compacts the log to the net change per key. The result is applied atomically, so an
interrupted job leaves the table unchanged. Database tables are updated in place; Parquet tables are
rewritten.
"""

from pyspark.sql import DataFrame

from rowferry.functions.columns import named
from rowferry.operators.changes import (
    DEFAULT_LOG,
    DELETE,
    INSERT,
    UPDATE,
    ChangeLog,
    history,
    get_latest_changes,
    net_deletes,
    net_merge,
    net_replay,
    net_updates,
)
from rowferry.sinks.statement import Statement
from rowferry.storage import read_once, scratch
from rowferry.tables.base import Load, Table


def update_by_key(
    table: Table, changes: DataFrame, log: ChangeLog = DEFAULT_LOG
) -> None:
    """Apply the latest update for each key to all matching rows. Idempotent."""
    table.change_by_key(net_updates(changes, log))


def delete_by_key(
    table: Table, changes: DataFrame, log: ChangeLog = DEFAULT_LOG
) -> None:
    """Delete all rows whose key has a delete event. Idempotent."""
    table.change_by_key(net_deletes(changes, log))


def upsert_by_key(
    table: Table, changes: DataFrame, log: ChangeLog = DEFAULT_LOG
) -> None:
    """Upsert the latest insert or update for each key into a keyed table. Idempotent."""
    with read_once(changes) as materialized_df:
        table.change_by_key(
            net_merge(get_latest_changes(materialized_df, INSERT, UPDATE, log=log), log)
        )


def apply_changes(
    table: Table,
    changes: DataFrame,
    quarantine: Table,
    log: ChangeLog = DEFAULT_LOG,
    load: Load | None = None,
) -> None:
    """Replay a change log on a keyed table in commit order, quarantining invalid changes.

    Strict replay is not idempotent, so pass a ``load`` if the job may be rerun.
    """
    table.require()
    quarantine.create(changes.schema)
    with read_once(changes) as materialized_df:
        quarantine.append(materialized_df.filter(~log.is_valid()), load)
        table.change_by_key(net_replay(materialized_df, log), load)


def push_changes(
    changes: DataFrame,
    upsert: Statement,
    delete: Statement,
    log: ChangeLog = DEFAULT_LOG,
) -> None:
    """Apply the latest change for each key to a keyed database table without reading the table.

    ``upsert`` receives the key followed by the values; ``delete`` receives only the key. Each key
    is sent once, so parallel writers never contend for a row and retries are safe. Keys are sorted
    for index locality, so each batch touches only a few adjacent index pages.
    """
    key_col = named(log.key)
    is_delete = named(log.kind) == DELETE
    with scratch(changes.sparkSession) as scratch_dir:
        latest_df = scratch_dir.stage(
            get_latest_changes(changes, log=log).orderBy(key_col)
        ).read()
        upsert(
            latest_df.filter(~is_delete).select(
                key_col, *map(named, log.values(changes))
            )
        )
        delete(latest_df.filter(is_delete).select(key_col))


def load_history(
    table: Table, changes: DataFrame, log: ChangeLog = DEFAULT_LOG
) -> None:
    """Rebuild an SCD Type 2 table of each key's versions and validity periods from the full log."""
    history_df = history(changes, log)
    table.create(history_df.schema)
    table.replace(history_df)
