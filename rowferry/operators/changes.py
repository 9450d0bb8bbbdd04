"""Apply a change data capture (CDC) log of inserts, updates and deletes to a table.

Changes may be late, duplicated, out of order or heavily skewed towards one key. Results depend only
on commit order. They are computed with aggregations wherever possible, so Spark's partial
aggregation before the shuffle makes a hot key no more expensive than any other.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowferry.functions.columns import named
from rowferry.operators.ordered import (
    RunningAggregate,
    assign_range_slices,
    with_running_aggregates,
)
from rowferry.operators.skew import find_hot_keys, lookup_join

INSERT = "insert"
UPDATE = "update"
DELETE = "delete"


@dataclass(frozen=True)
class ChangeLog:
    """The key and metadata column names of a change log. Other columns hold the row's new values.

    Rows with the same ``number`` are duplicate deliveries of one change. Commit order is ``time``,
    then ``number``.
    """

    key: str = "id"
    kind: str = "change_kind"
    time: str = "changed_at"
    number: str = "change_id"

    def order(self) -> Column:
        """Return the sort key for commit order."""
        return F.struct(named(self.time), named(self.number))

    def is_kind(self, *kinds: str) -> Column:
        """Return whether a change has a key and exactly matches one of ``kinds``. Never null."""
        kind = named(self.kind)
        return named(self.key).isNotNull() & kind.isNotNull() & kind.isin(*kinds)

    def is_valid(self) -> Column:
        """Return whether a change has a key and is an insert, update or delete. Never null."""
        return self.is_kind(INSERT, UPDATE, DELETE)

    def values(self, changes: DataFrame) -> list[str]:
        """Return the names of the columns that hold new values."""
        metadata_columns = {self.key, self.kind, self.time, self.number}
        return [name for name in changes.columns if name not in metadata_columns]


DEFAULT_LOG = ChangeLog()


class NetChanges(NamedTuple):
    """The net effect of a change log, as three DataFrames with at most one row per ``key`` each.

    Apply them in order: delete the keys in ``deletes``, update the keys in ``updates``, then add
    the ``inserts`` whose key is absent at that point. For tables that only support a full rewrite,
    ``applied_to`` computes the same result from the existing rows.
    """

    key: str
    applied_to: Callable[[DataFrame], DataFrame]
    deletes: DataFrame | None = None
    updates: DataFrame | None = None
    inserts: DataFrame | None = None


def get_latest_changes(
    changes: DataFrame, *kinds: str, log: ChangeLog = DEFAULT_LOG
) -> DataFrame:
    """Return the latest change per key among ``kinds``, which defaults to all valid kinds."""
    non_key_columns = [name for name in changes.columns if name != log.key]
    return (
        changes.filter(log.is_kind(*kinds) if kinds else log.is_valid())
        .groupBy(named(log.key))
        .agg(
            F.max_by(F.struct(*map(named, non_key_columns)), log.order()).alias(
                "_latest"
            )
        )
        .select(named(log.key), "_latest.*")
        .select(*map(named, changes.columns))
    )


def with_updates_applied(
    df: DataFrame, changes: DataFrame, log: ChangeLog = DEFAULT_LOG
) -> DataFrame:
    """Apply each key's latest update, including null values, to every matching row of ``df``."""
    value_columns = log.values(changes)
    latest_updates = get_latest_changes(changes, UPDATE, log=log).select(
        named(log.key), F.struct(*map(named, value_columns)).alias("_new")
    )
    update = F.col("_new")
    assignments = {
        name: F.when(update.isNull(), named(name)).otherwise(update[name])
        for name in value_columns
    }
    return (
        lookup_join(df, latest_updates, [log.key], "left")
        .withColumns(assignments)
        .drop("_new")
    )


def with_deletes_applied(
    df: DataFrame, changes: DataFrame, log: ChangeLog = DEFAULT_LOG
) -> DataFrame:
    """Remove every row of ``df`` whose key has a delete. Null keys never match."""
    return lookup_join(df, _deleted_keys(changes, log), [log.key], "left_anti")


def merge_latest_changes(
    df: DataFrame, latest_changes: DataFrame, log: ChangeLog = DEFAULT_LOG
) -> DataFrame:
    """Merge one change per key into a keyed table. Deletes remove the row; other kinds upsert it."""
    unchanged = df.join(latest_changes.select(named(log.key)), log.key, "left_anti")
    upserts = latest_changes.filter(named(log.kind) != DELETE)
    columns = [named(name) for name in df.columns]
    return unchanged.select(columns).union(upserts.select(columns))


def net_updates(changes: DataFrame, log: ChangeLog = DEFAULT_LOG) -> NetChanges:
    """Return the net changes equivalent to `with_updates_applied`."""
    updates = _upsert_rows(get_latest_changes(changes, UPDATE, log=log), log)
    return NetChanges(
        log.key, lambda df: with_updates_applied(df, changes, log), updates=updates
    )


def net_deletes(changes: DataFrame, log: ChangeLog = DEFAULT_LOG) -> NetChanges:
    """Return the net changes equivalent to `with_deletes_applied`."""
    deletes = _deleted_keys(changes, log)
    return NetChanges(
        log.key, lambda df: with_deletes_applied(df, changes, log), deletes=deletes
    )


def net_merge(latest_changes: DataFrame, log: ChangeLog = DEFAULT_LOG) -> NetChanges:
    """Return the net changes equivalent to `merge_latest_changes`."""
    deletes = _deleted_keys(latest_changes, log)
    upserts = _upsert_rows(latest_changes, log)
    return NetChanges(
        log.key,
        lambda df: merge_latest_changes(df, latest_changes, log),
        deletes,
        upserts,
        upserts,
    )


def _deleted_keys(changes: DataFrame, log: ChangeLog) -> DataFrame:
    return changes.filter(log.is_kind(DELETE)).select(named(log.key)).distinct()


def _upsert_rows(latest_changes: DataFrame, log: ChangeLog) -> DataFrame:
    columns = map(named, [log.key, *log.values(latest_changes)])
    return latest_changes.filter(named(log.kind) != DELETE).select(*columns)


def replay_change_log(
    df: DataFrame, changes: DataFrame, log: ChangeLog = DEFAULT_LOG
) -> DataFrame:
    """Apply the changes to a keyed table as if they ran sequentially as strict SQL statements."""
    return net_replay(changes, log).applied_to(df)


def net_replay(changes: DataFrame, log: ChangeLog = DEFAULT_LOG) -> NetChanges:
    """Return the net changes equivalent to `replay_change_log`.

    Inserting an existing key and updating a missing key are no-ops, so only three changes per key
    matter: the last delete, the first insert after that delete, and the last update.
    """
    key = named(log.key)
    kind = F.col("_kind")
    value_columns = log.values(changes)
    values_struct = F.struct(*map(named, value_columns))
    events = changes.filter(log.is_valid()).select(
        key,
        named(log.kind).alias("_kind"),
        log.order().alias("_at"),
        values_struct.alias("_values"),
    )
    last_deletes = (
        events.filter(kind == DELETE)
        .groupBy(key)
        .agg(F.max("_at").alias("_deleted_at"))
    )
    candidate_inserts = lookup_join(
        events.filter(kind == INSERT), last_deletes, [log.key], "left"
    ).filter(F.col("_deleted_at").isNull() | (F.col("_at") > F.col("_deleted_at")))
    event = F.struct("_at", "_values")
    effective_changes = (
        events.filter(kind != INSERT)
        .union(candidate_inserts.drop("_deleted_at"))
        .groupBy(key)
        .agg(
            F.bool_or(kind == DELETE).alias("_was_deleted"),
            F.min_by(event, F.when(kind == INSERT, F.col("_at"))).alias("_insert"),
            F.max_by(event, F.when(kind == UPDATE, F.col("_at"))).alias("_update"),
        )
    )

    updated_after_insert = F.col("_update._at") > F.col("_insert._at")
    insert_values = F.when(updated_after_insert, F.col("_update._values")).otherwise(
        F.col("_insert._values")
    )
    is_retained = F.col("_stored").isNotNull() & ~F.coalesce(
        "_was_deleted", F.lit(False)
    )
    final_values = F.when(
        is_retained, F.coalesce("_update._values", "_stored")
    ).otherwise(insert_values)

    def flatten_records(df: DataFrame, record: Column) -> DataFrame:
        non_null_df = df.select(key, record.alias("_outcome")).filter(
            F.col("_outcome").isNotNull()
        )
        return non_null_df.select(key, "_outcome.*")

    def apply_changes(df: DataFrame) -> DataFrame:
        joined = df.select(key, values_struct.alias("_stored")).join(
            effective_changes, log.key, "full"
        )
        return flatten_records(joined, final_values).select(*map(named, df.columns))

    return NetChanges(
        log.key,
        apply_changes,
        deletes=effective_changes.filter("_was_deleted").select(key),
        updates=flatten_records(effective_changes, F.col("_update._values")),
        inserts=flatten_records(effective_changes, insert_values),
    )


def history(changes: DataFrame, log: ChangeLog = DEFAULT_LOG) -> DataFrame:
    """Build each key's SCD Type 2 history, with ``version_no``, ``valid_from`` and ``valid_to``.

    A change that leaves the values unchanged creates no version, and ``valid_to`` is null for the
    current version. Regular keys use one window partition each. Hot keys are split into range
    slices by commit order to distribute their changes across tasks.
    """
    value_columns = log.values(changes)
    state = F.when(named(log.kind) != DELETE, F.struct(*map(named, value_columns)))
    order = [log.key, log.time, log.number]
    events = changes.filter(log.is_valid()).select(
        *map(named, order), state.alias("_state")
    )
    hot_keys = find_hot_keys(events, [log.key])
    regular_history = _build_version_history(events.filter(~hot_keys.test), log)
    if not hot_keys.n_keys:
        return regular_history
    hot_events = events.filter(hot_keys.test)
    return regular_history.union(
        _build_version_history(
            assign_range_slices(hot_events.distinct(), order, like=hot_events), log
        )
    )


def _build_version_history(events: DataFrame, log: ChangeLog) -> DataFrame:
    order = [log.time, log.number]
    state = F.col("_state")
    with_previous = with_running_aggregates(
        events,
        order,
        [log.key],
        _previous=RunningAggregate("max", F.struct(*map(named, order), state)),
    )
    transitions = with_running_aggregates(
        with_previous.filter(~state.eqNullSafe(F.col("_previous._state"))),
        order,
        [log.key],
        _opened=RunningAggregate("sum", state.isNotNull().cast("int")),
        _ended=RunningAggregate("min", named(log.time), following=True),
    )
    return transitions.filter(state.isNotNull()).select(
        named(log.key),
        (F.col("_opened") + 1).alias("version_no"),
        "_state.*",
        named(log.time).alias("valid_from"),
        F.col("_ended").alias("valid_to"),
    )
