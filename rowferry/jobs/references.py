"""Load related tables while enforcing referential integrity."""

from collections.abc import Mapping, Sequence
from graphlib import TopologicalSorter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowferry.functions.columns import any_of, named
from rowferry.operators.constraints import LOADED, OUTCOME
from rowferry.operators.skew import lookup_join
from rowferry.sinks.routing import route_rows
from rowferry.sources.base import Source
from rowferry.storage import scratch
from rowferry.tables.base import Load, Table

FAILED_CHECK = "failed_check"
NO_PARENT = "no_parent"
PARENT_REFUSED = "parent_refused"


class RelatedTable(NamedTuple):
    """A table to load. Child tables reference ``key``; a row is rejected if ``check`` is false."""

    source: Source
    target: Table
    quarantine: Table
    key: str
    check: Column | None = None


class ForeignKeyReference(NamedTuple):
    """A required foreign key from ``column`` of table ``child`` to the key of table ``parent``."""

    child: str
    column: str
    parent: str


def load_related_tables(
    tables: Mapping[str, RelatedTable],
    references: Sequence[ForeignKeyReference],
    load: Load | None = None,
) -> None:
    """Load the tables in dependency order, quarantining each rejected row with its ``outcome``.

    The outcome is the first that applies: ``failed_check``; ``no_parent`` if a foreign key is null
    or matches no source row; ``parent_refused`` if a parent was itself quarantined. Missing target
    and quarantine tables are created. Circular references raise before anything is written.
    """
    dependencies = {
        name: {ref.parent for ref in references if ref.child == name} for name in tables
    }
    load_order = list(TopologicalSorter(dependencies).static_order())
    if (
        unknown := {name for ref in references for name in (ref.child, ref.parent)}
        - tables.keys()
    ):
        raise ValueError(f"the references name the unknown tables {sorted(unknown)}")
    if not load_order:
        return
    key_status_by_table: dict[str, DataFrame] = {}
    with scratch(tables[load_order[0]].source.spark) as scratch_dir:
        for name in load_order:
            source, target, quarantine, key, check = tables[name]
            lookups = [
                (ref.column, key_status_by_table[ref.parent])
                for ref in references
                if ref.child == name
            ]
            with source.frozen(key) as source_df:
                validated_df, is_valid = (
                    _validate_rows(source_df, check, lookups),
                    F.col(OUTCOME) == LOADED,
                )
                if any(name in parent_names for parent_names in dependencies.values()):
                    validated_df = scratch_dir.stage(validated_df).read()
                    key_status_df = validated_df.groupBy(named(key)).agg(
                        F.bool_or(is_valid).alias("_loaded")
                    )
                    key_status_by_table[name] = scratch_dir.stage(key_status_df).read()
                target.create(source.schema())
                quarantine.create(validated_df.schema)
                route_rows(
                    validated_df, is_valid, {True: target, False: quarantine}, load
                )


def _validate_rows(
    df: DataFrame, check: Column | None, lookups: Sequence[tuple[str, DataFrame]]
) -> DataFrame:
    """Add ``outcome``. ``lookups`` pairs each foreign key with its parent keys' load status."""
    joined_df, loaded_flags = df, []
    for index, (column, key_status_df) in enumerate(lookups):
        lookup_df = key_status_df.toDF(column, f"_loaded_{index}")
        joined_df = lookup_join(joined_df, lookup_df, [column], "left", like=df)
        loaded_flags.append(F.col(f"_loaded_{index}"))
    outcome = (
        F.when(F.lit(False) if check is None else ~check, FAILED_CHECK)
        .when(any_of(flag.isNull() for flag in loaded_flags), NO_PARENT)
        .when(any_of(~flag for flag in loaded_flags), PARENT_REFUSED)
        .otherwise(LOADED)
    )
    return joined_df.select(*map(named, df.columns), outcome.alias(OUTCOME))
