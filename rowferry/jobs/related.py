"""Copy a keyed parent table together with a child table that references it.

A single parent may have a large share of the child rows, so all lookup joins here are skew-safe.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowferry.functions.columns import named
from rowferry.functions.hashing import in_sample
from rowferry.jobs.load import create_and_load
from rowferry.operators.numbering import number_in_order
from rowferry.operators.skew import lookup_join
from rowferry.schemas import cast_by_position
from rowferry.sources.base import Source
from rowferry.storage import scratch
from rowferry.tables.base import Load, Table


class ParentChildTables(NamedTuple):
    """A parent table with a unique ``key`` and a child table that references it by ``foreign_key``.

    ``child_key`` is the partition column for parallel reads of the child table.
    """

    parents: Source
    key: str
    children: Source
    child_key: str
    foreign_key: str


def copy_joined(
    family: ParentChildTables,
    target: Table,
    child_columns: Sequence[str] | None = None,
    load: Load | None = None,
) -> None:
    """Load child rows left-joined to their parents, with a ``has_source`` flag. Keep orphans."""
    parent_df = (
        family.parents.read(family.key)
        .withColumnRenamed(family.key, family.foreign_key)
        .withColumn("has_source", F.lit(True))
    )
    with family.children.frozen(family.child_key) as child_df:
        projected_df = child_df.select(*map(named, child_columns or child_df.columns))
        joined_df = lookup_join(projected_df, parent_df, [family.foreign_key], "left")
        create_and_load(joined_df.fillna({"has_source": False}), target, load=load)


def copy_sample(
    family: ParentChildTables,
    parent_target: Table,
    child_target: Table,
    fraction: float,
    seed: int,
    load: Load | None = None,
) -> None:
    """Copy a reproducible random ``fraction`` of the parents and exactly their child rows.

    Child rows are prefiltered with the same hash as their parents, so only the sample is joined.
    """
    parent_target.create(family.parents.schema())
    parent_df = family.parents.read(family.key).filter(
        in_sample(family.key, fraction, seed)
    )
    with (
        parent_target.appending(parent_df, load) as sampled_df,
        family.children.frozen(family.child_key) as child_df,
    ):
        parent_keys_df = sampled_df.select(named(family.key).alias(family.foreign_key))
        candidates_df = child_df.filter(in_sample(family.foreign_key, fraction, seed))
        matched_df = lookup_join(
            candidates_df, parent_keys_df, [family.foreign_key], "left_semi"
        )
        create_and_load(matched_df, child_target, family.children.schema(), load)


def copy_rekeyed(
    family: ParentChildTables,
    parent_target: Table,
    child_target: Table,
    key_map: Table,
    load: Load | None = None,
) -> None:
    """Append the parents with new surrogate keys and copy the children with remapped foreign keys.

    New keys start after the target's maximum key and preserve the original key order. ``key_map``
    is overwritten with this copy's ``old_key`` to ``new_key`` mapping. Orphaned child rows get a
    null foreign key.
    """
    if not parent_target.has_load(load):
        with family.parents.frozen(family.key) as parent_df:
            _append_rekeyed(parent_df, family.key, parent_target, key_map, load)
    lookup_df = key_map.read("old_key").withColumnRenamed("old_key", family.foreign_key)
    with family.children.frozen(family.child_key) as child_df:
        joined_df = lookup_join(child_df, lookup_df, [family.foreign_key], "left")
        create_and_load(
            _with_new_key(joined_df, family.foreign_key), child_target, load=load
        )


def _append_rekeyed(
    parent_df: DataFrame, key: str, target: Table, key_map: Table, load: Load | None
) -> None:
    numbered_df = number_in_order(
        parent_df, key, "new_key", first=(target.max_key(key) or 0) + 1
    )
    rekeyed_df = _with_new_key(numbered_df.withColumn("old_key", named(key)), key)
    staging_schema = StructType([*target.schema(), rekeyed_df.schema["old_key"]])
    with scratch(target.spark) as scratch_dir:
        staged = scratch_dir.stage(cast_by_position(rekeyed_df, staging_schema))
        key_map_df = staged.read().select("old_key", named(key).alias("new_key"))
        key_map.create(key_map_df.schema)
        key_map.replace(key_map_df)
        target.append_staged(staged, load)


def _with_new_key(df: DataFrame, column: str) -> DataFrame:
    return df.withColumn(column, F.col("new_key")).drop("new_key")
