"""Route rows to multiple tables in a single pass."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowferry.schemas import enforce_length_limits
from rowferry.storage import scratch
from rowferry.tables.base import Load, Table

_ROUTE_COLUMN = "rowferry_route"


def route_rows(
    df: DataFrame,
    routing_key: Column,
    tables: Mapping[object, Table],
    load: Load | None = None,
) -> None:
    """Append each row to the table that its ``routing_key`` value maps to.

    Each table selects its columns by name. Rows are computed once and staged once, partitioned by
    destination; Parquet tables then reuse the staged files. A row that matches no table, or exceeds
    its table's length limits, fails the job before any table is modified.
    """
    route_index = F.raise_error("a row has no table to go to")
    for index, (value, table) in enumerate(tables.items()):
        checked_index = enforce_length_limits(F.lit(index), df.schema, table.schema())
        route_index = F.when(routing_key.eqNullSafe(value), checked_index).otherwise(
            route_index
        )
    if all(table.has_load(load) for table in tables.values()):
        return
    with scratch(df.sparkSession) as staging_dir:
        partitions = staging_dir.stage_parts(
            df.withColumn(_ROUTE_COLUMN, route_index), _ROUTE_COLUMN, len(tables)
        )
        for index, table in enumerate(tables.values()):
            if index in partitions:
                table.append_staged(partitions[index], load)
