"""Jobs that load arbitrary DataFrames into tables.

Rows that the target would reject are quarantined instead of failing the job. Quarantine tables are
created on demand, without column length limits.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowferry.functions.columns import named
from rowferry.functions.json_records import fit_to_parser_limits
from rowferry.operators.constraints import (
    LOADED,
    OUTCOME,
    REFUSED_COLUMN,
    check_json_lines,
    check_primary_key,
    first_invalid_column,
    is_too_long,
)
from rowferry.schemas import Schema, parse_schema, drop_field
from rowferry.sinks.routing import route_rows
from rowferry.storage import read_once
from rowferry.tables.base import Load, Table


def create_and_load(
    rows: DataFrame,
    table: Table,
    schema: Schema | None = None,
    load: Load | None = None,
) -> bool:
    """Append ``rows``, creating the table if it does not exist. Return whether it was created."""
    was_created = table.create(schema or rows.schema)
    table.append(rows, load)
    return was_created


def load_with_generated_keys(
    rows: DataFrame, table: Table, key: str, quarantine: Table, load: Load | None = None
) -> None:
    """Append rows that lack ``key``, letting the table generate it. Quarantine overlong rows."""
    value_schema = drop_field(table.schema(), key)
    with read_once(rows.toDF(*value_schema.names)) as values_df:
        quarantine.create(values_df.schema)
        quarantine.append(values_df.filter(is_too_long(value_schema)), load)
        table.append_generating_key(
            values_df.filter(~is_too_long(value_schema)), key, load
        )


def load_conforming(
    rows: DataFrame, table: Table, quarantine: Table, load: Load | None = None
) -> None:
    """Append ``rows``, selecting the table's columns by name and casting to its declared types.

    Rows with a value that would be rounded, be truncated or overflow are quarantined unchanged,
    with the first invalid column in ``refused_column``. Arrays and structs are serialized as JSON
    when written to text columns.
    """
    validated_df = rows.withColumn(
        REFUSED_COLUMN, first_invalid_column(rows.schema, table.schema())
    )
    quarantine.create(validated_df.schema)
    route_rows(
        validated_df,
        F.col(REFUSED_COLUMN).isNull(),
        {True: table, False: quarantine},
        load,
    )


def insert_new_values(rows: DataFrame, table: Table, key: str) -> None:
    """Insert the distinct rows that are not yet in the table, with generated keys.

    ``rows`` has every column except ``key``. Rows with null or overlong values are skipped. The
    operation is idempotent.
    """
    value_schema = drop_field(table.schema(), key)
    incoming_df = (
        rows.toDF(*value_schema.names)
        .dropna()
        .filter(~is_too_long(value_schema))
        .distinct()
    )
    existing_df = table.read(key).select(*map(named, value_schema.names)).distinct()
    # For small inputs, Spark pushes this join down to the scan and avoids shuffling the table.
    matched_df = existing_df.join(incoming_df, value_schema.names, "left_semi")
    table.append_generating_key(
        incoming_df.join(matched_df, value_schema.names, "left_anti"), key
    )


def load_with_quarantine(
    rows: DataFrame, table: Table, key: str, quarantine: Table, load: Load | None = None
) -> None:
    """Load an empty table with primary key ``key``. Quarantine rejects with their ``outcome``."""
    target_schema = table.schema()
    if not table.has_load(load) and table.count():
        raise ValueError(f"{table} already holds rows, whose keys these could repeat")
    validated_df = check_primary_key(
        rows.toDF(*target_schema.names), key, target_schema
    )
    quarantine.create(validated_df.schema)
    route_rows(
        validated_df, F.col(OUTCOME) == LOADED, {True: table, False: quarantine}, load
    )


def load_json_lines(
    lines: DataFrame,
    column: str,
    schema: Schema,
    table: Table,
    quarantine: Table,
    reasons: Mapping[str, str] | None = None,
    load: Load | None = None,
) -> None:
    """Parse the JSON in ``column`` against ``schema`` and load it.

    Invalid lines are quarantined with their ``outcome``. Besides the fields of ``schema``, the
    table may include other columns of ``lines``, such as a line number. See `check_json_lines` for
    the outcomes and ``reasons``.
    """
    parsable_json = fit_to_parser_limits(named(column), parse_schema(schema).names)
    validated_df = check_json_lines(
        lines.withColumn("_line", parsable_json), "_line", schema, reasons
    )
    validated_df = validated_df.drop("_line")
    quarantine.create(validated_df.select(*map(named, lines.columns), OUTCOME).schema)
    is_valid = F.col(OUTCOME) == LOADED
    if column not in table.schema().names:
        validated_df = validated_df.withColumn(column, F.when(~is_valid, named(column)))
    route_rows(validated_df, is_valid, {True: table, False: quarantine}, load)


def accumulate_counts(rows: DataFrame, column: str, counts: Table, load: Load) -> None:
    """Increment ``n_rows`` by the row count of each non-null ``column`` value, once per load."""
    increments_df = rows.select(
        named(column), F.lit(1).cast("bigint").alias("n_rows")
    ).dropna()
    counts.create(increments_df.schema)
    counts.rewrite(
        lambda df: df.union(increments_df).groupBy(named(column)).agg(F.sum("n_rows")),
        load=load,
    )
