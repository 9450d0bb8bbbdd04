"""Find rows that violate a target's constraints so they can be quarantined before loading."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowferry.functions.columns import any_of, optimizer_barrier, named
from rowferry.functions.json_records import (
    decode_member,
    has_value,
    parse_with_sentinel,
    extract_single_object,
)
from rowferry.operators.skew import find_hot_keys, repeat_rows
from rowferry.schemas import (
    Schema,
    parse_schema,
    get_length_limits,
    stored_length,
    is_lossy_cast,
)

OUTCOME = "outcome"
REFUSED_COLUMN = "refused_column"
LOADED = "loaded"
NULL_KEY = "null_key"
TOO_LONG = "too_long"
REPEATED_KEY = "repeated_key"
MALFORMED = "malformed"


def is_too_long(schema: Schema) -> Column:
    """Return whether any value exceeds its ``varchar(n)`` limit, in code points. Never null."""
    return any_of(
        named(name).isNotNull() & (F.length(named(name)) > limit)
        for name, limit in get_length_limits(schema).items()
    )


def first_invalid_column(
    source_schema: StructType, target_schema: StructType
) -> Column:
    """Return the name of the first target column that cannot store the row's value, or null."""
    limits = get_length_limits(target_schema)
    violations = []
    for field in target_schema:
        source_field = source_schema[field.name]
        if field.name in limits:
            is_invalid = stored_length(source_field) > limits[field.name]
        else:
            is_invalid = is_lossy_cast(
                named(source_field.name), source_field.dataType, field.dataType
            )
        if is_invalid is not None:
            violations.append(F.when(is_invalid, field.name))
    return F.coalesce(*violations, F.lit(None).cast("string"))


def check_primary_key(df: DataFrame, key: str, schema: Schema) -> DataFrame:
    """Validate rows for a table with primary key ``key`` and add an ``outcome`` column.

    Rows are checked for ``null_key``, then ``too_long``. Of the remaining rows for each key, the
    first in sort order (nulls last) is marked ``loaded`` and the duplicates ``repeated_key``.
    """
    reject_reason = F.when(named(key).isNull(), NULL_KEY).when(
        is_too_long(schema), TOO_LONG
    )
    hot_keys = find_hot_keys(df, [key])
    key_window = Window.partitionBy(named(key)).orderBy(
        OUTCOME, *(named(name).asc_nulls_last() for name in df.columns)
    )
    dedup_outcome = F.when(F.row_number().over(key_window) == 1, LOADED).otherwise(
        REPEATED_KEY
    )
    flagged_df = df.withColumn(OUTCOME, reject_reason)
    regular_df = flagged_df.filter(~hot_keys.test).withColumn(
        OUTCOME, F.coalesce(OUTCOME, dedup_outcome)
    )
    if not hot_keys.n_keys:
        return regular_df
    return regular_df.unionByName(
        _check_hot_keys(flagged_df.filter(hot_keys.test), key)
    )


def _check_hot_keys(flagged_df: DataFrame, key: str) -> DataFrame:
    """Compute the same outcomes by aggregation, as a hot key is too large for a window partition."""
    columns = [named(name) for name in flagged_df.drop(OUTCOME).columns]
    sort_key = F.struct(
        *(part for column in columns for part in (column.isNull(), column))
    )
    row_counts = flagged_df.groupBy(*columns, OUTCOME).agg(F.count("*").alias("_n"))
    # Safe to broadcast: there is one row per hot key, and the number of hot keys is capped.
    first_rows = row_counts.groupBy(named(key).alias("_key")).agg(
        F.min(F.when(F.col(OUTCOME).isNull(), sort_key)).alias("_first")
    )
    joined = row_counts.join(
        F.broadcast(first_rows), named(key).eqNullSafe(F.col("_key"))
    )
    n_loaded = sort_key.eqNullSafe(F.col("_first")).cast("bigint")
    reject_reason = F.coalesce(OUTCOME, F.lit(REPEATED_KEY))
    outcome_counts = F.create_map(
        F.lit(LOADED), n_loaded, reject_reason, F.col("_n") - n_loaded
    )
    outcomes_df = joined.select(
        *columns, F.explode(outcome_counts).alias(OUTCOME, "_times")
    )
    return repeat_rows(outcomes_df, "_times")


def dangling_keys(
    children: DataFrame, foreign_key: str, parents: DataFrame, key: str
) -> DataFrame:
    """Return each non-null ``foreign_key`` with no parent, and its child row count as ``n_rows``."""
    grouped_children = children.dropna(subset=foreign_key).groupBy(named(foreign_key))
    parent_keys = parents.select(named(key).alias(foreign_key))
    return grouped_children.agg(F.count("*").alias("n_rows")).join(
        parent_keys, foreign_key, "left_anti"
    )


def check_json_lines(
    lines: DataFrame,
    column: str,
    schema: Schema,
    reasons: Mapping[str, str] | None = None,
) -> DataFrame:
    """Parse JSON lines, adding ``outcome`` and the ``schema`` columns (null for rejected lines).

    The outcome is the first that applies: ``malformed`` unless the line is exactly one strict JSON
    object, ``bad_<column>`` for the first member that is invalid for its column, then ``loaded``.
    ``reasons`` overrides the ``bad_<column>`` label per column. Lines that exceed Spark's parser
    limits are also malformed, unless they were preprocessed with `fit_to_parser_limits`.
    """
    line = named(column)
    members = F.col("_members")
    fields = parse_schema(schema)
    values = F.struct(
        *(decode_member(members, field).alias(field.name) for field in fields)
    )
    decoded = (
        lines.withColumn("_members", parse_with_sentinel(line))
        .withColumn("_members", extract_single_object(members, line))
        .withColumn("_values", optimizer_barrier(values))
    )
    outcome = F.when(members.isNull(), MALFORMED)
    for name in fields.names:
        is_invalid = has_value(members, name) & F.col("_values")[name].isNull()
        outcome = outcome.when(is_invalid, (reasons or {}).get(name, f"bad_{name}"))
    is_loaded = F.col(OUTCOME) == LOADED
    return (
        decoded.withColumn(OUTCOME, outcome.otherwise(LOADED))
        .withColumns(
            {name: F.when(is_loaded, F.col("_values")[name]) for name in fields.names}
        )
        .drop("_members", "_values")
    )
