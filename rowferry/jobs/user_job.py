"""User-defined jobs composed of an input, custom transforms and any number of sinks."""

from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from rowferry.functions.columns import named
from rowferry.operators.skew import lookup_join
from rowferry.operators.user_code import ERROR_TEXT_COLUMN, try_map_values
from rowferry.sinks.routing import route_rows
from rowferry.sinks.statement import Statement, WriteResult
from rowferry.sources.client import Client
from rowferry.storage import read_once
from rowferry.tables.base import Load, Table

Transform = Callable[[DataFrame], DataFrame]
Sink = Callable[[DataFrame], Any]


def run_job(
    df: DataFrame, transforms: Sequence[Transform], sinks: Sequence[Sink]
) -> list:
    """Apply ``transforms`` to ``df`` and pass the result to each sink in order.

    A sink is any callable that takes a DataFrame, such as a `Statement` or a table's ``append``.
    The source and transforms are evaluated only once, even with multiple sinks. Returns the sinks'
    return values.
    """
    result_df = df
    for transform in transforms:
        result_df = result_df.transform(transform)
    if len(sinks) < 2:
        return [sink(result_df) for sink in sinks]
    with read_once(result_df) as materialized_df:
        return [sink(materialized_df) for sink in sinks]


def lookup_and_load(
    df: DataFrame,
    client: Client,
    query: str,
    param_columns: Sequence[str],
    statement: Statement,
    types: Sequence[str] | None = None,
) -> WriteResult:
    """Enrich each row with the result of ``query`` and ``has_source``, then execute ``statement``.

    The query binds ``param_columns`` by position and should return at most one row. It runs once
    per distinct combination of parameter values; see `Client.query_per_row`. Unmatched rows get
    nulls in the lookup columns.
    """
    with read_once(df) as input_df:
        results_df = client.query_per_row(
            input_df.select(*map(named, param_columns)), query, types
        )
        results_df = results_df.withColumn("has_source", F.lit(True))
        statement.parameters_among([*df.columns, *results_df.columns])
        with read_once(results_df) as lookup_df:
            enriched_df = lookup_join(
                input_df, lookup_df, param_columns, "left", nulls_match=True
            )
            return statement(enriched_df.fillna({"has_source": False}))


def map_with_quarantine(
    df: DataFrame,
    func: Callable[..., Any],
    input_columns: Sequence[str],
    output_column: str,
    data_type: DataType | str,
    target: Table,
    quarantine: Table,
    load: Load | None = None,
) -> None:
    """Load ``output_column = func(*input_columns)`` for each row, quarantining rows that fail.

    The columns of ``target`` are matched by name. The quarantine table receives the full input row
    and its ``error_text``.
    """
    mapped_df = try_map_values(df, func, input_columns, output_column, data_type)
    quarantine.create(mapped_df.drop(output_column).schema)
    route_rows(
        mapped_df,
        F.col(ERROR_TEXT_COLUMN).isNull(),
        {True: target, False: quarantine},
        load,
    )
