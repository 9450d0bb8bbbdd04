"""Read from a database through its Python client (DB-API 2.0), such as psycopg2.

`Database` is faster because its rows never pass through Python. A client needs no JDBC jar and
binds parameters natively, so any parameter type it supports can be used.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from itertools import chain, pairwise
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructField, StructType

from rowferry.batches import (
    to_record_batch,
    chunked,
    register_pickle_by_value,
    tuples_of,
)
from rowferry.plans.readers import compute_balanced_edges
from rowferry.schemas import Schema, strip_length_limits
from rowferry.sources import sql_text
from rowferry.sources.sql_text import RANGE_PARAMETERS, Parameters

Connect = Callable[[], Any]

_RANGES_PER_READER = 8


@contextmanager
def transaction(connection: Any) -> Iterator[Any]:
    """Yield a cursor, committing on success and rolling back on error."""
    try:
        with closing(connection.cursor()) as cursor:
            yield cursor
        connection.commit()
    except BaseException:
        connection.rollback()
        raise


@dataclass(frozen=True)
class Client:
    """A DB-API reader that calls ``connect`` to open a connection in each Spark task.

    Queries use the client's native placeholder style. Clients have no portable way to report result
    types, so the caller supplies a ``schema``. Its column names must match those reported by the
    database, ignoring case. ``readers`` limits concurrent connections, and ``batch_size`` is the
    number of rows per fetch.
    """

    spark: SparkSession = field(repr=False)
    connect: Connect = field(repr=False)
    readers: int = 8
    batch_size: int = 10_000

    def __post_init__(self) -> None:
        if min(self.readers, self.batch_size) < 1:
            raise ValueError("readers and batch_size must be at least 1")

    def query(
        self, sql: str, schema: Schema, params: Parameters | Sequence | None = None
    ) -> DataFrame:
        """Run a single query in the database with named or positional ``params``.

        Rows are read over one connection, then repartitioned for downstream parallelism.
        """
        bind_params = (
            dict(params) if isinstance(params, Mapping) else tuple(params or ())
        )
        df = self._run_each([(sql, bind_params)], schema)
        return df.repartition(self.spark.sparkContext.defaultParallelism)

    def query_each(self, queries: Sequence[str], schema: Schema) -> DataFrame:
        """Run queries that share a schema in parallel and union the results."""
        return self._run_each([(sql, ()) for sql in queries], schema)

    def query_per_range(
        self,
        sql: str,
        schema: Schema,
        table: str,
        key: str,
        params: Parameters | None = None,
        n_ranges: int | None = None,
    ) -> DataFrame:
        """Run a query once per key range of ``table`` and union the results.

        The query must filter on ``lower_bound <= key < upper_bound`` using parameters with those
        names. Ranges have similar row counts and are assigned to readers round-robin. Many clients
        buffer the entire result in memory, so increase ``n_ranges`` for large tables.
        """
        params = sql_text.validate_user_params(params)
        if not RANGE_PARAMETERS <= set(sql_text.find_client_placeholders(sql)):
            raise ValueError(
                "without both range placeholders every range would repeat the rows"
            )
        table = sql_text.table_name(table)
        key = sql_text.column_name(key)
        n_ranges = n_ranges or _RANGES_PER_READER * self.readers
        edges = compute_balanced_edges(self._fetch, table, key, n_ranges, self.readers)
        ranges = [
            {"lower_bound": lower, "upper_bound": upper}
            for lower, upper in pairwise(edges)
        ]
        return self._run_each(
            [(sql, {**params, **bounds}) for bounds in ranges], schema
        )

    def query_per_row(
        self, parameters: DataFrame, sql: str, types: Sequence[str] | None = None
    ) -> DataFrame:
        """Run a query once per distinct row of ``parameters``, binding its values by position.

        The output has the parameter columns followed by the result columns. Result columns use the
        names reported by the database and the given ``types``, which default to string.
        """
        with closing(self.connect()) as connection, transaction(connection) as cursor:
            cursor.execute(sql, (None,) * len(parameters.columns))
            names = _get_column_names(cursor)
        column_types = zip(names, types or ["string"] * len(names), strict=True)
        result_fields = [
            StructField(name, DataType.fromDDL(dtype)) for name, dtype in column_types
        ]
        schema = strip_length_limits(StructType([*parameters.schema, *result_fields]))
        if len({name.lower() for name in schema.names}) < len(schema):
            raise ValueError(
                f"give the result columns {names} names of their own in the query"
            )

        def run_queries(cursor: Any, param_rows: Iterable[tuple]) -> Iterator[tuple]:
            for values in param_rows:
                cursor.execute(sql, values)
                yield from ((*values, *row) for row in cursor.fetchall())

        return self._in_tasks(
            parameters.distinct().repartition(self.readers), run_queries, schema
        )

    def _fetch(self, sql: str) -> list[tuple]:
        with closing(self.connect()) as connection, transaction(connection) as cursor:
            cursor.execute(sql)
            return cursor.fetchall()

    def _run_each(
        self, queries: Sequence[tuple[str, Any]], schema: Schema
    ) -> DataFrame:
        output_schema = strip_length_limits(schema)
        batch_size = self.batch_size
        n_tasks = min(self.readers, len(queries))

        def run_queries(cursor: Any, task_ids: Iterable[tuple]) -> Iterator[tuple]:
            for (task_id,) in task_ids:
                for sql, params in queries[task_id::n_tasks]:
                    cursor.execute(sql, params)
                    # Server-side cursors expose column metadata only after the first fetch.
                    rows = cursor.fetchmany(batch_size)
                    _validate_column_names(cursor, output_schema.names)
                    while rows:
                        yield from map(tuple, rows)
                        rows = cursor.fetchmany(batch_size)

        # Use an RDD because Spark estimates output size from input size. With spark.range, it would
        # see only a few task IDs and broadcast the result regardless of its actual size.
        rdd = self.spark.sparkContext.parallelize(
            [(n,) for n in range(n_tasks)], n_tasks
        )
        return self._in_tasks(
            self.spark.createDataFrame(rdd, "task int"), run_queries, output_schema
        )

    def _in_tasks(self, df: DataFrame, func: Callable, schema: StructType) -> DataFrame:
        """Apply ``func(cursor, rows)`` to each partition, using one connection per task."""
        connect = self.connect
        batch_size = self.batch_size
        arrow_schema = to_arrow_schema(schema)

        def process_partition(
            input_batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            with closing(connect()) as connection, closing(
                connection.cursor()
            ) as cursor:
                results = func(
                    cursor, chain.from_iterable(map(tuples_of, input_batches))
                )
                for batch in chunked(batch_size, results):
                    yield to_record_batch(batch, arrow_schema)

        return df.mapInArrow(process_partition, schema)


def _get_column_names(cursor: Any) -> list[str]:
    return [column[0] for column in cursor.description]


def _validate_column_names(cursor: Any, expected: Sequence[str]) -> None:
    actual = _get_column_names(cursor)
    if [name.lower() for name in actual] != [name.lower() for name in expected]:
        raise ValueError(
            f"the query returns the columns {actual}, not {list(expected)}"
        )


register_pickle_by_value(__name__)
