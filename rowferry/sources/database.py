"""Read from a relational database through Spark's JDBC source."""

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager, suppress
from dataclasses import dataclass, field
from functools import cache, reduce
from itertools import pairwise

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DecimalType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from rowferry.batches import chunked
from rowferry.functions.columns import named
from rowferry.operators.selection import filter_between_keys
from rowferry.plans.readers import (
    build_balanced_predicates,
    compute_balanced_edges,
    equal_width_edges,
    fetch_key_bounds,
    build_span_predicates,
)
from rowferry.plans.spans import Span
from rowferry.sources import sql_text
from rowferry.sources.base import Source
from rowferry.sources.dialects import DIALECTS, Dialect
from rowferry.sources.sql_text import RANGE_PARAMETERS, Parameters
from rowferry.storage import checkpointed

# Maximum number of fallback columns used to split a hot key when no row locator is available.
_PLACEHOLDER_LOCATORS = 2


@dataclass(frozen=True)
class Database:
    """A JDBC database with its connection settings and concurrency limits.

    ``options`` are Spark's JDBC options, such as ``user`` and ``password``. Neither the options nor
    the URL appear in this object's repr or in log messages.

    ``readers`` and ``writers`` limit the concurrent connections per read or write.
    ``batch_size`` is the number of rows per fetch and per insert batch.

    A retried task rereads its whole partition, so partitions are limited to roughly
    ``rows_per_task`` rows. Reads that need more partitions than ``readers`` run eagerly in waves of
    ``readers`` tasks, and each wave is checkpointed.
    """

    spark: SparkSession = field(repr=False)
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    readers: int = 8
    writers: int = 8
    batch_size: int = 10_000
    rows_per_task: int = 10_000_000

    def __post_init__(self) -> None:
        if not self.url.startswith("jdbc:"):
            raise ValueError("a database URL starts with 'jdbc:'")
        self._check_limits()

    def _check_limits(self) -> None:
        if min(self.readers, self.writers, self.batch_size, self.rows_per_task) < 1:
            raise ValueError(
                "readers, writers, batch_size and rows_per_task must be at least 1"
            )

    @property
    def dialect(self) -> str:
        """The dialect name from the JDBC URL, such as ``postgresql``."""
        return self.url.split(":")[1].lower()

    @property
    def traits(self) -> Dialect:
        """The syntax and capabilities of this database's dialect."""
        return DIALECTS.get(self.dialect, Dialect())

    @property
    def properties(self) -> dict[str, str]:
        """The JDBC options passed to Spark for each read and write."""
        size_options = dict.fromkeys(["fetchsize", "batchsize"], str(self.batch_size))
        return {
            **size_options,
            "preferTimestampNTZ": "true",
            **self.traits.options,
            **self.options,
        }

    def query(self, sql: str, params: Parameters | None = None) -> DataFrame:
        """Run a single query in the database, for results with no partition key.

        Rows are streamed over one connection, then repartitioned for downstream parallelism.
        """
        return self._spread(self._scan(self._relation(sql, params or {})))

    def read_table(
        self,
        table: str,
        key: str | None = None,
        above: int | None = None,
        up_to: int | None = None,
        balanced: bool = True,
        spread_by: str | None = None,
    ) -> DataFrame:
        """Read a table, optionally filtered to ``above < key <= up_to``; see `read_where`.

        Rows with a null key are included when no bounds are given.
        """
        column = key and self._integer_column(self.table_sql(table), key)
        predicate = sql_text.key_range_predicate(column, above, up_to)
        return self.read_where(table, predicate, key, balanced, spread_by)

    def read_where(
        self,
        table: str,
        predicate: str,
        key: str | None = None,
        balanced: bool = True,
        spread_by: str | None = None,
        columns: Sequence[str] = (),
    ) -> DataFrame:
        """Read rows matching a SQL ``predicate``, in ``key`` ranges with similar row counts.

        The database first counts the matching rows per key range. A skewed key (including null)
        that exceeds one reader's share is split further by ``spread_by``, an integer SQL
        expression. This defaults to the physical row locator, falling back to other columns. Rows
        of a split key may be missed or duplicated if they are updated during the read.

        ``balanced=False`` skips the count and uses equal-width ranges, which suits dense keys.
        Without a key, rows are read over one connection. ``columns`` selects the columns to read.
        """
        relation = self.table_sql(table)
        if key is None:
            return self._spread(self._in_waves(relation, [predicate], columns))
        key = self._integer_column(relation, key)
        predicate = f"({predicate})"
        if balanced:
            keys = [
                key,
                *([f"({spread_by})"] if spread_by else self._locators(relation, key)),
            ]
            partition_predicates = self._even_conditions(relation, keys, predicate)
        else:
            partition_predicates = self._equal_width_conditions(
                relation, key, predicate
            )
        return self._in_waves(relation, partition_predicates, columns)

    def read_spans(self, table: str, key: str, spans: Sequence[Span]) -> DataFrame:
        """Read rows whose key is in any of ``spans``, pushing the filter down to the database."""
        relation = self.table_sql(table)
        column = self._integer_column(relation, key)
        if 0 < len(spans) < self.readers:
            return self.read_where(
                table, " OR ".join(build_span_predicates(column, spans, 1)), key
            )
        partition_predicates = build_span_predicates(column, spans, self.readers)
        return self._scan(relation, partition_predicates or ["1 = 0"]).coalesce(
            self.readers
        )

    def query_by_key(
        self,
        sql: str,
        table: str,
        key: str,
        params: Parameters | None = None,
        once: bool = False,
        above: int | None = None,
        up_to: int | None = None,
    ) -> DataFrame:
        """Read a query result in parallel, optionally filtered to ``above < key <= up_to``.

        Readers filter the result on disjoint ranges of its ``key`` column, so each row is read once
        and GROUP BY and LIMIT keep their semantics. Ranges are balanced by row counts in ``table``.
        If used, ``%(lower_bound)s`` and ``%(upper_bound)s`` cover the table's full key range.

        The query must be deterministic, and if ``key`` is computed, every reader runs it in full.
        ``once=True`` avoids both limitations by materializing the result in a staging table and
        reading it eagerly. This requires permission to create tables.
        """
        params = sql_text.validate_user_params(params)
        source = self.table_sql(table)
        column = self._integer_column(source, key)
        fetch = cache(self.fetch)
        if above is None and up_to is None and not once:
            # A single cached scan provides both the key bounds and the row counts for partitioning.
            bounds = fetch_key_bounds(fetch, source, column)
        else:
            bounds = self._span(source, column, "1 = 1")
        min_key, max_key = bounds or (0, -1)
        result = self._relation(
            sql, {**params, "lower_bound": min_key, "upper_bound": max_key + 1}
        )
        if self._integer_column(result, key) != column:
            raise ValueError(f"the query must return the key as {column}")
        predicate = sql_text.key_range_predicate(column, above, up_to)
        if once:
            return self._read_through_table(
                f"SELECT * FROM {result} WHERE {predicate}", table, key
            )
        partition_predicates = build_balanced_predicates(
            fetch, source, predicate, [column], self.readers, self.rows_per_task
        )
        return self._in_waves(result, partition_predicates)

    def query_per_range(
        self, sql: str, table: str, key: str, params: Parameters | None = None
    ) -> DataFrame:
        """Run a query once per key range of ``table`` and union the results.

        The query must filter on ``%(lower_bound)s <= key < %(upper_bound)s``. Unlike with
        `query_by_key`, the result need not include the key, and GROUP BY and LIMIT apply per range.
        """
        params, source = sql_text.validate_user_params(params), self.table_sql(table)
        if not RANGE_PARAMETERS <= sql_text.find_placeholders(sql):
            raise ValueError(
                "without both range placeholders every range would repeat the rows"
            )
        column = self._integer_column(source, key)
        edges = compute_balanced_edges(
            self.fetch, source, column, self.readers, readers=self.readers
        )
        range_dfs = [
            self._scan(
                self._relation(
                    sql, {**params, "lower_bound": lower, "upper_bound": upper}
                )
            )
            for lower, upper in pairwise(edges)
        ]
        return reduce(DataFrame.union, range_dfs).coalesce(self.readers)

    def send(self, df: DataFrame, table: str) -> None:
        """Append rows in batches, creating the table if needed. Each task commits independently."""
        writer = df.write.option("numPartitions", self.writers)
        writer.jdbc(self.url, self.table_sql(table), "append", self.properties)

    def table_sql(self, name: str) -> str:
        """Format a table name for this dialect. Raise `ValueError` if the name is invalid."""
        return sql_text.table_name(name, self.traits.quote)

    def quoted(self, name: str) -> str:
        """Quote ``name`` as an identifier for this dialect."""
        return sql_text.quoted(name, self.traits.quote)

    def find_column(self, relation: str, name: str) -> StructField:
        """Resolve a column by its DataFrame name, then its quoted name, then case-insensitively."""
        schema = self.stored_schema(relation)
        match_rules = [
            (spoken_name, name),
            (sql_text.quoted, name),
            (str.lower, name.lower()),
        ]
        for normalize, target_name in match_rules:
            for column in schema:
                if normalize(column.name) == target_name:
                    return column
        raise ValueError(f"{name!r} is not a valid column; there are {schema.names}")

    def fetch(self, sql: str) -> list[tuple]:
        """Fetch a small query result, such as a database-side aggregate, to the Spark driver."""
        with self.transaction() as connection:
            result = connection.createStatement().executeQuery(sql)
            return read_result_set(
                result, *range(1, result.getMetaData().getColumnCount() + 1)
            )

    def number(self, sql: str) -> int | None:
        """Run a scalar query and return its value as an integer, or None for NULL."""
        [(value,)] = self.fetch(sql)
        return None if value is None else int(value)

    def stored_schema(self, relation: str) -> StructType:
        """Return a relation's schema with column names as stored in the database."""
        return self.spark.read.jdbc(
            self.url, relation, properties=self.properties
        ).schema

    def execute(self, *statements: str) -> None:
        """Run statements that return no rows, such as DDL, in one transaction."""
        with self.transaction() as connection:
            cursor = connection.createStatement()
            for statement in statements:
                cursor.execute(statement)

    def update(self, connection, statement: str) -> int:
        """Run a statement within a `transaction` and return the affected row count."""
        return connection.createStatement().executeLargeUpdate(statement)

    @contextmanager
    def transaction(self) -> Iterator:
        """Yield a ``java.sql.Connection`` for control statements, committing on success."""
        connection = self._connect()
        try:
            connection.setAutoCommit(False)
            yield connection
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()

    def _connect(self):
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.options.items():
            properties.setProperty(name, str(value))
        if class_name := self.options.get("driver"):
            loader = java.lang.Thread.currentThread().getContextClassLoader()
            return (
                loader.loadClass(class_name).newInstance().connect(self.url, properties)
            )
        return java.sql.DriverManager.getDriver(self.url).connect(self.url, properties)

    def _relation(self, sql: str, params: Parameters) -> str:
        return sql_text.subquery(sql_text.bind(sql, params, self.dialect))

    def _integer_column(self, relation: str, key: str) -> str:
        column = self.find_column(relation, key)
        if not is_integer_column(column):
            raise ValueError(f"the key column {key} must hold integers")
        return self.quoted(column.name)

    def _locators(self, table: str, key: str) -> list[str]:
        """Return integer SQL expressions likely to vary across rows with the same key."""
        if self.traits.row_locator:
            # Views have no physical row locator, so this probe may fail.
            with suppress(Py4JJavaError):
                self.fetch(f"SELECT {self.traits.row_locator} FROM {table} WHERE 1 = 0")
                return [f"({self.traits.row_locator})"]
        schema = self.stored_schema(table)
        length = self.traits.length_function
        int_cols = [
            self.quoted(column.name) for column in schema if is_integer_column(column)
        ]
        str_cols = [
            self.quoted(c.name) for c in schema if isinstance(c.dataType, StringType)
        ]
        exprs = [
            *(name for name in int_cols if name != key),
            *(f"{length}({c})" for c in str_cols),
        ]
        return exprs[:_PLACEHOLDER_LOCATORS]

    def _span(self, relation: str, key: str, predicate: str) -> tuple[int, int] | None:
        # Query MIN and MAX separately so each can be served directly from an index.
        min_key, max_key = (
            self.number(f"SELECT {agg_func}({key}) FROM {relation} WHERE {predicate}")
            for agg_func in ("MIN", "MAX")
        )
        return None if None in (min_key, max_key) else (min_key, max_key)

    def _equal_width_conditions(
        self, relation: str, key: str, predicate: str
    ) -> list[str]:
        bounds = self._span(relation, key, predicate)
        edges = equal_width_edges(*bounds, self.readers) if bounds else []
        split_points = [sql_text.literal(edge) for edge in edges[1:-1]]
        if not split_points:
            return [predicate]
        # The first and last ranges are open-ended, so keys outside the bounds are still read.
        range_predicates = [
            f"{key} < {split_points[0]} OR {key} IS NULL",
            *(
                f"{key} >= {lower} AND {key} < {upper}"
                for lower, upper in pairwise(split_points)
            ),
            f"{key} >= {split_points[-1]}",
        ]
        return [
            f"{predicate} AND ({range_predicate})"
            for range_predicate in range_predicates
        ]

    def _read_through_table(self, query: str, source_table: str, key: str) -> DataFrame:
        name = sql_text.qualify_sibling_table(
            source_table, f"rowferry_result_{uuid.uuid4().hex[:12]}"
        )
        staging_table = self.table_sql(name)
        create_sql = f"CREATE TABLE {staging_table} AS {query}"
        if self.traits.copies_column_types:
            self.execute(
                f"{create_sql} WITH NO DATA", f"INSERT INTO {staging_table} {query}"
            )
        else:
            self.execute(create_sql)
        try:
            return checkpointed(self.read_table(name, key))
        finally:
            self.execute(f"DROP TABLE {staging_table}")

    def _even_conditions(
        self, table: str, keys: Sequence[str], predicate: str
    ) -> list[str]:
        return build_balanced_predicates(
            self.fetch, table, predicate, keys, self.readers, self.rows_per_task
        )

    def _in_waves(
        self, relation: str, predicates: Sequence[str], columns: Sequence[str] = ()
    ) -> DataFrame:
        """Read one partition per predicate, running at most ``readers`` tasks concurrently."""
        dfs = [
            self._scan(relation, chunk) for chunk in chunked(self.readers, predicates)
        ]
        if columns:
            dfs = [df.select(*map(named, columns)) for df in dfs]
        return (
            dfs[0] if len(dfs) == 1 else reduce(DataFrame.union, map(checkpointed, dfs))
        )

    def _spread(self, df: DataFrame) -> DataFrame:
        return df.repartition(self.spark.sparkContext.defaultParallelism)

    def _scan(self, relation: str, predicates: list[str] | None = None) -> DataFrame:
        df = self.spark.read.jdbc(
            self.url, relation, predicates=predicates, properties=self.properties
        )
        df = df.toDF(*map(spoken_name, df.columns))
        if self.traits.compares_text_exactly:
            return df
        # Spark only pushes down filters on bare columns, so a no-op concat blocks string pushdown.
        str_cols = [name for name, dtype in df.dtypes if dtype == "string"]
        return df.withColumns(
            {name: F.concat(named(name), F.lit("")) for name in str_cols}
        )


@dataclass(frozen=True)
class JdbcQuery(Source):
    """A job source backed by a user-supplied query. See `Database.query_by_key` for details."""

    database: Database = field(repr=False)
    sql: str = field(repr=False)
    table: str
    key: str
    params: Parameters | None = field(default=None, repr=False)
    once: bool = False

    @property
    def spark(self) -> SparkSession:
        return self.database.spark

    def schema(self) -> StructType:
        params = {**(self.params or {}), **dict.fromkeys(RANGE_PARAMETERS, 0)}
        return self.database.query(self.sql, params).schema

    def read(
        self, key: str | None = None, above: int | None = None, up_to: int | None = None
    ) -> DataFrame:
        bounds = (above, up_to) if key == self.key else ()
        df = self.database.query_by_key(
            self.sql, self.table, self.key, self.params, self.once, *bounds
        )
        return filter_between_keys(df, key, above, up_to)


def read_result_set(result_set, *columns: str | int) -> list[tuple]:
    """Read the given columns, by name or index, from a small ``java.sql.ResultSet``."""
    rows = []
    while result_set.next():
        rows.append(tuple(result_set.getObject(column) for column in columns))
    return rows


def is_integer_column(column: StructField) -> bool:
    """Return whether the column is integer-valued and so can be used for range partitioning."""
    dtype = column.dataType
    return isinstance(dtype, IntegralType) or (
        isinstance(dtype, DecimalType) and not dtype.scale
    )


def spoken_name(stored: str) -> str:
    """Lowercase an all-uppercase name, since some databases uppercase unquoted identifiers."""
    return stored.lower() if stored.isupper() else stored
