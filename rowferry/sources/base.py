"""The interface that jobs use to read from a data source."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowferry.functions.columns import named
from rowferry.operators.ranges import Coverage
from rowferry.plans.key_profile import key_bounds
from rowferry.plans.spans import Span, filter_by_spans
from rowferry.storage import read_once


class KeyBounds(NamedTuple):
    """Row counts and key range of a table. Both bounds are None if there are no non-null keys."""

    n_rows: int
    n_null_keys: int
    min_key: int | None
    max_key: int | None


class Source(ABC):
    """A data source that can be read in full or by integer key range."""

    spark: SparkSession

    @abstractmethod
    def schema(self) -> StructType:
        """Return the schema, with ``varchar(n)`` where a length is declared.

        Raises `MissingTableError` if the source does not exist.
        """

    @abstractmethod
    def read(
        self, key: str | None = None, above: int | None = None, up_to: int | None = None
    ) -> DataFrame:
        """Read all rows, or only those with ``above < key <= up_to``.

        Database reads are range-partitioned on ``key``; file reads are split by size. In both cases
        the bounds are pushed down to the source.
        """

    def read_keys(self, key: str, above: int | None = None) -> DataFrame:
        """Read only the key column, optionally filtered to ``key > above``."""
        return self.read(key, above).select(named(key))

    def read_spans(self, key: str, spans: Sequence[Span]) -> DataFrame:
        """Read the rows whose key falls in any of the ``spans``."""
        return filter_by_spans(self.read(key), key, spans)

    @contextmanager
    def covered(self, key: str, coverage: Coverage) -> Iterator[DataFrame]:
        """Yield the rows whose key is in ``coverage``, using one scan that reads few extra rows."""
        candidates_df = self.read_spans(key, coverage.spans)
        if coverage.is_exact:
            yield candidates_df
        else:
            with read_once(candidates_df) as staged_df:
                yield coverage.inside(staged_df, key)

    def frozen(self, key: str | None = None) -> AbstractContextManager[DataFrame]:
        """Provide a snapshot of all rows for jobs that need consistent results across scans.

        A database is read once and staged in a scratch directory. Files are simply re-read.
        """
        return read_once(self.read(key))

    def count(self, key: str | None = None, above: int | None = None) -> int:
        """Count all rows, or only those with ``key > above``."""
        return self.read(key, above).count()

    def key_bounds(self, key: str) -> KeyBounds:
        """Return the row count, null key count, and minimum and maximum key."""
        return KeyBounds(*key_bounds(self.read(), key).first())

    def max_key(self, key: str) -> int | None:
        """Return the maximum key, or None if no row has one. Databases read it from an index."""
        [(max_value,)] = self.read().agg(F.max(named(key))).collect()
        return max_value
