"""Abstract interface for writable tables."""

from abc import abstractmethod
from collections.abc import Callable
from contextlib import AbstractContextManager
from typing import NamedTuple

from pyspark.sql import DataFrame

from rowferry.errors import MissingTableError, VerificationError
from rowferry.functions.columns import named
from rowferry.operators.changes import NetChanges
from rowferry.operators.ranges import Coverage
from rowferry.schemas import Schema
from rowferry.sources.base import Source
from rowferry.storage import StagedRows


class Load(NamedTuple):
    """An idempotency key for a write.

    A table commits it together with the data. Numbers increase monotonically per name, like
    streaming batch IDs, so a number at or below the last committed one indicates a replay.
    """

    name: str
    number: int = 0


class Table(Source):
    """A source that can be written to.

    Writes match columns by position and never create the table. A write with an already committed
    `Load` is a no-op.
    """

    # Whether rows can be updated in place, without rewriting the whole table.
    changes_in_place = False

    @abstractmethod
    def exists(self) -> bool:
        """Return whether the table exists."""

    @abstractmethod
    def create(self, schema: Schema, generated_key: str | None = None) -> bool:
        """Create the table if it does not exist, and return whether it was created.

        ``generated_key`` names the column that `append_generating_key` will populate.
        """

    @abstractmethod
    def append(self, df: DataFrame, load: Load | None = None) -> None:
        """Append ``df`` to the table."""

    @abstractmethod
    def appending(
        self, df: DataFrame, load: Load | None = None
    ) -> AbstractContextManager[DataFrame]:
        """Append ``df`` and yield a materialized copy to avoid recomputing it."""

    @abstractmethod
    def append_generating_key(
        self, df: DataFrame, key: str, load: Load | None = None
    ) -> None:
        """Append rows with every column except ``key``, generating keys above all earlier ones."""

    @abstractmethod
    def replace(
        self, df: DataFrame, load: Load | None = None, expected_rows: int | None = None
    ) -> None:
        """Atomically overwrite the table with ``df``.

        If ``expected_rows`` is given and the written row count differs, nothing is committed.
        """

    @abstractmethod
    def last_load(self, name: str) -> int | None:
        """Return the highest committed load number for ``name``."""

    def require(self) -> None:
        """Raise `MissingTableError` if the table does not exist."""
        if not self.exists():
            raise MissingTableError(f"{self} does not exist")

    def has_load(self, load: Load | None) -> bool:
        """Return whether ``load`` has already been committed."""
        if load is None:
            return False
        last_committed = self.last_load(load.name)
        return last_committed is not None and load.number <= last_committed

    def rewrite(
        self,
        transform: Callable[[DataFrame], DataFrame],
        key: str | None = None,
        load: Load | None = None,
    ) -> None:
        """Apply ``transform`` and overwrite the table. ``key`` partitions the read; see `read`."""
        if not self.has_load(load):
            self.replace(transform(self.read(key)), load)

    def change_by_key(self, net_changes: NetChanges, load: Load | None = None) -> None:
        """Atomically merge deletes, updates and inserts by key."""
        self.rewrite(net_changes.applied_to, net_changes.key, load)

    def replace_ranges(self, key: str, coverage: Coverage, df: DataFrame) -> None:
        """Atomically overwrite the key ranges in ``coverage`` with ``df``."""
        self.rewrite(
            lambda existing_df: coverage.outside(existing_df, key).union(df), key
        )

    def converge(
        self, desired_df: DataFrame, changed_keys: DataFrame, load: Load | None = None
    ) -> None:
        """Like `replace`, where rows differ only for keys in the single-column ``changed_keys``."""
        self.replace(desired_df, load)

    def tidy(self, key: str | None = None) -> None:
        """Compact small appends to keep reads fast, optimizing for reads by ``key`` if given."""

    def next_key(self, key: str) -> int:
        """Return the next generated key value."""
        return (self.max_key(key) or 0) + 1

    def append_whole(self, df: DataFrame) -> None:
        """Append ``df`` atomically, even where a plain `append` commits in chunks."""
        self.append(df, None)

    def append_staged(self, staged: StagedRows, load: Load | None = None) -> None:
        """Append staged rows already known to fit the length limits, matching columns by name."""
        self.append(staged.read().select(*map(named, self.schema().names)), load)

    def _check_arrived(self, n_rows: int, expected_rows: int) -> None:
        if n_rows != expected_rows:
            raise VerificationError(
                f"{n_rows} rows arrived for {self}, not {expected_rows}"
            )
