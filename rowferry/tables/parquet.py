"""A versioned Parquet table with atomic commits.

Spark writes each load to a new folder under ``data/``. A numbered manifest under ``versions/`` then
lists the folders that make up the table. Nothing is overwritten or deleted, so writes never affect
concurrent readers and a failed job leaves only an orphaned folder.
"""

import json
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rowferry import storage
from rowferry.errors import ConcurrentWriteError
from rowferry.functions.columns import named
from rowferry.operators.numbering import number_by_file
from rowferry.operators.selection import filter_between_keys
from rowferry.schemas import (
    Schema,
    parse_schema,
    cast_by_position,
    drop_field,
    strip_length_limits,
)
from rowferry.sources.files import ParquetFiles
from rowferry.sources.memory import empty_dataframe
from rowferry.tables.base import Load, Table

# Compaction threshold: regular calls to `tidy` keep the folder count from growing much past this.
MAX_FOLDERS = 32


class _Version(NamedTuple):
    number: int
    schema: StructType
    folders: list[str]
    loads: dict[str, int]
    # Cached next value of a generated key; valid only across consecutive key-generating appends.
    next_keys: dict[str, int]


class ParquetTable(Table):
    """A table stored at a path accessible to all executors. Expects one writer at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = storage.absolute(spark, path)
        self._known: _Version | None = None

    def __repr__(self) -> str:
        return f"ParquetTable({self.path!r})"

    def exists(self) -> bool:
        return self._has_version(0)

    def schema(self) -> StructType:
        return self._current().schema

    def create(self, schema: Schema, generated_key: str | None = None) -> bool:
        return not self.exists() and self._store(
            _Version(0, parse_schema(schema), [], {}, {})
        )

    def create_from(self, files: ParquetFiles, schema: Schema | None = None) -> bool:
        """Create the table if it does not exist, with ``files`` as its initial data.

        The files are referenced, not copied, so this is cheap at any size. They are never modified
        and must stay in place until the table is next replaced.
        """
        initial_version = _Version(
            0, parse_schema(schema or files.schema()), [files.path], {}, {}
        )
        return not self.exists() and self._store(initial_version)

    def read(
        self, key: str | None = None, above: int | None = None, up_to: int | None = None
    ) -> DataFrame:
        version = self._current()
        return filter_between_keys(
            self._scan(version, version.folders), key, above, up_to
        )

    def last_load(self, name: str) -> int | None:
        return self._current().loads.get(name)

    def append(self, df: DataFrame, load: Load | None = None) -> None:
        base = self._current()
        if not self.has_load(load):
            self._publish(base, [*base.folders, self._write(base, df)], load)

    @contextmanager
    def appending(self, df: DataFrame, load: Load | None = None) -> Iterator[DataFrame]:
        base = self._current()
        if self.has_load(load):
            yield df
        else:
            folder = self._write(base, df)
            self._publish(base, [*base.folders, folder], load)
            yield self._scan(base, [folder]).toDF(*df.columns)

    def append_staged(
        self, staged: storage.StagedRows, load: Load | None = None
    ) -> None:
        base = self._current()
        if self.has_load(load):
            return
        folder = self._new_folder()
        is_schema_compatible = set(strip_length_limits(base.schema)) <= set(
            parse_schema(staged.schema)
        )
        if is_schema_compatible and staged.hand_over(folder):
            self._publish(base, [*base.folders, folder], load)
        else:
            super().append_staged(staged, load)

    def append_generating_key(
        self, df: DataFrame, key: str, load: Load | None = None
    ) -> None:
        base = self._current()
        if self.has_load(load):
            return
        values_df = cast_by_position(df, drop_field(base.schema, key))
        start_key = base.next_keys[key] if key in base.next_keys else self.next_key(key)
        with storage.scratch(self.spark) as scratch_dir:
            keyed_df, next_key = number_by_file(
                scratch_dir.stage(values_df).read(), key, start_key
            )
            folder = self._write(base, keyed_df.select(*map(named, base.schema.names)))
        self._publish(base, [*base.folders, folder], load, {key: next_key})

    def replace(
        self, df: DataFrame, load: Load | None = None, expected_rows: int | None = None
    ) -> None:
        base = self._current()
        if self.has_load(load):
            return
        folder = self._write(base, df)
        if expected_rows is not None:
            self._check_arrived(self._scan(base, [folder]).count(), expected_rows)
        self._publish(base, [folder], load)

    def rewrite(
        self,
        transform: Callable[[DataFrame], DataFrame],
        key: str | None = None,
        load: Load | None = None,
    ) -> None:
        base = self._current()
        if not self.has_load(load):
            self._publish(
                base,
                [self._write(base, transform(self._scan(base, base.folders)))],
                load,
            )

    def compact(self) -> None:
        """Compact small files, such as those from streaming writes, into well-sized ones."""
        self.rewrite(lambda df: df.hint("rebalance"))

    def tidy(self, key: str | None = None) -> None:
        """Compact the newest loads above `MAX_FOLDERS` folders, sorting by ``key`` for data skipping.

        An older folder is included only if it is no larger than all newer ones combined, so a row
        is rewritten about once each time the table doubles in size.
        """
        base = self._current()
        if len(base.folders) <= MAX_FOLDERS:
            return
        sizes = [storage.get_size_bytes(self.spark, folder) for folder in base.folders]
        n_retained = MAX_FOLDERS - 1
        for index in reversed(range(n_retained)):
            if sizes[index] <= sum(sizes[index + 1 :]):
                n_retained = index
        df = self._scan(base, base.folders[n_retained:])
        compacted_folder = self._write(
            base, df.orderBy(named(key)) if key else df.hint("rebalance")
        )
        self._publish(
            base, [*base.folders[:n_retained], compacted_folder], None, base.next_keys
        )

    def folders_in_use(self) -> list[str]:
        """Return the folders a cleanup of ``data/`` must retain, besides in-progress writes."""
        return list(self._current().folders)

    def _scan(self, version: _Version, folders: list[str]) -> DataFrame:
        if not folders:
            return empty_dataframe(self.spark, version.schema)
        return self.spark.read.schema(strip_length_limits(version.schema)).parquet(
            *folders
        )

    def _new_folder(self) -> str:
        return storage.make_unique_path(f"{self.path}/data", "load")

    def _write(self, base: _Version, df: DataFrame) -> str:
        folder = self._new_folder()
        cast_by_position(df, base.schema).write.parquet(folder)
        return folder

    def _publish(
        self,
        base: _Version,
        folders: list[str],
        load: Load | None,
        next_keys: dict[str, int] | None = None,
    ) -> None:
        loads = {**base.loads, load.name: load.number} if load else base.loads
        if not self._store(
            _Version(base.number + 1, base.schema, folders, loads, next_keys or {})
        ):
            raise ConcurrentWriteError(f"{self} was changed by another writer")

    def _store(self, version: _Version) -> bool:
        manifest_json = json.dumps(
            {**version._asdict(), "schema": version.schema.jsonValue()}
        )
        created = storage.create_control_file(
            self.spark, self._version_file(version.number), manifest_json
        )
        if created:
            self._known = version
        return created

    def _current(self) -> _Version:
        if self._known is None:
            self.require()
        number = self._known.number if self._known else 0
        # Versions are contiguous, so exponential search finds the latest without a folder listing.
        while self._has_version(number + 1):
            stride = 1
            while self._has_version(number + stride):
                number, stride = number + stride, stride * 2
        if self._known is None or self._known.number != number:
            manifest = json.loads(
                storage.read_control_file(self.spark, self._version_file(number))
            )
            self._known = _Version(
                **{**manifest, "schema": StructType.fromJson(manifest["schema"])}
            )
        return self._known

    def _has_version(self, number: int) -> bool:
        return storage.exists(self.spark, self._version_file(number))

    def _version_file(self, number: int) -> str:
        return f"{self.path}/versions/{number:010d}.json"
