"""Shared helpers for corpus operators: document keys, size-bounded batches and materialization."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rowferry import storage
from rowferry.batches import register_pickle_by_value
from rowferry.functions.keys import bit_mask, word_index
from rowferry.operators.skew import estimate_size_bytes, fits_broadcast

# Composite key that identifies a document even if its ID is null or shared with a different text.
DOC_KEY_COLUMNS = ["doc_order", "text_hash"]
BATCH_BYTES = 2 * 2**20
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_NULL_ID_SORT_KEY = 2**63 - 1
_DEFAULT_SPLIT_BYTES = 128 * 2**20
_FILTER_BITS = 2**26
# Findings of this size saturate the bitmap filter, so it is no longer worth the extra scan.
_FILTER_FULL_BYTES = 2**30

Columns = Sequence[pa.Array | np.ndarray | list]


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def split_words(text: Column) -> Column:
    """Split ``text`` on ASCII whitespace, dropping empty tokens."""
    return F.array_remove(F.split(text, r"\s+"), "")


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` uses it in a lambda."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def _key_columns() -> list[Column]:
    sort_key = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_NULL_ID_SORT_KEY))
    return [sort_key.alias("doc_order"), F.xxhash64(text_or_empty()).alias("text_hash")]


def keyed(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select `DOC_KEY_COLUMNS`, the text and any extra columns."""
    return docs.select(*_key_columns(), text_or_empty().alias("text"), *extra_columns)


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` as a bigint and ``text`` with nulls replaced by empty strings."""
    return docs.select(F.col("doc_id").cast("bigint"), text_or_empty().alias("text"))


def join_findings_to_ids(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Left join each row's ``doc_id`` to ``findings``, which must be unique on `DOC_KEY_COLUMNS`."""
    return docs.select("doc_id", *_key_columns()).join(
        findings, DOC_KEY_COLUMNS, "left"
    )


def join_findings_to_docs(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Like `join_findings_to_ids`, but keep the full row as the struct ``doc``.

    Texts are expensive to shuffle and most have no findings. If the materialized findings are too
    large to broadcast, a fixed-size bitmap filter is broadcast instead, and only the rows that pass
    it are shuffled.
    """
    keyed_docs = docs.select(F.struct("*").alias("doc"), *_key_columns())
    if fits_broadcast(findings) or estimate_size_bytes(findings) > _FILTER_FULL_BYTES:
        return keyed_docs.join(findings, DOC_KEY_COLUMNS, "left")
    bit_position = F.pmod(F.xxhash64(*DOC_KEY_COLUMNS), F.lit(_FILTER_BITS))
    word_idx = word_index(bit_position).alias("word")
    bitmap = findings.groupBy(word_idx).agg(
        F.bit_or(bit_mask(bit_position)).alias("bits")
    )
    docs_with_bits = keyed_docs.select("*", word_idx).join(
        F.broadcast(bitmap), "word", "left"
    )
    is_candidate = F.coalesce("bits", F.lit(0)).bitwiseAND(bit_mask(bit_position)) != 0
    joined = docs_with_bits.where(is_candidate).join(findings, DOC_KEY_COLUMNS, "left")
    return joined.unionByName(
        docs_with_bits.where(~is_candidate), allowMissingColumns=True
    )


def total_text_bytes(docs: DataFrame) -> int:
    """Return the total text size in bytes, counting one terminator byte per row."""
    return docs.agg(F.sum(F.octet_length(text_or_empty()) + 1)).first()[0] or 0


def has_duplicate_ids(docs: DataFrame) -> bool:
    """Return whether any non-null ``doc_id`` is duplicated, scanning only that column."""
    id_counts = docs.where(F.col("doc_id").isNotNull()).groupBy("doc_id").count()
    return not id_counts.where(F.col("count") > 1).isEmpty()


def repartition_small_scan(docs: DataFrame) -> DataFrame:
    """Repartition a scan of a few small files if it would otherwise leave cores idle."""
    n_cores = docs.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(docs)
    n_partitions = min(n_cores, -(-size_bytes // BATCH_BYTES))
    n_splits = max(len(docs.inputFiles()), size_bytes // _DEFAULT_SPLIT_BYTES)
    return docs.repartition(n_partitions) if n_splits < n_partitions else docs


def sample_by_lowest_hash(
    df: DataFrame, row_hash: Column, sample_size: int
) -> DataFrame:
    """Return the ``sample_size`` rows with the lowest ``row_hash``, a 64-bit hash.

    Most rows are filtered out first, because a plain limit would send ``sample_size`` rows from
    every partition to a single task.
    """
    df = storage.checkpointed(df)
    fraction = (2 * sample_size + 100) / max(df.count(), 1)
    return (
        df.where(row_hash < (fraction - 0.5) * 2.0**64)
        .orderBy(row_hash)
        .limit(sample_size)
    )


def stored(df: DataFrame) -> DataFrame:
    """Materialize ``df`` by writing it to the shared folder and reading it back.

    The result survives executor loss and has accurate size statistics. Spark can also split a join
    against it when the other side is skewed, which it cannot do directly after an aggregation.
    """
    spark = df.sparkSession
    return (
        storage.ScratchFolder(spark, storage.get_shared_folder(spark)).stage(df).read()
    )


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's batches; it must yield column lists matching ``schema``.

    Spark's default Arrow batches hold tens of megabytes of text, and each task keeps several
    off-heap copies. This sets the session's batch size to `BATCH_BYTES` unless already configured.
    """
    conf = df.sparkSession.conf
    if conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        conf.set(_ARROW_BATCH_BYTES_CONF, BATCH_BYTES)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Workers are reused, and Arrow's pool retains memory allocated by earlier tasks.
        pa.default_memory_pool().release_unused()
        for columns in func(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_text_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Iterable[Columns]], schema: str
) -> DataFrame:
    """Like `map_partitions`, but call ``func`` once per batch of about `BATCH_BYTES`."""
    return map_partitions(
        df,
        lambda batches: (
            out for batch in split_batches(batches) for out in func(batch)
        ),
        schema,
    )


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries so that none exceeds `BATCH_BYTES` by more than one text."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        starts = np.flatnonzero(
            np.diff((np.cumsum(sizes) - sizes) // BATCH_BYTES, prepend=-1)
        )
        for start, end in zip(starts, [*starts[1:], len(sizes)]):
            yield batch.slice(start, end - start)


def take_key_columns(
    batch: pa.RecordBatch, positions: np.ndarray | Sequence[int]
) -> list[pa.Array]:
    """Return the `DOC_KEY_COLUMNS` arrays for the rows at ``positions``."""
    return [
        batch[name].take(pa.array(positions, pa.int64())) for name in DOC_KEY_COLUMNS
    ]


register_pickle_by_value(__name__)
