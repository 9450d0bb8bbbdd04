"""Pack documents into training sequences using first-fit decreasing within random groups."""

import math
import zlib
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowferry.batches import register_pickle_by_value
from rowferry.llm.documents import (
    Columns,
    split_batches,
    select_id_and_text,
    map_partitions,
    total_text_bytes,
)
from rowferry.llm.tokens import TOKEN_DTYPE, Encoder
from rowferry.llm.words import (
    lengths_to_bounds,
    group_indices,
    pack_binary,
    positions_in_group,
)

_CHUNK_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)
_SEQUENCES_PER_GROUP = 2**32


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 4096,
    group_bytes: int = 8 * 2**20,
    seed: int = 0,
) -> DataFrame:
    """Tokenize each row, append ``end_id``, and pack the chunks into ``capacity``-token sequences.

    Only documents longer than a sequence are split. Chunks are partitioned by a seeded hash into
    groups covering about ``group_bytes`` of text. Each group is packed independently, so larger
    groups need less padding but more memory. The result does not depend on the input partitioning.

    Returns one row per chunk: ``doc_id``, ``start`` (token offset in the document), ``length``,
    ``doc_tokens``, ``ids`` (little-endian uint32), ``sequence_id`` and ``offset`` in that sequence.
    A null or empty text yields only ``end_id``. All rows are packed, including duplicates and rows
    with a null id. Chunks of equal length are placed in ``doc_id`` order.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    n_groups = max(1, math.ceil(total_text_bytes(docs) / group_bytes))
    encoder = Encoder(docs.sparkSession, tokenizer_path)
    chunk_partition = partial(_tokenize_and_chunk, encoder, end_id, capacity)
    chunks = map_partitions(
        select_id_and_text(docs),
        chunk_partition,
        f"{_CHUNK_SCHEMA}, checksum bigint, copy bigint",
    )
    chunk_hash = F.xxhash64(F.lit(seed), "doc_id", "start", "checksum", "copy")
    # Use one group per task. Otherwise the next group's token ids stream into the Python worker
    # while it is still returning the previous group's, and task sizes are heavily skewed.
    return (
        chunks.withColumn("group", F.pmod(chunk_hash, F.lit(n_groups)).cast("int"))
        .repartitionById(n_groups, "group")
        .groupBy("group")
        .applyInArrow(
            lambda group: _pack_group(group, capacity),
            f"{_CHUNK_SCHEMA}, sequence_id bigint, offset bigint",
        )
    )


def assemble_sequences(
    chunks: DataFrame, pad_id: int, capacity: int = 4096
) -> DataFrame:
    """Concatenate `pack_documents` chunks into ``sequence_id``, ``n_tokens`` and padded ``ids``.

    A sequence is padded to ``capacity`` unless its length is already a power of two.
    """
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "ids")))["ids"]
    sequences = chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.aggregate(
            sorted_chunks, F.lit(b""), lambda acc, chunk: F.concat(acc, chunk)
        ).alias("ids"),
    )
    n_tokens = F.col("n_tokens")
    n_bytes = (
        F.when(F.bit_count(n_tokens) == 1, n_tokens).otherwise(capacity)
        * TOKEN_DTYPE.itemsize
    )
    padding = F.lit(np.array(pad_id, TOKEN_DTYPE).tobytes())
    return sequences.withColumn("ids", F.rpad("ids", n_bytes.cast("int"), padding))


def first_fit(lengths: Sequence[int], capacity: int) -> Iterator[tuple[int, int]]:
    """Assign each length to the first bin it fits in, and yield the bin index and offset.

    Bins are the leaves of a tournament tree whose nodes store the maximum free space in their
    subtree, so a top-down traversal finds the bin and a bottom-up traversal updates the tree.
    """
    n_leaves = 1 << max(len(lengths) - 1, 0).bit_length()
    free_space = [capacity] * (2 * n_leaves)
    for length in lengths:
        node = 1
        while node < n_leaves:
            node = 2 * node + (free_space[2 * node] < length)
        yield node - n_leaves, capacity - free_space[node]
        free_space[node] -= length
        while node := node // 2:
            free_space[node] = max(free_space[2 * node], free_space[2 * node + 1])


def _tokenize_and_chunk(
    encoder: Encoder, end_id: int, capacity: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    # Salt duplicate chunks with a counter so that a heavily repeated row does not skew one group.
    chunk_counts = Counter()
    for batch in split_batches(batches):
        token_ids, bounds = encoder.encode(batch["text"])
        doc_tokens = np.diff(bounds) + 1
        n_chunks = -(-doc_tokens // capacity)
        row_indices = group_indices(lengths_to_bounds(n_chunks))
        starts = positions_in_group(n_chunks) * capacity
        lengths = np.minimum(doc_tokens[row_indices] - starts, capacity)
        chunks = pack_binary(
            np.insert(token_ids, bounds[1:], end_id), lengths_to_bounds(lengths)
        )
        doc_ids = batch["doc_id"].take(row_indices)
        checksums = [zlib.crc32(chunk.as_buffer()) for chunk in chunks]
        salts = []
        for chunk_key in zip(doc_ids.to_pylist(), starts.tolist(), checksums):
            salts.append(chunk_counts[chunk_key])
            chunk_counts[chunk_key] += 1
        yield doc_ids, starts, lengths, doc_tokens[
            row_indices
        ], chunks, checksums, salts


def _pack_group(group: pa.Table, capacity: int) -> pa.Table:
    tie_breakers = [
        (name, "ascending") for name in ("doc_id", "start", "checksum", "doc_tokens")
    ]
    chunks = group.sort_by([("length", "descending"), *tie_breakers])
    bins, offsets = np.array(list(first_fit(chunks["length"].to_pylist(), capacity))).T
    base_sequence_id = group["group"][0].as_py() * _SEQUENCES_PER_GROUP
    return (
        chunks.drop_columns(["checksum", "copy", "group"])
        .append_column("sequence_id", pa.array(base_sequence_id + bins))
        .append_column("offset", pa.array(offsets))
    )


register_pickle_by_value(__name__)
