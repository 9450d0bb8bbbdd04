"""Count the word n-grams that each document shares with other documents.

N-grams are range-partitioned by hash into *fragments*; a *segment* holds one document's n-grams for
one fragment. Each fragment drops n-grams that occur in only one document and groups those with the
same posting list into a *bundle*, identified by a hash of its document ids. A bundle's weight in a
fragment is the partial overlap of those documents, recorded once rather than once per pair.
Aggregating across fragments gives a short list of weighted bundles per document, and the overlap of
two documents is the total weight of their common bundles.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowferry.batches import register_pickle_by_value
from rowferry.llm.documents import (
    Columns,
    has_duplicate_ids,
    select_id_and_text,
    map_text_batches,
)
from rowferry.llm.words import (
    Words,
    lengths_to_bounds,
    mix64,
    group_indices,
    pack_binary,
    positions_in_group,
    run_bounds,
    sequence_hashes,
    group_sums,
    unpack_binary,
    window_hashes,
)
from rowferry.storage import ScratchFolder

MAX_HOT_NGRAMS = 2**20
_SAMPLE_EVERY = 1024
_SLICE_SIZE = 2**18
# An n-gram is a hot key if it alone would fill this fraction of a fragment.
_HOT_SHARE = 1 / 8
# Sentinel ``band`` values (not frequencies) for within-document duplicates and hot n-grams.
_REPEATS, _HOT = 0, 64
_ENTRY_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("band", "i1"), ("bundle", "<i8"), ("weight", "<i8")]
)
_BUNDLES_TYPE = (
    "array<struct<band: tinyint, bundle: bigint, weight: bigint, remaining: bigint>>"
)


def shared_ngrams(
    docs: DataFrame, n: int, fragment_size: int, scratch_dir: ScratchFolder
) -> DataFrame:
    """Return one row per ``doc_id`` with its distinct n-gram count (``n_shingles``) and ``bundles``.

    Bundles follow a global order, rarest first: by ``band`` (the bit length of the document
    frequency), then by bundle id. ``remaining`` is the total weight of a bundle and all later ones.
    ``fragment_size`` is the approximate maximum number of n-grams per fragment.
    """
    spark = docs.sparkSession
    texts = select_id_and_text(docs).where(F.col("doc_id").isNotNull())
    if has_duplicate_ids(docs):
        # Salting by id cannot spread duplicate rows across partitions, so deduplicate first.
        texts = scratch_dir.stage(texts.distinct()).read()
    stats_schema = "doc_id bigint, n_windows bigint, sample array<bigint>"
    doc_stats = scratch_dir.stage(
        map_text_batches(texts, partial(_outline, n), stats_schema)
    ).read()
    total_ngrams = doc_stats.agg(F.sum("n_windows")).first()[0] or 0
    n_shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_parts = max(n_shuffle_partitions, math.ceil(total_ngrams / fragment_size))
    hot = spark.sparkContext.broadcast(_hot_ngrams(doc_stats, total_ngrams / n_parts))
    segment_schema = "part bigint, doc_ids binary, sizes binary, ngrams binary"
    doc_bundles = (
        map_text_batches(texts, partial(_segments, n, n_parts, hot), segment_schema)
        .groupBy("part")
        .applyInArrow(
            lambda segments: _count_fragment(segments, n_parts, hot),
            "part bigint, entries binary",
        )
        .groupBy("part")
        .applyInArrow(
            _sum_fragments, f"doc_id bigint, n_repeats bigint, bundles {_BUNDLES_TYPE}"
        )
    )
    ngram_counts = doc_stats.groupBy("doc_id").agg(
        F.sum("n_windows").alias("n_windows")
    )
    return ngram_counts.join(doc_bundles, "doc_id", "left").select(
        "doc_id",
        (F.col("n_windows") - F.coalesce("n_repeats", F.lit(0))).alias("n_shingles"),
        F.coalesce("bundles", F.array()).alias("bundles"),
    )


def _hash_ngrams(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram hashes of all texts, including duplicates, and the n-gram count per text."""
    words = Words(pc.ascii_lower(texts))
    hashes = words.hashes()
    n_words = np.diff(words.bounds)
    ngrams = window_hashes(hashes, range(n))
    short_rows = np.flatnonzero((n_words > 0) & (n_words < n))
    ngrams[words.bounds[short_rows]] = sequence_hashes(
        hashes, words.bounds[short_rows], n_words[short_rows]
    )
    counts = np.maximum(n_words - n + 1, n_words > 0)
    return (
        ngrams[np.repeat(words.bounds[:-1], counts) + positions_in_group(counts)],
        counts,
    )


def _outline(n: int, batch: pa.RecordBatch) -> Iterator[Columns]:
    ngrams, counts = _hash_ngrams(batch["text"], n)
    sampling_hashes = mix64(
        ngrams + np.repeat(mix64(batch["doc_id"].to_numpy()), counts)
    )
    sample_idx = np.flatnonzero(sampling_hashes < 2**64 // _SAMPLE_EVERY)
    bounds = np.searchsorted(sample_idx, lengths_to_bounds(counts))
    yield batch["doc_id"], counts, pa.ListArray.from_arrays(
        bounds, ngrams[sample_idx].view(np.int64)
    )


def _hot_ngrams(doc_stats: DataFrame, ngrams_per_fragment: float) -> np.ndarray:
    """Detect hot n-grams from the sample. Sampling only affects partitioning, never the result."""
    sampled = doc_stats.select(F.explode(F.array_distinct("sample")).alias("ngram"))
    threshold = max(2, _HOT_SHARE * ngrams_per_fragment / _SAMPLE_EVERY)
    frequent = sampled.groupBy("ngram").count().where(F.col("count") > threshold)
    top_ngrams = frequent.orderBy(F.desc("count"), "ngram").limit(MAX_HOT_NGRAMS)
    return top_ngrams.toArrow()["ngram"].to_numpy().astype(np.uint64)


def _range_partition_ids(hashes: np.ndarray, n_parts: int) -> np.ndarray:
    """Map each hash to one of ``n_parts`` equal ranges, using the smallest dtype for fast sorting."""
    part_ids = ((hashes >> np.uint64(32)) * np.uint64(n_parts)) >> np.uint64(32)
    return part_ids.astype(np.min_scalar_type(n_parts))


def _is_hot(ngrams: np.ndarray, hot: Broadcast) -> np.ndarray:
    return pd.Index(ngrams).isin(hot.value)


def _segments(
    n: int, n_parts: int, hot: Broadcast, batch: pa.RecordBatch
) -> Iterator[Columns]:
    """Emit one row per fragment. Hot n-grams are salted by partitioning on the document id hash."""
    ngrams, counts = _hash_ngrams(batch["text"], n)
    doc_ids = np.repeat(batch["doc_id"].to_numpy(), counts)
    part_ids = _range_partition_ids(ngrams, n_parts)
    is_hot = _is_hot(ngrams, hot)
    part_ids[is_hot] = _range_partition_ids(mix64(doc_ids[is_hot]), n_parts)
    order = np.argsort(part_ids, kind="stable")
    part_ids = part_ids[order]
    doc_ids = doc_ids[order]
    fragment_bounds = run_bounds(part_ids)
    segment_bounds = run_bounds(part_ids, doc_ids)
    fragment_segment_bounds = np.searchsorted(segment_bounds, fragment_bounds)
    yield (
        part_ids[fragment_bounds[:-1]].astype(np.int64),
        pack_binary(doc_ids[segment_bounds[:-1]], fragment_segment_bounds),
        pack_binary(np.diff(segment_bounds).astype(np.int32), fragment_segment_bounds),
        pack_binary(ngrams[order], fragment_bounds),
    )


def _count_fragment(segments: pa.Table, n_parts: int, hot: Broadcast) -> pa.Table:
    """Compute each document's bundle weights in one fragment and partition the entries by document."""
    ngrams = unpack_binary(segments["ngrams"], np.uint64)
    doc_ids = unpack_binary(segments["doc_ids"], np.int64).repeat(
        unpack_binary(segments["sizes"], np.int32)
    )
    entries = np.concatenate(
        [
            _build_weighted_entries(ngrams[idx], doc_ids[idx], hot)
            for idx in _slice_by_key(ngrams)
        ]
    )
    del ngrams, doc_ids
    part_ids = _range_partition_ids(mix64(entries["doc_id"]), n_parts)
    return pa.concat_tables(
        _partition_entries(_sum_entry_weights(entries[idx]), n_parts)
        for idx in _slice_by_key(part_ids)
    )


def _slice_by_key(keys: np.ndarray) -> Iterator[np.ndarray]:
    """Yield all indices in slices of about `_SLICE_SIZE`, keeping equal keys in the same slice.

    Sorting and counting use many times their input size in memory, so they run one slice at a time.
    """
    n_slices = len(keys) // _SLICE_SIZE + 1
    slice_ids = keys.astype(np.uint16) % n_slices
    return (np.flatnonzero(slice_ids == slice_id) for slice_id in range(n_slices))


def _build_weighted_entries(
    ngrams: np.ndarray, doc_ids: np.ndarray, hot: Broadcast
) -> np.ndarray:
    """Build weighted entries for n-gram bundles and for within-document duplicates."""
    sorted_ngrams = np.sort(ngrams)
    duplicate_ngrams = sorted_ngrams[1:][sorted_ngrams[1:] == sorted_ngrams[:-1]]
    order = np.flatnonzero(
        pd.Index(ngrams).isin(np.concatenate([duplicate_ngrams, hot.value]))
    )
    order = order[np.lexsort((doc_ids[order], ngrams[order]))]
    posting_bounds = run_bounds(ngrams[order], doc_ids[order])
    ngrams = ngrams[order[posting_bounds[:-1]]]
    doc_ids = doc_ids[order[posting_bounds[:-1]]]

    ngram_bounds = run_bounds(ngrams)
    doc_freq = np.diff(ngram_bounds)[group_indices(ngram_bounds)]
    # No fragment has the full posting list of a hot n-gram, so each gets its own bundle.
    is_hot = _is_hot(ngrams, hot)
    bands = np.where(is_hot, _HOT, np.frexp(doc_freq)[1])
    bundle_ids = np.where(
        is_hot,
        ngrams,
        group_sums(mix64(doc_ids), ngram_bounds)[group_indices(ngram_bounds)],
    )
    shared = _build_entries(doc_ids, bands, bundle_ids.view(np.int64), 1)[
        is_hot | (doc_freq > 1)
    ]
    repeats = _build_entries(doc_ids, _REPEATS, 0, np.diff(posting_bounds) - 1)
    return _sum_entry_weights(np.concatenate([shared, repeats[repeats["weight"] > 0]]))


def _partition_entries(entries: np.ndarray, n_parts: int) -> pa.Table:
    part_ids = _range_partition_ids(mix64(entries["doc_id"]), n_parts)
    order = np.argsort(part_ids, kind="stable")
    bounds = run_bounds(part_ids[order])
    unique_part_ids = part_ids[order[bounds[:-1]]].astype(np.int64)
    packed_entries = pack_binary(entries[order], bounds).cast(pa.binary())
    return pa.table({"part": unique_part_ids, "entries": packed_entries})


def _sum_fragments(dealt: pa.Table) -> pa.Table:
    entries = unpack_binary(dealt["entries"], _ENTRY_DTYPE)
    slices = _slice_by_key(mix64(entries["doc_id"]))
    return pa.concat_tables(
        _group_by_document(_sum_entry_weights(entries[idx])) for idx in slices
    )


def _group_by_document(entries: np.ndarray) -> pa.Table:
    doc_bounds = run_bounds(entries["doc_id"])
    is_bundle = entries["band"] != _REPEATS
    bundles = entries[is_bundle]
    bounds = lengths_to_bounds(is_bundle)[doc_bounds]
    cumulative_weights = lengths_to_bounds(bundles["weight"])
    fields = {name: bundles[name].copy() for name in ("band", "bundle", "weight")}
    fields["remaining"] = (
        cumulative_weights[bounds[1:]][group_indices(bounds)] - cumulative_weights[:-1]
    )
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.table(
        {
            "doc_id": entries["doc_id"][doc_bounds[:-1]],
            "n_repeats": group_sums(entries["weight"] * ~is_bundle, doc_bounds),
            "bundles": pa.ListArray.from_arrays(bounds, structs),
        }
    )


def _build_entries(*columns: np.ndarray | int) -> np.ndarray:
    entries = np.empty(len(columns[0]), _ENTRY_DTYPE)
    for name, values in zip(_ENTRY_DTYPE.names, columns):
        entries[name] = values
    return entries


def _sum_entry_weights(entries: np.ndarray) -> np.ndarray:
    """Sort entries by (doc_id, band, bundle) and sum the weights for each key."""
    entries = entries[
        np.lexsort((entries["bundle"], entries["band"], entries["doc_id"]))
    ]
    bounds = run_bounds(entries["doc_id"], entries["band"], entries["bundle"])
    merged = entries[bounds[:-1]]
    merged["weight"] = group_sums(entries["weight"], bounds)
    return merged


register_pickle_by_value(__name__)
