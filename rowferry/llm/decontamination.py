"""Detect benchmark contamination in training text using spaced seeds, allowing word substitutions.

A seed hashes the words at a mask's 1 positions, so a substitution at a 0 position does not change
it. Training seeds are joined to benchmark seeds, and each hit is verified by comparing the
surrounding words. The benchmark is the build side of the join and is broadcast in size-bounded
blocks, so the training text is never shuffled.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowferry.batches import register_pickle_by_value
from rowferry.llm.documents import (
    DOC_KEY_COLUMNS,
    Columns,
    join_findings_to_ids,
    keyed,
    take_key_columns,
    map_text_batches,
    stored,
    total_text_bytes,
    text_or_empty,
    join_findings_to_docs,
)
from rowferry.llm.words import (
    Words,
    lengths_to_bounds,
    hash_strings,
    run_bounds,
    window_hashes,
)

_MATCH_BATCH_SIZE = 2**14
_FILTER_BITS = 24
_OVERLAP_SCHEMA = (
    "doc_order bigint, text_hash bigint, item_id bigint, start bigint, end bigint"
)


@dataclass(frozen=True)
class MatchConfig:
    """Defines an overlap as ``window`` aligned words with at most ``substitutions`` mismatches.

    Items shorter than the window must match in the same proportion of their words. Items with fewer
    than ``min_words`` words are skipped because they would match by chance. The default masks
    guarantee a seed hit in every such overlap, wherever the substitutions occur. The benchmark is
    broadcast in blocks of about ``block_bytes`` of text, and the corpus is scanned once per block.
    """

    window: int = 16
    substitutions: int = 3
    min_words: int = 8
    masks: tuple[str, ...] = ("1111101", "10110111", "11001111", "1100100111")
    block_bytes: int = 16 * 2**20


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag and ``overlaps`` with ``benchmark``.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Each matching item produces one
    overlap: its ``item_id`` and the ``start`` and ``end`` (exclusive) word offsets in the row.
    Matching ignores case and punctuation, and punctuation-only words are not counted. Null and
    empty texts on either side never match, and duplicate items are reported once.
    """
    overlaps = F.coalesce("overlaps", F.array())
    return join_findings_to_ids(docs, _find_overlaps(docs, benchmark, matching)).select(
        "doc_id",
        (F.size(overlaps) > 0).alias("contaminated"),
        overlaps.alias("overlaps"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows flagged by `find_contamination`, preserving all columns."""
    joined = join_findings_to_docs(docs, _find_overlaps(docs, benchmark, matching))
    return joined.filter(F.col("overlaps").isNull()).select("doc.*")


def _find_overlaps(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig
) -> DataFrame:
    items = benchmark.select(
        F.col("item_id").cast("bigint"), text_or_empty().alias("text")
    ).distinct()
    n_blocks = max(1, math.ceil(total_text_bytes(items) / matching.block_bytes))
    item_block = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))
    block_results = []
    for block_idx in range(n_blocks):
        index = _build_index(items.filter(item_block == block_idx).toArrow(), matching)
        broadcast_index = docs.sparkSession.sparkContext.broadcast(index)
        block_results.append(
            stored(
                map_text_batches(
                    keyed(docs),
                    partial(_search_batch, broadcast_index, matching),
                    _OVERLAP_SCHEMA,
                )
            )
        )
        broadcast_index.unpersist()
    return stored(
        reduce(DataFrame.union, block_results)
        .groupBy(*DOC_KEY_COLUMNS, "item_id")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(
            F.sort_array(F.collect_list(F.struct("item_id", "start", "end"))).alias(
                "overlaps"
            )
        )
    )


def _hash_normalized_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the word hashes, ignoring case and punctuation, and the bounds of each text."""
    words = Words(texts)
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(words.vocabulary), r"[^\pL\pN]+", ""
    )
    is_nonempty = (pc.binary_length(normalized).to_numpy() > 0)[words.codes]
    return (
        hash_strings(normalized)[words.codes[is_nonempty]],
        lengths_to_bounds(is_nonempty)[words.bounds],
    )


def _seed_hashes(word_hashes: np.ndarray, matching: MatchConfig) -> np.ndarray:
    """Return the seed hash at every position for each mask, concatenated in mask order."""
    mask_offsets = [
        [i for i, bit in enumerate(mask) if bit == "1"] for mask in matching.masks
    ]
    return np.concatenate(
        [
            window_hashes(word_hashes, offsets) + n
            for n, offsets in enumerate(mask_offsets)
        ]
    )


def _filter_slots(seeds: np.ndarray) -> np.ndarray:
    return (seeds >> np.uint64(64 - _FILTER_BITS)).view(np.int64)


def _build_index(items: pa.Table, matching: MatchConfig) -> SimpleNamespace:
    """Build an index of word hashes and sorted seeds for one benchmark block."""
    word_hashes, bounds = _hash_normalized_words(items["text"].combine_chunks())
    seeds = _seed_hashes(word_hashes, matching)
    order = np.argsort(seeds)
    maybe_present = np.zeros(2**_FILTER_BITS, bool)
    maybe_present[_filter_slots(seeds)] = True
    lengths = np.diff(bounds)
    window_sizes = np.minimum(lengths, matching.window)
    min_matches = (
        window_sizes - window_sizes * matching.substitutions // matching.window
    )
    return SimpleNamespace(
        item_ids=items["item_id"].combine_chunks(),
        words=word_hashes,
        bounds=bounds,
        needed=np.where(
            lengths >= matching.min_words, min_matches, matching.window + 1
        ),
        maybe_present=maybe_present,
        seeds=seeds[order],
        positions=order % max(len(word_hashes), 1),
    )


def _search_batch(
    shared: Broadcast, matching: MatchConfig, batch: pa.RecordBatch
) -> Iterator[Columns]:
    index = shared.value
    word_hashes, bounds = _hash_normalized_words(batch["text"])
    offsets = np.arange(1 - matching.window, matching.window)
    for seed_indices, item_positions in _join_seeds(
        _seed_hashes(word_hashes, matching), index
    ):
        doc_positions = seed_indices % len(word_hashes)
        doc_indices, doc_words, in_doc = _context_windows(
            word_hashes, bounds, doc_positions, offsets
        )
        item_indices, item_words, in_item = _context_windows(
            index.words, index.bounds, item_positions, offsets
        )
        windows = sliding_window_view(
            (doc_words == item_words) & in_doc & in_item, matching.window, axis=1
        )
        hits, shifts = np.nonzero(
            windows.sum(axis=2) >= index.needed[item_indices, None]
        )
        match_masks = windows[hits, shifts]
        window_starts = (doc_positions - bounds[doc_indices])[hits] + offsets[shifts]
        starts = window_starts + match_masks.argmax(axis=1)
        ends = window_starts + matching.window - match_masks[:, ::-1].argmax(axis=1)
        order = np.lexsort((item_indices[hits], doc_indices[hits]))
        doc_indices = doc_indices[hits][order]
        item_indices = item_indices[hits][order]
        group_starts = run_bounds(doc_indices, item_indices)[:-1]
        yield (
            *take_key_columns(batch, doc_indices[group_starts]),
            index.item_ids.take(item_indices[group_starts]),
            np.minimum.reduceat(starts[order], group_starts),
            np.maximum.reduceat(ends[order], group_starts),
        )


def _join_seeds(
    seeds: np.ndarray, index: SimpleNamespace
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield seed matches in bounded batches of (indices in ``seeds``, benchmark word positions)."""
    candidates = np.flatnonzero(index.maybe_present[_filter_slots(seeds)])
    match_starts = np.searchsorted(index.seeds, seeds[candidates])
    bounds = lengths_to_bounds(
        np.searchsorted(index.seeds, seeds[candidates], "right") - match_starts
    )
    for start in range(0, bounds[-1], _MATCH_BATCH_SIZE):
        hits = np.arange(start, min(start + _MATCH_BATCH_SIZE, bounds[-1]))
        probes = np.searchsorted(bounds, hits, "right") - 1
        yield candidates[probes], index.positions[
            match_starts[probes] + hits - bounds[probes]
        ]


def _context_windows(
    word_hashes: np.ndarray,
    bounds: np.ndarray,
    centres: np.ndarray,
    offsets: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each centre's text index, surrounding words, and a mask of those within that text."""
    text_indices = np.searchsorted(bounds, centres, "right") - 1
    positions = centres[:, None] + offsets
    in_bounds = (positions >= bounds[text_indices, None]) & (
        positions < bounds[text_indices + 1, None]
    )
    return text_indices, word_hashes.take(positions, mode="clip"), in_bounds


register_pickle_by_value(__name__)
