"""Passage deduplication: keep only the first occurrence of each sentence run or word window.

One row per window would be several times larger than the text. Instead, each window is keyed by its
*minimizer*, the minimum hash of its shorter sub-windows, and consecutive windows that share a
minimizer are shuffled as one *segment*. Identical windows have the same minimizer. If all segments
for a minimizer are identical, they are kept or removed whole; otherwise their windows are compared
individually. Neither case misses a duplicate window.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowferry.batches import register_pickle_by_value
from rowferry.llm.documents import (
    DOC_KEY_COLUMNS,
    Columns,
    keyed,
    take_key_columns,
    let,
    map_text_batches,
    stored,
    join_findings_to_docs,
)
from rowferry.llm.words import (
    Words,
    mix64,
    group_indices,
    positions_in_group,
    run_bounds,
    sequence_hashes,
    window_hashes,
)
from rowferry.storage import ScratchFolder, scratch

# For a segment, ``span`` is its minimizer and ``variant`` its content hash. Sentence runs use variant 0.
_SPAN_SCHEMA = (
    "doc_order bigint, text_hash bigint, span bigint, start int, end int, variant bigint,"
    " seen_above boolean"
)
_WINDOW_SCHEMA = "doc_order bigint, text_hash bigint, span bigint, start int, end int"
_NEIGHBOURS = 2


@dataclass(frozen=True)
class SpanThresholds:
    """Minimum lengths for a repeated span to count as a duplicate rather than a chance match.

    A sentence run qualifies with at least ``sentences`` sentences and ``words`` words. To catch
    passages of a few long sentences, ``words_alone`` words qualify regardless of sentence count.

    Sentences longer than ``longest_sentence`` words, as in transcripts or keyword lists, are split
    into chunks of a few words, each treated as a sentence.

    Any ``window`` consecutive words also qualify, regardless of sentence boundaries.
    """

    sentences: int = 3
    words: int = 24
    words_alone: int = 32
    longest_sentence: int = 50
    window: int = 50


def remove_repeated_spans(
    docs: DataFrame, size: SpanThresholds = SpanThresholds()
) -> DataFrame:
    """Remove duplicate passages from each row's ``text`` and add ``n_removed_chars``.

    A sentence ends at a line break or at a word ending in one of ``.!?``, optionally followed by a
    closing quote or bracket. It is removed, with its trailing whitespace, if it is part of a long
    enough run that occurs with the same words and sentence boundaries earlier in the text or in a
    row with a smaller id. Words in a window that occurs earlier, ignoring whitespace differences,
    are also removed.

    Rows with the same id, including duplicate rows, are not deduplicated against each other. Null
    text stays null. Other columns pass through; an existing ``n_removed_chars`` is replaced.
    """
    with scratch(docs.sparkSession) as scratch_dir:
        candidates = _find_duplicate_candidates(docs, size, scratch_dir)
        windows = _find_repeated_windows(
            docs, candidates.where(~F.col("certain")), size.window, scratch_dir
        )
        duplicates = candidates.where("certain").drop("certain").unionByName(windows)
        ranges_to_remove = stored(_ranges_by_document(duplicates, "cuts"))
    text = F.col("doc.text")
    remaining_text = F.when(F.col("cuts").isNull(), text).otherwise(
        _remove_byte_ranges(text, F.col("cuts"))
    )
    n_removed = F.coalesce(F.length(text) - F.length("rest"), F.lit(0)).cast("bigint")
    cleaned_doc = (
        F.col("doc")
        .withField("text", F.col("rest"))
        .withField("n_removed_chars", n_removed)
    )
    joined = join_findings_to_docs(docs, ranges_to_remove).withColumn(
        "rest", remaining_text
    )
    return joined.select(cleaned_doc.alias("doc")).select("doc.*")


def _find_duplicate_candidates(
    docs: DataFrame, size: SpanThresholds, scratch_dir: ScratchFolder
) -> DataFrame:
    """Return byte ranges of confirmed duplicates (``certain``) and segments that may share a window."""
    with scratch(docs.sparkSession) as temp_dir:
        spans = temp_dir.stage(
            map_text_batches(keyed(docs), partial(_extract_spans, size), _SPAN_SCHEMA)
        ).read()
        shared_spans = (
            spans.groupBy("span")
            .agg(
                *_doc_order_bounds(),
                (F.min("variant") < F.max("variant")).alias("varies"),
            )
            .where((F.col("first") < F.col("last")) | F.col("varies"))
            .drop("last")
        )
        is_duplicate = ~F.col("varies") & (F.col("doc_order") > F.col("first"))
        return scratch_dir.stage(
            spans.join(temp_dir.stage(shared_spans).read(), "span", "left")
            .withColumn("certain", F.col("seen_above") | is_duplicate)
            .where(F.col("certain") | F.col("varies"))
            .select(*DOC_KEY_COLUMNS, "start", "end", "certain")
        ).read()


def _find_repeated_windows(
    docs: DataFrame, segments: DataFrame, n_words: int, scratch_dir: ScratchFolder
) -> DataFrame:
    """Return byte ranges of windows in ``segments`` that occur in an earlier document's segments."""

    def extract_excerpts(text_bytes: Column) -> Column:
        def build_excerpt(segment: Column) -> Column:
            text = text_bytes.substr(
                segment["start"] + 1, segment["end"] - segment["start"]
            )
            return F.struct(
                segment["start"].alias("origin"), text.cast("string").alias("text")
            )

        return F.transform("stretches", build_excerpt)

    segments_by_doc = scratch_dir.stage(
        _ranges_by_document(segments, "stretches")
    ).read()
    excerpts = (
        join_findings_to_docs(docs.select("doc_id", "text"), segments_by_doc)
        .where(F.col("stretches").isNotNull())
        .select(
            *DOC_KEY_COLUMNS,
            F.inline(let(F.col("doc.text").cast("binary"), extract_excerpts)),
        )
    )
    windows = scratch_dir.stage(
        map_text_batches(excerpts, partial(_expand_to_windows, n_words), _WINDOW_SCHEMA)
    ).read()
    shared_windows = (
        windows.groupBy("span")
        .agg(*_doc_order_bounds())
        .where(F.col("first") < F.col("last"))
    )
    return (
        windows.join(scratch_dir.stage(shared_windows.drop("last")).read(), "span")
        .where(F.col("doc_order") > F.col("first"))
        .select(*DOC_KEY_COLUMNS, "start", "end")
    )


def _doc_order_bounds() -> list[Column]:
    return [F.min("doc_order").alias("first"), F.max("doc_order").alias("last")]


def _ranges_by_document(ranges: DataFrame, output_col: str) -> DataFrame:
    return ranges.groupBy(*DOC_KEY_COLUMNS).agg(
        F.collect_set(F.struct("start", "end")).alias(output_col)
    )


def _remove_byte_ranges(text: Column, ranges: Column) -> Column:
    """Remove byte ranges from ``text``. Starts and ends are sorted separately, so ranges may nest."""

    def extract_gaps(text_bytes: Column) -> Column:
        return F.zip_with(
            F.array_prepend(F.sort_array(ranges["end"]), 0),
            F.array_append(F.sort_array(ranges["start"]), F.length(text_bytes)),
            lambda start, end: F.when(
                start < end, text_bytes.substr(start + 1, end - start)
            ),
        )

    return F.concat_ws("", let(text.cast("binary"), extract_gaps).cast("array<string>"))


def _extract_spans(size: SpanThresholds, batch: pa.RecordBatch) -> Iterator[Columns]:
    words = Words(batch["text"])
    hashes = words.hashes()
    for rows, *columns in (
        _sentence_run_spans(words, hashes, size),
        _candidate_spans(words, hashes, size.window),
    ):
        yield *take_key_columns(batch, rows), *columns


def _sentence_run_spans(
    words: Words, hashes: np.ndarray, size: SpanThresholds
) -> Columns:
    sentence_bounds = _split_long_sentences(
        _sentence_bounds(words), hashes, size.longest_sentence
    )
    text_bounds = np.searchsorted(sentence_bounds, words.bounds)
    starts, ends = _shortest_runs(sentence_bounds, text_bounds, size)
    sentence_hashes = sequence_hashes(
        hashes, sentence_bounds[:-1], np.diff(sentence_bounds)
    )
    span_hashes = sequence_hashes(sentence_hashes, starts, ends - starts).view(np.int64)
    rows = group_indices(text_bounds)[starts]
    ranges = _byte_ranges(words, rows, sentence_bounds[starts], sentence_bounds[ends])
    return (
        rows,
        span_hashes,
        *ranges,
        np.zeros_like(span_hashes),
        _seen_earlier_in_text(rows, span_hashes),
    )


def _candidate_spans(words: Words, hashes: np.ndarray, n_words: int) -> Columns:
    rows, starts, windows = _hash_word_windows(words, hashes, n_words)
    minimizers = _window_seeds(hashes, n_words)[starts]
    seen_earlier = _seen_earlier_in_text(rows, windows)
    bounds = run_bounds(rows, minimizers, seen_earlier)
    first_idx, last_idx = bounds[:-1], bounds[1:] - 1
    variants = sequence_hashes(windows, first_idx, np.diff(bounds)).view(np.int64)
    ranges = _byte_ranges(
        words, rows[first_idx], starts[first_idx], starts[last_idx] + n_words
    )
    return (
        rows[first_idx],
        minimizers[first_idx].view(np.int64),
        *ranges,
        variants,
        seen_earlier[first_idx],
    )


def _expand_to_windows(n_words: int, excerpts: pa.RecordBatch) -> Iterator[Columns]:
    words = Words(excerpts["text"])
    rows, window_starts, windows = _hash_word_windows(words, words.hashes(), n_words)
    starts, ends = _byte_ranges(words, rows, window_starts, window_starts + n_words)
    offsets = excerpts["origin"].to_numpy()[rows]
    yield *take_key_columns(excerpts, rows), windows.view(
        np.int64
    ), offsets + starts, offsets + ends


def _hash_word_windows(
    words: Words, hashes: np.ndarray, n_words: int
) -> tuple[np.ndarray, ...]:
    """Return the row index, first word index and hash of each sliding window of ``n_words`` words."""
    rows = group_indices(words.bounds)
    starts = np.flatnonzero(np.arange(len(rows)) + n_words <= words.bounds[rows + 1])
    return rows[starts], starts, window_hashes(hashes, range(n_words))[starts]


def _window_seeds(hashes: np.ndarray, n_words: int) -> np.ndarray:
    """Return the minimizer of the window starting at each word."""
    # The length only affects cost: shorter sub-windows match by chance, longer ones produce more rows.
    subwindow_size = max(2 * n_words // 5, 1)
    subwindow_hashes = window_hashes(hashes, range(subwindow_size))
    minimizers = subwindow_hashes.copy()
    for offset in range(1, n_words - subwindow_size + 1):
        np.minimum(
            minimizers[:-offset], subwindow_hashes[offset:], out=minimizers[:-offset]
        )
    return minimizers


def _byte_ranges(
    words: Words, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Convert word ranges to byte offsets within each text, including trailing whitespace."""
    word_offsets = np.append(words.starts, len(words.bytes))
    text_offsets = words.text_starts[rows]
    end_offsets = np.minimum(word_offsets[ends], words.text_starts[rows + 1])
    return word_offsets[starts] - text_offsets, end_offsets - text_offsets


def _seen_earlier_in_text(rows: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return a mask of the hashes that already occurred in the same text."""
    return pd.Series(hashes.view(np.uint64) + mix64(rows)).duplicated().to_numpy()


def _sentence_bounds(words: Words) -> np.ndarray:
    """Return the index of each sentence's first word, followed by the total word count."""
    last_byte_idx = words.ends - 1
    has_closing_punct = np.isin(words.bytes[last_byte_idx], list(b"\"')]")) & (
        last_byte_idx > words.starts
    )
    is_start = np.append(
        True, np.isin(words.bytes[last_byte_idx - has_closing_punct], list(b".!?"))
    )
    is_start[
        np.searchsorted(words.starts, np.flatnonzero(words.bytes == ord("\n")))
    ] = True
    is_start[words.bounds] = True
    return np.flatnonzero(is_start)


def _split_long_sentences(
    sentence_bounds: np.ndarray, hashes: np.ndarray, max_words: int
) -> np.ndarray:
    """Split overlong sentences before each word whose hash is a local minimum.

    This is content-defined chunking, so a passage splits at the same points wherever it appears.
    """
    lengths = np.diff(sentence_bounds)
    n_candidates = np.where(
        lengths > max(max_words, 2 * _NEIGHBOURS), lengths - 2 * _NEIGHBOURS, 0
    )
    splits = np.repeat(
        sentence_bounds[:-1] + _NEIGHBOURS, n_candidates
    ) + positions_in_group(n_candidates)
    for offset in range(1, _NEIGHBOURS + 1):
        splits = splits[
            hashes[splits]
            <= np.minimum(hashes[splits - offset], hashes[splits + offset])
        ]
    return np.union1d(sentence_bounds, splits)


def _shortest_runs(
    sentence_bounds: np.ndarray, text_bounds: np.ndarray, size: SpanThresholds
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shortest qualifying run starting at each sentence and the shortest ending at it.

    Together these cover every longer run, so longer runs do not need to be hashed.
    """
    indices = np.arange(len(sentence_bounds))

    def search_forward(n_words: int) -> np.ndarray:
        return np.searchsorted(sentence_bounds, sentence_bounds + n_words)

    def search_backward(n_words: int) -> np.ndarray:
        return np.searchsorted(sentence_bounds, sentence_bounds - n_words, "right") - 1

    forward_ends = np.maximum(indices + size.sentences, search_forward(size.words))
    backward_starts = np.minimum(indices - size.sentences, search_backward(size.words))
    starts = np.concatenate(
        [indices, np.maximum(backward_starts, search_backward(size.words_alone))]
    )
    ends = np.concatenate(
        [np.minimum(forward_ends, search_forward(size.words_alone)), indices]
    )
    in_same_text = np.searchsorted(text_bounds, starts, "right") == np.searchsorted(
        text_bounds, ends
    )
    is_valid = in_same_text & (starts >= 0) & (ends < len(sentence_bounds))
    return np.divmod(
        np.unique(starts[is_valid] * len(sentence_bounds) + ends[is_valid]),
        len(sentence_bounds),
    )


register_pickle_by_value(__name__)
