"""Vectorized word splitting for batches of text, and hashing of words and word windows."""

from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from rowferry.batches import register_pickle_by_value

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)


class Words:
    """The words in a batch of texts, split on ASCII whitespace and stored in order as flat arrays.

    ``bytes`` holds the concatenated texts, with text ``t`` starting at ``text_starts[t]``. Word ``w``
    is ``bytes[starts[w]:ends[w]]``, and text ``t`` spans words ``bounds[t]`` to ``bounds[t + 1]``.
    """

    def __init__(self, texts: pa.Array):
        texts = texts.cast(pa.large_string()).fill_null("")
        _, offsets_buffer, data = texts.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset
        )
        self.bytes = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        self.text_starts = offsets - offsets[0]
        self._inside = (self.bytes != 0x20) & (
            (self.bytes < 0x09) | (self.bytes > 0x0D)
        )
        continues_word = np.zeros(len(self.bytes) + 1, bool)
        continues_word[1:-1] = self._inside[:-1] & self._inside[1:]
        continues_word[self.text_starts] = False
        self.starts = np.flatnonzero(self._inside & ~continues_word[:-1])
        self.ends = np.flatnonzero(self._inside & ~continues_word[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self.text_starts)

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        offsets = pa.py_buffer(lengths_to_bounds(self.ends - self.starts))
        word_bytes = pa.py_buffer(self.bytes[self._inside])
        words = pa.LargeStringArray.from_buffers(len(self.starts), offsets, word_bytes)
        return words.dictionary_encode()

    @property
    def vocabulary(self) -> pa.Array:
        """The distinct words."""
        return self._encoded.dictionary

    @property
    def codes(self) -> np.ndarray:
        """The index of each word in `vocabulary`."""
        return self._encoded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_strings(self.vocabulary)[self.codes]


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, values), np.uint64, len(values))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixer, so that sums of the results make good set hashes."""
    values = values.astype(np.uint64) + GOLDEN_RATIO_64
    values = (values ^ (values >> np.uint64(30))) * _MIX_1
    values = (values ^ (values >> np.uint64(27))) * _MIX_2
    return values ^ (values >> np.uint64(31))


def window_hashes(hashes: np.ndarray, offsets: Sequence[int]) -> np.ndarray:
    """Hash the values at ``offsets`` from each position, padding with zeros past the end."""
    combined = np.zeros(len(hashes), np.uint64)
    for offset in offsets:
        combined *= GOLDEN_RATIO_64
        combined[: max(len(hashes) - offset, 0)] += hashes[offset:]
    return combined


def sequence_hashes(
    hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return an order-sensitive hash of each span of ``hashes``."""
    positions = positions_in_group(lengths)
    values = hashes[np.repeat(starts, lengths) + positions]
    return group_sums(
        mix64(values + positions.astype(np.uint64) * GOLDEN_RATIO_64),
        lengths_to_bounds(lengths),
    )


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive group lengths to start offsets, followed by the last group's end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def group_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the group index of each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def positions_in_group(lengths: np.ndarray) -> np.ndarray:
    """Return each element's position within its group, given consecutive group lengths."""
    bounds = lengths_to_bounds(lengths)
    return np.arange(bounds[-1]) - np.repeat(bounds[:-1], lengths)


def group_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the sum of each group, or 0 for an empty group."""
    totals = np.zeros(len(bounds) - 1, values[:0].sum().dtype)
    non_empty = np.flatnonzero(np.diff(bounds))
    totals[non_empty] = np.add.reduceat(values, bounds[non_empty], dtype=totals.dtype)
    return totals


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the bounds of each run of consecutive rows that are equal in all ``columns``."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def pack_binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack each group into one binary value, which Spark transfers much faster than an array."""
    buffers = [
        None,
        pa.py_buffer(bounds * values.itemsize),
        pa.py_buffer(values.view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def unpack_binary(column: pa.Array | pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    """Unpack the output of `pack_binary` into one flat array."""
    return np.frombuffer(b"".join(column.to_numpy(zero_copy_only=False)), dtype)


register_pickle_by_value(__name__)
