"""Batch tokenization of text using a tokenizer file from the ``tokenizers`` library."""

import json
import re
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Regex, Tokenizer, normalizers, pre_tokenizers
from tokenizers.models import BPE

from rowferry.batches import chunked, register_pickle_by_value
from rowferry.llm.words import Words, lengths_to_bounds, hash_strings, pack_binary

TOKEN_DTYPE = np.dtype("<u4")
_ENCODE_BATCH_SIZE = 2048
_SLOTS_PER_WORD = 8
_WHITESPACE_PROBE = " One  two,\tit's\r\n3 4 .\x0b. é\x0cend \n"
_CLIP_PRETOKEN_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_LETTER = "[A-Za-zÀ-ÖØ-öø-ÿ]"
_MARK = r"[!-/:-@\[-`{-~]"


class Encoder:
    """A tokenizer that is broadcast to the executors, so only the driver needs its file.

    If whitespace only separates words, as in most word-level vocabularies, each worker encodes a
    word once and caches its token IDs. The cache holds about ``n_remembered`` words, and its size
    never affects the result. Other tokenizers encode each text in full.
    """

    def __init__(
        self, spark: SparkSession, tokenizer_path: str, n_remembered: int = 2**20
    ):
        tokenizer = Tokenizer.from_file(tokenizer_path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        per_word_ids = [
            i for word in _WHITESPACE_PROBE.split() for i in _ids(tokenizer, word)
        ]
        self._by_word = per_word_ids == _ids(tokenizer, _WHITESPACE_PROBE)
        self._ends_piece = _pretoken_end_mask(tokenizer)
        # Words are cheap to rebuild from cached stems, so stem caching allows a smaller word cache.
        word_cache_size = (
            n_remembered if self._ends_piece is None else n_remembered // 4
        )
        # Each worker deserializes a broadcast once, so the caches persist across tasks.
        caches = _WordTokenCache(word_cache_size), _WordTokenCache(n_remembered)
        self._shared = spark.sparkContext.broadcast((tokenizer, *caches))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and the offsets that delimit each text."""
        tokenizer, word_cache, stem_cache = self._shared.value
        if not self._by_word:
            ids_per_text = [
                np.array(_ids(tokenizer, text), TOKEN_DTYPE)
                for text in texts.to_pylist()
            ]
            return np.concatenate(ids_per_text), lengths_to_bounds(
                [len(ids) for ids in ids_per_text]
            )
        words = Words(texts)
        encode_fn = partial(_spell_in_full, tokenizer)
        if self._ends_piece is not None:
            encode_fn = partial(
                _encode_words_by_stem, tokenizer, self._ends_piece, stem_cache
            )
        # Arrow copies a word's token IDs at once, whereas NumPy would need an index per token.
        encoded = word_cache.look_up(words.vocabulary, encode_fn).take(words.codes)
        _, offsets, ids = encoded.buffers()
        bounds = (
            np.frombuffer(offsets, np.int64, len(encoded) + 1)[words.bounds]
            // TOKEN_DTYPE.itemsize
        )
        return np.frombuffer(ids or b"", TOKEN_DTYPE, bounds[-1]), bounds


class _WordTokenCache:
    """A cache of token IDs by word, stored in Arrow to avoid the memory overhead of Python objects.

    Each word hashes to a slot that holds its index. A word evicted by a hash collision is encoded
    again. The cache is cleared once it holds more than ``capacity`` words.
    """

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._slots = None
        self._words = None
        self._ids = None

    def look_up(
        self, words: pa.Array, encode_fn: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return the token IDs of each word in `pack_binary` format. ``words`` must be distinct."""
        if self._slots is None or len(self._words) > self._capacity:
            # The empty string has no token IDs and needs no slot; unused slots point to it.
            self._slots = np.zeros(_SLOTS_PER_WORD * self._capacity + 1, np.int32)
            self._words = pa.array([""], pa.large_string())
            self._ids = pa.array([b""], pa.large_binary())
        slots = hash_strings(words) % np.uint64(len(self._slots))
        indices = np.where(pc.binary_length(words).to_numpy(), self._slots[slots], 0)
        misses = np.flatnonzero(pc.not_equal(self._words.take(indices), words))
        if len(misses):
            new_words = words.take(misses)
            ids = pa.concat_arrays([self._ids, encode_fn(new_words)])
            indices[misses] = np.arange(len(self._ids), len(ids))
            self._words, self._ids = pa.concat_arrays([self._words, new_words]), ids
            self._slots[slots[misses]] = indices[misses]
        return self._ids.take(indices)


def _ids(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode(text, add_special_tokens=False).ids


def _pretoken_end_mask(tokenizer: Tokenizer) -> np.ndarray | None:
    """Return a mask of the IDs that end a pre-token, or None unless splitting matches CLIP exactly."""
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
    if not suffix or re.fullmatch(r"\w+", suffix):
        return None
    clip = Tokenizer(BPE())
    clip.normalizer = normalizers.Sequence(
        [
            normalizers.NFC(),
            normalizers.Replace(Regex(r"\s+"), " "),
            normalizers.Lowercase(),
        ]
    )
    clip.pre_tokenizer = pre_tokenizers.Sequence(
        [
            pre_tokenizers.Split(Regex(_CLIP_PRETOKEN_PATTERN), "removed", invert=True),
            _byte_level_pre_tokenizer(),
        ]
    )
    clip_config = json.loads(clip.to_str())
    config = json.loads(tokenizer.to_str())
    vocab = tokenizer.get_vocab()
    if (
        any(
            config[step] != clip_config[step]
            for step in ("normalizer", "pre_tokenizer")
        )
        or any(
            re.fullmatch(f"{_LETTER}*{_MARK}*", t["content"])
            for t in config["added_tokens"]
        )
        or any(
            byte + suffix not in vocab for byte in pre_tokenizers.ByteLevel.alphabet()
        )
        or tokenizer.model.continuing_subword_prefix
    ):
        return None
    end_mask = np.zeros(max(vocab.values()) + 1, bool)
    end_mask[
        [token_id for token, token_id in vocab.items() if token.endswith(suffix)]
    ] = True
    return end_mask


def _byte_level_pre_tokenizer() -> pre_tokenizers.ByteLevel:
    return pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)


def _encode_words_by_stem(
    tokenizer: Tokenizer,
    ends_piece: np.ndarray,
    known: _WordTokenCache,
    words: pa.Array,
) -> pa.Array:
    """Return the token IDs of each word in `pack_binary` format, using the stem cache ``known``.

    Requires a tokenizer with a `_pretoken_end_mask`. Such a tokenizer ignores case and splits Latin
    letters followed by punctuation into two pre-tokens. "Word" and "word," therefore share a stem,
    which needs no further normalization or splitting.
    """
    matches = pc.extract_regex(words, f"^(?P<letters>{_LETTER}+)(?P<marks>{_MARK}*)$")
    letters, punctuation = matches.flatten()
    stems = pc.utf8_lower(letters).fill_null("").dictionary_encode()
    remainders = pc.coalesce(punctuation, words).dictionary_encode()
    stem_ids = known.look_up(
        stems.dictionary, partial(_encode_stems, tokenizer, ends_piece)
    )
    remainder_ids = _spell_in_full(tokenizer, remainders.dictionary)
    return pc.binary_join_element_wise(
        stem_ids.take(stems.indices),
        remainder_ids.take(remainders.indices),
        pa.scalar(b"", stem_ids.type),
    )


def _encode_stems(
    tokenizer: Tokenizer, ends_piece: np.ndarray, stems: pa.Array
) -> pa.Array:
    stem_tokenizer = Tokenizer(tokenizer.model)
    encoded_batches = []
    stem_tokenizer.pre_tokenizer = _byte_level_pre_tokenizer()
    for batch in _batch_words(stems):
        [encoding] = stem_tokenizer.encode_batch_fast([batch], is_pretokenized=True)
        ids = np.array(encoding.ids, TOKEN_DTYPE)
        encoded_batches.append(
            pack_binary(ids, np.append(0, np.flatnonzero(ends_piece[ids]) + 1))
        )
    return pa.concat_arrays(encoded_batches)


def _spell_in_full(tokenizer: Tokenizer, words: pa.Array) -> pa.Array:
    encoded_batches = []
    for batch in _batch_words(words):
        encoding = tokenizer.encode(
            batch, is_pretokenized=True, add_special_tokens=False
        )
        bounds = np.searchsorted(encoding.word_ids, np.arange(len(batch) + 1))
        encoded_batches.append(pack_binary(np.array(encoding.ids, TOKEN_DTYPE), bounds))
    return pa.concat_arrays(encoded_batches)


def _batch_words(words: pa.Array) -> Iterator[list[str]]:
    return chunked(_ENCODE_BATCH_SIZE, words.to_numpy(zero_copy_only=False))


register_pickle_by_value(__name__)
