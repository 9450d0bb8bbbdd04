"""Tests for sequence packing, using round trips and a linear-scan first-fit reference."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer, normalizers

from rowferry.llm import queries, tokens
from rowferry.llm.packing import assemble_sequences, first_fit, pack_documents
from rowferry.llm.tokens import Encoder
from tests.llm.corpora import generate_prose, with_edge_case_rows
from tests.support import to_multiset

EDGE_CASE_TEXT = "It's 12,5%  ΟΔΟΣ e\u0301 \u0301x <|endoftext|>x\xa0  'll 中文"
ROWS = [(n, generate_prose(n, random.Random(n).randrange(60))) for n in range(300)] + [
    (300, EDGE_CASE_TEXT)
]


def unpack_token_ids(data):
    return np.frombuffer(data, "<u4").tolist()


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 20)))
def test_first_fit_matches_linear_scan(lengths):
    bin_loads, expected = [0] * len(lengths), []
    for length in lengths:
        bin_index = next(
            index for index, load in enumerate(bin_loads) if load + length <= 20
        )
        expected.append((bin_index, bin_loads[bin_index]))
        bin_loads[bin_index] += length
    assert list(first_fit(lengths, 20)) == expected


@pytest.mark.parametrize("file", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_ids_round_trip_through_packed_sequences(corpus, file):
    path = os.path.join(os.environ["TOKENIZER_DIR"], file)
    rows = with_edge_case_rows(ROWS)
    packed = pack_documents(
        corpus(rows), path, 2, capacity=100, group_bytes=100_000
    ).checkpoint()
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed, 7, 100).collect()
    }
    tokenizer = Tokenizer.from_file(path)
    expected = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected += [
            (doc_id, n, len(ids), ids[n : n + 100]) for n in range(0, len(ids), 100)
        ]
    actual, sequence_lengths = [], defaultdict(int)
    for chunk in packed.orderBy("offset").collect():
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
        ids = unpack_token_ids(sequences[chunk.sequence_id].ids)[chunk.offset :][
            : chunk.length
        ]
        actual.append((chunk.doc_id, chunk.start, chunk.doc_tokens, ids))
    assert to_multiset(actual) == to_multiset(expected)
    for sequence_id, n_tokens in sequence_lengths.items():
        n_padding = 0 if n_tokens.bit_count() == 1 else 100 - n_tokens
        assert (
            n_tokens <= 100
            and unpack_token_ids(sequences[sequence_id].ids)[n_tokens:]
            == [7] * n_padding
        )


@pytest.mark.parametrize("n_remembered", [0, 50, 10_000])
def test_token_ids_are_independent_of_word_cache_size(spark, n_remembered):
    path = queries.tokenizer_path()
    encoder = Encoder(spark, path, n_remembered)
    tokenizer = Tokenizer.from_file(path)
    for doc_id, doc_text in ROWS:
        texts = (
            [doc_text, "", f"{EDGE_CASE_TEXT} word{doc_id}"]
            if doc_id % 50
            else ["", " \n"]
        )
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == expected


@pytest.mark.parametrize("change", [None, "keeps case", "added word"])
def test_encoder_matches_tokenizer_for_every_latin_character(spark, tmp_path, change):
    tokenizer = Tokenizer.from_file(queries.tokenizer_path())
    path = str(tmp_path / "own.json")
    if change == "keeps case":
        tokenizer.normalizer = normalizers.NFC()
    elif change == "added word":
        tokenizer.add_tokens(["ab"])
    tokenizer.save(path)
    templates = ["{}", "Ab{}", "{}ab.", "ab{}s", "ab'{}", "É{}!?", "ab</w>{}"]
    texts = [
        template.format(chr(code_point))
        for code_point in [*range(0x180), 0x301]
        for template in templates
    ]
    ids, offsets = Encoder(spark, path).encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
    ] == expected


def test_plain_words_skip_full_tokenizer_pipeline(spark, monkeypatch):
    slow_path_words = []
    original_encode = tokens._spell_in_full

    def encode_spy(tokenizer, words):
        slow_path_words.extend(words.to_pylist())
        return original_encode(tokenizer, words)

    encoder = Encoder(spark, queries.tokenizer_path())
    monkeypatch.setattr(tokens, "_spell_in_full", encode_spy)
    encoder.encode(pa.array(["Plain words, größer, it's 12"]))
    assert sorted(slow_path_words) == ["", ",", "12", "it's"]


def test_each_partition_packs_at_most_one_group(corpus):
    chunks = pack_documents(corpus(ROWS), queries.tokenizer_path(), 2, 256, 20_000)
    partition_groups = to_multiset(
        chunks.select(F.spark_partition_id(), F.shiftright("sequence_id", 32))
    )
    assert (
        len({partition_id for partition_id, _ in partition_groups})
        == len(partition_groups)
        > 1
    )


def test_groups_depend_on_seed_but_not_input_partitioning(corpus):
    def pack_with_seed(docs, seed):
        return to_multiset(
            pack_documents(docs, queries.tokenizer_path(), 2, 256, 10_000, seed)
        )

    baseline = pack_with_seed(corpus(ROWS), 0)
    assert (
        baseline
        == pack_with_seed(corpus(ROWS[::-1]).repartition(3), 0)
        != pack_with_seed(corpus(ROWS), 1)
    )


def test_heavily_duplicated_row_is_distributed_across_groups(corpus):
    docs = corpus([(1, "one word ")] * 2000)
    chunks = pack_documents(docs, queries.tokenizer_path(), 2, group_bytes=2000)
    chunk_counts = [n for _, n in chunks.groupBy("sequence_id").count().collect()]
    assert sum(chunk_counts) == 2000 and max(chunk_counts) < 300


def test_sample_data_packs_with_under_one_percent_padding(spark, data_dir):
    chunks = queries.packing(spark, data_dir).collect()
    n_sequences = len({chunk.sequence_id for chunk in chunks})
    assert sum(chunk.length for chunk in chunks) > 0.99 * 4096 * n_sequences
    doc = (
        spark.read.parquet(f"{data_dir}/documents.parquet")
        .filter("n_chars < 2000")
        .first()
    )
    ids = Tokenizer.from_file(queries.tokenizer_path()).encode(doc.text).ids
    [checksum] = [chunk.ids_crc32 for chunk in chunks if chunk.doc_id == doc.doc_id]
    assert checksum == zlib.crc32(np.array([*ids, 2], "<u4"))
