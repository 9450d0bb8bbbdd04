"""Tests for flattened word arrays and size-limited Arrow batches."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from rowferry.llm import documents
from rowferry.llm.words import (
    Words,
    pack_binary,
    sequence_hashes,
    group_sums,
    unpack_binary,
)
from tests.llm.corpora import split_words


@settings(deadline=None, database=None)
@given(st.lists(st.none() | st.text("ab é\t\n\x0b\x1c\U0001f600"), min_size=2))
def test_word_splitting_matches_regex_reference(texts):
    words = Words(pa.array(texts, pa.string()).slice(1))
    flat_words = words.vocabulary.take(words.codes).to_pylist()
    actual = [
        flat_words[start:end] for start, end in zip(words.bounds, words.bounds[1:])
    ]
    assert actual == [split_words(text) for text in texts[1:]]
    assert len(set(words.hashes().tolist())) == len(set(flat_words))


def test_sums_and_packing_allow_empty_groups():
    values = np.array([1, 2, 4])
    offsets = np.array([0, 0, 2, 2, 3, 3])
    assert group_sums(values, offsets).tolist() == [0, 3, 0, 4, 0]
    assert group_sums(values > 1, offsets).tolist() == [0, 1, 0, 1, 0]
    assert unpack_binary(pack_binary(values, offsets), values.dtype).tolist() == [
        1,
        2,
        4,
    ]


def test_sequence_hash_depends_on_order_but_not_position():
    hashes = Words(pa.array(["a b a b"])).hashes()
    first, second, third = sequence_hashes(hashes, np.arange(3), np.full(3, 2))
    assert first == third != second


def test_batches_split_on_row_boundaries_without_data_loss(monkeypatch):
    monkeypatch.setattr(documents, "BATCH_BYTES", 10)
    texts = ["abc", None, "x" * 50, "", "defg", "hijk", "lmno"]
    batches = [
        pa.record_batch({"text": pa.array(values, pa.string())})
        for values in (texts, [])
    ]
    texts_per_batch = [
        batch["text"].to_pylist() for batch in documents.split_batches(batches)
    ]
    assert sum(texts_per_batch, []) == texts and len(texts_per_batch) == 3


def test_spark_sends_long_texts_to_python_in_small_batches(spark):
    def get_batch_sizes(session):
        docs = session.range(0, 1000, 1, 1).selectExpr("repeat('word ', 2000) AS text")
        batch_sizes = documents.map_partitions(
            docs, lambda batches: ([[batch.nbytes]] for batch in batches), "n bigint"
        )
        return [row.n for row in batch_sizes.collect()]

    assert max(get_batch_sizes(spark.newSession())) < 1.1 * documents.BATCH_BYTES
    tuned_session = spark.newSession()
    tuned_session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "32m")
    assert len(get_batch_sizes(tuned_session)) == 1
