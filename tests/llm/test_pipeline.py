"""Tests for the corpus pipeline, from raw documents to packed sequences."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from rowferry.llm.documents import stored
from rowferry.llm.queries import tokenizer_path
from tests.llm.corpora import CONFLICTING_COLUMN_NAMES, replace_words, generate_prose
from tests.support import to_multiset

QUESTION = generate_prose("question", 30)
CLEAN_TEXTS = {doc_id: generate_prose(doc_id, 150) for doc_id in range(12)} | {
    12: generate_prose(12, 30_000)
}
RAW_ROWS = [
    (doc_id, f"{text}\nVisitor number {doc_id} today")
    for doc_id, text in CLEAN_TEXTS.items()
]
# Synthetic test data: low-quality text, duplicates, a leaked benchmark question and a null ID.
LOW_QUALITY_ROWS = [(20, None), (21, ""), (22, "buy now " * 60)]
DUPLICATE_ROWS = [
    RAW_ROWS[0],
    (30, RAW_ROWS[1][1]),
    (31, replace_words(CLEAN_TEXTS[2], [70])),
]
CONTAMINATED_ROW = (40, f"{generate_prose(40, 90)} {replace_words(QUESTION, [9, 18])}")
NULL_ID_ROW = (None, generate_prose("nameless", 80))


@pytest.fixture
def tables(corpus, tmp_path):
    def write_tables(rows):
        docs = corpus(rows).withColumn("n_chars", F.length("text").cast("bigint"))
        extra_columns = {name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES}
        docs.withColumns(extra_columns).write.parquet(f"{tmp_path}/documents.parquet")
        benchmark = corpus([(0, QUESTION)], "item_id bigint, text string")
        benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
        return str(tmp_path)

    return write_tables


def test_each_stage_produces_expected_output(spark, tables):
    input_dir = tables(
        [*RAW_ROWS, *LOW_QUALITY_ROWS, *DUPLICATE_ROWS, CONTAMINATED_ROW, NULL_ID_ROW]
    )
    results = [spark.read.parquet(f"{input_dir}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        results.append(stored(stage(spark, results[-1], input_dir)))
    raw, filtered, trimmed, deduplicated, decontaminated, chunks = results
    assert all(
        docs.schema == raw.schema
        for docs in (filtered, trimmed, deduplicated, decontaminated)
    )

    def collect_texts(docs):
        assert docs.filter("n_chars != length(text)").isEmpty()
        return to_multiset(docs.select("doc_id", "text"))

    # The boilerplate line is retained in the first document.
    expected = [RAW_ROWS[0], *list(CLEAN_TEXTS.items())[1:], NULL_ID_ROW]
    assert collect_texts(filtered) == to_multiset(
        [*RAW_ROWS, *DUPLICATE_ROWS, CONTAMINATED_ROW, NULL_ID_ROW]
    )
    assert collect_texts(trimmed) == to_multiset(
        [
            *expected,
            RAW_ROWS[0],
            (30, CLEAN_TEXTS[1]),
            DUPLICATE_ROWS[2],
            CONTAMINATED_ROW,
        ]
    )
    assert collect_texts(deduplicated) == to_multiset([*expected, CONTAMINATED_ROW])
    assert collect_texts(decontaminated) == to_multiset(expected)
    token_ids = {doc_id: [] for doc_id, _ in expected}
    for chunk in chunks.orderBy("start").collect():
        token_ids[chunk.doc_id] += np.frombuffer(chunk.ids, "<u4").tolist()
    tokenizer = Tokenizer.from_file(tokenizer_path())
    assert token_ids == {
        doc_id: [*tokenizer.encode(text).ids, 2] for doc_id, text in expected
    }


def test_empty_input_writes_empty_output(spark, tables, monkeypatch, tmp_path):
    monkeypatch.setattr(
        "sys.argv", ["corpus_pipeline.py", tables([]), f"{tmp_path}/pieces"]
    )
    corpus_pipeline.main()
    chunks = spark.read.parquet(f"{tmp_path}/pieces")
    assert "sequence_id" in chunks.columns and chunks.isEmpty()
