"""Tests for every operator on empty input and on extra columns with conflicting names."""

import pytest
from pyspark.sql import functions as F

from rowferry.llm import (
    credentials,
    decontamination,
    jaccard,
    personal_data,
    quality_rules,
)
from rowferry.llm.language_model import (
    TrainingConfig,
    score_texts,
    train_language_model,
)
from rowferry.llm.line_templates import drop_template_lines
from rowferry.llm.packing import pack_documents
from rowferry.llm.quality_model import score_quality, train_quality_model
from rowferry.llm.queries import tokenizer_path
from rowferry.llm.sentence_spans import remove_repeated_spans
from tests.llm.corpora import CONFLICTING_COLUMN_NAMES, generate_prose
from tests.support import to_multiset


def make_benchmark(docs):
    return docs.select(
        F.col("doc_id").alias("item_id"), F.reverse("text").alias("text")
    )


def make_labels(docs):
    return docs.select("doc_id", F.lit(1).alias("quality"))


REPORTS = {
    "secrets": lambda docs, _: credentials.find_credentials(docs),
    "personal data": personal_data.find_personal_data,
    "quality model": lambda docs, _: score_quality(
        docs, train_quality_model(docs, make_labels(docs))
    ),
    "quality rules": lambda docs, _: quality_rules.evaluate_quality(docs),
    "language": lambda docs, _: score_texts(
        docs, train_language_model(docs, TrainingConfig(rounds=1))
    ),
    "contamination": lambda docs, _: decontamination.find_contamination(
        docs, make_benchmark(docs)
    ),
    "packing": lambda docs, _: pack_documents(docs, tokenizer_path(), 2),
}
FILTERS = {
    "redaction": personal_data.redact_personal_data,
    "low quality": lambda docs, _: quality_rules.drop_low_quality(docs),
    "lines": lambda docs, _: drop_template_lines(docs).drop("n_dropped_lines"),
    "passages": lambda docs, _: remove_repeated_spans(docs).drop("n_removed_chars"),
    "near duplicates": lambda docs, _: jaccard.drop_near_duplicates(docs),
    "contaminated": lambda docs, _: decontamination.drop_contaminated(
        docs, make_benchmark(docs)
    ),
}


@pytest.fixture
def crowded(corpus):
    docs = corpus([(1, generate_prose(1, 60)), (2, generate_prose(2, 60))])
    return docs.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES})


@pytest.mark.parametrize("name", REPORTS | FILTERS)
def test_empty_input_returns_empty_output(corpus, detector, name):
    assert (REPORTS | FILTERS)[name](corpus([]), detector).collect() == []


@pytest.mark.parametrize("name", REPORTS)
def test_report_ignores_extra_columns(crowded, detector, name):
    report = REPORTS[name](crowded, detector).collect()
    assert sorted(row.doc_id for row in report) == [1, 2]
    assert not any(value in CONFLICTING_COLUMN_NAMES for row in report for value in row)


@pytest.mark.parametrize("name", FILTERS)
def test_filter_preserves_extra_columns(crowded, detector, name):
    result = FILTERS[name](crowded, detector)
    assert result.columns == crowded.columns and to_multiset(result) == to_multiset(
        crowded
    )
