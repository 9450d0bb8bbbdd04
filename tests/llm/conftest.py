import pytest

from rowferry.llm.personal_data import train_detector
from rowferry.llm.personal_data_examples import generate_synthetic_examples
from rowferry.sources.memory import from_rows
from tests.llm.corpora import DOCUMENTS_SCHEMA


@pytest.fixture(scope="session")
def corpus(spark):
    """Build a two-partition DataFrame from tuples; default columns are ``doc_id`` and ``text``."""
    return lambda rows, schema=DOCUMENTS_SCHEMA: from_rows(
        spark, rows, schema
    ).coalesce(2)


@pytest.fixture(scope="session")
def detector(spark):
    return train_detector(generate_synthetic_examples(spark))
