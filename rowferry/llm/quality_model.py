"""A quality classifier using gradient-boosted trees over per-document text statistics."""

import string
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowferry.batches import register_pickle_by_value
from rowferry.llm.boosting import (
    BoostingConfig,
    GradientBoostedTrees,
    fit_boosted_trees,
)
from rowferry.llm.documents import (
    Columns,
    select_id_and_text,
    sample_by_lowest_hash,
    map_text_batches,
)
from rowferry.llm.quality_rules import STOP_WORDS
from rowferry.llm.words import Words, group_indices, run_bounds, group_sums

# Each class yields one feature: the fraction of a text's bytes that belong to it.
_BYTE_CLASSES = (
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b".",
    b",;:",
    b"!?",
    b"#*$%&",
    b"|<>{}[]=_~^\\/@",
    b"\n",
    bytes(range(128, 256)),
)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 100_000,
    boosting: BoostingConfig = BoostingConfig(),
) -> GradientBoostedTrees:
    """Train a classifier on ``labels`` (``doc_id`` and ``quality``, 0 or 1) using only text features.

    At most ``max_rows`` labelled rows are used, sampled by id hash; their features, not their
    texts, are collected to the driver. Null labels and labels with no matching document are ignored,
    multiple labels for an id are averaged, and rows are deduplicated. Without labels, the model
    scores every text 0.5.
    """
    id_hash = F.xxhash64("doc_id")
    avg_labels = (
        labels.filter(F.col("quality").isNotNull())
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    sampled_labels = F.broadcast(sample_by_lowest_hash(avg_labels, id_hash, max_rows))
    labelled_docs = select_id_and_text(docs).join(sampled_labels, "doc_id")
    features = map_text_batches(
        labelled_docs,
        _extract_features,
        "doc_id bigint, label double, row array<double>",
    )
    sample = features.distinct().orderBy(id_hash, "row").limit(max_rows).toArrow()
    n_features = text_statistics(pa.array([""])).shape[1]
    feature_matrix = pc.list_flatten(sample["row"]).to_numpy().reshape(-1, n_features)
    return fit_boosted_trees(feature_matrix, sample["label"].to_numpy(), boosting)


def score_quality(docs: DataFrame, model: GradientBoostedTrees) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the predicted probability of label 1.

    Rows are scored independently, regardless of id, with no shuffle. Null text is scored as an
    empty string, whose features are all 0.
    """
    return map_text_batches(
        select_id_and_text(docs),
        partial(_score_batch, model),
        "doc_id bigint, score double",
    )


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one feature row per text: byte and word counts, word ratios and byte class ratios."""
    words = Words(texts)
    n_bytes = np.diff(words.text_starts)
    n_words = np.diff(words.bounds)
    word_lengths = words.ends - words.starts
    is_stop_word = pc.is_in(
        pc.utf8_lower(words.vocabulary), pa.array(sorted(STOP_WORDS))
    )
    text_word_keys = group_indices(words.bounds) * len(words.vocabulary) + words.codes
    word_stats = [
        group_sums(word_lengths, words.bounds),
        group_sums(word_lengths <= 3, words.bounds),
        group_sums(word_lengths >= 15, words.bounds),
        group_sums(
            is_stop_word.to_numpy(zero_copy_only=False)[words.codes], words.bounds
        ),
        # Count words that differ from the previous word, then distinct words.
        np.diff(np.searchsorted(run_bounds(text_word_keys), words.bounds)),
        np.diff(np.searchsorted(run_bounds(np.sort(text_word_keys)), words.bounds)),
    ]
    byte_to_class = np.full(256, len(_BYTE_CLASSES), np.uint8)
    for class_id, class_bytes in enumerate(_BYTE_CLASSES):
        byte_to_class[list(class_bytes)] = class_id
    class_ids = byte_to_class[words.bytes]
    byte_class_counts = [
        group_sums(class_ids == i, words.text_starts) for i in range(len(_BYTE_CLASSES))
    ]
    return np.column_stack(
        [
            n_bytes,
            n_words,
            *(count / np.maximum(n_words, 1) for count in word_stats),
            *(count / np.maximum(n_bytes, 1) for count in byte_class_counts),
        ]
    )


def _extract_features(batch: pa.RecordBatch) -> Iterator[Columns]:
    yield batch["doc_id"], batch["label"], list(text_statistics(batch["text"]))


def _score_batch(
    model: GradientBoostedTrees, batch: pa.RecordBatch
) -> Iterator[Columns]:
    yield batch["doc_id"], model.probability(text_statistics(batch["text"]))


register_pickle_by_value(__name__)
