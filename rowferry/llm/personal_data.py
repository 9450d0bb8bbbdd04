"""Finding and redacting personal data: generators propose spans, and boosted trees choose.

The trees are compiled to a Spark expression, so no Python runs on the executors.
"""

import codecs
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowferry.functions.columns import any_of, optimizer_barrier
from rowferry.llm.boosting import (
    BoostingConfig,
    GradientBoostedTrees,
    fit_boosted_trees,
)
from rowferry.llm.documents import (
    DOC_KEY_COLUMNS,
    join_findings_to_ids,
    keyed,
    let,
    sample_by_lowest_hash,
    stored,
    join_findings_to_docs,
)
from rowferry.llm.personal_data_candidates import (
    FEATURE_COLUMNS,
    CANDIDATE_GENERATORS,
    generate_candidates,
)


@dataclass(frozen=True)
class PiiDetector:
    """A tree ensemble that scores candidates, and the redaction threshold for each kind of PII."""

    forest: GradientBoostedTrees
    thresholds: Mapping[str, float]


def train_detector(
    labeled_docs: DataFrame,
    min_precision: float = 0.98,
    max_candidates: int = 100_000,
    boosting: BoostingConfig = BoostingConfig(n_trees=40, depth=5, rate=0.3),
) -> PiiDetector:
    """Learn from documents whose ``spans`` (``start``, ``end``, ``kind``) mark all personal data.

    At most ``max_candidates`` candidates are used, picked by a hash. One is right if it is exactly
    a marked span. Those of three quarters of the documents fit the trees. On the rest, each kind
    gets the lowest threshold that reaches ``precision``; a kind that never does gets none, and is
    then redacted only where a rule makes it certain.
    """
    join_keys = [*DOC_KEY_COLUMNS, "start", "end", "kind"]
    labeled_spans = keyed(labeled_docs, F.inline("spans")).select(join_keys).distinct()
    candidates = generate_candidates(labeled_docs).filter(~F.col("certain"))
    labeled_candidates = candidates.join(
        labeled_spans.withColumn("marked", F.lit(1)), join_keys, "left"
    )
    sample = sample_by_lowest_hash(
        labeled_candidates, F.xxhash64(*join_keys), max_candidates
    ).select(
        F.pmod(F.xxhash64(*DOC_KEY_COLUMNS), F.lit(4)),
        F.coalesce("marked", F.lit(0)),
        *FEATURE_COLUMNS,
    )
    dataset = np.array(sample.collect(), float).reshape(-1, 2 + len(FEATURE_COLUMNS))
    is_holdout = dataset[:, 0] == 0
    labels = dataset[:, 1]
    features = dataset[:, 2:]
    forest = fit_boosted_trees(features[~is_holdout], labels[~is_holdout], boosting)
    thresholds = {}
    for generator_id, generator in enumerate(CANDIDATE_GENERATORS):
        mask = is_holdout & (
            features[:, FEATURE_COLUMNS.index("generator")] == generator_id
        )
        threshold = _calibrate_threshold(
            forest.probability(features[mask]), labels[mask], min_precision
        )
        if threshold is not None:
            thresholds[generator.kind] = threshold
    return PiiDetector(forest, thresholds)


def find_personal_data(docs: DataFrame, detector: PiiDetector) -> DataFrame:
    """Return each row's ``doc_id`` and its detected PII ``spans``, ordered by position.

    A span has ``start`` and ``end`` (code points, end exclusive), ``kind``, ``certain`` and
    ``score``. Spans flagged ``certain`` passed a validation rule, score 1 and are always kept, even
    if they overlap. Any other span is kept if its score meets its kind's threshold and it covers a
    character that no earlier span does. Ties in position put ``certain`` spans first, then higher
    scores. A null or empty text has no spans. Rows are scanned independently, regardless of id.
    """
    spans = F.coalesce("spans", F.array()).alias("spans")
    return join_findings_to_ids(docs, _select_spans(docs, detector)).select(
        "doc_id", spans
    )


def redact_personal_data(docs: DataFrame, detector: PiiDetector) -> DataFrame:
    """Replace the spans from `find_personal_data` with tags such as ``<email>`` in every row.

    Overlapping spans produce one tag. A null text stays null, and other columns pass through.
    """
    text, spans = F.col("doc.text"), F.col("spans")
    redacted_text = F.when(spans.isNull(), text).otherwise(
        _replace_spans_with_tags(text, spans, F.col("reached"))
    )
    redacted_doc = F.col("doc").withField("text", redacted_text).alias("doc")
    return (
        join_findings_to_docs(docs, _select_spans(docs, detector))
        .select(redacted_doc)
        .select("doc.*")
    )


def _calibrate_threshold(
    scores: np.ndarray, labels: np.ndarray, min_precision: float
) -> float | None:
    """Return a score threshold that meets ``min_precision``, or None if there is none.

    It is the midpoint between the lowest qualifying score of a positive and the next lower score.
    """
    negated_scores, inverse = np.unique(-scores, return_inverse=True)
    n_positives = np.bincount(inverse, labels)
    meets_precision = (
        n_positives.cumsum() >= min_precision * np.bincount(inverse).cumsum()
    )
    valid_indices = np.flatnonzero(meets_precision & (n_positives > 0))
    if not len(valid_indices):
        return None
    return float(-np.append(negated_scores, 0)[valid_indices[-1] :][:2].mean())


def _select_spans(docs: DataFrame, detector: PiiDetector) -> DataFrame:
    """Return each document's ``spans`` and, per span, the max end of earlier spans (``reached``)."""
    certain, score = F.col("certain"), F.col("score")
    score_expr = F.when(certain, 1.0).otherwise(
        detector.forest.as_column(FEATURE_COLUMNS)
    )
    meets_threshold = any_of(
        (F.col("kind") == k) & (score >= t) for k, t in detector.thresholds.items()
    )
    sort_key = F.struct("start", -F.col("end"), ~certain, -score, "generator")
    preceding_window = (
        Window.partitionBy(*DOC_KEY_COLUMNS)
        .orderBy(sort_key)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    span = F.struct("start", "end", "kind", certain, score).alias("span")
    sorted_spans = F.sort_array(F.collect_list(F.struct(sort_key, span, "reached")))
    return stored(
        generate_candidates(docs)
        .withColumn("score", optimizer_barrier(score_expr))
        .filter(certain | meets_threshold)
        .withColumn(
            "reached", F.coalesce(F.max("end").over(preceding_window), F.lit(0))
        )
        .filter(certain | (F.col("end") > F.col("reached")))
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(
            sorted_spans["span"].alias("spans"),
            sorted_spans["reached"].alias("reached"),
        )
    )


def _replace_spans_with_tags(text: Column, spans: Column, prev_ends: Column) -> Column:
    # UTF-32 is fixed-width, so substrings can be located without scanning from the start.
    def build_redacted_text(utf32_bytes: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            data = utf32_bytes.substr(
                (4 * start + 1).cast("int"), (4 * (end - start)).cast("int")
            )
            # The decoder strips a leading BOM, so prepend one to preserve any BOM in the text.
            return F.decode(F.concat(F.lit(codecs.BOM_UTF32_BE), data), "UTF-32")

        def concat_prefix_and_tag(span: Column, prev_end: Column) -> Column:
            tagged = F.concat(
                slice_text(prev_end, span["start"]),
                F.lit("<"),
                span["kind"],
                F.lit(">"),
            )
            return F.when(span["start"] >= prev_end, tagged)

        suffix = slice_text(F.array_max(spans["end"]), F.length(text))
        return F.concat_ws(
            "", F.zip_with(spans, prev_ends, concat_prefix_and_tag), suffix
        )

    return let(F.encode(text, "UTF-32"), build_redacted_text)
