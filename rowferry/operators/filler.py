"""Classify names as random filler or real entries, using a model trained on labelled rows.

Each name is represented by a few coarse categorical features of its spelling. Labelled rows are
counted per feature combination, of which there are only hundreds, and a logistic regression is
fitted to those counts. Scoring is a native column expression, so it adds no join or UDF to a scan.
"""

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowferry.functions.columns import named
from rowferry.storage import checkpointed

_VOWELS = "aeiouyAEIOUY"
_REGULARISATION = 1e-3


def _categorical_features(name: Column) -> list[tuple[Column, int]]:
    """Return each feature as a pair of its zero-based level and its number of levels."""
    length = F.length(name)
    n_vowels = length - F.length(F.translate(name, _VOWELS, ""))
    n_inner_capitals = F.regexp_count(name, F.lit(r"(?<=[A-Za-z])[A-Z]"))
    casing = (
        F.when(~name.rlike(r"\A[A-Za-z]+\z"), 0)
        .when(name.rlike(r"\A[A-Z][a-z]+\z"), 1)
        .when(name.rlike(r"\A[A-Z]+\z"), 2)
        .when(n_inner_capitals == 0, 3)
        .otherwise(4)
    )
    return [
        (F.least(length, F.lit(9)), 10),
        (casing, 5),
        (F.floor(5 * n_vowels / F.greatest(length, F.lit(1))).cast("int"), 6),
    ]


@dataclass(frozen=True)
class FillerModel:
    """A logistic model of filler: the log odds are an intercept plus each feature's level weight."""

    intercept: float
    weights: list[list[float]]

    def score(self, name: Column) -> Column:
        """Return the probability, from 0 to 1, that a non-null name is filler."""
        log_odds = F.lit(self.intercept)
        for (level, _), weights in zip(_categorical_features(name), self.weights):
            log_odds += F.get(F.lit(weights), level)
        return 1 / (1 + F.exp(-log_odds))


def fit_filler_model(training_df: DataFrame, column: str, label: str) -> FillerModel:
    """Fit a model that predicts the boolean ``label`` from the non-null names in ``column``.

    Training requires both classes. Otherwise the model is constant: it classifies every name as
    filler if all labels are filler, and as real if not.
    """
    features = _categorical_features(named(column))
    feature_names = [f"trait_{index}" for index in range(len(features))]
    feature_counts = training_df.groupBy(
        named(label).cast("double").alias("label"),
        *(level.alias(name) for (level, _), name in zip(features, feature_names)),
    ).agg(F.count("*").alias("weight"))
    feature_counts = checkpointed(feature_counts)
    [(min_label, max_label)] = feature_counts.agg(
        F.min("label"), F.max("label")
    ).collect()
    if min_label == max_label:
        return FillerModel(intercept=1.0 if max_label else -1.0, weights=[])

    indicators = [
        (F.col(name) == level).cast("double")
        for name, (_, n_levels) in zip(feature_names, features)
        for level in range(n_levels)
    ]
    regression = LogisticRegression(
        weightCol="weight", regParam=_REGULARISATION, tol=1e-4
    )
    model = regression.fit(
        feature_counts.withColumn("features", array_to_vector(F.array(*indicators)))
    )
    coefficients = iter(model.coefficients.toArray().tolist())
    weights = [
        [next(coefficients) for _ in range(n_levels)] for _, n_levels in features
    ]
    return FillerModel(model.intercept, weights)
