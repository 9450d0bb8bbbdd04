"""Train, evaluate and apply a classifier that detects random filler names."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowferry.functions.columns import named
from rowferry.operators.filler import FillerModel, fit_filler_model
from rowferry.storage import scratch

log = logging.getLogger(__name__)

LABEL_COLUMN = "is_filler"
# Labels whose key is a multiple of this value are held out from training for evaluation.
HOLDOUT_MODULUS = 5


class TrainedDetector(NamedTuple):
    """A trained model and its holdout accuracy, which is None if the holdout set is empty."""

    model: FillerModel
    n_held_out: int
    agreement: float | None


def train_detector(
    df: DataFrame, labels_df: DataFrame, key: str, column: str
) -> TrainedDetector:
    """Train on labelled rows with a non-null name and evaluate on the holdout set."""
    name_col = named(column)
    is_holdout = named(key) % HOLDOUT_MODULUS == 0
    with scratch(df.sparkSession) as scratch_dir:
        names_df = df.select(named(key), name_col).filter(name_col.isNotNull())
        labelled_df = scratch_dir.stage(
            names_df.join(labels_df.select(named(key), LABEL_COLUMN), key)
        ).read()
        model = fit_filler_model(labelled_df.filter(~is_holdout), column, LABEL_COLUMN)
        is_correct = ((model.score(name_col) >= 0.5) == F.col(LABEL_COLUMN)).cast("int")
        n_held_out, accuracy = (
            labelled_df.filter(is_holdout).agg(F.count("*"), F.avg(is_correct)).first()
        )
    log.info(
        "the filler model agrees with %s of %d held-out labels", accuracy, n_held_out
    )
    return TrainedDetector(model, n_held_out, accuracy)


def score_names(
    df: DataFrame, labels_df: DataFrame, key: str, column: str, model: FillerModel
) -> DataFrame:
    """Return the key, ``held_out``, ``filler_score`` and ``predicted_filler`` per non-null name."""
    holdout_df = labels_df.filter(named(key) % HOLDOUT_MODULUS == 0).select(
        named(key), F.lit(True).alias("held_out")
    )
    scored_df = df.filter(named(column).isNotNull()).select(
        named(key), model.score(named(column)).alias("filler_score")
    )
    return scored_df.join(holdout_df, key, "left").select(
        named(key),
        F.col("held_out").isNotNull().alias("held_out"),
        "filler_score",
        (F.col("filler_score") >= 0.5).alias("predicted_filler"),
    )
