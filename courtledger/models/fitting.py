"""Shared model fitting utilities: feature vectors, model persistence and evaluation reports."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtledger.schemas import Field, Table, typed_fields
from courtledger.sources.commits import write_export
from courtledger.sources.landed import inline_table

EVALUATION_TABLE = Table(
    "evaluation",
    (
        Field("metric"),
        Field("rows", "bigint"),
        *typed_fields("model baseline", "double"),
        Field("model_path"),
    ),
)
ANCHOR_WEIGHT = 1e-3
MAX_ITERATIONS = 300

log = logging.getLogger(__name__)


def feature_vector(features: Sequence[Column | str]) -> Column:
    return array_to_vector(F.array(*features).cast("array<double>")).alias("features")


def with_anchors(
    train_df: DataFrame, labels: Sequence[float], n_features: int
) -> DataFrame:
    """Select ``label`` and ``features``, add a ``weight`` column and append one anchor row per label.

    An anchor is a synthetic example with all-zero features and negligible weight. It keeps the fit well defined
    when a new league has no training rows yet, or none with that label.
    """
    anchors = train_df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(labels))),
        feature_vector([F.lit(0.0)] * n_features),
        F.lit(ANCHOR_WEIGHT),
    )
    return train_df.select("label", "features", F.lit(1.0).alias("weight")).union(
        anchors
    )


def warn_if_not_converged(
    model_name: str, iterations: int, max_iterations: int
) -> None:
    if iterations >= max_iterations:
        log.warning(
            "%s has not converged after %d iterations; allow more for a better fit",
            model_name,
            iterations,
        )


class SavedModel:
    """Fits a model, saves it under a unique name in ``folder``, and scores with the reloaded copy."""

    def __init__(self, estimator: Estimator, train_df: DataFrame, folder: str):
        self.folder = folder
        self.path = f"{folder}/model-{uuid.uuid4().hex}"
        fitted = estimator.fit(train_df)
        warn_if_not_converged(
            type(estimator).__name__,
            fitted.summary.totalIterations,
            estimator.getMaxIter(),
        )
        fitted.save(self.path)
        self.model = type(fitted).load(self.path)

    def score(self, examples: DataFrame) -> DataFrame:
        return self.model.transform(examples)

    def report(
        self,
        holdout_df: DataFrame,
        metric_name: str,
        model_metric: Column,
        baseline_metric: Column,
    ) -> None:
        """Log the mean of a per-row metric for this model and a baseline, and export it alongside the model."""
        n_rows, model_mean, baseline_mean = holdout_df.agg(
            F.count("*"), F.avg(model_metric), F.avg(baseline_metric)
        ).first()
        log.info(
            "%s on %d held-out rows: %s, baseline %s",
            metric_name,
            n_rows,
            model_mean,
            baseline_mean,
        )
        report = inline_table(
            holdout_df.sparkSession,
            [(metric_name, n_rows, model_mean, baseline_mean, self.path)],
            EVALUATION_TABLE,
        )
        write_export(report, f"{self.folder}/{EVALUATION_TABLE.name}", "json")
