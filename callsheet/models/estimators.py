"""Logistic regression and gradient-boosted tree estimators, trained with balanced class weights."""

from __future__ import annotations

from dataclasses import asdict, dataclass
from math import ceil, sqrt
from typing import Protocol

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.feature import ElementwiseProduct
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import col, expr

from callsheet.functions.expressions import literal, quoted
from callsheet.functions.frames import extend, project, create_small_df
from callsheet.models.bundle import FEATURE_VECTOR, Model
from callsheet.models.frames import TrainingError, TrainingFrame, balanced_class_weights
from callsheet.models.splits import SEED
from callsheet.operators.windows import ROWS_PER_TASK
from callsheet.scratch import enable_checkpoints, materialize

# Training runs hundreds of short stages, so datasets up to this size use only a few partitions.
SMALL_FIT_ROWS = 50_000
SMALL_FIT_PARTITIONS = 4


class Estimator(Protocol):
    """Interface for candidate recovery model estimators."""

    def fit(self, frame: TrainingFrame) -> Model:
        """Fit a model on all rows of the training frame."""


@dataclass(frozen=True)
class LogisticEstimator:
    """Interpretable candidate: L2-regularised logistic regression on standardised features.

    Minimises the weighted sum of log losses plus half the sum of squared coefficients.
    """

    max_iterations: int = 2_000
    tolerance: float = 1e-6
    partitions: int | None = None

    def fit(self, frame: TrainingFrame) -> Model:
        """Fit a model on all rows of the training frame."""
        moments = Summarizer.metrics("mean", "variance").summary(col(FEATURE_VECTOR))
        train_df, stats = _prepare_training_rows(
            frame, self.partitions, moments.alias("moments")
        )
        means, variances = (vector.toArray() for vector in stats.moments)
        scales = [
            std or 1.0 for std in ((variances * (1 - 1 / stats.size)) ** 0.5).tolist()
        ]
        # The intercept is not penalised, so centring the features would not change predictions.
        scaler = ElementwiseProduct(
            scalingVec=[1 / scale for scale in scales],
            inputCol=FEATURE_VECTOR,
            outputCol="scaled",
        )
        # MLlib averages the loss instead of summing it, so regParam is 1/n.
        regression = LogisticRegression(
            featuresCol="scaled",
            weightCol="weight",
            regParam=1 / stats.size,
            standardization=False,
            maxIter=self.max_iterations,
            tol=self.tolerance,
        )
        pipeline_model = PipelineModel(
            [scaler, regression.fit(scaler.transform(train_df))]
        )
        metadata = _training_metadata(frame, stats.size, self) | {
            "centers": means.tolist(),
            "scales": scales,
        }
        return Model(
            "logistic_regression", pipeline_model, frame.feature_columns, metadata
        )


@dataclass(frozen=True)
class BoostedTreesEstimator:
    """Nonlinear candidate: gradient-boosted trees with at most ``2 ** depth`` leaves each.

    MLlib samples rows per partition, so a given seed and partition count produce the same model
    regardless of cluster or input row order. The partition count defaults to ``fit_partitions``.
    """

    trees: int = 300
    learning_rate: float = 0.05
    depth: int = 5
    row_share: float = 0.85
    feature_share: float = 0.85
    seed: int = SEED
    partitions: int | None = None

    def fit(self, frame: TrainingFrame) -> Model:
        """Fit a model on all rows of the training frame."""
        train_df, stats = _prepare_training_rows(frame, self.partitions)
        classifier = GBTClassifier(
            weightCol="weight",
            maxIter=self.trees,
            stepSize=self.learning_rate,
            maxDepth=self.depth,
            subsamplingRate=self.row_share,
            featureSubsetStrategy=str(self.feature_share),
            seed=self.seed,
        )
        metadata = _training_metadata(frame, stats.size, self)
        return Model(
            "boosted_trees", classifier.fit(train_df), frame.feature_columns, metadata
        )


def logistic_coefficients(spark: SparkSession, model: Model) -> DataFrame:
    """Return each feature's mean, population stddev and coefficient, followed by the intercept."""
    _, regression = model.transformer.stages
    scaling = model.metadata["centers"], model.metadata["scales"]
    coefficients = regression.coefficients.toArray().tolist()
    terms = list(zip(model.feature_columns, *scaling, coefficients, strict=True))
    centered_intercept = regression.intercept + sum(
        mean / scale * coef for _, mean, scale, coef in terms
    )
    return create_small_df(
        spark,
        "term string, center double, scale double, coefficient double",
        [*terms, ("intercept", 0.0, 1.0, centered_intercept)],
    )


def fit_partitions(row_count: int) -> int:
    """Return the partition count for training on ``row_count`` rows, regardless of cluster size.

    More partitions shorten each stage but add statistics to merge, so the optimum grows with the
    square root of the row count. Partitions are capped at roughly ``ROWS_PER_TASK`` rows.
    """
    sqrt_partitions = SMALL_FIT_PARTITIONS * ceil(sqrt(row_count / SMALL_FIT_ROWS))
    return max(SMALL_FIT_PARTITIONS, sqrt_partitions, ceil(row_count / ROWS_PER_TASK))


def _prepare_training_rows(
    frame: TrainingFrame, num_partitions: int | None, *extra_aggs: Column
) -> tuple[DataFrame, Row]:
    """Return the weighted MLlib input, plus its ``size`` and ``extra_aggs`` computed in one pass.

    Rows are partitioned and sorted by a content hash, then checkpointed. This keeps the lineage
    short for every training stage and lets Spark reread partitions after an executor is lost.
    Boosting checkpoints its intermediate predictions in the same directory.
    """
    if not frame.feature_columns:
        raise TrainingError("There are no numeric features.")
    enable_checkpoints(frame.rows.sparkSession)
    features_expr = f"array({', '.join(map(quoted, frame.feature_columns))})"
    label_expr = f"double({quoted(frame.target_column)})"
    df = project(
        frame.rows, id=quoted(frame.id_column), label=label_expr, values=features_expr
    )
    if num_partitions is None:
        df = materialize(df)
        num_partitions = fit_partitions(df.count())
    partitioned_df = (
        extend(df, content="xxhash64(id, label, values)")
        .repartition(num_partitions, "content")
        .sortWithinPartitions("content")
        .select("label", array_to_vector(col("values")).alias(FEATURE_VECTOR))
        .checkpoint()
    )
    count_exprs = (
        "count(*) as size",
        "count_if(label = 0) as zeros",
        "count_if(label = 1) as ones",
    )
    stats = partitioned_df.agg(*map(expr, count_exprs), *extra_aggs).first()
    if not (stats.zeros and stats.ones and stats.zeros + stats.ones == stats.size):
        raise TrainingError(f"{frame.target_column} must hold the two classes 0 and 1.")
    weights = balanced_class_weights({0: stats.zeros, 1: stats.ones})
    weight_expr = f"if(label = 1, {literal(weights[1])}, {literal(weights[0])})"
    return extend(partitioned_df, weight=weight_expr), stats


def _training_metadata(
    frame: TrainingFrame, row_count: int, estimator: Estimator
) -> dict[str, object]:
    return {
        "target_column": frame.target_column,
        "id_column": frame.id_column,
        "train_rows": row_count,
        "settings": asdict(estimator),
    }
