"""Train on observed on-time payments after a point-in-time snapshot, and test on a later one."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from callsheet.files import Location, StoragePath
from callsheet.functions.expressions import literal
from callsheet.functions.frames import extend, lookup_join, union_all
from callsheet.models.bundle import SCORE, Model
from callsheet.models.estimators import Estimator, LogisticEstimator
from callsheet.models.frames import MedianImputer, TrainingFrame
from callsheet.models.metrics import compare_scores, write_report
from callsheet.models.splits import TEST, TRAIN
from callsheet.operators.hindsight import (
    PAID_ON_TIME,
    filter_point_in_time,
    on_time_payment_labels,
)
from callsheet.plans.portfolio import MART_INPUTS, Portfolio
from callsheet.schemas import CUSTOMER_ID, PAYMENTS
from callsheet.scratch import materialize
from callsheet.session import run_concurrently

REPORT_FILE = "metrics.json"

# Bureau rows hold an account's current state regardless of its opening date, leaking future data.
_LEAKY_FEATURE_PATTERNS = ("bureau_*",)


def train_on_outcomes(
    spark: SparkSession,
    staging: Location,
    model_path: Location,
    train_day: int = -360,
    test_day: int = -180,
    horizon_days: int = 180,
    estimator: Estimator = LogisticEstimator(),
) -> DataFrame:
    """Train a model that imputes nulls with its training medians, and save it with test metrics.

    Returns the accounts of both snapshots with their ``split``, label, imputed features, and the
    score that the saved model produced from the unimputed rows.
    """
    tables = Portfolio.at(spark, staging).open(*MART_INPUTS)
    cutoff_days = {TRAIN: train_day, TEST: test_day}

    def build_snapshot(split: str) -> DataFrame:
        features = Portfolio(
            spark, filter_point_in_time(tables, cutoff_days[split])
        ).mart_model_features
        labels = on_time_payment_labels(
            tables[PAYMENTS.name], cutoff_days[split], horizon_days
        )
        labeled_df = lookup_join(features, labels, CUSTOMER_ID, "inner")
        return materialize(extend(labeled_df, split=literal(split)))

    train_df, test_df = run_concurrently(spark, build_snapshot, cutoff_days)
    feature_columns = TrainingFrame.of(
        train_df, (*_LEAKY_FEATURE_PATTERNS, PAID_ON_TIME)
    ).feature_columns
    imputer = MedianImputer.fit(train_df, feature_columns)
    fitted = estimator.fit(
        TrainingFrame(
            imputer.transform(train_df), CUSTOMER_ID, PAID_ON_TIME, feature_columns
        )
    )
    path = StoragePath(spark, model_path)
    replace(fitted, fill_values=imputer.fill_values).save(path)

    model = Model.load(path)
    evaluation = compare_scores(model.score(test_df), {model.name: SCORE}, PAID_ON_TIME)
    write_report(evaluation, path / REPORT_FILE)
    return MedianImputer(model.fill_values).transform(
        model.score(union_all([train_df, test_df]))
    )
