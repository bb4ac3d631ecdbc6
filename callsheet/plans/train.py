"""Train candidate models on the preferred available warehouse relation and save the champion."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from callsheet.files import Location, StoragePath
from callsheet.functions.expressions import literal
from callsheet.functions.frames import extend, project
from callsheet.models.estimators import Estimator
from callsheet.models.frames import (
    TARGET_COLUMNS,
    TrainingError,
    TrainingFrame,
    with_median_label,
)
from callsheet.models.metrics import METRICS, leaderboard
from callsheet.models.splits import TEST
from callsheet.models.training import (
    DEFAULT_CANDIDATES,
    ModelSelectionResult,
    select_champion,
)
from callsheet.operators.rules import LABEL
from callsheet.plans.catalog import FEATURES, RULE_QUEUE, RULE_SCORES, open_relations
from callsheet.schemas import APPLICATIONS
from callsheet.sources.staging import conform_to_schema

# In order of preference.
TRAINING_SOURCES = (FEATURES, RULE_QUEUE, RULE_SCORES, APPLICATIONS.name)


def resolve_training_source(
    relations: Mapping[str, DataFrame],
    exclude: Sequence[str] = (),
    *,
    split_by_date: bool = False,
) -> tuple[str, TrainingFrame]:
    """Return the name and training frame of the first existing relation in ``TRAINING_SOURCES``.

    Rule scores without a target column are labeled by thresholding at the median propensity.
    """
    name = next((name for name in TRAINING_SOURCES if name in relations), None)
    if name is None:
        raise TrainingError(
            f"None of the relations {', '.join(TRAINING_SOURCES)} exists."
        )
    df = relations[name]
    if name == APPLICATIONS.name:
        df = conform_to_schema(df, APPLICATIONS, complete=False)
    elif name == RULE_SCORES and not set(TARGET_COLUMNS) & set(
        map(str.lower, df.columns)
    ):
        df = with_median_label(df, "recovery_propensity", LABEL).drop("median")
    return name, TrainingFrame.of(df, exclude, split_by_date=split_by_date)


def train_model(
    spark: SparkSession,
    warehouse: Location,
    model_path: Location,
    candidates: Sequence[Estimator] = DEFAULT_CANDIDATES,
    exclude: Sequence[str] = (),
    *,
    split_by_date: bool = False,
) -> ModelSelectionResult:
    """Run model selection and save the champion with JSON metadata. A failed run saves nothing.

    ``exclude`` lists additional column names or wildcard patterns to omit from the features.
    """
    relations = open_relations(spark, warehouse)
    name, frame = resolve_training_source(
        relations, exclude, split_by_date=split_by_date
    )
    selection = select_champion(frame, candidates)
    champion = replace(
        selection.champion,
        metadata={"relation_name": name, **selection.champion.metadata},
    )
    champion.save(StoragePath(spark, model_path))
    return replace(selection, champion=champion)


def build_training_report(
    spark: SparkSession, selection: ModelSelectionResult
) -> DataFrame:
    """Return one row per candidate model with its training data summary and evaluation metrics."""
    metadata = selection.champion.metadata
    run_summary = {
        "relation_name": metadata["relation_name"],
        "target_column": metadata["target_column"],
        "feature_count": len(selection.champion.feature_columns),
        "train_rows": metadata["train_rows"],
        "test_rows": selection.split.side(TEST).rows.count(),
    }
    report = extend(
        leaderboard(spark, selection.evaluation),
        **{name: literal(value) for name, value in run_summary.items()},
    )
    return project(report, "model_name", *run_summary, *METRICS, "is_champion")
