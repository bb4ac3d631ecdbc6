"""Run the end-to-end pipeline, from a CSV folder to the dashboard exports."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from callsheet.files import Location
from callsheet.models.estimators import Estimator
from callsheet.models.training import DEFAULT_CANDIDATES
from callsheet.plans.build import build_warehouse
from callsheet.plans.export import export_relations
from callsheet.plans.load import load_folder
from callsheet.plans.score import score_warehouse
from callsheet.plans.train import train_model
from callsheet.plans.validate import Validation, validate_warehouse
from callsheet.policy import DEFAULT_POLICY, Policy

logger = logging.getLogger(__name__)

STAGES = ("load", "build", "train", "score", "validate", "export")


@dataclass(frozen=True)
class PipelineResult:
    """The load, validation and export reports. A report is None if its stage was skipped."""

    loaded: DataFrame | None
    validation: Validation | None
    exports: DataFrame


def run_collections_pipeline(
    spark: SparkSession,
    data_folder: Location,
    warehouse: Location,
    model_path: Location,
    export_folder: Location,
    *,
    start_at: str = STAGES[0],
    policy: Policy = DEFAULT_POLICY,
    candidates: Sequence[Estimator] = DEFAULT_CANDIDATES,
) -> PipelineResult:
    """Run the ``STAGES`` in order. A failed validation is reported and does not stop the export.

    Stages share only their persisted outputs, so an interrupted run can resume from any stage.
    """
    stages = STAGES[STAGES.index(start_at) :]
    load_report = validation = None
    if "load" in stages:
        load_report = load_folder(spark, data_folder, warehouse, declared_types=True)
    if "build" in stages:
        build_warehouse(spark, warehouse, warehouse, policy)
    if "train" in stages:
        train_model(spark, warehouse, model_path, candidates)
    if "score" in stages:
        score_warehouse(spark, warehouse, model_path, policy=policy)
    if "validate" in stages:
        validation = validate_warehouse(
            spark, warehouse, model_path, require_scores=True
        )
        if validation.passed:
            logger.info("Validation passed")
        else:
            logger.warning("Validation failed: %s", validation.faults)
    return PipelineResult(
        load_report, validation, export_relations(spark, warehouse, export_folder)
    )
