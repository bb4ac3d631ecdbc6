"""Model selection: train candidates on the same split and pick the best on the holdout set."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from callsheet.models.bundle import SCORE, Model
from callsheet.models.estimators import (
    BoostedTreesEstimator,
    Estimator,
    LogisticEstimator,
)
from callsheet.models.frames import TrainingFrame
from callsheet.models.metrics import Evaluation, champion, compare_scores
from callsheet.models.splits import TEST, TRAIN, Split, holdout_split
from callsheet.session import run_concurrently

logger = logging.getLogger(__name__)

# Order matters: ties go to the earlier candidate.
DEFAULT_CANDIDATES = (LogisticEstimator(), BoostedTreesEstimator())


@dataclass(frozen=True)
class ModelSelectionResult:
    """The train/test split, each candidate's test metrics and the champion model."""

    split: Split
    evaluation: Evaluation
    champion: Model

    def scored_rows(self) -> DataFrame:
        """Score the training and test rows with the champion model."""
        return self.champion.score(self.split.rows)


def select_champion(
    frame: TrainingFrame, candidates: Sequence[Estimator] = DEFAULT_CANDIDATES
) -> ModelSelectionResult:
    """Fit each candidate on the training set and select the best on the test set.

    The champion is not refitted, so its metrics describe the exact model that is returned.
    """
    split = holdout_split(frame)
    train_frame = split.side(TRAIN)
    models = run_concurrently(
        frame.rows.sparkSession,
        lambda estimator: estimator.fit(train_frame),
        candidates,
    )

    test_df = split.side(TEST).rows
    score_columns = {
        model.name: f"_score_{index}" for index, model in enumerate(models)
    }
    if len(score_columns) < len(models):
        raise ValueError("Each candidate needs a name of its own.")
    for model in models:
        test_df = model.score(test_df).withColumnRenamed(
            SCORE, score_columns[model.name]
        )
    evaluation = compare_scores(
        test_df, score_columns, frame.target_column, frame.id_column
    )
    logger.info("Metrics on the %s holdout: %s", split.method, evaluation)

    best_model = next(model for model in models if model.name == champion(evaluation))
    metadata = {
        **best_model.metadata,
        "split_method": split.method,
        "evaluation": evaluation,
    }
    return ModelSelectionResult(
        split, evaluation, replace(best_model, metadata=metadata)
    )
