"""Tests for the two queries that fit all 300 trees, using a sample of over 2,000 accounts."""

from __future__ import annotations

import math

import pytest

from callsheet.models.estimators import BoostedTreesEstimator
from callsheet.models.metrics import compute_metrics
from callsheet.queries import training
from callsheet.session import run_concurrently
from tests.support import collect_by_key, get_sample_data_dir


@pytest.fixture(scope="module")
def trained(spark):
    """Run both queries concurrently and return their results and the fitted boosted models."""
    models = []
    original_fit = BoostedTreesEstimator.fit

    def recording_fit(*args):
        models.append(model := original_fit(*args))
        return model

    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(BoostedTreesEstimator, "fit", recording_fit)
        queries = (training.boosted_model, training.model_training)
        return (
            *run_concurrently(
                spark, lambda query: query(spark, get_sample_data_dir("sf0.1")), queries
            ),
            models,
        )


def test_both_queries_fit_full_ensemble(trained):
    *_, models = trained
    assert len(models) == 2
    for ensemble in (model.transformer for model in models):
        assert (ensemble.getNumTrees, ensemble.numFeatures) == (300, 83)
        assert (ensemble.getStepSize(), ensemble.getMaxDepth(), ensemble.getSeed()) == (
            0.05,
            5,
            42,
        )
        assert (
            ensemble.getSubsamplingRate()
            == float(ensemble.getFeatureSubsetStrategy())
            == 0.85
        )


def test_boosted_model_has_high_roc_auc_on_test_split(trained):
    scored_df, *_ = trained
    assert (
        scored_df.filter("model_score between 0 and 1").count()
        == scored_df.count()
        > 2_000
    )
    assert compute_metrics(scored_df.filter("split = 'test'")).first().roc_auc >= 0.95


def test_model_selection_picks_one_champion_with_20_percent_holdout(trained):
    scored_df, report_df, _ = trained
    row_count = scored_df.count()
    rows_by_model = collect_by_key(report_df, "model_name")
    assert list(rows_by_model) == ["logistic_regression", "boosted_trees"]
    for row in rows_by_model.values():
        assert (row["relation_name"], row["feature_count"]) == (
            "mart_model_features",
            83,
        )
        assert (
            row["test_rows"]
            == row_count - row["train_rows"]
            == math.ceil(row_count / 5)
        )
        assert row["roc_auc"] >= 0.9
    best = max(rows_by_model.values(), key=lambda row: row["pr_auc"])
    assert [row for row in rows_by_model.values() if row["is_champion"]] == [best]
