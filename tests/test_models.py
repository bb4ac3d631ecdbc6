"""Tests for training frames, splits, metrics, estimators, model bundles and scoring."""

from __future__ import annotations

import json
import math
from collections import Counter
from dataclasses import replace
from datetime import datetime, timedelta, timezone

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier, LinearSVC
from pyspark.ml.feature import VectorAssembler

from callsheet.files import StoragePath
from callsheet.functions.frames import extend, project
from callsheet.models import splits
from callsheet.models.bundle import Model
from callsheet.models.estimators import (
    BoostedTreesEstimator,
    LogisticEstimator,
    logistic_coefficients,
)
from callsheet.models.frames import (
    LABEL_SOURCE_PATTERNS,
    MedianImputer,
    TrainingError,
    TrainingFrame,
)
from callsheet.models.metrics import METRICS, champion, compute_metrics
from callsheet.models.scorecard import Scorecard
from callsheet.models.scoring import score_accounts
from callsheet.models.training import select_champion
from callsheet.plans.outcomes import REPORT_FILE, train_on_outcomes
from callsheet.plans.portfolio import Portfolio
from callsheet.queries import planning, training
from tests import portfolios
from tests.support import (
    assert_same_rows,
    frame,
    collect_by_key,
    records,
    run_duckdb_sql,
    get_sample_data_dir,
    write_staging,
)

SCORECARD = Scorecard(
    "card", intercept=0.0, weights={"a": 1.0, "b": 10.0, "absent": 5.0}
)
SPLIT_NAMES = (splits.TRAIN, splits.TEST)


def sigmoid(margin):
    return np.exp(-np.logaddexp(0, -margin))


class ReferenceLogisticRegression:
    """Class-weighted, L2-regularized logistic regression solved with Newton's method."""

    def __init__(self, values, labels):
        self.center = values.mean(axis=0)
        self.scale = np.where(np.ptp(values, axis=0) > 0, values.std(axis=0), 1.0)
        self.design = self._design(values)
        self.labels = labels
        self.weights = len(labels) / (2 * np.bincount(labels))[labels]
        self.penalised = np.append(np.ones(values.shape[1]), 0.0)
        self.terms = np.zeros_like(self.penalised)
        for _ in range(50):
            probs = sigmoid(self.design @ self.terms)
            gradient = (
                self.design.T @ (self.weights * (probs - labels))
                + self.penalised * self.terms
            )
            hessian = (self.design.T * self.weights * probs * (1 - probs)) @ self.design
            self.terms -= np.linalg.solve(hessian + np.diag(self.penalised), gradient)

    def _design(self, values):
        return np.column_stack(
            [(values - self.center) / self.scale, np.ones(len(values))]
        )

    def objective(self, coefficients):
        losses = np.logaddexp(0, (1 - 2 * self.labels) * (self.design @ coefficients))
        return (
            self.weights @ losses + (self.penalised * coefficients) @ coefficients / 2
        )

    def scores(self, values):
        return sigmoid(self._design(values) @ self.terms)


def to_feature_matrix(rows, columns):
    return np.array([[row[name] for name in columns] for row in rows])


def assert_metrics_report(report_path, test_df, **metric_kwargs):
    expected = (
        compute_metrics(test_df, **metric_kwargs).select(*METRICS).first().asDict()
    )
    assert json.loads(report_path.read_text()) == {
        "logistic_regression": pytest.approx(expected)
    }


def make_training_frame(spark, num_rows, target, **features):
    return TrainingFrame.of(
        project(spark.range(num_rows), sk_id_curr="id", target=target, **features)
    )


def test_training_frame_keeps_finite_numeric_features_and_drops_leaky_columns(spark):
    schema = (
        "SK_ID_CURR bigint, note string, a double, ok boolean, priority_score_baseline double,"
        " secret_1 double, Target bigint"
    )
    rows = [
        (1, "x", math.nan, True, 1.0, 1.0, None),
        (None, "y", -math.inf, None, 1.0, 1.0, 1),
    ]
    dataset = TrainingFrame.of(frame(spark, schema, rows), exclude=["secret_*"])
    assert (dataset.id_column, dataset.target_column) == ("SK_ID_CURR", "Target")
    assert dataset.feature_columns == ("a", "ok")
    assert [tuple(row) for row in dataset.rows.collect()] == [
        (1, 0, 0.0, 1.0),
        (None, 1, 0.0, 0.0),
    ]
    with pytest.raises(TrainingError, match="target"):
        TrainingFrame.of(spark.range(1))


def test_feature_mart_has_83_features_and_62_without_label_sources(spark, worked):
    features_df = Portfolio.at(spark, worked).mart_model_features
    assert len(TrainingFrame.of(features_df).feature_columns) == 83
    assert (
        len(TrainingFrame.of(features_df, LABEL_SOURCE_PATTERNS).feature_columns) == 62
    )


def test_imputes_missing_values_with_median(spark):
    df = frame(
        spark,
        "a double, b double",
        [(a, None) for a in (1.0, 2.0, 3.0, 10.0, math.inf)],
    )
    imputed_df = MedianImputer.fit(df, ["a", "b"]).transform(df)
    assert records(imputed_df)[-1] == {"a": 2.5, "b": 0.0}


@pytest.mark.parametrize("target", ["1", "id % 3", "id % 2 * 7"])
def test_training_requires_binary_labels_with_both_classes(spark, target):
    with pytest.raises(TrainingError):
        select_champion(
            make_training_frame(spark, 30, target, a="id"), [LogisticEstimator()]
        )


@pytest.mark.parametrize(("size", "positives"), [(1, 1), (6, 1), (11, 5), (203, 61)])
def test_stratified_split_preserves_class_proportions(
    spark, tiny_slices, size, positives
):
    rows = records(
        splits.stratified(make_training_frame(spark, size, f"id < {positives}")).rows
    )
    assert sorted(row["sk_id_curr"] for row in rows) == list(range(size))
    test_counts = Counter(row["target"] for row in rows if row["split"] == "test")
    assert test_counts.total() == math.ceil(size / 5)
    assert abs(test_counts[1] - positives / size * test_counts.total()) < 1


def test_stratified_split_is_random_but_independent_of_row_order_and_partitioning(
    spark, tiny_slices
):
    rows = [(None if n % 4 == 0 else n // 3, n % 2, float(n)) for n in range(300)]

    def get_test_values(input_rows, num_partitions, seed=splits.SEED):
        source_df = frame(
            spark, "sk_id_curr bigint, target bigint, a double", input_rows
        )
        split = splits.stratified(
            TrainingFrame.of(source_df.repartition(num_partitions)), seed
        )
        return sorted(row["a"] for row in records(split.side(splits.TEST).rows))

    test_values = get_test_values(rows, 1)
    assert (
        test_values
        == get_test_values(rows[::-1], 5)
        != get_test_values(rows, 1, seed=1)
    )
    assert 20 < sum(a < 150 for a in test_values) < 40


@pytest.mark.parametrize(
    "time",
    [
        {"month_index": "-id"},
        {"as_of_date": "date_sub('2021-01-09', int(id))"},
        {"snapshot_date": "timestamp_micros(1000 - id)"},
    ],
)
def test_time_split_holds_out_latest_rows(spark, time):
    df = project(spark.range(23), sk_id_curr="id", target="id % 2", **time)
    assert TrainingFrame.of(df).time_column == (
        "month_index" if "month_index" in time else None
    )
    split = splits.holdout_split(TrainingFrame.of(df, split_by_date=True))
    assert split.method == "time"
    assert sorted(collect_by_key(split.side(splits.TEST).rows, "sk_id_curr")) == [
        0,
        1,
        2,
        3,
        4,
    ]


def test_time_split_falls_back_to_stratified_when_a_split_has_one_class(spark):
    split = splits.holdout_split(
        make_training_frame(spark, 20, "id < 10", month_index="id")
    )
    assert split.method == "stratified"
    assert split.side(splits.TEST).class_sizes() == {0: 2, 1: 2}


@pytest.mark.parametrize(
    ("labels", "expected"),
    [
        ([1, 0, 1, 0, 1, 0], (6, 3, 13 / 18, 34 / 45, 0.225, 1 / 3, 2)),
        ([0, 0], (2, 0, None, 0, 0.725, 0, 0)),
        ([1, 1], (2, 2, None, 1, 0.025, 0.5, 1)),
        ([], (0, 0, None, None, None, None, None)),
    ],
)
def test_metrics_match_hand_computed_values(spark, labels, expected):
    rows = zip(range(6), [0.9, 0.8, 0.8, 0.4, 0.3, 0.1], labels)
    schema = "sk_id_curr bigint, model_score double, proxy_recovery_label bigint"
    assert tuple(compute_metrics(frame(spark, schema, rows)).first()) == pytest.approx(
        expected
    )


def test_champion_is_selected_by_pr_auc_only_and_first_wins_ties():
    assert (
        champion({"a": {"pr_auc": 0.3}, "b": {"pr_auc": 0.1 + 0.2, "roc_auc": 1.0}})
        == "a"
    )
    assert (
        champion({"a": {"pr_auc": 0.3, "roc_auc": 1.0}, "b": {"pr_auc": 0.31}}) == "b"
    )


def test_logistic_coefficients_match_reference_on_small_dataset(spark):
    dataset = make_training_frame(
        spark, 12, "id % 4 = 0 or id > 9", a="id * 1000", b="id % 3", constant="0.1D"
    )
    rows = records(dataset.rows)
    reference = ReferenceLogisticRegression(
        to_feature_matrix(rows, dataset.feature_columns),
        to_feature_matrix(rows, ["target"])[:, 0],
    )
    terms = records(logistic_coefficients(spark, LogisticEstimator().fit(dataset)))
    assert [term["coefficient"] for term in terms] == pytest.approx(
        reference.terms, abs=1e-4
    )
    assert [term["center"] for term in terms] == pytest.approx([*reference.center, 0])
    assert [term["scale"] for term in terms] == pytest.approx([*reference.scale, 1])


def test_logistic_model_converges_to_near_optimal_loss_on_portfolio(spark, messy):
    terms = records(training.logistic_model(spark, messy))
    rows = run_duckdb_sql(training.TRAINING_FRAME_SQL, messy).to_pylist()
    feature_cols = [term["term"] for term in terms[:-1]]
    reference = ReferenceLogisticRegression(
        to_feature_matrix(rows, feature_cols),
        to_feature_matrix(rows, ["proxy_recovery_label"])[:, 0],
    )
    assert [term["scale"] for term in terms[:-1]] == pytest.approx(reference.scale)
    loss = reference.objective(np.array([term["coefficient"] for term in terms]))
    assert loss <= 1.0001 * reference.objective(reference.terms)


def test_holdout_rows_do_not_leak_into_training(spark, messy):
    dataset = TrainingFrame.of(
        Portfolio.at(spark, messy).mart_model_features, LABEL_SOURCE_PATTERNS
    )
    rows = records(select_champion(dataset, [LogisticEstimator()]).scored_rows())
    train_rows = [row for row in rows if row["split"] == "train"]
    labels = to_feature_matrix(train_rows, [dataset.target_column])[:, 0]
    reference = ReferenceLogisticRegression(
        to_feature_matrix(train_rows, dataset.feature_columns), labels
    )
    expected = reference.scores(to_feature_matrix(rows, dataset.feature_columns))
    assert [row["model_score"] for row in rows] == pytest.approx(expected, abs=0.005)


def test_boosted_trees_outperform_logistic_regression_on_nonlinear_data(
    spark, tmp_path
):
    dataset = make_training_frame(
        spark, 600, "abs(id % 20 - 10) < 4 and id % 7 > 1", a="id % 20", b="id % 7"
    )
    selection = select_champion(
        dataset, [LogisticEstimator(), BoostedTreesEstimator(trees=5)]
    )
    assert selection.champion.name == "boosted_trees"
    assert selection.evaluation["boosted_trees"]["roc_auc"] > 0.99
    assert selection.evaluation["logistic_regression"]["roc_auc"] < 0.9

    selection.champion.save(StoragePath(spark, tmp_path))
    reloaded = Model.load(StoragePath(spark, tmp_path))
    assert reloaded.metadata["evaluation"] == selection.evaluation
    assert_same_rows(
        records(reloaded.score(selection.split.rows)), records(selection.scored_rows())
    )


def test_boosted_trees_are_deterministic_across_row_order_and_partitioning(spark):
    dataset = make_training_frame(
        spark, 300, "hash(id) % 3 = 0", a="id % 20", b="id % 7"
    )
    shuffled = replace(
        dataset, rows=dataset.rows.repartition(7).sortWithinPartitions("b")
    )
    first, second = (
        BoostedTreesEstimator(trees=3, partitions=2).fit(data)
        for data in (dataset, shuffled)
    )
    assert first.metadata["settings"]["partitions"] == 2
    assert_same_rows(
        records(first.score(dataset.rows)), records(second.score(dataset.rows))
    )


@pytest.mark.parametrize(
    ("size", "given", "tasks"),
    [(300, {}, 4), (60_000, {}, 8), (60_000, {"partitions": 3}, 3)],
)
def test_training_partitions_scale_with_row_count(
    spark, monkeypatch, size, given, tasks
):
    fit_calls, original_fit = [], GBTClassifier.fit

    def recording_fit(classifier, df):
        fit_calls.append((df.count(), df.rdd.getNumPartitions()))
        return original_fit(classifier, df)

    monkeypatch.setattr(GBTClassifier, "fit", recording_fit)
    BoostedTreesEstimator(trees=1, **given).fit(
        make_training_frame(spark, size, "id % 20 < 5", a="id % 20")
    )
    assert fit_calls == [(size, tasks)]


def test_logistic_bundle_roundtrip_preserves_scores(spark, messy):
    rows = records(training.model_bundle_roundtrip(spark, messy))
    assert all(abs(row["fitted_score"] - row["reloaded_score"]) < 1e-12 for row in rows)
    model_metadata = {(row["model_name"], row["feature_count"]) for row in rows}
    assert model_metadata == {("logistic_regression", 83)}


def test_fallback_trains_on_raw_applications_and_scores_new_ones(spark, messy):
    rows = records(training.fallback_training(spark, messy))
    split_counts = Counter(row["split"] for row in rows)
    assert (
        split_counts["new"] == run_duckdb_sql("from application_test", messy).num_rows
    )
    assert (
        split_counts["train"] + split_counts["test"]
        == run_duckdb_sql("from application_train", messy).num_rows
    )
    assert all((row["target"] is None) == (row["split"] == "new") for row in rows)
    assert all(0 < row["model_score"] < 1 for row in rows)


def test_fallback_model_scores_match_reference(spark, tmp_path):
    rows = portfolios.messy()["application_train"]
    rows = [{**row, "sk_id_curr": index} for index, row in enumerate(rows)]
    staging = write_staging(tmp_path, {"application_train": rows})
    scored_by_id = collect_by_key(
        training.fallback_training(spark, staging), "sk_id_curr"
    )
    table = run_duckdb_sql(training.RAW_TRAINING_FRAME_SQL, staging)
    _, target_col, *feature_cols = table.column_names
    rows = [row | scored_by_id[row["sk_id_curr"]] for row in table.to_pylist()]
    train_rows = [row for row in rows if row["split"] == "train"]
    reference = ReferenceLogisticRegression(
        to_feature_matrix(train_rows, feature_cols),
        to_feature_matrix(train_rows, [target_col])[:, 0],
    )
    expected = reference.scores(to_feature_matrix(rows, feature_cols))
    assert [row["model_score"] for row in rows] == pytest.approx(expected, abs=0.01)


def test_leak_free_training_uses_stratified_split_and_reports_metrics(
    spark, messy, tmp_path
):
    scored_df = training.leak_free_training(
        spark, messy, report=tmp_path / "metrics.json"
    )
    assert_metrics_report(tmp_path / "metrics.json", scored_df.where("split = 'test'"))
    split_df = training.stratified_split(spark, messy)
    assert_same_rows(records(scored_df.drop("model_score")), records(split_df))


def test_saved_outcome_model_imputes_with_training_medians(spark, tmp_path):
    sample_dir = get_sample_data_dir("sf0.01")

    def build_snapshot(day):
        return run_duckdb_sql(
            f"""
            select * exclude (proxy_recovery_label)
            from ({planning.KNOWN_BEFORE_SQL.format(day=day)} {training.MODEL_FEATURES_SQL})
            join (
                select sk_id_curr,
                       min(if(days_entry_payment <= days_instalment, 1, 0)) as paid_on_time
                from installments_payments
                where days_instalment >= {day} and days_instalment < {day + 180}
                group by sk_id_curr
            ) using (sk_id_curr)
            """,
            sample_dir,
        ).to_pandas()

    snapshots = {"train": build_snapshot(-360), "test": build_snapshot(-180)}
    feature_cols = [
        name
        for name in snapshots["train"].columns[1:-1]
        if not name.startswith("bureau_")
    ]
    medians = snapshots["train"][feature_cols].median().fillna(0)
    snapshots = {
        split_name: pdf.fillna(medians) for split_name, pdf in snapshots.items()
    }
    reference = ReferenceLogisticRegression(
        snapshots["train"][feature_cols].to_numpy(),
        snapshots["train"].paid_on_time.to_numpy(),
    )

    scored_df = train_on_outcomes(spark, sample_dir, tmp_path)
    assert Model.load(StoragePath(spark, tmp_path)).fill_values == pytest.approx(
        dict(medians)
    )
    assert len(feature_cols) == 66
    output_cols = ["sk_id_curr", "paid_on_time", "customer_employment_years"]
    for split_name, pdf in snapshots.items():
        expected = np.column_stack(
            [pdf[output_cols], reference.scores(pdf[feature_cols].to_numpy())]
        )
        actual = to_feature_matrix(
            records(scored_df.where(f"split = '{split_name}'")),
            [*output_cols, "model_score"],
        )
        assert np.allclose(
            sorted(actual.tolist()), sorted(expected.tolist()), rtol=0, atol=0.01
        )
    assert_metrics_report(
        tmp_path / REPORT_FILE, scored_df.where("split = 'test'"), label="paid_on_time"
    )


def test_time_split_scores_match_reference_trained_on_earlier_accounts(
    spark, messy, tmp_path
):
    chronological_sql = training.CHRONOLOGICAL_SPLIT_SQL
    split_sql = (
        f"select distinct sk_id_curr, month_index, split from ({chronological_sql})"
    )
    table = run_duckdb_sql(
        f"from ({training.TRAINING_FRAME_SQL}) join ({split_sql}) using (sk_id_curr)",
        messy,
    )
    id_col, label_col, *feature_cols, _ = table.column_names
    assert len(feature_cols) == 84
    assert table.num_rows == run_duckdb_sql(training.TRAINING_FRAME_SQL, messy).num_rows
    train_rows, test_rows = (
        [row for row in table.to_pylist() if row["split"] == split_name]
        for split_name in SPLIT_NAMES
    )
    reference = ReferenceLogisticRegression(
        to_feature_matrix(train_rows, feature_cols),
        to_feature_matrix(train_rows, [label_col])[:, 0],
    )

    output_cols = [id_col, "month_index", label_col]
    expected = np.column_stack(
        [
            to_feature_matrix(test_rows, output_cols),
            reference.scores(to_feature_matrix(test_rows, feature_cols)),
        ]
    )
    scored_df = training.time_split_training(spark, messy, tmp_path / "metrics.json")
    assert_metrics_report(tmp_path / "metrics.json", scored_df)
    actual = to_feature_matrix(records(scored_df), [*output_cols, "model_score"])
    assert np.allclose(
        sorted(actual.tolist()), sorted(expected.tolist()), rtol=0, atol=0.005
    )


def test_features_are_matched_by_name_and_invalid_values_default_to_zero(spark):
    accounts_df = frame(
        spark,
        "B string, features string, probability double, a double",
        [
            ("0.1", "kept", 9.0, 1.0),
            ("many", "kept", 9.0, math.nan),
            (None, "kept", 9.0, -1.0),
        ],
    )
    scored_rows = records(SCORECARD.model().score(accounts_df))
    assert [row["model_score"] for row in scored_rows] == pytest.approx(
        sigmoid(np.array([2, 0, -1]))
    )
    assert all(
        (row["features"], row["probability"]) == ("kept", 9.0) for row in scored_rows
    )


def test_save_overwrites_existing_bundle(spark, tmp_path):
    path = StoragePath(spark, tmp_path / "model")
    SCORECARD.model().save(path)
    Scorecard("newer", 1.0, {"c": 1.0}).model().save(path)
    assert (Model.load(path).name, Model.load(path).feature_columns) == (
        "newer",
        ("c",),
    )
    assert (
        json.loads((tmp_path / "model/metadata.json").read_text())["champion_model"]
        == "newer"
    )
    with pytest.raises(FileNotFoundError):
        Model.load(path / "nothing")


def test_unbundled_mllib_model_uses_all_numeric_columns_and_returns_margin(
    spark, tmp_path
):
    df = project(spark.range(10), a="id", note="'text'", b="id % 2 = 0")
    assembled_df = VectorAssembler(
        inputCols=["a", "b"], outputCol="features"
    ).transform(df)
    svc_model = LinearSVC(maxIter=3).fit(extend(assembled_df, label="int(a > 4)"))
    svc_model.save(str(tmp_path / "hinge.v1.model"))

    model = Model.load(StoragePath(spark, tmp_path / "hinge.v1.model"))
    scored_rows = records(model.score(df))
    margins = (
        to_feature_matrix(scored_rows, ["a", "b"]) @ svc_model.coefficients.toArray()
        + svc_model.intercept
    )
    assert model.name == "hinge.v1"
    assert [row["model_score"] for row in scored_rows] == pytest.approx(margins)


@pytest.mark.parametrize(
    ("columns", "value", "priority"),
    [
        ({}, 0, 0),
        (
            {"outstanding_balance_proxy": "80D", "installment_max_delay_days": "45D"},
            40,
            60,
        ),
        (
            {
                "outstanding_balance_proxy": "80D",
                "expected_recovery_value_proxy": "10D",
            },
            5,
            5,
        ),
    ],
)
def test_scores_and_ranks_accounts_with_or_without_optional_columns(
    spark, columns, value, priority
):
    accounts_df = project(spark.range(3), sk_id_curr="id", priority_rank="9", **columns)
    scored_at = datetime(2021, 9, 1, 14, tzinfo=timezone(timedelta(hours=2)))
    queue = collect_by_key(
        score_accounts(accounts_df, SCORECARD.model(), scored_at=scored_at),
        "sk_id_curr",
    )
    rankings = [
        (queue[id_]["priority_rank"], queue[id_]["priority_decile"]) for id_ in range(3)
    ]
    assert rankings == [(1, 1), (2, 4), (3, 7)]
    assert (queue[0]["expected_recovery_value"], queue[0]["priority_score"]) == (
        value,
        priority,
    )
    assert queue[0]["model_name"] == "card"
    assert queue[0]["scored_at_utc"] == "2021-09-01T12:00:00+00:00"


def test_tie_breaking_within_customer_is_independent_of_row_order(spark):
    rows = [(1, note) for note in "abcdef"]
    queue_dfs = [
        score_accounts(
            frame(spark, "sk_id_curr bigint, note string", input_rows),
            SCORECARD.model(),
        )
        for input_rows in (rows, rows[::-1])
    ]
    assert_same_rows(
        *(records(queue_df.drop("scored_at_utc")) for queue_df in queue_dfs)
    )
