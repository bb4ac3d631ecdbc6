"""Queries for training data, train/test splits and fitted recovery models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from callsheet.files import Location, StoragePath
from callsheet.functions.expressions import literal
from callsheet.functions.frames import extend, project, union_all
from callsheet.models.bundle import SCORE, Model
from callsheet.models.estimators import (
    BoostedTreesEstimator,
    LogisticEstimator,
    logistic_coefficients,
)
from callsheet.models.frames import (
    LABEL_SOURCE_PATTERNS,
    MedianImputer,
    TrainingFrame,
    with_first_late_month,
    with_median_label,
)
from callsheet.models.metrics import write_report
from callsheet.models.splits import TEST, TRAIN, holdout_split, stratified
from callsheet.models.training import ModelSelectionResult, select_champion
from callsheet.operators.rules import LABEL, build_label_rules
from callsheet.plans.catalog import open_relations, open_warehouse
from callsheet.plans.portfolio import Portfolio
from callsheet.plans.train import train_model, build_training_report
from callsheet.queries.payments import PAYMENT_LATENESS_SQL
from callsheet.queries.rule_queue import (
    MART_MODEL_FEATURES_SQL,
    MART_RECOVERY_SCORE_SQL,
)
from callsheet.queries.workspace import feature_warehouse
from callsheet.schemas import APPLICATIONS, CUSTOMER_ID, NEW_APPLICATIONS, PAYMENTS
from callsheet.scratch import materialize, new_scratch_path
from callsheet.sources.staging import StagingTables

# TrainingFrame casts all features to double, including month_index, so cast it back to bigint.
_DATED_LABEL = {"month_index": "bigint(month_index)", LABEL: LABEL}


def _get_labelled_accounts(portfolio: Portfolio) -> DataFrame:
    """Return the ID and label of each feature mart row, reading only two staging tables."""
    label_expr = build_label_rules(portfolio.policy)[LABEL]
    return project(portfolio.late_accounts, CUSTOMER_ID, **{LABEL: label_expr})


MODEL_FEATURES_SQL = f"""
select sk_id_curr, proxy_recovery_label,
       columns([
           'customer_age_years', 'customer_income_total', 'customer_employment_years',
           'customer_children_count', 'customer_family_members_count', 'customer_own_car_flag',
           'customer_own_realty_flag', 'customer_region_rating_client', 'loan_amount',
           'loan_annuity_amount', 'loan_goods_price', 'loan_credit_to_income_ratio',
           'loan_annuity_to_income_ratio', 'loan_goods_to_credit_ratio',
           'loan_hour_appr_process_start', 'loan_children_count', 'loan_family_members_count',
           'loan_region_rating_client'
       ])::double,
       -- All 64 columns of the four history marts.
       columns('^(installment|bureau|previous|monthly)_')::double,
       outstanding_balance_proxy
from ({MART_MODEL_FEATURES_SQL})
"""

TRAINING_FRAME_SQL = f"""
select sk_id_curr, proxy_recovery_label,
       if(isfinite(columns(* exclude (sk_id_curr, proxy_recovery_label))),
          columns(* exclude (sk_id_curr, proxy_recovery_label)), 0)
from ({MODEL_FEATURES_SQL})
"""


def training_frame(spark: SparkSession, staging: str) -> DataFrame:
    """Return the training dataset: each account's ID, label and 83 numeric features."""
    return TrainingFrame.of(Portfolio.at(spark, staging).mart_model_features).rows


RAW_TRAINING_FRAME_SQL = """
select sk_id_curr, ifnull(target, 0) as target,
       if(isfinite(columns('^(days|amt|cnt|region|hour)_')::double),
          columns('^(days|amt|cnt|region|hour)_'), 0)::double
from application_train
"""


def raw_training_frame(spark: SparkSession, staging: str) -> DataFrame:
    """Build the fallback training dataset from raw applications, used when no mart exists."""
    return TrainingFrame.of(
        Portfolio.at(spark, staging).staging[APPLICATIONS.name]
    ).rows


MEDIAN_LABEL_SQL = f"""
select sk_id_curr, recovery_propensity, median(recovery_propensity) over () as median_propensity,
       (recovery_propensity >= median_propensity)::bigint as fallback_label
from ({MART_RECOVERY_SCORE_SQL})
"""


def median_label(spark: SparkSession, staging: str) -> DataFrame:
    """Derive the fallback label for rule scores: 1 if propensity is at or above the median."""
    score_col = "recovery_propensity"
    scores_df = project(
        Portfolio.at(spark, staging).mart_recovery_score, CUSTOMER_ID, score_col
    )
    labelled_df = with_median_label(scores_df, score_col, "fallback_label")
    return labelled_df.withColumnRenamed("median", "median_propensity")


MEDIAN_IMPUTE_SQL = f"""
select feature_name, count(*) - count(value) as gap_count, ifnull(median(value), 0) as fill_value,
       (ifnull(sum(value), 0) + gap_count * fill_value) / count(*) as filled_mean
from (
    select feature_name, if(isfinite(delivered), delivered, null) as value
    from (select * exclude (sk_id_curr, proxy_recovery_label) from ({MODEL_FEATURES_SQL}))
    unpivot include nulls (delivered for feature_name in (columns(*)))
)
group by feature_name
"""


def median_impute(spark: SparkSession, staging: str) -> DataFrame:
    """Report each feature's missing value count, exact median and mean after imputation."""
    features_df = Portfolio.at(spark, staging).mart_model_features
    feature_cols = TrainingFrame.of(features_df).feature_columns
    materialized_df = materialize(project(features_df, *feature_cols))
    return MedianImputer.fit(materialized_df, feature_cols).report(materialized_df)


CLASS_BALANCE_SQL = f"""
select proxy_recovery_label, count(*) as row_count,
       row_count / sum(row_count) over () as class_share, 0.5 / class_share as class_weight
from ({MART_MODEL_FEATURES_SQL})
group by proxy_recovery_label
"""


def class_balance(spark: SparkSession, staging: str) -> DataFrame:
    """Return the row count and class weight per label. Fails if either class is missing."""
    return TrainingFrame.of(
        _get_labelled_accounts(Portfolio.at(spark, staging))
    ).class_balance()


def stratified_split(spark: SparkSession, staging: str) -> DataFrame:
    """Return a random 80/20 train/test split, stratified by label."""
    return stratified(
        TrainingFrame.of(_get_labelled_accounts(Portfolio.at(spark, staging)))
    ).rows


# Matches time_split only when the train and test sets each contain both classes.
CHRONOLOGICAL_SPLIT_SQL = f"""
select sk_id_curr, month_index, proxy_recovery_label,
       if(row_number() over (order by month_index, sk_id_curr)
          <= greatest(count(*) over () * 4 // 5, 1), 'train', 'test') as split, 'time' as method
from ({MART_MODEL_FEATURES_SQL})
join (
    select sk_id_curr, min(floor(days_instalment / 30))::bigint as month_index
    from ({PAYMENT_LATENESS_SQL})
    where late_days > 0
    group by all
) using (sk_id_curr)
"""


def time_split(spark: SparkSession, staging: str) -> DataFrame:
    """Split accounts by the month of their first late payment, training on the earliest 80%."""
    portfolio = Portfolio.at(spark, staging)
    dated_df = with_first_late_month(
        _get_labelled_accounts(portfolio), portfolio.staging[PAYMENTS.name]
    )
    split = holdout_split(TrainingFrame.of(dated_df))
    method = literal(split.method)
    return project(
        split.rows, CUSTOMER_ID, **_DATED_LABEL, split="split", method=method
    )


def logistic_model(spark: SparkSession, staging: str) -> DataFrame:
    """Fit logistic regression on all accounts and return its feature scaling and coefficients."""
    features_df = Portfolio.at(spark, staging).mart_model_features
    return logistic_coefficients(
        spark, LogisticEstimator().fit(TrainingFrame.of(features_df))
    )


def boosted_model(spark: SparkSession, staging: str) -> DataFrame:
    """Fit boosted trees on the training set, then score both the training and holdout sets."""
    split = stratified(
        TrainingFrame.of(Portfolio.at(spark, staging).mart_model_features)
    )
    model = BoostedTreesEstimator().fit(split.side(TRAIN))
    return project(model.score(split.rows), CUSTOMER_ID, LABEL, "split", SCORE)


def model_training(spark: SparkSession, staging: str) -> DataFrame:
    """Train both candidate models, save the champion and return their holdout metrics."""
    selection = train_model(
        spark, feature_warehouse(spark, staging), new_scratch_path(spark, "model")
    )
    return build_training_report(spark, selection)


def model_bundle_roundtrip(spark: SparkSession, staging: str) -> DataFrame:
    """Score each account with a fitted model before and after a save/load round trip.

    Column order is reversed for the reloaded model, since a bundle resolves features by name.
    """
    features_df = materialize(Portfolio.at(spark, staging).mart_model_features)
    model = LogisticEstimator().fit(TrainingFrame.of(features_df))
    path = new_scratch_path(spark, "model")
    model.save(path)
    reloaded_model = Model.load(path)
    scored_df = model.score(features_df).withColumnRenamed(SCORE, "fitted_score")
    return project(
        reloaded_model.score(project(scored_df, *reversed(scored_df.columns))),
        CUSTOMER_ID,
        LABEL,
        "fitted_score",
        reloaded_score=SCORE,
        model_name=literal(reloaded_model.name),
        target_column=literal(reloaded_model.metadata["target_column"]),
        feature_count=literal(len(reloaded_model.feature_columns)),
    )


def fallback_training(spark: SparkSession, staging: str) -> DataFrame:
    """Train a model without any mart and score default risk for labelled and new applications."""
    relations = open_relations(spark, staging)
    warehouse = open_warehouse(spark, new_scratch_path(spark, "warehouse"))
    with warehouse.refresh() as refresh:
        refresh.adopt(APPLICATIONS.name, relations)
    selection = train_model(
        spark, warehouse.root, new_scratch_path(spark, "model"), [LogisticEstimator()]
    )

    new_df = selection.champion.score(StagingTables(relations)[NEW_APPLICATIONS.name])
    scored_dfs = {
        APPLICATIONS.name: selection.scored_rows(),
        NEW_APPLICATIONS.name: project(
            new_df, CUSTOMER_ID, SCORE, target="bigint(null)", split="'new'"
        ),
    }
    output_cols = ("source_table", CUSTOMER_ID, "target", "split", SCORE)
    return union_all(
        project(extend(df, source_table=literal(name)), *output_cols)
        for name, df in scored_dfs.items()
    )


def leak_free_training(
    spark: SparkSession,
    staging: str,
    exclude: Sequence[str] = LABEL_SOURCE_PATTERNS,
    report: Location | None = None,
) -> DataFrame:
    """Train and score without the payment features that define the label, to avoid target leakage.

    Test set metrics are written to the JSON file ``report``, which defaults to a scratch path.
    """
    dataset = TrainingFrame.of(
        Portfolio.at(spark, staging).mart_model_features, exclude
    )
    return project(
        _fit_and_write_metrics(dataset, report).scored_rows(),
        CUSTOMER_ID,
        LABEL,
        "split",
        SCORE,
    )


def time_split_training(
    spark: SparkSession, staging: str, report: Location | None = None
) -> DataFrame:
    """Train on the earlier accounts and score the later ones as an out-of-time test set.

    Test set metrics are written to the JSON file ``report``, which defaults to a scratch path.
    """
    portfolio = Portfolio.at(spark, staging)
    dated_df = with_first_late_month(
        portfolio.mart_model_features, portfolio.staging[PAYMENTS.name]
    )
    selection = _fit_and_write_metrics(TrainingFrame.of(dated_df), report)
    scored_test_df = selection.champion.score(selection.split.side(TEST).rows)
    return project(scored_test_df, CUSTOMER_ID, **_DATED_LABEL, model_score=SCORE)


def _fit_and_write_metrics(
    dataset: TrainingFrame, report: Location | None
) -> ModelSelectionResult:
    spark = dataset.rows.sparkSession
    selection = select_champion(dataset, [LogisticEstimator()])
    report_path = report or new_scratch_path(spark, "report") / "metrics.json"
    write_report(selection.evaluation, StoragePath(spark, report_path))
    return selection
