"""Management reports on the contact queue, plus risk band and channel lookups for dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from callsheet.functions.expressions import null_to_zero, safe_divide
from callsheet.functions.frames import extend, project, create_small_df, summarize
from callsheet.operators.contact_queue import DECILE
from callsheet.operators.rules import (
    EXPOSURE,
    LABEL,
    PROPENSITY,
    RULE_PRIORITY,
    RULE_VALUE,
)
from callsheet.policy import CHANNELS, RISK_BANDS

_MEASURES = {
    "account_count": "count(*)",
    "top_decile_count": f"count_if({DECILE} = 1)",
    "expected_recovery_value": f"sum({RULE_VALUE})",
    "avg_recovery_propensity": f"avg({PROPENSITY})",
    "avg_priority_score": f"avg({RULE_PRIORITY})",
    "recoverable_account_count": f"count_if({LABEL} = 1)",
    "recovered_accounts": f"count_if({LABEL} = 1)",
    "recoverable_value": f"sum(if({LABEL} = 1, {RULE_VALUE}, 0D))",
}


def _get_measures(*names: str) -> dict[str, str]:
    return {name: _MEASURES[name] for name in ("account_count", *names)}


def build_risk_band_lookup(spark: SparkSession) -> DataFrame:
    """Return the four risk bands with their nominal score ranges and recommended actions."""
    schema = (
        "risk_band_rank bigint, risk_band string, min_score double, max_score double,"
        " recommended_action string"
    )
    return create_small_df(spark, schema, RISK_BANDS)


def build_channel_lookup(spark: SparkSession) -> DataFrame:
    """Return the five contact channels with their default actions."""
    schema = "channel_rank bigint, channel_name string, channel_default_action string"
    return create_small_df(spark, schema, CHANNELS)


def summarize_kpis(queue_df: DataFrame) -> DataFrame:
    """Aggregate account and recovery KPIs by risk band, aging bucket, queue band and channel."""
    group_cols = ("risk_band", "aging_bucket", "queue_band", "channel_recommendation")
    recovery_measures = (
        "expected_recovery_value",
        "avg_recovery_propensity",
        "avg_priority_score",
    )
    label_measures = ("recoverable_account_count", "recoverable_value")
    return summarize(
        queue_df, *group_cols, **_get_measures(*recovery_measures, *label_measures)
    )


def summarize_cohorts(queue_df: DataFrame) -> DataFrame:
    """Aggregate recovery measures by age, income, loan type, risk band and aging bucket."""
    cohort_cols = ("customer_age_band", "customer_income_band", "loan_contract_type")
    recovery_measures = (
        "avg_recovery_propensity",
        "avg_priority_score",
        "expected_recovery_value",
    )
    measures = _get_measures(*recovery_measures, "recovered_accounts")
    return summarize(queue_df, *cohort_cols, "risk_band", "aging_bucket", **measures)


def summarize_channels(queue_df: DataFrame) -> DataFrame:
    """Aggregate account counts and recovery measures by contact channel and queue band."""
    recovery_measures = (
        "expected_recovery_value",
        "avg_recovery_propensity",
        "avg_priority_score",
    )
    return summarize(
        queue_df,
        "channel_recommendation",
        "queue_band",
        **_get_measures(*recovery_measures),
    )


def summarize_band_workload(accounts_df: DataFrame) -> DataFrame:
    """Return account count and expected recovery for every risk band, joined by name, not score."""
    measures = _get_measures("expected_recovery_value")
    return _summarize_workload(
        build_risk_band_lookup(accounts_df.sparkSession),
        accounts_df,
        "risk_band",
        measures,
    )


def summarize_channel_workload(queue_df: DataFrame) -> DataFrame:
    """Return account count, top-decile count and expected recovery for every channel."""
    accounts_df = queue_df.withColumnRenamed("channel_recommendation", "channel_name")
    measures = _get_measures("top_decile_count", "expected_recovery_value")
    return _summarize_workload(
        build_channel_lookup(queue_df.sparkSession),
        accounts_df,
        "channel_name",
        measures,
    )


def summarize_aging_buckets(accounts_df: DataFrame) -> DataFrame:
    """Return account count and exposure per aging bucket, each with its share of the total."""
    buckets_df = summarize(
        accounts_df, "aging_bucket", **_get_measures(), exposure=f"sum({EXPOSURE})"
    )
    return extend(
        buckets_df,
        account_share="account_count / sum(account_count) over ()",
        exposure_share=safe_divide("exposure", "sum(exposure) over ()"),
    )


def _summarize_workload(
    lookup_df: DataFrame,
    accounts_df: DataFrame,
    join_key: str,
    measures: dict[str, str],
) -> DataFrame:
    """Left join aggregated account measures onto the lookup, filling nulls with 0."""
    joined_df = lookup_df.join(
        summarize(accounts_df, join_key, **measures), join_key, "left"
    )
    return project(
        joined_df, *lookup_df.columns, **{name: null_to_zero(name) for name in measures}
    )
