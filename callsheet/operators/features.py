"""Build the feature mart for ever-late accounts and the marts derived from it."""

from __future__ import annotations

from pyspark.sql import DataFrame

from callsheet.functions.frames import extend, lookup_join, project
from callsheet.operators.rules import (
    EVER_LATE,
    EXPOSURE,
    PROPENSITY,
    RULE_PRIORITY,
    RULE_VALUE,
    MAX_DELAY,
    build_aging_rules,
    build_label_rules,
    build_treatment_rules,
    build_value_rules,
)
from callsheet.policy import DEFAULT_POLICY, Policy
from callsheet.schemas import CUSTOMER_ID


def recovery_labels(behavior: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Return each paying customer's collections scope, recovery label, delinquency bucket and reason."""
    return project(behavior, CUSTOMER_ID, **build_label_rules(policy))


def select_accounts_in_scope(
    accounts: DataFrame, behavior: DataFrame, *history_marts: DataFrame
) -> DataFrame:
    """Return the accounts of ever-late customers, joined to repayment behaviour and history marts.

    History marts are left-joined, so missing history is null and Spark eliminates the join when
    none of a mart's columns is used. The marts have one row per customer and are joined first,
    without an extra shuffle. Accounts are joined last, in a single join where Spark can split
    partitions skewed by a heavily duplicated id.
    """
    customers = behavior.filter(EVER_LATE)
    for mart in history_marts:
        customers = customers.join(mart, CUSTOMER_ID, "left")
    return lookup_join(accounts, customers, CUSTOMER_ID, "inner")


def with_rules(accounts: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Add label and treatment columns to in-scope accounts to complete the feature mart."""
    return extend(
        accounts, **build_label_rules(policy), **build_treatment_rules(policy)
    )


def delinquency_aging(
    features: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the aging bucket, severity and exposure for each account."""
    lateness_columns = (MAX_DELAY, "installment_late_count", "installment_late_ratio")
    treatment_columns = ("aging_bucket", "severity_band", EXPOSURE, PROPENSITY)
    return project(
        features,
        CUSTOMER_ID,
        *lateness_columns,
        *treatment_columns,
        **build_aging_rules(policy),
    )


def rule_scores(features: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Return the rule-based expected recovery, priority and bands for each account."""
    scored = extend(
        features, recovery_propensity=PROPENSITY, **build_value_rules(policy)
    )
    band_columns = ("risk_band", "aging_bucket", "queue_band", "channel_recommendation")
    return project(
        scored,
        CUSTOMER_ID,
        "recovery_propensity",
        RULE_VALUE,
        RULE_PRIORITY,
        *band_columns,
    )
