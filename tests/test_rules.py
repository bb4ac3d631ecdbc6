"""Boundary value tests for the bands and business rules."""

from __future__ import annotations

import pytest

from callsheet import Policy
from callsheet.functions.frames import project
from callsheet.operators import rules
from callsheet.operators.applicants import application_accounts
from callsheet.operators.monthly import build_month_dimension
from callsheet.schemas import APPLICATIONS
from tests.support import frame, collect_by_key, records

APPLICATION_CASES = [
    (
        {"days_birth": -10_957},
        {"customer_age_years": 30.0, "customer_age_band": "under_30"},
    ),
    (
        {"days_birth": -10_958},
        {"customer_age_years": 30.0, "customer_age_band": "30_39"},
    ),
    ({"days_birth": -14_610}, {"customer_age_band": "40_49"}),
    ({"days_birth": 21_914}, {"customer_age_band": "50_59"}),
    ({"days_birth": -(2**63)}, {"customer_age_band": "60_plus"}),
    ({}, {"customer_age_band": "60_plus", "customer_income_band": "income_high"}),
    ({}, {"customer_employment_band": "7_plus", "customer_gender_band": "unknown"}),
    ({"amt_income_total": 149_999.99}, {"customer_income_band": "income_low"}),
    ({"amt_income_total": 150_000.0}, {"customer_income_band": "income_mid"}),
    ({"amt_income_total": 250_000.0}, {"customer_income_band": "income_upper_mid"}),
    ({"amt_income_total": 500_000.0}, {"customer_income_band": "income_high"}),
    ({"days_employed": 365243}, {"customer_employment_years": None}),
    ({"days_employed": 365243}, {"customer_employment_band": "missing"}),
    ({"days_employed": -365}, {"customer_employment_band": "under_1"}),
    ({"days_employed": -366}, {"customer_employment_band": "1_3"}),
    ({"days_employed": -1096}, {"customer_employment_band": "3_7"}),
    ({"flag_own_car": "y"}, {"customer_own_car_flag": 0}),
    (
        {"amt_credit": 5.0, "amt_income_total": 2.0},
        {"loan_credit_to_income_ratio": 2.5},
    ),
    (
        {"amt_credit": 5.0, "amt_income_total": 0.0},
        {"loan_credit_to_income_ratio": None},
    ),
    (
        {"amt_credit": 5.0, "amt_income_total": -2.0},
        {"loan_credit_to_income_ratio": None},
    ),
]

# Maps each rule input's alias in the cases below to its column name and default value.
INPUTS = {
    "late": ("installment_late_count", 1),
    "share": ("installment_late_ratio", 0.5),
    "worst": ("installment_max_delay_days", 120),
    "last_3": ("installment_recent_3_delay_avg", 50),
    "last_6": ("installment_recent_6_delay_avg", 50),
    "bureau": ("bureau_overdue_ratio", 1),
    "stress": ("monthly_recent_3_stress_rate", 1),
    "shortfall": ("installment_outstanding_balance_proxy", 0),
    "loan": ("loan_amount", None),
}
NEVER_LATE = {"late": 0, "share": 0, "worst": 0}
ACCOUNT_CASES = [
    (NEVER_LATE, {rules.LABEL: None, rules.PROPENSITY: 0.84, "risk_band": "low risk"}),
    (NEVER_LATE, {"channel_recommendation": "email", "queue_band": "monitor"}),
    (
        NEVER_LATE,
        {"severity_band": "green", "aging_bucket": "0_current", "aging_bucket_rank": 1},
    ),
    ({"share": 0.1, "worst": 30, "last_3": 5}, {rules.LABEL: 1}),
    ({"share": 0.11, "worst": 30, "last_3": 5}, {rules.LABEL: 0}),
    ({"share": 0.1, "worst": 31, "last_3": 5}, {rules.LABEL: 0}),
    (
        {"share": 0.1, "worst": 30},
        {rules.LABEL: 0, "recovery_label_reason": "likely_recovered"},
    ),
    ({"share": 0.25, "worst": 60, "last_6": 10}, {rules.LABEL: 1}),
    ({"share": 0.25, "worst": 60, "last_6": 10.1}, {rules.LABEL: 0}),
    (
        {"share": 0.26, "worst": 60, "last_6": 10},
        {"recovery_label_reason": "not_recovered"},
    ),
    ({"share": 0.1, "bureau": 0.1, "stress": 0.25}, {rules.PROPENSITY: 0.76}),
    ({"share": 0.1, "bureau": None, "stress": None}, {rules.PROPENSITY: 0.76}),
    ({"share": 0.1, "bureau": 0.1, "stress": 0.26}, {rules.PROPENSITY: 0.42}),
    (
        {"share": 0.1, "bureau": 0.1},
        {"risk_band": "watchlist", "channel_recommendation": "sms"},
    ),
    ({"worst": 30, "stress": 0.4}, {rules.PROPENSITY: 0.62, "severity_band": "amber"}),
    (
        {"worst": 30, "stress": 0.41},
        {rules.PROPENSITY: 0.42, "queue_band": "frontline"},
    ),
    ({"worst": 60}, {"risk_band": "high risk", "channel_recommendation": "call"}),
    (
        {"worst": 61},
        {rules.PROPENSITY: 0.18, "risk_band": "critical risk", "severity_band": "red"},
    ),
    ({"worst": 61, "bureau": 0.25}, {rules.PROPENSITY: 0.42, "risk_band": "high risk"}),
    (
        {"worst": 90},
        {"channel_recommendation": "field_visit", "aging_bucket_label": "61_90"},
    ),
    ({"worst": 90.5}, {"channel_recommendation": "legal", "aging_bucket_rank": 5}),
    ({"shortfall": 7, "loan": 900}, {rules.EXPOSURE: 7}),
    ({"loan": 900}, {rules.EXPOSURE: 900}),
    ({}, {rules.EXPOSURE: 0}),
]


def evaluate_rules(spark, cases, policy):
    schema = ", ".join(f"{column} double" for column, _ in INPUTS.values())
    rows = [
        [inputs.get(name, default) for name, (_, default) in INPUTS.items()]
        for inputs in cases
    ]
    rule_exprs = (
        rules.build_label_rules(policy)
        | rules.build_treatment_rules(policy)
        | rules.build_aging_rules(policy)
    )
    return records(project(frame(spark, schema, rows), **rule_exprs))


def assert_cases(results, cases):
    for result, (inputs, expected) in zip(results, cases, strict=True):
        assert {name: result[name] for name in expected} == expected, inputs


def test_applicant_bands_and_ratios(spark):
    applications_df = frame(
        spark, APPLICATIONS.schema, [inputs for inputs, _ in APPLICATION_CASES]
    )
    assert_cases(records(application_accounts(applications_df)), APPLICATION_CASES)


def test_labels_and_treatments(spark):
    assert_cases(
        evaluate_rules(spark, [inputs for inputs, _ in ACCOUNT_CASES], Policy()),
        ACCOUNT_CASES,
    )


@pytest.mark.parametrize(
    ("limit", "channel"), [(90.0, "legal"), (120.0, "field_visit")]
)
def test_policy_overrides_thresholds(spark, limit, channel):
    (account,) = evaluate_rules(spark, [{"worst": 100}], Policy(long_delay_days=limit))
    assert account["channel_recommendation"] == channel


def test_month_bands(spark):
    expected = {
        0: ("current", 1, 1),
        3: ("recent_1_3", 1, 1),
        4: ("recent_4_6", 0, 1),
        6: ("recent_4_6", 0, 1),
        7: ("recent_7_12", 0, 1),
        12: ("recent_7_12", 0, 1),
        13: ("historical_13_plus", 0, 0),
        None: ("historical_13_plus", 0, 0),
    }
    snapshot_df = frame(
        spark, "snapshot_month_index bigint", [(index,) for index in expected] * 2
    )
    rows_by_month = collect_by_key(
        build_month_dimension(snapshot_df), "time_snapshot_month_index"
    )
    assert {
        index: tuple(row.values())[1:] for index, row in rows_by_month.items()
    } == expected
