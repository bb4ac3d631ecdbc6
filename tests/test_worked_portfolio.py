"""Test against hand-calculated results to catch logic errors shared by the code and the SQL."""

from __future__ import annotations

from itertools import groupby

import pytest

from callsheet import Policy, Portfolio
from callsheet.queries import payments as payment_queries
from tests.portfolios import make_payment
from tests.support import collect_by_key, records, write_staging

# Expected values for customers 1 to 4, in that order.
EXPECTED_FEATURES = {
    "installment_late_ratio": [0.1, 0.5, 1, 0.25],
    "installment_max_delay_days": [6, 45, 180, 30],
    "installment_recent_3_delay_avg": [2, 22.5, 180, 0],
    "installment_recent_6_delay_avg": [1, 22.5, 180, 7.5],
    "installment_recent_12_delay_avg": [0.6, 22.5, 180, 7.5],
    "monthly_recent_3_stress_rate": [None, 1 / 3, None, None],
    "bureau_overdue_ratio": [None, None, 1, None],
    "proxy_recovery_label": [1, 0, 0, 1],
    "outstanding_balance_proxy": [40, 1000, 400, 300],
}
EXPECTED_QUEUE = {
    "recovery_propensity_baseline": [0.76, 0.42, 0.18, 0.62],
    "expected_recovery_value_proxy": [30.4, 420, 72, 186],
    "priority_score_baseline": [30.4 * 96 / 90, 840, 216, 248],
    "priority_rank": [4, 1, 3, 2],
    "priority_decile": [4, 1, 3, 2],
    "risk_band": ["watchlist", "high risk", "critical risk", "high risk"],
    "channel_recommendation": ["sms", "call", "legal", "call"],
    "queue_band": ["frontline", "priority", "critical", "frontline"],
    "aging_bucket": ["1_0_30", "2_31_60", "4_90_plus", "1_0_30"],
    "severity_band": ["amber", "orange", "red", "amber"],
    "next_best_action": [
        "sms_follow_up",
        "field_visit",
        "legal_escalation",
        "field_visit",
    ],
}


@pytest.mark.parametrize(
    ("relation", "expected"),
    [
        ("mart_model_features", EXPECTED_FEATURES),
        ("mart_contact_priority", EXPECTED_QUEUE),
    ],
)
def test_marts_contain_only_ever_late_customers_with_expected_values(
    spark, worked, relation, expected
):
    rows = collect_by_key(getattr(Portfolio.at(spark, worked), relation), "sk_id_curr")
    assert sorted(rows) == [1, 2, 3, 4]
    for column, values in expected.items():
        assert [rows[id_][column] for id_ in sorted(rows)] == pytest.approx(
            values
        ), column


def test_feature_columns_are_grouped_by_prefix(spark, worked):
    columns = Portfolio.at(spark, worked).mart_model_features.columns
    prefix_counts = [
        (prefix, len(list(group)))
        for prefix, group in groupby(c.split("_")[0] for c in columns)
    ]
    expected_counts = {
        "customer": 16,
        "loan": 19,
        "installment": 20,
        "bureau": 17,
        "previous": 14,
    }
    assert prefix_counts[:7] == [("sk", 1), *expected_counts.items(), ("monthly", 13)]


@pytest.mark.parametrize(
    ("newest", "rates"), [(False, (2 / 3, 0.5)), (True, (1 / 3, 0.4))]
)
def test_stress_rates_with_sparse_and_null_months(spark, tmp_path, newest, rates):
    status_by_month = {None: "3", 0: "0", -63: "C", -64: "1", 127: "0", -5_000: "5"}
    tables = {
        "bureau": [{"sk_id_curr": 1, "sk_id_bureau": 9}],
        "bureau_balance": [
            (9, month, status) for month, status in status_by_month.items()
        ],
    }
    policy = Policy(recent_by_newest_month=newest)
    portfolio = Portfolio.at(spark, write_staging(tmp_path, tables), policy)
    for df in (portfolio.mart_monthly_behavior, portfolio.recent_stress):
        (row,) = df.collect()
        assert (
            row.monthly_recent_3_stress_rate,
            row.monthly_recent_6_stress_rate,
        ) == rates


def test_recent_by_newest_month_excludes_older_stress(spark, worked):
    portfolio = Portfolio.at(spark, worked, Policy(recent_by_newest_month=True))
    previously_stressed_customer = collect_by_key(
        portfolio.mart_monthly_behavior, "sk_id_curr"
    )[2]
    assert previously_stressed_customer["monthly_recent_3_stress_rate"] == 0
    assert previously_stressed_customer["monthly_recent_6_stress_rate"] == 0.25


@pytest.mark.parametrize(("by_due_day", "latest_delay"), [(False, 9), (True, 2)])
def test_latest_payment_across_two_loans(spark, tmp_path, by_due_day, latest_delay):
    old_loan_payment = make_payment(1, 24, late=9)
    new_loan_payment = make_payment(
        1, 1, sk_id_prev=7, days_instalment=-10.0, days_entry_payment=-8.0
    )
    staging = write_staging(
        tmp_path, {"installments_payments": [old_loan_payment, new_loan_payment]}
    )
    portfolio = Portfolio.at(spark, staging, Policy(recent_by_due_day=by_due_day))
    (behavior,) = records(portfolio.mart_installment_behavior)
    assert behavior["installment_latest_late_days"] == latest_delay
    latest_installment = collect_by_key(
        portfolio.fact_installment, "reverse_installment_seq"
    )[1]
    assert latest_installment["late_days"] == latest_delay


@pytest.mark.parametrize(("one_each", "accounts"), [(False, 9), (True, 3)])
def test_account_count_with_duplicate_application_keys(
    spark, tmp_path, one_each, accounts
):
    tables = {
        "application_train": [
            {"sk_id_curr": 1, "amt_credit": 100.0 * n} for n in (1, 2, 3)
        ],
        "installments_payments": [make_payment(1, 1, late=3)],
    }
    policy = Policy(one_account_per_application=one_each)
    features_df = Portfolio.at(
        spark, write_staging(tmp_path, tables), policy
    ).mart_model_features
    assert (features_df.count(), len(features_df.columns)) == (accounts, 111)


def test_split_and_unpaid_installments_in_totals_and_arrears(spark, tmp_path):
    rows = [
        make_payment(1, 1, paid=60.0),
        make_payment(1, 1, paid=40.0),
        make_payment(2, 1, late=None, paid=None),
    ]
    staging = write_staging(tmp_path, {"installments_payments": rows})

    totals = collect_by_key(
        payment_queries.installment_totals(spark, staging), "sk_id_curr"
    )
    assert totals[1]["installment_payment_gap_total"] == 100
    assert (
        totals[2]["installment_payment_gap_total"]
        == totals[2]["installment_late_count"]
        == 0
    )
    assert totals[2]["installment_avg_payment_ratio"] is None

    (arrears,) = records(payment_queries.current_arrears(spark, staging))
    assert (
        arrears["sk_id_curr"],
        arrears["arrears_amount"],
        arrears["days_past_due"],
    ) == (2, 100, 970)


def test_payment_is_overdue_strictly_between_due_day_and_paid_day(spark, tmp_path):
    row = make_payment(1, 1, days_instalment=-120.0, days_entry_payment=-30.0)
    staging = write_staging(tmp_path, {"installments_payments": [row, row]})
    aging_df = payment_queries.aging_history(spark, staging)
    assert sorted(map(tuple, aging_df.collect())) == [
        (-3, "0_30", 1, 30.0),
        (-2, "31_60", 1, 60.0),
    ]
