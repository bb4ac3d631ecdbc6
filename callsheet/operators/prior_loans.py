"""Facts and aggregates for customers' previous loan applications to this lender."""

from __future__ import annotations

from pyspark.sql import DataFrame

from callsheet.functions.expressions import flag, safe_divide
from callsheet.functions.frames import project, summarize
from callsheet.schemas import CUSTOMER_ID, PRIOR_LOANS


def build_prior_loan_facts(applications: DataFrame) -> DataFrame:
    """Return each previous application with its decision flags, amount ratios and recency."""
    return project(
        applications,
        *PRIOR_LOANS.types,
        approved_flag=flag("name_contract_status = 'Approved'"),
        refused_flag=flag("name_contract_status = 'Refused'"),
        credit_to_application_ratio=safe_divide("amt_credit", "amt_application"),
        annuity_to_credit_ratio=safe_divide("amt_annuity", "amt_credit"),
        down_payment_to_application_ratio=safe_divide(
            "amt_down_payment", "amt_application"
        ),
        decision_recency_days="abs(days_decision)",
    )


def summarize_prior_loans(facts: DataFrame) -> DataFrame:
    """Aggregate decision rates, mean ratios, recency and distinct category counts per customer.

    Loan purposes are free text, so they use a distinct count rather than the size of a collected
    set. This distributes a large customer's values across the cluster.
    """
    return summarize(
        facts,
        CUSTOMER_ID,
        previous_application_count="count(*)",
        previous_approved_count="sum(approved_flag)",
        previous_refused_count="sum(refused_flag)",
        previous_approval_ratio="sum(approved_flag) / count(*)",
        previous_refusal_ratio="sum(refused_flag) / count(*)",
        previous_avg_credit_to_application_ratio="avg(credit_to_application_ratio)",
        previous_avg_annuity_to_credit_ratio="avg(annuity_to_credit_ratio)",
        previous_avg_down_payment_ratio="avg(down_payment_to_application_ratio)",
        previous_recent_decision_days="min(decision_recency_days)",
        previous_avg_decision_days="avg(decision_recency_days)",
        previous_decision_spread_days="max(decision_recency_days) - min(decision_recency_days)",
        previous_purpose_count="count(distinct name_cash_loan_purpose)",
        previous_contract_type_count="count(distinct name_contract_type)",
        previous_client_type_count="count(distinct name_client_type)",
    )
