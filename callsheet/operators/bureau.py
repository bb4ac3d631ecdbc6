"""Credit bureau facts and aggregates for customers' accounts with other lenders."""

from __future__ import annotations

from pyspark.sql import DataFrame

from callsheet.functions.expressions import flag, is_in, null_to_zero, safe_divide
from callsheet.functions.frames import lookup_join, project, summarize
from callsheet.policy import ARREARS_STATUSES, STABLE_STATUSES
from callsheet.schemas import BUREAU, BUREAU_ACCOUNT_ID, CUSTOMER_ID, MONTH

_BALANCE_AGGREGATES = {
    "bureau_balance_month_count": "count(*)",
    "bureau_balance_stress_months": f"count_if({is_in('status', ARREARS_STATUSES)})",
    "bureau_balance_stable_months": f"count_if({is_in('status', STABLE_STATUSES)})",
    "latest_bureau_month": f"max({MONTH})",
    "earliest_bureau_month": f"min({MONTH})",
}


def summarize_bureau_balances(balances: DataFrame) -> DataFrame:
    """Return each account's total, stressed and stable month counts and its month offset range."""
    return summarize(balances, BUREAU_ACCOUNT_ID, **_BALANCE_AGGREGATES)


def bureau_facts(accounts: DataFrame, balances: DataFrame) -> DataFrame:
    """Enrich accounts with balance aggregates (0 if missing), debt ratio and an overdue flag."""
    projected_df = project(accounts, *BUREAU.types)
    return project(
        lookup_join(
            projected_df, summarize_bureau_balances(balances), BUREAU_ACCOUNT_ID
        ),
        *BUREAU.types,
        **{name: null_to_zero(name) for name in _BALANCE_AGGREGATES},
        debt_to_credit_ratio=safe_divide("amt_credit_sum_debt", "amt_credit_sum"),
        bureau_overdue_flag=flag("credit_day_overdue > 0"),
    )


def bureau_history(facts: DataFrame) -> DataFrame:
    """Aggregate bureau facts by customer: account mix, arrears, debt and stressed-month ratio."""
    total_months = "sum(bureau_balance_month_count)"
    stress_months = "sum(bureau_balance_stress_months)"
    return summarize(
        facts,
        CUSTOMER_ID,
        bureau_account_count="count(*)",
        bureau_active_count="count_if(credit_active = 'Active')",
        bureau_closed_count="count_if(credit_active = 'Closed')",
        bureau_overdue_count="sum(bureau_overdue_flag)",
        bureau_overdue_ratio="sum(bureau_overdue_flag) / count(*)",
        bureau_max_overdue_days="max(credit_day_overdue)",
        bureau_avg_overdue_days="avg(credit_day_overdue)",
        bureau_total_credit_sum="sum(amt_credit_sum)",
        bureau_total_debt_sum="sum(amt_credit_sum_debt)",
        bureau_total_overdue_sum="sum(amt_credit_sum_overdue)",
        bureau_total_limit_sum="sum(amt_credit_sum_limit)",
        bureau_avg_debt_to_credit_ratio="avg(debt_to_credit_ratio)",
        bureau_balance_month_count=total_months,
        bureau_balance_stress_months=stress_months,
        bureau_balance_stress_ratio=null_to_zero(
            safe_divide(stress_months, total_months)
        ),
        bureau_latest_month_index="max(latest_bureau_month)",
        bureau_type_count="count(distinct credit_type)",
    )
