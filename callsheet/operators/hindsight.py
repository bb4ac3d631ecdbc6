"""Point-in-time portfolio views and subsequent payment outcomes for backtesting.

The recovery label is derived from the same features that predict it (target leakage). These
outcomes are observed after the cutoff instead.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from callsheet.functions.expressions import flag, null_to_zero, safe_divide
from callsheet.functions.frames import extend, project, summarize
from callsheet.operators.contact_queue import DECILE, top_account_per_customer
from callsheet.operators.monthly import STATEMENT_TABLES
from callsheet.operators.rules import RULE_VALUE
from callsheet.policy import DAYS_PER_MONTH
from callsheet.schemas import (
    APPLICATIONS,
    BUREAU,
    CUSTOMER_ID,
    MONTH,
    PAYMENTS,
    PRIOR_LOANS,
)

PAID_ON_TIME = "paid_on_time"

# Column or expression giving the day on which a row became available, by table.
_EVENT_DAY_COLUMNS = {
    PAYMENTS.name: "days_entry_payment",
    PRIOR_LOANS.name: "days_decision",
    BUREAU.name: "days_credit",
    **dict.fromkeys(STATEMENT_TABLES, f"-{DAYS_PER_MONTH} * abs(double({MONTH}))"),
}


def filter_point_in_time(
    tables: Mapping[str, DataFrame], cutoff_day: int
) -> dict[str, DataFrame]:
    """Filter every table except applications to rows dated before ``cutoff_day``.

    Bureau arrears reported on or after the cutoff are set to null.
    """
    filtered = {
        name: tables[name].filter(f"{event_day} < {cutoff_day}")
        for name, event_day in _EVENT_DAY_COLUMNS.items()
    }
    overdue_as_of_cutoff = expr(
        f"if(days_credit_update < {cutoff_day}, credit_day_overdue, null)"
    )
    filtered[BUREAU.name] = filtered[BUREAU.name].withColumn(
        "credit_day_overdue", overdue_as_of_cutoff
    )
    return {APPLICATIONS.name: tables[APPLICATIONS.name], **filtered}


def on_time_payment_labels(
    payments: DataFrame, cutoff_day: int, period_days: int
) -> DataFrame:
    """Label each customer with installments due in the period by whether all were paid on time."""
    due_payments = payments.filter(
        _in_period("days_instalment", cutoff_day, period_days)
    )
    on_time_flag = flag("days_entry_payment <= days_instalment")
    return summarize(
        due_payments, CUSTOMER_ID, **{PAID_ON_TIME: f"min({on_time_flag})"}
    )


def decile_receipts(
    queue: DataFrame, payments: DataFrame, cutoff_day: int, period_days: int
) -> DataFrame:
    """Compare expected recovery with actual payments in the period for each queue decile.

    Customers are assigned to the decile of their top-ranked account. Identical payment rows are
    deduplicated.
    """
    period_payments = project(payments, *PAYMENTS.types).filter(
        _in_period("days_entry_payment", cutoff_day, period_days)
    )
    customer_totals = summarize(
        period_payments.distinct(),
        CUSTOMER_ID,
        has_paid="any(amt_payment > 0)",
        amount="sum(amt_payment)",
        arrears=f"sum(amt_payment) filter (where days_instalment < {cutoff_day})",
    )
    outcomes = summarize(
        top_account_per_customer(queue, DECILE, RULE_VALUE).join(
            customer_totals, CUSTOMER_ID, "left"
        ),
        DECILE,
        customer_count="count(*)",
        expected_recovery_value=f"sum({RULE_VALUE})",
        paying_customers="count_if(has_paid)",
        amount_paid="sum(amount)",
        arrears_paid="sum(arrears)",
    )
    deciles = project(
        summarize(queue, DECILE, account_count="count(*)").join(
            outcomes, DECILE, "left"
        ),
        DECILE,
        "account_count",
        **{name: null_to_zero(name) for name in outcomes.columns[1:]},
    )
    cumulative_share = safe_divide(
        f"sum(amount_paid) over (order by {DECILE})", "sum(amount_paid) over ()"
    )
    return extend(deciles, cumulative_paid_share=cumulative_share)


def _in_period(column: str, start_day: int, period_days: int) -> str:
    return f"{column} >= {start_day} and {column} < {start_day + period_days}"
