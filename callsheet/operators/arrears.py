"""Installment reconciliation, current arrears and the monthly aging report.

The marts compare each partial payment with the full amount due and count unpaid rows as on time.
These operators aggregate partial payments first and treat unpaid amounts as outstanding.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from callsheet.functions.expressions import null_to_zero
from callsheet.functions.frames import extend, project, summarize
from callsheet.operators.windows import repartition_for_aggregation
from callsheet.policy import DAYS_PER_MONTH, OVERDUE_BANDS
from callsheet.schemas import CUSTOMER_ID, LOAN_ID, PAYMENTS

HISTORY_MONTHS = 96

_VERSION_COLUMN = "num_instalment_version"


def _to_decimal(amount: str) -> str:
    """Return an expression that casts an amount to decimal, giving null on overflow."""
    return f"try_cast({amount} as decimal(28, 10))"


def reconcile_installments(payments: DataFrame) -> DataFrame:
    """One row per installment, from the distinct rows of its latest payment plan.

    Amounts are added and subtracted as decimals, so half a cent rounds away from zero.
    """
    valid_df = project(payments, *PAYMENTS.types).filter(
        " and ".join(f"{column} is not null" for column in PAYMENTS.key)
    )
    paid_decimal = _to_decimal("amt_payment")
    exact_sum = f"double(round(sum({paid_decimal}), 2))"
    total_paid = f"if(count({paid_decimal}) = count(amt_payment), {exact_sum}, round(sum(amt_payment), 2))"
    aggregates = {
        "payment_rows": "count(*)",
        "due_day": "min(days_instalment)",
        "last_paid_day": "max(days_entry_payment)",
        "amount_due": "max(amt_instalment)",
        "amount_paid": null_to_zero(total_paid),
    }
    deduplicated_df = repartition_for_aggregation(valid_df, *PAYMENTS.key).distinct()
    versions_df = summarize(
        deduplicated_df, *PAYMENTS.key, _VERSION_COLUMN, **aggregates
    )
    version_expr = f"coalesce({_VERSION_COLUMN}, double('-inf'))"
    latest_aggregates = {name: f"max_by({name}, {version_expr})" for name in aggregates}
    latest_df = summarize(versions_df, *PAYMENTS.key, **latest_aggregates)
    exact_shortfall = (
        f"double(round({_to_decimal('amount_due')} - {_to_decimal('amount_paid')}, 2))"
    )
    shortfall = f"coalesce({exact_shortfall}, round(amount_due - amount_paid, 2))"
    return extend(latest_df, shortfall=f"if(amount_due > amount_paid, {shortfall}, 0D)")


def open_arrears(installments: DataFrame) -> DataFrame:
    """Aggregate reconciled installments that are past due and not fully paid, by customer."""
    arrears_df = summarize(
        installments.filter("shortfall > 0 and due_day < 0"),
        CUSTOMER_ID,
        open_installments="count(*)",
        open_loans=f"count(distinct {LOAN_ID})",
        arrears_amount="sum(shortfall)",
        days_past_due="-min(due_day)",
    )
    return extend(arrears_df, arrears_bucket=OVERDUE_BANDS.label("days_past_due"))


def aging_by_month(payments: DataFrame, months: int = HISTORY_MONTHS) -> DataFrame:
    """Count customers in arrears by aging bucket, as of now and each past month end.

    Each row is exploded only into the month ends at which it was overdue, which for most payments
    is none. This needs a single scan and avoids a join to a calendar table.
    """

    def to_clamped_months(day: str) -> str:
        return f"least(greatest({day} / {DAYS_PER_MONTH}, {-months - 1}), 1)"

    intervals_df = project(
        payments.filter(f"{CUSTOMER_ID} is not null and days_instalment is not null"),
        CUSTOMER_ID,
        "days_instalment",
        first_open=f"floor({to_clamped_months('days_instalment')}) + 1",
        last_open=f"if(days_entry_payment is null, 0, ceil({to_clamped_months('days_entry_payment')}) - 1)",
    )
    overdue_df = extend(
        intervals_df.filter("first_open <= last_open"),
        as_of_month="explode(sequence(first_open, last_open))",
    )
    aging_df = summarize(
        overdue_df,
        CUSTOMER_ID,
        "as_of_month",
        age=f"as_of_month * {DAYS_PER_MONTH} - min(days_instalment)",
    )
    return summarize(
        extend(aging_df, arrears_bucket=OVERDUE_BANDS.label("age")),
        "as_of_month",
        "arrears_bucket",
        customer_count="count(*)",
        avg_days_past_due="avg(age)",
    )
