"""Payment-level lateness metrics and customer-level repayment behaviour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from callsheet.functions.expressions import flag, literal, safe_divide
from callsheet.functions.frames import extend, project, union_all, summarize
from callsheet.operators.windows import (
    GROUP_SIZE,
    POSITION,
    OrderedGroups,
    TrailingMeans,
    repartition_for_group_limit,
)
from callsheet.policy import DEFAULT_POLICY, OVERDUE_BANDS, RECENT_WINDOW_SIZES, Policy
from callsheet.schemas import CUSTOMER_ID, INSTALLMENT_NUMBER, LOAN_ID, PAYMENTS

# greatest() skips nulls, so an unpaid installment counts as neither late nor underpaid.
LATENESS_EXPRESSIONS = {
    "late_days": "greatest(days_entry_payment - days_instalment, 0D)",
    "payment_ratio": safe_divide("amt_payment", "amt_instalment"),
    "payment_gap": "greatest(amt_instalment - amt_payment, 0D)",
}

EVENT_ATTRIBUTES = {
    "collection_event_flag": flag("late_days > 0"),
    "collection_age_bucket": OVERDUE_BANDS.label("late_days"),
}

# Maps each customer ledger column to (per-payment expression, aggregate function).
_LEDGER_AGGREGATES = {
    "payments": ("1L", "sum"),
    "late_payments": (flag("late_days > 0"), "sum"),
    "worst_delay": ("late_days", "max"),
    "delay_sum": ("late_days", "sum"),
    "rated_payments": (flag("payment_ratio is not null"), "sum"),
    "ratio_sum": ("payment_ratio", "sum"),
    "due_sum": ("amt_instalment", "sum"),
    "paid_sum": ("amt_payment", "sum"),
    "gap_sum": ("payment_gap", "sum"),
    "last_delivery": ("delivery", "max"),
}

# Aggregates over the most recent payments. ``place`` is the recency rank (1 = latest).
_RECENT_AGGREGATES = {
    "latest_ratio": "max(if(place = 1, payment_ratio, null))",
    **{
        f"delay_of_{window_size}": f"avg(if(place <= {window_size}, late_days, null))"
        for window_size in (1, *RECENT_WINDOW_SIZES)
    },
}

_LIFETIME_MEASURES = {
    "installment_count": "payments",
    "installment_late_count": "late_payments",
    "installment_late_ratio": "late_payments / payments",
    "installment_max_delay_days": "worst_delay",
    "installment_avg_delay_days": "delay_sum / payments",
    "installment_on_time_count": "payments - late_payments",
    "installment_on_time_ratio": "(payments - late_payments) / payments",
    "installment_avg_payment_ratio": "try_divide(ratio_sum, rated_payments)",
    "installment_sum_payment_ratio": "ratio_sum",
    "installment_total_instalment_amount": "due_sum",
    "installment_total_payment_amount": "paid_sum",
    "installment_payment_gap_total": "gap_sum",
    "installment_outstanding_balance_proxy": "gap_sum",
}

_RECENT_MEASURES = {
    "installment_latest_payment_ratio": "latest_ratio",
    "installment_latest_late_days": "delay_of_1",
    **{
        f"installment_recent_{window_size}_delay_avg": f"delay_of_{window_size}"
        for window_size in RECENT_WINDOW_SIZES
    },
    "installment_delay_trend": f"delay_of_{min(RECENT_WINDOW_SIZES)} - delay_of_{max(RECENT_WINDOW_SIZES)}",
    "installment_payment_ratio_trend": "latest_ratio - try_divide(ratio_sum, rated_payments)",
}


def _payment_order(policy: Policy) -> list[str]:
    """The order of a customer's payments over all loans. Only identical rows tie."""
    leading_keys = [INSTALLMENT_NUMBER, "days_instalment"]
    return [
        *(reversed(leading_keys) if policy.recent_by_due_day else leading_keys),
        "coalesce(days_entry_payment, days_instalment)",
        LOAN_ID,
        "num_instalment_version",
        "amt_instalment",
        "amt_payment",
        "days_entry_payment",
    ]


def with_lateness(payments: DataFrame) -> DataFrame:
    """Return the payment columns plus days late, payment ratio and shortfall against the full amount due."""
    return project(payments, *PAYMENTS.types, **LATENESS_EXPRESSIONS)


def payment_facts(payments: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Return payments with lateness metrics, per-customer sequence numbers and rolling mean delays."""
    rolling_windows = {
        f"rolling_{window_size}_delay": window_size
        for window_size in RECENT_WINDOW_SIZES
    }
    customer_groups = OrderedGroups.of(
        project(payments, *PAYMENTS.types), [CUSTOMER_ID], _payment_order(policy)
    )
    return project(
        customer_groups.accumulate(
            means=TrailingMeans(LATENESS_EXPRESSIONS["late_days"], rolling_windows)
        ),
        *PAYMENTS.types,
        installment_seq=POSITION,
        **LATENESS_EXPRESSIONS,
        **{name: name for name in rolling_windows},
        reverse_installment_seq=f"{GROUP_SIZE} - {POSITION} + 1",
    )


def collection_events(facts: DataFrame) -> DataFrame:
    """Convert all payment facts, including on-time ones, to events with a late flag and age bucket."""
    return project(
        facts.withColumnRenamed("installment_seq", "event_sequence"),
        CUSTOMER_ID,
        LOAN_ID,
        "event_sequence",
        *LATENESS_EXPRESSIONS,
        **EVENT_ATTRIBUTES,
    )


def lifetime_totals(payments: DataFrame) -> DataFrame:
    """Compute lifetime lateness, payment and shortfall metrics per customer in one aggregation."""
    return project(
        _aggregate_ledger_entries(_to_ledger_entries(payments)),
        CUSTOMER_ID,
        **_LIFETIME_MEASURES,
    )


def build_payment_ledger(
    payments: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    *,
    carried: DataFrame | None = None,
    delivery: int = 0,
    keep_anonymous: bool = True,
) -> DataFrame:
    """Build one fixed-size state row per customer, from which all repayment behaviour is derived.

    Each row holds running totals, the most recent payments and the highest ``delivery`` number seen.
    For an incremental update, pass the existing ledger rows of the customers in ``payments`` as
    ``carried``. The result matches a full recompute regardless of the order payments arrived in.

    Payments with a null customer id are grouped as one anonymous customer. Setting
    ``keep_anonymous=False`` drops them, which keeps the ledger partitioned by customer and lets
    Spark skip computing recent payments when only totals are used.
    """
    if not keep_anonymous:
        payments = payments.filter(f"{CUSTOMER_ID} is not null")
    entries = _to_ledger_entries(payments, delivery)
    candidates = repartition_for_group_limit(
        project(payments, *PAYMENTS.types), CUSTOMER_ID
    )
    if carried is not None:
        entries = union_all(
            [entries, project(carried, CUSTOMER_ID, *_LEDGER_AGGREGATES)]
        )
        candidates = union_all(
            [candidates, carried.selectExpr("inline(last_payments)")]
        )
    recent_metrics = _summarize_recent_payments(candidates, policy).withColumnRenamed(
        CUSTOMER_ID, "_payer"
    )
    join_condition = expr(f"{CUSTOMER_ID} {'<=>' if keep_anonymous else '='} _payer")
    return (
        _aggregate_ledger_entries(entries)
        .join(recent_metrics, join_condition, "left")
        .drop("_payer")
    )


def repayment_behavior(ledger: DataFrame) -> DataFrame:
    """Return each customer's lifetime totals, latest payment metrics, recent delays and trends."""
    return project(ledger, CUSTOMER_ID, **_LIFETIME_MEASURES, **_RECENT_MEASURES)


def repayment_behavior_from_facts(facts: DataFrame) -> DataFrame:
    """Compute ``repayment_behavior`` from stored payment facts.

    The facts already have sequence numbers and are clustered by customer, so this needs no sort
    and shuffles little data.
    """
    ranked = extend(facts, place="reverse_installment_seq", delivery="0L")
    agg_exprs = {
        name: f"{agg_func}({expression})"
        for name, (expression, agg_func) in _LEDGER_AGGREGATES.items()
    }
    return repayment_behavior(
        summarize(ranked, CUSTOMER_ID, **agg_exprs, **_RECENT_AGGREGATES)
    )


def with_behavior(ledger: DataFrame) -> DataFrame:
    """Add repayment behaviour columns to the ledger, so one table serves as both state and mart."""
    return extend(ledger, **_LIFETIME_MEASURES, **_RECENT_MEASURES)


def _to_ledger_entries(payments: DataFrame, delivery: int = 0) -> DataFrame:
    entry_exprs = {
        name: expression for name, (expression, _) in _LEDGER_AGGREGATES.items()
    }
    return project(
        extend(with_lateness(payments), delivery=literal(delivery)),
        CUSTOMER_ID,
        **entry_exprs,
    )


def _aggregate_ledger_entries(entries: DataFrame) -> DataFrame:
    agg_exprs = {
        name: f"{agg_func}({name})"
        for name, (_, agg_func) in _LEDGER_AGGREGATES.items()
    }
    return summarize(entries, CUSTOMER_ID, **agg_exprs)


def _summarize_recent_payments(payments: DataFrame, policy: Policy) -> DataFrame:
    """Aggregate each customer's most recent payments.

    Spark also applies the row number limit before the shuffle, so each input task emits at most
    a dozen rows per customer, even for the largest one.
    """
    order_by_desc = ", ".join(
        f"{expression} desc" for expression in _payment_order(policy)
    )
    ranked = extend(
        payments,
        place=f"row_number() over (partition by {CUSTOMER_ID} order by {order_by_desc})",
    )
    recent_payments = extend(
        ranked.filter(f"place <= {max(RECENT_WINDOW_SIZES)}"), **LATENESS_EXPRESSIONS
    )
    collect_expr = f"collect_list(struct({', '.join(PAYMENTS.types)}))"
    return summarize(
        recent_payments, CUSTOMER_ID, **_RECENT_AGGREGATES, last_payments=collect_expr
    )
