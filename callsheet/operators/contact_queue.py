"""Rule-based contact queue: all accounts that have ever been late, ranked by priority."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from callsheet.functions.frames import extend, project, summarize
from callsheet.operators.ranking import ntile_expr, add_global_rank
from callsheet.operators.rules import (
    LABEL,
    PROPENSITY,
    RULE_PRIORITY,
    RULE_VALUE,
    MAX_DELAY,
    next_action_expr,
    build_value_rules,
)
from callsheet.operators.windows import POSITION
from callsheet.policy import DEFAULT_POLICY, RECENT_WINDOW_SIZES, Policy
from callsheet.schemas import CUSTOMER_ID

RANK = "priority_rank"
DECILE = "priority_decile"

_RULE_SORT_COLUMNS = (RULE_PRIORITY, RULE_VALUE, MAX_DELAY)
# Tie-breakers between the accounts of a customer with duplicate applications.
_APPLICATION_DETAILS = (
    "customer_age_band",
    "customer_income_band",
    "loan_contract_type",
    "loan_amount",
    "loan_annuity_amount",
)
_SORT_EXPRESSIONS = (
    *(f"-{name}" for name in _RULE_SORT_COLUMNS),
    CUSTOMER_ID,
    *_APPLICATION_DETAILS,
)
ORDER_COLUMNS = (*_RULE_SORT_COLUMNS, CUSTOMER_ID, *_APPLICATION_DETAILS)

# Columns shown to collectors, after the customer ID, rank and decile.
QUEUE_COLUMNS = (
    LABEL,
    PROPENSITY,
    RULE_VALUE,
    RULE_PRIORITY,
    "risk_band",
    "queue_band",
    "channel_recommendation",
    "aging_bucket",
    "severity_band",
    MAX_DELAY,
    "installment_late_count",
    "installment_outstanding_balance_proxy",
    *(
        f"monthly_recent_{window_size}_stress_rate"
        for window_size in RECENT_WINDOW_SIZES
    ),
    "monthly_stress_trend",
    "bureau_overdue_ratio",
    "previous_approval_ratio",
    *_APPLICATION_DETAILS,
    "next_best_action",
)


def valued_accounts(features: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Add expected recovery, priority and next best action to the feature mart, without ranking."""
    return extend(
        features, **build_value_rules(policy), next_best_action=next_action_expr()
    )


def build_rule_queue(
    accounts: DataFrame, columns: Sequence[str] = QUEUE_COLUMNS
) -> DataFrame:
    """Rank accounts by priority and return the customer ID, rank, decile and ``columns``."""
    pruned_df = project(accounts, *dict.fromkeys([*columns, *ORDER_COLUMNS]))
    ranked_df = extend(
        add_global_rank(pruned_df, _SORT_EXPRESSIONS),
        **{RANK: POSITION, DECILE: ntile_expr()},
    )
    return project(ranked_df, CUSTOMER_ID, RANK, DECILE, *columns)


def top_account_per_customer(queue: DataFrame, *columns: str) -> DataFrame:
    """Return the rank and ``columns`` of each customer's top-ranked account."""
    top_df = summarize(
        queue, CUSTOMER_ID, first=f"min(struct({', '.join([RANK, *columns])}))"
    )
    return top_df.select(CUSTOMER_ID, "first.*")


def top_k_accounts(
    accounts: DataFrame, k: int, columns: Sequence[str] = QUEUE_COLUMNS
) -> DataFrame:
    """Return the first ``k`` rows of the queue, using a top-k query to avoid a global sort."""
    top_df = accounts.orderBy(*map(expr, _SORT_EXPRESSIONS)).limit(k)
    ranked_df = extend(
        top_df,
        **{
            RANK: f"bigint(row_number() over (order by {', '.join(_SORT_EXPRESSIONS)}))"
        },
    )
    return project(ranked_df, RANK, CUSTOMER_ID, *columns)
