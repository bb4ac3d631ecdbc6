"""Business rules as SQL expressions: recovery labels, treatments, value and priority."""

from __future__ import annotations

from collections.abc import Collection

from callsheet.functions.expressions import (
    Value,
    case_when,
    flag,
    literal,
    null_to_zero,
)
from callsheet.policy import NEXT_ACTIONS, OVERDUE_BANDS, Policy

LABEL = "proxy_recovery_label"
PROPENSITY = "recovery_propensity_baseline"
EXPOSURE = "outstanding_balance_proxy"
RULE_VALUE = "expected_recovery_value_proxy"
RULE_PRIORITY = "priority_score_baseline"
MAX_DELAY = "installment_max_delay_days"
RECENT_STRESS = "monthly_recent_3_stress_rate"

EVER_LATE = "installment_late_count > 0"
_NEVER_LATE = "installment_late_count = 0"


def _within_limits_expr(
    *,
    late_share: float | None = None,
    worst_delay: float | None = None,
    last_3_delay: float | None = None,
    last_6_delay: float | None = None,
    bureau_share: float | None = None,
    stress_rate: float | None = None,
) -> str:
    """Return a SQL predicate that is true when a customer is within all the given limits.

    A null bureau overdue ratio or stress rate is treated as 0.
    """
    limits = {
        "installment_late_ratio": late_share,
        MAX_DELAY: worst_delay,
        "installment_recent_3_delay_avg": last_3_delay,
        "installment_recent_6_delay_avg": last_6_delay,
        null_to_zero("bureau_overdue_ratio"): bureau_share,
        null_to_zero(RECENT_STRESS): stress_rate,
    }
    conditions = [
        f"{expr} <= {literal(limit)}"
        for expr, limit in limits.items()
        if limit is not None
    ]
    return f"({' and '.join(conditions)})"


def _max_delay_label_expr(
    policy: Policy, never_late_label: Value, *labels: Value
) -> str:
    return policy.delay_scale(*labels).label(MAX_DELAY, (_NEVER_LATE, never_late_label))


def build_label_rules(policy: Policy) -> dict[str, str]:
    """Build expressions for collections scope and a proxy recovery label from repayment behaviour.

    The data has no observed outcome, so a customer is labelled recovered when delinquency was mild
    and recent payments were nearly on time. The label is null for customers who were never late.
    """
    is_mild = _within_limits_expr(
        late_share=policy.rarely_late_share, worst_delay=policy.short_delay_days
    )
    is_moderate = _within_limits_expr(
        late_share=policy.sometimes_late_share, worst_delay=policy.medium_delay_days
    )
    is_recovered = (
        f"{is_mild} and {_within_limits_expr(last_3_delay=policy.recovered_3_delay_days)}"
        f" or {is_moderate} and {_within_limits_expr(last_6_delay=policy.recovered_6_delay_days)}"
    )
    return {
        "collections_scope_flag": flag(EVER_LATE),
        LABEL: f"if({EVER_LATE}, {flag(is_recovered)}, null)",
        "delinquency_age_bucket": _max_delay_label_expr(
            policy,
            "not_in_collections_scope",
            "short_delinquency",
            "medium_delinquency",
            "severe_delinquency",
            "critical_delinquency",
        ),
        "recovery_label_reason": case_when(
            (_NEVER_LATE, "good_standing"),
            (is_mild, "likely_recovered"),
            (is_moderate, "partially_recovered"),
            otherwise="not_recovered",
        ),
    }


def build_treatment_rules(policy: Policy) -> dict[str, str]:
    """Build expressions for rule-based recovery propensity, exposure, bands and contact channel."""
    is_rarely_late = _within_limits_expr(late_share=policy.rarely_late_share)
    is_reliable = _within_limits_expr(
        late_share=policy.rarely_late_share, bureau_share=policy.clean_bureau_share
    )
    is_manageable = _within_limits_expr(
        worst_delay=policy.short_delay_days, stress_rate=policy.tolerable_stress_rate
    )
    is_non_critical = (
        f"{_within_limits_expr(worst_delay=policy.medium_delay_days)}"
        f" or {_within_limits_expr(bureau_share=policy.tolerable_bureau_share)}"
    )
    is_low_stress = _within_limits_expr(stress_rate=policy.calm_stress_rate)
    tier_conditions = (
        _NEVER_LATE,
        f"{is_reliable} and {is_low_stress}",
        is_manageable,
        is_non_critical,
    )
    *tier_propensities, default_propensity = policy.propensities
    balance_col = "installment_outstanding_balance_proxy"
    return {
        PROPENSITY: case_when(
            *zip(tier_conditions, tier_propensities, strict=True),
            otherwise=default_propensity,
        ),
        "aging_bucket": _max_delay_label_expr(
            policy, "0_current", "1_0_30", "2_31_60", "3_61_90", "4_90_plus"
        ),
        "risk_band": case_when(
            (_NEVER_LATE, "low risk"),
            (is_reliable, "watchlist"),
            (is_non_critical, "high risk"),
            otherwise="critical risk",
        ),
        "channel_recommendation": policy.delay_scale(
            "call", "call", "field_visit", "legal"
        ).label(MAX_DELAY, (_NEVER_LATE, "email"), (is_rarely_late, "sms")),
        "queue_band": _max_delay_label_expr(
            policy, "monitor", "frontline", "priority", "urgent", "critical"
        ),
        EXPOSURE: f"if({balance_col} > 0, {balance_col}, {null_to_zero('loan_amount')})",
        "severity_band": _max_delay_label_expr(
            policy, "green", "amber", "orange", "red", "red"
        ),
    }


def build_aging_rules(policy: Policy) -> dict[str, str]:
    """Build expressions for the display name and sort rank of an account's aging bucket."""
    return {
        "aging_bucket_label": _max_delay_label_expr(policy, *OVERDUE_BANDS.labels),
        "aging_bucket_rank": _max_delay_label_expr(policy, 1, 2, 3, 4, 5),
    }


def priority_expr(
    value_expr: str,
    policy: Policy,
    available_cols: Collection[str] = (MAX_DELAY, RECENT_STRESS),
) -> str:
    """Return SQL for the priority score: expected recovery scaled by max delay and recent stress.

    Each factor applies only if its column is in ``available_cols``.
    """
    delay, stress = (
        null_to_zero(name) if name in available_cols else "0"
        for name in (MAX_DELAY, RECENT_STRESS)
    )
    return f"({value_expr}) * (1 + {delay} / {literal(policy.urgency_doubling_days)}) * (1 + {stress})"


def build_value_rules(policy: Policy) -> dict[str, str]:
    """Build expressions for expected recovery and priority from the rule-based propensity."""
    value_expr = f"{EXPOSURE} * {PROPENSITY}"
    return {RULE_VALUE: value_expr, RULE_PRIORITY: priority_expr(value_expr, policy)}


def next_action_expr() -> str:
    """Return SQL mapping a risk band to its next action, which may differ from the channel."""
    cases = (
        (f"risk_band = {literal(band)}", action)
        for band, action in NEXT_ACTIONS.items()
    )
    return case_when(*cases, otherwise=NEXT_ACTIONS["low risk"])
