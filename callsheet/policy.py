"""Business rule configuration: bands, lookups, thresholds and build options."""

from __future__ import annotations

from dataclasses import dataclass

from callsheet.functions.expressions import Bins, Value

DAYS_PER_YEAR = 365.25
DAYS_PER_MONTH = 30
# Sentinel value of days_employed for unemployed applicants.
DAYS_EMPLOYED_SENTINEL = 365243
# Window sizes, in payments or observed months, for the rolling and recent metrics.
RECENT_WINDOW_SIZES = (3, 6, 12)
DECILES = 10

# Reporting bands, defined by their upper bounds.
AGE_BANDS = Bins(
    (30, 40, 50, 60),
    ("under_30", "30_39", "40_49", "50_59", "60_plus"),
    inclusive=False,
)
INCOME_BANDS = Bins(
    (150_000, 250_000, 500_000),
    ("income_low", "income_mid", "income_upper_mid", "income_high"),
    inclusive=False,
)
EMPLOYMENT_BANDS = Bins((1, 3, 7), ("under_1", "1_3", "3_7", "7_plus"), inclusive=False)
MONTH_BANDS = Bins(
    (0, 3, 6, 12),
    ("current", "recent_1_3", "recent_4_6", "recent_7_12", "historical_13_plus"),
)
OVERDUE_BANDS = Bins((0, 30, 60, 90), ("current", "0_30", "31_60", "61_90", "90_plus"))

# Credit bureau monthly status codes: X = unknown, C = closed, 0 = current, 1-5 = arrears severity.
STABLE_STATUSES = ("X", "C", "0")
ARREARS_STATUSES = ("1", "2", "3", "4", "5")
CURED_STATUSES = ("C", "0")

# Risk bands for dashboards: rank, name, score range and recommended action.
RISK_BANDS = (
    (1, "low risk", 0.75, 1.0, "call"),
    (2, "watchlist", 0.55, 0.7499, "sms"),
    (3, "high risk", 0.35, 0.5499, "field_visit"),
    (4, "critical risk", 0.0, 0.3499, "legal"),
)

# Contact channels: rank, name and default action.
CHANNELS = (
    (1, "call", "call_now"),
    (2, "sms", "short_text_follow_up"),
    (3, "email", "email_nudge"),
    (4, "field_visit", "field_collection_visit"),
    (5, "legal", "legal_escalation"),
)

# Next collection action for each risk band.
NEXT_ACTIONS = {
    "low risk": "call_follow_up",
    "watchlist": "sms_follow_up",
    "high risk": "field_visit",
    "critical risk": "legal_escalation",
}


@dataclass(frozen=True)
class Policy:
    """Label and treatment thresholds (all inclusive), plus build options."""

    # A customer's maximum payment delay, in days.
    short_delay_days: float = 30.0
    medium_delay_days: float = 60.0
    long_delay_days: float = 90.0
    # The share of a customer's payments that were late.
    rarely_late_share: float = 0.10
    sometimes_late_share: float = 0.25
    # The maximum mean delay over the last three and six payments to count as recovered.
    recovered_3_delay_days: float = 5.0
    recovered_6_delay_days: float = 10.0
    # The share of a customer's bureau accounts that are overdue.
    clean_bureau_share: float = 0.10
    tolerable_bureau_share: float = 0.25
    # The share of a customer's three recent months that were stressed.
    calm_stress_rate: float = 0.25
    tolerable_stress_rate: float = 0.40
    # The recovery probability at each rule level, from never late to highest risk.
    propensities: tuple[float, float, float, float, float] = (
        0.84,
        0.76,
        0.62,
        0.42,
        0.18,
    )
    # A maximum delay of this many days doubles an account's priority.
    urgency_doubling_days: float = 90.0

    # Select recent payments by latest due day instead of highest installment number.
    recent_by_due_day: bool = False
    # Select recent months by newest month instead of largest month index.
    recent_by_newest_month: bool = False
    # Pair each application with its own loan, so an ID with k rows yields k accounts, not k^2.
    one_account_per_application: bool = False

    def delay_scale(self, *labels: Value) -> Bins:
        """Return bins mapping the maximum delay to four labels: short, medium, long and longer."""
        return Bins(
            (self.short_delay_days, self.medium_delay_days, self.long_delay_days),
            labels,
        )


DEFAULT_POLICY = Policy()
