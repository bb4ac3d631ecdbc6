"""Roll rates between arrears statuses for bureau accounts, and cure forecasts based on them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from callsheet.functions.expressions import case_when, literal, is_in
from callsheet.functions.frames import extend, project, summarize
from callsheet.operators.windows import repartition_for_aggregation
from callsheet.policy import ARREARS_STATUSES, CURED_STATUSES, STABLE_STATUSES
from callsheet.schemas import BUREAU_ACCOUNT_ID, MONTH

PROJECTION_MONTHS = 24

# Ordered from best to worst. Duplicate account-months resolve to the worst status.
_STATUSES = (*STABLE_STATUSES, *ARREARS_STATUSES)


def compute_roll_rates(monthly_df: DataFrame) -> DataFrame:
    """Return each month-to-month status transition's count and share of its source status."""
    transitions_df = _count_transitions(monthly_df).filter("to_status is not null")
    return project(
        transitions_df, "from_status", "to_status", "transition_count", "roll_rate"
    )


def forecast_cures(
    monthly_df: DataFrame, horizon: int = PROJECTION_MONTHS
) -> DataFrame:
    """Forecast cured accounts per arrears status and month ahead, assuming constant roll rates.

    The probability of a cure within k months is derived from the probabilities for k - 1 months.
    The recurrence runs over the transition table, which has at most 72 rows for any input.
    """
    matrix_df = summarize(
        _count_transitions(monthly_df), moves="sort_array(collect_list(struct(*)))"
    )
    initial_probs = ", ".join(
        f"{literal(status)}, {literal(float(status in CURED_STATUSES))}"
        for status in _STATUSES
    )
    outgoing_transitions = "filter(moves, move -> move.from_status = status and move.to_status is not null)"
    weighted_prob = "move.roll_rate * chances[move.to_status]"
    cure_prob = (
        f"aggregate({outgoing_transitions}, 0D, (sum, move) -> sum + {weighted_prob})"
    )
    next_probs = (
        "transform_values(chances,"
        f" (status, chance) -> if({is_in('status', CURED_STATUSES)}, 1D, least({cure_prob}, 1D)))"
    )
    horizons_df = extend(
        matrix_df, months_ahead=f"explode(sequence(1L, {literal(horizon)}))"
    )
    probabilities_df = extend(
        horizons_df,
        chances=(
            f"aggregate(sequence(1, months_ahead), map({initial_probs}),"
            f" (chances, month) -> {next_probs})"
        ),
        start_status=f"explode(array({', '.join(map(literal, ARREARS_STATUSES))}))",
    )
    forecast_df = project(
        probabilities_df,
        "start_status",
        "months_ahead",
        cure_probability="chances[start_status]",
        account_count=(
            "aggregate(moves, 0L,"
            " (sum, move) -> sum + if(move.from_status = start_status, move.standing, 0))"
        ),
    )
    return extend(forecast_df, expected_cured="account_count * cure_probability")


def _count_transitions(monthly_df: DataFrame) -> DataFrame:
    """Count transitions by status and next month's status, which is null if unreported.

    ``standing`` counts the account-months that are the latest for their account.
    """
    level_cases = (
        (f"status = {literal(status)}", level) for level, status in enumerate(_STATUSES)
    )
    valid_df = monthly_df.filter(
        f"{BUREAU_ACCOUNT_ID} is not null and {MONTH} is not null and {is_in('status', _STATUSES)}"
    )
    levels_df = project(
        valid_df,
        BUREAU_ACCOUNT_ID,
        MONTH,
        level=case_when(*level_cases, otherwise=None),
    )
    partitioned_df = repartition_for_aggregation(levels_df, BUREAU_ACCOUNT_ID)
    # Deduplicate by account and month so each window partition is bounded by the number of months.
    deduped_df = summarize(partitioned_df, BUREAU_ACCOUNT_ID, MONTH, level="max(level)")
    window = f"over (partition by {BUREAU_ACCOUNT_ID} order by {MONTH})"
    with_next_df = extend(
        deduped_df, next_month=f"lead({MONTH}) {window}", next=f"lead(level) {window}"
    )
    counts_df = summarize(
        extend(with_next_df, next_level=f"if(next_month - 1 = {MONTH}, next, null)"),
        "level",
        "next_level",
        transition_count="count(next_level)",
        standing="count_if(next_month is null)",
    )
    status_array = f"array({', '.join(map(literal, _STATUSES))})"
    return project(
        counts_df,
        from_status=f"get({status_array}, int(level))",
        to_status=f"get({status_array}, int(next_level))",
        transition_count="transition_count",
        roll_rate="try_divide(transition_count, sum(transition_count) over (partition by level))",
        standing="standing",
    )
