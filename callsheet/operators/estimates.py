"""Approximate portfolio metrics using mergeable sketches to avoid exact sorts and distinct counts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from callsheet.functions.expressions import flag, literal, quoted
from callsheet.functions.frames import extend, project, summarize
from callsheet.operators.installments import with_lateness
from callsheet.operators.monthly import MONTH_INDEX
from callsheet.policy import DECILES
from callsheet.schemas import CUSTOMER_ID
from callsheet.scratch import materialize

# Maximum rank error of an approximate quantile, as a fraction of the row count.
RANK_ERROR = 0.0002
# Distinct counts are exact up to 2**14 customers, and then have a standard error of 0.8%.
HLL_LG_CONFIG_K = 14
STRESS_LOOKBACK_MONTHS = 12

_DELAY_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def delay_percentiles(payments: DataFrame) -> DataFrame:
    """Estimate late-payment delay percentiles per due year, plus an overall row with a null year."""
    late_payments = with_lateness(payments).filter("late_days > 0")
    probabilities = ", ".join(map(literal, _DELAY_QUANTILES.values()))
    percentiles = payments.sparkSession.sql(
        f"""
        select due_year, count(*) as late_rows,
               percentile_approx(late_days, array({probabilities}), {round(1 / RANK_ERROR)}) as delays
        from {{late}}
        group by rollup (due_year)
        """,
        late=project(
            late_payments, "late_days", due_year="floor(days_instalment / 365)"
        ),
    )
    quantile_exprs = {
        name: f"delays[{index}]" for index, name in enumerate(_DELAY_QUANTILES)
    }
    return project(percentiles, "due_year", "late_rows", **quantile_exprs)


def stressed_customer_counts(statements: DataFrame) -> DataFrame:
    """Estimate monthly distinct active, stressed and trailing 12-month stressed customer counts.

    Sketches are built once per month, and the trailing count is a union of twelve sketches.
    A theta sketch depends only on the set of ids, so row order and duplicates do not affect it.
    """
    monthly_sketches = summarize(
        statements.filter(f"{CUSTOMER_ID} is not null and {MONTH_INDEX} is not null"),
        MONTH_INDEX,
        events="sum(copies)",
        active=f"theta_sketch_estimate(theta_sketch_agg({CUSTOMER_ID}, {HLL_LG_CONFIG_K}))",
        stressed=f"theta_sketch_agg({CUSTOMER_ID}, {HLL_LG_CONFIG_K}) filter (where stress_flag = 1)",
    )
    exploded_sketches = extend(
        monthly_sketches.withColumnRenamed(MONTH_INDEX, "observed"),
        **{
            MONTH_INDEX: f"explode(sequence(observed - {STRESS_LOOKBACK_MONTHS - 1}, observed))"
        },
    )
    same_month_filter = f"filter (where observed = {MONTH_INDEX})"
    return summarize(
        exploded_sketches,
        MONTH_INDEX,
        event_count=f"max(events) {same_month_filter}",
        active_customers=f"max(active) {same_month_filter}",
        stressed_customers=f"max(theta_sketch_estimate(stressed)) {same_month_filter}",
        stressed_customers_12m=f"theta_sketch_estimate(theta_union_agg(stressed, {HLL_LG_CONFIG_K}))",
    ).filter("event_count is not null")


def with_approximate_decile(accounts: DataFrame, score_column: str) -> DataFrame:
    """Add ``approx_decile`` (1 = highest scores) using nine approximate cutoffs instead of a sort."""
    materialized = materialize(accounts)
    probabilities = [decile / DECILES for decile in range(1, DECILES)]
    negated_scores = project(materialized, negated=f"-{quoted(score_column)}")
    cutoffs = negated_scores.approxQuantile("negated", probabilities, RANK_ERROR)
    below_cutoff_flags = (
        flag(f"{quoted(score_column)} < {literal(-cutoff)}") for cutoff in cutoffs
    )
    return extend(materialized, approx_decile=" + ".join(["1L", *below_cutoff_flags]))
