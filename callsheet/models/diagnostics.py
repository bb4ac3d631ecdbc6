"""Model diagnostics: score distributions and comparisons of the model and rule-based queues."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from callsheet.functions.expressions import literal, null_to_zero, quoted, safe_divide
from callsheet.functions.frames import (
    extend,
    project,
    union_all,
    summarize,
    explode_rows,
)
from callsheet.models.bundle import SCORE, Model
from callsheet.models.metrics import compute_metrics
from callsheet.models.scoring import (
    MODEL_PRIORITY,
    MODEL_VALUE,
    MODEL_SORT_COLUMNS,
    build_model_queue,
    with_model_values,
)
from callsheet.operators.contact_queue import (
    DECILE,
    ORDER_COLUMNS,
    RANK,
    build_rule_queue,
    valued_accounts,
)
from callsheet.operators.rules import (
    EXPOSURE,
    LABEL,
    PROPENSITY,
    RULE_PRIORITY,
    RULE_VALUE,
)
from callsheet.policy import DEFAULT_POLICY, Policy
from callsheet.schemas import CUSTOMER_ID
from callsheet.scratch import materialize
from callsheet.session import run_concurrently

SCORE_BINS = 10
COHORT_DIMENSIONS = (
    "customer_age_band",
    "customer_income_band",
    "customer_gender_band",
    "aging_bucket",
)


def score_histogram(valued_df: DataFrame, bins: int = SCORE_BINS) -> DataFrame:
    """Return account count, mean score and expected recovery per equal-width bin, even if empty."""
    binned_df = extend(
        valued_df, score_bin=f"least(greatest(floor({SCORE} * {bins}) + 1, 1), {bins})"
    )
    bin_stats = summarize(
        binned_df,
        "score_bin",
        size="count(*)",
        mean=f"avg({SCORE})",
        value=f"sum({MODEL_VALUE})",
    )
    all_bins = valued_df.sparkSession.range(1, bins + 1, numPartitions=1).toDF(
        "score_bin"
    )
    return project(
        all_bins.join(bin_stats, "score_bin", "left"),
        "score_bin",
        account_count=null_to_zero("size"),
        avg_model_score="mean",
        expected_recovery_value=null_to_zero("value"),
    )


def baseline_comparison(scored_df: DataFrame) -> DataFrame:
    """Return mean model score, difference from baseline and label rate per rule baseline value."""
    return summarize(
        scored_df,
        PROPENSITY,
        account_count="count(*)",
        avg_model_score=f"avg({SCORE})",
        avg_difference=f"avg({SCORE} - {PROPENSITY})",
        avg_abs_difference=f"avg(abs({SCORE} - {PROPENSITY}))",
        label_rate=f"avg({LABEL})",
    )


def cohort_metrics(
    scored_df: DataFrame, dimensions: Sequence[str] = COHORT_DIMENSIONS
) -> DataFrame:
    """Compute ranking metrics per cohort of each dimension, to show where a model underperforms."""
    cohort_exprs = (
        {"dimension": literal(name), "cohort": f"string({quoted(name)})"}
        for name in dimensions
    )
    cohorts_df = explode_rows(scored_df, CUSTOMER_ID, LABEL, SCORE, rows=cohort_exprs)
    return compute_metrics(cohorts_df, by=["dimension", "cohort"])


def build_comparison_queues(
    features: DataFrame, model: Model, *columns: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Build the 'rule' and 'model' queues with a common schema, scanning the feature mart once."""
    valued_df = valued_accounts(with_model_values(features, model, policy), policy)
    materialized_df = materialize(
        project(
            valued_df, *dict.fromkeys([*ORDER_COLUMNS, *MODEL_SORT_COLUMNS, *columns])
        )
    )

    def build_queue(name: str) -> DataFrame:
        if name == "rule":
            queue_df = build_rule_queue(
                materialized_df, [RULE_PRIORITY, RULE_VALUE, *columns]
            )
            queue_df = queue_df.withColumnsRenamed(
                {RULE_PRIORITY: MODEL_PRIORITY, RULE_VALUE: MODEL_VALUE}
            )
        else:
            queue_df = build_model_queue(
                project(materialized_df, CUSTOMER_ID, *MODEL_SORT_COLUMNS, *columns)
            )
        common_columns = (
            RANK,
            DECILE,
            CUSTOMER_ID,
            MODEL_PRIORITY,
            MODEL_VALUE,
            *columns,
        )
        return project(
            extend(queue_df, queue_name=literal(name)), "queue_name", *common_columns
        )

    return union_all(
        run_concurrently(features.sparkSession, build_queue, ("rule", "model"))
    )


def decile_moves(queues: DataFrame) -> DataFrame:
    """Count customers by their best decile in the rule queue and in the model queue."""
    decile_exprs = {
        f"{name}_decile": f"min({DECILE}) filter (where queue_name = '{name}')"
        for name in ("rule", "model")
    }
    transitions = summarize(
        summarize(queues, CUSTOMER_ID, **decile_exprs),
        *decile_exprs,
        customer_count="count(*)",
    )
    share_expr = "customer_count / sum(customer_count) over (partition by rule_decile)"
    return extend(transitions, share_of_rule_decile=share_expr)


def cumulative_gains(queues: DataFrame) -> DataFrame:
    """Compute the cumulative share of recoverable exposure and the lift per queue and decile."""
    deciles = summarize(
        queues,
        "queue_name",
        DECILE,
        account_count="count(*)",
        recoverable_count=f"count_if({LABEL} = 1)",
        recoverable_exposure=f"sum(if({LABEL} = 1, {EXPOSURE}, 0D))",
    )
    running_window = f"partition by queue_name order by {DECILE}"
    full_window = (
        f"{running_window} rows between unbounded preceding and unbounded following"
    )
    base_rate = f"(sum(recoverable_count) over ({full_window}) / sum(account_count) over ({full_window}))"
    exposure_sum = "sum(recoverable_exposure) over"
    return extend(
        deciles,
        cumulative_exposure_share=safe_divide(
            f"{exposure_sum} ({running_window})", f"{exposure_sum} ({full_window})"
        ),
        lift=null_to_zero(safe_divide("recoverable_count / account_count", base_rate)),
    )
