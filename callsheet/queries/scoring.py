"""Queries for the model-based queue (standard scorecard) and its comparison with the rule queue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from callsheet.functions.expressions import literal
from callsheet.functions.frames import project, explode_rows
from callsheet.models import diagnostics
from callsheet.models.bundle import SCORE, Model
from callsheet.models.frames import numeric_columns
from callsheet.models.metrics import (
    TOP_FRACTION,
    compare_scores,
    leaderboard,
    compute_metrics,
)
from callsheet.models.scorecard import STANDARD_SCORECARD
from callsheet.models.scoring import MODEL_PRIORITY, MODEL_VALUE, with_model_values
from callsheet.operators import ranking
from callsheet.operators.contact_queue import DECILE, RANK
from callsheet.operators.rules import EXPOSURE, LABEL, PROPENSITY
from callsheet.operators.windows import POSITION
from callsheet.plans.catalog import MODEL_QUEUE, open_relations
from callsheet.plans.portfolio import Portfolio
from callsheet.plans.score import score_warehouse
from callsheet.queries.rule_queue import (
    MART_MODEL_FEATURES_SQL,
    RULE_RANKED_ACCOUNTS_SQL,
    mart_model_features,
)
from callsheet.queries.workspace import feature_warehouse, saved_scorecard
from callsheet.schemas import CUSTOMER_ID
from callsheet.scratch import new_scratch_path


def _score_accounts(spark: SparkSession, staging: str) -> DataFrame:
    """Score accounts with the standard scorecard, which does not need the monthly aggregates."""
    return with_model_values(
        Portfolio.at(spark, staging).rule_features, STANDARD_SCORECARD.model()
    )


def _build_queue_comparison(
    spark: SparkSession, staging: str, *columns: str
) -> DataFrame:
    features_df = Portfolio.at(spark, staging).rule_features
    return diagnostics.build_comparison_queues(
        features_df, STANDARD_SCORECARD.model(), *columns
    )


SCORECARD_MARGINS_SQL = f"""
select *, 2.47 - 7.9 * installment_late_ratio - 0.0213 * installment_max_delay_days
          - 0.83 * ifnull(bureau_overdue_ratio, 0)
          - 0.047 * if(isfinite(loan_credit_to_income_ratio), loan_credit_to_income_ratio, 0)
          as margin
from ({MART_MODEL_FEATURES_SQL})
"""

# All columns of the scored accounts table except the scoring timestamp.
MODEL_RANKED_ACCOUNTS_SQL = f"""
select *,
       row_number() over (
           order by priority_score desc, expected_recovery_value desc, model_score desc, sk_id_curr
       ) as priority_rank,
       1 + 10 * (priority_rank - 1) // count(*) over () as priority_decile,
       'scorecard' as model_name
from (
    select * exclude (margin), 1 / (1 + exp(-margin)) as model_score,
           model_score * outstanding_balance_proxy as expected_recovery_value,
           expected_recovery_value * (1 + installment_max_delay_days / 90)
               * ifnull(1 + monthly_recent_3_stress_rate, 1) as priority_score
    from ({SCORECARD_MARGINS_SQL})
)
"""


def mart_scored_accounts(spark: SparkSession, staging: str) -> DataFrame:
    """Run the scoring job and return its output table: all features plus score, value and rank."""
    warehouse = feature_warehouse(spark, staging)
    score_warehouse(spark, warehouse, saved_scorecard(spark))
    return open_relations(spark, warehouse)[MODEL_QUEUE]


def account_scoring(spark: SparkSession, staging: str) -> DataFrame:
    """Return the published model-based contact queue without the feature columns."""
    score_cols = (SCORE, MODEL_VALUE, MODEL_PRIORITY)
    queue_df = mart_scored_accounts(spark, staging)
    return project(
        queue_df, RANK, CUSTOMER_ID, *score_cols, DECILE, "model_name", "scored_at_utc"
    )


BARE_MODEL_SCORING_SQL = f"""
select model_name, sk_id_curr, model_score,
       model_score * outstanding_balance_proxy as expected_recovery_value
from (
    select *, unnest(['margin_only', 'class_only']) as model_name,
           unnest([margin, if(margin > 0, 1, 0)]) as model_score
    from ({SCORECARD_MARGINS_SQL})
)
"""


def bare_model_scoring(spark: SparkSession, staging: str) -> DataFrame:
    """Score accounts with two models saved without metadata: one margin-only, one class-only."""
    features_df = mart_model_features(spark, staging)
    feature_cols = numeric_columns(features_df)
    model_dir = new_scratch_path(spark, "models")
    row_exprs = []
    for output_type in ("margin", "class"):
        path = model_dir / f"{output_type}_only.model"
        STANDARD_SCORECARD.transformer(feature_cols, output_type).save(str(path))
        model = Model.load(path).for_columns(feature_cols)
        features_df = model.score(features_df).withColumnRenamed(SCORE, output_type)
        exprs = {SCORE: output_type, MODEL_VALUE: f"{output_type} * {EXPOSURE}"}
        row_exprs.append(
            {"model_name": literal(model.name), CUSTOMER_ID: CUSTOMER_ID, **exprs}
        )
    return explode_rows(features_df, rows=row_exprs)


TOP_FRACTION_SQL = f"""
select row_number() over (order by model_score desc, sk_id_curr) as score_rank, sk_id_curr,
       model_score, proxy_recovery_label
from ({MODEL_RANKED_ACCOUNTS_SQL})
qualify score_rank <= greatest(count(*) over () // 10, 1)
"""


def top_fraction(spark: SparkSession, staging: str) -> DataFrame:
    """Return the top 10% of accounts by model score, on which recall and lift are measured."""
    output_cols = (CUSTOMER_ID, SCORE, LABEL)
    scores_df = project(_score_accounts(spark, staging), *output_cols)
    top_df = ranking.select_top_fraction(
        scores_df, [f"-{SCORE}", CUSTOMER_ID], TOP_FRACTION
    )
    return project(
        top_df.withColumnRenamed(POSITION, "score_rank"), "score_rank", *output_cols
    )


# Computes metrics per segment from an "outcomes" CTE (segment, sk_id_curr, score, label).
METRICS_OF_OUTCOMES_SQL = """
select segment, count(*) as row_count, sum(label)::bigint as positive_count,
       (sum(label * mean_rank) - positive_count * (positive_count + 1) / 2)
           / nullif(positive_count * (row_count - positive_count), 0) as roc_auc,
       ifnull(avg(precision_here) filter (label = 1), 0) as pr_auc,
       avg((score - label) ^ 2) as brier_score,
       sum(label) filter (in_top) / greatest(positive_count, 1) as recall_at_10pct,
       ifnull(avg(label) filter (in_top) / nullif(avg(label), 0), 0) as lift_at_10pct
from (
    select *, (rank() over rising + count(*) over rising) / 2 as mean_rank,
           avg(label) over (partition by segment order by score desc) as precision_here,
           row_number() over (partition by segment order by score desc, sk_id_curr)
               <= greatest(count(*) over (partition by segment) // 10, 1) as in_top
    from outcomes
    window rising as (partition by segment order by score)
)
group by segment
"""

RANKING_METRICS_SQL = f"""
with outcomes as (
    select 0 as segment, sk_id_curr, model_score as score, proxy_recovery_label as label
    from ({MODEL_RANKED_ACCOUNTS_SQL})
)
select ifnull(max(columns('_count$')), 0), max(columns('_(auc|score|10pct)$'))
from ({METRICS_OF_OUTCOMES_SQL})
"""


def ranking_metrics(spark: SparkSession, staging: str) -> DataFrame:
    """Compute ROC AUC, average precision, Brier score, and recall and lift at 10%."""
    return compute_metrics(_score_accounts(spark, staging))


CHAMPION_SELECTION_SQL = f"""
with outcomes as (
    select unnest([1, 2, 3]) as segment, sk_id_curr, proxy_recovery_label as label,
           unnest([model_score, recovery_propensity_baseline, installment_on_time_ratio]) as score
    from ({MODEL_RANKED_ACCOUNTS_SQL})
)
select ['scorecard', 'baseline', 'on_time_ratio'][segment] as model_name,
       columns('_(auc|score|10pct)$'),
       row_number() over (order by round(pr_auc, 12) desc, segment) = 1 as is_champion
from range(1, 4) as candidates(segment) left join ({METRICS_OF_OUTCOMES_SQL}) using (segment)
"""


def champion_selection(spark: SparkSession, staging: str) -> DataFrame:
    """Compare the scorecard, rule baseline and a single-feature challenger on the same accounts."""
    candidates = {
        STANDARD_SCORECARD.name: SCORE,
        "baseline": PROPENSITY,
        "on_time_ratio": "installment_on_time_ratio",
    }
    return leaderboard(
        spark, compare_scores(_score_accounts(spark, staging), candidates)
    )


COHORT_MODEL_METRICS_SQL = f"""
with outcomes as (
    select [dimension, cohort] as segment, sk_id_curr, model_score as score,
           proxy_recovery_label as label
    from ({MODEL_RANKED_ACCOUNTS_SQL})
    unpivot (cohort for dimension in (
        customer_age_band, customer_income_band, customer_gender_band, aging_bucket
    ))
)
select segment[1] as dimension, segment[2] as cohort, * exclude (segment)
from ({METRICS_OF_OUTCOMES_SQL})
"""


def cohort_model_metrics(spark: SparkSession, staging: str) -> DataFrame:
    """Compute ranking metrics for each age, income, gender and aging cohort."""
    return diagnostics.cohort_metrics(_score_accounts(spark, staging))


SCORE_DISTRIBUTION_SQL = f"""
select score_bin, count(model_score) as account_count, avg(model_score) as avg_model_score,
       ifnull(sum(accounts.expected_recovery_value), 0) as expected_recovery_value
from range(1, 11) as bins(score_bin)
left join ({MODEL_RANKED_ACCOUNTS_SQL}) as accounts
       on score_bin = 1 + least(floor(model_score * 10), 9)
group by score_bin
"""


def score_distribution(spark: SparkSession, staging: str) -> DataFrame:
    """Return a histogram of model scores with ten equal-width bins."""
    return diagnostics.score_histogram(_score_accounts(spark, staging))


BASELINE_VS_MODEL_SQL = f"""
select recovery_propensity_baseline, count(*) as account_count, avg(model_score) as avg_model_score,
       avg_model_score - recovery_propensity_baseline as avg_difference,
       avg(abs(recovery_propensity_baseline - model_score)) as avg_abs_difference,
       count(*) filter (proxy_recovery_label = 1) / count(*) as label_rate
from ({MODEL_RANKED_ACCOUNTS_SQL})
group by recovery_propensity_baseline
"""


def baseline_vs_model(spark: SparkSession, staging: str) -> DataFrame:
    """Compare model scores with the rule baseline and the label, grouped by baseline value."""
    return diagnostics.baseline_comparison(_score_accounts(spark, staging))


BOTH_QUEUES_SQL = f"""
select 'rule' as queue_name, priority_score_baseline as priority_score,
       worth as expected_recovery_value, *
from ({RULE_RANKED_ACCOUNTS_SQL})
union all by name
select 'model' as queue_name, * from ({MODEL_RANKED_ACCOUNTS_SQL})
"""

TOP_DECILE_QUEUE_SQL = f"""
select queue_name, priority_rank, sk_id_curr, priority_score, expected_recovery_value
from ({BOTH_QUEUES_SQL})
where priority_decile = 1
"""


def top_decile_queue(spark: SparkSession, staging: str) -> DataFrame:
    """Return the accounts to contact first: the top decile of the rule and model queues."""
    top_decile_df = _build_queue_comparison(spark, staging).filter(f"{DECILE} = 1")
    return project(
        top_decile_df, "queue_name", RANK, CUSTOMER_ID, MODEL_PRIORITY, MODEL_VALUE
    )


DECILE_MIGRATION_SQL = f"""
select rule_decile, model_decile, count(*) as customer_count,
       customer_count / sum(customer_count) over (partition by rule_decile) as share_of_rule_decile
from (
    select sk_id_curr, min(priority_decile) as rule_decile
    from ({RULE_RANKED_ACCOUNTS_SQL})
    group by all
)
join (
    select sk_id_curr, min(priority_decile) as model_decile
    from ({MODEL_RANKED_ACCOUNTS_SQL})
    group by all
) using (sk_id_curr)
group by rule_decile, model_decile
"""


def decile_migration(spark: SparkSession, staging: str) -> DataFrame:
    """Compute the customer migration matrix from rule queue deciles to model queue deciles."""
    return diagnostics.decile_moves(_build_queue_comparison(spark, staging))


DECILE_GAINS_SQL = f"""
select queue_name, priority_decile, count(*) as account_count,
       sum(proxy_recovery_label)::bigint as recoverable_count,
       sum(proxy_recovery_label * outstanding_balance_proxy) as recoverable_exposure,
       sum(recoverable_exposure) over (queue order by priority_decile)
           / nullif(greatest(sum(recoverable_exposure) over queue, 0), 0)
           as cumulative_exposure_share,
       ifnull(recoverable_count * sum(account_count) over queue
              / nullif(account_count * sum(recoverable_count) over queue, 0), 0) as lift
from ({BOTH_QUEUES_SQL})
group by queue_name, priority_decile
window queue as (partition by queue_name)
"""


def decile_gains(spark: SparkSession, staging: str) -> DataFrame:
    """Compute cumulative gains in recoverable exposure by decile for each queue."""
    return diagnostics.cumulative_gains(
        _build_queue_comparison(spark, staging, LABEL, EXPOSURE)
    )
