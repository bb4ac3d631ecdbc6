"""Queries for the feature mart, the rule-based contact queue and its summary reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from callsheet.functions.frames import project
from callsheet.operators import reports
from callsheet.operators.contact_queue import (
    DECILE,
    RANK,
    top_k_accounts,
    build_rule_queue,
)
from callsheet.operators.estimates import with_approximate_decile
from callsheet.operators.rules import (
    EXPOSURE,
    LABEL,
    PROPENSITY,
    RECENT_STRESS,
    RULE_PRIORITY,
    RULE_VALUE,
    build_treatment_rules,
)
from callsheet.plans.portfolio import Portfolio
from callsheet.policy import DEFAULT_POLICY, Policy
from callsheet.queries.customers import (
    CUSTOMER_LOAN_SQL,
    MART_BUREAU_HISTORY_SQL,
    MART_PREVIOUS_APPLICATION_SUMMARY_SQL,
)
from callsheet.queries.months import (
    FACT_ACCOUNT_MONTHLY_SNAPSHOT_SQL,
    MART_MONTHLY_BEHAVIOR_SQL,
)
from callsheet.queries.payments import (
    FACT_INSTALLMENT_SQL,
    LABELS_OF_BEHAVIOR_SQL,
    MART_INSTALLMENT_BEHAVIOR_SQL,
)
from callsheet.schemas import CUSTOMER_ID

PREVIEW_SIZE = 20

# Expects the repayment and monthly behaviour in CTEs named "behavior" and "monthly".
FEATURES_OF_BEHAVIOR_SQL = f"""
select * exclude (worst, rare, elsewhere, stress, reliable, reachable),
       case when reliable and stress <= 0.25 then 0.76 when worst <= 30 and stress <= 0.4 then 0.62
            when reachable then 0.42 else 0.18 end::double as recovery_propensity_baseline,
       case when worst <= 30 then '1_0_30' when worst <= 60 then '2_31_60'
            when worst <= 90 then '3_61_90' else '4_90_plus' end as aging_bucket,
       if(reliable, 'watchlist', if(reachable, 'high risk', 'critical risk')) as risk_band,
       case when rare then 'sms' when worst <= 60 then 'call'
            when worst <= 90 then 'field_visit' else 'legal' end as channel_recommendation,
       case when worst <= 30 then 'frontline' when worst <= 60 then 'priority'
            when worst <= 90 then 'urgent' else 'critical' end as queue_band,
       coalesce(nullif(installment_outstanding_balance_proxy, 0), loan_amount, 0)
           as outstanding_balance_proxy,
       case when worst <= 30 then 'amber' when worst <= 60 then 'orange' else 'red' end
           as severity_band
from (
    select *, installment_max_delay_days as worst,
           installment_late_count * 10 <= installment_count as rare,
           ifnull(bureau_overdue_ratio, 0) as elsewhere,
           ifnull(monthly_recent_3_stress_rate, 0) as stress,
           rare and elsewhere <= 0.1 as reliable, worst <= 60 or elsewhere <= 0.25 as reachable
    from ({CUSTOMER_LOAN_SQL})
    join behavior using (sk_id_curr)
    left join ({MART_BUREAU_HISTORY_SQL}) using (sk_id_curr)
    left join ({MART_PREVIOUS_APPLICATION_SUMMARY_SQL}) using (sk_id_curr)
    left join monthly using (sk_id_curr)
    join ({LABELS_OF_BEHAVIOR_SQL}) using (sk_id_curr)
    where collections_scope_flag = 1
)
"""

MART_MODEL_FEATURES_SQL = f"""
with behavior as ({MART_INSTALLMENT_BEHAVIOR_SQL}), monthly as ({MART_MONTHLY_BEHAVIOR_SQL})
{FEATURES_OF_BEHAVIOR_SQL}
"""


def mart_model_features(spark: SparkSession, staging: str) -> DataFrame:
    """Return all 111 feature mart columns for each ever-delinquent account."""
    return Portfolio.at(spark, staging).mart_model_features


ACCOUNT_TREATMENT_RULES_SQL = f"""
select sk_id_curr, recovery_propensity_baseline, aging_bucket, channel_recommendation,
       outstanding_balance_proxy, risk_band, queue_band, severity_band
from ({MART_MODEL_FEATURES_SQL})
"""


def account_treatment_rules(spark: SparkSession, staging: str) -> DataFrame:
    """Return each ever-delinquent account's rule-based propensity, exposure, bands and channel."""
    accounts = Portfolio.at(spark, staging).rule_features
    return project(accounts, CUSTOMER_ID, *build_treatment_rules(DEFAULT_POLICY))


MART_DELINQUENCY_AGING_SQL = f"""
select sk_id_curr, installment_max_delay_days, installment_late_count, installment_late_ratio,
       aging_bucket, severity_band, outstanding_balance_proxy, recovery_propensity_baseline,
       aging_bucket[3:] as aging_bucket_label, aging_bucket[1]::bigint + 1 as aging_bucket_rank
from ({MART_MODEL_FEATURES_SQL})
"""


def mart_delinquency_aging(spark: SparkSession, staging: str) -> DataFrame:
    """Return each ever-delinquent account with its aging bucket, severity and exposure."""
    return Portfolio.at(spark, staging).mart_delinquency_aging


AGING_DISTRIBUTION_SQL = f"""
select aging_bucket, count(*) as account_count, sum(outstanding_balance_proxy) as exposure,
       account_count / sum(account_count) over () as account_share,
       exposure / if(sum(exposure) over () > 0, sum(exposure) over (), null) as exposure_share
from ({MART_DELINQUENCY_AGING_SQL})
group by aging_bucket
"""


def aging_distribution(spark: SparkSession, staging: str) -> DataFrame:
    """Return the distribution of ever-delinquent accounts and their exposure by aging bucket."""
    rules = build_treatment_rules(DEFAULT_POLICY)
    aging_cols = {name: rules[name] for name in ("aging_bucket", EXPOSURE)}
    return reports.summarize_aging_buckets(
        project(Portfolio.at(spark, staging).late_accounts, **aging_cols)
    )


# Expects the feature mart in a CTE named "features".
RANKED_FEATURES_SQL = """
select *, row_number() over urgency as priority_rank, ntile(10) over urgency as priority_decile
from (
    select *, outstanding_balance_proxy * recovery_propensity_baseline as worth,
           worth as expected_recovery_value_proxy,
           worth * (1 + installment_max_delay_days / 90)
               * ifnull(1 + monthly_recent_3_stress_rate, 1) as priority_score_baseline,
           map {'watchlist': 'sms_follow_up', 'high risk': 'field_visit',
                'critical risk': 'legal_escalation'}[risk_band] as next_best_action
    from features
)
window urgency as (
    order by priority_score_baseline desc, worth desc, installment_max_delay_days desc, sk_id_curr,
             customer_age_band, customer_income_band, loan_contract_type nulls first,
             loan_amount nulls first, loan_annuity_amount nulls first
)
"""

RULE_RANKED_ACCOUNTS_SQL = f"""
with features as ({MART_MODEL_FEATURES_SQL}) {RANKED_FEATURES_SQL}
"""

MART_RECOVERY_SCORE_SQL = f"""
select sk_id_curr, recovery_propensity_baseline as recovery_propensity,
       expected_recovery_value_proxy, priority_score_baseline, risk_band, aging_bucket, queue_band,
       channel_recommendation
from ({RULE_RANKED_ACCOUNTS_SQL})
"""


def mart_recovery_score(spark: SparkSession, staging: str) -> DataFrame:
    """Return each ever-delinquent account's rule-based expected recovery and priority score."""
    return Portfolio.at(spark, staging).mart_recovery_score


def approx_priority_deciles(spark: SparkSession, staging: str) -> DataFrame:
    """Return each account's approximate priority decile, for when an exact rank is not needed."""
    scores = project(mart_recovery_score(spark, staging), CUSTOMER_ID, RULE_PRIORITY)
    return with_approximate_decile(scores, RULE_PRIORITY)


MART_CONTACT_PRIORITY_SQL = f"""
select sk_id_curr, priority_rank, priority_decile, proxy_recovery_label,
       recovery_propensity_baseline, expected_recovery_value_proxy, priority_score_baseline,
       risk_band, queue_band, channel_recommendation, aging_bucket, severity_band,
       installment_max_delay_days, installment_late_count, installment_outstanding_balance_proxy,
       monthly_recent_3_stress_rate, monthly_recent_6_stress_rate, monthly_recent_12_stress_rate,
       monthly_stress_trend, bureau_overdue_ratio, previous_approval_ratio, customer_age_band,
       customer_income_band, loan_contract_type, loan_amount, loan_annuity_amount, next_best_action
from ({RULE_RANKED_ACCOUNTS_SQL})
"""


def mart_contact_priority(spark: SparkSession, staging: str) -> DataFrame:
    """Rank all ever-delinquent accounts by rule-based priority, with deciles and next actions."""
    return Portfolio.at(spark, staging).mart_contact_priority


QUEUE_PREVIEW_SQL = f"""
select priority_rank, sk_id_curr, priority_score_baseline, expected_recovery_value_proxy, risk_band,
       channel_recommendation, next_best_action
from ({RULE_RANKED_ACCOUNTS_SQL})
where priority_rank <= 20
"""


def queue_preview(spark: SparkSession, staging: str) -> DataFrame:
    """Return the 20 highest-priority accounts in the rule-based queue."""
    output_cols = (
        RULE_PRIORITY,
        RULE_VALUE,
        "risk_band",
        "channel_recommendation",
        "next_best_action",
    )
    return top_k_accounts(
        Portfolio.at(spark, staging).valued_accounts, PREVIEW_SIZE, output_cols
    )


RECENCY_CORRECTED_QUEUE_SQL = f"""
with
    behavior as (
        select * exclude (delays) replace (
            list_avg(delays[-3:]) as installment_recent_3_delay_avg,
            list_avg(delays[-6:]) as installment_recent_6_delay_avg
        )
        from ({MART_INSTALLMENT_BEHAVIOR_SQL})
        join (
            select sk_id_curr,
                   list(late_days order by days_instalment nulls first, installment_seq) as delays
            from ({FACT_INSTALLMENT_SQL})
            group by all
        ) using (sk_id_curr)
    ),
    monthly as (
        select sk_id_curr, list_avg(arg_min(sign(stress_flag_count), snapshot_month_index, 3))
                   as monthly_recent_3_stress_rate
        from ({FACT_ACCOUNT_MONTHLY_SNAPSHOT_SQL})
        where snapshot_month_index is not null
        group by all
    ),
    features as ({FEATURES_OF_BEHAVIOR_SQL})
select priority_rank, sk_id_curr, priority_decile, installment_recent_3_delay_avg,
       monthly_recent_3_stress_rate, proxy_recovery_label, recovery_propensity_baseline,
       priority_score_baseline
from ({RANKED_FEATURES_SQL})
"""


def recency_corrected_queue(spark: SparkSession, staging: str) -> DataFrame:
    """Build the rule-based queue with recency features from the latest due dates and months."""
    recency_policy = Policy(recent_by_due_day=True, recent_by_newest_month=True)
    output_cols = (
        "installment_recent_3_delay_avg",
        RECENT_STRESS,
        LABEL,
        PROPENSITY,
        RULE_PRIORITY,
    )
    queue = build_rule_queue(
        Portfolio.at(spark, staging, recency_policy).valued_accounts, output_cols
    )
    return project(queue, RANK, CUSTOMER_ID, DECILE, *output_cols)


PROSPECT_MEASURES_SQL = """
count(*) as account_count, sum(worth) as expected_recovery_value,
avg(recovery_propensity_baseline) as avg_recovery_propensity,
avg(priority_score_baseline) as avg_priority_score
"""

VW_KPI_SUMMARY_SQL = f"""
select risk_band, aging_bucket, queue_band, channel_recommendation, {PROSPECT_MEASURES_SQL},
       sum(proxy_recovery_label)::bigint as recoverable_account_count,
       sum(proxy_recovery_label * worth) as recoverable_value
from ({RULE_RANKED_ACCOUNTS_SQL})
group by all
"""


def vw_kpi_summary(spark: SparkSession, staging: str) -> DataFrame:
    """Summarize accounts and expected and recoverable value by risk, aging, queue and channel."""
    return reports.summarize_kpis(Portfolio.at(spark, staging).valued_accounts)


VW_RECOVERY_COHORT_SUMMARY_SQL = f"""
select customer_age_band, customer_income_band, loan_contract_type, risk_band, aging_bucket,
       {PROSPECT_MEASURES_SQL}, sum(proxy_recovery_label)::bigint as recovered_accounts
from ({RULE_RANKED_ACCOUNTS_SQL})
group by all
"""


def vw_recovery_cohort_summary(spark: SparkSession, staging: str) -> DataFrame:
    """Summarize recovery metrics by age, income, loan type, risk and aging cohort."""
    return reports.summarize_cohorts(Portfolio.at(spark, staging).valued_accounts)


VW_CHANNEL_SUMMARY_SQL = f"""
select channel_recommendation, queue_band, {PROSPECT_MEASURES_SQL}
from ({RULE_RANKED_ACCOUNTS_SQL})
group by all
"""


def vw_channel_summary(spark: SparkSession, staging: str) -> DataFrame:
    """Summarize account counts and expected recovery by contact channel and queue band."""
    return reports.summarize_channels(Portfolio.at(spark, staging).valued_accounts)


RISK_BAND_WORKLOAD_SQL = f"""
select bands.* replace (risk_band_rank::bigint as risk_band_rank, min_score::double as min_score,
                        max_score::double as max_score),
       count(worth) as account_count, ifnull(sum(worth), 0) as expected_recovery_value
from (
    values (1, 'low risk', 0.75, 1.0, 'call'), (2, 'watchlist', 0.55, 0.7499, 'sms'),
           (3, 'high risk', 0.35, 0.5499, 'field_visit'), (4, 'critical risk', 0.0, 0.3499, 'legal')
) as bands(risk_band_rank, risk_band, min_score, max_score, recommended_action)
left join ({RULE_RANKED_ACCOUNTS_SQL}) using (risk_band)
group by all
"""


def risk_band_workload(spark: SparkSession, staging: str) -> DataFrame:
    """Return the risk band lookup table with each band's account count and expected recovery."""
    return reports.summarize_band_workload(mart_recovery_score(spark, staging))


CHANNEL_WORKLOAD_SQL = f"""
select channel_rank::bigint as channel_rank, channel_name, channel_default_action,
       count(worth) as account_count, count(*) filter (priority_decile = 1) as top_decile_count,
       ifnull(sum(worth), 0) as expected_recovery_value
from (
    values (1, 'call', 'call_now'), (2, 'sms', 'short_text_follow_up'), (3, 'email', 'email_nudge'),
           (4, 'field_visit', 'field_collection_visit'), (5, 'legal', 'legal_escalation')
) as channels(channel_rank, channel_name, channel_default_action)
left join ({RULE_RANKED_ACCOUNTS_SQL}) on channel_recommendation = channel_name
group by all
"""


def channel_workload(spark: SparkSession, staging: str) -> DataFrame:
    """Return each contact channel's total and top-decile account counts and expected recovery."""
    accounts = Portfolio.at(spark, staging).valued_accounts
    return reports.summarize_channel_workload(
        build_rule_queue(accounts, ["channel_recommendation", RULE_VALUE])
    )
