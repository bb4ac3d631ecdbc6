"""Queries on applicants, their previous applications and their credit bureau accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from callsheet.operators.bureau import summarize_bureau_balances
from callsheet.plans.portfolio import Portfolio
from callsheet.schemas import BUREAU_BALANCE

DIM_CUSTOMER_SQL = """
select sk_id_curr,
       round(age, 1) as customer_age_years,
       case when age < 30 then 'under_30' when age < 40 then '30_39' when age < 50 then '40_49'
            when age < 60 then '50_59' else '60_plus' end as customer_age_band,
       amt_income_total as customer_income_total,
       case when amt_income_total < 150000 then 'income_low'
            when amt_income_total < 250000 then 'income_mid'
            when amt_income_total < 500000 then 'income_upper_mid'
            else 'income_high' end as customer_income_band,
       if(jobless, null, round(tenure, 1)) as customer_employment_years,
       case when jobless then 'missing' when tenure < 1 then 'under_1' when tenure < 3 then '1_3'
            when tenure < 7 then '3_7' else '7_plus' end as customer_employment_band,
       case code_gender when 'M' then 'male' when 'F' then 'female' else 'unknown' end
           as customer_gender_band,
       cnt_children as customer_children_count,
       cnt_fam_members as customer_family_members_count,
       name_education_type as customer_education_type,
       name_family_status as customer_family_status,
       name_housing_type as customer_housing_type,
       if(flag_own_car = 'Y', 1, 0)::bigint as customer_own_car_flag,
       if(flag_own_realty = 'Y', 1, 0)::bigint as customer_own_realty_flag,
       region_rating_client as customer_region_rating_client,
       name_income_type as customer_income_type
from (
    select *, abs(days_birth / 365.25) as age, abs(days_employed / 365.25) as tenure,
           days_employed = 365243 as jobless
    from application_train
)
"""


def dim_customer(spark: SparkSession, staging: str) -> DataFrame:
    """Return each applicant's age, income, employment, gender and household attributes."""
    return Portfolio.at(spark, staging).dim_customer


DIM_LOAN_SQL = """
select sk_id_curr, name_contract_type as loan_contract_type, amt_credit as loan_amount,
       amt_annuity as loan_annuity_amount, amt_goods_price as loan_goods_price,
       amt_credit / income as loan_credit_to_income_ratio,
       amt_annuity / income as loan_annuity_to_income_ratio,
       amt_goods_price / credit as loan_goods_to_credit_ratio,
       name_type_suite as loan_name_type_suite, name_income_type as loan_income_type,
       name_education_type as loan_education_type, name_family_status as loan_family_status,
       name_housing_type as loan_housing_type, organization_type as loan_organization_type,
       weekday_appr_process_start as loan_weekday_appr_process_start,
       hour_appr_process_start as loan_hour_appr_process_start,
       occupation_type as loan_occupation_type, region_rating_client as loan_region_rating_client,
       cnt_children as loan_children_count, cnt_fam_members as loan_family_members_count
from (
    select *, if(amt_income_total > 0, amt_income_total, null) as income,
           if(amt_credit > 0, amt_credit, null) as credit
    from application_train
)
"""


def dim_loan(spark: SparkSession, staging: str) -> DataFrame:
    """Return each current loan with its terms and three affordability ratios."""
    return Portfolio.at(spark, staging).dim_loan


CUSTOMER_LOAN_SQL = f"""
select * from ({DIM_CUSTOMER_SQL}) join ({DIM_LOAN_SQL}) using (sk_id_curr)
"""


def customer_loan(spark: SparkSession, staging: str) -> DataFrame:
    """Return all accounts, late or not, by joining customers to loans on the customer ID."""
    return Portfolio.at(spark, staging).accounts


FACT_PREVIOUS_LOAN_SQL = """
select * exclude (asked, granted),
       (name_contract_status is not distinct from 'Approved')::bigint as approved_flag,
       (name_contract_status is not distinct from 'Refused')::bigint as refused_flag,
       amt_credit / asked as credit_to_application_ratio,
       amt_annuity / granted as annuity_to_credit_ratio,
       amt_down_payment / asked as down_payment_to_application_ratio,
       abs(days_decision) as decision_recency_days
from (
    select *, if(amt_application > 0, amt_application, null) as asked,
           if(amt_credit > 0, amt_credit, null) as granted
    from previous_application
)
"""


def fact_previous_loan(spark: SparkSession, staging: str) -> DataFrame:
    """Return each previous application with its decision flags, amount ratios and recency."""
    return Portfolio.at(spark, staging).fact_previous_loan


MART_PREVIOUS_APPLICATION_SUMMARY_SQL = f"""
select sk_id_curr, count(*) as previous_application_count,
       count(*) filter (approved_flag = 1) as previous_approved_count,
       count(*) filter (refused_flag = 1) as previous_refused_count,
       avg(approved_flag) as previous_approval_ratio, avg(refused_flag) as previous_refusal_ratio,
       avg(credit_to_application_ratio) as previous_avg_credit_to_application_ratio,
       avg(annuity_to_credit_ratio) as previous_avg_annuity_to_credit_ratio,
       avg(down_payment_to_application_ratio) as previous_avg_down_payment_ratio,
       min(decision_recency_days) as previous_recent_decision_days,
       avg(decision_recency_days) as previous_avg_decision_days,
       max(decision_recency_days) - previous_recent_decision_days as previous_decision_spread_days,
       count(distinct name_cash_loan_purpose) as previous_purpose_count,
       count(distinct name_contract_type) as previous_contract_type_count,
       count(distinct name_client_type) as previous_client_type_count
from ({FACT_PREVIOUS_LOAN_SQL})
group by sk_id_curr
"""


def mart_previous_application_summary(spark: SparkSession, staging: str) -> DataFrame:
    """Aggregate previous applications per customer.

    Includes decision rates, mean ratios, recency and distinct category counts.
    """
    return Portfolio.at(spark, staging).mart_previous_application_summary


BUREAU_BALANCE_SUMMARY_SQL = """
select sk_id_bureau, count(*) as bureau_balance_month_count,
       count(*) filter (status similar to '[1-5]') as bureau_balance_stress_months,
       count(*) filter (status similar to '[CX0]') as bureau_balance_stable_months,
       max(months_balance) as latest_bureau_month, min(months_balance) as earliest_bureau_month
from bureau_balance
group by all
"""


def bureau_balance_summary(spark: SparkSession, staging: str) -> DataFrame:
    """Count reported, stressed and stable months per bureau account ID, including orphaned IDs."""
    return summarize_bureau_balances(
        Portfolio.at(spark, staging).staging[BUREAU_BALANCE.name]
    )


FACT_BUREAU_SNAPSHOT_SQL = f"""
select bureau.*,
       coalesce(columns(record.* exclude (sk_id_bureau)), 0),
       amt_credit_sum_debt / if(amt_credit_sum > 0, amt_credit_sum, null) as debt_to_credit_ratio,
       if(credit_day_overdue > 0, 1, 0)::bigint as bureau_overdue_flag
from bureau
left join ({BUREAU_BALANCE_SUMMARY_SQL}) as record on record.sk_id_bureau = bureau.sk_id_bureau
"""


def fact_bureau_snapshot(spark: SparkSession, staging: str) -> DataFrame:
    """Return each bureau account with its balance summary, debt ratio and overdue flag."""
    return Portfolio.at(spark, staging).fact_bureau_snapshot


MART_BUREAU_HISTORY_SQL = f"""
select sk_id_curr, count(*) as bureau_account_count,
       count(*) filter (credit_active = 'Active') as bureau_active_count,
       count(*) filter (credit_active = 'Closed') as bureau_closed_count,
       count(*) filter (overdue_days > 0) as bureau_overdue_count,
       bureau_overdue_count / bureau_account_count as bureau_overdue_ratio,
       max(overdue_days) as bureau_max_overdue_days, avg(overdue_days) as bureau_avg_overdue_days,
       sum(amt_credit_sum) as bureau_total_credit_sum,
       sum(amt_credit_sum_debt) as bureau_total_debt_sum,
       sum(amt_credit_sum_overdue) as bureau_total_overdue_sum,
       sum(amt_credit_sum_limit) as bureau_total_limit_sum,
       avg(debt_to_credit_ratio) as bureau_avg_debt_to_credit_ratio,
       sum(reported)::bigint as bureau_balance_month_count,
       sum(stressed)::bigint as bureau_balance_stress_months,
       sum(stressed) / greatest(sum(reported), 1) as bureau_balance_stress_ratio,
       max(latest_bureau_month) as bureau_latest_month_index,
       count(distinct credit_type) as bureau_type_count
from (
    select * rename (credit_day_overdue as overdue_days, bureau_balance_month_count as reported,
                     bureau_balance_stress_months as stressed)
    from ({FACT_BUREAU_SNAPSHOT_SQL})
)
group by sk_id_curr
"""


def mart_bureau_history(spark: SparkSession, staging: str) -> DataFrame:
    """Aggregate bureau accounts per customer: account mix, arrears, debt and stressed months."""
    return Portfolio.at(spark, staging).mart_bureau_history
