"""Monthly statement queries: customer snapshots, stress rates, roll rates and cure forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from callsheet.operators.estimates import stressed_customer_counts
from callsheet.operators.monthly import (
    STATEMENT_TABLES,
    compute_rolling_stress_rates,
    build_customer_statements,
)
from callsheet.operators.roll_rates import forecast_cures, compute_roll_rates
from callsheet.plans.portfolio import Portfolio
from callsheet.schemas import BUREAU, BUREAU_BALANCE, PRIOR_LOANS

MONTHLY_UNION_SQL = """
select sk_id_curr, abs(months_balance) as snapshot_month_index, snapshot_source,
       if(status similar to '[1-5]' or sk_dpd > 0 or sk_dpd_def > 0, 1, 0)::bigint as stress_flag,
       stress_flag as overdue_flag,
       coalesce(cnt_instalment_future, amt_balance, 0) as balance_amount,
       coalesce(amt_payment_total_current, 0) as payment_amount,
       coalesce(cnt_instalment_future, cnt_instalment_mature_cum, 0) as future_installment_count,
       list_sum([sk_dpd, sk_dpd_def, 0])::double as dpd_amount
from (
    select 'bureau_balance' as snapshot_source, sk_id_curr, months.*
    from bureau_balance as months join bureau using (sk_id_bureau)
    union all by name
    select 'pos_cash_balance' as snapshot_source, sk_id_curr, months.*
    from pos_cash_balance as months join previous_application using (sk_id_prev)
    union all by name
    select 'credit_card_balance' as snapshot_source, sk_id_curr, months.*
    from credit_card_balance as months join previous_application using (sk_id_prev)
)
"""


def monthly_union(spark: SparkSession, staging: str) -> DataFrame:
    """Union the bureau, POS loan and credit card statements into one schema with customer IDs."""
    portfolio = Portfolio.at(spark, staging)
    return build_customer_statements(
        portfolio.open(BUREAU.name, PRIOR_LOANS.name, *STATEMENT_TABLES)
    )


FACT_ACCOUNT_MONTHLY_SNAPSHOT_SQL = f"""
select sk_id_curr, snapshot_month_index, count(*) as snapshot_event_count,
       count(distinct snapshot_source) as source_diversity_count,
       sum(stress_flag)::bigint as stress_flag_count,
       sum(overdue_flag)::bigint as overdue_flag_count,
       sum(balance_amount) as balance_amount_sum, avg(balance_amount) as balance_amount_avg,
       sum(payment_amount) as payment_amount_sum, avg(payment_amount) as payment_amount_avg,
       sum(future_installment_count) as future_installment_count_sum,
       avg(dpd_amount) as dpd_amount_avg,
       max(dpd_amount) as dpd_amount_max
from ({MONTHLY_UNION_SQL})
group by sk_id_curr, snapshot_month_index
"""


def fact_account_monthly_snapshot(spark: SparkSession, staging: str) -> DataFrame:
    """Aggregate the bureau, POS loan and credit card statements by customer and month."""
    return Portfolio.at(spark, staging).fact_account_monthly_snapshot


DIM_TIME_SQL = f"""
select back as time_snapshot_month_index,
       case when back = 0 then 'current' when back <= 3 then 'recent_1_3'
            when back <= 6 then 'recent_4_6' when back <= 12 then 'recent_7_12'
            else 'historical_13_plus' end as time_month_band,
       if(back <= 3, 1, 0)::bigint as time_is_recent_flag,
       if(back <= 12, 1, 0)::bigint as time_is_within_year_flag
from (select distinct snapshot_month_index as back from ({MONTHLY_UNION_SQL}))
"""


def dim_time(spark: SparkSession, staging: str) -> DataFrame:
    """Return the time dimension: each observed month offset with its recency band and flags."""
    return Portfolio.at(spark, staging).dim_time


ROLLING_STRESS_SQL = f"""
select sk_id_curr, snapshot_month_index,
       rank() over (partition by sk_id_curr order by -len(so_far)) as month_seq_desc,
       list_avg(so_far[-3:]) as rolling_3_stress_rate,
       list_avg(so_far[-6:]) as rolling_6_stress_rate,
       list_avg(so_far[-12:]) as rolling_12_stress_rate
from (
    select *, list(sign(stress_flag_count)) over (
        partition by sk_id_curr order by snapshot_month_index nulls first
    ) as so_far
    from ({FACT_ACCOUNT_MONTHLY_SNAPSHOT_SQL})
)
"""


def rolling_stress(spark: SparkSession, staging: str) -> DataFrame:
    """Compute each customer's rolling share of stressed months over 3, 6 and 12 observed months."""
    return compute_rolling_stress_rates(fact_account_monthly_snapshot(spark, staging))


MART_MONTHLY_BEHAVIOR_SQL = f"""
select sk_id_curr, columns(* exclude (sk_id_curr, marks)) as 'monthly_\\0'
from (
    select sk_id_curr,
           list(sign(stress_flag_count) order by snapshot_month_index nulls first) as marks,
           len(marks) as snapshot_count, sum(stress_flag_count)::bigint as stress_events,
           sum(overdue_flag_count)::bigint as overdue_events,
           avg(balance_amount_avg) as avg_balance, sum(payment_amount_sum) as total_payment,
           sum(future_installment_count_sum) as total_future_installment_count,
           max(snapshot_month_index) as latest_snapshot_month_index,
           max(source_diversity_count) as source_diversity_max,
           list_avg(marks[-3:]) as recent_3_stress_rate,
           list_avg(marks[-6:]) as recent_6_stress_rate,
           list_avg(marks[-12:]) as recent_12_stress_rate,
           recent_3_stress_rate - recent_12_stress_rate as stress_trend,
           overdue_events / snapshot_count as overdue_ratio
    from ({FACT_ACCOUNT_MONTHLY_SNAPSHOT_SQL})
    group by sk_id_curr
)
"""


def mart_monthly_behavior(spark: SparkSession, staging: str) -> DataFrame:
    """Summarize each customer's monthly history as totals, stress rates and a stress trend."""
    return Portfolio.at(spark, staging).mart_monthly_behavior


BUREAU_STATES_SQL = """
select sk_id_bureau, months_balance, arg_max(status, strpos('XC012345', status)) as state
from bureau_balance
where sk_id_bureau is not null and months_balance is not null and status similar to '[XC0-5]'
group by all
"""

BUREAU_ROLL_RATES_SQL = f"""
with states as ({BUREAU_STATES_SQL})
select earlier.state as from_status, later.state as to_status, count(*) as transition_count,
       count(*) / sum(count(*)) over (partition by earlier.state) as roll_rate
from states as earlier
join states as later
  on later.sk_id_bureau = earlier.sk_id_bureau and later.months_balance = earlier.months_balance + 1
group by earlier.state, later.state
"""


def bureau_roll_rates(spark: SparkSession, staging: str) -> DataFrame:
    """Compute month-over-month transition rates between bureau delinquency statuses."""
    return compute_roll_rates(Portfolio.at(spark, staging).staging[BUREAU_BALANCE.name])


CURE_PROJECTION_SQL = f"""
with recursive
    rates as materialized (from ({BUREAU_ROLL_RATES_SQL}) where from_status not in ('0', 'C')),
    spread(start_status, months_ahead, state, chance) as (
        select level::varchar, 0::bigint, level::varchar, 1::double
        from range(1, 6) as levels(level)
        union all
        select start_status, months_ahead + 1, ifnull(to_status, state),
               sum(chance * ifnull(roll_rate, 1))
        from spread left join rates on from_status = state
        where months_ahead < 24
        group by all
    ),
    today as (
        select start_status, count(*) as accounts
        from (
            select arg_max(state, months_balance) as start_status
            from ({BUREAU_STATES_SQL})
            group by sk_id_bureau
        )
        group by all
    )
select start_status, months_ahead, sum(if(state in ('0', 'C'), chance, 0)) as cure_probability,
       ifnull(max(accounts), 0) as account_count, account_count * cure_probability as expected_cured
from spread left join today using (start_status)
where months_ahead > 0
group by start_status, months_ahead
"""


def cure_projection(spark: SparkSession, staging: str) -> DataFrame:
    """Forecast cumulative cures of currently delinquent bureau accounts over the next 24 months."""
    return forecast_cures(Portfolio.at(spark, staging).staging[BUREAU_BALANCE.name])


def approx_stressed_customers(spark: SparkSession, staging: str) -> DataFrame:
    """Estimate distinct active and stressed customers per month and over the trailing year."""
    return stressed_customer_counts(Portfolio.at(spark, staging).owned_statements)
