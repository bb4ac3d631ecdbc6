"""Payment queries: lateness, repayment behaviour, recovery labels and arrears."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from callsheet.operators.arrears import (
    aging_by_month,
    open_arrears,
    reconcile_installments,
)
from callsheet.operators.estimates import delay_percentiles
from callsheet.operators.installments import lifetime_totals
from callsheet.plans.portfolio import Portfolio
from callsheet.schemas import PAYMENTS


def _read_payments(spark: SparkSession, staging: str) -> DataFrame:
    return Portfolio.at(spark, staging).staging[PAYMENTS.name]


PAYMENT_LATENESS_SQL = """
select *,
       if(days_entry_payment > days_instalment, days_entry_payment - days_instalment, 0)
           as late_days,
       amt_payment / if(amt_instalment > 0, amt_instalment, null) as payment_ratio,
       if(amt_instalment > amt_payment, amt_instalment - amt_payment, 0) as payment_gap
from installments_payments
"""

FACT_INSTALLMENT_SQL = f"""
select * exclude (delays),
       list_avg(delays[-3:]) as rolling_3_delay, list_avg(delays[-6:]) as rolling_6_delay,
       list_avg(delays) as rolling_12_delay,
       rank() over (partition by sk_id_curr order by -installment_seq) as reverse_installment_seq
from (
    select *, list(late_days) over (
        partition by sk_id_curr order by installment_seq rows 11 preceding
    ) as delays
    from (
        select *, row_number() over (
            partition by sk_id_curr
            order by num_instalment_number nulls first, days_instalment nulls first,
                     ifnull(days_entry_payment, days_instalment) nulls first,
                     sk_id_prev nulls first, num_instalment_version nulls first,
                     amt_instalment nulls first, amt_payment nulls first,
                     days_entry_payment nulls first
        ) as installment_seq
        from ({PAYMENT_LATENESS_SQL})
    )
)
"""


def fact_installment(spark: SparkSession, staging: str) -> DataFrame:
    """Return each payment with its lateness, shortfall, sequence number and rolling mean delays."""
    return Portfolio.at(spark, staging).fact_installment


PAYMENT_EVENTS_SQL = f"""
select *, sign(late_days)::bigint as collection_event_flag,
       ['current', '0_30', '31_60', '61_90', '90_plus'][
           1 + least(ceil(late_days / 30), 4)::int] as collection_age_bucket
from ({FACT_INSTALLMENT_SQL})
"""

FACT_COLLECTION_EVENT_SQL = f"""
select sk_id_curr, sk_id_prev, installment_seq as event_sequence, late_days,
       columns('^(payment|collection)_')
from ({PAYMENT_EVENTS_SQL})
"""


def fact_collection_event(spark: SparkSession, staging: str) -> DataFrame:
    """Return one collection event per payment row, with a late flag and an aging bucket."""
    return Portfolio.at(spark, staging).fact_collection_event


INSTALLMENT_TOTALS_SQL = f"""
select sk_id_curr, columns(* exclude (sk_id_curr)) as 'installment_\\0'
from (
    select sk_id_curr, count(*) as "count",
           count(*) filter (late_days > 0) as late_count, late_count / count(*) as late_ratio,
           max(late_days) as max_delay_days, avg(late_days) as avg_delay_days,
           count(*) filter (late_days = 0) as on_time_count,
           on_time_count / count(*) as on_time_ratio,
           avg(payment_ratio) as avg_payment_ratio, sum(payment_ratio) as sum_payment_ratio,
           sum(amt_instalment) as total_instalment_amount, sum(amt_payment) as total_payment_amount,
           sum(payment_gap) as payment_gap_total, payment_gap_total as outstanding_balance_proxy
    from ({PAYMENT_LATENESS_SQL})
    group by sk_id_curr
)
"""


def installment_totals(spark: SparkSession, staging: str) -> DataFrame:
    """Aggregate each customer's lifetime lateness, payments and shortfall."""
    return lifetime_totals(_read_payments(spark, staging))


MART_INSTALLMENT_BEHAVIOR_SQL = f"""
select totals.*, ratios[-1] as installment_latest_payment_ratio,
       delays[-1] as installment_latest_late_days,
       list_avg(delays[-3:]) as installment_recent_3_delay_avg,
       list_avg(delays[-6:]) as installment_recent_6_delay_avg,
       list_avg(delays[-12:]) as installment_recent_12_delay_avg,
       list_avg(delays[-3:]) - list_avg(delays[-12:]) as installment_delay_trend,
       ratios[-1] - installment_avg_payment_ratio as installment_payment_ratio_trend
from ({INSTALLMENT_TOTALS_SQL}) as totals
join (
    select sk_id_curr, list(late_days order by installment_seq) as delays,
           list(payment_ratio order by installment_seq) as ratios
    from ({FACT_INSTALLMENT_SQL})
    group by all
) as history on history.sk_id_curr is not distinct from totals.sk_id_curr
"""


def mart_installment_behavior(spark: SparkSession, staging: str) -> DataFrame:
    """Return each customer's lifetime totals, latest payment, recent delays and trends."""
    return Portfolio.at(spark, staging).mart_installment_behavior


# Expects the repayment behaviour in a CTE named "behavior".
LABELS_OF_BEHAVIOR_SQL = """
select sk_id_curr, sign(level)::bigint as collections_scope_flag,
       if(level > 0, slight and installment_recent_3_delay_avg <= 5
          or moderate and installment_recent_6_delay_avg <= 10, null)::bigint
           as proxy_recovery_label,
       ['not_in_collections_scope', 'short_delinquency', 'medium_delinquency',
        'severe_delinquency', 'critical_delinquency'][level + 1] as delinquency_age_bucket,
       ['good_standing', 'likely_recovered', 'partially_recovered', 'not_recovered'][
           list_position([level = 0, slight, moderate, true], true)] as recovery_label_reason
from (
    select *, least(ceil(installment_max_delay_days / 30), 4)::int as level,
           installment_late_count * 10 <= installment_count and level <= 1 as slight,
           installment_late_count * 4 <= installment_count and level <= 2 as moderate
    from behavior
)
"""

MART_RECOVERY_LABELS_SQL = f"""
with behavior as ({MART_INSTALLMENT_BEHAVIOR_SQL}) {LABELS_OF_BEHAVIOR_SQL}
"""


def mart_recovery_labels(spark: SparkSession, staging: str) -> DataFrame:
    """Return each customer's collections scope flag, proxy label, delinquency bucket and reason."""
    return Portfolio.at(spark, staging).mart_recovery_labels


INSTALLMENT_SETTLEMENT_SQL = """
select sk_id_curr, sk_id_prev, num_instalment_number, count(*) as payment_rows,
       min(days_instalment) as due_day, max(days_entry_payment) as last_paid_day,
       max(amt_instalment) as amount_due,
       round(sum(ifnull(amt_payment, 0)::text::decimal(38, 10)), 2)::double as amount_paid,
       greatest(
           round(amount_due::text::decimal(38, 10) - amount_paid::text::decimal(38, 10), 2), 0
       )::double as shortfall
from (
    select *
    from (select distinct * from installments_payments)
    where sk_id_curr is not null and sk_id_prev is not null and num_instalment_number is not null
    qualify 1 = rank() over (
        partition by sk_id_curr, sk_id_prev, num_instalment_number
        order by num_instalment_version desc nulls last
    )
)
group by sk_id_curr, sk_id_prev, num_instalment_number
"""


def installment_settlement(spark: SparkSession, staging: str) -> DataFrame:
    """Reconcile the amounts due, paid and outstanding per installment, merging split payments."""
    return reconcile_installments(_read_payments(spark, staging))


CURRENT_ARREARS_SQL = f"""
select sk_id_curr, count(*) as open_installments, count(distinct sk_id_prev) as open_loans,
       sum(shortfall) as arrears_amount, max(-due_day) as days_past_due,
       ['0_30', '31_60', '61_90', '90_plus'][least(ceil(days_past_due / 30), 4)::int]
           as arrears_bucket
from ({INSTALLMENT_SETTLEMENT_SQL})
where shortfall > 0 and due_day < 0
group by sk_id_curr
"""


def current_arrears(spark: SparkSession, staging: str) -> DataFrame:
    """The customers who are overdue now, with the amount and age of their arrears."""
    return open_arrears(installment_settlement(spark, staging))


AGING_HISTORY_SQL = """
select as_of_month,
       ['0_30', '31_60', '61_90', '90_plus'][least(ceil(age / 30), 4)::int] as arrears_bucket,
       count(*) as customer_count, avg(age) as avg_days_past_due
from (
    select as_of_month, sk_id_curr, max(30 * as_of_month - days_instalment) as age
    from installments_payments
    join range(-96, 1) as calendar(as_of_month)
      on days_instalment < 30 * as_of_month
     and ifnull(days_entry_payment, 'infinity') > 30 * as_of_month
    where sk_id_curr is not null
    group by all
)
group by all
"""


def aging_history(spark: SparkSession, staging: str) -> DataFrame:
    """Return the portfolio's aging report as of each month in the last eight years."""
    return aging_by_month(_read_payments(spark, staging))


def approx_delay_percentiles(spark: SparkSession, staging: str) -> DataFrame:
    """Estimate the median and tail percentiles of payment delays for each year of history."""
    return delay_percentiles(_read_payments(spark, staging))
