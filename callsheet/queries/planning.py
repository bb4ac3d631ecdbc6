"""Contact queue scheduling, backtesting and training on historical outcomes."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from callsheet.functions.frames import project
from callsheet.models.bundle import SCORE
from callsheet.operators.contact_queue import build_rule_queue
from callsheet.operators.hindsight import (
    PAID_ON_TIME,
    decile_receipts,
    filter_point_in_time,
)
from callsheet.operators.rules import RULE_VALUE
from callsheet.operators.schedule import CHANNEL, DAILY_CAPACITY, schedule_contacts
from callsheet.plans.outcomes import train_on_outcomes
from callsheet.plans.portfolio import MART_INPUTS, Portfolio
from callsheet.queries.rule_queue import MART_CONTACT_PRIORITY_SQL
from callsheet.schemas import CUSTOMER_ID, PAYMENTS
from callsheet.scratch import new_scratch_path

CONTACT_SCHEDULE_SQL = f"""
select sk_id_curr, priority_rank, channel_recommendation, expected_recovery_value_proxy,
       ahead // capacity + 1 as working_day, ahead % capacity + 1 as day_slot,
       working_day - 1 + 2 * ((working_day - 1) // 5) as day_offset
from (
    select *,
           row_number() over (partition by channel_recommendation order by priority_rank) - 1
               as ahead,
           case channel_recommendation when 'sms' then 100 when 'call' then 40
               when 'field_visit' then 8 when 'legal' then 3 end as capacity
    from (
        select * from ({MART_CONTACT_PRIORITY_SQL})
        qualify priority_rank = min(priority_rank) over (partition by sk_id_curr)
    )
)
"""


def contact_schedule(
    spark: SparkSession, staging: str, capacity: Mapping[str, int] = DAILY_CAPACITY
) -> DataFrame:
    """Schedule the full rule-based queue over working days, given a daily capacity per channel."""
    queue = build_rule_queue(
        Portfolio.at(spark, staging).valued_accounts, (CHANNEL, RULE_VALUE)
    )
    return schedule_contacts(queue, capacity)


# Point-in-time CTEs that shadow the staging tables with their rows from before {day}.
# Prepend to the statement that should read them.
KNOWN_BEFORE_SQL = """
with
    installments_payments as (from main.installments_payments where days_entry_payment < {day}),
    previous_application as (from main.previous_application where days_decision < {day}),
    bureau as (
        select * replace (
            if(days_credit_update < {day}, credit_day_overdue, null) as credit_day_overdue
        )
        from main.bureau
        where days_credit < {day}
    ),
    bureau_balance as (from main.bureau_balance where -30 * abs(months_balance) < {day}),
    pos_cash_balance as (from main.pos_cash_balance where -30 * abs(months_balance) < {day}),
    credit_card_balance as (from main.credit_card_balance where -30 * abs(months_balance) < {day})
"""

QUEUE_BACKTEST_SQL = f"""
select priority_decile, count(*) as account_count, count(*) filter (is_best) as customer_count,
       ifnull(sum(expected_recovery_value_proxy) filter (is_best), 0) as expected_recovery_value,
       count(*) filter (is_best and largest > 0) as paying_customers,
       ifnull(sum(paid) filter (is_best), 0) as amount_paid,
       ifnull(sum(arrears) filter (is_best), 0) as arrears_paid,
       sum(amount_paid) over (order by priority_decile)
           / if(sum(amount_paid) over () > 0, sum(amount_paid) over (), null)
           as cumulative_paid_share
from (
    {KNOWN_BEFORE_SQL.format(day=-180)}
    select *, priority_rank = min(priority_rank) over (partition by sk_id_curr) as is_best
    from ({MART_CONTACT_PRIORITY_SQL})
)
left join (
    select sk_id_curr, max(amt_payment) as largest, sum(amt_payment) as paid,
           sum(amt_payment) filter (days_instalment < -180) as arrears
    from (select distinct * from installments_payments)
    where days_entry_payment >= -180 and days_entry_payment < 0
    group by sk_id_curr
) using (sk_id_curr)
group by priority_decile
"""


def queue_backtest(
    spark: SparkSession, staging: str, day: int = -180, period: int = 180
) -> DataFrame:
    """Backtest the rule-based queue as of a past day against each decile's subsequent payments."""
    tables = Portfolio.at(spark, staging).open(*MART_INPUTS)
    queue = build_rule_queue(
        Portfolio(spark, filter_point_in_time(tables, day)).valued_accounts,
        [RULE_VALUE],
    )
    return decile_receipts(queue, tables[PAYMENTS.name], day, period)


def outcome_training(spark: SparkSession, staging: str) -> DataFrame:
    """Score two historical snapshots with an on-time payment model trained on the earlier one."""
    return project(
        train_on_outcomes(spark, staging, new_scratch_path(spark, "model")),
        CUSTOMER_ID,
        "split",
        PAID_ON_TIME,
        filled_employment_years="customer_employment_years",
        model_score=SCORE,
    )
