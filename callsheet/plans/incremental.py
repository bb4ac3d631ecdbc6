"""Update the contact queue incrementally from payment batches, without rescanning old payments.

An incremental warehouse stores one ledger row per customer instead of the payment facts. Each
batch (a "delivery") upserts only the affected customers; only the ranking is fully recomputed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from callsheet.files import Location
from callsheet.functions.frames import build_key_filter, project
from callsheet.operators.contact_queue import (
    QUEUE_COLUMNS,
    build_rule_queue,
    valued_accounts,
)
from callsheet.operators.features import (
    select_accounts_in_scope,
    recovery_labels,
    with_rules,
)
from callsheet.operators.installments import build_payment_ledger, repayment_behavior
from callsheet.plans.catalog import BUSINESS_VIEWS, FEATURES, RULE_QUEUE, open_warehouse
from callsheet.plans.portfolio import HISTORY_MARTS, Portfolio
from callsheet.policy import DEFAULT_POLICY, Policy
from callsheet.schemas import CUSTOMER_ID, PAYMENTS
from callsheet.session import run_concurrently
from callsheet.sources.staging import conform_to_schema

LEDGER_TABLE = "installment_ledger"
ACCOUNTS_TABLE = "accounts"

_APPLIED_DELIVERIES = "applied_deliveries"


def build_static_marts(
    spark: SparkSession,
    staging: Location,
    warehouse: Location,
    policy: Policy = DEFAULT_POLICY,
) -> None:
    """Initialize a new incremental warehouse with the tables that do not depend on payments."""
    portfolio = Portfolio.at(spark, staging, policy)
    with open_warehouse(spark, warehouse).refresh() as refresh:
        if FEATURES in refresh:
            raise ValueError(
                "Deliveries need a warehouse in which no queue has been built yet."
            )
        names = (ACCOUNTS_TABLE, *HISTORY_MARTS)
        run_concurrently(
            spark, lambda name: refresh.write(name, getattr(portfolio, name)), names
        )


def apply_delivery(
    payments: DataFrame,
    batch_id: int,
    warehouse: Location,
    policy: Policy = DEFAULT_POLICY,
) -> bool:
    """Merge a payment batch into the marts and re-rank the queue in one atomic release.

    The release also records ``batch_id``, which makes the call idempotent: replaying an applied
    batch is a no-op and returns False. Batches may arrive out of order.
    """
    spark = payments.sparkSession
    with open_warehouse(spark, warehouse).refresh() as refresh:
        applied_ids = refresh.marks.get(_APPLIED_DELIVERIES, [])
        if batch_id in applied_ids:
            return False
        if "fact_installment" in refresh:
            raise ValueError(
                "A full build has replaced the marts that the ledger belongs to."
            )
        refresh.keep_setting("policy of the deliveries", repr(policy))
        payments = conform_to_schema(payments, PAYMENTS)
        key_filter = build_key_filter(payments, CUSTOMER_ID)
        static_tables = (ACCOUNTS_TABLE, *HISTORY_MARTS)
        accounts, *history_marts = (
            refresh.rows_of(name, key_filter) for name in static_tables
        )

        prior_ledger = (
            refresh.rows_of(LEDGER_TABLE, key_filter)
            if LEDGER_TABLE in refresh
            else None
        )
        ledger_updates = build_payment_ledger(
            payments, policy, carried=prior_ledger, delivery=batch_id
        )
        behavior = repayment_behavior(
            refresh.upsert(LEDGER_TABLE, ledger_updates, [CUSTOMER_ID])
        )
        late_accounts = select_accounts_in_scope(accounts, behavior, *history_marts)
        # Late payments are never retracted, so the feature mart needs only upserts, not deletes.
        updates = {
            FEATURES: with_rules(late_accounts, policy),
            "mart_installment_behavior": behavior,
            "mart_recovery_labels": recovery_labels(behavior, policy),
        }
        run_concurrently(
            spark,
            lambda name: refresh.upsert(name, updates[name], [CUSTOMER_ID]),
            updates,
        )

        last_batch_df = project(refresh[LEDGER_TABLE], CUSTOMER_ID, "last_delivery")
        unranked_df = valued_accounts(refresh[FEATURES], policy).join(
            last_batch_df, CUSTOMER_ID
        )
        refresh.write(
            RULE_QUEUE, build_rule_queue(unranked_df, [*QUEUE_COLUMNS, "last_delivery"])
        )
        for name in BUSINESS_VIEWS:
            refresh.define_view(name)
        refresh.marks[_APPLIED_DELIVERIES] = [*applied_ids, batch_id]
    return True
