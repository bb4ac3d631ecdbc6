"""Streaming payment jobs. Results are independent of arrival order, batch size and restarts.

Payments can arrive more than a year late and must still be counted, so no watermarks are used.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from callsheet.functions.expressions import literal, null_to_zero
from callsheet.functions.frames import (
    create_empty_df,
    extend,
    build_key_filter,
    project,
    union_all,
    summarize,
    explode_rows,
)
from callsheet.operators import quality
from callsheet.operators.installments import (
    EVENT_ATTRIBUTES,
    LATENESS_EXPRESSIONS,
    build_payment_ledger,
    with_behavior,
    with_lateness,
)
from callsheet.operators.rules import build_label_rules
from callsheet.policy import DAYS_PER_MONTH, DEFAULT_POLICY, Policy
from callsheet.schemas import CUSTOMER_ID, INSTALLMENT_NUMBER, LOAN_ID, PAYMENTS
from callsheet.scratch import materialize
from callsheet.sources.warehouse import Refresh, Warehouse
from callsheet.streaming.feeds import (
    AVAILABLE_NOW,
    Trigger,
    append_to_table,
    refresh_per_batch,
)

EVENTS_TABLE = "live_collection_event"
BEHAVIOR_TABLE = "live_installment_behavior"
RECEIPTS_TABLE = "live_receipts_by_period"
QUALITY_TABLE = "live_payment_quality"
KEY_COUNTS_TABLE = "live_payment_key_tally"

_RUNNING_COUNTS = f"counts of {QUALITY_TABLE}"
# Maps each quality check to a SQL expression for one key-count row's contribution to its total.
_CHECKS = {
    (quality.ROW_COUNTS, ()): "if(scope = 'feed', copies, 0)",
    (quality.DUPLICATE_KEYS, PAYMENTS.key): "if(scope = 'key', 1, 0)",
    **{
        (group, (name,)): f"if(scope = {literal(name)} and {condition}, copies, 0)"
        for name in PAYMENTS.parents
        for group, condition in (
            (quality.NULL_KEYS, f"{name} is null"),
            (quality.ORPHAN_KEYS, "true"),
        )
    },
}


def append_collection_events(
    payments: DataFrame, warehouse: Warehouse, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Append one collection event per payment row to ``EVENTS_TABLE``."""
    event_cols = (
        CUSTOMER_ID,
        LOAN_ID,
        INSTALLMENT_NUMBER,
        "days_instalment",
        *LATENESS_EXPRESSIONS,
    )
    events_df = project(with_lateness(payments), *event_cols, **EVENT_ATTRIBUTES)
    return append_to_table(events_df, warehouse, EVENTS_TABLE, trigger)


def track_behavior(
    payments: DataFrame,
    warehouse: Warehouse,
    policy: Policy = DEFAULT_POLICY,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain each customer's ledger, repayment behavior and labels in ``BEHAVIOR_TABLE``.

    The stored ledger serves as the state. Merging it with a batch allows map-side aggregation,
    whereas a per-customer stateful function would send all rows of a hot key, such as a dealer,
    through a single task.
    """

    def with_behavior_and_labels(ledger_df: DataFrame) -> DataFrame:
        return extend(with_behavior(ledger_df), **build_label_rules(policy))

    def upsert_batch(refresh: Refresh, batch_df: DataFrame, batch_id: int) -> None:
        existing_df = refresh.rows_of(
            BEHAVIOR_TABLE, build_key_filter(batch_df, CUSTOMER_ID)
        )
        updated_df = build_payment_ledger(
            batch_df, policy, carried=existing_df, delivery=batch_id
        )
        refresh.upsert(
            BEHAVIOR_TABLE, with_behavior_and_labels(updated_df), [CUSTOMER_ID]
        )

    with warehouse.refresh() as initial_refresh:
        initial_refresh.keep_setting(f"policy of {BEHAVIOR_TABLE}", repr(policy))
        empty_df = create_empty_df(warehouse.spark, payments.schema)
        initial_refresh.declare(
            BEHAVIOR_TABLE,
            with_behavior_and_labels(build_payment_ledger(empty_df, policy)).schema,
        )
    return refresh_per_batch(payments, warehouse, BEHAVIOR_TABLE, upsert_batch, trigger)


def track_receipts(
    payments: DataFrame, warehouse: Warehouse, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain the amount received per 30-day period and lateness bucket in ``RECEIPTS_TABLE``.

    Duplicate rows are counted once, and late-arriving rows update the period they belong to.
    """
    # The state store compares keys bytewise; adding 0 normalizes -0.0 to 0.0.
    normalized_df = project(
        payments, **{name: f"{name} + 0" for name in PAYMENTS.types}
    )
    # Unlike dropDuplicates, an aggregation combines duplicates before the shuffle. A row is new if
    # it was first seen in the current batch. Batch timestamps are stable across replays.
    deduplicated_df = summarize(
        extend(
            normalized_df.filter("days_entry_payment is not null"),
            batch="current_timestamp()",
        ),
        *PAYMENTS.types,
        is_new="min(batch) = max(batch)",
    )
    group_cols = ("period_start_day", "collection_age_bucket")
    receipts_df = project(
        with_lateness(deduplicated_df.filter("is_new")),
        period_start_day=f"{DAYS_PER_MONTH} * floor(days_entry_payment / {DAYS_PER_MONTH})",
        collection_age_bucket=EVENT_ATTRIBUTES["collection_age_bucket"],
        payment_count="1L",
        amount_received=null_to_zero("amt_payment"),
        max_late_days="late_days",
    )

    def update_totals(refresh: Refresh, batch_df: DataFrame, _: int) -> None:
        totals_df = summarize(
            union_all([refresh[RECEIPTS_TABLE], batch_df]),
            *group_cols,
            payment_count="sum(payment_count)",
            amount_received="sum(amount_received)",
            max_late_days="max(max_late_days)",
        )
        refresh.write(RECEIPTS_TABLE, totals_df)

    with warehouse.refresh() as initial_refresh:
        initial_refresh.declare(RECEIPTS_TABLE, receipts_df.schema)
    return refresh_per_batch(
        receipts_df, warehouse, RECEIPTS_TABLE, update_totals, trigger
    )


def track_quality(
    payments: DataFrame,
    parents: Mapping[str, DataFrame],
    warehouse: Warehouse,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain the six data quality checks for the payment feed in ``QUALITY_TABLE``.

    A single aggregation counts rows overall, per foreign key and per primary key. A batch's foreign
    keys are looked up after aggregating, so a hot key such as a dealer costs one lookup. Only the
    counts the report needs are stored in ``KEY_COUNTS_TABLE``: the total, orphans and duplicates.
    The report is updated by the difference between a batch's counts and the ones they replace.
    """
    scopes = {
        "feed": (),
        "key": PAYMENTS.key,
        **{name: (name,) for name in PAYMENTS.parents},
    }
    group_cols = ("scope", *PAYMENTS.key)
    scope_rows = (
        {"scope": literal(scope)}
        | {name: name if name in key_cols else "null" for name in PAYMENTS.key}
        for scope, key_cols in scopes.items()
    )
    all_counts_df = summarize(
        explode_rows(payments, rows=scope_rows), *group_cols, copies="count(*)"
    )
    key_counts_df = all_counts_df.filter("scope != 'key' or copies > 1")
    parent_key_dfs = (
        project(parents[parent], link=literal(name), parent_id=name)
        for name, parent in PAYMENTS.parents.items()
    )
    parent_keys_df = materialize(union_all(parent_key_dfs).distinct())
    join_keys = {
        "link": "scope",
        "parent_id": f"coalesce({', '.join(PAYMENTS.parents)})",
    }
    has_parent = F.expr(
        " and ".join(f"{name} = {expr}" for name, expr in join_keys.items())
    )

    def update_report(refresh: Refresh, batch_df: DataFrame, _: int) -> None:
        matched_df = build_key_filter(project(batch_df, **join_keys), *join_keys)(
            parent_keys_df
        )
        previous_df = refresh.rows_of(
            KEY_COUNTS_TABLE, build_key_filter(batch_df, *group_cols)
        )
        upserted_df = refresh.upsert(
            KEY_COUNTS_TABLE,
            batch_df.join(matched_df, has_parent, "left_anti"),
            group_cols,
        )
        signed_df = union_all(
            [extend(upserted_df, sign="1"), extend(previous_df, sign="-1")]
        )
        deltas_df = signed_df.selectExpr(
            *(null_to_zero(f"sum(sign * {expr})") for expr in _CHECKS.values())
        )
        counts = refresh.marks.get(_RUNNING_COUNTS, [0] * len(_CHECKS))
        counts = refresh.marks[_RUNNING_COUNTS] = list(
            map(sum, zip(counts, deltas_df.first()))
        )
        refresh.write(
            QUALITY_TABLE, _build_payment_quality_report(warehouse.spark, counts)
        )

    with warehouse.refresh() as initial_refresh:
        if QUALITY_TABLE not in initial_refresh:
            initial_refresh.declare(KEY_COUNTS_TABLE, key_counts_df.schema)
            initial_refresh.write(
                QUALITY_TABLE,
                _build_payment_quality_report(warehouse.spark, [0] * len(_CHECKS)),
            )
    return refresh_per_batch(
        key_counts_df, warehouse, QUALITY_TABLE, update_report, trigger
    )


def _build_payment_quality_report(
    spark: SparkSession, counts: Sequence[int]
) -> DataFrame:
    """Build the ``_CHECKS`` report. Null-key and orphan counts are null until a row arrives."""
    check_rows = []
    for (group, key), count in zip(_CHECKS, counts, strict=True):
        is_known = counts[0] or group in (quality.ROW_COUNTS, quality.DUPLICATE_KEYS)
        count_expr = f"bigint({literal(count if is_known else None)})"
        check_rows.append(
            quality.build_check_row(group, PAYMENTS.name, key, count_expr)
        )
    return quality.add_check_status(explode_rows(spark.range(1), rows=check_rows))
