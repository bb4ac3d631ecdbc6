"""Monthly customer snapshots across bureau accounts, POS cash loans and credit cards.

A large snapshot and everything derived from it share one shuffle by customer, with the partition
count based on row count. If a customer has too many statements for that, statements are instead
pre-aggregated map-side by month. Either way, a task holds at most one row per customer and month,
regardless of how many loans the customer has.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from callsheet.functions.expressions import (
    case_when,
    flag,
    literal,
    is_in,
    null_to_zero,
)
from callsheet.functions.frames import extend, project, union_all, summarize
from callsheet.operators.windows import (
    repartition_for_aggregation,
    repartition_by_sample,
    skew_aware_join,
)
from callsheet.policy import (
    ARREARS_STATUSES,
    DEFAULT_POLICY,
    MONTH_BANDS,
    RECENT_WINDOW_SIZES,
    Policy,
)
from callsheet.schemas import (
    BUREAU,
    BUREAU_ACCOUNT_ID,
    BUREAU_BALANCE,
    CREDIT_CARD_BALANCE,
    CUSTOMER_ID,
    LOAN_ID,
    MONTH,
    PRIOR_LOANS,
    POS_CASH_BALANCE,
    STAGING_TABLES,
)

MONTH_INDEX = "snapshot_month_index"
MONTH_KEY = (CUSTOMER_ID, MONTH_INDEX)
# State columns needed, in addition to the snapshot's, to merge new statements into a customer-month.
MERGE_COLUMNS = ("dpd_amount_sum", "source_bits")

_AMOUNT_COLUMNS = (
    "balance_amount",
    "payment_amount",
    "future_installment_count",
    "dpd_amount",
)

# Per-statement contribution to each customer-month total.
_SUM_EXPRS = {
    "snapshot_event_count": "copies",
    "stress_flag_count": "stress_flag * copies",
    **{f"{column}_sum": f"{column} * copies" for column in _AMOUNT_COLUMNS},
}
# Idempotent customer-month aggregates: processing a statement twice does not change them.
_NON_ADDITIVE_AGGS = {
    "source_bits": "bit_or(source_bits)",
    "dpd_amount_max": "max(dpd_amount_max)",
}

_PAST_DUE_EXPRS = {
    "is_stressed": "greatest(sk_dpd, sk_dpd_def) > 0",
    "dpd_amount": f"{null_to_zero('double(sk_dpd)')} + {null_to_zero('double(sk_dpd_def)')}",
}

# Maps each statement table to the common schema. Missing amounts default to 0.
_STATEMENT_FIELDS = {
    BUREAU_BALANCE.name: {"is_stressed": is_in("status", ARREARS_STATUSES)},
    POS_CASH_BALANCE.name: {
        **_PAST_DUE_EXPRS,
        "balance_amount": "cnt_instalment_future",
        "future_installment_count": "cnt_instalment_future",
    },
    CREDIT_CARD_BALANCE.name: {
        **_PAST_DUE_EXPRS,
        "balance_amount": "amt_balance",
        "payment_amount": "amt_payment_total_current",
        "future_installment_count": "cnt_instalment_mature_cum",
    },
}
STATEMENT_TABLES = tuple(_STATEMENT_FIELDS)

# Maps each account key to the parent table that links it to a customer.
_ACCOUNT_PARENT_TABLES = {BUREAU_ACCOUNT_ID: BUREAU.name, LOAN_ID: PRIOR_LOANS.name}

# Each block of months is bit-packed into one integer, with one base-4 digit per month. The encoding
# lets a bitwise OR merge statements: stressed overrides unstressed, which overrides unobserved.
_UNOBSERVED, _CALM, _STRESSED = 0b00, 0b01, 0b11
_MONTHS_PER_BLOCK = 31


def _stress_rate_expr(window_size: int) -> str:
    recent_flags = f"left(recent, {window_size})"
    return f"try_divide(length(replace({recent_flags}, '{_CALM}')), length({recent_flags}))"


_STRESS_RATE_EXPRS = {
    **{
        f"monthly_recent_{window_size}_stress_rate": _stress_rate_expr(window_size)
        for window_size in RECENT_WINDOW_SIZES
    },
    "monthly_stress_trend": f"{_stress_rate_expr(RECENT_WINDOW_SIZES[0])} - {_stress_rate_expr(RECENT_WINDOW_SIZES[-1])}",
}


def get_account_owners(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Return an account-to-customer lookup per account key, with duplicates counted in ``copies``.

    Representing duplicates as a weight avoids join fan-out. The merge hint stops Spark from
    broadcasting the statements, which compress so well that millions of rows appear small.
    """
    return {
        account_key: summarize(
            tables[parent_table], account_key, CUSTOMER_ID, copies="count(*)"
        ).hint("merge")
        for account_key, parent_table in _ACCOUNT_PARENT_TABLES.items()
    }


def union_statements(
    statements: Mapping[str, DataFrame], account_key: str
) -> DataFrame:
    """Normalize the statement tables keyed by ``account_key`` to the common schema and union them."""
    source_tables = [
        name for name in STATEMENT_TABLES if account_key in STAGING_TABLES[name].parents
    ]
    return union_all(
        _normalize_statements(statements[name], name, account_key)
        for name in source_tables
    )


def owned_statements(
    statements: Mapping[str, DataFrame], owners: Mapping[str, DataFrame]
) -> DataFrame:
    """Normalize all three statement tables and join them to their owners, dropping orphan rows.

    POS cash loans and credit cards share a parent table, so they use one join. Join tasks sort their
    statements and may also pre-aggregate them by month, with nearly one group per statement, so
    partitions are sized by row count.
    """
    return union_all(
        skew_aware_join(
            union_statements(statements, account_key), owners[account_key], account_key
        ).drop(account_key)
        for account_key in _ACCOUNT_PARENT_TABLES
    )


def join_owners_and_repartition(
    statements: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Repartition the owner-joined statements of ``tables`` for aggregation by customer and month.

    Most customer-months have only one or two statements, so a task needs memory for nearly every
    row it aggregates. The partition count therefore scales with the number of statements.
    """

    def sample_account_counts(account_key: str, fraction: float) -> DataFrame:
        sample = project(union_statements(tables, account_key), account_key).sample(
            fraction=fraction, seed=0
        )
        sample_counts = summarize(sample, account_key, drawn="count(*)").hint(
            "broadcast"
        )
        owners = project(
            tables[_ACCOUNT_PARENT_TABLES[account_key]], account_key, CUSTOMER_ID
        )
        return owners.join(sample_counts, account_key).distinct().drop(account_key)

    def sample_customer_counts(fraction: float) -> DataFrame:
        account_counts = union_all(
            sample_account_counts(account_key, fraction)
            for account_key in _ACCOUNT_PARENT_TABLES
        )
        return summarize(account_counts, CUSTOMER_ID, drawn="sum(drawn)")

    row_count = union_all(
        project(tables[name], MONTH) for name in STATEMENT_TABLES
    ).count()
    return repartition_by_sample(
        statements, CUSTOMER_ID, row_count, sample_customer_counts
    )


def build_customer_statements(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per statement and matching parent row, with the parent's customer id."""
    owners = {
        account_key: project(tables[parent_table], account_key, CUSTOMER_ID).hint(
            "merge"
        )
        for account_key, parent_table in _ACCOUNT_PARENT_TABLES.items()
    }
    statements = extend(owned_statements(tables, owners), overdue_flag="stress_flag")
    return project(
        statements,
        CUSTOMER_ID,
        MONTH_INDEX,
        "snapshot_source",
        "stress_flag",
        "overdue_flag",
        *_AMOUNT_COLUMNS,
    )


def build_monthly_snapshot(statements: DataFrame) -> DataFrame:
    """Aggregate owner-joined statements to one row per customer and month."""
    return build_monthly_ledger(statements).drop(*MERGE_COLUMNS)


def build_monthly_ledger(statements: DataFrame) -> DataFrame:
    """Build the monthly snapshot, including the ``MERGE_COLUMNS`` needed for incremental updates."""
    sum_aggs = {name: f"sum({name})" for name in _SUM_EXPRS}
    return _select_ledger_columns(
        summarize(
            _to_ledger_entries(statements), *MONTH_KEY, **sum_aggs, **_NON_ADDITIVE_AGGS
        )
    )


def merge_changed_months(
    statements: DataFrame, ledger_versions: DataFrame
) -> DataFrame:
    """Return updated ledger rows for the customer-months affected by new, materialized statements.

    ``ledger_versions`` holds the existing ledger rows for these months, and may also contain stale
    rows and other months. Statements are append-only, so a month's row with the highest statement
    count is the current version. This lets a single shuffle both select and update it.
    """
    new_entries = extend(_to_ledger_entries(statements), version="bigint(null)")
    existing_entries = project(
        ledger_versions,
        *MONTH_KEY,
        *_SUM_EXPRS,
        *_NON_ADDITIVE_AGGS,
        version="snapshot_event_count",
    )
    sum_aggs = {
        name: f"sum({name}) filter (where version is null) + {null_to_zero(f'max_by({name}, version)')}"
        for name in _SUM_EXPRS
    }
    entries = repartition_for_aggregation(
        union_all([new_entries, existing_entries]), *MONTH_KEY
    )
    monthly_totals = summarize(entries, *MONTH_KEY, **sum_aggs, **_NON_ADDITIVE_AGGS)
    return _select_ledger_columns(
        monthly_totals.filter("snapshot_event_count is not null")
    )


def build_month_dimension(snapshot: DataFrame) -> DataFrame:
    """Return the snapshot's distinct month offsets, each with a recency band and flags."""
    return project(
        project(snapshot, MONTH_INDEX).distinct(),
        time_snapshot_month_index=MONTH_INDEX,
        time_month_band=MONTH_BANDS.label(MONTH_INDEX),
        time_is_recent_flag=flag(f"{MONTH_INDEX} <= 3"),
        time_is_within_year_flag=flag(f"{MONTH_INDEX} <= 12"),
    )


def compute_rolling_stress_rates(snapshot: DataFrame) -> DataFrame:
    """Compute each customer's rolling stress rates over observed months, in ascending index order."""
    window_spec = f"partition by {CUSTOMER_ID} order by {MONTH_INDEX}"
    month_count_expr = f"count(*) over ({window_spec} rows between unbounded preceding and unbounded following)"
    rate_expr = "avg(if(stress_flag_count > 0, 1D, 0D))"
    return project(
        snapshot,
        CUSTOMER_ID,
        MONTH_INDEX,
        month_seq_desc=f"{month_count_expr} - row_number() over ({window_spec}) + 1",
        **{
            f"rolling_{window_size}_stress_rate": f"{rate_expr} over ({window_spec} rows {window_size - 1} preceding)"
            for window_size in RECENT_WINDOW_SIZES
        },
    )


def build_monthly_behavior(
    snapshot: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Aggregate each customer's monthly history into totals, recent stress rates and their trend.

    By default the "recent" months are those with the largest index, which are the oldest; see
    ``Policy.recent_by_newest_month``.
    """
    blocks = _pack_month_blocks(
        snapshot,
        CUSTOMER_ID,
        "stress_flag_count > 0",
        months="count(*)",
        stress_events="sum(stress_flag_count)",
        overdue_events="sum(overdue_flag_count)",
        balances="sum(balance_amount_avg)",
        payments="sum(payment_amount_sum)",
        installments="sum(future_installment_count_sum)",
        last_index=f"max({MONTH_INDEX})",
        diversity="max(source_diversity_count)",
    )
    agg_exprs = {
        "monthly_snapshot_count": "sum(months)",
        "monthly_stress_events": "sum(stress_events)",
        "monthly_overdue_events": "sum(overdue_events)",
        "monthly_avg_balance": "sum(balances) / sum(months)",
        "monthly_total_payment": "sum(payments)",
        "monthly_total_future_installment_count": "sum(installments)",
        "monthly_latest_snapshot_month_index": "max(last_index)",
        "monthly_source_diversity_max": "max(diversity)",
    }
    return project(
        summarize(
            blocks, CUSTOMER_ID, **agg_exprs, recent=_recent_stress_flags_expr(policy)
        ),
        CUSTOMER_ID,
        *agg_exprs,
        **_STRESS_RATE_EXPRS,
        monthly_overdue_ratio="monthly_overdue_events / monthly_snapshot_count",
    )


def recent_stress(
    tables: Mapping[str, DataFrame], policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute only the stress rates and trend of ``build_monthly_behavior``, as needed by the rules.

    Statements are pre-aggregated to one or two rows per account before the join to their owners.
    This shuffles the statements once, versus two or three times when building the snapshot first.
    """
    account_blocks = union_all(
        _pack_month_blocks(
            union_statements(tables, account_key), account_key, "stress_flag = 1"
        )
        .join(project(tables[parent_table], account_key, CUSTOMER_ID), account_key)
        .drop(account_key)
        for account_key, parent_table in _ACCOUNT_PARENT_TABLES.items()
    )
    customer_blocks = summarize(
        account_blocks, CUSTOMER_ID, "block", packed="bit_or(packed)"
    )
    customer_flags = summarize(
        customer_blocks, CUSTOMER_ID, recent=_recent_stress_flags_expr(policy)
    )
    return project(customer_flags, CUSTOMER_ID, **_STRESS_RATE_EXPRS)


def _to_ledger_entries(statements: DataFrame) -> DataFrame:
    source_bit = case_when(
        *(
            (f"snapshot_source = {literal(name)}", 1 << bit)
            for bit, name in enumerate(STATEMENT_TABLES)
        ),
        otherwise=0,
    )
    return project(
        statements,
        *MONTH_KEY,
        **_SUM_EXPRS,
        source_bits=source_bit,
        dpd_amount_max="dpd_amount",
    )


def _select_ledger_columns(monthly_totals: DataFrame) -> DataFrame:
    """Derive the ledger columns from each customer-month's ``_SUM_EXPRS`` and ``_NON_ADDITIVE_AGGS``."""

    def mean_expr(column: str) -> str:
        return f"{column}_sum / snapshot_event_count"

    return project(
        monthly_totals,
        *MONTH_KEY,
        "snapshot_event_count",
        source_diversity_count="bigint(bit_count(source_bits))",
        stress_flag_count="stress_flag_count",
        overdue_flag_count="stress_flag_count",
        balance_amount_sum="balance_amount_sum",
        balance_amount_avg=mean_expr("balance_amount"),
        payment_amount_sum="payment_amount_sum",
        payment_amount_avg=mean_expr("payment_amount"),
        future_installment_count_sum="future_installment_count_sum",
        dpd_amount_avg=mean_expr("dpd_amount"),
        dpd_amount_max="dpd_amount_max",
        **{name: name for name in MERGE_COLUMNS},
    )


def _pack_month_blocks(
    df: DataFrame, group_key: str, stress_condition: str, **agg_exprs: str
) -> DataFrame:
    """Bit-pack monthly stress flags into one row per key and block. Null months get their own block."""
    digit = f"bigint(if({stress_condition}, {_STRESSED}, {_CALM}))"
    month_offset = f"int({null_to_zero(MONTH_INDEX)} % {_MONTHS_PER_BLOCK})"
    return summarize(
        extend(df, block=f"{MONTH_INDEX} div {_MONTHS_PER_BLOCK}"),
        group_key,
        "block",
        packed=f"bit_or(shiftleft({digit}, 2 * {month_offset}))",
        **agg_exprs,
    )


def _recent_stress_flags_expr(policy: Policy) -> str:
    """Build an aggregate expression that unpacks month blocks into one digit per observed month.

    Digits are ordered most recent first, as defined by ``Policy.recent_by_newest_month``.
    """
    blocks_expr = "collect_list(struct(block, conv(string(packed), 10, 4) as digits))"
    if policy.recent_by_newest_month:
        blocks_expr += " filter (where block is not null)"
    oldest_first = f"replace(array_join(sort_array({blocks_expr}, false).digits, ''), '{_UNOBSERVED}')"
    return f"reverse({oldest_first})" if policy.recent_by_newest_month else oldest_first


def _normalize_statements(
    statements: DataFrame, source_table: str, account_key: str
) -> DataFrame:
    field_exprs = _STATEMENT_FIELDS[source_table]
    return project(
        statements,
        account_key,
        **{MONTH_INDEX: f"abs({MONTH})"},
        snapshot_source=literal(source_table),
        stress_flag=flag(field_exprs["is_stressed"]),
        **{
            column: null_to_zero(field_exprs.get(column, "0D"))
            for column in _AMOUNT_COLUMNS
        },
    )
