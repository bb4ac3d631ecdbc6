"""Streaming job that builds the monthly snapshot from the three statement feeds."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from callsheet.functions.expressions import literal
from callsheet.functions.frames import (
    create_empty_df,
    extend,
    build_approx_key_filter,
    union_all,
)
from callsheet.operators.monthly import (
    MONTH_KEY,
    get_account_owners,
    merge_changed_months,
    build_monthly_ledger,
    union_statements,
)
from callsheet.scratch import materialize, stored_briefly
from callsheet.sources.warehouse import Refresh, Warehouse
from callsheet.streaming.feeds import AVAILABLE_NOW, Trigger, refresh_per_batch

SNAPSHOT_TABLE = "live_monthly_snapshot"

_ACCOUNT_KEY = ["account_kind", "account_id"]


def track_monthly_snapshot(
    statements: Mapping[str, DataFrame],
    parents: Mapping[str, DataFrame],
    warehouse: Warehouse,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain customer-month rows in ``SNAPSHOT_TABLE``, however late a statement arrives.

    Both mappings are keyed by staging table name: ``statements`` holds the three streams and
    ``parents`` the two static account tables. The stored table serves as the state, because a
    stateful query could not split the skewed join for a hot account.
    """
    owners_by_kind = get_account_owners(parents)
    owners_df = materialize(_union_by_account(owners_by_kind))
    stream_df = _union_by_account(
        {kind: union_statements(statements, kind) for kind in owners_by_kind}
    )

    def upsert_batch(refresh: Refresh, batch_df: DataFrame, _: int) -> None:
        with stored_briefly(
            join_owners(batch_df, owners_df), warehouse.spark
        ) as joined_df:
            versions_df = build_approx_key_filter(joined_df, *MONTH_KEY)(
                refresh.versions_of(SNAPSHOT_TABLE)
            )
            refresh.upsert(
                SNAPSHOT_TABLE, merge_changed_months(joined_df, versions_df), MONTH_KEY
            )

    with warehouse.refresh() as initial_refresh:
        empty_df = create_empty_df(warehouse.spark, stream_df.schema).join(
            owners_df, _ACCOUNT_KEY
        )
        initial_refresh.declare(SNAPSHOT_TABLE, build_monthly_ledger(empty_df).schema)
    return refresh_per_batch(
        stream_df, warehouse, SNAPSHOT_TABLE, upsert_batch, trigger
    )


def join_owners(batch_df: DataFrame, owners_df: DataFrame) -> DataFrame:
    """Join a materialized batch of statements to the account owners.

    Owners are prefiltered by the batch's keys to reduce the shuffle for small batches.
    """
    return batch_df.join(
        build_approx_key_filter(batch_df, *_ACCOUNT_KEY)(owners_df).hint("merge"),
        _ACCOUNT_KEY,
    )


def _union_by_account(dfs_by_kind: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames keyed by account ID column name, using shared ``_ACCOUNT_KEY`` columns."""
    return union_all(
        extend(df, account_kind=literal(kind)).withColumnRenamed(kind, "account_id")
        for kind, df in dfs_by_kind.items()
    )
