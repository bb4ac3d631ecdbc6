"""Streaming job that scores loan applications."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from callsheet.files import Location, StoragePath
from callsheet.functions.frames import (
    create_empty_df,
    extend,
    build_key_filter,
    project,
)
from callsheet.models.bundle import SCORE, Model
from callsheet.models.scoring import MODEL_PRIORITY, MODEL_VALUE, with_model_values
from callsheet.operators.applicants import application_accounts
from callsheet.operators.features import select_accounts_in_scope, with_rules
from callsheet.plans.portfolio import HISTORY_MARTS
from callsheet.policy import DEFAULT_POLICY, Policy
from callsheet.schemas import CUSTOMER_ID
from callsheet.sources.warehouse import Refresh, Warehouse
from callsheet.streaming.feeds import AVAILABLE_NOW, Trigger, refresh_per_batch

SCORES_TABLE = "live_account_score"
REQUIRED_MARTS = ("mart_installment_behavior", *HISTORY_MARTS)


def score_applications(
    applications_df: DataFrame,
    marts: Mapping[str, DataFrame],
    model_path: Location,
    warehouse: Warehouse,
    policy: Policy = DEFAULT_POLICY,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Append a score and channel to ``SCORES_TABLE`` for each applicant who has ever paid late.

    ``marts`` holds the materialized ``REQUIRED_MARTS``, usually as a warehouse's current release.
    They are filtered to each micro-batch's customers before the join. Each micro-batch adds one
    partition, with its batch ID in the ``batch`` column.
    """
    model = Model.load(StoragePath(warehouse.spark, model_path))
    history_dfs = [marts[name] for name in REQUIRED_MARTS]
    output_dir = warehouse.root / "streams" / SCORES_TABLE / "rows"
    output_dir.make_folder()

    def score_batch(batch_df: DataFrame, history_dfs: Iterable[DataFrame]) -> DataFrame:
        features_df = with_rules(
            select_accounts_in_scope(application_accounts(batch_df), *history_dfs),
            policy,
        )
        output_cols = (
            CUSTOMER_ID,
            SCORE,
            MODEL_VALUE,
            MODEL_PRIORITY,
            "channel_recommendation",
        )
        return project(with_model_values(features_df, model, policy), *output_cols)

    def append_batch(_: Refresh, batch_df: DataFrame, batch_id: int) -> None:
        partition_dir = output_dir / f"batch={batch_id}"
        if not partition_dir.exists():
            with output_dir.working_folder() as temp_dir:
                scored_df = score_batch(
                    batch_df, map(build_key_filter(batch_df, CUSTOMER_ID), history_dfs)
                )
                scored_df.write.parquet(str(temp_dir / "rows"))
                (temp_dir / "rows").move_to(partition_dir)

    with warehouse.refresh() as initial_refresh:
        empty_df = score_batch(
            create_empty_df(warehouse.spark, applications_df.schema), history_dfs
        )
        initial_refresh.link(
            SCORES_TABLE, output_dir, extend(empty_df, batch="0L").schema
        )
    return refresh_per_batch(
        applications_df, warehouse, SCORES_TABLE, append_batch, trigger
    )
