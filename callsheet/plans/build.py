"""Rebuild the warehouse from the staging tables and publish it atomically."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from callsheet.files import Location
from callsheet.functions.expressions import literal
from callsheet.functions.frames import project, union_all
from callsheet.plans.catalog import (
    BUSINESS_VIEWS,
    QUALITY_VIEWS,
    open_relations,
    open_warehouse,
)
from callsheet.plans.portfolio import MART_INPUTS, Portfolio
from callsheet.policy import DEFAULT_POLICY, Policy
from callsheet.schemas import CUSTOMER_ID, STAGING_TABLES
from callsheet.session import run_concurrently
from callsheet.sources.warehouse import Release

logger = logging.getLogger(__name__)

# Tables depend only on earlier layers, so those within a layer are written concurrently.
LAYERS = (
    (
        "fact_installment",
        "fact_account_monthly_snapshot",
        "fact_bureau_snapshot",
        "fact_previous_loan",
        "dim_customer",
        "dim_loan",
        "dim_risk_band",
        "dim_channel",
    ),
    (
        "fact_collection_event",
        "mart_installment_behavior",
        "mart_monthly_behavior",
        "mart_bureau_history",
        "mart_previous_application_summary",
        "dim_time",
    ),
    ("mart_model_features", "mart_recovery_labels"),
    ("mart_contact_priority", "mart_recovery_score", "mart_delinquency_aging"),
)
TABLES = tuple(name for layer in LAYERS for name in layer)
RELATIONS = (*TABLES, *BUSINESS_VIEWS, *QUALITY_VIEWS)


def build_warehouse(
    spark: SparkSession,
    staging: Location,
    warehouse: Location,
    policy: Policy = DEFAULT_POLICY,
    *,
    marts: bool = True,
    quality: bool = True,
    resume: bool = True,
    on_table: Callable[[str], None] | None = None,
) -> Release:
    """Publish the 19 tables and their business views, the data quality views, or both.

    ``staging`` is a directory of Parquet tables or a warehouse, which may be the target itself.
    Failed quality checks do not abort the build. Rerunning an interrupted build reuses its
    completed tables if the input and policy are unchanged; pass ``resume=False`` after a code
    change. ``on_table`` is called with each table's name after it is written.
    """
    source = open_relations(spark, staging)
    portfolio = Portfolio(spark, source, policy)
    input_tables = tuple(STAGING_TABLES) if quality else MART_INPUTS
    portfolio.open(*input_tables)

    target = open_warehouse(spark, warehouse)
    with target.refresh(
        _compute_fingerprint(source, policy) if resume else None
    ) as refresh:

        def build_table(name: str) -> None:
            if refresh.recover(name):
                logger.info("Kept %s from the stopped build", name)
            else:
                refresh.write(name, getattr(portfolio, name))
                logger.info("Wrote %s", name)
                if on_table:
                    on_table(name)
            portfolio.pin(name, refresh[name])

        for name in input_tables:
            refresh.adopt(name, source)
        for layer in LAYERS if marts else ():
            run_concurrently(spark, build_table, layer)
        for name in (
            *(BUSINESS_VIEWS if marts else ()),
            *(QUALITY_VIEWS if quality else ()),
        ):
            refresh.define_view(name)
    return target.current()


def describe_relations(release: Release, names: Iterable[str]) -> DataFrame:
    """Return each published relation's kind and its row, column and distinct customer counts."""

    def profile_relation(name: str) -> DataFrame:
        df = release[name]
        columns = [column.lower() for column in df.columns]
        return project(
            df,
            relation_name=literal(name),
            kind=literal(release.entries[name].kind),
            row_count="count(*)",
            column_count=literal(len(columns)),
            customer_count=(
                f"count(distinct {CUSTOMER_ID})"
                if CUSTOMER_ID in columns
                else "bigint(null)"
            ),
        )

    return union_all(run_concurrently(release.warehouse.spark, profile_relation, names))


def _compute_fingerprint(source: Release, policy: Policy) -> str:
    """Hash the policy and the path, size and modification time of every mart input file."""
    input_paths = [
        location.pattern for name in MART_INPUTS for location in source.locations(name)
    ]
    reader = source.warehouse.spark.read.format("binaryFile").option(
        "recursiveFileLookup", True
    )
    checksum_df = reader.load(input_paths).selectExpr(
        "bit_xor(xxhash64(path, length, modificationTime))"
    )
    return hashlib.sha256(f"{checksum_df.first()[0]} {policy}".encode()).hexdigest()[
        :16
    ]
