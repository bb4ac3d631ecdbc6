"""Warehouse view definitions and helpers for opening warehouses and staging locations."""

from __future__ import annotations

from pyspark.sql import SparkSession

from callsheet.files import Location
from callsheet.operators import quality, reports
from callsheet.sources.staging import StagingTables
from callsheet.sources.warehouse import (
    TABLE,
    ManifestEntry,
    Release,
    ViewFunction,
    Warehouse,
)

FEATURES = "mart_model_features"
RULE_QUEUE = "mart_contact_priority"
RULE_SCORES = "mart_recovery_score"
MODEL_QUEUE = "mart_scored_accounts"
QUALITY_REPORT = "vw_data_quality_summary"

BUSINESS_VIEWS: dict[str, ViewFunction] = {
    "vw_kpi_summary": lambda relations: reports.summarize_kpis(relations[RULE_QUEUE]),
    "vw_recovery_cohort_summary": lambda relations: reports.summarize_cohorts(
        relations[RULE_QUEUE]
    ),
    "vw_channel_summary": lambda relations: reports.summarize_channels(
        relations[RULE_QUEUE]
    ),
}

QUALITY_VIEWS: dict[str, ViewFunction] = {
    "dq_table_row_counts": lambda relations: quality.row_counts(
        StagingTables(relations)
    ),
    "dq_duplicate_keys": lambda relations: quality.count_duplicate_keys(
        StagingTables(relations)
    ),
    "dq_null_key_rows": lambda relations: quality.count_null_keys(
        StagingTables(relations)
    ),
    "dq_orphan_keys": lambda relations: quality.count_orphan_rows(
        StagingTables(relations)
    ),
    QUALITY_REPORT: lambda relations: quality.build_quality_report(
        StagingTables(relations)
    ),
}


def open_warehouse(spark: SparkSession, location: Location) -> Warehouse:
    """Open the warehouse at ``location``, which does not have to exist yet."""
    return Warehouse(spark, location, {**BUSINESS_VIEWS, **QUALITY_VIEWS})


def open_relations(spark: SparkSession, location: Location) -> Release:
    """Open the relations in a warehouse or in a plain directory of ``<name>.parquet`` tables."""
    warehouse = open_warehouse(spark, location)
    current_release = warehouse.current()
    if current_release.number:
        return current_release
    entries = {
        path.name.removesuffix(".parquet"): ManifestEntry(TABLE, [path.name])
        for path in warehouse.root.children()
        if path.name.endswith(".parquet")
    }
    return Release(warehouse, entries=entries)
