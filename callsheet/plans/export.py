"""Export relations as CSV for dashboards."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from callsheet.files import Location, StoragePath
from callsheet.functions.frames import create_small_df
from callsheet.plans.catalog import (
    BUSINESS_VIEWS,
    MODEL_QUEUE,
    QUALITY_REPORT,
    RULE_QUEUE,
    open_warehouse,
)
from callsheet.session import run_concurrently
from callsheet.sources.csv_reader import CsvTable
from callsheet.sources.csv_writer import write_csv
from callsheet.sources.warehouse import relation_name

logger = logging.getLogger(__name__)

DASHBOARD_RELATIONS = (
    MODEL_QUEUE,
    RULE_QUEUE,
    "mart_delinquency_aging",
    *BUSINESS_VIEWS,
    QUALITY_REPORT,
    "dim_risk_band",
    "dim_channel",
)


def export_relations(
    spark: SparkSession,
    warehouse: Location,
    folder: Location,
    relations: Sequence[str] = DASHBOARD_RELATIONS,
) -> DataFrame:
    """Write ``<folder>/<relation>.csv`` for each relation, skipping those that do not exist.

    All exports come from the same release. The row and column counts in the returned report are
    computed by reading the files back.
    """
    release = open_warehouse(spark, warehouse).current()
    export_dir = StoragePath(spark, folder)
    export_dir.make_folder()

    def export_relation(
        name: str,
    ) -> tuple[str, str, str | None, int | None, int | None]:
        if name not in release:
            logger.info("Skipped %s, which does not exist", name)
            return name, "skipped", None, None, None
        target = export_dir / f"{name}.csv"
        write_csv(release[name], target)
        written = CsvTable.read(target)
        return (
            name,
            "exported",
            target.name,
            written.records.count(),
            len(written.header),
        )

    schema = (
        "relation_name string, status string, export_name string, row_count bigint,"
        " column_count bigint"
    )
    names = dict.fromkeys(map(relation_name, relations))
    return create_small_df(
        spark, schema, run_concurrently(spark, export_relation, names)
    )
