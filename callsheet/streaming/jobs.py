"""Start streaming jobs by name, reading from an inbox directory and writing to a warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from callsheet.files import Location, StoragePath
from callsheet.operators.monthly import STATEMENT_TABLES
from callsheet.plans.catalog import open_warehouse
from callsheet.schemas import APPLICATIONS, PAYMENTS, STAGING_TABLES
from callsheet.sources.staging import StagingTables
from callsheet.streaming import applications, payments, statements
from callsheet.streaming.feeds import AVAILABLE_NOW, Trigger, read_feed

JOB_NAMES = ("events", "behavior", "receipts", "quality", "snapshot", "scores")


def start_job(
    spark: SparkSession,
    name: str,
    inbox: Location,
    warehouse_path: Location,
    model_path: Location | None = None,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Start one of ``JOB_NAMES`` on the feeds in ``<inbox>/<staging table>/``.

    Static tables and marts are read from the release that is current when the job starts.
    """
    warehouse = open_warehouse(spark, warehouse_path)
    release = warehouse.current()
    parents = StagingTables(release)

    def read_stream(table: str) -> DataFrame:
        return read_feed(
            spark, StoragePath(spark, inbox) / table, STAGING_TABLES[table]
        )

    match name:
        case "events":
            return payments.append_collection_events(
                read_stream(PAYMENTS.name), warehouse, trigger
            )
        case "behavior":
            return payments.track_behavior(
                read_stream(PAYMENTS.name), warehouse, trigger=trigger
            )
        case "receipts":
            return payments.track_receipts(
                read_stream(PAYMENTS.name), warehouse, trigger
            )
        case "quality":
            return payments.track_quality(
                read_stream(PAYMENTS.name), parents, warehouse, trigger
            )
        case "snapshot":
            streams = {table: read_stream(table) for table in STATEMENT_TABLES}
            return statements.track_monthly_snapshot(
                streams, parents, warehouse, trigger
            )
        case "scores":
            if model_path is None:
                raise ValueError("The scores job needs the path of a model.")
            return applications.score_applications(
                read_stream(APPLICATIONS.name),
                release,
                model_path,
                warehouse,
                trigger=trigger,
            )
    raise ValueError(f"There is no streaming job named {name}.")
