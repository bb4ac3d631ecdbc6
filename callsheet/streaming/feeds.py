"""Streaming sources and sinks: read from inbox directories and write to warehouse tables.

Each job stores its checkpoint inside the warehouse under its table's name, so the checkpoint and
the table stay in sync. A restarted job resumes from its checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from callsheet.files import Location, StoragePath
from callsheet.schemas import TableSpec
from callsheet.scratch import stored_briefly
from callsheet.sources.staging import conform_to_schema
from callsheet.sources.warehouse import Refresh, Warehouse

# Keyword arguments of DataStreamWriter.trigger, such as {"processingTime": "1 minute"}.
Trigger = Mapping[str, object]
AVAILABLE_NOW: Trigger = MappingProxyType({"availableNow": True})

# Late rows are never dropped, so state grows with every new key. Keep it on disk in RocksDB and
# upload only each batch's changelog. Values already set on the session take precedence.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_feed(
    spark: SparkSession,
    inbox: Location,
    spec: TableSpec,
    bytes_per_batch: int = 8 << 30,
) -> DataFrame:
    """Stream Parquet files recursively from ``inbox``, conformed to a staging table's schema."""
    reader = spark.readStream.schema(spec.schema).options(
        maxBytesPerTrigger=bytes_per_batch, recursiveFileLookup=True
    )
    return conform_to_schema(reader.parquet(StoragePath(spark, inbox).pattern), spec)


def append_to_table(
    stream_df: DataFrame, warehouse: Warehouse, table: str, trigger: Trigger
) -> StreamingQuery:
    """Append a stream to a table exactly once, relying on the file sink's commit log."""
    output_dir = warehouse.root / "streams" / table / "rows"
    output_dir.make_folder()
    with warehouse.refresh() as refresh:
        refresh.link(table, output_dir, stream_df.schema)
    writer = stream_df.writeStream.format("parquet").option("path", str(output_dir))
    return _start_query(writer, warehouse, table, trigger)


def refresh_per_batch(
    stream_df: DataFrame,
    warehouse: Warehouse,
    table: str,
    process_batch: Callable[[Refresh, DataFrame, int], object],
    trigger: Trigger,
) -> StreamingQuery:
    """Publish the writes of ``process_batch(refresh, df, batch_id)`` as one release per batch.

    Each micro-batch is materialized first, so it is computed only once however often it is used.
    The release records the batch ID, and replayed batches are skipped to keep writes idempotent.
    """

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        with stored_briefly(
            batch_df, warehouse.spark
        ) as stored_df, warehouse.refresh() as refresh:
            if batch_id > refresh.marks.get(table, -1):
                process_batch(refresh, stored_df, batch_id)
                refresh.marks[table] = batch_id

    writer = stream_df.writeStream.outputMode("update").foreachBatch(publish_batch)
    return _start_query(writer, warehouse, table, trigger)


def _start_query(
    writer: DataStreamWriter, warehouse: Warehouse, table: str, trigger: Trigger
) -> StreamingQuery:
    checkpoint_dir = warehouse.root / "streams" / table / "progress"
    with _temporary_conf_defaults(warehouse.spark, _STATE_STORE_SETTINGS):
        return (
            writer.option("checkpointLocation", str(checkpoint_dir))
            .trigger(**trigger)
            .start()
        )


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily set defaults for unset keys while a starting query copies the session config."""
    unset_keys = [name for name in settings if spark.conf.get(name, None) is None]
    for name in unset_keys:
        spark.conf.set(name, settings[name])
    try:
        yield
    finally:
        for name in unset_keys:
            spark.conf.unset(name)
