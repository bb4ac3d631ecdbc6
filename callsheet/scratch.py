"""Materialize intermediate results on shared storage so they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from callsheet.files import StoragePath

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scratch_dirs_by_app: dict[str, str] = {}
_lock = Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local mode falls back to the temp dir."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach."
        )
    return f"file:{tempfile.gettempdir()}"


def new_scratch_path(spark: SparkSession, prefix: str) -> StoragePath:
    """Return a unique path on shared storage that is retained until the application exits."""
    app_id = spark.sparkContext.applicationId
    with _lock:
        if app_id not in _scratch_dirs_by_app:
            scratch_dir = StoragePath(spark, get_checkpoint_dir(spark)).session_folder(
                "callsheet"
            )
            _scratch_dirs_by_app[app_id] = str(scratch_dir.absolute())
    return StoragePath(spark, _scratch_dirs_by_app[app_id]) / f"{prefix}-{uuid4().hex}"


def enable_checkpoints(spark: SparkSession) -> None:
    """Set a checkpoint directory on shared storage for MLlib, unless one is already set."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(str(new_scratch_path(spark, "checkpoints")))


def materialize(frame: DataFrame) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage.

    The result is written as Parquet rather than checkpointed, so downstream reads benefit from
    column pruning and row counts come from the file footers.
    """
    spark = frame.sparkSession
    path = new_scratch_path(spark, "rows")
    frame.write.parquet(str(path))
    return spark.read.schema(frame.schema).parquet(path.pattern)


@contextmanager
def stored_briefly(frame: DataFrame, spark: SparkSession) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the data on exiting the context. For long-running jobs.

    The data is read back through ``spark`` because a streaming query's own session may have
    adaptive query execution disabled.
    """
    with new_scratch_path(spark, "batch").parent.working_folder() as temp_dir:
        frame.write.parquet(str(temp_dir / "rows"))
        yield spark.read.schema(frame.schema).parquet((temp_dir / "rows").pattern)
