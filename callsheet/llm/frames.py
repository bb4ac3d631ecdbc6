"""Shared Spark helpers for the text operators: Arrow UDFs, materialization and span replacement."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path
from threading import Lock
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    get,
    length,
    lit,
    size,
    substring,
    transform,
)

from callsheet.scratch import materialize, new_scratch_path

# Document text as read by all operators: valid UTF-8 and never null.
CLEAN_TEXT_EXPR = "coalesce(make_valid_utf8(string(text)), '')"
# A byte range in the text of the document identified by ``document_key``.
SPAN_SCHEMA = "document struct<id: long, text_hash: long>, start long, end long"

BATCH_BYTES = 4 << 20

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_initialized_app_ids: set[str] = set()
_lock = Lock()

Batches = Iterator[pa.RecordBatch]


def make_arrow_udf(
    spark: SparkSession, func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create a UDF that runs on Arrow batches of about ``BATCH_BYTES``.

    The UDF is marked nondeterministic only to stop Catalyst from duplicating it into a filter.
    """

    def call_and_release_memory(*columns):
        # Workers are reused, so memory retained by Arrow's allocator would affect later stages too.
        result = func(*columns)
        pa.default_memory_pool().release_unused()
        return result

    _prepare_workers(spark)
    return arrow_udf(call_and_release_memory, return_type).asNondeterministic()


def map_batches(
    frame: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow`` to batches of about ``BATCH_BYTES``."""

    def map_and_release_memory(batches: Batches) -> Batches:
        # Arrow's allocator would otherwise retain freed memory, leaving it unavailable to NumPy.
        for batch in func(batches):
            yield batch
            pa.default_memory_pool().release_unused()

    _prepare_workers(frame.sparkSession)
    return frame.mapInArrow(map_and_release_memory, schema)


def document_key() -> Column:
    """Return a document join key that tolerates null or duplicate ids. Identical rows share it."""
    return expr(
        f"struct(bigint(doc_id) as id, xxhash64({CLEAN_TEXT_EXPR}) as text_hash)"
    )


def join_findings(
    documents: DataFrame,
    findings: DataFrame,
    derive_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Add columns derived from each document's array of findings, which may be empty.

    ``findings`` must have at most one row per ``document`` key, with the array in ``found``.
    """
    key_col = _temp_column_name()
    found_col = _temp_column_name()
    findings = findings.select(
        col("document").alias(key_col), col("found").alias(found_col)
    )
    joined_df = documents.join(findings, document_key() == col(key_col), "left")
    return joined_df.withColumns(derive_columns(coalesce(found_col, array()))).drop(
        key_col, found_col
    )


def replace_spans(spans: Column, replacement: Callable[[Column], Column]) -> Column:
    """Replace each span in the text. Spans are ascending ``start`` and ``end`` byte offsets."""

    def splice(text_bytes: Column) -> Column:
        def get_preceding_text(index: Column, end: Column) -> Column:
            start = coalesce(get(spans, index - 1)["end"], lit(0))
            return substring(text_bytes, start + 1, end - start).cast("string")

        segments = transform(
            spans,
            lambda span, index: concat(
                get_preceding_text(index, span.start), replacement(span)
            ),
        )
        return concat_ws(
            "", segments, get_preceding_text(size(spans), length(text_bytes))
        )

    # Binding the bytes to a lambda variable copies them once rather than once per span.
    return transform(array(expr(f"binary({CLEAN_TEXT_EXPR})")), splice)[0]


def stored(frame: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared storage and clean up its shuffle files."""
    with freeing_shuffles(frame.sparkSession):
        return materialize(frame)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete the shuffle files of each write in the block as soon as it finishes."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def _temp_column_name() -> str:
    return f"_{uuid4().hex}"


def _prepare_workers(spark: SparkSession) -> None:
    """Set a default Arrow batch size to bound worker memory, and ship the package to executors."""
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, BATCH_BYTES)
    with _lock:
        if spark.sparkContext.applicationId not in _initialized_app_ids:
            archive_path = (
                new_scratch_path(spark, "code") / f"callsheet-{uuid4().hex}.zip"
            )
            archive_path.write_bytes(_zip_package())
            spark.sparkContext.addPyFile(str(archive_path))
            _initialized_app_ids.add(spark.sparkContext.applicationId)


def _zip_package() -> bytes:
    package_dir = Path(__file__).parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    return buffer.getvalue()
