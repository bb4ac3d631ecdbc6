"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from operator import itemgetter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from callsheet.operators import windows
from callsheet.schemas import STAGING_TABLES

Rows = Sequence[Mapping[str, object]]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
}


def get_sample_data_dir(scale: str) -> str:
    """Return the directory of the shared sample tables for a scale factor."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def make_arrow_table(
    schema: str, rows: Iterable[Mapping[str, object] | Sequence[object]]
) -> pa.Table:
    """Build an Arrow table from tuples or mappings. Omitted columns are null."""
    types = dict(column.split() for column in schema.split(","))
    records = [
        row if isinstance(row, Mapping) else dict(zip(types, row)) for row in rows
    ]
    unknown_columns = {name for record in records for name in record} - types.keys()
    assert not unknown_columns, unknown_columns
    fields = [(name, _ARROW_TYPES[sql_type]) for name, sql_type in types.items()]
    return pa.Table.from_pylist(records, pa.schema(fields))


def frame(spark: SparkSession, schema: str, rows: Iterable) -> DataFrame:
    """Build a DataFrame from tuples or mappings. Omitted columns are null."""
    return spark.createDataFrame(make_arrow_table(schema, rows))


def write_table(path: Path, table: str, rows: Rows) -> None:
    """Write the rows of a staging table to a single Parquet file."""
    schema = ", ".join(map(" ".join, STAGING_TABLES[table].known_types.items()))
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(schema, rows), path)


def write_staging(staging_dir: Path, tables: Mapping[str, Rows]) -> str:
    """Write all eight staging tables and return their directory. Omitted tables are empty."""
    for name in STAGING_TABLES:
        write_table(staging_dir / f"{name}.parquet", name, tables.get(name, ()))
    return str(staging_dir)


def records(df: DataFrame) -> list[dict[str, object]]:
    """Collect all rows of a DataFrame as dictionaries."""
    return df.toArrow().to_pylist()


def collect_by_key(df: DataFrame, *key_columns: str) -> dict[object, dict[str, object]]:
    """Collect rows into a dictionary indexed by key, asserting that the key is unique."""
    rows = records(df)
    rows_by_key = {itemgetter(*key_columns)(row): row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def run_duckdb_sql(sql: str, staging_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a directory."""
    with duckdb.connect() as connection:
        for path in Path(staging_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"create view {path.stem} as select * from '{files}'")
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual: Rows, expected: Rows) -> None:
    """Assert that the rows match in any order, allowing for floating-point error."""
    assert len(actual) == len(expected)
    if not expected:
        return
    assert actual[0].keys() == expected[0].keys()
    float_columns = {
        name
        for row in expected
        for name, value in row.items()
        if isinstance(value, float)
    }
    columns = sorted(expected[0], key=lambda name: (name in float_columns, name))

    def sort_key(row: Mapping[str, object]) -> list[tuple]:
        return [
            (0,) if row[name] is None else (1, _approx_sort_key(row[name]))
            for name in columns
        ]

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        mismatches = {
            c: (actual_row[c], expected_row[c])
            for c in columns
            if not _is_close(actual_row[c], expected_row[c])
        }
        assert not mismatches, f"{mismatches} in {expected_row}"


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two Arrow tables have the same columns, types and rows."""
    assert {c.name: c.type for c in actual.schema} == {
        c.name: c.type for c in expected.schema
    }
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


def assert_matches_sql(df: DataFrame, sql: str, staging_dir: str) -> None:
    """Assert that a DataFrame matches the result of a DuckDB query."""
    assert_same_table(df.toArrow(), run_duckdb_sql(sql, staging_dir))


def force_small_slices(monkeypatch: pytest.MonkeyPatch) -> None:
    """Lower the slicing thresholds so that even small inputs are split into slices."""
    monkeypatch.setattr(windows, "MIN_SLICE_ROWS", 4)
    monkeypatch.setattr(windows, "SAMPLES_PER_SLICE", 4)


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan, after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_shuffled_rows(node: JavaObject) -> int:
    """Return the total shuffle records written by an already executed physical plan."""
    if node.nodeName() == "AdaptiveSparkPlan":
        return count_shuffled_rows(node.executedPlan())
    if node.nodeName().endswith("QueryStage"):
        return count_shuffled_rows(node.plan())
    metric = node.metrics().get("shuffleRecordsWritten")
    children = node.children()
    node_rows = metric.get().value() if metric.isDefined() else 0
    return node_rows + sum(
        count_shuffled_rows(children.apply(i)) for i in range(children.size())
    )


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring it on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in changes}
    for name, value in changes.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _approx_sort_key(value: object) -> object:
    """Return a sort key that compares floats to eight significant digits.

    The irrational offset and factor keep round amounts away from rounding boundaries.
    """
    return (
        float(f"{(value + math.e) * math.pi:.8g}")
        if isinstance(value, float)
        else value
    )


def _is_close(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, int | float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
