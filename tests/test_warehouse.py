"""Tests for warehouse releases, upserts, views and scratch storage."""

from __future__ import annotations

import shutil
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException

from callsheet.functions.expressions import literal
from callsheet.plans.custom_sql import publish_sql
from callsheet.scratch import materialize, get_checkpoint_dir
from callsheet.sources import warehouse as warehouse_module
from callsheet.sources.warehouse import (
    ConflictingRefreshError,
    MissingRelationError,
    Warehouse,
)
from tests.support import frame


@pytest.fixture
def warehouse(spark, tmp_path):
    """Return a warehouse with a ``numbers`` table, at a path containing glob characters."""
    test_warehouse = Warehouse(spark, tmp_path / "ware house [1]")
    with test_warehouse.refresh() as refresh:
        refresh.write("numbers", spark.range(3))
    return test_warehouse


def rows(relation):
    return sorted(map(tuple, relation.collect()), key=str)


def test_refresh_is_isolated_from_readers_until_commit(spark, warehouse):
    previous_release = warehouse.current()
    with warehouse.refresh() as refresh:
        refresh.write("numbers", refresh["numbers"].filter("id > 0"))
        assert refresh["numbers"].count() == 2
        assert warehouse.current()["numbers"].count() == 3
    assert Warehouse(spark, warehouse.root).current()["numbers"].count() == 2
    assert previous_release["numbers"].count() == 3
    (unused_version,) = warehouse.unused_versions()
    assert str(unused_version) == str(previous_release.locations("numbers")[0])


def test_failed_refresh_publishes_nothing(spark, warehouse):
    with pytest.raises(
        MissingRelationError, match="absent"
    ), warehouse.refresh() as refresh:
        refresh.write("extra", spark.range(1))
        refresh.write("numbers", refresh["absent"])
    assert list(warehouse.current()) == ["numbers"]


def test_concurrent_refreshes_merge_unless_they_write_same_relation(spark, warehouse):
    with warehouse.refresh() as outer_refresh:
        outer_refresh.write("slow", spark.range(1))
        with Warehouse(spark, warehouse.root).refresh() as inner_refresh:
            inner_refresh.write("quick", spark.range(1))
    assert set(warehouse.current()) == {"numbers", "slow", "quick"}

    with pytest.raises(ConflictingRefreshError), warehouse.refresh() as outer_refresh:
        outer_refresh.write("numbers", spark.range(8))
        with warehouse.refresh() as inner_refresh:
            inner_refresh.write("numbers", spark.range(5))
    assert warehouse.current()["numbers"].count() == 5


def test_copied_warehouse_reads_its_own_files(spark, warehouse, tmp_path):
    shutil.copytree(tmp_path / warehouse.root.name, tmp_path / "copy")
    files = Warehouse(spark, tmp_path / "copy").current()["numbers"].inputFiles()
    assert files and all("/copy/" in file for file in files)


def test_upsert_replaces_all_rows_for_key_and_compacts_segments(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(warehouse_module, "MAX_SEGMENTS", 3)
    batches = [
        [(1, "a"), (1, "b"), (2, "a"), (None, "a"), (0, "a")],
        [(1, "c"), (3, "c"), (3, "c")],
        [(None, "d"), (1, "d")],
        [],
        [(2, "e")],
    ]
    expected = []
    for batch in batches:
        with warehouse.refresh() as refresh:
            refresh.upsert(
                "notes", frame(spark, "id bigint, note string", batch), ["id"]
            )
        expected = [row for row in expected if row[0] not in dict(batch)] + batch
        assert rows(warehouse.current()["notes"]) == sorted(expected, key=str)
        assert len(warehouse.current().locations("notes")) <= 3


def test_small_upserts_are_compacted_without_rewriting_base_segment(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(warehouse_module, "MAX_SEGMENTS", 2)
    base_segments = set()
    for version, size in enumerate([100, 3, 2, 1]):
        with warehouse.refresh() as refresh:
            refresh.upsert(
                "notes", spark.range(size).selectExpr("id", f"{version} as v"), ["id"]
            )
        base_segments.add(warehouse.current().entries["notes"].segments[0])
    assert len(base_segments) == 1
    assert rows(warehouse.current()["notes"].filter("id < 4")) == [
        (0, 3),
        (1, 2),
        (2, 1),
        (3, 0),
    ]


@pytest.mark.parametrize("name", ["", "../outside", "Mixed Case"])
def test_rejects_invalid_relation_names(spark, warehouse, name):
    with pytest.raises(
        ValueError, match="relation name"
    ), warehouse.refresh() as refresh:
        refresh.write(name, spark.range(1))


def write_files(directory, files):
    directory.mkdir()
    for name, query in files.items():
        (directory / name).write_text(query)
    return [directory]


def test_sql_files_resolve_dependencies_and_views_reflect_table_updates(
    spark, warehouse, tmp_path
):
    files = {
        "1_squares.sql": "-- a; b\nwith n as (from Numbers) select id * id as square from n;",
        "2_total.view.sql": "select sum(square) as total, '{a;b}' as text from squares -- the end",
        "3_twice.view.sql": "select 2 * total as twice from total",
        "readme.txt": "not SQL",
    }
    published = publish_sql(
        spark, warehouse.root, write_files(tmp_path / "first", files)
    )
    assert published == ["squares", "total", "twice"]
    assert rows(warehouse.current()["total"]) == [(5, "{a;b}")]

    replacement = {"squares.sql": "select square + 1 as square from squares"}
    publish_sql(spark, warehouse.root, write_files(tmp_path / "second", replacement))
    assert rows(warehouse.current()["twice"]) == [(16,)]
    assert not spark.catalog.listTables()

    session = spark.newSession()
    Warehouse(session, warehouse.root).current().register()
    assert rows(session.sql("select * from twice")) == [(16,)]


@pytest.mark.parametrize(
    "broken",
    [
        {"3_bad.sql": "select nothing from numbers"},
        {"3_bad.view.sql": "select * from nowhere"},
        {"3_numbers.sql": "select id as renamed from numbers"},
    ],
)
def test_invalid_sql_file_aborts_entire_publish(spark, warehouse, tmp_path, broken):
    files = {
        "1_good.sql": "select 1 as one",
        "2_ids.view.sql": "select id from numbers",
        **broken,
    }
    with pytest.raises(AnalysisException):
        publish_sql(spark, warehouse.root, write_files(tmp_path / "sql", files))
    assert list(warehouse.current()) == ["numbers"]


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_literals_round_trip_through_spark_sql(spark):
    values = (
        "it's \\n ${env:HOME} \\u0041 📞\n",
        -(2**63),
        0.1 + 0.2,
        float("inf"),
        True,
        None,
    )
    assert (
        tuple(spark.sql(f"select {', '.join(map(literal, values))}").first()) == values
    )
