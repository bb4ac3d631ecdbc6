"""End-to-end tests for the batch jobs and the CLI."""

from __future__ import annotations

import csv
import json
import shutil
from collections import defaultdict
from pathlib import Path
from types import SimpleNamespace
from uuid import uuid4

import pytest
from pyspark.errors import AnalysisException

from callsheet import Policy, Portfolio, cli
from callsheet.cli import CHECKS_FAILED, SUCCESS, UNFIT_INPUT, main
from callsheet.models.estimators import LogisticEstimator
from callsheet.models.frames import TrainingError
from callsheet.plans.build import RELATIONS, TABLES, build_warehouse, describe_relations
from callsheet.plans.catalog import QUALITY_VIEWS, open_relations
from callsheet.plans.custom_sql import publish_sql
from callsheet.plans.export import DASHBOARD_RELATIONS, export_relations
from callsheet.plans.incremental import apply_delivery, build_static_marts
from callsheet.plans.train import TRAINING_SOURCES, train_model, resolve_training_source
from callsheet.queries.data_quality import staging_quarantine
from callsheet.queries.directory import STATEMENTS
from callsheet.schemas import STAGING_TABLES
from callsheet.sources.warehouse import MissingRelationError
from tests import portfolios
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_by_key,
    records,
    run_duckdb_sql,
    get_sample_data_dir,
    write_staging,
)


def command(name, *args, **options):
    return main(
        [name, *args, *(f"--{option}={value}" for option, value in options.items())]
    )


@pytest.fixture(scope="module")
def finished_run(spark, tmp_path_factory):
    """Run the pipeline on the messy portfolio and return the run's directories.

    The input CSV files have upper-case names and headers.
    """
    base_dir = tmp_path_factory.mktemp("run")
    dir_names = ("data", "warehouse", "model", "exports")
    paths = SimpleNamespace(**{name: base_dir / name for name in dir_names})
    paths.data.mkdir()
    for name, rows in portfolios.messy().items():
        with (paths.data / f"{name.upper()}.csv").open(
            "w", encoding="utf-8", newline=""
        ) as file:
            csv.writer(file).writerows(
                [map(str.upper, rows[0]), *map(dict.values, rows)]
            )
    assert command("run", "--no-boosting", **vars(paths)) == CHECKS_FAILED
    return paths


@pytest.fixture(scope="module")
def as_loaded(tmp_path_factory):
    """Stage the messy portfolio with empty strings converted to null, as a CSV load does."""
    tables = {
        name: [
            {key: None if value == "" else value for key, value in row.items()}
            for row in rows
        ]
        for name, rows in portfolios.messy().items()
    }
    return write_staging(tmp_path_factory.mktemp("loaded"), tables)


@pytest.mark.parametrize("name", [name for name in RELATIONS if name in STATEMENTS])
def test_published_relation_matches_reference_sql(spark, finished_run, as_loaded, name):
    published_df = open_relations(spark, finished_run.warehouse)[name]
    assert_matches_sql(published_df, STATEMENTS[name], as_loaded)


def test_run_exports_despite_failed_checks(spark, finished_run):
    assert {path.stem for path in finished_run.exports.iterdir()} == set(
        DASHBOARD_RELATIONS
    )
    scored_rows = []
    for part_file in (finished_run.exports / "mart_scored_accounts.csv").glob("part-*"):
        with part_file.open(encoding="utf-8-sig", newline="") as file:
            scored_rows += csv.DictReader(file)
    row_count = open_relations(spark, finished_run.warehouse)[
        "mart_model_features"
    ].count()
    assert sorted(int(row["priority_rank"]) for row in scored_rows) == list(
        range(1, row_count + 1)
    )
    is_correct = [
        round(float(row["model_score"])) == int(row["proxy_recovery_label"])
        for row in scored_rows
    ]
    assert sum(is_correct) / row_count > 0.9


def test_run_saves_champion_model_with_metadata(finished_run):
    metadata = json.loads((finished_run.model / "metadata.json").read_text())
    assert metadata["relation_name"] == "mart_model_features"
    assert metadata["target_column"] == "proxy_recovery_label"
    assert metadata["id_column"] == "sk_id_curr"
    assert len(metadata["feature_columns"]) == 83
    assert metadata["evaluation"][metadata["champion_model"]]["roc_auc"] > 0.8


def test_run_resumes_from_earlier_stage_outputs(spark, finished_run, tmp_path):
    paths = {
        **vars(finished_run),
        "data": tmp_path / "gone",
        "exports": tmp_path / "exports",
    }
    assert command("run", "--start-at=export", **paths) == SUCCESS
    assert len(list((tmp_path / "exports").iterdir())) == len(DASHBOARD_RELATIONS)


def test_stream_starts_by_name_on_built_warehouse(
    spark, finished_run, worked, tmp_path
):
    (tmp_path / "application_train").mkdir()
    shutil.copy(f"{worked}/application_train.parquet", tmp_path / "application_train")
    paths = {"inbox": tmp_path, "warehouse": finished_run.warehouse}
    assert command("stream", "scores", **paths) == UNFIT_INPUT
    assert command("stream", "scores", **paths, model=finished_run.model) == SUCCESS
    release = open_relations(spark, finished_run.warehouse)
    in_scope_df = release["mart_recovery_labels"].filter(
        "collections_scope_flag = 1 and sk_id_curr <= 6"
    )
    assert release["live_account_score"].count() == in_scope_df.count() > 0


def test_show_prints_queue_in_rank_order(spark, finished_run, capsys):
    assert (
        command(
            "show", "mart_contact_priority", warehouse=finished_run.warehouse, rows=2
        )
        == 0
    )
    lines = [
        line.split("|") for line in capsys.readouterr().out.splitlines() if "|" in line
    ]
    assert [line[2].strip() for line in lines] == ["priority_rank", "1", "2"]


def test_builtin_queries_are_listed_and_run_by_name(spark, worked, tmp_path, capsys):
    assert command("query") == SUCCESS
    assert (
        "current_arrears: The customers who are overdue now" in capsys.readouterr().out
    )
    assert (
        command("query", "current_arrears", staging=worked, output=tmp_path / "out")
        == SUCCESS
    )
    assert sorted(
        collect_by_key(spark.read.parquet(str(tmp_path / "out")), "sk_id_curr")
    ) == [1, 3, 5]


def test_fully_built_warehouse_rejects_incremental_deliveries(spark, finished_run):
    payments_df = open_relations(spark, finished_run.warehouse)["installments_payments"]
    with pytest.raises(ValueError, match="full build"):
        apply_delivery(payments_df, 0, finished_run.warehouse)


def test_each_custom_sql_run_is_published_atomically(spark, finished_run, tmp_path):
    warehouse_dir = shutil.copytree(finished_run.warehouse, tmp_path / "warehouse")
    files_by_run, failed_runs = defaultdict(list), []
    for script in run_duckdb_sql(
        "from sql_files order by file_id", get_sample_data_dir("sf0.001")
    ).to_pylist():
        file = tmp_path / f"{script['file_id']}_{Path(script['file_name']).name}"
        file.write_bytes(script["sql_text"].encode())
        files_by_run[script["run_id"]].append(file)
    for run_id, files in files_by_run.items():
        entries_before = open_relations(spark, warehouse_dir).entries
        try:
            published_names = publish_sql(spark, warehouse_dir, files)
        except (AnalysisException, ValueError):
            failed_runs.append(run_id)
            assert open_relations(spark, warehouse_dir).entries == entries_before
        else:
            assert (
                published_names
                and set(published_names) <= open_relations(spark, warehouse_dir).keys()
            )
    assert failed_runs == [2, 4, 6]
    release = open_relations(spark, warehouse_dir)
    assert not {"next_channel", "next_list", "card_peak"} & release.keys()
    channels = collect_by_key(release["dim_channel"], "channel_name")
    assert channels.keys() == {"call", "sms", "email", "legal", "letter", "chat"}


def test_export_skips_missing_relations(spark, finished_run, tmp_path):
    report_df = export_relations(
        spark, finished_run.warehouse, tmp_path, ["Dim_Channel", "mart_x"]
    )
    assert [tuple(row) for row in report_df.collect()] == [
        ("dim_channel", "exported", "dim_channel.csv", 5, 3),
        ("mart_x", "skipped", None, None, None),
    ]


def test_scoring_fails_without_model_or_features(spark, finished_run, tmp_path, capsys):
    warehouse_dir = finished_run.warehouse
    model_dir = finished_run.model
    assert (
        command("score", warehouse=warehouse_dir, model=tmp_path / "none")
        == UNFIT_INPUT
    )
    assert (
        command("score", warehouse=warehouse_dir, model=model_dir, features="mart_x")
        == UNFIT_INPUT
    )
    assert "no table or view named mart_x" in capsys.readouterr().err


def test_quality_gate_passes_only_for_clean_tables(spark, worked, messy, capsys):
    assert command("gate", staging=worked) == SUCCESS
    assert command("gate", staging=messy) == CHECKS_FAILED
    assert "orphan keys detected" in capsys.readouterr().out


def test_training_falls_back_to_next_available_source(spark, finished_run):
    release = open_relations(spark, finished_run.warehouse)
    frames = {}
    for start in range(len(TRAINING_SOURCES)):
        name, training_frame = resolve_training_source(
            {name: release[name] for name in TRAINING_SOURCES[start:]}
        )
        frames[name] = training_frame
    assert tuple(frames) == TRAINING_SOURCES
    assert frames["mart_recovery_score"].feature_columns == ("recovery_propensity",)
    assert frames["application_train"].target_column == "target"
    with pytest.raises(TrainingError, match="None of the relations"):
        resolve_training_source({})


def test_failed_training_does_not_save_model(spark, tmp_path):
    single_class_tables = {
        "application_train": [{"sk_id_curr": id_, "target": 0} for id_ in range(9)]
    }
    staging_dir = write_staging(tmp_path / "staging", single_class_tables)
    with pytest.raises(TrainingError):
        train_model(spark, staging_dir, tmp_path / "model", [LogisticEstimator()])
    assert not (tmp_path / "model").exists()


def test_jdbc_round_trip_preserves_schema_and_rows(spark, messy, tmp_path):
    url = f"jdbc:derby:memory:test_{uuid4().hex};create=true"
    for _ in range(2):
        assert command("push", "bureau", warehouse=messy, url=url) == SUCCESS
    assert command("pull", "--tables", "bureau", url=url, warehouse=tmp_path) == SUCCESS
    pushed_df, pulled_df = (
        open_relations(spark, path)["bureau"] for path in (messy, tmp_path)
    )
    assert pulled_df.dtypes == pushed_df.dtypes
    assert_same_rows(records(pulled_df), records(pushed_df))


def test_long_report_is_not_truncated(spark, capsys):
    cli._show_report(spark.range(1_500))
    assert "|1499" in capsys.readouterr().out


class SimulatedFailure(Exception):
    """Raised to interrupt a build before it completes."""


def stop_after_payment_facts(table):
    if table == "fact_installment":
        raise SimulatedFailure


def test_interrupted_build_publishes_nothing_and_restart_reuses_completed_tables(
    spark, worked, tmp_path
):
    first_release = build_warehouse(spark, worked, tmp_path)
    descriptions = collect_by_key(
        describe_relations(first_release, RELATIONS), "relation_name"
    )
    assert len(descriptions) == 27
    assert tuple(descriptions["fact_installment"].values())[1:] == ("table", 18, 16, 5)
    assert tuple(descriptions["dq_orphan_keys"].values())[1:] == ("view", 7, 3, None)
    assert command("validate", warehouse=tmp_path) == SUCCESS

    strict_policy = Policy(short_delay_days=1.0)
    with pytest.raises(SimulatedFailure):
        build_warehouse(
            spark, worked, tmp_path, strict_policy, on_table=stop_after_payment_facts
        )
    assert open_relations(spark, tmp_path).entries == first_release.entries

    written_tables = []
    second_release = build_warehouse(
        spark, worked, tmp_path, strict_policy, on_table=written_tables.append
    )
    assert (
        "mart_model_features" in written_tables
        and "fact_installment" not in written_tables
    )
    assert all(
        second_release.entries[name] != first_release.entries[name] for name in TABLES
    )
    assert second_release["fact_installment"].count() == 18
    expected_df = Portfolio.at(spark, worked, strict_policy).mart_contact_priority
    assert_same_rows(
        records(second_release["mart_contact_priority"]), records(expected_df)
    )


def test_restart_with_changed_input_rebuilds_all_tables(spark, tmp_path):
    staging_dir = write_staging(
        tmp_path / "staging", portfolios.make_example_portfolio()
    )
    warehouse_dir = tmp_path / "out"
    with pytest.raises(SimulatedFailure):
        build_warehouse(
            spark, staging_dir, warehouse_dir, on_table=stop_after_payment_facts
        )
    write_staging(tmp_path / "staging", {})
    written_tables = []
    assert build_warehouse(
        spark, staging_dir, warehouse_dir, on_table=written_tables.append
    )["dim_loan"].isEmpty()
    assert sorted(written_tables) == sorted(TABLES)


def test_quality_views_can_be_built_separately(spark, worked, tmp_path):
    assert (
        command("build", "--only=quality", staging=worked, warehouse=tmp_path)
        == SUCCESS
    )
    assert set(open_relations(spark, tmp_path)) == {*STAGING_TABLES, *QUALITY_VIEWS}


def test_build_requires_all_staging_tables(spark, worked, tmp_path):
    shutil.copytree(
        worked, tmp_path / "staging", ignore=shutil.ignore_patterns("bureau.*")
    )
    with pytest.raises(MissingRelationError, match="bureau"):
        build_warehouse(spark, tmp_path / "staging", tmp_path / "warehouse")


def test_out_of_order_deliveries_match_full_build(spark, messy, tmp_path):
    payments_df = open_relations(spark, messy)["installments_payments"]
    deliveries = {
        2: payments_df.filter("days_entry_payment > -1500"),
        0: payments_df.filter("days_entry_payment <= -1500"),
        1: payments_df.filter("days_entry_payment is null"),
    }
    for delivery_id, delivery_df in deliveries.items():
        delivery_dir = tmp_path / f"delivery-{delivery_id}"
        delivery_df.write.parquet(str(delivery_dir))
        exit_code = command(
            "deliver",
            str(delivery_id),
            payments=delivery_dir,
            staging=messy,
            warehouse=tmp_path,
        )
        assert exit_code == SUCCESS
    release = open_relations(spark, tmp_path)
    assert not apply_delivery(deliveries[0], 0, tmp_path)
    assert open_relations(spark, tmp_path).number == release.number

    for name in (
        "mart_installment_behavior",
        "mart_recovery_labels",
        "mart_model_features",
    ):
        assert_matches_sql(release[name], STATEMENTS[name], messy)
    with_last_delivery_sql = f"""
        select * from ({STATEMENTS["mart_contact_priority"]}) join (
            select sk_id_curr,
                   max(ifnull(2 * (days_entry_payment > -1500)::bigint, 1)) as last_delivery
            from installments_payments group by all
        ) using (sk_id_curr)
    """
    assert_matches_sql(release["mart_contact_priority"], with_last_delivery_sql, messy)
    with pytest.raises(ValueError, match="policy of the deliveries cannot change"):
        apply_delivery(payments_df, 3, tmp_path, Policy(recent_by_due_day=True))
    with pytest.raises(ValueError, match="no queue has been built"):
        build_static_marts(spark, messy, tmp_path)
