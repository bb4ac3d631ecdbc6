"""The command line: one subcommand per job. Locations may be on any file system Spark reads."""

from __future__ import annotations

import json
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict, replace

from pyspark.sql import DataFrame, SparkSession

from callsheet.functions.expressions import quoted
from callsheet.models.estimators import Estimator, LogisticEstimator
from callsheet.models.training import DEFAULT_CANDIDATES
from callsheet.operators.contact_queue import RANK
from callsheet.operators.quality import filter_failed_checks, build_quality_report
from callsheet.plans.build import build_warehouse
from callsheet.plans.catalog import FEATURES, MODEL_QUEUE, open_relations
from callsheet.plans.clean import clean_staging
from callsheet.plans.custom_sql import publish_sql
from callsheet.plans.export import DASHBOARD_RELATIONS, export_relations
from callsheet.plans.incremental import (
    ACCOUNTS_TABLE,
    apply_delivery,
    build_static_marts,
)
from callsheet.plans.load import load_folder
from callsheet.plans.portfolio import Portfolio
from callsheet.plans.run import STAGES, run_collections_pipeline
from callsheet.plans.score import score_warehouse
from callsheet.plans.train import train_model, build_training_report
from callsheet.plans.transfer import publish_run, pull_tables, push_relation
from callsheet.plans.validate import Validation, validate_warehouse
from callsheet.policy import Policy
from callsheet.queries.directory import QUERIES
from callsheet.schemas import STAGING_TABLES
from callsheet.session import build_session
from callsheet.sources.database import Database
from callsheet.sources.warehouse import MissingRelationError
from callsheet.streaming.feeds import AVAILABLE_NOW
from callsheet.streaming.jobs import JOB_NAMES, start_job

SUCCESS, CHECKS_FAILED, UNFIT_INPUT = 0, 1, 2

_POLICY_FLAGS = {
    "recent_by_due_day": "take the payments due last as the recent ones",
    "recent_by_newest_month": "take the newest months as the recent ones",
    "one_account_per_application": "do not pair up the applications of a repeated id",
}

Command = Callable[[SparkSession, Namespace], int | None]


def load(spark: SparkSession, args: Namespace) -> None:
    """Load a folder of CSV files into staging tables."""
    _show_report(
        load_folder(
            spark, args.data, args.warehouse, declared_types=args.declared_types
        )
    )


def gate(spark: SparkSession, args: Namespace) -> int:
    """Show the failing checks of the staging tables, and fail if there are any."""
    failures = filter_failed_checks(
        build_quality_report(Portfolio.at(spark, args.staging).open())
    ).collect()
    for failure in failures:
        print(json.dumps(failure.asDict()))
    return CHECKS_FAILED if failures else SUCCESS


def clean(spark: SparkSession, args: Namespace) -> None:
    """Split the staging tables into clean tables and a quarantine."""
    _show_report(clean_staging(spark, args.staging, args.warehouse))


def build(spark: SparkSession, args: Namespace) -> None:
    """Rebuild and publish the dimensions, facts, marts and views."""
    parts = {"marts": args.only != "quality", "quality": args.only != "marts"}
    staging = args.staging or args.warehouse
    release = build_warehouse(
        spark,
        staging,
        args.warehouse,
        _build_policy(args),
        resume=not args.from_scratch,
        **parts,
    )
    print(f"Published release {release.number} with {len(release)} relations.")


def sql(spark: SparkSession, args: Namespace) -> None:
    """Publish tables and views from SQL files, all or nothing."""
    print("Published", ", ".join(publish_sql(spark, args.warehouse, args.files)))


def train(spark: SparkSession, args: Namespace) -> None:
    """Train the candidate models and save the champion."""
    choices = {"exclude": args.exclude, "split_by_date": args.split_by_date}
    contest = train_model(
        spark, args.warehouse, args.model, _build_candidates(args), **choices
    )
    _show_report(build_training_report(spark, contest))


def score(spark: SparkSession, args: Namespace) -> None:
    """Score and rank all accounts with a saved model."""
    report = score_warehouse(
        spark, args.warehouse, args.model, args.features, args.output
    )
    print(json.dumps(asdict(report), indent=2))


def validate(spark: SparkSession, args: Namespace) -> int:
    """Check the warehouse and the model, and fail if anything is amiss."""
    validation = validate_warehouse(
        spark, args.warehouse, args.model, require_scores=args.require_scores
    )
    return _report_validation(spark, validation)


def export(spark: SparkSession, args: Namespace) -> None:
    """Export relations as CSV for dashboards."""
    _show_report(export_relations(spark, args.warehouse, args.exports, args.relations))


def run(spark: SparkSession, args: Namespace) -> int:
    """Load, build, train, score, validate and export."""
    locations = (args.data, args.warehouse, args.model, args.exports)
    choices = {"policy": _build_policy(args), "candidates": _build_candidates(args)}
    outcome = run_collections_pipeline(
        spark, *locations, start_at=args.start_at, **choices
    )
    if outcome.loaded is not None:
        _show_report(outcome.loaded)
    _show_report(outcome.exports)
    return (
        _report_validation(spark, outcome.validation) if outcome.validation else SUCCESS
    )


def deliver(spark: SparkSession, args: Namespace) -> None:
    """Fold a numbered delivery of payments, in Parquet, into the stored contact queue."""
    if ACCOUNTS_TABLE not in open_relations(spark, args.warehouse):
        build_static_marts(spark, args.staging, args.warehouse, _build_policy(args))
    payments = spark.read.parquet(args.payments)
    applied = apply_delivery(payments, args.number, args.warehouse, _build_policy(args))
    print(
        f"Delivery {args.number} {'applied' if applied else 'had been applied before'}."
    )


def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job over the Parquet files that arrive in <inbox>/<staging table>/."""
    trigger = {"processingTime": args.every} if args.every else AVAILABLE_NOW
    job = start_job(spark, args.job, args.inbox, args.warehouse, args.model, trigger)
    job.awaitTermination()


def show(spark: SparkSession, args: Namespace) -> None:
    """Print the first rows of a relation: by rank for a queue, else by its first column."""
    relation = open_relations(spark, args.warehouse)[args.relation]
    order = RANK if RANK in relation.columns else relation.columns[0]
    relation.orderBy(quoted(order)).show(args.rows, truncate=False)


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query on the staging tables. Without a name, list the queries."""
    if args.name is None:
        for name, function in QUERIES.items():
            print(f"{name}: {function.__doc__.splitlines()[0]}")
    elif args.output:
        QUERIES[args.name](spark, args.staging).write.parquet(args.output)
    else:
        QUERIES[args.name](spark, args.staging).show(args.rows, truncate=False)


def push(spark: SparkSession, args: Namespace) -> None:
    """Replace a database table with a relation of the warehouse."""
    sent = push_relation(
        spark, args.warehouse, args.relation, _build_database(args), args.table
    )
    print(f"Sent {sent} rows.")


def publish(spark: SparkSession, args: Namespace) -> int:
    """Replace all relations of a built and scored warehouse in a database, in one step."""
    publication = publish_run(spark, args.warehouse, args.model, _build_database(args))
    _show_report(publication.relations)
    print(json.dumps(asdict(publication.scoring), indent=2))
    return _report_validation(spark, publication.validation)


def pull(spark: SparkSession, args: Namespace) -> None:
    """Copy database tables into the warehouse."""
    _show_report(pull_tables(spark, _build_database(args), args.warehouse, args.tables))


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one subcommand and return the exit status."""
    args = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("callsheet").setLevel(logging.INFO)
    try:
        return (
            args.command(SparkSession.getActiveSession() or build_session(), args)
            or SUCCESS
        )
    except (FileNotFoundError, MissingRelationError, ValueError) as error:
        print(f"callsheet: {error}", file=sys.stderr)
        return UNFIT_INPUT


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="callsheet", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command: Command, *locations: str) -> ArgumentParser:
        about = command.__doc__
        options = commands.add_parser(command.__name__, help=about, description=about)
        options.set_defaults(command=command)
        for location in locations:
            options.add_argument(f"--{location}", required=True)
        return options

    add(gate, "staging")
    add(clean, "staging", "warehouse")
    add(sql, "warehouse").add_argument(
        "files", nargs="+", help="SQL files, or folders of them"
    )
    add(load, "data", "warehouse").add_argument(
        "--declared-types",
        action="store_true",
        help="do not infer the types of known columns",
    )
    add(export, "warehouse", "exports").add_argument(
        "--relations", nargs="+", default=DASHBOARD_RELATIONS
    )

    pulling = add(pull, "url", "warehouse")
    pulling.add_argument("--tables", nargs="+", default=list(STAGING_TABLES))

    building = add(build, "warehouse")
    building.add_argument(
        "--staging", help="where the staging tables are, if not in the warehouse"
    )
    building.add_argument("--only", choices=("marts", "quality"))
    building.add_argument(
        "--from-scratch", action="store_true", help="ignore a stopped build"
    )

    training = add(train, "warehouse", "model")
    training.add_argument(
        "--exclude", nargs="+", default=(), help="feature names or wildcards"
    )
    training.add_argument(
        "--split-by-date", action="store_true", help="let a date column split"
    )

    scoring = add(score, "warehouse", "model")
    scoring.add_argument("--features", default=FEATURES, help="the relation to score")
    scoring.add_argument("--output", default=MODEL_QUEUE, help="the table to replace")

    validating = add(validate, "warehouse")
    validating.add_argument("--model")
    validating.add_argument("--require-scores", action="store_true")

    running = add(run, "data", "warehouse", "model", "exports")
    running.add_argument("--start-at", choices=STAGES, default=STAGES[0])

    delivering = add(deliver, "payments", "staging", "warehouse")
    delivering.add_argument("number", type=int)

    streaming = add(stream, "inbox", "warehouse")
    streaming.add_argument("job", choices=JOB_NAMES)
    streaming.add_argument("--model", help="the saved model, for the scores job")
    streaming.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )

    showing = add(show, "warehouse")
    showing.add_argument("relation")
    showing.add_argument("--rows", type=int, default=20)

    querying = add(query)
    querying.add_argument("name", nargs="?", choices=QUERIES, metavar="name")
    querying.add_argument("--staging", default=".", help="where the staging tables are")
    querying.add_argument(
        "--output", help="a new folder for the whole result, as Parquet"
    )
    querying.add_argument(
        "--rows", type=int, default=20, help="how many rows to print otherwise"
    )

    pushing = add(push, "warehouse", "url")
    pushing.add_argument("relation")
    pushing.add_argument(
        "--table", help="the database table, if not named like the relation"
    )

    for options in (building, running, delivering):
        for name, about in _POLICY_FLAGS.items():
            options.add_argument(
                f"--{name.replace('_', '-')}", action="store_true", help=about
            )
    for options in (training, running):
        options.add_argument(
            "--no-boosting", action="store_true", help="skip the boosted trees"
        )
        options.add_argument(
            "--fit-partitions", type=int, help="by default, more for more rows"
        )
    for options in (pushing, pulling, add(publish, "warehouse", "model", "url")):
        options.add_argument(
            "--property", action="append", default=[], help="a JDBC name=value"
        )
        options.add_argument("--connections", type=int, default=Database.connections)
    return parser


def _build_policy(args: Namespace) -> Policy:
    return Policy(**{name: getattr(args, name) for name in _POLICY_FLAGS})


def _build_candidates(args: Namespace) -> Sequence[Estimator]:
    chosen = [LogisticEstimator()] if args.no_boosting else DEFAULT_CANDIDATES
    return [replace(candidate, partitions=args.fit_partitions) for candidate in chosen]


def _build_database(args: Namespace) -> Database:
    properties = dict(setting.split("=", 1) for setting in args.property)
    return Database(args.url, properties, args.connections)


def _show_report(report: DataFrame) -> None:
    report.show(report.count(), truncate=False)


def _report_validation(spark: SparkSession, validation: Validation) -> int:
    for failure in validation.failed_quality_checks:
        print(json.dumps(failure.asDict()))
    _show_report(validation.report(spark))
    print(f"{validation.quality_checks_run} quality checks ran.")
    return SUCCESS if validation.passed else CHECKS_FAILED
