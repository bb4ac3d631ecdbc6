"""Split the staging tables into clean tables and quarantine tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from callsheet.files import Location
from callsheet.functions.expressions import case_when, literal
from callsheet.functions.frames import project, union_all, summarize, explode_rows
from callsheet.operators.cleaning import KEPT, OUTCOMES, with_cleaning_outcome
from callsheet.plans.catalog import open_warehouse
from callsheet.plans.portfolio import Portfolio
from callsheet.schemas import STAGING_TABLES, TableSpec
from callsheet.session import run_concurrently
from callsheet.sources.warehouse import Release


def get_quarantine_table_name(table_name: str) -> str:
    """Return the name of the table that stores rejected rows in full, along with their outcome."""
    return f"quarantine_{table_name}"


def clean_staging(
    spark: SparkSession, staging: Location, target: Location
) -> DataFrame:
    """Publish valid and rejected rows to a separate warehouse and return row counts per outcome.

    Clean tables keep their names, so the target can be used as the staging input of a build.
    Parent tables are cleaned first, and rejections cascade to child rows.
    """
    warehouse = open_warehouse(spark, target)
    if str(warehouse.root) == str(open_warehouse(spark, staging).root):
        raise ValueError("The clean tables need a location of their own.")
    tables = Portfolio.at(spark, staging).open()

    with warehouse.refresh() as refresh:

        def clean_table(spec: TableSpec) -> None:
            classified_df = with_cleaning_outcome(
                tables[spec.name], spec, clean_parents=refresh
            )
            quarantine_table = get_quarantine_table_name(spec.name)
            destination = case_when(
                (f"outcome = {literal(KEPT)}", spec.name), otherwise=quarantine_table
            )
            schemas = {
                spec.name: tables[spec.name].schema,
                quarantine_table: classified_df.schema,
            }
            refresh.write_divided(classified_df, destination, schemas)

        specs = STAGING_TABLES.values()
        for depth in sorted(set(map(_get_dependency_depth, specs))):
            run_concurrently(
                spark,
                clean_table,
                [spec for spec in specs if _get_dependency_depth(spec) == depth],
            )
    release = warehouse.current()
    return union_all(
        _count_outcomes(release, table_name) for table_name in STAGING_TABLES
    )


def _get_dependency_depth(spec: TableSpec) -> int:
    """Return 0 for a table with no parents, otherwise its deepest parent's depth plus 1."""
    return max(
        (
            _get_dependency_depth(STAGING_TABLES[name]) + 1
            for name in spec.parents.values()
        ),
        default=0,
    )


def _count_outcomes(release: Release, table_name: str) -> DataFrame:
    valid_df = project(release[table_name], outcome=literal(KEPT))
    rejected_df = project(release[get_quarantine_table_name(table_name)], "outcome")
    count_exprs = {
        outcome: f"count_if(outcome = {literal(outcome)})" for outcome in OUTCOMES
    }
    row_exprs = (
        {
            "table_name": literal(table_name),
            "outcome": literal(outcome),
            "row_count": outcome,
        }
        for outcome in OUTCOMES
    )
    return explode_rows(
        summarize(union_all([valid_df, rejected_df]), **count_exprs), rows=row_exprs
    )
