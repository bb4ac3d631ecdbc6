"""Data quality checks for staging tables: row counts, duplicate keys, null keys and orphan rows.

Every check is an aggregation; even the referential integrity checks avoid joins. A heavily skewed
key is combined map-side, so it costs one shuffled row per task.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

from callsheet.functions.expressions import case_when, literal, null_to_zero, quoted
from callsheet.functions.frames import (
    extend,
    project,
    union_all,
    summarize,
    explode_rows,
)
from callsheet.operators.windows import skew_aware_aggregate
from callsheet.schemas import CUSTOMER_ID, NEW_APPLICATIONS, STAGING_TABLES, TableSpec

Tables = Mapping[str, DataFrame]

ALL_TABLES = tuple(STAGING_TABLES.values())

ROW_COUNTS = "row_counts"
DUPLICATE_KEYS = "duplicate_keys"
NULL_KEYS = "null_key_rows"
ORPHAN_KEYS = "orphan_keys"

# (pass, fail) report messages for each check group.
_MESSAGES = {
    ROW_COUNTS: ("table loaded", "table is empty"),
    DUPLICATE_KEYS: ("keys are unique", "duplicate key groups found"),
    NULL_KEYS: ("no null keys detected", "null key rows found"),
    ORPHAN_KEYS: ("all foreign keys resolved", "orphan keys detected"),
}


def build_check_row(
    check_group: str, table_name: str, key_columns: Sequence[str], count_expr: str
) -> dict[str, str]:
    """Build the column expressions for one report row, for use with ``explode_rows``."""
    return {
        "check_group": literal(check_group),
        "table_name": literal(table_name),
        "key_name": f"string({literal('+'.join(key_columns).upper() or None)})",
        "failed_rows": count_expr,
    }


def add_check_status(checks: DataFrame) -> DataFrame:
    """Add a status and message. Row counts must be positive; all other counts must be exactly 0."""
    pass_condition = (
        f"if(check_group = {literal(ROW_COUNTS)}, failed_rows > 0, failed_rows = 0)"
    )
    message_cases = (
        (f"check_group = {literal(check_group)} and {condition}", message)
        for check_group, messages in _MESSAGES.items()
        for condition, message in zip((pass_condition, "true"), messages, strict=True)
    )
    return extend(
        checks,
        status=case_when((pass_condition, "pass"), otherwise="fail"),
        details=case_when(*message_cases, otherwise=None),
    )


def row_counts(tables: Tables, specs: Iterable[TableSpec] = ALL_TABLES) -> DataFrame:
    """Return the row count of each table."""
    return union_all(
        project(tables[spec.name], table_name=literal(spec.name), row_count="count(*)")
        for spec in specs
    )


def count_duplicate_keys(
    tables: Tables, specs: Iterable[TableSpec] = ALL_TABLES
) -> DataFrame:
    """Count the key values that occur more than once in each table, treating nulls as equal."""
    checks = union_all(
        explode_rows(
            _profile_keys(tables[spec.name], spec), rows=[_build_duplicate_check(spec)]
        )
        for spec in specs
    )
    return project(checks, "table_name", "key_name", duplicate_groups="failed_rows")


def count_null_keys(
    tables: Tables, specs: Iterable[TableSpec] = ALL_TABLES
) -> DataFrame:
    """Count the nulls in each required id column. The count is null for an empty table."""
    checks = union_all(
        explode_rows(
            summarize(tables[spec.name], **_null_count_exprs(spec, "1L")),
            rows=_build_null_checks(spec),
        )
        for spec in specs
    )
    return project(checks, "table_name", "key_name", null_rows="failed_rows")


def count_orphan_rows(
    tables: Tables, specs: Iterable[TableSpec] = ALL_TABLES
) -> DataFrame:
    """Count the null or unmatched rows per foreign key. The count is null for an empty child table."""
    checks = union_all(_build_orphan_checks(tables, specs))
    return project(checks, "table_name", "key_name", orphan_rows="failed_rows")


def build_quality_report(
    tables: Tables, specs: Sequence[TableSpec] = ALL_TABLES
) -> DataFrame:
    """Return all checks with their status.

    The row count, duplicate key and null key checks share one scan of each table's key columns.
    """
    table_checks = [
        explode_rows(
            _profile_keys(tables[spec.name], spec),
            rows=[
                build_check_row(ROW_COUNTS, spec.name, (), null_to_zero("row_count")),
                _build_duplicate_check(spec),
                *_build_null_checks(spec),
            ],
        )
        for spec in specs
    ]
    return add_check_status(
        union_all([*table_checks, *_build_orphan_checks(tables, specs)])
    )


def filter_failed_checks(report: DataFrame) -> DataFrame:
    """Return the report rows that fail the quality gate."""
    return report.filter("status = 'fail'")


def find_orphan_keys(
    tables: Tables, specs: Iterable[TableSpec] = ALL_TABLES
) -> DataFrame:
    """Return each orphaned foreign key value with its row count and cause."""

    def find_parent_orphans(parent: str, column: str, children: list[str]) -> DataFrame:
        causes = [("key_value is null", "null_key")]
        table_names = [parent, *children]
        if column == CUSTOMER_ID:
            causes.append((f"{NEW_APPLICATIONS.name} > 0", "test_applicant"))
            table_names.append(NEW_APPLICATIONS.name)
        report_rows = (
            {
                "table_name": literal(child),
                "key_name": literal(column.upper()),
                "key_value": "key_value",
                "row_count": quoted(child),
                "cause": case_when(*causes, otherwise="unknown_parent"),
            }
            for child in children
        )
        orphans = _count_keys_by_table(tables, column, table_names).filter(
            _is_orphan_expr(parent)
        )
        return explode_rows(orphans, rows=report_rows).filter("row_count > 0")

    return union_all(
        find_parent_orphans(*parent_key, children)
        for parent_key, children in _group_children_by_parent(specs).items()
    )


def find_duplicate_keys(
    tables: Tables, specs: Sequence[TableSpec] = ALL_TABLES
) -> DataFrame:
    """Return each duplicate key value and whether its rows are exact duplicates or conflicting."""
    max_key_length = max(len(spec.key) for spec in specs)

    def find_table_duplicates(spec: TableSpec) -> DataFrame:
        df = tables[spec.name]
        distinct_rows = summarize(df, *df.columns, _copies="count(*)")
        key_counts = summarize(
            distinct_rows, *spec.key, row_count="sum(_copies)", variants="count(*)"
        )
        padded_key = [*spec.key, *["bigint(null)"] * (max_key_length - len(spec.key))]
        return project(
            key_counts.filter("row_count > 1"),
            table_name=literal(spec.name),
            **{
                f"key_{position}": expression
                for position, expression in enumerate(padded_key, start=1)
            },
            row_count="row_count",
            distinct_row_count="variants",
            kind=case_when(("variants = 1", "exact_repeat"), otherwise="conflict"),
        )

    return union_all(map(find_table_duplicates, specs))


def _null_count_exprs(spec: TableSpec, weight: str) -> dict[str, str]:
    return {
        f"no_{name}": f"sum(if({name} is null, {weight}, 0))"
        for name in spec.required_ids
    }


def _build_null_checks(spec: TableSpec) -> list[dict[str, str]]:
    return [
        build_check_row(NULL_KEYS, spec.name, [name], f"no_{name}")
        for name in spec.required_ids
    ]


def _build_duplicate_check(spec: TableSpec) -> dict[str, str]:
    return build_check_row(DUPLICATE_KEYS, spec.name, spec.key, "repeated_keys")


def _profile_keys(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return one row with the table's row count, duplicate key count and null id counts."""
    return summarize(
        skew_aware_aggregate(project(df, *spec.key), *spec.key, copies="count(*)"),
        row_count="sum(copies)",
        repeated_keys="count_if(copies > 1)",
        **_null_count_exprs(spec, "copies"),
    )


def _group_children_by_parent(
    specs: Iterable[TableSpec],
) -> dict[tuple[str, str], list[str]]:
    """Group child table names by parent table and foreign key column."""
    children_by_parent = defaultdict(list)
    for spec in specs:
        for column, parent in spec.parents.items():
            children_by_parent[parent, column].append(spec.name)
    return children_by_parent


def _count_keys_by_table(
    tables: Tables, column: str, table_names: Sequence[str]
) -> DataFrame:
    """Return one row per key value, with a row count column named after each table."""
    tagged_keys = union_all(
        project(tables[name], key_value=column, source=str(table_index))
        for table_index, name in enumerate(table_names)
    )
    count_exprs = {
        name: f"count_if(source = {table_index})"
        for table_index, name in enumerate(table_names)
    }
    return summarize(tagged_keys, "key_value", **count_exprs)


def _is_orphan_expr(parent: str) -> str:
    return f"key_value is null or {quoted(parent)} = 0"


def _build_orphan_checks(tables: Tables, specs: Iterable[TableSpec]) -> list[DataFrame]:
    return [
        explode_rows(
            summarize(
                _count_keys_by_table(tables, column, [parent, *children]),
                **{
                    child: f"sum(if({_is_orphan_expr(parent)}, {quoted(child)}, 0))"
                    for child in children
                },
            ),
            rows=[
                build_check_row(ORPHAN_KEYS, child, [column], quoted(child))
                for child in children
            ],
        )
        for (parent, column), children in _group_children_by_parent(specs).items()
    ]
