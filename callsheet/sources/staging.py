"""Conform staging tables to the schema operators expect: lowercase names and declared types."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame

from callsheet.functions.expressions import quoted
from callsheet.functions.frames import project
from callsheet.functions.text import try_parse
from callsheet.schemas import NEW_APPLICATIONS, STAGING_TABLES, TableSpec


class MissingColumnsError(ValueError):
    """Raised when a table or file is missing required columns."""

    def __init__(self, source: str, columns: list[str]) -> None:
        super().__init__(f"{source} lacks the columns {', '.join(columns)}.")


def conform_to_schema(
    df: DataFrame, spec: TableSpec, *, complete: bool = True
) -> DataFrame:
    """Match columns by name, ignoring case, and cast them to their declared types.

    Extra columns and column order are preserved. Values that cannot be cast become null, as does
    NaN, which Spark would treat as greater than any other number. If ``complete`` is false, only
    the key columns are required.
    """
    fields = {column.name.lower(): column for column in df.schema}
    if missing := [
        name for name in (spec.types if complete else spec.key) if name not in fields
    ]:
        raise MissingColumnsError(spec.name, missing)
    target_types = spec.known_types
    cast_exprs = {
        name: _cast_expr(
            quoted(column.name), column.dataType.simpleString(), target_types.get(name)
        )
        for name, column in fields.items()
    }
    return project(df, **cast_exprs)


def _cast_expr(expr: str, source_type: str, target_type: str | None) -> str:
    if target_type is None or source_type == target_type != "double":
        return expr
    if source_type == "string":
        return try_parse(expr, target_type)
    if target_type == "double":
        return f"nanvl(double({expr}), null)"
    if source_type not in ("double", "float"):
        return f"try_cast({expr} as {target_type})"
    # IDs and numeric codes are loaded as doubles when some values are missing, so treat 1.0 as 1.
    integer_expr = f"if({expr} % 1 = 0, try_cast({expr} as bigint), null)"
    if target_type == "bigint":
        return integer_expr
    return f"coalesce(string({integer_expr}), string(nanvl({expr}, null)))"


class StagingTables(Mapping[str, DataFrame]):
    """Lazy mapping of the eight staging tables, each loaded and conformed on first access."""

    def __init__(self, relations: Mapping[str, DataFrame]) -> None:
        self._relations = relations
        self._opened: dict[str, DataFrame] = {}

    def __iter__(self) -> Iterator[str]:
        return iter(STAGING_TABLES)

    def __len__(self) -> int:
        return len(STAGING_TABLES)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            spec = STAGING_TABLES[name]
            # No mart reads the new applications, and the quality checks need only their key.
            complete = spec is not NEW_APPLICATIONS
            self._opened[name] = conform_to_schema(
                self._relations[name], spec, complete=complete
            )
        return self._opened[name]
