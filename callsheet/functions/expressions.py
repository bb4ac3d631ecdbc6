"""Spark SQL expression builders.

The marts have hundreds of derived columns. A SQL string reaches the JVM in a single Py4J call,
whereas the Column API needs several calls per operator, which adds seconds per plan. Both produce
the same Catalyst expression trees.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

Value = str | int | float | bool | None


def quoted(name: str) -> str:
    """Quote a column name with backticks so it is safe to use in any expression."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: Value) -> str:
    """Render a SQL literal. Integers become bigint and floats become double, never decimal."""
    if value is None:
        return "null"
    if isinstance(value, bool):
        return str(value).lower()
    if isinstance(value, int):
        return f"{value}L"
    if isinstance(value, float):
        return f"double('{value}')"
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def is_in(value: str, options: Iterable[Value]) -> str:
    """Build an IN predicate that matches the value exactly against the options."""
    return f"({value} in ({', '.join(map(literal, options))}))"


def flag(condition: str) -> str:
    """Convert a condition to 1 if it is true, or 0 if it is false or null."""
    return f"if({condition}, 1L, 0L)"


def safe_divide(numerator: str, denominator: str) -> str:
    """Divide two expressions, yielding null unless the denominator is positive."""
    return f"if({denominator} > 0, try_divide({numerator}, {denominator}), null)"


def null_to_zero(value: str) -> str:
    """Replace null with 0."""
    return f"coalesce({value}, 0)"


def finite_or_null(value: str) -> str:
    """Cast to double, yielding null for null, NaN, infinite or unparsable values."""
    as_double = f"try_cast({value} as double)"
    # Spark sorts NaN above infinity, so one comparison rules out both.
    return f"if(abs({as_double}) < double('inf'), {as_double}, null)"


def finite_or_zero(value: str) -> str:
    """Cast to a finite double for use as a model input, defaulting to 0."""
    return null_to_zero(finite_or_null(value))


def case_when(*cases: tuple[str, Value], otherwise: Value) -> str:
    """Build a CASE expression from (condition, constant) pairs. Null conditions fall through."""
    branches = " ".join(
        f"when {condition} then {literal(result)}" for condition, result in cases
    )
    return f"case {branches} else {literal(otherwise)} end"


def struct_of(values: Iterable[str]) -> str:
    """Combine the values into a struct, which compares field by field with null-safe equality."""
    fields = ", ".join(f"'f{i}', {value}" for i, value in enumerate(values))
    return f"named_struct({fields})"


def row_hash(columns: Iterable[str]) -> str:
    """Build a 64-bit hash of the given columns."""
    return f"xxhash64({', '.join(map(quoted, columns))})"


@dataclass(frozen=True)
class Bins:
    """Labeled numeric bins defined by upper bounds, with one extra label for the overflow bin."""

    limits: tuple[float, ...]
    labels: tuple[Value, ...]
    inclusive: bool = True

    def cases(self, value: str) -> list[tuple[str, Value]]:
        """Return a (condition, label) pair for every bin except the last."""
        operator = "<=" if self.inclusive else "<"
        return [
            (f"{value} {operator} {literal(limit)}", label)
            for limit, label in zip(self.limits, self.labels[:-1], strict=True)
        ]

    def label(self, value: str, *overrides: tuple[str, Value]) -> str:
        """Map a value to its bin label unless an override matches. Null gets the last label."""
        return case_when(*overrides, *self.cases(value), otherwise=self.labels[-1])
