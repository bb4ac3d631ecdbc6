"""DataFrame helpers that take derived columns as keyword arguments."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, expr, inline, lit
from pyspark.sql.types import IntegralType, StructType

from callsheet.functions.expressions import Value, literal, quoted, struct_of

# Maximum row count for broadcasting a narrow DataFrame, such as a set of keys.
MAX_BROADCAST_ROWS = 1_000_000


def _alias_expressions(expressions: dict[str, str]) -> list[str]:
    return [
        f"{expression} as {quoted(name)}" for name, expression in expressions.items()
    ]


def project(df: DataFrame, /, *kept: str, **derived: str) -> DataFrame:
    """Select the named columns, followed by one derived column per SQL expression."""
    return df.selectExpr(*map(quoted, kept), *_alias_expressions(derived))


def extend(df: DataFrame, /, **derived: str) -> DataFrame:
    """Append one derived column per SQL expression."""
    return df.selectExpr("*", *_alias_expressions(derived))


def summarize(df: DataFrame, /, *keys: str, **aggregations: str) -> DataFrame:
    """Group by the key columns and compute one column per aggregate expression."""
    return df.groupBy(*map(quoted, keys)).agg(
        *map(expr, _alias_expressions(aggregations))
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def explode_rows(
    df: DataFrame, /, *kept: str, rows: Iterable[dict[str, str]]
) -> DataFrame:
    """Expand each input row into one row per mapping of column names to SQL expressions."""
    rows = list(rows)

    def build_case_expr(name: str) -> str:
        branches = (f"when {i} then {row[name]}" for i, row in enumerate(rows))
        return f"case _line {' '.join(branches)} end"

    exploded_df = extend(df, _line=f"explode(sequence(0, {len(rows) - 1}))")
    return project(
        exploded_df, *kept, **{name: build_case_expr(name) for name in rows[0]}
    )


def lookup_join(
    df: DataFrame, details: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Join to a lookup table with one row per key, in a form eligible for AQE skew handling.

    Adaptive query execution only splits a skewed join when both sides come directly from a shuffle.
    The null-safe condition gives ``details`` its own shuffle even if it was just aggregated by the
    join key. Null keys still never match.
    """
    lookup_df = details.filter(f"{quoted(key)} is not null").withColumnRenamed(
        key, "_known"
    )
    return df.join(lookup_df, expr(f"{quoted(key)} <=> _known"), how).drop("_known")


def broadcast_if_small(
    materialized_df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Hint a broadcast join for up to ``max_rows`` rows, and a sort-merge join otherwise."""
    return materialized_df.hint(
        "broadcast" if materialized_df.count() <= max_rows else "merge"
    )


def build_key_filter(
    materialized_df: DataFrame, *key: str
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that filters to the keys in ``materialized_df`` with a null-safe semi join.

    Small key sets are broadcast, so the filtered table is not shuffled. The min/max range of each
    integer key is also pushed down to the scan, which skips row groups and pages outside it.
    """
    aliases = {f"_wanted_{i}": quoted(name) for i, name in enumerate(key)}
    keys_df = project(materialized_df, *key).distinct()
    key_count, range_filter = _get_count_and_range_filter(keys_df)
    lookup_df = project(keys_df, **aliases).hint(
        "broadcast" if key_count <= MAX_BROADCAST_ROWS else "merge"
    )
    join_condition = " and ".join(
        f"{column} <=> {alias}" for alias, column in aliases.items()
    )
    return lambda df: df.filter(range_filter).join(
        lookup_df, expr(join_condition), "left_semi"
    )


def build_approx_key_filter(
    materialized_df: DataFrame, *key: str
) -> Callable[[DataFrame], DataFrame]:
    """Like ``build_key_filter``, but allow false positives. Use before shuffling a table by key.

    If there are too many keys to broadcast, only the range filter applies, to avoid a second shuffle.
    """
    if materialized_df.count() <= MAX_BROADCAST_ROWS:
        return build_key_filter(materialized_df, *key)
    _, range_filter = _get_count_and_range_filter(project(materialized_df, *key))
    return lambda df: df.filter(range_filter)


def _get_count_and_range_filter(keys_df: DataFrame) -> tuple[int, str]:
    """Return the row count and a predicate covering the min/max range of each integer column."""
    int_columns = [
        quoted(c.name) for c in keys_df.schema if isinstance(c.dataType, IntegralType)
    ]
    range_exprs = (
        f"struct(min({name}), max({name}), any({name} is null))" for name in int_columns
    )
    row_count, *ranges = keys_df.selectExpr("count(*)", *range_exprs).first()
    return (
        row_count,
        " and ".join(
            _range_condition(n, *bounds) for n, bounds in zip(int_columns, ranges)
        )
        or "true",
    )


def _range_condition(
    column: str, low: int | None, high: int | None, has_null: bool | None
) -> str:
    in_range = f"{column} >= {literal(low)} and {column} <= {literal(high)}"
    return f"({in_range} or {column} is null)" if has_null else in_range


def create_small_df(
    spark: SparkSession, schema: str, rows: Iterable[Sequence[Value]]
) -> DataFrame:
    """Create a small DataFrame, such as a lookup or job report, without starting Python workers."""
    structs = ", ".join(
        f"cast({struct_of(map(literal, row))} as struct<{schema}>)" for row in rows
    )
    return spark.sql(
        f"select inline(cast(array({structs}) as array<struct<{schema}>>))"
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return spark.range(1).select(inline(array(lit(None).cast(schema)))).limit(0)
