"""Exact global ranks, tiles and top-fraction selection without a single-partition sort."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, from_json, lit

from callsheet.functions.expressions import case_when, literal, quoted, struct_of
from callsheet.functions.frames import extend, project, summarize
from callsheet.operators.windows import GROUP_SIZE, POSITION, OrderedGroups
from callsheet.policy import DECILES
from callsheet.scratch import materialize

_ROW_ID = "monotonically_increasing_id()"


def add_global_rank(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add a 1-based global row number as ``POSITION`` and the total row count as ``GROUP_SIZE``.

    ``order_by`` lists SQL expressions, sorted ascending with nulls first. Negate a numeric
    expression to sort descending.
    """
    materialized_df = materialize(extend(df, _everyone="0", _row_id=_ROW_ID))
    ranked_df = OrderedGroups.of(
        materialized_df, ["_everyone"], [*order_by, "_row_id"]
    ).accumulate()
    return ranked_df.drop("_everyone", "_row_id")


def ntile_expr(num_tiles: int = DECILES) -> str:
    """Return SQL for a ranked row's tile. As in NTILE, the first tiles get the remainder rows."""
    base_size = f"({GROUP_SIZE} div {num_tiles})"
    remainder = f"({GROUP_SIZE} % {num_tiles})"
    row_index = f"({POSITION} - 1)"
    return (
        f"1 + if({row_index} < {remainder} * ({base_size} + 1),"
        f" {row_index} div ({base_size} + 1), ({row_index} - {remainder}) div greatest({base_size}, 1))"
    )


def proportional_tile_expr(num_tiles: int = DECILES) -> str:
    """Return SQL for a ranked row's tile based on the fraction of rows that precede it.

    For example, three rows fall into deciles 1, 4 and 7.
    """
    return f"1 + ({POSITION} - 1) * {num_tiles} div {GROUP_SIZE}"


def top_count_expr(row_count: str, fraction: float) -> str:
    """Return SQL for ``row_count * fraction``, rounded down, with a minimum of 1."""
    return f"greatest(1L, bigint(floor({row_count} * cast('{fraction}' as decimal(10, 9)))))"


def select_top_fraction(
    df: DataFrame, order_by: Sequence[str], fraction: float
) -> DataFrame:
    """Return the top fraction of rows with ``POSITION``. Scales to larger results than a limit."""
    top_df = add_global_rank(df, order_by).filter(
        f"{POSITION} <= {top_count_expr(GROUP_SIZE, fraction)}"
    )
    return top_df.drop(GROUP_SIZE)


def flag_top_n_per_stratum(
    df: DataFrame,
    stratum_expr: str,
    order_by: Sequence[str],
    quota_fn: Callable[[Mapping[int, int]], Mapping[int, int]],
    flag_col: str,
) -> DataFrame:
    """Add the boolean column ``flag_col``, which is true for the top N rows of each stratum.

    ``stratum_expr`` is a low-cardinality integer expression, and ``quota_fn`` maps stratum sizes to
    the number of rows to flag in each. Only the sort keys are shuffled, to find each stratum's
    cutoff key; the wide rows are then compared with that cutoff without a shuffle.
    """
    keyed_df = materialize(
        extend(df, _stratum=stratum_expr, _key=struct_of([*order_by, _ROW_ID]))
    )
    stratum_sizes = dict(summarize(keyed_df, "_stratum", size="count(*)").collect())
    quota_cases = [
        (f"_stratum = {literal(stratum)}", quota)
        for stratum, quota in quota_fn(stratum_sizes).items()
    ]

    is_top_n = lit(False)
    if quota_cases:
        ordered_keys = OrderedGroups.of(
            project(keyed_df, "_stratum", "_key"), ["_stratum"], ["_key"]
        )
        cutoffs_df = ordered_keys.accumulate().filter(
            f"{POSITION} = {case_when(*quota_cases, otherwise=0)}"
        )
        for stratum, key_json in project(
            cutoffs_df, "_stratum", key="to_json(_key)"
        ).collect():
            cutoff = from_json(lit(key_json), keyed_df.schema["_key"].dataType)
            is_top_n |= (col("_stratum") == stratum) & (col("_key") <= cutoff)
    return keyed_df.withColumn(flag_col, is_top_n).selectExpr(
        *map(quoted, [*df.columns, flag_col])
    )
