"""Validate staging rows for null keys, orphaned foreign keys and duplicates."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame

from callsheet.functions.expressions import case_when, flag, quoted
from callsheet.functions.frames import project
from callsheet.operators.windows import OrderedGroups
from callsheet.schemas import TableSpec

KEPT = "kept"
OUTCOMES = ("null_key", "orphan", "duplicate", KEPT)


def with_cleaning_outcome(
    df: DataFrame, spec: TableSpec, clean_parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Add an ``outcome`` column with the first of ``OUTCOMES`` that applies to each row.

    Deduplication keeps the first valid row per key, ordered by all other columns with nulls last.
    If the spec allows multiple rows per key, only identical rows count as duplicates.

    Parent tables are never broadcast. Their IDs compress so well that Spark underestimates the size
    of millions of rows, all of which would have to fit in driver memory.
    """
    dedup_columns = df.columns if spec.splits_key else list(spec.key)
    non_key_columns = [quoted(name) for name in df.columns if name not in dedup_columns]
    sort_exprs = [
        expr for name in non_key_columns for expr in (f"{name} is null", name)
    ]
    groups = OrderedGroups.of(df, dedup_columns, sort_exprs or [spec.key[0]])

    joined_df = groups.rows
    for column, parent in spec.parents.items():
        parent_keys_df = project(
            clean_parents[parent], column, **{f"_known_{column}": "true"}
        )
        joined_df = joined_df.join(parent_keys_df.hint("merge"), column, "left")
    has_null_key = " or ".join(f"{column} is null" for column in spec.key)
    is_orphan = (
        " or ".join(f"_known_{column} is null" for column in spec.parents) or "false"
    )

    valid_flag = flag(f"not ({has_null_key} or {is_orphan})")
    counted_df = replace(groups, rows=joined_df).accumulate(
        sums={"_sound_so_far": valid_flag}
    )
    rejection_rules = zip(
        (has_null_key, is_orphan, "_sound_so_far > 1"), OUTCOMES[:-1], strict=True
    )
    return project(
        counted_df, *df.columns, outcome=case_when(*rejection_rules, otherwise=KEPT)
    )
