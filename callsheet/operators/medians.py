"""Compute exact medians for multiple columns at once.

Spark's built-in ``median`` collects every distinct value of a column in one task. This module first
estimates lower and upper bounds for each median with a quantile sketch. Values outside the bounds
are only counted, so nearly all of them are combined map-side, and cumulative counts over the rest
are computed in slices. If the counts show that a median is outside its bounds, that column is
recomputed without bounds.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

from callsheet.functions.expressions import finite_or_null, literal, is_in, quoted
from callsheet.functions.frames import project, summarize
from callsheet.operators.windows import OrderedGroups
from callsheet.scratch import materialize

_SKETCH_ERROR = 0.001


def unpivot_finite_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot columns into rows of ``place`` (column index) and ``value`` (null unless finite)."""
    cast_exprs = ", ".join(f"try_cast({quoted(name)} as double)" for name in columns)
    values = df.selectExpr(f"posexplode(array({cast_exprs})) as (place, number)")
    return project(values, "place", value=finite_or_null("number"))


def _lookup_by_column_index(constants: Iterable[float | None]) -> str:
    """Build an expression that looks up the constant for an ``unpivot_finite_values`` row's column."""
    return f"get(array({', '.join(map(literal, constants))}), place)"


def compute_exact_medians(
    materialized: DataFrame, columns: Sequence[str]
) -> dict[str, float]:
    """Return the median of each column's finite values, omitting columns that have none.

    For an even count, the median is the mean of the two middle values. The input is scanned twice.
    """
    values = unpivot_finite_values(materialized, columns).filter("value is not null")
    medians = _compute_medians_within_bounds(values, _brackets(values), len(columns))
    if retry_indices := [
        index for index, median in medians.items() if not math.isfinite(median)
    ]:
        medians |= _compute_medians_within_bounds(
            values.filter(is_in("place", retry_indices)), {}, len(columns)
        )
    return {columns[index]: median for index, median in medians.items()}


def _compute_medians_within_bounds(
    values: DataFrame, bounds: Mapping[int, Sequence[float]], places: int
) -> dict[int, float]:
    """Return medians by column index. A median is non-finite if a middle value is out of bounds."""
    lower_bounds, upper_bounds = zip(
        *(bounds.get(index, (None, None)) for index in range(places))
    )
    clamp_expr = (
        f"case when value < {_lookup_by_column_index(lower_bounds)} then double('-inf')"
        f" when value > {_lookup_by_column_index(upper_bounds)} then double('inf') else value end"
    )
    clamped = project(values, "place", value=clamp_expr)
    histogram = summarize(clamped, "place", "value", copies="count(*)")
    ordered_groups = OrderedGroups.of(materialize(histogram), ["place"], ["value"])

    def value_at_rank(rank: str) -> str:
        return f"min(value) filter (where seen >= {rank})"

    lower_middle = value_at_rank("(seen_total + 1) div 2")
    upper_middle = value_at_rank("seen_total div 2 + 1")
    cumulative_counts = ordered_groups.accumulate(sums={"seen": "copies"})
    medians = summarize(
        cumulative_counts, "place", median=f"{lower_middle} / 2 + {upper_middle} / 2"
    )
    return dict(medians.collect())


def _brackets(values: DataFrame) -> dict[int, list[float]]:
    """Estimate lower and upper bounds that should contain both middle values, by column index.

    Columns with few values are omitted, because the sketch's error margin is less than one row.
    """
    margin = 3 * _SKETCH_ERROR
    accuracy = round(1 / _SKETCH_ERROR)
    probabilities = f"array({literal(0.5 - margin)}, {literal(0.5 + margin)})"
    estimates = summarize(
        values,
        "place",
        size="count(*)",
        bracket=f"percentile_approx(value, {probabilities}, {accuracy})",
    )
    return {
        row.place: row.bracket for row in estimates.collect() if row.size > 2 * accuracy
    }
