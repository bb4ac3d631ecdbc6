"""Exact, skew-tolerant ordered window functions.

A standard window sorts each group in a single task, which creates a straggler for a skewed key
(such as a dealer with a third of all payments) or a global ranking. This module uses a bounded
sample to detect groups too large for one task and to pick range bounds that split them into
consecutive slices. Windows run per slice, and one summary row per slice carries counts, sums and
trailing values across slice boundaries. Sampling only affects the bounds, never the results.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, from_json, get, lit, when
from pyspark.sql.types import ArrayType

from callsheet.functions.expressions import (
    is_in,
    null_to_zero,
    quoted,
    row_hash,
    struct_of,
)
from callsheet.functions.frames import extend, project, union_all, summarize
from callsheet.scratch import materialize
from callsheet.session import shuffle_width

POSITION = "_position"
GROUP_SIZE = "_group_size"

MIN_SLICE_ROWS = 10_000
# Use several slices per task to even out hash partitioning collisions.
SLICES_PER_TASK = 4
# These two limit the size of the sample, the range bounds and the broadcast slice summaries.
MAX_SLICES = 20_000
SAMPLES_PER_SLICE = 40
# Size limit for all range bounds combined. Groups with very long sort keys get fewer bounds.
MAX_CUT_BYTES = 16 << 20
# Sort and aggregation memory scales with row count, but Spark sizes tasks by compressed bytes,
# which can put millions of narrow rows in one task.
ROWS_PER_TASK = 400_000
# Enough samples to estimate one core's share of the rows to within a few percent.
SAMPLES_PER_CORE = 1_000

_IS_CUT = "_is_cut"
_SLICE = "_slice"
_COPY = "_copy"


@dataclass(frozen=True)
class TrailingMeans:
    """Trailing moving averages of a non-null expression.

    ``spans`` maps each output column to its window size in rows, including the current row.
    """

    value: str
    spans: Mapping[str, int]

    @property
    def reach(self) -> int:
        """Number of preceding rows the longest window needs, with a minimum of 1."""
        return max(max(self.spans.values()) - 1, 1)


@dataclass(frozen=True)
class OrderedGroups:
    """Grouped rows, ordered within each group by SQL expressions (ascending, nulls first)."""

    rows: DataFrame
    group: tuple[str, ...]
    order: tuple[str, ...]
    size: int
    is_sliced: bool

    @classmethod
    def of(
        cls, rows: DataFrame, group_cols: Sequence[str], order: Sequence[str]
    ) -> OrderedGroups:
        """Split skewed groups into slices. ``rows`` is scanned repeatedly, so materialize it."""
        size = rows.count()
        cuts = _find_range_bounds(rows, group_cols, order, size)
        if cuts and cuts.flooded:
            # Range bounds cannot split tied rows, so add a materialized tie-breaker to groups
            # with many duplicate sort keys.
            has_many_ties = is_in(row_hash(group_cols), cuts.flooded)
            tied_df = extend(
                rows.filter(has_many_ties), **{_COPY: "monotonically_increasing_id()"}
            )
            remaining_df = extend(rows.filter(f"not {has_many_ties}"), **{_COPY: "0L"})
            rows = union_all([remaining_df, materialize(tied_df)])
            order = [*order, _COPY]
            cuts = _find_range_bounds(rows, group_cols, order, size)
        if cuts:
            rows = _add_slice_index(rows, group_cols, order, cuts)
        return cls(
            rows, tuple(group_cols), tuple(order), size, is_sliced=cuts is not None
        )

    def accumulate(
        self, sums: Mapping[str, str] | None = None, means: TrailingMeans | None = None
    ) -> DataFrame:
        """Add each row's 1-based ``POSITION`` within its group and the ``GROUP_SIZE``.

        ``sums`` maps column names to non-null expressions. Each entry adds a running sum as
        ``<name>`` and the group total as ``<name>_total``. ``means`` adds trailing means.
        """
        sums = sums or {}
        spans = means.spans if means else {}
        df = self._within_slices(sums, means)
        if self.is_sliced:
            offsets_df = broadcast(self._carried_into_slices(sums, means))
            df = extend(df, _piece=struct_of(self._piece)).join(
                offsets_df, "_piece", "left"
            )

        def offset_expr(column: str) -> str:
            return null_to_zero(column) if self.is_sliced else "0"

        def total_expr(name: str) -> str:
            return (
                f"coalesce(_all_{name}, _own_{name})"
                if self.is_sliced
                else f"_own_{name}"
            )

        position = f"bigint(_run_rows + {offset_expr('_before_rows')})"
        output_exprs = {POSITION: position, GROUP_SIZE: total_expr("rows")}
        for name in sums:
            output_exprs[name] = f"_run_{name} + {offset_expr(f'_before_{name}')}"
            output_exprs[f"{name}_total"] = total_expr(name)
        for name, span in spans.items():
            carryover_sum = offset_expr(f"get(_tail_sums, {span - 1} - _run_rows)")
            output_exprs[name] = (
                f"(_run_{name} + {carryover_sum}) / least({span}, {position})"
            )
        input_cols = [
            name for name in self.rows.columns if name not in (_IS_CUT, _SLICE, _COPY)
        ]
        return project(df, *input_cols, **output_exprs)

    @property
    def _piece(self) -> list[str]:
        """Window partition columns: the group columns, plus the slice index if sliced."""
        return [*map(quoted, self.group), *([_SLICE] if self.is_sliced else [])]

    def _within_slices(
        self, sums: Mapping[str, str], means: TrailingMeans | None
    ) -> DataFrame:
        """Add running values (``_run_*``) and totals (``_own_*``) within each window partition.

        All windows share the same partitioning and ordering, so they need one shuffle and one sort.
        """
        df = self.rows
        shuffle_key = [*self.group, *([_SLICE] if self.is_sliced else [])]
        if len(self.group) > 1:
            # Spark normalizes doubles in window partition keys, which would add a second shuffle.
            df = extend(df, _hash=f"hash({', '.join(self._piece)})")
            shuffle_key = ["_hash"]
        partition_by = ", ".join(
            dict.fromkeys([*map(quoted, shuffle_key), *self._piece])
        )
        window_spec = f"partition by {partition_by} order by {', '.join(self.order)}"
        full_window = (
            f"({window_spec} rows between unbounded preceding and unbounded following)"
        )
        window_exprs = {
            "_run_rows": f"row_number() over ({window_spec})",
            "_own_rows": f"count(*) over {full_window}",
        }
        for name, expr in sums.items():
            window_exprs[f"_run_{name}"] = (
                f"sum({expr}) over ({window_spec} rows unbounded preceding)"
            )
            window_exprs[f"_own_{name}"] = f"sum({expr}) over {full_window}"
        for name, span in means.spans.items() if means else ():
            trailing_window = f"({window_spec} rows {span - 1} preceding)"
            window_exprs[f"_run_{name}"] = f"sum({means.value}) over {trailing_window}"
        num_cores = df.sparkSession.sparkContext.defaultParallelism
        # Repartition explicitly, or Spark would reuse a coarser partitioning from an earlier join.
        return extend(
            _repartition_by_group(df, shuffle_key, self.size, num_cores), **window_exprs
        )

    def _carried_into_slices(
        self, sums: Mapping[str, str], means: TrailingMeans | None
    ) -> DataFrame:
        """Compute each slice's offsets and group totals, in at most two rows per range bound.

        ``_before_*`` totals cover the preceding slices and ``_all_*`` totals the whole group.
        Element k of ``_tail_sums`` is the sum of the k + 1 values immediately before the slice.
        """
        sliced_df = self.rows.filter(_IS_CUT)
        agg_exprs = {
            "rows": "count(*)",
            **{name: f"sum({expr})" for name, expr in sums.items()},
        }
        measures = {f"_own_{name}": agg_expr for name, agg_expr in agg_exprs.items()}

        window_spec = (
            f"partition by {', '.join(map(quoted, self.group))} order by {_SLICE}"
        )
        preceding_window = (
            f"({window_spec} rows between unbounded preceding and 1 preceding)"
        )
        full_window = (
            f"({window_spec} rows between unbounded preceding and unbounded following)"
        )
        offset_exprs = {"_piece": struct_of(self._piece)}
        for name in agg_exprs:
            offset_exprs[f"_before_{name}"] = (
                f"sum(_own_{name}) over {preceding_window}"
            )
            offset_exprs[f"_all_{name}"] = f"sum(_own_{name}) over {full_window}"
        if not means:
            return project(
                summarize(sliced_df, *self.group, _SLICE, **measures), **offset_exprs
            )

        # Tails are ordered last row first. A slice may be shorter than the lookback, so combine
        # the tails of several preceding slices.
        lookback = means.reach
        order_desc = ", ".join(f"{expr} desc" for expr in self.order)
        reverse_rank = f"row_number() over (partition by {', '.join(self._piece)} order by {order_desc})"
        sliced_df = extend(sliced_df, _back=reverse_rank)
        tail_entry = f"if(_back <= {lookback}, struct(_back, double({means.value}) as value), null)"
        measures["_tail"] = f"sort_array(collect_list({tail_entry})).value"
        lookback_window = (
            f"({window_spec} rows between {lookback} preceding and 1 preceding)"
        )
        offset_exprs["_tail"] = (
            f"flatten(reverse(collect_list(_tail) over {lookback_window}))"
        )
        offsets_df = project(
            summarize(sliced_df, *self.group, _SLICE, **measures), **offset_exprs
        )
        prefix_sum = (
            "aggregate(slice(_tail, 1, length), 0D, (total, value) -> total + value)"
        )
        return extend(
            offsets_df,
            _tail_sums=f"transform(sequence(1, {lookback}), length -> {prefix_sum})",
        )


def repartition_for_aggregation(rows: DataFrame, *group_cols: str) -> DataFrame:
    """Repartition materialized rows for a chain of aggregations whose keys include ``group_cols``.

    The whole chain then normally needs one shuffle. If any group is too large for one task, the
    input is returned unchanged, so that each step aggregates map-side before its own shuffle.
    """
    size = rows.count()
    if _sample_skewed_groups(rows, group_cols, size):
        return rows
    return _repartition_by_group(
        rows, group_cols, size, rows.sparkSession.sparkContext.defaultParallelism
    )


def repartition_by_sample(
    rows: DataFrame, key: str, size: int, draw: Callable[[float], DataFrame]
) -> DataFrame:
    """Like ``repartition_for_aggregation``, for about ``size`` rows too expensive to recompute.

    ``draw(fraction)`` returns the sampled row count per key in a ``drawn`` column. The input is
    returned unchanged if any key exceeds one core's share, since its task would be a straggler.
    """
    if size <= ROWS_PER_TASK:
        return rows
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    fraction = min(1.0, num_cores * SAMPLES_PER_CORE / size)
    skewed_keys_df = draw(fraction).filter(
        f"drawn > {max(size / num_cores, ROWS_PER_TASK) * fraction}"
    )
    return (
        rows
        if skewed_keys_df.count()
        else _repartition_by_group(rows, [key], size, num_cores)
    )


def skew_aware_join(rows: DataFrame, details: DataFrame, key: str) -> DataFrame:
    """Inner join materialized ``rows`` with ``details``, keeping task size bounded.

    Skewed keys are joined separately, so that Spark can split their partitions.
    """
    size = rows.count()
    non_null_df = rows.filter(f"{quoted(key)} is not null")
    if size <= ROWS_PER_TASK:
        return non_null_df.join(details, key)
    # With fewer partitions, Spark would raise the count for the join and stop adapting the plan.
    min_partitions = shuffle_width(rows.sparkSession)
    return union_all(
        df.join(details, key)
        for df in _split_skewed_groups(non_null_df, [key], size, min_partitions)
    )


def skew_aware_aggregate(
    rows: DataFrame, /, *group_cols: str, **measures: str
) -> DataFrame:
    """Aggregate materialized rows with mostly small groups, keeping task size bounded.

    Skewed groups are aggregated separately, so that they benefit from map-side aggregation.
    """
    size = rows.count()
    if size <= ROWS_PER_TASK:
        return summarize(rows, *group_cols, **measures)
    splits = _split_skewed_groups(
        rows, group_cols, size, rows.sparkSession.sparkContext.defaultParallelism
    )
    return union_all(summarize(df, *group_cols, **measures) for df in splits)


def repartition_for_group_limit(rows: DataFrame, *group_cols: str) -> DataFrame:
    """Repartition materialized rows for a top-N-per-group filter, keeping sort size bounded.

    Skewed groups are not repartitioned, so the limit is first applied to them map-side.
    """
    size = rows.count()
    if size <= ROWS_PER_TASK:
        return rows
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return union_all(_split_skewed_groups(rows, group_cols, size, num_cores))


def _split_skewed_groups(
    rows: DataFrame, group_cols: Sequence[str], size: int, min_partitions: int
) -> list[DataFrame]:
    """Return the non-skewed groups repartitioned, followed by any skewed groups unshuffled."""
    skew_sample = _sample_skewed_groups(rows, group_cols, size)
    if not skew_sample:
        return [_repartition_by_group(rows, group_cols, size, min_partitions)]
    _, skewed_counts = skew_sample
    is_skewed = is_in(row_hash(group_cols), skewed_counts)
    return [
        _repartition_by_group(
            rows.filter(f"not {is_skewed}"), group_cols, size, min_partitions
        ),
        rows.filter(is_skewed),
    ]


def _repartition_by_group(
    rows: DataFrame, group_cols: Sequence[str], size: int, min_partitions: int
) -> DataFrame:
    """Hash partition ``size`` rows by group, targeting at most ``ROWS_PER_TASK`` per partition."""
    if size <= ROWS_PER_TASK:
        return rows.repartition(*map(quoted, group_cols))
    num_partitions = max(ceil(size / ROWS_PER_TASK), min_partitions)
    return rows.repartition(num_partitions, *map(quoted, group_cols))


def _sort_key_expr(group_cols: Sequence[str], order: Sequence[str]) -> str:
    return struct_of([*map(quoted, group_cols), *order])


def _sample_skewed_groups(
    rows: DataFrame, group_cols: Sequence[str], size: int
) -> tuple[DataFrame, dict[int, int]] | None:
    """Return sampled rows and their counts by group hash for groups larger than one slice.

    Return None if there are no such groups.
    """
    target_slices = max(
        SLICES_PER_TASK * shuffle_width(rows.sparkSession), size // ROWS_PER_TASK
    )
    num_slices = min(size // MIN_SLICE_ROWS, target_slices, MAX_SLICES)
    if num_slices < 2:
        return None
    sample_df = rows.sample(
        fraction=min(1.0, num_slices * SAMPLES_PER_SLICE / size), seed=0
    )
    counts_df = summarize(
        project(sample_df, owner=row_hash(group_cols)), "owner", drawn="count(*)"
    )
    skewed_counts = dict(counts_df.filter(f"drawn > {SAMPLES_PER_SLICE}").collect())
    return (
        (sample_df.filter(is_in(row_hash(group_cols), skewed_counts)), skewed_counts)
        if skewed_counts
        else None
    )


def _find_range_bounds(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str],
    size: int | None = None,
) -> Row | None:
    """Return evenly spaced sort keys within the skewed groups, or None if no group needs a split."""
    skew_sample = _sample_skewed_groups(
        rows, group_cols, rows.count() if size is None else size
    )
    if not skew_sample:
        return None
    sample_df, skewed_counts = skew_sample
    num_samples = sum(skewed_counts.values())
    window_spec = "partition by owner order by key"
    full_window = (
        f"{window_spec} rows between unbounded preceding and unbounded following"
    )
    ranked_df = extend(
        project(
            sample_df, key=_sort_key_expr(group_cols, order), owner=row_hash(group_cols)
        ),
        place=f"row_number() over ({window_spec})",
        key_bytes=f"max(octet_length(to_json(key))) over ({full_window})",
    )
    stride = f"greatest({SAMPLES_PER_SLICE}, ceil(key_bytes / {MAX_CUT_BYTES} * {num_samples}))"
    bounds_df = ranked_df.filter(f"place % {stride} = 0")
    is_tied = "cut.key = get(cuts, place + 1).key"
    cuts = project(
        summarize(bounds_df, cuts="sort_array(collect_list(struct(key, owner)))"),
        points="to_json(cuts.key)",
        size="size(cuts)",
        owners="array_distinct(cuts.owner)",
        flooded=f"array_distinct(filter(cuts, (cut, place) -> {is_tied}).owner)",
    ).first()
    return cuts if cuts.owners else None


def _add_slice_index(
    rows: DataFrame, group_cols: Sequence[str], order: Sequence[str], cuts: Row
) -> DataFrame:
    """Add the slice index: the number of range bounds at or before each row of a sliced group.

    The binary search is unrolled into one projection per step, which keeps it in generated code.
    """
    in_sliced_group = is_in(row_hash(group_cols), cuts.owners)
    search_key = f"if({in_sliced_group}, {_sort_key_expr(group_cols, order)}, null)"
    rows = extend(rows, **{_IS_CUT: in_sliced_group, _SLICE: "0"}, _sought=search_key)
    bounds = from_json(lit(cuts.points), ArrayType(rows.schema["_sought"].dataType))
    for stride in (1 << bit for bit in reversed(range(cuts.size.bit_length()))):
        reaches_bound = get(bounds, F.expr(f"{_SLICE} + {stride - 1}")) <= col(
            "_sought"
        )
        rows = rows.withColumn(
            _SLICE, col(_SLICE) + when(reaches_bound, stride).otherwise(0)
        )
    return rows.drop("_sought")
