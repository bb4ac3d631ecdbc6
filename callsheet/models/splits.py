"""Train/test splits with exact proportions, independent of input row order and partitioning."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace
from fractions import Fraction
from math import ceil, floor

from pyspark.sql import DataFrame

from callsheet.functions.expressions import literal, quoted, row_hash
from callsheet.functions.frames import project
from callsheet.models.frames import TrainingError, TrainingFrame
from callsheet.operators.ranking import flag_top_n_per_stratum

TRAIN = "train"
TEST = "test"
TEST_FRACTION = Fraction(1, 5)
SEED = 42


@dataclass(frozen=True)
class Split:
    """A training frame with a ``split`` column, and the method used to assign it."""

    frame: TrainingFrame
    method: str

    @property
    def rows(self) -> DataFrame:
        """All training and test rows."""
        return self.frame.rows

    def side(self, name: str) -> TrainingFrame:
        """Return the ``TRAIN`` or ``TEST`` subset."""
        return replace(self.frame, rows=self.rows.filter(f"split = {literal(name)}"))


def holdout_split(frame: TrainingFrame, seed: int = SEED) -> Split:
    """Split chronologically if there is a time column and both subsets contain both classes.

    Otherwise fall back to a stratified random split.
    """
    if frame.time_column is None:
        return stratified(frame, seed)
    split = chronological_split(frame)
    if project(split.rows, "split", frame.target_column).distinct().count() >= 4:
        return split
    return stratified(replace(frame, rows=split.rows.drop("split")), seed)


def chronological_split(frame: TrainingFrame) -> Split:
    """Assign the earliest rows, by time and then ID, to training and the rest to test."""
    time_expr = quoted(frame.time_column)
    if frame.rows.schema[frame.time_column].dataType.typeName().startswith("timestamp"):
        time_expr = f"unix_micros(timestamp({time_expr}))"

    def allocate_train_counts(sizes: Mapping[int, int]) -> dict[int, int]:
        return {
            stratum: max(1, floor(size * (1 - TEST_FRACTION)))
            for stratum, size in sizes.items()
        }

    flagged_df = flag_top_n_per_stratum(
        frame.rows,
        "0",
        [time_expr, *_tie_breakers(frame)],
        allocate_train_counts,
        "_leads",
    )
    return Split(_assign_split(frame, flagged_df, leaders=TRAIN, others=TEST), "time")


def stratified(frame: TrainingFrame, seed: int = SEED) -> Split:
    """Hold out the same fraction of each class, sampled by a seeded hash of the ID.

    Rows with the same ID sort next to each other, so they rarely end up in both subsets.
    """
    id_expr, content_hash = _tie_breakers(frame)
    sample_key = f"if({id_expr} is null, xxhash64({seed}, {content_hash}), xxhash64({seed}, {id_expr}))"
    # Map all targets other than 0 and 1 to a single stratum to bound the number of strata.
    target = quoted(frame.target_column)
    stratum = f"if({target} in (0, 1), {target}, -1)"
    flagged_df = flag_top_n_per_stratum(
        frame.rows,
        stratum,
        [sample_key, id_expr, content_hash],
        _allocate_test_counts,
        "_leads",
    )
    return Split(
        _assign_split(frame, flagged_df, leaders=TEST, others=TRAIN), "stratified"
    )


def _allocate_test_counts(sizes: Mapping[int, int]) -> dict[int, int]:
    """Allocate test rows across classes using the largest remainder method."""
    if -1 in sizes:
        raise TrainingError("The target holds values other than 0 and 1.")
    total = sum(sizes.values())
    test_size = ceil(total * TEST_FRACTION)
    quotas = {label: Fraction(size * test_size, total) for label, size in sizes.items()}
    unallocated = test_size - sum(map(floor, quotas.values()))
    rounded_up = sorted(
        quotas, key=lambda label: (quotas[label] % 1, label), reverse=True
    )[:unallocated]
    return {
        label: floor(quota) + (label in rounded_up) for label, quota in quotas.items()
    }


def _tie_breakers(frame: TrainingFrame) -> tuple[str, str]:
    """Return the ID and row hash as sort expressions, so that only identical rows tie."""
    return quoted(frame.id_column), row_hash(frame.rows.columns)


def _assign_split(
    frame: TrainingFrame, flagged_df: DataFrame, leaders: str, others: str
) -> TrainingFrame:
    split_expr = f"if(_leads, {literal(leaders)}, {literal(others)})"
    return replace(
        frame, rows=project(flagged_df, *frame.rows.columns, split=split_expr)
    )
