"""Training data preparation: an ID column, a binary target and finite numeric features."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from fnmatch import fnmatchcase

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from callsheet.functions.expressions import (
    finite_or_null,
    finite_or_zero,
    flag,
    literal,
    null_to_zero,
    quoted,
)
from callsheet.functions.frames import extend, project, create_small_df, summarize
from callsheet.operators.installments import with_lateness
from callsheet.operators.medians import compute_exact_medians, unpivot_finite_values
from callsheet.operators.rules import LABEL, PROPENSITY, RULE_PRIORITY, RULE_VALUE
from callsheet.policy import DAYS_PER_MONTH
from callsheet.schemas import CUSTOMER_ID
from callsheet.scratch import materialize

# Candidate column names, in order of preference.
TARGET_COLUMNS = (LABEL, "recovery_label", "target")
TIME_COLUMNS = (
    "snapshot_month",
    "snapshot_date",
    "as_of_date",
    "as_of_month",
    "month_index",
)
# The label and the rule outputs derived from it, excluded to prevent target leakage.
EXCLUDED_FEATURES = (
    LABEL,
    "collections_scope_flag",
    PROPENSITY,
    RULE_PRIORITY,
    RULE_VALUE,
)
# Features used to derive the recovery label. A model trained on them just relearns the rule.
LABEL_SOURCE_PATTERNS = ("installment_*", "outstanding_balance_proxy")


class TrainingError(ValueError):
    """Raised when the source, target or features are missing, or the target is not binary."""


@dataclass(frozen=True)
class TrainingFrame:
    """A training DataFrame and the names of its ID, target, feature and time columns."""

    rows: DataFrame
    id_column: str
    target_column: str
    feature_columns: tuple[str, ...]
    time_column: str | None = None

    @classmethod
    def of(
        cls, df: DataFrame, exclude: Sequence[str] = (), *, split_by_date: bool = False
    ) -> TrainingFrame:
        """Build a training frame from the numeric and boolean columns not matching ``exclude``.

        Null and non-finite values become 0, including in the target. String features are dropped,
        not encoded. The time column must be numeric unless ``split_by_date`` is set, which also
        allows dates and timestamps.
        """
        columns = df.columns
        target_column = _find_first_column(TARGET_COLUMNS, columns)
        if target_column is None:
            raise TrainingError(
                f"None of the target columns {', '.join(TARGET_COLUMNS)} is there."
            )
        id_column = _find_first_column([CUSTOMER_ID], columns) or columns[0]
        date_types = (
            (DateType, TimestampType, TimestampNTZType) if split_by_date else ()
        )
        time_candidates = [
            c.name
            for c in df.schema
            if isinstance(c.dataType, (NumericType, *date_types))
        ]
        time_column = _find_first_column(TIME_COLUMNS, time_candidates)
        exclude_patterns = [
            pattern.lower() for pattern in (*EXCLUDED_FEATURES, *exclude)
        ]
        features = tuple(
            name
            for name in numeric_columns(df)
            if name not in (id_column, target_column)
            and not any(
                fnmatchcase(name.lower(), pattern) for pattern in exclude_patterns
            )
        )
        exprs = {name: quoted(name) for name in (id_column, time_column) if name}
        exprs[target_column] = f"bigint({finite_or_zero(quoted(target_column))})"
        exprs.update({name: finite_or_zero(quoted(name)) for name in features})
        return cls(
            project(df, **exprs), id_column, target_column, features, time_column
        )

    def class_sizes(self) -> dict[int, int]:
        """Return the row count per class. Raise unless the classes are exactly 0 and 1."""
        counts_df = summarize(self.rows, self.target_column, _size="count(*)")
        sizes = dict(counts_df.limit(3).collect())
        if sizes.keys() != {0, 1}:
            raise TrainingError(
                f"{self.target_column} must hold the two classes 0 and 1, not {sorted(sizes)}."
            )
        return sizes

    def class_balance(self) -> DataFrame:
        """Return the row count, share and balanced weight of each class."""
        sizes = self.class_sizes()
        weights = balanced_class_weights(sizes)
        total = sum(sizes.values())
        return create_small_df(
            self.rows.sparkSession,
            f"{quoted(self.target_column)} bigint, row_count bigint, class_share double,"
            " class_weight double",
            [
                (label, size, size / total, weights[label])
                for label, size in sorted(sizes.items())
            ],
        )


def balanced_class_weights(sizes: dict[int, int]) -> dict[int, float]:
    """Return weights that give each class equal total weight and average to 1 over all rows."""
    return {
        label: sum(sizes.values()) / (len(sizes) * size)
        for label, size in sizes.items()
    }


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric and boolean columns, in schema order."""
    feature_types = (NumericType, BooleanType)
    return [
        field.name for field in df.schema if isinstance(field.dataType, feature_types)
    ]


def with_median_label(
    scores_df: DataFrame, score_column: str, label_column: str
) -> DataFrame:
    """Add the exact median score as ``median`` and label rows at or above it as positive."""
    materialized_df = materialize(scores_df)
    median = f"double({literal(compute_exact_medians(materialized_df, [score_column]).get(score_column))})"
    return extend(
        materialized_df,
        median=median,
        **{label_column: flag(f"{quoted(score_column)} >= {median}")},
    )


def with_first_late_month(accounts: DataFrame, payments: DataFrame) -> DataFrame:
    """Add ``month_index``, the month in which the customer's first late payment was due.

    The marts have no time column, so this one enables out-of-time validation.
    """
    late_df = with_lateness(payments).filter("late_days > 0")
    first_late_df = summarize(
        late_df,
        CUSTOMER_ID,
        month_index=f"floor(min(days_instalment) / {DAYS_PER_MONTH})",
    )
    return accounts.join(first_late_df, CUSTOMER_ID, "left")


@dataclass(frozen=True)
class MedianImputer:
    """Imputes null, NaN and infinite values with each column's exact median."""

    fill_values: dict[str, float]

    @classmethod
    def fit(cls, materialized_df: DataFrame, columns: Sequence[str]) -> MedianImputer:
        """Compute each column's median, defaulting to 0 if it has no finite values."""
        medians = compute_exact_medians(materialized_df, columns)
        return cls({name: medians.get(name, 0.0) for name in columns})

    def transform(self, df: DataFrame) -> DataFrame:
        """Impute missing values in the fitted columns."""
        exprs = {name: quoted(name) for name in df.columns}
        for name, fill_value in self.fill_values.items():
            exprs[name] = (
                f"coalesce({finite_or_null(quoted(name))}, {literal(fill_value)})"
            )
        return project(df, **exprs)

    def report(self, df: DataFrame) -> DataFrame:
        """Return each fitted column's missing count, fill value and mean after imputation."""
        fill_values_df = create_small_df(
            df.sparkSession,
            "place int, feature_name string, fill double",
            [(index, *entry) for index, entry in enumerate(self.fill_values.items())],
        )
        stats_df = summarize(
            unpivot_finite_values(df, list(self.fill_values)),
            "place",
            size="count(*)",
            gaps="count_if(value is null)",
            total=null_to_zero("sum(value)"),
        )
        return project(
            fill_values_df.join(stats_df, "place", "left"),
            "feature_name",
            gap_count=null_to_zero("gaps"),
            fill_value="fill",
            filled_mean="(total + gaps * fill) / size",
        )


def _find_first_column(candidates: Sequence[str], columns: Sequence[str]) -> str | None:
    by_lowercase = {name.lower(): name for name in columns}
    return next(
        (by_lowercase[name] for name in candidates if name in by_lowercase), None
    )
