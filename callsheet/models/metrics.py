"""Exact ranking metrics, computed with one distributed sort and no score binning."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from callsheet.files import StoragePath
from callsheet.functions.expressions import literal, null_to_zero, quoted
from callsheet.functions.frames import project, create_small_df, summarize, explode_rows
from callsheet.models.bundle import SCORE
from callsheet.operators.ranking import top_count_expr
from callsheet.operators.rules import LABEL
from callsheet.operators.windows import GROUP_SIZE, POSITION, OrderedGroups
from callsheet.schemas import CUSTOMER_ID
from callsheet.scratch import materialize

TOP_FRACTION = 0.1
METRICS = ("roc_auc", "pr_auc", "brier_score", "recall_at_10pct", "lift_at_10pct")

# Maps each candidate model's name to its metrics.
Evaluation = dict[str, dict[str, float | None]]

# Floating-point sums depend on order, so metrics are rounded to this precision to detect ties.
_TIE_DIGITS = 12


def compute_metrics(
    scored_df: DataFrame,
    by: Sequence[str] = (),
    label: str = LABEL,
    id_column: str = CUSTOMER_ID,
) -> DataFrame:
    """Compute row count, positive count and ``METRICS`` for ``model_score``, overall or per group.

    ``roc_auc`` gives tied pairs half credit and is null if only one class is present. ``pr_auc`` is
    average precision, not the interpolated area returned by MLlib's evaluator. Ties at the
    top-decile cutoff are broken by ascending ID.
    """
    predictions_df = project(
        scored_df,
        *by,
        _everyone="0",
        _score=SCORE,
        _id=quoted(id_column),
        _label=f"bigint({quoted(label)})",
        _row_id="monotonically_increasing_id()",
    )
    sort_exprs = ["-_score", "_id", "_label", "_row_id"]
    groups = OrderedGroups.of(
        materialize(predictions_df), by or ["_everyone"], sort_exprs
    )
    thresholds_df = summarize(
        groups.accumulate(sums={"_hits": "_label"}),
        *by,
        "_score",
        tied="count(*)",
        positives="sum(_label)",
        hits="max(_hits)",
        reached=f"max({POSITION})",
        top_hits=f"sum(if({POSITION} <= {top_count_expr(GROUP_SIZE, TOP_FRACTION)}, _label, 0))",
        squared_error="sum((_score - _label) * (_score - _label))",
    )
    totals_df = summarize(
        thresholds_df,
        *by,
        size="sum(tied)",
        positives="sum(positives)",
        ordered_pairs="sum((tied - positives) * (hits - positives / 2))",
        precision_sum="sum(positives * (hits / reached))",
        top_hits="sum(top_hits)",
        squared_error="sum(squared_error)",
    )
    recall = "top_hits / greatest(positives, 1)"
    return project(
        totals_df,
        *by,
        row_count=null_to_zero("size"),
        positive_count=null_to_zero("positives"),
        roc_auc="try_divide(ordered_pairs, double(positives) * (size - positives))",
        pr_auc="precision_sum / greatest(positives, 1)",
        brier_score="squared_error / size",
        recall_at_10pct=recall,
        lift_at_10pct=f"{recall} * size / {top_count_expr('size', TOP_FRACTION)}",
    )


def compare_scores(
    df: DataFrame,
    score_columns: Mapping[str, str],
    label: str = LABEL,
    id_column: str = CUSTOMER_ID,
) -> Evaluation:
    """Evaluate several score columns in one pass and return the metrics by model name."""
    row_exprs = (
        {"model_name": literal(name), SCORE: quoted(column)}
        for name, column in score_columns.items()
    )
    scored_df = explode_rows(df, *dict.fromkeys([id_column, label]), rows=row_exprs)
    metric_rows = compute_metrics(scored_df, ["model_name"], label, id_column).collect()
    by_model = {row.model_name: row.asDict() for row in metric_rows}
    return {
        name: {key: by_model.get(name, {}).get(key) for key in METRICS}
        for name in score_columns
    }


def write_report(evaluation: Evaluation, path: StoragePath) -> None:
    """Write each candidate's metrics as JSON, overwriting any existing report."""
    path.write_text(json.dumps(evaluation, indent=2), replace=True)


def champion(evaluation: Evaluation) -> str:
    """Return the name of the candidate with the highest average precision, the first if tied."""
    return max(
        evaluation,
        key=lambda name: round(evaluation[name]["pr_auc"] or 0.0, _TIE_DIGITS),
    )


def leaderboard(spark: SparkSession, evaluation: Evaluation) -> DataFrame:
    """Return one row per candidate with its metrics and an ``is_champion`` flag."""
    champion_name = champion(evaluation)
    return create_small_df(
        spark,
        f"model_name string, {', '.join(f'{key} double' for key in METRICS)}, is_champion boolean",
        [
            (name, *map(metrics.get, METRICS), name == champion_name)
            for name, metrics in evaluation.items()
        ],
    )
