"""Score accounts and build the model-based contact queue."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame

from callsheet.functions.expressions import literal, quoted, row_hash
from callsheet.functions.frames import extend, project
from callsheet.models.bundle import SCORE, Model
from callsheet.operators.contact_queue import DECILE, RANK
from callsheet.operators.ranking import proportional_tile_expr, add_global_rank
from callsheet.operators.rules import EXPOSURE, RULE_VALUE, priority_expr
from callsheet.operators.windows import POSITION
from callsheet.policy import DEFAULT_POLICY, Policy
from callsheet.schemas import CUSTOMER_ID

MODEL_VALUE = "expected_recovery_value"
MODEL_PRIORITY = "priority_score"
MODEL_SORT_COLUMNS = (MODEL_PRIORITY, MODEL_VALUE, SCORE)

# The model score is multiplied by the first of these columns present in the input.
_BASE_VALUE_COLUMNS = (RULE_VALUE, EXPOSURE)


def with_model_values(
    accounts: DataFrame, model: Model, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Add the model score, expected recovery value and priority. Supports streaming DataFrames."""
    columns = {name.lower() for name in accounts.columns}
    value_expr = f"{SCORE} * {next((name for name in _BASE_VALUE_COLUMNS if name in columns), '0D')}"
    return extend(
        model.score(accounts).drop(MODEL_VALUE, MODEL_PRIORITY),
        **{
            MODEL_VALUE: value_expr,
            MODEL_PRIORITY: priority_expr(value_expr, policy, columns),
        },
    )


def build_model_queue(scored_df: DataFrame) -> DataFrame:
    """Rank scored accounts by descending priority, with missing values last."""
    scored_df = scored_df.drop(RANK, DECILE)
    columns = scored_df.columns
    sort_exprs = [
        *(f"coalesce(-{name}, double('nan'))" for name in MODEL_SORT_COLUMNS),
        *(quoted(name) for name in columns if name.lower() == CUSTOMER_ID),
        "_content",
    ]
    # Store the hash as a column so that computing range boundaries avoids reading the wide rows.
    ranked_df = add_global_rank(
        extend(scored_df, _content=row_hash(columns)), sort_exprs
    )
    return project(
        ranked_df, *columns, **{RANK: POSITION, DECILE: proportional_tile_expr()}
    )


def score_accounts(
    features: DataFrame,
    model: Model,
    policy: Policy = DEFAULT_POLICY,
    scored_at: datetime | None = None,
) -> DataFrame:
    """Add score, value, priority, rank, decile, model name and scoring time to the features."""
    timestamp = (scored_at or datetime.now(UTC)).astimezone(UTC).isoformat()
    scored_df = with_model_values(
        features.drop("model_name", "scored_at_utc"), model, policy
    )
    return extend(
        build_model_queue(scored_df),
        model_name=literal(model.name),
        scored_at_utc=literal(timestamp),
    )
