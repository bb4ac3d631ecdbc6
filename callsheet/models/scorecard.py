"""Scorecards: linear models with analyst-defined weights instead of trained ones."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import SQLTransformer

from callsheet.functions.expressions import literal
from callsheet.models.bundle import FEATURE_ARRAY, Model

# SQL template for each output type, in terms of the margin (log odds).
_OUTPUT_EXPRESSIONS = {
    "probability": "1 / (1 + exp(-({margin}))) as probability",
    "margin": "{margin} as rawPrediction",
    "class": "if({margin} > 0, 1D, 0D) as prediction",
}


@dataclass(frozen=True)
class Scorecard:
    """A linear model of the log odds of recovery, defined by an intercept and feature weights."""

    name: str
    intercept: float
    weights: Mapping[str, float]

    def model(self) -> Model:
        """Return a ``Model`` that outputs probabilities and can be saved like a trained one."""
        features = tuple(self.weights)
        return Model(self.name, self.transformer(features), features)

    def transformer(
        self, features: Sequence[str], output_type: str = "probability"
    ) -> SQLTransformer:
        """Build an MLlib stage that outputs a probability, margin or class.

        ``features`` must be in the same order as the input feature array.
        """
        terms = [
            f"{literal(weight)} * {FEATURE_ARRAY}[{features.index(name)}]"
            for name, weight in self.weights.items()
            if name in features
        ]
        output_expr = _OUTPUT_EXPRESSIONS[output_type].format(
            margin=" + ".join([literal(self.intercept), *terms])
        )
        return SQLTransformer(statement=f"select *, {output_expr} from __THIS__")


# Baseline scorecard for use before a model has been trained. Promises to pay raise the score, but
# default to 0 until a feature table provides them.
STANDARD_SCORECARD = Scorecard(
    "scorecard",
    intercept=2.47,
    weights={
        "installment_late_ratio": -7.9,
        "installment_max_delay_days": -0.0213,
        "bureau_overdue_ratio": -0.83,
        "loan_credit_to_income_ratio": -0.047,
        "promise_count": 0.3,
    },
)
