"""Model bundles: a fitted model with the feature names, persistence and metadata used for scoring.

Any fitted MLlib model or pipeline is supported. It receives the features in order, both as the
vector ``features`` and as the array ``feature_values``, and must output standard MLlib columns.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from uuid import uuid4

from pyspark.ml import Transformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.util import DefaultParamsReader
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from callsheet.files import StoragePath
from callsheet.functions.expressions import finite_or_null, literal, quoted
from callsheet.functions.frames import project
from callsheet.models.frames import numeric_columns

SCORE = "model_score"
FEATURE_VECTOR = "features"
FEATURE_ARRAY = "feature_values"
METADATA_FILE = "metadata.json"

# Model outputs in order of preference: class 1 probability, class 1 margin, predicted class.
_OUTPUT_COLUMNS = ("probability", "rawPrediction", "prediction")


def feature_array(
    df: DataFrame, names: Sequence[str], fill_values: Mapping[str, float]
) -> str:
    """Build an ordered feature array in SQL, imputing missing, null, non-finite or invalid data."""
    existing_columns = {name.lower() for name in df.columns}

    def feature_expr(name: str) -> str:
        fill = literal(float(fill_values.get(name, 0)))
        return (
            f"coalesce({finite_or_null(quoted(name))}, {fill})"
            if name.lower() in existing_columns
            else fill
        )

    return f"array({', '.join(map(feature_expr, names))})"


@dataclass(frozen=True)
class Model:
    """A named model. If ``feature_columns`` is unset, it uses all numeric columns in schema order.

    Missing feature values are imputed from ``fill_values``, defaulting to 0.
    """

    name: str
    transformer: Transformer
    feature_columns: tuple[str, ...] | None = None
    metadata: Mapping[str, object] = field(default_factory=dict)
    fill_values: Mapping[str, float] = field(default_factory=dict)

    def for_columns(self, default_columns: Sequence[str]) -> Model:
        """Return the model, using ``default_columns`` as its features if it has none set."""
        if self.feature_columns is not None:
            return self
        return replace(self, feature_columns=tuple(default_columns))

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``model_score`` to a batch or streaming DataFrame, matching features by name."""
        df = df.drop(SCORE)
        feature_names = self.for_columns(numeric_columns(df)).feature_columns
        # Alias the passthrough columns to avoid name collisions with the model's own columns.
        aliases = {name: f"_kept_{index}" for index, name in enumerate(df.columns)}
        input_df = project(
            df,
            **{alias: quoted(name) for name, alias in aliases.items()},
            **{FEATURE_ARRAY: feature_array(df, feature_names, self.fill_values)},
        )
        predictions = self.transformer.transform(
            input_df.select(
                "*", array_to_vector(col(FEATURE_ARRAY)).alias(FEATURE_VECTOR)
            )
        )
        scored_df = predictions.select("*", self._best_answer(predictions).alias(SCORE))
        return project(scored_df, **aliases, **{SCORE: SCORE})

    def save(self, path: StoragePath) -> None:
        """Save the bundle to a directory, replacing any existing bundle.

        The model is written to a new subdirectory, and the metadata that points to it is written
        last. An interrupted save therefore leaves the previous bundle usable.
        """
        version = f"model-{uuid4().hex[:16]}"
        self.transformer.write().save(str(path / version))
        metadata = {
            **self.metadata,
            "champion_model": self.name,
            "feature_columns": self.feature_columns,
            "fill_values": self.fill_values,
            "model_folder": version,
        }
        (path / METADATA_FILE).write_text(json.dumps(metadata, indent=2), replace=True)

    @classmethod
    def load(cls, path: StoragePath) -> Model:
        """Load a bundle or a plain MLlib model. A plain model is named after its file."""
        if not path.exists():
            raise FileNotFoundError(f"There is no model at {path}.")
        if not (path / METADATA_FILE).exists():
            return cls(get_model_name(path), _load_transformer(path))
        metadata = json.loads((path / METADATA_FILE).read_text())
        feature_names = metadata["feature_columns"]
        return cls(
            metadata["champion_model"],
            _load_transformer(path / metadata["model_folder"]),
            None if feature_names is None else tuple(feature_names),
            metadata,
            metadata.get("fill_values", {}),
        )

    def _best_answer(self, predictions: DataFrame) -> Column:
        for name in _OUTPUT_COLUMNS:
            if name in predictions.columns:
                if isinstance(predictions.schema[name].dataType, VectorUDT):
                    return vector_to_array(col(name))[1]
                return col(name).cast("double")
        raise ValueError(
            f"Model {self.name} gives none of the columns {', '.join(_OUTPUT_COLUMNS)}."
        )


def get_model_name(path: StoragePath) -> str:
    """Return the model's file name without its extension."""
    return path.name.rpartition(".")[0] or path.name


def _load_transformer(path: StoragePath) -> Transformer:
    return DefaultParamsReader.loadParamsInstance(str(path), path.spark)
