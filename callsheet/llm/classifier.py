"""Document quality classifier: a factorization machine over word, structure and metadata features.

See Rendle, "Factorization Machines" (2010). Each feature has a weight and a latent vector, and
pairwise interactions are dot products of those vectors. The sum over all pairs equals half the
difference between the squared sum and the sum of squares, so scoring is linear in the number of
features in a document.
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr, xxhash64

from callsheet.functions.frames import project, summarize
from callsheet.llm.arrays import (
    to_list_array,
    hash_words,
    list_offsets,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    row_sums,
    split_words,
    get_string_buffers,
)
from callsheet.llm.frames import CLEAN_TEXT_EXPR, make_arrow_udf, stored

WORD_BUCKETS = 1 << 14
METADATA_BUCKETS = 1 << 10

# The fraction of bytes in each of these classes is used as a structure feature.
_BYTE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
    "#*$%&|<>{}[]\\^~=_",
    "\n",
)
_BYTE_TO_CLASS = np.array(
    [
        next((k for k, chars in enumerate(_BYTE_CLASSES, 1) if chr(b) in chars), 0)
        for b in range(256)
    ],
    np.int32,
)
_NUM_STRUCTURE_FEATURES = len(_BYTE_CLASSES) + 6
_NUM_FEATURES = _NUM_STRUCTURE_FEATURES + METADATA_BUCKETS + WORD_BUCKETS


@dataclass(frozen=True)
class TrainingConfig:
    """Settings for training the classifier.

    ``max_examples`` caps the number of labelled documents, sampled by id hash, whose features are
    collected to the driver. Each takes a few kilobytes, or about 100 KB for the longest documents.
    ``metadata`` lists SQL expressions over the documents, used as categorical features.
    """

    metadata: tuple[str, ...] = ()
    max_examples: int = 10_000
    rank: int = 8
    steps: int = 300
    batch_size: int = 64
    learning_rate: float = 0.03
    penalty: float = 0.002
    seed: int = 0


@dataclass(frozen=True)
class SparseFeatures:
    """Feature matrix in CSR format with no empty rows. Structure features have the first indices."""

    slots: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, metadata: pa.ListArray) -> SparseFeatures:
        """Extract features from texts and their hashed metadata values."""
        words, word_offsets = split_words(texts)
        hashes, codes = hash_words(words)
        word_slots = (
            _NUM_FEATURES - 1 - (hashes % np.uint64(WORD_BUCKETS)).astype(np.int64)
        )
        metadata_slots = (
            _NUM_STRUCTURE_FEATURES + metadata.flatten().to_numpy() % METADATA_BUCKETS
        )
        row_starts = _NUM_FEATURES * np.arange(len(texts) + 1)
        flat_indices = [
            (row_starts[:-1, None] + np.arange(_NUM_STRUCTURE_FEATURES)).ravel(),
            row_starts[offsets_to_row_indices(list_offsets(metadata))] + metadata_slots,
            row_starts[offsets_to_row_indices(word_offsets)] + word_slots[codes],
        ]
        flat_indices, counts = np.unique(
            np.concatenate(flat_indices), return_counts=True
        )
        rows, slots = np.divmod(flat_indices, _NUM_FEATURES)

        is_word = slots >= _NUM_STRUCTURE_FEATURES + METADATA_BUCKETS
        values = np.sqrt(counts / np.where(is_word, np.diff(word_offsets)[rows], 1))
        values[slots < _NUM_STRUCTURE_FEATURES] = _structure_features(
            texts, words, codes, word_offsets
        ).ravel()
        return cls(
            slots.astype(np.int16),
            values.astype(np.float32),
            flat_indices.searchsorted(row_starts),
        )

    def rows(self, row_indices: np.ndarray) -> SparseFeatures:
        """Select the rows at the given indices."""
        lengths = np.diff(self.offsets)[row_indices]
        positions = concat_ranges(self.offsets[row_indices], lengths)
        return SparseFeatures(
            self.slots[positions], self.values[positions], lengths_to_offsets(lengths)
        )


@dataclass(frozen=True)
class QualityModel:
    """A fitted factorization machine. Its size is independent of the training data."""

    metadata: tuple[str, ...]
    centre: np.ndarray
    scale: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def score(self, documents: DataFrame) -> DataFrame:
        """Add ``score``, the predicted probability of label 1. Null and empty texts are scored too."""
        spark = documents.sparkSession
        broadcast_model = spark.sparkContext.broadcast(self)

        def predict_proba(texts: pa.Array, metadata: pa.ListArray) -> pa.Array:
            return pa.array(
                _sigmoid(
                    broadcast_model.value.margins(SparseFeatures.of(texts, metadata))
                )
            )

        score_udf = make_arrow_udf(spark, predict_proba, "double")
        return documents.withColumn("score", score_udf(*_input_columns(self.metadata)))

    def margins(self, features: SparseFeatures) -> np.ndarray:
        """Return the log odds for each row."""
        return self._forward(self.standardized(features))[0]

    def standardized(self, features: SparseFeatures) -> SparseFeatures:
        """Standardize the feature values and clip outliers."""
        values = (features.values - self.centre[features.slots]) / self.scale[
            features.slots
        ]
        return replace(features, values=values.clip(-4, 4))

    def gradients(
        self, features: SparseFeatures, labels: np.ndarray
    ) -> list[np.ndarray]:
        """Return the gradients of the mean log loss with respect to the bias, weights and factors."""
        features = self.standardized(features)
        margins, terms, sums = self._forward(features)
        errors = (_sigmoid(margins) - labels) / len(labels)
        row_indices = offsets_to_row_indices(features.offsets)
        weighted_errors = errors[row_indices] * features.values
        factor_grads = [
            np.bincount(features.slots, x, _NUM_FEATURES)
            for x in weighted_errors * (sums[:, row_indices] - terms)
        ]
        weight_grads = np.bincount(features.slots, weighted_errors, _NUM_FEATURES)
        return [errors.sum(keepdims=True), weight_grads, np.array(factor_grads)]

    def _forward(
        self, features: SparseFeatures
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the margins, the latent vectors scaled by feature value, and their per-row sums."""
        starts = features.offsets[:-1]
        terms = self.factors.take(features.slots, axis=1) * features.values
        sums = np.add.reduceat(terms, starts, axis=1)
        sum_of_squares = np.add.reduceat((terms * terms).sum(axis=0), starts)
        linear = np.add.reduceat(self.weights[features.slots] * features.values, starts)
        return (
            self.bias + linear + ((sums * sums).sum(axis=0) - sum_of_squares) / 2,
            terms,
            sums,
        )


def fit_classifier(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> QualityModel:
    """Train on the documents that have a ``label`` of 0 or 1, joined on ``doc_id``.

    Null ids and other label values are ignored, and labels for duplicate ids are averaged. With no
    labels, every score is 0.5. With a single class, all scores are biased towards that class.
    """
    features, targets = _collect_training_sample(documents, labels, config)
    centre = np.zeros(_NUM_FEATURES)
    scale = np.ones(_NUM_FEATURES)
    parameters = [
        np.zeros(1),
        np.zeros(_NUM_FEATURES),
        np.zeros((config.rank, _NUM_FEATURES)),
    ]
    model = QualityModel(config.metadata, centre, scale, *parameters)
    if not len(targets):
        return model

    structure_values = features.values[
        features.slots < _NUM_STRUCTURE_FEATURES
    ].reshape(-1, _NUM_STRUCTURE_FEATURES)
    centre[:_NUM_STRUCTURE_FEATURES] = structure_values.mean(axis=0)
    scale[:_NUM_STRUCTURE_FEATURES] = np.maximum(structure_values.std(axis=0), 0.05)
    rng = np.random.default_rng(config.seed)
    model.factors[:] = rng.normal(0, 0.01, model.factors.shape)

    # Mini-batch SGD with momentum and cosine learning rate decay to zero.
    velocities = [np.zeros_like(parameter) for parameter in parameters]
    penalties = (0, config.penalty, config.penalty)
    for step in range(config.steps):
        batch = rng.integers(len(targets), size=config.batch_size)
        gradients = model.gradients(features.rows(batch), targets[batch])
        learning_rate = config.learning_rate * math.cos(
            math.pi / 2 * step / config.steps
        )
        for parameter, gradient, velocity, decay in zip(
            parameters, gradients, velocities, penalties
        ):
            velocity *= 0.9
            velocity += gradient + decay * parameter
            parameter -= learning_rate * velocity
    return model


def _collect_training_sample(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig
) -> tuple[SparseFeatures, np.ndarray]:
    """Collect the sampled features and labels in an order that is independent of partitioning."""

    def extract_features(texts: pa.Array, metadata: pa.ListArray) -> pa.Array:
        features = SparseFeatures.of(texts, metadata)
        columns = [
            to_list_array(features.slots, features.offsets),
            to_list_array(features.values, features.offsets),
        ]
        return pa.StructArray.from_arrays(columns, ["slots", "values"])

    def sample(df: DataFrame, *tie_breakers: Column) -> DataFrame:
        return df.orderBy(xxhash64("doc_id"), *tie_breakers).limit(config.max_examples)

    valid_labels = project(labels, "doc_id", label="double(label)").filter(
        "label in (0, 1)"
    )
    matched_labels = valid_labels.join(
        documents.select("doc_id"), "doc_id", "left_semi"
    )
    sampled_labels = stored(
        sample(summarize(matched_labels, "doc_id", label="avg(label)"))
    )
    features_udf = make_arrow_udf(
        documents.sparkSession,
        extract_features,
        "struct<slots: array<short>, values: array<float>>",
    )
    inputs_df = documents.select("doc_id", *_input_columns(config.metadata))
    labelled_df = inputs_df.join(broadcast(sampled_labels), "doc_id")
    features_df = stored(
        labelled_df.select(
            "doc_id", "label", features_udf("text", "metadata").alias("x")
        )
    )
    table = sample(features_df, xxhash64("x")).select("label", "x.*").toArrow()
    slots = table["slots"].combine_chunks()
    values = table["values"].combine_chunks()
    flat_arrays = slots.flatten().to_numpy(), values.flatten().to_numpy()
    return SparseFeatures(*flat_arrays, list_offsets(slots)), table["label"].to_numpy()


def _input_columns(metadata: Sequence[str]) -> tuple[Column, Column]:
    hashes = ", ".join(
        f"xxhash64({k}, string({value}))" for k, value in enumerate(metadata)
    )
    metadata_col = expr(f"cast(array({hashes}) as array<bigint>)")
    return expr(CLEAN_TEXT_EXPR).alias("text"), metadata_col.alias("metadata")


def _structure_features(
    texts: pa.Array, words: pa.Array, codes: np.ndarray, word_offsets: np.ndarray
) -> np.ndarray:
    """Compute word count, word length, repetition and byte class features, one row per text."""
    data, offsets = get_string_buffers(texts)
    n_classes = len(_BYTE_CLASSES) + 1
    row_starts = np.arange(0, n_classes * len(texts), n_classes, dtype=np.int32)
    flat_indices = row_starts.repeat(np.diff(offsets)) + _BYTE_TO_CLASS[data]
    byte_counts = np.bincount(flat_indices, minlength=n_classes * len(texts)).reshape(
        -1, n_classes
    )[:, 1:]

    lines = pc.split_pattern(texts, "\n")
    line_codes = lines.flatten().dictionary_encode().indices.to_numpy()
    n_words = np.maximum(np.diff(word_offsets), 1)
    word_lengths = pc.binary_length(words).to_numpy()
    is_adjacent_duplicate = (
        np.diff(offsets_to_row_indices(word_offsets) << 32 | codes, prepend=-1) == 0
    )
    return np.column_stack(
        [
            np.log(n_words),
            np.log1p(row_sums(word_lengths, word_offsets) / n_words),
            row_sums(word_lengths <= 3, word_offsets) / n_words,
            row_sums(is_adjacent_duplicate, word_offsets) / n_words,
            _duplicate_ratio(codes, word_offsets),
            _duplicate_ratio(line_codes, list_offsets(lines)),
            np.sqrt(byte_counts / np.maximum(np.diff(offsets), 1)[:, None]),
        ]
    )


def _duplicate_ratio(codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the fraction of codes in each row that duplicate an earlier code in that row."""
    is_duplicate = (
        np.diff(np.sort(offsets_to_row_indices(offsets) << 32 | codes), prepend=-1) == 0
    )
    return row_sums(is_duplicate, offsets) / np.maximum(np.diff(offsets), 1)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))
