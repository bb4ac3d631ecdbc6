"""Tests for the quality rules against a Python reference, and for held-out classifier accuracy."""

from __future__ import annotations

import math
import re
from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from callsheet.llm.classifier import SparseFeatures, TrainingConfig, fit_classifier
from callsheet.llm.quality_rules import check_quality, jensen_shannon_distance
from tests.llm.support import (
    CONTENT_WORDS,
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_prose,
    split_words,
)
from tests.support import get_executed_plan, frame, collect_by_key, records

SCHEMA = "doc_id bigint, text string, lang string"


def generate_junk_text(rng):
    """Generate low-quality text: all caps, symbols, a table, numbers or a bare word list."""
    words = rng.choices(CONTENT_WORDS, k=rng.randint(200, 300))
    numbers = [str(rng.getrandbits(16)) for _ in words]
    variants = [
        " ".join(words).upper(),
        "$$$ ".join(words),
        " | ".join(words),
        " ".join(numbers),
    ]
    return rng.choice([*variants, " ".join(words)])


def base_measures(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    windows = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    window_counts = Counter(windows)
    repeated_positions = {
        start + k
        for start, window in enumerate(windows)
        if window_counts[window] > 1
        for k in range(5)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 10
        or 100 * len(repeated_positions) > 20 * len(words),
    }


def test_base_measures_match_python_reference(spark):
    rng = Random(8)
    fragments = ["a ", "b ", "a\n", "#|", "\r\n", "😀\t", "\x0b", "\u00a0"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(200))) for _ in range(60)]
    texts += [
        *EDGE_CASE_TEXTS,
        "w " * 6,
        "w " * 30_000,
        generate_prose(rng, 30_000),
        "x" * 100_000,
    ]
    texts += [f"1 2 3 4 5 {' '.join(CONTENT_WORDS[:n])} 1 2 3 4 5" for n in (39, 40)]
    documents_df = make_documents_df(spark, texts).selectExpr(
        "*", "'en' as lang", "1 as words", "2 as kept"
    )
    result = collect_by_key(check_quality(documents_df), "doc_id")
    for doc_id, expected in enumerate(map(base_measures, texts)):
        assert expected.items() <= result[doc_id].items()
        assert not (expected["base_failed"] and result[doc_id]["kept"])


def test_jensen_shannon_distance_matches_known_values(spark):
    cases = [
        ("array(2, 2)", ".5D, .5D"),
        ("array(4, 0)", "0D, 1D"),
        ("array(4, 0)", ".5D, .5D"),
    ]
    distances = [
        jensen_shannon_distance(counts, "4", f"array({probabilities})")
        for counts, probabilities in cases
    ]
    partial_overlap_distance = math.sqrt(1.5 - 0.75 * math.log2(3))
    assert spark.range(1).selectExpr(*distances).first() == pytest.approx(
        (0, 1, partial_overlap_distance)
    )


@pytest.mark.parametrize("with_trusted_corpus", [False, True])
def test_divergence_rejects_junk_and_keeps_prose_and_short_texts(
    spark, with_trusted_corpus
):
    rng = Random(9)
    good_rows = [(generate_prose(rng, rng.randint(12, 600)), "en") for _ in range(80)]
    latin_to_cyrillic = str.maketrans("abdefghiklmnoprstu", "абдефгхиклмнопрсту")
    good_rows += [
        (text.translate(latin_to_cyrillic), "ru") for text, _ in good_rows[:30]
    ]
    good_rows += [
        (good_rows[0][0], None),
        (generate_junk_text(rng), "rare"),
        ("A B C D E F G H I J K L", "en"),
    ]
    bad_rows = [(generate_junk_text(rng), "en") for _ in range(15)] + [
        (generate_prose(rng, 500), "ru")
    ]
    documents_df = frame(
        spark,
        SCHEMA,
        [(doc_id, *row) for doc_id, row in enumerate(good_rows + bad_rows)],
    )
    checked_df = check_quality(
        documents_df,
        documents_df.filter("doc_id < 110") if with_trusted_corpus else None,
    )
    assert {row["doc_id"] for row in records(checked_df) if row["kept"]} == set(
        range(len(good_rows))
    )
    assert not re.search("Python|Arrow", get_executed_plan(checked_df))


@pytest.fixture(scope="module")
def fitted(spark):
    rng = Random(10)
    labels = [int(rng.random() < 0.7) for _ in range(400)]
    texts = [
        (
            generate_prose(rng, rng.randint(100, 400))
            if is_good
            else generate_junk_text(rng)
        )
        for is_good in labels
    ]
    documents_df = make_documents_df(spark, texts + EDGE_CASE_TEXTS).selectExpr(
        "*", "doc_id % 3 as shelf", "9 as label"
    )
    label_rows = [
        *enumerate(labels[:300]),
        (0, labels[0]),
        (None, 1),
        (301, None),
        (302, 7),
        (9999, 0),
    ]
    config = TrainingConfig(metadata=("shelf",), max_examples=250)
    model = fit_classifier(
        documents_df, frame(spark, "doc_id bigint, label bigint", label_rows), config
    )
    return model, documents_df, labels


def test_classifier_is_accurate_on_held_out_documents(fitted):
    model, documents_df, labels = fitted
    scores = {
        doc_id: row["score"]
        for doc_id, row in collect_by_key(model.score(documents_df), "doc_id").items()
    }
    assert (
        sum((scores[doc_id] >= 0.3) == labels[doc_id] for doc_id in range(300, 400))
        >= 98
    )
    assert all(0 <= score <= 1 for score in scores.values())
    repartitioned_result = collect_by_key(
        model.score(documents_df.repartition(3)), "doc_id"
    )
    assert {
        doc_id: row["score"] for doc_id, row in repartitioned_result.items()
    } == scores


def test_linear_time_score_matches_explicit_pairwise_sum(fitted):
    model, *_ = fitted
    features = SparseFeatures.of(
        pa.array([generate_prose(Random(11), 40)]), pa.array([[17]])
    )
    x = dict(zip(features.slots, model.standardized(features).values))
    latent_vectors = model.factors.T
    pairwise_term = sum(
        latent_vectors[i] @ latent_vectors[j] * x[i] * x[j]
        for i, j in combinations(x, 2)
    )
    assert abs(pairwise_term) > 1e-6
    linear_term = sum(
        model.weights[feature_index] * value for feature_index, value in x.items()
    )
    assert model.margins(features) == pytest.approx(
        model.bias + linear_term + pairwise_term, rel=1e-9
    )


def test_gradients_match_finite_differences(fitted):
    model, *_ = fitted
    features = SparseFeatures.of(pa.array(["a B c $ a"]), pa.array([[17]]))
    gradients = model.gradients(features, np.zeros(1))
    for parameter, gradient in zip(
        (model.bias, model.weights, model.factors), gradients
    ):
        original_value, losses = parameter.flat[0], []
        for step in (1e-6, -1e-6, 0):
            parameter.flat[0] = original_value + step
            losses.append(np.logaddexp(0, model.margins(features))[0])
        assert gradient.flat[0] == pytest.approx(
            (losses[0] - losses[1]) / 2e-6, rel=1e-4
        )


def test_scores_default_to_one_half_without_labels(spark):
    documents_df = make_documents_df(spark, EDGE_CASE_TEXTS)
    model = fit_classifier(
        documents_df, frame(spark, "doc_id bigint, label bigint", [])
    )
    assert {row["score"] for row in records(model.score(documents_df))} == {0.5}
