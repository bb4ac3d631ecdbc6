"""Tests for the Katz backoff model against a recursive reference whose probabilities sum to 1."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from functools import cache
from random import Random

import pyarrow.parquet as pq
import pytest

from callsheet.llm import katz_scoring, ngrams, packets, queries
from callsheet.llm.frames import stored
from callsheet.llm.katz import KatzModel, good_turing_discounts
from callsheet.llm.katz_scoring import score_texts
from tests.llm.support import (
    CONTENT_WORDS,
    EDGE_CASE_TEXTS,
    make_documents_df,
    lower_ascii,
    split_words,
)
from tests.support import frame, collect_by_key

BEFORE, END = " before", " end"


class ReferenceKatzModel:
    """Textbook implementation of Katz backoff in pure Python."""

    def __init__(self, texts, order, min_count):
        self.order = order
        grams = [gram for text in texts for gram in self.grams(text)]
        orders = range(order + 1)
        self.counts = Counter(gram[-n:] for gram in grams for n in orders[1:])
        counts_of_counts = [
            Counter(c for gram, c in self.counts.items() if len(gram) == n)
            for n in orders
        ]
        discounts = list(map(good_turing_discounts, counts_of_counts))
        self.seen = Counter()
        self.kept = defaultdict(dict)
        for gram, count in self.counts.items():
            self.seen[gram[:-1]] += count
            if count >= min_count or len(gram) == 1:
                self.kept[gram[:-1]][gram[-1]] = (
                    count * discounts[len(gram)][min(count, 6)]
                )
        self.weights = cache(self.weights)

    def grams(self, text):
        tokens = [BEFORE] * (self.order - 1) + split_words(lower_ascii(text)) + [END]
        return list(zip(*(tokens[shift:] for shift in range(self.order))))

    def weights(self, context):
        discounted_total = sum(self.kept[context].values())
        total = self.seen[context] + (discounted_total >= self.seen[context])
        lower_order_mass = (
            sum(self.chance(context[1:], word) for word in self.kept[context])
            if context
            else 0
        )
        return total, (1 - discounted_total / total) / (1 - lower_order_mass)

    def chance(self, context, word):
        total, backoff = self.weights(context)
        if word in self.kept[context]:
            return self.kept[context][word] / total
        return backoff * (self.chance(context[1:], word) if context else 1)


def generate_zipf_texts(rng, count):
    weights = [1 / rank for rank in range(1, len(CONTENT_WORDS) + 1)]
    sizes = rng.choices(range(60), k=count)
    return [" ".join(rng.choices(CONTENT_WORDS, weights, k=size)) for size in sizes]


def test_good_turing_discounts_match_known_values():
    discounts = good_turing_discounts({1: 120, 2: 40, 3: 20, 4: 30, 5: 4, 6: 2})
    assert discounts == pytest.approx([1, 17 / 27, 13 / 18, 1, 2 / 27, 5 / 9, 1])
    assert good_turing_discounts({}) == good_turing_discounts({2: 5}) == [1] * 7


@pytest.mark.parametrize(
    ("order", "min_count", "fanout"), [(2, 1, 2), (3, 2, 99), (4, 1, 3)]
)
def test_scores_match_reference_model(
    spark, tmp_path, monkeypatch, order, min_count, fanout
):
    monkeypatch.setattr(packets, "MAX_FANOUT", fanout)
    monkeypatch.setattr(ngrams, "MAX_FREQUENT_WORDS", 40)
    monkeypatch.setattr(ngrams, "NGRAMS_PER_SHARD", 3000)
    monkeypatch.setattr(katz_scoring, "shuffle_width", lambda _: 9)
    rng = Random(order)
    train_texts = [
        *generate_zipf_texts(rng, 150),
        *EDGE_CASE_TEXTS,
        "Again again " * 1000,
        *["one hot line"] * 99,
    ]
    texts = [
        *train_texts,
        *generate_zipf_texts(rng, 40),
        "never seen AGAIN again again words",
    ]
    model = KatzModel.fit(
        make_documents_df(spark, train_texts), tmp_path, order, min_count
    )
    documents_df = make_documents_df(spark, texts).selectExpr(
        "*", "1 as key", "2 as score"
    )
    result = collect_by_key(score_texts(model, documents_df), "doc_id")

    reference = ReferenceKatzModel(train_texts, order, min_count)
    smoothed_total = reference.seen[()] + len(reference.kept[()]) + 1
    for doc_id, grams in enumerate(map(reference.grams, texts)):
        counts = [reference.counts[gram[-1:]] for gram in grams]
        assert result[doc_id] == {
            "doc_id": doc_id,
            "n_tokens": len(grams),
            "n_known": sum(map(bool, counts)),
            "base_score": pytest.approx(
                sum(math.log10((c + 1) / smoothed_total) for c in counts)
            ),
            "score": pytest.approx(
                sum(math.log10(reference.chance(g[:-1], g[-1])) for g in grams)
            ),
        }
    for context in rng.sample(sorted(reference.kept), 30):
        probabilities = (
            reference.chance(context, word)
            for word in [*reference.kept[()], " unknown"]
        )
        assert math.fsum(probabilities) == pytest.approx(1, abs=1e-12)


def test_language_model_query_keeps_singleton_ngrams(spark, tmp_path):
    texts = generate_zipf_texts(Random(6), 200)
    make_documents_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    result = collect_by_key(
        queries.language_model_scores(spark, str(tmp_path)), "doc_id"
    )

    train_texts = [
        text for doc_id, text in enumerate(texts) if not result[doc_id]["held_out"]
    ]
    assert 0 < len(train_texts) < len(texts)
    reference = ReferenceKatzModel(train_texts, order=3, min_count=1)
    for doc_id, grams in enumerate(map(reference.grams, texts)):
        expected = sum(
            math.log10(reference.chance(gram[:-1], gram[-1])) for gram in grams
        )
        assert result[doc_id]["score"] == pytest.approx(expected)


def test_saved_model_row_count_is_close_to_highest_order_ngram_count(spark, tmp_path):
    rng = Random(7)
    words = [*(f"word{number}" for number in range(1500)), *["the", "of"] * 40]
    texts = [" ".join(rng.choices(words, k=100)) for _ in range(230)]
    KatzModel.fit(make_documents_df(spark, texts[:200]), tmp_path)
    reference = ReferenceKatzModel(texts[:200], order=3, min_count=1)
    rows_written = sum(
        pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet")
    )
    assert rows_written < 1.3 * sum(len(gram) == 3 for gram in reference.counts)

    model = KatzModel(spark, tmp_path)
    result = collect_by_key(
        score_texts(model, make_documents_df(spark, texts)), "doc_id"
    )
    for doc_id, grams in enumerate(map(reference.grams, texts)):
        expected = sum(
            math.log10(reference.chance(gram[:-1], gram[-1])) for gram in grams
        )
        assert result[doc_id]["score"] == pytest.approx(expected, abs=1e-7)
    for n in (2, 3):
        grams = [gram for gram in reference.counts if len(gram) == n]
        assert model.ngrams(n).count() == len(grams)
        backoff_weights = sorted(
            reference.weights(context)[1] for context in {gram[:-1] for gram in grams}
        )
        assert sorted(
            row.backoff for row in model.contexts(n).collect()
        ) == pytest.approx(backoff_weights)


def test_large_model_shuffles_half_its_rows_per_pass(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(ngrams, "MAX_FREQUENT_WORDS", 80)
    texts = [*generate_zipf_texts(Random(8), 150), *EDGE_CASE_TEXTS]
    model = KatzModel.fit(make_documents_df(spark, texts[:120]), tmp_path)
    monkeypatch.setattr(katz_scoring, "ROWS_PER_SHARD", 500)
    materialized_dfs = []

    def spy_stored(sums_df):
        materialized_dfs.append(stored(sums_df))
        return materialized_dfs[-1]

    monkeypatch.setattr(katz_scoring, "stored", spy_stored)
    result = collect_by_key(
        score_texts(model, make_documents_df(spark, texts)), "doc_id"
    )

    reference = ReferenceKatzModel(texts[:120], order=3, min_count=1)
    for doc_id, grams in enumerate(map(reference.grams, texts)):
        expected = sum(
            math.log10(reference.chance(gram[:-1], gram[-1])) for gram in grams
        )
        assert result[doc_id]["score"] == pytest.approx(expected, abs=1e-7)
        assert result[doc_id]["n_tokens"] == len(grams)
        assert result[doc_id]["n_known"] == sum(
            gram[-1:] in reference.counts for gram in grams
        )
    (first_pass_df,) = materialized_dfs
    n_tokens = sum(row["n_tokens"] for row in result.values())
    assert 0.3 < first_pass_df.selectExpr("sum(n_tokens)").first()[0] / n_tokens < 0.7


def test_loaded_model_sums_scores_for_duplicate_ids(spark, tmp_path):
    KatzModel.fit(make_documents_df(spark, ["a b a b", "a b c"]), tmp_path)
    documents_df = frame(
        spark, "doc_id bigint, text string", [(id_, "a b") for id_ in (-1, 2, 2, None)]
    )
    result = collect_by_key(
        score_texts(KatzModel(spark, tmp_path), documents_df), "doc_id"
    )
    assert (
        result[2]["score"] == 2 * result[-1]["score"] == 2 * result[None]["score"] < 0
    )


def test_empty_training_set_treats_all_tokens_as_out_of_vocabulary(spark, tmp_path):
    model = KatzModel.fit(make_documents_df(spark, []), tmp_path)
    (row,) = score_texts(
        model, make_documents_df(spark, ["a b"]), unseen_words=100
    ).collect()
    assert (row.n_tokens, row.n_known, row.base_score, row.score) == (3, 0, 0, -6)
