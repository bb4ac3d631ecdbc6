"""Tests for block-max WAND against exhaustive scoring, and for detecting injected benchmark items."""

from __future__ import annotations

import math
from collections import Counter
from random import Random

import numpy as np
import pytest

from callsheet.llm import decontamination
from callsheet.llm.bm25 import FULL_SCORE, BlockMaxIndex, compute_impacts
from callsheet.llm.decontamination import to_completion_items, detect_contamination
from tests.llm.support import EDGE_CASE_TEXTS, make_documents_df, generate_prose
from tests.support import frame, collect_by_key


@pytest.mark.parametrize("threshold", [1, 150, 300, 10_000])
def test_wand_returns_exactly_the_entries_meeting_threshold(threshold):
    rng = np.random.default_rng(threshold)
    weights = rng.integers(1, 100, (60, 100)) * (rng.random((60, 100)) < 0.15)
    query_terms = rng.random((200, 60)) < 0.2
    index = BlockMaxIndex(*weights.nonzero(), weights[weights > 0])
    hits = index.search(*np.tile(query_terms.nonzero(), 2), threshold)
    scores = query_terms @ weights
    is_hit = scores >= threshold
    assert sorted(zip(*hits)) == list(zip(*is_hit.nonzero(), scores[is_hit]))


@pytest.mark.parametrize("threshold", [60, 200, 500])
def test_skipping_posting_lists_of_common_terms_preserves_all_hits(threshold):
    rng = np.random.default_rng(threshold)
    ranks = np.arange(1, 301)
    weights = ranks[:, None] * (rng.random((300, 200)) < 4 / ranks[:, None])
    query_terms = rng.random((400, 300)) < 8 / ranks
    index = BlockMaxIndex(*weights.nonzero(), weights[weights > 0])
    scores = query_terms @ weights
    is_hit = scores >= threshold
    expected = list(zip(*is_hit.nonzero(), scores[is_hit]))
    assert (
        sorted(zip(*index.search(*query_terms.nonzero(), threshold))) == expected != []
    )


def test_impacts_are_normalized_bm25_weights(spark):
    entries = [["a", "b", "b"], ["a", "c"], ["a", "b", "d", "e"]]
    entries_df = frame(
        spark, "entry bigint, words string", enumerate(map(" ".join, entries))
    )
    impacts = collect_by_key(
        compute_impacts(entries_df.selectExpr("entry", "split(words, ' ') as words")),
        "entry",
        "term",
    )
    for entry, words in enumerate(entries):
        weights = {}
        for term, term_freq in Counter(words).items():
            doc_freq = sum(term in other for other in entries)
            idf = math.log(1 + (3 - doc_freq + 0.5) / (doc_freq + 0.5))
            weights[term] = (
                idf
                * term_freq
                * 2.2
                / (term_freq + 1.2 * (0.25 + 0.75 * len(words) / 3))
            )
        for term, weight in weights.items():
            normalized_weight = weight / sum(weights.values())
            assert impacts[entry, term]["impact"] / FULL_SCORE == pytest.approx(
                normalized_weight, abs=1e-5
            )


@pytest.mark.parametrize("index_words", [1_000_000, 900])
def test_detects_injected_items_without_false_positives(
    spark, monkeypatch, index_words
):
    monkeypatch.setattr(decontamination, "MAX_INDEX_WORDS", index_words)
    rng = Random(12)
    items = [
        (n, generate_prose(rng, 25), generate_prose(rng, 1 + n % 2 * 14))
        for n in range(40)
    ]
    items += [
        (40, generate_prose(rng, 300), None),
        (41, "the of", "and"),
        (None, None, None),
        items[1],
    ]
    item_texts = [f"{question} {answer or ''}" for _, question, answer in items]
    edited = item_texts[5].split()
    shuffled = item_texts[7].split()
    edited[9] = edited[22] = "changed"
    rng.shuffle(shuffled)
    overlaps_by_snippet = {
        item_texts[0]: {"0": (1, 1)},
        item_texts[1].upper().replace(" ", "!,\n "): {"1": (1, 1)},
        f"{item_texts[2]} {item_texts[3]} {item_texts[2]}": {"2": (1, 1), "3": (1, 1)},
        " ".join(edited): {"5": (23 / 25, 1)},
        items[9][1]: {"9": (1, 0)},
        items[11][2]: {"11": (0, 1)},
        item_texts[40]: {"40": (1, None)},
        " ".join(shuffled): {},
        " ".join(item_texts[13].split()[:6]): {},
        item_texts[41]: {},
    }
    texts = [
        f"{generate_prose(rng, 17 * n)} x {snippet} x {generate_prose(rng, 9)}"
        for n, snippet in enumerate(overlaps_by_snippet)
    ]
    texts += [
        f"{generate_prose(rng, 40_000)} {item_texts[20]}",
        *EDGE_CASE_TEXTS,
        generate_prose(rng, 3000),
    ]
    expected = [
        *overlaps_by_snippet.values(),
        {"20": (1, 1)},
        *[{}] * (len(EDGE_CASE_TEXTS) + 1),
    ]

    benchmark_df = frame(spark, "item_id bigint, question string, answer string", items)
    documents_df = make_documents_df(spark, texts).selectExpr(
        "*", "1 as leaks", "2 as document"
    )
    for doc_id, row in collect_by_key(
        detect_contamination(documents_df, benchmark_df), "doc_id"
    ).items():
        overlaps = {
            leak["item_id"]: (leak["question_overlap"], leak["answer_overlap"])
            for leak in row["leaks"]
        }
        assert overlaps == expected[doc_id]
        assert row["contaminated"] == bool(overlaps)
        assert len(overlaps) == len(row["leaks"])


@pytest.mark.parametrize("index_words", [1_000_000, 200])
def test_detects_long_excerpt_at_any_offset_in_item(spark, monkeypatch, index_words):
    monkeypatch.setattr(decontamination, "MAX_INDEX_WORDS", index_words)
    rng = Random(13)
    items = {
        size: [f"w{size}n{position}" for position in range(size)] for size in (59, 300)
    }
    excerpts = [(59, 13, 34), (300, 61, 178)]
    excerpts += [
        (size, start, n)
        for size in items
        for n in (12, 13)
        for start in range(size - n + 1)
    ]
    snippets = [" ".join(items[size][start : start + n]) for size, start, n in excerpts]
    texts = [
        f"{generate_prose(rng, n % 70)} {snippet} {generate_prose(rng, n % 3)}"
        for n, snippet in enumerate(snippets)
    ]
    expected = [[str(size)] if n >= 13 else [] for size, _, n in excerpts]
    # A run of matching words must not span document boundaries.
    texts += [" ".join(items[300][:7]), " ".join(items[300][7:14])]
    expected += [[], []]

    rows = [(size, " ".join(words)) for size, words in items.items()]
    benchmark_df = to_completion_items(
        frame(spark, "item_id bigint, text string", rows)
    )
    result = collect_by_key(
        detect_contamination(make_documents_df(spark, texts), benchmark_df), "doc_id"
    )
    assert [
        [leak["item_id"] for leak in result[n]["leaks"]] for n in range(len(texts))
    ] == expected
    assert result[0]["leaks"][0] == {
        "item_id": "59",
        "score": pytest.approx(17 / 29, abs=1e-4),
        "question_overlap": 17 / 30,
        "answer_overlap": 17 / 29,
    }


def test_detects_items_in_scripts_without_spaces(spark):
    # Synthetic text made of random CJK ideographs.
    text = "".join(map(chr, Random(5).choices(range(0x4E00, 0x5000), k=600)))
    item = (1, text[100:130], text[130:145])
    benchmark_df = frame(
        spark, "item_id bigint, question string, answer string", [item]
    )
    result = collect_by_key(
        detect_contamination(
            make_documents_df(spark, [text[:300], text[300:]]), benchmark_df
        ),
        "doc_id",
    )
    assert [result[doc_id]["contaminated"] for doc_id in (0, 1)] == [True, False]


def test_to_completion_items_splits_text_into_question_and_answer(spark):
    items_df = frame(
        spark, "item_id bigint, text string", [(1, "a b\nc d e"), (2, None)]
    )
    result = collect_by_key(to_completion_items(items_df), "item_id")
    assert [tuple(row.values()) for row in result.values()] == [
        (1, "a b c", "d e"),
        (2, "", ""),
    ]
