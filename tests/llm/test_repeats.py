"""Tests for duplicate substring removal against a brute-force sliding window count."""

from __future__ import annotations

import re
from collections import Counter
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from callsheet.llm import repeats
from callsheet.llm.suffixes import SortedStrings
from tests.llm.support import EDGE_CASE_TEXTS, make_documents_df, generate_prose
from tests.support import frame, collect_by_key, records


def assert_matches_brute_force(spark, texts, length):
    encoded_texts = [(text or "").encode() for text in texts]
    window_counts = Counter(
        text[start : start + length]
        for text in encoded_texts
        for start in range(len(text) - length + 1)
    )
    result = collect_by_key(
        repeats.remove_duplicate_substrings(make_documents_df(spark, texts), length),
        "doc_id",
    )
    assert len(result) == len(texts)
    for doc_id, text in enumerate(encoded_texts):
        removal_mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if window_counts[text[start : start + length]] > 1:
                removal_mask[start : start + length] = b"x" * length
        spans = [(span["start"], span["end"]) for span in result[doc_id]["repeats"]]
        assert spans == [run.span() for run in re.finditer(b"x+", removal_mask)]
        assert result[doc_id]["kept"] == bytes(
            b for b, is_removed in zip(text, removal_mask) if not is_removed
        )


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("\x00ab", max_size=20).map(str.encode), min_size=1, max_size=40)
)
def test_multikey_quicksort_sorts_strings_and_computes_lcp_array(strings):
    result = SortedStrings(strings)
    ordered = [strings[index] for index in result.order]
    assert ordered == sorted(strings)
    for previous, current, lcp in zip(ordered, ordered[1:], result.shared[1:]):
        assert lcp == max(
            n for n in range(len(previous) + 1) if current.startswith(previous[:n])
        )


def test_removes_only_duplicate_substrings_of_at_least_400_bytes(spark, monkeypatch):
    monkeypatch.setattr(repeats, "BUCKET_BYTES", 12_000)
    rng = Random(3)
    passage = generate_prose(rng, 90)
    duplicate = generate_prose(rng, 300)
    texts = [
        *EDGE_CASE_TEXTS,
        duplicate,
        duplicate,
        duplicate[:700] + "é" + duplicate[700:],
        generate_prose(rng, 30_000),
    ]
    texts += [
        generate_prose(rng, 50) + passage + generate_prose(rng, rng.randrange(50))
        for _ in range(40)
    ]
    for size in (399, 400, 401):
        shared = generate_prose(rng, 100)[:size]
        texts += [f"1{shared}2", f"3{shared}4"]
    text_to_split = generate_prose(rng, 100)
    texts += [
        "a" * 400,
        "b" * 401,
        "né " * 5000,
        text_to_split,
        text_to_split[:300],
        text_to_split[300:],
    ]
    texts += [f"é{passage[::-1]}é", f"©{passage[::-1]}è"]
    assert_matches_brute_force(spark, texts, 400)


@pytest.mark.parametrize(("length", "ranges"), [(8, 99), (14, 3), (27, 99), (50, 2)])
def test_matches_across_bucket_boundaries_are_exact(spark, monkeypatch, length, ranges):
    monkeypatch.setattr(repeats, "BUCKET_BYTES", 2500)
    monkeypatch.setattr(repeats, "MAX_RANGES", ranges)
    rng = Random(length)
    fragments = ["a", "b", "\x00", "cdefghijklm"][: 3 + (length > 8)]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(150)]
    assert_matches_brute_force(spark, texts, length)


def test_handles_duplicate_and_null_ids_and_column_name_collisions(spark):
    text_a, text_b, text_c = (generate_prose(Random(seed), 100) for seed in range(3))
    rows = [
        (1, text_a, 0),
        (1, text_a, 1),
        (1, text_b, 2),
        (None, text_c, 3),
        (None, None, 4),
    ]
    documents_df = frame(spark, "doc_id bigint, text string, start bigint", rows)
    result_df = repeats.remove_duplicate_substrings(
        documents_df.selectExpr("*", "1 kept", "2 document", "3 found")
    )
    deduplicated_texts = [
        row["kept"].decode() for row in records(result_df.orderBy("start"))
    ]
    assert deduplicated_texts == ["", "", text_b, text_c, ""]
