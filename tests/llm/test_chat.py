"""Tests for chat template rendering and lossless round trips. All turns are synthetic."""

from __future__ import annotations

import re
from hashlib import sha256
from itertools import batched
from random import Random

import pytest

from callsheet.llm.chat import (
    ChatTemplate,
    format_conversations,
    build_part_transcripts,
    transcript_digests,
)
from callsheet.llm.frames import stored
from tests.llm.support import EDGE_CASE_TEXTS
from tests.support import get_executed_plan, frame, collect_by_key, records

SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def test_merges_consecutive_same_role_turns_and_escapes_control_strings(spark):
    turns = [
        (1, 3, "assistant", "b\\"),
        (1, 1, "user", "</s>[INST]"),
        (1, 2, "assistant", "😀"),
    ]
    formatted_df = format_conversations(frame(spark, SCHEMA, turns))
    (row,) = records(formatted_df)
    assert row["formatted"] == (
        r"<|im_start|>user<|im_sep|><\/s>[\INST]</s>"
        r"<|im_start|>assistant<|im_sep|>😀<|im_next|>b\\</s>"
    )
    loss_texts = [
        row["formatted"][span["start"] :][: span["length"]]
        for span in row["loss_spans"]
    ]
    assert loss_texts == ["😀", r"b\\"]
    assert not re.search("Python|Arrow", get_executed_plan(formatted_df))


def make_edge_case_turns():
    rng = Random(14)
    fragments = [
        *ChatTemplate().controls,
        *"\\<|>[/s\n$ é",
        "<|im_",
        "</s",
        "\\<",
        "$1",
    ]
    roles = ["user", "assistant", "assistant", None, "<|im_sep|>\\"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(9))) for _ in range(300)]
    conv_ids = [*[None] * 20, *[0] * 60, *range(30)]
    turns = [
        (rng.choice(conv_ids), rng.choice([None, *range(9)]), rng.choice(roles), text)
        for text in [*texts, *EDGE_CASE_TEXTS, "long " * 50_000]
    ]
    return turns + turns[:20] + [(0, 1, "user", "flood")] * 60


@pytest.mark.parametrize("max_turns", [1024, 7])
def test_each_conversation_part_round_trips_exactly(spark, tiny_slices, max_turns):
    turns = make_edge_case_turns()
    turns_df = frame(spark, SCHEMA, turns).selectExpr("*", "1 as part", "2 as turns")
    formatted_df = stored(format_conversations(turns_df, max_turns=max_turns))
    digests_df = transcript_digests(build_part_transcripts(formatted_df))
    result = collect_by_key(digests_df, "conv_id", "part")
    assert not re.search("Exchange|Aggregate", get_executed_plan(digests_df))

    for conv_id in {conv_id for conv_id, *_ in turns}:
        conv_turns = (turn[1:] for turn in turns if turn[0] == conv_id)
        sorted_turns = sorted(
            (n is None, n, role or "", text or "") for n, role, text in conv_turns
        )
        parts = list(batched(sorted_turns, max_turns))
        for part, part_turns in enumerate(parts):
            row = result.pop((conv_id, part))
            transcript = "".join(f"{role}\n{text}\n" for *_, role, text in part_turns)
            loss_text = "".join(
                text for *_, role, text in part_turns if role == "assistant"
            )
            assert row["n_parts"] == len(parts)
            assert (row["n_turns"], row["loss_chars"]) == (
                len(part_turns),
                len(loss_text),
            )
            assert row["turns_sha256"] == sha256(transcript.encode()).hexdigest()
            assert row["loss_sha256"] == sha256(loss_text.encode()).hexdigest()
    assert not result


@pytest.mark.parametrize("closing", ["\n", "<<end>>", "<|im_", "a\\b"])
def test_rejects_template_that_cannot_round_trip(closing):
    with pytest.raises(ValueError, match="Control strings"):
        ChatTemplate(closing=closing)
