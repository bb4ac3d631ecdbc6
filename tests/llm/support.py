"""Test helpers for building small synthetic corpora and locating tokenizer files."""

from __future__ import annotations

import os
import re
from collections.abc import Iterable
from itertools import product
from pathlib import Path
from random import Random

from pyspark.sql import DataFrame, SparkSession

from tests.support import frame

FUNCTION_WORDS = "the of and to a in is that it for".split()
CONTENT_WORDS = list(
    map("".join, product("ba de fi go ku la me ni po ru sa ti".split(), repeat=3))
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "Ünï\u00a0cödé 漢字 😀\x00",
    "one\n\none\r\none\n",
]


def get_tokenizer_path(name: str = "word_bpe_49k.json") -> Path:
    """Return the path of a public tokenizer file in ``TOKENIZER_DIR``."""
    return Path(os.environ["TOKENIZER_DIR"]) / name


def generate_prose(rng: Random, n_words: int) -> str:
    """Generate synthetic text in which about 30% of the words are English function words."""
    word_pools = rng.choices([FUNCTION_WORDS, CONTENT_WORDS], [3, 7], k=n_words)
    return " ".join(map(rng.choice, word_pools))


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs from 0, in at most two partitions."""
    return frame(spark, "doc_id bigint, text string", enumerate(texts)).coalesce(2)


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    """Lowercase only the ASCII letters A-Z."""
    return (text or "").encode().lower().decode()
