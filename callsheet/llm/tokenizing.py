"""Tokenizer file loading, and a caching encoder that tokenizes each distinct word only once."""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession

from callsheet.llm.arrays import to_list_array, list_offsets, get_string_buffers

MAX_TOKENIZER_BYTES = 64 << 20
# Maximum bytes of text whose token ids each worker caches.
MEMO_BYTES = 16 << 20

# A new word piece starts at any of these characters when it follows a letter.
_SEPARATORS = " \n.,"
# Tokenizer steps and patterns that never produce a token spanning such a boundary.
_LOCAL_STEPS = {"Sequence", "NFC", "NFD", "Lowercase", "Replace", "Split", "ByteLevel"}
_LOCAL_PATTERNS = {r"\s+", r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"}

_IS_SEPARATOR = np.isin(np.arange(256), list(_SEPARATORS.encode()))
_IS_LETTER = np.array([bytes([code]).isalpha() for code in range(256)])
# UTF-8 continuation bytes of the Latin-1 letters whose lead byte is 0xC3.
_ENDS_LATIN_LETTER = np.array(
    [0x80 <= code < 0xC0 and chr(code + 0x40).isalpha() for code in range(256)]
)


def broadcast_tokenizer(spark: SparkSession, file: str | Path) -> Broadcast[str]:
    """Broadcast the contents of a byte-level BPE file from the tokenizers library.

    Tokenizers whose tokens may span words are rejected, since they cannot encode word by word.
    """
    if Path(file).stat().st_size > MAX_TOKENIZER_BYTES:
        raise ValueError(f"{file} is too large for a tokenizer file.")
    content = Path(file).read_text(encoding="utf-8")
    if not _supports_wordwise_encoding(json.loads(content)):
        raise ValueError(
            f"{file} is not a byte-level BPE that splits texts into words."
        )
    return spark.sparkContext.broadcast(content)


class CachingWordEncoder:
    """Encoder that splits texts into word pieces and keeps their token ids in an LRU cache."""

    def __init__(self, encode_pieces: Callable[[list[str]], pa.ListArray]) -> None:
        self._encode_pieces = encode_pieces
        self._pieces = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. Texts must not be null."""
        pieces, offsets = _split_word_pieces(texts)
        dict_array = pieces.dictionary_encode()
        token_ids = self._ids_of(dict_array.dictionary).take(dict_array.indices)
        return to_list_array(token_ids.flatten(), list_offsets(token_ids)[offsets])

    def _ids_of(self, pieces: pa.Array) -> pa.ListArray:
        """Return the token ids of distinct pieces and update the LRU cache, evicting the oldest."""
        piece_indices = pc.index_in(self._pieces, pieces).fill_null(-1).to_numpy()
        is_hit = piece_indices >= 0
        cache_indices = np.full(len(pieces), -1)
        cache_indices[piece_indices[is_hit]] = np.flatnonzero(is_hit)
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._pieces) + np.arange(len(misses))
        encoded = self._encode_pieces(
            pieces.take(misses).to_numpy(zero_copy_only=False).tolist()
        )
        token_ids = pa.concat_arrays([self._ids, encoded]).take(cache_indices)

        cache_keys = pa.concat_arrays([pieces, self._pieces.filter(~is_hit)])
        cache_size = np.searchsorted(get_string_buffers(cache_keys)[1][1:], MEMO_BYTES)
        self._pieces = cache_keys[:cache_size]
        self._ids = pa.concat_arrays([token_ids, self._ids.filter(~is_hit)])[
            :cache_size
        ]
        return token_ids


def _split_word_pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts losslessly at letter-separator boundaries. Return pieces and per-text offsets."""
    data, offsets = get_string_buffers(texts)
    positions = np.flatnonzero(_IS_SEPARATOR[data[2:]]) + 2
    prev_bytes = data[positions - 1]
    after_letter = _IS_LETTER[prev_bytes] | (
        _ENDS_LATIN_LETTER[prev_bytes] & (data[positions - 2] == 0xC3)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[positions[after_letter]] = is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    pieces = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return pieces, np.searchsorted(boundaries, offsets)


def _supports_wordwise_encoding(description: dict) -> bool:
    model = description["model"]
    steps = [
        *_flatten_steps(description["normalizer"]),
        *_flatten_steps(description["pre_tokenizer"]),
    ]
    return (
        model["type"] == "BPE"
        and not any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        )
        and any(step["type"] == "ByteLevel" for step in steps)
        and any(step["type"] == "Split" or step.get("use_regex") for step in steps)
        and all(
            step["type"] in _LOCAL_STEPS and not step.get("add_prefix_space")
            for step in steps
        )
        and {step["pattern"].get("Regex") for step in steps if "pattern" in step}
        <= _LOCAL_PATTERNS
        and not any(
            re.search(f"[{_SEPARATORS}]", token["content"])
            or any(map(token.get, ("single_word", "lstrip", "rstrip")))
            or (token["normalized"] and description["normalizer"])
            for token in description["added_tokens"]
        )
    )


def _flatten_steps(step: dict | None) -> list[dict]:
    """Return a normalizer or pre-tokenizer and all of its nested steps as a flat list."""
    if step is None:
        return []
    children = step.get("normalizers") or step.get("pretokenizers") or []
    return [
        step,
        *(descendant for child in children for descendant in _flatten_steps(child)),
    ]
