"""Byte-pair encoding (BPE) using an index of pair positions, and the matching decoder.

Each task loads a batch's uncached words into one linked list of symbols and maps each mergeable
pair to its positions. It then applies merges in ascending rank order, vectorized over all positions
of a rank, and indexes the resulting pairs. Encoding uses the tokenizers library only for
normalization and pre-tokenization, so both implementations agree on every Unicode character.
"""

from __future__ import annotations

import heapq
import json
import re
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from tokenizers import Tokenizer

from callsheet.llm.arrays import (
    to_list_array,
    list_offsets,
    lengths_to_offsets,
    packed_ids,
    concat_ranges,
    run_offsets,
)
from callsheet.llm.frames import CLEAN_TEXT_EXPR, make_arrow_udf
from callsheet.llm.tokenizing import CachingWordEncoder, broadcast_tokenizer

_NONE = -1


def encode(documents: DataFrame, tokenizer_file: str | Path) -> DataFrame:
    """Add ``token_ids``, matching the tokenizers library with ``add_special_tokens=False``.

    No truncation or padding is applied, and special token strings map to their token ids. Null or
    empty text yields no ids. Rows are encoded without a shuffle, and duplicates are preserved.
    """
    spark = documents.sparkSession
    tokenizer = broadcast_tokenizer(spark, tokenizer_file)
    encode_udf = make_arrow_udf(
        spark, lambda texts: _encoder(tokenizer.value)(texts), "array<int>"
    )
    return documents.withColumn("token_ids", encode_udf(expr(CLEAN_TEXT_EXPR)))


def decode(encoded_df: DataFrame, tokenizer_file: str | Path) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column, keeping special tokens.

    If the tokenizer file defines no decoder, tokens are joined with spaces. A null array decodes to
    an empty string, and null or unknown ids are skipped.
    """
    spark = encoded_df.sparkSession
    tokenizer = broadcast_tokenizer(spark, tokenizer_file)
    decode_udf = make_arrow_udf(
        spark, lambda ids: _load_decoder(tokenizer.value)(ids), "string"
    )
    return encoded_df.withColumn("decoded", decode_udf("token_ids"))


def encode_and_decode(
    documents: DataFrame, tokenizer_file: str | Path, packed: bool = False
) -> DataFrame:
    """Return ``doc_id``, ``token_ids`` and ``decoded``, using one Python worker instead of two.

    If ``packed`` is true, the ids are serialized as little-endian unsigned 32-bit integers.
    """
    spark = documents.sparkSession
    tokenizer = broadcast_tokenizer(spark, tokenizer_file)

    def round_trip(texts: pa.Array) -> pa.StructArray:
        ids = _encoder(tokenizer.value)(texts)
        columns = [
            packed_ids(ids) if packed else ids,
            _load_decoder(tokenizer.value)(ids),
        ]
        return pa.StructArray.from_arrays(columns, ["token_ids", "decoded"])

    result_type = (
        f"struct<token_ids: {'binary' if packed else 'array<int>'}, decoded: string>"
    )
    result_col = make_arrow_udf(spark, round_trip, result_type)(expr(CLEAN_TEXT_EXPR))
    return documents.select("doc_id", result_col.alias("both")).select(
        "doc_id", "both.*"
    )


class _MergeRules:
    """BPE merge rules, stored as token ids and indexed by rank."""

    def __init__(self, model: dict) -> None:
        vocab = model["vocab"]
        pairs = (
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in model["merges"]
        )
        rules = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        self.left, self.right, self.result = np.array(rules, np.int64).reshape(-1, 3).T

        ranks = np.arange(len(rules))
        rank_by_token = np.full(max(vocab.values()) + 1, _NONE)
        rank_by_token[self.result] = ranks
        if np.any(
            np.maximum(rank_by_token[self.left], rank_by_token[self.right]) > ranks
        ):
            raise ValueError("A merge uses a token that a later merge makes.")
        keys = self.left << 32 | self.right
        self._ranks = np.append(np.argsort(keys), _NONE)
        self._keys = np.append(np.sort(keys), np.iinfo(np.int64).max)

    def ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each symbol pair, or ``_NONE`` if no rule applies."""
        keys = left << 32 | right
        indices = self._keys.searchsorted(keys)
        return np.where(self._keys[indices] == keys, self._ranks[indices], _NONE)


class _PairIndex:
    """Doubly linked list of word symbols, with mergeable pair positions indexed by rank."""

    def __init__(
        self, merges: _MergeRules, symbols: np.ndarray, word_offsets: np.ndarray
    ) -> None:
        # Both ends of every word point to a trailing sentinel node, which never merges.
        sentinel = len(symbols)
        self._merges = merges
        self._symbols = np.append(symbols, _NONE)
        self._next = np.arange(1, sentinel + 2)
        self._previous = np.arange(-1, sentinel)
        self._next[word_offsets - 1] = self._previous[word_offsets] = sentinel
        self._rank_at = np.full(sentinel + 1, _NONE)
        self._positions: dict[int, list[np.ndarray]] = {}
        self._active_ranks: list[int] = []
        self._enter(np.arange(sentinel))

    def merge_all(self) -> np.ndarray:
        """Apply all merges and return the symbols, with ``_NONE`` at the removed positions."""
        while self._active_ranks:
            rank = heapq.heappop(self._active_ranks)
            candidates = np.concatenate(self._positions.pop(rank))
            valid_positions = candidates[self._rank_at[candidates] == rank]
            if len(valid_positions):
                self._merge(rank, valid_positions)
        return self._symbols[:-1]

    def _merge(self, rank: int, left_pos: np.ndarray) -> None:
        if self._merges.left[rank] == self._merges.right[rank]:
            left_pos = self._without_overlaps(np.sort(left_pos))
        right_pos = self._next[left_pos]
        next_pos = self._next[right_pos]
        self._symbols[left_pos] = self._merges.result[rank]
        self._symbols[right_pos] = self._rank_at[right_pos] = _NONE
        self._next[left_pos], self._previous[next_pos] = next_pos, left_pos
        prev_pos = self._previous[left_pos]
        self._enter(
            np.concatenate([left_pos, prev_pos[self._rank_at[prev_pos] != rank]])
        )

    def _without_overlaps(self, left_pos: np.ndarray) -> np.ndarray:
        """Drop overlapping pairs in runs of one symbol, keeping every other pair from the left."""
        run_ids = lengths_to_offsets(self._next[left_pos[:-1]] != left_pos[1:])
        return left_pos[concat_ranges(0, np.diff(run_offsets(run_ids))) % 2 == 0]

    def _enter(self, positions: np.ndarray) -> None:
        """Index the pairs that start at these positions. Their previous entries become stale."""
        symbols = self._symbols
        ranks = self._merges.ranks_of(
            symbols[positions], symbols[self._next[positions]]
        )
        self._rank_at[positions] = ranks
        order = ranks.argsort()[np.count_nonzero(ranks == _NONE) :]
        ranks, positions = ranks[order], positions[order]
        bounds = run_offsets(ranks).tolist()
        for rank, start, end in zip(ranks[bounds[:-1]].tolist(), bounds, bounds[1:]):
            if rank not in self._positions:
                self._positions[rank] = []
                heapq.heappush(self._active_ranks, rank)
            self._positions[rank].append(positions[start:end])


class _PieceEncoder:
    """Pre-tokenizes text pieces into words of byte-level symbols and applies BPE merges."""

    def __init__(self, content: str) -> None:
        config = json.loads(content)
        model = config["model"]
        tokenizer = Tokenizer.from_str(content)
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._merges = _MergeRules(model)

        # The byte-level alphabet ends below U+0200. Special tokens get one-character placeholders
        # beyond that range.
        alphabet = list(map(chr, range(0x200)))
        suffix = model.get("end_of_word_suffix") or ""
        special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._inner, self._final = (
            np.array(
                [
                    *(model["vocab"].get(c + end, _NONE) for c in alphabet),
                    *special_ids.values(),
                ]
            )
            for end in ("", suffix)
        )
        self._stand_ins = {
            text: chr(len(alphabet) + i) for i, text in enumerate(special_ids)
        }
        longest_first = map(re.escape, sorted(special_ids, key=len, reverse=True))
        self._special = re.compile(f"({'|'.join(longest_first) or '(?!)'})")

    def __call__(self, pieces: list[str]) -> pa.ListArray:
        words, piece_offsets = [], [0]
        for piece in pieces:
            for part in self._special.split(piece):
                if part in self._stand_ins:
                    words.append(self._stand_ins[part])
                else:
                    words += [word for word, _ in self._split(self._normalize(part))]
            piece_offsets.append(len(words))

        offsets = lengths_to_offsets(list(map(len, words)))
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        symbols = self._inner[code_points]
        word_ends = offsets[1:] - 1
        symbols[word_ends] = self._final[code_points[word_ends]]
        if np.any(symbols == _NONE):
            raise ValueError("The vocabulary lacks a byte that occurs in the text.")
        merged = _PairIndex(self._merges, symbols, offsets).merge_all()
        is_token = merged != _NONE
        ids = merged[is_token].astype(np.int32)
        return to_list_array(ids, lengths_to_offsets(is_token)[offsets[piece_offsets]])


class _Decoder:
    """Maps ids to tokens in one vectorized lookup and joins them with the configured decoder."""

    def __init__(self, content: str) -> None:
        tokenizer = Tokenizer.from_str(content)
        ids = range(max(tokenizer.get_vocab().values()) + 1)
        self._tokens = pa.array([*map(tokenizer.id_to_token, ids), None], pa.string())
        self._joiner = tokenizer.decoder

    def __call__(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(_NONE).to_numpy()
        unknown_id = len(self._tokens) - 1
        tokens = self._tokens.take(
            np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        )
        is_known = tokens.is_valid().to_numpy(zero_copy_only=False)
        rows = to_list_array(
            tokens.drop_null(), lengths_to_offsets(is_known)[list_offsets(id_lists)]
        )
        if self._joiner is None:
            return pc.binary_join(rows, " ")
        return pa.array([self._joiner.decode(row.as_py()) for row in rows], pa.string())


@lru_cache(maxsize=1)
def _encoder(content: str) -> CachingWordEncoder:
    return CachingWordEncoder(_PieceEncoder(content))


@lru_cache(maxsize=1)
def _load_decoder(content: str) -> _Decoder:
    return _Decoder(content)
