"""Detect benchmark contamination in training documents.

Questions and answers are chunked into BM25 index entries, and documents into passages that overlap
by one entry length. Each passage is run as a query, and any entry that reaches the threshold makes
its item a candidate. Long exact n-gram matches also produce candidates. They are looked up by hash
because they may cover too little of any single entry. Candidates are then verified by the n-gram
overlap between the document and the item's question and answer. Matching ignores case, punctuation
and whitespace.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, expr, size, sort_array

from callsheet.functions.frames import extend, project, union_all, summarize
from callsheet.llm.arrays import (
    to_list_array,
    list_offsets,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    mix64,
    split_words,
)
from callsheet.llm.bm25 import FULL_SCORE, BlockMaxIndex, compute_impacts
from callsheet.llm.frames import (
    CLEAN_TEXT_EXPR,
    make_arrow_udf,
    document_key,
    stored,
    join_findings,
)

# Larger benchmarks are sharded into several broadcast indexes, with one document scan per shard.
MAX_INDEX_WORDS = 2_000_000

_UNKNOWN = -1
_LEAK_FIELDS = ("score", "question_overlap", "answer_overlap")
_LEAKS = f"array<struct<item_id: string, {', '.join(f'{name}: double' for name in _LEAK_FIELDS)}>>"
_ARROW_LEAK = pa.struct(
    {"item_id": pa.string(), **dict.fromkeys(_LEAK_FIELDS, pa.float64())}
)


@dataclass(frozen=True)
class SearchConfig:
    """Settings for candidate retrieval and verification.

    A passage retrieves an entry if it scores at least ``min_score`` of the entry's own BM25 score.
    An item's word overlaps if it is part of a ``run_words``-gram that also occurs in the document.
    An item counts as leaked if at least ``min_overlap`` of its question, answer or full text
    overlaps, covering at least ``min_words`` words. Shorter matches are indistinguishable from
    chance. It also counts as leaked, regardless of score and overlap, if the document contains
    ``verbatim_words`` consecutive words from it.
    """

    entry_words: int = 32
    min_score: float = 0.6
    run_words: int = 4
    min_overlap: float = 0.6
    min_words: int = 8
    verbatim_words: int = 13


def to_completion_items(items: DataFrame) -> DataFrame:
    """Split each item's ``text`` into a ``question`` (first half) and ``answer`` (second half)."""
    words_df = project(
        items, "item_id", words=rf"regexp_extract_all({CLEAN_TEXT_EXPR}, '\\S+', 0)"
    )
    midpoint = "int(ceil(size(words) / 2))"
    return project(
        words_df,
        "item_id",
        question=f"array_join(slice(words, 1, {midpoint}), ' ')",
        answer=f"array_join(slice(words, {midpoint} + 1, {midpoint}), ' ')",
    )


def detect_contamination(
    documents: DataFrame, benchmark: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Add ``leaks``, the verified benchmark items in each document, and a ``contaminated`` flag.

    The benchmark has ``item_id``, ``question`` and ``answer``. Each leak holds the item id as a
    string, plus the best passage score and both overlap ratios, each between 0 and 1. Items are
    deduplicated, null questions and answers are treated as empty, and null or empty documents have
    no leaks.
    """
    items = stored(_prepare_items(benchmark, config))
    postings = stored(compute_impacts(_entries(items, config)))
    n_words = summarize(items, words="coalesce(sum(size(words)), 0)").first().words
    n_shards = max(math.ceil(n_words / MAX_INDEX_WORDS), 1)

    def build_index(shard_id: int) -> Broadcast[_BenchmarkIndex]:
        shard_items = items.filter(f"pmod(item, {n_shards}) = {shard_id}")
        shard_postings = postings.filter(
            f"pmod(entry.item, {n_shards}) = {shard_id}"
        ).select("entry.*", "*")
        index = _BenchmarkIndex(
            shard_items.toArrow(), shard_postings.drop("entry").toArrow(), config
        )
        return documents.sparkSession.sparkContext.broadcast(index)

    def find_leaks(broadcast_index: Broadcast[_BenchmarkIndex]) -> Column:
        leaks_udf = make_arrow_udf(
            documents.sparkSession,
            lambda texts: broadcast_index.value.leaks(texts),
            _LEAKS,
        )
        return leaks_udf(expr(CLEAN_TEXT_EXPR))

    if n_shards == 1:
        result_df = documents.withColumn(
            "leaks", sort_array(find_leaks(build_index(0)))
        )
    else:
        shard_results = []
        for broadcast_index in map(build_index, range(n_shards)):
            leak = explode(find_leaks(broadcast_index)).alias("leak")
            shard_results.append(
                stored(documents.select(document_key().alias("document"), leak))
            )
            broadcast_index.destroy()
        findings = summarize(
            union_all(shard_results), "document", found="sort_array(collect_set(leak))"
        )
        result_df = join_findings(documents, findings, lambda leaks: {"leaks": leaks})
    return result_df.withColumn("contaminated", size("leaks") > 0)


def _prepare_items(benchmark: DataFrame, config: SearchConfig) -> DataFrame:
    """Tokenize and deduplicate items, dropping short ones. ``words`` is the question, then the answer."""

    def tokenize(texts: pa.Array) -> pa.ListArray:
        terms, codes, offsets = _terms(texts)
        return to_list_array(terms.take(codes), offsets)

    tokenize_udf = make_arrow_udf(benchmark.sparkSession, tokenize, "array<string>")
    term_cols = [
        tokenize_udf(expr(f"coalesce(make_valid_utf8(string({name})), '')")).alias(name)
        for name in ("question", "answer")
    ]
    deduplicated_df = benchmark.select(
        col("item_id").cast("string"), *term_cols
    ).distinct()
    items = project(
        deduplicated_df,
        "item_id",
        item="xxhash64(item_id, size(question), question, answer)",
        question_words="size(question)",
        words="concat(question, answer)",
    )
    return items.filter(f"size(words) >= {max(config.min_words, 1)}")


def _entries(items: DataFrame, config: SearchConfig) -> DataFrame:
    """Split questions and answers into evenly sized chunks, combining them first if one is very short."""
    should_split = f"least(question_words, size(words) - question_words) >= {config.entry_words // 3}"
    question_and_answer = "array(slice(words, 1, question_words), slice(words, question_words + 1, size(words)))"
    explode_expr = f"posexplode(if({should_split}, {question_and_answer}, array(words))) as (side, words)"
    segments_df = items.selectExpr("item", explode_expr)
    chunk_counts_df = extend(
        segments_df, pieces=f"ceil(size(words) / {config.entry_words})"
    ).filter("pieces > 0")
    start, end = (
        f"int({chunk_index} * size(words) div pieces)"
        for chunk_index in ("piece", "(piece + 1)")
    )
    return project(
        extend(chunk_counts_df, piece="explode(sequence(0, pieces - 1))"),
        entry="struct(item, 2 * piece + side as part)",
        words=f"slice(words, {start} + 1, {end} - {start})",
    )


def _terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Tokenize texts into lowercase alphanumeric terms.

    Returns the term array, each token's index into it, and the per-text offsets. Chinese and
    Japanese do not separate words with spaces, so each ideograph is treated as a separate term.
    """
    words, offsets = split_words(texts)
    encoded = words.dictionary_encode()
    normalized = pc.utf8_lower(pc.utf8_normalize(encoded.dictionary, "NFKC"))
    segmented = pc.replace_substring_regex(normalized, r"\p{Han}", r" \0 ")
    terms, term_offsets = split_words(
        pc.replace_substring_regex(segmented, r"[^\pL\pM\pN]+", " ")
    )
    codes = encoded.indices.to_numpy()
    counts = np.diff(term_offsets)[codes]
    return (
        terms,
        concat_ranges(term_offsets[codes], counts),
        lengths_to_offsets(counts)[offsets],
    )


class _BenchmarkIndex:
    """Search index over one shard of benchmark items, queried on the executors."""

    def __init__(
        self, items: pa.Table, postings: pa.Table, config: SearchConfig
    ) -> None:
        self._search = config
        self._item_ids = items["item_id"].combine_chunks()
        self._question_words = items["question_words"].to_numpy()
        words = items["words"].combine_chunks()
        encoded = words.flatten().dictionary_encode()
        self._vocabulary = encoded.dictionary
        self._words = to_list_array(encoded.indices, list_offsets(words))

        # Entries of similar length have similar impacts, so sorting keeps block-max bounds tight.
        postings = postings.sort_by(
            [(name, "ascending") for name in ("length", "item", "part")]
        )
        item_indices = pc.index_in(
            postings["item"], items["item"].combine_chunks()
        ).to_numpy()
        is_entry_start = (
            np.diff(postings["part"].to_numpy() << 32 | item_indices, prepend=-1) != 0
        )
        self._item_of_entry = item_indices[is_entry_start]
        terms = pc.index_in(postings["term"], self._vocabulary).to_numpy()
        posting_matrix = np.stack(
            [terms, is_entry_start.cumsum() - 1, postings["impact"].to_numpy()]
        )
        self._index = BlockMaxIndex(*posting_matrix)
        self._postings = posting_matrix.astype(np.int32).take(
            item_indices.argsort(), axis=1
        )
        self._first_posting = lengths_to_offsets(
            np.bincount(item_indices, minlength=len(items))
        )

        ngrams = _hash_ngrams(
            encoded.indices.to_numpy(), list_offsets(words), config.verbatim_words
        )
        self._run_hashes, self._item_of_run = np.ascontiguousarray(
            np.unique(ngrams, axis=1)
        )

    def leaks(self, texts: pa.Array) -> pa.ListArray:
        """Return the verified benchmark items found in each text."""
        terms, codes, offsets = _terms(texts)
        words = (
            pc.index_in(terms, self._vocabulary).fill_null(_UNKNOWN).to_numpy()[codes]
        )
        candidates = sorted(
            [*self._retrieved(words, offsets), *self._quoted(words, offsets)]
        )
        leaks_by_text = [[] for _ in range(len(texts))]
        for text_index, hits in groupby(candidates, key=lambda hit: hit[0]):
            text_words = words[offsets[text_index] : offsets[text_index + 1]]
            ngrams = {
                ngram
                for length in (self._search.run_words, self._search.verbatim_words)
                for ngram in _runs(memoryview(text_words), length)
                if _UNKNOWN not in ngram
            }
            for item, score in {item: score for _, item, score in hits}.items():
                if overlap_ratios := self._verified(ngrams, item):
                    best_score = (
                        score or self._best_score(text_words, item)
                    ) / FULL_SCORE
                    leaks_by_text[text_index].append(
                        (
                            self._item_ids[item].as_py(),
                            min(best_score, 1.0),
                            *overlap_ratios,
                        )
                    )
        return pa.array(leaks_by_text, pa.list_(_ARROW_LEAK))

    def _retrieved(
        self, words: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Return (text, item, score) for each passage-entry match that reaches the BM25 threshold."""
        passages, terms, passage_to_text = self._passages(words, offsets)
        threshold = max(math.ceil(self._search.min_score * FULL_SCORE), 1)
        hits = self._index.search(passages, terms, threshold)
        hits[0], hits[1] = passage_to_text[hits[0]], self._item_of_entry[hits[1]]
        return zip(*hits.tolist())

    def _quoted(
        self, words: np.ndarray, offsets: np.ndarray
    ) -> set[tuple[int, int, int]]:
        """Return (text, item, 0) for each verbatim n-gram hash match, where 0 means not yet scored."""
        ngrams = _hash_ngrams(words, offsets, self._search.verbatim_words)
        if not len(self._run_hashes):
            return set()
        nearest_hashes = self._run_hashes.take(
            self._run_hashes.searchsorted(ngrams[0]), mode="clip"
        )
        hashes, text_indices = np.unique(ngrams[:, nearest_hashes == ngrams[0]], axis=1)
        starts = self._run_hashes.searchsorted(hashes)
        counts = self._run_hashes.searchsorted(hashes, side="right") - starts
        items = self._item_of_run[concat_ranges(starts, counts)]
        return {
            (*pair, 0)
            for pair in zip(text_indices.repeat(counts).tolist(), items.tolist())
        }

    def _passages(
        self, words: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return (passage, term) pairs and each passage's text index. A passage spans two strides."""
        stride = self._search.entry_words
        lengths = np.diff(offsets)
        passage_offsets = lengths_to_offsets(np.maximum((lengths - 1) // stride, 1))
        known_positions = np.flatnonzero(words != _UNKNOWN)
        text_indices = offsets_to_row_indices(offsets)[known_positions]
        stride_indices = (
            passage_offsets[text_indices]
            + (known_positions - offsets[text_indices]) // stride
        )
        passages = [np.maximum(stride_indices - 1, passage_offsets[text_indices])]
        passages.append(
            np.minimum(stride_indices, passage_offsets[text_indices + 1] - 1)
        )
        return (
            np.concatenate(passages),
            np.tile(words[known_positions], 2),
            offsets_to_row_indices(passage_offsets),
        )

    def _best_score(self, words: np.ndarray, item: int) -> int:
        """Return one text's best passage score against the item's entries, ignoring the threshold."""
        item_postings = self._postings[
            :, self._first_posting[item] : self._first_posting[item + 1]
        ]
        passages, terms, _ = self._passages(words, np.array([0, len(words)]))
        return int(BlockMaxIndex(*item_postings).search(passages, terms, 1)[2].max())

    def _verified(
        self, text_ngrams: set[tuple[int, ...]], item: int
    ) -> list[float | None] | None:
        """Return the question and answer overlap ratios if the item has leaked, otherwise None."""
        config = self._search
        words = self._words[item].as_py()
        is_shared = [ngram in text_ngrams for ngram in _runs(words, config.run_words)]
        if not any(is_shared):
            return None
        overlap_mask = np.convolve(is_shared, np.ones(config.run_words)) > 0
        question_mask, answer_mask = np.split(
            overlap_mask, [self._question_words[item]]
        )
        if text_ngrams.isdisjoint(_runs(words, config.verbatim_words)) and all(
            mask.sum() < max(config.min_words, config.min_overlap * len(mask))
            for mask in (question_mask, answer_mask, overlap_mask)
        ):
            return None
        return [
            mask.mean() if len(mask) else None for mask in (question_mask, answer_mask)
        ]


def _runs(words: Sequence[int], length: int) -> Iterator[tuple[int, ...]]:
    return zip(*(words[shift:] for shift in range(length)))


def _hash_ngrams(words: np.ndarray, offsets: np.ndarray, length: int) -> np.ndarray:
    """Hash every n-gram of ``length`` in-vocabulary words. Return two rows: hashes and text indices."""
    cumulative_unknown = lengths_to_offsets(words == _UNKNOWN)
    starts = np.flatnonzero(cumulative_unknown[length:] == cumulative_unknown[:-length])
    text_indices = offsets.searchsorted(starts, side="right") - 1
    hashes = np.ones(len(starts), np.uint64)
    for shift in range(length):
        hashes = mix64(hashes + words[starts + shift].astype(np.uint64))
    return np.stack([hashes.view(np.int64), text_indices])[
        :, starts + length <= offsets[text_indices + 1]
    ]
