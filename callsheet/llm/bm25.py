"""A BM25 inverted index that uses block-max WAND to find all entries meeting a score threshold.

See Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes" (2011). Blocks are
fixed ranges of entry IDs, so block boundaries are aligned across all posting lists. A query skips
a block unless its terms' block-max scores can sum to the threshold. Common terms cannot reach the
threshold on their own, so this bound is first checked using only the essential posting lists. In
the remaining blocks, cursors pivot and skip as in WAND. Each step is vectorized over all queries
in a batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame

from callsheet.functions.expressions import literal
from callsheet.functions.frames import extend, lookup_join, project, summarize
from callsheet.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    row_sums,
    run_offsets,
)

# Score of an entry matched against its own words. Impacts are integers, so their sums are exact.
FULL_SCORE = 1 << 20
BLOCK_ENTRIES = 16


def compute_impacts(entries: DataFrame, k1: float = 1.2, b: float = 0.75) -> DataFrame:
    """Compute ``impact``, the normalized BM25 weight, for each ``term`` in an entry's ``words``."""
    entry_count, mean_length = entries.selectExpr(
        "count(*)", "coalesce(avg(size(words)), 1D)"
    ).first()
    terms_df = project(entries, "entry", length="size(words)", term="explode(words)")
    postings_df = summarize(terms_df, "entry", "length", "term", uses="count(*)")
    idf = f"ln(1 + ({entry_count} - count(*) + .5D) / (count(*) + .5D))"
    idf_df = summarize(postings_df, "term", idf=idf)
    length_norm = f"{k1}D * (1 - {b}D + {b}D * length / {literal(mean_length)})"
    weight = f"idf * uses * ({k1}D + 1) / (uses + {length_norm})"
    weighted_df = extend(
        lookup_join(postings_df, idf_df, "term"),
        weight=f"ceil({FULL_SCORE} * {weight})",
    )
    normalized_weight = "weight / sum(weight) over (partition by entry)"
    return project(
        weighted_df,
        "entry",
        "length",
        "term",
        impact=f"ceil({FULL_SCORE} * {normalized_weight})",
    )


class BlockMaxIndex:
    """Postings sorted by block, term and entry, with one posting list per block and term."""

    def __init__(
        self, terms: np.ndarray, entries: np.ndarray, impacts: np.ndarray
    ) -> None:
        terms = terms.astype(np.int64)
        blocks = entries.astype(np.int64) // BLOCK_ENTRIES
        order = np.lexsort([entries, terms, blocks])
        terms, blocks = terms[order], blocks[order]
        self._entries = entries[order]
        self._impacts = impacts[order]
        self._lists = run_offsets(blocks << 32 | terms)
        self._places = offsets_to_row_indices(self._lists) << 32 | self._entries
        self._terms = terms[self._lists[:-1]]
        self._maxima = np.maximum.reduceat(self._impacts, self._lists[:-1])
        self._blocks = run_offsets(blocks[self._lists[:-1]])
        # Per posting list, the max combined score of its term and all lower-impact terms of an entry.
        self._reach = np.maximum.reduceat(
            _cumulative_impacts(entries, impacts)[order], self._lists[:-1]
        )

    def search(
        self, queries: np.ndarray, terms: np.ndarray, threshold: int
    ) -> np.ndarray:
        """Search a batch of (query, term) pairs, returning hits as three rows: query, entry, score."""
        queries_by_term = _Multimap(terms, queries)
        terms_by_query = _Multimap(queries, terms)
        # Non-essential posting lists contribute at most this much to any entry's score.
        slack = 2 * threshold // 3
        is_essential = self._reach > slack

        hits = [np.empty((3, 0), np.int64)]
        for start, end in pairwise(self._blocks):
            essential_lists = start + np.flatnonzero(is_essential[start:end])
            key_indices, query_ids = queries_by_term[self._terms[essential_lists]]
            upper_bounds = slack + np.bincount(
                query_ids, self._maxima[essential_lists][key_indices]
            )
            active_queries = np.flatnonzero(upper_bounds >= threshold)
            if len(active_queries):
                key_indices, term_ids = terms_by_query[active_queries]
                list_ids = np.minimum(
                    start + self._terms[start:end].searchsorted(term_ids), end - 1
                )
                in_block = self._terms[list_ids] == term_ids
                hits.extend(
                    self._wand(
                        active_queries[key_indices[in_block]],
                        list_ids[in_block],
                        threshold,
                    )
                )
        return np.hstack(hits)

    def _wand(
        self, query_ids: np.ndarray, list_ids: np.ndarray, threshold: int
    ) -> Iterator[np.ndarray]:
        """Run WAND over one block with a cursor per (query, posting list) pair, yielding the hits."""
        cursors = np.stack([query_ids, list_ids, self._lists[list_ids]])
        while cursors.size:
            order = (cursors[0] << 32 | self._entries[cursors[2]]).argsort()
            query_ids, list_ids, positions = cursors = cursors.take(order, axis=1)
            entry_ids = self._entries[positions]
            offsets = run_offsets(query_ids)
            starts = offsets[:-1]
            query_indices = offsets_to_row_indices(offsets)

            # The pivot is the first entry where the cumulative upper bound reaches the threshold.
            upper_bounds = lengths_to_offsets(self._maxima[list_ids])
            pivot_offsets = row_sums(
                upper_bounds[1:] - upper_bounds[starts][query_indices] < threshold,
                offsets,
            )
            has_pivot = pivot_offsets < np.diff(offsets)
            pivots = entry_ids.take(starts + pivot_offsets, mode="clip")

            is_scored = has_pivot & (entry_ids[starts] == pivots)
            scores = row_sums(
                self._impacts[positions] * (entry_ids == pivots[query_indices]), offsets
            )
            yield np.stack([query_ids[starts], pivots, scores])[
                :, is_scored & (scores >= threshold)
            ]

            seek_keys = list_ids << 32 | (pivots + is_scored)[query_indices]
            np.maximum(positions, self._places.searchsorted(seek_keys), out=positions)
            cursors = cursors[
                :, has_pivot[query_indices] & (positions < self._lists[list_ids + 1])
            ]


class _Multimap:
    """A mapping from each key to its distinct values. Both are integers from 0 to 2 ** 31."""

    def __init__(self, keys: np.ndarray, values: np.ndarray) -> None:
        pairs = np.sort(keys.astype(np.int64) << 32 | values)
        pairs = pairs[run_offsets(pairs)[:-1]]
        self._keys = pairs >> 32
        self._values = pairs & 0xFFFFFFFF

    def __getitem__(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all matches as parallel arrays of indices into ``keys`` and values."""
        starts = self._keys.searchsorted(keys)
        counts = self._keys.searchsorted(keys, side="right") - starts
        return (
            np.arange(len(keys)).repeat(counts),
            self._values[concat_ranges(starts, counts)],
        )


def _cumulative_impacts(entries: np.ndarray, impacts: np.ndarray) -> np.ndarray:
    """Return each posting's running total within its entry, summing in ascending impact order."""
    order = np.lexsort([impacts, entries])
    offsets = run_offsets(entries[order])
    prefix_sums = lengths_to_offsets(impacts[order])
    running_totals = np.empty(len(order), np.int64)
    running_totals[order] = (
        prefix_sums[1:] - prefix_sums[offsets[offsets_to_row_indices(offsets)]]
    )
    return running_totals
