"""Corpus-wide word ids and n-gram counts that shuffle only a few bytes per token.

N-grams are shuffled as compressed ``packets``, which compress well because the most frequent words
have small ids. A bounded vocabulary of those words is broadcast; every other word uses its 63-bit
hash as its id.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame

from callsheet.functions.frames import summarize
from callsheet.llm.arrays import hash_words, concat_ranges, mix64, split_words
from callsheet.llm.frames import Batches, map_batches
from callsheet.llm.packets import (
    PACKET_SCHEMA,
    ShardPartitioner,
    unpack_by_shard,
    pack_chunks,
    coalesce_matrices,
)

# Padding id for positions before a text. Frequent word ids start at 1, and hashed ids are negative.
START = 0
END_KEY = -1

MAX_FREQUENT_WORDS = 1 << 20
NGRAMS_PER_SHARD = 750_000
# A word is common (a skewed key) if it exceeds this share of all tokens or a quarter of a shard.
COMMON_SHARE = 1 / 256


@dataclass(frozen=True)
class FrequentWords:
    """Vocabulary of frequent words: sorted hashes, their ids, and counts indexed by id."""

    keys: np.ndarray
    ids: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, words: DataFrame, n_texts: int) -> FrequentWords:
        """Select at most ``MAX_FREQUENT_WORDS`` words, using the lowest rounded count that fits."""
        shift_bits = "int(greatest(floor(log2(count)) - 5, 0))"
        rounded_df = words.selectExpr(f"count >> {shift_bits} << {shift_bits} as level")
        levels_df = summarize(rounded_df, "level", words="count(*)").orderBy(
            "level", ascending=False
        )
        capacity = MAX_FREQUENT_WORDS
        threshold = np.iinfo(np.int64).max
        for level, n_words in levels_df.collect():
            capacity -= n_words
            threshold = level if capacity >= 0 else threshold
        vocabulary = (
            words.select("key", "count").filter(f"count >= {threshold}").toArrow()
        )
        vocabulary = vocabulary.sort_by("key")
        counts = vocabulary["count"].to_numpy()
        by_count = np.argsort(-counts, kind="stable")
        ids = (by_count.argsort() + 1).astype(np.int32)
        return cls(
            vocabulary["key"].to_numpy(), ids, np.append(n_texts, counts[by_count])
        )

    def n_common(self, n_tokens: int) -> int:
        """Count the words too common for a single task to process all tokens that follow them."""
        return int(
            np.sum(self.counts[1:] > min(n_tokens * COMMON_SHARE, NGRAMS_PER_SHARD / 4))
        )

    def ids_of(self, keys: np.ndarray) -> np.ndarray:
        """Look up the id of each word hash, falling back to the hash itself."""
        if not len(self.keys):
            return keys
        # Search in sorted order for better cache locality in the lookup table.
        sort_order = keys.argsort()
        indices = np.empty(len(keys), np.int64)
        indices[sort_order] = self.keys.searchsorted(keys[sort_order]) % len(self.keys)
        return np.where(self.keys[indices] == keys, self.ids[indices], keys)

    def histories(self, texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return an id matrix (one column per token, row k lagged by k) and the text offsets."""
        keys, codes, offsets = _tokens(texts)
        ids = self.ids_of(keys)[codes]
        positions = concat_ranges(0, np.diff(offsets))
        rows = [
            np.where(positions >= lag, np.roll(ids, lag), START) for lag in range(width)
        ]
        return np.stack(rows), offsets


def is_common(ids: np.ndarray, n_common: int) -> np.ndarray:
    """Return a mask of the ids that belong to common words. ``START`` is always common."""
    return (ids >= START) & (ids <= n_common)


def word_columns(order: int) -> list[str]:
    """Return the n-gram column names: ``w0`` is the last word, ``w1`` the one before, and so on."""
    return [f"w{lag}" for lag in range(order)]


def long_schema(*names: str) -> str:
    """Build a DDL schema with a 64-bit integer column for each name."""
    return ", ".join(f"{name} long" for name in names)


def count_words(texts_df: DataFrame) -> DataFrame:
    """Return the ``count`` per token ``key``, lowercasing A-Z and adding an end token per text."""

    def count_batches(batches: Batches) -> Batches:
        for batch in batches:
            keys, codes, _ = _tokens(batch["text"])
            yield pa.record_batch({"key": keys, "count": np.bincount(codes)})

    partial_counts_df = map_batches(texts_df, count_batches, "key long, count long")
    return summarize(partial_counts_df, "key", count="sum(count)")


def count_ngrams(
    texts_df: DataFrame,
    vocabulary: Broadcast[FrequentWords],
    n_tokens: int,
    order: int,
    n_common: int,
) -> DataFrame:
    """Return the ``count`` of every n-gram of ``order`` words, as four types of row.

    - Each n-gram whose ``w1`` is common gets its own row.
    - All other n-grams are packed into a ``packet``, as matrix columns of word ids and a count.
    - Bigrams of those packed n-grams that end in a hashed word id get rows with ``order`` 2.
    - Count-of-counts rows give the number of n-gram ``types`` for each ``order`` and ``count``.
      They exclude lower-order n-grams whose ``w1`` is common, since no single task sees all their
      occurrences.
    """
    partitioner = ShardPartitioner(max(math.ceil(n_tokens / NGRAMS_PER_SHARD), 1))

    def pack_partial_counts(batches: Batches) -> Batches:
        for batch in batches:
            histories, _ = vocabulary.value.histories(batch["text"], order)
            ngram_counts = _sum_by_ngram(
                np.vstack([histories, np.ones_like(histories[0])])
            )
            is_skewed = is_common(ngram_counts[1], n_common)
            keys = np.where(
                is_skewed,
                hash_ngrams(ngram_counts[:-1]),
                hash_ngrams(ngram_counts[1:2]),
            )
            yield partitioner.packets(order, ngram_counts, keys)

    shuffled_df = partitioner.deliver(
        map_batches(texts_df, pack_partial_counts, PACKET_SCHEMA)
    )
    schema = f"{long_schema(*_count_columns(order))}, packet binary"
    return map_batches(shuffled_df, partial(_merge_counts, order, n_common), schema)


def hash_ngrams(words: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each column of word ids."""
    return reduce(lambda acc, row: mix64(acc + mix64(row)), words, np.uint64(1)).view(
        "i8"
    )


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct token keys, each token's index into them, and the text offsets."""
    words, offsets = split_words(pc.ascii_lower(texts))
    hashes, codes = hash_words(words)
    keys = np.append((hashes | np.uint64(1 << 63)).view(np.int64), END_KEY)
    return (
        keys,
        np.insert(codes, offsets[1:], len(hashes)),
        offsets + np.arange(len(offsets)),
    )


def _sum_by_ngram(ngram_counts: np.ndarray) -> np.ndarray:
    """Group the matrix columns by n-gram and sum the counts in the last row."""
    names = word_columns(len(ngram_counts) - 1)
    groups = pa.table(list(ngram_counts), [*names, "count"]).group_by(
        names, use_threads=False
    )
    sums = groups.aggregate([("count", "sum")])
    return np.stack([sums[name].to_numpy() for name in [*names, "count_sum"]])


def _count_columns(order: int) -> list[str]:
    return [*word_columns(order), "count", "order", "types"]


def _merge_counts(order: int, n_common: int, batches: Batches) -> Batches:
    dtypes = dict.fromkeys(_count_columns(order), pa.int64()) | {"packet": pa.binary()}

    def make_batch(**columns: np.ndarray | pa.Array) -> pa.RecordBatch:
        n_rows = max(map(len, columns.values()))
        nulls = {name: pa.nulls(n_rows, dtype) for name, dtype in dtypes.items()}
        return pa.record_batch(nulls | columns)

    def count_of_counts(n: int, counts: np.ndarray) -> pa.RecordBatch:
        counts, n_types = np.unique(counts, return_counts=True)
        return make_batch(count=counts, order=np.full(len(counts), n), types=n_types)

    for _, _, matrices in unpack_by_shard(batches):
        # Every task emits the frequent n-grams, so aggregate the counts incrementally.
        ngram_counts = np.empty((order + 1, 0), np.int64)
        for chunk in coalesce_matrices(matrices, NGRAMS_PER_SHARD):
            ngram_counts = _sum_by_ngram(np.hstack([ngram_counts, chunk]))
        # Sort by w1, since runs of the same word compress very well on disk.
        ngram_counts = ngram_counts.take(ngram_counts[1].argsort(), axis=1)
        yield count_of_counts(order, ngram_counts[-1])
        is_skewed = is_common(ngram_counts[1], n_common)
        yield make_batch(**dict(zip(dtypes, ngram_counts.compress(is_skewed, axis=1))))
        ngram_counts = ngram_counts.compress(~is_skewed, axis=1)
        yield make_batch(packet=pack_chunks(ngram_counts))
        for n in reversed(range(2, order)):
            ngram_counts = _sum_by_ngram(np.delete(ngram_counts, n, axis=0))
            yield count_of_counts(n, ngram_counts[-1])
        w0, w1, counts = ngram_counts.compress(ngram_counts[0] < 0, axis=1)
        yield make_batch(w0=w0, w1=w1, count=counts, order=np.full(len(counts), 2))
