"""Distributed Katz backoff scoring that never loads the whole model into a single task.

All lookups for a token share its preceding word, so tokens and model rows are co-partitioned into
shards by that word. To limit skew, each common word is further partitioned into a grid by its two
neighboring words, and the few n-grams that are still too frequent are scored map-side. Any other
word has all its highest-order n-grams in one shard, which derives the lower-order n-grams and
backoff weights locally, so these are never shuffled. The recursion ends at unigrams: frequent words
are broadcast, and rare words are joined last.

A large model is processed in multiple passes, each covering a subset of the preceding words. Only
one pass has shuffle files on disk at a time, at the cost of scanning the texts once per pass.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property, partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from callsheet.functions.expressions import literal
from callsheet.functions.frames import project, union_all, summarize
from callsheet.llm.arrays import (
    coalesce_batches,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    row_sums,
    run_offsets,
)
from callsheet.llm.frames import CLEAN_TEXT_EXPR, Batches, map_batches, stored
from callsheet.llm.katz import KatzModel, KatzStatistics
from callsheet.llm.ngrams import (
    FrequentWords,
    is_common,
    long_schema,
    hash_ngrams,
    word_columns,
)
from callsheet.llm.packets import (
    PACKET_SCHEMA,
    ShardPartitioner,
    unpack_by_shard,
    unpack_chunks,
    coalesce_matrices,
)
from callsheet.session import shuffle_width

ROWS_PER_SHARD = 500_000
MAX_HOT_NGRAMS = 1 << 20
MAX_PASSES = 2

# Fixed-point scale. Logarithms are summed as integers so that results do not depend on row order.
_PARTS = float(1 << 32)
_NULL_ID = np.iinfo(np.int64).min
# Packet kinds. N-grams use their order and contexts use its negative, so a shard receives its model
# rows before its tokens.
_RARE_FOLLOWERS, _TOKENS, _SUMS = 0, 100, 101
# Per-document aggregates. ``n_unscored`` counts tokens still missing their rare word's probability.
_SUM_NAMES = ("n_tokens", "n_known", "log_counts", "n_unscored", "log_chance")
# Grouping key. Sums for a rare word use its ``key``, and all other sums use 0.
_SUM_KEY = ("doc_id", "key")


def score_texts(
    model: KatzModel, documents: DataFrame, unseen_words: float = 1
) -> DataFrame:
    """Return ``n_tokens``, ``n_known`` and ``score`` (log10 probability) for each ``doc_id``.

    ``base_score`` is a baseline from a unigram model with add-one smoothing. A null or empty text
    is scored as just the end token. Rows with the same id, including null, are summed.

    The unknown-word probability is divided by ``unseen_words``. For perplexity filtering, set it
    to roughly the vocabulary size, or gibberish will get a high probability.
    """
    spark = documents.sparkSession
    statistics = model.statistics
    # The token count is an upper bound on the number of highest-order n-grams.
    required_shards = max(math.ceil(statistics.n_tokens / ROWS_PER_SHARD), 1)
    n_passes = min(required_shards, MAX_PASSES)
    partitioner = ShardPartitioner(
        max(math.ceil(required_shards / n_passes), shuffle_width(spark))
    )
    hot_ngrams = _collect_hot_ngrams(model, n_passes * partitioner.count)
    shared = _ScoringContext(
        statistics, model.frequent.value, hot_ngrams, partitioner, n_passes
    )

    texts_df = project(
        documents, doc_id=f"coalesce(bigint(doc_id), {_NULL_ID}L)", text=CLEAN_TEXT_EXPR
    )
    *earlier_dfs, last_df = (
        _compute_document_sums(model, texts_df, replace(shared, turn=i))
        for i in range(n_passes)
    )
    return _join_rare_words(
        model, union_all([*map(stored, earlier_dfs), last_df]), unseen_words
    )


def _compute_document_sums(
    model: KatzModel, texts_df: DataFrame, shared: _ScoringContext
) -> DataFrame:
    """Score the tokens of one pass and aggregate them by document and rare word."""
    broadcast = texts_df.sparkSession.sparkContext.broadcast(shared)
    tables = {_RARE_FOLLOWERS: model.rare_followers()}
    for n in range(2, model.statistics.order + 1):
        tables[n], tables[-n] = model.common_counts(n), model.common_contexts(n)
    packet_dfs = [
        map_batches(texts_df, partial(_partition_tokens, broadcast), PACKET_SCHEMA),
        map_batches(
            model.packed_counts(),
            partial(_partition_packed_rows, broadcast),
            PACKET_SCHEMA,
        ),
    ]
    for kind, table in tables.items():
        pass_df = table.where(f"pmod(w1, {shared.passes}) = {shared.turn}")
        packet_dfs.append(
            map_batches(
                pass_df, partial(_partition_rows, broadcast, kind), PACKET_SCHEMA
            )
        )
    partial_sums_df = map_batches(
        shared.shards.deliver(union_all(packet_dfs)),
        partial(_score, broadcast),
        PACKET_SCHEMA,
    )
    return map_batches(
        shared.shards.deliver(partial_sums_df),
        _merge_partial_sums,
        long_schema(*_SUM_KEY, *_SUM_NAMES),
    )


def _collect_hot_ngrams(model: KatzModel, shards: int) -> _NgramTable:
    """Collect the probabilities of hot n-grams to the driver.

    These are the common words' highest-order n-grams that each fill at least an eighth of a shard.
    """
    order = model.statistics.order
    count_threshold = model.statistics.n_tokens / min(8 * shards, MAX_HOT_NGRAMS)
    hot_df = model.common_ngrams(order).where(
        f"count >= {math.ceil(count_threshold)} and w0 > 0"
    )
    joined_df = model.common_contexts(order).join(
        F.broadcast(hot_df), word_columns(order)[1:]
    )
    probs_df = project(joined_df, *word_columns(order), chance="discounted / total")
    matrix = _table_to_matrix(probs_df.toArrow())
    return _NgramTable(hash_ngrams(matrix[:-1]), matrix[-1].view(np.float64))


def _join_rare_words(
    model: KatzModel, sums: DataFrame, unseen_words: float
) -> DataFrame:
    """Join the counts of words that were not broadcast, and aggregate scores by document."""
    statistics = model.statistics
    # Salt key 0 to avoid join skew. Word hashes are negative, so the salted keys never match.
    sums = sums.withColumn("key", expr("if(key = 0, doc_id >>> 1, key)"))
    unknown_prob = literal(statistics.unknown_chance / unseen_words)
    prob_expr = f"coalesce(discounted / {statistics.word_total}, {unknown_prob})"

    def build_log_sum_expr(
        partial_sum_col: str, count_col: str, value_expr: str
    ) -> str:
        return f"sum({partial_sum_col} + {count_col} * bigint(rint(log10({value_expr}) * {_PARTS}D))) / {_PARTS}D"

    log_counts = build_log_sum_expr("log_counts", "n_tokens", "coalesce(count, 0) + 1")
    log_total = literal(math.log10(statistics.n_tokens + statistics.n_words + 1))
    scores_df = summarize(
        sums.join(model.words(), "key", "left"),
        "doc_id",
        n_tokens="sum(n_tokens)",
        n_known="sum(if(count is null, n_known, n_tokens))",
        base_score=f"{log_counts} - sum(n_tokens) * {log_total}",
        score=build_log_sum_expr("log_chance", "n_unscored", prob_expr),
    )
    return scores_df.withColumn("doc_id", expr(f"nullif(doc_id, {_NULL_ID}L)"))


class _NgramTable:
    """An in-memory lookup table keyed by n-gram hash."""

    def __init__(self, keys: np.ndarray, *values: np.ndarray) -> None:
        self._index = pd.Index(keys)
        self._values = [np.append(column, np.nan) for column in values]

    def __getitem__(self, words: np.ndarray) -> list[np.ndarray]:
        """Look up the values for each n-gram, returning NaN for missing n-grams."""
        indices = self._index.get_indexer(hash_ngrams(words))
        return [column[indices] for column in self._values]


@dataclass(frozen=True)
class _ScoringContext:
    """Read-only state broadcast to every scoring task."""

    statistics: KatzStatistics
    frequent: FrequentWords
    hot_ngrams: _NgramTable
    shards: ShardPartitioner
    passes: int
    turn: int = 0

    def is_due(self, words: np.ndarray) -> np.ndarray:
        """Return a mask of the columns that belong to the current pass."""
        return words[1] % self.passes == self.turn

    def dealt(
        self, kind: int, matrix: np.ndarray, words: dict[int, np.ndarray]
    ) -> pa.RecordBatch:
        """Partition the matrix into packets by ``w1``, and within its grid by ``w0`` and ``w2``.

        A model row without ``w0`` or ``w2`` is replicated to every grid cell that may need it.
        """
        is_common_word = is_common(words[1], self.statistics.n_common)
        counts = self.frequent.counts.take(words[1], mode="clip") * is_common_word
        n_cells = (
            2.0
            * self.passes
            * self.shards.count
            * counts
            / max(self.statistics.n_tokens, 1)
        )
        grid_size = (
            np.ceil(np.sqrt(n_cells))
            .astype(np.int64)
            .clip(1, math.isqrt(self.shards.count))
        )
        n_replicas = grid_size ** len({0, 2} - words.keys())
        column_idx = offsets_to_row_indices(lengths_to_offsets(n_replicas))
        replica_idx = concat_ranges(0, n_replicas)
        grid_size, cell = grid_size[column_idx], 0
        for lag in (0, 2):
            if lag in words:
                coordinate = hash_ngrams([words[lag]])[column_idx] % grid_size
            else:
                replica_idx, coordinate = np.divmod(replica_idx, grid_size)
            cell = cell * grid_size + coordinate
        base_shard = hash_ngrams([words[1]])[column_idx] % self.shards.count
        return self.shards.packets(
            kind, matrix.take(column_idx, axis=1), base_shard + cell
        )


class _Shard:
    """Holds one shard's model rows and evaluates the backoff recursion over them."""

    def __init__(self, shared: _ScoringContext) -> None:
        self._statistics = shared.statistics
        self._word_counts = shared.frequent.counts
        self._rows = {_RARE_FOLLOWERS: np.empty((2, 0), np.int64)}
        for n in range(2, shared.statistics.order + 1):
            self._rows[n] = self._rows[-n] = np.empty((n + 1, 0), np.int64)

    def load(self, kind: int, rows: np.ndarray) -> None:
        """Load this shard's rows of one model table."""
        self._rows[kind] = rows

    def chances(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return P(word | context) per token, and a mask of those missing a rare unigram factor."""
        n = len(words)
        if n == 1:
            is_rare = words[0] < 0
            counts = self._statistics.discounted(
                1, self._word_counts.take(words[0], mode="clip")
            )
            return np.where(is_rare, 1, counts / self._statistics.word_total), is_rare
        (count,) = self._tables[n][words]
        total, backoff = self._tables[-n][words[1:]]
        prob, is_unseen = count / total, np.isnan(count)
        needs_unigram = np.zeros_like(is_unseen)
        lower_order_prob, needs_unigram[is_unseen] = self.chances(
            words[:-1].compress(is_unseen, axis=1)
        )
        prob[is_unseen] = (
            np.where(np.isnan(backoff), 1, backoff)[is_unseen] * lower_order_prob
        )
        return prob, needs_unigram

    @cached_property
    def _tables(self) -> dict[int, _NgramTable]:
        """N-gram and context lookup tables, precomputed for common words and derived for others."""
        statistics = self._statistics
        precomputed = dict(self._rows)
        max_order_ngrams = precomputed[statistics.order]
        is_common_word = is_common(max_order_ngrams[1], statistics.n_common)
        precomputed[statistics.order] = max_order_ngrams.compress(
            is_common_word, axis=1
        )
        uncommon_ngrams = max_order_ngrams.compress(~is_common_word, axis=1)
        unigram_prob, is_rare = self.chances(uncommon_ngrams[:1])
        lower_order_prob = np.where(is_rare, 0, unigram_prob)
        tables = {}
        for n in range(2, statistics.order + 1):
            ngram_codes, ngram_keys, ngram_idx = _unique_ngrams(uncommon_ngrams[:n])
            context_codes, context_keys, context_idx = _unique_ngrams(
                uncommon_ngrams[1:n].take(ngram_idx, axis=1)
            )
            counts = np.bincount(ngram_codes, uncommon_ngrams[-1]).astype(np.int64)
            discounted = self._discounted(n, counts)
            is_retained = ~np.isnan(discounted)
            observed_count = np.bincount(context_codes, counts)
            retained_count = np.bincount(
                context_codes, np.where(is_retained, discounted, 0)
            )
            lower_order_mass = np.bincount(
                context_codes, lower_order_prob[ngram_idx] * is_retained
            )
            if n == 2:
                lower_order_mass = lower_order_mass + self._rare_chance(
                    uncommon_ngrams[1, ngram_idx[context_idx]]
                )
            total = observed_count + (retained_count >= observed_count)
            backoff = (1 - retained_count / total) / (1 - lower_order_mass)
            lower_order_prob = np.where(
                is_retained, discounted / total[context_codes], 0
            )[ngram_codes]

            common_ngrams = precomputed[n]
            common_contexts = precomputed[-n]
            tables[n] = _NgramTable(
                np.append(ngram_keys, hash_ngrams(common_ngrams[:-1])),
                np.append(discounted, self._discounted(n, common_ngrams[-1])),
            )
            tables[-n] = _NgramTable(
                np.append(context_keys, hash_ngrams(common_contexts[:-2])),
                np.append(total, common_contexts[-2]),
                np.append(backoff, common_contexts[-1].view(np.float64)),
            )
        return tables

    def _discounted(self, n: int, counts: np.ndarray) -> np.ndarray:
        """Return the discounted counts, with NaN for pruned n-grams."""
        is_retained = counts >= self._statistics.min_count
        return np.where(is_retained, self._statistics.discounted(n, counts), np.nan)

    def _rare_chance(self, words: np.ndarray) -> np.ndarray:
        """Return the total unigram probability of the rare words that follow each word."""
        word_ids, prob_bits = self._rows[_RARE_FOLLOWERS]
        (probs,) = _NgramTable(hash_ngrams([word_ids]), prob_bits.view(np.float64))[
            words[np.newaxis]
        ]
        return np.nan_to_num(probs)


def _unique_ngrams(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Factorize n-grams into a code per column, the distinct keys, and one column index per key."""
    codes, keys = pd.factorize(hash_ngrams(words))
    column_idx = np.empty(len(keys), np.int64)
    column_idx[codes] = np.arange(len(codes))
    return codes, keys, column_idx


def _table_to_matrix(table: pa.Table) -> np.ndarray:
    """Stack a table's columns as the rows of an int64 matrix, bit-casting doubles."""
    return np.stack([column.to_numpy().view(np.int64) for column in table.columns])


def _fixed_point_log10(values: np.ndarray) -> np.ndarray:
    return np.rint(np.log10(values) * _PARTS).astype(np.int64)


def _partition_rows(
    shared: Broadcast[_ScoringContext], kind: int, batches: Batches
) -> Batches:
    for table in coalesce_batches(batches, ROWS_PER_SHARD // 2):
        rows = _table_to_matrix(table)
        columns_by_name = dict(zip(table.column_names, rows))
        word_cols = enumerate(word_columns(shared.value.statistics.order))
        words = {
            lag: columns_by_name[name]
            for lag, name in word_cols
            if name in columns_by_name
        }
        yield shared.value.dealt(kind, rows, words)


def _partition_packed_rows(
    broadcast: Broadcast[_ScoringContext], batches: Batches
) -> Batches:
    shared = broadcast.value
    pass_chunks = (
        chunk.compress(shared.is_due(chunk), axis=1) for chunk in unpack_chunks(batches)
    )
    for rows in coalesce_matrices(pass_chunks, ROWS_PER_SHARD // 2):
        yield shared.dealt(shared.statistics.order, rows, dict(enumerate(rows[:-1])))


def _partition_tokens(
    broadcast: Broadcast[_ScoringContext], batches: Batches
) -> Batches:
    """Yield packets of tokens with their histories, and of the sums computed map-side."""
    shared = broadcast.value
    order = shared.statistics.order
    for batch in batches:
        doc_ids = batch["doc_id"].to_numpy()
        words, offsets = shared.frequent.histories(batch["text"], max(order, 3))
        in_pass = shared.is_due(words)
        words = words.compress(in_pass, axis=1)
        offsets = lengths_to_offsets(in_pass)[offsets]
        (hot_prob,) = shared.hot_ngrams[words[:order]]
        is_frequent = words[0] > 0
        needs_shuffle = np.isnan(hot_prob)
        n_frequent = row_sums(is_frequent, offsets)
        counts = shared.frequent.counts.take(words[0], mode="clip") * is_frequent
        log_counts = row_sums(_fixed_point_log10(counts + 1), offsets)
        log_prob = row_sums(
            _fixed_point_log10(np.where(needs_shuffle, 1, hot_prob)), offsets
        )
        sums = np.stack(
            [
                doc_ids,
                n_frequent,
                n_frequent,
                log_counts,
                np.zeros_like(doc_ids),
                log_prob,
            ]
        )
        yield shared.shards.packets(
            _SUMS, sums, hash_ngrams([doc_ids[:1]]).repeat(len(doc_ids))
        )

        tokens = np.vstack([words, doc_ids[offsets_to_row_indices(offsets)]]).compress(
            needs_shuffle, axis=1
        )
        yield shared.dealt(_TOKENS, tokens, dict(enumerate(tokens[:3])))


def _score(broadcast: Broadcast[_ScoringContext], batches: Batches) -> Batches:
    """Yield packets of partial sums. With many shards, there is nearly one sum per token."""
    shared = broadcast.value
    for sums in coalesce_matrices(_partial_sums(shared, batches), ROWS_PER_SHARD // 2):
        yield shared.shards.packets(_SUMS, sums, hash_ngrams(sums[: len(_SUM_KEY)]))


def _partial_sums(shared: _ScoringContext, batches: Batches) -> Iterator[np.ndarray]:
    """Yield sums per document and packet, plus a column with the ``key`` of each rare token."""

    def build_sum_matrix(doc_ids: np.ndarray, **values: np.ndarray | int) -> np.ndarray:
        rows = (values.get(name, 0) for name in ("key", *_SUM_NAMES))
        return np.stack(np.broadcast_arrays(doc_ids, *rows))

    current_shard_id, shard = None, None
    for shard_id, kind, matrices in unpack_by_shard(batches):
        if shard_id != current_shard_id:
            current_shard_id, shard = shard_id, _Shard(shared)
        if kind < _TOKENS:
            shard.load(kind, np.hstack(list(matrices)))
            continue
        for matrix in coalesce_matrices(matrices, ROWS_PER_SHARD // 4):
            if kind == _SUMS:
                yield build_sum_matrix(matrix[0], **dict(zip(_SUM_NAMES, matrix[1:])))
                continue
            doc_ids, is_rare = matrix[-1], matrix[0] < 0
            prob, needs_unigram = shard.chances(matrix[: shared.statistics.order])
            offsets = run_offsets(doc_ids)
            yield build_sum_matrix(
                doc_ids[offsets[:-1]],
                log_chance=row_sums(_fixed_point_log10(prob), offsets),
            )
            rare_keys = matrix[0, is_rare]
            yield build_sum_matrix(
                doc_ids[is_rare],
                key=rare_keys,
                n_tokens=1,
                n_unscored=needs_unigram[is_rare],
            )


def _merge_partial_sums(batches: Batches) -> Batches:
    column_names = [*_SUM_KEY, *_SUM_NAMES]
    for _, _, matrices in unpack_by_shard(batches):
        for matrix in coalesce_matrices(matrices, ROWS_PER_SHARD // 2):
            groups = pa.table(list(matrix), column_names).group_by(
                _SUM_KEY, use_threads=False
            )
            sums = groups.aggregate([(name, "sum") for name in _SUM_NAMES])
            sums = sums.rename_columns({f"{name}_sum": name for name in _SUM_NAMES})
            yield from sums.select(column_names).to_batches()
