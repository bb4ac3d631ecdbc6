"""An n-gram language model with Katz backoff (Katz, 1987), stored in partitioned tables.

    P(word | context) = discounted count / context total            if the n-gram is retained
                      = backoff weight * P(word | shorter context)  otherwise

Counts up to ``MAX_DISCOUNTED_COUNT`` are Good-Turing discounted, and each backoff weight normalizes
its context's probabilities to sum to exactly 1. The mass discounted from unigrams is assigned to a
single unknown-word class. See ``katz_scoring`` for model evaluation.

Lower-order n-grams and backoff weights can be derived from the highest-order n-grams with the same
``w1`` (the second-to-last word). They would take more storage than those n-grams, so they are only
persisted for common words, whose n-grams do not fit in one task. For all other words they are
computed on demand.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from callsheet.files import Location, StoragePath
from callsheet.functions.expressions import literal
from callsheet.functions.frames import extend, project, union_all, summarize
from callsheet.llm import ngrams
from callsheet.llm.frames import (
    CLEAN_TEXT_EXPR,
    Batches,
    make_arrow_udf,
    freeing_shuffles,
    map_batches,
)
from callsheet.llm.ngrams import FrequentWords, long_schema, word_columns
from callsheet.llm.packets import unpack_chunks

MAX_DISCOUNTED_COUNT = 5


@dataclass(frozen=True)
class KatzStatistics:
    """Model metadata. ``discounts[n - 1][r]`` is the discount factor for n-grams seen r times."""

    n_texts: int
    n_tokens: int
    n_words: int
    word_total: int
    unknown_chance: float
    discounts: list[list[float]]
    min_count: int
    n_common: int

    @property
    def order(self) -> int:
        """The maximum n-gram length."""
        return len(self.discounts)

    def discounted(self, n: int, counts: np.ndarray) -> np.ndarray:
        """Apply the discount factors for order ``n`` to the counts."""
        return counts * np.take(self.discounts[n - 1], counts, mode="clip")


class KatzModel:
    """A model stored in a directory: ``words``, highest-order ``ngrams`` and derived tables."""

    def __init__(self, spark: SparkSession, model_dir: Location) -> None:
        self._root = StoragePath(spark, model_dir)
        self.statistics = KatzStatistics(
            **json.loads((self._root / "statistics.json").read_text())
        )

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        model_dir: Location,
        order: int = 3,
        min_count: int = 1,
    ) -> KatzModel:
        """Fit the model on all documents and write it to a new directory.

        By default every n-gram is retained. A higher ``min_count`` prunes rarer n-grams of order 2
        and above, which then only contribute to the totals and discounts. If the corpus is empty,
        every token is unknown and has probability 1.
        """
        if order < 2:
            raise ValueError("A backoff model needs an order of at least 2.")
        spark = documents.sparkSession
        texts_df = project(documents, text=CLEAN_TEXT_EXPR)
        root = StoragePath(spark, model_dir)
        with freeing_shuffles(spark):
            ngrams.count_words(texts_df).write.parquet(str(root / "words"))
            words_df = spark.read.parquet((root / "words").pattern)
            n_texts, n_tokens, n_words = words_df.selectExpr(
                f"coalesce(sum(if(key = {ngrams.END_KEY}, count, 0)), 0)",
                "coalesce(sum(count), 0)",
                "count(*)",
            ).first()
            frequent = spark.sparkContext.broadcast(FrequentWords.of(words_df, n_texts))
            n_common = frequent.value.n_common(n_tokens)
            _write_parquet(
                ngrams.count_ngrams(texts_df, frequent, n_tokens, order, n_common),
                root / "ngrams",
            )
            common_df = _read_common_ngrams(root, order)
            for n in range(2, order):
                _write_parquet(
                    _marginalize_counts(common_df, n), root / f"common_ngrams/order={n}"
                )

            histograms = _count_of_counts(root, order)
            discounts = list(map(good_turing_discounts, histograms))
            reserved_mass = sum(
                r * n * (1 - discounts[0][r]) for r, n in sorted(histograms[0].items())
            )
            word_total = n_tokens + (not reserved_mass)
            unknown_prob = (reserved_mass or 1) / word_total
            statistics = KatzStatistics(
                n_texts,
                n_tokens,
                n_words,
                word_total,
                unknown_prob,
                discounts,
                min_count,
                n_common,
            )
            (root / "statistics.json").write_text(json.dumps(asdict(statistics)))

            model = cls(spark, model_dir)
            model.frequent = frequent
            for n in range(2, order + 1):
                weights_df = model._backoff_weights(
                    n, model.common_counts, model.common_contexts
                )
                _write_parquet(weights_df, root / f"common_contexts/order={n}")
            _write_parquet(model._chances_of_rare_followers(), root / "rare_followers")
        return model

    @cached_property
    def frequent(self) -> Broadcast[FrequentWords]:
        """The broadcast vocabulary of frequent words, which are encoded as small ids in n-grams."""
        vocabulary = FrequentWords.of(self.words(), self.statistics.n_texts)
        return self._root.spark.sparkContext.broadcast(vocabulary)

    def words(self) -> DataFrame:
        """Return the ``count`` and ``discounted`` count of each token ``key``."""
        return self._with_discounted(_read(self._root / "words"), 1)

    def counts(self, n: int) -> DataFrame:
        """Return the ``count`` of each observed n-gram, including pruned ones."""
        common_df = _read_common_ngrams(self._root, self.statistics.order)
        unpack = partial(_unpack_rows, common_df.columns)
        schema = long_schema(*common_df.columns)
        max_order_df = union_all(
            [common_df, map_batches(self.packed_counts(), unpack, schema)]
        )
        return (
            max_order_df
            if n == self.statistics.order
            else _marginalize_counts(max_order_df, n)
        )

    def ngrams(self, n: int) -> DataFrame:
        """Return the ``count`` and ``discounted`` count of each retained n-gram."""
        return self._kept(self.counts(n), n)

    def contexts(self, n: int) -> DataFrame:
        """Return the ``total`` and ``backoff`` weight of each context with a retained n-gram."""
        return self._backoff_weights(n, self.counts, self.contexts)

    def common_counts(self, n: int) -> DataFrame:
        """Read the persisted ``counts`` whose ``w1`` is common."""
        if n == self.statistics.order:
            return _read_common_ngrams(self._root, n)
        return _read(self._root / f"common_ngrams/order={n}")

    def common_ngrams(self, n: int) -> DataFrame:
        """Return the ``ngrams`` whose ``w1`` is common."""
        return self._kept(self.common_counts(n), n)

    def common_contexts(self, n: int) -> DataFrame:
        """Read the persisted ``contexts`` whose ``w1`` is common."""
        return _read(self._root / f"common_contexts/order={n}")

    def packed_counts(self) -> DataFrame:
        """Read the highest-order n-gram counts whose ``w1`` is not common, many per ``packet``."""
        return (
            _read(self._root / "ngrams").select("packet").filter("packet is not null")
        )

    def rare_followers(self) -> DataFrame:
        """Read the total probability (``chance``) of the rare words after each non-common ``w1``."""
        return _read(self._root / "rare_followers")

    def _kept(self, counts_df: DataFrame, n: int) -> DataFrame:
        return self._with_discounted(
            counts_df.filter(f"count >= {self.statistics.min_count}"), n
        )

    def _with_discounted(self, df: DataFrame, n: int) -> DataFrame:
        factors = ", ".join(map(literal, self.statistics.discounts[n - 1]))
        factor_expr = f"array({factors})[least(count, {MAX_DISCOUNTED_COUNT + 1})]"
        return extend(df, discounted=f"count * {factor_expr}")

    def _chances_of_rare_followers(self) -> DataFrame:
        statistics = self.statistics
        bigrams_df = _read(self._root / "ngrams").filter("order = 2 and w0 is not null")
        followers_df = bigrams_df.filter(f"count >= {statistics.min_count}").join(
            project(self.words(), "discounted", w0="key"), "w0"
        )
        return summarize(
            followers_df, "w1", chance=f"sum(discounted) / {statistics.word_total}"
        )

    def _backoff_weights(
        self,
        n: int,
        get_counts: Callable[[int], DataFrame],
        get_contexts: Callable[[int], DataFrame],
    ) -> DataFrame:
        """Compute each context's total and backoff weight.

        The weight is the probability mass left over by the context's retained n-grams, divided by
        the mass that the same words leave over in the lower-order context.
        """
        lower_order_cols = word_columns(n - 1)
        context_cols = word_columns(n)[1:]
        if n == 2:
            word_id_udf = make_arrow_udf(
                self._root.spark, partial(_lookup_word_ids, self.frequent), "long"
            )
            lower_order_df = self.words().withColumn("w0", word_id_udf("key"))
        else:
            lower_order_df = self._with_discounted(get_counts(n - 1), n - 1)
        followers_df = self._with_discounted(get_counts(n), n).join(
            project(lower_order_df, *lower_order_cols, shorter_discounted="discounted"),
            lower_order_cols,
        )
        retained_filter = f"filter (where count >= {self.statistics.min_count})"
        contexts_df = summarize(
            followers_df,
            *context_cols,
            seen="sum(count)",
            kept=f"sum(discounted) {retained_filter}",
            shorter_kept=f"sum(shorter_discounted) {retained_filter}",
        ).filter("kept is not null")
        if n == 2:
            contexts_df = extend(
                contexts_df, shorter_total=literal(self.statistics.word_total)
            )
        else:
            totals_df = project(
                get_contexts(n - 1), *context_cols[:-1], shorter_total="total"
            )
            contexts_df = contexts_df.join(totals_df, context_cols[:-1])
        # If no count was discounted, add a pseudocount to reserve some mass for unseen words.
        contexts_df = extend(contexts_df, total="if(kept < seen, seen, seen + 1)")
        backoff_expr = "(1 - kept / total) / (1 - shorter_kept / shorter_total)"
        return project(contexts_df, *context_cols, "total", backoff=backoff_expr)


def good_turing_discounts(tally: Mapping[int, int]) -> list[float]:
    """Compute Katz's discount factor for each count from 0 to the first undiscounted count.

    ``tally`` is the count-of-counts histogram. Where it is too sparse or noisy to give a factor
    between 0 and 1, the factor is 1.
    """
    factors = [1.0] * (MAX_DISCOUNTED_COUNT + 2)
    cutoff_mass = (MAX_DISCOUNTED_COUNT + 1) * tally.get(MAX_DISCOUNTED_COUNT + 1, 0)
    if tally.get(1, 0) > cutoff_mass:
        cutoff_ratio = cutoff_mass / tally[1]
        for count in tally.keys() & range(1, MAX_DISCOUNTED_COUNT + 1):
            adjusted_count = (count + 1) * tally.get(count + 1, 0) / tally[count]
            factor = (adjusted_count / count - cutoff_ratio) / (1 - cutoff_ratio)
            factors[count] = factor if 0 < factor < 1 else 1.0
    return factors


def _write_parquet(df: DataFrame, path: StoragePath) -> None:
    df.write.parquet(str(path), compression="zstd")


def _read(path: StoragePath) -> DataFrame:
    return path.spark.read.parquet(path.pattern)


def _read_common_ngrams(root: StoragePath, order: int) -> DataFrame:
    df = _read(root / "ngrams").filter("order is null and w0 is not null")
    return df.select(*word_columns(order), "count")


def _marginalize_counts(counts_df: DataFrame, n: int) -> DataFrame:
    return summarize(counts_df, *word_columns(n), count="sum(count)")


def _unpack_rows(names: list[str], batches: Batches) -> Batches:
    return (pa.record_batch(list(matrix), names) for matrix in unpack_chunks(batches))


def _lookup_word_ids(frequent: Broadcast[FrequentWords], keys: pa.Array) -> pa.Array:
    return pa.array(frequent.value.ids_of(keys.to_numpy()))


def _count_of_counts(root: StoragePath, order: int) -> list[dict[int, int]]:
    """Return a count-of-counts histogram per order, for counts up to ``MAX_DISCOUNTED_COUNT + 1``."""
    paths_by_order = {n: root / f"common_ngrams/order={n}" for n in range(2, order)} | {
        1: root / "words"
    }
    count_dfs = [
        project(_read(path), "count", order=f"{n}L", types="1L")
        for n, path in paths_by_order.items()
    ]
    preaggregated_df = _read(root / "ngrams").filter("types is not null")
    counts_df = union_all(
        [*count_dfs, project(preaggregated_df, "count", "order", "types")]
    )
    low_counts_df = counts_df.filter(f"count <= {MAX_DISCOUNTED_COUNT + 1}")
    histograms = [{} for _ in range(order)]
    for n, count, n_types in summarize(
        low_counts_df, "order", "count", types="sum(types)"
    ).collect():
        histograms[n - 1][count] = n_types
    return histograms
