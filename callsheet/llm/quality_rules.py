"""Quality filters for repetition and divergence from typical prose, in pure Spark expressions.

Each document gets two histograms: one over character classes and one over the most common words of
its language. Each is compared with that language's reference using the Jensen-Shannon distance,
which ranges from 0 for identical distributions to 1 for disjoint ones.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from callsheet.functions.expressions import literal
from callsheet.functions.frames import broadcast_if_small, extend, project, summarize
from callsheet.llm.frames import CLEAN_TEXT_EXPR, stored

MAX_BROADCAST_LANGUAGES = 10_000
WINDOW_WORDS = 5

_WORD_CHAR_PATTERN = r"[^\x20\x09-\x0D]"
# Match words of up to five letters, which covers a language's function words.
_SHORT_WORD_PATTERN = r" ([\p{L}\p{M}]{1,5}+)(?= )"
_SYMBOL_PATTERN = "[#*$%&|<>]"
# A character belongs to the first class it matches. Unmatched characters form one extra class.
_CHARACTER_CLASSES = (
    r"[a-z\p{Ll}\p{Lm}\p{Lo}\p{M}]",
    r"[\p{Lu}\p{Lt}]",
    r"\p{N}",
    _SYMBOL_PATTERN,
    r"[!?]",
    r"\p{P}",
)
_BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


@dataclass(frozen=True)
class DivergenceThreshold:
    """Maximum allowed distance between a histogram and its reference.

    Histograms with fewer than ``min_count`` observations are skipped. With n observations, sampling
    noise adds a squared distance proportional to 1 / n, so the squared limit grows by ``noise / n``.
    """

    max_distance: float
    min_count: int
    noise: float

    def exceeded(self, distance: str, count: str) -> str:
        """Build the SQL predicate for exceeding the threshold. It is null for a null distance."""
        limit = f"sqrt({self.max_distance**2}D + {float(self.noise)}D / greatest({count}, 1))"
        return f"{distance} > {limit}"


@dataclass(frozen=True)
class QualityRules:
    """Filter thresholds, word histogram size, and minimum document count for a reference."""

    min_words: int = 10
    max_repeat_percent: int = 20
    characters: DivergenceThreshold = DivergenceThreshold(
        max_distance=0.18, min_count=300, noise=15
    )
    words: DivergenceThreshold = DivergenceThreshold(
        max_distance=0.26, min_count=50, noise=4
    )
    common_words: int = 20
    min_reference_documents: int = 10


def check_quality(
    documents_df: DataFrame,
    trusted_df: DataFrame | None = None,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return each row's ``doc_id``, quality metrics, two distances and ``kept`` flag.

    ``base_failed`` flags texts with too few words (including null and empty texts) or too many
    words inside repeated five-word windows. Reference histograms are fitted per ``lang`` on the
    documents in ``trusted_df`` that pass those rules, or on ``documents_df`` by default.

    A distance is null, and never rejects a document, if the text is too short or its language has
    too few documents for a reference. Texts without a language skip the word distance.
    """
    vocabulary_df = _broadcast_language_table(
        _build_vocabulary(documents_df if trusted_df is None else trusted_df, rules)
    )
    metrics_df = stored(_compute_metrics(documents_df, vocabulary_df, rules))
    training_df = (
        metrics_df
        if trusted_df is None
        else stored(_compute_metrics(trusted_df, vocabulary_df, rules))
    )
    training_df = training_df.filter(
        f"not base_failed and n_words >= {rules.words.min_count}"
    )
    # Refit the references without the outliers that the first fit rejects.
    inliers_df = _apply_rules(
        training_df, _build_reference_histograms(training_df, rules), rules
    ).filter("kept")
    result_df = _apply_rules(
        metrics_df, _build_reference_histograms(inliers_df, rules), rules
    )
    return result_df.select(
        "doc_id", *_BASE_COLUMNS, "kept", "class_distance", "word_distance"
    )


def jensen_shannon_distance(counts: str, total: str, reference_probs: str) -> str:
    """Build SQL for the base-2 distance between ``counts / total`` and ``reference_probs``."""

    def kl_term(p: str, q: str) -> str:
        return f"if({p} > 0, {p} * log2(2 * {p} / ({p} + {q})), 0D)"

    probs = f"transform({counts}, count -> try_divide(count, {total}))"
    terms = f"zip_with({probs}, {reference_probs}, (p, q) -> {kl_term('p', 'q')} + {kl_term('q', 'p')})"
    return f"sqrt(abs(aggregate({terms}, 0D, (sum, term) -> sum + term)) / 2)"


def _normalize_whitespace(documents_df: DataFrame) -> DataFrame:
    """Return each ``text`` and a space-padded ``spaced`` copy with ASCII whitespace as spaces."""
    normalized = reduce(
        lambda expr, code: f"replace({expr}, chr({code}), ' ')", range(9, 14), "text"
    )
    texts_df = project(
        documents_df, "doc_id", lang="coalesce(string(lang), '')", text=CLEAN_TEXT_EXPR
    )
    return extend(texts_df, spaced=f"' ' || {normalized} || ' '")


def _broadcast_language_table(df: DataFrame) -> DataFrame:
    return broadcast_if_small(stored(df), MAX_BROADCAST_LANGUAGES)


def _build_vocabulary(corpus_df: DataFrame, rules: QualityRules) -> DataFrame:
    """Return each language's top short words by document frequency, matched case-sensitively."""
    short_words = f"regexp_extract_all(spaced, {literal(_SHORT_WORD_PATTERN)})"
    with_lang_df = _normalize_whitespace(corpus_df).filter("lang != ''")
    words_df = project(
        with_lang_df, "lang", word=f"explode(array_distinct({short_words}))"
    )
    doc_freq_df = summarize(words_df, "lang", "word", documents="count(*)")
    rank = "row_number() over (partition by lang order by documents desc, word)"
    top_words_df = extend(doc_freq_df, place=rank).filter(
        f"place <= {rules.common_words}"
    )
    return summarize(
        top_words_df, "lang", common="sort_array(collect_list(' ' || word || ' '))"
    )


def _compute_metrics(
    documents_df: DataFrame, vocabulary_df: DataFrame, rules: QualityRules
) -> DataFrame:
    """Compute the base metrics and both histograms without shuffling the texts.

    Spark copies rows between steps, so each projection keeps only the columns needed downstream.
    """
    df = project(
        _normalize_whitespace(documents_df).join(vocabulary_df, "lang", "left"),
        "doc_id",
        "lang",
        "common",
        words="array_remove(split(spaced, ' '), '')",
        lines=f"filter(split(text, chr(10)), line -> line rlike {literal(_WORD_CHAR_PATTERN)})",
    )
    # Join with two spaces so that matches on adjacent words do not share a delimiter.
    padded_text = "' ' || concat_ws('  ', words) || ' '"
    occurrences = "(octet_length(line) - octet_length(replace(line, word))) div octet_length(word)"
    df = project(
        df,
        "doc_id",
        "lang",
        n_words="bigint(size(words))",
        n_dup_lines="bigint(size(lines) - size(array_distinct(lines)))",
        n_repeat_words=f"if({_has_duplicate_window_hash()}, {_count_repeated_words()}, 0L)",
        common_counts=_let(
            "line", padded_text, f"transform(common, word -> {occurrences})"
        ),
        class_counts=_count_character_classes(
            "concat_ws('', words)", _CHARACTER_CLASSES
        ),
    )
    is_repetitive = f"100 * n_repeat_words > {rules.max_repeat_percent} * n_words"
    return extend(
        df,
        word_counts=f"array_append(common_counts, n_words - {_array_sum('common_counts')})",
        word_chars=_array_sum("class_counts"),
        n_symbols=f"class_counts[{_CHARACTER_CLASSES.index(_SYMBOL_PATTERN)}]",
        base_failed=f"n_words < {rules.min_words} or {is_repetitive}",
    ).drop("common_counts")


def _let(name: str, value: str, body: str) -> str:
    """Build SQL that binds ``name`` to ``value`` in ``body``, evaluating the value only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _array_sum(counts: str) -> str:
    return f"aggregate({counts}, 0L, (total, count) -> total + count)"


def _count_character_classes(text: str, classes: Sequence[str]) -> str:
    """Build SQL that counts characters by first matching class, followed by the unmatched count."""

    def remaining_lengths(text: str, classes: Sequence[str]) -> str:
        if not classes:
            return f"array(length({text}), 0L)"
        alias = f"rest_{len(classes)}"
        stripped = f"regexp_replace({alias}, {literal(classes[0] + '+')}, '')"
        return _let(
            alias,
            text,
            f"array(length({alias})) || {remaining_lengths(stripped, classes[1:])}",
        )

    class_counts = (
        f"transform(sequence(0, {len(classes)}), at -> sizes[at] - sizes[at + 1])"
    )
    return _let("sizes", remaining_lengths(text, classes), class_counts)


def _has_duplicate_window_hash() -> str:
    """Build a SQL check for duplicate window hashes, which lets most texts skip the exact count."""
    n_windows = f"greatest(size(words) - {WINDOW_WORDS - 1}, 0)"
    shifted = (f"slice(hashes, {k + 1}, {n_windows})" for k in range(WINDOW_WORDS))
    window_hashes = reduce(
        lambda a, b: f"zip_with({a}, {b}, (x, y) -> (x << 3) ^ y)", shifted
    )
    has_duplicates = f"size(array_distinct({window_hashes})) < {n_windows}"
    return _let("hashes", "transform(words, word -> xxhash64(word))", has_duplicates)


def _count_repeated_words() -> str:
    """Build SQL that counts words in repeated windows, sorting to make duplicates adjacent."""
    window = f"struct(concat_ws(' ', {', '.join(f'words[at + {k}]' for k in range(WINDOW_WORDS))})"
    windows = f"transform(sequence(0, size(words) - {WINDOW_WORDS}), at -> {window} as window, at))"
    is_duplicate = (
        "entry.window in (get(sorted, place - 1).window, get(sorted, place + 1).window)"
    )
    starts = f"sort_array(filter(sorted, (entry, place) -> {is_duplicate}).at)"
    coverage = (
        f"aggregate({starts}, struct(0L as words, -{WINDOW_WORDS} as last), (so_far, at) ->"
        f" struct(so_far.words + least(at - so_far.last, {WINDOW_WORDS}) as words, at as last))"
    )
    return _let("sorted", f"sort_array({windows})", f"{coverage}.words")


def _build_reference_histograms(
    training_df: DataFrame, rules: QualityRules
) -> DataFrame:
    """Average both normalized histograms per language, weighting all documents equally."""

    def mean_distribution(counts: str, total: str, n_bins: int) -> str:
        means = ", ".join(
            f"avg(try_divide(get({counts}, {k}), {total}))" for k in range(n_bins)
        )
        return f"array_compact(array({means}))"

    references_df = summarize(
        training_df,
        "lang",
        class_shares=mean_distribution(
            "class_counts", "word_chars", len(_CHARACTER_CLASSES) + 1
        ),
        word_shares=mean_distribution("word_counts", "n_words", rules.common_words + 1),
        documents="count(*)",
    )
    return _broadcast_language_table(
        references_df.filter(col("documents") >= rules.min_reference_documents)
    )


def _apply_rules(
    metrics_df: DataFrame, references_df: DataFrame, rules: QualityRules
) -> DataFrame:
    def distance_expr(
        threshold: DivergenceThreshold, counts: str, total: str, reference_probs: str
    ) -> str:
        return f"if({total} >= {threshold.min_count}, {jensen_shannon_distance(counts, total, reference_probs)}, null)"

    distances_df = extend(
        metrics_df.join(references_df, "lang", "left"),
        class_distance=distance_expr(
            rules.characters, "class_counts", "word_chars", "class_shares"
        ),
        word_distance=distance_expr(
            rules.words, "word_counts", "n_words", "word_shares"
        ),
    )
    is_divergent = (
        f"{rules.characters.exceeded('class_distance', 'word_chars')}"
        f" or {rules.words.exceeded('word_distance', 'n_words')}"
    )
    return extend(
        distances_df, kept=f"not base_failed and ({is_divergent}) is not true"
    )
