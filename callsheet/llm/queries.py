"""Predefined queries that run the text operators on a folder of Parquet tables.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality) and
``benchmark`` (item_id, text). When an operator's output is as large as the corpus, the query
returns its size and digest per document instead, which are used to compare runs.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from callsheet.files import StoragePath
from callsheet.functions.frames import project
from callsheet.llm import bpe, simhash
from callsheet.llm.arrays import packed_ids
from callsheet.llm.classifier import QualityModel, TrainingConfig, fit_classifier
from callsheet.llm.decontamination import to_completion_items, detect_contamination
from callsheet.llm.frames import CLEAN_TEXT_EXPR, make_arrow_udf
from callsheet.llm.katz import KatzModel
from callsheet.llm.katz_scoring import score_texts
from callsheet.llm.quality_rules import check_quality
from callsheet.llm.repeats import remove_duplicate_substrings
from callsheet.llm.surrogates import pseudonymize_pii
from callsheet.llm.token_files import read_token_files, write_token_files
from callsheet.scratch import new_scratch_path

TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2
MIN_QUALITY = 0.3
SURROGATE_KEY_CONF = "spark.callsheet.surrogates.secret"

_CLASSIFIER_HOLDOUT = "crc32(string(doc_id)) % 5 <=> 0"
_LANGUAGE_MODEL_HOLDOUT = "crc32(string(doc_id)) % 7 <=> 2"
_SIZE_BUCKET = (
    f"floor(log2(1D + greatest(coalesce(n_chars, length({CLEAN_TEXT_EXPR})), 0)))"
)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named Parquet table from the folder."""
    return spark.read.parquet((StoragePath(spark, folder) / f"{name}.parquet").pattern)


def default_tokenizer_path() -> Path:
    """Return the tokenizer file path under the ``TOKENIZER_DIR`` environment variable."""
    return Path(os.environ["TOKENIZER_DIR"]) / TOKENIZER


def get_surrogate_key(spark: SparkSession) -> str:
    """Return the session's pseudonymization key. The default is public and for testing only."""
    return spark.conf.get(SURROGATE_KEY_CONF, "public trial key")


def fit_quality_model(documents_df: DataFrame, labels_df: DataFrame) -> QualityModel:
    """Fit a ``quality`` classifier on 80% of the ids, with size bucket as the only metadata."""
    train_labels_df = project(
        labels_df.filter(f"not {_CLASSIFIER_HOLDOUT}"), "doc_id", label="quality"
    )
    return fit_classifier(
        documents_df, train_labels_df, TrainingConfig(metadata=(_SIZE_BUCKET,))
    )


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode each document, returning its token count and id and text digests."""
    return project(
        bpe.encode_and_decode(
            table(spark, folder, "documents"), default_tokenizer_path(), packed=True
        ),
        "doc_id",
        n_tokens="length(token_ids) div 4",
        ids_sha256="sha2(token_ids, 256)",
        decoded_sha256="sha2(decoded, 256)",
    )


def token_file_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all token ids as ORC, then read back each document's offset, length and checksum."""
    output_path = new_scratch_path(spark, "tokens")
    documents_df = table(spark, folder, "documents")
    write_token_files(
        documents_df, output_path, default_tokenizer_path(), END_OF_DOCUMENT_ID
    )
    checksum = crc32(make_arrow_udf(spark, packed_ids, "binary")("token_ids")).alias(
        "ids_crc32"
    )
    return read_token_files(spark, output_path).select(
        "doc_id", "start", "n_tokens", checksum
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's repetition and divergence metrics, and whether it passes the rules."""
    return check_quality(table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's predicted probability of high quality and its holdout flag."""
    documents_df = table(spark, folder, "documents")
    return project(
        fit_quality_model(documents_df, table(spark, folder, "labels")).score(
            documents_df
        ),
        "doc_id",
        held_out=_CLASSIFIER_HOLDOUT,
        score="score",
        predicted=f"int(score >= {MIN_QUALITY}D)",
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    return simhash.find_near_duplicate_groups(table(spark, folder, "documents"))


def repeat_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 400-byte duplicate substrings, returning removal counts and a digest of the rest."""
    return project(
        remove_duplicate_substrings(table(spark, folder, "documents")),
        "doc_id",
        n_bytes=f"bigint(octet_length({CLEAN_TEXT_EXPR}))",
        n_removed="aggregate(repeats, 0L, (bytes, span) -> bytes + span.end - span.start)",
        n_spans="bigint(size(repeats))",
        kept_sha256="sha2(kept, 256)",
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model trained on 6/7 of the ids."""
    documents_df = table(spark, folder, "documents")
    training_df = documents_df.filter(f"not {_LANGUAGE_MODEL_HOLDOUT}")
    model = KatzModel.fit(training_df, new_scratch_path(spark, "language-model"))
    return score_texts(model, documents_df).selectExpr(
        "doc_id",
        f"{_LANGUAGE_MODEL_HOLDOUT} as held_out",
        "n_tokens",
        "n_known",
        f"{model.statistics.n_tokens}L as train_tokens",
        "base_score",
        "score",
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's benchmark contamination flag, leak count and match details."""
    benchmark_df = to_completion_items(table(spark, folder, "benchmark"))
    contamination_df = detect_contamination(
        table(spark, folder, "documents"), benchmark_df
    )
    return project(
        contamination_df,
        "doc_id",
        "contaminated",
        n_leaks="bigint(size(leaks))",
        leaks="leaks",
    )


def surrogate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text with PII pseudonymized, and the number of replacements."""
    pseudonymized_df = pseudonymize_pii(
        table(spark, folder, "documents"), get_surrogate_key(spark)
    )
    return project(
        pseudonymized_df, "doc_id", "text", n_replaced="bigint(size(replaced))"
    )
