"""Five-stage pipeline that turns raw documents into token IDs for training.

Each stage takes a Spark session, the previous stage's output, and the directory containing the
``labels`` and ``benchmark`` tables. All stages except the last preserve their input columns,
regardless of name. See the operators for how null or empty text, duplicate rows and empty tables
are handled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from callsheet.llm import bpe, queries
from callsheet.llm.decontamination import to_completion_items, detect_contamination
from callsheet.llm.frames import stored
from callsheet.llm.simhash import drop_near_duplicates
from callsheet.llm.surrogates import pseudonymize_pii


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. If there are no labels, keep them all."""
    model = queries.fit_quality_model(docs, queries.table(spark, sf_dir, "labels"))
    scored_df = model.score(_pack_original_row(docs, "text", "n_chars"))
    return scored_df.filter(col("score") >= queries.MIN_QUALITY).select("row.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest ID per group."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    benchmark_df = to_completion_items(queries.table(spark, sf_dir, "benchmark"))
    flagged_df = detect_contamination(
        _pack_original_row(docs, "doc_id", "text"), benchmark_df
    )
    return flagged_df.filter("not contaminated").select("row.*")


def replace_with_surrogates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with surrogate values and recompute ``n_chars`` for the modified texts."""
    key = queries.get_surrogate_key(spark)
    pseudonymized_df = pseudonymize_pii(_pack_original_row(docs, "doc_id", "text"), key)
    n_chars = when(size("replaced") > 0, length("text")).otherwise(col("row.n_chars"))
    overrides = {"text": col("text"), "n_chars": n_chars}
    columns = [
        overrides.get(name, col("row")[name]).alias(name) for name in docs.columns
    ]
    return pseudonymized_df.select(columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's ``token_ids``, token count and SHA-256 of the decoded text."""
    return bpe.encode_and_decode(docs, queries.default_tokenizer_path()).selectExpr(
        "doc_id",
        "token_ids",
        "bigint(size(token_ids)) as n_tokens",
        "sha2(decoded, 256) as decoded_sha256",
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("pii_surrogates", replace_with_surrogates),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each output."""
    docs = queries.table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs


def _pack_original_row(docs: DataFrame, *input_cols: str) -> DataFrame:
    """Select ``input_cols`` plus the original row as a struct, which outputs cannot overwrite."""
    return docs.select(struct("*").alias("row"), *input_cols)
