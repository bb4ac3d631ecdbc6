"""Tests for the predefined queries and the pipeline on sample, edge-case and empty tables."""

from __future__ import annotations

import re
import zlib
from hashlib import sha256

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from callsheet.llm import queries
from callsheet.llm.frames import stored
from tests.llm.support import EDGE_CASE_TEXTS, get_tokenizer_path
from tests.support import make_arrow_table, collect_by_key, records, get_sample_data_dir

COLUMNS = {
    queries.bpe_round_trip: "n_tokens bigint, ids_sha256 string, decoded_sha256 string",
    queries.quality_verdicts: (
        "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint,"
        " n_repeat_words bigint, base_failed boolean, kept boolean"
    ),
    queries.repeat_removal: "n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string",
    queries.quality_scores: "held_out boolean, score double, predicted int",
    queries.language_model_scores: (
        "held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint,"
        " base_score double, score double"
    ),
    queries.benchmark_leaks: "contaminated boolean, n_leaks bigint",
    queries.near_duplicates: "fingerprint string, component_id bigint",
    queries.token_file_round_trip: "start bigint, n_tokens bigint, ids_crc32 bigint",
    queries.surrogate_texts: "text string, n_replaced bigint",
}
SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality bigint",
    "benchmark": "item_id bigint, text string",
}


def write_tables(data_dir, **rows_by_table):
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, rows_by_table.get(name, ())),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


@pytest.mark.parametrize("query", COLUMNS)
def test_empty_input_returns_no_rows_with_expected_schema(spark, tmp_path, query):
    result_df = query(spark, write_tables(tmp_path))
    assert ", ".join(map(" ".join, result_df.dtypes)).startswith(
        f"doc_id bigint, {COLUMNS[query]}"
    )
    assert records(result_df) == []


def test_token_digests_match_reference_tokenizer(spark):
    data_dir = get_sample_data_dir("sf0.001")
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path()))
    encoded = collect_by_key(queries.bpe_round_trip(spark, data_dir), "doc_id")
    written = collect_by_key(queries.token_file_round_trip(spark, data_dir), "doc_id")
    start = 0
    for doc_id, row in sorted(
        collect_by_key(queries.table(spark, data_dir, "documents"), "doc_id").items()
    ):
        ids = tokenizer.encode(row["text"], add_special_tokens=False).ids
        packed = np.array([*ids, 2], "<u4")
        text = tokenizer.decode(ids, skip_special_tokens=False)
        digests = sha256(packed[:-1]).hexdigest(), sha256(text.encode()).hexdigest()
        assert tuple(encoded[doc_id].values()) == (doc_id, len(ids), *digests)
        assert tuple(written[doc_id].values()) == (
            doc_id,
            start,
            len(packed),
            zlib.crc32(packed),
        )
        start += len(packed)


def test_held_out_labels_are_predicted_without_leaking_into_training(spark):
    data_dir = get_sample_data_dir("sf0.01")
    documents_df, labels_df = (
        queries.table(spark, data_dir, name) for name in ("documents", "labels")
    )
    scores = collect_by_key(queries.quality_scores(spark, data_dir), "doc_id")
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, row in scores.items()
    )
    held_out_rows = [
        row for row in records(labels_df) if scores[row["doc_id"]]["held_out"]
    ]
    assert (
        np.mean(
            [
                scores[row["doc_id"]]["predicted"] == row["quality"]
                for row in held_out_rows
            ]
        )
        > 0.95
    )

    flipped_label_expr = (
        "if(crc32(string(doc_id)) % 5 = 0, 1 - quality, quality) as quality"
    )
    model = queries.fit_quality_model(
        documents_df, labels_df.selectExpr("doc_id", flipped_label_expr)
    )
    for row in records(model.score(documents_df)):
        assert row["score"] == scores[row["doc_id"]]["score"]


def test_each_pipeline_stage_takes_effect(spark):
    data_dir = get_sample_data_dir("sf0.01")
    documents_df = queries.table(spark, data_dir, "documents")
    input_dtypes = documents_df.dtypes
    snapshots = [collect_by_key(documents_df, "doc_id")]
    for _, stage in corpus_pipeline.STAGES:
        assert documents_df.dtypes == input_dtypes
        documents_df = stored(stage(spark, documents_df, data_dir))
        snapshots.append(collect_by_key(documents_df, "doc_id"))
    raw, filtered, deduplicated, decontaminated, anonymized, encoded = snapshots
    assert raw.keys() > filtered.keys() > deduplicated.keys() > decontaminated.keys()
    assert decontaminated.keys() == anonymized.keys() == encoded.keys()
    assert (
        len({row["text"] for row in deduplicated.values()})
        == len(deduplicated)
        > 0.7 * len(raw)
    )

    items = [
        row["text"] for row in records(queries.table(spark, data_dir, "benchmark"))
    ]
    contaminated_ids = {
        doc_id
        for doc_id, row in deduplicated.items()
        if any(item in row["text"] for item in items)
    }
    assert deduplicated.keys() - decontaminated.keys() == contaminated_ids
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path()))
    for doc_id, row in anonymized.items():
        original_text = decontaminated[doc_id]["text"]
        assert not any(
            email in row["text"] for email in re.findall(r"\S+@\S+", original_text)
        )
        assert row["text"] == original_text or re.search(r"\d|AKIA", original_text)
        assert row["n_chars"] == len(row["text"])
        assert encoded[doc_id]["token_ids"] == tokenizer.encode(row["text"]).ids


@pytest.mark.parametrize("texts", [[], EDGE_CASE_TEXTS], ids=["empty", "odd"])
def test_stages_handle_nulls_duplicate_rows_and_column_name_collisions(
    spark, tmp_path, texts
):
    rows = [
        {"doc_id": doc_id or None, "text": text} for doc_id, text in enumerate(texts)
    ] * 2
    data_dir = write_tables(tmp_path, documents=rows, labels=[{}], benchmark=[{}])
    extra_columns = [
        "row",
        "score",
        "label",
        "contaminated",
        "leaks",
        "replaced",
        "document",
        "token_ids",
    ]
    documents_df = queries.table(spark, data_dir, "documents").selectExpr(
        "*", *(f"7 as {name}" for name in extra_columns)
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_dtypes, documents_df = documents_df.dtypes, stored(
            stage(spark, documents_df, data_dir)
        )
        assert documents_df.dtypes == input_dtypes
        assert all(
            row[name] == 7 for row in records(documents_df) for name in extra_columns
        )
    encoded = collect_by_key(
        corpus_pipeline.encode_tokens(spark, documents_df, data_dir), "doc_id"
    )
    assert encoded.keys() == ({1, 3, 4, 5} if texts else set())
