"""Tests for byte-pair encoding and ORC token files, using the tokenizers library as a reference."""

from __future__ import annotations

import json
from itertools import accumulate
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from callsheet.llm import bpe, token_files, tokenizing
from callsheet.llm.token_files import OrcLayout, read_token_files, write_token_files
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_prose,
    get_tokenizer_path,
)
from tests.support import get_executed_plan, frame, collect_by_key, records

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
FRAGMENTS = [
    *" \n\t.,'!a1é\u0301\u00a0\u2003\x1c\x85×ΣİßK漢😀",
    *(
        "'s",
        "'LL",
        "aaaa",
        "the",
        "ΟΔΟΣ",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
    ),
]
TEXTS = [
    *EDGE_CASE_TEXTS,
    "".join(FRAGMENTS),
    "a" * 5001,
    "abab" * 700,
    generate_prose(Random(1), 60_000),
    "x",
]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@pytest.mark.parametrize("module", [bpe, token_files])
def test_encoder_matches_reference_tokenizer_on_arbitrary_text(
    name, module, monkeypatch
):
    monkeypatch.setattr(tokenizing, "MEMO_BYTES", 300)
    tokenizer_json = get_tokenizer_path(name).read_text()
    tokenizer = Tokenizer.from_str(tokenizer_json)
    encoder = module._encoder(tokenizer_json)
    fragments = st.one_of(st.sampled_from(FRAGMENTS), st.text(max_size=3))

    @settings(max_examples=200, deadline=None, database=None)
    @given(
        st.lists(st.lists(fragments, max_size=25).map("".join), min_size=1, max_size=4)
    )
    def assert_token_ids_match(texts):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert encoder(pa.array(texts)).to_pylist() == expected

    assert_token_ids_match()


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_encode_and_decode_match_reference_tokenizer(spark, name):
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(name)))
    documents_df = make_documents_df(spark, TEXTS).selectExpr(
        "*", "'' as token_ids", "1 as decoded", "2 as other"
    )
    encoded_df = bpe.encode(documents_df, get_tokenizer_path(name))
    result = collect_by_key(bpe.decode(encoded_df, get_tokenizer_path(name)), "doc_id")
    for doc_id, text in enumerate(TEXTS):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert result[doc_id]["token_ids"] == ids
        assert result[doc_id]["decoded"] == tokenizer.decode(
            ids, skip_special_tokens=False
        )
        assert result[doc_id]["other"] == 2
        assert name != "byte_bpe_50k.json" or result[doc_id]["decoded"] == (text or "")


def test_decode_skips_null_and_out_of_range_token_ids(spark):
    token_ids_df = spark.sql(
        "values (array(320, null, -5, 999999, 49407)), (null) as t(token_ids)"
    )
    decoded = [
        row["decoded"]
        for row in records(bpe.decode(token_ids_df, get_tokenizer_path()))
    ]
    assert decoded == ["a</w> <|endoftext|>", ""]


def test_rejects_tokenizer_whose_tokens_can_span_words(spark, tmp_path):
    tokenizer_config = json.loads(get_tokenizer_path().read_text())
    del tokenizer_config["pre_tokenizer"]["pretokenizers"][0]
    (tmp_path / "spanning.json").write_text(json.dumps(tokenizer_config))
    with pytest.raises(ValueError, match="splits texts into words"):
        bpe.encode(make_documents_df(spark, ["a"]), tmp_path / "spanning.json")


def test_token_files_form_contiguous_stream_ordered_by_doc_id(spark, tmp_path):
    rng = Random(2)
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path()))
    rows = [
        (rng.randrange(-9, 300), generate_prose(rng, rng.randrange(30)))
        for _ in range(200)
    ]
    rows += [(None, text) for text in EDGE_CASE_TEXTS] + [(7, "the same row")] * 100
    documents_df = frame(spark, "doc_id bigint, text string", rows).selectExpr(
        "*", "'x' as shard"
    )
    write_token_files(
        documents_df, tmp_path, get_tokenizer_path(), 2, OrcLayout(shards=5)
    )

    rows.sort(key=lambda row: (row[0] is not None, row[0], (row[1] or "").encode()))
    expected_ids = [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        for _, text in rows
    ]
    result = records(read_token_files(spark, tmp_path).orderBy("start"))
    assert [row["doc_id"] for row in result] == [doc_id for doc_id, _ in rows]
    assert [row["token_ids"] for row in result] == expected_ids
    assert [row["start"] + row["n_tokens"] for row in result] == list(
        accumulate(map(len, expected_ids))
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(documents_df, tmp_path, get_tokenizer_path(), 2)


def test_token_files_use_stripes_run_length_encoding_and_bloom_filters(spark, tmp_path):
    even_ids_df = spark.range(0, 8000, 2).selectExpr(
        "id as doc_id", "sha2(string(id), 256) as text"
    )
    layout = OrcLayout(shards=1, stripe_bytes=1 << 16, rows_per_index_entry=1000)
    write_token_files(even_ids_df, tmp_path, get_tokenizer_path(), 2, layout)

    (orc_path,) = (tmp_path / "shards").glob("*.orc")
    jvm, orc = spark._jvm, spark._jvm.org.apache.orc
    options = orc.OrcFile.readerOptions(spark._jsc.hadoopConfiguration())
    reader = orc.OrcFile.createReader(
        jvm.org.apache.hadoop.fs.Path(str(orc_path)), options
    )
    footer = reader.rows().readStripeFooter(reader.getStripes()[0])
    assert len(reader.getStripes()) > 1
    assert reader.getRowIndexStride() == 1000
    _, *encodings = footer.getColumnsList()
    assert {encoding.getKind().name() for encoding in encodings} == {"DIRECT_V2"}
    doc_id_stream_kinds = {
        stream.getKind().name()
        for stream in footer.getStreamsList()
        if stream.getColumn() == 1
    }
    assert {"ROW_INDEX", "BLOOM_FILTER_UTF8"} <= doc_id_stream_kinds

    def count_scanned_rows(doc_id):
        filtered_df = spark.read.orc(str(orc_path)).filter(f"doc_id = {doc_id}")
        filtered_df.collect()
        scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    assert (count_scanned_rows(5000), count_scanned_rows(5001)) == (1000, 0)
    single_document_df = read_token_files(spark, tmp_path).filter("doc_id = 5000")
    assert "EqualTo(doc_id,5000)" in get_executed_plan(single_document_df)
