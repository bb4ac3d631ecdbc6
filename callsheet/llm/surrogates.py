"""Pseudonymization of PII and secrets with keyed surrogates of the same entity type.

Each entity maps to one surrogate across the corpus, which preserves referential integrity. Spark
checks every candidate surrogate against all other surrogates and all real entities, and retries on
collision. Distinct entities therefore stay distinct, and no surrogate equals a real value in the
corpus. Given names, which many people share, are instead permuted within their gender and script.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import count

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr, inline, struct

from callsheet.functions.frames import lookup_join, project, union_all, summarize
from callsheet.llm import entities
from callsheet.llm.frames import (
    CLEAN_TEXT_EXPR,
    make_arrow_udf,
    document_key,
    replace_spans,
    stored,
    join_findings,
)

_MENTIONS_SCHEMA = (
    "array<struct<start: long, end: long, mention: string, entity: string>>"
)
_MENTION_ARROW_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "end": pa.int64(),
        "mention": pa.string(),
        "entity": pa.string(),
    }
)


def pseudonymize_pii(documents: DataFrame, key: str) -> DataFrame:
    """Replace PII in ``text`` and add a ``replaced`` column with each mention's kind, surrogate
    and UTF-8 byte offsets in the original text.

    Texts without mentions, including nulls, are left unchanged and never shuffled. Duplicate rows
    are rewritten identically. Keep the key secret: anyone who has it can test guesses of the
    original value behind a surrogate.
    """
    spark = documents.sparkSession
    find_mentions_udf = make_arrow_udf(spark, _find_mentions, _MENTIONS_SCHEMA)
    scanned_df = documents.select(
        struct("*").alias("row"),
        document_key().alias("document"),
        find_mentions_udf(expr(CLEAN_TEXT_EXPR)).alias("mentions"),
    )
    pii_df = stored(scanned_df.filter("size(mentions) > 0"))
    mentions = pii_df.select("document", inline("mentions"))
    assigned_df = lookup_join(mentions, assign_surrogates(mentions, key), "entity")
    match_format_udf = make_arrow_udf(
        spark, partial(_map_rows, entities.in_spelling), "string"
    )
    edit_expr = "struct(start, end, substring_index(entity, ':', 1) as kind, surrogate)"
    formatted_df = assigned_df.withColumn(
        "surrogate", match_format_udf("mention", "surrogate")
    )
    edits_df = summarize(
        formatted_df, "document", found=f"sort_array(collect_set({edit_expr}))"
    )

    def apply_edits(spans: Column) -> dict[str, Column]:
        return {
            "text": replace_spans(spans, lambda span: span.surrogate),
            "replaced": spans,
        }

    rewritten_df = join_findings(pii_df.select("row.*"), edits_df, apply_edits)
    unchanged_df = scanned_df.filter("size(mentions) = 0").select("row.*")
    return union_all([rewritten_df, unchanged_df.withColumn("replaced", array())])


def assign_surrogates(mentions: DataFrame, key: str) -> DataFrame:
    """Assign each distinct ``entity`` a ``surrogate``. On collision, the smallest entity wins."""
    pending_df = stored(mentions.select("entity").distinct())
    real_values_df = project(
        pending_df.filter("not startswith(entity, 'given_name:')"), surrogate="entity"
    )
    assigned_dfs = []
    for attempt in count():
        generate_candidates = partial(
            _map_rows, partial(entities.proposal, key.encode(), attempt=attempt)
        )
        surrogate = make_arrow_udf(
            mentions.sparkSession, generate_candidates, "string"
        )("entity")
        candidates_df = pending_df.withColumn("surrogate", surrogate)
        deduplicated_df = summarize(candidates_df, "surrogate", entity="min(entity)")
        reserved_df = union_all(
            [real_values_df, *(df.select("surrogate") for df in assigned_dfs)]
        )
        assigned_dfs.append(
            stored(deduplicated_df.join(reserved_df, "surrogate", "left_anti"))
        )
        if assigned_dfs[-1].count() == pending_df.count():
            return union_all(assigned_dfs)
        pending_df = stored(pending_df.join(assigned_dfs[-1], "entity", "left_anti"))


def _map_rows(function: Callable[..., str], *columns: pa.Array) -> pa.Array:
    return pa.array(
        map(function, *(column.to_pylist() for column in columns)), pa.string()
    )


def _find_mentions(texts: pa.Array) -> pa.ListArray:
    candidates = pc.if_else(
        pc.match_substring_regex(texts, entities.MENTION_PREFILTER_PATTERN), texts, ""
    )
    mentions = [
        list(_mentions_with_byte_offsets(text)) if text else []
        for text in candidates.to_pylist()
    ]
    return pa.array(mentions, pa.list_(_MENTION_ARROW_TYPE))


def _mentions_with_byte_offsets(text: str) -> Iterator[tuple[int, int, str, str]]:
    """Yield the UTF-8 byte offsets, matched text and entity of each mention."""
    prev_end = end_byte = 0
    for start, end, entity in entities.detect_mentions(text):
        start_byte = end_byte + len(text[prev_end:start].encode())
        prev_end = end
        end_byte = start_byte + len(text[start:end].encode())
        yield start_byte, end_byte, text[start:end], entity
