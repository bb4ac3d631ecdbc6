"""Exact deduplication of long substrings using a distributed suffix sort.

1. Each text is split into segments around anchors (see ``suffixes``). A segment whose gram is
   unique cannot contain a duplicate, so only its hash is ever shuffled.
2. Spark samples range boundaries from the remaining segments' suffixes and range-partitions them by
   their leading bytes. Each bucket sorts its suffixes with multikey quicksort and finds its
   duplicate windows.
3. A window can have a duplicate in another bucket only if its suffix is a prefix of the bucket's
   first or last suffix. To compare those windows across buckets, they are reversed and sorted
   again, and the few that still touch a boundary are matched by value.

A range boundary can fall anywhere, so even a passage found in a third of all documents is spread
over many buckets. Hashes are only used to rule out matches; every match is confirmed on the bytes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, xxhash64

from callsheet.functions.frames import (
    extend,
    lookup_join,
    project,
    union_all,
    summarize,
)
from callsheet.llm.arrays import (
    coalesce_batches,
    lengths_to_offsets,
    run_offsets,
    get_string_buffers,
)
from callsheet.llm.frames import (
    SPAN_SCHEMA,
    CLEAN_TEXT_EXPR,
    Batches,
    document_key,
    map_batches,
    replace_spans,
    stored,
    join_findings,
)
from callsheet.llm.suffixes import SortedStrings, ByteWindows

MIN_REPEAT_BYTES = 400

# Approximate upper bound on the total size of a bucket's suffixes.
BUCKET_BYTES = 10_000_000
# Limits the range partitioner's sample. Beyond this, a partition holds several consecutive buckets.
MAX_RANGES = 2_000


def remove_duplicate_substrings(
    documents: DataFrame, min_bytes: int = MIN_REPEAT_BYTES
) -> DataFrame:
    """Remove every byte covered by a ``min_bytes``-long substring that also occurs elsewhere.

    Adds ``repeats``, the maximal removed spans as UTF-8 byte offsets ``[start, end)``, and
    ``kept``, the remaining bytes. ``kept`` is binary because a span may end inside a character. All
    occurrences are removed, including those within one text or in duplicate rows, and matches never
    cross text boundaries. Null, empty and short texts have no repeats.
    """
    windows = ByteWindows(min_bytes)
    texts_df = documents.select(
        document_key().alias("document"), expr(CLEAN_TEXT_EXPR).alias("text")
    )
    schema = f"{SPAN_SCHEMA}, anchor long, gram long"
    anchors_df = stored(
        map_batches(texts_df, partial(_extract_anchors, windows), schema)
    )

    forward_df = _sort_and_compare_segments(
        *_find_candidate_segments(texts_df, anchors_df), windows, backwards=False
    )
    boundary_df = forward_df.filter("suffix is not null")
    backward_df = _sort_and_compare_segments(
        boundary_df, boundary_df.count(), windows, backwards=True
    )
    # Each bucket emits a given window only once, so no key has more rows than there are buckets.
    occurrences = "count(*) over (partition by suffix)"
    cross_bucket_df = extend(
        backward_df.filter("suffix is not null"), twins=occurrences
    ).filter("twins > 1")

    match_dfs = [anchors_df.filter("gram is null"), cross_bucket_df]
    match_dfs += [df.filter("suffix is null") for df in (forward_df, backward_df)]
    spans_df = union_all(df.select("document", "start", "end") for df in match_dfs)

    def build_output_columns(repeats: Column) -> dict[str, Column]:
        return {
            "repeats": repeats,
            "kept": replace_spans(repeats, lambda _: lit("")).cast("binary"),
        }

    return join_findings(documents, _merge_spans(spans_df), build_output_columns)


def _extract_anchors(windows: ByteWindows, batches: Batches) -> Batches:
    """Emit one row per distinct segment in each batch, plus null-gram spans for its duplicates."""
    for batch in batches:
        data, offsets = get_string_buffers(batch["text"])
        text_idx, start, anchor, end, gram = windows.segments(data, offsets)
        _, inverse, counts = np.unique(gram, return_inverse=True, return_counts=True)
        candidates = np.flatnonzero(counts[inverse] > 1)
        canonical_idx, first_seen, content = np.arange(len(gram)), {}, data.tobytes()
        canonical_idx[candidates] = [
            first_seen.setdefault(content[low:high], row)
            for row, low, high in zip(
                *map(memoryview, (candidates, start[candidates], end[candidates]))
            )
        ]

        def make_batch(
            first: np.ndarray, last: np.ndarray, grams: pa.Array
        ) -> pa.RecordBatch:
            base = offsets[text_idx[first]]
            columns = [
                start[first] - base,
                end[last] - base,
                anchor[first] - base,
                grams,
            ]
            names = ["document", "start", "end", "anchor", "gram"]
            return pa.record_batch(
                [batch["document"].take(text_idx[first]), *columns], names
            )

        distinct = np.unique(canonical_idx)
        yield make_batch(distinct, distinct, pa.array(gram[distinct]))
        duplicates = np.flatnonzero(np.bincount(canonical_idx)[canonical_idx] > 1)
        if len(duplicates):
            runs = run_offsets(
                lengths_to_offsets(start[duplicates[1:]] >= end[duplicates[:-1]])
            )
            yield make_batch(
                duplicates[runs[:-1]],
                duplicates[runs[1:] - 1],
                pa.nulls(len(runs) - 1, pa.int64()),
            )


def _find_candidate_segments(
    texts_df: DataFrame, anchors_df: DataFrame
) -> tuple[DataFrame, int]:
    """Return the bytes of the segments whose gram is not unique, and the number of segments."""
    anchors_df = anchors_df.filter("gram is not null")
    duplicate_grams_df = summarize(anchors_df, "gram", uses="count(*)").filter(
        "uses > 1"
    )
    candidates_df = lookup_join(anchors_df, duplicate_grams_df, "gram").filter(
        "uses is not null"
    )
    offsets_expr = "collect_set(struct(start, anchor, end))"
    offsets_df = stored(summarize(candidates_df, "document", places=offsets_expr))
    segment_expr = (
        "struct(at.start, substring(data, at.start + 1, at.anchor - at.start) as context,"
        " substring(data, at.anchor + 1, at.end - at.anchor) as suffix)"
    )
    explode_expr = f"inline(transform(array(binary(text)), data -> transform(places, at -> {segment_expr}))[0])"
    count = summarize(offsets_df, count="coalesce(sum(size(places)), 0)").first()[
        "count"
    ]
    return (
        texts_df.join(offsets_df, "document").selectExpr("document", explode_expr),
        count,
    )


def _sort_and_compare_segments(
    segments: DataFrame, count: int, windows: ByteWindows, backwards: bool
) -> DataFrame:
    """Return duplicate spans (null ``suffix``) and the candidates to compare across buckets."""
    bucket_rows = math.ceil(BUCKET_BYTES / windows.length)
    n_buckets = max(math.ceil(count / bucket_rows), 1)
    tie_breaker = xxhash64("document", "start")
    partitioned_df = segments.repartitionByRange(
        min(n_buckets, MAX_RANGES), "suffix", tie_breaker
    )
    if n_buckets > MAX_RANGES:
        partitioned_df = partitioned_df.sortWithinPartitions("suffix")
    else:
        bucket_rows = math.inf
    compare = partial(_compare_buckets, windows, backwards, bucket_rows)
    return stored(
        map_batches(
            partitioned_df, compare, f"{SPAN_SCHEMA}, context binary, suffix binary"
        )
    )


class _BucketSpan(NamedTuple):
    """A span in a bucket row's document: a confirmed duplicate, or bytes for the next pass."""

    row: int
    start: int
    end: int
    context: bytes | None = None
    suffix: bytes | None = None


def _compare_buckets(
    windows: ByteWindows, backwards: bool, size: float, batches: Batches
) -> Batches:
    for bucket in coalesce_batches(batches, size):
        if spans := list(_scan_bucket(windows, backwards, bucket)):
            rows, starts, ends, *binary_columns = zip(*spans)
            columns = [
                bucket["document"].take(list(rows)).combine_chunks(),
                starts,
                ends,
            ]
            columns += [pa.array(column, pa.binary()) for column in binary_columns]
            yield pa.record_batch(columns, ["document", *_BucketSpan._fields[1:]])


def _scan_bucket(
    windows: ByteWindows, backwards: bool, bucket: pa.Table
) -> Iterator[_BucketSpan]:
    starts, contexts, suffixes = (
        bucket[n].to_pylist() for n in ("start", "context", "suffix")
    )

    def span_around_anchor(row: int, before: int, after: int) -> tuple[int, int, int]:
        offset = (
            len(suffixes[row]) - after if backwards else len(contexts[row]) - before
        )
        return row, starts[row] + offset, starts[row] + offset + before + after

    sorted_suffixes = SortedStrings(suffixes)
    min_before, max_before = windows.repeated(
        sorted_suffixes, SortedStrings([c[::-1] for c in contexts])
    )
    for row in np.flatnonzero(max_before >= 0):
        yield _BucketSpan(
            *span_around_anchor(row, max_before[row], windows.length - min_before[row])
        )

    # Identical segments and windows were already reported above, so keep one representative of each.
    boundary_segments = {
        (contexts[row], suffixes[row][:prefix_len]): row
        for row, prefix_len in enumerate(sorted_suffixes.shared_with_ends().tolist())
        if len(contexts[row]) + prefix_len >= windows.length
    }
    distinct_windows = {}
    for (context, suffix), row in boundary_segments.items():
        if not backwards:
            reversed_bytes = (context + suffix)[::-1]
            anchor = len(suffix) - windows.gram
            span = span_around_anchor(row, len(context), len(suffix))
            yield _BucketSpan(*span, reversed_bytes[:anchor], reversed_bytes[anchor:])
            continue
        for before in range(windows.length - len(suffix), len(context) + 1):
            after = windows.length - before
            window = context[len(context) - before :] + suffix[:after]
            distinct_windows[window] = span_around_anchor(row, before, after)
    for window, span in distinct_windows.items():
        yield _BucketSpan(*span, b"", window)


def _merge_spans(spans_df: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans into a sorted array per document."""
    window_spec = "partition by document order by start, end"
    prev_max_end = f"max(end) over ({window_spec} rows between unbounded preceding and 1 preceding)"
    flagged_df = extend(spans_df, opens_run=f"start > {prev_max_end}")
    numbered_df = extend(flagged_df, run=f"count_if(opens_run) over ({window_spec})")
    merged_df = summarize(
        numbered_df, "document", "run", start="min(start)", end="max(end)"
    )
    collected_df = summarize(
        merged_df, "document", found="collect_list(struct(start, end))"
    )
    return project(collected_df, "document", found="sort_array(found)")
