"""Near-duplicate detection with SimHash fingerprints and a self-join of binary tries.

Two fingerprints within Hamming distance k match on at least one of any k + 1 disjoint bit blocks.
Spark therefore partitions the distinct fingerprints into subtries keyed by one block each, and
recursively splits oversized subtries on blocks of the remaining bits. Each task traverses pairs of
nodes in a subtrie and prunes a pair once its distance exceeds k. It emits only enough edges to span
each connected component, so exact and near duplicates are never expanded into all pairs.
"""

from __future__ import annotations

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, struct

from callsheet.functions.frames import (
    extend,
    lookup_join,
    project,
    union_all,
    summarize,
)
from callsheet.llm.arrays import (
    to_list_array,
    list_offsets,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    split_words,
)
from callsheet.llm.components import LINK_SCHEMA, connected_components, union_labels
from callsheet.llm.frames import (
    CLEAN_TEXT_EXPR,
    Batches,
    make_arrow_udf,
    map_batches,
    stored,
)

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

# Larger subtries are split again. This bounds per-task memory and work without affecting results.
MAX_SUBTRIE_LEAVES = 4096
_PAIRS_AT_ONCE = 1 << 16

# Row b holds the eight bits of byte b, least significant bit first.
_BYTE_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)
_MIXED = -1


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the ``doc_id``, hex ``fingerprint`` and ``component_id`` of each row.

    A fingerprint bit is set if it is set in over half the XXH64 hashes of the text's shingles,
    after ASCII lowercasing. A text shorter than a shingle counts as one shingle. Null, empty and
    blank texts get fingerprint zero, which is matched like any other. Fingerprints are connected if
    their Hamming distance is at most ``max_distance``. A component's id is its smallest ``doc_id``,
    or null if all of its ids are null.
    """
    members = _assign_components(documents, shingle_words, max_distance)
    component_ids = summarize(members, "root", component_id="min(doc_id)")
    return project(
        lookup_join(members, component_ids, "root"),
        "doc_id",
        fingerprint="lower(lpad(hex(node), 16, '0'))",
        component_id="component_id",
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id in each component, deduplicating identical rows."""
    members = _assign_components(documents, shingle_words, max_distance)
    representatives = summarize(
        members, "root", first="min(struct(doc_id is null, doc_id, text_hash))"
    )
    keyed_df = documents.select(struct("*").alias("row"), "doc_id", _text_hash())
    join_condition = "doc_id <=> first.doc_id and text_hash = first.text_hash"
    matched_df = keyed_df.join(representatives, expr(join_condition), "left_semi")
    if (
        summarize(members, "doc_id", "text_hash", rows="count(*)")
        .filter("rows > 1")
        .isEmpty()
    ):
        return matched_df.select("row.*")
    return matched_df.dropDuplicates(["doc_id", "text_hash"]).select("row.*")


def build_hamming_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return edges that connect ``node`` values as all pairs within ``max_distance`` would."""
    expand_masks_udf = make_arrow_udf(
        fingerprints.sparkSession,
        partial(_expand_block_masks, max_distance + 1),
        "array<long>",
    )
    pending_df = project(fingerprints, "node", fixed="0L")
    finished_dfs = []
    while not finished_dfs or not pending_df.isEmpty():
        masks_df = pending_df.distinct().select(
            "node", expand_masks_udf("fixed").alias("masks")
        )
        bucketed_df = project(masks_df, "node", fixed="explode(masks)")
        bucketed_df = extend(
            bucketed_df, subtrie="struct(fixed, node & fixed as prefix)"
        )
        # A subtrie with few free bits left cannot hold many distinct fingerprints.
        is_large = f"count(*) > {MAX_SUBTRIE_LEAVES} and bit_count(~min(fixed)) > {max_distance}"
        oversized_df = summarize(bucketed_df, "subtrie", is_large=is_large).filter(
            "is_large"
        )
        bucketed_df = stored(
            lookup_join(bucketed_df, oversized_df, "subtrie").drop("subtrie")
        )
        finished_dfs.append(bucketed_df.filter("is_large is null"))
        pending_df = bucketed_df.filter("is_large")
    leaves = extend(union_all(finished_dfs), prefix="node & fixed")
    subtries = summarize(leaves, "fixed", "prefix", leaves="collect_set(node)")
    subtries = subtries.select("leaves").filter("size(leaves) > 1")
    return map_batches(
        subtries, partial(_find_spanning_edges, max_distance), LINK_SCHEMA
    )


def _text_hash() -> Column:
    return expr(f"xxhash64({CLEAN_TEXT_EXPR})").alias("text_hash")


def _assign_components(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's id, text hash, fingerprint (``node``) and component (``root``)."""
    fingerprint_udf = make_arrow_udf(
        documents.sparkSession, partial(_compute_fingerprints, shingle_words), "long"
    )
    nodes = stored(
        documents.select(
            "doc_id", _text_hash(), fingerprint_udf(expr(CLEAN_TEXT_EXPR)).alias("node")
        )
    )
    roots = connected_components(build_hamming_edges(nodes, max_distance))
    joined_df = nodes.join(roots, "node", "left")
    return project(
        joined_df, "doc_id", "text_hash", "node", root="coalesce(root, node)"
    )


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    words, offsets = split_words(pc.ascii_lower(texts))
    word_counts = np.diff(offsets)
    shingle_counts = np.where(
        word_counts > 0, np.maximum(word_counts - shingle_words + 1, 1), 0
    )
    row_indices = offsets_to_row_indices(lengths_to_offsets(shingle_counts))
    shingle_starts = concat_ranges(offsets[:-1], shingle_counts)
    shingle_ends = np.minimum(shingle_starts + shingle_words, offsets[1:][row_indices])

    # Join all words into one buffer so that each shingle is a contiguous slice of it.
    all_words = to_list_array(words.cast(pa.binary()), np.array([0, len(words)]))
    buffer = pc.binary_join(all_words, b" ")[0].as_py()
    byte_offsets = lengths_to_offsets(pc.binary_length(words).to_numpy() + 1)
    slices = map(
        slice,
        memoryview(byte_offsets[shingle_starts]),
        memoryview(byte_offsets[shingle_ends] - 1),
    )
    hashes = map(
        xxhash.xxh64_intdigest, map(buffer.__getitem__, slices), repeat(HASH_SEED)
    )
    hash_bytes = (
        np.fromiter(hashes, "<u8", len(shingle_starts)).view(np.uint8).reshape(-1, 8)
    )

    n_bins = 256 * len(texts)
    bit_counts = [
        np.bincount(256 * row_indices + byte, minlength=n_bins).reshape(-1, 256)
        @ _BYTE_BITS
        for byte in hash_bytes.T
    ]
    bits = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return pa.array(np.packbits(bits, bitorder="little").view("<i8"))


def _expand_block_masks(blocks: int, masks: pa.Array) -> pa.Array:
    """Expand each mask into ``blocks`` masks, each of which also fixes one block of free bits."""
    unique_masks, inverse = np.unique(masks.to_numpy(), return_inverse=True)
    bits = np.int64(1) << np.arange(63, -1, -1)
    expanded_masks = [
        [mask | block.sum() for block in np.array_split(bits[mask & bits == 0], blocks)]
        for mask in unique_masks
    ]
    return pa.array(expanded_masks, pa.list_(pa.int64())).take(inverse)


def _find_spanning_edges(max_distance: int, batches: Batches) -> Batches:
    for batch in batches:
        nodes = batch["leaves"].flatten().to_numpy()
        subtrie = offsets_to_row_indices(list_offsets(batch["leaves"]))
        nodes = nodes[np.lexsort([nodes.view(np.uint64), subtrie])]
        roots = nodes[
            _PatriciaTries(nodes.view(np.uint64), subtrie).self_join(max_distance)
        ]
        yield pa.record_batch({"node": nodes, "root": roots}).filter(nodes != roots)


class _PatriciaTries:
    """Path-compressed binary tries over runs of sorted, distinct fingerprints.

    The n leaves are nodes 0 to n - 1, and internal node n + i branches between leaves i and i + 1.
    For each node, ``bits`` holds the fingerprint of one of its leaves, and ``open`` is a mask of
    the bits that vary among its leaves.
    """

    def __init__(self, leaves: np.ndarray, subtrie: np.ndarray) -> None:
        self.size = size = len(leaves)
        self.bits = np.tile(leaves, 2)
        self.open = np.zeros(2 * size, np.uint64)
        self.zero, self.one = np.zeros((2, 2 * size), np.int64)
        self.levels: list[np.ndarray] = []

        all_splits = np.flatnonzero(subtrie[:-1] == subtrie[1:])
        powers = np.uint64(1) << np.arange(64, dtype=np.uint64)
        heights = powers.searchsorted(
            leaves[all_splits] ^ leaves[all_splits + 1], side="right"
        )
        # Build bottom-up. A subtree's two outermost leaves point to its root and to each other.
        roots = np.arange(size)
        opposite_leaf = np.arange(size)
        for level in np.unique(heights):
            splits = all_splits[heights == level]
            parents = size + splits
            first = opposite_leaf[splits]
            last = opposite_leaf[splits + 1]
            self.zero[parents], self.one[parents] = left, right = (
                roots[splits],
                roots[splits + 1],
            )
            self.open[parents] = (
                self.open[left]
                | self.open[right]
                | (leaves[splits] ^ leaves[splits + 1])
            )
            roots[first] = roots[last] = parents
            opposite_leaf[first], opposite_leaf[last] = last, first
            self.levels.append(parents)

    def self_join(self, max_distance: int) -> np.ndarray:
        """Label each leaf with the first leaf reachable in hops of up to ``max_distance`` bits."""
        labels = np.concatenate([np.arange(self.size), np.full(self.size, _MIXED)])
        pending = [
            np.stack([self.zero[parents], self.one[parents]])
            for parents in reversed(self.levels)
        ]
        edges = np.empty((2, 0), np.int64)
        while pending:
            pairs = pending.pop()
            if pairs.shape[1] > _PAIRS_AT_ONCE:
                pending += np.array_split(pairs, 2, axis=1)
                continue
            a, b = pairs
            varying_bits = self.open[a] | self.open[b]
            min_distance = np.bitwise_count(
                (self.bits[a] ^ self.bits[b]) & ~varying_bits
            )
            # Prune subtrees that are already in the same component, since they add no new edges.
            is_candidate = (min_distance <= max_distance) & (
                (labels[a] != labels[b]) | (labels[a] == _MIXED)
            )
            edges = np.hstack([edges, pairs[:, is_candidate & (varying_bits == 0)]])
            a, b = pairs[:, is_candidate & (varying_bits != 0)]
            if len(a):
                higher, lower = np.where(self.open[a] > self.open[b], [a, b], [b, a])
                pending.append(
                    np.block([[self.zero[higher], self.one[higher]], [lower, lower]])
                )
            if 4 * edges.shape[1] > self.size or not pending:
                self._unite(labels, edges)
                edges = edges[:, :0]
        return labels[: self.size]

    def _unite(self, labels: np.ndarray, edges: np.ndarray) -> None:
        """Merge the components of connected leaves and propagate shared labels up the tries."""
        labels[: self.size] = union_labels(labels[: self.size], *edges)
        for parents in self.levels:
            left = labels[self.zero[parents]]
            right = labels[self.one[parents]]
            labels[parents] = np.where(left == right, left, _MIXED)
