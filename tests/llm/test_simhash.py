"""Tests for SimHash fingerprints, the trie join and connected components against brute force."""

from __future__ import annotations

from itertools import combinations
from random import Random

import numpy as np
import pytest
import xxhash

from callsheet.llm import components, simhash
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    lower_ascii,
    generate_prose,
    split_words,
)
from tests.support import frame, collect_by_key, records


def fingerprint(text):
    words = split_words(lower_ascii(text))
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges):
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in component_by_node.items()}


def reference_hamming_clusters(values, max_distance):
    pairs = combinations(range(len(values)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if ((values[a] ^ values[b]) % 2**64).bit_count() <= max_distance
    ]
    return reference_connected_components(range(len(values)), edges)


def generate_clustered_hashes(rng, size):
    """Generate distinct 64-bit hashes by flipping a few bits of previously generated ones."""
    values = [0, 2**64 - 1, rng.getrandbits(64)]
    while len(values) < size:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 7)))
        values.append(rng.choice(values) ^ flip_mask)
    return sorted(set(values))


@pytest.mark.parametrize("distance", [0, 1, 4, 6])
def test_trie_join_matches_all_pairs_comparison(distance, monkeypatch):
    monkeypatch.setattr(simhash, "_PAIRS_AT_ONCE", 500)
    values = generate_clustered_hashes(Random(distance), 600)
    tries = simhash._PatriciaTries(np.array(values, np.uint64), np.zeros(len(values)))
    assert dict(enumerate(tries.self_join(distance))) == reference_hamming_clusters(
        values, distance
    )


def test_splitting_large_subtries_preserves_connectivity(spark, monkeypatch):
    monkeypatch.setattr(simhash, "MAX_SUBTRIE_LEAVES", 25)
    values = sorted(
        value - (value >> 63 << 64)
        for value in generate_clustered_hashes(Random(5), 500)
    )
    edges = records(
        simhash.build_hamming_edges(frame(spark, "node bigint", zip(values * 2)), 4)
    )
    expected = {
        values[a]: values[b] for a, b in reference_hamming_clusters(values, 4).items()
    }
    assert (
        reference_connected_components(values, (edge.values() for edge in edges))
        == expected
    )


def test_star_contraction_resolves_chains_and_hubs_without_local_merging(
    spark, monkeypatch
):
    def orient_edges(df, *_):
        return df.selectExpr(
            "greatest(node, root) as node", "least(node, root) as root"
        )

    monkeypatch.setattr(components, "map_batches", orient_edges)
    nodes = Random(6).sample(range(-500, 500), 100)
    edges = [
        *zip(nodes[:15], nodes[1:16]),
        *((nodes[20], node) for node in nodes[21:90]),
    ] * 2
    edges_df = frame(spark, "node bigint, root bigint", edges)
    result = collect_by_key(components.connected_components(edges_df), "node")
    roots = {node: result[node]["root"] if node in result else node for node in nodes}
    assert roots == reference_connected_components(nodes, edges)


def test_fingerprints_and_near_duplicate_groups_match_reference(spark):
    rng = Random(7)
    texts = [
        *EDGE_CASE_TEXTS,
        "A B",
        "a  b",
        "É b c d",
        "é b c d",
        generate_prose(rng, 5000),
    ]
    for original in (generate_prose(rng, 400) for _ in range(4)):
        texts += [
            f"{original} {generate_prose(rng, extra_words)}"
            for extra_words in (0, 0, 1, 3, 9, 27, 81)
        ]
    fingerprints = list(map(fingerprint, texts))
    expected = reference_hamming_clusters(fingerprints, 4)
    assert len(set(expected.values())) < len(set(fingerprints))

    documents_df = make_documents_df(spark, texts).selectExpr(
        "*", "1 as node", "2 as row", "3 as text_hash"
    )
    result = collect_by_key(simhash.find_near_duplicate_groups(documents_df), "doc_id")
    assert [result[doc_id]["fingerprint"] for doc_id in expected] == [
        f"{fp:016x}" for fp in fingerprints
    ]
    assert {doc_id: row["component_id"] for doc_id, row in result.items()} == expected

    null_id_df = spark.sql("select null, 'a text that has no id', 1, 2, 3")
    deduplicated_df = simhash.drop_near_duplicates(
        documents_df.union(documents_df).union(null_id_df)
    )
    assert deduplicated_df.columns == documents_df.columns
    assert collect_by_key(deduplicated_df, "doc_id").keys() == {
        None,
        *expected.values(),
    }
