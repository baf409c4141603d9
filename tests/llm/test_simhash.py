"""Tests for SimHash, the trie join and connected components against brute-force references."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tests.llm.support import (
    CONFLICTING_COLUMNS,
    random_text,
    read_sample_rows,
    create_documents_df,
    write_corpus,
)
from tests.support import assert_rows, create_df, rows
from trendspark.llm.components import component_labels
from trendspark.llm.hamming_join import build_hamming_edges
from trendspark.llm.hamming_trie import find_near_pairs
from trendspark.llm.reports import near_duplicates
from trendspark.llm.simhash import drop_near_duplicates
from trendspark.scratch import materialize


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 3] for i in range(max(1, len(words) - 2))] if words else []
    )
    hashes = [
        xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_component_labels(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def make_clustered_fingerprints(seed, size):
    """Generate fingerprints that are each a few bits from an earlier one, with occasional outliers."""
    rng = random.Random(seed)
    codes = [0, (1 << 64) - 1]
    while len(codes) < size:
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.choice([1, 2, 3, 4, 5, 30]))
        )
        codes.append(rng.choice(codes[: rng.choice([3, size])]) ^ flip_mask)
    return sorted(set(codes))


def pairs_within_distance(codes, max_distance):
    return [
        (a, b) for a, b in combinations(codes, 2) if (a ^ b).bit_count() <= max_distance
    ]


@pytest.mark.parametrize("budget", [0, 1, 3, 7, 64])
def test_trie_join_finds_each_near_pair_once(budget):
    tries = [
        make_clustered_fingerprints(1, 600),
        [5],
        make_clustered_fingerprints(2, 200),
    ]
    codes = np.array([code for trie in tries for code in trie], np.uint64)
    actual_pairs = [
        tuple(sorted(pair))
        for left_idx, right_idx in find_near_pairs(
            codes, np.cumsum([0, *map(len, tries)]), budget
        )
        for pair in zip(codes[left_idx].tolist(), codes[right_idx].tolist())
    ]
    assert sorted(actual_pairs) == sorted(
        pair for trie in tries for pair in pairs_within_distance(trie, budget)
    )


@pytest.mark.parametrize(
    "budget, subtree_codes", [(3, 10_000), (3, 25), (5, 100), (0, 1)]
)
def test_hamming_edges_yield_same_components_as_all_pairs(spark, budget, subtree_codes):
    codes = make_clustered_fingerprints(3, 900)
    signed_codes = np.array(codes, np.uint64).view(np.int64).tolist()
    codes_df = materialize(create_df(spark, "code bigint", zip(signed_codes)))
    edges = [
        (a % 2**64, b % 2**64)
        for a, b in rows(build_hamming_edges(codes_df, budget, subtree_codes))
    ]
    assert reference_component_labels(codes, edges) == reference_component_labels(
        codes, pairs_within_distance(codes, budget)
    )


def test_chain_and_star_graphs_are_contracted_across_tasks(spark, no_broadcasts):
    edges = [(n, n + 1) for n in range(400) if n % 150] + [
        (-1, -n) for n in range(1, 300)
    ]
    nodes = {node for edge in edges for node in edge}
    labels = rows(
        component_labels(
            create_df(spark, "node bigint, label bigint", edges), task_links=60
        )
    )
    label_by_node = dict(labels)
    expected = reference_component_labels(nodes, edges)
    assert len(label_by_node) == len(labels)
    label_pairs = {(label_by_node.get(node, node), expected[node]) for node in nodes}
    assert len(label_pairs) == len(dict(label_pairs)) == len(set(expected.values()))


def test_report_matches_brute_force(spark, data_root, tmp_path):
    long_text = random_text(1, 3000)
    texts = [
        None,
        "",
        " \n",
        "One",
        "one",
        "one\x0cTWO",
        "É b\xa0c",
        "a a a a b",
        random_text(2, 40_000),
    ]
    texts += [f"{long_text} {random_text(n, n)}" for n in range(0, 60, 4)]
    docs = read_sample_rows(data_root, "documents")
    docs += [(-n, text, None, None, None) for n, text in enumerate(texts, 1)] + docs[:1]
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text, *_ in docs}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    ]
    assert any(fingerprints[a] != fingerprints[b] for a, b in edges)

    expected_labels = reference_component_labels(fingerprints, edges)
    assert_rows(
        near_duplicates(spark, write_corpus(tmp_path, documents=docs)),
        [
            (doc_id, f"{fingerprints[doc_id]:016x}", expected_labels[doc_id])
            for doc_id, *_ in docs
        ],
    )


def test_keeps_one_row_per_near_duplicate_group(spark, no_broadcasts):
    text_a, text_b, text_c, text_d = (random_text(n, 50) for n in range(4))
    expected = [(1, text_a), (1, text_b), (None, text_c), (7, text_d), (8, None)]
    duplicates = [
        (1, text_a),
        (None, text_c),
        (None, text_d),
        (9, ""),
        (2, text_b.upper()),
    ]
    docs_df = create_documents_df(
        spark, duplicates + [(n, text_a) for n in range(10, 400)] + expected
    )
    assert_rows(
        drop_near_duplicates(docs_df),
        [(*row, *CONFLICTING_COLUMNS) for row in expected],
    )


def test_empty_table(spark):
    assert rows(drop_near_duplicates(create_documents_df(spark, []))) == []
