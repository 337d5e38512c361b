"""Test SimHash fingerprints, the trie join and connected components against brute force."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from slotcast.llm import trie_join
from slotcast.llm.components import connected_components, reduce_to_stars
from slotcast.llm.queries import simhash_groups
from slotcast.llm.simhash import drop_near_duplicates
from slotcast.llm.trie_join import find_close_pairs, find_hamming_edges
from tests.llm.support import (
    document,
    make_df,
    find_connected_components,
    make_edge_case_documents,
    prose,
    words_of,
    write_corpus,
)
from tests.support import to_multiset


def fingerprint(text):
    words = words_of(text, lower=True)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def close(values, max_distance):
    return [
        (a, b)
        for a, b in combinations(sorted(values), 2)
        if (a ^ b).bit_count() <= max_distance
    ]


def make_clustered_values(count):
    rng = random.Random(1)
    values = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(count // 4))]
    while len(values) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 3)))
        values.append(rng.choice(values) ^ flip_mask)
    return np.unique(np.array(values, np.uint64))


@pytest.mark.parametrize("budget", [0, 1, 2, 4])
def test_trie_traversal_finds_each_close_pair_once(monkeypatch, budget):
    monkeypatch.setattr(trie_join, "FRONTIER_SIZE", 500)
    values = make_clustered_values(500)
    pairs = np.sort(
        np.hstack(list(find_close_pairs(values, values, 0, 0, budget))), axis=0
    )
    assert to_multiset(pairs.T.tolist()) == to_multiset(close(values.tolist(), budget))


def test_finds_hamming_edges_across_unbalanced_subtrees(spark):
    values = make_clustered_values(400)
    df = spark.createDataFrame(
        pa.table({"fingerprint": np.tile(values, 2).view(np.int64)})
    )
    edges = [
        (a % 2**64, b % 2**64)
        for a, b in find_hamming_edges(df, 2, subtree_size=24).collect()
    ]
    nodes = values.tolist()
    assert find_connected_components(nodes, edges) == find_connected_components(
        nodes, close(nodes, 2)
    )


def test_connected_components_handle_chains_stars_and_degenerate_edges(spark):
    chain = random.Random(2).sample(range(-20, 20), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(100, 200)),
        (7, 7),
        (50, 51),
    ]
    roots = find_connected_components({node for edge in edges for node in edge}, edges)
    expected = {node: root for node, root in roots.items() if node != root}
    assert dict(zip(*reduce_to_stars(*np.array(edges).T))) == expected

    left, right = zip(*edges, (51, 50), (None, 50))
    components_df = connected_components(
        spark.createDataFrame(pa.table({"left": left, "right": right}))
    )
    assert to_multiset(components_df) == to_multiset(expected.items())


def copies():
    text = prose(1, 2000)
    return [
        *(document(doc_id, text) for doc_id in range(50, 90)),
        *(document(doc_id, f"{text.upper()} edit{doc_id}") for doc_id in range(10, 40)),
    ]


def test_simhash_groups_match_brute_force(spark, tmp_path):
    rows = make_edge_case_documents() + copies()
    fingerprints = [(row[0], fingerprint(row[1])) for row in rows]
    values = {value for _, value in fingerprints}
    roots = find_connected_components(values, close(values, 2))

    def get_component_id(value):
        ids = (
            id_
            for id_, other in fingerprints
            if roots[other] == roots[value] and id_ is not None
        )
        return min(ids, default=None)

    groups_df = simhash_groups(spark, write_corpus(tmp_path, documents=rows)).drop(
        "kept"
    )
    assert len(set(roots.values())) < len(values)
    assert to_multiset(groups_df) == to_multiset(
        (id_, f"{value:016x}", get_component_id(value)) for id_, value in fingerprints
    )


def test_deduplication_keeps_one_row_per_group(spark):
    docs_df = make_df(spark, make_edge_case_documents() + copies()[:40])
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    ids = [50, 1000, 1003, 1004, 1005, 1006, 1007, 1008, 1008, None, 1010]
    assert to_multiset(deduplicated_df.select("doc_id", "row_key")) == to_multiset(
        (id_, "extra") for id_ in ids
    )
