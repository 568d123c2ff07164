import random

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents,
    empty_documents,
    edge_case_documents,
    random_text,
    load_sample_texts,
)
from tests.support import assert_rows, data_folder, make_df
from wildledger.llm import queries
from wildledger.llm.simhash import find_near_duplicate_groups, find_near_pairs
from wildledger.llm.vantage import VantagePointTree


def clustered_fingerprints(n: int) -> np.ndarray:
    """Generate a mix of unrelated fingerprints, near-duplicate chains and one dense cluster."""
    rng, values = random.Random(n), [0]
    while len(values) < n:
        value = rng.choice([rng.getrandbits(64), rng.choice(values), 0])
        values.append(
            value ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(6)))
        )
    return np.unique(np.array(values, np.uint64))


def brute_force_pairs(values: np.ndarray, radius: int) -> list[tuple[int, int]]:
    left, right = np.nonzero(
        np.triu(np.bitwise_count(values[:, None] ^ values) <= radius, 1)
    )
    return sorted(zip(values[left].tolist(), values[right].tolist()))


@pytest.mark.parametrize("radius", [0, 1, 4, 7])
def test_tree_finds_each_pair_once(radius):
    values = clustered_fingerprints(3000)
    batches = VantagePointTree(values, leaf_size=4).pairs(
        values, np.full(len(values), radius), radius
    )
    pairs = [
        tuple(sorted(pair))
        for left, right in batches
        for pair in zip(left.tolist(), right.tolist())
    ]
    assert sorted(pairs) == brute_force_pairs(values, radius)


def test_visited_leaf_fraction_decreases_with_tree_size():
    def measure_visited_fraction(n):
        values = np.random.default_rng(0).integers(0, 2**64, n, np.uint64)
        tree = VantagePointTree(values, leaf_size=24)
        return (
            sum(
                len(leaf)
                for _, leaf, _ in tree.descend(values[:200], np.full(200, 4), 4)
            )
            / 200
            / len(tree.leaves)
        )

    assert (
        measure_visited_fraction(300_000) < 0.03
        and measure_visited_fraction(300_000) < measure_visited_fraction(3000) / 5
    )


def test_finds_all_pairs_across_shard_boundaries(spark):
    values = clustered_fingerprints(3000)
    fingerprints_df = make_df(
        spark,
        "fingerprint long",
        [(value,) for value in values.view(np.int64).tolist() * 2],
    )
    actual = find_near_pairs(fingerprints_df, max_shard_size=200).collect()
    assert sorted(
        tuple(sorted(value % 2**64 for value in pair)) for pair in actual
    ) == brute_force_pairs(values, 4)


def test_groups_transitive_near_duplicates_across_shards(spark):
    rng = random.Random(0)
    words = random_text(0, 600).split()
    texts = {}
    for doc_id in rng.sample(range(300), 300):
        words[rng.randrange(600)] = f"edit{doc_id}"
        texts[doc_id] = " ".join(words)
    component_ids = brute_force.connected_components(
        {doc_id: brute_force.fingerprint(text) for doc_id, text in texts.items()}, 4
    )
    assert 1 < len(set(component_ids.values())) < 60
    groups_df = find_near_duplicate_groups(
        make_documents(spark, texts), max_shard_size=40
    )
    assert_rows(groups_df, component_ids.items(), "doc_id", "component_id")


def test_handles_edge_cases(spark):
    fingerprints = {
        doc_id: brute_force.fingerprint(text)
        for doc_id, text in EDGE_CASE_TEXTS.items()
    }
    actual = find_near_duplicate_groups(edge_case_documents(spark)).collect()
    assert {row.doc_id: row.fingerprint % 2**64 for row in actual} == fingerprints
    assert sorted((row.doc_id, row.component_id) for row in actual) == sorted(
        brute_force.connected_components(fingerprints, 4).items()
    )
    assert find_near_duplicate_groups(empty_documents(spark)).count() == 0


def test_query_matches_brute_force(spark):
    fingerprints = {
        doc_id: brute_force.fingerprint(text)
        for doc_id, text in load_sample_texts().items()
    }
    component_ids = brute_force.connected_components(fingerprints, 4)
    expected = [
        (doc_id, f"{value:016x}", component_ids[doc_id])
        for doc_id, value in fingerprints.items()
    ]
    assert_rows(queries.simhash_components(spark, data_folder("sf0.001")), expected)
