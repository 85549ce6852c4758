"""Test SimHash fingerprints, BK-trees, connected components and near-duplicate groups against brute force."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tests.helpers import create_df, collect_sorted_tuples
from tests.llm.corpora import (
    documents,
    in_order,
    lower_ascii,
    edge_case_rows,
    generate_prose,
    split_words,
)
from trackflow.llm.bk_tree import BKForest
from trackflow.llm.components import connected_components
from trackflow.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicates,
    link_fingerprints,
    shard_masks,
)


def signed(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def reference_simhash(text: str | None) -> int:
    words = split_words(lower_ascii(text))
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return signed(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(digest >> bit & 1 for digest in hashes) > len(hashes)
        )
    )


def reference_components(nodes, edges) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components |= dict.fromkeys(
                merged := components[left] | components[right], merged
            )
    return {node: min(component) for node, component in components.items()}


def find_near_pairs(fingerprints, radius: int) -> list[tuple[int, int]]:
    return [
        pair
        for pair in combinations(fingerprints, 2)
        if hamming_distance(*pair) <= radius
    ]


def generate_clustered_fingerprints(count: int) -> list[int]:
    rng = random.Random(2)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(count // 4))]
    while len(fingerprints) < count:
        parent = (
            fingerprints[2] if len(fingerprints) % 3 == 0 else rng.choice(fingerprints)
        )
        fingerprints.append(
            parent ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        )
    return sorted(set(map(signed, fingerprints)))


@pytest.mark.parametrize("radius", [0, 4, 64])
def test_bk_forest_search_finds_all_matches_within_shard(radius):
    fingerprints = np.array(generate_clustered_fingerprints(400))
    shards = fingerprints % 2
    forest = BKForest.build(shards, fingerprints)
    visits = [
        visit
        for level in forest.search(shards, fingerprints, radius)
        for visit in zip(*level)
    ]
    matches = {
        (fingerprints[query], forest.fingerprints[node])
        for query, node, distance in visits
        if distance <= radius
    }
    pairs = [
        (a, b)
        for a in fingerprints.tolist()
        for b in fingerprints.tolist()
        if a % 2 == b % 2
    ]
    assert matches == {pair for pair in pairs if hamming_distance(*pair) <= radius}
    assert radius == 64 or len(visits) < len(pairs) / 2
    assert not list(forest.search(shards + 2, fingerprints, radius))


@pytest.mark.parametrize("count", [10, 10**8, 10**10, 10**14])
def test_similar_fingerprints_share_shard_at_any_corpus_size(count):
    masks = shard_masks(count, 4)
    rng = random.Random(3)
    for _ in range(2000):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(flipped_bits & mask == 0 for mask in masks)


def test_splitting_shards_preserves_connected_components(spark, either_size):
    fingerprints = generate_clustered_fingerprints(500)
    edges = collect_sorted_tuples(
        link_fingerprints(
            create_df(spark, zip(fingerprints), "fingerprint long"),
            len(fingerprints),
            4,
            forest_size=16,
        )
    )
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, find_near_pairs(fingerprints, 4)
    )


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(4)
    shuffled_path = rng.sample(range(100, 200), 100)
    edges = [
        *zip(range(64), range(1, 65)),
        *zip(shuffled_path, shuffled_path[1:]),
        *((299, leaf) for leaf in range(200, 300)),
    ]
    edges += [(rng.randrange(300, 500), rng.randrange(300, 500)) for _ in range(150)]
    expected = sorted(
        (node, root)
        for node, root in reference_components(range(500), edges).items()
        if node != root
    )
    assert (
        collect_sorted_tuples(
            connected_components(create_df(spark, edges, "left long, right long"))
        )
        == expected
    )


@pytest.fixture(scope="module")
def grouped_rows():
    """Return (row, fingerprint, first row of its group) tuples for a corpus with near-duplicates."""
    near_duplicates = [
        (n, f"{generate_prose(n % 6, 400)} {generate_prose(n, n % 5)}", "a")
        for n in range(48)
    ]
    rows = in_order(
        [
            *edge_case_rows(),
            *near_duplicates,
            (60, "One Two", "a"),
            (61, "one\ttwo", "b"),
        ]
    )
    fingerprints = [reference_simhash(row[1]) for row in rows]
    roots = reference_components(fingerprints, find_near_pairs(set(fingerprints), 4))
    assert len(set(roots.values())) < len(roots)
    canonical_rows = {
        roots[fingerprint]: row
        for row, fingerprint in reversed(
            sorted(zip(rows, fingerprints), key=lambda pair: pair[0][0] is None)
        )
    }
    return [
        (row, fingerprint, canonical_rows[roots[fingerprint]])
        for row, fingerprint in zip(rows, fingerprints)
    ]


def test_near_duplicate_groups_match_brute_force(spark, either_size, grouped_rows):
    groups_df = find_near_duplicates(
        documents(spark, [row for row, _, _ in grouped_rows])
    )
    assert collect_sorted_tuples(groups_df) == in_order(
        (row[0], fingerprint, canonical[0])
        for row, fingerprint, canonical in grouped_rows
    )


def test_deduplication_keeps_one_unchanged_row_per_group(spark, grouped_rows):
    deduped_df = drop_near_duplicates(
        documents(spark, [row for row, _, _ in grouped_rows])
    )
    assert collect_sorted_tuples(deduped_df) == collect_sorted_tuples(
        documents(spark, {canonical for _, _, canonical in grouped_rows})
    )


def test_handles_empty_input(spark):
    empty_df = documents(spark, [])
    assert (
        find_near_duplicates(empty_df).count()
        == drop_near_duplicates(empty_df).count()
        == 0
    )
