import random
import re
from itertools import product

import numpy as np
import pytest
import xxhash
from tracklift.llm import pigeonhole
from tracklift.llm.components import find_connected_components
from tracklift.sources.tables import create_small_dataframe


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_component_roots(nodes, edges) -> dict:
    roots = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if roots[a] != roots[b]]:
        for a, b in unmerged_edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots


def brute_force_close_pairs(
    values: np.ndarray, max_distance: int
) -> set[tuple[int, int]]:
    is_close = (
        np.bitwise_count((values[:, None] ^ values).view(np.uint64)) <= max_distance
    )
    return {
        (int(values[a]), int(values[b]))
        for a, b in zip(*np.nonzero(is_close & (values[:, None] < values)))
    }


@pytest.fixture(scope="module")
def skewed() -> np.ndarray:
    """Generate skewed fingerprints: half share 24 bits, each has a near neighbour, and one is in a dense cluster."""
    rng = np.random.default_rng(0)

    def make_flip_masks(count: int, max_bits: int) -> np.ndarray:
        return np.bitwise_xor.reduce(
            rng.integers(2, size=(count, max_bits))
            << rng.integers(64, size=(count, max_bits)),
            1,
        )

    values = rng.integers(-(2**63), 2**63, 1_600)
    values[:800] &= ~0x0F0F_0F0F_0F0F
    return np.unique(
        np.concatenate(
            [
                values,
                values ^ make_flip_masks(1_600, 5),
                values[-1] ^ make_flip_masks(1_500, 4),
            ]
        )
    )


@pytest.fixture(scope="module")
def points(table, skewed):
    return table("fingerprint BIGINT", [(value,) for value in skewed.tolist()])


@pytest.mark.parametrize(
    ("distance", "parts"), [(0, 1), (1, 1), (2, 2), (2, 3), (4, 5)]
)
def test_close_pairs_match_brute_force(points, skewed, monkeypatch, distance, parts):
    monkeypatch.setattr(pigeonhole, "part_count", lambda *_: parts)

    pairs = pigeonhole.find_close_pairs(points, distance).collect()

    assert sorted(map(tuple, pairs)) == sorted(
        brute_force_close_pairs(skewed, distance)
    )


def test_plan_groups_correlated_bits_into_part_skipped_by_skewed_fingerprints(table):
    values = np.random.default_rng(0).integers(-(2**63), 2**63, 4_000)
    correlated_mask = 0x030F_0F0F_0F0F
    values[:2_000] &= ~correlated_mask

    plan = pigeonhole.plan_search(table("fingerprint BIGINT", zip(values.tolist())), 2)

    thresholds = plan.thresholds(values)
    assert plan.masks[0] == correlated_mask
    assert sorted(bit for part in plan.parts for bit in part) == list(range(64))
    assert ((thresholds + 1).sum(axis=1) == 3).all()
    assert (thresholds[:2_000, 0] == -1).all() and (thresholds[2_000:, :3] == 0).all()


def test_fingerprints_skewed_in_every_part_use_direct_neighbour_lookup(
    points, skewed, monkeypatch
):
    plan = pigeonhole.plan_search(points, 1)
    large_corpus_plan = pigeonhole.SearchPlan(1_000_000, 1, plan.parts, plan.histograms)
    monkeypatch.setattr(pigeonhole, "plan_search", lambda *_: large_corpus_plan)

    assert 0 < (large_corpus_plan.thresholds(skewed)[:, -1] == 1).mean() < 1
    assert set(
        map(tuple, pigeonhole.find_close_pairs(points, 1).collect())
    ) == brute_force_close_pairs(skewed, 1)


def test_threshold_allocation_minimizes_cost():
    costs = np.random.default_rng(0).random((3, 50, 5)).cumsum(axis=2)

    thresholds, cost = pigeonhole.allocate_thresholds(list(costs))

    valid_allocations = [
        allocation for allocation in product(range(5), repeat=3) if sum(allocation) == 4
    ]
    for row in range(50):
        assert cost[row] == pytest.approx(
            min(
                costs[range(3), row, allocation].sum()
                for allocation in valid_allocations
            )
        )
        assert cost[row] == pytest.approx(
            costs[range(3), row, thresholds[row] + 1].sum()
        )


def test_part_count_decreases_with_corpus_size():
    assert [
        pigeonhole.part_count(size, 2) for size in (10**5, 10**10, 10**14)
    ] == [3, 2, 1]


def test_finds_components_of_path_star_and_random_graphs_across_partitions_and_batches(
    spark,
):
    rng = random.Random(0)
    shuffled_nodes = rng.sample(range(1_000, 1_200), 200)
    edges = [
        *((node, node + 1) for node in range(-100, 100)),
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *((2_300, node) for node in range(2_000, 2_600)),
        *(
            (rng.randrange(5_000, 5_400), rng.randrange(5_000, 5_400))
            for _ in range(250)
        ),
    ]
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1")

    actual = find_connected_components(
        create_small_dataframe(
            session, [{"a": a, "b": b} for a, b in edges * 2], "a LONG, b LONG"
        )
    ).collect()

    expected_roots = reference_component_roots(
        {node for edge in edges for node in edge}, edges
    )
    assert sorted(map(tuple, actual)) == sorted(
        (node, root) for node, root in expected_roots.items() if node != root
    )
