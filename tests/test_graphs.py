"""Test chain resolution and connected components against pure Python reference implementations."""

import itertools
import random

import pytest

from jobquarry.operators import graphs, joins
from tests.builders import table
from tests.compare import assert_same_rows


def follow_chain(successors: dict, node: int) -> tuple:
    visited = [node]
    while visited[-1] in successors:
        if successors[visited[-1]] in visited:
            return node, None, None
        visited.append(successors[visited[-1]])
    return node, visited[-1], len(visited) - 1


def find_component_roots(edges: list[tuple]) -> list[tuple]:
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return [
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    ]


@pytest.fixture
def passes(monkeypatch) -> list:
    """Record each DataFrame that a graph algorithm materializes."""
    calls, original_save = [], graphs._save
    monkeypatch.setattr(
        graphs, "_save", lambda df: calls.append(df) or original_save(df)
    )
    return calls


@pytest.mark.parametrize("length", [0, 1, 3, 4, 500])
def test_follow_chains_finds_terminal_nodes_and_detects_cycles(spark, passes, length):
    successors = {i: i + 1 for i in range(length)} | {
        -1: -1,
        -2: -3,
        -3: -4,
        -4: -2,
        -5: -2,
    }
    actual = graphs.follow_chains(
        table(spark, "node int, target int", successors.items())
    )
    assert_same_rows(actual, [follow_chain(successors, node) for node in successors])
    assert len(passes) <= length.bit_length() + 2


def test_follow_chains_handles_skewed_targets(spark, like_a_cluster, monkeypatch):
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 20)
    rng = random.Random(6)
    successors = {
        i: rng.choice([0, rng.randrange(330), rng.randrange(330)])
        for i in range(1, 300)
    } | {0: 999}
    actual = graphs.follow_chains(
        table(spark, "node int, target int", successors.items())
    )
    assert_same_rows(actual, [follow_chain(successors, node) for node in successors])


def test_connected_components_converges_quickly_on_long_paths(spark, passes):
    nodes = random.Random(7).sample(range(1000), 400)
    edges = list(itertools.pairwise(nodes)) + list(
        itertools.pairwise(range(1000, 1200))
    )
    assert_same_rows(
        graphs.connected_components(table(spark, "a int, b int", edges)),
        find_component_roots(edges),
    )
    assert len(passes) <= 25


def test_components_with_skew_duplicate_edges_and_self_loops(
    spark, like_a_cluster, monkeypatch
):
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 20)
    rng = random.Random(8)
    edges = [(rng.randrange(400), rng.randrange(400)) for _ in range(120)] * 2
    edges += [(200, rng.randrange(400)) for _ in range(60)] + [(5, 5), (900, 900)]
    assert_same_rows(
        graphs.connected_components(table(spark, "a int, b int", edges)),
        find_component_roots(edges),
    )
