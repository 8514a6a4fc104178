"""Check graph algorithms against a Python reference on a long chain, a hub and random edges."""

import random
from collections import defaultdict
from itertools import pairwise
from unittest.mock import Mock

import pytest

from fraudmart.operators import graph
from tests.support.tables import as_multiset, make_df

rng = random.Random(5)
CHAIN = rng.sample(range(60), 60)
EDGES = {
    *pairwise(CHAIN),
    *((199, spoke) for spoke in range(100, 180)),
    *((rng.randrange(170, 198), rng.randrange(200, 260)) for _ in range(50)),
}
NEIGHBOURS = defaultdict(set)
for one, other in EDGES:
    NEIGHBOURS[one].add(other)
    NEIGHBOURS[other].add(one)


def distances_from(source):
    distances, queue = {source: 0}, [source]
    for node in queue:
        for neighbour in NEIGHBOURS.get(node, set()) - distances.keys():
            distances[neighbour] = distances[node] + 1
            queue.append(neighbour)
    return distances


@pytest.fixture(scope="module")
def edges(spark):
    return make_df(spark, "node int, neighbour int", EDGES)


def test_components_are_labelled_with_min_node_id(edges):
    expected = ((node, min(distances_from(node))) for node in NEIGHBOURS)
    assert as_multiset(graph.connected_components(edges)) == as_multiset(expected)


def test_nearest_source_breaks_ties_by_min_node_id(spark, edges):
    sources = [CHAIN[10], CHAIN[30], CHAIN[50], 100, 101, 999]
    source_distances = defaultdict(list)
    for source in sources:
        for node, distance in distances_from(source).items():
            source_distances[node].append((distance, source))
    result_df = graph.find_nearest_sources(
        graph.symmetrize_edges(edges).selectExpr("*", "1 AS cost"),
        make_df(spark, "node int", zip(sources)),
    )
    assert as_multiset(result_df) == as_multiset(
        (node, *min(candidates)) for node, candidates in source_distances.items()
    )


def test_long_chain_needs_far_fewer_joins_than_hops(spark, monkeypatch):
    monkeypatch.setattr(graph, "skew_join", Mock(wraps=graph.skew_join))
    unreachable_cycle = [*range(2000, 2007), 2000]
    leaf_edges = [(node, 1000 + node) for node in range(0, 1000, 3)]
    edge_list = [*pairwise(range(1000)), *leaf_edges, *pairwise(unreachable_cycle)]
    edges_df = make_df(spark, "node int, neighbour int", edge_list)
    result_df = graph.find_nearest_sources(
        graph.symmetrize_edges(edges_df).selectExpr("*", "1 AS cost"),
        make_df(spark, "node int", [(0,)]),
    )
    expected_chain = as_multiset((node, node, 0) for node in range(1000))
    assert as_multiset(result_df) == expected_chain + as_multiset(
        (leaf, node + 1, 0) for node, leaf in leaf_edges
    )
    assert graph.skew_join.call_count < 30


def test_pagerank_matches_reference_when_hubs_are_salted(spark, edges, monkeypatch):
    monkeypatch.setattr(graph, "_LINKS_PER_SALT", 7)
    seeds = [CHAIN[0], 100]
    scores = initial_scores = {node: (node in seeds) / 2 for node in NEIGHBOURS}
    for _ in range(11):
        scores = {
            node: 0.2 * initial_scores[node]
            + 0.8 * sum(scores[n] / len(NEIGHBOURS[n]) for n in neighbours)
            for node, neighbours in NEIGHBOURS.items()
        }
    result_df = graph.personalised_pagerank(
        edges, make_df(spark, "node int", zip(seeds)), 11, 0.8
    )
    assert dict(result_df.collect()) == pytest.approx(scores)
