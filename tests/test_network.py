"""Tests that compare the graph algorithms with reference solutions."""

from itertools import pairwise, product
from random import Random

import numpy as np
import pytest

from freightmart.network import jobs
from freightmart.operators import graph
from freightmart.sources.literals import create_literal_df
from tests.support import (
    records,
    collect_sorted_rows,
    collect_formatted_rows,
    write_source,
)


@pytest.mark.parametrize("max_stride", [3, 16])
def test_shortest_paths_match_floyd_warshall(spark, max_stride):
    rng, nodes = Random(4), range(24)
    edges = [(a, b, 1) for a, b in pairwise(nodes)]
    edges += [
        (rng.choice(nodes), rng.choice(nodes), rng.randint(8, 25)) for _ in range(40)
    ]
    min_costs = {
        (a, b): (distance, 1) for a, b, distance in sorted(edges, reverse=True)
    }
    for via, a, b in product(nodes, repeat=3):
        if (a, via) in min_costs and (via, b) in min_costs:
            candidate_cost = tuple(map(sum, zip(min_costs[a, via], min_costs[via, b])))
            min_costs[a, b] = min(min_costs.get((a, b), candidate_cost), candidate_cost)

    paths_df = graph.shortest_paths(
        create_literal_df(spark, edges, "source int, target int, distance int"),
        max_stride,
    )
    assert collect_sorted_rows(paths_df) == sorted(
        (a, b, *cost) for (a, b), cost in min_costs.items() if a != b
    )


def test_shortest_routes_break_ties_by_fewest_legs(spark, tmp_path):
    routes = records(
        "origin_city dest_city distance_km",
        *[("A", "B", "0.10"), ("B", "C", "0.20"), ("A", "C", "0.30"), ("A", "C", "9")],
        *[("C", "A", "0"), ("C", "B", None), ("B", "B", "1")],
    )
    source = write_source(spark, tmp_path, routes=routes)
    assert collect_formatted_rows(jobs.shortest_routes(spark, source.root)) == [
        ("A", "B", "0.10", 1, "0.10"),
        ("A", "C", "0.30", 1, "0.30"),
        ("B", "C", "0.20", 1, "0.20"),
    ]


@pytest.mark.parametrize(
    "links",
    [[(1, 2), (1, 2), (1, 3), (2, 3), (3, 1), (3, 4), (5, 1), (2, 5)], []],
    ids=["with dead ends", "unlinked"],
)
def test_hub_rank_matches_closed_form_pagerank(spark, tmp_path, links):
    num_nodes = 6
    shipments = records(
        "origin_warehouse dest_warehouse", *links, (1, 1), (1, None), (1, 99)
    )
    shipments.append(
        {"origin_warehouse": 6, "dest_warehouse": 1, "status": "cancelled"}
    )
    source = write_source(
        spark, tmp_path, warehouses=[{}] * num_nodes, shipments=shipments
    )

    adjacency = np.zeros((num_nodes, num_nodes))
    for origin, destination in links:
        adjacency[origin - 1, destination - 1] += 1
    transition_matrix = np.where(adjacency.any(axis=1, keepdims=True), adjacency, 1)
    transition_matrix /= transition_matrix.sum(axis=1, keepdims=True)
    expected = np.linalg.solve(
        np.eye(num_nodes) - 0.85 * transition_matrix.T,
        np.full(num_nodes, 0.15 / num_nodes),
    )

    _, outbound, inbound, actual = zip(
        *collect_sorted_rows(jobs.hub_rank(spark, source.root))
    )
    assert (list(outbound), list(inbound)) == (
        list(adjacency.sum(axis=1)),
        list(adjacency.sum(axis=0)),
    )
    assert actual == pytest.approx(expected, abs=1e-10)


def test_connected_components_of_chain_star_and_ring_graphs(spark):
    ids = Random(5).sample(range(-500, 500), 400)
    chain = ids[:200]
    star = ids[200:380]
    ring = ids[380:]
    pairs = [
        *pairwise(chain),
        *((max(star), n) for n in star),
        *pairwise([*ring, ring[0]]),
    ]
    edges_df = create_literal_df(
        spark, [(max(p), min(p)) for p in pairs if p[0] != p[1]], "node int, root int"
    )
    expected = [
        (n, min(component))
        for component in (chain, star, ring)
        for n in component
        if n != min(component)
    ]
    assert collect_sorted_rows(graph.connected_components(edges_df)) == sorted(expected)


def test_duplicate_accounts_are_matched_on_normalized_email_and_phone(spark, tmp_path):
    # The email addresses and phone numbers are synthetic.
    accounts = records(
        "email phone",
        ("desk@firm.example", None),
        (" DESK@firm.example ", "+999 123-4567"),
        ("other@firm.example", "(999) 1234567"),
        ("Ж@firm.example", "123456"),
        ("ж@firm.example", "123-456"),
        (" ", None),
        ("", None),
    )
    source = write_source(spark, tmp_path, client_accounts=accounts)
    groups = collect_sorted_rows(jobs.duplicate_client_groups(spark, source.root))
    assert groups == [
        (1, 1, 3),
        (2, 1, 3),
        (3, 1, 3),
        *((n, n, 1) for n in range(4, 8)),
    ]
