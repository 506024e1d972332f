import random
from itertools import pairwise

import pytest

from rollbook.operators.graphs import (
    connected_components,
    edges_by_shared_value,
    resolve_pointers,
)
from tests.helpers import multiset, rows


def reference_connected_components(edges) -> list[tuple]:
    components: dict = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components.update(dict.fromkeys(merged, merged))
    return [
        (node, min(group), len(group))
        for node, group in components.items()
        if len(group) > 1
    ]


@pytest.mark.usefixtures("as_if_large")
def test_connected_components_on_chain_star_and_random_graphs(frame):
    rng = random.Random(4)
    shuffled = [f"s{n}" for n in rng.sample(range(300), 300)]
    edges = [
        *pairwise(f"c{n:03}" for n in range(300)),
        *pairwise(shuffled),
        *(("hub", f"h{n}") for n in range(100)),
        *((f"r{rng.randrange(300)}", f"R{rng.randrange(300)}") for _ in range(300)),
        ("alone", "alone"),
        ("x", "y"),
        ("y", "x"),
    ]
    actual = connected_components(frame("a string, b string", *edges, ("x", None)))
    assert rows(actual) == multiset(*reference_connected_components(edges))


def test_connected_components_on_numeric_ids_and_empty_input(frame):
    edges = frame("a bigint, b bigint", (3, 2), (2, 10))
    assert rows(connected_components(edges)) == multiset(
        (2, 2, 3), (3, 2, 3), (10, 2, 3)
    )
    assert connected_components(edges.limit(0)).count() == 0


def test_shared_value_adds_one_edge_per_additional_node(frame):
    node_values = frame(
        "node int, value string", *((n, "x") for n in range(50)), (60, None), (61, None)
    )
    edges = edges_by_shared_value(node_values, "node", "value")
    assert rows(edges) == multiset(*((0, n) for n in range(1, 50)))


def test_resolve_pointers_handles_arbitrary_depth(frame):
    rng = random.Random(5)
    pointers = {n: n + 1 for n in range(70)} | {70: None}
    pointers |= {100 + n: 100 + (n + 1) % 37 for n in range(37)} | {
        200: 200,
        201: 100,
        202: -1,
    }
    pointers |= {n: rng.choice([None, *range(290, 400)]) for n in range(300, 400)}

    def follow_pointers(start):
        node = start
        for hops in range(len(pointers) + 1):
            if node not in pointers:
                return start, "dangling", None, None
            if pointers[node] is None:
                return start, "resolved", node, hops
            node = pointers[node]
        return start, "loop", None, None

    df = frame("id int, next int", *pointers.items(), (0, 1))
    expected = [
        follow_pointers(node) for node, target in pointers.items() if target is not None
    ]
    assert rows(resolve_pointers(df, "id", "next")) == multiset(*expected)
