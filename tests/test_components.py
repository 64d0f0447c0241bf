"""Test connected components against a reference that merges sets one edge at a time."""

import random
from collections import defaultdict

import pytest

from tallyhouse.operators.components import connected_components

_RNG = random.Random(1)

GRAPHS = {
    "no edges": [],
    "loops and nulls": [(1, 1), (2, None), (None, None), (3, 4), (4, 3), (3, 4)],
    "long chain": [(vertex, vertex + 1) for vertex in range(300)],
    "two hubs": [(0, leaf) for leaf in range(1, 200)]
    + [(999, leaf) for leaf in range(500, 700)],
    "random": [(_RNG.randrange(400), _RNG.randrange(400)) for _ in range(220)],
}


def compute_reference_components(edges):
    groups = []
    for edge in map(set, edges):
        if len(edge) == 2 and None not in edge:
            overlapping = [group for group in groups if group & edge]
            groups = [group for group in groups if not group & edge] + [
                edge.union(*overlapping)
            ]
    return sorted(map(sorted, groups))


@pytest.mark.parametrize("graph", GRAPHS)
def test_connected_components_match_reference(spark, graph, request):
    if graph == "two hubs":
        request.getfixturevalue("as_if_large")
    edges_df = spark.createDataFrame(GRAPHS[graph], "one bigint, other bigint")
    members = defaultdict(list)
    for row in connected_components(edges_df).collect():
        members[row.component].append(row.vertex)
    assert sorted(map(sorted, members.values())) == compute_reference_components(
        GRAPHS[graph]
    )
    assert all(component_id in vertices for component_id, vertices in members.items())
