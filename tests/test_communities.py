"""Test that label propagation converges to stable labels while sending only changed votes."""

from __future__ import annotations

import random

from linkrank import Graph
from linkrank.operators.components import weak_components
from tests.helpers import collect_by_id, make_edges_df


def test_isolated_pairs_are_not_merged_into_slower_converging_components(spark):
    path_edges = [
        (f"p{path}-{n}", f"p{path}-{n + 1}") for path in range(30) for n in range(20)
    ]
    isolated_edges = [(f"i{n}-0", f"i{n}-1") for n in range(2000)]
    graph = Graph.from_edges(make_edges_df(spark, path_edges + isolated_edges))
    actual = collect_by_id(weak_components(graph), "component")
    assert actual == {
        v: v.split("-")[0] + "-0" for edge in path_edges + isolated_edges for v in edge
    }
