"""Tests that the strongly connected components search shuffles only changed values."""

from __future__ import annotations

from linkrank import Graph
from linkrank.operators import components
from linkrank.plans.link_table import side_by_side
from tests.helpers import collect_by_id, make_edges_df


def test_converged_vertices_are_not_shuffled(spark, monkeypatch):
    message_counts = []

    def spy_side_by_side(state_df, messages_df):
        if state_df.sparkSession is spark:
            message_counts.append(messages_df.count())
        return side_by_side(state_df, messages_df)

    monkeypatch.setattr(components, "side_by_side", spy_side_by_side)
    ring_edges = [(f"r{n}", f"r{(n + 1) % 5}") for n in range(5)]
    reciprocal_edges = [
        (f"{a}{n}", f"{b}{n}") for n in range(20) for a, b in ("ab", "ba")
    ]
    graph = Graph.from_edges(make_edges_df(spark, ring_edges + reciprocal_edges))
    actual = collect_by_id(
        components.strong_components(graph), "component_size", "is_trap"
    )
    assert actual == {
        src: (5 if src[0] == "r" else 2, True)
        for src, _ in ring_edges + reciprocal_edges
    }
    assert message_counts[0] == 45 and max(message_counts[2:]) <= 5
