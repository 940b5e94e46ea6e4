"""Tests for sliced sketch unions, which limit how much data each task has to sort."""

from __future__ import annotations

from linkrank import Graph
from linkrank.operators import sketches
from tests.brute_force import ReferenceGraph
from tests.helpers import make_edges_df, collect_rows


def test_sliced_sketch_union_matches_exact_supporter_counts(strained, monkeypatch):
    slice_counts = []
    original_union = sketches._unite_sketches

    def spy_union(links, state, kept, slices):
        if state.sparkSession is strained:
            slice_counts.append(slices)
        return original_union(links, state, kept, slices)

    monkeypatch.setattr(sketches, "_unite_sketches", spy_union)
    monkeypatch.setattr(sketches, "_TASK_SORT_BYTES", 2000)
    pairs = [("hub", f"v{n}") for n in range(6)] + [
        (f"v{n}", f"v{n + 1}") for n in range(4, 9)
    ]
    actual = collect_rows(
        sketches.approx_supporters(Graph.from_edges(make_edges_df(strained, pairs)))
    )
    reference = ReferenceGraph(pairs)
    expected = [
        (v, hops, reference.supporters(v, hops))
        for v in reference.vertices
        for hops in (1, 2, 3)
    ]
    assert sorted(actual) == sorted(expected)
    assert slice_counts == [2, 2]
