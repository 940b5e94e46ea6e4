"""Tests for merging the duplicate links of a large graph one slice at a time."""

from __future__ import annotations

from dataclasses import replace

import pytest

from linkrank import Graph, RankSettings
from linkrank.operators.power import rank_vertices
from linkrank.plans.link_table import LoopSize
from tests.helpers import collect_by_id, make_edges_df


@pytest.mark.parametrize("rows", [10**6, 5 * 10**7, 3 * 10**8, 10**11])
def test_links_merged_per_task_are_bounded(rows):
    size = LoopSize(rows, rows // 10)
    assert rows / size.partitions(12) / size.merge_slices(12) <= 2_000_000
    assert size.merge_slices(12) <= 4


def test_sliced_links_preserve_partitioning_and_ranks(either):
    pairs = [("hub", str(n)) for n in range(1, 9)] + [
        ("1", "2"),
        ("2", "2"),
        ("3", "hub"),
    ] * 2
    small_graph = Graph.from_edges(make_edges_df(either, pairs))
    large_graph = replace(small_graph, edge_rows=9_000_000)
    with large_graph.forward_links() as links:
        plan = (
            links.along_links(large_graph.vertices)._jdf.queryExecution().executedPlan()
        )
        assert plan.collectLeaves().size() == 3
        assert plan.toString().count("ENSURE_REQUIREMENTS") <= 1 + 2 * bool(
            large_graph.hot_sources
        )
        assert links.rows.rdd.getNumPartitions() == 3
        assert links.rows.count() == len(set(pairs)) + large_graph.vertex_count - 1
    actual, expected = (
        collect_by_id(rank_vertices(g, RankSettings(2)), "rank")
        for g in (large_graph, small_graph)
    )
    assert actual == pytest.approx(expected, rel=1e-12)
