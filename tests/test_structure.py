"""Tests for components, distances, dead ends and redirects against a brute-force reference."""

from __future__ import annotations

import threading

import pytest

from linkrank import Graph
from linkrank.operators import reach
from linkrank.operators.redirects import resolve_redirect_chains
from linkrank.plans.link_table import STEPS_PER_CHECKPOINT
from linkrank.queries import structure, trust
from tests.awkward_crawl import path
from tests.brute_force import ReferenceGraph
from tests.helpers import (
    collect_by_id,
    make_edges_df,
    make_df,
    collect_rows,
    parametrize_crawls,
    read_table_rows,
)

CRAWLS = ("small_crawl", "awkward_crawl", "long_crawl")


@parametrize_crawls(structure.weak_components, *CRAWLS)
def test_weak_components(data_dir, result):
    actual = collect_by_id(result, "component", "component_size")
    assert actual == ReferenceGraph.of_crawl(data_dir).weak_components()


@parametrize_crawls(structure.rank_traps, *CRAWLS)
def test_strong_components_and_traps(data_dir, result):
    actual = collect_by_id(result, "component", "component_size", "is_trap")
    assert actual == ReferenceGraph.of_crawl(data_dir).strong_components()


@parametrize_crawls(trust.trusted_distance, *CRAWLS)
def test_distance_from_trusted_nodes(data_dir, result):
    trusted_nodes = [
        node
        for topic, node in read_table_rows(data_dir, "topic_nodes")
        if topic == "trusted"
    ]
    actual = collect_by_id(result, "distance", "nearest_trusted")
    assert actual == ReferenceGraph.of_crawl(data_dir).nearest(trusted_nodes)


@parametrize_crawls(structure.prune_dead_ends, *CRAWLS)
def test_dead_ends_are_pruned_iteratively(data_dir, result):
    actual = collect_by_id(result, "removed_in_round", "remaining_out_degree")
    assert actual == ReferenceGraph.of_crawl(data_dir).peeled()


@pytest.fixture
def carried(monkeypatch) -> list[int]:
    """Record the number of vertices in the state at each traversal step run by this test."""
    state_sizes = []
    original_advance = reach._advance
    test_thread = threading.current_thread()

    def spy_advance(links, state, *args):
        if threading.current_thread() is test_thread:
            state_sizes.extend([state.count()] * STEPS_PER_CHECKPOINT)
        return original_advance(links, state, *args)

    monkeypatch.setattr(reach, "_advance", spy_advance)
    return state_sizes


def test_distances_on_long_bidirectional_chain_converge_in_few_steps(spark, carried):
    pairs = (
        path("p", 5000) + [pair[::-1] for pair in path("p", 5000)] + [("p100", "p4000")]
    )
    roots = make_df(spark, [("p0",), ("p5000",)], "id STRING")
    distances = reach.distances_from(
        Graph.from_edges(make_edges_df(spark, pairs)), roots
    )
    assert collect_by_id(distances, "distance", "nearest") == ReferenceGraph(
        pairs
    ).nearest(["p0", "p5000"])
    assert len(carried) <= 30


def test_pruning_ladder_graph_drops_processed_vertices_from_state(spark, carried):
    pairs = [(f"{a}{n}", f"{b}{n + 1}") for n in range(50) for a in "lr" for b in "lr"]
    pruned = reach.prune_dead_ends(Graph.from_edges(make_edges_df(spark, pairs)))
    assert (
        collect_by_id(pruned, "removed_in_round", "remaining_out_degree")
        == ReferenceGraph(pairs).peeled()
    )
    assert len(set(carried)) > 3 and carried[-1] < carried[0] / 5


def test_pruning_writes_edges_between_remaining_vertices(
    either, awkward_crawl, tmp_path
):
    graph = ReferenceGraph.of_crawl(awkward_crawl)
    remaining_vertices = {
        vertex
        for vertex, (removed_in_round, _) in graph.peeled().items()
        if removed_in_round is None
    }
    structure.prune_dead_ends(either, awkward_crawl, str(tmp_path))
    expected_edges = [
        edge for edge in graph.edges if remaining_vertices.issuperset(edge)
    ]
    assert sorted(collect_rows(either.read.parquet(str(tmp_path)))) == sorted(
        expected_edges
    )


def test_resolves_long_redirect_chains_and_detects_loops(spark):
    redirects = (
        path("c", 100)
        + path("r", 20)
        + [("r20", "r3"), ("lost", "0"), ("to_lost", "lost")]
    )
    urls = make_df(spark, redirects, "node_id STRING, redirect_to STRING")
    resolved = collect_by_id(resolve_redirect_chains(urls), "target", "hops", "finding")
    assert [resolved[f"c{n}"] for n in range(100)] == [
        ("c100", 100 - n, None) for n in range(100)
    ]
    assert {resolved[f"r{n}"][2] for n in range(21)} == {"loop"}
    assert resolved["lost"][2] == resolved["to_lost"][2] == "no_node"


def test_every_edge_is_either_resolved_or_quarantined(spark, awkward_crawl, tmp_path):
    resolved = structure.resolve_redirects(spark, awkward_crawl, str(tmp_path))
    quarantined = collect_rows(
        spark.read.parquet(str(tmp_path / "quarantine")).select("finding", "copies")
    )
    assert {finding for finding, _ in quarantined} == {"loop", "no_node"}
    edge_counts = [
        row[-1] for row in quarantined + collect_rows(resolved.select("copies"))
    ]
    assert sum(edge_counts) == len(ReferenceGraph.of_crawl(awkward_crawl).edges)
