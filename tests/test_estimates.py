"""Test the approximate queries against exact brute-force results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from statistics import mean

import pytest

from linkrank import Graph
from linkrank.operators import walks
from linkrank.queries import estimates
from linkrank.queries.inputs import load_crawl_graph
from linkrank.queries.sql_parts import (
    EDGE_LINES_CTES,
    EDGE_TABLE_CTES,
    HOSTED_EDGES_CTE,
)
from tests.awkward_crawl import path
from tests.brute_force import ReferenceGraph
from tests.helpers import (
    collect_by_id,
    make_edges_df,
    make_df,
    collect_rows,
    parametrize_crawls,
    fetch_duckdb_rows,
    read_table_rows,
    write_tables,
)

CRAWLS = ("medium_crawl", "awkward_crawl")


def approx_count(expected: float, rel_tolerance: float):
    return pytest.approx(expected, rel=rel_tolerance, abs=2)


@parametrize_crawls(estimates.approx_node_count, *CRAWLS)
def test_approx_node_count(data_dir, result):
    exact = fetch_duckdb_rows(
        data_dir,
        f"""WITH {EDGE_LINES_CTES}
        SELECT coalesce(file_name, ''), count(DISTINCT nullif(id, '0'))
        FROM (SELECT file_name, unnest(tokens) AS id FROM tokenised) GROUP BY ROLLUP (file_name)""",
    )
    assert sorted(collect_rows(result)) == [
        ("file" if name else "all", name, approx_count(n_nodes, 0.05))
        for name, n_nodes in sorted(exact)
    ]


def test_node_count_is_zero_for_files_without_nodes(spark, empty_crawl, tmp_path):
    data_dir = write_tables(tmp_path, edge_lines=[("a", 1, ""), ("b", 1, "0 0")])
    counts = sorted(collect_rows(estimates.approx_node_count(spark, data_dir)))
    assert counts == [("all", "", 0), ("file", "a", 0), ("file", "b", 0)]
    assert collect_rows(estimates.approx_node_count(spark, empty_crawl)) == [
        ("all", "", 0)
    ]


@parametrize_crawls(estimates.approx_referring_hosts, *CRAWLS)
def test_approx_referring_hosts(data_dir, result):
    exact = fetch_duckdb_rows(
        data_dir,
        f"""WITH {EDGE_TABLE_CTES}, {HOSTED_EDGES_CTE}
        SELECT dst_host, count(DISTINCT src), count(DISTINCT src_host)
        FROM hosted WHERE src_host <> dst_host GROUP BY dst_host""",
    )
    assert sorted(collect_rows(result)) == [
        (host, approx_count(n_nodes, 0.05), approx_count(n_hosts, 0.05))
        for host, n_nodes, n_hosts in sorted(exact)
    ]


@parametrize_crawls(estimates.approx_rank_quantiles, *CRAWLS)
def test_approx_rank_quantiles(data_dir, result):
    scores_by_run = defaultdict(list)
    for run_date, _, score in set(read_table_rows(data_dir, "past_ranks")):
        scores_by_run[run_date].append(score)
    actual = collect_rows(result)
    assert len(actual) == 6 * len(scores_by_run)
    for run_date, per_mille, n_nodes, score in actual:
        scores = sorted(scores_by_run[run_date])
        assert n_nodes == len(scores)
        assert score in scores
        min_rank = bisect_left(scores, score) + 1
        max_rank = bisect_right(scores, score)
        tolerance = 0.0005 * n_nodes + 1
        assert (
            min_rank - tolerance <= per_mille / 1000 * n_nodes <= max_rank + tolerance
        )


@parametrize_crawls(estimates.approx_top_targets, *CRAWLS)
def test_approx_top_targets(data_dir, result):
    degrees = Counter(dst for _, dst in ReferenceGraph.of_crawl(data_dir).edges)
    total = degrees.total()
    actual = collect_by_id(result, "in_degree", "total_edges")
    assert {
        node for node, degree in degrees.items() if degree >= 0.0005 * total
    } <= actual.keys()
    for node, reported in actual.items():
        assert degrees[node] >= 0.0004 * total
        assert reported == (pytest.approx(degrees[node], abs=0.0001 * total), total)


@parametrize_crawls(estimates.approx_supporters, *CRAWLS)
def test_approx_supporters(data_dir, result):
    graph = ReferenceGraph.of_crawl(data_dir)
    actual = {row[:2]: row[2] for row in collect_rows(result)}
    assert len(actual) == 3 * len(graph.vertices)
    assert all(
        1 <= actual[v, 1] <= actual[v, 2] <= actual[v, 3] for v in graph.vertices
    )
    for hops in (1, 2, 3):
        within_tolerance = [
            actual[v, hops] == approx_count(graph.supporters(v, hops), 0.2)
            for v in graph.vertices
        ]
        assert mean(within_tolerance) >= 0.99


@parametrize_crawls(estimates.random_walk_rank, *CRAWLS)
def test_random_walks_approximate_converged_ranks(data_dir, result):
    graph = ReferenceGraph.of_crawl(data_dir)
    converged_ranks = graph.settled_ranks(dict.fromkeys(graph.vertices, 1.0))
    total = sum(converged_ranks.values())
    expected = {vertex: rank / total for vertex, rank in converged_ranks.items()}
    actual = collect_by_id(result, "rank")

    assert actual.keys() == expected.keys()
    assert sum(actual.values()) == pytest.approx(1)
    assert sum(abs(actual[vertex] - rank) for vertex, rank in expected.items()) < 0.06
    top_ranks = {
        vertex: rank for vertex, rank in expected.items() if rank >= 100 / len(expected)
    }
    assert {vertex: actual[vertex] for vertex in top_ranks} == pytest.approx(
        top_ranks, rel=0.1
    )


def test_random_walks_reach_ends_of_long_chains(spark):
    chain_lengths, edges = {"a": 20, "b": 30}, []
    for name, length in chain_lengths.items():
        leaf_edges = [(f"{name}-leaf{number}", f"{name}0") for number in range(20_000)]
        edges += [*leaf_edges, *path(name, length), (f"{name}{length}",) * 2]
    actual = collect_by_id(
        walks.random_walk_rank(Graph.from_edges(make_edges_df(spark, edges))), "rank"
    )
    for name, length in chain_lengths.items():
        expected_arrivals = 20_000 * 0.85 ** (length + 1) + sum(
            0.85**hops for hops in range(length + 1)
        )
        assert actual[f"{name}{length}"] == pytest.approx(
            expected_arrivals / len(actual), rel=0.02
        )


def test_high_variance_root_is_resampled_with_more_walkers(spark):
    # Each walk ends in a random absorbing vertex, and the initial sample is far too small to estimate the split.
    leaf_edges = [(f"leaf{number}", f"trap{number % 2}") for number in range(300)]
    self_loops = [("trap0",) * 2, ("trap1",) * 2]
    root_edges = [("root", leaf) for leaf, _ in leaf_edges]
    graph = Graph.from_edges(
        make_edges_df(spark, [*root_edges, *leaf_edges, *self_loops])
    )
    roots = make_df(spark, [("root",)], "id STRING")
    result = walks.related_nodes(
        graph, roots, 2, tolerance=0.002, damping=0.4, crew_size=100
    )
    assert collect_by_id(result, "score") == pytest.approx(
        {"trap0": 0.08, "trap1": 0.08}, abs=0.002
    )


def test_seeded_walks_are_independent_of_partitioning(spark, strained, awkward_crawl):
    baseline, same_seed, other_seed = (
        collect_by_id(
            walks.random_walk_rank(
                load_crawl_graph(session, awkward_crawl), 100, 0.5, seed
            ),
            "rank",
        )
        for session, seed in ((spark, 5), (strained, 5), (spark, 6))
    )
    assert baseline == same_seed != other_seed


@parametrize_crawls(estimates.approx_related_nodes, *CRAWLS)
def test_approx_related_nodes(data_dir, result):
    graph = ReferenceGraph.of_crawl(data_dir)
    roots = {node for _, node in read_table_rows(data_dir, "topic_nodes")} & set(
        graph.vertices
    )
    related_by_root = defaultdict(list)
    for root, node, position, score in collect_rows(result):
        related_by_root[root].append((position, node, score))
    assert related_by_root.keys() <= roots

    for root in roots:
        expected = graph.settled_ranks({root: 0.15})
        del expected[root]
        scores = {node: score for _, node, score in sorted(related_by_root[root])}
        assert [row[0] for row in sorted(related_by_root[root])] == list(
            range(1, len(scores) + 1)
        )
        assert list(scores.values()) == sorted(scores.values(), reverse=True)
        assert scores == pytest.approx(
            {node: expected[node] for node in scores}, abs=0.001
        )
        assert all(expected[node] > 0 for node in scores)
        cutoff = min(expected[node] for node in scores) if len(scores) == 10 else 0
        assert all(
            score <= cutoff + 0.002
            for node, score in expected.items()
            if node not in scores
        )
