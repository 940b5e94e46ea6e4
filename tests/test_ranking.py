"""Tests for PageRank semantics on graphs small enough to verify by hand."""

from __future__ import annotations

from fractions import Fraction
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

import linkrank
from linkrank.operators.adjacency import build_backlink_pages
from linkrank.operators.convergence import rank_until_converged
from tests.brute_force import ReferenceGraph
from tests.helpers import (
    collect_by_id,
    make_edges_df,
    make_df,
    collect_rows,
    write_text_files,
)

STATE_SCHEMA = "id STRING, rank DOUBLE, links ARRAY<STRING>"

TEXTBOOK_EDGES = "A B\nA C\nA D\nB A\nB D\nC A\nD B\nD C\n"
SENTINEL_EDGES = "1 2\n2 0\n3 0\n0 4\n0 0\n"
DUPLICATE_EDGES = "a b\na b\na c\nb b\nc a\n"
MESSY_EDGES = "  1\t2  \n\n \t \n01   1 x\r\n# note here\n00 1\n"
CYCLE_EDGES = "1 2\n2 3\n3 4\n4 5\n5 1\n"
CHAIN_EDGES = "1 2\n2 3\n3 4\n"


@pytest.mark.parametrize(
    ("content", "teleport_n", "iterations", "expected"),
    [
        (TEXTBOOK_EDGES, 4, 1, "A=57/160 B=103/480 C=103/480 D=103/480"),
        (TEXTBOOK_EDGES, 4, 2, "A=1991/6400 B=4409/19200 C=4409/19200 D=4409/19200"),
        (SENTINEL_EDGES, 4, 0, "1=1/4 2=1/4 4=1/4"),
        (SENTINEL_EDGES, 4, 1, "2=1/4 1=3/80 4=3/80"),
        (SENTINEL_EDGES, 4, 2, "2=111/1600 1=3/80 4=3/80"),
        (DUPLICATE_EDGES, 4, 1, "b=367/720 a=77/240 c=19/144"),
        (DUPLICATE_EDGES, 4, 2, "b=9397/14400 a=431/2880 c=1849/14400"),
        (DUPLICATE_EDGES, None, 1, "b=47/90 a=1/3 c=13/90"),
        (MESSY_EDGES, 4, 1, "1=1/4 2=23/160 note=23/160 #=3/80 00=3/80 01=3/80"),
        (CYCLE_EDGES, 4, 1, "1=83/400 2=83/400 3=83/400 4=83/400 5=83/400"),
        (CYCLE_EDGES, 5, 1, "1=1/5 2=1/5 3=1/5 4=1/5 5=1/5"),
        (CHAIN_EDGES, 4, 1, "2=1/4 3=1/4 4=1/4 1=3/80"),
        (CHAIN_EDGES, 4, 2, "3=1/4 4=1/4 2=111/1600 1=3/80"),
        ("", None, 1, ""),
        ("\n \n0 0\n", None, 1, ""),
        ("7 0\n", 4, 1, ""),
    ],
)
def test_ranks_of_small_graphs(
    spark, tmp_path, content, teleport_n, iterations, expected
):
    tokens = linkrank.read_edge_tokens(spark, write_text_files(tmp_path, content))
    ranking = collect_rows(
        linkrank.rank_graph(tokens, iterations, teleport_n=teleport_n)
    )
    expected_fractions = dict(entry.split("=") for entry in expected.split())
    assert {node: rank for rank, node in ranking} == pytest.approx(
        {node: float(Fraction(value)) for node, value in expected_fractions.items()},
        abs=1e-12,
    )
    assert ranking == sorted(ranking, key=lambda row: (-row[0], row[1]))


def test_zero_is_valid_node_id_when_sentinel_is_disabled(spark):
    edges = make_df(spark, [(0, 1), (1, 0), (None, 2)], "src BIGINT, dst BIGINT")
    ranks = collect_by_id(
        linkrank.rank_graph(edges, damping=0.5, sentinel=None), "rank"
    )
    assert ranks == pytest.approx({"0": 1 / 8 + 1 / 6, "1": 1 / 8 + 1 / 6, "2": 1 / 8})


@pytest.mark.parametrize("sentinel", ["0", "00", "-1"])
def test_integer_and_string_ids_produce_same_ranks(strained, sentinel):
    pairs = [(9, target) for target in range(-1, 8)] + [
        (10, 9),
        (0, 10),
        (-1, 3),
        (11, 0),
    ]
    int_edges = make_df(strained, pairs, "src BIGINT, dst BIGINT")
    string_edges = make_edges_df(strained, [(str(src), str(dst)) for src, dst in pairs])
    int_id_ranks, string_id_ranks = (
        collect_by_id(linkrank.rank_graph(edges, sentinel=sentinel), "rank")
        for edges in (int_edges, string_edges)
    )
    assert int_id_ranks == pytest.approx(string_id_ranks)


def test_copies_column_is_equivalent_to_duplicate_rows(spark):
    rows = [("a", "b", 2), ("a", "c", 1), ("b", "b", 1), ("c", "a", 1)]
    ranking = linkrank.rank_graph(
        make_df(spark, rows, "src STRING, dst STRING, copies BIGINT")
    )
    assert collect_by_id(ranking, "rank") == pytest.approx(
        {"b": 367 / 720, "a": 77 / 240, "c": 19 / 144}
    )


@pytest.mark.parametrize(
    "wrong",
    [
        {"iterations": -1},
        {"damping": -0.1},
        {"damping": 1.1},
        {"damping": float("nan")},
        {"teleport_n": 0},
        {"teleport_n": float("nan")},
        {"n": 0},
    ],
)
def test_invalid_settings_are_rejected(wrong):
    with pytest.raises(ValueError, match=next(iter(wrong))):
        linkrank.RankSettings(**wrong)


def test_step_merges_duplicate_ids_and_adds_missing_targets(either):
    state = make_df(
        either,
        [("a", 0.5, ["z", "b"]), ("b", 0.25, []), ("a", 0.25, ["b"])],
        STATE_SCHEMA,
    )
    assert collect_by_id(linkrank.rank_step(state), "rank", "links") == {
        "a": (pytest.approx(0.0375), ["b", "b", "z"]),
        "b": (pytest.approx(0.4625), []),
        "z": (pytest.approx(0.25), []),
    }


def test_multi_page_adjacency_list_yields_single_row_with_full_rank(strained):
    targets = ["a"] * 11 + list("bcdefghi")
    edges = make_edges_df(strained, [*product(["hub"], targets), ("a", "hub")])
    initial_state = linkrank.init_state(edges, n=10)
    mass_with_links = linkrank.attach_links(
        initial_state, linkrank.inbound_mass(linkrank.rank_shares(initial_state))
    )
    assert collect_by_id(initial_state, "rank", "links")["hub"] == (0.1, targets)
    assert collect_by_id(mass_with_links, "mass", "links")["hub"] == (0.1, targets)
    history = linkrank.rank_history(initial_state, 1).filter("iteration = 1")
    for next_state in (
        linkrank.rank_step(initial_state),
        linkrank.iterate(initial_state),
        history,
    ):
        assert collect_by_id(next_state, "rank", "links")["hub"] == (
            pytest.approx(0.1225),
            targets,
        )


def test_single_token_line_raises_unless_count_lone_tokens_is_set(spark, tmp_path):
    tokens = linkrank.read_tokens(spark, write_text_files(tmp_path, "a b\nlone\n"))
    with pytest.raises(PySparkException, match="one_token.*lone"):
        linkrank.rank_graph(tokens)
    ranking = linkrank.rank_graph(tokens, iterations=0, count_lone_tokens=True)
    assert collect_by_id(ranking, "rank") == {"a": 1 / 3, "b": 1 / 3}


def test_hot_keys_beyond_limit_get_complete_adjacency_lists(strained, monkeypatch):
    monkeypatch.setattr("linkrank.plans.skew.MAX_HOT_KEYS", 1)
    pairs = [(src, dst) for src in "ab" for dst in "abcdefghi"]
    adjacency_lists = collect_by_id(
        linkrank.adjacency(make_edges_df(strained, pairs)), "links"
    )
    assert adjacency_lists == {
        node: list("abcdefghi") if node in "ab" else [] for node in "abcdefghi"
    }


def test_backlinks_are_paginated_in_sorted_order(either):
    pairs = [(source, "hub") for source in ["9", "10", "8", "7", "hub", "9"]] + [
        ("7", "8")
    ]
    assert sorted(
        collect_rows(build_backlink_pages(make_edges_df(either, pairs), page_size=2))
    ) == [
        ("8", 1, 1, "7"),
        ("hub", 1, 2, "10 7"),
        ("hub", 2, 2, "8 9"),
        ("hub", 3, 1, "hub"),
    ]


def test_run_reaching_max_iterations_is_not_converged(spark):
    graph = linkrank.Graph.from_edges(make_edges_df(spark, [("a", "b"), ("b", "a")]))
    ranks, deltas = rank_until_converged(graph, linkrank.RankSettings(iterations=2))
    assert deltas == pytest.approx([0.0375 / 0.4625, 0.031875 / 0.430625])
    assert set(collect_by_id(ranks, "steps_run", "converged").values()) == {(2, False)}


NODE_IDS = st.sampled_from(["0", None, "1", "2", "3", "10", "00", "x"])


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.tuples(NODE_IDS, NODE_IDS), min_size=3, max_size=25), st.integers(1, 4)
)
def test_step_preserves_graph_and_accounts_for_all_rank_mass(spark, pairs, partitions):
    graph = ReferenceGraph(pairs)
    initial_state = linkrank.init_state(
        make_edges_df(spark, pairs).repartition(partitions), n=7
    )
    next_state = collect_by_id(linkrank.rank_step(initial_state), "rank", "links")

    assert {node: links for node, (_, links) in next_state.items()} == {
        v: sorted(dst for src, dst in graph.edges if src == v) for v in graph.vertices
    }
    ranks = [rank for rank, _ in next_state.values()]
    propagated_mass = len({src for src, _ in graph.edges}) / 7
    assert sum(ranks) == pytest.approx(0.85 * propagated_mass + 0.0375 * len(ranks))
    assert all(rank >= 0.0375 for rank in ranks)
