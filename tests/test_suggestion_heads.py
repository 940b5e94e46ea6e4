"""Tests for suggesting links for low-degree sources without generating a row per candidate."""

from __future__ import annotations

import random

from linkrank import Graph
from linkrank.learning import suggestions
from tests.helpers import make_edges_df, make_df, collect_rows


def test_list_prefix_and_row_per_candidate_suggestions_match(spark, monkeypatch):
    rng = random.Random(0)
    nodes = [f"v{n}" for n in range(40)]
    graph = Graph.from_edges(
        make_edges_df(spark, [rng.choices(nodes, k=2) for _ in range(300)])
    )
    hosts = [(node, rng.choice(["a", "b", node, None])) for node in nodes]
    urls = make_df(spark, hosts, "node_id STRING, host STRING")
    prefix_based = suggestions.LinkSuggester(graph, urls)
    monkeypatch.setattr(suggestions, "_FEW_LINKS", 0)
    row_based = suggestions.LinkSuggester(graph, urls)
    monkeypatch.undo()

    assert prefix_based._slots().isEmpty() and not row_based._slots().isEmpty()
    for method in ("suggest", "suggest_most_linked"):
        actual, expected = (
            sorted(collect_rows(getattr(suggester, method)()))
            for suggester in (prefix_based, row_based)
        )
        assert actual == expected
