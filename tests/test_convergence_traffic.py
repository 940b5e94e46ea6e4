"""Test that computing an iteration's rank delta shuffles neither degrees nor previous ranks."""

from __future__ import annotations

from linkrank import Graph, RankSettings
from linkrank.operators import convergence, power
from linkrank.plans.link_table import side_by_side
from tests.helpers import make_edges_df


def test_convergence_check_shuffles_only_contributions_to_linked_vertices(
    strained, monkeypatch
):
    shuffled = []

    def record_shuffle(state, contributions):
        if state.sparkSession is strained:
            shuffled.append((contributions.columns, contributions.count()))
        return side_by_side(state, contributions)

    monkeypatch.setattr(power, "side_by_side", record_shuffle)
    edges = [(f"v{n}", "end") for n in range(9)] + [("hub", "end")] * 9
    convergence.rank_until_converged(
        Graph.from_edges(make_edges_df(strained, edges)), RankSettings(1)
    )
    assert shuffled == [(["id", "rank"], 1)]
