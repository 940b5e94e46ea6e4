"""Tests that topic ranking sends messages only from vertices the topic has reached."""

from __future__ import annotations

import pytest

from linkrank import Graph
from linkrank.operators import power, topics
from tests.helpers import collect_by_id, make_edges_df, make_df


def test_unreached_vertices_send_no_messages(spark, monkeypatch):
    message_counts = []

    def spy_update_in_place(messages_df, *args):
        if messages_df.sparkSession is spark:
            message_counts.append(messages_df.count())
        return power.update_in_place(messages_df, *args)

    monkeypatch.setattr(topics, "update_in_place", spy_update_in_place)
    graph = Graph.from_edges(
        make_edges_df(spark, [(f"v{n}", f"v{n + 1}") for n in range(30)])
    )
    seeds_df = make_df(spark, [("news", "v0")], "topic STRING, id STRING")
    ranks = collect_by_id(topics.rank_by_topic(graph, seeds_df, iterations=2), "rank")
    assert ranks == pytest.approx({"v0": 0.15, "v1": 0.15 * 0.85, "v2": 0.85**2})
    assert message_counts == [1, 2]
