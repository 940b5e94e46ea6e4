"""Test that embeddings of a large graph are aggregated one vertex slice at a time."""

from __future__ import annotations

import numpy as np
import pytest

from linkrank import Graph
from linkrank.learning import embeddings
from linkrank.plans.lineage import stage
from tests.helpers import collect_by_id, make_edges_df


def test_sliced_embeddings_match_matrix_product(strained, monkeypatch):
    edges = (
        [(0, n) for n in range(1, 9)] + [(n, n + 1) for n in range(5, 11)] + [(6, 5)]
    )
    graph = Graph.from_edges(
        make_edges_df(strained, [(f"v{a}", f"v{b}") for a, b in edges])
    )
    row_counts = []

    def stage_and_count(df):
        staged_df = stage(df)
        if df.sparkSession is strained:
            row_counts.append(staged_df.count())
        return staged_df

    def compute_embedding_matrix(steps: int) -> np.ndarray:
        vectors_by_id = collect_by_id(
            embeddings.compute_node_embeddings(graph, dimensions=4, steps=steps),
            "vector",
        )
        return np.array([vectors_by_id[f"v{n}"] for n in range(12)])

    monkeypatch.setattr(embeddings, "_SLICE_BYTES", 1000)
    monkeypatch.setattr(embeddings, "stage", stage_and_count)
    adjacency = np.zeros((12, 12))
    for a, b in edges:
        adjacency[[a, b], [b, a]] += 1
    weights = np.sqrt((adjacency + np.eye(12)) / (adjacency.sum(axis=0) + 1))
    expected = compute_embedding_matrix(0)
    for _ in range(2):
        expected = weights @ expected
        expected /= np.linalg.norm(expected, axis=1, keepdims=True)

    assert compute_embedding_matrix(2) == pytest.approx(expected, abs=1e-6)
    assert sum(row_counts[1:]) == 12 and max(row_counts[1:]) < 12
