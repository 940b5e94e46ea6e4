"""Tests that evaluate the ML models on held-out data."""

from __future__ import annotations

import json
import math
import random
from collections import defaultdict
from statistics import mean

import numpy as np
import pytest

from linkrank import Graph
from linkrank.learning import provisional, spam
from linkrank.learning.embeddings import compute_node_embeddings
from linkrank.learning.linear import LinearModel
from linkrank.queries import models
from linkrank.queries.inputs import load_crawl_graph
from linkrank.sources.tables import load_table
from tests.awkward_crawl import make_edge_case_tables
from tests.brute_force import ReferenceGraph
from tests.helpers import (
    collect_by_id,
    make_edges_df,
    read_part_files,
    collect_rows,
    read_table_rows,
    write_tables,
)


def roc_area(positives, negatives) -> float:
    score_diffs = np.subtract.outer(positives, negatives)
    return float(np.mean(np.sign(score_diffs)) + 1) / 2


def last_verdicts(reviews) -> dict[str, tuple[bool, str]]:
    """Map each labeled node to (is_spam, split), based on its latest "spam" or "ok" review."""
    return {
        node: (
            verdict == "spam",
            "train" if reviewed_at < models.SPAM_TEST_START else "test",
        )
        for _, node, verdict, reviewed_at in sorted(
            reviews, key=lambda row: (row[3], row[0])
        )
        if verdict in ("spam", "ok")
    }


def test_spam_scores_separate_held_out_labels(spark, medium_crawl, tmp_path):
    verdicts = last_verdicts(read_table_rows(medium_crawl, "node_reviews"))
    predictions = collect_by_id(
        models.spam_classifier(spark, medium_crawl, str(tmp_path)),
        "split",
        "spam_score",
    )

    assert {node: split for node, (split, _) in predictions.items()} == {
        vertex: verdicts.get(vertex, (None, "unlabelled"))[1]
        for vertex in ReferenceGraph.of_crawl(medium_crawl).vertices
    }
    assert all(0 <= score <= 1 for _, score in predictions.values())
    spam_scores, non_spam_scores = (
        [
            score
            for node, (_, score) in predictions.items()
            if verdicts.get(node) == (is_spam, "test")
        ]
        for is_spam in (True, False)
    )
    assert roc_area(spam_scores, non_spam_scores) >= 0.85
    reported_auc = json.loads(read_part_files(tmp_path / "quality"))["roc_area"]
    assert reported_auc == pytest.approx(roc_area(spam_scores, non_spam_scores))


def test_held_out_labels_do_not_leak_into_spam_scores(spark, strained, tmp_path):
    tables = make_edge_case_tables()
    original_dir = write_tables(tmp_path / "original", **tables)
    verdicts = last_verdicts(tables["node_reviews"])
    opposite_verdict = {"spam": "ok", "ok": "spam"}
    tables["node_reviews"] = [
        (
            review_id,
            node,
            opposite_verdict[verdict] if verdicts[node][1] == "test" else verdict,
            reviewed_at,
        )
        for review_id, node, verdict, reviewed_at in tables["node_reviews"]
        if verdict in opposite_verdict
    ]
    flipped_dir = write_tables(tmp_path / "flipped", **tables)

    scores = collect_by_id(
        models.spam_classifier(spark, original_dir, str(tmp_path / "out")), "spam_score"
    )
    assert len(set(scores.values())) > 1
    assert collect_by_id(
        models.spam_classifier(strained, flipped_dir), "spam_score"
    ) == pytest.approx(scores)

    labels = spam.get_latest_labels(load_table(spark, original_dir, "node_reviews"))
    train_labels = labels.filter(labels["reviewed_at"] < models.SPAM_TEST_START)
    urls = load_table(spark, original_dir, "node_urls")
    features = spam.build_spam_features(
        load_crawl_graph(spark, original_dir), urls, train_labels
    )
    saved_model = LinearModel.load(spark, str(tmp_path / "out/model"))
    assert collect_by_id(
        spam.predict_spam_scores(saved_model, features), "spam_score"
    ) == pytest.approx(scores)


def test_provisional_ranks_outperform_mean_baseline(spark, medium_crawl, tmp_path):
    vertices = set(ReferenceGraph.of_crawl(medium_crawl).vertices)
    rows = {
        row for row in read_table_rows(medium_crawl, "past_ranks") if row[1] in vertices
    }
    latest_run_date = max(run_date for run_date, _, _ in rows)
    train_rows = [
        (node, score) for run_date, node, score in rows if run_date < latest_run_date
    ]
    actual = {
        node: score for run_date, node, score in rows if run_date == latest_run_date
    }
    estimates_df = models.estimate_new_node_rank(spark, medium_crawl, str(tmp_path))
    estimates = collect_by_id(estimates_df, "estimate")

    new_nodes = vertices - {node for node, _ in train_rows}
    assert collect_by_id(estimates_df, "in_latest_run") == {
        node: node in actual for node in new_nodes
    }
    geometric_mean = math.exp(mean(math.log(score) for _, score in train_rows))
    model_error, baseline_error = (
        math.sqrt(
            mean(
                math.log(predictions[node] / actual[node]) ** 2
                for node in new_nodes & actual.keys()
            )
        )
        for predictions in (estimates, dict.fromkeys(new_nodes, geometric_mean))
    )
    assert model_error <= 0.75 * baseline_error
    report = json.loads(read_part_files(tmp_path / "quality"))
    assert report["model_error"] == pytest.approx(model_error)
    assert report["baseline_error"] == pytest.approx(baseline_error)

    saved_model = LinearModel.load(spark, str(tmp_path / "model"))
    assert tuple(saved_model.weights) == provisional.FEATURES


def test_latest_run_does_not_leak_into_provisional_ranks(
    spark, awkward_crawl, tmp_path
):
    tables = make_edge_case_tables()
    latest_run_date = max(row[0] for row in tables["past_ranks"])
    earlier_rows = [row for row in tables["past_ranks"] if row[0] < latest_run_date]
    modified_dir = write_tables(
        tmp_path,
        **{**tables, "past_ranks": [*earlier_rows, (latest_run_date, "c1", 500.0)]},
    )
    before, after = (
        collect_by_id(models.estimate_new_node_rank(spark, data_dir), "estimate")
        for data_dir in (awkward_crawl, modified_dir)
    )
    assert before and after == pytest.approx(before)


def validate_suggestions(suggestions, graph: ReferenceGraph) -> set[tuple[str, str]]:
    suggestions_by_src = defaultdict(dict)
    for src, position, dst in collect_rows(suggestions):
        suggestions_by_src[src][position] = dst
    vertices = set(graph.vertices)
    sources = {src for src, _ in graph.edges}
    assert suggestions_by_src.keys() <= sources
    for src in sources:
        candidates = vertices - graph.targets[src] - {src}
        assert sorted(suggestions_by_src[src]) == list(
            range(1, min(10, len(candidates)) + 1)
        )
        assert len(candidates & set(suggestions_by_src[src].values())) == len(
            suggestions_by_src[src]
        )
    return {
        (src, dst)
        for src, dst_by_position in suggestions_by_src.items()
        for dst in dst_by_position.values()
    }


def test_suggestions_outperform_popularity_baseline(spark, medium_crawl, tmp_path):
    graph = ReferenceGraph.of_crawl(medium_crawl)
    suggestions = models.link_prediction(spark, medium_crawl, str(tmp_path))
    suggested_edges = validate_suggestions(suggestions, graph)

    changes = read_table_rows(medium_crawl, "link_changes", "src", "dst", "op")
    added_edges = {
        (src, dst) for src, dst, op in changes if op == "add" and graph.targets[src]
    }
    nodes_by_in_degree = sorted(
        graph.vertices, key=lambda vertex: -len(graph.sources[vertex])
    )
    baseline_edges = {
        (src, dst)
        for src in {src for src, _ in added_edges}
        for dst in [
            v for v in nodes_by_in_degree if v != src and v not in graph.targets[src]
        ][:10]
    }
    assert len(suggested_edges & added_edges) >= 2 * len(baseline_edges & added_edges)
    report = json.loads(read_part_files(tmp_path / "quality"))
    assert report["model_hits"] == len(suggested_edges & added_edges)
    assert report["baseline_hits"] == len(baseline_edges & added_edges)


def test_suggests_all_candidates_when_fewer_than_limit(strained, tmp_path, monkeypatch):
    monkeypatch.setattr("linkrank.learning.suggestions._BROADCAST_SLOTS", 15)
    tables = make_edge_case_tables()
    other_nodes = ReferenceGraph(row[:2] for row in tables["link_edges"]).vertices
    tables["link_edges"] += [("greedy", target) for target in other_nodes[3:]]
    data_dir = write_tables(tmp_path, **tables)
    suggestions = models.link_prediction(strained, data_dir)
    suggested_edges = validate_suggestions(
        suggestions, ReferenceGraph.of_crawl(data_dir)
    )
    assert {dst for src, dst in suggested_edges if src == "greedy"} == set(
        other_nodes[:3]
    )


def test_embedding_similarity_predicts_held_out_edges(spark, medium_crawl):
    rng = random.Random(1)
    graph = ReferenceGraph.of_crawl(medium_crawl)
    test_edges = set(
        rng.sample(sorted({edge for edge in graph.edges if edge[0] != edge[1]}), 1500)
    )
    train_edges = [
        edge
        for edge in graph.edges
        if edge not in test_edges and edge[::-1] not in test_edges
    ]
    train_edges += [(None, vertex) for vertex in graph.vertices]
    vectors = collect_by_id(
        compute_node_embeddings(Graph.from_edges(make_edges_df(spark, train_edges))),
        "vector",
    )

    positive_scores = [
        np.dot(vectors[src], vectors[dst]) for src, dst in sorted(test_edges)
    ]
    negative_scores = [
        np.dot(*(vectors[v] for v in rng.sample(graph.vertices, 2))) for _ in test_edges
    ]
    assert roc_area(positive_scores, negative_scores) >= 0.75


def test_every_vertex_has_unit_norm_embedding(strained, awkward_crawl):
    vectors = collect_by_id(models.node_embeddings(strained, awkward_crawl), "vector")
    norms = {node: np.linalg.norm(vector) for node, vector in vectors.items()}
    assert norms == pytest.approx(
        dict.fromkeys(ReferenceGraph.of_crawl(awkward_crawl).vertices, 1)
    )
