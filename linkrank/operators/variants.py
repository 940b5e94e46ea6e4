"""PageRank variants that change the edge weights, initial ranks, teleport or damping."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, least, lit, try_divide, when

from linkrank.operators.graph import Graph, sum_outgoing
from linkrank.operators.power import (
    RankVector,
    power_iteration,
    make_rank_update,
    unpivot_vectors,
    init_rank_state,
)
from linkrank.plans.lineage import checkpoint_with_metrics
from linkrank.plans.ordering import with_position
from linkrank.settings import DAMPING, RankSettings


def rank_with_dead_end_spread(
    graph: Graph, iterations: int, damping: float = DAMPING
) -> DataFrame:
    """Return ``id`` and ``rank`` as a probability, redistributing dead-end rank to all vertices."""
    settings = RankSettings(iterations, damping, teleport_n=None)
    vector = RankVector.uniform(settings, graph.vertex_count)
    dead_end_mass = F.sum(when(col("out_degree") == 0, col("rank")))
    with graph.coded.forward_links() as links:
        state = init_rank_state(
            graph.coded.vertices.select("id", "out_degree"), [vector]
        )
        state, metrics = checkpoint_with_metrics(state, rank=dead_end_mass)
        for _ in range(iterations):
            dead_end_share = (
                damping * (metrics["rank"] or 0.0) / max(graph.vertex_count, 1)
            )
            adjusted_vector = replace(vector, teleport=vector.teleport + dead_end_share)
            update = make_rank_update(links, [adjusted_vector], state.columns)
            state, metrics = checkpoint_with_metrics(update(state), rank=dead_end_mass)
    return graph.codes.decode(state.select("id", "rank"))


def rank_weighted(edges: DataFrame, settings: RankSettings) -> DataFrame:
    """Return ``id`` and ``rank``, splitting each source's rank in proportion to edge ``weight``.

    A null weight counts as 1; a negative, NaN or infinite one as 0.
    """
    raw_weight = coalesce("weight", lit(1.0))
    # Spark orders NaN above infinity, so the upper bound excludes both.
    weight = when(
        (raw_weight > 0) & (raw_weight < float("inf")), raw_weight * col("copies")
    ).otherwise(0.0)
    graph = Graph.from_edges(edges, out_weight=sum_outgoing(weight))
    vector = RankVector.uniform(
        settings, graph.node_count, weight="weight", total="out_weight"
    )
    vertices = graph.vertices.select("id", "out_weight")
    ranks = power_iteration(
        graph, [vector], settings.iterations, vertices, weight=weight
    )
    return ranks.select("id", "rank")


def rank_from_scores(
    graph: Graph, scores: DataFrame, settings: RankSettings
) -> DataFrame:
    """Return ``id``, ``rank`` and ``had_score``, warm-starting from a previous ``score`` per id.

    A vertex without a score starts at ``1 / n``.
    """
    vertices = graph.vertices.join(scores, "id", "left").select(
        "id", "out_degree", "score"
    )
    cold_start = RankVector.uniform(settings, graph.node_count)
    warm_start = replace(cold_start, start=coalesce("score", lit(cold_start.start)))
    ranks = power_iteration(graph, [warm_start], settings.iterations, vertices)
    return ranks.select("id", "rank", col("score").isNotNull().alias("had_score"))


def damping_sweep(
    graph: Graph, percents: Sequence[int], settings: RankSettings
) -> DataFrame:
    """Return ``damping_percent``, ``id`` and ``rank`` for each of several damping factors."""
    labels = {f"rank_{percent}": percent for percent in percents}
    vectors = [
        RankVector.uniform(
            replace(settings, damping=percent / 100), graph.node_count, name
        )
        for name, percent in labels.items()
    ]
    ranks = power_iteration(graph, vectors, settings.iterations)
    return unpivot_vectors(ranks, labels, "damping_percent")


def teleport_divisor_effect(graph: Graph, settings: RankSettings) -> DataFrame:
    """Compare each vertex's rank and position under ``settings.teleport_n`` and the node count.

    The columns are suffixed ``_constant`` and ``_measured`` respectively. The two orderings agree
    after one update and again at convergence, but not in between.
    """
    variants = {"constant": settings, "measured": replace(settings, teleport_n=None)}
    vectors = [
        RankVector.uniform(variant_settings, graph.node_count, f"rank_{variant}")
        for variant, variant_settings in variants.items()
    ]
    ranks = power_iteration(graph, vectors, settings.iterations).drop("out_degree")
    for variant in variants:
        ranks = with_position(
            ranks, [desc(f"rank_{variant}"), "id"], f"position_{variant}"
        )
    return ranks


def spam_removal_effect(
    graph: Graph, labels: DataFrame, settings: RankSettings
) -> DataFrame:
    """Compare ``rank`` with ``clean_rank``, for which ``is_spam`` nodes distribute no rank.

    ``kept_share`` is the fraction of its rank that a vertex retains.
    """
    is_spam = coalesce("is_spam", lit(False))
    vertices = graph.vertices.join(labels, "id", "left").select(
        "id",
        "out_degree",
        is_spam.alias("is_spam"),
        when(is_spam, 0).otherwise(col("out_degree")).alias("clean_degree"),
    )
    vectors = [
        RankVector.uniform(settings, graph.node_count),
        RankVector.uniform(
            settings, graph.node_count, "clean_rank", total="clean_degree"
        ),
    ]
    kept_share = least(try_divide("clean_rank", "rank"), lit(1.0))
    ranks = power_iteration(graph, vectors, settings.iterations, vertices)
    return ranks.select(
        "id", "is_spam", "rank", "clean_rank", kept_share.alias("kept_share")
    )
