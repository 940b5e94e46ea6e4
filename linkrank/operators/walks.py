"""Monte Carlo rank estimation from random walk visit counts (Avrachenkov et al., 2007).

Walkers at the same vertex are aggregated into one row with a count, so a popular vertex costs no
more than any other. They are assigned to its links by systematic sampling: evenly spaced, from
one random offset. Each walker takes each link with the correct probability, with far less
variance than independent draws, and since counts are integers a seed is exactly reproducible.

Walks are never truncated. Once the frontier is small, a step reads only the link buckets it needs.
"""

from __future__ import annotations

import math
from contextlib import AbstractContextManager
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    greatest,
    lit,
    sequence,
    sqrt,
    try_divide,
)

from linkrank.functions.draws import deterministic_uniform
from linkrank.operators.graph import Graph
from linkrank.plans.frontier import FrontierLinks, frontier_links, frontier_size_metrics
from linkrank.plans.lineage import checkpoint, checkpoint_with_metrics
from linkrank.plans.link_table import LoopSize
from linkrank.plans.ordering import with_running_totals, top_n_per_group
from linkrank.settings import DAMPING

# A root's walkers form independent replicates, whose variance gives its scores' standard error.
_NUM_REPLICATES = 4
_STANDARD_ERRORS = 3
# The initial replicate size assumes that a walk's contribution to a score has this variance.
_TYPICAL_VARIANCE = 0.015
_REPLICATE_GROWTH_FACTOR = 8


def random_walk_rank(
    graph: Graph, walks_per_vertex: int = 100, damping: float = DAMPING, seed: int = 0
) -> DataFrame:
    """Return ``id`` and ``rank``, each vertex's share of the visits of walks from every vertex.

    A walk ends with probability ``1 - damping`` at each vertex, and always at a dead end.
    """
    starts = graph.coded.vertices.select("id", lit(walks_per_vertex).alias("walkers"))
    with _prepare_walk_links(graph.coded, graph.vertex_count, damping) as links:
        visits, metrics = checkpoint_with_metrics(
            _count_visits(links, starts, seed), visits=F.sum("visits")
        )
    rank = try_divide("visits", lit(metrics["visits"] or 0))
    return graph.codes.decode(visits).select("id", rank.alias("rank"))


def related_nodes(
    graph: Graph,
    roots: DataFrame,
    count: int = 10,
    tolerance: float = 0.001,
    damping: float = DAMPING,
    seed: int = 0,
    crew_size: int | None = None,
) -> DataFrame:
    """Return ``root``, ``id``, ``position`` and ``score`` of each root's most visited vertices.

    A score estimates the root's personalised PageRank. Near the root, where walker counts are
    high, systematic sampling is an exact forward push; only the small residual moves at random.
    A root is rerun with larger replicates until three standard errors of all its scores are
    within ``tolerance``, so the cost depends on the tolerance and the roots, not the graph size.
    ``crew_size`` is the initial number of walkers per replicate. The default is sufficient for
    most roots of a web graph.
    """
    estimated_walks = _TYPICAL_VARIANCE * (_STANDARD_ERRORS / tolerance) ** 2
    crew_size = crew_size or math.ceil(estimated_walks / _NUM_REPLICATES)
    pending_roots = checkpoint(graph.codes.encode(roots.select("id").distinct()))
    frontier_rows = (
        pending_roots.count() * _NUM_REPLICATES * min(crew_size, graph.vertex_count)
    )
    converged = []
    with _prepare_walk_links(graph.coded, frontier_rows, damping) as links:
        while not converged or not pending_roots.isEmpty():
            scores = checkpoint(
                _estimate_personalised_scores(
                    links, pending_roots, crew_size, damping, seed
                )
            )
            top_scores = top_n_per_group(scores, ["root"], [desc("score"), "id"], count)
            unconverged = scores.filter(col("error") * _STANDARD_ERRORS > tolerance)
            pending_roots = checkpoint(
                unconverged.select(col("root").alias("id")).distinct()
            )
            converged.append(
                checkpoint(top_scores.join(pending_roots.toDF("root"), "root", "anti"))
            )
            crew_size *= _REPLICATE_GROWTH_FACTOR
    decoded = graph.codes.decode(
        graph.codes.decode(reduce(DataFrame.unionByName, converged)), "root"
    )
    return decoded.select("root", "id", "position", "score")


def _estimate_personalised_scores(
    links: FrontierLinks, roots: DataFrame, crew_size: int, damping: float, seed: int
) -> DataFrame:
    """Return the mean ``score`` and standard ``error`` across replicates per ``root`` and ``id``.

    A root's score for itself is excluded.
    """
    replicate = explode(sequence(lit(1), lit(_NUM_REPLICATES))).alias("crew")
    starts = roots.select(
        col("id").alias("root"), replicate, "id", lit(crew_size).alias("walkers")
    )
    visits = col("visits")
    visit_weight = (1 - damping) / crew_size
    mean = F.sum(visits) / _NUM_REPLICATES
    variance = greatest(
        F.sum(F.pow(visits, 2)) / _NUM_REPLICATES - mean * mean, lit(0.0)
    )
    std_error = sqrt(variance / (_NUM_REPLICATES - 1))
    return (
        _count_visits(links, starts, seed)
        .filter(col("id") != col("root"))
        .groupBy("root", "id")
        .agg(
            (mean * visit_weight).alias("score"),
            (std_error * visit_weight).alias("error"),
        )
    )


def _count_visits(links: FrontierLinks, starts: DataFrame, seed: int) -> DataFrame:
    """Count ``visits`` per ``id`` by the starting ``walkers``. Other columns are grouping keys."""
    keys = [name for name in starts.columns if name != "walkers"]
    next_keys = [col("dst").alias("id") if name == "id" else name for name in keys]
    walkers = col("walkers")
    offset = col("offset")
    link_walkers = floor(walkers * col("high") + offset) - floor(
        walkers * col("low") + offset
    )
    # Keep the step number in a column: a literal would force new code generation at every step.
    aggs = [F.sum(walkers).alias("walkers"), (F.max("step") + 1).alias("step")]
    random_offset = deterministic_uniform(seed, "step", *keys)

    moves = starts.withColumn("step", lit(-1))
    frontiers = []
    while True:
        # With extra grouping keys, map-side aggregation rarely merges rows, and the number of
        # walkers is bounded. Repartitioning by vertex id first saves a second shuffle.
        frontier = (
            (moves.repartition("id") if keys[1:] else moves).groupBy(*keys).agg(*aggs)
        )
        frontier, size = checkpoint_with_metrics(frontier, **frontier_size_metrics())
        frontiers.append(frontier)
        if not size["rows"]:
            grouped = reduce(DataFrame.union, frontiers).groupBy(*keys)
            return grouped.agg(F.sum(walkers).alias("visits"))
        moves = links.leaving(
            frontier.withColumn("offset", random_offset), size
        ).filter(link_walkers > 0)
        moves = moves.select(*next_keys, link_walkers.alias("walkers"), "step")


def _prepare_walk_links(
    graph: Graph, frontier_rows: int, damping: float
) -> AbstractContextManager[FrontierLinks]:
    if not 0 < damping < 1:
        raise ValueError(
            f"walks need a damping strictly between 0 and 1, got {damping}"
        )
    size = LoopSize(graph.edge_rows, frontier_rows)
    return frontier_links(
        _assign_probability_intervals(graph, damping), size, graph.hot_sources
    )


def _assign_probability_intervals(graph: Graph, damping: float) -> DataFrame:
    """Assign each link a subinterval ``[low, high)`` of ``[0, damping)``.

    A draw of ``damping`` or more ends the walk.
    """
    copies = col("copies")
    cumulative = with_running_totals(
        graph.pairs, ["src"], ["dst"], {"links": copies}, graph.hot_sources
    )
    running_total = col("running_links")
    total = col("total_links")
    return cumulative.select(
        "src",
        "dst",
        ((running_total - copies) / total * damping).alias("low"),
        (running_total / total * damping).alias("high"),
    )
