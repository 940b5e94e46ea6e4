"""Convergence tracking: stop ranking at a tolerance, or report per-iteration metrics."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide, when

from linkrank.operators.graph import Graph
from linkrank.operators.power import RankVector, init_rank_state, update_in_place
from linkrank.plans.lineage import checkpoint_with_metrics
from linkrank.plans.link_table import LinkTable
from linkrank.settings import RankSettings

log = logging.getLogger(__name__)


def rank_until_converged(
    graph: Graph, settings: RankSettings, tolerance: float = 0.001
) -> tuple[DataFrame, list[float]]:
    """Iterate until the relative delta is below ``tolerance``, at most ``settings.iterations`` times.

    The relative delta is the sum of absolute rank differences divided by the sum of the new ranks.

    Returns:
        A DataFrame of ``id``, ``rank``, ``steps_run`` and ``converged``, and the relative delta
        of each iteration.
    """
    deltas = []
    with graph.coded.split_forward_links() as links:
        for step, state, delta in _iterate_with_deltas(graph.coded, links, settings):
            log.info("step %d changed the ranks by %.6g", step, delta)
            deltas.append(delta)
            ranks = state
            if delta < tolerance:
                break
    status_cols = {
        "steps_run": lit(len(deltas)),
        "converged": lit(deltas[-1] < tolerance),
    }
    return (
        graph.codes.decode(ranks.select("id", "rank")).withColumns(status_cols),
        deltas,
    )


def audit_rank_mass(graph: Graph, settings: RankSettings) -> DataFrame:
    """Return ``total_rank``, ``dead_end_rank``, ``max_rank`` and ``total_change`` per ``iteration``.

    ``dead_end_rank`` is the rank mass held by dead ends, which is lost in the next update.
    """
    with graph.coded.split_forward_links() as links:
        states = [
            state.withColumn("iteration", lit(step))
            for step, state, _ in _iterate_with_deltas(graph.coded, links, settings)
        ]
    dead_end_rank = when(col("out_degree") == 0, col("rank")).otherwise(0.0)
    return (
        reduce(DataFrame.unionByName, states)
        .groupBy("iteration")
        .agg(
            F.sum("rank").alias("total_rank"),
            F.sum(dead_end_rank).alias("dead_end_rank"),
            F.max("rank").alias("max_rank"),
            F.sum("change").alias("total_change"),
        )
    )


def _iterate_with_deltas(
    graph: Graph, links: LinkTable, settings: RankSettings
) -> Iterator[tuple[int, DataFrame, float]]:
    """Yield each iteration's number, state (with a per-vertex ``change``) and relative delta."""
    if settings.iterations == 0:
        raise ValueError("measuring change takes at least one iteration")
    vectors = [RankVector.uniform(settings, graph.node_count)]
    abs_delta = F.abs(col("rank") - col("previous")).alias("change")
    state = init_rank_state(graph.vertices.select("id", "out_degree"), vectors)
    for step in range(1, settings.iterations + 1):
        messages = links.along_links(state)
        state = update_in_place(
            messages, state.withColumn("previous", col("rank")), vectors
        )
        state, metrics = checkpoint_with_metrics(
            state.select("id", "out_degree", "rank", abs_delta),
            relative_change=try_divide(F.sum("change"), F.sum("rank")),
        )
        yield step, state, metrics["relative_change"] or 0.0
