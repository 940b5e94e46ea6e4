"""Standalone jobs for the stages of a ranking run, each reading the previous stage's folder.

A malformed line fails the job unless a ``quarantine`` table is provided. With ``paged``, states
are read and written as ``PagedState`` tables instead of text.
"""

from __future__ import annotations

import logging

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from linkrank.operators.adjacency import build_adjacency_lists
from linkrank.operators.graph import Graph, count_nodes
from linkrank.operators.paged import PagedState
from linkrank.operators.state import rank_step, uniform_rank
from linkrank.plans.lineage import staging_scope
from linkrank.settings import DAMPING, NO_NODE_SENTINEL, TELEPORT_N, RankSettings
from linkrank.sources import folders, text

log = logging.getLogger(__name__)


def count_nodes_in_folder(
    spark: SparkSession, source: str, *, sentinel: str | None = NO_NODE_SENTINEL
) -> int:
    """Return the exact number of distinct nodes in a folder of edge lists."""
    n = count_nodes(text.read_tokens(spark, source), sentinel).first()["n"]
    log.info("n = %d", n)
    return n


@staging_scope()
def init_folder(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    n: int | None = None,
    sentinel: str | None = NO_NODE_SENTINEL,
    quarantine: str | None = None,
    paged: bool = False,
) -> int:
    """Write the initial state for a folder of edge lists and return the node count used."""
    settings = RankSettings(n=n)
    folders.require_disjoint_paths(spark, source, output, quarantine)
    tokens = text.read_edge_tokens(spark, source, quarantine, staged=True)
    graph = Graph.from_edges(tokens, sentinel)
    n = settings.n or graph.node_count
    log.info("n = %d", n)
    if paged:
        PagedState.start(graph, n).write(output)
    else:
        vertex_rows = graph.vertices.select(col("id").alias("src"))
        links = graph.edges.unionByName(vertex_rows, allowMissingColumns=True)
        text.write_state(
            uniform_rank(build_adjacency_lists(links, graph.hot_sources), n), output
        )
    return n


@staging_scope()
def step_folder(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    damping: float = DAMPING,
    teleport_n: float = TELEPORT_N,
    quarantine: str | None = None,
    paged: bool = False,
) -> None:
    """Apply one update to a saved state and write the resulting state."""
    folders.require_disjoint_paths(spark, source, output, quarantine)
    if paged:
        PagedState.read(spark, source).step(damping, teleport_n).write(output)
    else:
        state = text.read_state(spark, source, quarantine, staged=True)
        text.write_state(rank_step(state, damping, teleport_n), output)


@staging_scope()
def sort_folder(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    quarantine: str | None = None,
    paged: bool = False,
) -> None:
    """Write a saved state as a sorted ranking."""
    folders.require_disjoint_paths(spark, source, output, quarantine)
    if paged:
        ranks = PagedState.read(spark, source).ranks
    else:
        ranks = text.read_state_ranks(spark, source, quarantine, staged=True)
    text.write_ranking(ranks, output)
