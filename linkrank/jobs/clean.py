"""Jobs that clean an edge table before ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from linkrank.operators.graph import Graph
from linkrank.operators.reach import prune_dead_ends, get_remaining_pairs
from linkrank.operators.redirects import follow_redirects, aggregate_resolved_pairs
from linkrank.plans.lineage import stage
from linkrank.plans.skew import repeat_rows
from linkrank.sources.tables import write_table


def write_without_dead_ends(edges: DataFrame, table: str) -> DataFrame:
    """Prune dead ends so updates lose no rank mass, and write the remaining edges with duplicates.

    Returns each vertex with the pruning round that removed it, as ``prune_dead_ends`` does.
    """
    graph = Graph.from_edges(edges)
    pruning_rounds = prune_dead_ends(graph)
    write_table(repeat_rows(stage(get_remaining_pairs(graph, pruning_rounds))), table)
    return pruning_rounds


def write_resolved_edges(
    edges: DataFrame, urls: DataFrame, table: str, quarantine: str
) -> DataFrame:
    """Write and return the edges with each target resolved to its final redirect destination.

    Edges whose redirects form a cycle or resolve to no node go to the ``quarantine`` table.
    """
    redirect_results = stage(follow_redirects(edges, urls))
    unresolved_edges = redirect_results.filter(col("finding").isNotNull())
    write_table(unresolved_edges.select("src", "dst", "copies", "finding"), quarantine)
    return write_table(aggregate_resolved_pairs(redirect_results), table)
