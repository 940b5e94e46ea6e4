"""Structural analysis of ``link_edges``: degrees, components, dead ends and redirects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkrank.jobs import clean
from linkrank.operators import components, profile
from linkrank.plans.lineage import new_scratch_path
from linkrank.queries.inputs import load_crawl_graph
from linkrank.queries.sql_parts import EDGE_TABLE_CTES, NODE_COUNT_SQL
from linkrank.sources.tables import load_table


def node_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vertex's in-degree, out-degree and distinct neighbour counts.

    A vertex with out-degree 0 leaks rank mass; one with in-degree 0 stays at the minimum rank.
    """
    return profile.node_degrees(load_table(spark, data_dir, "link_edges"))


_DEGREES_CTE = """
degrees AS (
    SELECT id, count(target) AS out_degree, count(source) AS in_degree,
        count(DISTINCT target) AS distinct_targets, count(DISTINCT source) AS distinct_sources
    FROM (
        SELECT src AS id, dst AS target, NULL AS source FROM edges
        UNION ALL SELECT dst, NULL, src FROM raw WHERE dst IS NOT NULL)
    GROUP BY id)"""
NODE_DEGREES_SQL = f"WITH {EDGE_TABLE_CTES}, {_DEGREES_CTE} SELECT * FROM degrees"


def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute in-degree and out-degree histograms with their complementary CDFs.

    Organic degree distributions decay smoothly, so a spike suggests generated pages.
    """
    return profile.degree_distribution(load_table(spark, data_dir, "link_edges"))


DEGREE_DISTRIBUTION_SQL = f"""
WITH {EDGE_TABLE_CTES}, {_DEGREES_CTE}
SELECT direction, degree, count(*) AS vertices,
    sum(count(*)) OVER (PARTITION BY direction ORDER BY degree DESC)
        / sum(count(*)) OVER (PARTITION BY direction) AS share_at_least
FROM (
    SELECT 'in' AS direction, in_degree AS degree FROM degrees
    UNION ALL SELECT 'out', out_degree FROM degrees)
GROUP BY direction, degree
"""


def graph_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row of summary statistics for the edge table.

    Useful as a cheap check of graph size, duplicate edges and skew before a long run.
    """
    return profile.graph_profile(load_table(spark, data_dir, "link_edges"))


GRAPH_PROFILE_SQL = f"""
WITH {EDGE_TABLE_CTES}, {_DEGREES_CTE}, pairs AS (SELECT DISTINCT src, dst FROM edges)
SELECT (SELECT count(*) FROM raw) AS input_rows, {NODE_COUNT_SQL} AS nodes, count(*) AS vertices,
    (SELECT count(*) FROM edges) AS edges, (SELECT count(*) FROM pairs) AS distinct_edges,
    (SELECT count(*) FROM edges WHERE src = dst) AS self_loops,
    (SELECT count(*) FROM pairs a JOIN pairs b ON b.src = a.dst AND b.dst = a.src
        WHERE a.src < a.dst) AS mutual_pairs,
    count(*) FILTER (out_degree = 0) AS dead_ends, count(*) FILTER (in_degree = 0) AS unlinked,
    coalesce(max(out_degree), 0) AS max_out_degree, coalesce(max(in_degree), 0) AS max_in_degree
FROM degrees
"""


def prune_dead_ends(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Iteratively remove dead ends, keeping only the vertices that can reach a cycle.

    Ranking the written edges loses no rank mass. Returns every vertex with the pruning round
    that removed it, if any.
    """
    edges = load_table(spark, data_dir, "link_edges")
    return clean.write_without_dead_ends(
        edges, output or new_scratch_path(spark, "pruned")
    )


def weak_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each vertex with its weakly connected component.

    Components cannot affect each other's ranks, and a small one often indicates a crawl gap.
    """
    return components.weak_components(load_crawl_graph(spark, data_dir))


def rank_traps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each vertex with its strongly connected component, and flag closed components.

    Rank accumulates in a component with no outgoing edges, inflating the ranks of its vertices.
    """
    return components.strong_components(load_crawl_graph(spark, data_dir))


def resolve_redirects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rewrite each edge to point at the final target of its redirect chain.

    Otherwise a page's rank is split across its old URLs.
    """
    output = output or new_scratch_path(spark, "resolved")
    return clean.write_resolved_edges(
        load_table(spark, data_dir, "link_edges"),
        load_table(spark, data_dir, "node_urls"),
        f"{output}/edges",
        f"{output}/quarantine",
    )


RESOLVE_REDIRECTS_SQL = f"""
WITH RECURSIVE {EDGE_TABLE_CTES},
redirects AS (SELECT node_id, redirect_to FROM node_urls WHERE redirect_to IS NOT NULL),
ends(id, target, hops) AS (
    SELECT id, id, 0 FROM (SELECT dst AS id FROM edges UNION SELECT redirect_to FROM redirects)
    WHERE id <> '0' AND id NOT IN (SELECT node_id FROM redirects)
    UNION ALL
    SELECT node_id, target, hops + 1 FROM ends JOIN redirects ON redirect_to = id WHERE id <> '0')
SELECT src, target AS dst, count(*) AS copies, max(hops) AS max_hops
FROM edges JOIN ends ON id = edges.dst GROUP BY src, target
"""
