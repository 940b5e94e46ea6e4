"""Approximate queries based on sketches and random walks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkrank.operators import archive, sketches, topics, walks
from linkrank.queries.inputs import load_crawl_graph
from linkrank.sources.tables import load_table

QUANTILES_PER_MILLE = (250, 500, 750, 900, 990, 999)


def approx_node_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct ids per edge file and overall, to within about 1%.

    Only a few kilobytes are shuffled per file, so this is a cheap way to size a cluster for a run.
    """
    return sketches.approx_node_counts(load_table(spark, data_dir, "edge_lines"))


def approx_referring_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct external pages and sites that link to each site.

    Distinct referrer counts are harder to manipulate than raw link counts.
    """
    edges = load_table(spark, data_dir, "link_edges")
    return sketches.approx_referrers(edges, load_table(spark, data_dir, "node_urls"))


def approx_rank_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate six quantiles of each published run's scores.

    These can be used as thresholds, for example between the tiers of a search index.
    """
    return archive.score_quantiles(
        load_table(spark, data_dir, "past_ranks"), QUANTILES_PER_MILLE
    )


def approx_top_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the heavy hitters: targets that receive at least about 1 in 2,000 edges.

    These are the keys that skew a join on ``dst``.
    """
    return sketches.approx_top_targets(load_table(spark, data_dir, "link_edges"))


def approx_supporters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many vertices can reach each vertex within one, two and three hops.

    The count keeps growing for genuinely popular pages, but plateaus after a hop or two for a
    link farm.
    """
    return sketches.approx_supporters(load_crawl_graph(spark, data_dir))


def random_walk_rank(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Approximate the converged ranks, normalized to sum to 1, from random walk visit counts.

    Fewer walks remain active at each step, so later steps shuffle very little data.
    """
    return walks.random_walk_rank(load_crawl_graph(spark, data_dir), seed=seed)


def approx_related_nodes(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Suggest ten related vertices for every node in ``topic_nodes``.

    These are the vertices most often visited by random walks from the node, which makes them
    candidates for the same topic lists.
    """
    graph = load_crawl_graph(spark, data_dir)
    roots = topics.get_topic_roots(graph, load_table(spark, data_dir, "topic_nodes"))
    return walks.related_nodes(graph, roots, seed=seed)
