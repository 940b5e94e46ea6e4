"""Link spam signals derived from the trusted nodes in ``topic_nodes`` and ``node_reviews``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkrank.learning.spam import get_latest_labels
from linkrank.operators import topics, variants
from linkrank.operators.reach import distances_from
from linkrank.queries.inputs import TEN_STEP_SETTINGS, load_crawl_graph
from linkrank.queries.sql_parts import EDGE_TABLE_CTES, NODE_COUNT_SQL, build_rank_ctes
from linkrank.sources.tables import load_table


def trusted_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest-path distance from the nearest trusted node to each vertex.

    Legitimate pages rarely link to spam, so confidence decreases with ``distance``.
    """
    graph = load_crawl_graph(spark, data_dir)
    trusted_roots = topics.get_trusted_roots(
        graph, load_table(spark, data_dir, "topic_nodes")
    )
    return distances_from(graph, trusted_roots).withColumnRenamed(
        "nearest", "nearest_trusted"
    )


def trust_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each vertex's ``rank`` with its TrustRank score, ``trust``.

    A high rank with a ``ratio`` near 0 comes from pages that trusted nodes do not link to.
    """
    graph = load_crawl_graph(spark, data_dir)
    trusted_roots = topics.get_trusted_roots(
        graph, load_table(spark, data_dir, "topic_nodes")
    )
    return topics.trust_ratio(graph, trusted_roots, iterations=10)


TRUST_RATIO_SQL = f"""
WITH RECURSIVE {EDGE_TABLE_CTES},
listed AS (
    SELECT id, 1 / count(*) OVER () AS part FROM vertices
    WHERE id IN (SELECT node_id FROM topic_nodes WHERE topic = 'trusted')),
parts AS (SELECT id, coalesce(part, 0) AS part FROM vertices LEFT JOIN listed USING (id)),
{build_rank_ctes(10, "r", teleport=f"0.15 / {NODE_COUNT_SQL}")},
{build_rank_ctes(10, "t", start="part", teleport="0.15 * part", vertices="parts")}
SELECT id, r.rank, t.rank AS trust, t.rank / r.rank AS ratio FROM r JOIN t USING (id)
"""


def spam_removal_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare ranks with and without the outgoing edges of nodes labelled as spam.

    A low ``kept_share`` identifies the pages that the spam was built to promote.
    """
    labels = get_latest_labels(load_table(spark, data_dir, "node_reviews"))
    return variants.spam_removal_effect(
        load_crawl_graph(spark, data_dir), labels, TEN_STEP_SETTINGS
    )


SPAM_REMOVAL_EFFECT_SQL = f"""
WITH RECURSIVE {EDGE_TABLE_CTES},
spam AS (
    SELECT node_id FROM node_reviews WHERE verdict IN ('spam', 'ok')
    GROUP BY node_id HAVING last(verdict ORDER BY reviewed_at, review_id) = 'spam'),
honest AS (SELECT * FROM edges WHERE src NOT IN (SELECT node_id FROM spam)),
{build_rank_ctes(10, "r")}, {build_rank_ctes(10, "c", edges="honest")}
SELECT id, id IN (SELECT node_id FROM spam) AS is_spam, r.rank, c.rank AS clean_rank,
    least(c.rank / r.rank, 1) AS kept_share
FROM r JOIN c USING (id)
"""
