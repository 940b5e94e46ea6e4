"""Input loaders and settings shared by the queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkrank.operators.archive import get_latest_scores
from linkrank.operators.graph import Graph
from linkrank.settings import RankSettings
from linkrank.sources.tables import load_table

FIVE_STEP_SETTINGS = RankSettings(iterations=5)
TEN_STEP_SETTINGS = RankSettings(iterations=10)


def load_crawl_graph(spark: SparkSession, data_dir: str) -> Graph:
    """Build the graph from the ``link_edges`` table."""
    return Graph.from_edges(load_table(spark, data_dir, "link_edges"))


def load_published_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``id`` and ``score`` from the latest run in ``past_ranks``."""
    return get_latest_scores(load_table(spark, data_dir, "past_ranks"))
