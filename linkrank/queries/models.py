"""Machine learning queries. Models and evaluation reports are written to the output directory."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from linkrank.learning import embeddings, provisional, spam, suggestions
from linkrank.plans.lineage import new_scratch_path
from linkrank.queries.inputs import load_crawl_graph
from linkrank.sources.tables import load_table

# Labels from this timestamp onward are held out as the spam model's test set.
SPAM_TEST_START = datetime(2025, 5, 15, tzinfo=timezone.utc)


def spam_classifier(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train on the labels in ``node_reviews`` and predict a ``spam_score`` for every vertex.

    Only a few nodes can be labeled manually. ``split`` identifies the training and test nodes.
    """
    return spam.train_and_score(
        load_crawl_graph(spark, data_dir),
        load_table(spark, data_dir, "node_urls"),
        load_table(spark, data_dir, "node_reviews"),
        SPAM_TEST_START,
        output or new_scratch_path(spark, "spam"),
    )


def link_prediction(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Recommend ten targets that each source does not yet link to, most likely first.

    The evaluation report counts how many of them later appeared in ``link_changes``.
    """
    return suggestions.suggest_and_evaluate(
        load_crawl_graph(spark, data_dir),
        load_table(spark, data_dir, "node_urls"),
        load_table(spark, data_dir, "link_changes"),
        output or new_scratch_path(spark, "suggestions"),
    )


def estimate_new_node_rank(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict a score from link features alone for vertices absent from earlier runs.

    New pages can then be ranked without waiting for the next run.
    """
    return provisional.train_and_estimate(
        load_crawl_graph(spark, data_dir),
        load_table(spark, data_dir, "past_ranks"),
        output or new_scratch_path(spark, "provisional"),
    )


def node_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 32-dimensional embedding ``vector`` for each vertex from the graph structure.

    Similar vertices get similar vectors, which is useful for similarity search and model features.
    """
    return embeddings.compute_node_embeddings(load_crawl_graph(spark, data_dir))
