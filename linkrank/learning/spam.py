"""Score vertices for link spam with a model trained on human review labels."""

from __future__ import annotations

import logging
import math
from datetime import datetime
from typing import Any

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, exp, lit, log1p, struct, when

from linkrank.learning.linear import LinearModel
from linkrank.operators.graph import Graph
from linkrank.operators.hosts import node_hosts
from linkrank.operators.power import rank_vertices
from linkrank.plans.lineage import checkpoint, checkpoint_with_metrics
from linkrank.plans.skew import HotKeys, skew_join
from linkrank.settings import RankSettings
from linkrank.sources.tables import write_json_record, write_table

log = logging.getLogger(__name__)

_REGULARISATION = 0.01


def get_latest_labels(reviews: DataFrame) -> DataFrame:
    """Return each node's latest ``spam`` or ``ok`` review: ``id``, ``is_spam``, ``reviewed_at``."""
    verdict = struct(
        "reviewed_at", "review_id", (col("verdict") == "spam").alias("is_spam")
    )
    return (
        reviews.filter(col("verdict").isin("spam", "ok"))
        .groupBy(col("node_id").alias("id"))
        .agg(F.max(verdict).alias("last"))
        .select("id", "last.is_spam", "last.reviewed_at")
    )


def build_spam_features(
    graph: Graph, urls: DataFrame, known_labels: DataFrame
) -> DataFrame:
    """Return ``id`` and numeric link, rank and site features for each vertex.

    ``site_spam_odds`` is the smoothed log-odds of spam among the site's ``known_labels``. It
    excludes the vertex's own label, so it means the same in training and inference.
    """
    is_spam = col("is_spam")
    nodes = checkpoint(
        _compute_link_counts(graph, urls)
        .join(rank_vertices(graph, RankSettings(iterations=5)), "id")
        .join(node_hosts(urls), "id", "left")
        .join(known_labels.select("id", "is_spam"), "id", "left")
        .withColumns(
            {
                "pages": lit(1),
                "dead_ends": (col("targets") == 0).cast("int"),
                "judged_spam": when(is_spam, 1).otherwise(0),
                "judged_ok": when(~is_spam, 1).otherwise(0),
            }
        )
    )
    sum_cols = [name for name in nodes.columns if name not in ("id", "host", "is_spam")]
    sites = nodes.groupBy("host").agg(
        *[F.sum(name).alias(f"site_{name}") for name in sum_cols]
    )
    nodes = skew_join(
        nodes, sites, ["host"], hot=HotKeys.find(nodes, ["host"], graph.vertex_count)
    )

    def site_sum(name: str) -> Column:
        # Treat a vertex with a null host as a single-page site.
        return coalesce(f"site_{name}", name)

    def leave_one_out_sum(name: str) -> Column:
        return site_sum(name) - col(name)

    features = {
        "log_rank": F.log("rank"),
        "log_targets": log1p("targets"),
        "log_sources": log1p("sources"),
        "log_repetition": log1p("out_edges") - log1p("targets"),
        "mutual_share": col("mutual") / (col("targets") + 1),
        "outside_share": col("outside_targets") / (col("targets") + 1),
        "log_outside_mutual": log1p("outside_mutual"),
        "site_log_pages": F.log(site_sum("pages")),
        "site_dead_end_share": site_sum("dead_ends") / site_sum("pages"),
        "site_outside_share": site_sum("outside_targets") / (site_sum("targets") + 1),
        "site_outside_mutual": log1p(site_sum("outside_mutual") / site_sum("pages")),
        "site_outside_sources": log1p(site_sum("outside_sources") / site_sum("pages")),
        "site_spam_odds": F.log(
            (leave_one_out_sum("judged_spam") + 0.5)
            / (leave_one_out_sum("judged_ok") + 0.5)
        ),
    }
    return nodes.select(
        "id", *[feature.alias(name) for name, feature in features.items()]
    )


def train(features: DataFrame, labels: DataFrame) -> LinearModel:
    """Fit a logistic regression, or fall back to the smoothed base rate if a class is missing."""
    feature_cols = [name for name in features.columns if name != "id"]
    examples, class_counts = checkpoint_with_metrics(
        features.join(labels, "id").select(
            *feature_cols, col("is_spam").cast("double").alias("label")
        ),
        spam=count_if(col("label") == 1),
        ok=count_if(col("label") == 0),
    )
    if not class_counts["spam"] or not class_counts["ok"]:
        return LinearModel(
            math.log((class_counts["spam"] + 1) / (class_counts["ok"] + 1)), {}
        )
    # Newton's method (IRLS) converges in only a few passes over the training data.
    estimator = GeneralizedLinearRegression(
        family="binomial", regParam=_REGULARISATION, tol=1e-4
    )
    return LinearModel.fit(estimator, examples, feature_cols)


def predict_spam_scores(model: LinearModel, features: DataFrame) -> DataFrame:
    """Return ``id`` and ``spam_score``, a probability between 0 and 1."""
    return features.select("id", (1 / (1 + exp(-model.value()))).alias("spam_score"))


def compute_quality_metrics(labelled_scores: DataFrame) -> dict[str, Any]:
    """Return the ``is_spam`` class counts and the ROC AUC of ``spam_score`` (None if undefined)."""
    class_counts = labelled_scores.agg(
        count_if("is_spam").alias("spam"), count_if(~col("is_spam")).alias("ok")
    ).first()
    roc_auc = None
    if class_counts["spam"] and class_counts["ok"]:
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol="spam_score", numBins=0
        )
        roc_auc = evaluator.evaluate(
            labelled_scores.withColumn("label", col("is_spam").cast("double"))
        )
    return {**class_counts.asDict(), "roc_area": roc_auc}


def train_and_score(
    graph: Graph, urls: DataFrame, reviews: DataFrame, test_from: datetime, output: str
) -> DataFrame:
    """Train on labels before ``test_from``, score all vertices and evaluate on the other labels.

    Writes ``model``, ``scores`` and ``quality`` under ``output``. Returns ``id``, ``split``
    (``train``, ``test`` or ``unlabelled``) and ``spam_score``.
    """
    spark = urls.sparkSession
    split = when(col("reviewed_at") < test_from, "train").otherwise("test")
    labels = checkpoint(get_latest_labels(reviews).withColumn("split", split))
    train_labels = labels.filter(col("split") == "train")
    features = checkpoint(build_spam_features(graph, urls, train_labels))
    model = train(features, train_labels)
    model.save(spark, f"{output}/model")

    scores = (
        predict_spam_scores(model, features)
        .join(labels, "id", "left")
        .fillna({"split": "unlabelled"})
    )
    scores = write_table(
        scores.select("id", "split", "spam_score", "is_spam"), f"{output}/scores"
    )
    report = compute_quality_metrics(scores.filter(col("split") == "test"))
    log.info("spam model on the test vertices: %s", report)
    write_json_record(spark, f"{output}/quality", report)
    return scores.drop("is_spam")


def _compute_link_counts(graph: Graph, urls: DataFrame) -> DataFrame:
    """Count each vertex's targets, sources and reciprocal neighbours, in total and cross-site."""
    # Rows are grouped by ``dst``, so "backward" counts that vertex's outgoing edges.
    is_target = col("backward") > 0
    is_source = col("forward") > 0
    conditions = {
        "targets": is_target,
        "sources": is_source,
        "mutual": is_target & is_source,
    }
    hosts = node_hosts(urls)
    with graph.two_way_links() as links:
        neighbours = links.along_links(
            graph.vertices.select("id").join(hosts, "id", "left")
        )
        neighbours = neighbours.select("src", "dst", "forward", "backward", "host")
        links_with_hosts = skew_join(
            neighbours, hosts.toDF("dst", "own_host"), ["dst"], hot=graph.hot_vertices
        )
        is_external = col("host") != col("own_host")
        return checkpoint(
            links_with_hosts.groupBy(col("dst").alias("id")).agg(
                coalesce(F.sum("backward"), lit(0)).alias("out_edges"),
                *[
                    count_if(condition).alias(name)
                    for name, condition in conditions.items()
                ],
                *[
                    count_if(condition & is_external).alias(f"outside_{name}")
                    for name, condition in conditions.items()
                ],
            )
        )
