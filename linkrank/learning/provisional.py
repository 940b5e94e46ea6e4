"""Estimate provisional scores for vertices not yet covered by a published ranking."""

from __future__ import annotations

import logging

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, exp, lit, log1p, sqrt, try_divide

from linkrank.learning.linear import LinearModel
from linkrank.operators.archive import (
    deduplicate_scores,
    get_latest_run_date,
    get_run_scores,
)
from linkrank.operators.graph import Graph
from linkrank.operators.power import RankVector, power_iteration
from linkrank.plans.lineage import checkpoint_with_metrics
from linkrank.settings import RankSettings
from linkrank.sources.tables import write_json_record, write_table

log = logging.getLogger(__name__)

FEATURES = ("log_rank", "log_in_degree", "log_out_degree")

_REGULARISATION = 1e-4


def build_link_features(graph: Graph, iterations: int = 5) -> DataFrame:
    """Return ``id`` and ``FEATURES``: log degrees and log rank after a few power iterations."""
    vector = RankVector.uniform(RankSettings(), graph.node_count)
    return power_iteration(graph, [vector], iterations, graph.vertices).select(
        "id",
        F.log("rank").alias("log_rank"),
        log1p("in_degree").alias("log_in_degree"),
        log1p("out_degree").alias("log_out_degree"),
    )


def estimate(model: LinearModel, features: DataFrame) -> DataFrame:
    """Return ``id`` and ``estimate``. The model predicts log scores, so estimates are positive."""
    return features.select("id", exp(model.value()).alias("estimate"))


def train_and_estimate(graph: Graph, past_ranks: DataFrame, output: str) -> DataFrame:
    """Train on all runs except the latest, and estimate scores for vertices missing from them.

    The latest run is held out for evaluation. Writes ``model``, ``estimates`` and ``quality``
    under ``output``. Returns ``id``, ``estimate`` and ``in_latest_run``; the result is empty if
    there is no training data.
    """
    spark = past_ranks.sparkSession
    latest_run_date = get_latest_run_date(past_ranks)
    # Weighting each node's mean by its run count gives the same fit as using the individual rows.
    history = (
        deduplicate_scores(past_ranks.filter(col("run_date") < lit(latest_run_date)))
        .groupBy(col("node_id").alias("id"))
        .agg(avg(F.log("score")).alias("label"), count("*").alias("runs"))
    )
    vertices, metrics = checkpoint_with_metrics(
        build_link_features(graph).join(history, "id", "left"),
        mean=try_divide(F.sum(col("label") * col("runs")), F.sum("runs")),
    )
    if metrics["mean"] is None:
        return spark.createDataFrame(
            [], "id STRING, estimate DOUBLE, in_latest_run BOOLEAN"
        )

    has_label = col("label").isNotNull()
    estimator = LinearRegression(
        weightCol="runs", regParam=_REGULARISATION, solver="normal"
    )
    model = LinearModel.fit(estimator, vertices.filter(has_label), FEATURES)
    model.save(spark, f"{output}/model")

    estimates = estimate(model, vertices.filter(~has_label))
    estimates = estimates.join(
        get_run_scores(past_ranks, latest_run_date), "id", "left"
    )
    estimates = write_table(estimates, f"{output}/estimates")
    report = estimates.agg(
        count("score").alias("tested"),
        _log_rmse(F.log("estimate")).alias("model_error"),
        _log_rmse(lit(metrics["mean"])).alias("baseline_error"),
    ).first()
    log.info("provisional ranks against the newest run: %s", report.asDict())
    write_json_record(spark, f"{output}/quality", report.asDict())
    return estimates.select(
        "id", "estimate", col("score").isNotNull().alias("in_latest_run")
    )


def _log_rmse(predicted: Column) -> Column:
    """Return the root mean squared error between ``predicted`` and the log of ``score``."""
    return sqrt(avg(F.pow(predicted - F.log("score"), 2)))
