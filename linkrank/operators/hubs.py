"""Hub and authority scores (Kleinberg, 1999), a second opinion on rank."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from linkrank.operators.graph import Graph
from linkrank.plans.lineage import checkpoint_with_metrics
from linkrank.plans.link_table import STEPS_PER_CHECKPOINT, previous_value


def hubs_and_authorities(graph: Graph, iterations: int = 10) -> DataFrame:
    """``id``, ``hub`` and ``authority``, each score summing to 1, or all 0 without edges.

    An iteration sums hub scores along the edges into authorities, then authorities back into
    hub scores. Scaling multiplies all scores alike, so it can wait for the next checkpoint
    instead of costing a job per sum.
    """
    if iterations < 1:
        raise ValueError(f"iterations must be positive, got {iterations}")
    to_authority = [_weighted_sum("hub").alias("authority")]
    to_hub = [
        _weighted_sum("authority").alias("hub"),
        previous_value("authority").alias("authority"),
    ]
    coded = graph.coded
    scores = coded.vertices.select("id", lit(1.0).alias("hub"))
    with coded.forward_links() as forward, coded.reversed().forward_links() as backward:
        for iteration in range(1, iterations + 1):
            scores = backward.send(forward.send(scores, to_authority), to_hub)
            if iteration % STEPS_PER_CHECKPOINT == 0 or iteration == iterations:
                scores, totals = checkpoint_with_metrics(
                    scores, hub=F.sum("hub"), authority=F.sum("authority")
                )
                scaled = {
                    name: col(name) / (total or 1.0) for name, total in totals.items()
                }
                scores = scores.withColumns(scaled)
    return graph.codes.decode(scores)


def _weighted_sum(score: str) -> Column:
    return coalesce(F.sum(col(score) * col("copies")), lit(0.0))
