"""Rankings of cumulative month-end snapshots of a crawl."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from linkrank.functions.instants import truncate_to_utc_month
from linkrank.operators.graph import Graph, is_vertex_endpoint, sum_outgoing
from linkrank.operators.power import (
    MAX_VECTORS,
    RankVector,
    power_iteration,
    unpivot_vectors,
)
from linkrank.settings import RankSettings


def rank_by_month(
    edges: DataFrame, settings: RankSettings, months: Sequence[date] | None = None
) -> DataFrame:
    """Return ``month_start``, ``id`` and ``rank``, ranking each month on all rows seen by its end.

    Args:
        edges: An edge table with ``seen_at``. Rows where it is null are ignored.
        months: The first day of each UTC month to rank. Defaults to all months in the data.
    """
    dated_edges = edges.withColumn("month", truncate_to_utc_month("seen_at")).filter(
        col("month").isNotNull()
    )
    if months is None:
        months = [
            row["month"] for row in dated_edges.select("month").distinct().collect()
        ]
    months = sorted(set(months))
    if not months:
        return edges.sparkSession.createDataFrame(
            [], "month_start DATE, id STRING, rank DOUBLE"
        )
    rankings = [
        _rank_month_batch(dated_edges, months[offset : offset + MAX_VECTORS], settings)
        for offset in range(0, len(months), MAX_VECTORS)
    ]
    return reduce(DataFrame.unionByName, rankings)


def _rank_month_batch(
    dated_edges: DataFrame, months: Sequence[date], settings: RankSettings
) -> DataFrame:
    """Rank a batch of months on a single graph with one edge weight column per month."""
    monthly_weights = [when(col("month") <= month, col("copies")) for month in months]
    graph = Graph.from_edges(
        dated_edges.filter(col("month") <= months[-1]),
        node_since=F.min("month"),
        vertex_since=F.min(when(is_vertex_endpoint(), col("month"))),
        **{
            f"degree_{i}": sum_outgoing(copies)
            for i, copies in enumerate(monthly_weights)
        },
    )
    node_counts = graph.nodes.agg(
        *[count_if(col("node_since") <= m) for m in months]
    ).first()
    vectors = [
        RankVector.uniform(
            settings, count, f"rank_{i}", weight=f"copies_{i}", total=f"degree_{i}"
        )
        for i, count in enumerate(node_counts)
    ]
    ranks = power_iteration(
        graph,
        vectors,
        settings.iterations,
        graph.vertices.select(
            "id", "vertex_since", *[vector.total for vector in vectors]
        ),
        **{vector.weight: copies for vector, copies in zip(vectors, monthly_weights)},
    )
    labels = {vector.name: month for vector, month in zip(vectors, months)}
    unpivoted = unpivot_vectors(
        ranks, labels, "month_start", keep=["id", "vertex_since"]
    )
    return unpivoted.filter(col("vertex_since") <= col("month_start")).drop(
        "vertex_since"
    )
