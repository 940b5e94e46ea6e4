"""Degrees and summary statistics for an edge table."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    desc,
    greatest,
    least,
    lit,
    when,
)

from linkrank.operators.graph import (
    sum_incoming,
    explode_endpoints,
    link_rows,
    is_vertex_endpoint,
    sum_outgoing,
)
from linkrank.plans.skew import HotKeys

_PAIRS_PER_TASK = 1_000_000


def node_degrees(edges: DataFrame) -> DataFrame:
    """Return ``id``, ``out_degree``, ``in_degree``, ``distinct_targets`` and ``distinct_sources``."""
    pairs = _deduplicate_pairs(link_rows(edges).select("src", "dst", "copies"))
    return _degrees(pairs).filter("is_vertex").drop("is_vertex")


def degree_distribution(edges: DataFrame) -> DataFrame:
    """Count the ``vertices`` per ``direction`` and ``degree``.

    ``share_at_least`` is the fraction of vertices with that degree or higher.
    """
    counts = (
        _degrees(link_rows(edges))
        .filter("is_vertex")
        .select(col("in_degree").alias("in"), col("out_degree").alias("out"))
        .unpivot([], ["in", "out"], "direction", "degree")
        .groupBy("direction", "degree")
        .agg(count("*").alias("vertices"))
    )
    # E edges allow only about sqrt(2 E) distinct degrees, so one task per direction is enough.
    direction_window = Window.partitionBy("direction")
    cumulative_count = F.sum("vertices").over(direction_window.orderBy(desc("degree")))
    return counts.withColumn(
        "share_at_least", cumulative_count / F.sum("vertices").over(direction_window)
    )


def graph_profile(edges: DataFrame) -> DataFrame:
    """Return one row of graph statistics: size, duplicates, self-loops, dead ends and max degrees."""
    rows = link_rows(edges)
    src = col("src")
    dst = col("dst")
    copies = col("copies")
    is_edge = src.isNotNull() & dst.isNotNull()
    # Both directions of a pair share a grouping key; non-edge rows all fall into the null group.
    undirected_pairs = rows.groupBy(
        when(is_edge, least(src, dst)).alias("low"),
        when(is_edge, greatest(src, dst)).alias("high"),
    ).agg(
        F.sum(copies).alias("copies"),
        bool_or(src <= dst).alias("upward"),
        bool_or(src > dst).alias("downward"),
    )
    is_vertex = col("is_vertex")
    metrics = {
        "input_rows": F.sum(copies),
        "nodes": count(is_vertex),
        "vertices": count_if(is_vertex),
        "edges": F.sum("out_degree"),
        "distinct_edges": count_if("upward") + count_if("downward"),
        "self_loops": F.sum(when(col("low") == col("high"), copies)),
        "mutual_pairs": count_if(col("upward") & col("downward")),
        "dead_ends": count_if(is_vertex & (col("out_degree") == 0)),
        "unlinked": count_if(is_vertex & (col("in_degree") == 0)),
        "max_out_degree": F.max("out_degree"),
        "max_in_degree": F.max("in_degree"),
    }
    return undirected_pairs.unionByName(_degrees(rows), allowMissingColumns=True).agg(
        *[coalesce(metric, lit(0)).alias(name) for name, metric in metrics.items()]
    )


def _deduplicate_pairs(rows: DataFrame) -> DataFrame:
    """Merge duplicate pairs, sizing partitions so each task fits its pairs and both their endpoints."""
    key_cols = ["src", "dst"]
    total_copies = F.sum("copies").alias("copies")
    num_partitions = math.ceil(rows.count() / _PAIRS_PER_TASK)
    if num_partitions > 1:
        if hot_keys := HotKeys.find(rows, key_cols):
            is_hot = hot_keys.holds(key_cols)
            rows = rows.filter(~is_hot).unionByName(
                rows.filter(is_hot).groupBy(*key_cols).agg(total_copies)
            )
        parallelism = rows.sparkSession.sparkContext.defaultParallelism
        rows = rows.repartition(max(num_partitions, parallelism), *key_cols)
    return rows.groupBy(*key_cols).agg(total_copies)


def _degrees(rows: DataFrame) -> DataFrame:
    """Compute each node's degrees. The distinct counts require ``rows`` to have no duplicate pairs."""
    return (
        explode_endpoints(rows)
        .groupBy("id")
        .agg(
            bool_or(is_vertex_endpoint()).alias("is_vertex"),
            sum_outgoing(col("copies")).alias("out_degree"),
            sum_incoming(col("copies")).alias("in_degree"),
            sum_outgoing(lit(1)).alias("distinct_targets"),
            sum_incoming(lit(1)).alias("distinct_sources"),
        )
    )
