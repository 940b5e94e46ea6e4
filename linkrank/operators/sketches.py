"""Approximate aggregations that shuffle a small sketch per group instead of the group's rows."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode_outer,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)

from linkrank.functions.nodes import node_or_null
from linkrank.functions.text import split_tokens
from linkrank.operators.graph import Graph, clean_edges, find_hot_nodes
from linkrank.operators.hosts import with_hosts
from linkrank.plans.lineage import checkpoint
from linkrank.plans.link_table import STATE_ROW_BYTES, LinkTable, previous_value

# An HLL sketch with 2**p registers has a standard error of 1.04 / sqrt(2**p): 0.8% and 4.6% here.
COUNT_PRECISION = 14
SUPPORTER_PRECISION = 9

# A frequent-items sketch of this size has a count error of at most 3.5 / 2**16 of the rows.
TRACKED_TARGETS = 40_000
_MERGE_GROUPS = 1024

_TASK_SORT_BYTES = 256 * 2**20


def approx_node_counts(lines: DataFrame) -> DataFrame:
    """Estimate the number of distinct ``nodes`` per ``file_name`` of an edge list.

    ``scope`` is ``file`` for per-file rows and ``all`` for the single overall row.
    """
    per_file = (
        lines.select("file_name", explode_outer(split_tokens("line")).alias("token"))
        .groupBy("file_name")
        .agg(
            hll_sketch_agg(node_or_null(col("token")), COUNT_PRECISION).alias("sketch")
        )
    )
    overall = per_file.agg(
        lit("").alias("file_name"), hll_union_agg("sketch").alias("sketch")
    )
    return (
        per_file.withColumn("scope", lit("file"))
        .unionByName(overall.withColumn("scope", lit("all")))
        .select("scope", "file_name", hll_sketch_estimate("sketch").alias("nodes"))
    )


def approx_referrers(edges: DataFrame, urls: DataFrame) -> DataFrame:
    """Estimate the number of external ``referring_nodes`` and ``referring_hosts`` per ``host``.

    Sketches ignore duplicates, so the edges are not deduplicated first. Each edge is tagged with
    its input partition id instead, which spreads even duplicates of one edge across the salts.
    """
    links = clean_edges(edges).select(
        "src", "dst", spark_partition_id().alias("partition")
    )
    return (
        with_hosts(links, urls, find_hot_nodes(edges), "inner")
        .filter(col("src_host") != col("dst_host"))
        .groupBy(col("dst_host").alias("host"))
        .agg(
            hll_sketch_estimate(_hll_sketch("src", COUNT_PRECISION)).alias(
                "referring_nodes"
            ),
            hll_sketch_estimate(_hll_sketch("src_host", COUNT_PRECISION)).alias(
                "referring_hosts"
            ),
        )
    )


def approx_top_targets(edges: DataFrame, min_share: float = 0.0004) -> DataFrame:
    """Find the targets that receive at least ``min_share`` of all edges.

    Returns ``id``, ``in_degree`` and ``total_edges``. Scans a table with one row per edge once
    and shuffles only sketches. A count can be overestimated by ``0.00006 * total_edges``, so that
    margin is added to the threshold: no target below ``min_share`` is reported.
    """
    max_tracked = lit(TRACKED_TARGETS)
    threshold = min_share + 3.5 / 2**16
    # Merge in two levels so that no single task has to combine the sketches of every scan task.
    partial_sketches = (
        clean_edges(edges)
        .groupBy(pmod(spark_partition_id(), lit(_MERGE_GROUPS)))
        .agg(
            call_function("approx_top_k_accumulate", col("dst"), max_tracked).alias(
                "sketch"
            ),
            count("*").alias("edges"),
        )
    )
    # Group by a constant so that empty input, which has no sketches to combine, yields no row.
    merged = partial_sketches.groupBy(lit(True)).agg(
        call_function("approx_top_k_combine", col("sketch"), max_tracked).alias(
            "sketch"
        ),
        F.sum("edges").alias("total_edges"),
    )
    max_results = lit(min(TRACKED_TARGETS, int(1 / min_share) + 1))
    top_targets = call_function("approx_top_k_estimate", col("sketch"), max_results)
    in_degrees = merged.select(
        inline(top_targets).alias("id", "in_degree"), "total_edges"
    )
    return in_degrees.filter(col("in_degree") >= col("total_edges") * threshold)


def approx_supporters(graph: Graph, max_hops: int = 3) -> DataFrame:
    """Estimate how many ``supporters`` reach each vertex ``id`` within ``hops``, itself included.

    Each step unions a vertex's sketch with those of its predecessors (Boldi et al., 2011).
    """
    hop_cols = [str(hops) for hops in range(1, max_hops + 1)]
    estimate = hll_sketch_estimate("sketch")
    row_bytes = STATE_ROW_BYTES + 2**SUPPORTER_PRECISION
    with graph.coded.split_forward_links(row_bytes, homes=True) as links:
        num_tasks = int(
            graph.nodes.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        slices = max(
            1, math.ceil(graph.edge_rows * row_bytes / num_tasks / _TASK_SORT_BYTES)
        )
        aggs = [_hll_sketch("src", SUPPORTER_PRECISION).alias("sketch")]
        state = links.send(graph.coded.vertices.select("id"), aggs).withColumn(
            hop_cols[0], estimate
        )
        for i, hop_col in enumerate(hop_cols[1:], start=1):
            carried_cols = [previous_value(name).alias(name) for name in hop_cols[:i]]
            state = _unite_sketches(links, checkpoint(state), carried_cols, slices)
            state = state.withColumn(hop_col, greatest(estimate, hop_cols[i - 1]))
        state = checkpoint(state.drop("sketch"))
    counts = graph.codes.decode(state).unpivot("id", hop_cols, "hops", "supporters")
    return counts.withColumn("hops", col("hops").cast("int"))


def _unite_sketches(
    links: LinkTable, state: DataFrame, kept: list[Column], slices: int
) -> DataFrame:
    """Union each vertex's incoming sketches, one hash bucket of vertices at a time.

    Spark sorts one copy of the sketch per link, which would spill without the bucketing.
    """
    messages = links.along_links(state)
    bucket = pmod(xxhash64("dst"), lit(slices))
    target = col("dst").alias("id")
    merged = hll_union_agg("sketch").alias("sketch")
    parts = [
        messages.filter(bucket == n).groupBy(target).agg(merged, *kept)
        for n in range(slices)
    ]
    return reduce(DataFrame.unionByName, parts)


def _hll_sketch(name: str, precision: int) -> Column:
    # Hash first, because HLL sketches ignore the empty string, which is a valid id.
    return hll_sketch_agg(xxhash64(name), precision)
