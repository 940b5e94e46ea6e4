"""Resolve redirect chains so that a link's rank is attributed to its final target."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from linkrank.functions.nodes import is_node
from linkrank.operators.graph import count_edge_pairs
from linkrank.plans.chains import resolve_chains
from linkrank.plans.skew import HotKeys, skew_join


def resolve_redirect_chains(urls: DataFrame) -> DataFrame:
    """Return the final ``target``, number of ``hops`` and ``finding`` for each redirecting ``id``.

    ``finding`` is ``loop`` for a cycle, ``no_node`` if the target is not a node, and null otherwise.
    """
    redirects = urls.filter(col("redirect_to").isNotNull() & is_node(col("node_id")))
    resolved = resolve_chains(
        redirects.select("node_id", "redirect_to").toDF("id", "target")
    )
    finding = when(col("is_endless"), "loop").when(~is_node(col("target")), "no_node")
    return resolved.select("id", "target", "hops", finding.alias("finding"))


def follow_redirects(edges: DataFrame, urls: DataFrame) -> DataFrame:
    """Return each distinct edge with the ``target``, ``hops`` and ``finding`` of its ``dst``."""
    resolved = resolve_redirect_chains(urls).withColumnRenamed("id", "dst")
    return skew_join(
        count_edge_pairs(edges), resolved, ["dst"], hot=HotKeys.find(edges, ["dst"])
    ).select(
        "src",
        "dst",
        "copies",
        coalesce("target", "dst").alias("target"),
        coalesce("hops", lit(0)).alias("hops"),
        "finding",
    )


def aggregate_resolved_pairs(resolved_edges: DataFrame) -> DataFrame:
    """Aggregate the edges that resolve to a node into ``src``, ``dst``, ``copies`` and ``max_hops``."""
    return (
        resolved_edges.filter(col("finding").isNull())
        .groupBy("src", col("target").alias("dst"))
        .agg(
            F.sum("copies").alias("copies"), F.max("hops").cast("int").alias("max_hops")
        )
    )
