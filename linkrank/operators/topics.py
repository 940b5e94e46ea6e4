"""Personalised PageRank, where teleports are restricted to a list of root nodes."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bit_get,
    bit_or,
    col,
    lit,
    try_divide,
    when,
)

from linkrank.operators.graph import Graph
from linkrank.operators.power import (
    MAX_VECTORS,
    RankVector,
    power_iteration,
    unpivot_vectors,
    init_rank_state,
    update_in_place,
)
from linkrank.plans.lineage import checkpoint, stage
from linkrank.plans.link_table import STATE_ROW_BYTES, LinkTable
from linkrank.settings import DAMPING, RankSettings

TRUSTED_TOPIC = "trusted"


def get_topic_roots(graph: Graph, topic_nodes: DataFrame) -> DataFrame:
    """Return the distinct ``topic`` and ``id`` of the topic nodes that are graph vertices."""
    candidates = topic_nodes.select("topic", col("node_id").alias("id")).distinct()
    return stage(graph.vertices.join(candidates, "id").select("topic", "id"))


def get_trusted_roots(graph: Graph, topic_nodes: DataFrame) -> DataFrame:
    """Return the ``id`` of each vertex listed under the trusted topic."""
    return get_topic_roots(
        graph, topic_nodes.filter(col("topic") == TRUSTED_TOPIC)
    ).select("id")


def rank_by_topic(
    graph: Graph, roots: DataFrame, iterations: int, damping: float = DAMPING
) -> DataFrame:
    """Return ``topic``, ``id`` and ``rank`` for each vertex with a positive rank in a topic."""
    settings = RankSettings(iterations, damping)
    rankings = [roots.select("topic", "id", lit(0.0).alias("rank")).filter(lit(False))]
    with graph.coded.split_forward_links(STATE_ROW_BYTES + 8 * MAX_VECTORS) as links:
        for batch in _batch_topics(roots):
            # A single bitmask column records the topics that each vertex is a root of.
            bit_index = (
                array_position(lit([row["topic"] for row in batch]), col("topic")) - 1
            )
            root_masks = (
                roots.filter(bit_index >= 0)
                .groupBy("id")
                .agg(bit_or(F.pow(2, bit_index).cast("long")).alias("root_of"))
            )
            vertices = graph.vertices.select("id", "out_degree").join(
                root_masks, "id", "left"
            )
            vectors = [
                _make_personalised_vector(
                    f"rank_{i}", bit_get("root_of", lit(i)) == 1, row["count"], settings
                )
                for i, row in enumerate(batch)
            ]
            initial_state = graph.codes.encode(init_rank_state(vertices, vectors))
            ranks = graph.codes.decode(
                _run_sparse_updates(links, initial_state, vectors, iterations)
            )
            labels = {vector.name: row["topic"] for vector, row in zip(vectors, batch)}
            rankings.append(
                unpivot_vectors(ranks, labels, "topic").filter(col("rank") > 0)
            )
    return reduce(DataFrame.unionByName, rankings)


def trust_ratio(
    graph: Graph, trusted: DataFrame, iterations: int, damping: float = DAMPING
) -> DataFrame:
    """Return ``id``, ``rank``, ``trust`` (TrustRank seeded from ``trusted``) and their ``ratio``.

    A low ratio of trust to rank suggests link spam (Gyongyi et al., 2004).
    """
    settings = RankSettings(iterations, damping, teleport_n=None)
    trusted_flags = trusted.withColumn("is_trusted", lit(True))
    vertices = graph.vertices.select("id", "out_degree").join(
        trusted_flags, "id", "left"
    )
    vectors = [
        RankVector.uniform(settings, graph.node_count),
        _make_personalised_vector(
            "trust", col("is_trusted"), max(trusted.count(), 1), settings
        ),
    ]
    ranks = power_iteration(graph, vectors, iterations, vertices)
    return ranks.select(
        "id", "rank", "trust", try_divide("trust", "rank").alias("ratio")
    )


def _run_sparse_updates(
    links: LinkTable, state: DataFrame, vectors: Sequence[RankVector], steps: int
) -> DataFrame:
    """Apply ``steps`` updates to ``state``, sending messages only from nonzero-rank vertices."""
    has_rank = reduce(or_, [col(vector.name) != 0 for vector in vectors])
    for _ in range(steps):
        messages = links.along_links(state.filter(has_rank))
        state = checkpoint(update_in_place(messages, state, vectors))
    return state


def _make_personalised_vector(
    name: str, is_root: Column, root_count: int, settings: RankSettings
) -> RankVector:
    initial_rank = when(is_root, 1 / root_count).otherwise(0.0)
    return RankVector(
        name, initial_rank, initial_rank * (1 - settings.damping), settings.damping
    )


def _batch_topics(roots: DataFrame) -> Iterator[list[Row]]:
    """Yield topics with their root ``count``, in batches that fit one state (``MAX_VECTORS``)."""
    root_counts = roots.groupBy("topic").count()
    remaining = root_counts
    while batch := remaining.orderBy("topic").take(MAX_VECTORS):
        yield batch
        if len(batch) < MAX_VECTORS:
            return
        remaining = root_counts.filter(col("topic") > batch[-1]["topic"])
