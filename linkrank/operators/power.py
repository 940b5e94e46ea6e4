"""Damped power iteration, shared by all rankings.

Multiple rankings of the same graph are stored as columns of one state DataFrame, so they share
each iteration's link scan, join and shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct, try_divide

from linkrank.operators.graph import Graph, link_rows
from linkrank.plans.lineage import checkpoint, release, stage_if_shuffled
from linkrank.plans.link_table import (
    STATE_ROW_BYTES,
    STEPS_PER_CHECKPOINT,
    LinkTable,
    previous_value,
    side_by_side,
)
from linkrank.settings import DAMPING, NO_NODE_SENTINEL, RankSettings

# Maximum rank vectors per batch. More would widen every shuffled row for little additional gain.
MAX_VECTORS = 16


@dataclass(frozen=True, eq=False)
class RankVector:
    """A rank column and its update rule.

    Attributes:
        name: The column name.
        start: The initial value: a number, or an expression over vertex columns.
        teleport: The term added to the damped inflow in each iteration, in the same form as
            ``start``.
        damping: The damping factor applied to the inflow.
        weight: The edge weight column. A source distributes its rank in proportion to it.
        total: The vertex column holding the sum of ``weight`` over a source's links. A source
            whose total is 0 contributes no rank.
    """

    name: str
    start: Column | float
    teleport: Column | float
    damping: float = DAMPING
    weight: str = "copies"
    total: str = "out_degree"

    @classmethod
    def uniform(
        cls, settings: RankSettings, node_count: int, name: str = "rank", **columns: str
    ) -> RankVector:
        """Create a vector with uniform initial ranks and uniform teleportation."""
        start = settings.start(node_count)
        teleport = settings.teleport(node_count)
        return cls(name, start, teleport, settings.damping, **columns)

    def inflow(self) -> Column:
        """Return an aggregate for ``LinkTable.send`` that sums a vertex's incoming contributions."""
        contribution = col(self.name) * try_divide(self.weight, self.total)
        return coalesce(F.sum(contribution), lit(0.0))


def init_rank_state(vertices: DataFrame, vectors: Sequence[RankVector]) -> DataFrame:
    """Add a column of initial ranks to ``vertices`` for each vector."""
    return vertices.withColumns({vector.name: lit(vector.start) for vector in vectors})


def make_rank_update(
    links: LinkTable, vectors: Sequence[RankVector], columns: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that lazily updates ``vectors`` in a state with the given ``columns``.

    The other columns are passed through. They should be numbers, dates or booleans, which Spark
    can aggregate without sorting.
    """
    id_and_rank_cols = {"id", *(vector.name for vector in vectors)}
    aggs = [vector.inflow().alias(vector.name) for vector in vectors]
    aggs += [
        previous_value(name).alias(name)
        for name in columns
        if name not in id_and_rank_cols
    ]
    damped_cols = {v.name: col(v.name) * v.damping + v.teleport for v in vectors}
    return lambda state: links.send(state, aggs).withColumns(damped_cols)


def update_in_place(
    messages: DataFrame, state: DataFrame, vectors: Sequence[RankVector]
) -> DataFrame:
    """Update a checkpointed ``state`` using the ``messages`` that ``along_links`` produced from it.

    Only the rank sums are shuffled, not the state's other columns.
    """
    inflow_aggs = [vector.inflow().alias(vector.name) for vector in vectors]
    inflows = messages.groupBy(col("dst").alias("id")).agg(*inflow_aggs)
    damped_cols = {
        v.name: coalesce(v.name, lit(0.0)) * v.damping + v.teleport for v in vectors
    }
    return side_by_side(state.drop(*damped_cols), inflows).withColumns(damped_cols)


def run_updates(
    links: LinkTable, state: DataFrame, vectors: Sequence[RankVector], steps: int
) -> DataFrame:
    """Apply ``steps`` updates to ``state``. The result is checkpointed, so it outlives ``links``."""
    update = make_rank_update(links, vectors, state.columns)
    for step in range(1, steps + 1):
        state = update(state)
        if step % STEPS_PER_CHECKPOINT == 0 or step == steps:
            state = checkpoint(state)
    return state


def power_iteration(
    graph: Graph,
    vectors: Sequence[RankVector],
    steps: int,
    vertices: DataFrame | None = None,
    **link_values: Column,
) -> DataFrame:
    """Return each vertex with its ranks after ``steps`` iterations.

    Args:
        vertices: One row per vertex with the columns that the vectors use. Defaults to the
            graph's vertices with ``id`` and ``out_degree``.
        link_values: Expressions over the edges for vectors whose weight is not ``copies``.
    """
    if vertices is None:
        vertices = graph.vertices.select("id", "out_degree")
    state = init_rank_state(vertices, vectors)
    row_bytes = STATE_ROW_BYTES + 8 * (len(vectors) - 1)
    if steps <= 1:
        with graph.forward_links(link_values, row_bytes, single_use=True) as links:
            return run_updates(links, state, vectors, steps)
    with graph.coded.forward_links(link_values, row_bytes) as links:
        return graph.codes.decode(
            run_updates(links, graph.codes.encode(state), vectors, steps)
        )


def rank_vertices(graph: Graph, settings: RankSettings) -> DataFrame:
    """Return the ``id`` and ``rank`` of each vertex, in no particular order."""
    vector = RankVector.uniform(settings, graph.node_count)
    return power_iteration(graph, [vector], settings.iterations).select("id", "rank")


def rank_edges(
    rows: DataFrame, settings: RankSettings, sentinel: str | None = NO_NODE_SENTINEL
) -> DataFrame:
    """Run ``rank_vertices`` directly on an edge table or a tokenized edge list.

    Integer ids are cheaper to join and shuffle, so they are only cast to strings in the result.
    """
    # The loop rereads the edges, without adaptive query execution to handle skew in their joins.
    links = link_rows(rows, sentinel, keep_numbers=True).select("src", "dst", "copies")
    links = stage_if_shuffled(links)
    ranks = rank_vertices(Graph.from_link_rows(links), settings)
    release(links)
    return ranks.withColumn("id", col("id").cast("string"))


def unpivot_vectors(
    state: DataFrame,
    labels: Mapping[str, Any],
    label_column: str,
    keep: Sequence[str] = ("id",),
) -> DataFrame:
    """Unpivot to one row per vertex and vector: its label, the ``keep`` columns and ``rank``."""
    rank_structs = [
        struct(lit(label).alias(label_column), col(name).alias("rank"))
        for name, label in labels.items()
    ]
    return state.select(*keep, inline(array(*rank_structs))).select(
        label_column, *keep, "rank"
    )
