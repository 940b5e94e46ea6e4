"""Low-dimensional node embeddings that place vertices with similar neighbourhoods close together."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    pmod,
    sqrt,
    try_divide,
    when,
    xxhash64,
)

from linkrank.functions.draws import deterministic_uniform
from linkrank.operators.graph import Graph
from linkrank.plans.lineage import release, stage
from linkrank.plans.link_table import STATE_ROW_BYTES, cached, previous_value

# Each step propagates a vector along every link. Targets are processed one slice at a time so that
# only one slice's shuffle data is on disk. Each slice rescans the links, so the count is capped.
_SLICE_BYTES = 2 * 2**30
_MAX_VECTOR_SLICES = 8


def compute_node_embeddings(
    graph: Graph, dimensions: int = 32, steps: int = 3, seed: int = 0
) -> DataFrame:
    """Return ``id`` and a unit-length ``vector`` per vertex; dot products give cosine similarity.

    Vectors are randomly initialized, and each step replaces a vector with the normalized sum over
    the vertex and its neighbours. This is a random projection of the neighbourhoods (Chen et al.,
    2019), so it needs neither pair sampling nor a model that fits on one machine. Neighbours are
    down-weighted by degree; otherwise a few hub nodes would make all embeddings similar.
    """
    vector_cols = [f"x{dimension}" for dimension in range(dimensions)]
    encoded_graph = graph.coded
    row_bytes = STATE_ROW_BYTES + 8 * dimensions
    num_slices = min(
        _MAX_VECTOR_SLICES,
        math.ceil(2 * graph.edge_rows * row_bytes / _SLICE_BYTES) or 1,
    )
    degree_weight = F.pow(col("in_degree") + col("out_degree") + 1, -0.5).alias("voice")
    scale = coalesce(try_divide("voice", _l2_norm(vector_cols)), lit(0.0))
    edge_weight = sqrt(coalesce(col("forward") + col("backward"), lit(1)))
    weight = edge_weight * col("scale")
    message_vector = {name: col(name) for name in vector_cols}

    def init_vector(id_col: str) -> dict[str, Column]:
        return {
            name: deterministic_uniform(seed, id_col, lit(name)) - 0.5
            for name in vector_cols
        }

    def aggregate_messages(
        messages: DataFrame, vector: dict[str, Column] = message_vector
    ) -> DataFrame:
        sums = [
            F.sum(value * col("weight")).alias(name) for name, value in vector.items()
        ]
        return messages.groupBy(col("dst").alias("id")).agg(
            *sums, previous_value("voice").alias("voice")
        )

    def aggregate_initial_messages(messages: DataFrame) -> DataFrame:
        # Initial vectors derive from the id, so shuffle only the weights and recompute the vectors.
        self_degree_weight = when(col("is_home"), col("voice")).alias("voice")
        weights_df = messages.select(
            "src", "dst", "is_home", self_degree_weight, weight.alias("weight")
        )
        is_hot = encoded_graph.hot_vertices.holds(["dst"])
        skew_splits = weights_df.filter(~is_hot).repartition("dst"), weights_df.filter(
            is_hot
        )
        return _union_all(
            [
                aggregate_messages(split_df, init_vector("src"))
                for split_df in skew_splits
            ]
        )

    state_slices = [
        encoded_graph.vertices.select("id", degree_weight).withColumns(
            init_vector("id")
        )
    ]
    with encoded_graph.two_way_links(row_bytes, split=True) as links:
        for step in range(steps):
            previous_slices, state = state_slices, _union_all(state_slices).withColumn(
                "scale", scale
            )
            if step == 0:
                state_slices = [
                    stage(aggregate_initial_messages(links.along_links(state)))
                ]
            else:
                with cached(state.repartition("id")) as cached_state:
                    messages = links.along_links(cached_state).withColumn(
                        "weight", weight
                    )
                    slice_id = pmod(xxhash64("dst"), lit(num_slices))
                    state_slices = [
                        stage(aggregate_messages(messages.filter(slice_id == i)))
                        for i in range(num_slices)
                    ]
            release(*previous_slices)
    state = _union_all(state_slices).withColumn("length", _l2_norm(vector_cols))
    normalized_cols = [
        coalesce(try_divide(name, "length"), lit(0.0)) for name in vector_cols
    ]
    embeddings = state.select(
        "id", array(*normalized_cols).cast("array<float>").alias("vector")
    )
    return graph.codes.decode(embeddings)


def _l2_norm(col_names: Sequence[str]) -> Column:
    return sqrt(sum((col(name) * col(name) for name in col_names), lit(0.0)))


def _union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
