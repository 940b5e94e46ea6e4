"""Build a graph (nodes, edges, vertices and degrees) from link rows.

The input has ``src`` and ``dst``, and optionally ``copies``, the number of links that a row
represents. Alternatively, it may have ``tokens``, one array per line of an edge list.

* A *node* is any id other than null and the sentinel, in any position.
* An *edge* is a row with a node at both endpoints. Duplicates and self-loops are included.
* A *vertex* is the source of an edge, or a node that is the target of any row. Only vertices
  are ranked. So ``0 x`` makes ``x`` a vertex, while ``x 0`` only counts it as a node.
"""

from __future__ import annotations

from collections.abc import Mapping
from contextlib import AbstractContextManager
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    get,
    lit,
    posexplode,
    when,
)
from pyspark.sql.types import IntegralType

from linkrank.functions.nodes import is_node, node_or_null, number_or_null
from linkrank.plans.id_codes import IdCodes
from linkrank.plans.lineage import checkpoint_with_metrics
from linkrank.plans.link_table import (
    STATE_ROW_BYTES,
    LinkTable,
    LoopSize,
    link_table,
    split_link_table,
)
from linkrank.plans.skew import HotKeys, get_hot_key_threshold
from linkrank.settings import NO_NODE_SENTINEL


def node_mentions(
    rows: DataFrame, sentinel: str | None = NO_NODE_SENTINEL
) -> DataFrame:
    """Return one ``id`` row per occurrence of a node, in any position."""
    ids = col("tokens") if "tokens" in rows.columns else array("src", "dst")
    occurrences = rows.select(explode(ids.cast("array<string>")).alias("id"))
    return occurrences.filter(is_node(col("id"), sentinel))


def count_nodes(rows: DataFrame, sentinel: str | None = NO_NODE_SENTINEL) -> DataFrame:
    """Return a single row with ``n``, the exact number of distinct nodes."""
    return node_mentions(rows, sentinel).agg(count_distinct("id").alias("n"))


def clean_edges(edges: DataFrame, sentinel: str | None = NO_NODE_SENTINEL) -> DataFrame:
    """Filter to rows with a node at both endpoints and cast their ids to strings."""
    valid_edges = edges.filter(
        is_node(col("src"), sentinel) & is_node(col("dst"), sentinel)
    )
    return valid_edges.withColumns(
        {endpoint: col(endpoint).cast("string") for endpoint in ("src", "dst")}
    )


def count_edge_pairs(
    edges: DataFrame, sentinel: str | None = NO_NODE_SENTINEL
) -> DataFrame:
    """Return one row per distinct edge: ``src``, ``dst`` and its total ``copies``."""
    pairs = clean_edges(edges, sentinel).groupBy("src", "dst")
    return pairs.agg(F.sum(_copies_or_one(edges)).alias("copies"))


def vertices(edges: DataFrame, sentinel: str | None = NO_NODE_SENTINEL) -> DataFrame:
    """Return the ``id`` of each vertex."""
    endpoints = explode_endpoints(link_rows(edges, sentinel))
    return endpoints.filter(is_vertex_endpoint()).select("id").distinct()


def link_rows(
    rows: DataFrame,
    sentinel: str | None = NO_NODE_SENTINEL,
    *,
    keep_numbers: bool = False,
) -> DataFrame:
    """Normalize the input to ``src``, ``dst`` and ``copies``, with null for "no node".

    Each token after the second becomes a row with a null target, so it only counts as a node.
    Ids are cast to strings, unless both endpoints are integers and ``keep_numbers`` is set.
    """
    if "tokens" in rows.columns:
        rows = (
            rows.select(get("tokens", 1).alias("second"), "tokens")
            .select("second", posexplode("tokens").alias("place", "src"))
            .filter(col("place") != 1)
            .select("src", when(col("place") == 0, col("second")).alias("dst"))
        )
    has_int_ids = all(
        isinstance(rows.schema[name].dataType, IntegralType) for name in ("src", "dst")
    )
    normalize_id = number_or_null if keep_numbers and has_int_ids else node_or_null
    endpoint_cols = {name: normalize_id(col(name), sentinel) for name in ("src", "dst")}
    return rows.withColumns({**endpoint_cols, "copies": _copies_or_one(rows)})


def explode_endpoints(rows: DataFrame) -> DataFrame:
    """Return one row per non-null endpoint, with ``id``, ``end``, ``is_edge`` and the other columns.

    ``end`` is the name of the column the id came from: ``src`` or ``dst``.
    """
    flagged = rows.withColumn(
        "is_edge", col("src").isNotNull() & col("dst").isNotNull()
    )
    other_cols = [
        name for name in flagged.columns if name not in ("src", "dst", "id", "end")
    ]
    return flagged.unpivot(other_cols, ["src", "dst"], "end", "id").filter(
        col("id").isNotNull()
    )


def is_vertex_endpoint() -> Column:
    """Return whether an ``explode_endpoints`` row makes its node a vertex."""
    return col("is_edge") | (col("end") == "dst")


def sum_outgoing(value: Column) -> Column:
    """Sum ``value`` over a node's outgoing edges, as an aggregate on ``explode_endpoints`` rows."""
    return F.sum(when(col("is_edge") & (col("end") == "src"), value).otherwise(0))


def sum_incoming(value: Column) -> Column:
    """Sum ``value`` over a node's incoming edges, as an aggregate on ``explode_endpoints`` rows."""
    return F.sum(when(col("is_edge") & (col("end") == "dst"), value).otherwise(0))


def find_hot_nodes(edges: DataFrame) -> HotKeys:
    """Find the hot keys, including null, across ``src`` and ``dst`` combined."""
    return HotKeys.find(edges.unpivot([], ["src", "dst"], "end", "id"), ["id"])


def _copies_or_one(rows: DataFrame) -> Column:
    return (col("copies") if "copies" in rows.columns else lit(1)).cast("long")


def _swap_columns(rows: DataFrame, first: str, second: str) -> DataFrame:
    return rows.withColumns({first: col(second), second: col(first)})


@dataclass(frozen=True)
class Graph:
    """A graph with node statistics, computed in one pass, for sizing and salting iterative joins.

    Attributes:
        edges: ``src``, ``dst``, ``copies`` and the input's other columns. May contain duplicate
            pairs.
        nodes: ``id``, ``is_vertex``, ``out_degree``, ``in_degree`` and any extra aggregates that
            were requested. Checkpointed.
        node_count: The number of nodes, which can exceed the number of vertices.
        vertex_count: The number of vertices.
        edge_rows: The number of rows in ``edges``.
        max_out_degree: The maximum out-degree of any vertex.
        max_in_degree: The maximum in-degree of any vertex.
    """

    edges: DataFrame
    nodes: DataFrame
    node_count: int
    vertex_count: int
    edge_rows: int
    max_out_degree: int
    max_in_degree: int

    @classmethod
    def from_edges(
        cls,
        rows: DataFrame,
        sentinel: str | None = NO_NODE_SENTINEL,
        **extra_aggs: Column,
    ) -> Graph:
        """Build a graph from an edge table or a tokenized edge list.

        ``extra_aggs`` are additional aggregates over each node's ``explode_endpoints`` rows.
        """
        return cls.from_link_rows(link_rows(rows, sentinel), **extra_aggs)

    @classmethod
    def from_link_rows(cls, rows: DataFrame, **extra_aggs: Column) -> Graph:
        """Build a graph from rows with the ``link_rows`` schema and ids of any type.

        A row with zero ``copies`` adds its endpoints as vertices but does not add a link.
        """
        copies = col("copies")
        nodes, metrics = checkpoint_with_metrics(
            explode_endpoints(rows)
            .groupBy("id")
            .agg(
                bool_or(is_vertex_endpoint()).alias("is_vertex"),
                sum_outgoing(copies).alias("out_degree"),
                sum_incoming(copies).alias("in_degree"),
                sum_outgoing((copies > 0).cast("long")).alias("edge_rows"),
                *[agg.alias(name) for name, agg in extra_aggs.items()],
            ),
            node_count=count("*"),
            vertex_count=count_if("is_vertex"),
            edge_rows=F.sum("edge_rows"),
            max_out_degree=F.max("out_degree"),
            max_in_degree=F.max("in_degree"),
        )
        edges = rows.filter(
            col("src").isNotNull() & col("dst").isNotNull() & (copies > 0)
        )
        counts = {name: value or 0 for name, value in metrics.items()}
        return cls(edges, nodes.drop("edge_rows"), **counts)

    @cached_property
    def vertices(self) -> DataFrame:
        """The rows of ``nodes`` that are vertices."""
        return self.nodes.filter("is_vertex").drop("is_vertex")

    @cached_property
    def pairs(self) -> DataFrame:
        """One row per distinct edge: ``src``, ``dst`` and ``copies``."""
        return self.edges.groupBy("src", "dst").agg(F.sum("copies").alias("copies"))

    @cached_property
    def codes(self) -> IdCodes:
        """The mapping between the original vertex ids and the encoded ids in ``coded``."""
        return IdCodes(self.vertices)

    @cached_property
    def coded(self) -> Graph:
        """The same graph with ids encoded as 64-bit integers, for jobs with many iterations."""
        edges = self.codes.encode(self.edges, "src", "dst")
        return replace(self, edges=edges, nodes=self.codes.encode(self.nodes))

    @cached_property
    def hot_sources(self) -> HotKeys:
        """The vertices whose out-degree is too high for a single task."""
        return self._hot(col("out_degree"), self.max_out_degree)

    @cached_property
    def hot_targets(self) -> HotKeys:
        """The vertices whose in-degree is too high for a single task."""
        return self._hot(col("in_degree"), self.max_in_degree)

    @cached_property
    def hot_vertices(self) -> HotKeys:
        """The vertices whose combined in- and out-degree is too high for a single task."""
        degree = col("out_degree") + col("in_degree")
        return self._hot(degree, self.max_out_degree + self.max_in_degree)

    def reversed(self) -> Graph:
        """Return the graph with the same vertices and every edge reversed."""
        return replace(
            self,
            edges=_swap_columns(self.edges, "src", "dst"),
            nodes=_swap_columns(self.nodes, "out_degree", "in_degree"),
            max_out_degree=self.max_in_degree,
            max_in_degree=self.max_out_degree,
        )

    def forward_links(
        self,
        link_values: Mapping[str, Column] | None = None,
        state_row_bytes: int = STATE_ROW_BYTES,
        *,
        single_use: bool = False,
    ) -> AbstractContextManager[LinkTable]:
        """Build a link table from the edges, with ``link_values`` (default ``copies``) as attributes."""
        link_values = link_values or {"copies": col("copies")}
        links = self.edges.withColumns(link_values).select("src", "dst", *link_values)
        size = LoopSize(self.edge_rows, self.vertex_count, state_row_bytes)
        return link_table(
            links, self.vertices, size, self.hot_sources, single_use=single_use
        )

    def split_forward_links(
        self, state_row_bytes: int = STATE_ROW_BYTES, *, homes: bool = False
    ) -> AbstractContextManager[LinkTable]:
        """Build a ``split_link_table`` from the edges and their ``copies``.

        If ``homes`` is set, the table also includes a home row for each vertex.
        """
        size = LoopSize(self.edge_rows, self.vertex_count, state_row_bytes)
        links = self.edges.select("src", "dst", "copies")
        home_vertices = self.vertices if homes else self.vertices.limit(0)
        return split_link_table(links, home_vertices, size, self.hot_sources)

    def two_way_links(
        self, state_row_bytes: int = STATE_ROW_BYTES, *, split: bool = False
    ) -> AbstractContextManager[LinkTable]:
        """Build a bidirectional link table, excluding self-loops.

        ``forward`` counts the edges from ``src`` to ``dst``, and ``backward`` those from ``dst``
        to ``src``. If ``split`` is set, the result is a ``split_link_table``.
        """
        bidirectional_links = self.edges.filter(col("src") != col("dst")).selectExpr(
            "stack(2, src, dst, copies, 0L, dst, src, 0L, copies) AS (src, dst, forward, backward)"
        )
        size = LoopSize(2 * self.edge_rows, self.vertex_count, state_row_bytes)
        build_table = split_link_table if split else link_table
        return build_table(bidirectional_links, self.vertices, size, self.hot_vertices)

    def _hot(self, degree: Column, upper_bound: int) -> HotKeys:
        if upper_bound <= get_hot_key_threshold(self.nodes.sparkSession):
            return HotKeys()
        return HotKeys.from_sizes(self.nodes, ["id"], degree)
