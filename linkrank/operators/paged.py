"""Paged rank state for graphs with adjacency lists too large for a single row or text line."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, explode, lit, try_divide

from linkrank.operators.adjacency import build_adjacency_pages
from linkrank.operators.graph import Graph
from linkrank.operators.state import damped_rank, inbound_mass
from linkrank.plans.skew import HotKeys, skew_join
from linkrank.settings import DAMPING, TELEPORT_N
from linkrank.sources.tables import write_table

LINKS_PER_PAGE = 10_000


@dataclass(frozen=True)
class PagedState:
    """Ranks and adjacency lists, stored in the Parquet directories ``ranks`` and ``pages``.

    Attributes:
        ranks: One row per vertex with its ``id``, total ``rank`` and ``out_degree``.
        pages: ``id``, ``page`` and a bounded chunk of the vertex's sorted ``links``. Dead ends
            have no pages.
    """

    ranks: DataFrame
    pages: DataFrame

    @classmethod
    def start(
        cls, graph: Graph, n: int, links_per_page: int = LINKS_PER_PAGE
    ) -> PagedState:
        """Create the initial state, in which each vertex has rank ``1 / n``."""
        rank = try_divide(lit(1.0), lit(n)).alias("rank")
        pages = build_adjacency_pages(graph.edges, graph.hot_sources, links_per_page)
        return cls(graph.vertices.select("id", rank, "out_degree"), pages)

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> PagedState:
        return cls(
            spark.read.parquet(f"{path}/ranks"), spark.read.parquet(f"{path}/pages")
        )

    def write(self, path: str) -> None:
        write_table(self.pages, f"{path}/pages")
        write_table(self.ranks, f"{path}/ranks")

    def step(
        self, damping: float = DAMPING, teleport_n: float = TELEPORT_N
    ) -> PagedState:
        """Return the state after one rank update."""
        hot_keys = HotKeys.from_sizes(self.ranks, ["id"], col("out_degree"))
        shares = self.ranks.select(
            "id", try_divide("rank", "out_degree").alias("share")
        )
        contributions = skew_join(self.pages, shares, ["id"], "inner", hot_keys)
        mass = inbound_mass(contributions.select(explode("links").alias("id"), "share"))
        rank = damped_rank(coalesce("mass", lit(0.0)), damping, teleport_n).alias(
            "rank"
        )
        updated = self.ranks.join(mass, "id", "left").select("id", rank, "out_degree")
        return replace(self, ranks=updated)
