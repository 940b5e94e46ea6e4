"""Incrementally maintain each node's in-degree and out-degree from the change feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from linkrank.jobs.upkeep import LinkStore
from linkrank.operators.graph import (
    count_edge_pairs,
    sum_incoming,
    explode_endpoints,
    sum_outgoing,
)
from linkrank.sources.upserts import UpsertTable
from linkrank.streaming.base import FileStreamJob


class DegreeTracker(FileStreamJob):
    """Counts distinct live edges per node. Each batch upserts only the affected nodes."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        self._links = LinkStore(spark, f"{output}/links")
        self._degrees = UpsertTable(
            spark,
            f"{output}/degrees",
            "id STRING, out_degree BIGINT, in_degree BIGINT",
            ["id"],
        )

    def load(self, edges: DataFrame) -> None:
        """Load the initial snapshot of live edges, unless it is already loaded."""
        self._links.load(count_edge_pairs(edges))
        self._degrees.load(_sum_degrees_by_node(self._links.live_pairs(), lit(1)))

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        changed_pairs = self._links.merge(batch_id, batch_df).filter(
            "is_live != was_live"
        )
        deltas = _sum_degrees_by_node(
            changed_pairs, when(col("is_live"), 1).otherwise(-1)
        )
        updated_degrees = (
            self._degrees.rows_for(deltas.select("id"))
            .unionByName(deltas)
            .groupBy("id")
            .agg(
                F.sum("out_degree").alias("out_degree"),
                F.sum("in_degree").alias("in_degree"),
            )
        )
        self._degrees.upsert(batch_id, updated_degrees)

    def result(self) -> DataFrame:
        """Return ``id``, ``out_degree`` and ``in_degree`` for each node with a live edge."""
        return self._degrees.read().filter(col("out_degree") + col("in_degree") > 0)


def _sum_degrees_by_node(pairs: DataFrame, value: Column) -> DataFrame:
    agg_exprs = [
        sum_outgoing(value).alias("out_degree"),
        sum_incoming(value).alias("in_degree"),
    ]
    return explode_endpoints(pairs).groupBy("id").agg(*agg_exprs)
