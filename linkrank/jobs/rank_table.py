"""Table-to-table ranking job for graphs that do not need intermediate text states."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkrank.operators.power import rank_edges
from linkrank.settings import NO_NODE_SENTINEL, RankSettings
from linkrank.sources import folders
from linkrank.sources.tables import write_table


def rank_table(
    spark: SparkSession,
    source: str,
    output: str,
    settings: RankSettings = RankSettings(),
    *,
    sentinel: str | None = NO_NODE_SENTINEL,
) -> DataFrame:
    """Rank a Parquet edge table and overwrite ``output`` with the resulting ``id`` and ``rank``."""
    folders.require_disjoint_paths(spark, source, output)
    return write_table(
        rank_edges(spark.read.parquet(source), settings, sentinel), output
    )
