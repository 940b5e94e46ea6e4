"""Test that distinct neighbours are counted in partitions of bounded size."""

from __future__ import annotations

from pyspark.sql.functions import col, lit, when

from linkrank.operators import profile
from tests.helpers import collect_by_id


def test_degree_partition_count_scales_with_edge_count(spark, capsys):
    target = when(col("id") < 4, col("id") % 2 + 1).otherwise(3)
    edges = spark.range(3_500_000).select(lit("hub").alias("src"), target.alias("dst"))
    degrees = profile.node_degrees(edges)
    degrees.explain()
    assert ", 4), REPARTITION_BY_NUM" in capsys.readouterr().out
    assert collect_by_id(
        degrees, "out_degree", "in_degree", "distinct_targets", "distinct_sources"
    ) == {
        "hub": (3_500_000, 0, 3, 0),
        "1": (0, 2, 0, 1),
        "2": (0, 2, 0, 1),
        "3": (0, 3_499_996, 0, 1),
    }
