"""Dictionary-encode string ids as dense integers, for tools that require integer vertex ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from linkrank.operators.graph import find_hot_nodes, link_rows, node_mentions
from linkrank.plans.ordering import with_position
from linkrank.plans.skew import skew_join


def build_node_dictionary(edges: DataFrame) -> DataFrame:
    """Return each node's ``id`` and ``number``, assigned from 1 in byte order of the ids."""
    return with_position(node_mentions(edges).distinct(), ["id"], "number")


def encode_edge_pairs(edges: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Aggregate all rows to ``src``, ``dst`` and ``copies``, with integer ids and 0 for no node."""
    pairs = link_rows(edges).groupBy("src", "dst").agg(F.sum("copies").alias("copies"))
    hot_keys = find_hot_nodes(link_rows(edges))
    for endpoint in ("src", "dst"):
        lookup = dictionary.select(col("id").alias(endpoint), "number")
        joined = skew_join(pairs, lookup, [endpoint], hot=hot_keys)
        pairs = joined.withColumn(endpoint, coalesce("number", lit(0))).drop("number")
    return pairs.select("src", "dst", "copies")
