"""Resolve pointer chains by pointer doubling, so that a million hops take about twenty joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count_if, lit

from linkrank.plans.lineage import release, stage_with_metrics
from linkrank.plans.skew import HotKeys, skew_join


def resolve_chains(pointers: DataFrame) -> DataFrame:
    """Follow each ``id``'s single ``target`` transitively to a node that has no pointer.

    Returns ``id``, the final ``target``, the number of ``hops`` to it, and ``is_endless``, which
    flags the chains that enter a cycle instead.
    """
    is_open = col("is_open")
    first_hops = pointers.select(
        "id", "target", lit(1).cast("long").alias("hops"), lit(True).alias("is_open")
    )
    chains, metrics = stage_with_metrics(first_hops, open=count_if(is_open))
    previous_open_count = None
    # Each pass resolves at least one chain if any is resolvable, so those left open enter a cycle.
    while metrics["open"] not in (0, previous_open_count):
        previous_open_count = metrics["open"]
        open_chains = chains.filter(is_open)
        successors = chains.toDF("target", "next_target", "next_hops", "next_is_open")
        hot_keys = HotKeys.find(open_chains, ["target"], previous_open_count)
        extended = skew_join(open_chains, successors, ["target"], hot=hot_keys).select(
            "id",
            coalesce("next_target", "target").alias("target"),
            (col("hops") + coalesce("next_hops", lit(0))).alias("hops"),
            coalesce("next_is_open", lit(False)).alias("is_open"),
        )
        previous_chains = chains
        chains, metrics = stage_with_metrics(
            previous_chains.filter(~is_open).unionByName(extended),
            open=count_if(is_open),
        )
        release(previous_chains)
    return chains.withColumnRenamed("is_open", "is_endless")
