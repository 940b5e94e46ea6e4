"""Track nodes that appear in the change feed but are missing from the crawler's URL table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode

from linkrank.functions.nodes import is_node
from linkrank.operators.changes import ADD
from linkrank.plans.lineage import stage
from linkrank.plans.skew import HotKeys, skew_join
from linkrank.sources.upserts import UpsertTable
from linkrank.streaming.base import FileStreamJob


class NewNodeTracker(FileStreamJob):
    """Tracks endpoints of added links that are missing from the crawler's lookup table ``urls``.

    Its node IDs are saved to a keyed table on the first run, and later runs reuse that snapshot.
    """

    def __init__(self, spark: SparkSession, output: str, urls: DataFrame) -> None:
        super().__init__(spark, output)
        self._known = UpsertTable(spark, f"{output}/known", "id STRING", ["id"])
        self._known.load(urls.select(col("node_id").alias("id")).dropna())
        self._sightings = UpsertTable(
            spark,
            f"{output}/sightings",
            "id STRING, change_id BIGINT, changed_at TIMESTAMP",
            ["id", "change_id"],
        )
        self._nodes = UpsertTable(
            spark,
            f"{output}/nodes",
            "id STRING, first_seen TIMESTAMP, last_seen TIMESTAMP, adds BIGINT",
            ["id"],
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        endpoints = (
            batch_df.filter(col("op") == ADD)
            .select(explode(array("src", "dst")).alias("id"), "change_id", "changed_at")
            .filter(is_node(col("id")))
        )
        known = self._known.rows_for(endpoints.select("id"))
        hot_keys = HotKeys.find(endpoints, ["id"])
        unknown = stage(
            skew_join(endpoints.distinct(), known, ["id"], "anti", hot_keys)
        )
        # Deduplicate on (id, change_id) so redelivered changes are not counted twice.
        join_keys = list(self._sightings.key)
        new_events = unknown.join(
            self._sightings.rows_for(unknown.select(join_keys)), join_keys, "anti"
        )
        deltas = self._sightings.upsert(batch_id, new_events).selectExpr(
            "id", "changed_at AS first_seen", "changed_at AS last_seen", "1 AS adds"
        )
        totals = (
            self._nodes.rows_for(deltas.select("id"))
            .unionByName(deltas)
            .groupBy("id")
            .agg(
                F.min("first_seen").alias("first_seen"),
                F.max("last_seen").alias("last_seen"),
                F.sum("adds").alias("adds"),
            )
        )
        self._nodes.upsert(batch_id, totals)

    def result(self) -> DataFrame:
        """Return ``id``, ``first_seen``, ``last_seen`` and the ``adds`` count per new node."""
        return self._nodes.read()
