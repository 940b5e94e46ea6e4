"""Track lost backlinks per node, weighted by the rank of their source nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, when

from linkrank.operators.changes import get_latest_changes, filter_newer_changes
from linkrank.plans.lineage import stage
from linkrank.plans.skew import HotKeys, skew_join
from linkrank.sources.upserts import UpsertTable
from linkrank.streaming.base import FileStreamJob


class LostBacklinkTracker(FileStreamJob):
    """Aggregates, per target, the links whose latest change is a removal.

    ``scores`` has the ``id`` and ``score`` of a published ranking. It is saved to a keyed table
    on the first run, and later runs reuse that snapshot. Each batch adds lost links to the stored
    totals and subtracts restored links. A target is recomputed from its lost links only when
    the incremental update could be inaccurate.
    """

    def __init__(self, spark: SparkSession, output: str, scores: DataFrame) -> None:
        super().__init__(spark, output)
        self._scores = UpsertTable(
            spark, f"{output}/scores", "src STRING, score DOUBLE", ["src"]
        )
        self._scores.load(scores.select(col("id").alias("src"), "score"))
        link_schema = "src STRING, dst STRING, score DOUBLE, lost_at TIMESTAMP"
        self._pairs = UpsertTable(
            spark,
            f"{output}/pairs",
            f"{link_schema}, was_lost_at TIMESTAMP, changed_at TIMESTAMP, change_id BIGINT",
            ["src", "dst"],
        )
        self._by_target = UpsertTable(
            spark, f"{output}/by_target", link_schema, ["dst", "src"], ["dst"]
        )
        self._losses = UpsertTable(
            spark,
            f"{output}/losses",
            "dst STRING, lost_links BIGINT, lost_score DOUBLE, last_lost_at TIMESTAMP",
            ["dst"],
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        changes = stage(get_latest_changes(batch_df))
        updates = filter_newer_changes(
            changes, self._pairs.rows_for(changes.select("src", "dst"))
        )
        time_cols = {
            "lost_at": when(~col("is_live"), col("changed_at")),
            "was_lost_at": col("stored.lost_at"),
        }
        scores = self._scores.rows_for(changes.select("src"))
        hot_keys = HotKeys.find(changes, ["src"])
        scored = skew_join(
            updates.withColumns(time_cols).drop("stored"), scores, ["src"], hot=hot_keys
        )
        upserted = self._pairs.upsert(batch_id, scored)
        changed_pairs = upserted.filter(~col("lost_at").eqNullSafe(col("was_lost_at")))
        self._by_target.upsert(batch_id, changed_pairs)
        self._losses.upsert(batch_id, self._totals_after(changed_pairs))

    def _totals_after(self, changed_pairs: DataFrame) -> DataFrame:
        combined = _totals(changed_pairs, "lost_at").unionByName(
            self._losses.rows_for(changed_pairs.select("dst"))
        )
        totals = stage(
            combined.groupBy("dst")
            .agg(
                F.sum("lost_links").alias("links"),
                F.sum("lost_score").alias("score"),
                F.max("last_lost_at").alias("last_lost_at"),
            )
            .join(
                _totals(changed_pairs, "was_lost_at").toDF(
                    "dst", "back", "back_score", "back_at"
                ),
                "dst",
            )
            .withColumn("lost_links", col("links") - col("back"))
            .withColumn("lost_score", col("score") - col("back_score"))
        )
        # A max cannot be retracted, and subtracting most of a sum loses floating-point precision.
        needs_recompute = expr(
            "back > 0 AND (back_at >= last_lost_at OR back_score > lost_score)"
        )
        target_pairs = self._by_target.rows_for(
            totals.filter(needs_recompute).select("dst")
        )
        recomputed = _totals(target_pairs, "lost_at")
        return (
            totals.filter(~needs_recompute)
            .select(recomputed.columns)
            .unionByName(recomputed)
        )

    def result(self) -> DataFrame:
        """Return ``lost_links``, ``lost_score`` and ``last_lost_at`` per ``dst`` with losses."""
        return self._losses.read().filter(col("lost_links") > 0)


def _totals(pairs: DataFrame, lost_at_col: str) -> DataFrame:
    """Aggregate, per target, the pairs with a non-null timestamp in ``lost_at_col``."""
    score = F.sum(when(col(lost_at_col).isNotNull(), col("score")))
    return pairs.groupBy("dst").agg(
        count(lost_at_col).alias("lost_links"),
        coalesce(score, lit(0.0)).alias("lost_score"),
        F.max(lost_at_col).alias("last_lost_at"),
    )
