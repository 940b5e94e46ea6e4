"""Jobs that incrementally update stored graphs, states and scores."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from linkrank.operators.changes import (
    get_latest_changes,
    has_serialisable_endpoints,
    is_valid_change,
    filter_newer_changes,
    patch_state,
)
from linkrank.plans.lineage import stage, staging_scope
from linkrank.sources import folders, text
from linkrank.sources.tables import write_table
from linkrank.sources.upserts import UpsertTable


class LinkStore:
    """An edge table maintained by upserting batches of link changes.

    Each batch reads only the affected buckets and writes only the changed pairs. A deleted pair
    is kept as a tombstone (``is_live`` is false), so a late-arriving insert cannot restore it.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.quarantine = f"{path}/quarantine"
        self._pairs = UpsertTable(
            spark,
            f"{path}/pairs",
            "src STRING, dst STRING, copies BIGINT, is_live BOOLEAN, was_live BOOLEAN,"
            " changed_at TIMESTAMP, change_id BIGINT",
            ["src", "dst"],
        )

    def load(self, pairs: DataFrame) -> None:
        """Load the initial ``src``, ``dst`` and ``copies`` rows, unless already loaded."""
        default_cols = {
            "is_live": lit(True),
            "was_live": lit(True),
            "changed_at": lit(None),
            "change_id": lit(None),
        }
        self._pairs.load(pairs.withColumns(default_cols))

    @staging_scope()
    def merge(self, batch_number: int, changes: DataFrame) -> DataFrame:
        """Idempotently merge a batch of changes, quarantining invalid rows.

        Returns the pairs upserted by the batch, with ``was_live`` and ``is_live``.
        """
        write_table(
            changes.filter(~is_valid_change()),
            f"{self.quarantine}/batch={batch_number}",
        )
        latest_changes = stage(get_latest_changes(changes))
        newer_changes = filter_newer_changes(
            latest_changes, self._pairs.rows_for(latest_changes.select("src", "dst"))
        )
        inherited_cols = {
            "copies": coalesce("stored.copies", lit(1)),
            "was_live": coalesce("stored.is_live", lit(False)),
        }
        return self._pairs.upsert(
            batch_number, newer_changes.withColumns(inherited_cols)
        )

    def live_pairs(self) -> DataFrame:
        """Return live ``src``, ``dst``, ``copies`` and ``last_change_id`` (null if unchanged)."""
        live_rows = self._pairs.read().filter("is_live")
        return live_rows.select(
            "src", "dst", "copies", col("change_id").alias("last_change_id")
        )


class CurrentRanks:
    """A lookup table of each node's latest published score."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._nodes = UpsertTable(
            spark,
            path,
            "node_id STRING, score DOUBLE, previous_score DOUBLE,"
            " first_run DATE, last_run DATE, runs BIGINT",
            ["node_id"],
        )

    def merge(self, run_date: date, scores: DataFrame) -> None:
        """Upsert a run's ``id`` and ``score`` rows. The operation is atomic and idempotent.

        Raises:
            ValueError: If a later run has been merged and this one has not.
        """
        existing_scores = self._nodes.read().select(
            col("node_id").alias("id"),
            col("score").alias("previous_score"),
            "first_run",
            "runs",
        )
        updates = scores.join(existing_scores, "id", "left").withColumns(
            {
                "node_id": col("id"),
                "first_run": coalesce("first_run", lit(run_date)),
                "last_run": lit(run_date),
                "runs": coalesce("runs", lit(0)) + 1,
            }
        )
        self._nodes.upsert(int(f"{run_date:%Y%m%d}"), updates)

    def read(self) -> DataFrame:
        """Return the nodes from all runs, with ``is_current`` flagging those in the latest run."""
        nodes = self._nodes.read()
        latest_run_date = nodes.agg(F.max("last_run")).scalar()
        return nodes.withColumn("is_current", col("last_run") == latest_run_date)


@staging_scope()
def patch_state_folder(
    spark: SparkSession, source: str, changes: DataFrame, output: str, quarantine: str
) -> None:
    """Apply link ``changes`` to a saved state and write the result, leaving ``source`` unchanged.

    Malformed lines and invalid changes go to ``lines`` and ``changes`` under ``quarantine``.
    Added links with an endpoint that cannot be serialized as text go to ``links`` under the same
    path, with the finding ``unwritable_end``.
    """
    folders.require_disjoint_paths(spark, source, output, quarantine)
    state = text.read_state(spark, source, f"{quarantine}/lines", staged=True)
    write_table(changes.filter(~is_valid_change()), f"{quarantine}/changes")
    latest_changes = stage(get_latest_changes(changes))
    rejected_links = latest_changes.filter(
        col("is_live") & ~has_serialisable_endpoints()
    ).drop("is_live")
    write_table(
        rejected_links.withColumn("finding", lit("unwritable_end")),
        f"{quarantine}/links",
    )
    text.write_state(patch_state(state, latest_changes), output)
