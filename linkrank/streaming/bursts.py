"""Alerts for nodes that gain links from many sources within one hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_micros

from linkrank.functions.instants import MICROS_PER_HOUR, truncate_to_utc_hour
from linkrank.operators.changes import ADD, is_valid_change
from linkrank.sources.tables import SCHEMAS
from linkrank.sources.upserts import UpsertTable
from linkrank.streaming.base import FileStreamJob

_HOURLY_KEY_COLUMNS = ["dst", "hour_start"]


class InlinkBurstDetector(FileStreamJob):
    """Alerts on each target and UTC hour with at least ``min_sources`` distinct new sources.

    An alert is written as soon as the threshold is reached, and its count is updated as more
    sources arrive. Rows received more than ``late_hours`` after their event time are excluded
    and exposed through ``late_rows``. Lateness depends only on the row, not on batch boundaries.
    Sources and counts are partitioned by day, so a batch only reads and writes the days it covers.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        min_sources: int = 10,
        late_hours: int = 24,
    ) -> None:
        super().__init__(spark, output)
        self.min_sources = min_sources
        self.late_hours = late_hours
        self._late = UpsertTable(
            spark, f"{output}/late", SCHEMAS["link_changes"], ["change_id"]
        )
        self._gains = self._daily_table(
            "gains", "src STRING", [*_HOURLY_KEY_COLUMNS, "src"]
        )
        self._counts = self._daily_table(
            "counts", "sources BIGINT", _HOURLY_KEY_COLUMNS
        )
        self._alerts = self._daily_table(
            "alerts", "sources BIGINT", _HOURLY_KEY_COLUMNS
        )

    def _daily_table(self, name: str, column_ddl: str, key: list[str]) -> UpsertTable:
        schema = f"dst STRING, hour_start TIMESTAMP, {column_ddl}"
        return UpsertTable(
            self.spark, f"{self.output}/{name}", schema, key, by_day="hour_start"
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        adds = batch_df.filter(is_valid_change() & (col("op") == ADD)).filter(
            "src != dst"
        )
        delay_micros = unix_micros("received_at") - unix_micros("changed_at")
        is_late = delay_micros > self.late_hours * MICROS_PER_HOUR
        self._late.upsert(batch_id, adds.filter(is_late).distinct())

        hour = truncate_to_utc_hour("changed_at").alias("hour_start")
        inlinks = adds.filter(~is_late).select("dst", hour, "src").distinct()
        new_inlinks = inlinks.join(
            self._gains.rows_for(inlinks), inlinks.columns, "anti"
        )
        deltas = self._gains.upsert(batch_id, new_inlinks).select(
            *_HOURLY_KEY_COLUMNS, lit(1).alias("sources")
        )
        counts = (
            self._counts.rows_for(deltas.select(_HOURLY_KEY_COLUMNS))
            .unionByName(deltas)
            .groupBy(_HOURLY_KEY_COLUMNS)
            .agg(F.sum("sources").alias("sources"))
        )
        counts = self._counts.upsert(batch_id, counts)
        self._alerts.upsert(batch_id, counts.filter(col("sources") >= self.min_sources))

    def result(self) -> DataFrame:
        """Return ``dst``, ``hour_start`` and the number of distinct ``sources`` per alert."""
        return self._alerts.read()

    def late_rows(self) -> DataFrame:
        """Return the link additions that were excluded for arriving late."""
        return self._late.read()
