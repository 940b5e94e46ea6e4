"""Base class for streaming jobs with a file source, checkpointing and idempotent batches."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from linkrank.plans.lineage import staging_scope
from linkrank.sources import folders
from linkrank.sources.tables import SCHEMAS


class FileStreamJob(ABC):
    """A streaming job that updates tables in ``output`` as files arrive in an input directory.

    Spark checkpoints the file list of each micro-batch before running it, and on restart replays
    an unfinished batch with the same batch ID. Each job versions its writes by that ID, which
    gives exactly-once results. State is kept in tables rather than in watermarked streaming
    state, because rows must be handled correctly no matter how late they arrive.
    """

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.spark = spark
        self.output = output

    def read(self, reader: DataStreamReader, input_dir: str) -> DataFrame:
        """Return the input stream. Defaults to the link change feed in Parquet format."""
        return reader.schema(SCHEMAS["link_changes"]).parquet(input_dir)

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Must be idempotent, including after a partial failure."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last completed batch."""

    def start(
        self,
        input_dir: str,
        *,
        interval: str | None = None,
        files_per_batch: int | None = None,
    ) -> StreamingQuery:
        """Start the query, triggering every ``interval`` (``"5 minutes"``) or until caught up."""
        folders.require_disjoint_paths(self.spark, input_dir, self.output)
        reader = self.spark.readStream
        if files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        trigger = (
            {"availableNow": True} if interval is None else {"processingTime": interval}
        )
        return (
            self.read(reader, input_dir)
            .writeStream.foreachBatch(staging_scope()(self.process))
            .option("checkpointLocation", f"{self.output}/progress")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, input_dir: str, *, files_per_batch: int | None = None) -> None:
        """Process the files that have arrived since the last run, then return."""
        self.start(input_dir, files_per_batch=files_per_batch).awaitTermination()
