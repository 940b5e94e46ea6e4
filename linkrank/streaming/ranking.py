"""Refresh a published ranking as new edge list files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from linkrank.operators.graph import link_rows
from linkrank.operators.power import rank_edges
from linkrank.settings import RankSettings
from linkrank.sources import folders, text
from linkrank.sources.lines import with_file_name
from linkrank.sources.tables import write_table
from linkrank.streaming.base import FileStreamJob

_NUM_OUTPUT_SLOTS = 3


class RankingPublisher(FileStreamJob):
    """Publishes a ranking of all edges ingested so far after each batch.

    A new node changes every initial rank, so each refresh recomputes the whole graph. It reads
    the pre-aggregated edge counts in ``links``, so no file is parsed twice. Single-token lines
    are written to ``quarantine`` without failing the stream.

    Rankings rotate through three output directories, and the commit marker ``published/batch=N``
    is written only once a ranking is complete. ``ranking_folder`` therefore always points to a
    complete ranking, which remains unchanged while the next two are written.
    """

    def __init__(
        self, spark: SparkSession, output: str, settings: RankSettings = RankSettings()
    ) -> None:
        super().__init__(spark, output)
        self.settings = settings

    def read(self, reader: DataStreamReader, input_dir: str) -> DataFrame:
        return with_file_name(reader.text(input_dir))

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        marker_path = f"{self.output}/published/batch={batch_id}"
        if folders.is_complete(self.spark, marker_path):
            return
        parsed = text.parse_edge_lines(batch_df)
        text.validate_lines(parsed, f"{self.output}/quarantine/batch={batch_id}")
        pairs = (
            link_rows(parsed).groupBy("src", "dst").agg(F.sum("copies").alias("copies"))
        )
        write_table(pairs, f"{self.output}/links/batch={batch_id}")

        all_pairs = batch_df.sparkSession.read.schema(pairs.schema).parquet(
            f"{self.output}/links"
        )
        text.write_ranking(rank_edges(all_pairs, self.settings), self._folder(batch_id))
        folders.mark_complete(self.spark, marker_path)

    def result(self) -> DataFrame:
        """Return ``rank`` and ``id`` from the latest published ranking."""
        return text.read_ranking(self.spark, self.ranking_folder())

    def ranking_folder(self) -> str:
        """Return the directory of the latest published ranking."""
        published = folders.list_completed_numbers(
            self.spark, f"{self.output}/published", "batch="
        )
        if not published:
            raise FileNotFoundError(f"{self.output} has no published ranking yet")
        return self._folder(published[-1])

    def _folder(self, batch_id: int) -> str:
        return f"{self.output}/rankings/{batch_id % _NUM_OUTPUT_SLOTS}"
