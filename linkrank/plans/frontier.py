"""Look up the outgoing links of a frontier of any size, from a few vertices to the whole graph."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import approx_count_distinct, broadcast, col, count
from pyspark.sql.types import StructType

from linkrank.plans.lineage import scratch_folder
from linkrank.plans.link_table import STATE_ROW_BYTES, LinkTable, LoopSize, link_table
from linkrank.plans.skew import HotKeys, can_broadcast
from linkrank.sources import buckets


def frontier_size_metrics() -> dict[str, Column]:
    """Return the frontier size aggregates that ``FrontierLinks.leaving`` requires."""
    return {"rows": count("*"), "vertices": approx_count_distinct("id")}


@dataclass(frozen=True)
class FrontierLinks:
    """Links stored in buckets by source, and cached lazily when a large frontier needs them."""

    _cached: LinkTable
    _folders: Mapping[int, str]
    _bucket_count: int
    _schema: StructType

    def leaving(self, frontier: DataFrame, size: Mapping[str, int]) -> DataFrame:
        """Join a materialised ``frontier`` to its outgoing links, matching ``id`` to ``src``.

        A broadcastable frontier with no more vertices than buckets reads only its own buckets.
        """
        spark = frontier.sparkSession
        is_sparse = size["vertices"] <= self._bucket_count
        if not (is_sparse and can_broadcast(spark, size["rows"] * STATE_ROW_BYTES)):
            return self._cached.along_links(frontier)
        bucket = buckets.hash_bucket(["id"], self._bucket_count)
        bucket_rows = frontier.select(bucket).distinct().collect()
        paths = [
            self._folders[bucket_id]
            for (bucket_id,) in bucket_rows
            if bucket_id in self._folders
        ]
        sources = broadcast(frontier.withColumnRenamed("id", "src"))
        return buckets.read_bucket_folders(spark, paths, self._schema).join(
            sources, "src"
        )


@contextmanager
def frontier_links(
    links: DataFrame, size: LoopSize, hot: HotKeys
) -> Iterator[FrontierLinks]:
    """Store distinct ``links`` for the duration of a loop. ``hot`` holds their hot source keys."""
    spark = links.sparkSession
    bucket_count = buckets.choose_bucket_count(spark, size.link_rows)
    with scratch_folder(spark, "links") as path:
        buckets.write_buckets(
            links, path, buckets.hash_bucket(["src"], bucket_count), ["src"]
        )
        folders = buckets.list_bucket_folders(spark, path)
        bucketed_links = buckets.read_bucket_folders(
            spark, list(folders.values()), links.schema
        )
        empty_vertices = bucketed_links.select(col("src").alias("id")).limit(0)
        with link_table(bucketed_links, empty_vertices, size, hot) as cached:
            yield FrontierLinks(cached, folders, bucket_count, links.schema)
