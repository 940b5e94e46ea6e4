"""Read and write Parquet tables and small JSON records such as run reports and models."""

from __future__ import annotations

import json
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from linkrank.sources import folders

SCHEMAS = {
    "edge_lines": "file_name STRING, line_no BIGINT, line STRING",
    "state_lines": "file_name STRING, line_no BIGINT, line STRING",
    "link_edges": "src STRING, dst STRING, weight DOUBLE, seen_at TIMESTAMP",
    "link_changes": (
        "change_id BIGINT, src STRING, dst STRING, op STRING,"
        " changed_at TIMESTAMP, received_at TIMESTAMP"
    ),
    "node_urls": (
        "node_id STRING, url STRING, host STRING, redirect_to STRING, fetched_at TIMESTAMP"
    ),
    "past_ranks": "run_date DATE, node_id STRING, score DOUBLE",
    "node_reviews": "review_id BIGINT, node_id STRING, verdict STRING, reviewed_at TIMESTAMP",
    "topic_nodes": "topic STRING, node_id STRING",
}


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of a crawl table under ``data_dir``. It may be a file or a directory."""
    return f"{data_dir}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the crawl tables with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(get_table_path(data_dir, name))


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as a Parquet table and return the table read back from ``path``."""
    folders.make_writer(df, path, mode).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_col: str) -> DataFrame:
    """Overwrite only the partitions present in ``df`` and return the full table."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(partition_col).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def write_json_record(
    spark: SparkSession, path: str, record: Mapping[str, Any]
) -> None:
    """Overwrite the directory at ``path`` with ``record`` as a single line of JSON."""
    json_df = spark.range(1, numPartitions=1).select(lit(json.dumps(record)))
    folders.make_writer(json_df, path).text(path)


def read_json_record(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read a record written by ``write_json_record``, ignoring any subdirectories."""
    return json.loads(
        spark.read.text(folders.list_part_files(spark, path)).first()["value"]
    )
