"""Parquet datasets partitioned by key bucket, so that key lookups read only a few files."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.types import StructType

from linkrank.sources import folders

ROWS_PER_BUCKET = 2_000_000

_BUCKET_COLUMN = "bucket"
_BUCKETS_PER_CORE = 2


def choose_bucket_count(spark: SparkSession, row_count: int) -> int:
    """Return a bucket count that keeps buckets small and uses all cores as the table grows."""
    num_cores = spark.sparkContext.defaultParallelism
    return max(_BUCKETS_PER_CORE * num_cores, math.ceil(row_count / ROWS_PER_BUCKET))


def hash_bucket(columns: Sequence[str], num_buckets: int) -> Column:
    return pmod(xxhash64(*columns), lit(num_buckets))


def write_buckets(
    df: DataFrame, path: str, bucket: Column, sort_columns: Sequence[str]
) -> None:
    """Write sorted files partitioned by ``bucket``, splitting large buckets across tasks."""
    bucketed_df = df.withColumn(_BUCKET_COLUMN, bucket).hint(
        "rebalance", _BUCKET_COLUMN
    )
    writer = folders.make_writer(
        bucketed_df.sortWithinPartitions(_BUCKET_COLUMN, *sort_columns), path
    )
    writer.partitionBy(_BUCKET_COLUMN).parquet(path)


def list_bucket_folders(spark: SparkSession, path: str) -> dict[int, str]:
    """Map the id of each non-empty bucket written by ``write_buckets`` to its folder."""
    bucket_ids = folders.list_child_numbers(spark, path, f"{_BUCKET_COLUMN}=")
    return {
        bucket_id: f"{path}/{_BUCKET_COLUMN}={bucket_id}" for bucket_id in bucket_ids
    }


def read_bucket_folders(
    spark: SparkSession, paths: Sequence[str], schema: StructType | str
) -> DataFrame:
    """Read the given bucket folders without listing files in the other buckets."""
    if not paths:
        # The filter tells the optimiser that this is empty, so it drops the joins and unions.
        return spark.createDataFrame([], schema).filter(lit(False))
    return spark.read.schema(schema).parquet(*paths)
