"""Query plan helpers shared by the corpus operators. None of them runs Python on the executors."""

from __future__ import annotations

import math
from contextlib import AbstractContextManager
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, col, lit, struct

from linkrank.plans.lineage import stage, stage_with_metrics
from linkrank.plans.skew import can_broadcast
from linkrank.session import temporary_settings

TASK_BYTES = 128 * 2**20

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_BROADCAST_BYTES_PER_ROW = 128


def text_or_empty(name: str = "text") -> Column:
    return coalesce(col(name), lit(""))


def row_struct() -> Column:
    """Pack all columns into a struct so their names cannot collide with an operator's columns."""
    return struct("*").alias("row")


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def compute_task_count(
    spark: SparkSession, total_size: int, min_per_task: int, max_per_task: int
) -> int:
    """Return the shuffle partition count, adjusted to keep each task within the size limits."""
    return max(
        1,
        min(get_shuffle_partitions(spark), total_size // min_per_task),
        math.ceil(total_size / max_per_task),
    )


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint if ``df`` is small enough, assuming ``row_count`` narrow rows."""
    is_small = can_broadcast(df.sparkSession, row_count * _BROADCAST_BYTES_PER_ROW)
    return broadcast(df) if is_small else df


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which Spark deletes a write's shuffle files as soon as it completes."""
    return temporary_settings(spark, _SHUFFLE_CLEANUP_CONF)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared staging directory and delete its shuffle files."""
    with shuffle_cleanup(df.sparkSession):
        return stage(df)


def materialize_with_metrics(
    df: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like ``materialize``, but also return aggregates from the same pass (0 for empty input)."""
    with shuffle_cleanup(df.sparkSession):
        staged_df, observed = stage_with_metrics(df, **metrics)
    return staged_df, {name: observed.get(name) or 0 for name in metrics}
