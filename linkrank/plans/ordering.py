"""Skew-safe row numbering, running totals and top-N per group.

A window function sorts each group in a single task, so only small groups use one directly.
Large groups are range-partitioned and processed in parallel, and each range is then offset by
the total of the preceding ranges.

Group columns must be non-null, and the sort order should have no ties between distinct rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from linkrank.plans.lineage import checkpoint
from linkrank.plans.skew import HotKeys

Order = Sequence[Column | str]

ROW_ID = "_row_id"
_ORIGIN = "_origin"
_RANGE_ID = "_range"
_WHOLE = "_whole"


def sort_balanced(df: DataFrame, order_by: Order) -> DataFrame:
    """Sort ``df``, distributing even heavily duplicated sort keys across several tasks."""
    # Range partitioning cannot split equal keys, so use the input partition id as a tiebreaker.
    return (
        df.withColumn(_ORIGIN, spark_partition_id())
        .orderBy(*order_by, _ORIGIN)
        .drop(_ORIGIN)
    )


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Order, n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based ``position`` column.

    Spark applies the limit in each task before the shuffle, so large groups do not cause skew.
    """
    position = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= n)


def with_position(
    df: DataFrame, order_by: Order, output_col: str = "position"
) -> DataFrame:
    """Add a global, consecutive row number starting at 1."""
    single_group_df = df.withColumn(_WHOLE, lit(True))
    return _range_partitioned_position(
        single_group_df, [_WHOLE], order_by, output_col
    ).select(*df.columns, output_col)


def with_group_position(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Order,
    output_col: str = "position",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add a consecutive row number starting at 1 within each group."""
    numbered_df = with_running_totals(df, group_cols, order_by, {ROW_ID: lit(1)}, hot)
    return numbered_df.withColumnRenamed(f"running_{ROW_ID}", output_col).drop(
        f"total_{ROW_ID}"
    )


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Order,
    values: Mapping[str, Column],
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add each value's cumulative sum (``running_<name>``) and group total (``total_<name>``)."""
    return reduce(
        DataFrame.unionByName,
        running_totals_by_group_size(df, group_cols, order_by, values, hot),
    )


def running_totals_by_group_size(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Order,
    values: Mapping[str, Column],
    hot: HotKeys | None = None,
) -> list[DataFrame]:
    """Like ``with_running_totals``, but return small and large groups as separate DataFrames.

    The small groups remain partitioned by ``group_cols``, so aggregating them before the union
    avoids a shuffle.
    """
    small_groups, large_groups = _split_hot_groups(df, group_cols, hot)
    parts = [small_groups.withColumns(_window_sums(group_cols, order_by, values))]
    if large_groups is not None:
        parts.append(
            _range_partitioned_totals(large_groups, group_cols, order_by, values)
        )
    return parts


def number_rows_across_blocks(
    df: DataFrame,
    block_stats: DataFrame,
    group_cols: Sequence[str],
    block_cols: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Convert row ids that are consecutive within blocks to 1-based row numbers within groups.

    Args:
        df: Rows with ``group_cols``, ``block_cols`` and a ``ROW_ID``.
        block_stats: One row per block with its ``first_row_id`` and ``row_count``. A block must
            be a group's rows within one task or file split, which bounds the broadcast size.
        block_cols: The columns that order the blocks within a group.
    """
    running_count = F.sum("row_count").over(
        Window.partitionBy(*group_cols).orderBy(*block_cols)
    )
    offset = running_count - col("row_count") - col("first_row_id") + 1
    offsets_df = block_stats.select(*group_cols, *block_cols, offset.alias("_shift"))
    return (
        df.join(broadcast(offsets_df), [*group_cols, *block_cols])
        .withColumn(output_col, col(ROW_ID) + col("_shift"))
        .drop(ROW_ID, "_shift")
    )


def _split_hot_groups(
    df: DataFrame, group_cols: Sequence[str], hot: HotKeys | None
) -> tuple[DataFrame, DataFrame | None]:
    if hot is None:
        hot = HotKeys.find(df, group_cols)
    if not hot:
        return df, None
    is_hot = hot.holds(group_cols)
    return df.filter(~is_hot), df.filter(is_hot)


def _window_sums(
    group_cols: Sequence[str], order_by: Order, values: Mapping[str, Column]
) -> dict[str, Column]:
    window = Window.partitionBy(*group_cols).orderBy(*order_by)
    frames = {
        "running": window.rowsBetween(Window.unboundedPreceding, Window.currentRow),
        "total": window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        ),
    }
    return {
        f"{prefix}_{name}": F.sum(value).over(frame)
        for name, value in values.items()
        for prefix, frame in frames.items()
    }


def _range_partitioned_position(
    df: DataFrame, group_cols: Sequence[str], order_by: Order, output_col: str
) -> DataFrame:
    # Range boundaries are sampled, so checkpoint to give both branches the same partitioning.
    partitioned_df = checkpoint(
        df.repartitionByRange(*group_cols, *order_by)
        .sortWithinPartitions(*group_cols, *order_by)
        .withColumns(
            {_RANGE_ID: spark_partition_id(), ROW_ID: monotonically_increasing_id()}
        )
    )
    block_stats = partitioned_df.groupBy(*group_cols, _RANGE_ID).agg(
        F.min(ROW_ID).alias("first_row_id"), count("*").alias("row_count")
    )
    return number_rows_across_blocks(
        partitioned_df, block_stats, group_cols, [_RANGE_ID], output_col
    ).drop(_RANGE_ID)


def _range_partitioned_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Order,
    values: Mapping[str, Column],
) -> DataFrame:
    partitioned_df = checkpoint(
        df.repartitionByRange(*group_cols, *order_by).withColumn(
            _RANGE_ID, spark_partition_id()
        )
    )
    block_key = [*group_cols, _RANGE_ID]
    block_sums = {name: col(f"_block_{name}") for name in values}
    # At most one group spans each partition boundary, so this is small enough to broadcast.
    spanning_blocks = (
        partitioned_df.groupBy(*block_key)
        .agg(*[F.sum(value).alias(f"_block_{name}") for name, value in values.items()])
        .withColumns(
            _window_sums(group_cols, [_RANGE_ID], {**block_sums, _RANGE_ID: lit(1)})
        )
        .filter(col(f"total_{_RANGE_ID}") > 1)
    )
    local_sums = _window_sums(block_key, order_by, values)
    sum_exprs = []
    for name, block_sum in block_sums.items():
        running_col = f"running_{name}"
        total_col = f"total_{name}"
        offset = coalesce(col(running_col) - block_sum, lit(0))
        sum_exprs.append((offset + local_sums[running_col]).alias(running_col))
        sum_exprs.append(coalesce(total_col, local_sums[total_col]).alias(total_col))
    return partitioned_df.join(broadcast(spanning_blocks), block_key, "left").select(
        *df.columns, *sum_exprs
    )
