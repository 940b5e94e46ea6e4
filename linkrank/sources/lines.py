"""Read and write text files as DataFrames with one row per line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    when,
)

from linkrank.functions.text import split_tokens
from linkrank.plans.lineage import checkpoint
from linkrank.plans.ordering import ROW_ID, number_rows_across_blocks
from linkrank.sources import folders

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
# The low bits of monotonically_increasing_id, which hold the row index within a partition.
_ROW_INDEX_MASK = 2**33 - 1


def with_file_name(text_df: DataFrame) -> DataFrame:
    """Select ``file_name`` and ``line`` from a batch or streaming text source."""
    return text_df.select("_metadata.file_name", col("value").alias("line"))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file or directory as ``file_name`` and ``line`` rows."""
    return with_file_name(spark.read.text(path))


def read_numbered_lines(
    spark: SparkSession,
    path: str,
    *,
    across_files: bool = False,
    only: Column | None = None,
) -> DataFrame:
    """Read text as ``file_name``, 1-based ``line_no`` and ``line`` rows.

    Large files are still read in splits. Lines are numbered within each split and then offset
    by the line counts of the preceding splits, which avoids sorting the lines.

    Args:
        across_files: Number lines across all files, in name order, instead of per file.
        only: A predicate on ``line``. Non-matching lines are counted but not stored or returned.
    """
    split_keys = ["scope", "file_path", "file_block_start"]
    lines = spark.read.text(path).select(
        (lit("") if across_files else col("_metadata.file_path")).alias("scope"),
        "_metadata.file_path",
        "_metadata.file_block_start",
        "_metadata.file_name",
        col("value").alias("line"),
        monotonically_increasing_id().alias(ROW_ID),
        lit(1).alias("row_count"),
    )
    if only is not None:
        # Aggregate the non-matching lines of each split into one row with a null line.
        lines = lines.groupBy(
            *split_keys,
            "file_name",
            when(only, col(ROW_ID)).alias("wanted_id"),
            when(only, col("line")).alias("line"),
        ).agg(F.min(ROW_ID).alias(ROW_ID), count("*").alias("row_count"))
    lines = checkpoint(lines)
    splits = lines.groupBy(*split_keys).agg(
        F.min(ROW_ID).alias("first_row_id"), F.sum("row_count").alias("row_count")
    )
    matched = lines.filter(col("line").isNotNull())
    numbered = number_rows_across_blocks(
        matched, splits, split_keys[:1], split_keys[1:], "line_no"
    )
    return numbered.select("file_name", "line_no", "line")


def write_lines(
    df: DataFrame, line: Column, path: str, mode: str = "overwrite"
) -> None:
    """Write one line of UTF-8 text per row, without quoting or escaping."""
    # Readers strip a file's leading BOM, so prepend another if the first id starts with one.
    is_first_row = monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK) == 0
    bom = when(
        is_first_row & col("line").startswith(_BYTE_ORDER_MARK), _BYTE_ORDER_MARK
    )
    lines = df.select(line.alias("line")).select(concat_ws("", bom, "line"))
    folders.make_writer(lines, path, mode).text(path)


def with_tokens(lines: DataFrame) -> DataFrame:
    """Add a ``tokens`` column by tokenizing each ``line``."""
    return add_column_with_pushdown_barrier(lines, "tokens", split_tokens("line"))


def add_column_with_pushdown_barrier(
    df: DataFrame, name: str, value: Column
) -> DataFrame:
    """Add an expensive column through a single-row generator to block predicate pushdown.

    With a plain projection, the expression would be inlined into every filter pushed below it.
    """
    return df.withColumn(name, explode(array(value)))
