"""Replay archived tables as the input files and change feeds they were captured from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit, percentile_approx, unix_micros

from linkrank.plans.lineage import new_scratch_path
from linkrank.sources.lines import write_lines
from linkrank.sources.tables import load_table

NUM_BATCHES = 3


def export_lines_to_text_files(spark: SparkSession, data_dir: str, table: str) -> str:
    """Write a table's ``line`` column as text to a new scratch directory and return its path."""
    folder = new_scratch_path(spark, table)
    add_text(load_table(spark, data_dir, table), folder)
    return folder


def add_text(lines: DataFrame, folder: str) -> None:
    """Append the ``line`` column to ``folder`` as text files."""
    write_lines(lines, col("line"), folder, mode="append")


def add_parquet(rows: DataFrame, folder: str) -> None:
    """Append ``rows`` to ``folder`` as Parquet files."""
    rows.write.mode("append").parquet(folder)


def split_by_file(lines: DataFrame, num_batches: int = NUM_BATCHES) -> list[DataFrame]:
    """Split a table of lines into ``num_batches`` batches, keeping each file in one batch."""
    return _split_into_ranges(lines, crc32("file_name"), num_batches)


def split_by_arrival_time(
    changes: DataFrame, num_batches: int = NUM_BATCHES
) -> list[DataFrame]:
    """Split a change feed into ``num_batches`` batches, ordered by ``received_at``."""
    return _split_into_ranges(changes, unix_micros("received_at"), num_batches)


def _split_into_ranges(
    rows: DataFrame, sort_key: Column, num_batches: int
) -> list[DataFrame]:
    """Split all rows into contiguous ``sort_key`` ranges of similar size."""
    quantiles = [i / num_batches for i in range(1, num_batches + 1)]
    upper_bounds = rows.select(percentile_approx(sort_key, quantiles)).first()[0] or []
    batch_index = sum(
        ((sort_key > bound).cast("int") for bound in upper_bounds[:-1]), lit(0)
    )
    return [rows.filter(batch_index == i) for i in range(num_batches)]
