"""Exact deduplication using an extendible hash index on shared storage, with no Python UDFs.

Each text is keyed by its 64-bit hash. A directory maps the leading bits of a key to a bucket, and
doubles until no bucket exceeds its capacity. Each bucket is a key range owned by one task. That
task builds a collision chain per key, compares the texts byte for byte and writes the bucket's
file, so texts are shuffled once and a hash collision never merges distinct texts.

Splitting a bucket cannot spread out the duplicates of a single text. Such hot keys are salted
across overflow pages with different owners, and only the head rows of each page are merged.

Texts are compared as bytes, and null is treated as the empty string. Among duplicates, the row
with the largest ``doc_id`` is kept. Null ids sort lowest, and exactly one row is kept when both
id and text are equal. Other columns pass through unchanged, regardless of their names.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    dense_rank,
    desc_nulls_last,
    explode,
    first,
    lit,
    octet_length,
    pmod,
    row_number,
    sha2,
    shiftleft,
    shiftrightunsigned,
    spark_partition_id,
    when,
    xxhash64,
)

from linkrank.llm.plans import (
    TASK_BYTES,
    broadcast_if_small,
    shuffle_cleanup,
    materialize,
    materialize_with_metrics,
    compute_task_count,
    text_or_empty,
    row_struct,
)
from linkrank.plans.lineage import release, new_scratch_path

_MIN_BUCKET_BYTES = 2**18
_BYTES_PER_ROW = 64
# Keys that exceed this fraction of a bucket's capacity are salted across overflow pages.
_HEAVY_KEY_FRACTION = 1 / 4
# Only adversarial keys with a common prefix need more doublings; their task then spills to disk.
_MAX_DOUBLINGS = 6


@dataclass(frozen=True)
class HashIndex:
    """A persisted extendible hash index of a corpus.

    Attributes:
        directory: Maps each ``slot`` (the first ``global_depth`` bits of a key) to its ``bucket``
            and ``local_depth``, the number of leading bits shared by all keys in that bucket.
        entries: One row per document, with its ``owner``, ``key``, ``link`` (position in the key's
            collision chain) and ``doc_id``. The head at each position also stores the full ``row``.
    """

    directory: DataFrame
    global_depth: int
    entries: DataFrame

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        path: str | None = None,
        bucket_bytes: int = TASK_BYTES,
        key_bits: int = 64,
    ) -> HashIndex:
        """Build an index on the ``text`` column of ``docs``.

        Args:
            path: New output directory. Defaults to a scratch path with the application's lifetime.
            bucket_bytes: Maximum bucket capacity; smaller buckets are used to keep all tasks busy.
            key_bits: Hash width. Fewer bits cause more collisions but do not affect the result.
        """
        spark = docs.sparkSession
        path = path or new_scratch_path(spark, "hash-index")
        key = shiftleft(xxhash64(_row_text()), 64 - key_bits)
        keyed_df = docs.select(row_struct()).withColumn("key", key)
        size = F.sum(octet_length(_row_text()).cast("long") + _BYTES_PER_ROW).alias(
            "bytes"
        )
        key_sizes_df, metrics = materialize_with_metrics(
            keyed_df.groupBy("key").agg(size), bytes=F.sum("bytes")
        )
        num_tasks = compute_task_count(
            spark, metrics["bytes"], _MIN_BUCKET_BYTES, bucket_bytes
        )
        capacity = max(
            math.ceil(metrics["bytes"] / num_tasks),
            min(bucket_bytes, _MIN_BUCKET_BYTES),
        )

        is_heavy = col("bytes") > capacity * _HEAVY_KEY_FRACTION
        num_pages = ceil(col("bytes") / (capacity * _HEAVY_KEY_FRACTION)).alias("pages")
        page_counts_df = key_sizes_df.filter(is_heavy).select("key", num_pages)
        heavy_keys_df, heavy_metrics = materialize_with_metrics(
            page_counts_df, keys=count("*")
        )
        initial_depth = max(1, num_tasks.bit_length() - 1)
        grown_directory_df, depth = _grow_directory(
            key_sizes_df.filter(~is_heavy), capacity, initial_depth
        )
        directory_df = _write_and_reload(grown_directory_df, f"{path}/directory")
        bucketed_df = (
            keyed_df.withColumn("slot", _directory_slot(depth))
            .join(broadcast_if_small(directory_df, 2**depth), "slot")
            .join(
                broadcast_if_small(heavy_keys_df, heavy_metrics["keys"]), "key", "left"
            )
        )
        entries_df = _write_and_reload(
            _build_collision_chains(bucketed_df, 2**depth), f"{path}/buckets", "owner"
        )
        release(key_sizes_df, heavy_keys_df, grown_directory_df)
        return cls(directory_df, depth, entries_df)

    def groups(self) -> DataFrame:
        """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` per document."""
        join_keys = ["owner", "key", "link"]
        regular_df = self.entries.filter(~col("overflows")).withColumn(
            "kept", col("is_head")
        )
        overflow_df = (
            self.entries.filter("overflows")
            .select(*join_keys, "doc_id", "is_head", "text_sha256")
            .join(self._page_heads().drop("row"), join_keys)
            .withColumn("kept", col("is_head") & col("leads"))
        )
        columns = ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
        return regular_df.select(columns).unionByName(overflow_df.select(columns))

    def survivors(self) -> DataFrame:
        """Return the deduplicated documents with all their original columns."""
        regular_df = self.entries.filter(col("is_head") & ~col("overflows"))
        overflow_df = self._page_heads().filter("leads")
        return (
            regular_df.select("row")
            .unionByName(overflow_df.select("row"))
            .select("row.*")
        )

    def _page_heads(self) -> DataFrame:
        """Return the head rows of overflow pages, with per-text aggregates across all pages."""
        text_window = Window.partitionBy("key", _row_text()).orderBy(
            desc_nulls_last("doc_id"), "owner"
        )
        return self.entries.filter(col("overflows") & col("is_head")).select(
            *("owner", "key", "link", "row"),
            first("doc_id").over(text_window).alias("keep_id"),
            F.sum("group_size")
            .over(
                text_window.rowsBetween(
                    Window.unboundedPreceding, Window.unboundedFollowing
                )
            )
            .alias("group_size"),
            (row_number().over(text_window) == 1).alias("leads"),
        )


def find_exact_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Build a temporary index and return its ``HashIndex.groups``."""
    return HashIndex.build(docs).groups()


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return one document per distinct text."""
    return HashIndex.build(docs).survivors()


def _row_text() -> Column:
    return text_or_empty("row.text")


def _directory_slot(depth: int) -> Column:
    return shiftrightunsigned("key", 64 - depth)


def _grow_directory(
    key_sizes_df: DataFrame, capacity: int, depth: int
) -> tuple[DataFrame, int]:
    """Double a directory of ``depth`` bits until every bucket fits; return it and its final depth.

    Doubling replaces each slot with two child slots. If the bucket is over capacity, it is split
    and the second child gets a new bucket. Otherwise both children point to the existing bucket.
    """
    directory_df = key_sizes_df.sparkSession.range(2**depth).select(
        col("id").alias("slot"),
        col("id").alias("bucket"),
        lit(depth).alias("local_depth"),
    )
    for _ in range(_MAX_DOUBLINGS):
        # Buckets that span several slots are already known to fit, so checking per slot is enough.
        slot_sizes_df = key_sizes_df.groupBy(_directory_slot(depth).alias("slot")).agg(
            F.sum("bytes").alias("bytes")
        )
        oversized_df = slot_sizes_df.filter(col("bytes") > capacity)
        if oversized_df.isEmpty():
            break
        split_flag = col("bytes").isNotNull().cast("int")
        bit = col("bit")
        child_slots_df = directory_df.join(oversized_df, "slot", "left").withColumn(
            "bit", explode(lit([0, 1]).cast("array<long>"))
        )
        previous_df = directory_df
        directory_df = materialize(
            child_slots_df.select(
                (2 * col("slot") + bit).alias("slot"),
                (col("bucket") + split_flag * bit * 2**depth).alias("bucket"),
                (col("local_depth") + split_flag).alias("local_depth"),
            )
        )
        release(previous_df)
        depth += 1
    return directory_df, depth


def _build_collision_chains(bucketed_df: DataFrame, num_partitions: int) -> DataFrame:
    """Repartition documents by owner and assign each a position in its key's collision chain."""
    salt = pmod(xxhash64("row.doc_id", spark_partition_id()), col("pages"))
    owner = pmod(col("bucket") + coalesce(salt, lit(0)), lit(num_partitions))
    partitioned_df = bucketed_df.select(
        owner.cast("int").alias("owner"),
        "key",
        col("pages").isNotNull().alias("overflows"),
        "row",
    ).repartitionById(num_partitions, "owner")
    key_window = Window.partitionBy("owner", "key").orderBy("content")
    text_window = Window.partitionBy("owner", "key", "content").orderBy(
        desc_nulls_last("doc_id")
    )
    full_text_window = text_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        partitioned_df.withColumns(
            {"content": _row_text().cast("binary"), "doc_id": col("row.doc_id")}
        )
        .withColumns(
            {
                "is_head": row_number().over(text_window) == 1,
                "keep_id": F.max("doc_id").over(full_text_window),
                "group_size": count("*").over(full_text_window),
            }
        )
        .withColumn("link", dense_rank().over(key_window))
        .withColumn("text_sha256", sha2("content", 256))
        .withColumn("row", when(col("is_head"), col("row")))
        .drop("content")
    )


def _write_and_reload(df: DataFrame, path: str, *partition_columns: str) -> DataFrame:
    with shuffle_cleanup(df.sparkSession):
        df.write.partitionBy(*partition_columns).parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)
