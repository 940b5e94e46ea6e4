"""Hot key detection, salted joins and row expansion for skewed data."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    concat_ws,
    desc,
    explode,
    expr,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    substring,
    when,
    xxhash64,
)

from linkrank.plans.lineage import stage_with_metrics

HOT_KEY_ROWS_KEY = "spark.linkrank.hotKeyRows"
BROADCAST_BYTES_KEY = "spark.linkrank.broadcastBytes"
DEFAULT_HOT_KEY_ROWS = 100_000
DEFAULT_BROADCAST_BYTES = 128 * 2**20

# The largest hot keys are tracked individually; the rest go into a hash table of bounded size.
MAX_HOT_KEYS = 2_000
MAX_TAIL_SLOTS = 2**20

SALT = "_salt"

_SAMPLED_ROWS_PER_HOT_KEY = 100
_BROADCAST_BYTES_PER_ROW = 64
_TAIL_SLOTS_PER_SALT = 8


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count above which a key is split across several tasks."""
    return int(spark.conf.get(HOT_KEY_ROWS_KEY, str(DEFAULT_HOT_KEY_ROWS)))


def can_broadcast(spark: SparkSession, size_in_bytes: int) -> bool:
    """Return whether a table of the given measured size is within the broadcast threshold."""
    return size_in_bytes <= int(
        spark.conf.get(BROADCAST_BYTES_KEY, str(DEFAULT_BROADCAST_BYTES))
    )


def _key_hash(key_cols: Sequence[str]) -> Column:
    # Cast to string so both sides of a join hash equally even if their integer widths differ.
    return xxhash64(*[col(c).cast("string") for c in key_cols])


@dataclass(frozen=True)
class HotKeys:
    """The set of keys with too many rows for a single task. Falsy when empty.

    Keys are stored as hashes, so an instance is independent of column names. A hash collision
    only causes a non-hot key to be salted.

    Attributes:
        salts: Maps the hash of each of the largest keys to its number of salt buckets.
        tail: A hash table for the remaining hot keys, with one byte per slot. A key whose slot
            holds ``b`` is split into ``2**b`` salt buckets; a single bucket means it is not hot.
    """

    salts: Mapping[int, int] = field(default_factory=dict)
    tail: bytes = b""

    def __bool__(self) -> bool:
        return bool(self.salts)

    @classmethod
    def from_sizes(
        cls, sizes_df: DataFrame, key_cols: Sequence[str], size: Column
    ) -> HotKeys:
        """Select all hot keys from a DataFrame with one row per key."""
        threshold = get_hot_key_threshold(sizes_df.sparkSession)
        num_salts = ceil(2 * size / threshold).alias("pieces")
        hot_df = sizes_df.filter(size > threshold).select(
            _key_hash(key_cols).alias("hash"), num_salts
        )
        top_keys = hot_df.orderBy(desc("pieces"), "hash").take(MAX_HOT_KEYS + 1)
        salts = dict(top_keys[:MAX_HOT_KEYS])
        if len(top_keys) <= MAX_HOT_KEYS:
            return cls(salts)
        return cls(
            salts, _build_tail_slots(hot_df.filter(~col("hash").isin(list(salts))))
        )

    @classmethod
    def weighed(cls, df: DataFrame, key_cols: Sequence[str], weight: Column) -> HotKeys:
        """Find the keys whose exact total ``weight`` exceeds the hot key threshold."""
        sizes_df = df.groupBy(*key_cols).agg(F.sum(weight).alias("_size"))
        return cls.from_sizes(sizes_df, key_cols, col("_size"))

    @classmethod
    def find(
        cls, df: DataFrame, key_cols: Sequence[str], row_count: int | None = None
    ) -> HotKeys:
        """Find the keys whose row count exceeds the hot key threshold.

        Counts are estimated from a sample, which affects the plan but never the result. Passing
        ``row_count`` skips the scan when the input is too small to contain a hot key.
        """
        threshold = get_hot_key_threshold(df.sparkSession)
        if row_count is not None and row_count <= threshold:
            return cls()
        fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / threshold)
        return cls.weighed(
            df.select(*key_cols).sample(fraction, seed=0), key_cols, lit(1 / fraction)
        )

    def holds(self, key_cols: Sequence[str]) -> Column:
        """Return a predicate that is true for rows with a hot key."""
        return self._is_listed(key_cols) | (self._tail_pieces(key_cols) > 1)

    def one_salt(self, key_cols: Sequence[str], salt_cols: Sequence[str]) -> Column:
        """Return a row's salt, hashed from ``salt_cols`` so it is stable across task retries."""
        return pmod(xxhash64(*salt_cols), self._pieces(key_cols))

    def every_salt(self, key_cols: Sequence[str]) -> Column:
        """Return a generator expression that replicates a row for every salt of its key."""
        return explode(sequence(lit(0), self._pieces(key_cols) - 1))

    def _pieces(self, key_cols: Sequence[str]) -> Column:
        entries = ", ".join(
            f"{key_hash}L, {num_salts}L" for key_hash, num_salts in self.salts.items()
        )
        top_key_salts = when(
            self._is_listed(key_cols), expr(f"map({entries})")[_key_hash(key_cols)]
        )
        return top_key_salts.otherwise(self._tail_pieces(key_cols))

    def _is_listed(self, key_cols: Sequence[str]) -> Column:
        return _key_hash(key_cols).isin(list(self.salts))

    def _tail_pieces(self, key_cols: Sequence[str]) -> Column:
        if not self.tail:
            return lit(1)
        slot = pmod(_key_hash(key_cols), lit(len(self.tail))).cast("int")
        salt_bits = F.ascii(substring(lit(self.tail), slot + 1, 1).cast("string"))
        return call_function("shiftleft", lit(1), salt_bits)


def _build_tail_slots(hot: DataFrame) -> bytes:
    """Build ``HotKeys.tail`` from each key's ``hash`` and desired salt count (``pieces``).

    A non-hot key that collides with a hot one is salted too, so several slots are allocated per
    salt bucket. If that would exceed ``MAX_TAIL_SLOTS``, keys get fewer, larger buckets instead.
    """
    desired_slots = _TAIL_SLOTS_PER_SALT * (hot.agg(F.sum("pieces")).first()[0] or 1)
    tail = bytearray(min(desired_slots, MAX_TAIL_SLOTS))
    slots_df = hot.groupBy(pmod("hash", lit(len(tail)))).agg(F.max("pieces"))
    for slot, num_salts in slots_df.collect():
        tail[slot] = max(1, math.ceil(math.log2(num_salts * len(tail) / desired_slots)))
    return bytes(tail)


def skew_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key_cols: Sequence[str],
    how: str = "left",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join ``df``, whose join keys may be skewed, to ``lookup_df``, which has one row per key.

    Rows with a hot key are salted by a hash of their non-floating-point columns. Identical rows
    get the same salt, so aggregate duplicates into a count first.

    Args:
        how: ``left``, ``inner``, ``semi`` or ``anti``.
        hot: The hot keys of ``df``, if already known or cheaper to compute upstream.
    """
    if how not in ("left", "inner", "semi", "anti"):
        raise ValueError(f"a lookup cannot be a {how} join")
    if hot is None:
        hot = HotKeys.find(df, key_cols)
    if not hot:
        return df.join(lookup_df, list(key_cols), how)
    # Floating-point sums can differ between task retries, which must not change a row's salt.
    salt_cols = [
        c for c, dtype in df.dtypes if "double" not in dtype and "float" not in dtype
    ]
    salted_df = df.withColumn(SALT, hot.one_salt(key_cols, salt_cols or key_cols))
    return salted_df.join(
        lookup_df.withColumn(SALT, hot.every_salt(key_cols)), [*key_cols, SALT], how
    ).drop(SALT)


def semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of ``df`` that match a row of ``keys_df`` on all of the latter's columns.

    The size of the keys is measured first. If they are small enough they are broadcast, and
    ``df`` is only scanned; otherwise both sides are shuffled.
    """
    keys_df, metrics = stage_with_metrics(
        keys_df.distinct(), bytes=estimate_broadcast_bytes(keys_df)
    )
    return semi_join_with_size(df, keys_df, metrics["bytes"])


def estimate_broadcast_bytes(keys_df: DataFrame) -> Column:
    """Return an aggregate expression that estimates the broadcast size of ``keys_df``."""
    row_bytes = octet_length(concat_ws("", *keys_df.columns)) + _BROADCAST_BYTES_PER_ROW
    return coalesce(F.sum(row_bytes), lit(0))


def semi_join_with_size(
    df: DataFrame, keys_df: DataFrame, size_in_bytes: int
) -> DataFrame:
    """Like ``semi_join``, for distinct, materialized keys whose broadcast size is known."""
    if can_broadcast(df.sparkSession, size_in_bytes):
        return df.join(broadcast(keys_df), keys_df.columns, "semi")
    return skew_join(df, keys_df, keys_df.columns, "semi")


def repeat_rows(df: DataFrame, count_col: str = "copies") -> DataFrame:
    """Expand each row into as many identical rows as ``count_col`` specifies.

    Large counts are split into chunks and repartitioned; other rows are not shuffled.
    ``df`` is read twice.
    """
    chunk_size = get_hot_key_threshold(df.sparkSession)
    count = col(count_col)
    data_cols = [c for c in df.columns if c != count_col]
    chunks_df = (
        df.filter(count > chunk_size)
        .withColumn("_start", explode(sequence(lit(0), count - 1, lit(chunk_size))))
        .repartition(
            df.sparkSession.sparkContext.defaultParallelism, *data_cols, "_start"
        )
        .select(
            *data_cols, least(count - col("_start"), lit(chunk_size)).alias(count_col)
        )
    )
    return (
        df.filter(count <= chunk_size)
        .unionByName(chunks_df)
        .select(*data_cols, explode(array_repeat(lit(0), count.cast("int"))))
        .select(*data_cols)
    )
