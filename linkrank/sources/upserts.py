"""A bucketed Parquet table where each batch reads and writes only the affected buckets."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from itertools import count, takewhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import collect_set, floor, lit, max_by, unix_micros
from pyspark.sql.types import StructType

from linkrank.functions.instants import MICROS_PER_HOUR
from linkrank.plans.lineage import stage_with_metrics
from linkrank.plans.skew import estimate_broadcast_bytes, semi_join_with_size
from linkrank.sources import buckets, folders

_VERSION = "_version"
_BASE_VERSION = -1


class _Segment(NamedTuple):
    """A directory of changes to one bucket: a single version at level 0, compacted above that."""

    level: int
    version: int
    folder: str


@dataclass(frozen=True)
class UpsertTable:
    """A versioned merge-on-read table that returns the latest row for each key.

    Each version is an immutable directory that becomes visible only once committed. Readers
    never see a partial version, a failed write leaves the table unchanged, and writing the same
    version again is a no-op. Only one writer at a time is supported. ::

        base/bucket=3/                    the initial rows, if any; never rewritten
        changes/version=7/bucket=3/       the rows inserted or updated by version 7
        rollups-1/version=15/bucket=3/    a compaction of several versions, up to 15
        rollups-2/version=90/bucket=3/    a compaction of several level-1 segments, and so on

    Each bucket is compacted independently once it has enough segments at one level, so a row is
    rewritten a logarithmic number of times. This class never deletes files. Segments superseded
    by a compaction are no longer read.

    Attributes:
        schema: The table schema as a DDL string.
        key: The primary key columns. They must not be null.
        bucket_by: The key columns used for hash bucketing. Defaults to the full key.
        by_day: A timestamp key column to bucket by UTC day instead of by hash.
        expected_rows: Row estimate for choosing the bucket count. The initial row count is used
            if it is larger.
        rollup_every: The number of segments at one level that triggers compaction.
    """

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str]
    bucket_by: Sequence[str] = ()
    by_day: str | None = None
    expected_rows: int = 0
    rollup_every: int = 8
    _listings: dict[str, dict[int, str]] = field(
        default_factory=dict, init=False, repr=False
    )

    def __post_init__(self) -> None:
        if self.rollup_every < 2:
            raise ValueError("a rollup must merge at least two folders")

    def load(self, df: DataFrame) -> None:
        """Write the initial rows, unless they are already loaded."""
        if not folders.is_complete(self.spark, self._base_path):
            self._write(self._versioned(df, _BASE_VERSION), self._base_path, df.count())

    def upsert(self, version: int, df: DataFrame) -> DataFrame:
        """Upsert ``df`` (one row per key) as ``version`` and return that version's stored rows.

        Raises:
            ValueError: If a higher version is already committed and this one is not.
        """
        committed = self._versions(0)
        path = self._path(0, version)
        if version not in committed:
            if committed and version < committed[-1]:
                raise ValueError(
                    f"version {version} comes after version {committed[-1]}"
                )
            self._write(self._versioned(df, version), path)
            self._roll_up(version)
        return self._scan(self._listing(path).values()).drop(_VERSION)

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        changes = self._scan(
            seg.folder for segments in self._runs().values() for seg in segments
        )
        unchanged = self._scan(self._base().values()).join(
            changes, list(self.key), "anti"
        )
        return self._conform(unchanged).unionByName(
            self._conform(self._newest(changes))
        )

    def rows_for(self, keys: DataFrame) -> DataFrame:
        """Look up the latest rows for ``keys``, which holds the full key or the bucket columns."""
        keys, metrics = stage_with_metrics(
            keys.distinct(),
            bytes=estimate_broadcast_bytes(keys),
            buckets=collect_set(self._bucket()),
        )
        base = self._base()
        segments = self._runs()
        bucket_ids = metrics["buckets"]
        paths = [base[bucket] for bucket in bucket_ids if bucket in base]
        paths += [seg.folder for bucket in bucket_ids for seg in segments[bucket]]
        matched = semi_join_with_size(self._scan(paths), keys, metrics["bytes"])
        return self._conform(self._newest(matched))

    def _roll_up(self, version: int) -> None:
        for level in count():
            groups = [
                [s.folder for s in segs if s.level == level]
                for segs in self._runs().values()
            ]
            to_compact = [
                path
                for group in groups
                if len(group) >= self.rollup_every
                for path in group
            ]
            if not to_compact:
                return
            self._write(
                self._newest(self._scan(to_compact)), self._path(level + 1, version)
            )

    def _runs(self) -> dict[int, list[_Segment]]:
        """Return each bucket's segments that have not been superseded by a compaction."""
        segments = defaultdict(list)
        levels = enumerate(takewhile(bool, map(self._versions, count())))
        for level, versions in reversed(list(levels)):
            for version in versions:
                for bucket, folder in self._listing(self._path(level, version)).items():
                    if not segments[bucket] or segments[bucket][-1].version < version:
                        segments[bucket].append(_Segment(level, version, folder))
        return segments

    def _bucket(self) -> Column:
        if self.by_day:
            return floor(unix_micros(self.by_day) / (24 * MICROS_PER_HOUR))
        return buckets.hash_bucket(
            self.bucket_by or self.key, self._bucket_count() or 1
        )

    def _bucket_count(self) -> int | None:
        return min(
            folders.list_completed_numbers(self.spark, self.path, "buckets="),
            default=None,
        )

    def _write(self, df: DataFrame, path: str, row_count: int = 0) -> None:
        if not self.by_day and not self._bucket_count():
            num_buckets = buckets.choose_bucket_count(
                self.spark, max(row_count, self.expected_rows)
            )
            folders.mark_complete(self.spark, f"{self.path}/buckets={num_buckets}")
        buckets.write_buckets(df, path, self._bucket(), self.key)

    def _newest(self, df: DataFrame) -> DataFrame:
        value_cols = [name for name in df.columns if name not in self.key]
        return df.groupBy(*self.key).agg(
            *[max_by(c, _VERSION).alias(c) for c in value_cols]
        )

    def _scan(self, paths: Iterable[str]) -> DataFrame:
        return buckets.read_bucket_folders(
            self.spark, list(paths), f"{self.schema}, {_VERSION} BIGINT"
        )

    def _conform(self, df: DataFrame) -> DataFrame:
        return df.to(StructType.fromDDL(self.schema))

    def _versioned(self, df: DataFrame, version: int) -> DataFrame:
        return self._conform(df).withColumn(_VERSION, lit(version).cast("long"))

    def _base(self) -> dict[int, str]:
        is_loaded = folders.is_complete(self.spark, self._base_path)
        return self._listing(self._base_path) if is_loaded else {}

    def _listing(self, path: str) -> dict[int, str]:
        """List the buckets of a committed directory, cached because it is immutable."""
        if path not in self._listings:
            self._listings[path] = buckets.list_bucket_folders(self.spark, path)
        return self._listings[path]

    def _versions(self, level: int) -> list[int]:
        return folders.list_completed_numbers(
            self.spark, self._level_path(level), "version="
        )

    @property
    def _base_path(self) -> str:
        return f"{self.path}/base"

    def _level_path(self, level: int) -> str:
        return f"{self.path}/rollups-{level}" if level else f"{self.path}/changes"

    def _path(self, level: int, version: int) -> str:
        return f"{self._level_path(level)}/version={version}"
