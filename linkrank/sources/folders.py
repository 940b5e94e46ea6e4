"""Directory utilities for any Hadoop-compatible file system available to the session."""

from __future__ import annotations

from contextlib import closing
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

SUCCESS_MARKER = "_SUCCESS"

_JOB_OUTPUT_GLOB = f"{{{SUCCESS_MARKER},_temporary,part-*,bucket=*}}"


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _glob(spark: SparkSession, pattern: str) -> Any:
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return file_system.globStatus(hadoop_path) or []


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` contains a ``_SUCCESS`` marker."""
    file_system, marker = _resolve_hadoop_path(spark, f"{folder}/{SUCCESS_MARKER}")
    return file_system.exists(marker)


def list_completed_numbers(spark: SparkSession, parent: str, prefix: str) -> list[int]:
    """Return each ``n`` for which ``<parent>/<prefix><n>`` is complete, in ascending order."""
    markers = _glob(spark, f"{parent}/{prefix}*/{SUCCESS_MARKER}")
    suffixes = [
        marker.getPath().getParent().getName().removeprefix(prefix)
        for marker in markers
    ]
    return sorted(int(suffix) for suffix in suffixes if suffix.isdecimal())


def list_child_numbers(spark: SparkSession, parent: str, prefix: str) -> list[int]:
    """Return each ``n`` for which ``<parent>/<prefix><n>`` exists, in ascending order."""
    names = [child.getPath().getName() for child in _glob(spark, f"{parent}/{prefix}*")]
    return sorted(int(name.removeprefix(prefix)) for name in names)


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Create a marker directory with only a ``_SUCCESS`` file. Its name serves as metadata."""
    write_bytes(spark, f"{folder}/{SUCCESS_MARKER}", b"")


def list_part_files(spark: SparkSession, folder: str) -> list[str]:
    """Return the paths of the part files directly under ``folder``."""
    return [status.getPath().toString() for status in _glob(spark, f"{folder}/part-*")]


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, with its scheme and without a trailing slash."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString().rstrip("/")


def require_disjoint_paths(
    spark: SparkSession, source: str, *outputs: str | None
) -> None:
    """Raise ``ValueError`` if an output overlaps ``source``, as writing would modify the input."""
    source_prefix = qualify_path(spark, source) + "/"
    for output in filter(None, outputs):
        output_prefix = qualify_path(spark, output) + "/"
        if source_prefix.startswith(output_prefix) or output_prefix.startswith(
            source_prefix
        ):
            raise ValueError(f"output {output} overlaps input {source}")


def make_writer(df: DataFrame, folder: str, mode: str = "overwrite") -> DataFrameWriter:
    """Return a writer for ``folder`` that creates a ``_SUCCESS`` marker on commit.

    Only the output of an earlier job may be overwritten, so a mistyped path cannot delete
    unrelated files.
    """
    spark = df.sparkSession
    if mode == "overwrite":
        file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
        has_files = (
            file_system.exists(hadoop_path)
            and len(file_system.listStatus(hadoop_path)) > 0
        )
        if has_files and not _glob(spark, f"{folder}/{_JOB_OUTPUT_GLOB}"):
            raise FileExistsError(
                f"{folder} is not the output of a job and will not be replaced"
            )
    return df.write.mode(mode).option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    )


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(content)


class ScratchFolder:
    """A temporary directory under ``parent`` that is deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self._spark = spark
        self._root = f"{parent.rstrip('/')}/linkrank-{uuid4().hex}"
        self._handed_out: set[str] = set()
        file_system, hadoop_path = _resolve_hadoop_path(spark, self._root)
        file_system.mkdirs(hadoop_path)
        file_system.deleteOnExit(hadoop_path)

    def new_path(self, label: str) -> str:
        """Allocate a unique path inside the directory."""
        path = f"{self._root}/{label}-{uuid4().hex}"
        self._handed_out.add(path)
        return path

    def discard(self, path: str) -> None:
        """Recursively delete a path allocated by ``new_path``. Other paths raise ``KeyError``."""
        self._handed_out.remove(path)
        file_system, hadoop_path = _resolve_hadoop_path(self._spark, path)
        file_system.delete(hadoop_path, True)
