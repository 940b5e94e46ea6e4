"""Durable intermediate results.

Everything is written to the shared folder set by ``spark.checkpoint.dir``, so losing an
executor causes a re-read rather than a job failure.
"""

from __future__ import annotations

import atexit
import re
import shutil
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from linkrank.sources import folders

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
# Make Spark delete a job's shuffle files when the job ends, not at a later garbage collection.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_SCRATCH_FOLDERS: dict[tuple[str, str], folders.ScratchFolder] = {}
_CLEANUP_CALLBACKS: WeakKeyDictionary[DataFrame, Callable[[], None]] = (
    WeakKeyDictionary()
)
_STAGING_SCOPE: ContextVar[list[DataFrame]] = ContextVar("staged tables")
_SHUFFLE_NODE_PATTERN = re.compile(
    r"^[ :+-]*(?:Join|Aggregate|Window|Sort) ", re.MULTILINE
)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors, configuring it if necessary.

    Only a local session may leave ``spark.checkpoint.dir`` unset; it gets a temporary folder.
    """
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or current_dir
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="linkrank-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if current_dir is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def _get_scratch_folder(spark: SparkSession) -> folders.ScratchFolder:
    """Get or create the scratch folder shared by all sessions of an application."""
    cache_key = spark.sparkContext.applicationId, ensure_checkpoint_dir(spark)
    if cache_key not in _SCRATCH_FOLDERS:
        _SCRATCH_FOLDERS.setdefault(
            cache_key, folders.ScratchFolder(spark, cache_key[1])
        )
    return _SCRATCH_FOLDERS[cache_key]


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return an unused path in the shared folder, which is deleted when the application ends."""
    return _get_scratch_folder(spark).new_path(label)


@contextmanager
def scratch_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a path like ``new_scratch_path`` and delete it when the block exits."""
    scratch = _get_scratch_folder(spark)
    path = scratch.new_path(label)
    try:
        yield path
    finally:
        scratch.discard(path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialise ``rows`` and truncate their lineage."""
    ensure_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``rows`` and also return aggregate ``metrics`` computed in the same pass."""
    observed, observation = _observe(rows, metrics)
    return checkpoint(observed), observation.get


def stage(rows: DataFrame) -> DataFrame:
    """Truncate lineage by writing ``rows`` to a Parquet table and reading it back.

    Prefer this to ``checkpoint`` for edge-sized data and for loops that self-join a result:
    the table is compact, columns can be pruned, and its size is known rather than estimated.
    """
    spark = rows.sparkSession
    scratch = _get_scratch_folder(spark)
    path = scratch.new_path("stage")
    rows.write.parquet(path)
    staged = spark.read.schema(rows.schema).parquet(path)
    _CLEANUP_CALLBACKS[staged] = partial(scratch.discard, path)
    _STAGING_SCOPE.get([]).append(staged)
    return staged


def stage_if_shuffled(rows: DataFrame) -> DataFrame:
    """Stage ``rows`` only if their plan needs a shuffle. A plain scan is cheaper to recompute."""
    plan = rows._jdf.queryExecution().analyzed().toString()
    return stage(rows) if _SHUFFLE_NODE_PATTERN.search(plan) else rows


def release(*tables: DataFrame) -> None:
    """Delete the files of staged tables that will not be read again. Other tables are ignored."""
    for table in tables:
        if cleanup := _CLEANUP_CALLBACKS.pop(table, None):
            cleanup()


@contextmanager
def staging_scope() -> Iterator[None]:
    """Release all tables staged in a block or decorated function when it exits.

    Its results must be persisted elsewhere before then.
    """
    tables: list[DataFrame] = []
    token = _STAGING_SCOPE.set(tables)
    try:
        yield
    finally:
        _STAGING_SCOPE.reset(token)
        release(*tables)


def stage_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Stage ``rows`` and also return aggregate ``metrics`` computed in the same pass."""
    observed, observation = _observe(rows, metrics)
    return stage(observed), observation.get


def _observe(
    rows: DataFrame, metrics: dict[str, Column]
) -> tuple[DataFrame, Observation]:
    # Metrics are collected in the job's final stage, where Spark counts a retried task only once.
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    return rows.observe(observation, *metric_cols), observation
