"""Spark session configuration for iterative graph jobs."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Loops checkpoint every few iterations; let Spark delete checkpoints once unreferenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Jobs repeat the same few stages, so let them reuse cached, JIT-compiled generated code.
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of each column costs several JVM calls per expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a Spark session, or return the active one.

    The library works with any session; this one is tuned for speed. Leave ``master`` unset under
    ``spark-submit``. ``settings`` are applied on top of ``SESSION_SETTINGS``.
    """
    builder = SparkSession.builder.appName("linkrank")
    if master is not None:
        builder = builder.master(master)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply SQL ``settings`` inside the block, then restore the previous values."""
    previous_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            spark.conf.set(name, value)
