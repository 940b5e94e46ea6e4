"""Run vectorised code inside Spark tasks, in chunks small enough to bound memory usage."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from typing import TypeVar
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8

import linkrank
from linkrank.llm.arrays import lengths_to_offsets, iter_chunk_slices, run_offsets
from linkrank.llm.plans import text_or_empty
from linkrank.plans.lineage import new_scratch_path
from linkrank.sources import folders

Model = TypeVar("Model")

CHUNK_BYTES = 2**20

_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_shipping_lock = threading.Lock()


def sanitize_text(col_name: str = "text") -> Column:
    """Make text safe to decode in Python: nulls become empty and malformed UTF-8 becomes U+FFFD."""
    return make_valid_utf8(text_or_empty(col_name))


def make_arrow_udf(
    spark: SparkSession,
    func: Callable[[Model, pa.Array], pa.Array],
    model: Model,
    return_type: str,
    chunk_size: int = CHUNK_BYTES,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF over non-null texts, lists, or structs with one as their first field.

    ``model`` is broadcast, so its size must not depend on the data. ``func`` receives the model
    and about ``chunk_size`` bytes or list elements per call, and returns one value per row.
    """
    _ship_package_to_workers(spark)
    broadcast_model = spark.sparkContext.broadcast(model)

    def apply(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            for chunk in iter_chunk_slices(
                lengths_to_offsets(_value_lengths(column)), chunk_size
            ):
                yield func(broadcast_model.value, column[chunk])

    apply.__name__ = func.__name__
    return arrow_udf(apply, return_type)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, after shipping this package to the workers."""
    _ship_package_to_workers(df.sparkSession)
    return df.mapInArrow(lambda batches: func(batches), schema)


def map_chunks(
    df: DataFrame,
    payload_col: str,
    func: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
    chunk_size: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to batches of rows holding about ``chunk_size`` bytes of ``payload_col``."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunk_slices(
                lengths_to_offsets(_value_lengths(batch[payload_col])), chunk_size
            ):
                yield from func(batch[chunk])

    return map_batches(df, apply, schema)


def map_groups(
    df: DataFrame,
    key_cols: Sequence[str],
    payload_col: str,
    func: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
    num_partitions: int,
    chunk_size: int = 2 * CHUNK_BYTES,
) -> DataFrame:
    """Like ``map_chunks``, but chunks hold complete groups, sorted by the integer ``key_cols``.

    Unlike ``applyInArrow``, this passes thousands of small groups in a single call. The caller
    must first split large groups so that each fits in memory.
    """

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carryover = []
        for batch in batches:
            batch = pa.concat_batches([*carryover, batch])
            group_starts = run_offsets(*[batch[name].to_numpy() for name in key_cols])[
                :-1
            ]
            for chunk in iter_chunk_slices(
                lengths_to_offsets(_value_lengths(batch[payload_col]))[group_starts],
                chunk_size,
            ):
                yield from func(
                    batch[group_starts[chunk.start] : group_starts[chunk.stop]]
                )
            carryover = [batch[group_starts[-1] :]]
        for batch in carryover:
            yield from func(batch)

    return map_batches(
        df.repartition(num_partitions, *key_cols).sortWithinPartitions(*key_cols),
        apply,
        schema,
    )


def _value_lengths(column: pa.Array) -> np.ndarray:
    if pa.types.is_struct(column.type):
        return _value_lengths(column.field(0))
    length_func = (
        pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
    )
    return length_func(column).fill_null(0).to_numpy()


def _ship_package_to_workers(spark: SparkSession) -> None:
    """Ship this package to the Python workers once per context, so they need not install it."""
    with _shipping_lock:
        if spark.sparkContext in _shipped_contexts:
            return
        package_dir = Path(linkrank.__file__).parent
        # A package imported from an archive was submitted with the job, so the workers have it.
        if package_dir.is_dir():
            buffer = io.BytesIO()
            with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
                for module_path in sorted(package_dir.rglob("*.py")):
                    arcname = module_path.relative_to(package_dir.parent).as_posix()
                    archive.writestr(arcname, module_path.read_bytes())
            zip_path = f"{new_scratch_path(spark, 'library')}/linkrank-tasks.zip"
            folders.write_bytes(spark, zip_path, buffer.getvalue())
            spark.sparkContext.addPyFile(folders.qualify_path(spark, zip_path))
        _shipped_contexts.add(spark.sparkContext)
