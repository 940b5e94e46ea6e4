"""Exact maximum inner product search, using branch and bound on one ball tree per shard.

Candidate vectors are hash-partitioned into shards of bounded size. Each task builds the tree for
one shard and searches it with a block of queries. Shards are searched in rounds that grow
eightfold, and each query's current k-th score is passed to the next round as a threshold. Later
shards prune on that threshold and emit only better matches, so each query produces few rows
regardless of the shard count. Neither side is broadcast or collected.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from linkrank.llm.ball_tree import HIGHEST, LOWEST, BallTree, TopKResults
from linkrank.llm.plans import materialize, materialize_with_metrics
from linkrank.llm.tasks import map_batches
from linkrank.plans.lineage import release
from linkrank.plans.ordering import top_n_per_group

SHARD_COMPONENTS = 2**20

_ROUND_GROWTH_FACTOR = 8
_QUERY_BATCH_SIZE = 1024
_QUERIES_PER_BLOCK_RANGE = (128, 500_000)
_MATCHES_SCHEMA = "number BIGINT, query_id BIGINT, vec_id BIGINT, score BIGINT"


def quantise(embedding: Column | str, scale: int = 256) -> Column:
    """Quantise each component to ``floor(scale * x)``, or null if it is not a finite number."""

    def quantise_component(component: Column) -> Column:
        value = component.cast("double")
        return when(F.abs(value) < math.inf, floor(value * scale))

    return transform(embedding, quantise_component)


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    skip_own_id: bool = True,
    shard_components: int = SHARD_COMPONENTS,
) -> DataFrame:
    """Return each query's top ``k`` matches: ``query_id``, 1-based ``rank``, ``vec_id``, ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``; other columns are ignored. Ties are
    broken by the smaller id, and a query with fewer than ``k`` candidates returns all of them.
    Rows with a null id, vector or component are dropped. Duplicate rows are not deduplicated.
    Shorter vectors are zero-padded, and scores that overflow 64 bits are clamped.

    Args:
        skip_own_id: Whether to exclude candidates with the same id as the query.
        shard_components: Approximate total number of vector components per shard.
    """
    if k < 1:
        raise ValueError("k must be positive")
    indexed_queries, query_count, query_width = _index_vectors(queries)
    indexed_candidates, candidate_count, width = _index_vectors(candidates)
    width = max(width, query_width, 1)
    num_shards = max(1, math.ceil(candidate_count * width / shard_components))
    sharded = indexed_candidates.withColumn(
        "shard", pmod(xxhash64("number"), lit(num_shards))
    )
    search = partial(_search_tile, k, width, skip_own_id)
    cores = queries.sparkSession.sparkContext.defaultParallelism

    top_k = queries.sparkSession.createDataFrame(
        [], f"{_MATCHES_SCHEMA}, position INT"
    ).limit(0)
    shard_ids = range(1)
    while shard_ids:
        # Early rounds have few shards, so split the queries into blocks to keep all cores busy.
        min_size, max_size = _QUERIES_PER_BLOCK_RANGE
        num_blocks = max(
            1,
            min(cores // len(shard_ids), query_count // min_size),
            query_count // max_size,
        )
        thresholds = top_k.filter(col("position") == k).select(
            "number", col("score").alias("floor_score"), col("vec_id").alias("floor_id")
        )
        tiles = _build_tiles(
            sharded,
            indexed_queries.join(thresholds, "number", "left"),
            shard_ids,
            num_blocks,
        )
        matches = map_batches(tiles, search, _MATCHES_SCHEMA).unionByName(
            top_k.drop("position")
        )
        previous_top_k = top_k
        top_k = materialize(
            top_n_per_group(matches, ["number"], [desc("score"), "vec_id"], k)
        )
        release(previous_top_k)
        shard_ids = range(
            shard_ids.stop, min(num_shards, shard_ids.stop * _ROUND_GROWTH_FACTOR)
        )
    release(indexed_queries, indexed_candidates)
    return top_k.select("query_id", col("position").alias("rank"), "vec_id", "score")


def _index_vectors(df: DataFrame) -> tuple[DataFrame, int, int]:
    """Return the valid rows with a unique ``number``, their count and the maximum vector length."""
    indexed, metrics = materialize_with_metrics(
        df.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
        .filter(col("vec_id").isNotNull() & forall("vector", isnotnull))
        .withColumn("number", monotonically_increasing_id()),
        count=count("*"),
        width=F.max(size("vector")),
    )
    return indexed, metrics["count"], metrics["width"]


def _build_tiles(
    sharded: DataFrame, queries: DataFrame, shard_ids: range, num_blocks: int
) -> DataFrame:
    """Build one partition per (shard, query block) pair, with candidates sorted before queries."""
    candidate_rows = (
        sharded.filter(col("shard").between(shard_ids.start, shard_ids.stop - 1))
        .withColumn("block", explode(sequence(lit(0), lit(num_blocks - 1))))
        .drop("number")
    )
    query_rows = queries.withColumn(
        "block", pmod(xxhash64("number"), lit(num_blocks))
    ).withColumn(
        "shard", explode(sequence(lit(shard_ids.start), lit(shard_ids.stop - 1)))
    )
    tile_id = (col("shard") - shard_ids.start) * num_blocks + col("block")
    return (
        candidate_rows.unionByName(query_rows, allowMissingColumns=True)
        .repartitionById(len(shard_ids) * num_blocks, tile_id.cast("int"))
        .sortWithinPartitions(asc_nulls_first("number"))
        .drop("shard", "block")
    )


def _search_tile(
    k: int, width: int, skip_own_id: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    shard_batches, tree = [], None
    for batch in batches:
        candidate_count = batch["number"].null_count
        if candidate_count:
            shard_batches.append(batch[:candidate_count])
        for start in range(
            candidate_count, len(batch) if shard_batches else 0, _QUERY_BATCH_SIZE
        ):
            tree = tree or BallTree(
                *_to_ids_and_matrix(pa.concat_batches(shard_batches), width)
            )
            queries = batch.slice(start, _QUERY_BATCH_SIZE)
            ids, vectors = _to_ids_and_matrix(queries, width)
            thresholds = queries["floor_score"].fill_null(LOWEST).to_numpy()
            top_k = TopKResults(
                k, thresholds, queries["floor_id"].fill_null(HIGHEST).to_numpy()
            )
            tree.search(vectors, ids if skip_own_id else None, top_k)
            rows, cols = np.nonzero(top_k.is_found)
            yield pa.record_batch(
                {
                    "number": queries["number"].take(rows),
                    "query_id": ids[rows],
                    "vec_id": top_k.ids[rows, cols],
                    "score": top_k.scores[rows, cols],
                }
            )


def _to_ids_and_matrix(
    batch: pa.RecordBatch, width: int
) -> tuple[np.ndarray, np.ndarray]:
    matrix = np.zeros((len(batch), width), np.int64)
    has_value = np.arange(width) < batch["vector"].value_lengths().to_numpy()[:, None]
    matrix[has_value] = batch["vector"].flatten().to_numpy()
    return batch["vec_id"].to_numpy(), matrix
