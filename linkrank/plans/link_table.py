"""The join shared by all iterative jobs: send a message along each link, aggregate by target.

The links are shuffled once, by source, and cached. Each step's output is partitioned by target,
which is the partitioning the next step requires, so a step costs a single shuffle of partially
aggregated values. The links themselves are never reshuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, ExitStack, contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, when, xxhash64

from linkrank.plans.lineage import SHUFFLE_CLEANUP_CONF
from linkrank.plans.skew import SALT, HotKeys
from linkrank.session import temporary_settings

# Number of steps chained into one job. Bounds both plan depth and recomputation after a failure.
STEPS_PER_CHECKPOINT = 5
# Estimated size of an id and a few numeric columns in a join's hash table.
STATE_ROW_BYTES = 64

_MIN_TASK_ROWS = 20_000
_TARGET_TASK_ROWS = 2_000_000
_MAX_TASK_ROWS = 8_000_000
_MAX_MERGED_ROWS = 2_000_000
_MAX_TASK_STATE_BYTES = 128_000_000
_TASKS_PER_CORE = 4


@dataclass(frozen=True)
class LoopSize:
    """Estimated number of link rows and state rows processed by each step of a loop."""

    link_rows: int
    state_rows: int
    state_row_bytes: int = STATE_ROW_BYTES

    def partitions(self, cores: int) -> int:
        """Return the number of shuffle partitions for the loop.

        The number of shuffle blocks is quadratic in the partition count, so once all cores are
        busy, larger tasks are preferred over more tasks. Links are streamed through a task, but
        its state must fit in memory.
        """
        total_rows = self.link_rows + self.state_rows
        return max(
            2,
            min(cores, total_rows // _MIN_TASK_ROWS),
            cores * min(_TASKS_PER_CORE, total_rows // (cores * _TARGET_TASK_ROWS)),
            math.ceil(total_rows / _MAX_TASK_ROWS),
            math.ceil(self.state_rows * self.state_row_bytes / _MAX_TASK_STATE_BYTES),
        )

    def merge_slices(self, cores: int) -> int:
        """Return the number of slices needed for tasks to aggregate duplicate links in memory."""
        total_rows = self.link_rows + self.state_rows
        return max(1, math.ceil(total_rows / self.partitions(cores) / _MAX_MERGED_ROWS))


class LinkTable:
    """Cached links, partitioned for iterative message passing. Created by ``link_table``.

    Attributes:
        rows: One row per distinct ``src`` and ``dst``, with the summed link values. Every
            vertex also has a self-edge, flagged ``is_home``, whose values are null unless the
            vertex has a real self-loop. These rows keep unlinked vertices in a step's output and
            carry each vertex's own columns forward, which avoids a second join.
    """

    def __init__(self, rows: DataFrame, hot_sources: HotKeys) -> None:
        self.rows = rows
        self._every_salt = hot_sources.every_salt(["src"]) if hot_sources else None

    def along_links(self, state: DataFrame) -> DataFrame:
        """Join each link to the ``state`` rows whose ``id`` matches its source."""
        src_state = state.withColumnRenamed("id", "src")
        if self._every_salt is None:
            return self.rows.join(src_state.hint("shuffle_hash"), "src")
        src_state = src_state.withColumn(SALT, self._every_salt)
        return self.rows.join(src_state.hint("shuffle_hash"), ["src", SALT])

    def send(
        self,
        state: DataFrame,
        agg_exprs: Sequence[Column],
        senders: Column | None = None,
        steps: int = 1,
    ) -> DataFrame:
        """Compute the next state by applying ``agg_exprs`` to each ``id``'s incoming messages.

        The aggregates can reference the link values and the source's ``state`` columns. If a
        ``senders`` predicate is given, vertices that do not match it send only to themselves.
        Multiple ``steps`` are chained lazily.
        """
        target_id = col("dst").alias("id")
        for _ in range(steps):
            messages = self.along_links(state)
            if senders is not None:
                messages = messages.filter(col("is_home") | senders)
            state = messages.groupBy(target_id).agg(*agg_exprs)
        return state


def previous_value(col_name: str) -> Column:
    """Return a ``LinkTable.send`` aggregate for the target's own previous value of a column."""
    return F.max(when(col("is_home"), col(col_name)))


@contextmanager
def link_table(
    links: DataFrame,
    vertices: DataFrame,
    size: LoopSize,
    hot_sources: HotKeys,
    *,
    single_use: bool = False,
) -> Iterator[LinkTable]:
    """Cache ``links`` for the duration of a loop. Checkpoint any results needed afterwards.

    Args:
        links: ``src``, ``dst`` and numeric link values, which are summed over duplicate pairs.
        vertices: One row per vertex ``id``.
        hot_sources: Skewed sources whose links must be salted across several partitions.
        single_use: Skip aggregating duplicate pairs and caching, which do not pay off for a
            single step.
    """
    sum_exprs = [F.sum(c).alias(c) for c in links.columns if c not in ("src", "dst")]
    self_edges = vertices.select(col("id").alias("src"), col("id").alias("dst"))
    edges = links.unionByName(self_edges, allowMissingColumns=True)
    key_cols = ["src"]
    if hot_sources:
        # Only a hot source can have a hot pair, so only its duplicates are pre-aggregated.
        is_hot = hot_sources.holds(key_cols)
        hot_edges = edges.filter(is_hot).groupBy("src", "dst").agg(*sum_exprs)
        edges = edges.filter(~is_hot).unionByName(hot_edges)
        edges = edges.withColumn(SALT, hot_sources.one_salt(key_cols, ["dst"]))
        key_cols = ["src", SALT]
    is_self_edge = col("src") == col("dst")
    with _pin_loop_settings(links.sparkSession, size):
        if single_use:
            yield LinkTable(edges.withColumn("is_home", is_self_edge), hot_sources)
        else:
            num_slices = size.merge_slices(
                links.sparkSession.sparkContext.defaultParallelism
            )
            slices = [
                df.repartition(*key_cols).groupBy(*key_cols, "dst").agg(*sum_exprs)
                for df in _slice_links(edges, num_slices)
            ]
            with _cache_sequentially(
                [df.withColumn("is_home", is_self_edge) for df in slices]
            ) as cached_df:
                yield LinkTable(cached_df, hot_sources)


def _slice_links(links: DataFrame, num_slices: int) -> list[DataFrame]:
    if num_slices == 1:
        return [links]
    slice_id = pmod(xxhash64("src"), lit(num_slices))
    return [links.filter(slice_id == i) for i in range(num_slices)]


@contextmanager
def _cache_sequentially(parts: Sequence[DataFrame]) -> Iterator[DataFrame]:
    """Cache each of ``parts`` in a separate job and yield their union, preserving partitioning."""
    with ExitStack() as stack:
        for part in parts:
            stack.enter_context(cached(part))
            if len(parts) > 1:
                part.count()
        yield reduce(DataFrame.unionByName, parts)


class _SplitLinkTable(LinkTable):
    """A link table that stores hot sources separately. Created by ``split_link_table``."""

    def __init__(self, cold: LinkTable, hot: LinkTable, hot_sources: HotKeys) -> None:
        super().__init__(cold.rows.unionByName(hot.rows.drop(SALT)), HotKeys())
        self._cold = cold
        self._hot = hot
        self._is_hot = hot_sources.holds(["id"])

    def along_links(self, state: DataFrame) -> DataFrame:
        hot_messages = self._hot.along_links(state.filter(self._is_hot)).drop(SALT)
        return self._cold.along_links(state).unionByName(hot_messages)


@contextmanager
def split_link_table(
    links: DataFrame, vertices: DataFrame, size: LoopSize, hot_sources: HotKeys
) -> Iterator[LinkTable]:
    """Yield a ``link_table`` that salts and shuffles only the state rows of hot sources.

    The state is read twice, so use this in loops that materialize the state after every step.
    """
    if not hot_sources:
        with link_table(links, vertices, size, hot_sources) as table:
            yield table
        return
    is_hot_src = hot_sources.holds(["src"])
    is_hot_id = hot_sources.holds(["id"])
    with (
        link_table(
            links.filter(~is_hot_src), vertices.filter(~is_hot_id), size, HotKeys()
        ) as cold,
        link_table(
            links.filter(is_hot_src), vertices.filter(is_hot_id), size, hot_sources
        ) as hot,
    ):
        yield _SplitLinkTable(cold, hot, hot_sources)


def side_by_side(state: DataFrame, updates: DataFrame) -> DataFrame:
    """Add the columns of ``updates``, which covers a subset of the ids, to ``state``.

    Inputs already partitioned by ``id`` are not shuffled. A left join would be equivalent, but in
    a loop it squares Spark's size estimate at each step, until that takes minutes to compute.
    """
    combined = state.unionByName(updates, allowMissingColumns=True)
    agg_exprs = [F.max(c).alias(c) for c in combined.columns if c != "id"]
    return combined.groupBy("id").agg(*agg_exprs)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` in memory or on disk until the context exits. Lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _pin_loop_settings(
    spark: SparkSession, size: LoopSize
) -> AbstractContextManager[None]:
    """Pin the settings that determine a step's physical plan, and restore them after the loop.

    Every shuffle must match the partitioning of the cached links, so adaptive query execution
    would only add re-planning between steps. Omitting stage ids from generated class names lets
    all steps share one compiled class instead of each warming up a new one. Inferred null
    filters would prevent Spark from detecting that the inputs of a union are co-partitioned.
    """
    settings = {
        "spark.sql.shuffle.partitions": str(
            size.partitions(spark.sparkContext.defaultParallelism)
        ),
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.codegen.useIdInClassName": "false",
        "spark.sql.constraintPropagation.enabled": "false",
        "spark.sql.unionOutputPartitioning": "true",
        **SHUFFLE_CLEANUP_CONF,
    }
    return temporary_settings(spark, settings)
