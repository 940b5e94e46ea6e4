"""Connected components of the matching pairs within groups, without materializing the pairs.

Each task compares only pairs not yet known to be connected, and returns a spanning forest.
A group too large for one task is split into blocks and linked in three passes, where the unit of
work is a tile (a pair of blocks):

1. Assign each member to two random blocks. This connects dense clusters of similar members.
2. Compare members outside the group's main component with a few of its blocks. This picks up
   near-duplicates that match a common original but not each other.
3. Compare the remaining outside members with all others, block by block, so no edge is missed.

The first two passes are linear. The last costs the group size times the number of outside members,
so when there are many, a candidate filter first prunes comparisons that provably cannot match. It
runs once on all members and, if that is not enough, again on the large clusters only.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    max_by,
    octet_length,
    pmod,
    sequence,
    try_divide,
    when,
    xxhash64,
)

from linkrank.llm.arrays import offsets_to_segment_ids, concat_ranges, run_offsets
from linkrank.llm.minhash import PairPredicate
from linkrank.llm.plans import (
    TASK_BYTES,
    broadcast_if_small,
    materialize,
    materialize_with_metrics,
    compute_task_count,
)
from linkrank.llm.tasks import map_batches, map_groups
from linkrank.operators.components import weak_components
from linkrank.operators.graph import Graph
from linkrank.plans.lineage import release

CandidateFilter = Callable[[DataFrame], DataFrame]
"""Takes members with their ``label`` and materializes those that may match a different label.

Each output row has a nullable ``part``. Members of a group with the same ``part`` need no further
comparison with each other.
"""

_FOREST_SCHEMA = "node BIGINT, label BIGINT"
_TILE_KEYS = ["group", "first", "second"]
_PAIR_BATCH_SIZE = 2**17
_MIN_TASK_BYTES = 2**18
# After the first pass, an original and the near-duplicates compared with it fill about two blocks.
_PROBED_BLOCKS = 4


@dataclass(frozen=True)
class BlockingConfig:
    """Size limits that bound task memory. They affect the execution plan but never the result.

    Attributes:
        crowd_rows: Members per block in the first pass.
        tile_rows: Maximum members per block in the second and third passes.
        block_bytes: Payload bytes per block, so blocks of long texts hold fewer members.
        sieve_blocks: Apply the candidate filter before the last pass if a group has more than this
            many blocks outside its main component.
        task_links: Maximum edges to merge in a single task; larger graphs use label propagation.
    """

    crowd_rows: int = 128
    tile_rows: int = 1024
    block_bytes: int = 2 * 2**20
    sieve_blocks: int = 4
    task_links: int = 1_000_000


def connect_within_groups(
    members: DataFrame,
    payload_col: str,
    make_test: Callable[[pa.RecordBatch], PairPredicate],
    blocking: BlockingConfig,
    candidate_filter: CandidateFilter | None = None,
) -> DataFrame:
    """Return ``node`` and component ``label`` for nodes that match another member of their group.

    Args:
        members: Materialized DataFrame with ``group``, ``node`` and the columns the pair predicate
            needs. A node may belong to several groups.
        payload_col: Column used to estimate the size of a row.
        make_test: Builds the pair predicate for a batch of rows.
        candidate_filter: Prunes groups that would make the last pass expensive.
    """
    passes = _LinkingPasses(members, payload_col, make_test, blocking, candidate_filter)
    group_sizes_df, metrics = materialize_with_metrics(
        members.groupBy("group").agg(
            ceil(passes.crowds()).alias("blocks"), passes.bytes()
        ),
        large=count_if(col("blocks") > 1),
        bytes=F.sum("bytes"),
    )
    large_groups_df = broadcast_if_small(
        group_sizes_df.filter("blocks > 1").drop("bytes"), metrics["large"]
    )
    tiles_df = _build_initial_tiles(members.join(large_groups_df, "group", "left"))
    labels = _merge_forests(passes.forest(tiles_df, metrics["bytes"]), blocking)
    if metrics["large"]:
        for is_last in (False, True):
            labels = passes.link_outsiders(
                members.join(large_groups_df, "group", "semi"), labels, is_last
            )
    release(group_sizes_df)
    return labels


@dataclass(frozen=True)
class _LinkingPasses:
    members: DataFrame
    payload: str
    make_test: Callable[[pa.RecordBatch], PairPredicate]
    blocking: BlockingConfig
    sieve: CandidateFilter | None

    def bytes(self) -> Column:
        return F.sum(octet_length(self.payload).cast("long")).alias("bytes")

    def crowds(self) -> Column:
        return self._blocks(self.blocking.crowd_rows)

    def _blocks(self, rows: int) -> Column:
        """Return an aggregate for the fractional block count, at up to ``rows`` members per block."""
        block_fraction = octet_length(self.payload) / self.blocking.block_bytes
        # Even the longest texts must be compared, so size every block for at least two rows.
        return F.sum(least(greatest(block_fraction, lit(1 / rows)), lit(0.5)))

    def forest(self, tiles_df: DataFrame, size: float) -> DataFrame:
        """Compute each tile's spanning forest. ``size`` is the estimated total input in bytes."""
        num_tasks = compute_task_count(
            tiles_df.sparkSession, int(size), _MIN_TASK_BYTES, TASK_BYTES
        )
        tiles_df = tiles_df.select(
            *self.members.columns, "label", "block", "first", "second"
        )
        build_forests = partial(_build_tile_spanning_forests, self.make_test)
        return map_groups(
            tiles_df, _TILE_KEYS, self.payload, build_forests, _FOREST_SCHEMA, num_tasks
        )

    def link_outsiders(
        self, large: DataFrame, labels: DataFrame, is_last: bool
    ) -> DataFrame:
        """Run the second or last pass on the members of ``large`` groups; return updated labels."""
        label = coalesce("label", "node")
        labelled_df = large.join(labels, "node", "left").withColumns(
            {"label": label, "part": label}
        )
        filters = [self.sieve, self._sieve_crowds] if is_last and self.sieve else []
        return self._link_parts(labelled_df, labels, is_last, filters)

    def _sieve_crowds(self, members: DataFrame) -> DataFrame:
        """Filter large clusters only and materialize all ``members``; pruned ones share a null part.

        A few outliers can together contain all of a cluster's shingles, masking what distinguishes
        it from other clusters. They therefore bypass the filter and are still compared with all.
        """
        keyed_df = members.withColumn("crowd", xxhash64("group", "part"))
        large_clusters_df, metrics = materialize_with_metrics(
            keyed_df.groupBy("crowd")
            .agg(self.crowds().alias("blocks"))
            .filter("blocks > 1"),
            count=count("*"),
        )
        joined_df = keyed_df.join(
            broadcast_if_small(large_clusters_df, metrics["count"]), "crowd", "left"
        )
        in_large_cluster = col("blocks").isNotNull()
        candidates_df = self.sieve(
            joined_df.filter(in_large_cluster).select(members.columns)
        )
        result_df = materialize(
            joined_df.drop("part")
            .join(
                candidates_df.select("group", "node", "part"), ["group", "node"], "left"
            )
            .withColumn(
                "part", when(in_large_cluster, col("part")).otherwise(col("label"))
            )
            .select(members.columns)
        )
        release(large_clusters_df, candidates_df)
        return result_df

    def _link_parts(
        self,
        labelled_df: DataFrame,
        labels: DataFrame,
        is_last: bool,
        filters: Sequence[CandidateFilter],
    ) -> DataFrame:
        part_sizes_df = labelled_df.groupBy("group", "part").agg(
            self._blocks(self.blocking.tile_rows).alias("blocks"),
            self.crowds().alias("crowds"),
            self.bytes(),
        )
        # If the outside members fit in one block, the group is cheap enough to defer to the last pass.
        groups_df = _find_multi_part_groups(part_sizes_df).filter(
            lit(is_last) | (col("outer") > 1)
        )
        replication_factor = 2.0 * col("outer") if is_last else lit(2.0)
        is_costly = col("outer") > self.blocking.sieve_blocks
        pending_groups_df, metrics = materialize_with_metrics(
            groups_df,
            groups=count("*"),
            costly=count_if(is_costly),
            bytes=F.sum(replication_factor * col("bytes")),
        )
        joined_df = labelled_df.join(
            broadcast_if_small(pending_groups_df, metrics["groups"]), "group"
        )
        if filters and metrics["costly"]:
            filtered_df = filters[0](
                joined_df.filter(is_costly).select(labelled_df.columns)
            )
            remaining_df = (
                joined_df.filter(~is_costly)
                .select(labelled_df.columns)
                .unionByName(filtered_df)
            )
            labels = self._link_parts(remaining_df, labels, is_last, filters[1:])
            release(filtered_df)
        elif metrics["groups"]:
            forests_df = self.forest(_outer_tiles(joined_df, is_last), metrics["bytes"])
            previous_labels = labels
            labels = _merge_forests(labels.unionByName(forests_df), self.blocking)
            release(previous_labels)
        release(pending_groups_df)
        return labels


def _build_initial_tiles(members: DataFrame) -> DataFrame:
    """Put each small group in one block, and hash each member of a large group into two blocks."""
    num_blocks = col("blocks")
    hashed_blocks = [
        seed * num_blocks + pmod(xxhash64("group", "node", lit(seed)), num_blocks)
        for seed in (0, 1)
    ]
    block_ids = when(num_blocks.isNull(), array(lit(0).cast("long"))).otherwise(
        array(*hashed_blocks)
    )
    return members.withColumn("block", explode(block_ids)).withColumns(
        {"label": col("node"), "first": col("block"), "second": col("block")}
    )


def _find_multi_part_groups(part_sizes_df: DataFrame) -> DataFrame:
    """Return groups with several parts, with the ``main`` part and block counts in and outside it."""
    outer_blocks = F.sum("blocks") - F.max("blocks")
    # A small outer side is cheap to replicate, so split the main component further for parallelism.
    inner_blocks = least(
        F.max("crowds"), try_divide(F.max("blocks"), least(outer_blocks, lit(1)))
    )
    return (
        part_sizes_df.groupBy("group")
        .agg(
            count("*").alias("parts"),
            max_by("part", "blocks").alias("main"),
            ceil(inner_blocks).alias("inner"),
            greatest(ceil(outer_blocks), lit(1)).alias("outer"),
            F.sum("bytes").alias("bytes"),
        )
        .filter("parts > 1")
    )


def _outer_tiles(members: DataFrame, is_last: bool) -> DataFrame:
    """Pair each block outside the main part with all blocks if ``is_last``, else a few inner ones."""
    num_inner = col("inner")
    num_outer = col("outer")
    member_hash = xxhash64("group", "node")
    is_inner = col("part").eqNullSafe(col("main"))
    block = when(is_inner, num_outer + pmod(member_hash, num_inner)).otherwise(
        pmod(member_hash, num_outer)
    )
    first_block = lit(0) if is_last else num_outer
    last_block = (
        num_outer
        + (num_inner if is_last else least(num_inner, lit(_PROBED_BLOCKS)))
        - 1
    )
    paired_blocks = when(is_inner, sequence(lit(0), num_outer - 1)).otherwise(
        sequence(first_block, last_block)
    )
    return (
        members.withColumn("block", block)
        .filter(col("block") <= last_block)
        .withColumn("other", explode(paired_blocks))
        .withColumns(
            {"first": least("block", "other"), "second": greatest("block", "other")}
        )
    )


def _build_tile_spanning_forests(
    make_test: Callable[[pa.RecordBatch], PairPredicate], rows: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Yield a spanning forest of the matches between each tile's ``first`` and ``second`` block.

    Each row of the first block scans the second block cyclically. All rows advance together in
    batches of increasing size, and a tile stops early once all its rows are connected.
    """
    predicate = make_test(rows)
    group, first, second, block = (
        rows[name].to_numpy() for name in (*_TILE_KEYS, "block")
    )
    labels, label_indices = np.unique(rows["label"].to_numpy(), return_inverse=True)
    parents = np.arange(len(labels))
    tile_offsets = run_offsets(group, first, second)
    probe_rows = np.flatnonzero(block == first)
    target_rows = np.flatnonzero(block == second)
    tile_ids = offsets_to_segment_ids(tile_offsets)[probe_rows]
    target_offsets = np.searchsorted(target_rows, tile_offsets)
    target_starts = target_offsets[tile_ids]
    target_sizes = np.diff(target_offsets)[tile_ids]
    scan_starts = probe_rows - tile_offsets[tile_ids]
    max_steps = np.where((first == second)[probe_rows], target_sizes // 2, target_sizes)
    steps_done, roots = 0, label_indices
    while len(active := np.flatnonzero(max_steps > steps_done)):
        stride = max(1, min(steps_done, _PAIR_BATCH_SIZE // len(active)))
        counts = np.minimum(max_steps[active] - steps_done, stride)
        probe_indices = np.repeat(active, counts)
        positions = (
            scan_starts[probe_indices] + concat_ranges(steps_done + 1, counts)
        ) % target_sizes[probe_indices]
        left = probe_rows[probe_indices]
        right = target_rows[target_starts[probe_indices] + positions]
        unconnected = np.flatnonzero(roots[left] != roots[right])
        matched = unconnected[predicate(left[unconnected], right[unconnected])]
        parents = _union_edges(
            parents, label_indices[left[matched]], label_indices[right[matched]]
        )
        roots = parents[label_indices]
        is_connected = np.minimum.reduceat(
            roots, tile_offsets[:-1]
        ) == np.maximum.reduceat(roots, tile_offsets[:-1])
        max_steps[is_connected[tile_ids]] = 0
        steps_done += stride
    non_roots = np.flatnonzero(parents != np.arange(len(labels)))
    yield pa.record_batch(
        {"node": labels[non_roots], "label": labels[parents[non_roots]]}
    )


def _merge_forests(forests_df: DataFrame, blocking: BlockingConfig) -> DataFrame:
    """Merge overlapping forests, labelling each node with the smallest node in its component."""
    edges_df, metrics = materialize_with_metrics(
        forests_df.distinct(), count=count("*")
    )
    if metrics["count"] <= blocking.task_links:
        labels = materialize(
            map_batches(edges_df.coalesce(1), _union_find_batches, _FOREST_SCHEMA)
        )
    else:
        graph_edges_df = edges_df.toDF("src", "dst").withColumn(
            "copies", lit(1).cast("long")
        )
        components_df = weak_components(Graph.from_link_rows(graph_edges_df))
        labels = materialize(
            components_df.select("id", "component").toDF("node", "label")
        )
    release(edges_df)
    return labels


def _union_find_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if endpoints := [np.stack([batch["node"], batch["label"]]) for batch in batches]:
        nodes, node_indices = np.unique(np.hstack(endpoints), return_inverse=True)
        parents = _union_edges(np.arange(len(nodes)), *node_indices.reshape(2, -1))
        yield pa.record_batch({"node": nodes, "label": nodes[parents]})


def _union_edges(
    parents: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Add edges to a path-compressed union-find forest, where every node points to its root."""
    while len(left):
        left, right = parents[left], parents[right]
        left, right = left[left != right], right[left != right]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
    return parents
