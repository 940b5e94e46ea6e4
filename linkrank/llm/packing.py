"""Pack documents into training sequences using best-fit bin packing with conflict constraints.

Each document is split into full-length pieces and a remainder. The pieces are hash-partitioned into
shards of bounded size, which spreads a dominant source or a large duplicate cluster evenly.
Each shard is packed best-fit decreasing: a piece goes into the non-conflicting bin with the least
remaining capacity that fits it. Only ids and lengths are shuffled, never texts.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    when,
    xxhash64,
)

from linkrank.llm.plans import materialize_with_metrics
from linkrank.llm.tasks import map_batches
from linkrank.plans.skew import HotKeys

PIECES_PER_SHARD = 20_000

_NO_BIN = 1


def pack_sequences(
    docs: DataFrame,
    capacity: int,
    per_source: int = 2,
    shard_pieces: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Assign every token of every document to a sequence of at most ``capacity`` tokens.

    A sequence contains at most one piece per ``cluster`` and ``per_source`` pieces per ``source``.

    Returns one row per piece: ``doc_id``, ``source``, ``cluster``, ``start`` (offset in the
    document), ``n_tokens``, ``sequence_id`` and ``position`` (offset in the sequence). Sequence ids
    are not consecutive.

    A null source or cluster never conflicts. A document with a null or non-positive length yields
    one empty piece with a null ``sequence_id``. Every row is treated as a document regardless of
    its id, and ties in piece length are broken by id. Extra columns are ignored.

    Args:
        docs: DataFrame with ``doc_id``, ``n_tokens``, ``source`` and ``cluster`` (duplicate group).
        shard_pieces: Approximate number of pieces per task. Larger values pack slightly tighter.
    """
    if min(capacity, per_source, shard_pieces) < 1:
        raise ValueError("capacity, per_source and shard_pieces must be positive")
    length = greatest(col("n_tokens").cast("long"), lit(0))
    starts = sequence(lit(0), greatest(col("length") - 1, lit(0)), lit(capacity))
    pieces, metrics = materialize_with_metrics(
        docs.select("doc_id", "source", "cluster", length.alias("length"))
        .withColumn("start", explode(starts))
        .withColumn("n_tokens", least(col("length") - col("start"), lit(capacity)))
        .withColumn("number", monotonically_increasing_id())
        .drop("length"),
        count=count("*"),
    )
    shards = max(1, math.ceil(metrics["count"] / shard_pieces))
    shard_keys = [col("doc_id"), col("start")]
    if hot_keys := HotKeys.find(pieces, ["doc_id"], metrics["count"]):
        shard_keys.append(when(hot_keys.holds(["doc_id"]), col("number")))
    sharded_pieces = pieces.withColumn(
        "shard", pmod(xxhash64(*shard_keys), lit(shards)).cast("int")
    )
    schema = (
        f"{pieces.drop('number').schema.toDDL()}, sequence_id BIGINT, position BIGINT"
    )
    pack_fn = partial(_pack_shard, capacity, per_source, shards)
    return map_batches(
        sharded_pieces.drop("number").repartitionById(shards, "shard"), pack_fn, schema
    )


@dataclass
class Bin:
    """A sequence being packed. ``conflicts`` is a bitmask of the sources and clusters it rejects."""

    number: int
    room: int
    conflicts: int = 0
    sources: Counter[int] = field(default_factory=Counter)


class OpenBins:
    """A segment tree of open bins, used to find the best-fitting bin without a conflict.

    Leaves are indexed by remaining capacity. Each node stores conflict bits common to all bins in
    its subtree, so a search can prune the whole subtree. A node without bins has all bits set.
    """

    def __init__(self, capacity: int) -> None:
        self._leaves = 1 << capacity.bit_length()
        self._common = [-1] * (2 * self._leaves)
        self._bins: dict[int, list[Bin]] = defaultdict(list)

    def add(self, open_bin: Bin) -> None:
        node = self._leaves + open_bin.room
        self._bins[node].append(open_bin)
        while node and self._common[node] & ~open_bin.conflicts:
            self._common[node] &= open_bin.conflicts
            node //= 2

    def take(self, size: int, conflict_mask: int) -> Bin | None:
        """Pop the fullest bin that fits ``size`` and has no conflict in ``conflict_mask``, if any."""
        return self._successor(1, 0, self._leaves, size, conflict_mask | _NO_BIN)

    def _successor(
        self, node: int, low: int, high: int, size: int, conflict_mask: int
    ) -> Bin | None:
        # Removing a bin leaves its ancestors' masks stale but safe; a failed search refreshes them.
        if high <= size or self._common[node] & conflict_mask:
            return None
        if node >= self._leaves:
            bins, common_conflicts = self._bins[node], -1
            for idx in reversed(range(len(bins))):
                if not bins[idx].conflicts & conflict_mask:
                    return bins.pop(idx)
                common_conflicts &= bins[idx].conflicts
            self._common[node] = common_conflicts
            return None
        mid = (low + high) // 2
        best_bin = self._successor(2 * node, low, mid, size, conflict_mask)
        best_bin = best_bin or self._successor(
            2 * node + 1, mid, high, size, conflict_mask
        )
        self._common[node] = self._common[2 * node] & self._common[2 * node + 1]
        return best_bin


def _pack_shard(
    capacity: int, per_source: int, shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if not (input_batches := list(batches)):
        return
    tie_breakers = [
        (name, "ascending") for name in ("doc_id", "start", "source", "cluster")
    ]
    pieces = pa.concat_batches(input_batches).sort_by(
        [("n_tokens", "descending"), *tie_breakers]
    )
    sizes = pieces["n_tokens"].to_numpy()
    source_bits = _assign_conflict_bits(pieces["source"], per_source, first=1)
    cluster_bits = _assign_conflict_bits(
        pieces["cluster"], 1, first=max(source_bits) + 1
    )

    open_bins, n_bins = OpenBins(capacity), 0
    bin_ids, positions = np.zeros((2, len(pieces)), np.int64)
    for row, size in enumerate(sizes[sizes > 0].tolist()):
        source_mask = 1 << source_bits[row] & ~_NO_BIN
        cluster_mask = 1 << cluster_bits[row] & ~_NO_BIN
        if not (best_bin := open_bins.take(size, source_mask | cluster_mask)):
            best_bin = Bin(n_bins, capacity)
            n_bins = n_bins + 1
        bin_ids[row], positions[row] = best_bin.number, capacity - best_bin.room
        best_bin.room -= size
        best_bin.sources[source_mask] += 1
        best_bin.conflicts |= cluster_mask | (
            source_mask if best_bin.sources[source_mask] == per_source else 0
        )
        if best_bin.room:
            open_bins.add(best_bin)

    sequence_ids = pa.array(
        bin_ids * shards + pieces["shard"].to_numpy(), mask=sizes == 0
    )
    packed_pieces = pieces.drop_columns("shard").append_column(
        "sequence_id", sequence_ids
    )
    yield packed_pieces.append_column("position", pa.array(positions, mask=sizes == 0))


def _assign_conflict_bits(values: pa.Array, max_count: int, first: int) -> list[int]:
    """Return the conflict bit index of each row.

    Each value that occurs more than ``max_count`` times gets its own index, starting at ``first``.
    Nulls and all other values get 0.
    """
    codes = values.dictionary_encode().indices.fill_null(-1).to_numpy() + 1
    can_conflict = np.bincount(codes) > max_count
    can_conflict[0] = False
    return np.where(can_conflict, np.cumsum(can_conflict) + first - 1, 0)[
        codes
    ].tolist()
