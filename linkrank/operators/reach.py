"""Frontier propagation: distances from trusted nodes, and iterative pruning of dead ends.

In each step, only the vertices updated by the previous step send messages. Propagation covers
most of a web graph in a few steps and then advances slowly along chains. If it has not converged
by then, it continues on the active subgraph, with shortcut edges that skip over chains. That
subgraph is pruned again whenever a quarter of its vertices have become inactive.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    floor,
    get,
    greatest,
    lit,
    pmod,
    when,
)

from linkrank.operators.graph import Graph
from linkrank.plans.chains import resolve_chains
from linkrank.plans.lineage import (
    checkpoint,
    checkpoint_with_metrics,
    release,
    stage,
    staging_scope,
)
from linkrank.plans.link_table import (
    STEPS_PER_CHECKPOINT,
    LinkTable,
    LoopSize,
    link_table,
    previous_value,
)
from linkrank.plans.ordering import with_position
from linkrank.plans.skew import HotKeys, skew_join

_CHECKPOINTS_BEFORE_SHORTCUTS = 3
_MIN_PRUNE_FRACTION = 0.25


@dataclass(frozen=True)
class _PropagationRules:
    """The rules for propagating state along the edges.

    Attributes:
        received: Builds a step's message aggregates from the link length: 1, or more for a
            shortcut.
        progress: The column whose minimum over the newly updated vertices is the *frontier*.
        is_ahead: Given the frontier, builds a predicate for the vertices that can still change.
        seeks_shortest: True to use the shortest path to a vertex, False to use the longest.
    """

    received: Callable[[Column], list[Column]]
    progress: str
    is_ahead: Callable[[int], Column]
    seeks_shortest: bool


def distances_from(graph: Graph, roots: DataFrame) -> DataFrame:
    """Return each vertex's ``id``, its ``nearest`` root and the ``distance`` from it in edges.

    Ties are broken by the smallest root id. Both columns are null for vertices that are
    unreachable from ``roots``.
    """
    numbered_roots = with_position(roots, ["id"], "root_number")
    # Pack both into distance * stride + root_number, so one min orders by distance, then by root.
    stride = roots.count() + 1
    reach = col("reach")

    def build_aggs(length: Column) -> list[Column]:
        min_reach = F.min(
            when(col("is_home"), reach).otherwise(reach + length * stride)
        )
        return [
            min_reach.alias("reach"),
            (~min_reach.eqNullSafe(previous_value("reach"))).alias("is_new"),
        ]

    state = graph.vertices.join(numbered_roots, "id", "left").select(
        "id",
        col("root_number").alias("reach"),
        col("root_number").isNotNull().alias("is_new"),
    )
    rules = _PropagationRules(
        build_aggs,
        "reach",
        lambda frontier: reach.isNull() | (reach > frontier + stride),
        True,
    )
    state = _propagate(graph.coded, graph.codes.encode(state), rules)
    distance = floor(reach / stride).cast("int").alias("distance")
    root_number = pmod(reach, lit(stride)).alias("root_number")
    distances = graph.codes.decode(state).select("id", distance, root_number)
    hot_keys = HotKeys.find(
        state.select(root_number), ["root_number"], graph.vertex_count
    )
    joined = skew_join(
        distances,
        numbered_roots.withColumnRenamed("id", "nearest"),
        ["root_number"],
        hot=hot_keys,
    )
    return joined.select("id", "distance", "nearest")


def prune_dead_ends(graph: Graph) -> DataFrame:
    """Iteratively remove vertices with no remaining outgoing edges until there are none left.

    Returns ``id``, ``removed_in_round`` (1-based, null for retained vertices) and
    ``remaining_out_degree``, the number of edges to retained vertices.
    """
    is_new = col("is_new")
    remaining = col("remaining")

    def build_aggs(length: Column) -> list[Column]:
        removed_count = coalesce(F.sum(when(is_new, col("copies"))), lit(0))
        latest_round = F.max(when(~col("is_home"), col("earliest_removal") + length))
        return [
            (previous_value("remaining") - removed_count).alias("remaining"),
            greatest(previous_value("earliest_removal"), latest_round).alias(
                "earliest_removal"
            ),
            (
                (removed_count > 0) & (removed_count == previous_value("remaining"))
            ).alias("is_new"),
        ]

    state = graph.coded.vertices.select(
        "id",
        col("out_degree").alias("remaining"),
        lit(1).cast("long").alias("earliest_removal"),
        (col("out_degree") == 0).alias("is_new"),
    )
    rules = _PropagationRules(
        build_aggs, "earliest_removal", lambda _: remaining > 0, seeks_shortest=False
    )
    state = _propagate(graph.coded.reversed(), state, rules)
    return graph.codes.decode(state).select(
        "id",
        when(remaining == 0, col("earliest_removal"))
        .cast("int")
        .alias("removed_in_round"),
        remaining.alias("remaining_out_degree"),
    )


def get_remaining_pairs(graph: Graph, pruning_result: DataFrame) -> DataFrame:
    """Return ``src``, ``dst`` and ``copies`` between the vertices retained by ``prune_dead_ends``."""
    # Any vertex that links to a retained vertex is also retained, so only the target needs checking.
    retained_ids = pruning_result.filter(col("removed_in_round").isNull()).select(
        col("id").alias("dst")
    )
    remaining_pairs = skew_join(
        graph.pairs, retained_ids, ["dst"], "semi", graph.hot_targets
    )
    return remaining_pairs.select("src", "dst", "copies")


@staging_scope()
def _propagate(graph: Graph, state: DataFrame, wave: _PropagationRules) -> DataFrame:
    """Propagate ``state`` along the edges until no vertex is marked ``is_new``."""
    with graph.forward_links() as table:
        for _ in range(_CHECKPOINTS_BEFORE_SHORTCUTS):
            state, frontier = _advance(table, state, wave, lit(1))
            if frontier is None:
                return state

    links = _with_shortcuts(
        _filter_active_links(graph.pairs, state, wave.is_ahead(frontier)), wave, graph
    )
    finalized_states = []
    while frontier is not None:
        is_active = wave.is_ahead(frontier) | col("is_new")
        finalized_states.append(checkpoint(state.filter(~is_active)))
        previous_links = links
        links = _filter_active_links(links, state, wave.is_ahead(frontier))
        release(previous_links)
        state = state.filter(is_active)
        size = LoopSize(links.count(), state.count())
        with link_table(
            links, state, size, HotKeys.find(links, ["src"], size.link_rows)
        ) as table:
            inactive_count = 0
            while inactive_count < _MIN_PRUNE_FRACTION * size.state_rows:
                state, frontier = _advance(table, state, wave, col("length"))
                if frontier is None:
                    break
                inactive_count = state.filter(
                    ~wave.is_ahead(frontier) & ~col("is_new")
                ).count()
    return reduce(DataFrame.unionByName, finalized_states, state)


def _advance(
    links: LinkTable, state: DataFrame, wave: _PropagationRules, length: Column
) -> tuple[DataFrame, int | None]:
    """Run to the next checkpoint and return the state and the frontier (None once converged)."""
    is_new = col("is_new")
    state = links.send(
        state, wave.received(length), senders=is_new, steps=STEPS_PER_CHECKPOINT
    )
    state, metrics = checkpoint_with_metrics(
        state, front=F.min(when(is_new, col(wave.progress)))
    )
    return state, metrics["front"]


def _filter_active_links(
    links: DataFrame, state: DataFrame, can_change: Column
) -> DataFrame:
    """Return the links that may still carry a message."""
    active_links = links
    for endpoint, is_active in (
        ("dst", can_change),
        ("src", can_change | col("is_new")),
    ):
        active_ids = state.filter(is_active).select(col("id").alias(endpoint))
        active_links = skew_join(
            active_links,
            active_ids,
            [endpoint],
            "semi",
            HotKeys.find(links, [endpoint]),
        )
    return stage(active_links)


def _with_shortcuts(
    pairs: DataFrame, wave: _PropagationRules, graph: Graph
) -> DataFrame:
    """Move each link's source to the head of the unique chain leading to it and add the path ``length``.

    A link has a unique predecessor if its source has exactly one in-neighbour. A shortest path never
    backtracks, so in that mode the link's own target is ignored, which also covers bidirectional chains.
    """
    src, dst, first, last = map(col, ("src", "dst", "first", "last"))
    source_stats = pairs.groupBy(dst.alias("vertex")).agg(
        count("*").alias("sources"), F.min(src).alias("first"), F.max(src).alias("last")
    )
    max_sources = 2 if wave.seeks_shortest else 1
    chain_candidates = source_stats.filter(
        col("sources") <= max_sources
    ).withColumnRenamed("vertex", "src")
    predecessor = (
        when(first == last, first).when(dst == last, first).when(dst == first, last)
    )
    pointers = (
        skew_join(pairs, chain_candidates, ["src"], "inner", graph.hot_sources)
        .filter(predecessor.isNotNull())
        .select(array(src, dst).alias("id"), array(predecessor, src).alias("target"))
    )
    chain_heads = resolve_chains(pointers).filter(~col("is_endless"))
    length = (F.min if wave.seeks_shortest else F.max)(coalesce("hops", lit(0)) + 1)
    return stage(
        pairs.withColumn("id", array(src, dst))
        .join(chain_heads, "id", "left")
        .groupBy(coalesce(get("target", 0), src).alias("src"), dst)
        .agg(F.sum("copies").alias("copies"), length.alias("length"))
    )
