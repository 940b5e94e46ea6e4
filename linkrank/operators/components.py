"""Weakly and strongly connected components.

Both algorithms propagate random 64-bit labels rather than ids. Integers are cheaper to compare
and shuffle, and random labels are not ordered along long paths, which keeps the number of steps
logarithmic. Each component's id, its smallest vertex id, is assigned only at the end.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from linkrank.operators.graph import Graph
from linkrank.operators.reach import prune_dead_ends, get_remaining_pairs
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
    previous_value,
    side_by_side,
)
from linkrank.plans.skew import HotKeys, skew_join

# Labels still changing after this many steps are on long paths, so switch to pointer jumping.
# Later passes switch sooner, as their graphs are small enough for pointer jumping to be cheap.
_STEPS_BEFORE_POINTER_JUMPING = 15
_MIN_LABEL = -(2**63)


@staging_scope()
def weak_components(graph: Graph) -> DataFrame:
    """Return ``id``, ``component`` and ``component_size`` per vertex, ignoring edge direction."""
    labels = checkpoint(
        graph.codes.decode(_label_weak_components(graph.coded, _random_label()))
    )
    return _join_on_label(labels, _summarise_components(labels), graph).drop("label")


@staging_scope()
def strong_components(graph: Graph) -> DataFrame:
    """Return ``id``, ``component``, ``component_size`` and ``is_trap`` per vertex.

    Vertices in a component are mutually reachable. A trap (rank sink) is a component with internal
    edges but no outgoing ones, so it retains all the rank that flows into it.
    """
    labels = _label_strong_components(graph.coded)
    targets = labels.withColumnRenamed("id", "dst")
    target_label_range = (
        skew_join(graph.coded.pairs, targets, ["dst"], "inner", graph.coded.hot_targets)
        .groupBy(col("src").alias("id"))
        .agg(F.min("label").alias("lowest"), F.max("label").alias("highest"))
    )
    label = col("label")
    is_internal = label.eqNullSafe(col("lowest")) & label.eqNullSafe(col("highest"))
    members = labels.join(target_label_range, "id", "left").select(
        "id", label, is_internal.alias("stays")
    )
    members = checkpoint(graph.codes.decode(members))
    components = _summarise_components(members, bool_and("stays").alias("is_trap"))
    return _join_on_label(members, components, graph).drop("label", "stays")


def _random_label() -> Column:
    # xxhash64 maps distinct 64-bit integers to distinct values, so no two labels collide.
    return xxhash64(monotonically_increasing_id())


def _summarise_components(members: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate members by ``label`` into the component id, its size and any ``extra_aggs``."""
    size = count("*").alias("component_size")
    return members.groupBy("label").agg(
        F.min("id").alias("component"), size, *extra_aggs
    )


def _join_on_label(labels: DataFrame, table: DataFrame, graph: Graph) -> DataFrame:
    """Look up each vertex's ``label`` in ``table``. The giant component's label is a hot key."""
    return skew_join(
        labels,
        table,
        ["label"],
        hot=HotKeys.find(labels, ["label"], graph.vertex_count),
    )


def _label_weak_components(graph: Graph, start: Column) -> DataFrame:
    """Return ``id`` and ``label``, with one label per weakly connected component.

    Each vertex takes the minimum label within a few hops. Vertices with the same label are then
    contracted, and the much smaller graph is solved recursively. The recursion reuses the current
    labels, because new ones could collide with the label of a component that has converged.
    """
    aggs = [
        F.min("label").alias("label"),
        (F.min("label") < previous_value("label")).alias("moved"),
    ]
    labels = graph.vertices.select("id", start.alias("label"))
    with graph.two_way_links() as links:
        labels = links.send(labels, aggs, steps=STEPS_PER_CHECKPOINT)
        labels, metrics = checkpoint_with_metrics(labels, moved=count_if("moved"))
        labels = labels.drop("moved")
        if not metrics["moved"]:
            return labels
        # Each link is stored once per endpoint, so grouping by the pair yields both labels.
        cross_label_edges = stage(
            links.along_links(labels)
            .filter(~col("is_home"))
            .groupBy(least("src", "dst"), greatest("src", "dst"))
            .agg(F.min("label").alias("src"), F.max("label").alias("dst"))
            .filter(col("src") != col("dst"))
            .select("src", "dst", lit(1).cast("long").alias("copies"))
            .distinct()
        )
    contracted = Graph.from_link_rows(cross_label_edges)
    if not contracted.vertex_count:
        return labels
    label_mapping = _label_weak_components(contracted, col("id")).toDF(
        "label", "merged"
    )
    relabelled = _join_on_label(labels, label_mapping, graph)
    return checkpoint(
        relabelled.select("id", coalesce("merged", "label").alias("label"))
    )


def _label_strong_components(graph: Graph) -> DataFrame:
    """Return ``id`` and ``label``, with one label per strongly connected component.

    Each pass finds the minimum label upstream and downstream of every vertex. If the two match,
    the vertex belongs to that label's component. An edge whose endpoints have different label
    pairs cannot be inside a component, so the next pass runs on a much smaller graph.
    """
    # The best-connected vertex is most likely in the giant component, so it gets the minimum label.
    pivot = graph.vertices.agg(max_by("id", least("in_degree", "out_degree"))).first()[
        0
    ]
    label = when(col("id") == lit(pivot), _MIN_LABEL).otherwise(_random_label())
    labelled = graph.vertices.withColumn("label", label)
    labels_match = col("upstream") == col("downstream")
    is_resolved = labels_match | (least("in_degree", "out_degree") == 0)
    final_label = when(labels_match, col("upstream")).otherwise(col("label"))
    resolved_dfs = []
    steps_before_jumping = _STEPS_BEFORE_POINTER_JUMPING
    while True:
        with graph.two_way_links(split=True) as links:
            state, steps = _propagate_labels_both_ways(
                links, labelled, graph, steps_before_jumping
            )
            resolved_dfs.append(
                state.filter(is_resolved).select("id", final_label.alias("label"))
            )
            unresolved = state.filter(~is_resolved)
            if unresolved.isEmpty():
                return reduce(DataFrame.unionByName, resolved_dfs)
            remaining_links = stage(_get_unresolved_links(links, unresolved, graph))
        graph = _build_labelled_graph(remaining_links)
        if steps > _STEPS_BEFORE_POINTER_JUMPING + STEPS_PER_CHECKPOINT:
            # A pass only splits a long chain into segments; dead-end pruning removes them at once.
            singletons, graph = _trim_acyclic_vertices(graph)
            resolved_dfs.append(singletons)
        labelled = graph.vertices
        steps_before_jumping = STEPS_PER_CHECKPOINT


def _propagate_labels_both_ways(
    links: LinkTable, labelled: DataFrame, graph: Graph, steps_before_jumping: int
) -> tuple[DataFrame, int]:
    """Return each vertex's ``upstream`` and ``downstream`` label, and the number of steps taken.

    Pointer jumping starts after ``steps_before_jumping``. Each step also trims chains: a vertex
    with in-degree or out-degree 0 is on no cycle, so its edges are subtracted from its neighbours'
    degrees. Only active vertices (just updated or trimmed) send messages, and the rest of the
    state is not shuffled.
    """
    just_trimmed = col("just_trimmed")

    def min_incoming_label(side: str, edge_count_col: str) -> Column:
        return F.min(when(col(edge_count_col) > 0, col(side))).alias(f"offered_{side}")

    def count_trimmed_edges(degree_col: str, edge_count_col: str) -> Column:
        return F.sum(when(just_trimmed, col(edge_count_col))).alias(
            f"lost_{degree_col}"
        )

    def remaining_degree(degree_col: str) -> Column:
        return col(degree_col) - coalesce(f"lost_{degree_col}", lit(0))

    message_aggs = [
        min_incoming_label("upstream", "forward"),
        min_incoming_label("downstream", "backward"),
        count_trimmed_edges("in_degree", "forward"),
        count_trimmed_edges("out_degree", "backward"),
    ]
    upstream, downstream = (
        least(side, f"offered_{side}") for side in ("upstream", "downstream")
    )
    in_degree = remaining_degree("in_degree")
    out_degree = remaining_degree("out_degree")
    was_untrimmed = least("in_degree", "out_degree") > 0
    updated_cols = [
        upstream.alias("upstream"),
        downstream.alias("downstream"),
        in_degree.alias("in_degree"),
        out_degree.alias("out_degree"),
        (was_untrimmed & (least(in_degree, out_degree) == 0)).alias("just_trimmed"),
        ((upstream < col("upstream")) | (downstream < col("downstream"))).alias(
            "moved"
        ),
    ]
    state = labelled.withColumns(
        {
            "upstream": col("label"),
            "downstream": col("label"),
            "just_trimmed": least("in_degree", "out_degree") == 0,
            "moved": lit(True),
        }
    )
    is_active = col("moved") | just_trimmed
    steps = 0
    while True:
        previous_state = state
        messages = links.along_links(state.filter(is_active)).filter(~col("is_home"))
        aggregated_messages = messages.groupBy(col("dst").alias("id")).agg(
            *message_aggs
        )
        state, metrics = checkpoint_with_metrics(
            side_by_side(state, aggregated_messages).select(
                "id", "label", *updated_cols
            ),
            moved=count_if("moved"),
            news=count_if(is_active),
        )
        release(previous_state)
        steps += 1
        # Once labels converge, trimming continues only to the end of the current step interval,
        # since dead-end pruning is faster on chains.
        is_interval_end = steps % STEPS_PER_CHECKPOINT == 0
        if not metrics["moved" if is_interval_end else "news"]:
            return state, steps
        if is_interval_end and steps > steps_before_jumping:
            state = _jump_pointers(_jump_pointers(state, graph), graph)


def _jump_pointers(state: DataFrame, graph: Graph) -> DataFrame:
    """Apply one round of pointer jumping.

    Each propagated label is replaced by the current label of the vertex it originated from,
    skipping the path in between.
    """
    jumped = state
    for side in ("upstream", "downstream"):
        pointers = state.select(col("label").alias(side), col(side).alias("further"))
        hot_keys = HotKeys.find(state, [side], graph.vertex_count)
        jumped = skew_join(jumped, pointers, [side], "inner", hot_keys)
        jumped = jumped.withColumn(side, col("further")).drop("further")
    return stage(jumped.withColumn("moved", lit(True)))


def _trim_acyclic_vertices(graph: Graph) -> tuple[DataFrame, Graph]:
    """Return ``id`` and ``label`` of vertices that reach no cycle, and the remaining graph."""
    pruned = prune_dead_ends(graph)
    labels = pruned.join(graph.vertices.select("id", "label"), "id")
    reaches_cycle = col("remaining_out_degree") > 0
    remaining = _append_label_rows(
        get_remaining_pairs(graph, pruned), labels.filter(reaches_cycle)
    )
    return labels.filter(~reaches_cycle).select("id", "label"), _build_labelled_graph(
        stage(remaining)
    )


def _get_unresolved_links(
    links: LinkTable, unresolved: DataFrame, graph: Graph
) -> DataFrame:
    """Return the edges that may be inside a component, plus label rows for unresolved vertices."""
    label_pair = struct("upstream", "downstream")
    outgoing = links.along_links(unresolved).filter(col("forward") > 0)
    targets = unresolved.select(col("id").alias("dst"), label_pair.alias("dst_sides"))
    edges = skew_join(
        outgoing.select(
            "src", "dst", col("forward").alias("copies"), label_pair.alias("src_sides")
        ),
        targets,
        ["dst"],
        "inner",
        graph.hot_targets,
    )
    candidate_edges = edges.filter(col("src_sides") == col("dst_sides")).select(
        "src", "dst", "copies"
    )
    return _append_label_rows(candidate_edges, unresolved)


def _append_label_rows(pairs: DataFrame, labels: DataFrame) -> DataFrame:
    """Union ``pairs`` with one row per vertex that has a null ``src`` and holds its ``label``."""
    label_rows = labels.select(col("id").alias("dst"), "label")
    return pairs.unionByName(label_rows, allowMissingColumns=True)


def _build_labelled_graph(rows: DataFrame) -> Graph:
    return Graph.from_link_rows(rows, label=F.max("label"))
