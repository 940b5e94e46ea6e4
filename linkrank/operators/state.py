"""Build, update and sort a rank state: a table of ``id``, ``rank`` and a ``links`` array.

A state may come from any source. Rows with duplicate ids each distribute their own rank and are
then merged, link targets without a row are added, and no id is treated as a sentinel. Dead ends
distribute no rank, and ranks are never renormalised.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    explode_outer,
    flatten,
    format_string,
    get,
    lit,
    raise_error,
    size,
    sort_array,
    try_divide,
    when,
)

from linkrank.operators.adjacency import (
    adjacency,
    to_state,
    build_adjacency_lists,
    with_ranks,
)
from linkrank.operators.graph import Graph, sum_incoming
from linkrank.operators.power import RankVector, run_updates, rank_edges
from linkrank.plans.lineage import stage
from linkrank.plans.link_table import LinkTable
from linkrank.plans.ordering import sort_balanced, top_n_per_group
from linkrank.plans.skew import HotKeys
from linkrank.settings import DAMPING, NO_NODE_SENTINEL, TELEPORT_N, RankSettings


def uniform_rank(adjacency_lists: DataFrame, n: int) -> DataFrame:
    """Return a state that assigns rank ``1 / n`` to each vertex of an adjacency table."""
    return to_state(adjacency_lists, try_divide(lit(1.0), lit(n)))


def init_state(
    edges: DataFrame, n: int, sentinel: str | None = NO_NODE_SENTINEL
) -> DataFrame:
    """Build the initial state of a graph. ``n`` need not be the actual node count."""
    return uniform_rank(adjacency(edges, sentinel), n)


def rank_shares(state: DataFrame) -> DataFrame:
    """Return one row per link with its target ``id``, ``src`` and ``share`` of the source rank."""
    return _with_share(state).select(explode("links").alias("id"), "src", "share")


def aggregate_pair_shares(state: DataFrame) -> DataFrame:
    """Return the link count (``copies``) and total ``share`` per ``src`` and ``dst`` pair."""
    pairs = rank_shares(state).groupBy("src", col("id").alias("dst"))
    return pairs.agg(F.count("*").alias("copies"), F.sum("share").alias("share"))


def inbound_mass(shares: DataFrame) -> DataFrame:
    """Sum the incoming shares of each ``id`` as ``mass``."""
    return shares.groupBy("id").agg(F.sum("share").alias("mass"))


def top_contributors(state: DataFrame, count: int = 3) -> DataFrame:
    """Return each target's top sources by share: ``id``, ``position``, ``src``, ``share``.

    ``inbound_mass`` is the total that the target receives from all its sources.
    """
    shares = aggregate_pair_shares(state).select(col("dst").alias("id"), "src", "share")
    top_sources = top_n_per_group(shares, ["id"], [desc("share"), "src"], count)
    return top_sources.join(inbound_mass(shares), "id").select(
        "id", "position", "src", "share", col("mass").alias("inbound_mass")
    )


def attach_links(adjacency_lists: DataFrame, mass: DataFrame) -> DataFrame:
    """Full outer join an adjacency table with ``mass`` on ``id``.

    Lists with the same id are merged and sorted. Missing mass is 0 and missing links are empty.
    """
    hot_keys = HotKeys.weighed(adjacency_lists, ["id"], size("links") + 1)
    if hot_keys:
        links = adjacency_lists.select(
            col("id").alias("src"), explode_outer("links").alias("dst")
        )
        merged = build_adjacency_lists(
            links.withColumn("copies", when(col("dst").isNotNull(), 1)), hot_keys
        )
    else:
        links = sort_array(flatten(collect_list("links")))
        merged = adjacency_lists.groupBy("id").agg(links.alias("links"))
    filled_cols = {
        "links": coalesce("links", array()),
        "mass": coalesce("mass", lit(0.0)),
    }
    return merged.join(mass, "id", "full").withColumns(filled_cols)


def damp(
    joined: DataFrame, damping: float = DAMPING, teleport_n: float = TELEPORT_N
) -> DataFrame:
    """Return the state with ranks ``damping * mass + (1 - damping) / teleport_n``."""
    return to_state(joined, damped_rank(col("mass"), damping, teleport_n))


def damped_rank(mass: Column, damping: float, teleport_n: float) -> Column:
    """Compute a vertex's updated rank from its inbound ``mass``."""
    if teleport_n is None:
        raise ValueError("a single update does not count nodes, so it needs teleport_n")
    return mass * damping + RankSettings(
        damping=damping, teleport_n=teleport_n
    ).teleport(0)


def rank_step(
    state: DataFrame, damping: float = DAMPING, teleport_n: float = TELEPORT_N
) -> DataFrame:
    """Return the state after one update."""
    return damp(
        attach_links(state, inbound_mass(rank_shares(state))), damping, teleport_n
    )


def apply_first_update(
    state: DataFrame, settings: RankSettings
) -> tuple[Graph, DataFrame]:
    """Return a state's link graph and its ``id``, ``out_degree`` and ``rank`` after one update.

    Only this update processes the state's rows individually. Afterwards each id has a single
    rank, so the remaining updates can use power iteration.
    """
    links = _with_share(state).select(
        "src", "share", explode_outer("links").alias("dst")
    )
    # A row without links becomes an edge with a null source, which keeps its id as a vertex.
    edges = links.select(
        when(col("dst").isNotNull(), col("src")).alias("src"),
        coalesce("dst", "src").alias("dst"),
        "share",
    )
    graph = Graph.from_edges(edges, sentinel=None, mass=sum_incoming(col("share")))
    rank = col("mass") * settings.damping + settings.teleport(graph.node_count)
    return graph, graph.vertices.select("id", "out_degree", rank.alias("rank"))


def iterate_updates(
    links: LinkTable, ranks: DataFrame, vector: RankVector, first: int, last: int
) -> Iterator[tuple[int, DataFrame]]:
    """Yield ``ranks`` as iteration ``first``, then the ranks after each update up to ``last``."""
    yield first, ranks
    for iteration in range(first + 1, last + 1):
        ranks = run_updates(links, ranks, [vector], steps=1)
        yield iteration, ranks


def iterate(
    state: DataFrame,
    iterations: int = 1,
    damping: float = DAMPING,
    teleport_n: float | None = TELEPORT_N,
) -> DataFrame:
    """Return the state after ``iterations`` updates, shuffling only the ranks between updates."""
    settings = RankSettings(iterations, damping, teleport_n)
    if iterations == 0:
        return state
    graph, ranks = apply_first_update(state, settings)
    vector = RankVector.uniform(settings, graph.node_count)
    with graph.forward_links() as links:
        ranks = run_updates(links, ranks, [vector], iterations - 1)
        adjacency_lists = build_adjacency_lists(links.rows, graph.hot_sources)
        return stage(with_ranks(adjacency_lists, ranks))


def rank_history(
    state: DataFrame,
    iterations: int,
    damping: float = DAMPING,
    teleport_n: float | None = TELEPORT_N,
) -> DataFrame:
    """Return the input state as ``iteration`` 0, unioned with the state after each update."""
    settings = RankSettings(iterations, damping, teleport_n)
    states = {0: state}
    if iterations > 0:
        graph, first_ranks = apply_first_update(state, settings)
        vector = RankVector.uniform(settings, graph.node_count)
        with graph.forward_links() as links:
            adjacency_lists = stage(
                build_adjacency_lists(links.rows, graph.hot_sources)
            )
            for iteration, ranks in iterate_updates(
                links, first_ranks, vector, 1, iterations
            ):
                states[iteration] = with_ranks(adjacency_lists, ranks)
    snapshots = [
        df.select(lit(iteration).alias("iteration"), "id", "rank", "links")
        for iteration, df in states.items()
    ]
    return reduce(DataFrame.unionByName, snapshots)


def select_ranks(state: DataFrame) -> DataFrame:
    """Select ``rank`` and ``id``, dropping the links."""
    return state.select("rank", "id")


def sort_by_rank(state: DataFrame) -> DataFrame:
    """Return ``rank`` and ``id`` sorted by descending rank, with ties in byte order of the id."""
    return sort_balanced(select_ranks(state), [desc("rank"), "id"])


def rank_graph(
    df: DataFrame,
    iterations: int = 1,
    damping: float = DAMPING,
    teleport_n: float | None = TELEPORT_N,
    sentinel: str | None = NO_NODE_SENTINEL,
    n: int | None = None,
    *,
    count_lone_tokens: bool = False,
) -> DataFrame:
    """Rank an edge table or a tokenised edge list. Returns ``rank`` and ``id``, highest first.

    The parameters match those of ``RankSettings``; ``sentinel`` is the id that means "no node".
    A single-token row raises an error, unless ``count_lone_tokens`` is set to count it as a node.
    """
    settings = RankSettings(iterations, damping, teleport_n, n)
    if "tokens" in df.columns and not count_lone_tokens:
        error = raise_error(
            format_string("Malformed line (one_token): %s", get("tokens", 0))
        )
        df = df.filter(when(size("tokens") == 1, error).otherwise(True))
    return sort_by_rank(rank_edges(df, settings, sentinel))


def _with_share(state: DataFrame) -> DataFrame:
    # Divide before exploding the links so the array is not copied into every exploded row.
    share = try_divide("rank", size("links"))
    return state.select(col("id").alias("src"), share.alias("share"), "links")
