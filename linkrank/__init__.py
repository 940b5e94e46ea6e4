"""Link analysis on Spark: rank the nodes of a large directed graph and keep the ranks up to date.

This package exports the end-to-end ranking API. Other analyses are in ``linkrank.operators``,
``linkrank.jobs``, ``linkrank.streaming`` and ``linkrank.learning``.
"""

from linkrank.jobs.rank_run import rank_edge_folder, restart_run, resume_state_folder
from linkrank.operators.adjacency import adjacency, out_degree
from linkrank.operators.graph import (
    Graph,
    clean_edges,
    count_nodes,
    node_mentions,
    vertices,
)
from linkrank.operators.paged import PagedState
from linkrank.operators.power import rank_vertices
from linkrank.operators.state import (
    attach_links,
    damp,
    inbound_mass,
    init_state,
    iterate,
    rank_graph,
    rank_history,
    rank_shares,
    rank_step,
    select_ranks,
    sort_by_rank,
    uniform_rank,
)
from linkrank.session import build_session
from linkrank.settings import RankSettings
from linkrank.sources.text import (
    read_edge_tokens,
    read_edges,
    read_ranking,
    read_state,
    read_tokens,
    write_edges,
    write_ranking,
    write_state,
)

__all__ = [
    "Graph",
    "PagedState",
    "RankSettings",
    "adjacency",
    "attach_links",
    "build_session",
    "clean_edges",
    "count_nodes",
    "damp",
    "inbound_mass",
    "init_state",
    "iterate",
    "node_mentions",
    "out_degree",
    "rank_edge_folder",
    "rank_graph",
    "rank_history",
    "rank_shares",
    "rank_step",
    "rank_vertices",
    "read_edge_tokens",
    "read_edges",
    "read_ranking",
    "read_state",
    "read_tokens",
    "restart_run",
    "resume_state_folder",
    "select_ranks",
    "sort_by_rank",
    "uniform_rank",
    "vertices",
    "write_edges",
    "write_ranking",
    "write_state",
]
