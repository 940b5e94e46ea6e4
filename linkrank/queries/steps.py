"""Queries that run each ranking step in isolation, for inspecting intermediate results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkrank.functions.text import join_ids
from linkrank.operators import adjacency as lists
from linkrank.operators import graph, state
from linkrank.plans.lineage import new_scratch_path, stage
from linkrank.queries.sql_parts import (
    EDGE_LINES_CTES,
    EDGE_TABLE_CTES,
    STATE_LINES_CTES,
    NODE_COUNT_SQL,
    build_rank_ctes,
)
from linkrank.sources import text
from linkrank.sources.lines import with_tokens
from linkrank.sources.replay import export_lines_to_text_files
from linkrank.sources.tables import load_table


def read_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tokens of each non-blank line of the edge lists."""
    tokens = text.read_tokens(
        spark, export_lines_to_text_files(spark, data_dir, "edge_lines")
    )
    return tokens.select(join_ids("tokens").alias("tokens"))


READ_TOKENS_SQL = f"""
WITH {EDGE_LINES_CTES}
SELECT array_to_string(t.tokens, ' ') AS tokens FROM tokenised t WHERE len(t.tokens) > 0
"""


def read_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse ``src`` and ``dst`` from each edge list line that has at least two tokens."""
    source_path = export_lines_to_text_files(spark, data_dir, "edge_lines")
    return text.read_edges(spark, source_path, new_scratch_path(spark, "quarantine"))


READ_EDGES_SQL = f"""
WITH {EDGE_LINES_CTES} SELECT tokens[1] AS src, tokens[2] AS dst FROM tokenised WHERE len(tokens) > 1
"""


def read_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the well-formed lines of the saved state."""
    source_path = export_lines_to_text_files(spark, data_dir, "state_lines")
    return _format_links(
        text.read_state(spark, source_path, new_scratch_path(spark, "quarantine"))
    )


def write_state(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rewrite the saved state with normalised separators and numbers, then read it back."""
    output = output or new_scratch_path(spark, "state")
    text.write_state(_load_saved_state(spark, data_dir), output)
    return _format_links(text.read_state(spark, output))


SAVED_STATE_SQL = f"""
WITH {STATE_LINES_CTES} SELECT id, rank, coalesce(array_to_string(links, ' '), '') AS links FROM state
"""


def write_ranking(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the saved state's ranks as ranking files, then read them back."""
    output = output or new_scratch_path(spark, "ranking")
    text.write_ranking(_load_saved_state(spark, data_dir), output)
    return text.read_ranking(spark, output)


SAVED_RANKS_SQL = (
    f"WITH {STATE_LINES_CTES} SELECT rank, id FROM state ORDER BY rank DESC, id"
)


def clean_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the edge table to rows with a valid ``src`` and ``dst``."""
    return graph.clean_edges(load_table(spark, data_dir, "link_edges")).select(
        "src", "dst"
    )


CLEAN_EDGES_SQL = f"WITH {EDGE_TABLE_CTES} SELECT src, dst FROM edges"


def vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nodes of the edge table that are assigned a rank."""
    return graph.vertices(load_table(spark, data_dir, "link_edges"))


VERTICES_SQL = f"WITH {EDGE_TABLE_CTES} SELECT id FROM vertices"


def adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted adjacency list of each vertex in the edge table."""
    return _format_links(lists.adjacency(load_table(spark, data_dir, "link_edges")))


ADJACENCY_SQL = f"WITH {EDGE_TABLE_CTES} SELECT id, links FROM lists"


def out_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vertex's out-degree: the number of links that its rank is split across."""
    return lists.out_degree(load_table(spark, data_dir, "link_edges"))


OUT_DEGREE_SQL = f"WITH {EDGE_TABLE_CTES} SELECT id, out_degree FROM lists"


def uniform_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the initial state from the edge table, with every rank set to ``1 / n``."""
    edges = load_table(spark, data_dir, "link_edges")
    return _format_links(state.init_state(edges, graph.count_nodes(edges).first()["n"]))


UNIFORM_RANK_SQL = (
    f"WITH {EDGE_TABLE_CTES} SELECT id, 1 / {NODE_COUNT_SQL} AS rank, links FROM lists"
)


def inbound_mass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the inbound rank contributions for each link target in the saved state."""
    return state.inbound_mass(state.rank_shares(_load_saved_state(spark, data_dir)))


INBOUND_MASS_SQL = f"WITH {STATE_LINES_CTES} SELECT dst AS id, sum(share) AS mass FROM edges GROUP BY id"


def attach_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each id in the saved state with its merged adjacency list and inbound mass."""
    return _format_links(
        _load_mass_with_links(spark, data_dir).select("id", "links", "mass")
    )


ATTACH_LINKS_SQL = (
    f"WITH {STATE_LINES_CTES} SELECT id, links, mass FROM lists JOIN masses USING (id)"
)


def damp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the next ranks from the saved state with a damping factor of 0.5."""
    return state.damp(_load_mass_with_links(spark, data_dir), damping=0.5).select(
        "id", "rank"
    )


HALF_DAMPED_SQL = (
    f"WITH {STATE_LINES_CTES} SELECT id, 0.5 / 4 + 0.5 * mass AS rank FROM masses"
)


def select_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved state's ranks without the ``links`` column."""
    return state.select_ranks(_load_saved_state(spark, data_dir))


def sort_by_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved state's ranks in descending order."""
    return state.sort_by_rank(_load_saved_state(spark, data_dir))


def iterate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five iterations on the saved state without saving the intermediate states."""
    return _format_links(
        state.iterate(stage(_load_saved_state(spark, data_dir)), iterations=5)
    )


ITERATED_STATE_SQL = f"""
WITH RECURSIVE {STATE_LINES_CTES}, {build_rank_ctes(4, start="0.15 / 4 + 0.85 * mass", vertices="masses")}
SELECT id, rank, links FROM ranked JOIN lists USING (id)
"""


def state_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved state's ranks and the ranks after each of three iterations."""
    return state.rank_history(
        stage(_load_saved_state(spark, data_dir)), iterations=3
    ).drop("links")


STATE_HISTORY_SQL = f"""
WITH RECURSIVE {STATE_LINES_CTES}, {build_rank_ctes(2, start="0.15 / 4 + 0.85 * mass", vertices="masses")}
SELECT 0 AS iteration, id, rank FROM state UNION ALL SELECT step + 1, id, rank FROM ranked_steps
"""


def rank_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the edge table with the default settings, sorted by descending rank."""
    return state.rank_graph(load_table(spark, data_dir, "link_edges"))


RANK_GRAPH_SQL = f"WITH RECURSIVE {EDGE_TABLE_CTES}, {build_rank_ctes(1)} SELECT rank, id FROM ranked"


def rank_graph_zero_iterations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranking of the edge table before the first iteration."""
    return state.rank_graph(load_table(spark, data_dir, "link_edges"), iterations=0)


STARTING_RANKS_SQL = (
    f"WITH {EDGE_TABLE_CTES} SELECT 1 / {NODE_COUNT_SQL} AS rank, id FROM vertices"
)


def rank_graph_measured_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ten iterations on the edge lists, dividing the teleport term by the node count."""
    tokens = with_tokens(load_table(spark, data_dir, "edge_lines"))
    return state.rank_graph(
        tokens, iterations=10, teleport_n=None, count_lone_tokens=True
    )


RANK_GRAPH_MEASURED_N_SQL = f"""
WITH RECURSIVE {EDGE_LINES_CTES}, {build_rank_ctes(10, teleport=f"0.15 / {NODE_COUNT_SQL}")} SELECT rank, id FROM ranked
"""


def _load_saved_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.parse_valid_state(load_table(spark, data_dir, "state_lines"))


def _load_mass_with_links(spark: SparkSession, data_dir: str) -> DataFrame:
    saved_state = stage(_load_saved_state(spark, data_dir))
    return state.attach_links(
        saved_state, state.inbound_mass(state.rank_shares(saved_state))
    )


def _format_links(rows: DataFrame) -> DataFrame:
    return rows.withColumn("links", join_ids("links"))
