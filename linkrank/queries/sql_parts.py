"""Shared common table expressions (CTEs) for building the queries' DuckDB statements."""

from __future__ import annotations

_TOKENS_SQL = r"regexp_extract_all(line, '[^ \t\n\r\f]+')"

_GRAPH_CTES = """
edges AS (SELECT * FROM raw WHERE src IS NOT NULL AND dst IS NOT NULL),
vertices AS (SELECT src AS id FROM edges UNION SELECT dst FROM raw WHERE dst IS NOT NULL),
lists AS (
    SELECT id, count(dst) AS out_degree, coalesce(string_agg(dst, ' ' ORDER BY dst), '') AS links
    FROM vertices LEFT JOIN edges ON src = id GROUP BY id)"""

# Defines tokenised, raw, counted(n), edges, vertices and lists from edge_lines.
EDGE_LINES_CTES = f"""
tokenised AS (SELECT file_name, {_TOKENS_SQL} AS tokens FROM edge_lines),
raw AS (SELECT nullif(tokens[1], '0') AS src, nullif(tokens[2], '0') AS dst FROM tokenised),
counted AS (
    SELECT count(DISTINCT id) AS n FROM (SELECT unnest(tokens) AS id FROM tokenised)
    WHERE id <> '0'),{_GRAPH_CTES}"""

# Defines raw, nodes, counted(n), edges, vertices and lists from link_edges.
EDGE_TABLE_CTES = f"""
raw AS (SELECT nullif(src, '0') AS src, nullif(dst, '0') AS dst, weight, seen_at FROM link_edges),
nodes AS (
    SELECT id FROM (SELECT src AS id FROM raw UNION SELECT dst FROM raw) WHERE id IS NOT NULL),
counted AS (SELECT count(*) AS n FROM nodes),{_GRAPH_CTES}"""

# Defines parsed, state, edges(src, dst, share), vertices, lists and masses from state_lines.
STATE_LINES_CTES = rf"""
parsed AS (
    SELECT file_name, line_no, len(tokens) AS size, tokens[1] AS id, tokens[3:] AS links,
        CASE WHEN regexp_full_match(tokens[2], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            AND isfinite(try_cast(tokens[2] AS DOUBLE)) THEN try_cast(tokens[2] AS DOUBLE)
        END AS rank
    FROM (SELECT *, {_TOKENS_SQL} AS tokens FROM state_lines) WHERE len(tokens) > 0),
state AS (SELECT * FROM parsed WHERE rank IS NOT NULL),
raw AS (
    SELECT id AS src, unnest(links) AS dst, rank / len(links) AS share FROM state
    UNION ALL SELECT NULL, id, 0 FROM state),
masses AS (SELECT dst AS id, sum(share) AS mass FROM raw GROUP BY dst),{_GRAPH_CTES}"""

# Defines the deduplicated runs(run_date, node_id, score), and latest(id, score).
PAST_RANKS_CTES = """
runs AS (SELECT DISTINCT run_date, node_id, score FROM past_ranks),
latest AS (
    SELECT node_id AS id, score FROM runs WHERE run_date = (SELECT max(run_date) FROM runs))"""

# Defines hosted: edges with src_host and dst_host, null where unknown.
HOSTED_EDGES_CTE = """
hosted AS (
    SELECT src, dst, s.host AS src_host, d.host AS dst_host FROM edges
    LEFT JOIN node_urls s ON s.node_id = src LEFT JOIN node_urls d ON d.node_id = dst)"""

# Defines decisions: the latest valid change for each (src, dst) pair.
LATEST_CHANGES_CTE = """
decisions AS (
    SELECT src, dst, op, changed_at, change_id FROM link_changes
    WHERE op IN ('add', 'remove') AND src <> '0' AND dst <> '0'
    QUALIFY row_number() OVER (
        PARTITION BY src, dst ORDER BY changed_at DESC, change_id DESC) = 1)"""

NODE_COUNT_SQL = "(SELECT n FROM counted)"
POSITION_SQL = "row_number() OVER (ORDER BY rank DESC, id)"


def build_rank_ctes(
    iterations: int,
    name: str = "ranked",
    *,
    start: str = f"1 / {NODE_COUNT_SQL}",
    teleport: str = "0.15 / 4",
    damping: float = 0.85,
    vertices: str = "vertices",
    edges: str = "edges",
    weight: str = "1",
) -> str:
    """Build recursive CTEs that run PageRank for the given number of ``iterations``.

    ``<name>(id, rank)`` holds the final ranks and ``<name>_steps(step, id, rank)`` the history.
    ``start`` and ``teleport`` are SQL expressions over ``vertices``; ``weight`` is over ``edges``.
    """
    return f"""
{name}_seeds AS (
    SELECT id, ({start})::DOUBLE AS start, ({teleport})::DOUBLE AS teleport FROM {vertices}),
{name}_flows AS (
    SELECT src, dst, {weight} / nullif(sum({weight}) OVER (PARTITION BY src), 0) AS fraction
    FROM {edges} UNION ALL SELECT id, id, 0 FROM {name}_seeds),
{name}_steps(step, id, rank) AS (
    SELECT 0, id, start FROM {name}_seeds
    UNION ALL
    SELECT p.step + 1, s.id, s.teleport + {damping} * sum(p.rank * f.fraction)
    FROM {name}_steps p JOIN {name}_flows f ON f.src = p.id JOIN {name}_seeds s ON s.id = f.dst
    WHERE p.step < {iterations} GROUP BY p.step, s.id, s.teleport),
{name} AS (SELECT id, rank FROM {name}_steps WHERE step = {iterations})"""
