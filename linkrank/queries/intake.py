"""Queries that validate, load, export and index graphs and saved states."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from linkrank.jobs import convert, validate
from linkrank.operators.adjacency import build_backlink_pages
from linkrank.operators.state import aggregate_pair_shares, top_contributors
from linkrank.operators.validation import count_mentions
from linkrank.plans.lineage import new_scratch_path
from linkrank.queries.sql_parts import (
    EDGE_LINES_CTES,
    EDGE_TABLE_CTES,
    STATE_LINES_CTES,
)
from linkrank.sources.lines import read_lines, with_tokens
from linkrank.sources.replay import export_lines_to_text_files
from linkrank.sources.tables import load_table, write_table
from linkrank.sources.text import parse_valid_state


def validate_edge_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count the blank, malformed and valid lines in each edge file.

    A file with ``passed`` set to false would fail a run, so use this to check incoming data.
    """
    lines = load_table(spark, data_dir, "edge_lines")
    return validate.validate_edge_lines(
        lines, output or new_scratch_path(spark, "check")
    )


VALIDATE_EDGE_FILES_SQL = f"""
WITH {EDGE_LINES_CTES}
SELECT file_name, count(*) AS lines,
    count(*) FILTER (len(tokens) = 0) AS blank_lines,
    count(*) FILTER (len(tokens) = 1) AS one_token_lines,
    count(*) FILTER (len(tokens) > 1 AND '0' IN (tokens[1], tokens[2])) AS no_node_lines,
    count(*) FILTER (tokens[1] <> '0' AND tokens[2] <> '0') AS edges,
    count(*) FILTER (len(tokens) > 2) AS extra_token_lines,
    count(*) FILTER (tokens[1] <> '0' AND tokens[1] = tokens[2]) AS self_loops,
    one_token_lines = 0 AS passed
FROM tokenised GROUP BY file_name
"""


def validate_state_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report validation findings for the saved state, by file and line.

    A missing or unparseable rank fails an update. A duplicate id or a link to an unknown id is
    accepted silently, and usually indicates duplicated or missing files.
    """
    lines = load_table(spark, data_dir, "state_lines")
    return validate.validate_state_lines(
        lines, output or new_scratch_path(spark, "check")
    )


VALIDATE_STATE_FILES_SQL = f"""
WITH {STATE_LINES_CTES}
SELECT file_name, line_no, if(size = 1, 'no_rank', 'bad_rank') AS finding, id
FROM parsed WHERE rank IS NULL
UNION ALL
SELECT file_name, line_no, 'repeated_id', id FROM state QUALIFY count(*) OVER (PARTITION BY id) > 1
UNION ALL
SELECT DISTINCT file_name, line_no, 'unknown_link', id
FROM (SELECT *, unnest(links) AS link FROM state) WHERE link NOT IN (SELECT id FROM state)
"""


def load_edge_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Convert the edge lists to a table of ``src``, ``dst`` and ``copies``.

    The text is parsed once, and downstream analyses read the much smaller table.
    """
    output = output or new_scratch_path(spark, "load")
    source_path = export_lines_to_text_files(spark, data_dir, "edge_lines")
    return convert.load_edges(
        spark, source_path, f"{output}/edges", quarantine=f"{output}/quarantine"
    )


LOAD_EDGE_TABLE_SQL = f"""
WITH {EDGE_LINES_CTES} SELECT src, dst, count(*) AS copies FROM edges GROUP BY ALL
"""


def load_state_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Convert the saved state to a table of ``id``, ``rank``, ``links`` and ``out_degree``.

    The table can be queried with SQL, and updating it gives the same ranks as updating the text.
    """
    output = output or new_scratch_path(spark, "load")
    source_path = export_lines_to_text_files(spark, data_dir, "state_lines")
    return convert.load_state(
        spark, source_path, f"{output}/state", quarantine=f"{output}/quarantine"
    )


LOAD_STATE_TABLE_SQL = f"""
WITH {STATE_LINES_CTES} SELECT id, rank, list_sort(links) AS links, len(links) AS out_degree FROM state
"""


def export_edge_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the edge table as edge lists, for tools that only read text.

    Returns each distinct output ``line`` with its count in ``copies``.
    """
    output = output or new_scratch_path(spark, "export")
    edges = load_table(spark, data_dir, "link_edges")
    convert.export_edges(edges, f"{output}/edges", f"{output}/quarantine")
    return (
        read_lines(spark, f"{output}/edges")
        .groupBy("line")
        .agg(count("*").alias("copies"))
    )


EXPORT_EDGE_FILES_SQL = r"""
SELECT coalesce(src, '0') || ' ' || coalesce(dst, '0') AS line, count(*) AS copies
FROM link_edges WHERE regexp_full_match(line, '[^ \t\n\r\f]+ [^ \t\n\r\f]+') GROUP BY line
"""


def node_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each id appears as the first, second or a later token on a line.

    Ids whose ``is_vertex`` is false lower the initial rank but are not ranked themselves.
    """
    return count_mentions(with_tokens(load_table(spark, data_dir, "edge_lines")))


NODE_MENTIONS_SQL = f"""
WITH {EDGE_LINES_CTES}
SELECT id, count(*) FILTER (place = 1) AS as_first, count(*) FILTER (place = 2) AS as_second,
    count(*) FILTER (place > 2) AS as_extra, id IN (SELECT id FROM vertices) AS is_vertex
FROM (SELECT unnest(tokens) AS id, generate_subscripts(tokens, 1) AS place FROM tokenised)
WHERE id <> '0' GROUP BY id
"""


def rank_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rank that each link in the saved state will contribute in the next update.

    Returns ``src``, ``dst``, ``copies`` and the undamped ``share``.
    """
    return aggregate_pair_shares(
        parse_valid_state(load_table(spark, data_dir, "state_lines"))
    )


RANK_SHARES_SQL = f"""
WITH {STATE_LINES_CTES} SELECT src, dst, count(*) AS copies, sum(share) AS share FROM edges GROUP BY ALL
"""


def top_rank_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three sources that contribute the most to each node's rank.

    Each row includes the source's ``share`` and the node's total ``inbound_mass``.
    """
    return top_contributors(
        parse_valid_state(load_table(spark, data_dir, "state_lines"))
    )


TOP_RANK_CONTRIBUTORS_SQL = f"""
SELECT dst AS id, row_number() OVER (PARTITION BY dst ORDER BY share DESC, src)::INT AS position,
    src, share, sum(share) OVER (PARTITION BY dst) AS inbound_mass
FROM ({RANK_SHARES_SQL}) QUALIFY position <= 3
"""


def backlink_index(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write an inverted index from each node to the sources that link to it.

    Sources are paginated at 1,000 per row, so row size stays bounded for high in-degree nodes.
    """
    pages = build_backlink_pages(load_table(spark, data_dir, "link_edges"))
    return write_table(pages, output or new_scratch_path(spark, "backlinks"))


BACKLINK_INDEX_SQL = f"""
WITH {EDGE_TABLE_CTES},
paged AS (
    SELECT dst AS id, src, (row_number() OVER (PARTITION BY dst ORDER BY src) + 999) // 1000 AS page
    FROM (SELECT DISTINCT src, dst FROM edges))
SELECT id, page, count(*) AS source_count, string_agg(src, ' ' ORDER BY src) AS sources
FROM paged GROUP BY id, page
"""


def renumber_nodes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Encode string ids as consecutive integers and store the mapping for reverse lookups.

    Shorter ids reduce the size of downstream shuffles. Returns ``src_number``, ``dst_number``
    and ``copies``, with 0 for a missing endpoint.
    """
    edges = load_table(spark, data_dir, "link_edges")
    pairs = convert.renumber_edges(edges, output or new_scratch_path(spark, "numbered"))
    return pairs.toDF("src_number", "dst_number", "copies")


RENUMBER_NODES_SQL = f"""
WITH {EDGE_TABLE_CTES}, numbers AS (SELECT id, row_number() OVER (ORDER BY id) AS number FROM nodes)
SELECT coalesce(s.number, 0) AS src_number, coalesce(d.number, 0) AS dst_number, count(*) AS copies
FROM raw LEFT JOIN numbers s ON s.id = src LEFT JOIN numbers d ON d.id = dst GROUP BY ALL
"""
