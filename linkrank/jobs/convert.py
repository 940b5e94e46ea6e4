"""Jobs that convert graphs and states between text files and typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, size, sort_array

from linkrank.functions.text import is_token
from linkrank.operators.graph import count_edge_pairs
from linkrank.operators.numbering import build_node_dictionary, encode_edge_pairs
from linkrank.plans.lineage import stage
from linkrank.plans.skew import repeat_rows
from linkrank.settings import NO_NODE_SENTINEL
from linkrank.sources import folders, text
from linkrank.sources.tables import write_table


def load_edges(
    spark: SparkSession,
    source: str,
    table: str,
    *,
    sentinel: str | None = NO_NODE_SENTINEL,
    quarantine: str | None = None,
) -> DataFrame:
    """Overwrite ``table`` with a text folder's distinct edges: ``src``, ``dst``, ``copies``."""
    folders.require_disjoint_paths(spark, source, table, quarantine)
    return write_table(
        count_edge_pairs(text.read_edges(spark, source, quarantine), sentinel), table
    )


def load_state(
    spark: SparkSession, source: str, table: str, *, quarantine: str | None = None
) -> DataFrame:
    """Overwrite ``table`` with a saved state: ``id``, ``rank``, sorted ``links``, ``out_degree``.

    Lines with duplicate ids remain separate rows, since merging them would change the next update.
    """
    folders.require_disjoint_paths(spark, source, table, quarantine)
    state = text.read_state(spark, source, quarantine)
    link_cols = {"links": sort_array("links"), "out_degree": size("links").cast("long")}
    return write_table(state.withColumns(link_cols), table)


def export_edges(edges: DataFrame, output: str, quarantine: str) -> None:
    """Write an edge table as a text edge list, replacing null endpoints with the sentinel.

    An id that is empty or contains a separator would not round-trip, so its row goes to the
    ``quarantine`` table instead. A row with ``copies`` is written that many times.
    """
    endpoints = {
        name: coalesce(col(name).cast("string"), lit(NO_NODE_SENTINEL))
        for name in ("src", "dst")
    }
    is_serializable = is_token(endpoints["src"]) & is_token(endpoints["dst"])
    write_table(edges.filter(~is_serializable), quarantine)
    valid_edges = edges.filter(is_serializable).withColumns(endpoints)
    if "copies" in edges.columns:
        valid_edges = repeat_rows(valid_edges.select("src", "dst", "copies"))
    text.write_edges(valid_edges, output)


def renumber_edges(edges: DataFrame, output: str) -> DataFrame:
    """Write the ``dictionary`` table and the integer-encoded edge list ``edges`` under ``output``.

    The edge list has one line per input row. Returns the distinct encoded edges as ``src``,
    ``dst`` and ``copies``.
    """
    dictionary = write_table(build_node_dictionary(edges), f"{output}/dictionary")
    encoded_pairs = stage(encode_edge_pairs(edges, dictionary))
    text.write_edges(repeat_rows(encoded_pairs), f"{output}/edges")
    return encoded_pairs
