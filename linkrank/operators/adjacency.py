"""Sorted adjacency lists, stored as one row per vertex or paginated.

An adjacency table has one row per vertex, with its ``id`` and all its ``links``. Spark rows are
limited to 2 GB, so graphs with larger lists need the paged format (see ``operators.paged``).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    floor,
    format_string,
    greatest,
    least,
    lit,
    octet_length,
    raise_error,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from linkrank.functions.text import join_ids
from linkrank.operators.graph import (
    count_edge_pairs,
    explode_endpoints,
    link_rows,
    is_vertex_endpoint,
    sum_outgoing,
)
from linkrank.plans.ordering import running_totals_by_group_size
from linkrank.plans.skew import HotKeys, get_hot_key_threshold
from linkrank.settings import NO_NODE_SENTINEL

MAX_ROW_BYTES = 2**31 - 2**20

_ROW_BYTES_PER_LINK = 16
_ROW_TOO_LARGE_MESSAGE = (
    "The %s links of '%s' do not fit into one row or line."
    " Use the paged state format: PagedState, or --paged for init, step and sort."
)


def adjacency(edges: DataFrame, sentinel: str | None = NO_NODE_SENTINEL) -> DataFrame:
    """Return each vertex's sorted edge targets, keeping duplicates. Dead ends get an empty list."""
    rows = link_rows(edges, sentinel).filter(col("dst").isNotNull())
    links = rows.filter(col("src").isNotNull()).select("src", "dst", "copies")
    targets = rows.select(col("dst").alias("src"))
    hot_sources = HotKeys.weighed(links, ["src"], col("copies"))
    return build_adjacency_lists(
        links.unionByName(targets, allowMissingColumns=True), hot_sources
    )


def out_degree(df: DataFrame, sentinel: str | None = NO_NODE_SENTINEL) -> DataFrame:
    """Return ``id`` and ``out_degree`` per vertex of an edge or adjacency table; 0 if dead end."""
    if "links" in df.columns:
        return df.groupBy("id").agg(F.sum(size("links")).alias("out_degree"))
    endpoints = explode_endpoints(link_rows(df, sentinel)).filter(is_vertex_endpoint())
    return endpoints.groupBy("id").agg(sum_outgoing(col("copies")).alias("out_degree"))


def build_adjacency_lists(links: DataFrame, hot_sources: HotKeys) -> DataFrame:
    """Aggregate ``src``, ``dst`` and ``copies`` rows into an adjacency table.

    A row with null ``copies`` adds no link but ensures its source gets a list. ``hot_sources``
    must be weighted by ``copies``, because all other lists are assumed to be small. Large lists
    are sorted in pages across many tasks, and concatenated only after checking that they fit in
    one row. A list that exceeds the row size limit raises an error.
    """
    if not hot_sources:
        return _collect_small_lists(links)
    is_hot = hot_sources.holds(["src"])
    page_size = get_hot_key_threshold(links.sparkSession)
    _, pages = _paginate_links(_pairs(links.filter(is_hot)), page_size, hot_sources)
    size_error = raise_error(format_string(_ROW_TOO_LARGE_MESSAGE, "total_links", "id"))
    sorted_pages = sort_array(collect_list(struct("page", "links")))
    large_lists = (
        pages.filter(
            when(col("total_bytes") <= MAX_ROW_BYTES, True).otherwise(size_error)
        )
        .groupBy("id")
        .agg(flatten(sorted_pages["links"]).alias("links"))
    )
    return _collect_small_lists(links.filter(~is_hot)).unionByName(large_lists)


def build_adjacency_pages(
    links: DataFrame, hot_sources: HotKeys, page_size: int
) -> DataFrame:
    """Return ``id``, 0-based ``page`` and up to ``page_size`` sorted ``links`` per row."""
    pages = reduce(
        DataFrame.unionByName, _paginate_links(_pairs(links), page_size, hot_sources)
    )
    return pages.select("id", "page", "links")


def to_state(adjacency_df: DataFrame, rank: Column) -> DataFrame:
    """Select the state columns: ``id``, ``rank`` and ``links``."""
    return adjacency_df.select("id", rank.alias("rank"), "links")


def with_ranks(adjacency_df: DataFrame, ranks: DataFrame) -> DataFrame:
    """Build the state by joining an adjacency table with one ``rank`` per ``id``."""
    return to_state(adjacency_df.join(ranks, "id"), col("rank"))


def build_backlink_pages(edges: DataFrame, page_size: int = 1000) -> DataFrame:
    """Split each target's sorted, distinct sources into pages numbered from 1.

    Returns ``id``, ``page``, ``source_count`` and ``sources`` (space-separated ids).
    """
    backlinks = count_edge_pairs(edges).select(
        col("dst").alias("src"), col("src").alias("dst"), lit(1).alias("copies")
    )
    pages = _paginate_links(backlinks, page_size, HotKeys.find(edges, ["dst"]))
    return reduce(DataFrame.unionByName, pages).select(
        "id",
        (col("page") + 1).alias("page"),
        size("links").cast("long").alias("source_count"),
        join_ids("links").alias("sources"),
    )


def _collect_small_lists(links: DataFrame) -> DataFrame:
    by_source = links.groupBy(col("src").alias("id"))
    return by_source.agg(_collect_sorted_links(col("copies")).alias("links"))


def _pairs(links: DataFrame) -> DataFrame:
    return links.groupBy("src", "dst").agg(
        coalesce(F.sum("copies"), lit(0)).alias("copies")
    )


def _paginate_links(
    pairs: DataFrame, page_size: int, hot_sources: HotKeys
) -> list[DataFrame]:
    """Paginate each source's sorted links into ``id``, ``page``, ``links`` and per-source totals.

    A link with many copies can span several pages. A pair with zero copies is assigned to page 0.
    """
    end = when(col("copies") > 0, col("running_links")).otherwise(0)
    start = end - col("copies")
    pages = sequence(
        floor(start / page_size), floor(greatest(end - 1, start) / page_size)
    )
    page_start = col("page") * page_size
    copies_on_page = least(end, page_start + page_size) - greatest(start, page_start)
    row_bytes = col("copies") * (octet_length("dst") + _ROW_BYTES_PER_LINK)
    sizes = {"links": col("copies"), "bytes": coalesce(row_bytes, lit(0))}
    totals = [F.max(f"total_{name}").alias(f"total_{name}") for name in sizes]
    return [
        df.withColumn("page", explode(pages))
        .groupBy(col("src").alias("id"), "page")
        .agg(_collect_sorted_links(copies_on_page).alias("links"), *totals)
        for df in running_totals_by_group_size(
            pairs, ["src"], ["dst"], sizes, hot_sources
        )
    ]


def _collect_sorted_links(copies: Column) -> Column:
    return sort_array(flatten(collect_list(array_repeat("dst", copies.cast("int")))))
