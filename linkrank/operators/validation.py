"""Data quality checks to run on edge lists and saved states before ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    explode,
    get,
    lit,
    posexplode,
    size,
)

from linkrank.functions.nodes import is_node
from linkrank.plans.skew import semi_join
from linkrank.settings import NO_NODE_SENTINEL
from linkrank.sources.lines import with_tokens


def build_edge_file_report(
    lines: DataFrame, sentinel: str | None = NO_NODE_SENTINEL
) -> DataFrame:
    """Count each type of ``line`` per ``file_name`` of an edge list.

    Blank, one-token, no-node and edge lines add up to ``lines``. A file has ``passed`` if it
    has no one-token lines, the only type that fails a run.
    """
    token_count = size("tokens")
    src, dst = get("tokens", 0), get("tokens", 1)
    is_edge = is_node(src, sentinel) & is_node(dst, sentinel)
    return (
        with_tokens(lines)
        .groupBy("file_name")
        .agg(
            count("*").alias("lines"),
            count_if(token_count == 0).alias("blank_lines"),
            count_if(token_count == 1).alias("one_token_lines"),
            count_if((token_count > 1) & ~is_edge).alias("no_node_lines"),
            count_if(is_edge).alias("edges"),
            count_if(token_count > 2).alias("extra_token_lines"),
            count_if(is_edge & (src == dst)).alias("self_loops"),
        )
        .withColumn("passed", col("one_token_lines") == 0)
    )


def count_mentions(
    tokens: DataFrame, sentinel: str | None = NO_NODE_SENTINEL
) -> DataFrame:
    """Count each node's occurrences as a first, second or later token, and flag the vertices.

    Nodes that are not vertices explain why a run can count more nodes than it ranks.
    """
    position = col("place")
    return (
        tokens.select(is_node(get("tokens", 1), sentinel).alias("has_target"), "tokens")
        .select("has_target", posexplode("tokens").alias("place", "id"))
        .filter(is_node(col("id"), sentinel))
        .groupBy("id")
        .agg(
            count_if(position == 0).alias("as_first"),
            count_if(position == 1).alias("as_second"),
            count_if(position > 1).alias("as_extra"),
            bool_or((position < 2) & col("has_target")).alias("is_vertex"),
        )
    )


def find_state_issues(parsed: DataFrame) -> DataFrame:
    """Return ``file_name``, ``line_no``, ``finding`` and ``id`` per issue in parsed state lines.

    ``no_rank`` and ``bad_rank`` lines would fail a run. ``repeated_id`` flags every valid line
    with a duplicate id, and ``unknown_link`` flags lines linking to an id with no valid line.
    """
    columns = ["file_name", "line_no", "finding", "id"]
    malformed = parsed.filter(col("finding").isNotNull()).select(*columns)
    valid = parsed.filter(col("finding").isNull())
    line_ids = valid.select("file_name", "line_no", "id")
    links = valid.select("file_name", "line_no", "id", explode("links").alias("link"))

    duplicate_ids = line_ids.groupBy("id").count().filter(col("count") > 1).select("id")
    unknown_ids = (
        links.select("link", lit(False).alias("has_line"))
        .unionByName(
            line_ids.select(col("id").alias("link"), lit(True).alias("has_line"))
        )
        .groupBy("link")
        .agg(bool_or("has_line").alias("has_line"))
        .filter(~col("has_line"))
        .select("link")
    )
    duplicates = semi_join(line_ids, duplicate_ids).withColumn(
        "finding", lit("repeated_id")
    )
    dangling = semi_join(links, unknown_ids).withColumn("finding", lit("unknown_link"))
    return malformed.unionByName(duplicates).unionByName(
        dangling.select(*columns).distinct()
    )
