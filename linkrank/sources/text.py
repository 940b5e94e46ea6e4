"""Readers and writers for the three text formats: edge lists, saved states and rankings.

==========  ================================  ==========================================
Format      Line                              Columns
==========  ================================  ==========================================
Edge list   ``src dst``                       ``tokens``, or ``src`` and ``dst``
State       ``id<TAB>rank link link ...``     ``id``, ``rank`` and the array ``links``
Ranking     ``rank<TAB>id``, highest first    ``rank`` and ``id``
==========  ================================  ==========================================

Blank lines are skipped and comments are not supported. A malformed line fails the job that
reads it, unless the reader is given a ``quarantine`` path to write such lines to.

Readers are lazy. With ``staged``, they eagerly parse the text into a staging table in the shared
directory, so a job that reuses the rows scans the text only once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    format_string,
    get,
    raise_error,
    size,
    struct,
    when,
)

from linkrank.functions.text import (
    format_edge_line,
    parse_finite_number,
    has_one_token,
    format_ranking_line,
    format_state_line,
    token_at,
)
from linkrank.plans.lineage import stage
from linkrank.plans.ordering import sort_balanced
from linkrank.sources.lines import (
    add_column_with_pushdown_barrier,
    read_lines,
    read_numbered_lines,
    with_tokens,
    write_lines,
)
from linkrank.sources.tables import write_table


def parse_edge_lines(lines: DataFrame) -> DataFrame:
    """Add ``tokens``, and a ``finding`` that is ``one_token`` for a malformed line, else null."""
    finding = when(has_one_token(col("line")), "one_token")
    return with_tokens(lines).withColumn("finding", finding)


def parse_state_heads(lines: DataFrame) -> DataFrame:
    """Parse ``id`` and ``rank`` from each non-blank state line, without parsing its links.

    ``finding`` is ``no_rank`` or ``bad_rank`` for a malformed line, else null.
    """
    head = struct(token_at("line", 0).alias("id"), token_at("line", 1).alias("rank"))
    heads = add_column_with_pushdown_barrier(lines, "head", head).filter(
        col("head.id") != ""
    )
    heads = add_column_with_pushdown_barrier(
        heads, "rank", parse_finite_number(col("head.rank"))
    )
    finding = when(col("head.rank") == "", "no_rank").when(
        col("rank").isNull(), "bad_rank"
    )
    return heads.withColumns({"id": col("head.id"), "finding": finding}).drop("head")


def parse_state_lines(lines: DataFrame) -> DataFrame:
    """Parse state lines like ``parse_state_heads`` and add the ``links`` array."""
    links = F.slice("tokens", 3, size("tokens"))
    return with_tokens(parse_state_heads(lines)).withColumn("links", links)


def parse_valid_state(lines: DataFrame) -> DataFrame:
    """Parse state lines into ``id``, ``rank`` and ``links``, dropping malformed lines."""
    parsed = parse_state_lines(lines)
    return parsed.filter(col("finding").isNull()).select("id", "rank", "links")


def validate_lines(parsed: DataFrame, quarantine: str | None) -> DataFrame:
    """Return the valid lines. Malformed lines go to ``quarantine`` if set, or fail the job."""
    is_valid = col("finding").isNull()
    if quarantine is not None:
        write_table(
            parsed.filter(~is_valid).select("file_name", "finding", "line"), quarantine
        )
        return parsed.filter(is_valid)
    # Validate in a filter so the check always runs; column pruning could drop it from a projection.
    message = format_string(
        "Malformed line in %s (%s): %s", "file_name", "finding", "line"
    )
    return parsed.filter(when(is_valid, True).otherwise(raise_error(message)))


def _parse_text_files(
    spark: SparkSession,
    path: str,
    parser: Callable[[DataFrame], DataFrame],
    columns: Sequence[str],
    staged: bool,
) -> DataFrame:
    """Parse lines into ``columns`` and ``finding``, plus the file name and text if malformed."""
    is_malformed = col("finding").isNotNull()
    error_cols = [
        when(is_malformed, col(name)).alias(name) for name in ("file_name", "line")
    ]
    parsed = parser(read_lines(spark, path)).select(*columns, "finding", *error_cols)
    return stage(parsed) if staged else parsed


def tokens_to_edges(tokens: DataFrame) -> DataFrame:
    """Select the first two ``tokens`` of each row as ``src`` and ``dst``."""
    return tokens.select(get("tokens", 0).alias("src"), get("tokens", 1).alias("dst"))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``tokens`` of each non-blank line in a text file or directory."""
    return (
        with_tokens(read_lines(spark, path)).filter(size("tokens") > 0).select("tokens")
    )


def read_edge_tokens(
    spark: SparkSession,
    path: str,
    quarantine: str | None = None,
    *,
    staged: bool = False,
) -> DataFrame:
    """Read the ``tokens`` of an edge list, treating single-token lines as malformed.

    A quarantined line produces no edge, but its token is still returned and counts as a node.
    """
    parsed = _parse_text_files(spark, path, parse_edge_lines, ["tokens"], staged)
    valid_lines = validate_lines(parsed, quarantine)
    output_lines = valid_lines if quarantine is None else parsed
    return output_lines.filter(size("tokens") > 0).select("tokens")


def read_edges(
    spark: SparkSession,
    path: str,
    quarantine: str | None = None,
    *,
    staged: bool = False,
) -> DataFrame:
    """Read an edge list as ``src`` and ``dst`` rows, ignoring extra tokens."""
    tokens = read_edge_tokens(spark, path, quarantine, staged=staged)
    return tokens_to_edges(tokens.filter(size("tokens") > 1))


def write_edges(edges: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write an edge list. Each endpoint must be a single token."""
    write_lines(edges, format_edge_line(col("src"), col("dst")), path, mode)


def read_state(
    spark: SparkSession,
    path: str,
    quarantine: str | None = None,
    *,
    staged: bool = False,
) -> DataFrame:
    """Read a saved state as ``id``, ``rank`` and ``links`` rows."""
    parsed = _parse_text_files(
        spark, path, parse_state_lines, ["id", "rank", "links"], staged
    )
    return validate_lines(parsed, quarantine).select("id", "rank", "links")


def read_state_ranks(
    spark: SparkSession,
    path: str,
    quarantine: str | None = None,
    *,
    staged: bool = False,
) -> DataFrame:
    """Read a saved state's ``id`` and ``rank``, skipping the expensive ``links`` parsing."""
    parsed = _parse_text_files(spark, path, parse_state_heads, ["id", "rank"], staged)
    return validate_lines(parsed, quarantine).select("id", "rank")


def write_state(state: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a state as text from which a run can resume."""
    write_lines(
        state, format_state_line(col("id"), col("rank"), col("links")), path, mode
    )


def write_ranking(ranks: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``rank`` and ``id``, sorted by descending rank across part files in name order."""
    ranking = sort_balanced(ranks.select("rank", "id"), [desc("rank"), "id"])
    write_lines(ranking, format_ranking_line(col("rank"), col("id")), path, mode)


def read_ranking(
    spark: SparkSession, path: str, *, positions: bool = False
) -> DataFrame:
    """Read a ranking as ``rank`` and ``id`` rows, optionally with a 1-based ``position``."""
    fields = [
        get("tokens", 0).cast("double").alias("rank"),
        get("tokens", 1).alias("id"),
    ]
    if not positions:
        return with_tokens(read_lines(spark, path)).select(*fields)
    lines = read_numbered_lines(spark, path, across_files=True)
    return with_tokens(lines).select(col("line_no").alias("position"), *fields)
