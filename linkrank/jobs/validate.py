"""Jobs that validate input files, write a report and quarantine malformed lines.

Each job writes the ``report`` and ``quarantine`` tables to its output folder and returns the
report. Quarantined lines are stored verbatim, with their file name, line number and finding.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from linkrank.functions.text import has_one_token
from linkrank.operators.validation import build_edge_file_report, find_state_issues
from linkrank.plans.lineage import stage
from linkrank.sources import folders
from linkrank.sources.lines import read_lines, read_numbered_lines
from linkrank.sources.tables import write_table
from linkrank.sources.text import parse_edge_lines, parse_state_lines


def validate_edge_lines(lines: DataFrame, output: str) -> DataFrame:
    """Validate an edge list given as ``file_name``, ``line_no`` and ``line`` columns."""
    _quarantine_malformed_lines(parse_edge_lines(lines), output)
    return write_table(build_edge_file_report(lines), f"{output}/report")


def validate_edge_folder(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Validate a folder of edge lists."""
    folders.require_disjoint_paths(spark, source, output)
    is_single_token = has_one_token(col("line"))
    _quarantine_malformed_lines(
        parse_edge_lines(read_numbered_lines(spark, source, only=is_single_token)),
        output,
    )
    return write_table(
        build_edge_file_report(read_lines(spark, source)), f"{output}/report"
    )


def validate_state_lines(lines: DataFrame, output: str) -> DataFrame:
    """Validate a saved state given as ``file_name``, ``line_no`` and ``line`` columns."""
    # Parse once and stage for reuse across checks; keep the raw text only for malformed lines.
    malformed_text = when(col("finding").isNotNull(), col("line")).alias("line")
    parsed = parse_state_lines(lines)
    parsed = stage(
        parsed.select("file_name", "line_no", "finding", "id", "links", malformed_text)
    )
    _quarantine_malformed_lines(parsed, output)
    return write_table(find_state_issues(parsed), f"{output}/report")


def validate_state_folder(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Validate a saved state folder."""
    folders.require_disjoint_paths(spark, source, output)
    return validate_state_lines(read_numbered_lines(spark, source), output)


def _quarantine_malformed_lines(parsed: DataFrame, output: str) -> None:
    malformed = parsed.filter(col("finding").isNotNull())
    write_table(
        malformed.select("file_name", "line_no", "finding", "line"),
        f"{output}/quarantine",
    )
