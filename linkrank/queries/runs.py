"""The ranking run and its stages, on the text archived in ``edge_lines`` and ``state_lines``.

Each query exports the lines to text files, runs the file-based job on them with malformed lines
quarantined, and returns the job's output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from linkrank.functions.text import join_ids
from linkrank.jobs import stages
from linkrank.jobs.rank_run import RunFolder, rank_edge_folder, resume_state_folder
from linkrank.plans.lineage import new_scratch_path
from linkrank.queries.sql_parts import (
    EDGE_LINES_CTES,
    POSITION_SQL,
    STATE_LINES_CTES,
    NODE_COUNT_SQL,
    build_rank_ctes,
)
from linkrank.settings import RankSettings
from linkrank.sources import text
from linkrank.sources.replay import export_lines_to_text_files


def rank_edge_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rank the edge lists with the default single iteration and write the result as text.

    This is the standard run. Returns the published files as ``position``, ``rank`` and
    ``id``, where ``position`` is the line number across those files.
    """
    run_folder = _rank_edge_lines(spark, data_dir, output, RankSettings())
    return text.read_ranking(spark, run_folder.ranking, positions=True)


RANK_EDGE_FILES_SQL = f"""
WITH RECURSIVE {EDGE_LINES_CTES}, {build_rank_ctes(1)}
SELECT {POSITION_SQL} AS position, rank, id FROM ranked
"""


def count_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct ids in the edge lists and return a single row with column ``n``.

    The count is exact because every rank depends on ``1 / n``.
    """
    node_count = stages.count_nodes_in_folder(
        spark, export_lines_to_text_files(spark, data_dir, "edge_lines")
    )
    return spark.range(1, numPartitions=1).select(
        lit(node_count).cast("long").alias("n")
    )


COUNT_NODES_SQL = f"WITH {EDGE_LINES_CTES} SELECT n FROM counted"


def init_state(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the initial state from the edge lists and save it.

    Later stages do not need the edge lists. Returns the saved ``id``, ``rank`` and
    ``links``.
    """
    output = output or new_scratch_path(spark, "start")
    source_path = export_lines_to_text_files(spark, data_dir, "edge_lines")
    stages.init_folder(
        spark, source_path, f"{output}/state", quarantine=f"{output}/quarantine"
    )
    return text.read_state(spark, f"{output}/state").withColumn(
        "links", join_ids("links")
    )


INIT_STATE_SQL = (
    f"WITH {EDGE_LINES_CTES} SELECT id, 1 / {NODE_COUNT_SQL} AS rank, links FROM lists"
)


def rank_step(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run one iteration on the saved state and save the result.

    This lets a scheduler run each iteration as a separate job. Returns the new ``id``, ``rank``
    and ``links``.
    """
    output = output or new_scratch_path(spark, "step")
    source_path = export_lines_to_text_files(spark, data_dir, "state_lines")
    stages.step_folder(
        spark, source_path, f"{output}/state", quarantine=f"{output}/quarantine"
    )
    return text.read_state(spark, f"{output}/state").withColumn(
        "links", join_ids("links")
    )


RANK_STEP_SQL = f"""
WITH {STATE_LINES_CTES}
SELECT id, 0.15 / 4 + 0.85 * mass AS rank, links FROM lists JOIN masses USING (id)
"""


def sort_ranking(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the saved state's ranks in descending order, without further iterations.

    Returns ``position``, ``rank`` and ``id`` for each line of the published files.
    """
    output = output or new_scratch_path(spark, "sorted")
    source_path = export_lines_to_text_files(spark, data_dir, "state_lines")
    stages.sort_folder(
        spark, source_path, f"{output}/ranking", quarantine=f"{output}/quarantine"
    )
    return text.read_ranking(spark, f"{output}/ranking", positions=True)


SORT_RANKING_SQL = (
    f"WITH {STATE_LINES_CTES} SELECT {POSITION_SQL} AS position, rank, id FROM state"
)


def resume_from_state(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Resume from the saved state for five more iterations and publish the result.

    Use this when a completed run had too few iterations. Returns ``position``, ``rank``
    and ``id``.
    """
    output = output or new_scratch_path(spark, "run")
    source_path = export_lines_to_text_files(spark, data_dir, "state_lines")
    settings = RankSettings(iterations=5)
    report = resume_state_folder(
        spark, source_path, output, settings, quarantine=f"{output}/quarantine"
    )
    return text.read_ranking(spark, report.folder.ranking, positions=True)


RESUME_FROM_STATE_SQL = f"""
WITH RECURSIVE {STATE_LINES_CTES}, {build_rank_ctes(4, start="0.15 / 4 + 0.85 * mass", vertices="masses")}
SELECT {POSITION_SQL} AS position, rank, id FROM ranked
"""


def rank_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return every state of a three-iteration run, including the initial state.

    Use the ``iteration``, ``id``, ``rank`` and ``links`` columns to trace how a rank was computed.
    """
    run_folder = _rank_edge_lines(spark, data_dir, output, RankSettings(iterations=3))
    return run_folder.history(spark).withColumn("links", join_ids("links"))


RANK_HISTORY_SQL = f"""
WITH RECURSIVE {EDGE_LINES_CTES}, {build_rank_ctes(3)}
SELECT step AS iteration, id, rank, links FROM ranked_steps JOIN lists USING (id)
"""


def rank_with_given_count(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run two iterations with the node count fixed at one million.

    A fixed count keeps the initial rank constant across crawls and avoids counting the nodes.
    Returns ``id`` and ``rank``.
    """
    run_folder = _rank_edge_lines(
        spark, data_dir, output, RankSettings(iterations=2, n=1_000_000)
    )
    return text.read_ranking(spark, run_folder.ranking).select("id", "rank")


RANK_WITH_GIVEN_COUNT_SQL = f"""
WITH RECURSIVE {EDGE_LINES_CTES}, {build_rank_ctes(2, start="1 / 1000000")} SELECT id, rank FROM ranked
"""


def _rank_edge_lines(
    spark: SparkSession, data_dir: str, output: str | None, settings: RankSettings
) -> RunFolder:
    output = output or new_scratch_path(spark, "run")
    source_path = export_lines_to_text_files(spark, data_dir, "edge_lines")
    report = rank_edge_folder(
        spark, source_path, output, settings, quarantine=f"{output}/quarantine"
    )
    return report.folder
