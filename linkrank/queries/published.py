"""Reports on the published rankings in ``past_ranks``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkrank.jobs.upkeep import CurrentRanks
from linkrank.operators import archive
from linkrank.plans.lineage import new_scratch_path
from linkrank.queries.sql_parts import PAST_RANKS_CTES
from linkrank.sources.tables import load_table


def rank_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ``position``, ``percentile`` and ``cumulative_share`` for each score in its run.

    Unlike raw scores, these can be compared between runs of different size.
    """
    return archive.rank_percentiles(load_table(spark, data_dir, "past_ranks"))


RANK_PERCENTILES_SQL = f"""
WITH {PAST_RANKS_CTES}
SELECT run_date, node_id, rank() OVER (run ORDER BY score DESC) AS position,
    cume_dist() OVER (run ORDER BY score) AS percentile,
    sum(score) OVER (run ORDER BY score DESC) / sum(score) OVER run AS cumulative_share
FROM runs WINDOW run AS (PARTITION BY run_date)
"""


def rank_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each node's position between the two most recent runs.

    Returns both positions, ``places_gained`` and the ``movement`` category.
    """
    return archive.rank_movers(load_table(spark, data_dir, "past_ranks"))


RANK_MOVERS_SQL = f"""
WITH {PAST_RANKS_CTES},
placed AS (
    SELECT node_id, dense_rank() OVER (ORDER BY run_date DESC) AS age,
        rank() OVER (PARTITION BY run_date ORDER BY score DESC) AS position
    FROM runs)
SELECT node_id, max(position) FILTER (age = 2) AS old_position,
    max(position) FILTER (age = 1) AS new_position, old_position - new_position AS places_gained,
    CASE WHEN old_position IS NULL THEN 'entered' WHEN new_position IS NULL THEN 'left'
        WHEN places_gained > 0 THEN 'up' WHEN places_gained < 0 THEN 'down' ELSE 'same'
    END AS movement
FROM placed WHERE age <= 2 GROUP BY node_id
"""


def ranking_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Spearman correlation and top-100 overlap between consecutive runs.

    Rankings are normally stable, so a sudden drop suggests a bad crawl or a faulty job.
    """
    return archive.ranking_agreement(load_table(spark, data_dir, "past_ranks"))


RANKING_AGREEMENT_SQL = f"""
WITH {PAST_RANKS_CTES},
successions AS (
    SELECT run_date, lag(run_date) OVER (ORDER BY run_date) AS previous_date
    FROM (SELECT DISTINCT run_date FROM runs) QUALIFY previous_date IS NOT NULL),
marked AS (
    SELECT *, row_number() OVER (PARTITION BY run_date ORDER BY score DESC, node_id) <= 100 AS leads
    FROM runs),
common AS (
    SELECT s.run_date, a.leads AND b.leads AS leads,
        rank() OVER (PARTITION BY s.run_date ORDER BY a.score)
            + count(*) OVER (PARTITION BY s.run_date, a.score) / 2 AS x,
        rank() OVER (PARTITION BY s.run_date ORDER BY b.score)
            + count(*) OVER (PARTITION BY s.run_date, b.score) / 2 AS y
    FROM successions s JOIN marked a ON a.run_date = s.run_date
    JOIN marked b ON b.run_date = previous_date AND b.node_id = a.node_id)
SELECT run_date, previous_date, count(x) AS common_nodes,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS spearman,
    count(*) FILTER (leads) AS top_overlap
FROM successions LEFT JOIN common USING (run_date) GROUP BY ALL
"""


def upsert_current_ranks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the runs, oldest first, into a table with the latest score for each node.

    Readers can then use a key lookup instead of scanning the archive.
    """
    past_ranks = load_table(spark, data_dir, "past_ranks")
    table = CurrentRanks(spark, output or new_scratch_path(spark, "current-ranks"))
    for run_date in archive.get_run_dates(past_ranks):
        table.merge(run_date, archive.get_run_scores(past_ranks, run_date))
    return table.read()


CURRENT_RANKS_SQL = f"""
WITH {PAST_RANKS_CTES},
histories AS (
    SELECT node_id, list(score ORDER BY run_date DESC) AS scores,
        min(run_date) AS first_run, max(run_date) AS last_run
    FROM runs GROUP BY node_id)
SELECT node_id, scores[1] AS score, scores[2] AS previous_score, first_run, last_run,
    len(scores) AS runs, last_run = max(last_run) OVER () AS is_current
FROM histories
"""
