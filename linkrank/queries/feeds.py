"""Incremental queries over the ``link_changes`` change feed or a growing directory of edge lists.

Archived rows are replayed in several batches. For each batch, a stream is started and then stopped
once it has caught up, as in a scheduled job, so every run resumes from the previous checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from linkrank.functions.text import join_ids
from linkrank.jobs.upkeep import LinkStore, patch_state_folder
from linkrank.operators.graph import count_edge_pairs
from linkrank.plans.lineage import new_scratch_path
from linkrank.queries.inputs import load_published_scores
from linkrank.queries.sql_parts import (
    LATEST_CHANGES_CTE,
    EDGE_LINES_CTES,
    EDGE_TABLE_CTES,
    PAST_RANKS_CTES,
    STATE_LINES_CTES,
    build_rank_ctes,
)
from linkrank.sources import replay, text
from linkrank.sources.tables import load_table
from linkrank.streaming.base import FileStreamJob
from linkrank.streaming.bursts import InlinkBurstDetector
from linkrank.streaming.degrees import DegreeTracker
from linkrank.streaming.lost_links import LostBacklinkTracker
from linkrank.streaming.new_nodes import NewNodeTracker
from linkrank.streaming.ranking import RankingPublisher


def merge_link_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change feed into the stored edges incrementally, without rewriting them.

    Returns the active pairs, each with its ``copies`` and ``last_change_id``.
    """
    store = LinkStore(spark, new_scratch_path(spark, "links"))
    store.load(count_edge_pairs(load_table(spark, data_dir, "link_edges")))
    for batch_id, batch in enumerate(_load_change_batches(spark, data_dir)):
        store.merge(batch_id, batch)
    return store.live_pairs()


MERGED_LINKS_SQL = f"""
WITH {EDGE_TABLE_CTES}, {LATEST_CHANGES_CTE}
SELECT src, dst, coalesce(copies, 1) AS copies, change_id AS last_change_id
FROM (SELECT src, dst, count(*) AS copies FROM edges GROUP BY ALL)
FULL JOIN decisions USING (src, dst) WHERE op IS DISTINCT FROM 'remove'
"""


def patch_saved_state(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply the change feed to the links of the saved state, leaving its ranks unchanged.

    A run can then warm-start from nearly converged ranks instead of starting from scratch.
    """
    output = output or new_scratch_path(spark, "patched")
    source_path = replay.export_lines_to_text_files(spark, data_dir, "state_lines")
    changes = load_table(spark, data_dir, "link_changes")
    patch_state_folder(
        spark, source_path, changes, f"{output}/state", f"{output}/quarantine"
    )
    return text.read_state(spark, f"{output}/state").withColumn(
        "links", join_ids("links")
    )


PATCHED_STATE_SQL = rf"""
WITH {STATE_LINES_CTES}, {LATEST_CHANGES_CTE},
adds AS (SELECT src, dst FROM decisions WHERE op = 'add'),
heads AS (
    SELECT id, coalesce(sum(rank), 0.0375) AS rank
    FROM (SELECT id, rank FROM state UNION ALL SELECT unnest([src, dst]), NULL FROM adds)
    WHERE regexp_full_match(id, '[^ \t\n\r\f]+') GROUP BY id),
patched AS (
    SELECT src, dst FROM edges ANTI JOIN (FROM decisions WHERE op = 'remove') USING (src, dst)
    UNION ALL SELECT src, dst FROM adds ANTI JOIN edges USING (src, dst)
    WHERE dst IN (SELECT id FROM heads))
SELECT id, rank, coalesce(string_agg(dst, ' ' ORDER BY dst), '') AS links
FROM heads LEFT JOIN patched ON src = id GROUP BY id, rank
"""


def stream_rank_edge_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish the ranking whenever new edge files arrive, and return the final ranking.

    The result matches a batch run over the same files.
    """
    job = RankingPublisher(spark, new_scratch_path(spark, "live-ranking"))
    batches = replay.split_by_file(load_table(spark, data_dir, "edge_lines"))
    return _replay_stream(job, batches, replay.add_text).select("id", "rank")


LIVE_RANKING_SQL = f"WITH RECURSIVE {EDGE_LINES_CTES}, {build_rank_ctes(1)} SELECT id, rank FROM ranked"


def stream_new_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the ids in newly added links that are missing from ``node_urls``.

    The crawler has not discovered these nodes yet; ``adds`` counts the link additions for each.
    """
    urls = load_table(spark, data_dir, "node_urls")
    return _replay_stream(
        NewNodeTracker(spark, new_scratch_path(spark, "new-nodes"), urls),
        _load_change_batches(spark, data_dir),
    )


NEW_NODES_SQL = """
SELECT id, min(changed_at) AS first_seen, max(changed_at) AS last_seen,
    count(DISTINCT change_id) AS adds
FROM (SELECT *, unnest([src, dst]) AS id FROM link_changes WHERE op = 'add')
WHERE id <> '0' AND id NOT IN (SELECT node_id FROM node_urls) GROUP BY id
"""


def stream_live_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each node's ``out_degree`` and ``in_degree`` from the change feed.

    The counts are updated incrementally, without recomputing them over the full graph.
    """
    job = DegreeTracker(spark, new_scratch_path(spark, "live-degrees"))
    job.load(load_table(spark, data_dir, "link_edges"))
    return _replay_stream(job, _load_change_batches(spark, data_dir))


LIVE_DEGREES_SQL = f"""
SELECT id, count(*) FILTER (leaves) AS out_degree, count(*) FILTER (NOT leaves) AS in_degree
FROM (SELECT unnest([src, dst]) AS id, unnest([true, false]) AS leaves FROM ({MERGED_LINKS_SQL}))
GROUP BY id
"""


def stream_inlink_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag nodes that gain links from ten or more distinct sources within an hourly window.

    Such a burst suggests breaking news or a spam campaign, and is worth reviewing either way.
    """
    return _replay_stream(
        InlinkBurstDetector(spark, new_scratch_path(spark, "bursts")),
        _load_change_batches(spark, data_dir),
    )


INLINK_BURSTS_SQL = """
SELECT dst, to_timestamp(floor(epoch(changed_at) / 3600) * 3600) AS hour_start,
    count(DISTINCT src) AS sources
FROM link_changes
WHERE op = 'add' AND src <> dst AND src <> '0' AND dst <> '0'
    AND received_at <= changed_at + INTERVAL 24 HOURS
GROUP BY dst, hour_start HAVING sources >= 10
"""


def stream_lost_backlinks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the count and total source score of each node's removed backlinks.

    A large ``lost_score`` signals a drop in rank before the next run shows it.
    """
    scores = load_published_scores(spark, data_dir)
    job = LostBacklinkTracker(spark, new_scratch_path(spark, "lost-links"), scores)
    return _replay_stream(job, _load_change_batches(spark, data_dir))


LOST_BACKLINKS_SQL = f"""
WITH {LATEST_CHANGES_CTE}, {PAST_RANKS_CTES}
SELECT dst, count(*) AS lost_links, coalesce(sum(score), 0) AS lost_score,
    max(changed_at) AS last_lost_at
FROM decisions LEFT JOIN latest ON id = src WHERE op = 'remove' GROUP BY dst
"""


def _load_change_batches(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return replay.split_by_arrival_time(load_table(spark, data_dir, "link_changes"))


def _replay_stream(
    job: FileStreamJob,
    batches: Sequence[DataFrame],
    write_batch: Callable[[DataFrame, str], None] = replay.add_parquet,
) -> DataFrame:
    input_dir = new_scratch_path(job.spark, "inbox")
    for batch in batches:
        write_batch(batch, input_dir)
        job.catch_up(input_dir)
    return job.result()
