"""Rankings of the edge table ``link_edges``, and comparisons between ranking methods."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkrank.jobs.rank_table import rank_table
from linkrank.operators import convergence, hosts, hubs, monthly, topics, variants
from linkrank.operators.power import rank_vertices
from linkrank.plans.lineage import new_scratch_path
from linkrank.queries.inputs import (
    FIVE_STEP_SETTINGS,
    TEN_STEP_SETTINGS,
    load_crawl_graph,
    load_published_scores,
)
from linkrank.queries.sql_parts import (
    EDGE_TABLE_CTES,
    PAST_RANKS_CTES,
    POSITION_SQL,
    NODE_COUNT_SQL,
    build_rank_ctes,
)
from linkrank.settings import RankSettings
from linkrank.sources.tables import (
    load_table,
    overwrite_partitions,
    get_table_path,
    write_json_record,
)


def rank_edge_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write ``id`` and ``rank`` after ten iterations with a teleport term of ``0.15 / n``.

    This is the standard PageRank normalisation, where ranks sum to at most 1.
    """
    output = output or new_scratch_path(spark, "ranking")
    settings = RankSettings(iterations=10, teleport_n=None)
    return rank_table(spark, get_table_path(data_dir, "link_edges"), output, settings)


RANK_EDGE_TABLE_SQL = f"""
WITH RECURSIVE {EDGE_TABLE_CTES}, {build_rank_ctes(10, teleport=f"0.15 / {NODE_COUNT_SQL}")} SELECT id, rank FROM ranked
"""


def rank_until_converged(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Iterate until the ranks change by less than 0.1%, for at most 100 iterations.

    Use this when the required number of iterations is unknown. ``steps_run`` and ``converged``
    report the outcome, and the change in each iteration is written to ``output``.
    """
    graph = load_crawl_graph(spark, data_dir)
    ranks, changes = convergence.rank_until_converged(
        graph, RankSettings(iterations=100)
    )
    write_json_record(
        spark, output or new_scratch_path(spark, "convergence"), {"changes": changes}
    )
    return ranks


RANK_UNTIL_CONVERGED_SQL = f"""
WITH RECURSIVE {EDGE_TABLE_CTES}, {build_rank_ctes(100)},
settled AS (
    SELECT min(step) AS step FROM (
        SELECT a.step FROM ranked_steps a JOIN ranked_steps b ON b.id = a.id AND b.step = a.step - 1
        GROUP BY a.step HAVING sum(abs(a.rank - b.rank)) / sum(a.rank) < 0.001))
SELECT id, rank, r.step AS steps_run, s.step IS NOT NULL AS converged
FROM ranked_steps r JOIN settled s ON r.step = coalesce(s.step, 100)
"""


def rank_mass_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rank mass and total rank change for each iteration of a ten-iteration run.

    The totals show when the ranks converge and how much mass is lost at dead ends.
    """
    return convergence.audit_rank_mass(
        load_crawl_graph(spark, data_dir), TEN_STEP_SETTINGS
    )


RANK_MASS_AUDIT_SQL = f"""
WITH RECURSIVE {EDGE_TABLE_CTES}, {build_rank_ctes(10)}
SELECT a.step AS iteration, sum(a.rank) AS total_rank,
    sum(if(out_degree = 0, a.rank, 0)) AS dead_end_rank, max(a.rank) AS max_rank,
    sum(abs(a.rank - b.rank)) AS total_change
FROM ranked_steps a JOIN ranked_steps b ON b.id = a.id AND b.step = a.step - 1
JOIN lists ON lists.id = a.id GROUP BY a.step
"""


def rank_with_dead_end_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ten iterations, redistributing the rank of dead ends (dangling nodes) to all vertices.

    Rank mass is conserved, so ``rank`` is the probability that a random surfer is at the vertex.
    """
    return variants.rank_with_dead_end_spread(
        load_crawl_graph(spark, data_dir), iterations=10
    )


RANK_WITH_DEAD_END_SPREAD_SQL = f"""
WITH RECURSIVE {EDGE_TABLE_CTES},
flows AS (
    SELECT src, dst, 1 / count(*) OVER (PARTITION BY src) AS passed, 0 AS held FROM edges
    UNION ALL SELECT id, id, 0, (out_degree = 0)::INT FROM lists),
steps(step, id, rank) AS (
    SELECT 0, id, 1 / count(*) OVER () FROM vertices
    UNION ALL
    SELECT step + 1, dst,
        0.85 * sum(rank * passed) + (0.15 + 0.85 * sum(sum(rank * held)) OVER ()) / count(*) OVER ()
    FROM steps JOIN flows ON src = id WHERE step < 10 GROUP BY step, dst)
SELECT id, rank FROM steps WHERE step = 10
"""


def rank_weighted_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ten iterations of weighted PageRank, distributing rank in proportion to ``weight``.

    This lets a headline link contribute more than a footer link, for example.
    """
    return variants.rank_weighted(
        load_table(spark, data_dir, "link_edges"), TEN_STEP_SETTINGS
    )


_SANITISED_WEIGHT_SQL = (
    "if(weight IS NULL, 1, if(isfinite(weight) AND weight > 0, weight, 0))"
)
RANK_WEIGHTED_LINKS_SQL = f"""
WITH RECURSIVE {EDGE_TABLE_CTES}, {build_rank_ctes(10, weight=_SANITISED_WEIGHT_SQL)} SELECT id, rank FROM ranked
"""


def rank_warm_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five iterations, initialised with the scores of the latest published run.

    The web changes slowly, so previous scores are a much better starting point than uniform
    ranks. ``had_score`` flags the vertices that had a previous score.
    """
    scores = load_published_scores(spark, data_dir)
    return variants.rank_from_scores(
        load_crawl_graph(spark, data_dir), scores, FIVE_STEP_SETTINGS
    )


RANK_WARM_START_SQL = f"""
WITH RECURSIVE {EDGE_TABLE_CTES}, {PAST_RANKS_CTES},
{build_rank_ctes(5, start=f"coalesce(score, 1 / {NODE_COUNT_SQL})", vertices="vertices LEFT JOIN latest USING (id)")}
SELECT id, rank, id IN (SELECT id FROM latest) AS had_score FROM ranked
"""


def rank_by_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute personalised PageRank for each topic in ``topic_nodes``, seeded with its nodes.

    This measures importance within a topic rather than globally. Returns ``topic``, ``id``
    and ``rank``.
    """
    graph = load_crawl_graph(spark, data_dir)
    roots = topics.get_topic_roots(graph, load_table(spark, data_dir, "topic_nodes"))
    return topics.rank_by_topic(graph, roots, iterations=10)


RANK_BY_TOPIC_SQL = f"""
WITH RECURSIVE {EDGE_TABLE_CTES},
roots AS (
    SELECT topic, id, 1 / count(*) OVER (PARTITION BY topic) AS start
    FROM (SELECT DISTINCT topic, id FROM topic_nodes JOIN vertices ON id = node_id)),
flows AS (
    SELECT src, dst, 1 / count(*) OVER (PARTITION BY src) AS fraction FROM edges
    UNION ALL SELECT id, id, 0 FROM vertices),
steps(step, topic, id, rank) AS (
    SELECT 0, topic, id, start FROM roots
    UNION ALL
    SELECT step + 1, p.topic, dst, 0.15 * coalesce(r.start, 0) + 0.85 * sum(rank * fraction)
    FROM steps p JOIN flows ON src = p.id LEFT JOIN roots r ON r.topic = p.topic AND r.id = dst
    WHERE step < 10 GROUP BY step, p.topic, dst, r.start)
SELECT topic, id, rank FROM steps WHERE step = 10 AND rank > 0
"""


def rank_by_month(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill a five-iteration ranking of the graph as of the end of each month.

    The table is partitioned by ``month_start``, so each month can be recomputed independently.
    """
    ranks = monthly.rank_by_month(
        load_table(spark, data_dir, "link_edges"), FIVE_STEP_SETTINGS
    )
    return overwrite_partitions(
        ranks, output or new_scratch_path(spark, "monthly"), "month_start"
    )


RANK_BY_MONTH_SQL = f"""
WITH RECURSIVE {EDGE_TABLE_CTES},
dated AS (
    SELECT src, dst, date_trunc('month', make_timestamp(epoch_us(seen_at)))::DATE AS seen FROM raw),
known AS (
    SELECT month_start, src, dst
    FROM dated JOIN (SELECT DISTINCT seen AS month_start FROM dated) ON seen <= month_start),
sizes AS (
    SELECT month_start, count(DISTINCT id) AS n
    FROM (SELECT month_start, unnest([src, dst]) AS id FROM known) GROUP BY ALL),
linked AS (SELECT * FROM known WHERE src IS NOT NULL AND dst IS NOT NULL),
members AS (
    SELECT month_start, src AS id FROM linked
    UNION SELECT month_start, dst FROM known WHERE dst IS NOT NULL),
flows AS (
    SELECT *, 1 / count(*) OVER (PARTITION BY month_start, src) AS fraction FROM linked
    UNION ALL SELECT month_start, id, id, 0 FROM members),
steps(step, month_start, id, rank) AS (
    SELECT 0, month_start, id, 1 / n FROM members JOIN sizes USING (month_start)
    UNION ALL
    SELECT step + 1, p.month_start, dst, 0.15 / 4 + 0.85 * sum(rank * fraction)
    FROM steps p JOIN flows f ON f.month_start = p.month_start AND src = id
    WHERE step < 5 GROUP BY step, p.month_start, dst)
SELECT month_start, id, rank FROM steps WHERE step = 5
"""


def damping_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ten iterations with damping factors of 0.5, 0.85 and 0.95 in a single loop.

    A node that ranks highly only with high damping gets its rank from long paths or cycles.
    """
    return variants.damping_sweep(
        load_crawl_graph(spark, data_dir), [50, 85, 95], TEN_STEP_SETTINGS
    )


DAMPING_SWEEP_SQL = f"""
WITH RECURSIVE {EDGE_TABLE_CTES},
{build_rank_ctes(10, "low", damping=0.5, teleport="0.5 / 4")},
{build_rank_ctes(10, "usual")},
{build_rank_ctes(10, "high", damping=0.95, teleport="0.05 / 4")}
SELECT 50 AS damping_percent, * FROM low
UNION ALL SELECT 85, * FROM usual UNION ALL SELECT 95, * FROM high
"""


def teleport_divisor_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the rankings produced by ``teleport_n=4`` and ``teleport_n=None``.

    Run this before changing the setting to see which positions differ after five iterations.
    """
    return variants.teleport_divisor_effect(
        load_crawl_graph(spark, data_dir), FIVE_STEP_SETTINGS
    )


TELEPORT_DIVISOR_EFFECT_SQL = f"""
WITH RECURSIVE {EDGE_TABLE_CTES}, {build_rank_ctes(5, "c")}, {build_rank_ctes(5, "m", teleport=f"0.15 / {NODE_COUNT_SQL}")}
SELECT id, c.rank AS rank_constant, m.rank AS rank_measured,
    row_number() OVER (ORDER BY c.rank DESC, id) AS position_constant,
    row_number() OVER (ORDER BY m.rank DESC, id) AS position_measured
FROM c JOIN m USING (id)
"""


def hubs_and_authorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the HITS ``hub`` and ``authority`` scores of each vertex.

    PageRank rewards only inbound links; hub scores also identify directories worth crawling often.
    """
    return hubs.hubs_and_authorities(load_crawl_graph(spark, data_dir), iterations=10)


HUBS_AND_AUTHORITIES_SQL = f"""
WITH RECURSIVE {EDGE_TABLE_CTES},
moves AS (SELECT 0 AS parity, src, dst FROM edges UNION ALL SELECT 1, dst, src FROM edges),
halves(half, id, score) AS (
    SELECT 0, id, 1::DOUBLE FROM vertices
    UNION ALL
    SELECT half + 1, dst, sum(score) / sum(sum(score)) OVER ()
    FROM halves JOIN moves ON src = id AND parity = half % 2 WHERE half < 20 GROUP BY half, dst)
SELECT id, coalesce(max(score) FILTER (half = 20), 0) AS hub,
    coalesce(max(score) FILTER (half = 19), 0) AS authority
FROM halves GROUP BY id
"""


def top_ranked_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 nodes after ten iterations, with their ``url`` and ``host``.

    Useful as a quick sanity check of a crawl's ranking.
    """
    ranks = rank_vertices(load_crawl_graph(spark, data_dir), TEN_STEP_SETTINGS)
    return hosts.top_ranked(ranks, load_table(spark, data_dir, "node_urls"))


TOP_RANKED_NODES_SQL = f"""
WITH RECURSIVE {EDGE_TABLE_CTES}, {build_rank_ctes(10)}
SELECT {POSITION_SQL} AS position, id, rank, url, host
FROM ranked LEFT JOIN node_urls ON node_id = id QUALIFY position <= 100
"""
