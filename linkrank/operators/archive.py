"""Reports on an archive of published rankings: ``run_date``, ``node_id`` and ``score``.

Rows loaded more than once are deduplicated. Many nodes in a run tie at the lowest score, so
positions are computed per distinct score and then joined back to the nodes.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrays_zip,
    col,
    count,
    desc,
    get,
    inline,
    lit,
    percentile_approx,
    sqrt,
    try_divide,
    when,
)

from linkrank.plans.lineage import stage, stage_with_metrics
from linkrank.plans.ordering import with_running_totals, top_n_per_group
from linkrank.plans.skew import HotKeys, skew_join


def deduplicate_scores(past_ranks: DataFrame) -> DataFrame:
    """Return one row per run and node, keeping the highest score."""
    return past_ranks.groupBy("run_date", "node_id").agg(F.max("score").alias("score"))


def get_run_dates(past_ranks: DataFrame) -> list[date]:
    """Return the run dates in ascending order. There is at most one run per day."""
    return sorted(
        row["run_date"] for row in past_ranks.select("run_date").distinct().collect()
    )


def get_run_scores(past_ranks: DataFrame, run_date: date | None) -> DataFrame:
    """Return ``id`` and ``score`` for the given run."""
    run = past_ranks.filter(col("run_date") == lit(run_date))
    return run.groupBy(col("node_id").alias("id")).agg(F.max("score").alias("score"))


def get_latest_run_date(past_ranks: DataFrame) -> date | None:
    """Return the date of the latest run, or ``None`` if there are no runs."""
    return past_ranks.agg(F.max("run_date")).first()[0]


def get_latest_scores(past_ranks: DataFrame) -> DataFrame:
    """Return ``id`` and ``score`` for the latest run."""
    return get_run_scores(past_ranks, get_latest_run_date(past_ranks))


def rank_percentiles(past_ranks: DataFrame) -> DataFrame:
    """Compute each node's ``position``, ``percentile`` and ``cumulative_share`` within its run.

    ``position`` is one plus the number of nodes with a higher score. ``percentile`` is the
    fraction of nodes with an equal or lower score. ``cumulative_share`` is the share of the run's
    total score held by nodes with an equal or higher score. Tied nodes get the same values.
    """
    scores, metrics = stage_with_metrics(
        deduplicate_scores(past_ranks), rows=count("*")
    )
    nodes_above = col("running_nodes") - col("nodes")
    score_stats = _aggregate_by_score(scores, metrics["rows"]).select(
        "run_date",
        "score",
        (nodes_above + 1).alias("position"),
        ((col("total_nodes") - nodes_above) / col("total_nodes")).alias("percentile"),
        (col("running_mass") / col("total_mass")).alias("cumulative_share"),
    )
    keys = ["run_date", "score"]
    ranked = skew_join(
        scores, score_stats, keys, "inner", HotKeys.find(scores, keys, metrics["rows"])
    )
    return ranked.select(
        "run_date", "node_id", "position", "percentile", "cumulative_share"
    )


def rank_movers(past_ranks: DataFrame) -> DataFrame:
    """Compute each node's change in position between the two latest runs.

    Returns ``node_id``, ``old_position``, ``new_position``, ``places_gained`` and ``movement``:
    ``entered``, ``left``, ``up``, ``down`` or ``same``.
    """
    latest_dates = get_run_dates(past_ranks)[-2:]
    is_latest_run = col("run_date") == lit(max(latest_dates, default=None))
    old = col("old_position")
    new = col("new_position")
    movement = (
        when(old.isNull(), "entered")
        .when(new.isNull(), "left")
        .when(new < old, "up")
        .when(new > old, "down")
        .otherwise("same")
    )
    return (
        rank_percentiles(past_ranks.filter(col("run_date").isin(latest_dates)))
        .groupBy("node_id")
        .agg(
            F.max(when(~is_latest_run, col("position"))).alias("old_position"),
            F.max(when(is_latest_run, col("position"))).alias("new_position"),
        )
        .withColumns({"places_gained": old - new, "movement": movement})
    )


def ranking_agreement(past_ranks: DataFrame, top: int = 100) -> DataFrame:
    """Measure how well each run agrees with the previous one, to detect broken runs.

    Returns ``run_date``, ``previous_date``, ``common_nodes``, their rank correlation ``spearman``
    (null if either side is constant) and ``top_overlap``, the number of nodes among the ``top``
    highest-ranked in both runs.
    """
    dates = get_run_dates(past_ranks)
    date_array = lit(dates).cast("array<date>")
    run_number = array_position(date_array, col("run_date")).cast("int")
    scores = stage(deduplicate_scores(past_ranks))

    def join_previous_run(df: DataFrame) -> DataFrame:
        previous = df.select(
            get(date_array, run_number).alias("run_date"),
            "node_id",
            col("score").alias("old"),
        )
        return df.withColumnRenamed("score", "new").join(
            previous, ["run_date", "node_id"]
        )

    top_nodes = top_n_per_group(scores, ["run_date"], [desc("score"), "node_id"], top)
    overlap = (
        join_previous_run(top_nodes)
        .groupBy("run_date")
        .agg(count("*").alias("top_overlap"))
    )
    runs = top_nodes.filter((col("position") == 1) & (run_number > 1))
    return (
        runs.select("run_date", get(date_array, run_number - 2).alias("previous_date"))
        .join(_rank_correlation(join_previous_run(scores)), "run_date", "left")
        .join(overlap, "run_date", "left")
        .fillna({"common_nodes": 0, "top_overlap": 0})
    )


def score_quantiles(
    past_ranks: DataFrame, per_milles: Sequence[int], accuracy: int = 10_000
) -> DataFrame:
    """Compute approximate score quantiles for each run.

    Returns ``run_date``, ``per_mille``, ``nodes`` (the run's node count) and ``score``. The rank
    error of each score is at most ``nodes / accuracy``.
    """
    quantiles = percentile_approx(
        "score", [per_mille / 1000 for per_mille in per_milles], accuracy
    )
    return (
        deduplicate_scores(past_ranks)
        .groupBy("run_date")
        .agg(count("*").alias("nodes"), quantiles.alias("score"))
        .withColumn("per_mille", lit(list(per_milles)))
        .select("run_date", "nodes", inline(arrays_zip("per_mille", "score")))
        .select("run_date", "per_mille", "nodes", "score")
    )


def _aggregate_by_score(scores: DataFrame, row_count: int) -> DataFrame:
    """Count ``nodes`` per run and score, with running node and mass totals by descending score."""
    score_counts = scores.groupBy("run_date", "score").agg(count("*").alias("nodes"))
    values = {"nodes": col("nodes"), "mass": col("score") * col("nodes")}
    hot_keys = HotKeys.find(scores, ["run_date"], row_count)
    return with_running_totals(
        score_counts, ["run_date"], [desc("score")], values, hot_keys
    )


def _rank_correlation(score_pairs: DataFrame) -> DataFrame:
    """Compute ``common_nodes`` and the ``spearman`` of ``old`` and ``new`` scores per run."""
    score_pairs, metrics = stage_with_metrics(score_pairs, rows=count("*"))
    # Ties get their average rank, centred on the middle rank so that each side has a mean of zero.
    centred_rank = col("running_nodes") - (col("nodes") + col("total_nodes")) / 2
    ranked = score_pairs
    for side in ("old", "new"):
        keys = ["run_date", side]
        score_stats = _aggregate_by_score(
            score_pairs.withColumn("score", col(side)), metrics["rows"]
        )
        ranks = score_stats.select("run_date", "score", centred_rank).toDF(
            *keys, f"{side}_place"
        )
        ranked = skew_join(
            ranked,
            ranks,
            keys,
            "inner",
            HotKeys.find(score_pairs, keys, metrics["rows"]),
        )
    old, new = col("old_place"), col("new_place")
    spearman = try_divide(F.sum(old * new), sqrt(F.sum(old * old) * F.sum(new * new)))
    return ranked.groupBy("run_date").agg(
        count("*").alias("common_nodes"), spearman.alias("spearman")
    )
