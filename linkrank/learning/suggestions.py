"""Link prediction: suggest the links that each node is likely to add.

This is a mixture model. With a probability learned per site, a node links within its site and
picks a target by intra-site popularity; otherwise it picks by cross-site popularity. This gives
one ranked candidate list per site, plus a global list.

No cross join of sources and vertices is needed. Only a source's existing targets and the source
itself are excluded, so its top ``count`` candidates are within the first ``count + 1 + targets``
entries of its two lists. The result is exact, and the cost is linear in the number of edges.

Low-degree sources select from the top list entries with array functions in a single row, so their
candidates are never shuffled. Only high-degree sources are exploded to one row per candidate.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_except,
    asc,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from linkrank.operators.changes import ADD
from linkrank.operators.graph import Graph, find_hot_nodes
from linkrank.operators.hosts import with_hosts
from linkrank.plans.lineage import stage, stage_with_metrics
from linkrank.plans.ordering import (
    with_running_totals,
    top_n_per_group,
    with_group_position,
    with_position,
)
from linkrank.plans.skew import HotKeys, skew_join
from linkrank.sources.tables import write_json_record, write_table

log = logging.getLogger(__name__)

# Pseudo-count, in links, for smoothing each site's internal link rate towards the global rate.
_PRIOR_LINKS = 20
_BROADCAST_SLOTS = 10_000
_FEW_LINKS = 200


class LinkSuggester:
    """Suggests ``count`` new targets per source, or fewer if too few unlinked vertices remain."""

    def __init__(self, graph: Graph, urls: DataFrame, count: int = 10) -> None:
        self.graph = graph
        self.count = count
        is_self_loop = col("src") == col("dst")
        is_internal = coalesce(col("src_host") == col("dst_host"), lit(False))
        pairs = with_hosts(graph.pairs, urls, graph.hot_vertices).select(
            "src",
            "dst",
            col("src_host").alias("host"),
            "dst_host",
            when(~is_self_loop & is_internal, col("copies"))
            .otherwise(0)
            .alias("inward"),
            when(~is_self_loop & ~is_internal, col("copies"))
            .otherwise(0)
            .alias("outward"),
        )
        numbered_pairs = with_running_totals(
            pairs, ["src"], ["dst"], {"links": lit(1)}, graph.hot_sources
        )
        self._pairs, totals = stage_with_metrics(
            numbered_pairs.withColumnRenamed("running_links", "link_number"),
            inward=F.sum("inward"),
            outward=F.sum("outward"),
        )
        self._outward = totals["outward"] or 1
        self._inward_habit = (totals["inward"] or 0) / (
            (totals["inward"] or 0) + self._outward
        )
        is_low_degree = col("total_links") <= _FEW_LINKS
        self._few_pairs, self._many_pairs = self._pairs.filter(
            is_low_degree
        ), self._pairs.filter(~is_low_degree)

    def suggest(self) -> DataFrame:
        """Return suggestions as ``src``, ``position`` and ``dst``; position 1 is the most likely."""
        by_site = self._pairs.filter(col("host").isNotNull()).groupBy("host")
        internal_links = F.sum("inward")
        external_links = F.sum("outward")
        prior = self._inward_habit * _PRIOR_LINKS
        internal_odds = (internal_links + prior) / (
            external_links + (_PRIOR_LINKS - prior)
        )
        # Dividing a source's scores by its external link probability preserves their order and
        # makes the global list's scores identical for every source.
        site_scales = by_site.agg(
            try_divide(internal_odds, internal_links).alias("scale")
        )

        by_target = self._pairs.groupBy("dst", col("dst_host").alias("host"))
        popularity = stage(
            by_target.agg(
                internal_links.alias("inward"),
                (external_links / self._outward).alias("score"),
            )
        )
        internal_targets = popularity.filter(col("inward") > 0)
        hot_target_hosts = HotKeys.find(
            internal_targets, ["host"], self.graph.vertex_count
        )
        site_scores = skew_join(
            internal_targets, site_scales, ["host"], "inner", hot_target_hosts
        ).select(
            "host", "dst", (col("score") + col("inward") * col("scale")).alias("score")
        )
        site_lists = stage(
            with_group_position(
                site_scores, ["host"], _score_desc_order(), "slot", hot_target_hosts
            )
        )
        global_list = self._web_list(popularity)
        site_candidates = _entries(self._slots(), site_lists, ["host", "slot"])
        high_degree_suggestions = self._best_unlinked(
            self._from_web(global_list).unionByName(site_candidates)
        )
        sources = self._few_pairs.groupBy("src").agg(
            F.max(when(col("link_number") == 1, col("host"))).alias("host"),
            collect_list("dst").alias("targets"),
        )
        hot_source_hosts = HotKeys.find(
            self._few_pairs.filter(col("link_number") == 1), ["host"]
        )
        sources = skew_join(
            sources, self._heads(site_lists, "host"), ["host"], "left", hot_source_hosts
        )
        return self._best_of_heads(sources, global_list).unionByName(
            high_degree_suggestions
        )

    def suggest_most_linked(self) -> DataFrame:
        """Return baseline suggestions, ranked only by the number of distinct linking nodes."""
        popularity = self._pairs.groupBy("dst").agg(
            F.count("*").cast("double").alias("score")
        )
        global_list = self._web_list(popularity)
        sources = self._few_pairs.groupBy("src").agg(
            collect_list("dst").alias("targets")
        )
        high_degree_suggestions = self._best_unlinked(self._from_web(global_list))
        return self._best_of_heads(sources, global_list).unionByName(
            high_degree_suggestions
        )

    def new_links(self, changes: DataFrame) -> DataFrame:
        """Return the distinct links added by a change feed that were eligible for suggestion."""
        additions = changes.filter((col("op") == ADD) & (col("src") != col("dst")))
        hot_nodes = find_hot_nodes(additions)
        vertices = self.graph.vertices
        sources = vertices.filter(col("out_degree") > 0).select(col("id").alias("src"))
        added_links = skew_join(
            additions.select("src", "dst").distinct(),
            sources,
            ["src"],
            "semi",
            hot_nodes,
        )
        added_links = skew_join(
            added_links,
            vertices.select(col("id").alias("dst")),
            ["dst"],
            "semi",
            hot_nodes,
        )
        return added_links.join(self._pairs, ["src", "dst"], "anti")

    def _heads(self, ranked_lists: DataFrame, *key: str) -> DataFrame:
        """Collect the top entries a low-degree source may need into a sorted ``head`` per list."""
        entry = struct((-col("score")).alias("order"), "dst")
        top_entries = ranked_lists.filter(col("slot") <= _FEW_LINKS + self.count + 1)
        return top_entries.groupBy(*key).agg(
            sort_array(collect_list(entry)).alias("head")
        )

    def _best_of_heads(self, sources: DataFrame, global_list: DataFrame) -> DataFrame:
        """Return suggestions for ``sources``, given ``targets`` and an optional site ``head``."""
        num_candidates = size("targets") + self.count + 1
        candidates = F.slice("web_head", 1, num_candidates)
        if "head" in sources.columns:
            merged = sort_array(concat(candidates, F.slice("head", 1, num_candidates)))
            candidates = coalesce(merged, candidates)
        # array_except deduplicates: a target in both lists keeps its first, higher-ranked entry.
        unlinked = array_except(candidates["dst"], array_append("targets", col("src")))
        return (
            sources.crossJoin(broadcast(self._heads(global_list).toDF("web_head")))
            .select(
                "src",
                posexplode(F.slice(unlinked, 1, self.count)).alias("place", "dst"),
            )
            .select("src", (col("place") + 1).alias("position"), "dst")
        )

    def _slots(self) -> DataFrame:
        """Return ``src``, ``host`` and each list ``slot`` that a high-degree source must check.

        Each link generates one slot, and the first link also generates the leading slots, so a
        very high-degree source is never exploded from a single row.
        """
        last_slot = col("link_number") + self.count + 1
        first_slot = when(col("link_number") == 1, 1).otherwise(last_slot)
        slot = explode(sequence(first_slot, last_slot)).alias("slot")
        return self._many_pairs.select("src", "host", slot)

    def _web_list(self, popularity: DataFrame) -> DataFrame:
        """Return the global list: every vertex as ``dst``, its ``score`` and its rank as ``slot``."""
        all_targets = self.graph.vertices.select(col("id").alias("dst"))
        scores = all_targets.join(
            popularity.select("dst", "score"), "dst", "left"
        ).fillna(0.0)
        return with_position(scores, _score_desc_order(), "slot")

    def _from_web(self, global_list: DataFrame) -> DataFrame:
        """Return the candidates from the global list for each high-degree source."""
        # Broadcast the top entries, which every source reads; only the highest degrees need more.
        is_head = col("slot") <= _BROADCAST_SLOTS
        head_candidates = self._slots().join(
            broadcast(global_list.filter(is_head)), "slot"
        )
        if self.graph.max_out_degree + self.count + 1 <= _BROADCAST_SLOTS:
            return head_candidates
        return head_candidates.unionByName(
            _entries(self._slots().filter(~is_head), global_list, ["slot"])
        )

    def _best_unlinked(self, candidates: DataFrame) -> DataFrame:
        eligible = candidates.select("src", "dst", "score").filter(
            col("src") != col("dst")
        )
        # Union existing links with a null score, so one aggregation both deduplicates the
        # candidates and excludes those already linked.
        unlinked = (
            eligible.unionByName(
                self._many_pairs.select("src", "dst"), allowMissingColumns=True
            )
            .groupBy("src", "dst")
            .agg(
                F.max("score").alias("score"),
                bool_or(col("score").isNull()).alias("exists"),
            )
            .filter(~col("exists"))
        )
        top_candidates = top_n_per_group(
            unlinked, ["src"], _score_desc_order(), self.count
        )
        return top_candidates.select("src", "position", "dst")


def suggest_and_evaluate(
    graph: Graph, urls: DataFrame, changes: DataFrame, output: str
) -> DataFrame:
    """Write ``suggestions`` and their ``quality`` against the links added by a later change feed.

    The feed is used only for evaluation. Returns the suggestions as ``src``, ``position``, ``dst``.
    """
    suggester = LinkSuggester(graph, urls)
    suggestions = write_table(suggester.suggest(), f"{output}/suggestions")
    added_links, report = stage_with_metrics(
        suggester.new_links(changes), test_pairs=F.count("*")
    )
    for name, predictions in (
        ("model", suggestions),
        ("baseline", suggester.suggest_most_linked()),
    ):
        report[f"{name}_hits"] = predictions.join(
            added_links, ["src", "dst"], "semi"
        ).count()
    log.info("link suggestions against the feed: %s", report)
    write_json_record(urls.sparkSession, f"{output}/quality", report)
    return suggestions


def _entries(slots: DataFrame, ranked_lists: DataFrame, key: list[str]) -> DataFrame:
    # Spark underestimates the size of exploded rows and might broadcast the slots without the hint.
    return skew_join(slots, ranked_lists.hint("merge"), key, "inner")


def _score_desc_order() -> list[Column]:
    return [desc("score"), asc("dst")]
