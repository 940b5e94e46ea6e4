"""End-to-end ranking job with text input and output that checkpoints every iteration's state.

Output folder layout::

    states/                 one JSON record with the run's input, settings and node count
    states/iteration=0/     the initial state
    states/iteration=1/     the state after one update, and so on
    ranking/                the final ranking

Any failure aborts the run, and ``restart_run`` resumes it from the last complete state. A
malformed input line fails the run unless a ``quarantine`` table is provided for those lines.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from linkrank.operators.adjacency import build_adjacency_lists, with_ranks
from linkrank.operators.graph import Graph
from linkrank.operators.power import RankVector, init_rank_state
from linkrank.operators.state import iterate_updates, apply_first_update
from linkrank.plans.lineage import staging_scope
from linkrank.plans.link_table import cached
from linkrank.settings import NO_NODE_SENTINEL, RankSettings
from linkrank.sources import folders, text
from linkrank.sources.tables import read_json_record, write_json_record

log = logging.getLogger(__name__)

_STATE_PREFIX = "iteration="


@dataclass(frozen=True)
class RunFolder:
    """Paths within a run's output folder."""

    root: str

    @property
    def states(self) -> str:
        return f"{self.root}/states"

    @property
    def ranking(self) -> str:
        return f"{self.root}/ranking"

    def state(self, iteration: int) -> str:
        """Return the path of the state after ``iteration`` updates."""
        return f"{self.states}/{_STATE_PREFIX}{iteration}"

    def complete_iterations(self, spark: SparkSession) -> list[int]:
        """List the iterations whose states were fully written."""
        return folders.list_completed_numbers(spark, self.states, _STATE_PREFIX)

    def history(self, spark: SparkSession) -> DataFrame:
        """Read ``iteration``, ``id``, ``rank`` and ``links`` from all complete states.

        Filters on ``iteration`` benefit from partition pruning.
        """
        paths = [self.state(iteration) for iteration in self.complete_iterations(spark)]
        reader = spark.read.schema("line STRING, iteration INT").option(
            "basePath", self.states
        )
        return text.parse_state_lines(reader.text(paths)).select(
            "iteration", "id", "rank", "links"
        )


@dataclass(frozen=True)
class RunReport:
    """Summary of a completed run.

    Attributes:
        folder: The run's output location.
        node_count: The ``n`` used by the run, either computed or configured.
        resumed_after: The last complete iteration found on restart, if any.
    """

    folder: RunFolder
    node_count: int
    resumed_after: int | None = None


@staging_scope()
def rank_edge_folder(
    spark: SparkSession,
    source: str,
    output: str,
    settings: RankSettings = RankSettings(),
    *,
    sentinel: str | None = NO_NODE_SENTINEL,
    quarantine: str | None = None,
) -> RunReport:
    """Rank the edge lists in ``source``, overwriting any previous run in ``output``."""
    run = _resolve_run_folder(spark, source, output, quarantine)
    # Tokens after the second only affect the node count, so skip them when n is provided.
    read_fn = text.read_edge_tokens if settings.n is None else text.read_edges
    graph = Graph.from_edges(read_fn(spark, source, quarantine, staged=True), sentinel)
    node_count = _initialize_run(
        spark, run, _build_run_identity(spark, source, settings, sentinel), graph
    )
    vector = RankVector.uniform(settings, node_count)
    ranks = init_rank_state(graph.vertices.select("id", "out_degree"), [vector])
    _iterate_and_publish(run, graph, ranks, vector, 0, settings.iterations)
    return RunReport(run, node_count)


@staging_scope()
def resume_state_folder(
    spark: SparkSession,
    source: str,
    output: str,
    settings: RankSettings = RankSettings(),
    *,
    quarantine: str | None = None,
) -> RunReport:
    """Run additional iterations from the saved state in ``source``, without modifying it."""
    run = _resolve_run_folder(spark, source, output, quarantine)
    state = text.read_state(spark, source, quarantine, staged=True)
    graph, ranks = apply_first_update(state, settings)
    node_count = _initialize_run(
        spark, run, _build_run_identity(spark, source, settings, None), graph
    )
    if settings.iterations == 0:
        text.write_ranking(state, run.ranking)
    else:
        _iterate_and_publish(
            run,
            graph,
            ranks,
            RankVector.uniform(settings, node_count),
            1,
            settings.iterations,
        )
    return RunReport(run, node_count)


@staging_scope()
def restart_run(
    spark: SparkSession,
    source: str,
    output: str,
    settings: RankSettings = RankSettings(),
    *,
    sentinel: str | None = NO_NODE_SENTINEL,
    quarantine: str | None = None,
) -> RunReport:
    """Resume an interrupted ``rank_edge_folder`` run, or extend a run with more iterations.

    Progress is determined from ``output`` alone. Complete states are kept and an incomplete one is
    overwritten without being read. If there is no complete state, the run starts from scratch.

    Raises:
        ValueError: If the stored run used a different input or different settings.
    """
    run = _resolve_run_folder(spark, source, output, quarantine)
    checkpoints = [
        i for i in run.complete_iterations(spark) if i <= settings.iterations
    ]
    if not checkpoints:
        return rank_edge_folder(
            spark, source, output, settings, sentinel=sentinel, quarantine=quarantine
        )
    metadata = read_json_record(spark, run.states)
    node_count = metadata.pop("node_count")
    if metadata != _build_run_identity(spark, source, settings, sentinel):
        raise ValueError(f"{output} holds a different run: {metadata}")

    last_completed = checkpoints[-1]
    log.info("resuming after iteration %d", last_completed)
    if last_completed == settings.iterations:
        text.write_ranking(
            text.read_state_ranks(spark, run.state(last_completed), staged=True),
            run.ranking,
        )
    else:
        # A state omits nodes that only contribute to the count, so take n from the run metadata.
        settings = replace(settings, n=node_count or None)
        graph, ranks = apply_first_update(
            text.read_state(spark, run.state(last_completed), staged=True), settings
        )
        vector = RankVector.uniform(settings, node_count)
        _iterate_and_publish(
            run, graph, ranks, vector, last_completed + 1, settings.iterations
        )
    return RunReport(run, node_count, resumed_after=last_completed)


def _resolve_run_folder(
    spark: SparkSession, source: str, output: str, quarantine: str | None
) -> RunFolder:
    run = RunFolder(output)
    folders.require_disjoint_paths(spark, source, run.states, run.ranking, quarantine)
    return run


def _build_run_identity(
    spark: SparkSession, source: str, settings: RankSettings, sentinel: str | None
) -> dict[str, Any]:
    """Return the input path and settings that determine the contents of a run's states."""
    return {
        "source": folders.qualify_path(spark, source),
        "damping": settings.damping,
        "teleport_n": settings.teleport_n,
        "n": settings.n,
        "sentinel": sentinel,
    }


def _initialize_run(
    spark: SparkSession, run: RunFolder, identity: dict[str, Any], graph: Graph
) -> int:
    """Overwrite any previous run's states with this run's metadata and return the node count."""
    node_count = identity["n"] or graph.node_count
    log.info("n = %d", node_count)
    write_json_record(spark, run.states, {**identity, "node_count": node_count})
    return node_count


def _iterate_and_publish(
    run: RunFolder,
    graph: Graph,
    ranks: DataFrame,
    vector: RankVector,
    first: int,
    last: int,
) -> None:
    """Save ``ranks`` as iteration ``first``, save each update through ``last``, then publish."""
    hot_sources = graph.hot_sources
    with graph.forward_links() as links, cached(
        build_adjacency_lists(links.rows, hot_sources)
    ) as adjacency_lists:
        for iteration, current_ranks in iterate_updates(
            links, ranks, vector, first, last
        ):
            state = with_ranks(adjacency_lists, current_ranks.hint("shuffle_hash"))
            text.write_state(state, run.state(iteration))
            log.info("saved iteration %d", iteration)
    text.write_ranking(current_ranks, run.ranking)
