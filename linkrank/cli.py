"""Command-line interface with one subcommand per job.

Invalid arguments print the usage and exit with code 2 before a Spark session is created. A failed
job raises an exception, so the process exits with code 1 and no later stage runs.
"""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import SparkSession

from linkrank.jobs import convert, rank_run, stages, validate
from linkrank.jobs.rank_table import rank_table
from linkrank.queries.catalog import all_queries
from linkrank.session import build_session
from linkrank.settings import DAMPING, NO_NODE_SENTINEL, TELEPORT_N, RankSettings
from linkrank.sources import folders
from linkrank.sources.tables import write_table
from linkrank.streaming.ranking import RankingPublisher

Command = Callable[[SparkSession, argparse.Namespace], object]


def _run_rank(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rank a folder of edge lists, saving the state after every update."""
    job = rank_run.restart_run if args.restart else rank_run.rank_edge_folder
    report = job(
        spark,
        args.source,
        args.output,
        args.settings,
        sentinel=args.sentinel,
        quarantine=args.quarantine,
    )
    print(f"n = {report.node_count}")


def _run_resume(spark: SparkSession, args: argparse.Namespace) -> None:
    """Resume from a saved state, without the original edge lists."""
    rank_run.resume_state_folder(
        spark, args.source, args.output, args.settings, quarantine=args.quarantine
    )


def _run_rank_table(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rank a Parquet table of src and dst into a Parquet table of id and rank."""
    rank_table(spark, args.source, args.output, args.settings, sentinel=args.sentinel)


def _run_count(spark: SparkSession, args: argparse.Namespace) -> None:
    """Count the distinct nodes in a folder of edge lists."""
    print(
        f"n = {stages.count_nodes_in_folder(spark, args.source, sentinel=args.sentinel)}"
    )


def _run_init(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build the initial state from a folder of edge lists."""
    node_count = stages.init_folder(
        spark,
        args.source,
        args.output,
        n=args.n,
        sentinel=args.sentinel,
        quarantine=args.quarantine,
        paged=args.paged,
    )
    print(f"n = {node_count}")


def _run_step(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply one update to a saved state."""
    stages.step_folder(
        spark,
        args.source,
        args.output,
        damping=args.damping,
        teleport_n=args.teleport_n,
        quarantine=args.quarantine,
        paged=args.paged,
    )


def _run_sort(spark: SparkSession, args: argparse.Namespace) -> None:
    """Convert a saved state to a sorted ranking."""
    stages.sort_folder(
        spark, args.source, args.output, quarantine=args.quarantine, paged=args.paged
    )


def _run_check_edges(spark: SparkSession, args: argparse.Namespace) -> None:
    """Report on each edge file and quarantine the lines that would fail a run."""
    validate.validate_edge_folder(spark, args.source, args.output)


def _run_check_state(spark: SparkSession, args: argparse.Namespace) -> None:
    """Report the lines of a saved state that would fail a run or distort its results."""
    validate.validate_state_folder(spark, args.source, args.output)


def _run_load_edges(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load a folder of edge lists into a Parquet table."""
    convert.load_edges(
        spark,
        args.source,
        args.output,
        sentinel=args.sentinel,
        quarantine=args.quarantine,
    )


def _run_load_state(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load a saved state into a Parquet table."""
    convert.load_state(spark, args.source, args.output, quarantine=args.quarantine)


def _run_watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep a ranking up to date as edge files arrive in a folder."""
    publisher = RankingPublisher(spark, args.output, args.settings)
    publisher.start(args.source, interval=args.interval).awaitTermination()


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined query on a folder of crawl tables and write its rows to OUTPUT/result."""
    query = all_queries()[args.name]
    folders.require_disjoint_paths(spark, args.source, args.output)
    accepts_output = "output" in inspect.signature(query).parameters
    options = {"output": f"{args.output}/files"} if accepts_output else {}
    write_table(query(spark, args.source, **options), f"{args.output}/result")


def divisor(text: str) -> float | None:
    """Parse a teleport divisor: a number, or ``n`` (returned as None) for the node count."""
    return None if text == "n" else float(text)


_ARGUMENTS = {
    "name": {
        "choices": all_queries(),
        "metavar": "name",
        "help": "one of the queries below",
    },
    "source": {"help": "the file or folder to read"},
    "output": {
        "help": "the folder to write; an earlier job's output there is replaced"
    },
    "--iterations": {
        "type": int,
        "default": 1,
        "help": "the number of updates (default 1)",
    },
    "--damping": {
        "type": float,
        "default": DAMPING,
        "help": f"from 0 to 1 (default {DAMPING})",
    },
    "--teleport-n": {
        "type": divisor,
        "default": TELEPORT_N,
        "help": f"divides the teleport term; 'n' means the node count (default {TELEPORT_N})",
    },
    "--n": {"type": int, "help": "use this node count instead of measuring it"},
    "--sentinel": {
        "type": lambda text: text or None,
        "default": NO_NODE_SENTINEL,
        "help": f"the id that means no node; empty for none (default {NO_NODE_SENTINEL})",
    },
    "--quarantine": {
        "metavar": "FOLDER",
        "help": "put malformed lines here instead of failing",
    },
    "--paged": {
        "action": "store_true",
        "help": "keep states as tables, for lists of any length",
    },
    "--restart": {
        "action": "store_true",
        "help": "keep the states that a stopped run finished",
    },
    "--interval": {
        "help": "how often to look, such as '5 minutes'; by default stop when done"
    },
}
_PATH_ARGS = ["source", "output"]
_ITERATION_ARGS = ["--iterations", "--damping", "--teleport-n"]
_COMMANDS: dict[str, tuple[Command, list[str]]] = {
    "rank": (
        _run_rank,
        [
            *_PATH_ARGS,
            *_ITERATION_ARGS,
            "--n",
            "--sentinel",
            "--quarantine",
            "--restart",
        ],
    ),
    "resume": (_run_resume, [*_PATH_ARGS, *_ITERATION_ARGS, "--quarantine"]),
    "rank-table": (
        _run_rank_table,
        [*_PATH_ARGS, *_ITERATION_ARGS, "--n", "--sentinel"],
    ),
    "watch": (_run_watch, [*_PATH_ARGS, *_ITERATION_ARGS, "--interval"]),
    "count": (_run_count, ["source", "--sentinel"]),
    "init": (_run_init, [*_PATH_ARGS, "--n", "--sentinel", "--quarantine", "--paged"]),
    "step": (
        _run_step,
        [*_PATH_ARGS, "--damping", "--teleport-n", "--quarantine", "--paged"],
    ),
    "sort": (_run_sort, [*_PATH_ARGS, "--quarantine", "--paged"]),
    "check-edges": (_run_check_edges, _PATH_ARGS),
    "check-state": (_run_check_state, _PATH_ARGS),
    "load-edges": (_run_load_edges, [*_PATH_ARGS, "--sentinel", "--quarantine"]),
    "load-state": (_run_load_state, [*_PATH_ARGS, "--quarantine"]),
    "query": (_run_query, ["name", *_PATH_ARGS]),
}


def parse_arguments(argv: Sequence[str] | None = None) -> argparse.Namespace:
    """Parse ``argv`` into the selected ``command``, its arguments and the derived ``settings``."""
    parser = argparse.ArgumentParser(
        prog="linkrank", description="Rank the nodes of a link graph."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (command, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command, fail=subparser.error)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    _add_query_help(subparsers.choices["query"])
    args = parser.parse_args(argv)
    overrides = {
        f.name: getattr(args, f.name) for f in fields(RankSettings) if f.name in args
    }
    try:
        args.settings = RankSettings(**overrides)
    except ValueError as error:
        args.fail(str(error))
    if args.command is _run_step and args.teleport_n is None:
        args.fail(
            "a single step does not count nodes, so --teleport-n must be a number"
        )
    return args


def _add_query_help(parser: argparse.ArgumentParser) -> None:
    summaries = {
        name: query.__doc__.splitlines()[0] for name, query in all_queries().items()
    }
    entries = [f"  {name}\n      {summary}" for name, summary in summaries.items()]
    parser.epilog = "\n".join(["queries:", *entries])
    parser.formatter_class = argparse.RawDescriptionHelpFormatter


def main(argv: Sequence[str] | None = None) -> None:
    """Run the subcommand specified in ``argv``."""
    args = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("linkrank").setLevel(logging.INFO)
    args.command(build_session(), args)
