"""End-to-end tests for ranking runs: saving, resuming, restarting and the CLI."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import udf

from linkrank import (
    PagedState,
    RankSettings,
    rank_edge_folder,
    restart_run,
    resume_state_folder,
)
from linkrank.cli import main
from linkrank.jobs import stages, validate
from linkrank.jobs.rank_run import RunFolder
from linkrank.plans.lineage import new_scratch_path
from linkrank.sources import text
from linkrank.streaming.ranking import RankingPublisher
from tests.helpers import collect_by_id, read_part_files, collect_rows, write_text_files

EDGES = "a b\na b\na c extra\nb b\nc a\nc d\ncounted 0\n"


@pytest.fixture
def source(tmp_path) -> str:
    return write_text_files(tmp_path / "edges", EDGES)


def read_published_ranks(ranking_dir: Path | str) -> dict[str, float]:
    lines = [line.split("\t") for line in read_part_files(ranking_dir).splitlines()]
    return {node: float(rank) for rank, node in lines}


def compute_expected_ranks(iterations: int, teleport: float = 0.0375):
    ranks = dict.fromkeys("abcd", 1 / 6)
    for _ in range(iterations):
        a, b, c, _ = ranks.values()
        inbound_mass = {"a": c / 2, "b": 2 * a / 3 + b, "c": a / 3, "d": c / 2}
        ranks = {node: teleport + 0.85 * mass for node, mass in inbound_mass.items()}
    return pytest.approx(ranks, abs=1e-12)


def test_rerun_overwrites_all_stored_iterations(spark, source, tmp_path):
    output_dir = str(tmp_path / "run")
    report = rank_edge_folder(spark, source, output_dir, RankSettings(iterations=2))
    assert report.node_count == 6
    assert report.folder.complete_iterations(spark) == [0, 1, 2]
    assert read_published_ranks(report.folder.ranking) == compute_expected_ranks(2)

    rank_edge_folder(spark, source, output_dir, RankSettings(iterations=0))
    assert report.folder.complete_iterations(spark) == [0]
    assert read_published_ranks(report.folder.ranking) == compute_expected_ranks(0)


def test_malformed_line_fails_run_unless_quarantined(spark, tmp_path):
    source = write_text_files(tmp_path / "edges", "a b\nlone\n")
    with pytest.raises(PySparkException, match="input-0.txt"):
        rank_edge_folder(spark, source, str(tmp_path / "run"))
    assert not (tmp_path / "run").exists()

    quarantine_dir = str(tmp_path / "quarantine")
    report = rank_edge_folder(
        spark, source, str(tmp_path / "run"), quarantine=quarantine_dir
    )
    assert report.node_count == 3
    assert collect_rows(spark.read.parquet(quarantine_dir)) == [
        ("input-0.txt", "one_token", "lone")
    ]


def test_resumed_run_matches_uninterrupted_run(spark, source, tmp_path):
    state_dir = rank_edge_folder(spark, source, str(tmp_path / "first")).folder.state(1)
    original_content = read_part_files(state_dir)
    report = resume_state_folder(
        spark, state_dir, str(tmp_path / "second"), RankSettings(iterations=2)
    )
    assert read_published_ranks(report.folder.ranking) == compute_expected_ranks(3)
    assert report.folder.complete_iterations(spark) == [1, 2]
    assert read_part_files(state_dir) == original_content


def test_restart_keeps_completed_iterations_and_overwrites_partial_output(
    spark, source, tmp_path
):
    run = RunFolder(str(tmp_path / "run"))
    first_report = restart_run(
        spark, source, run.root, RankSettings(1, teleport_n=None)
    )
    assert first_report.resumed_after is None
    completed_files = set(Path(run.state(1)).iterdir())
    # Simulate a partial write from a killed job: a truncated line and no success marker.
    partial_file = Path(run.state(2)) / "part-00000"
    partial_file.parent.mkdir()
    partial_file.write_text("a\t0.1E")

    settings = RankSettings(3, teleport_n=None)
    assert restart_run(spark, source, run.root, settings).resumed_after == 1
    assert read_published_ranks(run.ranking) == compute_expected_ranks(
        3, teleport=0.15 / 6
    )
    assert set(Path(run.state(1)).iterdir()) == completed_files
    assert not partial_file.exists()

    assert restart_run(spark, source, run.root, settings).resumed_after == 3
    assert read_published_ranks(run.ranking) == compute_expected_ranks(
        3, teleport=0.15 / 6
    )
    with pytest.raises(ValueError, match="different run"):
        restart_run(spark, source, run.root, RankSettings(3, damping=0.5))


def test_individual_stages_match_full_run(spark, source, tmp_path, capsys):
    init_dir, step_dir, ranking_dir, run_dir = (
        str(tmp_path / name) for name in ("0", "1", "sorted", "run")
    )
    main(["count", source])
    main(["init", source, init_dir])
    main(["step", init_dir, step_dir])
    main(["sort", step_dir, ranking_dir])
    main(["rank", source, run_dir])
    assert capsys.readouterr().out == "n = 6\n" * 3
    assert read_published_ranks(ranking_dir) == compute_expected_ranks(1)
    assert read_published_ranks(RunFolder(run_dir).ranking) == compute_expected_ranks(1)


@pytest.mark.parametrize("paged", [False, True])
def test_individual_stages_match_full_run_with_hot_source(strained, tmp_path, paged):
    lines = [f"hub n{number % 13}\nn{number % 5} hub\n" for number in range(30)]
    source = write_text_files(tmp_path / "edges", "".join(lines))
    init_dir, step_dir, ranking_dir, run_dir = (
        str(tmp_path / name) for name in ("0", "1", "sorted", "run")
    )
    stages.init_folder(strained, source, init_dir, paged=paged)
    stages.step_folder(strained, init_dir, step_dir, paged=paged)
    stages.sort_folder(strained, step_dir, ranking_dir, paged=paged)
    full_run_ranks = read_published_ranks(
        rank_edge_folder(strained, source, run_dir).folder.ranking
    )
    assert len(read_part_files(ranking_dir).splitlines()) == 14
    assert read_published_ranks(ranking_dir) == pytest.approx(full_run_ranks)
    assert full_run_ranks["hub"] == pytest.approx(0.0375 + 0.85 * 5 / 14)
    if not paged:
        assert validate.validate_state_folder(
            strained, step_dir, str(tmp_path / "report")
        ).isEmpty()


def test_oversized_adjacency_list_requires_paged_format(
    strained, tmp_path, monkeypatch
):
    monkeypatch.setattr("linkrank.operators.adjacency.MAX_ROW_BYTES", 100_000)
    source = write_text_files(tmp_path / "edges", "hub a\n" * 25_000 + "hub b\n")
    with pytest.raises(Exception, match="25001 links of 'hub'.*--paged"):
        stages.init_folder(strained, source, str(tmp_path / "text"))
    stages.init_folder(strained, source, str(tmp_path / "paged"), paged=True)
    state = PagedState.read(strained, str(tmp_path / "paged"))
    assert sorted(len(links) for _, _, links in collect_rows(state.pages)) == [
        5_001,
        10_000,
        10_000,
    ]
    assert collect_by_id(state.step().ranks, "rank")["b"] == pytest.approx(
        0.0375 + 0.85 / 3 / 25_001
    )


@pytest.mark.parametrize(
    ("job", "line"),
    [
        (rank_edge_folder, "hub {}"),
        (stages.init_folder, "hub {}"),
        (stages.step_folder, "hub 0.5 {}"),
        (stages.sort_folder, "hub 0.5 {}"),
    ],
)
def test_job_parses_input_once_and_cleans_up_staged_files(
    either, tmp_path, monkeypatch, job, line
):
    source = write_text_files(
        tmp_path / "in", "\n".join([*map(line.format, range(1, 10)), "lone"])
    )
    lines_read = either.sparkContext.accumulator(0)
    original_read_lines = text.read_lines
    count_line_udf = udf(lambda value: lines_read.add(1) or value).asNondeterministic()

    def spy_read_lines(spark, path):
        lines = original_read_lines(spark, path)
        return (
            lines.withColumn("line", count_line_udf("line"))
            if path == source
            else lines
        )

    monkeypatch.setattr(text, "read_lines", spy_read_lines)
    scratch_dir = Path(new_scratch_path(either, "probe").removeprefix("file:")).parent
    paths_before = set(scratch_dir.iterdir())
    job(either, source, str(tmp_path / "out"), quarantine=str(tmp_path / "quarantine"))
    assert lines_read.value == 10
    assert set(scratch_dir.iterdir()) == paths_before


def test_loaded_table_produces_same_ranks_as_text_input(spark, source, tmp_path):
    table_dir = str(tmp_path / "table")
    ranks_dir = str(tmp_path / "ranks")
    main(["load-edges", source, table_dir])
    main(
        [
            "rank-table",
            table_dir,
            ranks_dir,
            "--iterations",
            "7",
            "--n",
            "6",
            "--teleport-n",
            "n",
        ]
    )
    assert collect_by_id(
        spark.read.parquet(ranks_dir), "rank"
    ) == compute_expected_ranks(7, teleport=0.15 / 6)


def test_watch_command_publishes_ranking(spark, source, tmp_path):
    main(["watch", source, str(tmp_path / "live"), "--iterations", "2"])
    assert read_published_ranks(
        RankingPublisher(spark, str(tmp_path / "live")).ranking_folder()
    ) == compute_expected_ranks(2)


def test_query_command_writes_result_and_side_outputs(spark, awkward_crawl, tmp_path):
    main(["query", "validate_edge_files", awkward_crawl, str(tmp_path)])
    failed_df = spark.read.parquet(str(tmp_path / "result")).filter("NOT passed")
    assert collect_rows(failed_df.select("file_name")) == [("edges-0.txt",)]
    assert spark.read.parquet(str(tmp_path / "files/quarantine")).count() == 2


@pytest.mark.parametrize(
    "argv",
    [
        "",
        "rank",
        "rank in",
        "rank in out more",
        "rank in out --n 0",
        "step in out --teleport-n n",
    ],
)
def test_invalid_arguments_print_usage_and_exit_with_code_2(argv, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main(argv.split())
    assert exc_info.value.code == 2
    assert "usage: linkrank" in capsys.readouterr().err
