"""Tests for reading and writing the text formats. The malformed lines are synthetic."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

import linkrank
from linkrank.jobs import convert, stages, validate
from linkrank.sources.lines import read_numbered_lines
from tests.helpers import (
    collect_by_id,
    make_edges_df,
    read_part_files,
    make_df,
    collect_rows,
    write_text_files,
)

STATE_SCHEMA = "id STRING, rank DOUBLE, links ARRAY<STRING>"


def test_state_round_trips_losslessly_in_exact_format(spark, tmp_path):
    rows = [
        ('"a"', 1 / 1999, ["b", "b", "c"]),
        ("b", 0.1 + 0.2, []),
        ("c", 5e-324, ["c"]),
    ]
    linkrank.write_state(make_df(spark, rows, STATE_SCHEMA), str(tmp_path))
    assert read_part_files(tmp_path) == (
        '"a"\t5.002501250625312E-4 b b c\nb\t0.30000000000000004\nc\t4.9E-324 c\n'
    )
    assert sorted(collect_rows(linkrank.read_state(spark, str(tmp_path)))) == rows


def test_ranking_is_sorted_by_numeric_rank_then_string_id(spark, tmp_path):
    input_dir = write_text_files(
        tmp_path / "in", "p\t9.0E-4 q\nq\t10.0\n9\t2.0\n10\t2.0 p\n"
    )
    stages.sort_folder(spark, input_dir, str(tmp_path / "out"))
    assert read_part_files(tmp_path / "out") == "10.0\tq\n2.0\t10\n2.0\t9\n9.0E-4\tp\n"


def test_write_ranking_sorts_across_part_files_and_overwrites_output(
    strained, tmp_path
):
    ranks = [(float(i % 7), str(i)) for i in range(300)]
    old_df = make_df(strained, [(99.0, "old")], "rank DOUBLE, id STRING")
    linkrank.write_ranking(old_df, str(tmp_path))
    linkrank.write_ranking(
        make_df(strained, ranks, "rank DOUBLE, id STRING"), str(tmp_path)
    )

    ranks.sort(key=lambda row: (-row[0], row[1]))
    assert len(list(tmp_path.glob("part-*"))) > 1
    assert read_part_files(tmp_path) == "".join(
        f"{rank}\t{node}\n" for rank, node in ranks
    )
    numbered_rows = collect_rows(
        linkrank.read_ranking(strained, str(tmp_path), positions=True)
    )
    assert sorted(numbered_rows) == [
        (position, *row) for position, row in enumerate(ranks, start=1)
    ]


@pytest.mark.parametrize(("content", "n"), [("1 2\n3\n", 3), ("0\n", 0)])
def test_one_token_line_passes_node_count_but_fails_edge_read(
    spark, tmp_path, content, n
):
    input_dir = write_text_files(tmp_path, content)
    assert stages.count_nodes_in_folder(spark, input_dir) == n
    with pytest.raises(PySparkException, match="one_token"):
        linkrank.read_edges(spark, input_dir).count()
    with pytest.raises(PySparkException, match="one_token"):
        linkrank.clean_edges(linkrank.read_edges(spark, input_dir)).count()


@pytest.mark.parametrize(
    ("content", "finding"), [("a\n", "no_rank"), ("a\tx\n", "bad_rank")]
)
def test_invalid_rank_raises_even_when_column_is_unused(
    spark, tmp_path, content, finding
):
    state_df = linkrank.read_state(spark, write_text_files(tmp_path, content))
    with pytest.raises(PySparkException, match=finding):
        state_df.count()
    with pytest.raises(PySparkException, match=finding):
        linkrank.rank_step(state_df).count()


@pytest.mark.parametrize(
    ("node", "link", "culprit"),
    [("x y", "b", "x y"), ("a", "x y", "x y"), ("a", "", ""), ("a", None, "null")],
)
def test_write_state_rejects_unwritable_ids(spark, tmp_path, node, link, culprit):
    with pytest.raises(Exception, match=f"cannot carry the id '{culprit}'"):
        linkrank.write_state(
            make_df(spark, [(node, 0.5, ["b", link])], STATE_SCHEMA), str(tmp_path)
        )


def test_line_numbers_are_correct_across_file_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "200")
    input_dir = write_text_files(
        tmp_path, "".join(f"{n}\n" for n in range(1, 301)), "1\r\n2\r\n3"
    )

    lines = collect_rows(read_numbered_lines(session, input_dir))
    assert len(lines) == 303
    assert all(line == str(line_no) for _, line_no, line in lines)
    filtered_df = read_numbered_lines(
        session, input_dir, only=col("line").isin("3", "250")
    )
    assert sorted(collect_rows(filtered_df)) == [
        ("input-0.txt", 3, "3"),
        ("input-0.txt", 250, "250"),
        ("input-1.txt", 3, "3"),
    ]


def test_validation_quarantines_raw_lines_with_file_and_line_number(spark, tmp_path):
    edges_dir = write_text_files(tmp_path / "edges", "1 2\n\n lone\t\n", "1 1 x\n")
    report_df = validate.validate_edge_folder(spark, edges_dir, str(tmp_path / "a"))
    assert sorted(collect_rows(report_df.select("file_name", "lines", "passed"))) == [
        ("input-0.txt", 3, False),
        ("input-1.txt", 1, True),
    ]
    quarantined_rows = collect_rows(spark.read.parquet(str(tmp_path / "a/quarantine")))
    assert quarantined_rows == [("input-0.txt", 3, "one_token", " lone\t")]

    state_dir = write_text_files(tmp_path / "state", "a\t0.5 b\nb\tn/a\n")
    report_df = validate.validate_state_folder(spark, state_dir, str(tmp_path / "b"))
    assert collect_by_id(report_df, "line_no", "finding") == {
        "a": (1, "unknown_link"),
        "b": (2, "bad_rank"),
    }
    quarantined_rows = collect_rows(spark.read.parquet(str(tmp_path / "b/quarantine")))
    assert quarantined_rows == [("input-0.txt", 2, "bad_rank", "b\tn/a")]


def test_export_quarantines_edges_with_unwritable_ids(spark, tmp_path):
    edges_df = make_edges_df(spark, [("a", None), ('"q"', "b"), ("", "b"), ("a", "b ")])
    convert.export_edges(edges_df, str(tmp_path / "out"), str(tmp_path / "held"))
    assert sorted(read_part_files(tmp_path / "out").splitlines()) == ['"q" b', "a 0"]
    assert sorted(collect_rows(spark.read.parquet(str(tmp_path / "held")))) == [
        ("", "b"),
        ("a", "b "),
    ]


def test_renumber_edges_writes_dictionary_and_preserves_all_rows(either, tmp_path):
    edges_df = make_edges_df(either, [("9", "10")] * 9 + [("0", "9"), ("x", None)])
    convert.renumber_edges(edges_df, str(tmp_path))
    dictionary_df = either.read.parquet(str(tmp_path / "dictionary"))
    assert collect_by_id(dictionary_df, "number") == {"10": 1, "9": 2, "x": 3}
    assert sorted(read_part_files(tmp_path / "edges").splitlines()) == [
        "0 2",
        *["2 1"] * 9,
        "3 0",
    ]


def test_job_rejects_unrelated_or_overlapping_output_dir(spark, tmp_path):
    input_dir = write_text_files(tmp_path / "in", "a\t0.5\n")
    unrelated_dir = write_text_files(tmp_path / "notes", "keep me\n")
    with pytest.raises(FileExistsError):
        stages.sort_folder(spark, input_dir, unrelated_dir)
    for overlapping_dir in (input_dir, str(tmp_path), f"{input_dir}/inside"):
        with pytest.raises(ValueError, match="overlaps"):
            stages.sort_folder(spark, input_dir, overlapping_dir)
    assert (tmp_path / "notes/input-0.txt").read_text() == "keep me\n"
