"""Tests for how stored tables and streaming jobs handle replays, late data and failures."""

from __future__ import annotations

from datetime import date, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from linkrank import RankSettings
from linkrank.jobs.upkeep import CurrentRanks, LinkStore, patch_state_folder
from linkrank.operators.archive import get_latest_scores
from linkrank.operators.graph import count_edge_pairs
from linkrank.operators.monthly import rank_by_month
from linkrank.queries import feeds
from linkrank.sources import replay
from linkrank.sources.tables import SCHEMAS, load_table, overwrite_partitions
from linkrank.sources.upserts import UpsertTable
from linkrank.streaming.bursts import InlinkBurstDetector
from linkrank.streaming.degrees import DegreeTracker
from linkrank.streaming.lost_links import LostBacklinkTracker
from linkrank.streaming.new_nodes import NewNodeTracker
from linkrank.streaming.ranking import RankingPublisher
from tests.awkward_crawl import JULY, NEW_YEAR
from tests.helpers import (
    assert_tables_equal,
    collect_by_id,
    make_edges_df,
    read_part_files,
    make_df,
    collect_rows,
    run_duckdb_query,
    write_text_files,
)

COUNTS_SCHEMA = "id STRING, count BIGINT"


def make_changes_df(spark, *rows):
    """Build a link changes DataFrame from ``(change_id, src, dst, op, hour, delay)`` tuples.

    ``hour`` is the event time in hours after ``JULY``; ``delay`` is the arrival delay in hours.
    """
    timestamped_rows = [
        (*row, JULY + timedelta(hours=hour), JULY + timedelta(hours=hour + delay))
        for *row, hour, delay in rows
    ]
    return make_df(spark, timestamped_rows, SCHEMAS["link_changes"])


def test_upsert_keeps_latest_row_per_key_across_rollups(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), COUNTS_SCHEMA, ["id"], rollup_every=2)
    table.load(make_df(spark, [("base", 0), ("a", 0)], COUNTS_SCHEMA))
    versions = [[("a", 1), ("b", 1)], [("c", 2)], [("b", None)], []]
    versions += [[("c", count)] for count in (3, 4, 5)]
    for version, rows in enumerate(versions):
        table.upsert(version, make_df(spark, rows, COUNTS_SCHEMA))

    assert (tmp_path / "rollups-2").exists()
    assert collect_by_id(table.read(), "count") == {
        "base": 0,
        "a": 1,
        "b": None,
        "c": 5,
    }
    keys_df = make_df(spark, [("a",), ("base",), ("absent",)], "id STRING")
    assert collect_by_id(table.rows_for(keys_df), "count") == {"base": 0, "a": 1}


def test_small_batch_reads_and_compacts_only_affected_bucket(spark, tmp_path):
    table = UpsertTable(
        spark,
        str(tmp_path),
        COUNTS_SCHEMA,
        ["id"],
        expected_rows=60_000_000,
        rollup_every=3,
    )
    full_df = make_df(spark, [(str(i), 0) for i in range(3000)], COUNTS_SCHEMA)
    table.load(full_df)
    table.upsert(0, full_df)
    for version in range(1, 6):
        table.upsert(version, make_df(spark, [("7", version)], COUNTS_SCHEMA))

    reopened_table = UpsertTable(spark, str(tmp_path), COUNTS_SCHEMA, ["id"])
    matched_df = reopened_table.rows_for(make_df(spark, [("7",)], "id STRING"))
    assert collect_rows(matched_df) == [("7", 5)]
    scanned_files = [path for path in matched_df.inputFiles() if str(tmp_path) in path]
    assert spark.read.parquet(*scanned_files).count() < 6000 / 20
    rollup_dirs = sorted(tmp_path.glob("rollups-*/version=*/bucket=*"))
    assert len(rollup_dirs) == 2 and rollup_dirs[0].name == rollup_dirs[1].name
    assert spark.read.parquet(str(rollup_dirs[1])).count() == 1
    assert reopened_table.read().count() == 3000


def test_restored_links_are_retracted_without_precision_loss(spark, tmp_path):
    scores_df = make_df(
        spark, [("big", 1e17), ("a", 0.1), ("b", 0.2)], "id STRING, score DOUBLE"
    )
    job = LostBacklinkTracker(spark, str(tmp_path), scores_df)
    removals = [
        (hour, src, "t", "remove", hour, 0)
        for hour, src in enumerate(["big", "b", "a"], 1)
    ]
    batches = [
        removals,
        [(4, "big", "t", "add", 4, 0)],
        [(5, "a", "t", "add", 5, 0), removals[0]],
    ]
    expected_totals = [(3, 1e17, 3), (2, 0.1 + 0.2, 3), (1, 0.2, 2)]
    for batch_id, (batch, (link_count, score, hour)) in enumerate(
        zip(batches, expected_totals)
    ):
        job.process(make_changes_df(spark, *batch), batch_id)
        assert collect_rows(job.result()) == [
            ("t", link_count, score, JULY + timedelta(hours=hour))
        ]


def test_failed_refresh_leaves_published_ranking_intact(spark, tmp_path):
    job = RankingPublisher(spark, str(tmp_path))
    lines_schema = "file_name STRING, line STRING"
    job.process(make_df(spark, [("one", "a b")], lines_schema), 0)
    original_ranking = read_part_files(job.ranking_folder())
    # Simulate a partial file left by a killed refresh.
    partial_file = tmp_path / "rankings/1/part-00000"
    partial_file.parent.mkdir()
    partial_file.write_text("0.4")
    assert read_part_files(job.ranking_folder()) == original_ranking
    job.process(make_df(spark, [("two", "b c")], lines_schema), 1)
    assert collect_by_id(job.result(), "rank").keys() == {"a", "b", "c"}
    assert read_part_files(tmp_path / "rankings/0") == original_ranking


def test_uncommitted_version_is_ignored_and_rewritten_once(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), COUNTS_SCHEMA, ["id"])
    table.upsert(0, make_df(spark, [("a", 1)], COUNTS_SCHEMA))
    # Simulate a partial file left by a killed writer.
    partial_file = tmp_path / "changes/version=1/part-00000.parquet"
    partial_file.parent.mkdir()
    partial_file.write_bytes(b"PAR1")
    assert collect_by_id(table.read(), "count") == {"a": 1}

    table.upsert(1, make_df(spark, [("a", 2)], COUNTS_SCHEMA))
    table.upsert(1, make_df(spark, [("a", 3)], COUNTS_SCHEMA))
    assert collect_by_id(table.read(), "count") == {"a": 2}


def test_late_addition_does_not_undo_newer_removal(spark, tmp_path):
    store = LinkStore(spark, str(tmp_path))
    store.load(
        count_edge_pairs(make_edges_df(spark, [("a", "b"), ("a", "c"), ("a", "c")]))
    )
    removals_df = make_changes_df(
        spark, (5, "a", "b", "remove", 2, 0), (6, "a", "c", "remove", 2, 0)
    )
    store.merge(0, removals_df)
    late_and_new_additions = [(9, "a", "b", "add", 1, 5), (7, "a", "c", "add", 2, 0)]
    invalid_change = (8, "a", "0", "add", 3, 0)
    store.merge(1, make_changes_df(spark, *late_and_new_additions, invalid_change))
    store.merge(2, removals_df)

    assert collect_rows(store.live_pairs()) == [("a", "c", 2, 7)]
    assert collect_rows(spark.read.parquet(store.quarantine).select("change_id")) == [
        (8,)
    ]


def test_patch_applies_changes_and_quarantines_unwritable_links(spark, tmp_path):
    state_dir = write_text_files(tmp_path / "state", "a\t0.5 b b c\n")
    changes = [
        ("new", "x ", "add"),
        ("", "end", "add"),
        ("a", "b", "remove"),
        ("a", "y z", "remove"),
    ]
    changes_df = make_changes_df(
        spark, *[(i, *change, 0, 0) for i, change in enumerate(changes)]
    )
    patch_state_folder(
        spark, state_dir, changes_df, str(tmp_path / "out"), str(tmp_path / "held")
    )
    lines = sorted(read_part_files(tmp_path / "out").splitlines())
    assert lines == [
        "a\t0.5 c",
        "end\t0.037500000000000006",
        "new\t0.037500000000000006",
    ]
    quarantined_df = spark.read.parquet(str(tmp_path / "held/links")).select(
        "src", "dst", "finding"
    )
    assert set(collect_rows(quarantined_df)) == {
        (*change[:2], "unwritable_end") for change in changes[:2]
    }
    assert spark.read.parquet(str(tmp_path / "held/changes")).isEmpty()


def test_merge_is_idempotent_and_rejects_out_of_order_runs(spark, tmp_path):
    table = CurrentRanks(spark, str(tmp_path))
    may, june, july = (date(2024, month, 1) for month in (5, 6, 7))
    for run_date, score in ((may, 1.0), (july, 2.0), (july, 2.0), (may, 1.0)):
        scores_df = make_df(spark, [("a", score)], "id STRING, score DOUBLE")
        table.merge(run_date, scores_df)
    assert collect_rows(table.read()) == [("a", 2.0, 1.0, may, july, 2, True)]
    with pytest.raises(ValueError, match="20240601"):
        table.merge(june, scores_df)


def test_overwriting_one_month_preserves_other_partitions(spark, tmp_path):
    edges_df = make_df(
        spark, [("a", "b", 1.0, NEW_YEAR), ("c", "d", 1.0, JULY)], SCHEMAS["link_edges"]
    )
    overwrite_partitions(
        rank_by_month(edges_df, RankSettings(0)), str(tmp_path), "month_start"
    )
    recomputed_df = rank_by_month(edges_df, RankSettings(0, n=10), [JULY.date()])
    stored_df = overwrite_partitions(recomputed_df, str(tmp_path), "month_start")
    assert sorted(collect_rows(stored_df)) == [
        *[(NEW_YEAR.date(), node, 0.5) for node in "ab"],
        *[(JULY.date(), node, 0.1) for node in "abcd"],
    ]


def test_burst_detector_routes_late_rows_to_side_output_and_updates_alerts(
    spark, tmp_path
):
    job = InlinkBurstDetector(spark, str(tmp_path / "out"), min_sources=2)
    input_dir = str(tmp_path / "inbox")
    first_batch = [
        (1, "a", "t", "add", 0, 0),
        (2, "b", "t", "add", 0.5, 0),
        (3, "c", "t", "add", 0, 25),
    ]
    for batch, source_count in (
        (first_batch, 2),
        ([*first_batch, (4, "d", "t", "add", 0, 24)], 3),
    ):
        replay.add_parquet(make_changes_df(spark, *batch), input_dir)
        job.catch_up(input_dir)
        assert collect_rows(job.result()) == [("t", JULY, source_count)]
    assert collect_rows(job.late_rows().select("change_id")) == [(3,)]


def live_ranking(spark, output, data_dir):
    return RankingPublisher(spark, output)


def new_nodes(spark, output, data_dir):
    return NewNodeTracker(spark, output, load_table(spark, data_dir, "node_urls"))


def live_degrees(spark, output, data_dir):
    job = DegreeTracker(spark, output)
    job.load(load_table(spark, data_dir, "link_edges"))
    return job


def bursts(spark, output, data_dir):
    return InlinkBurstDetector(spark, output)


def lost_links(spark, output, data_dir):
    return LostBacklinkTracker(
        spark, output, get_latest_scores(load_table(spark, data_dir, "past_ranks"))
    )


@pytest.mark.parametrize(
    ("make_job", "statement"),
    [
        (live_ranking, feeds.LIVE_RANKING_SQL),
        (new_nodes, feeds.NEW_NODES_SQL),
        (live_degrees, feeds.LIVE_DEGREES_SQL),
        (bursts, feeds.INLINK_BURSTS_SQL),
        (lost_links, feeds.LOST_BACKLINKS_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_stream_counts_batch_exactly_once_after_crash_before_commit(
    spark, awkward_crawl, tmp_path, make_job, statement
):
    input_dir = str(tmp_path / "inbox")
    output = str(tmp_path / "out")
    if make_job is live_ranking:
        replay.add_text(
            load_table(spark, awkward_crawl, "edge_lines").repartition(2), input_dir
        )
    else:
        replay.add_parquet(
            load_table(spark, awkward_crawl, "link_changes").repartition(2), input_dir
        )

    failing_job = make_job(spark, output, awkward_crawl)
    original_process = failing_job.process

    def process_then_fail(batch_df, batch_id):
        original_process(batch_df, batch_id)
        raise RuntimeError("stopped before the batch was logged as done")

    failing_job.process = process_then_fail
    with pytest.raises(StreamingQueryException, match="stopped before"):
        failing_job.catch_up(input_dir, files_per_batch=1)

    restarted_job = make_job(spark, output, awkward_crawl)
    restarted_job.catch_up(input_dir, files_per_batch=1)
    expected = run_duckdb_query(awkward_crawl, statement)
    assert_tables_equal(
        restarted_job.result().select(*expected.column_names).toArrow(), expected
    )
