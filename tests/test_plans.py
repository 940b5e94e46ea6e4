"""Tests for scalability properties: shuffle counts, skew handling and fault tolerance."""

from __future__ import annotations

import re
from collections import Counter
from itertools import accumulate, product
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, desc, floor, length, lit, spark_partition_id

from linkrank import Graph, RankSettings
from linkrank.operators.power import (
    RankVector,
    run_updates,
    make_rank_update,
    rank_vertices,
    init_rank_state,
)
from linkrank.plans import id_codes
from linkrank.plans.lineage import release, ensure_checkpoint_dir, stage
from linkrank.plans.link_table import LoopSize
from linkrank.plans.ordering import (
    with_running_totals,
    sort_balanced,
    top_n_per_group,
    with_group_position,
)
from linkrank.plans.skew import HotKeys, skew_join, semi_join, repeat_rows
from linkrank.queries import steps, structure
from linkrank.sources.tables import write_table
from tests.helpers import collect_by_id, make_edges_df, make_df, collect_rows

SKEWED_ROWS = [("hot", number) for number in range(600)] + [
    ("a", 2),
    ("a", 1),
    ("b", 7),
]
KEY_VALUE_SCHEMA = "key STRING, value BIGINT"


@pytest.fixture
def plan_of(capsys):
    def get_physical_plan(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return get_physical_plan


def get_max_partition_fraction(df) -> float:
    sizes = [size for _, size in collect_rows(df.groupBy(spark_partition_id()).count())]
    return max(sizes) / sum(sizes)


def test_step_shuffles_once_without_reshuffling_links(spark, plan_of):
    graph = Graph.from_edges(make_edges_df(spark, [("a", "b"), ("b", "c")]))
    vectors = [RankVector.uniform(RankSettings(), graph.node_count)]
    with graph.forward_links() as links:
        state = run_updates(
            links, init_rank_state(graph.vertices, vectors), vectors, steps=1
        )
        step_plan = plan_of(make_rank_update(links, vectors, state.columns)(state))
        cached_links_plan = plan_of(links.rows)
    assert step_plan.count("Exchange") - cached_links_plan.count("Exchange") == 1
    assert not re.search("Sort|Broadcast|Python|Cartesian", step_plan)


def test_loop_restores_session_config_and_unpersists_on_failure(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "5")
    graph = Graph.from_edges(make_edges_df(session, [("a", "b")]))
    with pytest.raises(ZeroDivisionError), graph.forward_links() as links:
        raise ZeroDivisionError
    assert session.conf.get("spark.sql.shuffle.partitions") == "5"
    assert session.conf.get("spark.sql.adaptive.enabled") == "true"
    assert not links.rows.storageLevel.useMemory


def test_loop_recovers_from_loss_of_cached_links(spark):
    graph = Graph.from_edges(
        make_edges_df(spark, [("a", "b"), ("b", "c"), ("c", "a"), ("a", "c")])
    )
    vectors = [RankVector.uniform(RankSettings(), graph.node_count)]
    with graph.forward_links() as links:
        state = run_updates(
            links, init_rank_state(graph.vertices, vectors), vectors, steps=1
        )
        expected = sorted(collect_rows(run_updates(links, state, vectors, steps=2)))
        jsc = spark.sparkContext._jsc
        for rdd_id in jsc.getPersistentRDDs():
            jsc.env().blockManager().master().removeRdd(rdd_id, True)
        assert (
            sorted(collect_rows(run_updates(links, state, vectors, steps=2)))
            == expected
        )


def test_hot_source_links_are_spread_across_partitions(strained):
    graph = Graph.from_edges(
        make_edges_df(strained, [("hub", str(n)) for n in range(1, 600)])
    )
    with graph.forward_links() as links:
        assert get_max_partition_fraction(links.rows.filter(col("src") == "hub")) < 0.65


@pytest.mark.parametrize(("max_clashes", "id_type"), [(10, "bigint"), (1, "string")])
def test_hash_collisions_do_not_merge_vertices(
    spark, monkeypatch, max_clashes, id_type
):
    edges = make_edges_df(
        spark, [(str(n), str(n * n % 23)) for n in range(1, 23)] + [("100", "1")]
    )
    expected = collect_by_id(
        rank_vertices(Graph.from_edges(edges), RankSettings(2)), "rank"
    )
    monkeypatch.setattr(id_codes, "_first_hash", lambda name: length(name).cast("long"))
    monkeypatch.setattr(id_codes, "MAX_CLASHES", max_clashes)
    graph = Graph.from_edges(edges)
    assert dict(graph.coded.vertices.dtypes)["id"] == id_type
    assert collect_by_id(
        rank_vertices(graph, RankSettings(2)), "rank"
    ) == pytest.approx(expected)


def test_partition_count_scales_with_data_size():
    assert LoopSize(0, 0).partitions(cores=8) == 2
    assert LoopSize(10**6, 10**5).partitions(cores=8) == 8
    assert LoopSize(10**11, 10**9).partitions(cores=4000) == 16_000
    assert LoopSize(10**11, 10**11).partitions(cores=4000) == 50_000
    assert (
        LoopSize(10**11, 10**11, state_row_bytes=640).partitions(cores=4000) == 500_000
    )


def test_skew_join_salts_hot_key_and_preserves_all_rows(strained):
    df = make_df(strained, [*SKEWED_ROWS, (None, 0)], KEY_VALUE_SCHEMA)
    lookup_df = make_df(strained, [("hot", "H"), ("a", "A")], "key STRING, name STRING")
    joined = skew_join(df, lookup_df, ["key"])
    assert len(HotKeys.find(df, ["key"]).salts) == 1
    assert get_max_partition_fraction(joined) < 0.5
    expected = [
        (*row, {"hot": "H", "a": "A"}.get(row[0])) for row in [*SKEWED_ROWS, (None, 0)]
    ]
    assert sorted(collect_rows(joined), key=str) == sorted(expected, key=str)


@pytest.mark.parametrize("slots", [2**20, 2**10])
def test_hot_keys_beyond_limit_are_still_salted(strained, monkeypatch, slots):
    monkeypatch.setattr("linkrank.plans.skew.MAX_HOT_KEYS", 2)
    monkeypatch.setattr("linkrank.plans.skew.MAX_TAIL_SLOTS", slots)
    df = make_df(
        strained, [*product("abcdefgh", range(200)), ("cold", 0)], KEY_VALUE_SCHEMA
    )
    joined = skew_join(
        df, make_df(strained, [("h", "H")], "key STRING, name STRING"), ["key"]
    )
    row_counts = Counter(
        collect_rows(joined.select("key", "name", spark_partition_id()))
    )
    assert row_counts.total() == 1601 and max(row_counts.values()) < 140
    assert (
        sum(count for (_, name, _), count in row_counts.items() if name == "H") == 200
    )
    numbered = collect_rows(with_group_position(df, ["key"], ["value"]))
    assert len(numbered) == 1601 and all(
        position == value + 1 for _, value, position in numbered
    )


def test_out_degree_uses_single_scan_without_collect_list(spark, small_crawl, plan_of):
    plan = plan_of(steps.out_degree(spark, small_crawl))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)
    assert "collect_list" not in plan


def test_release_deletes_only_staged_tables(spark, tmp_path):
    stored = write_table(make_df(spark, SKEWED_ROWS, KEY_VALUE_SCHEMA), str(tmp_path))
    staged = stage(stored)
    files = [Path(name.removeprefix("file:")) for name in staged.inputFiles()]
    release(stored, staged, staged)
    assert files and not any(file.exists() for file in files)
    assert stored.count() == len(SKEWED_ROWS)


def test_salting_is_unaffected_by_floating_point_rounding(strained):
    def get_partition_assignments(total: float) -> list[tuple]:
        df = make_df(strained, SKEWED_ROWS, KEY_VALUE_SCHEMA).withColumn(
            "total", lit(total)
        )
        joined = skew_join(
            df, make_df(strained, [("hot", "H")], "key STRING, name STRING"), ["key"]
        )
        return sorted(collect_rows(joined.select("key", "value", spark_partition_id())))

    assert get_partition_assignments(0.1 + 0.2) == get_partition_assignments(0.3)


def test_sort_spreads_duplicate_rows_across_partitions(strained):
    duplicates_df = strained.range(600, numPartitions=6).select(
        floor(col("id") / 599).alias("value")
    )
    sorted_rows = collect_rows(
        sort_balanced(duplicates_df, ["value"]).select("value", spark_partition_id())
    )
    assert [value for value, _ in sorted_rows] == [0] * 599 + [1]
    assert max(Counter(partition_id for _, partition_id in sorted_rows).values()) <= 300


def test_semi_join_broadcasts_keys_only_when_measured_size_is_small(
    spark, strained, plan_of
):
    for session, is_broadcast in ((spark, True), (strained, False)):
        joined = semi_join(
            make_df(session, SKEWED_ROWS, KEY_VALUE_SCHEMA),
            make_df(session, ["a", "a"], "key STRING"),
        )
        assert ("Broadcast" in plan_of(joined)) == is_broadcast
        assert sorted(collect_rows(joined)) == [("a", 1), ("a", 2)]


def test_positions_and_running_totals_are_exact_across_range_partitions(either):
    df = make_df(either, SKEWED_ROWS, KEY_VALUE_SCHEMA)
    numbered = with_group_position(df, ["key"], [desc("value")])
    totals_df = with_running_totals(
        numbered, ["key"], [desc("value")], {"value": col("value")}
    )
    expected = []
    for key in ("a", "b", "hot"):
        values = sorted(
            (value for row_key, value in SKEWED_ROWS if row_key == key), reverse=True
        )
        for position, (value, running_total) in enumerate(
            zip(values, accumulate(values)), start=1
        ):
            expected.append((key, value, position, running_total, sum(values)))
    assert sorted(collect_rows(totals_df)) == sorted(expected)


def test_group_position_spreads_hot_key_across_partitions(strained):
    numbered = with_group_position(
        make_df(strained, SKEWED_ROWS, KEY_VALUE_SCHEMA), ["key"], ["value"]
    )
    assert get_max_partition_fraction(numbered) < 0.5


def test_top_n_applies_partial_limit_before_shuffle(spark, plan_of):
    plan = plan_of(
        top_n_per_group(
            make_df(spark, SKEWED_ROWS, KEY_VALUE_SCHEMA), ["key"], ["value"], 3
        )
    )
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_repeat_rows_spreads_large_count_across_partitions(strained):
    repeated = repeat_rows(
        make_df(strained, [("hot", 401), ("a", 4), ("b", 0)], KEY_VALUE_SCHEMA), "value"
    )
    assert sorted(collect_rows(repeated)) == [("a",)] * 4 + [("hot",)] * 401
    assert get_max_partition_fraction(repeated) < 0.7


def test_scan_prunes_unused_columns(spark, small_crawl, plan_of):
    assert "struct<src:string,dst:string>" in plan_of(
        structure.node_degrees(spark, small_crawl)
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
