"""Test near-duplicate detection against brute force, and the sequential test's error rates."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Row
from pyspark.sql.functions import expr

from linkrank.llm import linking, queries
from linkrank.llm.linking import BlockingConfig, connect_within_groups
from linkrank.llm.minhash import MinHash
from linkrank.llm.near_dedup import drop_near_duplicates, find_near_duplicate_groups
from linkrank.llm.sieve import filter_link_candidates
from linkrank.plans.lineage import stage
from tests.helpers import make_df, collect_rows, read_table_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    generate_prose,
    add_conflicting_columns,
    words,
)


def make_numbered_words(prefix: str, start: int, stop: int) -> str:
    return " ".join(f"{prefix}{i}" for i in range(start, stop))


def apply_random_edits(rng: random.Random, original: list[str], num_edits: int) -> str:
    edited = list(original)
    for position in rng.sample(range(len(edited)), num_edits):
        edited[position] = f"edit{rng.randrange(10**6)}"
    return " ".join(edited)


def make_pair_signatures(
    minhash: MinHash, num_shared: int, num_pairs: int = 500
) -> pa.RecordBatch:
    """Return signatures for consecutive pairs of texts that share ``num_shared`` of 100 words."""
    num_unique = (100 - num_shared) // 2
    texts = [
        make_numbered_words(f"p{pair}w", start, start + num_shared + num_unique)
        for pair in range(num_pairs)
        for start in (0, num_unique)
    ]
    return pa.RecordBatch.from_struct_array(minhash.sketch(pa.array(texts)))


@pytest.fixture
def last_passes(monkeypatch) -> list[Row]:
    """Record the ``members`` and ``outsiders`` counts of each group that enters a final pass."""
    group_counts = []
    original_outer_tiles = linking._outer_tiles
    count_exprs = expr("count(*) AS members"), expr(
        "count_if(NOT part <=> main) AS outsiders"
    )

    def spy_outer_tiles(members, is_last):
        if is_last:
            group_counts.extend(members.groupBy("group").agg(*count_exprs).collect())
        return original_outer_tiles(members, is_last)

    monkeypatch.setattr(linking, "_outer_tiles", spy_outer_tiles)
    return group_counts


@pytest.mark.parametrize(("shared", "survivors"), [(80, 500), (40, 0)])
def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs(shared, survivors):
    minhash = MinHash(shingle_words=1)
    left = np.arange(0, 1000, 2)
    assert (
        len(
            minhash.bayesian_test(make_pair_signatures(minhash, shared))(left, left + 1)
        )
        == survivors
    )


def test_pairs_at_threshold_share_expected_number_of_bands():
    minhash = MinHash(shingle_words=1)
    buckets = np.array(make_pair_signatures(minhash, 80)["buckets"].to_pylist())
    shared_bands = (buckets[::2] == buckets[1::2]).sum(axis=1)
    assert shared_bands.min() >= minhash.sure_bands > 1
    assert shared_bands.mean() == pytest.approx(48 * 0.8**4, rel=0.03)
    assert shared_bands.var() == pytest.approx(48 * 0.8**4 * (1 - 0.8**4), rel=0.2)


def test_higher_miss_probability_prunes_earlier():
    default_cutoffs = MinHash().least_matches
    aggressive_cutoffs = MinHash(miss_probability=0.01).least_matches
    assert all(
        default_cutoffs[num_hashes] < aggressive_cutoffs[num_hashes] < 0.8 * num_hashes
        for num_hashes in default_cutoffs
    )
    with pytest.raises(ValueError, match="too few bands"):
        MinHash(bands=4)


def test_handles_edge_cases_threshold_boundary_and_transitive_matches(spark):
    rows = [
        *make_edge_case_rows(),
        *[(10, "ONE"), (11, "one two"), (12, "One\x0bTWO "), (13, "Ünë"), (14, "ünë")],
        *[
            (20, make_numbered_words("a", 0, 103)),
            (21, make_numbered_words("a", 0, 83)),
        ],
        *[
            (22, make_numbered_words("b", 0, 103)),
            (23, make_numbered_words("b", 0, 82)),
        ],
        *[
            (39 - step, make_numbered_words("c", 9 * step, 9 * step + 100))
            for step in range(9)
        ],
    ]
    docs_df = add_conflicting_columns(make_documents_df(spark, rows))
    actual = collect_rows(find_near_duplicate_groups(docs_df, MinHash(shingle_words=4)))
    assert Counter(actual) == Counter(brute_force.assign_near_duplicate_groups(rows, 4))
    assert {(21, 80, 20, False), (23, 79, 23, True), (39, 97, 31, False)} <= set(actual)


def test_finds_all_matches_in_large_groups(strained):
    # A dense cluster of near duplicates, plus outliers that match few or none of them.
    rng = random.Random(0)
    original = words(rng, 200)
    rows = [
        (n, apply_random_edits(rng, original, rng.choice([1, 1, 3, 4, 5])))
        for n in range(120)
    ]
    rows += [
        (200 + n, apply_random_edits(rng, text.split(), 2))
        for n, (_, text) in enumerate(rows[:30])
    ]
    rows += [(300 + n, generate_prose(6, 30)) for n in range(40)]
    blocking = BlockingConfig(crowd_rows=6, tile_rows=10, task_links=100)
    actual = collect_rows(
        find_near_duplicate_groups(
            make_documents_df(strained, rows), MinHash(), blocking
        )
    )
    assert Counter(actual) == Counter(brute_force.assign_near_duplicate_groups(rows, 5))
    assert 5 < sum(is_kept for *_, is_kept in actual) < 100


def test_comparison_count_is_linear_when_copies_match_only_the_original(spark):
    comparison_count = spark.sparkContext.accumulator(0)

    def make_pair_filter(batch):
        nodes = batch["node"].to_numpy()

        def filter_pairs_with_original(left, right):
            comparison_count.add(len(left))
            return np.flatnonzero((nodes[left] == 0) | (nodes[right] == 0))

        return filter_pairs_with_original

    members_df = stage(
        spark.range(3000).selectExpr("1L AS group", "id AS node", "'text' AS text")
    )
    labels_df = connect_within_groups(
        members_df, "text", make_pair_filter, BlockingConfig(16, 128)
    )
    assert sorted(collect_rows(labels_df)) == [(node, 0) for node in range(3000)]
    assert comparison_count.value < 100 * 3000


@pytest.mark.parametrize("own_words", [15, 60])
def test_texts_sharing_only_a_template_are_excluded_from_final_pass(
    spark, last_passes, own_words
):
    # MinHash signatures can rule out a pair with similarity 0.44, but not one with 0.76.
    template = make_numbered_words("template", 0, 100)
    rows = [
        (n, f"{template} {make_numbered_words(f'own{n}x', 0, own_words)}")
        for n in range(300)
    ]
    rows += [(1000 + n, f"{text} again") for n, text in rows[:5]]
    blocking = BlockingConfig(crowd_rows=8, tile_rows=8, sieve_blocks=2)
    actual = collect_rows(
        find_near_duplicate_groups(make_documents_df(spark, rows), MinHash(), blocking)
    )
    assert Counter(actual) == Counter(brute_force.assign_near_duplicate_groups(rows, 5))
    assert sum(is_kept for *_, is_kept in actual) == 300
    assert all(group.members < 20 for group in last_passes)


@pytest.mark.parametrize("bridged", [False, True])
def test_clusters_just_below_threshold_are_compared_only_with_outliers(
    strained, last_passes, bridged
):
    # The two clusters have similarity 0.77. The outliers contain all shingles that distinguish them.
    template = make_numbered_words("template", 0, 100)
    originals = [
        f"{template} {make_numbered_words(cluster, 0, 13)}" for cluster in "ab"
    ]
    rows = [(n, f"{originals[n % 2]} own{n}") for n in range(200)]
    suffixes = [original.split(" ", 15)[-1] for original in originals]
    rows += [
        (500 + n, f"{make_numbered_words(f'own{n}x', 0, 15)} {suffixes[n % 2]}")
        for n in range(4)
    ]
    # The bridge document matches both originals at exactly 0.8, but none of their copies.
    rows += [(600 + n, original) for n, original in enumerate(originals)]
    rows += [(700, f"{template} {make_numbered_words('bridge', 0, 11)}")] * bridged
    blocking = BlockingConfig(crowd_rows=16, tile_rows=16, sieve_blocks=2)
    actual = collect_rows(
        find_near_duplicate_groups(
            make_documents_df(strained, rows), MinHash(), blocking
        )
    )
    assert Counter(actual) == Counter(brute_force.assign_near_duplicate_groups(rows, 5))
    assert sum(is_kept for *_, is_kept in actual) == 6 - bridged
    assert all(group.outsiders <= 5 for group in last_passes)


def test_candidate_filter_keeps_texts_exactly_at_threshold(spark):
    rows = [
        (
            num_unique,
            num_unique,
            80 + num_unique,
            f"{make_numbered_words('all', 0, 80)} {make_numbered_words(f'own{num_unique}x', 0, num_unique)}",
        )
        for num_unique in (0, 10, 11, 20, 21)
    ]
    members_df = make_df(
        spark, rows, "node BIGINT, label BIGINT, n_shingles BIGINT, text STRING"
    )
    candidates_df = filter_link_candidates(
        members_df, members_df, MinHash(shingle_words=1)
    )
    assert dict(collect_rows(candidates_df.select("node", "part"))) == {
        0: 0,
        10: 10,
        11: None,
        20: None,
    }


def test_keeps_one_row_per_component_and_preserves_schema(strained):
    rows = [
        *make_edge_case_rows(),
        (4, generate_prose(1, 60) + " more"),
        *[(9, generate_prose(6, 30))] * 8,
    ]
    docs_df = add_conflicting_columns(make_documents_df(strained, rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    expected = [
        min(
            (rows[row_index] for row_index in component),
            key=lambda row: (row[0] is None, row[0]),
        )
        for component in brute_force.find_near_duplicate_components(rows, 5)
    ]
    assert Counter(collect_rows(deduplicated_df.select("doc_id", "text"))) == Counter(
        expected
    )


def test_empty_input(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).count() == 0


def test_query_matches_reference_on_sample_data(spark, small_crawl):
    expected = brute_force.assign_near_duplicate_groups(
        read_table_rows(small_crawl, "documents", "doc_id", "text"), 4
    )
    assert sorted(collect_rows(queries.near_duplicates(spark, small_crawl))) == sorted(
        expected
    )
