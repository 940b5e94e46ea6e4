"""Test sequence packing against a linear best-fit search and check its constraints under skew."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from linkrank.llm import queries
from linkrank.llm.packing import pack_sequences
from tests.helpers import make_df, collect_rows
from tests.llm.corpora import add_conflicting_columns

LENGTHS_SCHEMA = "doc_id BIGINT, n_tokens BIGINT, source STRING, cluster BIGINT"


def make_skewed_rows(count: int, max_tokens: int) -> list[tuple]:
    """Generate rows with about a third from one source and a tenth in one duplicate cluster."""
    rng = random.Random(0)
    return [
        (
            n,
            rng.randint(1, max_tokens),
            "hot" if rng.random() < 1 / 3 else f"site{rng.randrange(12)}",
            0 if rng.random() < 0.1 else rng.randrange(count),
        )
        for n in range(count)
    ]


def assert_valid_packing(
    chunks: list, lengths: Counter, capacity: int, per_source: int
) -> int:
    """Assert that each token is packed once and all constraints hold; return the sequence count."""
    sequences = defaultdict(list)
    packed_lengths = Counter()
    for chunk in chunks:
        assert (chunk.sequence_id is None) == (chunk.n_tokens == 0)
        sequences[chunk.sequence_id].append(chunk)
        packed_lengths[chunk.doc_id] += chunk.n_tokens
    assert +packed_lengths == +lengths
    sequences.pop(None, None)
    for members in sequences.values():
        offset = 0
        for chunk in sorted(members, key=lambda chunk: chunk.position):
            assert chunk.position == offset
            offset += chunk.n_tokens
        assert offset <= capacity
        for column, limit in (("source", per_source), ("cluster", 1)):
            counts = Counter(
                chunk[column] for chunk in members if chunk[column] is not None
            )
            assert max(counts.values(), default=0) <= limit
    return len(sequences)


@pytest.mark.parametrize("per_source", [1, 2])
def test_assigns_each_chunk_to_best_fit_bin_without_conflicts(spark, per_source):
    chunks = pack_sequences(
        make_df(spark, make_skewed_rows(600, 70), LENGTHS_SCHEMA), 100, per_source
    ).collect()
    bins = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: (-chunk.n_tokens, chunk.doc_id)):
        free_space_by_bin = {
            bin_id: free_space
            for bin_id, members in bins.items()
            if (free_space := 100 - sum(member.n_tokens for member in members))
            >= chunk.n_tokens
            and sum(member.source == chunk.source for member in members) < per_source
            and all(member.cluster != chunk.cluster for member in members)
        }
        if free_space_by_bin:
            assert free_space_by_bin[chunk.sequence_id] == min(
                free_space_by_bin.values()
            )
        else:
            assert chunk.sequence_id not in bins
        bins[chunk.sequence_id].append(chunk)


def test_sharded_packing_is_dense_and_independent_of_partitioning(spark):
    rows = make_skewed_rows(4000, 250)
    docs = make_df(spark, rows, LENGTHS_SCHEMA)
    chunks, repartitioned_chunks = (
        pack_sequences(docs.repartition(n), 100, shard_pieces=1500).collect()
        for n in (1, 5)
    )
    assert sorted(chunks) == sorted(repartitioned_chunks)
    lengths = Counter({doc_id: length for doc_id, length, _, _ in rows})
    assert lengths.total() > 0.98 * 100 * assert_valid_packing(chunks, lengths, 100, 2)


def test_handles_edge_case_rows_and_conflicting_columns(strained):
    rows = [(1, None, "a", 1), (2, 0, None, None), (3, -5, "a", 1), (4, 10_050, "a", 1)]
    rows += [(5, 200, "a", 2), *[(6, 10, "b", 3)] * 9, *[(None, 10, None, None)] * 9]
    docs = add_conflicting_columns(make_df(strained, rows, LENGTHS_SCHEMA))
    chunks = pack_sequences(docs, 100, shard_pieces=70).collect()
    assert_valid_packing(chunks, Counter({4: 10_050, 5: 200, 6: 90, None: 90}), 100, 2)
    assert sorted(chunk.doc_id for chunk in chunks if not chunk.n_tokens) == [1, 2, 3]
    assert sorted(chunk.start for chunk in chunks if chunk.doc_id == 4) == [
        *range(0, 10_050, 100)
    ]


def test_handles_empty_input(spark):
    assert pack_sequences(make_df(spark, [], LENGTHS_SCHEMA), 100).collect() == []


def test_packed_sequences_query_on_sample_data(spark, small_crawl):
    counts = queries.token_counts(spark, small_crawl).select("doc_id", "n_tokens")
    chunks = queries.packed_sequences(spark, small_crawl).collect()
    assert_valid_packing(
        chunks, Counter(dict(collect_rows(counts))), queries.CONTEXT_TOKENS, 2
    )
