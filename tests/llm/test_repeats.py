"""Test substring deduplication against brute force, and the string sorter against ``sorted``."""

from __future__ import annotations

import os
import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linkrank.llm import queries
from linkrank.llm.repeats import remove_repeated_substrings
from linkrank.llm.suffix_sort import sort_strings
from tests.helpers import collect_rows, read_table_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    generate_prose,
    add_conflicting_columns,
)


def assert_matches_brute_force(docs, rows, window, **options):
    result = remove_repeated_substrings(docs, window, **options).select(
        "doc_id", "kept_bytes", "removed"
    )
    actual = [
        (
            doc_id,
            kept_bytes,
            tuple((span["start"], span["stop"]) for span in removed_spans),
        )
        for doc_id, kept_bytes, removed_spans in collect_rows(result)
    ]
    assert Counter(actual) == Counter(brute_force.remove_repeated_spans(rows, window))


@settings(deadline=None)
@given(
    st.lists(st.lists(st.sampled_from([0, 1, 255]), min_size=6, max_size=6)),
    st.integers(1, 40),
)
def test_deep_shallow_sort_returns_order_and_lcp_array(rows, shallow_bytes):
    strings = np.array(rows, np.uint8).reshape(-1, 6).repeat(5, axis=1)
    order, lcp = sort_strings(strings, shallow_bytes)
    sorted_strings = [row.tobytes() for row in strings[order]]
    assert sorted(order) == list(range(len(rows)))
    assert sorted_strings == sorted(sorted_strings)
    assert list(lcp[1:]) == [
        len(os.path.commonprefix(p)) for p in zip(sorted_strings, sorted_strings[1:])
    ]


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [
        *make_edge_case_rows(),
        (8, "a" * 199),
        (9, "b" * 200),
        (10, "c" * 201),
        (11, "\0" * 150_000),
    ]
    docs = add_conflicting_columns(make_documents_df(spark, rows))
    assert_matches_brute_force(docs, rows, 200)


def test_matches_require_a_full_window_within_one_document(spark):
    passage = generate_prose(7, 120).encode("ascii", "ignore").decode()
    rows = [
        (1, f"<{passage[:199]}>"),
        (2, f"[{passage[:199]}]"),
        (3, f"<{passage[200:400]}>"),
        (4, f"[{passage[200:400]}]"),
        (5, passage[200:300]),
        (6, passage[300:400]),
    ]
    result = remove_repeated_substrings(
        make_documents_df(spark, rows, partitions=1)
    ).select("doc_id", "kept_bytes")
    expected = {doc_id: text.encode() for doc_id, text in rows} | {3: b"<>", 4: b"[]"}
    assert dict(collect_rows(result)) == expected


@pytest.mark.parametrize("window", [1, 14])
def test_short_windows_on_binary_alphabet(spark, window):
    rng = random.Random(window)
    rows = [(n, "".join(rng.choices("a\0", k=rng.randrange(90)))) for n in range(80)]
    assert_matches_brute_force(make_documents_df(spark, rows), rows, window)


def test_frequent_passage_is_split_across_blocks_without_losing_matches(strained):
    # The common passage is shorter than a window, so documents only match if they share the context.
    common_passage = generate_prose(8, 30)[:150]
    rng = random.Random(0)
    contexts = [generate_prose(seed, 12) for seed in range(100, 125)]
    rows = [
        (n, rng.choice(contexts) + common_passage + rng.choice(contexts))
        for n in range(40)
    ]
    rows += [(n, generate_prose(9, 90)) for n in range(40, 70)]
    assert_matches_brute_force(
        make_documents_df(strained, rows, 9), rows, 200, block_stretches=6
    )


def test_handles_empty_input(spark):
    result = remove_repeated_substrings(make_documents_df(spark, []))
    assert (result.columns, result.count()) == (
        ["doc_id", "text", "kept_bytes", "removed"],
        0,
    )


def test_repeated_passages_query_on_sample_data(spark, small_crawl):
    rows = read_table_rows(small_crawl, "documents", "doc_id", "text")
    expected = []
    for doc_id, kept_bytes, spans in brute_force.remove_repeated_spans(rows, 200):
        n_removed = sum(stop - start for start, stop in spans)
        expected.append(
            (
                doc_id,
                len(kept_bytes) + n_removed,
                n_removed,
                len(spans),
                sha256(kept_bytes).hexdigest(),
            )
        )
    assert any(row[2] for row in expected)
    assert sorted(
        collect_rows(queries.repeated_passages(spark, small_crawl))
    ) == sorted(expected)
