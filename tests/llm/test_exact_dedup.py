"""Test the extendible hash index against reference SQL, including hash collisions and skew."""

from __future__ import annotations

from collections import Counter

import duckdb
import pytest
from pyspark.sql.functions import coalesce, lit, sha2

from linkrank.llm import queries
from linkrank.llm.exact_dedup import (
    HashIndex,
    drop_exact_duplicates,
    find_exact_duplicate_groups,
)
from tests.helpers import assert_tables_equal, collect_rows
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    generate_prose,
    add_conflicting_columns,
)


def run_reference_sql(docs_df):
    table = duckdb.from_arrow(docs_df.select("doc_id", "text").toArrow())
    return table.query("documents", queries.EXACT_DUPLICATES_SQL).to_arrow_table()


@pytest.mark.parametrize("key_bits", [64, 2])
@pytest.mark.parametrize("bucket_bytes", [2**27, 30_000])
def test_handles_edge_cases_hash_collisions_and_hot_key(spark, key_bits, bucket_bytes):
    rows = [
        *make_edge_case_rows(),
        *[(10, "é"), (11, "é"), (12, "One"), (13, "one ")],
        *[(100 + n, generate_prose(n % 40, 20)) for n in range(100)],
        *[(n % 50 or None, generate_prose(99, 80)) for n in range(70)],
    ]
    docs_df = add_conflicting_columns(make_documents_df(spark, rows))
    index = HashIndex.build(docs_df, bucket_bytes=bucket_bytes, key_bits=key_bits)
    expected = run_reference_sql(docs_df)
    assert_tables_equal(index.groups().toArrow(), expected)
    assert index.survivors().dtypes == docs_df.dtypes
    expected_rows = [
        (doc_id, digest)
        for doc_id, _, _, is_kept, digest in collect_rows(expected)
        if is_kept
    ]
    deduplicated_df = index.survivors().select(
        "doc_id", sha2(coalesce("text", lit("")), 256)
    )
    assert Counter(collect_rows(deduplicated_df)) == Counter(expected_rows)


def test_splits_oversized_buckets_and_spreads_hot_key_across_partitions(
    spark, tmp_path
):
    rows = [(n, generate_prose(n, 15)) for n in range(900)] + [
        (n, generate_prose(0, 15)) for n in range(900, 1200)
    ]
    index = HashIndex.build(
        make_documents_df(spark, rows), str(tmp_path / "index"), bucket_bytes=8_400
    )
    directory = collect_rows(index.directory)
    assert sorted(slot for slot, _, _ in directory) == list(
        range(2**index.global_depth)
    )
    assert len({depth for _, _, depth in directory}) > 1
    for bucket, depth in {(bucket, depth) for _, bucket, depth in directory}:
        unused_bits = index.global_depth - depth
        prefixes = [
            slot >> unused_bits
            for slot, slot_bucket, _ in directory
            if slot_bucket == bucket
        ]
        assert prefixes == prefixes[:1] * 2**unused_bits
    partition_sizes = dict(collect_rows(index.entries.groupBy("owner").count()))
    assert max(partition_sizes.values()) < 100
    assert len(list((tmp_path / "index" / "buckets").glob("owner=*"))) == len(
        partition_sizes
    )


def test_empty_input(spark):
    assert find_exact_duplicate_groups(make_documents_df(spark, [])).collect() == []
    assert drop_exact_duplicates(make_documents_df(spark, [])).collect() == []


def test_query_matches_reference_on_sample_data(spark, small_crawl):
    expected = run_reference_sql(queries.load_table(spark, small_crawl, "documents"))
    assert_tables_equal(
        queries.exact_duplicates(spark, small_crawl).toArrow(), expected
    )
