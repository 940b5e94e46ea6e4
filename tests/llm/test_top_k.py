"""Test top-k inner product search against brute-force scoring of all pairs."""

from __future__ import annotations

import math
from collections import Counter

import duckdb
import numpy as np

from linkrank.llm import queries
from linkrank.llm.ball_tree import HIGHEST, LOWEST, BallTree, TopKResults
from linkrank.llm.top_k import quantise, top_inner_products
from linkrank.sources.tables import get_table_path
from tests.helpers import assert_tables_equal, collect_rows
from tests.llm.corpora import add_conflicting_columns

VECTORS_SCHEMA = "vec_id BIGINT, vector ARRAY<BIGINT>"


def brute_force_top_k(
    query_rows: list[tuple],
    candidate_rows: list[tuple],
    k: int,
    skip_own_id: bool = True,
) -> Counter:
    def drop_rows_with_nulls(rows: list[tuple]) -> list[tuple]:
        return [row for row in rows if None not in row and None not in row[1]]

    results = Counter()
    for query_id, query in drop_rows_with_nulls(query_rows):
        scored = sorted(
            (
                -min(max(sum(a * b for a, b in zip(query, vector)), LOWEST), HIGHEST),
                vec_id,
            )
            for vec_id, vector in drop_rows_with_nulls(candidate_rows)
            if vec_id != query_id or not skip_own_id
        )
        results.update(
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(scored[:k], 1)
        )
    return results


def test_ball_tree_prunes_clustered_vectors_and_shared_lower_bound_prunes_more():
    rng = np.random.default_rng(0)
    centres = rng.integers(-500, 500, (40, 8))
    vectors = centres.repeat(100, axis=0) + rng.integers(-20, 20, (4000, 8))
    query_vectors = vectors[::50]
    ids = np.arange(4000)
    expected = -np.sort(-(query_vectors @ vectors.T), axis=1)[:, :5]
    product_counts = []
    for lower_bounds in (np.full(80, LOWEST), expected[:, -1]):
        tree = BallTree(ids, vectors, 32)
        top_k = TopKResults(5, lower_bounds, np.full(80, HIGHEST))
        tree.search(query_vectors, None, top_k)
        assert np.array_equal(top_k.scores, expected) and top_k.is_found.all()
        product_counts.append(tree.products)
    assert product_counts[1] < product_counts[0] < 0.3 * 80 * 4000


def test_sharded_search_handles_ties_and_heavily_duplicated_vector(spark):
    vectors = np.random.default_rng(1).integers(-3, 4, (900, 4))
    vectors[::3] = [3, 3, -3, 0]
    rows = list(enumerate(vectors.tolist()))
    vectors_df = spark.createDataFrame(rows, VECTORS_SCHEMA)
    result = top_inner_products(
        vectors_df.filter("vec_id < 300"), vectors_df, 5, shard_components=300
    )
    assert Counter(collect_rows(result)) == brute_force_top_k(rows[:300], rows, 5)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [
        (1, [1, 2]),
        (1, [1, 2]),
        (1, [-5, 0]),
        (2, None),
        (3, [1, None]),
        (None, [9, 9]),
    ]
    rows += [(4, []), (5, [7]), (6, [0, 0, 4])]
    rows += [(-7, [2**31 + 1, 2**30 + 1]), (8, [LOWEST, HIGHEST])]
    vectors_df = add_conflicting_columns(spark.createDataFrame(rows, VECTORS_SCHEMA))
    for k, skip_own_id in ((20, True), (2, False)):
        actual = collect_rows(
            top_inner_products(vectors_df, vectors_df, k, skip_own_id)
        )
        assert Counter(actual) == brute_force_top_k(rows, rows, k, skip_own_id)


def test_quantise_floors_components_and_nulls_non_finite_values(spark):
    rows = [([0.999, -0.001, 0.5, math.nan, -math.inf, None, 3e38],)]
    df = spark.createDataFrame(rows, "embedding ARRAY<FLOAT>")
    assert df.select(quantise("embedding")).first()[0] == [
        255,
        -1,
        128,
        *[None] * 3,
        HIGHEST,
    ]


def test_returns_no_rows_without_queries_or_candidates(spark):
    single_row_df, empty_df = (
        spark.createDataFrame(rows, VECTORS_SCHEMA) for rows in ([(1, [1])], [])
    )
    for inputs in (
        (single_row_df, empty_df),
        (empty_df, single_row_df),
        (single_row_df, single_row_df),
    ):
        assert top_inner_products(*inputs, 5).collect() == []


def test_nearest_vectors_query_on_sample_data(spark, small_crawl):
    embeddings = duckdb.read_parquet(get_table_path(small_crawl, "embeddings"))
    expected = embeddings.query(
        "embeddings", queries.NEAREST_VECTORS_SQL
    ).to_arrow_table()
    assert_tables_equal(queries.nearest_vectors(spark, small_crawl).toArrow(), expected)
