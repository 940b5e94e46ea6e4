"""Test the quality classifier on held-out labels, and PU learning on data with a known prior."""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, when

from linkrank.llm import queries
from linkrank.llm.pu_learning import PuClassifier, risk_gradient
from linkrank.llm.quality import drop_low_quality, score_quality, train_quality_model
from linkrank.llm.text_features import FEATURES, text_features
from tests.helpers import make_df, collect_rows, read_table_rows
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    generate_prose,
    add_conflicting_columns,
)


def generate_low_quality_text(seed: int) -> str:
    words = generate_prose(seed, 60).split()
    return ["!! ".join(words).upper(), " | ".join(words), " ".join(words[:1] * 60)][
        seed % 3
    ]


@pytest.mark.parametrize("prior", [0.3, 0.6, 0.85])
def test_recovers_prior_and_classes_without_negative_examples(prior):
    rng = np.random.default_rng(0)
    is_positive = rng.random(4000) < prior
    unlabelled = rng.normal(size=(4000, 5)) + 2.5 * is_positive[:, None]
    model = PuClassifier.fit(rng.normal(size=(1500, 5)) + 2.5, unlabelled)
    assert model.prior == pytest.approx(prior, abs=0.04)
    assert np.mean((model.scores(unlabelled) > 0.5) == is_positive) > 0.97


def test_gradient_is_reversed_when_risk_is_negative():
    positives = np.ones((4, 1))
    unlabelled = -np.ones((4, 1))
    weights = np.ones(1)
    assert risk_gradient(weights, positives, unlabelled, prior=0.2) < 0
    assert risk_gradient(weights, positives, unlabelled, prior=0.9) > 0


def test_text_features_are_independent_of_batching():
    texts = ["a b c a b c\nGO! | |\na b c a b c", "", "c c", " \n", "a b"]
    batch_features = text_features(pa.array(texts))
    assert np.array_equal(
        batch_features, np.vstack([text_features(pa.array([t])) for t in texts])
    )
    features_by_name = dict(zip(FEATURES, batch_features[0]))
    ratios = [
        features_by_name[name]
        for name in ("repeated_words", "repeated_triples", "top_word")
    ]
    assert ratios == [10 / 15, 5 / 15, 3 / 15]
    assert (
        features_by_name["stuttered_words"],
        features_by_name["repeated_lines"],
    ) == (1 / 15, 1 / 3)
    assert not batch_features[1].any()


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    good_rows = [(100 + n, generate_prose(n, 20 + n)) for n in range(120)]
    bad_rows = [(300 + n, generate_low_quality_text(n)) for n in range(45)] + [
        (400, generate_prose(0, 200) + " | x" * 50_000)
    ]
    docs = add_conflicting_columns(
        make_documents_df(spark, [*make_edge_case_rows(), *good_rows, *bad_rows])
    )
    trusted_df = make_df(
        spark,
        [(None,), (999,), *[row[:1] for row in good_rows[::2]] * 2],
        "doc_id BIGINT",
    )
    model = train_quality_model(docs, trusted_df)
    scored_rows = collect_rows(
        score_quality(docs, model).select("doc_id", "text", "score")
    )
    assert Counter(row[:2] for row in scored_rows) == Counter(
        [*make_edge_case_rows(), *good_rows, *bad_rows]
    )
    assert all(0 <= score <= 1 for _, _, score in scored_rows)
    score_by_text = {text or "": score for _, text, score in scored_rows}
    assert all(score == score_by_text[text or ""] for _, text, score in scored_rows)
    filtered_df = drop_low_quality(docs, model)
    assert filtered_df.dtypes == docs.dtypes
    assert set(collect_rows(filtered_df.select("doc_id", "text"))) - set(
        make_edge_case_rows()
    ) == set(good_rows)
    retrained_model = train_quality_model(docs.repartition(7), trusted_df)
    assert np.array_equal(retrained_model.weights, model.weights)


@pytest.mark.parametrize("rows", [[], [(1, "text"), (2, None)]])
def test_keeps_all_rows_without_trusted_documents(spark, rows):
    docs = make_documents_df(spark, rows)
    model = train_quality_model(docs, make_df(spark, [], "doc_id BIGINT"))
    assert sorted(collect_rows(drop_low_quality(docs, model))) == rows


def test_predicts_held_out_labels_without_leakage(spark, medium_crawl, tmp_path):
    result = sorted(collect_rows(queries.quality_scores(spark, medium_crawl)))
    assert all(
        held_out == (zlib.crc32(b"%d" % doc_id) % 4 == 2)
        for doc_id, held_out, _, _ in result
    )
    labels = dict(read_table_rows(medium_crawl, "labels", "doc_id", "quality"))
    for label in (0, 1):
        predictions = [
            row[3] for row in result if row[1] and labels.get(row[0]) == label
        ]
        assert predictions.count(label) >= 0.95 * len(predictions) > 0

    is_held_out = col("doc_id").isin([row[0] for row in result if row[1]])
    flipped_label = when(is_held_out, 1 - col("quality")).otherwise(col("quality"))
    blank_metadata = {"lang": lit(""), "source": lit("")}
    overrides = {"labels": {"quality": flipped_label}, "documents": blank_metadata}
    for name, columns in overrides.items():
        df = queries.load_table(spark, medium_crawl, name).withColumns(columns)
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    assert sorted(collect_rows(queries.quality_scores(spark, str(tmp_path)))) == result
