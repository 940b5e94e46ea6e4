"""A text quality classifier that needs no negative examples.

It is trained on trusted high-quality texts and on unlabelled web text, which mixes high and low
quality in an unknown ratio (see ``pu_learning``). Training uses bounded samples whose features are
computed on the executors. Scoring is a map-only pass over the full text of every document.

Scores depend only on the text, so duplicates get the same score. Null is scored as an empty string.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, lit, pmod, xxhash64

from linkrank.llm.arrays import to_list_array
from linkrank.llm.pu_learning import PuClassifier
from linkrank.llm.tasks import make_arrow_udf, sanitize_text
from linkrank.llm.text_features import FEATURES, text_features

SAMPLE_ROWS = 20_000
QUALITY_THRESHOLD = 0.7

_SAMPLING_HASH_RANGE = 2**40


def train_quality_model(
    docs: DataFrame,
    trusted_df: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    prior: float | None = None,
) -> PuClassifier:
    """Train a classifier that identifies the high-quality documents in ``docs``.

    Args:
        trusted_df: The ``doc_id`` of known high-quality documents. If empty, all texts pass.
        sample_rows: The maximum size of each of the trusted and unlabelled samples. Sampling is
            hash-based, so the model does not depend on how the tables are partitioned.
        prior: The fraction of high-quality texts in ``docs``. Estimated if omitted.
    """
    trusted_ids = (
        trusted_df.select("doc_id").dropna().distinct().orderBy(xxhash64("doc_id"))
    )
    positives = docs.join(broadcast(trusted_ids.limit(sample_rows)), "doc_id", "semi")
    unlabelled = docs.filter(
        _sampling_hash() < _SAMPLING_HASH_RANGE * sample_rows / max(docs.count(), 1)
    )
    samples = [
        _collect_feature_matrix(df, sample_rows) for df in (positives, unlabelled)
    ]
    return PuClassifier.fit(*samples, prior)


def score_quality(docs: DataFrame, model: PuClassifier) -> DataFrame:
    """Add or replace ``score``, from 0 (low quality) to 1 (similar to the trusted texts)."""
    return docs.withColumn("score", _score_column(docs.sparkSession, model))


def drop_low_quality(
    docs: DataFrame, model: PuClassifier, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Return the documents that score at least ``threshold``, with the schema unchanged."""
    return docs.filter(_score_column(docs.sparkSession, model) >= threshold)


def _sampling_hash() -> Column:
    return pmod(xxhash64("text", "doc_id"), lit(_SAMPLING_HASH_RANGE))


def _collect_feature_matrix(docs: DataFrame, max_rows: int) -> np.ndarray:
    features_udf = make_arrow_udf(
        docs.sparkSession, _feature_lists, None, "ARRAY<DOUBLE>"
    )
    features_df = docs.select(
        _sampling_hash().alias("draw"), features_udf(sanitize_text()).alias("features")
    )
    vectors = (
        features_df.orderBy("draw")
        .limit(max_rows)
        .toArrow()["features"]
        .combine_chunks()
    )
    return vectors.flatten().to_numpy().reshape(-1, len(FEATURES))


def _feature_lists(_: None, texts: pa.Array) -> pa.Array:
    return to_list_array(
        text_features(texts).ravel(), np.arange(len(texts) + 1) * len(FEATURES)
    )


def _score_column(spark: SparkSession, model: PuClassifier) -> Column:
    return make_arrow_udf(spark, _scores, model, "DOUBLE")(sanitize_text())


def _scores(model: PuClassifier, texts: pa.Array) -> pa.Array:
    return pa.array(model.scores(text_features(texts)))
