"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the directory of input tables. All
stages but the last preserve their input columns. See the operators for how nulls, ties and
duplicate rows are handled; empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from linkrank.llm.exact_dedup import drop_exact_duplicates
from linkrank.llm.near_dedup import drop_near_duplicates
from linkrank.llm.pii import mask_pii
from linkrank.llm.plans import materialize
from linkrank.llm.quality import drop_low_quality
from linkrank.llm.queries import load_table, pack_documents, fit_quality_model
from linkrank.plans.lineage import release


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on trusted documents."""
    return drop_low_quality(docs, fit_quality_model(docs, sf_dir))


def keep_distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text, keeping the one with the largest id."""
    return drop_exact_duplicates(docs)


def keep_dissimilar_texts(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (80% five-word shingle overlap)."""
    return drop_near_duplicates(docs)


def mask_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII in every document and recompute ``n_chars``."""
    return mask_pii(docs).withColumn("n_chars", length("text").cast("long"))


def pack_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens into training sequences, returning one row per document chunk."""
    return pack_documents(docs)


STAGES = [
    ("quality", keep_good_texts),
    ("exact_dedup", keep_distinct_texts),
    ("near_dedup", keep_dissimilar_texts),
    ("pii", mask_texts),
    ("packing", pack_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet."""
    docs = load_table(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        previous_docs = docs
        docs = materialize(stage_fn(spark, docs, sf_dir))
        release(previous_docs)
    return docs
