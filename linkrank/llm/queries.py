"""Queries that run the corpus operators with production settings on a directory of tables.

Results are summary reports: where an operator returns texts or ids, its query returns digests.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    crc32,
    length,
    octet_length,
    sha2,
    size,
    transform,
    xxhash64,
)

from linkrank.llm import bpe
from linkrank.llm.block_classifier import train_block_weights
from linkrank.llm.exact_dedup import find_exact_duplicate_groups
from linkrank.llm.main_text import BlockModel, extract_main_text
from linkrank.llm.minhash import MinHash
from linkrank.llm.near_dedup import find_near_duplicate_groups
from linkrank.llm.packing import pack_sequences
from linkrank.llm.pii import detect_pii
from linkrank.llm.pii_rules import RULE_KINDS
from linkrank.llm.plans import text_or_empty
from linkrank.llm.pu_learning import PuClassifier
from linkrank.llm.quality import QUALITY_THRESHOLD, score_quality, train_quality_model
from linkrank.llm.repeats import remove_repeated_substrings
from linkrank.llm.token_counts import count_tokens
from linkrank.llm.top_k import quantise, top_inner_products
from linkrank.sources.tables import get_table_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``pages`` or ``embeddings`` with all their columns."""
    return spark.read.parquet(get_table_path(data_dir, name))


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def _n_bytes() -> Column:
    return octet_length(text_or_empty()).cast("long").alias("n_bytes")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count, with digests of its token ids and decoded text."""
    codec = bpe.BytePairCodec.from_file(tokenizer_path(BYTE_TOKENIZER))
    return bpe.round_trip(load_table(spark, data_dir, "documents"), codec).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(",", col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context length."""
    docs = load_table(spark, data_dir, "documents")
    return count_tokens(docs, tokenizer_path(PIECE_TOKENIZER)).select(
        "doc_id",
        _n_bytes(),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       row_number() OVER (copies ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, marking the largest id as the one to keep."""
    return find_exact_duplicate_groups(
        load_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, linked by 80% overlap of four-word shingles."""
    return find_near_duplicate_groups(
        load_table(spark, data_dir, "documents"), MinHash(shingle_words=4)
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing the 200-byte substrings that occur more than once."""
    docs = load_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_substrings(docs).select(
        "doc_id",
        _n_bytes(),
        (_n_bytes() - octet_length("kept_bytes")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def _is_held_out() -> Column:
    """Flag the quarter of documents whose labels are held out to evaluate the classifier."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def fit_quality_model(docs: DataFrame, data_dir: str) -> PuClassifier:
    """Train a quality model, trusting the non-held-out documents whose labels are all positive."""
    labels = load_table(docs.sparkSession, data_dir, "labels").filter(~_is_held_out())
    min_quality_df = labels.groupBy("doc_id").agg(F.min("quality").alias("quality"))
    return train_quality_model(docs, min_quality_df.filter(col("quality") == 1))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and prediction, and whether its label was held out."""
    docs = load_table(spark, data_dir, "documents")
    return score_quality(docs, fit_quality_model(docs, data_dir)).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def pack_documents(docs: DataFrame) -> DataFrame:
    """Pack chunks of ``docs`` into context-length sequences. Identical texts form one cluster."""
    counted_df = count_tokens(docs, tokenizer_path(PIECE_TOKENIZER))
    return pack_sequences(
        counted_df.withColumn("cluster", xxhash64("text")), CONTEXT_TOKENS
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in mixed-source training sequences."""
    return pack_documents(load_table(spark, data_dir, "documents"))


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main text, using a block classifier trained on the same pages."""
    pages = load_table(spark, data_dir, "pages")
    return extract_main_text(pages, BlockModel(train_block_weights(pages))).select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id % 50 = 0 AND c.vec_id <> q.vec_id
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scores
QUALIFY rank <= 5
"""


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five inner-product neighbors of each embedding whose id is divisible by 50."""
    vectors = load_table(spark, data_dir, "embeddings").withColumn(
        "vector", quantise("embedding")
    )
    return top_inner_products(vectors.filter(col("vec_id") % 50 == 0), vectors, k=5)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the rule-based matches."""

    def format_spans(spans: Column) -> Column:
        items = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.stop)
        )
        return concat_ws(",", items)

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    return detect_pii(load_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in RULE_KINDS
        ],
        sha2(format_spans(filter_spans(*RULE_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )
